"""Learn an insult lexicon from labelled documents.

A *term* is a word, or a stem written ``stem*`` that matches all words with that prefix. Stems
generalize from a few examples to unseen word forms. Spark counts the terms by label and selects the
top candidate terms for each toxic document. A noisy-or model then drops the words that other terms
explain away, and a stem is kept only if its rare forms are insults too.
"""

import sys

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from beatlake.llm.corpus import doc_id, whole_text
from beatlake.llm.cue_words import CUE_WORDS, PRIOR_WEIGHTS
from beatlake.llm.grammar import Symbol
from beatlake.operators.ranking import top_n_per_group
from beatlake.storage.scratch import Workspace

WORD_PATTERN = r"[\p{L}\p{M}]+"
STEM_LENGTHS = range(4, 9)
MAX_EXAMPLES = 100_000

# Minimum number and fraction of a term's documents that must be toxic for it to be a candidate.
MIN_TOXIC_DOCUMENTS = 3
MIN_PRECISION = 0.75
# Maximum candidates per toxic document, applied separately to words and stems.
CANDIDATES_PER_DOCUMENT = 8
EM_ITERATIONS = 200
# Probability that a document with no candidate is toxic, and the minimum effect to keep a term.
LEAK_PROBABILITY = 0.01
MIN_EFFECT = 0.1


def learn_insults(
    docs: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES
) -> dict[str, float]:
    """Return each insult term with the smoothed fraction of its documents that are toxic.

    ``labels`` has columns ``doc_id`` and ``toxic``. Rows with a null id or a label other than 0 or
    1 are ignored, and an id with both labels counts as toxic. At most ``max_examples`` labelled ids
    are sampled by hash, which bounds the data that is broadcast and collected. Built-in insults
    that occur in the sample are reweighted. The result is empty if there are no examples.
    """
    valid_labels = labels.filter(
        F.col("doc_id").isNotNull() & F.col("toxic").cast("int").isin(0, 1)
    )
    labels_by_id = valid_labels.groupBy(doc_id()).agg(
        F.max(F.col("toxic").cast("int")).alias("toxic")
    )
    sample = labels_by_id.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_examples)
    with Workspace(docs.sparkSession, "insults") as workspace:
        sample = workspace.store(sample, "sample")
        counts = workspace.store(_count_terms(_words(docs, sample)), "terms")
        builtin_counts = counts.filter(
            F.col("term").isin(CUE_WORDS[Symbol.INSULT].split())
        ).collect()
        candidates = _select_candidates(
            _words(docs, sample.filter("toxic = 1")), counts
        )
        candidates = candidates.toArrow().to_pandas().sort_values(["doc_id", "term"])
    prior = PRIOR_WEIGHTS[Symbol.INSULT]
    builtin_weights = {
        row["term"]: (row["toxic"] + prior) / (row["documents"] + 1)
        for row in builtin_counts
    }
    return {**_select_terms(candidates), **builtin_weights}


def _words(docs: DataFrame, sample: DataFrame) -> DataFrame:
    examples = docs.select(doc_id(), "text").join(F.broadcast(sample), "doc_id")
    words = F.array_distinct(
        F.regexp_extract_all(F.lower(whole_text()), F.lit(WORD_PATTERN), 0)
    )
    return examples.select("doc_id", "toxic", F.explode_outer(words).alias("word"))


def _explode_terms(word: Column) -> Column:
    stems = [F.concat(word.substr(1, length), F.lit("*")) for length in STEM_LENGTHS]
    num_terms = F.greatest(F.length(word) - STEM_LENGTHS[0] + 2, F.lit(1))
    return F.explode(F.slice(F.array(word, *stems), 1, num_terms)).alias("term")


def _is_candidate(counts: DataFrame | pd.DataFrame) -> Column | pd.Series:
    toxic = counts["toxic"]
    return (toxic >= MIN_TOXIC_DOCUMENTS) & (
        toxic >= MIN_PRECISION * counts["documents"]
    )


def _count_terms(words: DataFrame) -> DataFrame:
    """Count documents per candidate or built-in insult. Stems count once per matching word."""
    by_word = words.groupBy("word").agg(
        F.sum("toxic").alias("toxic"), F.count("*").alias("all")
    )
    by_term = by_word.select(_explode_terms(F.col("word")), "toxic", "all").groupBy(
        "term"
    )
    counts = by_term.agg(F.sum("toxic").alias("toxic"), F.sum("all").alias("documents"))
    return counts.filter(
        _is_candidate(counts) | F.col("term").isin(CUE_WORDS[Symbol.INSULT].split())
    )


def _select_candidates(toxic_words: DataFrame, counts: DataFrame) -> DataFrame:
    terms = toxic_words.select("doc_id", _explode_terms(F.col("word")))
    candidates = terms.join(counts.filter(_is_candidate(counts)), "term").distinct()
    score = F.col("toxic") * (F.col("toxic") / F.col("documents")) ** 4
    top_candidates = top_n_per_group(
        candidates.withColumn("is_stem", F.col("term").endswith("*")),
        ["doc_id", "is_stem"],
        [score.desc(), "term"],
        CANDIDATES_PER_DOCUMENT,
    )
    return top_candidates.select(
        "doc_id", "term", "toxic", "documents", "is_stem", "place"
    )


def _select_terms(candidates: pd.DataFrame) -> dict[str, float]:
    """Select words that reach ``MIN_EFFECT``, plus top-ranked stems and their word forms."""
    terms = (
        candidates.assign(effect=_fit_term_effects(candidates))
        .drop_duplicates("term")
        .set_index("term")
    )
    words = terms[~terms["is_stem"]].sort_index()
    count_cols = ["toxic", "documents"]
    selected = [words.loc[words["effect"] >= MIN_EFFECT, count_cols]]
    top_stem_counts = candidates["term"][
        candidates["is_stem"] & (candidates["place"] == 1)
    ].value_counts()
    for stem in top_stem_counts.index[top_stem_counts > 1]:
        forms = words.loc[stem[:-1] : stem[:-1] + chr(sys.maxunicode), count_cols]
        residual = terms.loc[[stem], count_cols] - forms.sum()
        selected += [forms, residual[_is_candidate(residual)]]
    lexicon = pd.concat(selected)
    return (lexicon["toxic"] / (lexicon["documents"] + 1)).to_dict()


def _fit_term_effects(candidates: pd.DataFrame) -> np.ndarray:
    """Estimate by EM the probability that each row's term alone makes a document toxic."""
    doc_idx = pd.factorize(candidates["doc_id"])[0]
    term_idx = pd.factorize(candidates["term"])[0]
    support = np.bincount(term_idx)[term_idx]
    # Add one non-toxic pseudo-count so that the effect of a redundant term decays to zero.
    trials = support + (candidates["documents"] - candidates["toxic"]).to_numpy() + 1
    effect = np.where(support > 1, 0.5, 0.0)
    for _ in range(EM_ITERATIONS):
        p_non_toxic = (1 - LEAK_PROBABILITY) * np.exp(
            np.bincount(doc_idx, np.log1p(-effect))
        )
        effect = (
            np.bincount(term_idx, effect / (1 - p_non_toxic[doc_idx]))[term_idx]
            / trials
        )
    return effect
