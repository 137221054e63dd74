"""Language identification by rank-order profiles.

A profile lists the most frequent character n-grams of a language or a text, most frequent first.
Each text is assigned the language whose profile has the smallest out-of-place distance to its own
(Cavnar and Trenkle, "N-gram-based text categorization", 1994).

N-grams of one to three characters are extracted from the lower-cased text, with each run of
non-letters collapsed to one space. Each is encoded losslessly, using 21 bits per character.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from beatlake.llm.arrays import lengths_to_offsets, concat_ranges
from beatlake.llm.corpus import (
    ROW_KEY_FIELD,
    Columns,
    map_slices,
    row_key,
    sliced_udf,
    whole_text,
)
from beatlake.llm.groups import salted_join
from beatlake.operators.ranking import top_n_per_group
from beatlake.storage.scratch import Workspace, materialize

UNDETERMINED = "und"
PROFILE_SIZE = 1000
# Broadcast profiles of up to this many entries (32 MB). Above that, fall back to a join.
MAX_BROADCAST_ENTRIES = 2_000_000
SPACE = ord(" ")


@dataclass(frozen=True)
class LanguageProfiles:
    """Materialized ``entries`` with columns ``lang``, ``gram`` and ``rank`` (0 to ``size - 1``)."""

    entries: DataFrame
    size: int


def learn_profiles(docs: DataFrame, size: int = PROFILE_SIZE) -> LanguageProfiles:
    """Count the n-grams of every ``text`` with a non-null ``lang``, and rank them per language.

    Frequency ties are broken by length, then by code point. Duplicate rows are counted each time,
    and a language whose texts contain no letters gets no profile.
    """
    labelled = docs.filter(F.col("lang").isNotNull()).select(
        F.col("lang").cast("string"), whole_text().alias("text")
    )
    partial_counts = map_slices(
        labelled, _count_ngrams, "lang string, gram long, count long"
    )
    counts = partial_counts.groupBy("lang", "gram").agg(F.sum("count").alias("count"))
    ranked = top_n_per_group(counts, ["lang"], [F.desc("count"), "gram"], size)
    entries = ranked.select("lang", "gram", (F.col("place") - 1).alias("rank"))
    return LanguageProfiles(materialize(entries, "profiles"), size)


def identify_languages(
    docs: DataFrame,
    profiles: LanguageProfiles,
    broadcast_threshold: int = MAX_BROADCAST_ENTRIES,
) -> DataFrame:
    """Add a ``language`` struct column to ``docs`` with the nearest ``lang`` and its ``score``.

    The distance is the sum of rank differences over the n-grams in the text's profile; an n-gram
    missing from the language costs the profile size. The score is ``1 - distance / max_distance``.
    Ties go to the language name that sorts first. Texts that are null or contain no letters get
    ``und`` with score 0, as do all texts if ``profiles`` is empty.

    An existing ``language`` column is replaced. Any number of languages is supported, and
    ``broadcast_threshold`` does not affect the result.
    """
    if profiles.entries.count() <= broadcast_threshold:
        return docs.drop("language").withColumn(
            "language", _identify_by_broadcast(profiles)
        )
    rows = docs.drop("language").select(row_key(), F.struct("*").alias("row"))
    unknown = F.struct(F.lit(UNDETERMINED).alias("lang"), F.lit(0.0).alias("score"))
    rows = rows.join(_identify_by_join(docs, profiles), "row_key", "left")
    return rows.select("row.*", F.coalesce("language", unknown).alias("language"))


def _identify_by_broadcast(profiles: LanguageProfiles) -> Column:
    table = profiles.entries.toArrow().sort_by("gram")
    size = profiles.size
    names = table["lang"].unique().sort()
    languages = names.to_pylist()
    lang_idx = pc.index_in(table["lang"], names).to_numpy()
    ngrams = table["gram"].to_numpy()
    ranks = table["rank"].to_numpy()

    def find_nearest_language(profile: np.ndarray) -> tuple[str, float]:
        if not len(profile) or not languages:
            return UNDETERMINED, 0.0
        starts = ngrams.searchsorted(profile)
        match_counts = ngrams.searchsorted(profile, "right") - starts
        entry_idx = concat_ranges(starts, match_counts)
        rank_diffs = np.abs(
            ranks[entry_idx] - np.arange(len(profile)).repeat(match_counts)
        )
        similarity = np.bincount(lang_idx[entry_idx], size - rank_diffs, len(languages))
        best = similarity.argmax()
        return languages[best], similarity[best] / (size * len(profile))

    def identify(texts: pa.Array) -> Columns:
        predictions, scores = zip(
            *(
                find_nearest_language(_build_profile(text, size))
                for text in _normalize_code_points(texts)
            )
        )
        return {"lang": predictions, "score": scores}

    return sliced_udf(identify, "lang string, score double")(whole_text())


def _identify_by_join(docs: DataFrame, profiles: LanguageProfiles) -> DataFrame:
    """Return the ``language`` of each ``row_key`` whose text contains a letter."""
    texts = docs.select(row_key(), whole_text().alias("text"))
    build_profiles = partial(_build_text_profiles, size=profiles.size)
    text_profiles = map_slices(
        texts, build_profiles, f"{ROW_KEY_FIELD}, profile array<long>"
    ).distinct()
    fallback_lang = profiles.entries.agg(F.min("lang")).first()[0]
    with Workspace(docs.sparkSession, "languages") as workspace:
        text_profiles = workspace.store(
            text_profiles.withColumn("n", F.size("profile")).filter("n > 0"), "texts"
        )
        ngrams = text_profiles.select(
            "row_key", "n", F.posexplode("profile").alias("own_rank", "gram")
        )
        sizes = workspace.store(
            ngrams.groupBy("gram").agg(F.count("*").alias("members")), "grams"
        )
        similarity = (profiles.size - F.abs(F.col("rank") - F.col("own_rank"))).alias(
            "saved"
        )
        matches = salted_join(ngrams, profiles.entries, "gram", "row_key", sizes)
        # A text with no matching n-grams ties across all languages, so add a zero-score fallback.
        fallback = text_profiles.select("row_key", "n", F.lit(fallback_lang), F.lit(0))
        contributions = matches.select("row_key", "n", "lang", similarity).union(
            fallback
        )
        score = F.sum("saved") / (profiles.size * F.col("n").cast("long"))
        scores = contributions.groupBy("row_key", "n", "lang").agg(score.alias("score"))
        best = F.min_by(F.struct("lang", "score"), F.struct(-F.col("score"), "lang"))
        return workspace.keep(
            scores.groupBy("row_key").agg(best.alias("language")), "languages"
        )


def _build_text_profiles(batch: pa.RecordBatch, size: int) -> Columns:
    profiles = [
        _build_profile(text, size) for text in _normalize_code_points(batch["text"])
    ]
    return {"row_key": batch["row_key"], "profile": profiles}


def _build_profile(code_points: np.ndarray, size: int) -> np.ndarray:
    ngrams, counts = np.unique(_extract_ngrams(code_points), return_counts=True)
    return ngrams[np.argsort(-counts, kind="stable")[:size]]


def _normalize_code_points(texts: pa.Array) -> list[np.ndarray]:
    """Return each text's code points, space-padded and lower-cased, with non-letters as spaces."""
    padded = [f" {text} " for text in texts.to_pylist()]
    code_points = np.frombuffer("".join(padded).encode("utf-32-le"), np.int32)
    lookup = np.bincount(code_points).astype(np.int32)
    for code_point in np.flatnonzero(lookup):
        lookup[code_point] = (
            ord(chr(code_point).lower()[0]) if chr(code_point).isalpha() else SPACE
        )
    return np.split(
        lookup.take(code_points),
        lengths_to_offsets([len(text) for text in padded])[1:-1],
    )


def _extract_ngrams(code_points: np.ndarray) -> np.ndarray:
    """Extract a text's n-grams, which may start or end with a space but never span two words."""
    keep_mask = code_points != SPACE
    keep_mask[1:] |= code_points[:-1] != SPACE
    keep_mask[0] = True
    unigrams = code_points[keep_mask].astype(np.int64)
    bigrams = unigrams[:-1] << 21 | unigrams[1:]
    trigrams = bigrams[:-1] << 21 | unigrams[2:]
    is_letter = unigrams != SPACE
    return np.concatenate([unigrams[is_letter], bigrams, trigrams[is_letter[1:-1]]])


def _count_ngrams(batch: pa.RecordBatch) -> Columns:
    languages, ngrams, counts = [], [], []
    for language in batch["lang"].unique():
        texts = batch["text"].filter(pc.equal(batch["lang"], language))
        histogram = pa.chunked_array(
            [_extract_ngrams(text) for text in _normalize_code_points(texts)]
        ).value_counts()
        languages.append(pa.repeat(language, len(histogram)))
        ngrams.append(histogram.field("values"))
        counts.append(histogram.field("counts"))
    return dict(
        zip(
            ("lang", "gram", "count"),
            map(pa.concat_arrays, (languages, ngrams, counts)),
        )
    )
