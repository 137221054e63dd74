"""Score texts with a trigram language model smoothed by deleted interpolation.

A token's probability interpolates the uniform distribution with the maximum-likelihood estimates of
orders one to three. The reliability of each estimate depends on its context count, so the weights
are tied within buckets of context frequency (Jelinek and Mercer, "Interpolated estimation of
Markov source parameters from sparse data", 1980).

The weights are fitted by expectation-maximisation (EM) on leave-one-out counts: each training text
is subtracted from the counts in turn and predicted from the rest. No n-gram is pruned, and the
counts are never collected to the driver. N-grams are compared by 64-bit hashes.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from beatlake.llm.arrays import (
    HASH_MULTIPLIER,
    to_list_array,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    compress_ints,
    decompress_ints,
)
from beatlake.llm.corpus import (
    Columns,
    arrow_schema,
    to_record_batch,
    doc_id,
    whole_text,
)
from beatlake.llm.tallies import Block, PartitionConfig, KeyTotals, WordBlocks
from beatlake.llm.words import hash_spans
from beatlake.storage.scratch import Workspace

ORDER = 3
# Sentinel hashes for the start-of-text padding tokens and the end-of-text token.
BEGIN = np.uint64(0x243F6A8885A308D3)
END = np.uint64(0xA4093822299F31D1)
# Number of power-of-two bins used to bucket context counts and quantize held-out estimates.
NUM_LOG2_BINS = 64
MAX_ITERATIONS = 1000
TOLERANCE = 1e-7

COUNTS_SCHEMA = (
    "rows array<struct<doc_id long, held_out boolean>>, n_tokens binary, counts binary, "
    "events array<struct<values long, counts long>>, "
    "frequencies array<struct<values long, counts long>>"
)
SCORES_SCHEMA = (
    "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, "
    "base_score double, score double, perplexity double"
)


@dataclass(frozen=True)
class Mixture:
    """Training set statistics, and ``weights[bucket]`` for the uniform component and each order."""

    texts: int
    tokens: int
    distinct_tokens: int
    weights: np.ndarray


@dataclass(frozen=True)
class ScoredCorpus:
    """The fitted mixture and the per-document scores."""

    mixture: Mixture
    scores: DataFrame


def score_corpus(
    docs: DataFrame,
    held_out: Column,
    partition_config: PartitionConfig = PartitionConfig(),
) -> ScoredCorpus:
    """Train on the documents where ``held_out`` is false or null, then score all documents.

    Tokens are the ASCII-lower-cased words plus one end token; a null or empty text has only the end
    token. All out-of-vocabulary words share one probability. Duplicate rows are counted and scored
    each time. With no training texts, every token is out of vocabulary and all scores are 0.

    ``scores`` has ``doc_id``, ``held_out``, ``n_tokens``, ``n_known`` (seen in training),
    ``train_tokens``, ``score`` (the text's log10 probability), ``perplexity`` and ``base_score``
    (the log10 probability under an add-one unigram baseline).
    """
    rows = docs.select(
        doc_id(),
        held_out.eqNullSafe(True).alias("held_out"),
        whole_text().alias("text"),
    )
    with Workspace(docs.sparkSession, "language-model") as workspace:
        blocks = WordBlocks(workspace, rows, pc.ascii_lower, partition_config)
        train_rows = blocks.rows().filter(~F.col("held_out"))
        total_texts, total_words = train_rows.agg(
            F.count("*"), F.sum("n_words")
        ).first()
        total_tokens = total_texts + (total_words or 0)

        def summarise(block: Block, key_totals: KeyTotals) -> Columns:
            return _summarise_block(block, key_totals, total_texts, total_tokens)

        block_counts = workspace.keep(
            blocks.tally(_extract_ngrams, np.add, summarise, COUNTS_SCHEMA, ORDER),
            "counts",
        )
    vocab_size = _count_distinct_tokens(block_counts)
    mixture = Mixture(
        total_texts,
        total_tokens,
        vocab_size,
        _learn_weights(block_counts, 1 / (vocab_size + 1)),
    )
    return ScoredCorpus(mixture, _compute_scores(block_counts, mixture))


def assign_buckets(context_counts: np.ndarray) -> np.ndarray:
    """Bucket each token by the bit lengths of its one-word and two-word context counts."""
    return (
        np.frexp(context_counts[1])[1].astype(np.int64) * NUM_LOG2_BINS
        + np.frexp(context_counts[2])[1]
    )


def _extract_ngrams(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """Return, per order, the hash of the n-gram ending at each token and a 0/1 training flag."""
    lengths = block.words.lengths
    starts = lengths_to_offsets(lengths + ORDER)[:-1] + ORDER - 1
    padded = np.full((lengths + ORDER).sum(), BEGIN)
    padded[concat_ranges(starts, lengths)] = block.words.hashes()
    padded[starts + lengths] = END
    ends = concat_ranges(starts, lengths + 1) + 1
    keys = hash_spans(padded, ends - np.arange(1, ORDER + 1)[:, None], ends)
    return keys.ravel(), np.tile(_training_mask(block), ORDER).astype(np.int64)


def _training_mask(block: Block) -> np.ndarray:
    held_out = block.rows["held_out"].to_numpy(zero_copy_only=False)
    return np.repeat(~held_out, block.words.lengths + 1)


def _context_counts(
    counts: np.ndarray,
    n_tokens: np.ndarray,
    total_texts: int,
    total_tokens: np.ndarray | int,
) -> np.ndarray:
    """Return each n-gram's context count: the count of the (n-1)-gram ending one token earlier."""
    context_counts = np.empty_like(counts)
    context_counts[0] = total_tokens
    context_counts[1:, 1:] = counts[:-1, :-1]
    context_counts[1:, lengths_to_offsets(n_tokens)[:-1]] = total_texts
    return context_counts


def _summarise_block(
    block: Block, key_totals: KeyTotals, total_texts: int, total_tokens: int
) -> Columns:
    """Return one row with the block's n-gram counts and two histograms of its training tokens.

    ``frequencies`` is keyed by unigram count. ``events`` is keyed by an integer that packs the
    bucket and the three quantized leave-one-out estimates, which exclude the token's own text.
    """
    n_tokens = block.words.lengths + 1
    train_mask = _training_mask(block)
    text_idx = parent_indices(n_tokens)
    key_idx = key_totals.places.reshape(ORDER, -1)
    counts = key_totals.totals[key_idx]

    leave_one_out = counts.copy()
    for order, ngram_idx in enumerate(key_idx):
        text_ngram_idx, _ = pd.factorize(
            (text_idx << 32 | ngram_idx).view(np.uint64) * HASH_MULTIPLIER
        )
        leave_one_out[order] -= np.bincount(text_ngram_idx)[text_ngram_idx]
    context_counts = _context_counts(
        leave_one_out, n_tokens, total_texts - 1, total_tokens - n_tokens[text_idx]
    )[:, train_mask]
    events = assign_buckets(context_counts)
    for count, context_count in zip(leave_one_out[:, train_mask], context_counts):
        estimate = np.maximum(
            count / np.maximum(context_count, 1), 2.0 ** (1 - NUM_LOG2_BINS)
        )
        events = events * NUM_LOG2_BINS + np.rint(-np.log2(estimate)).astype(np.int64)

    def build_histogram(values: np.ndarray) -> pa.Array:
        value_counts = pc.value_counts(values)
        return to_list_array(value_counts, [0, len(value_counts)])

    return {
        "rows": to_list_array(block.rows.to_struct_array(), [0, len(n_tokens)]),
        "n_tokens": [compress_ints(n_tokens)],
        "counts": [compress_ints(counts.ravel())],
        "events": build_histogram(events),
        "frequencies": build_histogram(counts[0, train_mask]),
    }


def _sum_histogram(block_counts: DataFrame, histogram_col: str) -> DataFrame:
    entries = block_counts.select(F.inline(histogram_col)).toDF("value", "tokens")
    return entries.groupBy("value").agg(F.sum("tokens").alias("tokens"))


def _count_distinct_tokens(block_counts: DataFrame) -> int:
    """Return the vocabulary size. A token that occurs c times adds c to histogram bin c."""
    return (
        _sum_histogram(block_counts, "frequencies")
        .agg(F.sum(F.expr("tokens div value")))
        .first()[0]
        or 0
    )


def _uniform_weights(buckets: np.ndarray) -> np.ndarray:
    """Return equal weights over the defined components; an unseen context has no estimate."""
    all_true = np.ones(len(buckets), bool)
    is_defined = np.column_stack(
        [all_true, all_true, buckets >= NUM_LOG2_BINS, buckets % NUM_LOG2_BINS > 0]
    )
    return is_defined / is_defined.sum(axis=1, keepdims=True)


def _learn_weights(block_counts: DataFrame, uniform_prob: float) -> np.ndarray:
    def fit_bucket(events: pa.Table) -> pa.Table:
        return _fit_bucket_weights(events.sort_by("value"), uniform_prob)

    events = _sum_histogram(block_counts, "events").withColumn(
        "bucket", F.expr(f"value div {NUM_LOG2_BINS**ORDER}")
    )
    fitted = events.groupBy("bucket").applyInArrow(
        fit_bucket, "bucket long, weights array<double>"
    )
    weights = _uniform_weights(np.arange(NUM_LOG2_BINS**2))
    for bucket, bucket_weights in fitted.collect():
        weights[bucket] = bucket_weights
    return weights


def _fit_bucket_weights(events: pa.Table, uniform_prob: float) -> pa.Table:
    """Fit one bucket's weights by EM. A bucket has at most ``NUM_LOG2_BINS ** ORDER`` events."""
    token_counts = events["tokens"].to_numpy()
    bucket = events["bucket"].to_numpy()[:1]
    log2_bins = (
        events["value"].to_numpy()
        // NUM_LOG2_BINS ** np.arange(ORDER)[::-1, None]
        % NUM_LOG2_BINS
    )
    ngram_probs = np.where(log2_bins < NUM_LOG2_BINS - 1, 0.5**log2_bins, 0)
    estimates = np.vstack([np.full(len(token_counts), uniform_prob), ngram_probs])
    # A uniform prior with a total pseudo-count of one keeps every defined component above zero.
    weights = prior = _uniform_weights(bucket)[0]
    for _ in range(MAX_ITERATIONS):
        expected_counts = (
            weights * (estimates @ (token_counts / (weights @ estimates))) + prior
        )
        prev_weights = weights
        weights = expected_counts / expected_counts.sum()
        if np.abs(weights - prev_weights).max() < TOLERANCE:
            break
    return pa.table({"bucket": bucket, "weights": [weights]})


def _compute_scores(block_counts: DataFrame, mixture: Mixture) -> DataFrame:
    schema = arrow_schema(SCORES_SCHEMA)
    num_outcomes = mixture.distinct_tokens + 1

    def score_block(
        rows: pa.StructArray, n_tokens: np.ndarray, counts: np.ndarray
    ) -> Columns:
        context_counts = _context_counts(
            counts, n_tokens, mixture.texts, mixture.tokens
        )
        weights = mixture.weights[assign_buckets(context_counts)].T
        estimates = np.where(
            context_counts > 0, counts / np.maximum(context_counts, 1), 1 / num_outcomes
        )
        interpolated_probs = weights[0] / num_outcomes + (weights[1:] * estimates).sum(
            axis=0
        )
        add_one_probs = (counts[0] + 1) / (mixture.tokens + num_outcomes)
        starts = lengths_to_offsets(n_tokens)[:-1]
        score = np.add.reduceat(np.log10(interpolated_probs), starts)
        return {
            "doc_id": rows.field("doc_id"),
            "held_out": rows.field("held_out"),
            "n_tokens": n_tokens,
            "n_known": np.add.reduceat(np.sign(counts[0]), starts),
            "train_tokens": np.full(len(rows), mixture.tokens),
            "base_score": np.add.reduceat(np.log10(add_one_probs), starts),
            "score": score,
            "perplexity": 10 ** (-score / n_tokens),
        }

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, *compressed in zip(*batch.columns):
                n_tokens, counts = (
                    decompress_ints(value.as_py(), np.int64) for value in compressed
                )
                yield to_record_batch(
                    score_block(rows.values, n_tokens, counts.reshape(ORDER, -1)),
                    schema,
                )

    return block_counts.select("rows", "n_tokens", "counts").mapInArrow(
        score_batches, SCORES_SCHEMA
    )
