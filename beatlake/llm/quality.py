"""Text quality filtering based on compression ratio bands.

Prose of a given length has a fairly stable compression ratio. Text that compresses much further is
repetitive, and text that barely compresses is encoded data or noise. The zstandard ratio is
computed for both the whole text and fixed-size chunks, since a repetitive half and a random half
average out to a normal ratio.

The default bands are wide so that they suit any language and script. Menus and symbol-decorated
words are not repetitive enough to fall outside them, so each text's ratio is also compared with its
ratio after removing symbols. :func:`fit_bands` narrows the bands for a specific kind of text.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from beatlake.llm.arrays import HASH_MULTIPLIER, merge_windows
from beatlake.llm.corpus import Columns, sliced_udf, whole_text
from beatlake.llm.words import TokenizedTexts, hash_spans, split_words

SYMBOLS = b"#*$%&|<>"
WHITESPACE = b" \t\n\x0b\x0c\r"

# Expected range for prose: (length in bytes, min ratio, max ratio), as compressed / original size.
COMPRESSION_RATIO_BANDS = (
    (64, 0.45, 1.50),
    (128, 0.45, 1.10),
    (256, 0.38, 1.00),
    (512, 0.32, 0.86),
    (1024, 0.28, 0.78),
    (2048, 0.24, 0.74),
    (8192, 0.18, 0.70),
    (65536, 0.12, 0.66),
    (1048576, 0.08, 0.64),
)

METRICS_SCHEMA = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "ratio double, lowest_ratio double, highest_ratio double, relative_ratio double, "
    "n_chunks long, n_repetitive_chunks long, n_incompressible_chunks long"
)


@dataclass(frozen=True)
class QualityRules:
    """Thresholds a text must meet to pass the quality filter."""

    min_words: int = 10
    window_words: int = 5
    max_repeat_percent: int = 20
    bands: Sequence[tuple[int, float, float]] = COMPRESSION_RATIO_BANDS
    chunk_bytes: int = 2048
    max_odd_chunk_percent: int = 30
    min_relative_ratio: float = 0.95
    # Below this length, a single extra byte can determine whether zstandard compresses at all.
    relative_from_bytes: int = 256
    level: int = 3

    def band(self, length: np.ndarray | int) -> tuple[np.ndarray, np.ndarray]:
        """Return the min and max compression ratio for a length, interpolated on a log scale."""
        lengths, min_ratios, max_ratios = zip(*self.bands)
        log_length = np.log(np.maximum(length, 1))
        knots = np.log(lengths)
        return np.interp(log_length, knots, min_ratios), np.interp(
            log_length, knots, max_ratios
        )


def assess_quality(text: Column | str, rules: QualityRules = QualityRules()) -> Column:
    """Return a struct column with the text's quality metrics and filter result.

    * ``n_words`` and ``word_chars``: the number of words and their total code points.
      ``n_symbols``: characters in ``#*$%&|<>``. ``n_dup_lines``: non-blank lines that duplicate an
      earlier line. ``n_repeat_words``: words covered by an n-gram that repeats within the text.
    * ``ratio``: the compression ratio, along with the band for the text's length and the number of
      chunks below and above their band. Text no longer than one chunk has no chunks. The last
      chunk is aligned to the end of the text, so it may overlap the previous one.
    * ``relative_ratio``: the compression ratio with symbols divided by the ratio without them.
      Informative symbols raise it and repetitive ones lower it. Whitespace is normalised first,
      and the value is 1 if the text has no symbols or is too short to measure reliably.
    * ``base_failed``: the text has too few words or too many repeated words. ``reason`` names the
      first failed rule, and ``kept`` is true if all rules pass.

    Values exactly at a threshold pass. Null or empty text has ratio 1 and fails the minimum word
    count. The result depends only on the text, so duplicates get the same result.
    """

    def compute_metrics(texts: pa.Array) -> Columns:
        raw = texts.cast(pa.binary()).to_pylist()
        return {
            **_compute_text_counts(texts, raw, rules),
            **_compute_compression_ratios(raw, rules),
        }

    metrics = sliced_udf(compute_metrics, METRICS_SCHEMA)(whole_text(text))
    too_short = metrics["n_words"] < rules.min_words
    too_repetitive = (
        100 * metrics["n_repeat_words"] > rules.max_repeat_percent * metrics["n_words"]
    )
    n_outliers = metrics["n_repetitive_chunks"] + metrics["n_incompressible_chunks"]
    reason = (
        F.when(too_short, "few_words")
        .when(too_repetitive, "repeated_words")
        .when(metrics["ratio"] < metrics["lowest_ratio"], "repetitive")
        .when(metrics["ratio"] > metrics["highest_ratio"], "incompressible")
        .when(
            100 * n_outliers > rules.max_odd_chunk_percent * metrics["n_chunks"],
            "odd_chunks",
        )
        .when(
            metrics["relative_ratio"] < rules.min_relative_ratio, "repetitive_symbols"
        )
    )
    return (
        metrics.withField("base_failed", too_short | too_repetitive)
        .withField("kept", reason.isNull())
        .withField("reason", reason)
    )


def fit_bands(
    trusted_docs: DataFrame,
    rules: QualityRules = QualityRules(),
    tail_fraction: float = 0.005,
    margin: float = 0.02,
    min_texts: int = 50,
) -> QualityRules:
    """Return a copy of ``rules`` with bands fitted to all ``trusted_docs`` that pass them.

    Texts are bucketed by length, rounded to a power of two. Each band excludes ``tail_fraction`` of
    its texts at either end and is then widened by the relative ``margin``. Buckets with fewer than
    ``min_texts`` texts keep their existing band, so empty input changes nothing. Duplicate rows are
    each counted.
    """
    metrics_df = trusted_docs.select(
        F.round(F.log2(F.octet_length(whole_text()))).cast("int").alias("octave"),
        assess_quality("text", rules).alias("found"),
    )
    # Rounding keeps cardinality low, so exact percentiles need little memory.
    bounds = F.percentile(F.round("found.ratio", 3), [tail_fraction, 1 - tail_fraction])
    buckets = (
        metrics_df.filter("found.kept")
        .groupBy("octave")
        .agg(F.count("*"), bounds)
        .collect()
    )
    lengths = {2**exponent for exponent in range(32)} | {
        length for length, _, _ in rules.bands
    }
    bands = {length: tuple(map(float, rules.band(length))) for length in lengths}
    for exponent, n_texts, (min_ratio, max_ratio) in buckets:
        if n_texts >= min_texts:
            bands[2**exponent] = min_ratio * (1 - margin), max_ratio * (1 + margin)
    return replace(
        rules, bands=tuple((length, *bands[length]) for length in sorted(bands))
    )


def _compute_text_counts(
    texts: pa.Array, raw: list[bytes], rules: QualityRules
) -> Columns:
    def count_chars(characters: bytes) -> np.ndarray:
        return np.array(
            [len(text) - len(text.translate(None, characters)) for text in raw]
        )

    words = split_words(texts)
    non_blank_lines = (
        [line for line in text.split(b"\n") if line.strip()] for text in raw
    )
    return {
        "n_words": words.lengths,
        "word_chars": pc.utf8_length(texts).to_numpy() - count_chars(WHITESPACE),
        "n_symbols": count_chars(SYMBOLS),
        "n_dup_lines": [len(lines) - len(set(lines)) for lines in non_blank_lines],
        "n_repeat_words": _count_repeated_words(words, rules.window_words),
    }


def _count_repeated_words(words: TokenizedTexts, width: int) -> np.ndarray:
    text_idx, starts = words.windows(width)
    ngram_keys = hash_spans(words.hashes(), starts, starts + width)
    ngram_keys += text_idx.view(np.uint64) * HASH_MULTIPLIER
    span_starts, span_ends = merge_windows(
        starts[pd.Series(ngram_keys).duplicated(keep=False).to_numpy()], width
    )
    span_text_idx = text_idx[np.searchsorted(starts, span_starts)]
    return np.bincount(
        span_text_idx, span_ends - span_starts, len(words.lengths)
    ).astype(np.int64)


def _compute_compression_ratios(raw: list[bytes], rules: QualityRules) -> Columns:
    compressor = zstandard.ZstdCompressor(level=rules.level)
    chunk_size = rules.chunk_bytes

    def compute_ratio(data: bytes) -> float:
        return len(compressor.compress(data)) / len(data) if data else 1.0

    def compute_chunk_ratios(text: bytes) -> list[float]:
        last_start = len(text) - chunk_size
        starts = (
            [*range(0, last_start, chunk_size), last_start] if last_start > 0 else []
        )
        return [compute_ratio(text[start : start + chunk_size]) for start in starts]

    def compute_relative_ratio(text: bytes) -> float:
        stripped = text.translate(None, SYMBOLS)
        if len(stripped) == len(text):
            return 1.0
        text = b" ".join(text.split())
        stripped = b" ".join(stripped.split())
        return (
            compute_ratio(text) / compute_ratio(stripped)
            if len(text) >= rules.relative_from_bytes
            else 1.0
        )

    chunk_ratios = [compute_chunk_ratios(text) for text in raw]
    min_ratios, max_ratios = rules.band(np.array([len(text) for text in raw]))
    chunk_min, chunk_max = map(float, rules.band(chunk_size))
    return {
        "ratio": [compute_ratio(text) for text in raw],
        "lowest_ratio": min_ratios,
        "highest_ratio": max_ratios,
        "relative_ratio": [compute_relative_ratio(text) for text in raw],
        "n_chunks": [len(ratios) for ratios in chunk_ratios],
        "n_repetitive_chunks": [
            sum(r < chunk_min for r in ratios) for ratios in chunk_ratios
        ],
        "n_incompressible_chunks": [
            sum(r > chunk_max for r in ratios) for ratios in chunk_ratios
        ],
    }
