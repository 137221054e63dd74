"""Deduplicate lines, paragraphs and passages across a corpus.

Each unit (a line or paragraph) is normalised and hashed. Units are grouped by hash across the
corpus, and all but the earliest occurrence are removed. Short units can repeat by chance, so they
are removed only when frequent enough to be boilerplate. A passage pasted into the middle of a line
changes that line's hash, so long word n-grams are deduplicated as well.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from beatlake.llm.arrays import HASH_MULTIPLIER, merge_windows
from beatlake.llm.corpus import (
    ROW_KEY_FIELD,
    Columns,
    map_slices,
    row_key,
    sliced_udf,
    whole_text,
)
from beatlake.llm.groups import salted_join
from beatlake.llm.tallies import Block, PartitionConfig, KeyTotals, WordBlocks
from beatlake.llm.words import hash_spans
from beatlake.storage.scratch import Workspace

# Each pattern matches one unit, including its trailing line breaks.
UNIT_PATTERNS = {
    "line": re.compile(r"[^\n]+\n?"),
    "paragraph": re.compile(r"(?m)(?:^[^\S\n]*\S[^\n]*\n?)+(?:[^\S\n]*\n)*"),
}
WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")
MAX_RANK = np.iinfo(np.int64).max
# Each passage key carries an id, which is larger than a count, so process fewer keys at a time.
DEFAULT_PARTITION_CONFIG = PartitionConfig(wave_keys_per_word=0.5)
CUTS_SCHEMA = f"{ROW_KEY_FIELD}, start int, end int, in_words boolean"
DEDUPLICATED_TEXT_SCHEMA = "text string, removed array<struct<start int, end int>>"


@dataclass(frozen=True)
class RepeatRules:
    """Rules for detecting duplicates and choosing which occurrence to keep."""

    unit: str = "line"
    # Units with at least this many words are always deduplicated; shorter ones only if they are
    # boilerplate. Set to 1 to deduplicate all units.
    min_unit_words: int = 20
    # Word n-gram length for matching passages at any position. None disables passage matching.
    passage_words: int | None = 50
    # Integer column that orders the documents, such as a crawl sequence number.
    rank: str = "doc_id"
    # Minimum corpus-wide count for boilerplate, such as a notice or footer. All occurrences count,
    # including the first and repeats within a single text.
    min_boilerplate_copies: int = 50
    # Shorter units, such as headings and closing braces, are also common in original text.
    min_boilerplate_words: int = 3


def remove_repeats(
    docs: DataFrame,
    rules: RepeatRules = RepeatRules(),
    sizing: PartitionConfig = DEFAULT_PARTITION_CONFIG,
) -> DataFrame:
    """Remove duplicate spans from ``text``, preserving all rows and columns of ``docs``.

    Adds or replaces a ``removed`` column that lists each span's ``start`` and ``end`` (exclusive)
    as code point offsets into the original text. Spans are sorted and never overlap or touch. Lines
    and paragraphs are removed with their trailing line breaks. Matching ignores differences in case
    and spacing.

    The earliest occurrence is chosen by ascending ``rules.rank`` (nulls last), then by position in
    the text. Rows with the same rank are treated as versions of one document and are not
    deduplicated against each other. Text without duplicates, including null, is unchanged; fully
    duplicated text becomes empty. Lines and paragraphs use 128-bit hashes, passages 64-bit hashes.
    """
    texts = docs.select(row_key(rules.rank), whole_text().alias("text"))
    with Workspace(docs.sparkSession, "repeats") as workspace:
        spans = _find_repeated_units(workspace, texts, rules)
        if rules.passage_words:
            blocks = WordBlocks(workspace, texts, pc.utf8_lower, sizing)
            hash_passages = partial(_hash_and_rank_passages, width=rules.passage_words)
            find_duplicates = partial(
                _find_repeated_passages, width=rules.passage_words
            )
            spans = spans.unionByName(
                blocks.tally(hash_passages, np.minimum, find_duplicates, CUTS_SCHEMA)
            )
        span_set = F.collect_set(F.struct("start", "end", "in_words")).alias("cuts")
        spans = workspace.keep(spans.groupBy("row_key").agg(span_set), "cuts")

    df = docs.drop("removed").select(row_key(rules.rank), F.struct("*").alias("row"))
    df = df.join(spans, "row_key", "left")
    affected_text = whole_text(F.when(F.col("cuts").isNotNull(), F.col("row.text")))
    df = df.withColumn(
        "rest",
        sliced_udf(_remove_spans, DEDUPLICATED_TEXT_SCHEMA)(
            affected_text, F.col("cuts")
        ),
    )
    updated_row = F.col("row").withField("text", F.coalesce("rest.text", "row.text"))
    return df.select(updated_row.alias("row"), "rest.removed").select(
        "row.*", "removed"
    )


def _find_repeated_units(
    workspace: Workspace, texts: DataFrame, rules: RepeatRules
) -> DataFrame:
    schema = f"{ROW_KEY_FIELD}, start int, end int, n_words int, digest binary, again_in_text boolean"
    units = map_slices(texts, partial(_extract_units, rules=rules), schema)
    units = workspace.store(units, "units")
    rank = F.coalesce("row_key.doc_id", F.lit(MAX_RANK))
    groups = units.groupBy("digest").agg(
        F.count("*").alias("members"), F.min(rank).alias("first")
    )
    groups = workspace.store(groups.filter(F.col("members") > 1), "groups")
    occurrences = salted_join(
        units, groups, "digest", spread_by=F.struct("row_key", "start")
    )
    is_duplicate = (rank > F.col("first")) | F.col("again_in_text")
    is_long = F.col("n_words") >= rules.min_unit_words
    is_frequent = F.col("members") >= rules.min_boilerplate_copies
    is_boilerplate = is_frequent & (F.col("n_words") >= rules.min_boilerplate_words)
    duplicates = occurrences.filter(is_duplicate & (is_long | is_boilerplate))
    return duplicates.select("row_key", "start", "end", F.lit(False).alias("in_words"))


def _extract_units(batch: pa.RecordBatch, rules: RepeatRules) -> Columns:
    def iter_units() -> Iterator[tuple[int, int, int, int, bytes]]:
        for row_idx, text in enumerate(batch["text"].to_pylist()):
            for unit in UNIT_PATTERNS[rules.unit].finditer(text):
                words = unit[0].lower().split()
                if words:
                    digest = xxhash.xxh3_128_digest(" ".join(words).encode())
                    yield row_idx, *unit.span(), len(words), digest

    units = pd.DataFrame(
        iter_units(), columns=["row", "start", "end", "n_words", "digest"]
    )
    return {
        **units,
        "row_key": batch["row_key"].take(units["row"].to_numpy(np.int64)),
        "again_in_text": units.duplicated(["row", "digest"]),
    }


def _ranks(block: Block) -> np.ndarray:
    return block.rows["row_key"].field("doc_id").fill_null(MAX_RANK).to_numpy()


def _hash_and_rank_passages(block: Block, width: int) -> tuple[np.ndarray, np.ndarray]:
    text_idx, starts = block.words.windows(width)
    return (
        hash_spans(block.words.hashes(), starts, starts + width),
        _ranks(block)[text_idx],
    )


def _find_repeated_passages(block: Block, earliest: KeyTotals, width: int) -> Columns:
    """Return word spans of passages that already appeared in full in this or an earlier document."""
    text_idx, starts = block.words.windows(width)
    codes, unique_keys = pd.factorize(
        (text_idx << 32 | earliest.places).view(np.uint64) * HASH_MULTIPLIER
    )
    first_start = np.full(len(unique_keys), MAX_RANK)
    np.minimum.at(first_start, codes, starts)
    seen_in_text = starts >= first_start[codes] + width
    is_duplicate = seen_in_text | (
        _ranks(block)[text_idx] > earliest.totals[earliest.places]
    )
    span_starts, span_ends = merge_windows(starts[is_duplicate], width)
    span_text_idx = text_idx[np.searchsorted(starts, span_starts)]
    return {
        "row_key": block.rows["row_key"].take(span_text_idx),
        "start": span_starts - block.words.starts[span_text_idx],
        "end": span_ends - block.words.starts[span_text_idx],
        "in_words": np.ones(len(span_text_idx), bool),
    }


def _remove_spans(texts: pa.Array, cuts: pa.Array) -> Columns:
    deduplicated_texts, removed_spans = [], []
    for text, row_spans in zip(texts.to_pylist(), cuts.to_pylist()):
        spans = _merge_spans(text, row_spans or [])
        offsets = [0, *(offset for span in spans for offset in span), len(text)]
        segments = (text[start:end] for start, end in zip(offsets[::2], offsets[1::2]))
        deduplicated_texts.append("".join(segments) if spans else None)
        removed_spans.append(spans)
    return {"text": deduplicated_texts, "removed": removed_spans}


def _merge_spans(text: str, cuts: list[dict]) -> list[tuple[int, int]]:
    """Convert spans to code point offsets and merge overlapping or whitespace-separated ones."""
    word_spans = [(span["start"], span["end"]) for span in cuts if span["in_words"]]
    words = list(WORD_PATTERN.finditer(text)) if word_spans else []
    spans = [(words[start].start(), words[end - 1].end()) for start, end in word_spans]
    spans += [(span["start"], span["end"]) for span in cuts if not span["in_words"]]
    merged: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if merged and not WORD_PATTERN.search(text, merged[-1][1], start):
            start, prev_end = merged.pop()
            end = max(end, prev_end)
        merged.append((start, end))
    return merged
