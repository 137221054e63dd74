"""Pack documents into training sequences of multiple context lengths (tiers).

Each document is assigned to the smallest tier that fits it. Documents that exceed the largest tier
are split into full windows and a remainder. Tiers are packed from largest to smallest with best-fit
bin packing, and gaps are filled from the smaller tiers. Each tier's windows are then grouped into
training steps, so that all ranks in a step get the same number of tokens and a similar attention
cost (based on Yao et al., "Hierarchical balance packing", 2025).

A single shuffle hash-partitions the documents into shards, which also mixes the sources. Each shard
is tokenised and packed independently, leaving at most one partially filled window. To avoid skew,
heavily duplicated rows are collapsed into bundles with a copy count and salted across shards.
"""

import math
from bisect import bisect_left, insort
from collections import deque
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import chain, count, groupby, repeat
from operator import itemgetter
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from beatlake.llm.corpus import ROW_BYTES, arrow_schema, doc_id, whole_text
from beatlake.llm.vocabularies import ID_TYPE, encoder_factory
from beatlake.storage.scratch import materialize

PIECES_SCHEMA = (
    "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, "
    "tier int, step_id long, rank int, ids binary"
)
BUNDLES_PER_SHARD = 16

# A contiguous slice of a document's tokens: (length, document index, start offset).
Piece = tuple[int, int, int]
Window = list[Piece]
Document = tuple[int | None, np.ndarray]


@dataclass(frozen=True)
class PackingConfig:
    """End-of-document token id, context lengths, data-parallel rank count and shard size."""

    end_id: int
    tiers: tuple[int, ...] = (256, 512, 1024, 2048)
    ranks: int = 8
    shard_bytes: int = 4 << 20

    def __post_init__(self):
        if min(self.tiers) < 1 or any(max(self.tiers) % tier for tier in self.tiers):
            raise ValueError(
                "every tier must divide the longest, so that steps are of one size"
            )


def pack_documents(
    docs: DataFrame, tokenizer_path: Path | str, config: PackingConfig
) -> DataFrame:
    """Tokenise and pack the documents, returning one row per piece.

    A piece holds ``length`` of its document's ``doc_tokens`` tokens, beginning at ``start`` and
    stored in ``ids`` as little-endian uint32. It is placed at ``offset`` in sequence
    ``sequence_id``, which has context length ``tier`` and is assigned to ``rank`` in training step
    ``step_id``. Every token belongs to exactly one piece, and sequences have no gaps. Sequence and
    step ids are unique but not consecutive. The last step of each tier in a shard may be partial.

    Null or empty text yields only the end-of-document token, and duplicate rows are each packed.
    The result is independent of input order and partitioning.
    """
    make_encoder = encoder_factory(tokenizer_path)
    texts = assign_shards(docs, config.shard_bytes)
    sorted_df = texts.repartition("shard").sortWithinPartitions(
        "shard", "lot", "doc_id"
    )
    schema = arrow_schema(PIECES_SCHEMA)

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
        encoder, end_token = None, np.array([config.end_id], ID_TYPE)
        for shard, shard_rows in groupby(rows, itemgetter(0)):
            encoder = encoder or make_encoder()
            documents = chain.from_iterable(
                repeat(
                    (document_id, np.concatenate([encoder(text), end_token])), copies
                )
                for _, document_id, text, copies in shard_rows
            )
            sequence_ids = count(shard << 32)
            step_ids = count(shard << 32)
            for doc_batch in _split_into_batches(documents, 2 * config.shard_bytes):
                pieces = _generate_piece_rows(doc_batch, config, sequence_ids, step_ids)
                yield pa.record_batch(list(zip(*pieces)), schema=schema)

    return sorted_df.select("shard", "doc_id", "text", "copies").mapInArrow(
        pack_partition, PIECES_SCHEMA
    )


def assign_shards(docs: DataFrame, shard_bytes: int) -> DataFrame:
    """Assign documents to shards by hash, salting skewed document ids.

    Returns ``doc_id``, ``text``, ``copies``, ``shard`` and ``lot``, the hash that determines the
    shard and the sort order within it.
    """
    row_bytes = F.coalesce(F.octet_length("text"), F.lit(0)) + ROW_BYTES
    id_stats = docs.groupBy(doc_id()).agg(
        F.count("*").alias("rows"), F.sum(row_bytes).alias("bytes")
    )
    is_skewed = (F.col("rows") > 1) & (F.col("bytes") > shard_bytes)
    total_bytes, n_skewed_ids = id_stats.agg(
        F.sum("bytes"), F.count_if(is_skewed)
    ).first()

    texts = docs.select(doc_id(), whole_text().alias("text"))
    texts = texts.withColumns({"copies": F.lit(1), "lot": F.xxhash64("doc_id", "text")})
    if n_skewed_ids:
        skewed_ids = materialize(
            id_stats.filter(is_skewed).selectExpr("doc_id AS crowded"), "crowds"
        )
        join_condition = F.col("doc_id").eqNullSafe(F.col("crowded"))
        bundle_size = F.ceil(shard_bytes / BUNDLES_PER_SHARD / row_bytes)
        bundles = _bundle_duplicates(
            texts.join(skewed_ids, join_condition, "left_semi"), bundle_size
        )
        texts = texts.join(skewed_ids, join_condition, "left_anti").unionByName(bundles)
    return texts.withColumn(
        "shard", F.pmod("lot", F.lit(math.ceil((total_bytes or 1) / shard_bytes)))
    )


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Return one row per sequence, with its unpadded ``ids`` and the ``lengths`` of its pieces."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "length", "ids")))
    sequences = pieces.groupBy("sequence_id", "tier", "step_id", "rank").agg(
        parts.alias("parts")
    )
    ids = F.aggregate("parts.ids", F.lit(b""), lambda acc, x: F.concat(acc, x))
    return sequences.withColumns({"lengths": F.col("parts.length"), "ids": ids}).drop(
        "parts"
    )


def plan_windows(
    lengths: Iterable[int], tiers: Iterable[int]
) -> dict[int, list[Window]]:
    """Pack documents of the given lengths and return the windows for each tier."""
    pool = [(length, doc_idx, 0) for doc_idx, length in enumerate(lengths)]
    sizes = sorted(set(tiers), reverse=True)
    plan = {}
    for size, next_size in zip(sizes, [*sizes[1:], 0]):
        full_windows = [
            [(size, doc_idx, offset)]
            for length, doc_idx, start in pool
            for offset in range(start, start + length - size + 1, size)
        ]
        pool = sorted(
            (n % size, doc, start + n - n % size) for n, doc, start in pool if n % size
        )
        split_idx = bisect_left(pool, (next_size + 1,))
        tier_pieces, pool = pool[split_idx:], pool[:split_idx]
        plan[size] = full_windows + _fill_gaps(_pack_best_fit(tier_pieces, size), pool)
    return plan


def plan_steps(
    windows: list[Window], per_rank: int, ranks: int
) -> Iterator[list[list[Window]]]:
    """Group windows of similar attention cost into training steps.

    Windows are assigned in descending order of cost to the least loaded rank with spare capacity.
    """
    sorted_windows = sorted(windows, key=attention_cost, reverse=True)
    for start in range(0, len(sorted_windows), per_rank * ranks):
        step: list[list[Window]] = [[] for _ in range(ranks)]
        open_rank_costs = dict.fromkeys(range(ranks), 0)
        for window in sorted_windows[start : start + per_rank * ranks]:
            rank = min(open_rank_costs, key=open_rank_costs.get)
            step[rank].append(window)
            open_rank_costs[rank] += attention_cost(window)
            if len(step[rank]) == per_rank:
                del open_rank_costs[rank]
        yield step


def attention_cost(window: Window) -> int:
    """Sum the squared piece lengths, since attention is quadratic and confined to each piece."""
    return sum(length * length for length, _, _ in window)


def _bundle_duplicates(texts: DataFrame, bundle_size: Column) -> DataFrame:
    """Collapse duplicates into salted rows that each represent up to ``bundle_size`` copies."""
    counts_df = texts.groupBy("doc_id", "text").count()
    bundle_starts = F.sequence(F.lit(0), F.col("count") - 1, bundle_size)
    return counts_df.withColumn("first", F.explode(bundle_starts)).select(
        "doc_id",
        "text",
        F.least(bundle_size, F.col("count") - F.col("first")).alias("copies"),
        F.xxhash64("doc_id", "text", "first").alias("lot"),
    )


def _pack_best_fit(pieces: list[Piece], size: int) -> deque[tuple[int, Window]]:
    """Pack sorted pieces with best-fit decreasing; return ``(gap, window)`` pairs sorted by gap."""
    windows: list[tuple[int, Window]] = []
    for piece in reversed(pieces):
        idx = bisect_left(windows, (piece[0],))
        gap, window = windows.pop(idx) if idx < len(windows) else (size, [])
        insort(windows, (gap - piece[0], [*window, piece]))
    return deque(windows)


def _fill_gaps(windows: deque[tuple[int, Window]], pool: list[Piece]) -> list[Window]:
    """Fill each gap with the longest pieces that fit, then with the tail of the longest piece.

    Pieces are removed from the sorted pool or, once it is empty, from the least filled window.
    """
    packed, donor_window = [], []
    while windows:
        gap, window = windows.popleft()
        while gap and (pool or donor_window or windows):
            if not pool and not donor_window:
                donor_window = sorted(windows.pop()[1])
            source = pool or donor_window
            length, doc_idx, start = source.pop(bisect_left(source, (gap + 1,)) - 1)
            fill_length = min(length, gap)
            if fill_length < length:
                insort(source, (length - fill_length, doc_idx, start))
            window.append((fill_length, doc_idx, start + length - fill_length))
            gap -= fill_length
        packed.append(window)
    return [*packed, donor_window] if donor_window else packed


def _split_into_batches(
    documents: Iterable[Document], max_tokens: int
) -> Iterator[list[Document]]:
    """Batch documents by a soft token limit. A shard is only split if it has very large texts."""
    batch, n_tokens = [], 0
    for document in documents:
        if n_tokens >= max_tokens:
            yield batch
            batch, n_tokens = [], 0
        batch.append(document)
        n_tokens += len(document[1]) + ROW_BYTES
    yield batch


def _generate_piece_rows(
    batch: list[Document],
    config: PackingConfig,
    sequence_ids: Iterator[int],
    step_ids: Iterator[int],
) -> Iterator[tuple]:
    for tier, windows in plan_windows(
        (len(ids) for _, ids in batch), config.tiers
    ).items():
        steps = plan_steps(windows, max(config.tiers) // tier, config.ranks)
        for step, step_id in zip(steps, step_ids):
            assignments = [
                (rank, window)
                for rank, assigned in enumerate(step)
                for window in assigned
            ]
            for (rank, window), sequence_id in zip(assignments, sequence_ids):
                offset = 0
                for length, doc_idx, start in window:
                    document_id, ids = batch[doc_idx]
                    placement = (sequence_id, offset, tier, step_id, rank)
                    yield document_id, start, length, len(ids), *placement, ids[start:][
                        :length
                    ].tobytes()
                    offset += length
