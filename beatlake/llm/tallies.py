"""Compute corpus-wide n-gram aggregates and join them back to each word position.

This is a group-by joined back to its input, for inputs with one or more keys per word. Exploded to
rows, those would be many times the size of the text. Instead, the corpus is stored as *blocks* of
a few thousand texts, and each block sends its distinct keys, packed into arrays, to
range-partitioned *buckets*. Replies preserve request order, so keys are shuffled only once.

Keys are pre-aggregated within each block, so even a hot key is sent only once per block. If that
is still too much for one task, *pools* of blocks add an intermediate aggregation step.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from beatlake.llm.arrays import (
    to_binary_array,
    to_list_array,
    from_binary_array,
    run_offsets,
    compress_ints,
    decompress_ints,
)
from beatlake.llm.corpus import (
    SLICE_BYTES,
    Columns,
    arrow_schema,
    to_record_batch,
    map_slices,
)
from beatlake.llm.words import TokenizedTexts, split_words
from beatlake.operators.frames import union_all
from beatlake.storage.scratch import Workspace

REQUESTS_SCHEMA = "bucket long, sender long, keys binary, values binary"
# A reply stores each total XORed with the value that was sent. These deltas are mostly zero or
# small, so each takes one byte, and ESCAPE means the delta is the next entry in ``large``.
REPLIES_SCHEMA = "bucket long, sender long, small binary, large binary"
ESCAPE = 255


@dataclass(frozen=True)
class PartitionConfig:
    """Partition sizing options. They do not affect the results."""

    block_bytes: int = SLICE_BYTES
    bucket_keys: int = 500_000
    # Maximum number of blocks that send directly to one bucket: about a terabyte of text.
    pool_blocks: int = 250_000
    # Keys are shuffled in waves of this many per corpus word, to limit shuffle file size.
    wave_keys_per_word: float = 1.0


@dataclass(frozen=True)
class Block:
    """A batch of tokenized texts and the other columns of their rows."""

    rows: pa.RecordBatch
    words: TokenizedTexts


@dataclass(frozen=True)
class KeyTotals:
    """A block's distinct ``keys``, ascending, with their corpus-wide ``totals``.

    ``places`` is the inverse index: it maps each of the block's input keys to its ``keys`` entry.
    """

    keys: np.ndarray
    totals: np.ndarray
    places: np.ndarray


KeyValueExtractor = Callable[[Block], tuple[np.ndarray, np.ndarray]]


class WordBlocks:
    """The normalized, tokenized ``text`` column, stored in blocks with all other columns."""

    def __init__(
        self,
        workspace: Workspace,
        rows: DataFrame,
        normalize: Callable[[pa.Array], pa.Array],
        sizing: PartitionConfig = PartitionConfig(),
    ):
        def encode_block(batch: pa.RecordBatch) -> Columns:
            words = split_words(normalize(batch["text"]))
            return {
                "rows": to_list_array(
                    batch.drop_columns("text").to_struct_array(), [0, len(batch)]
                ),
                "vocabulary": [zstandard.compress(b" ".join(words.vocabulary), 1)],
                "codes": [compress_ints(words.codes)],
                "lengths": [words.lengths],
            }

        schema = (
            f"rows array<{rows.drop('text').schema.simpleString()}>, "
            "vocabulary binary, codes binary, lengths array<long>"
        )
        blocks = map_slices(rows, encode_block, schema, sizing.block_bytes)
        # Materialize the blocks so their contents and ids stay stable under recomputation.
        blocks_with_ids = blocks.withColumn("sender", F.monotonically_increasing_id())
        self._stored = workspace.store(blocks_with_ids, "blocks")
        word_count = F.aggregate(
            "lengths", F.lit(0).cast("long"), lambda acc, x: acc + x
        )
        self._count, self._words = self._stored.agg(
            F.count("*"), F.sum(word_count)
        ).first()
        self._workspace = workspace
        self._sizing = sizing

    def rows(self) -> DataFrame:
        """Return the input rows with ``n_words`` in place of the text."""
        exploded = self._stored.select(F.inline(F.arrays_zip("rows", "lengths")))
        return exploded.select("rows.*", F.col("lengths").alias("n_words"))

    def tally(
        self,
        extractor: KeyValueExtractor,
        combine: np.ufunc,
        finalize: Callable[[Block, KeyTotals], Columns],
        schema: str,
        keys_per_word: int = 1,
    ) -> DataFrame:
        """Aggregate values by key across all blocks, then process each block with its totals.

        ``extractor`` returns a block's keys, which are uniformly distributed uint64 hashes, and an
        int64 value for each. ``combine`` is ``np.add`` or ``np.minimum``. ``finalize`` builds the
        output rows.
        """
        num_waves = math.ceil(keys_per_word / self._sizing.wave_keys_per_word)
        num_buckets = (
            self._words or 0
        ) * keys_per_word // self._sizing.bucket_keys + num_waves
        num_pools = math.ceil(self._count / self._sizing.pool_blocks)
        replies = []
        for wave in range(num_waves):
            requests = _build_requests(
                self._stored, extractor, combine, num_buckets, wave, num_waves
            )
            wave_replies = (
                _aggregate_pooled(requests, combine, num_pools)
                if num_pools > 1
                else _aggregate_direct(requests, combine)
            )
            replies.append(self._workspace.store(wave_replies, "replies"))
        output_schema = arrow_schema(schema)

        def finalize_block(
            encoded_block: pa.Table, block_replies: pa.Table
        ) -> pa.Table:
            block = _decode_block(encoded_block, 0)
            keys, values = extractor(block)
            keys, indices = np.unique(keys, return_inverse=True)
            totals = _decode_totals(
                block_replies.sort_by("bucket"), indices, values, combine
            )
            return pa.table(
                to_record_batch(
                    finalize(block, KeyTotals(keys, totals, indices)), output_schema
                )
            )

        by_block = self._stored.groupBy("sender").cogroup(
            union_all(replies).groupBy("sender")
        )
        return by_block.applyInArrow(finalize_block, schema)


def _decode_block(blocks: pa.Table | pa.RecordBatch, row_index: int) -> Block:
    words = TokenizedTexts(
        zstandard.decompress(blocks["vocabulary"][row_index].as_py()).split(),
        decompress_ints(blocks["codes"][row_index].as_py(), np.int32),
        blocks["lengths"][row_index].values.to_numpy(),
    )
    return Block(
        pa.RecordBatch.from_struct_array(blocks["rows"][row_index].values), words
    )


def _reduce_by_key(
    keys: np.ndarray, values: np.ndarray, combine: np.ufunc
) -> tuple[np.ndarray, ...]:
    order = np.argsort(keys)
    group_starts = run_offsets(keys[order])[:-1]
    return keys[order[group_starts]], combine.reduceat(values[order], group_starts)


def _build_requests(
    blocks: DataFrame,
    extractor: KeyValueExtractor,
    combine: np.ufunc,
    num_buckets: int,
    wave: int,
    num_waves: int,
) -> DataFrame:
    schema = arrow_schema(REQUESTS_SCHEMA)

    def get_bucket_ids(keys: np.ndarray) -> np.ndarray:
        return ((keys >> np.uint64(32)) * np.uint64(num_buckets) >> np.uint64(32)).view(
            np.int64
        )

    def generate_requests(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_index, sender in enumerate(batch["sender"].to_pylist()):
                keys, values = extractor(_decode_block(batch, row_index))
                wave_indices = np.flatnonzero(get_bucket_ids(keys) % num_waves == wave)
                keys, values = _reduce_by_key(
                    keys[wave_indices], values[wave_indices], combine
                )
                offsets = run_offsets(get_bucket_ids(keys))
                messages = {
                    "bucket": get_bucket_ids(keys[offsets[:-1]]),
                    "sender": np.full(len(offsets) - 1, sender),
                    "keys": to_binary_array(keys, offsets),
                    "values": to_binary_array(values, offsets),
                }
                yield to_record_batch(messages, schema)

    return blocks.mapInArrow(generate_requests, REQUESTS_SCHEMA)


def _reduce_by_index(
    indices: np.ndarray, values: np.ndarray, combine: np.ufunc
) -> np.ndarray:
    identity = values.max(initial=0) if combine.identity is None else combine.identity
    totals = np.full(indices.max(initial=-1) + 1, identity, np.int64)
    combine.at(totals, indices, values)
    return totals


def _encode_reply(requests: pa.Table, totals: np.ndarray) -> pa.Table:
    values, offsets = from_binary_array(requests["values"], np.int64)
    deltas = (totals ^ values).view(np.uint64)
    small = np.minimum(deltas, ESCAPE).astype(np.uint8)
    escaped = np.flatnonzero(small == ESCAPE)
    reply = requests.select(["bucket", "sender"]).append_column(
        "small", to_binary_array(small, offsets)
    )
    return reply.append_column(
        "large", to_binary_array(deltas[escaped], escaped.searchsorted(offsets))
    )


def _decode_totals(
    replies: pa.Table, indices: np.ndarray, values: np.ndarray, combine: np.ufunc
) -> np.ndarray:
    """Decode the total for each distinct key, given the sender's key indices and values."""
    deltas = from_binary_array(replies["small"], np.uint8)[0].astype(np.int64)
    deltas[deltas == ESCAPE] = from_binary_array(replies["large"], np.int64)[0]
    return deltas ^ _reduce_by_index(indices, values, combine)


def _aggregate_direct(requests: DataFrame, combine: np.ufunc) -> DataFrame:
    def aggregate_bucket(bucket_requests: pa.Table) -> pa.Table:
        indices, _ = pd.factorize(
            from_binary_array(bucket_requests["keys"], np.uint64)[0]
        )
        values, _ = from_binary_array(bucket_requests["values"], np.int64)
        return _encode_reply(
            bucket_requests, _reduce_by_index(indices, values, combine)[indices]
        )

    return requests.groupBy("bucket").applyInArrow(aggregate_bucket, REPLIES_SCHEMA)


def _aggregate_pooled(
    requests: DataFrame, combine: np.ufunc, num_pools: int
) -> DataFrame:
    """Aggregate within each pool, then across pools, and fan the totals back out to the blocks."""

    def merge_requests(pool_requests: pa.Table) -> pa.Table:
        keys, _ = from_binary_array(pool_requests["keys"], np.uint64)
        keys, values = _reduce_by_key(
            keys, from_binary_array(pool_requests["values"], np.int64)[0], combine
        )
        message = {"keys": [keys.tobytes()], "values": [values.tobytes()]}
        return pa.table(
            {
                "bucket": pool_requests["bucket"][:1],
                "sender": pool_requests["pool"][:1],
                **message,
            }
        )

    def fan_out_reply(pool_requests: pa.Table, pool_reply: pa.Table) -> pa.Table:
        _, indices = np.unique(
            from_binary_array(pool_requests["keys"], np.uint64)[0], return_inverse=True
        )
        values, _ = from_binary_array(pool_requests["values"], np.int64)
        return _encode_reply(
            pool_requests, _decode_totals(pool_reply, indices, values, combine)[indices]
        )

    pool_id = F.pmod(F.xxhash64("sender"), F.lit(num_pools))
    by_pool = requests.withColumn("pool", pool_id).groupBy("bucket", "pool")
    replies = _aggregate_direct(
        by_pool.applyInArrow(merge_requests, REQUESTS_SCHEMA), combine
    )
    return by_pool.cogroup(replies.groupBy("bucket", "sender")).applyInArrow(
        fan_out_reply, REPLIES_SCHEMA
    )
