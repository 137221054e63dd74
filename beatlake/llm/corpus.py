"""Shared column expressions and helpers for running Python over size-bounded Arrow slices."""

from collections.abc import Callable, Iterator, Mapping
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from beatlake.llm.arrays import run_offsets

# Bytes of text that a task processes at once. A larger document gets its own slice.
SLICE_BYTES = 4 << 20
# Per-row overhead added to the text size, so that slices of empty texts are also bounded.
ROW_BYTES = 64
BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"

ROW_KEY_TYPE = "struct<doc_id long, text_hash long>"
ROW_KEY_FIELD = f"row_key {ROW_KEY_TYPE}"

Columns = Mapping[str, Any]


def use_small_batches(spark: SparkSession) -> None:
    """Limit the session's Arrow batches to about one slice to reduce executor memory usage."""
    spark.conf.set(BATCH_BYTES_CONFIG_KEY, str(SLICE_BYTES * 7 // 8))


def whole_text(text: Column | str = "text") -> Column:
    """Return the text as valid UTF-8, replacing null with an empty string."""
    column = F.col(text) if isinstance(text, str) else text
    return F.coalesce(F.make_valid_utf8(column.cast("string")), F.lit(""))


def doc_id() -> Column:
    """Return the ``doc_id`` column cast to long."""
    return F.col("doc_id").cast("long").alias("doc_id")


def row_key(id_col: str = "doc_id") -> Column:
    """Build a key from the id and text hash to identify rows even with null or duplicate ids."""
    # Cast to the exact stored type so that a join on this key can reuse an earlier shuffle.
    return (
        F.struct(id_col, F.xxhash64(whole_text())).cast(ROW_KEY_TYPE).alias("row_key")
    )


def in_fold(num_folds: int, fold: int) -> Column:
    """Check if the id string's CRC-32 modulo ``num_folds`` is ``fold``; false for null ids."""
    return (
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % num_folds
    ).eqNullSafe(fold)


def arrow_schema(schema: str | StructType) -> pa.Schema:
    """Convert a Spark schema or DDL string to the corresponding Arrow schema."""
    return to_arrow_schema(
        StructType.fromDDL(schema) if isinstance(schema, str) else schema
    )


def to_record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    """Build a record batch from a mapping of column names to lists or arrays."""
    return pa.record_batch([columns[name] for name in schema.names], schema=schema)


def slices(values: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Split a text or binary column into evenly sized slices of up to about ``slice_bytes``."""
    end_offsets = np.cumsum(
        pc.binary_length(values).to_numpy() + ROW_BYTES, dtype=np.int64
    )
    if len(end_offsets):
        num_slices = -(-end_offsets[-1] // slice_bytes)
        row_offsets = run_offsets(
            (end_offsets - 1) * num_slices // end_offsets[-1]
        ).tolist()
        yield from map(slice, row_offsets, row_offsets[1:])


def map_slices(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    schema: str | StructType,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Apply ``func`` to each slice of rows, sizing slices by the ``text`` column."""
    output_schema = arrow_schema(schema)

    def apply_to_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in slices(batch["text"], slice_bytes):
                yield to_record_batch(func(batch[row_slice]), output_schema)

    return df.mapInArrow(apply_to_slices, schema)


def sliced_udf(func: Callable[..., Columns], schema: str) -> Callable[..., Column]:
    """Create an Arrow UDF that applies ``func`` one slice at a time and returns a struct per row.

    The UDF's first argument determines slice sizes and must not be null.
    """
    output_schema = arrow_schema(schema)

    def apply_to_slices(*columns: pa.Array) -> pa.Array:
        results = [
            func(*(column[row_slice] for column in columns))
            for row_slice in slices(columns[0])
        ]
        table = pa.Table.from_batches(
            [to_record_batch(result, output_schema) for result in results],
            output_schema,
        )
        return pa.StructArray.from_arrays(
            [column.combine_chunks() for column in table.columns],
            fields=list(output_schema),
        )

    return F.arrow_udf(apply_to_slices, StructType.fromDDL(schema))
