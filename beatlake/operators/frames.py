"""Helpers for creating, unioning and repartitioning DataFrames."""

import json
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

# On-disk input size that one task can process in a few seconds.
TASK_BYTES = 16 << 20


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name."""
    return reduce(DataFrame.unionByName, dfs)


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from a few rows of configuration or file metadata.

    The rows are embedded in the plan as a literal. ``createDataFrame`` would start Python workers
    to read them and give the optimiser no size statistics.
    """
    struct_type = StructType.fromDDL(schema)
    rows_json = json.dumps(
        [dict(zip(struct_type.names, row, strict=True)) for row in rows], default=str
    )
    return spark.range(1, numPartitions=1).select(
        F.inline(F.from_json(F.lit(rows_json), ArrayType(struct_type)))
    )


def create_empty_df(spark: SparkSession, schema: str) -> DataFrame:
    """Create an empty DataFrame with the given schema."""
    return create_literal_df(spark, [], schema).limit(0)


def repartition_small_scan(rows: DataFrame) -> DataFrame:
    """Repartition a small scan across all cores before expensive per-row work.

    Spark partitions a scan by size and cannot split a Parquet row group, so the work could end up
    in a single task. A large scan already has enough partitions and is not shuffled.
    """
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    return (
        rows.repartition(parallelism)
        if _estimate_size_bytes(rows) < parallelism * TASK_BYTES
        else rows
    )


def rebalance_by(rows: DataFrame, *partition_cols: str) -> DataFrame:
    """Shuffle by the output partition columns so that tasks don't each write to every partition.

    AQE coalesces small partitions and splits large ones by their runtime size. A small input would
    end up in one task writing hundreds of files sequentially, so it is repartitioned explicitly.
    """
    if _estimate_size_bytes(rows) < TASK_BYTES:
        return rows.repartition(
            rows.sparkSession.sparkContext.defaultParallelism, *partition_cols
        )
    return rows.hint("rebalance", *partition_cols)


def _estimate_size_bytes(rows: DataFrame) -> int:
    """Return the optimiser's size estimate, which is based on file sizes and very large if unknown."""
    return int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
