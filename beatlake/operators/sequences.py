"""Ordered window functions that handle data skew.

A window sends all rows of a key to one task. That is the fastest plan for unskewed keys, so they
use it as is. A skewed key is range-partitioned instead: each range is windowed separately, and
values that cross range boundaries come from a summary table with one row per range.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from beatlake.storage.scratch import materialize

# Row count at which a key is treated as skewed and split across tasks.
SKEW_THRESHOLD = 1_000_000

# Expected number of sampled rows for a key that is exactly at the skew threshold.
SAMPLES_PER_SKEW_THRESHOLD = 200


def crowded_keys(
    df: DataFrame, keys: Sequence[str], crowd: int = SKEW_THRESHOLD
) -> DataFrame | None:
    """Return the skewed keys, with roughly ``crowd`` rows or more, or ``None`` if there are none.

    Counts are estimated from a sample of the key columns. They affect the plan, never the result.
    """
    fraction = min(1.0, SAMPLES_PER_SKEW_THRESHOLD / crowd)
    sample_counts = df.select(*keys).sample(fraction, seed=0).groupBy(*keys).count()
    skewed_keys = sample_counts.filter(F.col("count") >= crowd * fraction).drop("count")
    return None if skewed_keys.isEmpty() else materialize(skewed_keys, "crowded-keys")


def with_sequence_columns(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    skewed_keys: DataFrame | None = None,
    weight: str | None = None,
) -> DataFrame:
    """Add lag, lead and sum columns per key. ``order_by`` must have no ties within a key.

    Adds ``previous`` and ``following`` (the adjacent rows as structs, null at either end),
    ``running`` (the cumulative weight, including the row) and ``total`` (the key's total weight).
    Each row has weight 1 unless a ``weight`` column is given. Spark prunes any unused columns.
    ``skewed_keys`` comes from :func:`crowded_keys`.
    """
    payload_cols = [column for column in df.columns if column not in (*keys, *order_by)]
    row_struct = F.struct(*order_by, *payload_cols)
    size = F.col(weight) if weight else F.lit(1)
    if skewed_keys is None:
        return _with_window_columns(df, keys, order_by, row_struct, size)

    unskewed_result = _with_window_columns(
        df.join(skewed_keys, list(keys), "left_anti"), keys, order_by, row_struct, size
    )
    # Range boundaries are sampled, so materialise to give both uses below the same ranges.
    partitioned_df = materialize(
        df.join(skewed_keys, list(keys), "left_semi")
        .repartitionByRange(*keys, *order_by)
        .withColumn("range_no", F.spark_partition_id()),
        "key-ranges",
    )
    range_keys = [*keys, "range_no"]
    skewed_result = (
        _with_window_columns(partitioned_df, range_keys, order_by, row_struct, size)
        .join(
            _compute_range_context(partitioned_df, keys, row_struct, size), range_keys
        )
        .select(
            *df.columns,
            F.coalesce("previous", "before_range").alias("previous"),
            F.coalesce("following", "after_range").alias("following"),
            (F.col("running") + F.col("weight_before")).alias("running"),
            F.col("key_weight").alias("total"),
        )
    )
    return unskewed_result.unionByName(skewed_result)


def _with_window_columns(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    row_struct: Column,
    size: Column,
) -> DataFrame:
    window = Window.partitionBy(*keys).orderBy(*order_by)
    cumulative_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    unbounded_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return df.withColumns(
        {
            "previous": F.lag(row_struct).over(window),
            "following": F.lead(row_struct).over(window),
            "running": F.sum(size).over(cumulative_window),
            "total": F.sum(size).over(unbounded_window),
        }
    )


def _compute_range_context(
    partitioned_df: DataFrame, keys: Sequence[str], row_struct: Column, size: Column
) -> DataFrame:
    """Return each range's adjacent rows, the cumulative weight before it and its key's total weight."""
    range_stats = partitioned_df.groupBy(*keys, "range_no").agg(
        F.min(row_struct).alias("head"),
        F.max(row_struct).alias("tail"),
        F.sum(size).alias("size"),
    )
    return _with_window_columns(
        range_stats, keys, ["range_no"], F.struct("head", "tail"), F.col("size")
    ).select(
        *keys,
        "range_no",
        F.col("previous.tail").alias("before_range"),
        F.col("following.head").alias("after_range"),
        (F.col("running") - F.col("size")).alias("weight_before"),
        F.col("total").alias("key_weight"),
    )
