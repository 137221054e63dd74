"""Approximate address statistics using sketches whose size is bounded at any cardinality."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from beatlake.functions.dates import month_start
from beatlake.functions.values import row_count
from beatlake.operators.ranking import merge_group

# 2^14 registers give a standard error of 0.8% in at most 16 KB.
DISTINCT_SKETCH_BITS = 14

# At this capacity, the frequent-items sketch has a count error below 0.03% of its input rows.
MAX_TRACKED_ADDRESSES = 10_000


def build_monthly_sketches(df: DataFrame) -> DataFrame:
    """Compute a row count and HyperLogLog sketch of non-null addresses per city and month."""
    # Hash first so that empty strings are counted; the sketch would otherwise ignore them.
    sketch = F.hll_sketch_agg(F.xxhash64("address"), DISTINCT_SKETCH_BITS)
    return (
        df.dropna(subset=["address"])
        .groupBy("city", month_start("timestamp").alias("trunc_to_mon"))
        .agg(row_count(), sketch.alias("sketch"))
    )


def estimate_distinct_addresses(sketches: DataFrame) -> DataFrame:
    """Merge monthly sketches into distinct estimates per city, yearly and overall (null ``yr``)."""
    return (
        sketches.withColumn("yr", F.year("trunc_to_mon"))
        .groupingSets([["city", "yr"], ["city"]], "city", "yr")
        .agg(
            F.sum("records").alias("records"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("addresses"),
        )
    )


def estimate_frequent_addresses(df: DataFrame, min_share: float = 0.0015) -> DataFrame:
    """Return addresses whose estimated count is at least ``min_share`` of their city's rows.

    Only sketches are shuffled, never raw addresses. They are merged in two stages so that no
    single task receives them all.
    """
    top_k = min(int(2 / min_share), MAX_TRACKED_ADDRESSES)
    partial_sketch = F.expr(
        f"approx_top_k_accumulate(address, {MAX_TRACKED_ADDRESSES})"
    )
    merged_sketch = F.expr(f"approx_top_k_combine(sketch, {MAX_TRACKED_ADDRESSES})")
    top_addresses = F.expr(f"approx_top_k_estimate(sketch, {top_k})")
    return (
        df.dropna(subset=["address"])
        .withColumn("merge_group", merge_group())
        .groupBy("city", "merge_group")
        .agg(row_count(), partial_sketch.alias("sketch"))
        .groupBy("city")
        .agg(F.sum("records").alias("city_rows"), merged_sketch.alias("sketch"))
        .select(
            "city", F.inline(top_addresses).alias("address", "records"), "city_rows"
        )
        .filter(F.col("records") >= F.col("city_rows") * min_share)
    )
