"""Exact quantiles from value counts.

Spark's exact ``percentile`` holds all values of a group in one task's memory. Pre-aggregating leaves
one row per distinct value, and a cumulative count then gives each value's rank range.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from beatlake.operators.sequences import with_sequence_columns


def rank_values(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    skewed_keys: DataFrame | None = None,
) -> DataFrame:
    """Return cumulative counts per key and value, to aggregate by key with the functions below.

    ``occurrences`` is the value's row count. Null gets a row too, but does not count towards ranks.
    """
    value_counts = df.groupBy(*keys, value_col).agg(
        F.count("*").alias("occurrences"), F.count(value_col).alias("ranks")
    )
    return with_sequence_columns(
        value_counts, keys, [value_col], skewed_keys, weight="ranks"
    )


def percentile(value_col: str, percent: int) -> Column:
    """Return the smallest value with at least ``percent`` percent of the group at or below it."""
    return F.min(
        F.when(F.col("running") * 100 >= F.col("total") * percent, F.col(value_col))
    )


def median(value_col: str) -> Column:
    """Return the median as a double, averaging the two middle values if the count is even."""
    upper_median = F.min(
        F.when(F.col("running") * 2 > F.col("total"), F.col(value_col))
    )
    return (percentile(value_col, 50).cast("double") + upper_median.cast("double")) / 2
