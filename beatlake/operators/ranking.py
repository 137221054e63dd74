"""Top-N rows and the most frequent value per group."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Maximum rows per group that each input partition may shuffle directly to a single task.
SMALL_TOP_N_THRESHOLD = 50
MERGE_GROUPS = 256


def merge_group() -> Column:
    """Return a key that buckets input partitions for a two-stage merge of their partial results."""
    return F.spark_partition_id() % MERGE_GROUPS


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    rank_col: str = "place",
) -> DataFrame:
    """Return the first ``n`` rows per group by ``order_by``, numbered from 1 in ``rank_col``.

    Spark applies the limit per partition before the shuffle, so no task receives an entire group.
    For large ``n`` the partial results still add up, so an intermediate stage reduces them again.
    """

    def take_top_n(
        input_df: DataFrame, partition_by: Sequence[Column | str]
    ) -> DataFrame:
        row_number = F.row_number().over(
            Window.partitionBy(*partition_by).orderBy(*order_by)
        )
        return input_df.withColumn(rank_col, row_number).filter(F.col(rank_col) <= n)

    if n > SMALL_TOP_N_THRESHOLD:
        salted_df = df.withColumn("merge_group", merge_group())
        df = take_top_n(salted_df, [*keys, "merge_group"]).select(df.columns)
    return take_top_n(df, keys)


def most_frequent(value_col: str, count_col: str = "records") -> Column:
    """Return an aggregate for the non-null mode, given rows with one count per value.

    Ties resolve to the smallest value.
    """
    candidate = F.struct((-F.col(count_col)).alias("rarity"), F.col(value_col))
    return F.min(F.when(F.col(value_col).isNotNull(), candidate))[value_col]


def share_of_group(keys: Sequence[str], count_col: str = "records") -> Column:
    """Return each count as a fraction of its group's total, for pre-aggregated rows."""
    return F.col(count_col) / F.sum(count_col).over(Window.partitionBy(*keys))
