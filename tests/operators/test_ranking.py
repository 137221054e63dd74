import pytest
from pyspark.sql import functions as F

from beatlake.operators.ranking import (
    SMALL_TOP_N_THRESHOLD,
    most_frequent,
    top_n_per_group,
)
from tests.support.rows import make_df


@pytest.mark.parametrize("count", [3, SMALL_TOP_N_THRESHOLD + 1, 1001])
def test_returns_top_n_rows_per_group(spark, count):
    df = spark.range(3000, numPartitions=5).select(
        F.when(F.col("id") < 2, 0).alias("key"), "id"
    )
    ranked_df = top_n_per_group(df, ["key"], [F.desc("id")], count)
    large_group = {(None, 3000 - rank, rank) for rank in range(1, count + 1)}
    assert set(ranked_df.collect()) == {(0, 1, 1), (0, 0, 2), *large_group}


def test_most_frequent_ignores_nulls_and_breaks_ties_by_smallest_value(spark):
    counts_df = make_df(
        spark, "type string, records bigint", [(None, 9), ("b", 2), ("a", 2), ("", 1)]
    )
    assert counts_df.agg(most_frequent("type")).first()[0] == "a"
