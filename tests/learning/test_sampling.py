import pytest

from beatlake.learning.queries import sample_per_city_year
from beatlake.learning.sampling import sample_per_group, with_sampling_key


def test_selects_lowest_sampling_keys_regardless_of_partitioning(spark):
    df = spark.range(5000).selectExpr("IF(id < 7, 'small', NULL) AS key", "id")
    sorted_rows = sorted(
        with_sampling_key(df, seed=1).collect(), key=lambda row: row.lot
    )
    large_group_sample = [
        (None, row.id, 49.93) for row in sorted_rows if row.key is None
    ][:100]
    expected = {*large_group_sample, *(("small", row_id, 1.0) for row_id in range(7))}

    def collect_sample(df, seed):
        return set(
            sample_per_group(with_sampling_key(df, seed), ["key"], size=100).collect()
        )

    assert collect_sample(df.repartition(3), seed=1) == expected
    assert len(collect_sample(df, seed=2) & set(large_group_sample)) < 15
