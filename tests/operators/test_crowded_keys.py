"""Verify that the plans for skewed keys return the same results as the default plans."""

import statistics
from random import Random

import pytest

from beatlake.geo.filling import impute_positions
from beatlake.operators.quantiles import median, percentile, rank_values
from beatlake.operators.sequences import crowded_keys, with_sequence_columns
from beatlake.plans.cases import build_version_history
from beatlake.quality.doubles import find_probable_duplicates
from tests.support.comparison import assert_same_rows
from tests.support.rows import column, make_df


@pytest.fixture(autouse=True)
def several_ranges(spark):
    """Disable AQE partition coalescing so that small inputs keep multiple range partitions."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_sequence_columns_are_correct_across_range_partitions(spark):
    keys = ["hot"] * 60 + ["cold"] * 5 + [None] * 3
    rows = [(key, step or None, step % 4) for step, key in enumerate(keys)]
    steps_df = make_df(spark, "key string, step int, size int", rows)
    skewed_keys_df = crowded_keys(steps_df, ["key"], crowd=20)
    assert column(skewed_keys_df, "key") == ["hot"]
    assert crowded_keys(steps_df, ["key"], crowd=100) is None
    assert_same_rows(
        with_sequence_columns(
            steps_df, ["key"], ["step"], skewed_keys_df, weight="size"
        ).collect(),
        with_sequence_columns(steps_df, ["key"], ["step"], weight="size").collect(),
    )


def test_quantiles_are_exact(spark):
    rng = Random(1)
    groups = {
        size: sorted(rng.randrange(40) for _ in range(size)) for size in (1, 2, 7, 200)
    }
    rows = [
        (size, value) for size, values in groups.items() for value in [*values, None]
    ]
    values_df = make_df(spark, "key int, value int", rows)
    ranked_df = rank_values(
        values_df, ["key"], "value", crowded_keys(values_df, ["key"], crowd=100)
    )
    quantiles_df = ranked_df.groupBy("key").agg(
        median("value"), percentile("value", 90)
    )
    assert sorted(quantiles_df.collect()) == [
        (size, statistics.median(values), values[(size * 9 - 1) // 10])
        for size, values in groups.items()
    ]
