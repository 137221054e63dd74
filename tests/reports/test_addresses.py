"""Compare sketch estimates with exact counts at a cardinality far above sketch capacity."""

import pytest
from pyspark.sql import functions as F

from beatlake.reports import addresses

ROW_COUNT = 300_000


@pytest.fixture
def rows(spark):
    """Return rows split equally between empty, skewed and unique addresses."""
    return spark.range(ROW_COUNT, numPartitions=6).selectExpr(
        "'Arvenport' AS city",
        "make_timestamp_ntz(2015 + int(id % 2), 1 + int(id % 11), 1, 0, 0, 0) AS timestamp",
        f"elt(1 + int(id % 3), '', 'BUSY ' || {ROW_COUNT} DIV (id + 1), 'QUIET ' || id) AS address",
    )


def test_merged_monthly_sketches_are_within_five_percent(rows):
    estimates = addresses.estimate_distinct_addresses(
        addresses.build_monthly_sketches(rows)
    ).collect()
    exact_df = rows.rollup(F.year("timestamp")).agg(
        F.count("*"), F.count_distinct("address")
    )
    assert {row.yr: (row.records, row.addresses) for row in estimates} == {
        year: (record_count, pytest.approx(distinct_count, rel=0.05))
        for year, record_count, distinct_count in exact_df.collect()
    }


def test_finds_all_frequent_addresses_with_counts_within_tolerance(rows):
    exact_counts = dict(
        rows.groupBy("address")
        .count()
        .filter(F.col("count") >= ROW_COUNT / 1000)
        .collect()
    )
    estimates = addresses.estimate_frequent_addresses(rows).collect()
    required = {
        address for address, count in exact_counts.items() if count >= ROW_COUNT / 500
    }
    assert len(required) > 10
    assert required <= {row.address for row in estimates} <= set(exact_counts)
    for row in estimates:
        assert row.city_rows == ROW_COUNT
        assert row.records == pytest.approx(
            exact_counts[row.address], abs=ROW_COUNT / 1000
        )
