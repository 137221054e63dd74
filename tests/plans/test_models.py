"""Tests for the year tables and their downstream views, marts and data quality checks."""

from datetime import datetime, timedelta

import pytest

from beatlake.operators import cleaning
from beatlake.plans import models
from beatlake.plans.year_tables import load_years
from beatlake.sources.cities import ARVENPORT, CITIES
from beatlake.storage.files import Folder
from tests.support.rows import column, make_report, reports
from tests.support.stops import stopped_at


def make_cleaned_df(spark, *timestamps):
    df = reports(
        spark,
        ARVENPORT,
        *(make_report(ARVENPORT, ts, arrest=True) for ts in timestamps),
    )
    return cleaning.clean(cleaning.dated(df, ARVENPORT), ARVENPORT)


def test_load_years_is_idempotent_and_preserves_clean_files(spark, lake, warehouse):
    lake.clean(ARVENPORT).overwrite(
        make_cleaned_df(spark, "2016-01-31", "2016-03-01", "2018-01-01")
    )
    for _ in range(2):
        assert load_years(lake, warehouse, CITIES, [2016, 2017]) == [
            "arvenport_2016_part"
        ]
    assert warehouse.names() == {"arvenport_2016_ext", "arvenport_2016_part"}
    assert warehouse.read("arvenport_2016_part").count() == 2
    partitions_df = spark.sql(
        f"SHOW PARTITIONS {warehouse.qualified('arvenport_2016_part')}"
    )
    assert column(partitions_df, "partition") == [
        "trunc_to_mon=2016-01-01",
        "trunc_to_mon=2016-03-01",
    ]

    for name in warehouse.names():
        warehouse.drop_table(name)
    assert lake.clean(ARVENPORT).read().count() == 3


def test_load_years_rejects_partially_written_month(spark, lake, warehouse):
    with stopped_at(Folder, "write_note"):
        lake.clean(ARVENPORT).overwrite(make_cleaned_df(spark, "2016-01-01"))
    with pytest.raises(ValueError, match="half-written: 2016-01"):
        load_years(lake, warehouse, CITIES)


def test_models_use_existing_tables_for_configured_years(spark, lake, warehouse):
    lake.clean(ARVENPORT).overwrite(
        make_cleaned_df(spark, "2016-01-09", "2021-12-31", "2022-01-01")
    )
    load_years(lake, warehouse, CITIES)
    checks_df = models.build_models(warehouse)
    assert column(checks_df, "passed") == [True] * 4
    assert (
        spark.catalog.getTable(warehouse.qualified("stg_corvanth")).tableType == "VIEW"
    )
    assert column(warehouse.read(models.MONTHLY_MART), "records") == [1, 1]
    mart_df = warehouse.read(models.CITY_MART).select("yr", "mon", "arrest_status")
    assert sorted(mart_df.collect()) == [(2016, 1, "arrested"), (2021, 12, "arrested")]


def test_marts_are_limited_to_100_rows_unless_test_run_is_disabled(spark, warehouse):
    df = make_cleaned_df(
        spark, *(datetime(2001, 1, 1) + timedelta(days=40 * x) for x in range(120))
    )
    models.build_models(warehouse, [ARVENPORT], lambda source: df)
    assert [warehouse.read(mart).count() for mart in models.MARTS] == [100, 100]
    models.build_models(warehouse, [ARVENPORT], lambda source: df, test_run=False)
    assert [warehouse.read(mart).count() for mart in models.MARTS] == [120, 120]
