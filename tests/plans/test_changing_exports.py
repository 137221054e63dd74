"""Successive jobs preserve each other's data and reprocess only what has changed."""

from datetime import datetime
from pathlib import Path

import pytest

from beatlake.plans import full_run, models
from beatlake.plans.compaction import compact
from beatlake.plans.full_run import add_exports, run_all, withdraw_exports
from beatlake.plans.refresh import refresh_mart
from beatlake.plans.restatement import MonthlyCounts
from beatlake.sources.cities import ARVENPORT, CORVANTH
from beatlake.storage.keyed import KeyedTable
from beatlake.storage.months import MonthFolders
from beatlake.storage.warehouse import Warehouse
from beatlake.streaming.ingest import start_ingest
from tests.support.rows import (
    column,
    write_landing_file,
    make_csv_lines,
    make_report,
    reports,
)
from tests.support.stops import stopped_at

ONE_CITY = [ARVENPORT]


def land(lake, name: str, **months_by_case: str) -> str:
    rows = [
        make_report(ARVENPORT, f"{month}-01", id=case_id)
        for case_id, month in months_by_case.items()
    ]
    return write_landing_file(
        lake, ARVENPORT, f"{name}.csv", make_csv_lines(ARVENPORT.fields, *rows)
    )


def sheet(lake, name: str, case_id: int) -> None:
    write_landing_file(
        lake,
        CORVANTH,
        name,
        make_csv_lines(
            CORVANTH.fields, make_report(CORVANTH, "2016-01-01", id=case_id)
        ),
    )


def read_marts(warehouse) -> tuple[list[str], dict[str, int]]:
    monthly_rows = warehouse.read(models.MONTHLY_MART).collect()
    counts = {f"{row.trunc_to_mon:%Y-%m}": row.records for row in monthly_rows}
    assert len(counts) == len(monthly_rows)
    return column(warehouse.read(models.CITY_MART), "id"), counts


def list_data_files(root: Path) -> set[str]:
    return {str(path.relative_to(root)) for path in root.rglob("part-*.parquet")}


def test_new_export_rewrites_only_affected_months_and_years(lake, warehouse, tmp_path):
    land(lake, "log", A="2015-01", B="2016-01", C="2016-02")
    run_all(lake, warehouse, "first", ONE_CITY)
    files_before = list_data_files(tmp_path)
    late_path = land(lake, "late", C="2016-02", D="2016-02")
    with stopped_at(MonthFolders, "_seal"):
        add_exports(lake, warehouse, [late_path], ONE_CITY)
    add_exports(lake, warehouse, [late_path], ONE_CITY)
    assert read_marts(warehouse) == (
        list("ABCD"),
        {"2015-01": 1, "2016-01": 1, "2016-02": 2},
    )

    files_after = list_data_files(tmp_path)
    expected = ("/late/", "yr=2016/zmonth=02", "2016_part", "check_results")
    assert [
        path
        for path in files_before ^ files_after
        if not any(x in path for x in expected)
    ] == []
    run_all(lake, warehouse, "second", ONE_CITY)
    assert [
        path
        for path in files_after ^ list_data_files(tmp_path)
        if "check_results" not in path
    ] == []


def test_corrected_export_produces_same_marts_as_fresh_run(lake, warehouse):
    land(lake, "log", A="2016-01", B="2016-02", C="2017-01")
    land(lake, "other", D="2018-01")
    run_all(lake, warehouse, "first", ONE_CITY)
    land(lake, "log", A="2016-01", B="2016-01")
    run_all(lake, warehouse, "second", ONE_CITY)
    assert read_marts(warehouse) == (list("ABD"), {"2016-01": 2, "2018-01": 1})
    assert list(lake.clean(ARVENPORT).files()) == [(2016, 1), (2018, 1)]
    assert not any(
        "2017" in name for name in warehouse.names() | warehouse.stored_tables()
    )


def test_withdrawn_export_is_excluded_until_added_again(lake, warehouse):
    truncated_path = land(lake, "cut", A="2016-01", B="2016-01", C="2017-01")
    land(lake, "whole", A="2016-01")
    run_all(lake, warehouse, "first", ONE_CITY)
    with stopped_at(full_run, "backfill"):
        withdraw_exports(lake, warehouse, [truncated_path], ONE_CITY)
    withdraw_exports(lake, warehouse, [truncated_path], ONE_CITY)
    assert read_marts(warehouse) == (["A"], {"2016-01": 1})
    run_all(lake, warehouse, "second", ONE_CITY)
    assert (
        lake.read_converted(ARVENPORT).count()
        == lake.read_organized(ARVENPORT).count()
        == 1
    )
    add_exports(lake, warehouse, [truncated_path], ONE_CITY)
    assert read_marts(warehouse) == (list("ABC"), {"2016-01": 2, "2017-01": 1})


def test_rejects_invalid_export_paths(lake, warehouse):
    with pytest.raises(FileNotFoundError):
        add_exports(lake, warehouse, ["raw/csv/arvenport/missing.csv"])
    with pytest.raises(ValueError, match="landing folder"):
        withdraw_exports(lake, warehouse, ["elsewhere.csv"])


def test_descriptions_persist_across_rebuild_and_catalog_reset(spark, lake, warehouse):
    add_exports(
        lake, warehouse, [land(lake, "log", A="2016-01", B="2016-01")], ONE_CITY
    )
    dictionary_rows = set(models.build_data_dictionary(warehouse).collect())
    assert {row[:3] for row in dictionary_rows} == {
        ("stg_arvenport", "view", 2),
        (models.CITY_MART, "table", 2),
        (models.MONTHLY_MART, "table", 1),
    }
    assert all(
        row.model_description and row.column_description for row in dictionary_rows
    )
    models.build_models(warehouse, ONE_CITY)
    assert set(models.build_data_dictionary(warehouse).collect()) == dictionary_rows
    restarted = Warehouse(
        spark, f"{warehouse.database}_restarted", warehouse.folder.root
    )
    restarted.attach_stored_tables()
    table_rows = {row for row in dictionary_rows if row.kind == "table"}
    assert set(models.build_data_dictionary(restarted).collect()) == table_rows


def test_interrupted_restatement_completes_on_retry(spark, lake):
    counts = MonthlyCounts(lake)
    counts.load(
        reports(
            spark, ARVENPORT, make_report(ARVENPORT, "2016-01-05", id="A", type="Theft")
        )
    )
    revised_df = reports(
        spark, ARVENPORT, make_report(ARVENPORT, "2016-02-05", id="A", arrest=True)
    )
    with stopped_at(KeyedTable, "upsert", call=2):
        counts.restate(revised_df)
    counts.restate(revised_df)
    assert counts.table.read().collect() == [(datetime(2016, 2, 1), None, 1, 1)]
    assert sorted(counts.changes_since().collect()) == [
        (datetime(2016, 1, 1), "theft", 1, 0, 0, 1, 0, 0),
        (datetime(2016, 2, 1), None, 0, 1, 1, 0, 0, 1),
    ]
