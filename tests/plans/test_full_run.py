from dataclasses import replace
from datetime import datetime

from beatlake.functions.dates import DateFormat
from beatlake.functions.streets import make_udf_parser
from beatlake.plans import full_run
from beatlake.plans.models import MONTHLY_MART
from beatlake.sources.cities import CORVANTH
from beatlake.sources.spec import Field, Layout, Source
from beatlake.storage.warehouse import Warehouse
from tests.support.rows import column, write_landing_file, make_csv_lines, make_report
from tests.support.stops import stopped_at


def test_interrupted_run_resumes_after_last_completed_stage(
    spark, lake, warehouse, caplog
):
    first, second = (
        make_report(CORVANTH, day, id=1) for day in ("2016-05-01", "2016-05-02")
    )
    write_landing_file(lake, CORVANTH, "a.csv", make_csv_lines(CORVANTH.fields, first))
    write_landing_file(
        lake, CORVANTH, "b.csv", make_csv_lines(CORVANTH.fields, first, second)
    )
    with stopped_at(full_run, "build_models"):
        full_run.run_all(lake, warehouse, "monday", [CORVANTH])

    # Simulate a new Spark application: the table files exist, but the catalog is empty.
    restarted = Warehouse(
        spark, f"{warehouse.database}_restarted", warehouse.folder.root
    )
    assert full_run.run_all(lake, restarted, "monday", [CORVANTH]) == ["build-models"]
    assert full_run.run_all(lake, restarted, "monday", [CORVANTH]) == []
    assert column(restarted.read(MONTHLY_MART), "records") == [2]
    assert "stg_corvanth.id fails unique 1 times" in caplog.text


def test_new_city_requires_only_source_definition(lake, warehouse):
    fields = (
        Field("Seen On", "day"),
        Field("Where", "place"),
        Field("Age", "age", "int"),
    )
    source = Source(
        city="New Town",
        fields=fields,
        layouts=[Layout("n3", fields)],
        date_column="day",
        date_format=DateFormat("dd.MM.yyyy"),
        common={"address": "place", "victim_age": "age"},
        street_parser=make_udf_parser(str.title),
        years=range(2020, 2021),
    )
    write_landing_file(
        lake,
        source,
        "all.csv",
        make_csv_lines(fields, "31.01.2020,mill lane,30", "01.01.2019,,40"),
    )
    full_run.run_all(lake, warehouse, "first", [source])
    assert column(lake.clean(source).read(), "street") == ["Mill Lane", "Unknown"]
    expected_row = ("New Town", datetime(2020, 1, 1), 1, 30, 30.0, 30)
    assert warehouse.read(MONTHLY_MART).collect() == [expected_row]

    full_run.build_and_check(warehouse, [replace(source, years=range(2019, 2021))])
    assert column(warehouse.read(MONTHLY_MART), "oldest_victim") == [30, 40]
