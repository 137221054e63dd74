import pytest

from beatlake.cli import main
from beatlake.sources.cities import CORVANTH
from tests.support.rows import write_landing_file, make_csv_lines, make_report


@pytest.fixture
def run(spark, capsys):
    """Return a function that runs a CLI command and returns its stdout."""

    def run_command(command: str) -> str:
        main(command.split())
        return capsys.readouterr().out

    return run_command


def test_runs_pipeline_commands_in_sequence(run, lake, warehouse):
    rows = (
        make_report(CORVANTH, "2016-01-01", id=1),
        make_report(CORVANTH, "2016-02-01"),
        "cut off",
    )
    write_landing_file(
        lake, CORVANTH, "sheet.csv", make_csv_lines(CORVANTH.fields, *rows)
    )
    lake_args = f"--lake {lake.folder.root}"
    warehouse_args = (
        f"--warehouse {warehouse.folder.root} --database {warehouse.database}"
    )

    assert "field_count" in run(f"validate corvanth {lake_args}")
    assert "-> raw/pq/corvanth/sheet" in run(f"convert corvanth --strict {lake_args}")
    assert "dated=2, null_date=1" in run(
        f"organize corvanth --files-per-month 2 {lake_args}"
    )
    assert run(f"compact corvanth {lake_args}") == "compacted:\n"
    assert run(f"clean corvanth 2016 01 {lake_args}") == "cleaned\n"
    assert run(f"clean corvanth 2016 03 {lake_args}") == "skipped\n"
    assert run(f"backfill corvanth {lake_args}") == "cleaned: 2016-02\n"
    assert (
        run(f"load-years {lake_args} {warehouse_args}")
        == "loaded: corvanth_2016_part\n"
    )
    assert "stg_corvanth" in run(f"build-models --full {warehouse_args}")
    assert warehouse.read("mart_cities_per_month").count() == 2
    assert "build-models" in run(
        f"run-all today {lake_args} {warehouse_args} --cities corvanth"
    )


def test_rejects_unknown_city(capsys):
    with pytest.raises(SystemExit):
        main(["clean", "atlantis", "2016", "01", "--lake", "unused"])
    assert "unknown city 'atlantis'" in capsys.readouterr().err
