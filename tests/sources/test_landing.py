import pytest

from beatlake.sources.cities import CORVANTH
from beatlake.sources.landing import LINES_PER_CHUNK
from beatlake.sources.lines import ExportLines
from beatlake.sources.tables import SCHEMAS
from beatlake.storage.files import Folder
from tests.support.rows import (
    column,
    write_landing_file,
    make_csv_lines,
    make_df,
    local_path,
    make_line_rows,
    make_report,
)
from tests.support.stops import stopped_at

CSV_LINES = make_csv_lines(
    CORVANTH.fields, *(make_report(CORVANTH, "2016-01-01", id=x) for x in range(40))
)


def test_landing_preserves_line_order_and_prevents_path_traversal(
    spark, lake, tmp_path
):
    files = {
        "raw/csv/corvanth/a.csv": [*CSV_LINES, "", ' "x" '],
        "../../escape.csv": ["x"],
    }
    lake.landing.land(make_df(spark, SCHEMAS["csv_lines"], make_line_rows(files)[::-1]))
    (part_file,) = local_path(lake.folder / "raw/csv/corvanth/a.csv").rglob("part-*")
    assert part_file.read_text().splitlines() == files["raw/csv/corvanth/a.csv"]
    assert len(list((tmp_path / "lake").rglob("escape.csv"))) == 1


@pytest.mark.parametrize(("lines_per_piece", "pieces"), [(LINES_PER_CHUNK, 1), (10, 5)])
def test_read_results_are_independent_of_chunk_size(
    spark, lake, lines_per_piece, pieces
):
    path = "raw/csv/corvanth/_new/50% [of] 2016: a+b.csv"
    lines_df = make_df(
        spark, SCHEMAS["csv_lines"], make_line_rows({path: CSV_LINES}, start=0)
    )
    lake.landing.land(lines_df, lines_per_piece)
    assert lake.landing.count_files(CORVANTH) == pieces
    assert column(lake.landing.exports(CORVANTH.landing_prefix), "file_path") == [path]
    assert column(lake.landing.read(CORVANTH), "go_primary_key") == list(range(40))
    assert lake.landing.line_counts([CORVANTH]).collect() == [(path, 41)]
    assert sorted(lake.landing.numbered_lines([CORVANTH]).collect()) == make_line_rows(
        {path: CSV_LINES}
    )


def test_interrupted_landing_exposes_no_partial_export(spark, lake):
    paths = [f"raw/csv/corvanth/{name}.csv" for name in "abc"]
    lines_df = make_df(
        spark, SCHEMAS["csv_lines"], make_line_rows(dict.fromkeys(paths, CSV_LINES))
    )
    with stopped_at(Folder, "move", call=2):
        lake.landing.land(lines_df, lines_per_piece=10)
    assert column(lake.landing.line_counts([CORVANTH]), "line_count") == [41]
    lake.landing.land(lines_df, lines_per_piece=10)
    assert column(lake.landing.line_counts([CORVANTH]), "line_count") == [41] * 3


def test_line_numbers_are_consecutive_across_input_splits(spark, lake):
    path = write_landing_file(lake, CORVANTH, "sheet.csv", CSV_LINES)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "300")
    try:
        assert sorted(
            lake.landing.numbered_lines([CORVANTH]).collect()
        ) == make_line_rows({path: CSV_LINES})
        assert lake.landing.headers(path).collect() == [(path, CSV_LINES[0].split(","))]
        assert column(lake.landing.read(CORVANTH), "go_primary_key") == list(range(40))
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_first_records_skips_long_runs_of_blank_lines(spark):
    files = {
        "raw/csv/corvanth/dense.csv": ["header", *"abcdefghijkl"],
        "raw/csv/corvanth/sparse.csv": ["header", "m", *[" "] * 30, "n", "o"],
    }
    exports = ExportLines(
        make_df(spark, SCHEMAS["csv_lines"], make_line_rows(files)), [CORVANTH]
    )
    first_records_df = exports.first_records(2).select("line_text", "record_no")
    assert sorted(first_records_df.collect()) == [
        ("a", 1),
        ("b", 2),
        ("m", 1),
        ("n", 2),
    ]
