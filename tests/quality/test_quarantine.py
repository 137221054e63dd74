import pytest

from beatlake.quality import quarantine
from beatlake.sources.cities import CORVANTH
from beatlake.sources.lines import ExportLines
from beatlake.sources.tables import SCHEMAS
from tests.support.rows import column, make_csv_lines, make_df, make_line_rows

# Synthetic records mapped to the expected rejection reason and position. Only the first is valid.
RECORDS = {
    '1,,"a,b",,1-Jan-16,,,,,,,,': None,
    '2,,"a,b,,1-Jan-16,,,,,,,,': ("open_quote", None),
    "N/A,,,,1-Jan-16": ("field_count", None),
    "4,N/A,,,,,,,,x,,,": ("bad_value", 2),
    "5,,,,,,,,,,,,": ("no_date", None),
    "6,,,,31-Feb-16,,,,,,,,": ("bad_date", None),
}


@pytest.fixture
def exports(spark):
    lines = make_line_rows(
        {"raw/csv/corvanth/sheet.csv": make_csv_lines(CORVANTH.fields, "  ", *RECORDS)}
    )
    return ExportLines(make_df(spark, SCHEMAS["csv_lines"], lines), [CORVANTH])


def test_records_are_loaded_or_quarantined_with_first_error(spark, tmp_path, exports):
    loader = quarantine.ValidatedLoad(spark, str(tmp_path), [CORVANTH])
    loader.load(exports)
    assert column(loader.accepted(CORVANTH), "go_highest_offense_desc") == ["a,b"]
    rejected = {
        x.line_text: (x.reason, x.bad_position) for x in loader.quarantined().collect()
    }
    assert rejected == {line: error for line, error in RECORDS.items() if error}


def test_load_fails_when_record_is_lost(spark, tmp_path, exports, monkeypatch):
    original = quarantine.judge_records
    monkeypatch.setattr(
        quarantine, "judge_records", lambda *args: original(*args).limit(5)
    )
    with pytest.raises(RuntimeError, match="sheet.csv"):
        quarantine.ValidatedLoad(spark, str(tmp_path), [CORVANTH]).load(exports)
