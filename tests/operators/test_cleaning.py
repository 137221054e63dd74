import re
from datetime import datetime
from itertools import product
from math import nan

from beatlake.operators import cleaning, marts
from beatlake.operators.checks import Check, get_failing_rows, run_checks
from beatlake.sources.cities import ARVENPORT, BEL_TARROW
from tests.support.rows import column, make_df, make_report, reports


def test_removes_duplicates_but_keeps_rows_differing_in_dropped_column(spark):
    report = make_report(
        ARVENPORT, "2017-02-03 04:05:06", id="A", type="THEFT", fbi_code="06"
    )
    unpadded_report = {**report, "date_text": "2/3/2017 4:5:6 am"}
    rows = [
        report,
        unpadded_report,
        {**report, "fbi_code": "07"},
        {**report, "date_text": "soon"},
    ]
    cleaned_df = cleaning.clean(
        cleaning.dated(reports(spark, ARVENPORT, *rows), ARVENPORT), ARVENPORT
    )
    timestamp = datetime(2017, 2, 3, 4, 5, 6)
    incident = ("A", timestamp, "Arvenport", "UNKNOWN", "THEFT", None, None, None, 9999)
    assert cleaned_df.collect() == [incident, incident]


def test_fingerprint_deduplication_matches_distinct(spark):
    texts = ("", "a", "aa", None)
    numbers = (0.0, -0.0, nan, -nan, None)
    schema = "timestamp timestamp_ntz, a string, b string, x float, y float"
    df = make_df(
        spark, schema, product([datetime(2017, 1, 1)], texts, texts, numbers, numbers)
    )
    assert (
        cleaning.deduplicate_rows(df).count() == df.distinct().count() == 4 * 4 * 3 * 3
    )


def test_monthly_mart_excludes_unknown_ages_and_unlisted_years(spark):
    ages = [
        ("2015-01-01", 9999),
        ("2015-01-31", -2),
        ("2015-01-09", 7),
        ("2022-01-01", 50),
    ]
    reports_df = reports(
        spark,
        BEL_TARROW,
        *(make_report(BEL_TARROW, day, victim_age=age) for day, age in ages)
    )
    staged_df = marts.staged(
        cleaning.clean(cleaning.dated(reports_df, BEL_TARROW), BEL_TARROW), BEL_TARROW
    )
    expected_row = ("Bel Tarrow", datetime(2015, 1, 1), 3, -2, 2.5, 7)
    assert marts.cities_per_month(staged_df).collect() == [expected_row]


def test_nulls_fail_not_null_check_but_pass_unique_check(spark):
    model_df = make_df(spark, "id string", [["a"], ["a"], ["a"], ["b"], [None], [None]])
    unique_check = Check("model", "id", "unique")
    not_null_check = Check("model", "id", "not_null")
    assert sorted(
        run_checks([unique_check, not_null_check], lambda name: model_df).collect()
    ) == [
        ("model", "id", "not_null", 6, 2, False),
        ("model", "id", "unique", 6, 1, False),
    ]
    assert column(get_failing_rows(unique_check, model_df), "id") == ["a"] * 3
    assert column(get_failing_rows(not_null_check, model_df), "id") == [None] * 2
