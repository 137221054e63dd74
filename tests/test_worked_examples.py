"""Check reports and audits on small inputs against hand-calculated results."""

from datetime import datetime

import pytest
from beatlake.reports.trends import compute_seasonal_trends
from beatlake.sources.cities import BEL_TARROW, CORVANTH
from tests.support.comparison import assert_same_rows
from tests.support.rows import (
    make_csv_lines,
    make_df,
    make_line_rows,
    make_report,
    write_tables,
)

CITY = BEL_TARROW.city
COLUMNS = "id crm_cd type address victim_age status date_rptd".split()
REPORTS = [
    ("2016-02-01", 1, 10, "THEFT", "1 N OAK ST", 25, "Held", "02/03/2016 12:00:00 AM"),
    ("2016-02-01", 1, 10, "THEFT", "1 N OAK ST", 25, "Held", "02/03/2016 12:00:00 AM"),
    (
        "2016-02-10",
        1,
        10,
        "theft ",
        " 1 N  OAK ST",
        29,
        " held",
        "03/21/2016 12:00:00 AM",
    ),
    ("2016-03-01", 2, 10, "LARCENY", "2 ELM RD", 0, "Open", "02/01/2016 12:00:00 AM"),
    ("2016-03-02", 3, 20, "ARSON", None, 9999, "Lost", None),
    (None, 4, 20, "ARSON", None, 40, "Open", None),
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    files = {
        "raw/csv/corvanth/a.csv": make_csv_lines(CORVANTH.fields, "1,2"),
        "raw/csv/corvanth/b.csv": ["go primary key,Other"],
    }
    outcomes = [
        ("HELD", "arrest"),
        ("open", "open"),
        ("lost", "open"),
        ("Lost", "arrest"),
    ]
    return write_tables(
        tmp_path_factory.mktemp("worked"),
        reports_b=[
            make_report(BEL_TARROW, day, **dict(zip(COLUMNS, row)))
            for day, *row in REPORTS
        ],
        status_outcomes=[(CITY, *entry) for entry in outcomes],
        csv_lines=make_line_rows(files),
    )


def test_detects_trend_for_steady_increase_but_not_single_year_spike(spark):
    rows = [
        (CITY, "up", datetime(2010 + n, 1, 1)) for n in range(1, 6) for _ in range(n)
    ]
    rows.append((CITY, "once", datetime(2011, 1, 1)))
    trends_df = compute_seasonal_trends(
        make_df(spark, "city string, area string, timestamp timestamp_ntz", rows)
    )
    expected = [
        (CITY, "up", 15, 10, 9 / (300 / 18) ** 0.5, "rising"),
        (CITY, "once", 1, -4, -3 / 8**0.5, "none"),
    ]
    assert_same_rows(trends_df.collect(), expected)
