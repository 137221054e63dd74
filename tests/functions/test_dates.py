from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from beatlake.functions import dates
from beatlake.functions.dates import DateFormat
from tests.support.rows import evaluate_expression

PARSE_CASES = {
    "M/d/yyyy h:m:s a": {
        "01/05/2008 12:00:00 AM": datetime(2008, 1, 5),
        "01/05/2008 12:00:00 PM": datetime(2008, 1, 5, 12),
        "1/5/2008 1:2:3 pm": datetime(2008, 1, 5, 13, 2, 3),
        "03/12/2017 02:30:00 AM": datetime(2017, 3, 12, 2, 30),
        "3/12/2017 2:30:00 AM": datetime(2017, 3, 12, 2, 30),
        "02/29/2017 01:00:00 AM": None,
        "2/29/2017 1:00:00 AM": None,
        "01/05/2008 00:00:00 AM": None,
        "01/05/2008 13:00:00 PM": None,
        "01/05/2008 01:60:00 AM": None,
        "001/05/2008 01:00:00 AM": None,
        "01/05/2008 01:00:00 AM\n": None,
        "": None,
        None: None,
    },
    "d-MMM-yy": {
        "1-jan-15": datetime(2015, 1, 1),
        "31-DEC-99": datetime(2099, 12, 31),
        "31-Apr-15": None,
        "1-June-15": None,
        "1-Jan-2015": None,
    },
    "yyyy-MM-dd'T'HH:mm:ss": {
        "2019-01-02T23:04:05": datetime(2019, 1, 2, 23, 4, 5),
        "2019-01-02T24:00:00": None,
    },
}


@pytest.mark.parametrize("pattern", PARSE_CASES)
def test_parse_requires_full_match_and_valid_date(spark, pattern):
    cases = PARSE_CASES[pattern]
    assert (
        dict(
            zip(
                cases,
                evaluate_expression(spark, DateFormat(pattern).parse("value"), cases),
            )
        )
        == cases
    )


def test_parses_padded_and_unpadded_dates_for_every_hour(spark):
    timestamps = [
        datetime(2016, 1, 1) + timedelta(hours=25, seconds=61) * i for i in range(400)
    ]
    padded = [ts.strftime("%m/%d/%Y %I:%M:%S %p") for ts in timestamps]
    unpadded = [
        text.lstrip("0").replace("/0", "/").replace(" 0", " ") for text in padded
    ]
    parsed = evaluate_expression(
        spark, DateFormat("M/d/yyyy h:m:s a").parse("value"), padded + unpadded
    )
    assert parsed == timestamps + timestamps


@pytest.mark.parametrize("pattern", ["M/d", "M/d/yyyy h:m", "EEE M/d/yyyy"])
def test_rejects_incomplete_and_unsupported_patterns(pattern):
    with pytest.raises(ValueError):
        DateFormat(pattern)


def test_wall_clock_time_ignores_daylight_saving(spark):
    ts = F.col("value")
    one_hour_later = dates.from_epoch_seconds(dates.to_epoch_seconds(ts) + 3600)
    expr = F.struct(one_hour_later, dates.month_start(ts), dates.zero_padded_month(ts))
    assert evaluate_expression(
        spark, expr, [datetime(2017, 3, 12, 1, 30)], "timestamp_ntz"
    ) == [(datetime(2017, 3, 12, 2, 30), datetime(2017, 3, 1), "03")]


def test_hhmm_to_minutes(spark):
    cases = {5: 5, 1200: 720, 2359: 1439, 1260: None, 2400: None, -5: None, None: None}
    actual = evaluate_expression(
        spark, dates.hhmm_to_minutes(F.col("value")), cases, "int"
    )
    assert actual == list(cases.values())
