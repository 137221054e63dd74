"""A small synthetic test dataset with many edge-case values."""

from datetime import datetime, timedelta
from math import inf, nan
from random import Random
from beatlake.sources.spec import Source
from tests.support.rows import make_report

# The first two fall in the daylight saving time gap and overlap of the test time zone.
TIMESTAMP_STRINGS = (
    *("03/12/2017 02:30:00 AM", "11/05/2017 01:30:00 AM", "2/3/2017 1:2:3 pm"),
    *("01/01/2016 12:00:00 AM", "01/01/2016 12:00:00 PM", "1/1/2016 12:0:0 pM"),
    *("02/29/2016 11:59:59 PM", "12/31/2021 11:59:59 PM", "01/01/2022 12:00:00 AM"),
    *("10/10/1582 01:00:00 AM", "12/01/9999 11:59:59 PM", "06/15/2020 06:00:00 AM"),
    *("02/30/2017 01:00:00 AM", "02/01/2017 00:10:00 AM", "02/01/2017 01:00:60 AM"),
    *(" 02/01/2017 01:00:00 AM", "02/01/2017 01:00:00 AM ", "2017-02-01", "", None),
)
DATE_STRINGS = (
    "1-Jan-16",
    "01-JAN-16",
    "29-feb-16",
    "31-Dec-18",
    "5-Dec-14",
    "1-Jan-99",
    "29-Feb-17",
)
ADDRESSES = (
    *["001XX N MAPLEWOOD AVE"] * 12,
    *(
        "001xx\u00a0N\tMaplewood  AVE ",
        "001XX N MAPLWOOD AVE",
        "12 ÉCOLE NEUVE RD",
        "MAIN",
        "ST N",
    ),
    *(
        "800 I 35 SVRD NB",
        "X S EBB",
        '5 "OLD, MILL" LN',
        "9 Block of OAK ST",
        "OAK ST / ELM ST",
    ),
    *("UNKNOWN", " ", " ", "", None),
)
OFFENSES = (
    *["THEFT"] * 6,
    "Theft ",
    "theft",
    "DÉGÂTS",
    "ARSON: MINOR",
    "minor - arson",
    "",
    None,
)
INVALID_COORDINATES = (0.0, -0.0, nan, inf, 2e7, None)

VALUES_BY_TYPE = {
    "string": ("A", "a", " A", "", None),
    "int": (1, 2, 0, -1, None),
    "bigint": (*range(40), 2**62, None, None),
    "float": (1.5, *INVALID_COORDINATES),
    "boolean": (True, False, None),
    "timestamp_ntz": (
        datetime(2017, 3, 12, 2, 30),
        datetime(2018, 1, 1),
        datetime.max,
        None,
    ),
}
VALUES_BY_COLUMN = {
    ("case_number",): (*(f"C{number}" for number in range(60)), "c1", "", None),
    ("block", "address", "cross_street", "go_location"): ADDRESSES,
    ("primary_type", "description", "crm_cd_desc"): OFFENSES,
    ("nibrs_ucr_description", "go_highest_offense_desc"): OFFENSES,
    ("beat", "go_district"): ("01", "01", "1", "2", " ", None),
    ("latitude", "lat"): (
        *[40.25, 40.5, 40.502, 40.506, 41.0, -0.05] * 3,
        90.5,
        *INVALID_COORDINATES,
    ),
    ("longitude", "lon"): (
        *[-70.25, -70.5, -70.502, -71.0] * 4,
        180.0,
        *INVALID_COORDINATES,
    ),
    ("x_coordinate", "y_coordinate"): (
        *[-100, 200, 300, 700, 5000] * 4,
        *INVALID_COORDINATES,
    ),
    ("report_year",): (2017, 2016, 17, None),
    ("date_rptd",): TIMESTAMP_STRINGS,
    ("clearance_date",): (*DATE_STRINGS, "", None),
    ("time_occ",): (0, 5, 1200, 1260, 2359, 2400, -5, None),
    ("vict_age",): (9, 10, 34, 35, 0, -3, 9999, 2**31 - 1, None),
    ("mocodes",): ("01 02", "02\t01 01", "01 02 03", "1", " ", None),
}


def _generate_reports(rng: Random, source: Source, count: int) -> list[dict]:
    """Generate random reports, about half of them within a ten-day window.

    Also append exact duplicates and near-duplicates with one column resampled.
    """
    choices = {field.name: VALUES_BY_TYPE[field.type] for field in source.fields}
    for names, values in VALUES_BY_COLUMN.items():
        choices.update({name: values for name in names if name in choices})
    edge_case_dates = (
        TIMESTAMP_STRINGS
        if source.date_format.has_clock
        else (*DATE_STRINGS, "2/3/2017", "", None)
    )
    clustered_times = [
        datetime(2017, 2, 1) + timedelta(hours=rng.randrange(960) / 4)
        for _ in edge_case_dates
    ]
    choices[source.date_column] = [
        *edge_case_dates,
        *(make_report(source, x).popitem()[1] for x in clustered_times),
    ]

    rows = [
        {name: rng.choice(values) for name, values in choices.items()}
        for _ in range(count)
    ]
    near_duplicates = [
        {**row, name: rng.choice(choices[name])} for row, name in zip(rows, choices)
    ]
    return rows + rows[::9] + near_duplicates


def _make_polygon_ring(*vertices: tuple[float, float]) -> list[dict]:
    return [{"lon": lon, "lat": lat} for lon, lat in vertices]
