from datetime import datetime

from beatlake.streaming.bursts import SESSIONS_SCHEMA, compute_session_changes
from tests.support.rows import make_df


def day(day_of_month: int, second: int = 0) -> datetime:
    return datetime(2017, 3, day_of_month, 0, 0, second)


def test_late_report_merges_sessions_within_72_hours_inclusive(spark):
    existing_sessions = [
        ("OAK", day(7), day(8), 2, 0),
        ("OAK", day(14), day(14), 1, 1),
        ("OAK", day(17, second=1), day(18), 3, 0),
        ("ELM", day(11), day(11), 1, 0),
    ]
    late_df = make_df(
        spark,
        "block string, timestamp timestamp_ntz, arrest boolean",
        [("OAK", day(11))],
    )
    assert sorted(
        compute_session_changes(
            make_df(spark, SESSIONS_SCHEMA, existing_sessions), late_df
        ).collect()
    ) == [
        ("OAK", day(7), day(14), 4, 1, False),
        ("OAK", day(14), day(14), 4, 1, True),
    ]
