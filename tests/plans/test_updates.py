"""Tests for case revisions and late-arriving batches."""

from datetime import datetime

from beatlake.plans.cases import CurrentCases
from beatlake.plans.refresh import refresh_mart, get_city_mart_table
from beatlake.sources.cities import BEL_TARROW
from beatlake.storage.keyed import KeyedTable
from beatlake.storage.months import Month
from tests.support.rows import make_report, reports
from tests.support.stops import stopped_at


def test_interrupted_batch_is_applied_once_when_retried_out_of_order(spark, lake):
    def make_batch(*victims):
        rows = [make_report(BEL_TARROW, day, victim_age=age) for day, age in victims]
        return reports(spark, BEL_TARROW, *rows)

    refresh_mart(
        lake, BEL_TARROW, make_batch(("2015-01-01", 10), ("2015-02-01", 20)), delivery=1
    )
    late_df = make_batch(("2015-02-01", 20), ("2015-02-02", 40), ("2022-01-01", 60))
    with stopped_at(KeyedTable, "upsert"):
        refresh_mart(lake, BEL_TARROW, late_df, delivery=2)
    refresh_mart(lake, BEL_TARROW, make_batch(("2015-03-01", 30)), delivery=3)
    for _ in range(2):
        assert refresh_mart(lake, BEL_TARROW, late_df, delivery=2) == [Month(2015, 2)]

    assert lake.organized(BEL_TARROW).read().count() == 6
    assert sorted(get_city_mart_table(lake, BEL_TARROW).read().collect()) == [
        (datetime(2015, 1, 1), 1, 10, 10.0, 10, 1, 1),
        (datetime(2015, 2, 1), 2, 20, 30.0, 40, 2, 1),
        (datetime(2015, 3, 1), 1, 30, 30.0, 30, 3, 1),
    ]
