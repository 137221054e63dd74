"""Incrementally refresh a city's monthly mart from deliveries of new and late-arriving reports."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from beatlake.operators import cleaning, marts
from beatlake.plans.lake import Lake
from beatlake.plans.organize import add_delivery
from beatlake.sources.spec import Source
from beatlake.storage.keyed import KeyedTable
from beatlake.storage.months import MONTH_COLUMNS, Month

# ``delivery`` is the last delivery to change the month; ``added_records`` counts its new incidents.
MART_SCHEMA = (
    "trunc_to_mon timestamp_ntz, records bigint, youngest_victim int, avg_victim_age double, "
    "oldest_victim int, delivery int, added_records bigint"
)


def get_city_mart_table(lake: Lake, source: Source) -> KeyedTable:
    """Return the table that stores a city's monthly mart."""
    root = lake.folder / f"marts/monthly/{source.slug}"
    return KeyedTable(lake.spark, root, MART_SCHEMA, ["trunc_to_mon"])


def refresh_mart(
    lake: Lake, source: Source, reports_df: DataFrame, delivery: int
) -> list[Month]:
    """Ingest a numbered delivery and recompute the affected months within the configured years.

    Each affected month is recomputed in full, since a late-arriving row may duplicate an earlier
    one. Deliveries may arrive in any order. Rerunning one is a no-op, or resumes it if interrupted.
    """
    mart = get_city_mart_table(lake, source)
    affected_months = add_delivery(lake, source, reports_df, f"delivery-{delivery}")
    months = [month for month in affected_months if month.year in source.years]

    incidents_df = cleaning.clean(
        lake.read_organized(source, months).drop(*MONTH_COLUMNS), source
    )
    before_df = mart.read().select(
        "trunc_to_mon", F.col("records").alias("records_before")
    )
    changes_df = (
        marts.cities_per_month(marts.staged(incidents_df, source))
        .join(before_df, "trunc_to_mon", "left")
        .withColumn("delivery", F.lit(delivery))
        .withColumn(
            "added_records", F.col("records") - F.coalesce("records_before", F.lit(0))
        )
        .filter(F.col("added_records") != 0)
        .drop("city", "records_before")
    )
    mart.upsert(changes_df, mart.latest_version() + 1)
    return months
