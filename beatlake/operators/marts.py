"""Transformations for the staging views and the two marts."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from beatlake.functions.dates import month_start
from beatlake.functions.values import arrest_label, unknown_age_to_null, row_count
from beatlake.operators.cleaning import in_years
from beatlake.sources.spec import Source

# Cast all cities to a common schema. These are SQL expressions so they can be stored in a view.
STAGING_COLUMNS = (
    "CAST(id AS string) AS id",
    "timestamp AS time_stamp",
    "city",
    "street",
    "lower(type) AS type",
    "lower(description) AS description",
    "CAST(status AS string) AS status",
    "CAST(area AS string) AS area",
    "CAST(victim_age AS int) AS victim_age",
)


def staged(clean_df: DataFrame, source: Source) -> DataFrame:
    """Filter a city's clean rows to its configured years and select the staging columns."""
    return clean_df.filter(in_years(source.years)).selectExpr(*STAGING_COLUMNS)


def city_incidents(staged_rows: DataFrame) -> DataFrame:
    """Build the single-city mart: one row per incident, with date parts and an arrest label.

    Assumes that the city's ``status`` column is an arrest flag.
    """
    return staged_rows.select(
        "id",
        "time_stamp",
        F.year("time_stamp").alias("yr"),
        F.month("time_stamp").alias("mon"),
        month_start("time_stamp").alias("trunc_to_mon"),
        "street",
        "area",
        "type",
        "description",
        arrest_label(F.col("status").try_cast("boolean")).alias("arrest_status"),
    )


def cities_per_month(staged_rows: DataFrame, time: str = "time_stamp") -> DataFrame:
    """Build the cross-city mart: incident count and victim age statistics per city and month."""
    by_city_month = staged_rows.groupBy("city", month_start(time).alias("trunc_to_mon"))
    return by_city_month.agg(row_count(), *_victim_age_aggregates())


def _victim_age_aggregates() -> list[Column]:
    age = unknown_age_to_null("victim_age")
    return [
        F.min(age).alias("youngest_victim"),
        F.avg(age).alias("avg_victim_age"),
        F.max(age).alias("oldest_victim"),
    ]
