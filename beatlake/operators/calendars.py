"""Daily and monthly date spines, so that periods without reports show up as zeros."""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from beatlake.operators.frames import create_literal_df
from beatlake.sources.spec import Source


def build_city_date_ranges(
    spark: SparkSession, years_by_city: Mapping[str, range]
) -> DataFrame:
    """Return one row per ``city``, with the first and last day of its year range."""
    rows = [
        (city, date(years[0], 1, 1), date(years[-1], 12, 31))
        for city, years in years_by_city.items()
    ]
    return create_literal_df(spark, rows, "city string, span_start date, span_end date")


def build_configured_date_ranges(
    spark: SparkSession, sources: Sequence[Source]
) -> DataFrame:
    """Call :func:`build_city_date_ranges` with each source's configured years."""
    return build_city_date_ranges(
        spark, {source.city: source.years for source in sources}
    )


def explode_days() -> Column:
    """Explode a date range into one row per day, as ``on_day``."""
    return F.explode(F.sequence("span_start", "span_end")).alias("on_day")


def explode_months() -> Column:
    """Explode a date range into one row per month, as ``trunc_to_mon``."""
    return _explode_month_range(F.col("span_start"), F.col("span_end"))


def explode_months_in_years(years: range) -> Column:
    """Explode each row into one row per month in ``years``, as ``trunc_to_mon``."""
    return _explode_month_range(
        F.lit(date(years[0], 1, 1)), F.lit(date(years[-1], 12, 1))
    )


def _explode_month_range(start: Column, end: Column) -> Column:
    months = F.sequence(
        start.cast("timestamp_ntz"),
        end.cast("timestamp_ntz"),
        F.expr("INTERVAL 1 MONTH"),
    )
    return F.explode(months).alias("trunc_to_mon")
