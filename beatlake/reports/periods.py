"""Incident reports by time period. All functions take incidents with ``city`` and ``timestamp``.

Incidents are aggregated first, so every window and join runs on one row per city and period.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from beatlake.functions.dates import month_start
from beatlake.functions.values import row_count
from beatlake.operators.calendars import explode_days, explode_months
from beatlake.operators.ranking import share_of_group, top_n_per_group


def count_by_period(incidents: DataFrame) -> DataFrame:
    """Count incidents per month, per year and overall, with the rate per calendar day."""
    yr, mon = F.col("yr"), F.col("mon")
    monthly_counts = incidents.groupBy(
        "city", F.year("timestamp").alias("yr"), F.month("timestamp").alias("mon")
    ).agg(row_count())
    grouping_sets = [["city", "yr", "mon"], ["city", "yr"], ["city"]]
    period = (
        F.when(mon.isNotNull(), "month").when(yr.isNotNull(), "year").otherwise("all")
    )
    days_in_period = F.coalesce(
        F.dayofmonth(F.last_day(F.make_date(yr, mon, F.lit(1)))),
        F.dayofyear(F.make_date(yr, F.lit(12), F.lit(31))),
    )
    return (
        monthly_counts.groupingSets(grouping_sets, "city", "yr", "mon")
        .agg(F.sum("records").alias("records"))
        .select("city", period.alias("period"), yr, mon, "records")
        .withColumn("per_day", F.col("records") / days_in_period)
    )


def count_by_day(incidents: DataFrame, month: int) -> DataFrame:
    """Count incidents on each day of the given calendar month, per city and year."""
    day_keys = [
        F.year("timestamp").alias("yr"),
        F.dayofmonth("timestamp").alias("day_of_month"),
    ]
    return (
        incidents.filter(F.month("timestamp") == month)
        .groupBy("city", *day_keys)
        .agg(row_count())
    )


def get_top_days(incidents: DataFrame, month: int, count: int) -> DataFrame:
    """Return the ``count`` busiest days of ``month`` per city and year, earliest first on ties."""
    order_by = [F.desc("records"), "day_of_month"]
    ranked = top_n_per_group(
        count_by_day(incidents, month), ["city", "yr"], order_by, count
    )
    return ranked.select("city", "yr", "place", "day_of_month", "records")


def count_by_weekday_and_hour(incidents: DataFrame) -> DataFrame:
    """Count incidents by weekday (1 = Sunday) and ``hour_of_day``, with share of the city total."""
    weekday = F.dayofweek("timestamp").alias("day_of_week")
    counts = incidents.groupBy("city", weekday, "hour_of_day").agg(row_count())
    return counts.withColumn("share", share_of_group(["city"]))


def compare_cities(
    incidents: DataFrame, areas: DataFrame, date_ranges: DataFrame
) -> DataFrame:
    """Compute the rate per 100,000 residents and ratio to the city mean for each month in range."""
    month = month_start("timestamp").alias("trunc_to_mon")
    counts = incidents.groupBy("city", month).agg(row_count())
    populated_areas = areas.filter(F.col("population") > 0)
    city_populations = populated_areas.groupBy("city").agg(
        F.sum("population").alias("residents")
    )
    city_mean = F.avg("records").over(Window.partitionBy("city"))
    return (
        date_ranges.select("city", explode_months())
        .join(counts, ["city", "trunc_to_mon"], "left")
        .fillna(0)
        .join(city_populations, "city", "left")
        .select(
            *counts.columns,
            (F.col("records") * 100_000 / F.col("residents")).alias("per_100k"),
            F.try_divide("records", city_mean).alias("level_index"),
        )
    )


def compute_spike_scores(
    incidents: DataFrame, date_ranges: DataFrame, lookback_days: int = 28
) -> DataFrame:
    """Compute a z-score for each day in ``date_ranges`` against the preceding ``lookback_days``.

    A high score indicates a spike, and a very low one often indicates an outage. The score is null
    if the lookback window is incomplete or has zero variance.
    """
    day = F.col("timestamp").cast("date").alias("on_day")
    counts = incidents.groupBy("city", day).agg(row_count())
    lookback_window = (
        Window.partitionBy("city").orderBy("on_day").rowsBetween(-lookback_days, -1)
    )
    has_full_history = F.count("*").over(lookback_window) == lookback_days
    has_variance = F.min("records").over(lookback_window) < F.max("records").over(
        lookback_window
    )
    z_score = F.try_divide(F.col("records") - F.col("prior_mean"), "prior_sd")
    return (
        date_ranges.select("city", explode_days())
        .join(counts, ["city", "on_day"], "left")
        .fillna(0)
        .withColumn(
            "prior_mean",
            F.when(has_full_history, F.avg("records").over(lookback_window)),
        )
        .withColumn(
            "prior_sd",
            F.when(has_full_history, F.stddev_samp("records").over(lookback_window)),
        )
        .withColumn("score", F.when(has_variance, z_score))
    )
