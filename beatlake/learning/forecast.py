"""Top-down monthly forecasts for small areas.

A beat has too few incidents per month to estimate its own trend or seasonality. Both are estimated
citywide, and the city forecast is allocated to beats by their share of recent incidents.
"""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from beatlake.functions.values import row_count
from beatlake.storage.scratch import materialize

# Weight of each year relative to the next, used for both the area shares and the trend.
YEARLY_DECAY = 0.75


def forecast_months(incidents: DataFrame, area_col: str, history: range) -> DataFrame:
    """Forecast each month of the year after ``history`` for every area seen in that period.

    The output includes the ``actual`` and ``year_before`` counts alongside the ``forecast``.
    """
    last_year = history[-1]
    target_year = history[-1] + 1
    yr, records = F.col("yr"), F.col("records")
    counts = materialize(
        incidents.filter(F.year("timestamp").between(history[0], target_year))
        .groupBy(
            area_col, F.year("timestamp").alias("yr"), F.month("timestamp").alias("mon")
        )
        .agg(row_count())
        .dropna(subset=[area_col]),
        "area-months",
    )
    history_counts = counts.filter(yr <= last_year)

    city_counts = np.zeros((len(history), 12))
    for year, month, total in (
        history_counts.groupBy("yr", "mon").agg(F.sum(records)).collect()
    ):
        city_counts[year - history[0], month - 1] = total
    monthly_factors = F.lit(_fit_monthly_factors(city_counts).tolist())

    weighted_totals = history_counts.groupBy(area_col).agg(
        F.sum(records * F.pow(YEARLY_DECAY, last_year - yr)).alias("recent")
    )
    observed = counts.groupBy(area_col, "mon").agg(
        F.sum(F.when(yr == target_year, records)).alias("actual"),
        F.sum(F.when(yr == last_year, records)).alias("year_before"),
    )
    return (
        weighted_totals.withColumn("mon", F.explode(F.sequence(F.lit(1), F.lit(12))))
        .join(observed, [area_col, "mon"], "left")
        .fillna(0, subset=["actual", "year_before"])
        .withColumn(
            "forecast", F.col("recent") * F.element_at(monthly_factors, F.col("mon"))
        )
        .drop("recent")
    )


def _fit_monthly_factors(city_counts: np.ndarray) -> np.ndarray:
    """Return next year's monthly forecasts divided by the decay-weighted sum of yearly totals.

    ``city_counts`` has one row per year and one column per month.
    """
    yearly_totals = city_counts.sum(axis=1)
    if not yearly_totals.any():
        return np.zeros(12)
    years_ago = np.arange(len(yearly_totals))[::-1]
    weights = YEARLY_DECAY**years_ago
    trend = np.polyfit(
        years_ago, yearly_totals, deg=min(1, len(yearly_totals) - 1), w=np.sqrt(weights)
    )
    next_year_total = max(np.polyval(trend, -1), 0.0)
    seasonality = city_counts.sum(axis=0) / city_counts.sum()
    return next_year_total * seasonality / (weights @ yearly_totals)
