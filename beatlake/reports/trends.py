"""Detect monotonic trends in incident counts per area with the seasonal Kendall test.

Counts are only compared within the same calendar month, which controls for seasonality (Hirsch,
Slack and Smith, "Techniques of trend analysis for monthly water quality data", 1982).
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from beatlake.functions.values import row_count
from beatlake.storage.scratch import materialize

# Two-sided critical value at the 5% significance level.
CRITICAL_Z = 1.96


def compute_seasonal_trends(incidents: DataFrame) -> DataFrame:
    """Return the Kendall ``score``, ``z`` statistic and ``trend`` for each city and ``area``.

    The score is the number of increasing pairs minus the number of decreasing pairs. A month with
    no incidents counts as 0, unless the whole city has none, in which case it is missing data.
    """
    month_cols = F.year("timestamp").alias("yr"), F.month("timestamp").alias("mon")
    counts = (
        incidents.dropna(subset=["area"])
        .groupBy("city", "area", *month_cols)
        .agg(row_count())
    )
    counts = materialize(counts, "area-months")
    coverage = counts.groupBy("city", "mon").agg(
        F.array_sort(F.collect_set("yr")).alias("years")
    )
    counts_by_year = F.map_from_entries(F.collect_list(F.struct("yr", "records")))
    seasonal_series = (
        counts.groupBy("city", "area", "mon")
        .agg(counts_by_year.alias("by_year"), F.sum("records").alias("records"))
        .join(coverage, ["city", "mon"])
        .withColumn(
            "series", F.expr("transform(years, yr -> coalesce(by_year[yr], 0))")
        )
    )
    area_stats = seasonal_series.groupBy("city", "area").agg(
        F.sum("records").alias("records"),
        F.sum(_mann_kendall_score(F.col("series"))).cast("int").alias("score"),
        (F.sum(_variance_times_18(F.col("series"))) / 18).alias("variance"),
    )
    z = F.coalesce(
        F.try_divide(F.col("score") - F.sign("score"), F.sqrt("variance")), F.lit(0.0)
    )
    trend = (
        F.when(z > CRITICAL_Z, "rising")
        .when(z < -CRITICAL_Z, "falling")
        .otherwise("none")
    )
    return area_stats.withColumns({"z": z, "trend": trend}).drop("variance")


def _sum_terms(values: Column, term_fn: Callable[..., Column]) -> Column:
    return F.aggregate(F.transform(values, term_fn), F.lit(0.0), lambda acc, x: acc + x)


def _mann_kendall_score(series: Column) -> Column:
    def sum_pairwise_signs(value: Column, index: Column) -> Column:
        return _sum_terms(
            F.slice(series, 1, index), lambda previous: F.sign(value - previous)
        )

    return _sum_terms(series, sum_pairwise_signs)


def _variance_times_18(series: Column) -> Column:
    def variance_term(size: Column) -> Column:
        return size.cast("double") * (size - 1) * (2 * size + 5)

    def tie_correction(value: Column) -> Column:
        return variance_term(F.size(series) - F.size(F.array_remove(series, value)))

    return variance_term(F.size(series)) - _sum_terms(
        F.array_distinct(series), tie_correction
    )
