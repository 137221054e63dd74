"""Incident reports by location: police areas, streets and intersections."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from beatlake.functions.dates import month_start
from beatlake.functions.streets import UNKNOWN_STREET
from beatlake.functions.text import lower_trim, normalize_whitespace
from beatlake.functions.values import once, unknown_age_to_null, row_count
from beatlake.operators.ranking import most_frequent, top_n_per_group
from beatlake.sources.spec import Source


def aggregate_by_area_month_and_type(
    incidents: DataFrame, sources: Sequence[Source]
) -> DataFrame:
    """Compute incident count, arrest count and mean victim age per city, area, month and type.

    The arrest count is null for cities that do not publish arrest data.
    """
    publishes_arrests = F.col("city").isin(
        [x.city for x in sources if "arrest" in x.common]
    )
    month = month_start("timestamp").alias("trunc_to_mon")
    return incidents.groupBy(
        "city", "area", month, lower_trim("type").alias("type")
    ).agg(
        row_count(),
        F.when(publishes_arrests, F.count_if("arrest")).alias("arrests"),
        F.avg(unknown_age_to_null("victim_age")).alias("avg_victim_age"),
    )


def compute_annual_rates(incidents: DataFrame, areas: DataFrame) -> DataFrame:
    """Compute each area's yearly incidents per 1000 residents and the ratio to its city's rate.

    The city's rate covers only the areas whose population is known.
    """
    has_population = F.col("population") > 0

    def sum_over_city_year(column: str):
        return F.sum(F.when(has_population, F.col(column))).over(
            Window.partitionBy("city", "yr")
        )

    city_rate = 1000 * sum_over_city_year("records") / sum_over_city_year("population")
    return (
        incidents.groupBy("city", "area", F.year("timestamp").alias("yr"))
        .agg(row_count())
        .join(areas.select("city", "area", "population"), ["city", "area"], "left")
        .withColumn(
            "per_1000",
            F.when(has_population, 1000 * F.col("records") / F.col("population")),
        )
        .withColumn("vs_city", F.col("per_1000") / city_rate)
    )


def get_top_streets(incidents: DataFrame, count: int = 10) -> DataFrame:
    """Return the top streets by incident count per city and year, with their most frequent type."""
    street_counts = (
        incidents.withColumn("street", once(F.upper("street")))
        .groupBy(
            "city",
            F.year("timestamp").alias("yr"),
            "street",
            lower_trim("type").alias("type"),
        )
        .agg(row_count())
        .groupBy("city", "yr", "street")
        .agg(F.sum("records").alias("records"), most_frequent("type").alias("top_type"))
        .filter(~F.col("street").isin("", UNKNOWN_STREET))
    )
    ranked = top_n_per_group(
        street_counts, ["city", "yr"], [F.desc("records"), "street"], count
    )
    return ranked.select("city", "yr", "place", "street", "records", "top_type")


def count_by_intersection(incidents: DataFrame) -> DataFrame:
    """Count incidents per unordered pair of ``address`` and ``cross_street``."""
    street_columns = ["address", "cross_street"]
    return (
        incidents.dropna(subset=street_columns)
        .withColumns(
            {name: once(F.upper(normalize_whitespace(name))) for name in street_columns}
        )
        .groupBy(
            F.least(*street_columns).alias("street_1"),
            F.greatest(*street_columns).alias("street_2"),
        )
        .agg(
            row_count(),
            F.count("weapon_desc").alias("with_weapon"),
            F.min("timestamp").alias("first_time"),
            F.max("timestamp").alias("last_time"),
        )
        .filter((F.col("street_1") != "") & (F.col("street_1") != F.col("street_2")))
    )
