"""Incident breakdowns and trends by offence type."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from beatlake.functions.dates import month_start
from beatlake.functions.text import empty_to_null, lower_trim
from beatlake.functions.values import row_count
from beatlake.operators.calendars import explode_months
from beatlake.operators.ranking import most_frequent, share_of_group

# Standardized categories that the manually curated labels map descriptions to.
CATEGORIES = (
    "theft",
    "violence",
    "damage",
    "drugs",
    "burglary",
    "vehicle",
    "fraud",
    "disorder",
)
UNMAPPED = "unmapped"


def rank_types_by_year(incidents: DataFrame) -> DataFrame:
    """Compute the count, share and rank of each ``type`` within its city and year."""
    year = F.year("timestamp").alias("yr")
    counts = incidents.groupBy("city", year, lower_trim("type").alias("type")).agg(
        row_count()
    )
    rank = F.rank().over(Window.partitionBy("city", "yr").orderBy(F.desc("records")))
    return counts.withColumns({"share": share_of_group(["city", "yr"]), "place": rank})


def deduplicate_labels(labels: DataFrame) -> DataFrame:
    """Keep the alphabetically first ``category`` per city and normalized description."""
    return (
        labels.dropna()
        .groupBy("city", lower_trim("description").alias("description"))
        .agg(F.min("category").alias("category"))
    )


def pivot_categories_by_month(incidents: DataFrame, labels: DataFrame) -> DataFrame:
    """Count incidents per city and month, with one column per category plus ``unmapped``.

    Incidents are aggregated before joining the labels, so frequent descriptions do not cause skew.
    """
    month = month_start("timestamp").alias("trunc_to_mon")
    grouped = incidents.groupBy(
        "city", month, lower_trim("description").alias("description")
    )
    category_lookup = deduplicate_labels(
        labels.filter(F.col("category").isin(*CATEGORIES))
    )
    category_aggs = [
        F.sum(F.when(F.col("category") == name, F.col("records")).otherwise(0)).alias(
            name
        )
        for name in (*CATEGORIES, UNMAPPED)
    ]
    return (
        grouped.agg(row_count())
        .join(category_lookup, ["city", "description"], "left")
        .fillna(UNMAPPED, subset=["category"])
        .groupBy("city", "trunc_to_mon")
        .agg(*category_aggs)
    )


def compute_type_trends(incidents: DataFrame, date_ranges: DataFrame) -> DataFrame:
    """Compute each type's year-over-year growth and 12-month total for every month in range."""
    series_keys = ["city", "type"]
    month = month_start("timestamp").alias("trunc_to_mon")
    counts = (
        incidents.groupBy("city", lower_trim("type").alias("type"), month)
        .agg(row_count())
        .dropna(subset=["type"])
    )
    # A type's monthly counts fit in one map, so gaps can be filled without joining on month.
    counts_by_month = F.map_from_entries(
        F.collect_list(F.struct("trunc_to_mon", "records"))
    )
    zero_filled = (
        counts.groupBy(*series_keys)
        .agg(counts_by_month.alias("by_month"))
        .join(date_ranges, "city")
        .select(*series_keys, explode_months(), "by_month")
        .withColumn(
            "records",
            F.coalesce(F.try_element_at("by_month", "trunc_to_mon"), F.lit(0)),
        )
        .drop("by_month")
    )
    series_window = Window.partitionBy(*series_keys).orderBy("trunc_to_mon")
    trailing_window = series_window.rowsBetween(-11, Window.currentRow)
    trailing_total = F.when(
        F.count("*").over(trailing_window) == 12, F.sum("records").over(trailing_window)
    )
    return (
        zero_filled.withColumn("year_before", F.lag("records", 12).over(series_window))
        .withColumn(
            "growth",
            F.try_divide(F.col("records") - F.col("year_before"), "year_before"),
        )
        .withColumn("trailing_12", trailing_total)
    )


def compute_dashboard_totals(incidents: DataFrame) -> DataFrame:
    """Compute counts, arrest rate and distinct streets over a cube of year, type and area.

    ``grouped_by`` lists the dimensions in each row's grouping set. Incidents are pre-aggregated
    by street, so the cube expands those counts rather than raw rows into its eight grouping sets.
    """
    dimensions = ["yr", "type", "area"]
    street_counts = incidents.groupBy(
        F.year("timestamp").alias("yr"), F.lower("type").alias("type"), "area", "street"
    ).agg(
        row_count(),
        F.count_if("arrest").alias("arrests"),
        F.count("arrest").alias("decided"),
    )
    grouping_label = F.concat_ws(
        ",", *(F.when(F.grouping(name) == 0, name) for name in dimensions)
    )
    return (
        street_counts.cube(*dimensions)
        .agg(
            F.when(grouping_label == "", "all")
            .otherwise(grouping_label)
            .alias("grouped_by"),
            F.sum("records").alias("records"),
            F.sum("arrests").alias("arrests"),
            F.try_divide(F.sum("arrests"), F.sum("decided")).alias("arrest_rate"),
            F.count_distinct("street").alias("streets"),
        )
        .select(
            "grouped_by", *dimensions, "records", "arrests", "arrest_rate", "streets"
        )
    )


def build_code_lookup(incidents: DataFrame) -> DataFrame:
    """Build a lookup of the most frequent description per city and offence ``code``.

    Includes the number of records with a different description and the first and last timestamps.
    """
    description_counts = (
        incidents.dropna(subset=["code"])
        .groupBy(
            "city", "code", empty_to_null(lower_trim("description")).alias("wording")
        )
        .agg(
            row_count(),
            F.min("timestamp").alias("first"),
            F.max("timestamp").alias("last"),
        )
    )
    non_null_count = F.when(F.col("wording").isNotNull(), F.col("records")).otherwise(0)
    return description_counts.groupBy("city", "code").agg(
        most_frequent("wording").alias("description"),
        F.sum("records").alias("records"),
        (F.sum(non_null_count) - F.max(non_null_count)).alias("worded_otherwise"),
        F.min("first").alias("first_time"),
        F.max("last").alias("last_time"),
    )
