"""Row count reconciliation and date coverage audits for each city."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from beatlake.functions.values import fingerprint, row_count
from beatlake.operators.cleaning import build_common_column, in_years, with_timestamp
from beatlake.sources.spec import Source

MINUTES_PER_DAY = 24 * 60


def reconcile_row_counts(reports_df: DataFrame, source: Source) -> DataFrame:
    """Return one row that splits a city's raw row count into staged rows and four drop reasons."""
    parsed_df = with_timestamp(reports_df, source)
    has_valid_date = F.col("timestamp").isNotNull()
    outcome = (
        F.when(F.col(source.date_column).isNull(), "null_date")
        .when(~has_valid_date, "bad_date")
        .when(in_years(source.years), "staged")
        .otherwise("unlisted_year")
    )
    hashes = fingerprint(parsed_df.drop(source.date_column).columns)
    hash_counts_df = (
        parsed_df.withColumns({"fate": outcome, **hashes})
        .groupBy("fate", *hashes)
        .agg(row_count())
    )

    def count_rows_with_outcome(*outcomes: str, exclude_per_group: int = 0):
        return F.sum(
            F.when(F.col("fate").isin(*outcomes), F.col("records") - exclude_per_group)
        )

    totals_df = hash_counts_df.agg(
        F.sum("records").alias("raw_rows"),
        count_rows_with_outcome("null_date").alias("null_date"),
        count_rows_with_outcome("bad_date").alias("bad_date"),
        count_rows_with_outcome("staged", "unlisted_year", exclude_per_group=1).alias(
            "repeats"
        ),
        F.count_if(F.col("fate") == "unlisted_year").alias("unlisted_year"),
        F.count_if(F.col("fate") == "staged").alias("staged"),
    )
    return totals_df.fillna(0).select(F.lit(source.city).alias("city"), "*")


def profile_rejected_dates(reports_df: DataFrame, source: Source) -> DataFrame:
    """Count a city's invalid date strings by pattern (``shape``), with digits as 9 and letters as A.

    One frequent pattern indicates that the publisher changed its format. A pattern that matches the
    valid format indicates nonexistent dates or times.
    """
    raw_date = F.col(source.date_column)
    pattern = F.regexp_replace(
        F.regexp_replace(raw_date, "[0-9]", "9"), "[A-Za-z]", "A"
    )
    return (
        with_timestamp(reports_df, source)
        .filter(raw_date.isNotNull() & F.col("timestamp").isNull())
        .groupBy(F.lit(source.city).alias("city"), pattern.alias("shape"))
        .agg(row_count(), F.min(raw_date).alias("example"))
    )


def count_placeholder_times(incidents_df: DataFrame) -> DataFrame:
    """Count incidents per city and year at dates and times used as placeholders for "unknown".

    ``excess`` is the ratio of the count to that expected from a uniform distribution over the days
    of the year or minutes of the day. Midnight and noon are checked only if ``minute_of_day`` is set.
    """
    day = F.col("timestamp").cast("date")
    minute = F.col("minute_of_day")
    days_in_year = F.dayofyear(F.make_date("yr", F.lit(12), F.lit(31)))
    placeholders = {
        "new_year": (F.dayofyear(day) == 1, 1 / days_in_year),
        "first_of_month": (F.dayofmonth(day) == 1, 12 / days_in_year),
        "midnight": (minute == 0, F.lit(1 / MINUTES_PER_DAY)),
        "noon": (minute == MINUTES_PER_DAY // 2, F.lit(1 / MINUTES_PER_DAY)),
    }
    placeholder_stats = [
        F.struct(
            F.lit(name).alias("placeholder"),
            F.count(condition).alias("judged"),
            F.count_if(condition).alias("records"),
            F.try_divide(
                F.count_if(condition), F.count(condition) * expected_share
            ).alias("excess"),
        )
        for name, (condition, expected_share) in placeholders.items()
    ]
    return (
        incidents_df.withColumn("yr", F.year("timestamp"))
        .groupBy("city", "yr")
        .agg(F.array(placeholder_stats).alias("tallies"))
        .select("city", "yr", F.inline("tallies"))
        .filter(F.col("judged") > 0)
    )


def compute_year_coverage(dated_df: DataFrame, source: Source) -> DataFrame:
    """Compare a city's timestamp years with its configured years and its own year column, if any."""
    year_counts_df = dated_df.groupBy(
        F.year("timestamp").alias("dated"),
        build_common_column(source, "declared_year").alias("declared"),
    ).agg(row_count())
    exploded_year = F.explode(
        F.array_distinct(F.array_compact(F.array("dated", "declared")))
    )
    is_timestamp_year, is_declared_year = (
        F.col(x).eqNullSafe(F.col("yr")) for x in ("dated", "declared")
    )
    has_year_column = F.lit("declared_year" in source.common)

    def count_rows_where(condition):
        return F.sum(F.when(condition, F.col("records")).otherwise(0))

    return (
        year_counts_df.withColumn("yr", exploded_year)
        .groupBy(F.lit(source.city).alias("city"), "yr")
        .agg(
            count_rows_where(is_timestamp_year).alias("dated_rows"),
            F.when(has_year_column, count_rows_where(is_declared_year)).alias(
                "declared_rows"
            ),
            F.when(
                has_year_column, count_rows_where(is_timestamp_year & ~is_declared_year)
            ).alias("disagreeing_rows"),
        )
        .withColumn("listed", F.col("yr").between(source.years[0], source.years[-1]))
    )


def find_coverage_gaps(
    dated_df: DataFrame, date_ranges_df: DataFrame, min_days: int = 5
) -> DataFrame:
    """Find runs of consecutive days with no reports for an ``area``, within its city's date range.

    Each area is reduced to its distinct days first, so a window partition has at most one row per day.
    """
    days_df = (
        dated_df.dropna(subset=["area"])
        .select("city", "area", F.col("timestamp").cast("date").alias("day"))
        .distinct()
        .join(date_ranges_df, "city")
        .filter(F.col("day").between(F.col("span_start"), F.col("span_end")))
    )
    area_window = Window.partitionBy("city", "area").orderBy("day")
    adjacent_days_df = days_df.withColumns(
        {
            "previous": F.lag("day").over(area_window),
            "following": F.lead("day").over(area_window),
        }
    )

    def build_gap(first_day, last_day):
        return F.struct(first_day.alias("first_day"), last_day.alias("last_day"))

    preceding_gap = build_gap(
        F.coalesce(F.date_add("previous", 1), "span_start"), F.date_sub("day", 1)
    )
    trailing_gap = F.when(
        F.col("following").isNull(), build_gap(F.date_add("day", 1), F.col("span_end"))
    )
    return (
        adjacent_days_df.select(
            "city", "area", F.inline(F.array(preceding_gap, trailing_gap))
        )
        .withColumn("gap_days", F.datediff("last_day", "first_day") + 1)
        .filter(F.col("gap_days") >= min_days)
    )
