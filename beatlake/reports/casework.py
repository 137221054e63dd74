"""Case metrics: reporting delays, open-case backlog and clearance rates."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from beatlake.functions.dates import month_start
from beatlake.functions.text import lower_trim
from beatlake.functions.values import row_count
from beatlake.operators.calendars import explode_months_in_years
from beatlake.operators.cleaning import in_years
from beatlake.operators.quantiles import percentile, rank_values
from beatlake.storage.scratch import materialize

LATE_THRESHOLD_DAYS = 30

# Maps each standardized case outcome to the name of its count column.
OUTCOMES = {
    "arrest": "arrests",
    "closed_otherwise": "closed_otherwise",
    "open": "still_open",
}


def compute_reporting_delays(
    incidents: DataFrame, group_column: str, reported_at: Column
) -> DataFrame:
    """Summarize calendar days from offence to ``reported_at``, per year and ``group_column``.

    Null and negative delays are excluded from the delay statistics. Quantiles are exact.
    """
    delay_days = F.datediff(reported_at, "timestamp")
    delays = incidents.select(
        F.year("timestamp").alias("yr"), group_column, delay_days.alias("delay")
    )
    delay = F.col("delay")
    valid_count = F.col("ranks")
    return (
        rank_values(
            delays.withColumn("delay", F.when(delay >= 0, delay)),
            ["yr", group_column],
            "delay",
        )
        .groupBy("yr", group_column)
        .agg(
            F.sum("occurrences").alias("records"),
            F.sum(valid_count).alias("measured"),
            F.sum(F.when(delay > LATE_THRESHOLD_DAYS, valid_count).otherwise(0)).alias(
                f"over_{LATE_THRESHOLD_DAYS}_days"
            ),
            F.try_divide(F.sum(delay * valid_count), F.sum(valid_count)).alias(
                "avg_days"
            ),
            percentile("delay", 50).alias("median_days"),
            percentile("delay", 90).alias("p90_days"),
        )
    )


def compute_backlog(
    incidents: DataFrame, area: Column, cleared: Column, years: range
) -> DataFrame:
    """Count cases opened, closed and still open per area for every month in ``years``.

    A case opens at its ``timestamp``. It closes at ``cleared`` unless that is null or earlier.
    Cases from before the first year count towards the backlog.
    """
    cases = incidents.select(area.alias("area"), "timestamp", cleared.alias("cleared"))
    closed_month = F.when(
        F.col("cleared") >= F.col("timestamp"), month_start("cleared")
    )
    events = F.posexplode(F.array(month_start("timestamp"), closed_month)).alias(
        "step", "trunc_to_mon"
    )
    monthly_counts = materialize(
        cases.select("area", events)
        .dropna(subset=["trunc_to_mon"])
        .groupBy("area", "trunc_to_mon")
        .agg(
            F.count_if(F.col("step") == 0).alias("opened"),
            F.count_if(F.col("step") == 1).alias("closed"),
        ),
        "case-flows",
    )
    date_spine = (
        monthly_counts.select("area")
        .distinct()
        .select("area", explode_months_in_years(years))
    )
    cumulative_window = Window.partitionBy("area").orderBy("trunc_to_mon")
    return (
        monthly_counts.unionByName(date_spine, allowMissingColumns=True)
        .fillna(0, subset=["opened", "closed"])
        .groupBy("area", "trunc_to_mon")
        .agg(F.sum("opened").alias("opened"), F.sum("closed").alias("closed"))
        .withColumn(
            "still_open",
            F.sum(F.col("opened") - F.col("closed")).over(cumulative_window),
        )
        .filter(in_years(years, "trunc_to_mon"))
    )


def clearance(incidents: DataFrame, status_outcomes: DataFrame) -> DataFrame:
    """Count incidents by outcome per city and year, with arrest and clearance rates.

    A ``status`` maps to an outcome only if its city's entries in the manually curated lookup all
    agree. The rates exclude incidents with an unknown outcome.
    """
    status = lower_trim("status").alias("status")
    outcome_lookup = (
        status_outcomes.filter(F.col("outcome").isin(*OUTCOMES))
        .groupBy("city", status)
        .agg(
            F.when(F.min("outcome") == F.max("outcome"), F.min("outcome")).alias(
                "outcome"
            )
        )
    )
    counts = incidents.groupBy("city", F.year("timestamp").alias("yr"), status).agg(
        row_count()
    )
    outcome_aggs = [
        F.sum(
            F.col("records") * F.col("outcome").eqNullSafe(outcome).cast("int")
        ).alias(name)
        for outcome, name in {**OUTCOMES, None: "unknown_outcome"}.items()
    ]
    known_count = F.col("records") - F.col("unknown_outcome")
    return (
        counts.join(outcome_lookup, ["city", "status"], "left")
        .groupBy("city", "yr")
        .agg(F.sum("records").alias("records"), *outcome_aggs)
        .withColumn("arrest_rate", F.try_divide("arrests", known_count))
        .withColumn(
            "clearance_rate",
            F.try_divide(known_count - F.col("still_open"), known_count),
        )
    )
