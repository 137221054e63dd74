"""Alerts for beats with a high per-capita report count over a sliding seven-day window."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from beatlake.functions.values import row_count
from beatlake.operators.cleaning import cast_common_columns, dated
from beatlake.sources.spec import Source
from beatlake.storage.keyed import KeyedTable
from beatlake.streaming.running import StreamRun

ALERTS_SCHEMA = "beat string, window_start timestamp_ntz, records bigint, population int, per_1000 double"

# An alert requires at least MIN_RECORDS reports and one per RESIDENTS_PER_REPORT residents.
MIN_RECORDS = 3
RESIDENTS_PER_REPORT = 2000


def get_alerts_table(spark: SparkSession, root: str) -> KeyedTable:
    """Return the table maintained by :func:`start_beat_alerts`."""
    return KeyedTable(spark, root, ALERTS_SCHEMA, ["beat", "window_start"])


def compute_beat_alerts(
    reports: DataFrame, source: Source, areas: DataFrame
) -> DataFrame:
    """Return each beat's seven-day windows, starting every midnight, that meet the thresholds."""
    population = F.col("population")
    records = F.col("records")
    populated_areas = areas.filter((F.col("city") == source.city) & (population > 0))
    return (
        cast_common_columns(dated(reports, source), source, ["area", "timestamp"])
        .groupBy("area", F.window("timestamp", "7 days", "1 day"))
        .agg(row_count())
        .join(populated_areas.select("area", population), "area")
        .filter(
            (records >= MIN_RECORDS) & (records * RESIDENTS_PER_REPORT >= population)
        )
        .select(
            F.col("area").alias("beat"),
            F.col("window.start").alias("window_start"),
            records,
            population,
            (1000 * records / population).alias("per_1000"),
        )
    )


def start_beat_alerts(
    reports: DataFrame,
    source: Source,
    areas: DataFrame,
    table: KeyedTable,
    run: StreamRun,
) -> StreamingQuery:
    """Upsert alerts as reports arrive. Counts only increase, so alerts are never retracted."""
    return run.upsert_into(compute_beat_alerts(reports, source, areas), table)
