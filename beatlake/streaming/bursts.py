"""Sessionize reports by block to detect bursts, merging sessions that a late report bridges.

Spark's session windows either drop late rows or re-emit every session in each batch. Instead, the
sessions table serves as the state: each micro-batch merges its reports into the sessions of the
affected blocks and upserts only the changes.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from beatlake.functions.dates import to_epoch_seconds
from beatlake.storage.keyed import KeyedTable
from beatlake.streaming.running import StreamRun

SESSIONS_SCHEMA = (
    "block string, first_time timestamp_ntz, last_time timestamp_ntz, "
    "records bigint, arrests bigint"
)

# A gap over MAX_GAP_SECONDS ends a session. A session with at least MIN_RECORDS reports is a burst.
MAX_GAP_SECONDS = 72 * 3600
MIN_RECORDS = 3


def get_sessions_table(spark: SparkSession, root: str) -> KeyedTable:
    """Return the table of all sessions, bursts or not, maintained by :func:`start_block_bursts`."""
    return KeyedTable(
        spark, root, SESSIONS_SCHEMA, ["block", "first_time"], for_lookups=True
    )


def read_bursts(sessions: KeyedTable) -> DataFrame:
    """Read the sessions that currently have enough reports to count as bursts."""
    return sessions.read().filter(F.col("records") >= MIN_RECORDS)


def start_block_bursts(
    df: DataFrame, sessions: KeyedTable, run: StreamRun
) -> StreamingQuery:
    """Merge a stream with ``block``, ``timestamp`` and ``arrest`` columns into ``sessions``."""
    reports = df.dropna(subset=["block"]).select("block", "timestamp", "arrest")
    return run.upsert_into(
        reports,
        sessions,
        lambda batch: compute_session_changes(sessions.read(matching=batch), batch),
    )


def compute_session_changes(sessions: DataFrame, reports: DataFrame) -> DataFrame:
    """Return new and extended sessions, plus ``deleted`` tombstones for those merged into them.

    Reports in the same ``MAX_GAP_SECONDS`` time bucket always share a session, so they are
    pre-aggregated before the shuffle. Even for a heavily skewed block, the window partition then
    holds only a few rows per time bucket.
    """
    time_bucket = F.floor(to_epoch_seconds(F.col("timestamp")) / MAX_GAP_SECONDS).alias(
        "slot"
    )
    new_sessions = (
        reports.groupBy("block", time_bucket)
        .agg(
            F.min("timestamp").alias("first_time"),
            F.max("timestamp").alias("last_time"),
            F.count("*").alias("records"),
            F.count_if("arrest").alias("arrests"),
        )
        .drop("slot")
    )
    mergeable = _find_mergeable_sessions(sessions, reports).withColumn(
        "stored_as", F.col("first_time")
    )
    partial_sessions = new_sessions.unionByName(mergeable, allowMissingColumns=True)
    merged = (
        partial_sessions.withColumn("spell_no", _session_number())
        .groupBy("block", "spell_no")
        .agg(
            F.min("first_time").alias("start"),
            F.max("last_time").alias("last_time"),
            F.sum("records").alias("records"),
            F.sum("arrests").alias("arrests"),
            F.collect_list("stored_as").alias("old_starts"),
            F.bool_or(F.col("stored_as").isNull()).alias("changed"),
        )
        .filter("changed")
    )
    start_times = F.explode(F.array_union(F.array("start"), "old_starts"))
    return merged.withColumn("first_time", start_times).select(
        *sessions.columns, (F.col("first_time") != F.col("start")).alias("deleted")
    )


def _find_mergeable_sessions(sessions: DataFrame, reports: DataFrame) -> DataFrame:
    """Return the sessions within the maximum gap of the time range of their block's new reports."""
    time_ranges = reports.groupBy(F.col("block").alias("new_block")).agg(
        (to_epoch_seconds(F.min("timestamp")) - MAX_GAP_SECONDS).alias("earliest"),
        (to_epoch_seconds(F.max("timestamp")) + MAX_GAP_SECONDS).alias("latest"),
    )
    join_condition = [
        F.col("block") == F.col("new_block"),
        to_epoch_seconds(F.col("last_time")) >= F.col("earliest"),
        to_epoch_seconds(F.col("first_time")) <= F.col("latest"),
    ]
    return sessions.join(time_ranges, join_condition, "left_semi")


def _session_number() -> Column:
    window = Window.partitionBy("block").orderBy("first_time", "stored_as")
    previous_end = F.max("last_time").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    gap_seconds = to_epoch_seconds(F.col("first_time")) - to_epoch_seconds(previous_end)
    return F.count_if(gap_seconds > MAX_GAP_SECONDS).over(window)
