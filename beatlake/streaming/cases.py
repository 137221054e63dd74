"""Track the latest state of each case from a stream of out-of-order updates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from beatlake.storage.keyed import KeyedTable
from beatlake.streaming.repeats import deduplicate_stream
from beatlake.streaming.running import StreamRun

CASE_STATUS_SCHEMA = (
    "case_number string, edits bigint, first_update timestamp_ntz, last_update timestamp_ntz, "
    "primary_type string, arrest boolean, first_arrest timestamp_ntz"
)


def get_case_status_table(spark: SparkSession, root: str) -> KeyedTable:
    """Return the table maintained by :func:`start_case_status`."""
    return KeyedTable(spark, root, CASE_STATUS_SCHEMA, ["case_number"])


def case_status(updates: DataFrame) -> DataFrame:
    """Return each case's number of distinct edit times, latest state and first arrest time.

    Min and max aggregates don't depend on arrival order. Edit times are deduplicated in a separate
    step, so the aggregation state stays one small row per case however often it is edited.
    """
    dedup_keys = ["case_number", "updated_on"]
    valid_updates = updates.dropna(subset=dedup_keys).select(
        *dedup_keys, "primary_type", "arrest"
    )
    new_edits = deduplicate_stream(valid_updates, dedup_keys).withColumn(
        "is_new_edit", F.lit(True)
    )
    latest = F.max(F.struct("updated_on", "primary_type", "arrest"))
    return (
        valid_updates.withColumn("is_new_edit", F.lit(False))
        .unionByName(new_edits)
        .groupBy("case_number")
        .agg(
            F.count_if("is_new_edit").alias("edits"),
            F.min("updated_on").alias("first_update"),
            latest["updated_on"].alias("last_update"),
            latest["primary_type"].alias("primary_type"),
            latest["arrest"].alias("arrest"),
            F.min(F.when(F.col("arrest"), F.col("updated_on"))).alias("first_arrest"),
        )
    )


def start_case_status(
    updates: DataFrame, table: KeyedTable, run: StreamRun
) -> StreamingQuery:
    """Start a query that upserts the cases affected by each micro-batch of updates."""
    return run.upsert_into(case_status(updates), table)
