"""Detect duplicates left after cleaning: repeated IDs, near-duplicates and events with several IDs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from beatlake.functions.dates import to_epoch_seconds
from beatlake.functions.text import normalize_whitespace
from beatlake.functions.values import to_canonical_strings, fingerprint, once, row_count
from beatlake.operators.cleaning import deduplicate_rows
from beatlake.operators.sequences import (
    SKEW_THRESHOLD,
    crowded_keys,
    with_sequence_columns,
)
from beatlake.storage.scratch import materialize


def find_duplicate_ids(incidents_df: DataFrame) -> DataFrame:
    """Find IDs shared by multiple incidents in the same city.

    A single timestamp and type suggest one edited event; multiple values suggest a reused ID.
    """
    return (
        incidents_df.dropna(subset=["id"])
        .groupBy("city", "id")
        .agg(
            row_count(),
            F.min("timestamp").alias("first_time"),
            F.max("timestamp").alias("last_time"),
            F.count_distinct(F.lower("type")).alias("distinct_types"),
        )
        .filter(F.col("records") > 1)
    )


def count_near_duplicates(dated_df: DataFrame) -> DataFrame:
    """For each column, count the incidents that differ from another incident only in that column.

    ``surplus`` is the number of rows that would be dropped if deduplication ignored the column.
    Near-duplicates match exactly on one half of the columns, so each half's hash is used as a
    blocking key and only the few rows that share one are compared further.
    """
    columns = dated_df.columns
    column_halves = [columns[0::2], columns[1::2]]
    digests = F.array([F.struct(*fingerprint(half).values()) for half in column_halves])
    incidents_df = materialize(
        deduplicate_rows(dated_df).withColumn("digests", digests), "incidents"
    )
    exploded_df = incidents_df.select(
        *columns, F.posexplode("digests").alias("half", "digest")
    )
    shared_digests_df = (
        exploded_df.groupBy("half", "digest").count().filter(F.col("count") > 1)
    )

    string_columns = to_canonical_strings(dated_df.dtypes)
    other_half = F.when(F.col("half") == 0, F.array(string_columns[1::2])).otherwise(
        F.array(string_columns[0::2])
    )
    remaining_values = F.filter(
        "values", lambda _, position: position != F.col("left_out")
    )
    column_name = F.get(F.lit(columns), 2 * F.col("left_out") + 1 - F.col("half"))
    return (
        exploded_df.join(
            materialize(shared_digests_df, "shared-halves"),
            ["half", "digest"],
            "left_semi",
        )
        .select("half", "digest", other_half.alias("values"))
        .select("*", F.posexplode("values").alias("left_out", "value"))
        .groupBy(
            "half", "digest", "left_out", F.unhex(F.md5(F.to_json(remaining_values)))
        )
        .agg(row_count())
        .filter(F.col("records") > 1)
        .groupBy(column_name.alias("column_name"))
        .agg(
            F.sum("records").alias("records"),
            F.sum(F.col("records") - 1).alias("surplus"),
        )
    )


def find_probable_duplicates(
    dated_df: DataFrame, max_gap_minutes: int = 30, skew_threshold: int = SKEW_THRESHOLD
) -> DataFrame:
    """Find reports that closely follow one with the same block and type but another case number.

    Only consecutive reports are compared, so the cost scales with the number of reports, not pairs.
    """
    partition_keys = ["block", "type"]
    order_columns = ["time_stamp", "case_number"]
    reports_df = (
        dated_df.dropna(subset=["case_number", "block", "primary_type"])
        .select(
            once(F.upper(normalize_whitespace("block"))).alias("block"),
            F.lower("primary_type").alias("type"),
            F.col("timestamp").alias("time_stamp"),
            "case_number",
        )
        .filter(F.col("block") != "")
    )
    gap_seconds = to_epoch_seconds(F.col("time_stamp")) - to_epoch_seconds(
        F.col("previous.time_stamp")
    )
    previous_case = F.col("previous.case_number")
    return (
        with_sequence_columns(
            reports_df.distinct(),
            partition_keys,
            order_columns,
            crowded_keys(reports_df, partition_keys, skew_threshold),
        )
        .filter(
            (previous_case != F.col("case_number"))
            & (gap_seconds <= max_gap_minutes * 60)
        )
        .select(
            *partition_keys,
            *order_columns,
            previous_case.alias("earlier_case"),
            gap_seconds.cast("int").alias("seconds_apart"),
        )
    )
