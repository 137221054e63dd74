"""Audits that detect missing, truncated, unparseable or duplicate data in the landed files."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from beatlake.functions.csv_text import has_unclosed_quote, split_raw_fields
from beatlake.functions.paths import file_name_from_path
from beatlake.functions.values import FINGERPRINT_COLUMNS, fingerprint, row_count
from beatlake.operators.cleaning import dated, with_timestamp
from beatlake.operators.frames import union_all
from beatlake.sources.catalog import plan_downloads
from beatlake.sources.landing import Landing
from beatlake.sources.lines import ExportLines, parse_record_lines
from beatlake.sources.spec import Source
from beatlake.storage.scratch import materialize


def reconcile_lines(landing: Landing, sources: Sequence[Source]) -> DataFrame:
    """Compare each export's raw line count with its counts of CSV records and valid dates.

    ``nothing_dated`` indicates a layout mismatch: the load succeeds but writes no rows.
    """
    records_df = union_all(
        with_timestamp(landing.read(source), source).select("file_path", "timestamp")
        for source in sources
    )
    record_counts_df = records_df.groupBy("file_path").agg(
        F.count("*").alias("rows_read"), F.count("timestamp").alias("rows_dated")
    )
    return (
        landing.line_counts(sources)
        .join(record_counts_df, "file_path", "left")
        .fillna(0)
        .withColumn("balanced", F.col("line_count") - 1 == F.col("rows_read"))
        .withColumn(
            "nothing_dated", (F.col("rows_read") > 0) & (F.col("rows_dated") == 0)
        )
    )


def detect_truncated_exports(exports: ExportLines) -> DataFrame:
    """Return each export's ``records`` count and ``cut_off`` flag, both null if it has no records.

    An export is truncated if its last record has fewer fields than the header or an unclosed quote.
    """
    last_records_df = (
        exports.records()
        .groupBy("file_path")
        .agg(
            row_count(),
            split_raw_fields(F.max_by("line_text", "line_no")).alias("last_record"),
        )
    )
    is_truncated = (F.array_size("last_record") < F.size("names")) | has_unclosed_quote(
        "last_record"
    )
    landed_df = exports.headers().join(last_records_df, "file_path", "left")
    return landed_df.select(
        "file_path", "city_slug", "records", is_truncated.alias("cut_off")
    )


def audit_landing(catalog_df: DataFrame, exports: ExportLines) -> DataFrame:
    """Reconcile the catalog with the landed exports by city and file name, across all batches.

    A download's state is ``missing``, ``empty``, ``cut_off`` (truncated last record) or ``ok``.
    """
    join_keys = ["city_slug", "file_name"]
    expected_df = plan_downloads(catalog_df).select(*join_keys).dropna().distinct()
    landed_df = detect_truncated_exports(exports).withColumn(
        "file_name", file_name_from_path("file_path")
    )
    state = (
        F.when(F.col("file_path").isNull(), "missing")
        .when(F.col("records").isNull(), "empty")
        .when(F.col("cut_off"), "cut_off")
        .otherwise("ok")
    )
    return landed_df.join(
        expected_df.withColumn("expected", F.lit(True)), join_keys, "full"
    ).select(
        *join_keys,
        "file_path",
        F.col("expected").isNotNull().alias("in_catalog"),
        F.coalesce("records", F.lit(0)).alias("records"),
        state.alias("state"),
    )


def diff_refetched_exports(exports: ExportLines) -> DataFrame:
    """Count the records kept, added and removed between consecutive downloads of a dataset.

    Downloads of the same dataset share a city and file name and are ordered by path. Records are
    compared as text, and every occurrence of a duplicate is counted.
    """
    dataset_window = Window.partitionBy(
        "city_slug", file_name_from_path("file_path")
    ).orderBy("file_path")
    previous_path = F.lag("file_path").over(dataset_window).alias("replaces")
    file_pairs_df = materialize(
        exports.headers().select("file_path", previous_path).dropna(), "refetches"
    )
    exploded_paths = F.posexplode(F.array("replaces", "file_path")).alias(
        "is_new", "side"
    )

    new_count, old_count = F.col("new"), F.col("old")
    changes_df = (
        exports.records()
        .select(
            F.col("file_path").alias("side"),
            F.unhex(F.md5("line_text")).alias("digest"),
        )
        .join(file_pairs_df.select("file_path", exploded_paths), "side")
        .groupBy("file_path", "digest")
        .agg(F.sum("is_new").alias("new"), F.sum(1 - F.col("is_new")).alias("old"))
        .groupBy("file_path")
        .agg(
            F.sum(F.least(new_count, old_count)).alias("kept"),
            F.sum(new_count - F.least(new_count, old_count)).alias("added"),
            F.sum(old_count - F.least(new_count, old_count)).alias("removed"),
        )
    )
    return file_pairs_df.join(changes_df, "file_path", "left").fillna(0)


def find_overlapping_months(exports: ExportLines) -> DataFrame:
    """Find months present in multiple exports and count the records a per-file load would lose.

    A loader that overwrites the month partition for each file keeps only the last file's records.
    """
    month_keys = ["city_slug", "yr", "mon"]
    records_df = exports.records()
    keyed_df = union_all(_record_keys(records_df, source) for source in exports.sources)

    # Use grouping sets to aggregate by row fingerprint and by file in a single pass.
    grouped_df = keyed_df.groupingSets(
        [[*month_keys, *FINGERPRINT_COLUMNS], [*month_keys, "file_path"]],
        *month_keys,
        *FINGERPRINT_COLUMNS,
        "file_path",
    ).agg(row_count(), F.max("found_in").alias("last_file"))
    is_file_group = F.col("file_path").isNotNull()
    file_counts_df = grouped_df.groupBy(*month_keys, "last_file").agg(
        F.sum(F.when(is_file_group, F.col("records"))).alias("records"),
        F.count_if(~is_file_group).alias("last_seen_here"),
    )
    distinct_records = F.sum("last_seen_here")
    last_file_records = F.max_by("last_seen_here", "last_file")
    return (
        file_counts_df.groupBy(*month_keys)
        .agg(
            F.count("*").alias("exports"),
            F.sum("records").alias("records"),
            distinct_records.alias("distinct_records"),
            F.max("last_file").alias("last_file"),
            (distinct_records - last_file_records).alias("lost_if_overwritten"),
        )
        .filter(F.col("exports") > 1)
    )


def _record_keys(records_df: DataFrame, source: Source) -> DataFrame:
    dated_df = dated(parse_record_lines(records_df, source), source)
    hashes = fingerprint(dated_df.drop("file_path").columns)
    return dated_df.withColumns(hashes).select(
        F.lit(source.slug).alias("city_slug"),
        F.year("timestamp").alias("yr"),
        F.month("timestamp").alias("mon"),
        *hashes,
        "file_path",
        F.col("file_path").alias("found_in"),
    )
