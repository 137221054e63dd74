"""Named queries that stream stored data to completion and return the contents of the sink."""

from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from beatlake.functions.values import row_count
from beatlake.operators.cleaning import get_clean_schema, dated
from beatlake.operators.frames import union_all
from beatlake.plans.lake import Lake
from beatlake.session import run_concurrently
from beatlake.sources.cities import ARVENPORT, BEL_TARROW, CITIES
from beatlake.sources.spec import Source
from beatlake.sources.tables import TableReader
from beatlake.storage.scratch import new_scratch_path
from beatlake.streaming import alerts, bursts, cases, incidents, ingest
from beatlake.streaming.running import REPLAY_BATCHES, StreamRun, replay_as_stream


def stream_csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the landed files into monthly partitions and count rows per file and month."""
    lake = Lake.scratch(spark)
    lake.landing.land(TableReader(spark, data_dir).downloads(CITIES))

    def ingest_source(source: Source) -> DataFrame:
        files_per_batch = ceil(lake.landing.count_files(source) / REPLAY_BATCHES)
        ingest.start_ingest(
            lake, source, _new_run(spark), files_per_batch
        ).awaitTermination()
        ingested_df = lake.organized(source, with_file_path=True).read()
        return ingested_df.select(
            "file_path", "timestamp", F.lit(source.slug).alias("city_slug")
        )

    month_cols = [F.year("timestamp").alias("yr"), F.month("timestamp").alias("mon")]
    return (
        union_all(run_concurrently(spark, ingest_source, CITIES))
        .groupBy("file_path", *month_cols, "city_slug")
        .agg(
            row_count(),
            F.min("timestamp").alias("first_time"),
            F.max("timestamp").alias("last_time"),
        )
    )


def stream_clean_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean and deduplicate Bel Tarrow's report stream, however late the duplicates arrive."""
    stream_df = replay_as_stream(TableReader(spark, data_dir).reports(BEL_TARROW))
    output_path = new_scratch_path(spark, "clean")
    incidents.start_cleaning(
        stream_df, BEL_TARROW, output_path, _new_run(spark)
    ).awaitTermination()
    return spark.read.schema(get_clean_schema(BEL_TARROW)).parquet(output_path)


def stream_monthly_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the cross-city monthly mart incrementally from one stream per city."""
    tables = TableReader(spark, data_dir)
    streams = run_concurrently(
        spark, lambda source: replay_as_stream(tables.reports(source)), CITIES
    )
    mart = incidents.get_monthly_mart_table(spark, new_scratch_path(spark, "mart"))
    streams_by_source = dict(zip(CITIES, streams, strict=True))
    incidents.start_monthly_mart(
        streams_by_source, mart, _new_run(spark)
    ).awaitTermination()
    return mart.read()


def stream_case_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest state of each case in a stream of out-of-order updates."""
    updates_df = TableReader(spark, data_dir).read("updates_a")
    stream_df = replay_as_stream(
        updates_df.select("case_number", "updated_on", "primary_type", "arrest")
    )
    table = cases.get_case_status_table(spark, new_scratch_path(spark, "case-status"))
    cases.start_case_status(stream_df, table, _new_run(spark)).awaitTermination()
    return table.read()


def stream_beat_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the weeks in which an Arvenport beat had a high per-capita report rate."""
    tables = TableReader(spark, data_dir)
    stream_df = replay_as_stream(tables.reports(ARVENPORT).select("date_text", "beat"))
    table = alerts.get_alerts_table(spark, new_scratch_path(spark, "alerts"))
    areas_df = tables.read("police_areas")
    alerts.start_beat_alerts(
        stream_df, ARVENPORT, areas_df, table, _new_run(spark)
    ).awaitTermination()
    return table.read()


def stream_block_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return Arvenport's per-block sessions of three or more reports, with gaps up to 72 hours."""
    stream_df = replay_as_stream(
        TableReader(spark, data_dir)
        .reports(ARVENPORT)
        .select("date_text", "block", "arrest")
    )
    sessions = bursts.get_sessions_table(spark, new_scratch_path(spark, "spells"))
    bursts.start_block_bursts(
        dated(stream_df, ARVENPORT), sessions, _new_run(spark)
    ).awaitTermination()
    return bursts.read_bursts(sessions)


def _new_run(spark: SparkSession) -> StreamRun:
    return StreamRun(new_scratch_path(spark, "checkpoint"))
