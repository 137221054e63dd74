"""Clean report streams and maintain the monthly mart, using the same rules as the batch jobs.

The deduplication state holds only a fingerprint and a timestamp per incident, not the full row.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from beatlake.functions.values import FINGERPRINT_COLUMNS, fingerprint
from beatlake.operators import cleaning, marts
from beatlake.operators.frames import union_all
from beatlake.sources.spec import Source
from beatlake.storage.keyed import KeyedTable
from beatlake.streaming.repeats import deduplicate_stream
from beatlake.streaming.running import StreamRun

MONTHLY_MART_SCHEMA = (
    "city string, trunc_to_mon timestamp_ntz, records bigint, "
    "youngest_victim int, avg_victim_age double, oldest_victim int"
)


def start_cleaning(
    reports: DataFrame, source: Source, output_path: str, run: StreamRun
) -> StreamingQuery:
    """Clean and deduplicate a report stream, appending each incident to Parquet when first seen."""
    df = _select_with_fingerprint(
        cleaning.dated(reports, source), source, cleaning.CLEAN_COLUMNS
    )
    writer = (
        _deduplicate_incidents(df)
        .writeStream.format("parquet")
        .option("path", output_path)
    )
    return run.start(reports.sparkSession, writer)


def get_monthly_mart_table(spark: SparkSession, root: str) -> KeyedTable:
    """Return the cross-city mart table maintained by :func:`start_monthly_mart`."""
    return KeyedTable(spark, root, MONTHLY_MART_SCHEMA, ["city", "trunc_to_mon"])


def start_monthly_mart(
    streams: Mapping[Source, DataFrame], mart: KeyedTable, run: StreamRun
) -> StreamingQuery:
    """Upsert the months changed by each micro-batch of the city streams, however late the data."""

    def prepare_stream(source: Source) -> DataFrame:
        df = cleaning.dated(streams[source], source).filter(
            cleaning.in_years(source.years)
        )
        return _select_with_fingerprint(df, source, ["city", "timestamp", "victim_age"])

    incidents = _deduplicate_incidents(union_all(map(prepare_stream, streams)))
    return run.upsert_into(marts.cities_per_month(incidents, "timestamp"), mart)


def _select_with_fingerprint(
    df: DataFrame, source: Source, columns: Sequence[str]
) -> DataFrame:
    """Select the given common columns, plus a fingerprint of the city and the full report."""
    with_city = df.withColumn("of_city", F.lit(source.city))
    common_columns = [
        cleaning.build_common_column(source, name).alias(name) for name in columns
    ]
    return with_city.withColumns(fingerprint(with_city.columns)).select(
        *common_columns, *FINGERPRINT_COLUMNS
    )


def _deduplicate_incidents(fingerprinted: DataFrame) -> DataFrame:
    return deduplicate_stream(fingerprinted, [*FINGERPRINT_COLUMNS, "timestamp"]).drop(
        *FINGERPRINT_COLUMNS
    )
