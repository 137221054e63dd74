"""Validated ingestion: each record is stored with typed columns or quarantined with a reason.

Each city has two partitions, ``<city slug>/outcome=accepted`` and ``outcome=quarantined``. Both
are written in a single pass, so no line is parsed twice.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from beatlake.functions.csv_text import (
    has_unclosed_quote,
    is_complete_record,
    split_raw_fields,
)
from beatlake.functions.values import once
from beatlake.operators.frames import union_all
from beatlake.operators.records import (
    first_invalid_position,
    filter_by_layout,
    build_typed_columns,
    with_parsed_fields,
)
from beatlake.session import run_concurrently
from beatlake.sources.lines import ExportLines, filter_city_records
from beatlake.sources.spec import Layout, Source

VALIDATION_SCHEMA = "file_path string, line_no bigint, reason string, bad_position int, line_text string"
VALIDATION_COLUMNS = ("file_path", "line_no", "reason", "bad_position", "line_text")


def judge_records(records: DataFrame, source: Source) -> DataFrame:
    """Parse and validate a city's records, returning typed columns and any rejection ``reason``.

    The first failing check is reported, in this order: ``open_quote``, ``field_count``,
    ``bad_value`` (with the field's ``bad_position``), ``no_date`` and ``bad_date``. Only rejected
    records retain their raw text.
    """
    parsed = with_parsed_fields(filter_city_records(records, source), source)
    return union_all(
        _validate_records(filter_by_layout(parsed, source, x), source, x)
        for x in source.layouts
    )


def _validate_records(records: DataFrame, source: Source, layout: Layout) -> DataFrame:
    has_open_quote = has_unclosed_quote(split_raw_fields("line_text"))
    malformed_reason = F.when(has_open_quote, "open_quote").otherwise("field_count")
    reason = (
        F.when(~is_complete_record("line_text", len(layout.fields)), malformed_reason)
        .when(F.col("unfit").isNotNull(), "bad_value")
        .when(F.col(source.date_column).isNull(), "no_date")
        .when(source.date_format.parse(source.date_column).isNull(), "bad_date")
    )
    return (
        records.select("*", *build_typed_columns(source, layout))
        .withColumn("unfit", once(first_invalid_position(layout)))
        .withColumn("reason", reason)
        .select(
            "file_path",
            "line_no",
            "reason",
            F.when(F.col("reason") == "bad_value", F.col("unfit")).alias(
                "bad_position"
            ),
            F.when(F.col("reason").isNotNull(), F.col("line_text")).alias("line_text"),
            *source.column_names,
        )
    )


class ValidatedLoad:
    """Writes and reads the accepted and quarantined records of each source under ``root``."""

    def __init__(self, spark: SparkSession, root: str, sources: Sequence[Source]):
        self.spark = spark
        self.root = root
        self.sources = sources

    def load(self, exports: ExportLines) -> None:
        """Overwrite the stored records and reconcile counts to detect lost or duplicated rows."""
        records = exports.records()
        outcome = F.when(F.col("reason").isNull(), "accepted").otherwise("quarantined")

        def write_source(source: Source) -> None:
            judge_records(records, source).withColumn("outcome", outcome).write.option(
                "partitionOverwriteMode", "static"
            ).parquet(
                f"{self.root}/{source.slug}", mode="overwrite", partitionBy="outcome"
            )

        run_concurrently(self.spark, write_source, self.sources)
        if mismatched_files := [
            row.file_path for row in self.unbalanced_files(records).collect()
        ]:
            raise RuntimeError(
                f"records differ from accepted plus rejected in {mismatched_files}"
            )

    def accepted(self, source: Source) -> DataFrame:
        """Return a city's valid, typed records with their source file and line number."""
        valid_records = self._stored(source).filter(F.col("outcome") == "accepted")
        return valid_records.select("file_path", "line_no", *source.column_names)

    def quarantined(self) -> DataFrame:
        """Return the rejected lines from all sources with their rejection reason."""
        return union_all(
            self._stored(source)
            .filter(F.col("outcome") == "quarantined")
            .select(*VALIDATION_COLUMNS)
            for source in self.sources
        )

    def unbalanced_files(self, records: DataFrame) -> DataFrame:
        """Return the files whose stored row count differs from their input record count."""

        def get_expected_records(source: Source) -> DataFrame:
            has_layout = source.layout_of("file_path").isNotNull()
            return filter_city_records(records, source).filter(has_layout)

        signed_counts = [
            df.select("file_path", F.lit(sign).alias("amount"))
            for source in self.sources
            for df, sign in (
                (get_expected_records(source), 1),
                (self._stored(source), -1),
            )
        ]
        count_diffs = (
            union_all(signed_counts)
            .groupBy("file_path")
            .agg(F.sum("amount").alias("missing"))
        )
        return count_diffs.filter(F.col("missing") != 0)

    def _stored(self, source: Source) -> DataFrame:
        schema = f"{VALIDATION_SCHEMA}, {source.schema}, outcome string"
        return self.spark.read.schema(schema).parquet(f"{self.root}/{source.slug}")
