"""Exports as a table of numbered lines, for jobs that need line numbers or the raw text."""

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from beatlake.functions.csv_text import is_record, split_fields
from beatlake.functions.paths import CSV_SUFFIX
from beatlake.operators.ranking import top_n_per_group
from beatlake.operators.records import cast_records, with_parsed_fields
from beatlake.sources.spec import Source
from beatlake.storage.scratch import materialize


class ExportLines:
    """Reads the cities' exports from rows of ``file_path``, ``line_no`` and ``line_text``.

    Line numbers only define the order; they need not start at 1 or be consecutive.
    """

    def __init__(self, lines: DataFrame, sources: Sequence[Source]):
        path = F.col("file_path")
        city_slug = F.coalesce(
            *(
                F.when(path.startswith(source.landing_prefix), source.slug)
                for source in sources
            )
        )
        self.sources = sources
        self._lines = (
            lines.filter(path.endswith(CSV_SUFFIX))
            .withColumn("city_slug", city_slug)
            .dropna(subset=["city_slug"])
        )

    @cached_property
    def _extents(self) -> DataFrame:
        """The first and last line number of each export, computed without reading the text."""
        bounds = [
            F.min("line_no").alias("header_no"),
            F.max("line_no").alias("last_no"),
        ]
        return materialize(
            self._lines.groupBy("file_path").agg(*bounds), "line-extents"
        )

    @cached_property
    def _last_header_no(self) -> int:
        """The highest header line number, pushed down as a filter so scans skip most lines."""
        return self._extents.agg(F.max("header_no")).first()[0] or 0

    def headers(self) -> DataFrame:
        """Return each export's ``file_path``, ``city_slug`` and header fields as ``names``."""
        return (
            self._lines.filter(F.col("line_no") <= self._last_header_no)
            .join(self._extents, "file_path")
            .filter(F.col("line_no") == F.col("header_no"))
            .select("file_path", "city_slug", split_fields("line_text").alias("names"))
        )

    def versions(self) -> DataFrame:
        """Return each export's ``file_path`` with a checksum of its raw lines as ``version``."""
        checksum = F.bit_xor(F.xxhash64("line_no", "line_text"))
        return self._lines.groupBy("file_path").agg(checksum.alias("version"))

    def records(self) -> DataFrame:
        """Return the record lines with their ``city_slug``, excluding headers and blank lines."""
        return (
            self._lines.filter(is_record("line_text"))
            .join(self._extents, "file_path")
            .filter(F.col("line_no") > F.col("header_no"))
            .drop("header_no", "last_no")
        )

    def first_records(self, limit: int) -> DataFrame:
        """Return the first ``limit`` records of each export, numbered from 1 as ``record_no``.

        The lines just after the headers are scanned first. An export is fully scanned only if
        blank lines or gaps in its numbering leave too few records in that range.
        """
        cutoff = self._last_header_no + 2 * limit
        candidates = self.records().filter(F.col("line_no") <= cutoff)
        complete = (
            candidates.groupBy("file_path").count().filter(F.col("count") >= limit)
        )
        truncated = self._extents.filter(F.col("last_no") > cutoff)
        incomplete = truncated.join(complete, "file_path", "left_anti")
        if not incomplete.isEmpty():
            tail = self.records().filter(F.col("line_no") > cutoff)
            fallback = tail.join(
                materialize(incomplete, "short-exports"), "file_path", "left_semi"
            )
            candidates = candidates.unionByName(fallback)
        return top_n_per_group(
            candidates, ["file_path"], ["line_no"], limit, "record_no"
        )


def filter_city_records(records: DataFrame, source: Source) -> DataFrame:
    """Return the record lines that belong to a city's exports."""
    return records.filter(F.col("file_path").startswith(source.landing_prefix))


def parse_record_lines(
    records: DataFrame, source: Source, keep_cols: Sequence[str] = ("file_path",)
) -> DataFrame:
    """Parse a city's record lines into typed columns, the same way landed files are read."""
    return cast_records(
        with_parsed_fields(filter_city_records(records, source), source),
        source,
        keep_cols,
    )
