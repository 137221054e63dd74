"""Schemas and reader for the typed ``<name>.parquet`` tables used by the named queries."""

import operator
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from beatlake.operators import cleaning
from beatlake.operators.frames import union_all
from beatlake.sources.cities import ARVENPORT, CITIES
from beatlake.sources.lines import ExportLines
from beatlake.sources.spec import Source

SCHEMAS = {
    **{source.table: source.schema for source in CITIES},
    "updates_a": ARVENPORT.schema,
    "csv_lines": "file_path string, line_no bigint, line_text string",
    "portal_pages": (
        "page_id bigint, city string, url string, fetched_at timestamp_ntz, html string"
    ),
    "dataset_catalog": (
        "city string, dataset string, result_id string, homepage_url string, download_url string"
    ),
    "offense_categories": "city string, description string, category string",
    "status_outcomes": "city string, status string, outcome string",
    "police_areas": (
        "city string, area string, population int, boundary array<struct<lon double, lat double>>"
    ),
}


@dataclass(frozen=True)
class TableReader:
    """Reads the tables in ``folder`` with their declared schemas."""

    spark: SparkSession
    folder: str

    def read(self, name: str) -> DataFrame:
        """Read a table by name, without transformations."""
        return self._scan(name, SCHEMAS[name])

    def downloads(self, sources: Sequence[Source]) -> DataFrame:
        """Return the lines of all files downloaded for the cities, including non-export files."""
        city_filters = [
            F.col("file_path").startswith(source.landing_prefix) for source in sources
        ]
        return self.read("csv_lines").filter(reduce(operator.or_, city_filters))

    def exports(self, sources: Sequence[Source]) -> ExportLines:
        """Return the lines of the cities' CSV exports."""
        return ExportLines(self.downloads(sources), sources)

    def reports(self, source: Source) -> DataFrame:
        """Return a city's typed reports, without deduplication or date parsing."""
        if source.table is None:
            raise ValueError(
                f"{source.city} has no typed table; its reports come as CSV files"
            )
        return self._scan(source.table, source.schema)

    def dated(self, source: Source) -> DataFrame:
        """Return a city's reports with a valid parsed ``timestamp``, including duplicates."""
        return cleaning.dated(self.reports(source), source)

    def incidents(self, source: Source) -> DataFrame:
        """Return a city's deduplicated reports with valid dates, keeping the source columns."""
        return cleaning.deduplicate_rows(self.dated(source))

    def clean(self, source: Source) -> DataFrame:
        """Return a city's incidents in the nine-column common schema."""
        return cleaning.clean(self.dated(source), source)

    def common_reports(
        self, *fields: str, sources: Sequence[Source] = CITIES
    ) -> DataFrame:
        """Like :meth:`common_incidents`, but keeps duplicates, which avoids a shuffle."""
        columns = ["city", "timestamp", *fields]
        return union_all(
            cleaning.cast_common_columns(self.dated(x), x, columns) for x in sources
        )

    def common_incidents(
        self,
        *fields: str,
        sources: Sequence[Source] = CITIES,
        listed_only: bool = False,
    ) -> DataFrame:
        """Union the cities' incidents, with ``city``, ``timestamp`` and the given common fields."""

        def read_city_incidents(source: Source) -> DataFrame:
            incidents = self.incidents(source)
            if listed_only:
                incidents = incidents.filter(cleaning.in_years(source.years))
            return cleaning.cast_common_columns(
                incidents, source, ["city", "timestamp", *fields]
            )

        return union_all(map(read_city_incidents, sources))

    def _scan(self, name: str, schema: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(f"{self.folder}/{name}.parquet")
