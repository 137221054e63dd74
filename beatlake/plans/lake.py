"""Data lake zones, all under a single root.

``raw/csv/<city>/``      landed files
``raw/pq/<city>/``       converted: one typed Parquet dataset per export
``deliveries/<city>/``   rows ingested from deliveries or streams, retained for rebuilding months
``organized/<city>/``    month partitions with parsed dates and normalised column names
``clean/<city>/``        month partitions of incidents in the common nine-column schema
``_ledgers/``            metadata tracking what each zone contains from each export
"""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession

from beatlake.functions.paths import CONVERTED_PREFIX
from beatlake.functions.text import sql_name
from beatlake.operators.cleaning import get_clean_schema
from beatlake.operators.frames import create_empty_df
from beatlake.sources.landing import Landing
from beatlake.sources.spec import Source
from beatlake.storage.files import MetadataLog
from beatlake.storage.months import Month, MonthFolders
from beatlake.storage.scratch import new_scratch_path


class Lake:
    """A data lake at ``root``, on any file system accessible to all executors."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.landing = Landing(spark, root)
        self.folder = self.landing.folder

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Lake":
        """Create an empty temporary lake that lasts for the lifetime of the application."""
        return cls(spark, new_scratch_path(spark, "lake"))

    def ledger(self, zone: str, source: Source) -> MetadataLog:
        """Return the zone's metadata log for a city's exports, keyed by file path."""
        return MetadataLog(self.folder, f"_ledgers/{zone}/{source.slug}")

    def read_converted(
        self, source: Source, prefix: str = CONVERTED_PREFIX
    ) -> DataFrame:
        """Read all of a city's converted records, each with its source ``file_path``."""
        schema = f"file_path string, {source.schema}"
        city_folder = f"{prefix}/{source.slug}"
        if not self.folder.exists(city_folder):
            return create_empty_df(self.spark, schema)
        reader = self.spark.read.option("recursiveFileLookup", "true")
        return reader.schema(schema).parquet(self.folder / city_folder)

    def organized(self, source: Source, with_file_path: bool = False) -> MonthFolders:
        """Return a city's organised month partitions. Only streamed records store their ``file_path``."""
        column_defs = [
            f"{sql_name(field.lake_name)} {field.type}"
            for field in source.fields
            if field.name != source.date_column
        ]
        lineage_defs = ["file_path string"] if with_file_path else []
        schema = ", ".join(["timestamp timestamp_ntz", *column_defs, *lineage_defs])
        root = self.folder / f"organized/{source.slug}"
        return MonthFolders(self.spark, root, schema, source.files_per_month)

    def read_organized(
        self, source: Source, months: Collection[Month] | None = None
    ) -> DataFrame:
        """Read a city's organised rows, restoring the column names of its typed table."""
        column_mapping = {field.lake_name: field.name for field in source.fields}
        return rename_columns(self.organized(source).read(months), column_mapping)

    def clean(self, source: Source) -> MonthFolders:
        """Return a city's clean month partitions."""
        root = self.folder / f"clean/{source.slug}"
        return MonthFolders(
            self.spark, root, get_clean_schema(source), source.files_per_month
        )


def normalise_column_names(df: DataFrame, source: Source) -> DataFrame:
    """Rename a city's columns to the normalised header names used in the month partitions."""
    return rename_columns(df, {field.name: field.lake_name for field in source.fields})


def rename_columns(df: DataFrame, column_mapping: dict[str, str]) -> DataFrame:
    """Rename columns simultaneously, so that one column can take another's old name."""
    return df.toDF(*(column_mapping.get(column, column) for column in df.columns))
