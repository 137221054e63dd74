"""Read and write per-city dataset manifests, and build download plans from them."""

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from beatlake.functions.csv_text import CSV_DIALECT
from beatlake.functions.paths import converted_path, file_name_from_title, landing_path
from beatlake.functions.text import empty_to_null, slug
from beatlake.sources.tables import SCHEMAS

MANIFEST_SCHEMA = SCHEMAS["dataset_catalog"]
MANIFEST_COLUMNS = ("city", "dataset", "result_id", "homepage_url", "download_url")

# Titles are scraped from HTML and may contain line breaks.
MANIFEST_DIALECT = {
    **CSV_DIALECT,
    "multiLine": "true",
    "lineSep": "\n",
    "quoteAll": "true",
}


def write_manifests(catalog: DataFrame, folder: str) -> None:
    """Write each city's datasets as CSV with a header, to ``city_slug=<slug>`` in the folder."""
    _city_partitioned_writer(catalog.select(*MANIFEST_COLUMNS)).options(
        **MANIFEST_DIALECT
    ).csv(folder)


def read_manifests(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively read all CSV manifests in the folder."""
    reader = spark.read.options(**MANIFEST_DIALECT, recursiveFileLookup="true")
    return reader.schema(MANIFEST_SCHEMA).csv(folder).fillna("", subset=["city"])


def write_json_catalog(catalog: DataFrame, folder: str) -> DataFrame:
    """Write each city's datasets as JSON Lines with all columns, then read them back."""
    _city_partitioned_writer(catalog).json(folder, ignoreNullFields=False)
    reader = catalog.sparkSession.read.option("recursiveFileLookup", "true")
    return reader.schema(catalog.schema).json(folder)


def store_catalog(catalog: DataFrame, folder: str) -> DataFrame:
    """Write the catalog to the ``json`` and ``csv`` subfolders, computing it only once."""
    stored_catalog = write_json_catalog(catalog, f"{folder}/json")
    write_manifests(stored_catalog, f"{folder}/csv")
    return stored_catalog


def plan_downloads(catalog: DataFrame) -> DataFrame:
    """Return the download URL, CSV landing path and Parquet output path for each dataset."""
    datasets = catalog.withColumns(
        {"city_slug": slug("city"), "file_name": file_name_from_title("dataset")}
    )
    return datasets.withColumn(
        "csv_path", landing_path("city_slug", "file_name")
    ).select(
        "city_slug",
        "file_name",
        "csv_path",
        converted_path("csv_path").alias("parquet_path"),
        empty_to_null("download_url").alias("download_url"),
    )


def _city_partitioned_writer(catalog: DataFrame) -> DataFrameWriter:
    """Return a writer using dynamic partition overwrite, with one file per city unless huge."""
    rebalanced = catalog.withColumn("city_slug", slug("city")).hint(
        "rebalance", "city_slug"
    )
    writer = rebalanced.write.option("partitionOverwriteMode", "dynamic")
    return writer.mode("overwrite").partitionBy("city_slug")
