"""Named queries for the datasets available to download and the contents of delivered data."""

from pyspark.sql import DataFrame, SparkSession

from beatlake.sources import catalog, portal
from beatlake.sources.cities import CITIES
from beatlake.sources.registry import ALL_SOURCES
from beatlake.sources.tables import TableReader
from beatlake.storage.scratch import new_scratch_path


def catalog_from_portal_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the dataset catalog from saved portal pages and store it per city as JSON and CSV."""
    datasets = portal.build_catalog_from_pages(
        TableReader(spark, data_dir).read("portal_pages")
    )
    return catalog.store_catalog(datasets, new_scratch_path(spark, "catalog"))


def download_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the file name, landing path and Parquet path of each dataset in the city manifests."""
    folder = new_scratch_path(spark, "manifests")
    catalog.write_manifests(
        TableReader(spark, data_dir).read("dataset_catalog"), folder
    )
    return catalog.plan_downloads(catalog.read_manifests(spark, folder))
