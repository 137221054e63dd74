"""Named geospatial queries over incidents."""

from pyspark.sql import DataFrame, SparkSession

from beatlake.geo import boundaries, centres, filling, grid, repeats
from beatlake.sources.cities import ARVENPORT, CITIES
from beatlake.sources.tables import TableReader

GEOCODED_CITIES = tuple(source for source in CITIES if "latitude" in source.common)


def map_grid_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count incidents per grid cell at three zoom levels, with each cell's top offence type."""
    return grid.aggregate_by_grid(_read_geocoded_incidents(spark, data_dir, "type"))


def hotspot_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group adjacent dense grid cells into hotspot regions of arbitrary shape."""
    return grid.find_hotspot_regions(_read_geocoded_incidents(spark, data_dir))


def locate_in_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count incidents by recorded area and by the area whose boundary contains them."""
    areas = TableReader(spark, data_dir).read("police_areas")
    return boundaries.count_by_containing_area(
        _read_geocoded_incidents(spark, data_dir, "area"), areas
    )


def fill_missing_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing coordinates of Arvenport incidents from their block or beat median."""
    incidents = TableReader(spark, data_dir).incidents(ARVENPORT)
    return filling.impute_positions(
        incidents.selectExpr(
            "case_number AS id",
            "timestamp AS time_stamp",
            "block",
            "beat",
            "latitude",
            "longitude",
        )
    )


def near_repeat_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how often an Arvenport offence follows one of its type within 500 feet and a week."""
    incidents = TableReader(spark, data_dir).incidents(ARVENPORT)
    return repeats.near_repeats(repeats.select_geocoded_offenses(incidents))


def incident_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find Arvenport series of 3 or more same-type offences linked within 500 feet and a week."""
    incidents = TableReader(spark, data_dir).incidents(ARVENPORT)
    return repeats.series(repeats.select_geocoded_offenses(incidents))


def incident_centers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find twelve cluster centres that minimize the overall distance to Arvenport's incidents."""
    incidents = TableReader(spark, data_dir).incidents(ARVENPORT)
    return centres.find_centres(incidents, "x_coordinate", "y_coordinate", count=12)


def _read_geocoded_incidents(
    spark: SparkSession, data_dir: str, *fields: str
) -> DataFrame:
    reader = TableReader(spark, data_dir)
    return reader.common_incidents(
        "latitude", "longitude", *fields, sources=GEOCODED_CITIES
    )
