"""File naming and path conventions for landed and converted datasets in the lake."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from beatlake.functions.text import empty_to_null

LANDING_PREFIX = "raw/csv"
CONVERTED_PREFIX = "raw/pq"
CSV_SUFFIX = ".csv"


def file_name_from_title(title: Column | str) -> Column:
    """Replace spaces with underscores and remove colons; null if the title is null or empty."""
    return F.translate(empty_to_null(title), " :", "_")


def file_name_from_path(csv_path: Column | str) -> Column:
    """Extract the file name from a CSV path, without the extension."""
    return F.regexp_extract(csv_path, r"([^/]*)\.csv\z", 1)


def landing_path(city_slug: Column | str, file_name: Column | str) -> Column:
    """Build the landing zone path for a downloaded file."""
    return F.concat(
        F.lit(f"{LANDING_PREFIX}/"), city_slug, F.lit("/"), file_name, F.lit(CSV_SUFFIX)
    )


def converted_path(csv_path: Column | str, prefix: str = CONVERTED_PREFIX) -> Column:
    """Build the Parquet output directory path for a CSV file."""
    output_path = F.replace(csv_path, F.lit(LANDING_PREFIX), F.lit(prefix))
    return F.replace(output_path, F.lit(CSV_SUFFIX), F.lit(""))
