"""Normalize a city's source rows to the common model: parse dates, deduplicate, map columns.

An *incident* is a report with a valid date, with exact duplicate rows counted once. Rows are never
deduplicated by id alone, because publishers reuse and omit ids.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from beatlake.functions.dates import hhmm_to_minutes
from beatlake.functions.streets import UNKNOWN_STREET
from beatlake.functions.values import UNKNOWN_AGE, fingerprint, once
from beatlake.sources.spec import COMMON_FIELDS, Source

# The clean zone columns, and the extra columns that the wide table adds.
CLEAN_COLUMNS = (
    "id",
    "timestamp",
    "city",
    "street",
    "type",
    "description",
    "status",
    "area",
    "victim_age",
)
EXTRA_COLUMNS = (
    "location",
    "latitude",
    "longitude",
    "domestic",
    "weapon",
    "victim_sex",
    "victim_descent",
)

COLUMN_TYPES = {
    **COMMON_FIELDS,
    "timestamp": "timestamp_ntz",
    "city": "string",
    "street": "string",
    "minute_of_day": "int",
    "hour_of_day": "int",
}


def with_timestamp(reports: DataFrame, source: Source) -> DataFrame:
    """Add the parsed date as ``timestamp``, which is null if the date is missing or invalid."""
    return reports.withColumn(
        "timestamp", once(source.date_format.parse(source.date_column))
    )


def dated(reports: DataFrame, source: Source) -> DataFrame:
    """Return reports with a valid date, replacing the raw date column with ``timestamp``."""
    return (
        with_timestamp(reports, source)
        .dropna(subset=["timestamp"])
        .drop(source.date_column)
    )


def deduplicate_rows(dated_df: DataFrame) -> DataFrame:
    """Drop exact duplicate rows from a DataFrame with a ``timestamp`` column.

    ``distinct`` would shuffle every column, even for a report that needs only one. Rows are
    compared by timestamp and a 128-bit fingerprint instead, so only columns used downstream are
    shuffled. Duplicates are combined map-side, and timestamp filters are still pushed down below
    the shuffle.
    """
    hashes = fingerprint(dated_df.columns)
    return (
        dated_df.withColumns(hashes)
        .dropDuplicates([*hashes, "timestamp"])
        .drop(*hashes)
    )


def in_years(years: range, time_column: str = "timestamp") -> Column:
    """Return a predicate that is true when ``time_column`` falls within ``years``."""
    return F.year(time_column).between(years[0], years[-1])


def build_common_column(source: Source, name: str) -> Column:
    """Derive the named common model column from a city's source columns.

    Fields that the city doesn't publish are null; only the victim's age has a sentinel value.
    """
    if name in source.common:
        return F.col(source.common[name])
    match name:
        case "timestamp":
            return F.col("timestamp")
        case "city":
            return F.lit(source.city)
        case "street":
            address = F.coalesce(
                build_common_column(source, "address"), F.lit(UNKNOWN_STREET)
            )
            return source.street_parser(address)
        case "victim_age":
            return F.lit(UNKNOWN_AGE)
        case "minute_of_day" if "clock" in source.common:
            return hhmm_to_minutes(build_common_column(source, "clock"))
        case "minute_of_day" if source.date_format.has_clock:
            return F.hour("timestamp") * 60 + F.minute("timestamp")
        case "hour_of_day":
            return (build_common_column(source, "minute_of_day") / 60).cast("int")
        case _:
            return F.lit(None).cast(COLUMN_TYPES[name])


def select_common_columns(
    df: DataFrame, source: Source, columns: Sequence[str]
) -> DataFrame:
    """Select the given common columns, keeping the city's source types."""
    return df.select(
        [build_common_column(source, name).alias(name) for name in columns]
    )


def cast_common_columns(
    df: DataFrame, source: Source, columns: Sequence[str]
) -> DataFrame:
    """Select the given common columns and cast them to shared types, so cities can be unioned.

    Ids, areas and statuses are numbers or booleans in some cities and strings in others.
    """
    return df.select(
        [
            build_common_column(source, name).cast(COLUMN_TYPES[name]).alias(name)
            for name in columns
        ]
    )


def clean(dated_df: DataFrame, source: Source) -> DataFrame:
    """Return one row per incident with the nine common columns.

    Deduplication runs first, so reports that differ only in a dropped column are all kept.
    """
    return select_common_columns(deduplicate_rows(dated_df), source, CLEAN_COLUMNS)


def get_clean_schema(source: Source) -> str:
    """Return the output schema of :func:`clean` for a city, as a DDL string."""
    source_types = {
        name: source.field(column).type for name, column in source.common.items()
    }
    return ", ".join(
        f"{name} {source_types.get(name, COLUMN_TYPES[name])}" for name in CLEAN_COLUMNS
    )
