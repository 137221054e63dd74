"""Load the clean zone into one month-partitioned warehouse table per city and year."""

import re
from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from beatlake.functions.text import to_sql_literal
from beatlake.functions.values import row_count
from beatlake.operators.frames import create_empty_df, union_all
from beatlake.plans.lake import Lake
from beatlake.session import run_concurrently
from beatlake.sources.spec import Source
from beatlake.storage.files import MetadataLog, hash_file_names
from beatlake.storage.warehouse import Warehouse


def year_table_name(source: Source, year: int) -> str:
    """Return the name of a city's partitioned table for a year."""
    return f"{source.slug}_{year}_part"


def external_table_name(source: Source, year: int) -> str:
    """Return the name of the external table over a city's clean files for a year."""
    return f"{source.slug}_{year}_ext"


def load_years(
    lake: Lake,
    warehouse: Warehouse,
    sources: Sequence[Source],
    years: Collection[int] | None = None,
    only_changed: bool = False,
) -> list[str]:
    """Load the given years (default: all) that have clean files and return the loaded table names.

    Raises ``ValueError`` if a clean month is partially written, since its table would silently miss
    rows. Tables for years without clean files are retired. With ``only_changed``, tables already
    loaded from the current clean files are skipped.
    """
    pending_loads = []
    for source in sources:
        clean_store = lake.clean(source)
        months = [
            month
            for month in clean_store.files()
            if years is None or month.year in years
        ]
        commit_markers = clean_store.complete(months)
        if incomplete_months := sorted(set(months) - set(commit_markers)):
            month_labels = ", ".join(map(str, incomplete_months))
            raise ValueError(
                f"clean months of {source.city} are half-written: {month_labels}"
            )
        loaded_digests = get_loaded_years(warehouse, source)
        available_years = {month.year for month in months}
        for year in loaded_digests.keys() - available_years:
            if years is None or year in years:
                warehouse.drop_table(external_table_name(source, year))
                warehouse.retire_table(year_table_name(source, year))
        for year in sorted(available_years):
            input_digest = hash_file_names(
                f"{x}:{commit_markers[x].digest}" for x in months if x.year == year
            )
            if not only_changed or loaded_digests.get(year) != input_digest:
                pending_loads.append((source, year, input_digest))
    return run_concurrently(
        lake.spark, lambda args: _load_year(lake, warehouse, *args), pending_loads
    )


def get_loaded_years(warehouse: Warehouse, source: Source) -> dict[int, str | None]:
    """Map each of a city's loaded years to the digest of its table's input files."""
    pattern = re.compile(rf"{re.escape(source.slug)}_([0-9]+)_part")
    matches = filter(None, map(pattern.fullmatch, warehouse.stored_tables()))
    return {
        int(match[1]): _get_lineage_log(warehouse, match[0]).read().get("clean")
        for match in matches
    }


def register_external_table(
    lake: Lake, warehouse: Warehouse, source: Source, year: int
) -> str:
    """Register a year's clean files as an external table (no copy) and return its name."""
    clean_store = lake.clean(source)
    name = external_table_name(source, year)
    warehouse.replace_external_table(
        name, clean_store.folder / f"yr={year}", clean_store.schema
    )
    return name


def summarise_partitions(warehouse: Warehouse, tables: Sequence[str]) -> DataFrame:
    """Return the row count, distinct ID count and time range of each table's month partitions."""
    schema = "table_name string, trunc_to_mon date, id string, timestamp timestamp_ntz"
    table_dfs = [
        warehouse.read(name).selectExpr(
            f"{to_sql_literal(name)} AS table_name",
            "trunc_to_mon",
            "string(id) AS id",
            "timestamp",
        )
        for name in tables
    ]
    return (
        union_all([create_empty_df(warehouse.spark, schema), *table_dfs])
        .groupBy(
            "table_name",
            F.col("trunc_to_mon").cast("timestamp_ntz").alias("trunc_to_mon"),
        )
        .agg(
            row_count(),
            F.count_distinct("id").alias("distinct_ids"),
            F.min("timestamp").alias("first_time"),
            F.max("timestamp").alias("last_time"),
        )
    )


def _get_lineage_log(warehouse: Warehouse, table: str) -> MetadataLog:
    """Return the lineage log. It is stored in the table's folder, so replacing the table drops it."""
    return MetadataLog(warehouse.folder, f"{table}/_origin")


def _load_year(
    lake: Lake, warehouse: Warehouse, source: Source, year: int, input_digest: str
) -> str:
    """Load one year table. Each clean file already holds one month, so no shuffle is needed."""
    cleaned_df = warehouse.read(register_external_table(lake, warehouse, source, year))
    with_month_df = cleaned_df.withColumn("trunc_to_mon", F.trunc("timestamp", "month"))
    warehouse.replace_table(
        year_table_name(source, year), with_month_df, ["trunc_to_mon"]
    )
    _get_lineage_log(warehouse, year_table_name(source, year)).update(
        {"clean": input_digest}
    )
    return year_table_name(source, year)
