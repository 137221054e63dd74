"""Named queries that run the lake and warehouse jobs and return their stored output.

Each query uses its own scratch lake. To persist the output, call the jobs with your own ``Lake``
and ``Warehouse``, or use the command line.
"""

from collections.abc import Callable, Sequence
from itertools import chain

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from beatlake.functions.paths import LANDING_PREFIX
from beatlake.functions.text import sql_name
from beatlake.functions.values import row_count
from beatlake.operators import marts
from beatlake.operators.checks import get_failing_rows
from beatlake.operators.cleaning import (
    CLEAN_COLUMNS,
    EXTRA_COLUMNS,
    build_common_column,
    cast_common_columns,
)
from beatlake.operators.frames import create_literal_df, union_all
from beatlake.plans import cases, compaction, models, refresh, year_tables
from beatlake.plans.full_run import (
    add_exports,
    get_month_counts,
    run_all,
    withdraw_exports,
)
from beatlake.plans.lake import Lake
from beatlake.plans.restatement import MonthlyCounts
from beatlake.quality.deliveries import detect_truncated_exports
from beatlake.session import run_concurrently
from beatlake.sources.cities import ARVENPORT, BEL_TARROW, CITIES, CORVANTH
from beatlake.sources.registry import ALL_SOURCES
from beatlake.sources.spec import Source
from beatlake.sources.tables import TableReader
from beatlake.storage.months import MONTH_COLUMNS, Month, list_months
from beatlake.storage.scratch import materialize
from beatlake.storage.warehouse import Warehouse

# Years loaded into year tables. The lake keeps all years; marts use each city's configured years.
LAKE_YEARS = range(2001, 2023)

# File name markers that publishers use for exports that supplement the yearly ones.
LATER_EXPORT_MARKERS = ("Addendum", "Present")


def clean_extended(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all cities' incidents as one wide table with location, weapon and victim details."""
    columns = [*CLEAN_COLUMNS, *EXTRA_COLUMNS]
    reader = TableReader(spark, data_dir)
    return union_all(
        cast_common_columns(reader.incidents(x), x, columns) for x in CITIES
    )


def load_year_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load a month-partitioned table per city and year, and summarise every partition."""
    lake = _build_clean_lake(spark, data_dir, CITIES)
    warehouse = Warehouse.scratch(spark)
    loaded_tables = year_tables.load_years(lake, warehouse, CITIES, LAKE_YEARS)
    return year_tables.summarise_partitions(warehouse, loaded_tables)


def staging_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and union the staging views over the clean partitions of each city's configured years."""
    lake = _build_clean_lake(spark, data_dir, CITIES)
    warehouse = Warehouse.scratch(spark)

    def read_configured_years(source: Source) -> DataFrame:
        return lake.clean(source).read(list_months(source.years))

    models.build_models(warehouse, CITIES, read_configured_years, select=[], checks=[])
    return models.read_staging(warehouse, CITIES)


def mart_city_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the dashboard city's mart: one row per incident with date parts and an arrest label."""
    return _build_and_read_mart(
        spark, data_dir, models.CITY_MART, [models.DASHBOARD_CITY], test_run=False
    )


def mart_cities_per_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the cross-city mart: incident count and min/mean/max victim age per city and month."""
    return _build_and_read_mart(
        spark, data_dir, models.MONTHLY_MART, CITIES, test_run=False
    )


def mart_preview(
    spark: SparkSession, data_dir: str, test_run: bool = True
) -> DataFrame:
    """Preview the cross-city mart with a test run, which writes only the latest 100 rows."""
    return _build_and_read_mart(spark, data_dir, models.MONTHLY_MART, CITIES, test_run)


def build_models_with_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the staging views and both marts, and return their data quality check results."""
    reader = TableReader(spark, data_dir)
    cleaned_dfs = run_concurrently(
        spark, lambda source: materialize(reader.clean(source), "clean"), CITIES
    )
    read_cleaned = dict(zip(CITIES, cleaned_dfs)).get
    return models.build_models(
        Warehouse.scratch(spark), CITIES, read_cleaned, test_run=False
    )


def document_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the warehouse's data dictionary from the stored views and marts."""
    warehouse = Warehouse.scratch(spark)
    year_tables.load_years(
        _build_clean_lake(spark, data_dir, CITIES), warehouse, CITIES, LAKE_YEARS
    )
    models.build_models(warehouse, CITIES, test_run=False, checks=[])
    return models.build_data_dictionary(warehouse)


def failed_check_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staged rows that fail each check, for reporting to the publisher."""
    reader = TableReader(spark, data_dir)

    def get_check_failures(source: Source) -> list[DataFrame]:
        checks = [
            x for x in models.DECLARED_CHECKS if x.model == models.staging_view(source)
        ]
        if not checks:
            return []
        staged_df = materialize(marts.staged(reader.clean(source), source), "staged")
        return [
            get_failing_rows(check, staged_df).select(
                F.lit(check.name).alias("check_name"), "*"
            )
            for check in checks
        ]

    return union_all(
        chain.from_iterable(run_concurrently(spark, get_check_failures, CITIES))
    )


def csv_to_marts_full_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full pipeline from the landed files and return the stored cross-city mart."""
    warehouse = Warehouse.scratch(spark)
    run_all(
        _build_landed_lake(spark, data_dir, CITIES),
        warehouse,
        "initial",
        years=LAKE_YEARS,
    )
    return warehouse.read(models.MONTHLY_MART)


def add_new_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the yearly exports, add the supplemental ones, and compare monthly counts."""
    lake = _build_landed_lake(spark, data_dir, CITIES)
    warehouse = Warehouse.scratch(spark)
    landed_paths = {
        row.file_path for row in lake.landing.exports(LANDING_PREFIX).collect()
    }
    later_paths = {
        path
        for path in landed_paths
        if any(marker in path for marker in LATER_EXPORT_MARKERS)
    }
    add_exports(lake, warehouse, landed_paths - later_paths, years=LAKE_YEARS)
    before_df = materialize(get_month_counts(lake, warehouse, CITIES), "before")
    add_exports(lake, warehouse, later_paths, years=LAKE_YEARS)
    return _compare_month_counts(
        before_df, get_month_counts(lake, warehouse, CITIES)
    ).selectExpr(
        *("city", "yr", "mon", "records_after AS records"),
        *(
            "records_after - records_before AS added_records",
            "mart_before",
            "mart_after",
        ),
    )


def withdraw_cut_off_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full pipeline, withdraw the truncated exports, and compare monthly counts."""
    lake = _build_landed_lake(spark, data_dir, CITIES)
    warehouse = Warehouse.scratch(spark)
    run_all(lake, warehouse, "initial", years=LAKE_YEARS)
    before_df = materialize(get_month_counts(lake, warehouse, CITIES), "before")
    truncated_exports = (
        detect_truncated_exports(TableReader(spark, data_dir).exports(CITIES))
        .filter("cut_off")
        .collect()
    )
    withdraw_exports(
        lake, warehouse, [row.file_path for row in truncated_exports], years=LAKE_YEARS
    )
    return _compare_month_counts(before_df, get_month_counts(lake, warehouse, CITIES))


def upsert_case_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert Arvenport's revised and late-arriving cases and return each case's current version."""
    reader = TableReader(spark, data_dir)
    current_cases = cases.CurrentCases(Lake.scratch(spark))
    current_cases.load(reader.reports(ARVENPORT))
    current_cases.merge(reader.read("updates_a"))
    time_stamp = ARVENPORT.date_format.parse(ARVENPORT.date_column).alias("time_stamp")
    return current_cases.table.read().select(
        "case_number", time_stamp, *cases.TRACKED_COLUMNS, "updated_on", "outcome"
    )


def restate_monthly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how revised and late-arriving cases change Arvenport's counts by month and type."""
    reader = TableReader(spark, data_dir)
    monthly_counts = MonthlyCounts(Lake.scratch(spark))
    monthly_counts.load(reader.reports(ARVENPORT))
    monthly_counts.restate(reader.read("updates_a"))
    return monthly_counts.changes_since()


def case_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each version of a case's type, beat and arrest flag, with its validity period."""
    reader = TableReader(spark, data_dir)
    return cases.build_version_history(
        reader.reports(ARVENPORT).unionByName(reader.read("updates_a"))
    )


def refresh_mart_late_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build Bel Tarrow's monthly mart from reports filed before 2020, then refresh with the rest."""
    reports_df = TableReader(spark, data_dir).reports(BEL_TARROW)
    reported_before_2020 = (
        F.year(BEL_TARROW.date_format.parse("date_rptd")) < 2020
    ).eqNullSafe(True)
    lake = Lake.scratch(spark)
    refresh.refresh_mart(
        lake, BEL_TARROW, reports_df.filter(reported_before_2020), delivery=1
    )
    refresh.refresh_mart(
        lake, BEL_TARROW, reports_df.filter(~reported_before_2020), delivery=2
    )
    added_records = F.when(F.col("delivery") == 2, F.col("added_records")).otherwise(0)
    return (
        refresh.get_city_mart_table(lake, BEL_TARROW)
        .read()
        .select(
            "trunc_to_mon",
            "records",
            added_records.alias("added_records"),
            "youngest_victim",
            "avg_victim_age",
            "oldest_victim",
        )
    )


def _compare_month_counts(before_df: DataFrame, after_df: DataFrame) -> DataFrame:
    """Join the before and after monthly counts. Mart counts are null outside configured years."""
    join_keys = ["city", "yr", "mon"]
    city, year = F.col("city"), F.col("yr")
    is_configured_year = F.coalesce(
        *(F.when(city == x.city, year.isin(*x.years)) for x in CITIES)
    )
    defaults = {"records": F.lit(0), "mart": F.when(is_configured_year, 0)}
    count_columns = [
        F.coalesce(f"{side}.{metric}", defaults[metric]).alias(f"{metric}_{side}")
        for metric in defaults
        for side in ("before", "after")
    ]
    return (
        before_df.alias("before")
        .join(after_df.alias("after"), join_keys, "full")
        .select(*join_keys, *count_columns)
    )


def _build_landed_lake(
    spark: SparkSession, data_dir: str, sources: Sequence[Source]
) -> Lake:
    lake = Lake.scratch(spark)
    lake.landing.land(TableReader(spark, data_dir).downloads(sources))
    return lake


def _build_clean_lake(
    spark: SparkSession, data_dir: str, sources: Sequence[Source]
) -> Lake:
    reader = TableReader(spark, data_dir)
    lake = Lake.scratch(spark)

    def write_cleaned(source: Source) -> None:
        lake.clean(source).overwrite(reader.clean(source))

    run_concurrently(spark, write_cleaned, sources)
    return lake


def _build_and_read_mart(
    spark: SparkSession,
    data_dir: str,
    mart_name: str,
    sources: Sequence[Source],
    test_run: bool,
) -> DataFrame:
    warehouse = Warehouse.scratch(spark)
    read_cleaned = TableReader(spark, data_dir).clean
    models.build_models(
        warehouse, sources, read_cleaned, [mart_name], test_run, checks=[]
    )
    return warehouse.read(mart_name)
