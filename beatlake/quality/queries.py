"""Named queries for file-level and row-level data quality checks."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from beatlake.operators.calendars import build_configured_date_ranges
from beatlake.operators.frames import union_all
from beatlake.quality import coverage, deliveries, doubles, profiles, spelling
from beatlake.quality.quarantine import ValidatedLoad
from beatlake.session import run_concurrently
from beatlake.sources.cities import ARVENPORT, BEL_TARROW, CITIES, CORVANTH
from beatlake.sources.landing import Landing
from beatlake.sources.registry import ALL_SOURCES
from beatlake.sources.spec import Source
from beatlake.sources.tables import TableReader
from beatlake.storage.scratch import new_scratch_path

# Text columns that publishers pad with whitespace.
PADDED_COLUMNS = {
    BEL_TARROW: ("address", "cross_street"),
    CORVANTH: ("nibrs_ucr_description", "go_location"),
}


def csv_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate and load every export, returning the rejected records with their reason."""
    loader = ValidatedLoad(spark, new_scratch_path(spark, "validated"), ALL_SOURCES)
    loader.load(TableReader(spark, data_dir).exports(ALL_SOURCES))
    return loader.quarantined()


def reconcile_line_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count lines, records and dated records per landed file to detect silent data loss."""
    landing = Landing(spark, new_scratch_path(spark, "lake"))
    landing.land(TableReader(spark, data_dir).downloads(CITIES))
    return deliveries.reconcile_lines(landing, CITIES)


def landing_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify downloads that are missing, not in the catalog, empty or truncated."""
    reader = TableReader(spark, data_dir)
    return deliveries.audit_landing(
        reader.read("dataset_catalog"), reader.exports(ALL_SOURCES)
    )


def refetched_file_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report unchanged, added and removed records for each re-downloaded dataset."""
    return deliveries.diff_refetched_exports(
        TableReader(spark, data_dir).exports(ALL_SOURCES)
    )


def month_file_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report months covered by multiple files and the records found only in the earlier files."""
    return deliveries.find_overlapping_months(
        TableReader(spark, data_dir).exports(CITIES)
    )


def null_duplicate_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the report tables for nulls, blanks, distinct values and duplicate rows."""
    reader = TableReader(spark, data_dir)
    return union_all(
        profiles.profile_columns(reader.reports(source)).select(
            F.lit(source.table).alias("table_name"), "*"
        )
        for source in CITIES
    )


def column_fill_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute column fill rates per city and year, with the year-over-year change."""
    reader = TableReader(spark, data_dir)
    return union_all(
        _with_city(profiles.compute_fill_rates_by_year(reader.dated(x)), x)
        for x in CITIES
    )


def tidy_text_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize whitespace in the padded text columns and count the raw variants of each value."""
    reader = TableReader(spark, data_dir)
    return union_all(
        profiles.profile_normalised_text(reader.reports(source), columns)
        for source, columns in PADDED_COLUMNS.items()
    )


def stage_row_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each city's row counts from raw to staging."""
    reader = TableReader(spark, data_dir)
    return union_all(
        coverage.reconcile_row_counts(reader.reports(source), source)
        for source in CITIES
    )


def rejected_date_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the date patterns that cause rows to be excluded from the monthly partitions."""
    reader = TableReader(spark, data_dir)
    return union_all(
        coverage.profile_rejected_dates(reader.reports(source), source)
        for source in CITIES
    )


def placeholder_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count likely placeholder timestamps: January 1, first of the month, midnight and noon."""
    return coverage.count_placeholder_times(
        TableReader(spark, data_dir).common_incidents("minute_of_day")
    )


def years_present(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the years in each city's data with its configured years and its year column."""
    reader = TableReader(spark, data_dir)
    return union_all(
        coverage.compute_year_coverage(reader.dated(source), source)
        for source in CITIES
    )


def coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps of five or more consecutive days in which an area has no reports."""
    reports = TableReader(spark, data_dir).common_reports("area")
    return coverage.find_coverage_gaps(
        reports, build_configured_date_ranges(spark, CITIES)
    )


def duplicate_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate IDs in staging, with indicators of whether each is one event or several."""
    incidents = TableReader(spark, data_dir).common_incidents(
        "id", "type", listed_only=True
    )
    return doubles.find_duplicate_ids(incidents)


def near_copy_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the columns whose differences let otherwise identical reports survive deduplication."""
    reader = TableReader(spark, data_dir)

    def count_for_city(source: Source) -> DataFrame:
        return _with_city(doubles.count_near_duplicates(reader.dated(source)), source)

    return union_all(run_concurrently(spark, count_for_city, CITIES))


def probable_double_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find Arvenport cases within 30 minutes of a previous case with the same block and type."""
    return doubles.find_probable_duplicates(
        TableReader(spark, data_dir).dated(ARVENPORT)
    )


def street_spelling_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each street name to its canonical spelling, resolving corrections transitively."""
    return spelling.build_spelling_map(
        TableReader(spark, data_dir).common_incidents("street")
    )


def _with_city(df: DataFrame, source: Source) -> DataFrame:
    return df.select(F.lit(source.city).alias("city"), "*")
