"""Named queries that report on the cities' incidents."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from beatlake.operators.calendars import (
    build_city_date_ranges,
    build_configured_date_ranges,
)
from beatlake.operators.cleaning import (
    build_common_column,
    cast_common_columns,
    deduplicate_rows,
    in_years,
)
from beatlake.operators.frames import union_all
from beatlake.reports import (
    addresses,
    casework,
    offenses,
    periods,
    places,
    trends,
    victims,
)
from beatlake.sources.cities import ARVENPORT, BEL_TARROW, CITIES, CORVANTH
from beatlake.sources.tables import TableReader
from beatlake.storage.warehouse import Warehouse

# The offence code column for each city that publishes one.
OFFENSE_CODE_COLUMNS = {ARVENPORT: "iucr", BEL_TARROW: "crm_cd"}


def period_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each city's incidents per month, per year and overall, with daily rates."""
    return periods.count_by_period(TableReader(spark, data_dir).common_incidents())


def january_top_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each January's 20 busiest days. Undated reports often default to January 1."""
    return periods.get_top_days(
        TableReader(spark, data_dir).common_incidents(), month=1, count=20
    )


def weekday_hour_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each city's incidents by weekday and hour; the hour is null if the time is unknown."""
    incidents = TableReader(spark, data_dir).common_incidents("hour_of_day")
    return periods.count_by_weekday_and_hour(incidents)


def city_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare monthly incidents across cities, per capita and relative to each city's mean.

    Only the years configured for all cities are included.
    """
    reader = TableReader(spark, data_dir)
    common_years = range(
        max(x.years.start for x in CITIES), min(x.years.stop for x in CITIES)
    )
    return periods.compare_cities(
        reader.common_incidents().filter(in_years(common_years)),
        reader.read("police_areas"),
        build_city_date_ranges(spark, {source.city: common_years for source in CITIES}),
    )


def daily_spike_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily count z-scores against the previous four weeks, for the configured years."""
    incidents = TableReader(spark, data_dir).common_incidents(listed_only=True)
    return periods.compute_spike_scores(
        incidents, build_configured_date_ranges(spark, CITIES)
    )


def type_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each city's yearly incidents by offence type, with share and rank."""
    return offenses.rank_types_by_year(
        TableReader(spark, data_dir).common_incidents("type")
    )


def category_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count incidents per city and month, with one column per standardized offence category."""
    reader = TableReader(spark, data_dir)
    incidents = reader.common_incidents("description")
    return offenses.pivot_categories_by_month(
        incidents, reader.read("offense_categories")
    )


def monthly_type_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute year-over-year growth and trailing totals per offence type and configured month."""
    incidents = TableReader(spark, data_dir).common_incidents("type", listed_only=True)
    return offenses.compute_type_trends(
        incidents, build_configured_date_ranges(spark, CITIES)
    )


def arrest_dashboard_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Arvenport's dashboard metrics for each combination of year, type and area filters."""
    incidents = TableReader(spark, data_dir).common_incidents(
        "type", "area", "street", "arrest", sources=[ARVENPORT], listed_only=True
    )
    return offenses.compute_dashboard_totals(incidents)


def area_month_type_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return incident, arrest and victim age metrics by area, month and offence type."""
    incidents = TableReader(spark, data_dir).common_incidents(
        "area", "type", "arrest", "victim_age", listed_only=True
    )
    warehouse = Warehouse.scratch(spark)
    warehouse.replace_table(
        "area_month_type", places.aggregate_by_area_month_and_type(incidents, CITIES)
    )
    return warehouse.read("area_month_type")


def area_annual_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each police area's yearly incidents per 1000 residents with its city's rate."""
    reader = TableReader(spark, data_dir)
    return places.compute_annual_rates(
        reader.common_incidents("area"), reader.read("police_areas")
    )


def top_streets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each city's top 10 streets by yearly incidents, with their most frequent type."""
    return places.get_top_streets(
        TableReader(spark, data_dir).common_incidents("street", "type")
    )


def intersection_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count Bel Tarrow's incidents per intersection."""
    intersection_reports = (
        TableReader(spark, data_dir)
        .dated(BEL_TARROW)
        .filter("cross_street IS NOT NULL")
    )
    return places.count_by_intersection(deduplicate_rows(intersection_reports))


def victim_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize Bel Tarrow's victim counts and weapon use by year, sex, descent and age band."""
    incidents = TableReader(spark, data_dir).common_incidents(
        "victim_age", "victim_sex", "victim_descent", "weapon", sources=[BEL_TARROW]
    )
    return victims.count_by_victim_group(incidents)


def approx_victim_age_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the quartiles and 95th percentile of victim age per Bel Tarrow offence code."""
    return victims.compute_age_quantiles(
        TableReader(spark, data_dir).reports(BEL_TARROW), "crm_cd", "vict_age"
    )


def reporting_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the days from offence to report in Bel Tarrow, by year and offence code."""
    incidents = TableReader(spark, data_dir).incidents(BEL_TARROW)
    return casework.compute_reporting_delays(
        incidents, "crm_cd", BEL_TARROW.date_format.parse("date_rptd")
    )


def open_case_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count Corvanth's cases opened, closed and still open per district at each month end."""
    return casework.compute_backlog(
        TableReader(spark, data_dir).incidents(CORVANTH),
        area=build_common_column(CORVANTH, "area"),
        cleared=CORVANTH.date_format.parse("clearance_date"),
        years=CORVANTH.years,
    )


def clearance_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute arrest and clearance rates per city and year."""
    reader = TableReader(spark, data_dir)
    return casework.clearance(
        reader.common_incidents("status"), reader.read("status_outcomes")
    )


def area_trend_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test each area's incidents for a significant long-term trend, controlling for seasonality."""
    incidents = TableReader(spark, data_dir).common_incidents("area", listed_only=True)
    return trends.compute_seasonal_trends(incidents)


def offense_code_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return each city's offence codes with most frequent description and date range."""
    reader = TableReader(spark, data_dir)
    incidents = union_all(
        reader.incidents(source).select(
            F.lit(source.city).alias("city"),
            F.col(code_column).cast("string").alias("code"),
            build_common_column(source, "description").alias("description"),
            "timestamp",
        )
        for source, code_column in OFFENSE_CODE_COLUMNS.items()
    )
    warehouse = Warehouse.scratch(spark)
    warehouse.replace_table("offense_codes", offenses.build_code_lookup(incidents))
    return warehouse.read("offense_codes")


def approx_distinct_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct addresses per city and year from stored monthly sketches."""
    reports = TableReader(spark, data_dir).common_reports("address")
    warehouse = Warehouse.scratch(spark)
    warehouse.replace_table(
        "address_sketches", addresses.build_monthly_sketches(reports)
    )
    return addresses.estimate_distinct_addresses(warehouse.read("address_sketches"))


def approx_frequent_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each city's most frequent addresses (heavy hitters) using approximate counts.

    Includes every address with at least 0.2% of the city's reports and none with less than 0.1%.
    """
    reader = TableReader(spark, data_dir)
    reports = union_all(
        cast_common_columns(reader.reports(x), x, ["city", "address"]) for x in CITIES
    )
    return addresses.estimate_frequent_addresses(reports)
