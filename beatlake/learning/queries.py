"""Named queries for prediction, clustering, matching and sampling."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from beatlake.learning import (
    categories,
    forecast,
    methods,
    predictions,
    profiles,
    sampling,
    wordings,
)
from beatlake.learning.layouts import LayoutMatcher
from beatlake.operators.cleaning import (
    build_common_column,
    cast_common_columns,
    deduplicate_rows,
)
from beatlake.operators.frames import union_all
from beatlake.sources.cities import ARVENPORT, BEL_TARROW, CITIES, CORVANTH
from beatlake.sources.registry import ALL_SOURCES
from beatlake.sources.tables import TableReader


def predict_arrest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict arrest probabilities for Arvenport from 2019 onwards, training on earlier years."""
    incidents = TableReader(spark, data_dir).incidents(ARVENPORT)
    return predictions.predict_arrest_probabilities(incidents, first_scored_year=2019)


def impute_victim_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute Bel Tarrow's missing victim ages, and score 2020 onwards as a test set."""
    incidents = TableReader(spark, data_dir).incidents(BEL_TARROW)
    return predictions.estimate_victim_ages(incidents, first_tested_year=2020)


def forecast_beat_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast 2021 monthly counts per Arvenport beat from 2001-2020 data, alongside actuals."""
    incidents = TableReader(spark, data_dir).incidents(ARVENPORT)
    return forecast.forecast_months(incidents, "beat", history=range(2001, 2021))


def classify_offense_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a category for each Bel Tarrow description, training on the other cities' labels."""
    reader = TableReader(spark, data_dir)
    return categories.classify_descriptions(
        cast_common_columns(reader.reports(BEL_TARROW), BEL_TARROW, ["description"]),
        BEL_TARROW.city,
        reader.read("offense_categories"),
        teaching_cities=[ARVENPORT.city, CORVANTH.city],
    )


def cluster_beat_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group Arvenport's beats into four clusters by offence type distribution."""
    incidents = TableReader(spark, data_dir).common_incidents(
        "area", "type", sources=[ARVENPORT]
    )
    return profiles.cluster_areas(incidents, clusters=4).withColumnRenamed(
        "area", "beat"
    )


def frequent_method_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find method code sets with at least 0.1% support in Bel Tarrow's incidents."""
    return methods.find_frequent_code_sets(
        TableReader(spark, data_dir).incidents(BEL_TARROW), "mocodes"
    )


def sample_per_city_year(
    spark: SparkSession, data_dir: str, size: int = 1000, seed: int = 0
) -> DataFrame:
    """Draw a reproducible random sample of ``size`` incidents per city and year, with weights."""
    reader = TableReader(spark, data_dir)
    incidents = union_all(
        deduplicate_rows(sampling.with_sampling_key(reader.dated(source), seed)).select(
            F.lit(source.city).alias("city"),
            F.year("timestamp").alias("yr"),
            build_common_column(source, "id").cast("string").alias("id"),
            F.col("timestamp").alias("time_stamp"),
            build_common_column(source, "address").alias("address"),
            "lot",
        )
        for source in CITIES
    )
    return sampling.sample_per_group(incidents, ["city", "yr"], size)


def match_offenses_across_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each city's offence descriptions to their equivalent, if any, in every other city."""
    incidents = TableReader(spark, data_dir).common_incidents("description", "type")
    return wordings.match_descriptions(incidents, [source.city for source in CITIES])


def propose_column_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propose column-to-field mappings, with match scores, for exports with an unknown layout."""
    return LayoutMatcher(TableReader(spark, data_dir).exports(ALL_SOURCES)).column_map()


def map_unknown_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load exports with an unknown layout into the common schema using the proposed mappings."""
    matcher = LayoutMatcher(TableReader(spark, data_dir).exports(ALL_SOURCES))
    return matcher.load(matcher.column_map())
