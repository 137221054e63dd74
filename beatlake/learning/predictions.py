"""Per-incident predictions, trained on earlier years so that later years can be a test set."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from beatlake.functions.dates import hhmm_to_minutes
from beatlake.functions.text import lower_trim
from beatlake.functions.values import invalid_age_to_null
from beatlake.learning.regression import predict_probability, predict_value

HOURS_PER_PART_OF_DAY = 6

# Estimates are clamped to [MIN_AGE, MAX_AGE]. DEFAULT_AGE is used when there is no training data.
MIN_AGE = 1.0
MAX_AGE = 120.0
DEFAULT_AGE = 38.0


def predict_arrest_probabilities(
    incidents: DataFrame, first_scored_year: int
) -> DataFrame:
    """Predict the arrest probability of Arvenport incidents from ``first_scored_year`` onwards."""
    features = {
        "type": lower_trim("primary_type"),
        "code": F.col("iucr"),
        "place": lower_trim("location_description"),
        "domestic": F.col("domestic"),
        "part_of_day": F.floor(F.hour("timestamp") / HOURS_PER_PART_OF_DAY),
    }
    is_train = F.year("timestamp") < first_scored_year
    train_df = incidents.filter(is_train).dropna(subset=["arrest"])
    return predict_probability(
        "arrest", features, train_df, incidents.filter(~is_train)
    ).selectExpr(
        "case_number AS id",
        "timestamp AS time_stamp",
        "arrest",
        "prediction AS probability",
    )


def estimate_victim_ages(incidents: DataFrame, first_tested_year: int) -> DataFrame:
    """Estimate Bel Tarrow's missing victim ages and all ages from ``first_tested_year`` onwards."""
    features = {
        "code": F.col("crm_cd"),
        "gravity": F.col("class_1_2"),
        "place": F.col("premis_cd"),
        "weapon": F.col("weapon_used_cd"),
        "part_of_day": F.floor(
            hhmm_to_minutes(F.col("time_occ")) / 60 / HOURS_PER_PART_OF_DAY
        ),
    }
    incidents = incidents.withColumn(
        "known_age", invalid_age_to_null(F.col("vict_age"))
    )
    is_train = (F.year("timestamp") < first_tested_year) & F.col(
        "known_age"
    ).isNotNull()
    predictions = predict_value(
        "known_age", features, incidents.filter(is_train), incidents.filter(~is_train)
    )
    age = F.coalesce("prediction", F.lit(DEFAULT_AGE))
    return predictions.select(
        F.col("dr_no").alias("id"),
        F.col("timestamp").alias("time_stamp"),
        "known_age",
        F.least(F.greatest(age, F.lit(MIN_AGE)), F.lit(MAX_AGE)).alias("estimated_age"),
    )
