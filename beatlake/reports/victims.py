"""Victim demographics reports."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from beatlake.functions.values import invalid_age_to_null, row_count
from beatlake.operators.quantiles import percentile, rank_values
from beatlake.operators.ranking import share_of_group

AGE_BAND_YEARS = 10
AGE_PERCENTILES = (25, 50, 75, 95)


def count_by_victim_group(incidents: DataFrame) -> DataFrame:
    """Count incidents by year, sex, descent and age band, with weapon count and yearly share."""
    age = invalid_age_to_null(F.col("victim_age"))
    age_band = (age - age % AGE_BAND_YEARS).alias("age_band")
    return (
        incidents.groupBy(
            F.year("timestamp").alias("yr"), "victim_sex", "victim_descent", age_band
        )
        .agg(row_count(), F.count("weapon").alias("with_weapon"))
        .withColumn("share", share_of_group(["yr"]))
    )


def compute_age_quantiles(df: DataFrame, group_col: str, age_col: str) -> DataFrame:
    """Return the quartiles and the 95th percentile of the valid ages in each group.

    Age has low cardinality, so counting each value is both exact and cheaper than a sketch.
    """
    ages = df.select(
        group_col, invalid_age_to_null(F.col(age_col)).alias("age")
    ).dropna(subset=["age"])
    return (
        rank_values(ages, [group_col], "age")
        .groupBy(group_col)
        .agg(
            F.sum("occurrences").alias("victims"),
            *(
                percentile("age", percent).alias(f"p{percent}")
                for percent in AGE_PERCENTILES
            ),
        )
    )
