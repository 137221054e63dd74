"""Impute missing incident positions from other incidents on the same block or beat."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from beatlake.functions.positions import is_valid_lat_lon
from beatlake.functions.text import is_blank
from beatlake.operators.quantiles import median, rank_values
from beatlake.operators.sequences import SKEW_THRESHOLD, crowded_keys
from beatlake.storage.scratch import materialize

# Grouping columns used for imputation, most precise first.
IMPUTATION_LEVELS = ("block", "beat")
COORDINATE_COLUMNS = ("latitude", "longitude")


def impute_positions(
    incidents_df: DataFrame, skew_threshold: int = SKEW_THRESHOLD
) -> DataFrame:
    """Return the incidents that lack a valid position, imputed with their donors' median position.

    Donors are incidents with a valid position on the same block, falling back to the same beat.
    Non-coordinate columns are passed through.
    """
    incidents_df = materialize(incidents_df, "incidents")
    has_position = is_valid_lat_lon(*COORDINATE_COLUMNS)
    donors_df = incidents_df.filter(has_position)
    imputed_df = incidents_df.filter(~has_position).drop(*COORDINATE_COLUMNS)
    passthrough_columns = imputed_df.columns

    imputed_df = imputed_df.withColumn("fill", F.lit(None))
    for level in IMPUTATION_LEVELS:
        missing_df = imputed_df.filter(F.col("fill").isNull() & ~is_blank(level))
        matched_donors_df = donors_df.join(
            missing_df.select(level).distinct(), level, "left_semi"
        )
        medians_df = _median_positions(
            matched_donors_df, level, crowded_keys(donors_df, [level], skew_threshold)
        )
        imputed_df = imputed_df.join(
            materialize(medians_df, f"{level}-medians"), level, "left"
        ).select(*passthrough_columns, F.coalesce("fill", "offer").alias("fill"))
    return imputed_df.select(*passthrough_columns, "fill.*").fillna(
        {"filled_from": "none", "donors": 0}
    )


def _median_positions(
    donors_df: DataFrame, level: str, skewed_keys_df: DataFrame | None
) -> DataFrame:
    if skewed_keys_df is not None:
        skewed_keys_df = skewed_keys_df.withColumn(
            "axis", F.explode(F.lit(list(COORDINATE_COLUMNS)))
        )
    coordinates_df = donors_df.unpivot(
        level, list(COORDINATE_COLUMNS), "axis", "degrees"
    )
    axis_medians_df = (
        rank_values(coordinates_df, [level, "axis"], "degrees", skewed_keys_df)
        .groupBy(level, "axis")
        .agg(F.sum("occurrences").alias("donors"), median("degrees").alias("median"))
    )
    coordinate_aggs = [
        F.max(F.when(F.col("axis") == axis, F.col("median"))).alias(axis)
        for axis in COORDINATE_COLUMNS
    ]
    fill_value = F.struct(
        F.lit(level).alias("filled_from"),
        F.max("donors").alias("donors"),
        *coordinate_aggs,
    )
    return axis_medians_df.groupBy(level).agg(fill_value.alias("offer"))
