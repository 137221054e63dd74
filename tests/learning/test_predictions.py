"""Test that the models outperform naive baselines on later years without target leakage."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from beatlake.learning import queries
from beatlake.learning.categories import classify_descriptions
from beatlake.learning.forecast import forecast_months
from beatlake.learning.predictions import (
    predict_arrest_probabilities,
    estimate_victim_ages,
)
from beatlake.sources.tables import SCHEMAS
from tests.support.rows import column, make_df


def relative_squared_error(df, label_col: str, prediction_col: str, baseline) -> float:
    """Return the ratio of the model's squared error to the baseline's on labelled rows."""
    label = F.col(label_col).cast("double")
    ratio = F.sum((label - F.col(prediction_col)) ** 2) / F.sum((label - baseline) ** 2)
    return df.agg(ratio).first()[0]


def test_forecast_follows_seasonality_and_ignores_holdout_actuals(spark):
    days = [f"{year}-07-01" for year in (2018, 2019, 2020)] * 4 + ["2021-01-01"] * 50
    incidents_df = make_df(
        spark, "beat string, day string", [("1", day) for day in days]
    )
    unseen_df = make_df(
        spark, "beat string, day string", [("2", "2021-01-01"), (None, "2020-01-01")]
    )
    df = incidents_df.union(unseen_df).withColumn(
        "timestamp", F.col("day").cast("timestamp_ntz")
    )
    forecasts = sorted(forecast_months(df, "beat", range(2018, 2021)).collect())
    assert [row.forecast for row in forecasts] == pytest.approx([0] * 6 + [4] + [0] * 5)
    assert (forecasts[0].actual, forecasts[6].year_before) == (50, 4)


def test_classifier_ignores_target_city_labels_and_handles_unseen_words(spark):
    labels = [
        ("Arvenport", "Bicycle theft", "theft"),
        ("Arvenport", "Purse theft", "theft"),
        ("Arvenport", "Card fraud", "fraud"),
        ("Arvenport", None, "drugs"),
        ("Bel Tarrow", "fraud - cheque", "damage"),
    ]
    reports_df = make_df(
        spark, "description string", [["FRAUD - CHEQUE "], ["???"], [None]]
    )
    labels_df = make_df(spark, SCHEMAS["offense_categories"], labels)
    assert sorted(
        classify_descriptions(
            reports_df, "Bel Tarrow", labels_df, ["Arvenport"]
        ).collect()
    ) == [
        ("???", 1, None, "theft"),
        ("fraud - cheque", 1, "damage", "fraud"),
    ]
