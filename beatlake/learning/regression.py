"""Regression on categorical features.

Rows with identical features are aggregated into one weighted row before fitting, so the optimiser
iterates over distinct feature combinations rather than individual incidents.
Feature hashing avoids the need for a vocabulary and gives unseen values no effect.
"""

from collections.abc import Mapping

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from beatlake.storage.scratch import materialize

NUM_HASHED_FEATURES = 1 << 15
FIT_PARAMS = {
    "weightCol": "weight",
    "standardization": False,
    "maxIter": 40,
    "tol": 1e-4,
}

# The ridge penalty shrinks each coefficient towards zero about as much as this many neutral
# rows would, which prevents overfitting to rare values.
PRIOR_PSEUDOCOUNT = 10


def predict_probability(
    label_col: str,
    features: Mapping[str, Column],
    train_df: DataFrame,
    score_df: DataFrame,
) -> DataFrame:
    """Add ``prediction`` to ``score_df``: the probability that the boolean ``label_col`` is true.

    Falls back to the smoothed positive rate unless the training data contains both classes.
    """
    examples = materialize(
        train_df.groupBy(
            *_feature_columns(features), F.col(label_col).cast("double").alias("label")
        ).agg(F.count("*").alias("weight")),
        "examples",
    )
    num_rows, positive_rate = _count_and_mean(examples)
    if not num_rows or positive_rate in (0, 1):
        return score_df.withColumn(
            "prediction", F.lit((num_rows * (positive_rate or 0) + 1) / (num_rows + 2))
        )
    # The second derivative of the per-row logistic loss is at most 1/4.
    estimator = LogisticRegression(
        regParam=PRIOR_PSEUDOCOUNT / 4 / num_rows, **FIT_PARAMS
    )
    model = estimator.fit(_hash_features(examples, features))
    predictions = model.transform(
        _hash_features(score_df.select("*", *_feature_columns(features)), features)
    )
    return predictions.select(
        *score_df.columns, vector_to_array("probability")[1].alias("prediction")
    )


def predict_value(
    label_col: str,
    features: Mapping[str, Column],
    train_df: DataFrame,
    score_df: DataFrame,
) -> DataFrame:
    """Add a least-squares ``prediction`` of ``label_col``, or null if there is no training data."""
    examples = materialize(
        train_df.groupBy(*_feature_columns(features)).agg(
            F.avg(label_col).alias("label"), F.count("*").alias("weight")
        ),
        "examples",
    )
    num_rows, _ = _count_and_mean(examples)
    if not num_rows:
        return score_df.withColumn("prediction", F.lit(None).cast("double"))
    estimator = LinearRegression(
        regParam=PRIOR_PSEUDOCOUNT / num_rows, solver="l-bfgs", **FIT_PARAMS
    )
    model = estimator.fit(_hash_features(examples, features))
    predictions = model.transform(
        _hash_features(score_df.select("*", *_feature_columns(features)), features)
    )
    return predictions.select(*score_df.columns, "prediction")


def _feature_columns(features: Mapping[str, Column]) -> list[Column]:
    return [
        value.cast("string").alias(f"feature_{name}")
        for name, value in features.items()
    ]


def _hash_features(df: DataFrame, features: Mapping[str, Column]) -> DataFrame:
    columns = [f"feature_{name}" for name in features]
    hasher = FeatureHasher(
        numFeatures=NUM_HASHED_FEATURES, inputCols=columns, outputCol="features"
    )
    return hasher.transform(df)


def _count_and_mean(examples: DataFrame) -> tuple[int, float | None]:
    total_weight = F.sum("weight")
    num_rows, mean = examples.agg(
        total_weight, F.sum(F.col("label") * F.col("weight")) / total_weight
    ).first()
    return num_rows or 0, mean
