"""Classify offence descriptions with a model trained on other cities' category labels."""

from collections.abc import Sequence

from pyspark.ml import Pipeline
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import (
    CountVectorizer,
    IndexToString,
    RegexTokenizer,
    StringIndexer,
)
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from beatlake.functions.text import lower_trim
from beatlake.functions.values import row_count
from beatlake.reports.offenses import deduplicate_labels
from beatlake.storage.scratch import materialize

# Below the default of 1, because a word seen in only one category is strong evidence.
SMOOTHING = 0.3

# By default, CountVectorizer limits the vocabulary to the most frequent words.
MAX_VOCAB_SIZE = 2**31 - 1


def classify_descriptions(
    reports: DataFrame, city: str, labels: DataFrame, teaching_cities: Sequence[str]
) -> DataFrame:
    """Return a city's normalized descriptions with row counts and known and predicted categories.

    The model is naive Bayes on a binary bag of words, because cities order and punctuate the same
    words differently. It is trained on the labels of ``teaching_cities``; the target city's own
    labels are only used for comparison.
    """
    descriptions = (
        reports.groupBy(lower_trim("description").alias("description"))
        .agg(row_count())
        .dropna()
    )
    unique_labels = materialize(deduplicate_labels(labels), "labels")
    city_labels = unique_labels.filter(F.col("city") == city).selectExpr(
        "description", "category AS known_category"
    )
    train_df = unique_labels.filter(F.col("city").isin(*teaching_cities))
    return _with_prediction(
        descriptions.join(city_labels, "description", "left"), train_df
    )


def _with_prediction(descriptions: DataFrame, train_df: DataFrame) -> DataFrame:
    tokenizable_df = train_df.filter(F.col("description").rlike(r"[\p{L}\p{N}]"))
    if tokenizable_df.isEmpty():
        majority_class = train_df.agg(F.mode("category", deterministic=True)).first()[0]
        return descriptions.withColumn(
            "predicted_category", F.lit(majority_class).cast("string")
        )

    indexer = StringIndexer(inputCol="category", outputCol="label").fit(tokenizable_df)
    stages = [
        RegexTokenizer(
            inputCol="description", outputCol="words", pattern=r"[^\p{L}\p{N}]+"
        ),
        CountVectorizer(
            inputCol="words",
            outputCol="features",
            binary=True,
            vocabSize=MAX_VOCAB_SIZE,
        ),
        NaiveBayes(smoothing=SMOOTHING),
        IndexToString(
            inputCol="prediction", outputCol="predicted_category", labels=indexer.labels
        ),
    ]
    model = Pipeline(stages=stages).fit(indexer.transform(tokenizable_df))
    return model.transform(descriptions).select(
        *descriptions.columns, "predicted_category"
    )
