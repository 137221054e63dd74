from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from beatlake.llm.fingerprints import (
    SAMPLES,
    fingerprint,
    fingerprints,
    estimate_similarity,
    compute_signatures,
)
from tests.llm.support import EDGE_CASE_TEXTS, evaluate_on_texts, generate_text


@pytest.mark.parametrize(
    "one, other",
    [
        ("a", "a a a"),
        ("a " * 50 + "b", "a " + "b " * 50),
        ("a " * 1000 + "b " * 300, "a " * 700 + "c " * 10),
        (generate_text(1, 400), generate_text(2, 900)),
        (generate_text(1, 20_000), generate_text(1, 15_000)),
        ("a b", "c d"),
    ],
    ids=["one word", "swapped", "heavy", "unrelated", "long", "disjoint"],
)
def test_collision_rate_approximates_weighted_jaccard_similarity(one, other):
    a = Counter(one.split())
    b = Counter(other.split())
    jaccard = (a & b).total() / (a | b).total()
    num_samples = 6000
    signature_a, signature_b = compute_signatures(pa.array([one, other]), num_samples)
    std_error = (jaccard * (1 - jaccard) / num_samples) ** 0.5
    assert (signature_a == signature_b).mean() == pytest.approx(
        jaccard, abs=4 * std_error
    )


def test_fingerprint_depends_only_on_bag_of_words(spark):
    texts = [*EDGE_CASE_TEXTS, "four  three\ntwo ONE", generate_text(1, 700_000)]
    actual = evaluate_on_texts(spark, fingerprint("text"), texts)
    assert actual == [
        compute_signatures(pa.array([text or ""])).tobytes() for text in texts
    ]
    assert actual[0] == actual[1] == actual[2] == bytes(4 * SAMPLES)
    assert actual[4] == actual[-2]


def test_similarity_is_fraction_of_matching_samples(spark):
    texts = [generate_text(1, 100), generate_text(1, 60), "elsewhere", None]
    pairs = evaluate_on_texts(
        spark, fingerprints(own="text", fixed=F.lit(texts[0])), texts
    )
    similarity_df = spark.createDataFrame(pairs).select(
        estimate_similarity(F.col("own"), F.col("fixed"))
    )
    signatures = compute_signatures(pa.array([text or "" for text in texts]))
    assert [row[0] for row in similarity_df.collect()] == (
        signatures == signatures[0]
    ).mean(axis=1).tolist()


def test_empty_input(spark):
    assert evaluate_on_texts(spark, fingerprint("text"), []) == []
