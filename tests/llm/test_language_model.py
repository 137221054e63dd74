import math
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import Column
from pyspark.sql import functions as F

from beatlake.llm.language_model import NUM_LOG2_BINS, score_corpus
from beatlake.llm.tallies import PartitionConfig
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    TINY_SIZING,
    documents,
    lower_ascii,
    assign_doc_ids,
    generate_text,
    words,
)

TRAINING_TEXTS = [
    *EDGE_CASE_TEXTS,
    *[generate_text(0, 30, 40)] * 2,
    *(generate_text(seed, 60, 40) for seed in range(1, 60)),
]


def held_out() -> Column:
    return F.col("doc_id") >= 1000


def trigrams(text: str | None) -> list[tuple]:
    tokens = [0, 0, *words(lower_ascii(text)), 1]
    return list(zip(tokens, tokens[1:], tokens[2:]))


def count(texts: list[str | None]) -> tuple[Counter, Counter]:
    ngrams = [
        trigram[i:] for text in texts for trigram in trigrams(text) for i in range(3)
    ]
    return Counter(ngrams), Counter(ngram[:-1] for ngram in ngrams)


def events(
    text: str | None,
    ngram_counts: Counter,
    context_counts: Counter,
    uniform_prob: float,
):
    for trigram in trigrams(text):
        bucket = (
            context_counts[trigram[1:2]].bit_length() * NUM_LOG2_BINS
            + context_counts[trigram[:2]].bit_length()
        )
        probs_by_order = (
            ngram_counts[trigram[i:]] / max(context_counts[trigram[i:2]], 1)
            for i in (2, 1, 0)
        )
        yield bucket, np.array([uniform_prob, *probs_by_order])


@pytest.mark.parametrize(
    "sizing", [PartitionConfig(), TINY_SIZING], ids=["whole", "in pieces"]
)
def test_scores_match_reference_model_with_same_weights(spark, sizing):
    rows = assign_doc_ids(TRAINING_TEXTS) + assign_doc_ids(
        [None, "never seen ka", generate_text(99, 20_000, 60)], 1000
    )
    result = score_corpus(documents(spark, rows), held_out(), sizing)
    ngram_counts, context_counts = count(TRAINING_TEXTS)
    total_tokens = context_counts[()]
    vocab_size = sum(len(ngram) == 1 for ngram in ngram_counts) + 1
    for (doc_id, text), row in zip(rows, sorted(result.scores.collect()), strict=True):
        unigram_counts = [ngram_counts[ngram[2:]] for ngram in trigrams(text)]
        assert row[:5] == (
            doc_id,
            doc_id >= 1000,
            len(unigram_counts),
            sum(map(bool, unigram_counts)),
            total_tokens,
        )
        laplace_score = sum(
            math.log10((c + 1) / (total_tokens + vocab_size)) for c in unigram_counts
        )
        interpolated_score = sum(
            math.log10(result.mixture.weights[bucket] @ estimates)
            for bucket, estimates in events(
                text, ngram_counts, context_counts, 1 / vocab_size
            )
        )
        assert (row["base_score"], row["score"]) == pytest.approx(
            (laplace_score, interpolated_score), rel=1e-10
        )


def test_weights_approach_likelihood_of_exact_leave_one_out_em(spark):
    mixture = score_corpus(
        documents(spark, assign_doc_ids(TRAINING_TEXTS)), held_out()
    ).mixture
    assert mixture.weights.sum(axis=1) == pytest.approx(1)
    assert not mixture.weights[::NUM_LOG2_BINS, 3].any() and not mixture.weights[0, 2]
    estimates_by_bucket = defaultdict(list)
    for i, text in enumerate(TRAINING_TEXTS):
        leave_one_out_counts = count(TRAINING_TEXTS[:i] + TRAINING_TEXTS[i + 1 :])
        for bucket, estimates in events(
            text, *leave_one_out_counts, 1 / (mixture.distinct_tokens + 1)
        ):
            estimates_by_bucket[bucket].append(estimates)
    actual_loglik = em_loglik = uniform_loglik = 0.0
    for bucket, rows in estimates_by_bucket.items():
        estimates = np.array(rows)
        weights = np.full(4, 0.25)
        uniform_loglik += np.log(estimates @ weights).sum()
        for _ in range(500):
            weights = weights * (estimates / (estimates @ weights)[:, None]).mean(
                axis=0
            )
        em_loglik += np.log(estimates @ weights).sum()
        actual_loglik += np.log(estimates @ mixture.weights[bucket]).sum()
    assert actual_loglik - uniform_loglik > 0.9 * (em_loglik - uniform_loglik) > 0


def test_null_id_is_training_data_and_empty_training_set_scores_zero(spark):
    scores_df = score_corpus(documents(spark, [(None, "a b")]), held_out()).scores
    assert [row[:5] for row in scores_df.collect()] == [(None, False, 3, 3, 3)]
    (row,) = score_corpus(
        documents(spark, [(1000, "a b")]), held_out()
    ).scores.collect()
    assert row == (1000, True, 3, 0, 0, 0.0, 0.0, 1.0)


def test_empty_input(spark):
    assert score_corpus(documents(spark, []), held_out()).scores.collect() == []
