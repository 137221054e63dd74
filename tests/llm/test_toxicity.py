"""Tests for toxicity scoring. The abusive sentences in this file are synthetic test data."""

import random

import pytest

from beatlake.llm.grammar import CASCADE, MATCH_KINDS, Symbol, compose
from beatlake.llm.insults import learn_insults
from beatlake.llm.toxicity import score_toxicity
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    evaluate_on_texts,
    documents,
    assign_doc_ids,
    generate_text,
)

LABELS_SCHEMA = "doc_id long, toxic int"


def test_composed_grammar_matches_transducer_cascade():
    rng, arcs = random.Random(0), compose().arcs
    composed_state = 0
    cascade_states = [0] * len(CASCADE)
    for symbol in rng.choices(list(Symbol), k=20_000):
        composed_state, kind, weight = arcs[composed_state][symbol]
        expected_weight = 1.0
        for i, transducer in enumerate(CASCADE):
            cascade_states[i], symbol, factor = transducer(cascade_states[i], symbol)
            expected_weight *= factor
        assert (kind, weight) == (MATCH_KINDS.get(symbol), expected_weight)


def test_score_depends_on_clause_context(spark):
    expected = {
        "You are an IDIOT.": 0.8,
        "Take out the trash.": 0.6,
        "You are not an idiot.": 0.08,
        "You aren't stupid.": 0.08,
        "It is not raining you idiot": 0.8,
        "She said you are an idiot.": 0.24,
        "She said so. You are an idiot.": 0.8,
        'The note read "Go. You idiot" in red': 0.24,
        "I will kill you": 0.95,
        "Je vais te tuer": 0.95,
        "I will never hurt you": 0.095,
        "This will kill the process.": 0.0,
        "I will kill\nyou": 0.0,
        "What a clown. What a loser.": 1 - 0.4**2,
    }
    actual = evaluate_on_texts(spark, score_toxicity("text"), expected)
    assert dict(zip(expected, (row["score"] for row in actual))) == pytest.approx(
        expected
    )


def test_clause_offsets_are_correct_in_long_text(spark):
    text = generate_text(1, 700_000) + "\nÉh bien. I'll hurt you, moron! Bye."
    *edge_case_rows, row = evaluate_on_texts(
        spark, score_toxicity("text"), [*EDGE_CASE_TEXTS, text]
    )
    assert edge_case_rows == [(0.0, [])] * len(EDGE_CASE_TEXTS)
    ((start, end, kind, weight),) = row["clauses"]
    assert (text[start:end], kind, weight) == (
        "I'll hurt you, moron!",
        "threat",
        row["score"],
    )


def test_learns_insults_and_stems_from_labels(spark):
    rng = random.Random(1)
    insult_words = ["grumph", *(f"zorbl{suffix}" for suffix in "abcdefghijklmnopqrst")]
    toxic_texts = [
        f"{generate_text(seed, 40)} you {' '.join(rng.sample(insult_words, 2))}"
        for seed in range(15)
    ]
    toxic_texts += [f"Grumph {generate_text(seed, 40)}" for seed in range(15, 25)]
    clean_texts = [f"{generate_text(seed, 40)} trash" for seed in range(100, 300)]
    docs_df = documents(
        spark,
        [
            *assign_doc_ids([*toxic_texts, *clean_texts, None]),
            (None, "x"),
            (0, toxic_texts[0]),
        ],
    )
    labels = [
        (i, int(i < len(toxic_texts)))
        for i in range(len(toxic_texts) + len(clean_texts) + 1)
    ]
    labels += [(0, 0), (1, 1), (None, 1), (30, None), (31, 7), (9999, 1)]
    insults = learn_insults(docs_df, spark.createDataFrame(labels, LABELS_SCHEMA))
    texts = [
        "you grumph",
        "you zorblunseen",
        "you trash",
        "you",
        generate_text(500, 2000),
    ]
    actual = evaluate_on_texts(spark, score_toxicity("text", insults), texts)
    assert [row["score"] >= 0.7 for row in actual] == [True, True, False, False, False]


def test_empty_labels_and_empty_input(spark):
    empty_labels_df = spark.createDataFrame([], LABELS_SCHEMA)
    assert (
        learn_insults(
            documents(spark, assign_doc_ids(EDGE_CASE_TEXTS)), empty_labels_df
        )
        == {}
    )
    assert (
        learn_insults(
            documents(spark, []), spark.createDataFrame([(1, 1)], LABELS_SCHEMA)
        )
        == {}
    )
    assert evaluate_on_texts(spark, score_toxicity("text"), []) == []
