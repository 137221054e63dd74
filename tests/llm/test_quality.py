import base64
import random
from collections import Counter

import pytest
import zstandard
from beatlake.llm.quality import QualityRules, assess_quality, fit_bands
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    evaluate_on_texts,
    documents,
    assign_doc_ids,
    generate_text,
    words,
)


def generate_encoded_data(num_bytes: int) -> str:
    """Return deterministic pseudorandom bytes encoded as Base85."""
    return base64.b85encode(random.Random(1).randbytes(num_bytes)).decode()


def insert_spaces(text: str) -> str:
    return " ".join(text[i : i + 60] for i in range(0, len(text), 60))


def compute_expected_counts(text: str) -> tuple:
    tokens = words(text)
    ngrams = [tuple(tokens[i : i + 5]) for i in range(len(tokens) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + k
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for k in range(5)
    }
    lines = [line for line in text.split("\n") if words(line)]
    return (
        len(tokens),
        sum(map(len, tokens)),
        sum(character in "#*$%&|<>" for character in text),
        sum(line in lines[:i] for i, line in enumerate(lines)),
        len(repeated_positions),
        len(tokens) < 10 or 100 * len(repeated_positions) > 20 * len(tokens),
    )


def test_counts_match_reference_implementation(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "a # b\n \n \na # b\na # b \n<|>",
        *(generate_text(seed, 80, vocabulary=4) for seed in range(20)),
        *[generate_text(1, 30)] * 2,
        generate_text(2, 700_000),
    ]
    for text, row in zip(
        texts, evaluate_on_texts(spark, assess_quality("text"), texts), strict=True
    ):
        assert (*row[:5], row["base_failed"]) == compute_expected_counts(text or "")
        assert not (row["base_failed"] and row["kept"])


def test_rules_report_rejection_reason_and_accept_prose_of_any_length(spark):
    padded_text = " ".join(f"{'=' * 50}{number}" for number in range(150))
    text_at_threshold = "a b c d e " + generate_text(3, 40) + " a b c d e"
    cases = [
        (None, "few_words"),
        ("la " * 40, "repeated_words"),
        (padded_text, "repetitive"),
        (insert_spaces(generate_encoded_data(3000)), "incompressible"),
        (padded_text + insert_spaces(generate_encoded_data(6000)), "odd_chunks"),
        (generate_text(6, 300).replace(" ", " | "), "repetitive_symbols"),
        (generate_text(6, 300).replace(" ", "### "), "repetitive_symbols"),
        (
            f"{generate_text(6, 150)} R&D took 5% of the $20 for C# {generate_text(7, 150)}",
            None,
        ),
        (text_at_threshold, None),
        *(
            (generate_text(4, num_words), None)
            for num_words in (10, 30, 100, 1000, 100_000)
        ),
    ]
    actual = evaluate_on_texts(
        spark, assess_quality("text"), [text for text, _ in cases]
    )
    assert [(row["reason"], row["kept"]) for row in actual] == [
        (reason, not reason) for _, reason in cases
    ]


def test_compression_ratio_and_chunks_cover_full_text(spark):
    text = generate_text(5, 2000)[:5000]
    (row,) = evaluate_on_texts(spark, assess_quality("text"), [text])
    assert row["ratio"] == len(zstandard.compress(text.encode(), 3)) / 5000
    assert row["n_chunks"] == 3


def test_relative_ratio_ignores_whitespace_and_is_neutral_for_short_or_symbol_free_text(
    spark,
):
    menu = generate_text(6, 300).replace(" ", " | ")
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(6, 300),
        menu[:255],
        menu,
        menu.replace(" ", "\n    "),
        "#" * 300,
    ]
    ratios = [
        row["relative_ratio"]
        for row in evaluate_on_texts(spark, assess_quality("text"), texts)
    ]
    *neutral, single_spaced, indented, only_symbols = ratios
    assert set(neutral) == {1.0}
    assert only_symbols < single_spaced == indented < 0.95


def test_band_is_interpolated_by_length():
    rules = QualityRules(bands=[(100, 0.4, 1.0), (10_000, 0.2, 0.6)])
    assert rules.band(1000) == pytest.approx((0.3, 0.8))
    assert rules.band(0) == pytest.approx((0.4, 1.0))


@pytest.mark.parametrize(
    "texts", [[], [*EDGE_CASE_TEXTS, generate_text(1, 300)]], ids=["none", "few"]
)
def test_fit_bands_keeps_defaults_with_too_few_trusted_texts(spark, texts):
    fitted_rules = fit_bands(documents(spark, assign_doc_ids(texts)))
    for length in (0, 100, 1500, 10**5, 10**9):
        assert fitted_rules.band(length) == pytest.approx(QualityRules().band(length))


def test_empty_input(spark):
    assert evaluate_on_texts(spark, assess_quality("text"), []) == []
