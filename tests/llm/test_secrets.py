"""Tests for secret detection and masking. All credentials in this file are fake."""

import itertools
import random
import re

import pytest

from beatlake.llm.automata import compile_patterns
from beatlake.llm.secrets import BASE_RULES, Rule, find_secrets
from tests.llm.support import EDGE_CASE_TEXTS, evaluate_on_texts

HEX = "0123456789abcdef" * 2
SECRET_KEY_PATTERN = (
    r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
)
REFERENCE_PATTERNS = (
    ("assign", f"{SECRET_KEY_PATTERN}([A-Za-z0-9+/_.=-]+)", 2, 8),
    ("access", "AKIA[A-Z0-9]+", 0, 16),
    ("hex", "[0-9a-f]+", 0, 32),
)


def find_secrets_with_regex(text: str) -> list[tuple[str, int, int]]:
    spans = [
        (kind, *match.span())
        for kind, pattern, group, min_length in REFERENCE_PATTERNS
        for match in re.finditer(pattern, text)
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


@pytest.mark.parametrize(
    "pattern",
    [
        "(a|b)*abb",
        "a{2,3}b?",
        "(?:ab|a)(c|bc)+",
        "[^a]c{2,}",
        "(a*b*)*c",
        r"(?i)A\x62.",
    ],
)
def test_automaton_agrees_with_re_fullmatch(pattern):
    forward_dfa = compile_patterns([pattern], anchored=True)
    reverse_dfa = compile_patterns([pattern], anchored=True, backwards=True)
    for length in range(1, 7):
        for data in map(bytes, itertools.product(b"abc", repeat=length)):
            expected = bool(re.fullmatch(pattern.encode(), data))
            assert (length in forward_dfa.match_ends(data)) == expected
            assert (length in reverse_dfa.match_ends(data[::-1])) == expected


def test_automaton_is_minimal():
    # The four states of the textbook minimal DFA, plus the dead state.
    assert len(compile_patterns(["(a|b)*abb|(b|a)*babb"], anchored=True).accepts) == 5


@pytest.mark.parametrize(
    "pattern", ["^a", r"a\b", "a*", "(a", "a)", "a+?", "(?=a)b", r"(a)\1"]
)
def test_rejects_unsupported_patterns(pattern):
    with pytest.raises(ValueError):
        compile_patterns([pattern])


def test_base_rule_spans_match_regex_reference(spark):
    rng = random.Random(0)
    parts = [
        *"password PASSWD Secret token api_key apikey toKen = : \" ' AKIA Q7Q7Q7".split(),
        *(
            "abcdef12",
            HEX[:31],
            HEX,
            " ",
            " ",
            "\n",
            "é",
            "\U0001f600",
            "-",
            "ghp_",
            "://",
        ),
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        "token=secret: abcdefghij",
        HEX[:20],
        HEX[:20],
        "é" * 2_200_000 + f" token={HEX * 3000}",
        *("".join(rng.choices(parts, k=rng.randrange(120))) for _ in range(1500)),
    ]
    base_kinds = {rule.kind for rule in BASE_RULES}
    for text, row in zip(
        texts, evaluate_on_texts(spark, find_secrets("text"), texts), strict=True
    ):
        assert [
            span[:3] for span in row["spans"] if span[0] in base_kinds
        ] == find_secrets_with_regex(text or "")


def test_masks_secret_values_and_preserves_key_names(spark):
    cases = {
        None: None,
        "the token: short": "the token: short",
        f'é token = "{HEX}", then AKIA{"Q" * 12}.': 'é token = "[SECRET]", then [SECRET].',
        f"use ghp_{'Z' * 36} here": "use [SECRET] here",
        "db://admin:madeup99@example.org": "db://admin:[SECRET]@example.org",
        "-----BEGIN RSA PRIVATE KEY-----\nZZZZ\n-----END RSA PRIVATE KEY-----\nx": "[SECRET]\nx",
    }
    masked = [
        row["masked"] for row in evaluate_on_texts(spark, find_secrets("text"), cases)
    ]
    assert masked == list(cases.values())
    assert not any(
        row["spans"] for row in evaluate_on_texts(spark, find_secrets("text"), masked)
    )


def test_breaks_ties_by_rule_order(spark):
    rules = [Rule("long", "ab+"), Rule("brief", "ab")]
    (row,) = evaluate_on_texts(spark, find_secrets("text", rules), ["xabb"])
    assert [span[:3] for span in row["spans"]] == [("long", 1, 4), ("brief", 1, 3)]


def test_empty_input(spark):
    assert evaluate_on_texts(spark, find_secrets("text"), []) == []
