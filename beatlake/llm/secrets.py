"""Detect and mask credentials with a single deterministic finite automaton (DFA) for all rules.

The DFA is compiled once, and tasks scan each byte once regardless of the number of rules. Only the
short segments that reach an accepting state are rescanned to find the exact match offsets.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cache
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from beatlake.llm.arrays import lengths_to_offsets
from beatlake.llm.automata import SEPARATOR, compile_patterns
from beatlake.llm.corpus import Columns, sliced_udf, whole_text

MASK = "[SECRET]"
FINDINGS_SCHEMA = "spans array<struct<kind string, start int, end int, value_start int>>, masked string"


@dataclass(frozen=True)
class Rule:
    """Detection rule for one kind of secret.

    A match of ``pattern`` is reported if its value is at least ``min_length`` bytes long. The value
    follows ``label``, a pattern for the non-sensitive prefix of the match. The last ``trailing``
    bytes of a match are a delimiter and are excluded from its span.
    """

    kind: str
    pattern: str
    min_length: int = 1
    label: str | None = None
    trailing: int = 0


def _make_labelled_rule(
    kind: str, label: str, value: str, min_length: int, trailing: int = 0
) -> Rule:
    return Rule(kind, label + value, min_length, label, trailing)


BASE_RULES = (
    _make_labelled_rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?""",
        r"[A-Za-z0-9+/_.=-]+",
        min_length=8,
    ),
    Rule("access", r"AKIA[A-Z0-9]+", min_length=16),
    Rule("hex", r"[0-9a-f]{32,}"),
)

# The base rules plus the published formats of some widely used credentials.
RULES = (
    *BASE_RULES,
    Rule(
        "service_token",
        r"(gh[pousr]_|xox[abprs]-|[sr]k_live_|eyJhbGci|Bearer\x20)[A-Za-z0-9+/_.=-]+",
        min_length=30,
    ),
    _make_labelled_rule(
        "url_password",
        r"://[A-Za-z0-9_.-]+:",
        r"[A-Za-z0-9+_.=%!$*-]+@",
        min_length=4,
        trailing=1,
    ),
    Rule(
        "private_key",
        r"-----BEGIN [A-Z ]*PRIVATE KEY-----[A-Za-z0-9+/=\r\n]+(-----END [A-Z ]+-----)?",
    ),
)


def find_secrets(
    text: Column | str, rules: Sequence[Rule] = RULES, mask: str = MASK
) -> Column:
    """Return a struct column with the detected secret ``spans`` and the ``masked`` text.

    Each rule finds its non-overlapping leftmost-longest matches, then drops those whose value is
    too short. Matches from different rules may overlap. A span has a ``kind`` and the code point
    offsets ``start``, ``end`` (exclusive) and ``value_start``. Spans are sorted by start, then by
    rule order. In ``masked``, each value or group of overlapping values is replaced by ``mask``.

    Null or empty text has no spans, and text without spans is returned unchanged.
    """
    column = F.col(text) if isinstance(text, str) else text
    scanner = _scanner(tuple(rules))
    findings = sliced_udf(lambda texts: scanner.findings(texts, mask), FINDINGS_SCHEMA)(
        whole_text(column)
    )
    return findings.withField("masked", F.coalesce(findings["masked"], column))


class Scanner:
    """Secret scanner with a combined DFA for detection and per-rule DFAs to locate each match."""

    def __init__(self, rules: Sequence[Rule]):
        self.rules = rules
        self.combined = compile_patterns([rule.pattern for rule in rules])
        self._starts = [
            compile_patterns([rule.pattern], backwards=True) for rule in rules
        ]
        self._ends = [compile_patterns([rule.pattern], anchored=True) for rule in rules]
        self._labels = [
            rule.label and compile_patterns([rule.label], anchored=True)
            for rule in rules
        ]

    def findings(self, texts: pa.Array, mask: str) -> Columns:
        """Return each text's secret spans and its masked text (None if it has no spans)."""
        raw = texts.cast(pa.binary()).to_pylist()
        row_offsets = lengths_to_offsets([len(text) + len(SEPARATOR) for text in raw])
        matches = sorted(self._matches(SEPARATOR.join(raw)))
        rows = (
            np.searchsorted(row_offsets, [match[0] for match in matches], "right") - 1
        )
        spans: list[list] = [[] for _ in raw]
        masked: list[str | None] = [None] * len(raw)
        for row, row_matches in groupby(zip(rows, matches), itemgetter(0)):
            byte_to_char = lengths_to_offsets(
                np.frombuffer(raw[row], np.uint8) & 0xC0 != 0x80
            )
            for _, (start, rule_idx, end, value_start) in row_matches:
                offsets = byte_to_char[
                    np.array([start, end, value_start]) - row_offsets[row]
                ]
                spans[row].append((self.rules[rule_idx].kind, *offsets.tolist()))
            masked[row] = _mask_spans(raw[row].decode(), spans[row], mask)
        return {"spans": spans, "masked": masked}

    def _matches(self, data: bytes) -> Iterator[tuple[int, int, int, int]]:
        """Yield ``(start, rule index, end, value start)`` for each match, using byte offsets."""
        states = self.combined.trace(data)
        is_active = (states > 0).tobytes() + b"\0"
        is_accepting = (self.combined.accepts > 0).take(states).tobytes()
        end = 0
        while (accept_pos := is_accepting.find(1, end)) >= 0:
            begin = is_active.rfind(0, 0, accept_pos) + 1
            end = is_active.find(0, accept_pos)
            rule_bitmask = int(
                np.bitwise_or.reduce(self.combined.accepts[states[accept_pos:end]])
            )
            for rule_idx in range(rule_bitmask.bit_length()):
                if rule_bitmask >> rule_idx & 1:
                    for start, stop, value_start in self._place(
                        rule_idx, data[begin:end]
                    ):
                        yield begin + start, rule_idx, begin + stop, begin + value_start

    def _place(self, rule_idx: int, segment: bytes) -> Iterator[tuple[int, int, int]]:
        starts = [
            len(segment) - pos
            for pos in self._starts[rule_idx].match_ends(segment[::-1])
        ]
        label_dfa, end = self._labels[rule_idx], 0
        for start in reversed(starts):
            if start >= end:
                end = (
                    max(self._ends[rule_idx].match_ends(segment, start))
                    - self.rules[rule_idx].trailing
                )
                value_start = (
                    max(label_dfa.match_ends(segment, start)) if label_dfa else start
                )
                if end - value_start >= self.rules[rule_idx].min_length:
                    yield start, end, value_start


@cache
def _scanner(rules: tuple[Rule, ...]) -> Scanner:
    return Scanner(rules)


def _mask_spans(text: str, spans: list[tuple[str, int, int, int]], mask: str) -> str:
    parts, cursor = [], 0
    for start, end in sorted((value_start, end) for _, _, end, value_start in spans):
        if start >= cursor:
            parts += [text[cursor:start], mask]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])
