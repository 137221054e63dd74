"""Compile regular expressions to one minimal deterministic finite automaton (DFA) over bytes.

Patterns are ASCII and may use literals, classes, groups, ``|``, ``?``, ``*``, ``+`` and
``{m,n}``, as in :mod:`re`. A leading ``(?i)`` ignores case. Anchors, lookaround, lazy quantifiers
and backreferences are unsupported and raise an error.
"""

import re
from collections import deque
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np

# This byte never occurs in UTF-8 and no pattern matches it, so it can safely delimit texts.
SEPARATOR = b"\xff"
LANE_BYTES = 500

_ATOM = r"\[\^?\]?(?:\\.|[^\]\\])*\]|\\x[0-9a-fA-F]{2}|\\[^bBAZ0-9]|[^\\^$*+?{()|]"
_QUANTIFIER = r"[*+?]|\{\d+(?:,\d*)?\}"
_TOKEN = rf"(?s)\(\?:|{_ATOM}|{_QUANTIFIER}|."
_QUANTIFIER_RANGES = {"?": "{0,1}", "*": "{0,}", "+": "{1,}"}


@dataclass(frozen=True)
class Automaton:
    """A DFA whose next state is ``transitions[state, byte]``. State 0 means no match in progress.

    Bit ``i`` of ``accepts[state]`` is set if the state accepts pattern ``i``.
    """

    transitions: np.ndarray
    accepts: np.ndarray
    start: int

    def trace(self, data: bytes) -> np.ndarray:
        """Return the state after each byte.

        The data is split into lanes that are scanned in lockstep, each from the start state. A
        second pass corrects the few states that depend on the previous lane's final state.
        """
        padded = np.frombuffer(data + SEPARATOR * (-len(data) % LANE_BYTES), np.uint8)
        columns = np.ascontiguousarray(padded.reshape(-1, LANE_BYTES).T)
        states = np.empty(columns.shape, np.int32)
        current = np.full(columns.shape[1], self.start, np.int32)
        table = self.transitions.ravel()
        for step, column in enumerate(columns):
            current = states[step] = table.take(current << 8 | column)
        states = states.T.ravel()[: len(data)]
        for lane_start in range(LANE_BYTES, len(data), LANE_BYTES):
            for offset in range(lane_start, len(data)):
                state = table.item(states.item(offset - 1) << 8 | data[offset])
                if state == states.item(offset):
                    break
                states[offset] = state
        return states

    def match_ends(self, data: bytes, start_offset: int = 0) -> Iterator[int]:
        """Scan from ``start_offset`` and yield the exclusive end offsets of matches."""
        state = self.start
        for offset in range(start_offset, len(data)):
            state = self.transitions.item(state, data[offset])
            if self.accepts.item(state):
                yield offset + 1
            elif not state and self.start:
                return


def compile_patterns(
    patterns: Sequence[str], anchored: bool = False, backwards: bool = False
) -> Automaton:
    """Compile a DFA that matches anywhere or, if ``anchored``, only where the scan starts.

    With ``backwards``, the DFA scans reversed data to find where matches begin.
    """
    if len(patterns) > 64:
        raise ValueError(
            "one automaton tells at most 64 patterns apart; join those of one kind"
        )
    nfa = _PositionAutomaton(patterns, backwards)
    return _minimise(_subset_construction(nfa, len(patterns), anchored))


class _PositionAutomaton:
    """A position NFA. Sets of positions are bitmasks, and position i accepts pattern i."""

    def __init__(self, patterns: Sequence[str], backwards: bool):
        self.follow = [0] * len(patterns)
        self.reading = [0] * 256
        self.first = 0
        self._backwards = backwards
        for pattern_id, pattern in enumerate(patterns):
            self._flags = re.IGNORECASE if pattern.startswith("(?i)") else 0
            tokens = deque(re.findall(_TOKEN, f"{pattern.removeprefix('(?i)')})"))
            first = self._enter(_parse_group(tokens), 1 << pattern_id)
            if tokens or first >> pattern_id & 1:
                raise ValueError(f"{pattern!r} is unbalanced or matches the empty text")
            self.first |= first

    def _new(self, follow: int) -> int:
        self.follow.append(follow)
        return 1 << len(self.follow) - 1

    def _enter(self, node: str | list, follow: int) -> int:
        """Add positions for an atom or group with the given follow set; return its first set."""
        if isinstance(node, str):
            position = self._new(follow)
            for byte in re.findall(
                node.encode("ascii"), bytes(range(255)), self._flags
            ):
                self.reading[byte[0]] |= position
            return position
        first = 0
        for branch in node:
            branch_first = follow
            for child, min_count, max_count in (
                branch if self._backwards else reversed(branch)
            ):
                branch_first = self._repeat(child, min_count, max_count, branch_first)
            first |= branch_first
        return first

    def _repeat(
        self, node: str | list, min_count: int, max_count: int | None, follow: int
    ) -> int:
        first = follow
        if max_count is None:
            loop_marker = self._new(0)
            first = self._enter(node, loop_marker) & ~loop_marker | follow
            self.follow = [
                mask & ~loop_marker | first if mask & loop_marker else mask
                for mask in self.follow
            ]
        else:
            for _ in range(max_count - min_count):
                first = self._enter(node, first) | follow
        for _ in range(min_count):
            first = self._enter(node, first)
        return first


def _parse_group(tokens: deque[str]) -> list:
    """Parse up to the closing ``)`` into branches, each a list of (node, min_count, max_count)."""
    branches: list[list] = [[]]
    while tokens:
        token = tokens.popleft()
        if token == ")":
            return branches
        if token == "|":
            branches.append([])
            continue
        if token[0] != "(" and not re.fullmatch(_ATOM, token):
            raise ValueError(f"an automaton can't express {token!r} here")
        node = _parse_group(tokens) if token[0] == "(" else token
        quantifier = (
            tokens.popleft()
            if tokens and re.fullmatch(_QUANTIFIER, tokens[0])
            else "{1}"
        )
        counts = _QUANTIFIER_RANGES.get(quantifier, quantifier).strip("{}").split(",")
        branches[-1].append(
            (node, int(counts[0]), int(counts[-1]) if counts[-1] else None)
        )
    raise ValueError("a group is never closed")


def _subset_construction(
    nfa: _PositionAutomaton, num_patterns: int, anchored: bool
) -> Automaton:
    def union_follow_sets(subset: int) -> int:
        result = 0
        while subset:
            position = subset.bit_length() - 1
            result |= nfa.follow[position]
            subset ^= 1 << position
        return result

    byte_classes = list(dict.fromkeys(nfa.reading))
    subsets = [0, nfa.first] if anchored else [0]
    restart = 0 if anchored else nfa.first
    state_ids = {subset: state_id for state_id, subset in enumerate(subsets)}
    table = []
    for subset in subsets:
        targets = [
            union_follow_sets((subset | restart) & class_mask)
            for class_mask in byte_classes
        ]
        for target in targets:
            if state_ids.setdefault(target, len(subsets)) == len(subsets):
                subsets.append(target)
        table.append([state_ids[target] for target in targets])
    transitions = np.array(table, np.int32)[
        :, list(map(byte_classes.index, nfa.reading))
    ]
    accepts = np.array([subset % (1 << num_patterns) for subset in subsets], np.uint64)
    return Automaton(transitions, accepts, int(anchored))


def _minimise(automaton: Automaton) -> Automaton:
    """Merge equivalent DFA states using Moore's partition refinement algorithm."""

    def factorize_rows(rows: np.ndarray) -> np.ndarray:
        seen: dict[bytes, int] = {}
        return np.array(
            [seen.setdefault(row.tobytes(), len(seen)) for row in rows], np.int32
        )

    in_progress = np.arange(len(automaton.accepts)) > 0
    blocks = factorize_rows(np.column_stack([automaton.accepts, in_progress]))
    while True:
        refined = factorize_rows(
            np.column_stack([blocks, blocks[automaton.transitions]])
        )
        if refined.max() == blocks.max():
            break
        blocks = refined
    _, representatives = np.unique(blocks, return_index=True)
    transitions = np.ascontiguousarray(blocks[automaton.transitions[representatives]])
    return Automaton(
        transitions, automaton.accepts[representatives], int(blocks[automaton.start])
    )
