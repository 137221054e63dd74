"""A grammar for abuse detection, composed from five weighted finite-state transducers.

Each transducer reads the token classes of a line, rewrites some of them and assigns weights. The
first two emit candidate matches, the third checks whether they target a person, and the last two
down-weight negated matches and reported speech.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from enum import IntEnum


class Symbol(IntEnum):
    """Input classes for words and punctuation, followed by the transducers' output symbols."""

    OTHER = 0
    FILLER = 1
    BREAK = 2
    QUOTE = 3
    INSULT = 4
    INTENT = 5
    HARM = 6
    TARGET = 7
    NEGATION = 8
    REPORT = 9
    MENACE = 10
    INSULT_MATCH = 11
    THREAT_MATCH = 12


MATCH_KINDS = {int(Symbol.INSULT_MATCH): "insult", int(Symbol.THREAT_MATCH): "threat"}

# Multipliers applied to a match's weight in each of these cases.
WITHOUT_INTENT = 0.5
INSULT_WITHOUT_TARGET = 0.75
NEGATED = 0.1
REPORTED = 0.3

# Maps (state, input symbol) to (next state, output symbol, weight). The initial state is always 0.
Transducer = Callable[[int, Symbol], tuple[int, Symbol, float]]


def insult(state: int, symbol: Symbol) -> tuple[int, Symbol, float]:
    """Emit a match for every insult word."""
    return state, Symbol.INSULT_MATCH if symbol == Symbol.INSULT else symbol, 1.0


def threat(intent: int, symbol: Symbol) -> tuple[int, Symbol, float]:
    """Rewrite harm verbs to ``MENACE``, at full weight after stated intent ("will really hurt")."""
    if symbol == Symbol.HARM:
        return 0, Symbol.MENACE, 1.0 if intent else WITHOUT_INTENT
    keep_state = intent and symbol in (Symbol.FILLER, Symbol.TARGET, Symbol.NEGATION)
    return int(symbol == Symbol.INTENT or keep_state), symbol, 1.0


def target(state: int, symbol: Symbol) -> tuple[int, Symbol, float]:
    """Down-weight insults with no preceding target; match ``MENACE`` only next to a target."""
    no_target, after_target, after_menace = range(3)
    if symbol == Symbol.INSULT_MATCH:
        return state, symbol, 1.0 if state == after_target else INSULT_WITHOUT_TARGET
    if symbol == Symbol.TARGET:
        return (
            after_target,
            Symbol.THREAT_MATCH if state == after_menace else symbol,
            1.0,
        )
    if symbol == Symbol.MENACE:
        return (
            (no_target, Symbol.THREAT_MATCH, 1.0)
            if state == after_target
            else (after_menace, symbol, 1.0)
        )
    keep_state = symbol in (Symbol.FILLER, Symbol.INTENT, Symbol.NEGATION)
    return state if keep_state else no_target, symbol, 1.0


def negation(negated: int, symbol: Symbol) -> tuple[int, Symbol, float]:
    """Down-weight matches from a negation to the next non-pattern token ("not such an idiot")."""
    ends_scope = symbol in (Symbol.OTHER, Symbol.BREAK, Symbol.QUOTE)
    weight = NEGATED if negated and symbol in MATCH_KINDS else 1.0
    return int(symbol == Symbol.NEGATION or negated and not ends_scope), symbol, weight


def reported_speech(state: int, symbol: Symbol) -> tuple[int, Symbol, float]:
    """Down-weight matches inside quotes or after a reporting verb in the same clause."""
    unattributed, reporting, quoting = range(3)
    if symbol == Symbol.QUOTE:
        state = unattributed if state == quoting else quoting
    elif state != quoting and symbol in (Symbol.REPORT, Symbol.BREAK):
        state = reporting if symbol == Symbol.REPORT else unattributed
    return (
        state,
        symbol,
        REPORTED if state != unattributed and symbol in MATCH_KINDS else 1.0,
    )


CASCADE = (insult, threat, target, negation, reported_speech)


@dataclass(frozen=True)
class Grammar:
    """Transition table: ``arcs[state][symbol]`` is (next state, match kind or None, weight)."""

    arcs: list[list[tuple[int, str | None, float]]]


def compose(transducers: Sequence[Transducer] = CASCADE) -> Grammar:
    """Compose the transducers, in order, into one over their reachable state tuples."""
    states = [(0,) * len(transducers)]
    arcs = []
    for state in states:
        row = []
        for symbol in Symbol:
            next_state, weight = (), 1.0
            for transducer, substate in zip(transducers, state):
                substate, symbol, factor = transducer(substate, symbol)
                next_state = (*next_state, substate)
                weight = weight * factor
            if next_state not in states:
                states.append(next_state)
            row.append((states.index(next_state), MATCH_KINDS.get(symbol), weight))
        arcs.append(row)
    return Grammar(arcs)
