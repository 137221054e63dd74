"""Score text toxicity by matching clauses against a grammar of abusive language.

"You are an idiot" scores high. "You are not an idiot", "she said you are an idiot" and "this will
kill the process" score low or zero, though a word list would flag all four.
"""

import math
from collections.abc import Iterator, Mapping

import pyarrow as pa
import regex
from pyspark.sql import Column

from beatlake.llm.corpus import Columns, sliced_udf, whole_text
from beatlake.llm.cue_words import CUE_WORDS, PRIOR_WEIGHTS
from beatlake.llm.grammar import Grammar, Symbol, compose
from beatlake.llm.insults import STEM_LENGTHS, WORD_PATTERN

TOKEN_PATTERN = regex.compile(rf"""{WORD_PATTERN}|[.!?;,"“”„«»]|['’](?<=[nN].)[tT]\b""")
TOXICITY_SCHEMA = "score double, clauses array<struct<start int, end int, kind string, weight double>>"

Clause = tuple[int, int, str, float]


def score_toxicity(
    text: Column | str,
    insults: Mapping[str, float] | None = None,
    grammar: Grammar | None = None,
) -> Column:
    """Return a struct of the text's toxicity ``score``, from 0 to 1, and the matched ``clauses``.

    ``insults`` adds terms to the built-in lexicon or overrides their weights; see
    ``learn_insults``. A clause has ``start`` and ``end`` offsets in code points, a ``weight``, and
    the ``kind`` of its highest-weighted match, with "threat" winning ties. Matches are combined as
    independent evidence (noisy-OR), within a clause and across the text, so surrounding harmless
    text doesn't dilute the score. Patterns never span line breaks. Null or empty text scores 0,
    and identical texts get identical scores.
    """
    matcher = ClauseMatcher(insults or {}, grammar or compose())
    return sliced_udf(lambda texts: matcher.scores(texts), TOXICITY_SCHEMA)(
        whole_text(text)
    )


class ClauseMatcher:
    """Maps tokens to weighted symbols using a lexicon, then matches them against the grammar."""

    def __init__(self, insults: Mapping[str, float], grammar: Grammar):
        self._arcs = grammar.arcs
        self._lexicon = {
            word: (symbol, PRIOR_WEIGHTS.get(symbol, 0.0))
            for symbol, words in CUE_WORDS.items()
            for word in words.split()
        }
        for term, weight in insults.items():
            # Words such as "you" correlate with abuse, but must keep their role in the grammar.
            if term not in self._lexicon or self._lexicon[term][0] == Symbol.INSULT:
                self._lexicon[term] = (Symbol.INSULT, float(weight))
        self._stem_heads = {
            term[: STEM_LENGTHS[0]] for term in insults if term.endswith("*")
        }

    def scores(self, texts: pa.Array) -> Columns:
        """Return the score and matched clauses for each text."""
        token_cache: dict[str, tuple[Symbol, float]] = {}
        triggers: set[str] = set()
        clauses_per_text = []
        for text in texts.to_pylist():
            clauses, offset = [], 0
            for line in text.split("\n"):
                tokens = set(TOKEN_PATTERN.findall(line))
                for token in tokens.difference(token_cache):
                    token_cache[token] = self._entry(token.lower())
                    if token_cache[token][1]:
                        triggers.add(token)
                if not triggers.isdisjoint(tokens):
                    clauses += self._clauses(line, offset, token_cache)
                offset += len(line) + 1
            clauses_per_text.append(clauses)
        scores = [
            _noisy_or([weight for *_, weight in clauses])
            for clauses in clauses_per_text
        ]
        return {"score": scores, "clauses": clauses_per_text}

    def _entry(self, word: str) -> tuple[Symbol, float]:
        if word in self._lexicon:
            return self._lexicon[word]
        if word[: STEM_LENGTHS[0]] in self._stem_heads:
            for length in reversed(STEM_LENGTHS):
                if entry := self._lexicon.get(f"{word[:length]}*"):
                    return entry
        return Symbol.OTHER, 0.0

    def _clauses(
        self, line: str, offset: int, token_cache: Mapping[str, tuple[Symbol, float]]
    ) -> Iterator[Clause]:
        tokens = list(TOKEN_PATTERN.finditer(line))
        state, clause_start, trigger_weight, matches = 0, 0, 0.0, []
        for position, token in enumerate(tokens, 1):
            symbol, word_weight = token_cache[token[0]]
            if symbol in PRIOR_WEIGHTS:
                trigger_weight = word_weight
            state, kind, weight = self._arcs[state][symbol]
            if kind:
                matches.append((weight * trigger_weight, kind))
            if symbol == Symbol.BREAK or position == len(tokens):
                if matches:
                    span = offset + tokens[clause_start].start(), offset + token.end()
                    yield *span, max(matches)[1], _noisy_or(
                        [weight for weight, _ in matches]
                    )
                clause_start, matches = position, []


def _noisy_or(probabilities: list[float]) -> float:
    return 1.0 - math.prod(1.0 - probability for probability in probabilities)
