"""Clause-level toxicity scoring for insults and threats.

Words are tagged from a lexicon, and the grammar in ``transducers`` weights each insult or threat
by whether it is targeted, negated or reported speech. Evidence is summed over a sliding window,
and the score is ``1 - exp(-evidence)`` for the window with the most evidence. In a long text,
scattered matches therefore do not accumulate, and a toxic passage is not diluted.
"""

import math
from collections import defaultdict
from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from cabtally.llm.batches import to_list_array, to_struct_array, make_text_udf
from cabtally.llm.transducers import (
    CLAUSE_END_SYMBOLS,
    INSULT,
    INTENSIFIER,
    INTENT,
    LINE_END,
    MATCH_SYMBOLS,
    NEGATOR,
    PAUSE,
    PERSON,
    QUOTE,
    REPORT,
    STOP,
    VIOLENCE,
    WORD,
    build_abuse_grammar,
)
from cabtally.llm.words import Words, WordLookup

TOXICITY_THRESHOLD = 0.7

# English words for each input symbol of the grammar.
ENGLISH_FUNCTION_WORDS = {
    INTENSIFIER: "absolute bloody complete damn fucking really such total totally utter very",
    VIOLENCE: "beat behead burn choke hurt kill lynch murder punch rape shoot stab strangle",
    INTENT: "going gonna i'd i'll must shall should wanna want we'll will would",
    PERSON: "he he's her him she she's them they they're you you're your yourself yourselves",
    NEGATOR: "ain't aren't can't didn't doesn't don't isn't never no nobody not wasn't won't",
    REPORT: "alleged called claimed claims quoted reported said says shouted told wrote yelled",
    PAUSE: "although but however whereas",
}

# Punctuation that ends a clause, sentence or line, or that delimits a quotation.
_PUNCTUATION_BY_SYMBOL = {
    PAUSE: ",;:",
    STOP: ".!?。！？",
    LINE_END: "\n",
    QUOTE: '"“”„«»',
}
_NO_SYMBOL = -1
_THREAT_EVIDENCE = 1.0
_WINDOW_CHARS = 2000

_RESULT_SCHEMA = """struct<
    score: double, clauses: array<struct<start: long, end: long, evidence: double>>
>"""


class ToxicityScorer:
    """Scores texts for toxicity using ``lexicon``, as returned by ``fit_lexicon``.

    ``function_words`` maps grammar symbols to their words. In languages it does not cover,
    insults are still scored, but targets and negations are not detected.
    """

    def __init__(
        self,
        lexicon: Mapping[str, float],
        function_words: Mapping[int, str] = ENGLISH_FUNCTION_WORDS,
    ):
        self._grammar = build_abuse_grammar()
        self._marks = {
            char: symbol
            for symbol, chars in _PUNCTUATION_BY_SYMBOL.items()
            for char in chars
        }
        self._parts = WordLookup(
            {
                word: tag
                for tag, words in function_words.items()
                for word in words.split()
            },
            np.int8,
        )
        by_stem_length = defaultdict(dict)
        for term, weight in lexicon.items():
            stem = term.removesuffix("*")
            by_stem_length[len(stem) if stem != term else 0][stem] = -math.log1p(
                -weight
            )
        self._insults = {
            n: WordLookup(terms, np.float64) for n, terms in by_stem_length.items()
        }

    def assess(self, text: Column | str) -> Column:
        """Return a struct of ``score`` (0 to 1) and matched ``clauses`` with code-point spans.

        The result depends only on the row's full text. Null or empty text scores 0.
        """
        return make_text_udf(self._assess, _RESULT_SCHEMA)(text)

    def _assess(self, texts: list[str]) -> pa.Array:
        words = Words(texts)
        positions, symbols, base_evidence = self._suspect_lines(words)
        outputs, weights = self._grammar.run(symbols)

        clause_ends = np.flatnonzero(np.isin(outputs, CLAUSE_END_SYMBOLS))
        matches = np.flatnonzero(np.isin(outputs, MATCH_SYMBOLS))
        clause_idx = clause_ends.searchsorted(matches)
        evidence = (
            base_evidence[matches] * weights[matches] * weights[clause_ends[clause_idx]]
        )

        text_offsets = words.characters.origins
        matched_clauses = np.unique(clause_idx)
        starts = positions[np.append(0, clause_ends + 1)[matched_clauses]]
        ends = positions[clause_ends[matched_clauses]]
        text_idx = text_offsets.searchsorted(starts, "right") - 1
        clauses = to_struct_array(
            start=starts - text_offsets[text_idx],
            end=ends - text_offsets[text_idx],
            evidence=np.bincount(clause_idx, evidence)[matched_clauses].astype(
                np.float64
            ),
        )
        return to_struct_array(
            score=1
            - np.exp(-_max_window_evidence(positions[matches], evidence, text_offsets)),
            clauses=to_list_array(clauses, np.bincount(text_idx, minlength=len(texts))),
        )

    def _suspect_lines(self, words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the position, symbol and base evidence of each token in lines that could match."""
        tags = self._parts[words.hashes]
        evidence = np.zeros(len(words))
        for stem_length, lookup in self._insults.items():
            hashes = words.stem_hashes(stem_length) if stem_length else words.hashes
            np.maximum(evidence, lookup[hashes], out=evidence)
        tags[(evidence > 0) & (tags == WORD)] = INSULT
        evidence[tags == VIOLENCE] = _THREAT_EVIDENCE

        char_symbols = words.characters.each(
            lambda c: self._marks.get(c, _NO_SYMBOL), np.int8
        )
        char_symbols[words.in_word] = _NO_SYMBOL
        char_symbols[words.starts] = tags
        positions = np.flatnonzero(char_symbols != _NO_SYMBOL)
        symbols = char_symbols[positions]
        base_evidence = np.zeros(len(positions))
        base_evidence[words.in_word[positions]] = evidence

        line_ends = np.flatnonzero(symbols == LINE_END)
        triggers = np.flatnonzero((symbols == INSULT) | (symbols == VIOLENCE))
        has_trigger = (
            np.bincount(line_ends.searchsorted(triggers), minlength=len(line_ends)) > 0
        )
        mask = np.repeat(has_trigger, np.diff(line_ends, prepend=-1))
        return positions[mask], symbols[mask], base_evidence[mask]


def drop_toxic(
    docs: DataFrame, scorer: ToxicityScorer, threshold: float = TOXICITY_THRESHOLD
) -> DataFrame:
    """Score each row independently and keep those below ``threshold``, preserving all columns."""
    return docs.filter(scorer.assess("text")["score"] < threshold)


def _max_window_evidence(
    positions: np.ndarray, evidence: np.ndarray, text_offsets: np.ndarray
) -> np.ndarray:
    """Return each text's maximum total evidence over a sliding window of ``_WINDOW_CHARS``."""
    text_idx = text_offsets.searchsorted(positions, "right") - 1
    window_ends = positions.searchsorted(
        np.minimum(positions + _WINDOW_CHARS, text_offsets[text_idx + 1])
    )
    prefix_sums = np.append(0, evidence.cumsum())
    max_evidence = np.zeros(len(text_offsets) - 1)
    np.maximum.at(max_evidence, text_idx, prefix_sums[window_ends] - prefix_sums[:-1])
    # The prefix sums carry floating-point error from other texts in the batch.
    return max_evidence.round(9)
