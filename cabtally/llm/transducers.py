"""A clause grammar for abuse, as a cascade of deterministic weighted finite-state transducers.

Each transducer maps every input symbol to one output symbol and a weight. Composition feeds the
output of one transducer to the next and multiplies their weights. The composed transducer assigns
a weight to each insult and threat, and emits a clause-level multiplier at each clause end.
"""

from collections.abc import Callable, Hashable
from functools import reduce
from itertools import accumulate
from typing import NamedTuple

import numpy as np

# Input symbols: the grammatical roles of words and punctuation.
WORD, INSULT, INTENSIFIER, VIOLENCE, INTENT, PERSON, NEGATOR, REPORT = range(8)
QUOTE, PAUSE, STOP, LINE_END = range(8, 12)
_INPUT_SYMBOLS = range(12)
# Symbols that are only emitted by transducers.
ABUSE, MENACE = range(12, 14)

CLAUSE_END_SYMBOLS = (PAUSE, STOP, LINE_END)
MATCH_SYMBOLS = (ABUSE, MENACE)

INTENSIFIED_WEIGHT = 1.5
TARGETED_WEIGHT = 2.0
UNTARGETED_THREAT_WEIGHT = 0.05
NEGATED_WEIGHT = 0.05
REPORTED_SPEECH_WEIGHT = 0.15

_INTENT_WINDOW = 3
_NEGATION_WINDOW = 4


class Transducer(NamedTuple):
    """``arc`` maps a state and an input symbol to the next state, an output symbol and a weight."""

    start: Hashable
    arc: Callable[[Hashable, int], tuple[Hashable, int, float]]


def compose(first: Transducer, second: Transducer) -> Transducer:
    """Return a transducer that applies ``second`` to the output of ``first``."""

    def arc(state, symbol):
        first_state, intermediate, first_weight = first.arc(state[0], symbol)
        second_state, output, second_weight = second.arc(state[1], intermediate)
        return (first_state, second_state), output, first_weight * second_weight

    return Transducer((first.start, second.start), arc)


class CompiledTransducer:
    """A transducer compiled into transition tables over its reachable states."""

    def __init__(self, transducer: Transducer):
        state_ids = {transducer.start: 0}
        queue = [transducer.start]
        rows = []
        for state in queue:
            arcs = [transducer.arc(state, symbol) for symbol in _INPUT_SYMBOLS]
            for target, _, _ in arcs:
                if target not in state_ids:
                    state_ids[target] = len(state_ids)
                    queue.append(target)
            rows.append(arcs)
        self._targets = [[state_ids[target] for target, _, _ in row] for row in rows]
        self._outputs = np.array(
            [[output for _, output, _ in row] for row in rows], np.int8
        )
        self._weights = np.array([[weight for _, _, weight in row] for row in rows])

    def run(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the output symbol and weight for each input symbol."""
        targets = self._targets
        path = accumulate(
            symbols.tolist(), lambda state, symbol: targets[state][symbol], initial=0
        )
        states = np.fromiter(path, np.intp, len(symbols))
        return self._outputs[states, symbols], self._weights[states, symbols]


def _insult_transition(stressed: bool, symbol: int):
    """Emit ``ABUSE`` for an insult, upweighted after an intensifier or another insult."""
    if symbol == INSULT:
        return True, ABUSE, INTENSIFIED_WEIGHT if stressed else 1.0
    return symbol == INTENSIFIER, symbol, 1.0


def _threat_transition(reach: int, symbol: int):
    """Emit ``MENACE`` for a violent verb shortly after an intent word or used as an imperative."""
    if symbol in (*CLAUSE_END_SYMBOLS, QUOTE):
        return 1, symbol, 1.0
    if symbol == INTENT:
        return _INTENT_WINDOW, symbol, 1.0
    return max(reach - 1, 0), MENACE if symbol == VIOLENCE and reach else symbol, 1.0


_TARGET_TRANSITIONS = {
    ("empty", PERSON): "addressed",
    ("empty", ABUSE): "abusive",
    ("empty", MENACE): "menacing",
    ("addressed", ABUSE): "aimed",
    ("addressed", MENACE): "menacing",
    ("abusive", PERSON): "aimed",
    ("menacing", PERSON): "aimed",
    ("menacing", ABUSE): "aimed",
}
_TARGET_WEIGHTS = {"aimed": TARGETED_WEIGHT, "menacing": UNTARGETED_THREAT_WEIGHT}


def _target_transition(clause: str, symbol: int):
    """Upweight clauses that target a person, and downweight threats with no person as object."""
    if symbol in CLAUSE_END_SYMBOLS:
        return "empty", symbol, _TARGET_WEIGHTS.get(clause, 1.0)
    return _TARGET_TRANSITIONS.get((clause, symbol), clause), symbol, 1.0


def _negation_transition(reach: int, symbol: int):
    """Heavily downweight matches that closely follow a negator in the same clause."""
    if symbol == NEGATOR:
        return _NEGATION_WINDOW, symbol, 1.0
    if symbol in MATCH_SYMBOLS:
        return reach, symbol, NEGATED_WEIGHT if reach else 1.0
    return 0 if symbol in CLAUSE_END_SYMBOLS else max(reach - 1, 0), symbol, 1.0


def _reported_speech_transition(voice: str, symbol: int):
    """Downweight matches inside quotes or after a reporting verb in the same sentence."""
    if symbol == QUOTE:
        voice = "own" if voice == "quoted" else "quoted"
    elif symbol == LINE_END or (symbol, voice) == (STOP, "reported"):
        voice = "own"
    elif (symbol, voice) == (REPORT, "own"):
        voice = "reported"
    return (
        voice,
        symbol,
        REPORTED_SPEECH_WEIGHT if symbol in MATCH_SYMBOLS and voice != "own" else 1.0,
    )


def build_abuse_grammar() -> CompiledTransducer:
    """Compose and compile the cascade. State resets at each line end, so lines are independent."""
    cascade = (
        Transducer(False, _insult_transition),
        Transducer(1, _threat_transition),
        Transducer("empty", _target_transition),
        Transducer(0, _negation_transition),
        Transducer("own", _reported_speech_transition),
    )
    return CompiledTransducer(reduce(compose, cascade))
