"""A pattern grammar for abusive clauses, composed from five weighted finite-state transducers.

The input is the sequence of word classes in a line. Each transducer forwards these symbols to the
next and records its findings on the ``Boundary`` that ends a clause. Weights multiply along a path
(Mohri, "Weighted Automata Algorithms", 2009), so a clause's weight is the product of the weights
of its findings.
"""

from collections.abc import Callable, Hashable, Iterable, Mapping
from functools import partial, reduce
from typing import NamedTuple

WORD = "word"
INSULT = "insult"
HARM = "harm"
INTENT = "intent"
TARGET = "target"
NEGATOR = "negator"
REPORTER = "reporter"
SPEAKER = "speaker"
# A word such as 'only' that cancels an immediately preceding negator.
LIMITER = "limiter"
# Emitted by the first two transducers in place of an insulting or threatening word.
ATTACK = "attack"
NEGATION_SCOPE = 5
# Multiplier that each finding applies to a clause's weight. An insult alone has weight 1.
FINDING_WEIGHTS = {"targeted": 5.0, "aimless": 0.2, "negated": 0.05, "reported": 0.1}

Weights = Mapping[str, float]


class Boundary(NamedTuple):
    """An end-of-clause symbol carrying the findings accumulated for that clause."""

    kind: str
    findings: tuple[str, ...] = ()


PAUSE = Boundary("pause")
STOP = Boundary("stop")
QUOTE = Boundary("quote")
WORD_CLASSES = (WORD, INSULT, HARM, INTENT, TARGET, NEGATOR, LIMITER, REPORTER, SPEAKER)
ALPHABET = (*WORD_CLASSES, PAUSE, STOP, QUOTE)

Symbol = str | Boundary


class Arc(NamedTuple):
    """A transition on an input symbol: the next state, output symbol and weight."""

    state: Hashable
    output: Symbol
    weight: float = 1.0


class Transducer(NamedTuple):
    """A sequential transducer with exactly one arc per state and input symbol."""

    start: Hashable
    arc: Callable[[Hashable, Symbol], Arc]


def compose(first: Transducer, second: Transducer) -> Transducer:
    """Compose two transducers, feeding the output of ``first`` into ``second``."""

    def transition(state: tuple, symbol: Symbol) -> Arc:
        first_arc = first.arc(state[0], symbol)
        second_arc = second.arc(state[1], first_arc.output)
        return Arc(
            (first_arc.state, second_arc.state),
            second_arc.output,
            first_arc.weight * second_arc.weight,
        )

    return Transducer((first.start, second.start), transition)


def build_transition_table(
    transducer: Transducer, alphabet: Iterable[Symbol]
) -> list[dict[Symbol, Arc]]:
    """Return the arcs of every reachable state, indexed by state id. The start state is 0."""
    states = [transducer.start]
    state_ids = {transducer.start: 0}
    table = []
    for state in states:
        table.append({})
        for symbol in alphabet:
            arc = transducer.arc(state, symbol)
            if arc.state not in state_ids:
                state_ids[arc.state] = len(states)
                states.append(arc.state)
            table[-1][symbol] = arc._replace(state=state_ids[arc.state])
    return table


def build_cascade(weights: Weights = FINDING_WEIGHTS) -> list[Transducer]:
    """Return the insult, threat, target, negation and reported-speech transducers, in order."""
    return [
        Transducer(False, _insult_transition),
        Transducer("opening", _threat_transition),
        Transducer(False, partial(_target_transition, weights)),
        Transducer((0, False), partial(_negation_transition, weights)),
        Transducer(
            ("own", False, False), partial(_reported_speech_transition, weights)
        ),
    ]


def compile_grammar(weights: Weights = FINDING_WEIGHTS) -> list[dict[Symbol, Arc]]:
    """Compile the cascade into a single transition table that needs one lookup per word."""
    return build_transition_table(reduce(compose, build_cascade(weights)), ALPHABET)


def _close_clause(
    state: Hashable,
    boundary: Boundary,
    finding: str | None,
    weights: Weights | None = None,
) -> Arc:
    if finding is None:
        return Arc(state, boundary)
    annotated = Boundary(boundary.kind, (*boundary.findings, finding))
    return Arc(state, annotated, weights[finding] if weights else 1.0)


def _insult_transition(has_insult: bool, symbol: Symbol) -> Arc:
    if isinstance(symbol, Boundary):
        return _close_clause(False, symbol, "insult" if has_insult else None)
    return Arc(True, ATTACK) if symbol == INSULT else Arc(has_insult, symbol)


def _threat_transition(state: str, symbol: Symbol) -> Arc:
    """Flag a harm word as a threat if it follows an intent word or opens a clause (imperative)."""
    if isinstance(symbol, Boundary):
        return _close_clause("opening", symbol, "threat" if state == "made" else None)
    if symbol == HARM:
        return Arc(state, WORD) if state == "idle" else Arc("made", ATTACK)
    if state in ("opening", "idle"):
        return Arc("intended" if symbol == INTENT else "idle", symbol)
    return Arc(state, symbol)


def _target_transition(weights: Weights, has_target: bool, symbol: Symbol) -> Arc:
    """Track whether a target was mentioned. A target stays in scope until the sentence ends."""
    if not isinstance(symbol, Boundary):
        return Arc(has_target or symbol == TARGET, symbol)
    finding = "aimless" if symbol.findings == ("threat",) else None
    if symbol.findings and has_target:
        finding = "targeted"
    return _close_clause(
        has_target and symbol.kind == PAUSE.kind, symbol, finding, weights
    )


def _negation_transition(
    weights: Weights, state: tuple[int, bool], symbol: Symbol
) -> Arc:
    """Mark a clause as negated if every attack is in the scope of a negator or a negated attack.

    Negation scope ends at 'I' or 'we', as in 'if you do not pay I will'. 'Not only' does not
    count as negation.
    """
    scope, is_affirmed = state
    if isinstance(symbol, Boundary):
        is_negated = symbol.findings and not is_affirmed
        return _close_clause(
            (0, False), symbol, "negated" if is_negated else None, weights
        )
    if symbol == NEGATOR or (symbol == ATTACK and scope):
        return Arc((NEGATION_SCOPE, is_affirmed), symbol)
    if symbol == SPEAKER or (symbol == LIMITER and scope == NEGATION_SCOPE):
        return Arc((0, is_affirmed), symbol)
    return Arc((max(scope - 1, 0), is_affirmed or symbol == ATTACK), symbol)


def _reported_speech_transition(
    weights: Weights, state: tuple[str, bool, bool], symbol: Symbol
) -> Arc:
    """Treat attacks as reported speech inside quotes or after a non-first-person reporting verb."""
    voice, in_quotes, has_direct_attack = state
    if isinstance(symbol, Boundary):
        report_continues = voice == "reported" and symbol.kind == PAUSE.kind
        next_state = (
            "reported" if report_continues else "own",
            in_quotes ^ (symbol.kind == QUOTE.kind),
            False,
        )
        is_reported = symbol.findings and not has_direct_attack
        return _close_clause(
            next_state, symbol, "reported" if is_reported else None, weights
        )
    if symbol == REPORTER and voice == "own":
        voice = "reported"
    elif voice != "reported":
        voice = "writer" if symbol == SPEAKER else "own"
    has_direct_attack |= symbol == ATTACK and voice != "reported" and not in_quotes
    return Arc((voice, in_quotes, has_direct_attack), symbol)
