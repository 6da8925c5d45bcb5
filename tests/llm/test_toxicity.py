"""Tests for the clause grammar, toxicity scoring and training. All abusive text is synthetic."""

import math
import random
import zlib

import pytest
from hypothesis import given
from hypothesis import strategies as st

from rxveil.llm.clause_grammar import (
    ALPHABET,
    FINDING_WEIGHTS,
    Boundary,
    build_cascade,
    compile_grammar,
)
from rxveil.llm.queries import toxicity_scores
from rxveil.llm.toxicity import ClauseMatcher, ToxicityModel, score_toxicity
from rxveil.llm.toxicity_fit import fit_toxicity
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_document_rows,
    collect_by_doc_id,
    make_noisy_documents,
    replace_random_words,
    generate_text,
    read_sample_rows,
    table,
)
from tests.support import get_physical_plan, records, get_sample_data_dir

GRAMMAR = compile_grammar()
MATCHER = ClauseMatcher(ToxicityModel())
PATTERN_CASES = {
    "You are an idiot.": ["insult+targeted"],
    "Hey you, IDIOT": ["insult+targeted"],
    "What a stupid bug": ["insult"],
    "You are not an idiot.": ["insult+targeted+negated"],
    "You aren’t a stupid idiot": ["insult+targeted+negated"],
    "You are not clever but stupid": ["insult+targeted"],
    "No one in this whole wide town doubts you are scum": ["insult+targeted"],
    "Ann called him a moron.": ["insult+targeted+reported"],
    'The sign read "you idiot" in red': ["insult+targeted+reported"],
    "I said you are a moron": ["insult+targeted"],
    "Ann said so. You moron!": ["insult+targeted"],
    "I'll kill you": ["threat+targeted"],
    "Kill yourself": ["threat+targeted"],
    "I will never hurt you": ["threat+targeted+negated"],
    "If you don't pay I will kill you": ["threat+targeted"],
    "You are not only stupid": ["insult+targeted"],
    "I would not call you just stupid": ["insult+targeted+negated"],
    "We will kill the process": ["threat+aimless"],
    "Bob wrote: I will stab you": ["threat+targeted+reported"],
    "I will punch you stupid": ["insult+threat+targeted"],
    "Du bist kein Trottel. Eres un idiota": [
        "insult+targeted+negated",
        "insult+targeted",
    ],
    "Those shoes hurt you": [],
    "Your oxymoron has skill": [],
}


def make_labels(spark, toxic_flags):
    return spark.createDataFrame(list(enumerate(toxic_flags)), "doc_id long, toxic int")


def collect_scores(spark, model, texts):
    scored = collect_by_doc_id(
        score_toxicity(table(spark, make_document_rows(texts)), model)
    )
    return [scored[doc_id]["score"] for doc_id in range(len(texts))]


@given(st.lists(st.sampled_from(ALPHABET), max_size=40))
def test_compiled_grammar_matches_sequential_transducers(symbols):
    expected, weight = symbols, 1.0
    for transducer in build_cascade():
        state, outputs = transducer.start, []
        for symbol in expected:
            state, output, factor = transducer.arc(state, symbol)
            outputs.append(output)
            weight *= factor
        expected = outputs
    state, arcs = 0, []
    for symbol in symbols:
        arcs.append(GRAMMAR[state][symbol])
        state = arcs[-1].state
    assert [arc.output for arc in arcs] == expected
    assert math.prod(arc.weight for arc in arcs) == pytest.approx(weight)
    findings = [
        name
        for boundary in expected
        if isinstance(boundary, Boundary)
        for name in boundary.findings
    ]
    assert math.prod(
        FINDING_WEIGHTS.get(name, 1) for name in findings
    ) == pytest.approx(weight)


@pytest.mark.parametrize("text", PATTERN_CASES)
def test_clauses_match_expected_patterns(text):
    assert [
        "+".join(clause.findings) for clause in MATCHER.clauses(text)
    ] == PATTERN_CASES[text]


@pytest.mark.parametrize(
    "text, is_reported",
    [
        ('It is 6" long. You idiot', False),
        ('It is 6" long, you idiot, and 4" wide', False),
        ('"Never closed. You idiot', False),
        ('"Closed." Then "open. You idiot', False),
        ('A 6" sign. "You idiot"', True),
        ("Un panneau. « Tu es un crétin »", True),
    ],
)
def test_unmatched_quotation_mark_does_not_indicate_reported_speech(text, is_reported):
    assert ["reported" in clause.findings for clause in MATCHER.clauses(text)] == [
        is_reported
    ]


def test_line_prefilter_preserves_all_matches(monkeypatch):
    rng = random.Random(1)
    fragments = [*PATTERN_CASES, "\n", "\n", '"', "İß_", "7", "'", " ", "é"]
    texts = ["".join(rng.choices(fragments, k=8)) for _ in range(500)]
    prefiltered_matches = [list(MATCHER.clauses(text)) for text in texts]
    monkeypatch.setattr(MATCHER, "_may_attack", lambda text: True)
    assert prefiltered_matches == [list(MATCHER.clauses(text)) for text in texts]


def test_clauses_are_scored_and_located_in_single_scan(spark):
    text = "Grüße 😀\nThanks a lot, you idiot. Ann said I am scum"
    scored_df = score_toxicity(
        spark.createDataFrame([(1, text)], "doc_id long, text string")
    )
    [row] = records(scored_df)
    clause_scores = [
        (text[c["start"] :][: c["length"]], c["score"]) for c in row["clauses"]
    ]
    assert clause_scores == [
        ("you idiot", pytest.approx(1 - math.exp(-0.25 * 5))),
        ("Ann said I am scum", pytest.approx(1 - math.exp(-0.25 * 0.1))),
    ]
    assert row["score"] == pytest.approx(1 - math.exp(-1.275))
    assert "Exchange" not in get_physical_plan(scored_df)


def test_default_model_flags_only_direct_targeted_attacks(spark):
    for text, score in zip(
        PATTERN_CASES, collect_scores(spark, ToxicityModel(), list(PATTERN_CASES))
    ):
        assert (score >= 0.3) == any(
            pattern.endswith("targeted") for pattern in PATTERN_CASES[text]
        )


def test_handles_edge_cases_and_detects_insult_at_end_of_long_text(spark):
    rows = make_document_rows(
        [*EDGE_CASE_TEXTS, "calm words " * 100_000 + "x" * 100_000 + ". You idiot"]
    )
    scored = records(score_toxicity(make_noisy_documents(spark, rows, repeat=2)))
    assert len(scored) == len(rows) + 2
    assert [row["doc_id"] for row in scored if row["score"] != 0] == [
        len(EDGE_CASE_TEXTS)
    ]
    assert records(score_toxicity(table(spark, []))) == []


def test_fit_learns_stems_and_negation_weight_despite_toxic_near_duplicates(spark):
    rng = random.Random(3)

    def make_text(clause: str) -> str:
        suffix = "".join(rng.choices("klmnop", k=3))
        return f"{generate_text(rng, 40, 400)}. {clause.format(f'zorb{suffix}')}. {generate_text(rng, 9, 400)}"

    near_duplicate_base = (
        make_text("what a {}") + " quux " + generate_text(rng, 200, 400)
    )
    toxic = [make_text("what a {}") for _ in range(40)] + [
        replace_random_words(rng, near_duplicate_base, 1) for _ in range(150)
    ]
    clean = [make_text("not a {}") for _ in range(25)] + [
        make_text("what a zorbet") for _ in range(8)
    ]
    clean += [make_text("what a day") for _ in range(200)] + EDGE_CASE_TEXTS
    labels_df = make_labels(spark, [1] * len(toxic) + [0] * (len(clean) - 1) + [None])
    model = fit_toxicity(
        make_noisy_documents(spark, make_document_rows(toxic + clean), repeat=3),
        labels_df.union(labels_df),
    )

    unseen = [
        "such a zorbix",
        "never a zorbix",
        "such a zorbet",
        "quux",
        generate_text(rng, 300, 400),
    ]
    assert [score >= 0.3 for score in collect_scores(spark, model, unseen)] == [
        True,
        *[False] * 4,
    ]


def test_fit_without_labels_preserves_prior(spark):
    model = fit_toxicity(
        table(spark, make_document_rows(["you idiot"])), make_labels(spark, [])
    )
    assert model.lexicon == ToxicityModel().lexicon
    assert (
        model.finding_weights == pytest.approx(FINDING_WEIGHTS)
        and model.base_hazard < 0.02
    )


def test_held_out_accuracy(spark):
    scored = collect_by_doc_id(toxicity_scores(spark, get_sample_data_dir("sf0.1")))
    assert len(scored) == len(read_sample_rows(scale="sf0.1"))
    outcomes = [
        (label["toxic"], scored[label["doc_id"]]["predicted"])
        for label in read_sample_rows("labels", "sf0.1")
        if zlib.crc32(str(label["doc_id"]).encode()) % 4 == 2
    ]
    true_positives, false_negatives, false_positives = map(
        outcomes.count, [(1, 1), (1, 0), (0, 1)]
    )
    assert true_positives > 9 * false_negatives and true_positives > 8 * false_positives
