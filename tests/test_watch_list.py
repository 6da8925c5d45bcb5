"""Test watch list matching against a brute-force substring search. All names are fictional."""

import random

import pyarrow as pa
import pytest

from rxveil.insights.answers import classify_questions
from rxveil.insights.watch_list import member_names, screen_by_watch_list
from rxveil.operators.substrings import find_terms
from tests.support import make_input_table, get_physical_plan

pytestmark = pytest.mark.usefixtures("cluster_like")


def run_find_terms(spark, texts, terms):
    texts = spark.createDataFrame(
        pa.table({"text_id": range(len(texts)), "text": texts})
    )
    return find_terms(
        texts, spark.createDataFrame(pa.table({"term": pa.array(terms, "string")}))
    )


def matches_by_brute_force(texts, terms):
    encoded_terms = {term.encode() for term in terms if term}
    lengths = set(map(len, encoded_terms))
    return sorted(
        (text_id, text[start : start + length].decode(), start + 1)
        for text_id, text in enumerate((text or "").encode() for text in texts)
        for length in lengths
        for start in range(len(text) - length + 1)
        if text[start : start + length] in encoded_terms
    )


def test_finds_overlapping_nested_and_long_terms(spark):
    rng = random.Random(4)
    texts = [
        "".join(rng.choices("ab é%.😀", [9, 9, 3, 2, 1, 1, 1], k=n)) for n in range(60)
    ]
    terms = [
        text[rng.randrange(len(text)) :][: rng.randint(1, 30)] for text in texts[1:] * 3
    ]
    long_text = "".join(rng.choices("klmnopé", k=300_000))
    texts += [None, "a" * 50, long_text]
    terms += [None, "", "a" * 20, "a" * 51, long_text[-5000:], long_text[:4000] + "x"]
    assert sorted(
        run_find_terms(spark, texts, terms).collect()
    ) == matches_by_brute_force(texts, terms)


def test_physical_plan_stays_small_with_100k_terms(spark):
    rng = random.Random(6)
    name_parts = [
        "".join(rng.choices("aeilmnorst", k=rng.randint(2, 9))) for _ in range(700)
    ]
    terms = [
        f"{given} {family}" for given in name_parts[:300] for family in name_parts[300:]
    ]
    texts = [" ".join(rng.choices(name_parts, k=8)) for _ in range(500)]
    matches_df = run_find_terms(spark, texts, terms)
    assert len(set(terms)) > 100_000 and len(get_physical_plan(matches_df)) < 5000
    assert sorted(matches_df.collect()) == matches_by_brute_force(texts, terms) != []


def test_questions_with_member_names_are_blocked_without_a_block_term(spark):
    names = ["Ann  Lee", "ANN LEE", "Ann Leeson", "Cy", None, " Zoë\tOda "]
    question_texts = [
        "  ÉH, what does ann\N{NO-BREAK SPACE}leeson take?",
        "SSN of Zoë Oda",
        "Cy Ann",
        None,
    ]
    members = make_input_table(
        spark, "members", [{"member_name": name} for name in names]
    )
    questions = make_input_table(
        spark, "questions", [{"question": text} for text in question_texts]
    )
    assert sorted(screen_by_watch_list(questions, member_names(members)).collect()) == [
        (1, 2, 15, True),
        (2, 1, 8, False),
        (3, 0, None, False),
        (4, 0, None, False),
    ]
    classified_df = classify_questions(
        questions.union(questions), member_names(members)
    )
    decisions = sorted(classified_df.select("question_id", "allowed").collect())
    assert decisions == sorted([(1, False), (2, False), (3, True), (4, True)] * 2)
