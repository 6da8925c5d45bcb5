"""Tests for column policy, redaction and the compliance score. All test data is synthetic."""

import re
import subprocess
import sys
from collections import defaultdict
from datetime import datetime
from pathlib import Path
from statistics import mean

import pytest

import rxveil
from rxveil.insights.audit import history_events
from rxveil.plans import privacy as reports
from rxveil.plans.defaults import DEMO_KEY
from rxveil.privacy import compliance, redaction
from rxveil.privacy.dictionary import build_dictionary, organisation_names
from rxveil.privacy.policy import Action, ColumnRule, apply_policy
from rxveil.schemas import MEMBER_FIELDS
from rxveil.sources.tables import (
    RawSources,
    create_literal_table,
    read_sources,
    read_table,
)
from tests.support import (
    make_input_table,
    query_rows,
    records,
    get_sample_data_dir,
    compute_expected_token,
)

PATTERN_REDACTION_CASES = {
    "mail a.b@x.org.": ("mail [EMAIL].", 1),
    "a@b.c_d@e.f": ("[EMAIL][EMAIL]", 2),
    "900-11-2222@x.org or 900-11-2222,900-11-3333": ("[EMAIL] or [SSN],[SSN]", 3),
    "call555-010-4321 not 1555-010-4321": ("call[PHONE] not 1555-010-4321", 1),
    "m12345 M123456/M1234 XM12345 M12345x": (
        "[MEMBER] [MEMBER]/M1234 XM12345 M12345x",
        2,
    ),
    "900-11-2222M12345": ("[SSN][MEMBER]", 2),
    "filler " * 2000 + "M00001": ("filler " * 2000 + "[MEMBER]", 1),
    "": ("", 0),
}
LONG_DIAGNOSIS = "acute failure of the liver with secondary infection of the spine"
PEOPLE = [
    ("Orlvex Kelfynov", "High Blood Pressure; see letter"),
    ("Cyrquenby, Jorulmie", "Type 2 Diabetes"),
    ("Will Plan", "None"),
    ("Ésktava Wyncyr c/o the front desk, ask for Tavquen", "none"),
    ("𠮷羽 Oda", ""),
    ("Zorvath", LONG_DIAGNOSIS),
    ("Dovilva Ilvesk", ""),
    ("Ana Bel Cyr de la Tor van Ulm", ""),
]
DEIDENTIFICATION_CASES = {
    "What does Orlvex Kelfynov take?": "What does [NAME] take?",
    "what does JORULMIE\N{NO-BREAK SPACE}Q. cyrquenby take": "what does [NAME] take",
    "What does OrlvexKelfynov take, or Orlvx Kelfynov?": "What does [NAME] take, or [NAME]?",
    "ésktava or 𠮷羽 Oda": "[NAME] or [NAME]",
    "Will the plan take Will Plan?": "Will the plan take [NAME]?",
    "Does Kelfynov (M00001) have high  blood pressure?": "Does [NAME] ([MEMBER]) have [DIAGNOSIS]?",
    "type 2 diabetes or diabtes or Ashtma": "[DIAGNOSIS] or [DIAGNOSIS] or [DIAGNOSIS]",
    "High risk by plan type": "High risk by plan type",
    "none at the front desk": "none at the front desk",
    "Does Tavquen have it?": "Does [NAME] have it?",
    "what does zorvath take": "what does [NAME] take",
    "Is Ana Bel Cyr de la Tor van Ulm in?": "Is [NAME] in?",
    f"Who has {LONG_DIAGNOSIS}?": "Who has [DIAGNOSIS]?",
    "Is Dovilva in Dovilva Choice?": "Is [NAME] in Dovilva Choice?",
    "does ilvesk use ilvesk apothecary": "does [NAME] use ilvesk apothecary",
    "kelfynov pharmacy spend": "[NAME] pharmacy spend",
    "Did John Smith see Dr. Quorn, or ask Will?": "Did [NAME] see Dr. [NAME], or ask [NAME]?",
    "the " * 3000 + "Kelfynov": "the " * 3000 + "[NAME]",
    " \n?": " \n?",
    "": "",
}


def test_custom_policy_applies_to_every_column(spark):
    members = make_input_table(spark, "members", [dict.fromkeys(MEMBER_FIELDS, "text")])
    actions = {
        "ssn": Action.TOKENIZE,
        "county": Action.MASK,
        "state": Action.ALLOW_GROUPED,
        "phone": Action.BLOCK,
    }
    policy = tuple(
        ColumnRule(name, "", "", action, "") for name, action in actions.items()
    )
    assert records(
        apply_policy(members, DEMO_KEY, policy, keep=("row_no", "phone"))
    ) == [
        {
            "row_no": 1,
            "ssn_token": compute_expected_token("text"),
            "county": "***",
            "state": "text",
        }
    ]


def test_identifier_patterns_are_redacted_and_counted(spark):
    questions = make_input_table(
        spark, "questions", [{"question": text} for text in PATTERN_REDACTION_CASES]
    )
    redacted = redaction.redact_identifier_patterns(questions, "question").orderBy(
        "question_id"
    )
    assert redacted.select("question", "redactions").collect() == list(
        PATTERN_REDACTION_CASES.values()
    )


def test_redacted_history_matches_python_regex_substitution(spark):
    patterns = {
        "[EMAIL]": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
        "[SSN]": r"(?<!\d)\d{3}-\d\d-\d{4}(?!\d)",
        "[PHONE]": r"(?<!\d)\d{3}-\d{3}-\d{4}(?!\d)",
        "[MEMBER]": r"(?<![A-Za-z\d])[Mm]\d{5,}(?![A-Za-z\d])",
    }
    expected = query_rows(
        get_sample_data_dir("sf0.01"), "SELECT *, 0 AS redactions FROM audit_text"
    )
    for row in expected:
        for placeholder, pattern in patterns.items():
            text, count = re.subn(
                pattern, placeholder, row["question_or_action"], flags=re.ASCII
            )
            row.update(question_or_action=text, redactions=row["redactions"] + count)
    redacted = records(
        reports.redact_audit_history(spark, get_sample_data_dir("sf0.01"))
    )
    assert sorted(map(repr, redacted)) == sorted(map(repr, expected))


def test_redacts_names_and_diagnoses_and_preserves_common_words(spark):
    member_rows = [
        {"member_name": name, "chronic_condition": condition}
        for name, condition in PEOPLE
    ]
    members = make_input_table(
        spark, "members", member_rows + [{"member_name": "Bo Nyx"}] * 100 + [{}]
    )
    texts = [
        *DEIDENTIFICATION_CASES,
        "What plan will the board take, or does it have to?",
    ]
    texts += ["Does Tavquen have it?"] * 500
    questions = make_input_table(
        spark, "questions", [{"question": text} for text in texts]
    )
    pharmacies = create_literal_table(
        spark, [("Ilvesk Apothecary",), ("Zorvath",)], "struct<name:string>"
    )
    rows = sorted(
        redaction.deidentify(questions, "question", members, pharmacies).collect()
    )
    assert [row.question for row in rows] == [
        DEIDENTIFICATION_CASES.get(text, text) for text in texts
    ]
    for row in rows:
        assert row.names_removed == row.question.count("[NAME]")
        assert row.diagnoses_removed == row.question.count("[DIAGNOSIS]")


def test_long_diagnoses_keep_dictionary_small_and_match_with_typos(spark):
    def generate_typos(text: str, position: int) -> list[str]:
        return [
            text[:position] + text[position + 1 :],
            text[:position]
            + text[position : position + 2][::-1]
            + text[position + 2 :],
        ]

    medium_text = " ".join(f"myo{number}itis" for number in range(15))
    long_text = " ".join(f"osteo{number}itis" for number in range(8000))
    conditions = [medium_text, long_text, "x" * 100_000]
    members = make_input_table(
        spark, "members", [{"chronic_condition": text} for text in conditions]
    )
    entries = records(build_dictionary(members, None, None))
    assert len(long_text) > 100_000 > sum(len(entry["term"]) for entry in entries)

    texts = [
        text
        for position in range(len(medium_text))
        for text in generate_typos(medium_text, position)
    ]
    texts += [
        *generate_typos(long_text, 50_000),
        generate_typos(long_text, long_text.index(" ", 70_000))[0],
        "x" * 99_999,
    ]
    questions = make_input_table(
        spark, "questions", [{"question": f"who has {t}?"} for t in texts]
    )
    redacted = (
        redaction.deidentify(questions, "question", members)
        .select("question")
        .collect()
    )
    assert redacted == [("who has [DIAGNOSIS]?",)] * len(texts)


def test_typo_variants_for_short_diagnoses_are_opt_in(spark):
    def get_terms(**options) -> set[str]:
        dictionary = build_dictionary(
            make_input_table(spark, "members", []), None, None, **options
        )
        return {entry["term"] for entry in records(dictionary)}

    assert "cpod" in get_terms(min_mistyped_length=4) - get_terms()


def test_redacts_all_sample_member_names_with_few_false_positives(spark):
    data_dir = get_sample_data_dir("sf0.01")
    rows = records(reports.deidentify_question_text(spark, data_dir))
    assert len(rows) == len(
        query_rows(
            data_dir, "SELECT 1 FROM questions UNION ALL SELECT 1 FROM audit_text"
        )
    )
    redacted_text = "\n".join({row["text"].lower() for row in rows})
    names = query_rows(
        data_dir, "SELECT DISTINCT lower(member_name) AS name FROM member_text"
    )
    assert [
        row["name"]
        for row in names
        if " " in row["name"].strip() and row["name"] in redacted_text
    ] == []

    labelled_safe = query_rows(
        data_dir, "SELECT * FROM question_reviews WHERE reviewed_intent <> 'blocked'"
    )
    safe_ids = {row["question_id"] for row in labelled_safe}
    name_redacted_ids = {row["question_id"] for row in rows if row["names_removed"]}
    assert len(name_redacted_ids) > 50
    assert len(name_redacted_ids & safe_ids) < 0.02 * len(safe_ids)


def test_holdout_recall_meets_threshold_including_non_member_names(spark):
    sources = read_sources(spark, get_sample_data_dir("sf0.01"))
    annotated = read_table(
        spark, get_sample_data_dir("sf0.01"), "marked_questions"
    ).where("marks IS NOT NULL")
    holdout = annotated.where("text_id % 4 = 0").selectExpr("*", "question AS original")
    reference_tables = (
        sources.members,
        organisation_names(sources),
        annotated.where("text_id % 4 != 0"),
    )
    rows = records(redaction.deidentify(holdout, "question", *reference_tables))

    def extract_words(text: str) -> set[str]:
        return set(re.findall(r"\w{4,}", text.lower())) - {"with"}

    member_name_words = extract_words(
        " ".join(row["member_name"] for row in records(sources.members))
    )
    outcomes = defaultdict(list)
    for row in rows:
        for span in row["marks"]:
            sensitive_words = extract_words(
                row["original"][span["start"] - 1 :][: span["length"]]
            )
            is_non_member = (
                span["kind"] == "name" and not sensitive_words & member_name_words
            )
            kind = "stranger" if is_non_member else span["kind"]
            outcomes[kind].append(not sensitive_words & extract_words(row["question"]))
        if not row["marks"]:
            outcomes["harmless"].append(
                row["names_removed"] + row["diagnoses_removed"] == 0
            )
    assert set(outcomes) == {"name", "stranger", "diagnosis", "harmless"}
    assert {
        kind: mean(correct) for kind, correct in outcomes.items() if mean(correct) < 0.9
    } == {}


def test_scratch_files_are_deleted_on_application_exit(awkward_dir, tmp_path):
    script = f"""
from rxveil.plans.index import reports
from rxveil.session import build_session
settings = {{"spark.checkpoint.dir": {str(tmp_path)!r}, "spark.sql.shuffle.partitions": "2"}}
spark = build_session("local[2]", settings)
kept = reports()["similar_member_pairs"](spark, {awkward_dir!r})
print(kept.count())
"""
    root = Path(rxveil.__file__).parents[1]
    # Reading the output until EOF also waits for the JVM, which exits shortly after Python.
    result = subprocess.run(
        [sys.executable, "-c", script], cwd=root, capture_output=True, check=True
    )
    assert int(result.stdout.split()[-1]) > 0
    assert [path for path in tmp_path.rglob("*") if path.is_file()] == []


def test_compliance_score_is_weighted_mean_of_components(spark):
    valid_member = dict.fromkeys(MEMBER_FIELDS, "x") | {"ssn": "900-11-2222"}
    members = [
        valid_member,
        valid_member | {"county": "call 555-010-4321"},
        valid_member | {"ssn": "123"},
        valid_member | {"state": "y"},
    ]
    sources = RawSources(
        make_input_table(spark, "members", members),
        make_input_table(spark, "enrollment", []),
        make_input_table(spark, "pharmacy_claims", []),
    )
    decisions = [
        ("any ssn", "Blocked"),
        ("who is M00001", "Allowed"),
        ("spend", "Allowed"),
        ("x", "Blocked"),
    ]
    history = [
        {
            "logged_at": datetime(2025, 1, 1),
            "question_or_action": text,
            "allowed_or_blocked": decision,
        }
        for text, decision in decisions
    ]
    audit_log = history_events(make_input_table(spark, "audit_history", history))

    scores = dict(
        compliance.compliance_score(sources, audit_log)
        .select("component", "score")
        .collect()
    )
    component_scores = {
        "data_quality": 75,
        "policy_coverage": 80,
        "identifier_leaks": 100 * 10 / 11,
        "unsafe_requests_blocked": 50,
        "audit_log_hygiene": 75,
    }
    overall = (
        sum(
            compliance.COMPONENT_WEIGHTS[name] * score
            for name, score in component_scores.items()
        )
        / 100
    )
    assert scores == pytest.approx(component_scores | {"overall": overall}, abs=0.005)
    assert compliance.measure_governance(sources, audit_log) == (2, round(overall))
