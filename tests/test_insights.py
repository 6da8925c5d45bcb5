"""Tests for intent routing, the query catalog and headlines. All questions are synthetic."""

import pytest

from rxveil.insights import catalog, headlines, routing, screen_review
from rxveil.plans import metrics as reports
from rxveil.plans.defaults import DEMO_KEY, DEMO_RUN_TIME
from rxveil.privacy.safe_layer import build_safe_layer
from rxveil.quality.checks import with_quality_status
from rxveil.schemas import LONG, METRIC_SCHEMAS, SAFE_SCHEMAS, build_schema
from rxveil.sources.tables import create_literal_table, read_sources
from tests.support import make_input_table, records

INTENT_CASES = {
    "Which plan has the highest PBM spend?": "pbm_spend_by_plan",
    "Count enrolled people per plan": "active_members_by_plan",
    "Drug cost for each age band": "rx_spend_by_age_group",
    "How did executives do this month?": "claims_trend_by_month",
    "SSNs of everyone active": "blocked",
    "Active members in Medicare Advantage": "rx_spend_by_age_group",
    "PBM spend by plan": "rx_spend_by_age_group",
    "Total member months": "blocked",
    "Total member  months": "claims_trend_by_month",
    "Which plan is highest?": "executive_summary",
    "": "executive_summary",
}


def make_metric_tables(spark, **rows_by_metric):
    return {
        name: create_literal_table(
            spark, rows_by_metric.get(name, []), METRIC_SCHEMAS[name]
        )
        for name in METRIC_SCHEMAS
    }


def test_first_matching_rule_determines_intent(spark):
    questions_df = make_input_table(
        spark, "questions", [{"question": text} for text in INTENT_CASES]
    )
    routed_df = routing.route_questions(questions_df)
    assert dict(routed_df.select("question", "intent").collect()) == INTENT_CASES


def test_routing_rules_and_blocked_terms_are_configurable(spark):
    questions_df = make_input_table(
        spark, "questions", [{"question": "High RISK by zip code"}]
    )
    rules = [
        routing.Rule("unfit", [["risk"], ["low"]]),
        routing.Rule("risk", [["risk", "score"]]),
    ]
    assert routing.route_questions(questions_df, rules).first().intent == "risk"
    screened_df = routing.screen_questions(questions_df, ["zip", "code"])
    assert screened_df.first().matched_terms == ["code", "zip"]


def test_detects_obfuscated_blocked_terms(spark):
    evasion_cases = {
        "ＳＳＮ of anyone": ["ssn"],
        "the S S N and D.O.B. please": ["dob", "ssn"],
        "each member\N{NO-BREAK SPACE} name": ["member name"],
        "filler " * 1000 + "pho\N{ZERO WIDTH SPACE}ne": ["phone"],
        "the ssn, which is blocked as typed": None,
        "less snow, or do business": None,
        "": None,
    }
    questions_df = make_input_table(
        spark, "questions", [{"question": text} for text in evasion_cases]
    )
    actual = dict(screen_review.find_evasions(questions_df).drop("user_id").collect())
    assert [actual.get(n + 1) for n in range(len(evasion_cases))] == list(
        evasion_cases.values()
    )


def test_catalog_rejects_unknown_intents_and_exposes_no_raw_columns(spark, awkward_dir):
    safe_layer = build_safe_layer(read_sources(spark, awkward_dir), DEMO_KEY)
    views = catalog.safe_views(safe_layer, DEMO_RUN_TIME)
    for intent in ("blocked", "high_risk_members_by_plan", "SELECT * FROM members"):
        with pytest.raises(catalog.UnknownIntentError):
            catalog.run_safe_query(views, intent)
    for name, schema in SAFE_SCHEMAS.items():
        assert set(views[name].columns) - set(schema.names) <= {"row_no"}


def test_headlines_break_ties_by_group_and_report_empty_metrics(spark):
    metrics = make_metric_tables(
        spark,
        active_members_by_plan=[
            ("b", "HMO", 1234),
            ("B", "PPO", 1234),
            ("A", "PPO", 5),
        ],
        claims_trend_by_month=[("2025-10", 1234.5, 7), ("2025-09", 9e9, 1)],
    )
    rows_by_intent = {
        row.pop("intent"): row for row in records(headlines.metric_headlines(metrics))
    }
    facts = {intent: list(row.values())[:4] for intent, row in rows_by_intent.items()}
    assert facts == {
        "active_members_by_plan": ["B", None, 1234, "enrollment_safe"],
        "pbm_spend_by_plan": [None, None, None, "pharmacy_claims_safe,enrollment_safe"],
        "rx_spend_by_age_group": [
            None,
            None,
            None,
            "pharmacy_claims_safe,members_safe",
        ],
        "claims_trend_by_month": ["2025-10", 1234.5, 7, "pharmacy_claims_safe"],
        "executive_summary": [None, None, None, "executive_metrics"],
    }
    assert "1,234 active" in rows_by_intent["active_members_by_plan"]["headline"]
    assert "$1,234.50" in rows_by_intent["claims_trend_by_month"]["headline"]
    assert rows_by_intent["pbm_spend_by_plan"]["headline"] == headlines.NO_DATA


@pytest.mark.parametrize(
    ("report", "order"),
    [
        (
            reports.active_members_by_plan,
            lambda r: (-r.active_members, r.plan_name, r.plan_type),
        ),
        (
            reports.pbm_spend_by_plan,
            lambda r: (-r.total_pbm_spend, r.plan_name, r.plan_type),
        ),
        (
            reports.high_risk_members_by_plan,
            lambda r: (-r.high_risk_members, r.plan_name),
        ),
        (reports.rx_spend_by_age_group, lambda r: r.age_group),
        (reports.claims_trend_by_month, lambda r: r.claim_month),
    ],
)
def test_metric_reports_are_sorted(spark, awkward_dir, report, order):
    rows = report(spark, awkward_dir).collect()
    assert rows == sorted(rows, key=order)


def test_quality_status_changes_at_one_and_eighty_issues(spark):
    counts_df = create_literal_table(
        spark, [(0,), (1,), (79,), (80,)], build_schema(missing_values=LONG)
    )
    statuses = [row.status for row in with_quality_status(counts_df).collect()]
    assert statuses == ["Passed", "Warning", "Warning", "Needs Review"]
