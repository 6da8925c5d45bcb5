"""Test reports on small synthetic datasets against hand-calculated expected results."""

from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from rxveil.insights.audit import history_events
from rxveil.insights.mentions import requests_about_members
from rxveil.plans.defaults import DEMO_KEY
from rxveil.plans.index import reports
from rxveil.quality.drilldown import dq_invalid_dates
from tests.support import (
    make_input_table,
    get_sample_data_dir,
    compute_expected_token,
    write_tables,
)

SEQUENCE_COLUMNS = ("row_no", "change_id", "question_id")
MEMBERS = [
    {"member_id": "A", "state": "DE", "age_group": "young"},
    {"member_id": "B", "state": "DE", "age_group": "old"},
    {"member_id": "C", "state": "NY", "age_group": "old"},
]


def claim(member: str, day: str, amount, **overrides) -> dict:
    defaults = {
        "drug_class": "Statin",
        "claim_status": "Paid",
        "received_at": datetime(2025, 1, 1),
    }
    return defaults | {
        "member_id": member,
        "claim_date": day,
        "paid_amount": str(amount),
        **overrides,
    }


def make_enrollment_period(member: str, plan: str, start: str, end: str = "") -> dict:
    dates = {"effective_date": start, "termination_date": end}
    return {"member_id": member, "plan_name": plan, **dates}


@pytest.fixture
def report(spark, tmp_path):
    def run_report(name: str, **tables: list[dict]) -> list[tuple]:
        numbered_tables = {
            table: [
                dict.fromkeys(SEQUENCE_COLUMNS, n) | row
                for n, row in enumerate(rows, start=1)
            ]
            for table, rows in ({"members": MEMBERS} | tables).items()
        }
        result_df = reports()[name](spark, write_tables(tmp_path, numbered_tables))
        return sorted(map(tuple, result_df.collect()))

    return run_report


def test_spend_cube(report):
    claims = [
        claim("A", "2025-01-05", 10),
        claim("A", "2025-02-05", 20),
        claim("B", "2025-1-9", 5),
    ]
    claims += [
        claim("C", "2025-01-01", 100, drug_class="Insulin"),
        claim("X", "2025-01-01", 999),
    ]
    cells = {row[:5]: row[5:] for row in report("spend_cube", pharmacy_claims=claims)}
    assert cells[15, "*", "*", "*", "*"] == (4, 3, 135)
    assert cells[7, "DE", "*", "*", "*"] == (3, 2, 35)
    assert cells[10, "*", "old", "*", "2025-01"] == (2, 2, 105)
    assert cells[1, "DE", "young", "Statin", "*"] == (2, 1, 30)
    for grouping_id in range(16):
        assert (
            sum(metrics[2] for key, metrics in cells.items() if key[0] == grouping_id)
            == 135
        )


def test_spend_concentration(report):
    claims = [
        claim("A", "2025-1-5", 20),
        claim("B", "2025-1-5", 50),
        claim("B", "2025-2-5", 30),
    ]
    assert report("spend_concentration", pharmacy_claims=claims) == [
        *[(percent, 1, 80, 80, 0.8) for percent in range(1, 34)],
        *[(percent, 2, 100, 20, 1.0) for percent in range(34, 67)],
        *[(percent, 3, 100, 0, 1.0) for percent in range(67, 101)],
    ]


def test_double_billed_claims(report):
    claims = [
        claim("A", "2025-1-5", 10, claim_id=claim_id)
        for claim_id in ("c2", "c1", "c1", "c3", "c4")
    ]
    claims += [claim("A", "2025-01-09", -10, claim_id="c4", claim_status="Reversed")]
    claims += [claim("B", "2025-01-05", 10, claim_id="resent")] * 2
    assert report("double_billed_claims", pharmacy_claims=claims) == [
        (1, compute_expected_token("A"), "2025-01", 10, ["c1", "c2", "c3"], 20)
    ]


def test_unmatched_reversals(report):
    transactions = [
        ("ok", 10),
        ("ok", -10),
        ("odd", 10),
        ("odd", -7),
        ("lone", -3),
        ("lone", -3),
    ]
    claims = [
        claim(
            "A",
            "2025-01-05",
            paid,
            claim_id=claim_id,
            claim_status=["Paid", "Reversed"][paid < 0],
        )
        for claim_id, paid in transactions
    ]
    assert report("unmatched_reversals", pharmacy_claims=claims) == [
        (4, "odd", compute_expected_token("A"), 7, 1, "differs_from_payment"),
        (5, "lone", compute_expected_token("A"), 3, 2, "never_paid"),
    ]


LATE_ARRIVING_CLAIMS = [
    claim("A", "2024-01-31", 60, received_at=datetime(2024, 1, 31)),
    claim("A", "2024-01-31", 20, received_at=datetime(2024, 2, 1)),
    *[claim("B", "2024-01-02", 10, received_at=datetime(2024, 6, 1))] * 2,
    claim("A", "2025-02-10", 400, received_at=datetime(2025, 3, 1)),
]


def test_claim_lag_triangle(report):
    assert report("claim_lag_triangle", pharmacy_claims=LATE_ARRIVING_CLAIMS) == [
        ("2024-01", 0, 1, 60, 60, 0.25),
        ("2024-01", 1, 1, 20, 80, 0.5),
        ("2024-01", 5, 2, 20, 100, 1.0),
        ("2025-02", 1, 1, 400, 400, 1.0),
    ]


def test_outstanding_spend_estimate(report):
    assert report(
        "outstanding_spend_estimate", pharmacy_claims=LATE_ARRIVING_CLAIMS
    ) == [("2025-02", 1, 400, 0.8, pytest.approx(100))]


def test_claim_feed_anomalies(report):
    claims = [
        claim(
            "unknown" if n < rejected_count else "A",
            "2025-1-1",
            1,
            received_at=datetime(2025, 1, day),
        )
        for day, rejected_count in [(1, 3), (2, 13), (3, 24)]
        for n in range(30)
    ]
    # The anomaly thresholds are 3 + 5 * sqrt(4) = 13 and 8 + 5 * sqrt(9) = 23.
    assert report("claim_feed_anomalies", pharmacy_claims=claims) == [
        (date(2025, 1, 1), 30, 3, None, False),
        (date(2025, 1, 2), 30, 13, 3.0, False),
        (date(2025, 1, 3), 30, 24, 8.0, True),
    ]


def test_repairable_claims(report):
    raw_values = [
        ("2025-1-1", "5"),
        ("03/04/2025", "$1,234.50"),
        ("2025-1-1", "(20.86)"),
    ]
    raw_values += [("soon", "2,50")]
    assert report(
        "repairable_claims",
        pharmacy_claims=[claim("A", *values) for values in raw_values],
    ) == [
        (2, "", ["claim_date", "paid_amount"], "2025-03", Decimal("1234.50")),
        (3, "", ["paid_amount"], "2025-01", Decimal("-20.86")),
    ]


def test_enrollment_churn_by_month(report):
    periods = [
        make_enrollment_period("A", "Gold", "2025-01-01", "2025-01-31"),
        make_enrollment_period("A", "Silver", "2025-02-01", "2025-03-15"),
        make_enrollment_period("A", "Gold", "2025-05-01"),
        make_enrollment_period("B", "Gold", "2025-03-01"),
    ]
    assert report("enrollment_churn_by_month", enrollment=periods) == [
        ("2025-01", 1, 0, 0, 1),
        ("2025-03", 1, 0, 1, 0),
        ("2025-05", 0, 1, 0, 1),
    ]


def test_refill_gaps_by_drug_class(report):
    claims = [
        claim("A", day, 1)
        for day in ("2025-1-1", "2025-01-01", "2025-03-02", "2025-05-02")
    ]
    claims += [
        claim("B", "2025-01-01", 1),
        claim("B", "2025-09-01", 1, claim_status="Rejected"),
    ]
    gaps = report("refill_gaps_by_drug_class", pharmacy_claims=claims)
    assert gaps == [("Statin", 2, 1, 2, 1, 60.5)]


def test_generalize_member_groups(report):
    locations = (
        [("Kent", "DE")] * 11
        + [("Lee", "DE"), ("Ash", "DE")] * 6
        + [("Erie", "NY")] * 10
    )
    members = [
        {"member_id": f"M{n}", "age_group": "old", "county": county, "state": state}
        | {"risk_score": "0.75" if county == "Lee" else "0.25"}
        for n, (county, state) in enumerate(locations)
    ]
    groups = report("generalize_member_groups", members=members)
    assert [(row[0], set(row[1:4]), *row[4:]) for row in groups] == [
        (0, {"old", "DE", "Kent"}, 11, 0, 0.25),
        (1, {"old", "DE", "*"}, 12, 6, 0.5),
    ]


def test_risk_adjusted_plan_spend(report):
    periods = [
        make_enrollment_period(member, plan, "2025-01-01")
        for member, plan in ["AX", "BX", "CY"]
    ]
    claims = [
        claim("A", "2025-1-5", 10),
        claim("B", "2025-1-5", 100),
        claim("C", "2025-2-5", 40),
    ]
    # B and C share a peer group, with expected spend of 50 each in January and 20 in February.
    assert report(
        "risk_adjusted_plan_spend", enrollment=periods, pharmacy_claims=claims
    ) == [
        ("X", "", 4, 110, 80.0, 110 / 80),
        ("Y", "", 2, 40, 70.0, 40 / 70),
    ]


def test_spend_change_drivers(report):
    periods = [make_enrollment_period(member, "X", "2024-1-1") for member in "AB"] + [
        make_enrollment_period("C", "X", "2025-1-1")
    ]
    claims = [claim("A", "2024-03-05", "5.00"), claim("B", "2024-03-05", "5.01")]
    claims += [
        claim("C", "2025-03-05", 4),
        claim("C", "2025-03-05", 9, drug_class="New"),
    ]
    # Half a cent is rounded away from zero: 10.01 * (3 - 2) / 2, and 4 - 10.01 / 2.
    effects = map(Decimal, ("5.01", "-10.01", "-1.01"))
    assert report(
        "spend_change_drivers", enrollment=periods, pharmacy_claims=claims
    ) == [
        ("X", "", "New", 2, 0, 0, 3, 1, 9, 0, 9, 0),
        ("X", "", "Statin", 2, 2, Decimal("10.01"), 3, 1, 4, *effects),
    ]


def test_requests_about_members(report):
    members = [
        {"member_id": "M1", "ssn": "900-11-2222", "email": "a@mail.example"},
        {"member_id": "M2", "ssn": "900-11-2222"},
    ]
    texts = [
        "m1, 900-11-2222 or A@mail.example.",
        "900-11-2222",
        "M1 M1",
        "M12",
        "a@mail.example",
    ]
    history = [
        {"logged_at": datetime(2025, 1, day), "question_or_action": text}
        | {"allowed_or_blocked": "Blocked" if day == 1 else "Allowed"}
        for day, text in enumerate(texts, start=1)
    ]
    assert report("requests_about_members", members=members, audit_history=history) == [
        (
            1,
            compute_expected_token("M1"),
            4,
            3,
            datetime(2025, 1, 1),
            datetime(2025, 1, 5),
        ),
        (
            2,
            compute_expected_token("M2"),
            2,
            1,
            datetime(2025, 1, 1),
            datetime(2025, 1, 2),
        ),
    ]


def test_dq_missing_values(report):
    members = [
        {"member_id": "A", "ssn": " ", "email": ""},
        {"member_id": "", "ssn": "None"},
    ]
    result = report("dq_missing_values", members=members, enrollment=[{}])
    counts = {row[:2]: row[2] for row in result}
    assert [counts["members.csv", name] for name in ("member_id", "ssn", "email")] == [
        1,
        0,
        2,
    ]
    assert counts["enrollment.csv", "effective_date"] == 1
    assert ("enrollment.csv", "termination_date") not in counts
    assert sum(counts.values()) == 17 + 7


def test_dq_duplicate_rows(report):
    resent_claim = claim("A", "2025-1-5", 10, received_at=datetime(2025, 9, 9))
    claims = [
        claim("A", "2025-1-5", 10),
        claim("A", "2025-01-05", 10),
        resent_claim,
        resent_claim,
    ]
    members = [{"member_id": "A", "ssn": ""}, {"member_id": "A "}, {"member_id": "A"}]
    assert report("dq_duplicate_rows", members=members, pharmacy_claims=claims) == [
        ("members.csv", 1, 3, 1),
        ("pharmacy_claims.csv", 1, 4, 2),
    ]


def test_dq_unmatched_ids(report):
    claims = [claim(member, "", 1) for member in ("A", "M12", "M12", "X34", "a", "")]
    assert report(
        "dq_unmatched_ids", pharmacy_claims=claims, enrollment=[{"member_id": " B"}]
    ) == [
        ("enrollment.csv", " a", 1, 1),
        ("pharmacy_claims.csv", "", 1, 1),
        ("pharmacy_claims.csv", "a", 1, 1),
        ("pharmacy_claims.csv", "a99", 2, 3),
    ]


def test_dq_invalid_ssns(report):
    ssns = [
        "900-11-2222",
        "000-00-0000",
        "900112222",
        "900113333",
        None,
        "900-11-2222\n",
    ]
    result = report("dq_invalid_ssns", members=[{"ssn": ssn} for ssn in ssns])
    assert [row[2:] for row in result] == [
        ("", 1),
        ("999-99-9999\n", 1),
        ("999999999", 2),
    ]


def test_dq_null_amounts(report):
    claims = [
        claim("A", "", paid)
        for paid in ("-3", " 1e2", "$5.10", "$7.25", "NaN", "", "1,5")
    ]
    result = report("dq_null_amounts", pharmacy_claims=claims)
    assert [row[2:] for row in result] == [("", 1), ("$9.99", 2), ("9,9", 1), ("a", 1)]


def test_join_claims_first_plan(report):
    periods = [
        make_enrollment_period("A", "Unusable", "soon"),
        make_enrollment_period("A", "Gold", "2025-6-1"),
    ]
    periods += [make_enrollment_period("A", "Earlier but listed later", "2020-1-1")]
    claims = [claim(member, "2024-1-5", 10, claim_id=member) for member in "ABX"]
    assert report(
        "join_claims_first_plan", enrollment=periods, pharmacy_claims=claims
    ) == [
        ("A", compute_expected_token("A"), "Statin", "2024-01", 10, "Paid", "Gold", "")
    ]


def test_join_claims_members(report):
    members = [
        *MEMBERS,
        {"member_id": "A", "age_group": "later"},
        {"age_group": "unnamed"},
    ]
    claims = [
        claim(member, "2024-1-5", 10, claim_id=member) for member in ("A", "A", "", "X")
    ]
    result = report("join_claims_members", members=members, pharmacy_claims=claims)
    assert [(row[1], row[-1]) for row in result] == [
        (None, "unnamed"),
        *[(compute_expected_token("A"), "young")] * 2,
    ]


def test_join_enrollment_risk(report):
    scores = {"A": "0.72", "B": "0.7199", "C": "high"}
    members = [
        {"member_id": member, "risk_score": score} for member, score in scores.items()
    ]
    periods = [
        make_enrollment_period(member, "Gold", "2025-1-1") | {"enrollment_id": member}
        for member in "ABCX"
    ]
    result = report("join_enrollment_risk", members=members, enrollment=periods)
    assert [(row[0], *row[-2:]) for row in result] == [
        ("A", Decimal("0.72"), True),
        ("B", Decimal("0.7199"), False),
        ("C", 0, False),
    ]


def test_audit_newest_first(report):
    events = [
        (1, "Analyst"),
        (3, "analyst"),
        (2, None),
        (3, "Executive"),
        (3, "Executive"),
    ]
    history = [
        {"logged_at": datetime(2025, 1, day), "user_role": role} for day, role in events
    ]
    result = report("audit_newest_first", audit_history=history)
    assert [
        (position, logged_at.day, role) for position, logged_at, role, *_ in result
    ] == [
        (1, 3, "Executive"),
        (2, 3, "Executive"),
        (3, 3, "analyst"),
        (4, 2, ""),
        (5, 1, "Analyst"),
    ]


def test_classify_source_columns(report):
    result = report("classify_source_columns", pharmacy_claims=[claim("", " ", 5)])
    columns = {row[:2]: row[2:] for row in result}
    assert columns["members.csv", "member_id"] == (
        "Identifier",
        "Medium",
        "Tokenize",
        3,
    )
    assert columns["members.csv", "ssn"] == ("PII", "Critical", "Block", 0)
    assert columns["pharmacy_claims.csv", "member_id"] == (
        "Identifier",
        "Medium",
        "Tokenize",
        0,
    )
    assert columns["pharmacy_claims.csv", "claim_date"] == (None, None, None, 1)
    assert sum(action is not None for _, _, action, _ in columns.values()) == 12


def test_continuous_coverage_spans(report):
    date_ranges = [
        ("2025-1-1", "2025-1-31"),
        ("2025-2-1", "2025-2-10"),
        ("2025-1-5", "2025-1-6"),
    ]
    date_ranges += [("2025-2-14", "9999-12-31"), ("2025-2-12", "2025-2-11")]
    periods = [
        make_enrollment_period("A", "Gold", *date_range) for date_range in date_ranges
    ]
    assert report("continuous_coverage_spans", enrollment=periods) == [
        (compute_expected_token("A"), date(2025, 1, 1), date(2025, 2, 10), 3, None),
        (compute_expected_token("A"), date(2025, 2, 14), None, 1, 3),
    ]


def test_plan_switch_matrix(report):
    plan_histories = {"A": ["Gold", "Tin", "Gold", "Tin"], "B": ["Gold", "Gold", "Tin"]}
    periods = [
        make_enrollment_period(member, plan, f"{2020 + year_offset}-1-1")
        for member, plan_history in plan_histories.items()
        for year_offset, plan in enumerate(plan_history)
    ]
    assert report(
        "plan_switch_matrix",
        enrollment=[*periods, make_enrollment_period("A", "Lead", "2020-01-01")],
    ) == [
        ("Gold", "Gold", 1, 1, 0.25),
        ("Gold", "Tin", 3, 2, 0.75),
        ("Tin", "Gold", 1, 1, 1.0),
    ]


def test_spend_by_covering_plan(report):
    periods = [
        make_enrollment_period("A", "Year", "2025-1-1"),
        make_enrollment_period("A", "May", "2025-5-1", "2025-5-31"),
    ]
    fills = {"2024-12-31": 1, "2025-1-1": 2, "2025-5-31": 4, "2025-6-1": 8}
    claims = [
        *(claim("A", day, paid) for day, paid in fills.items()),
        claim("B", "2025-5-5", 16),
    ]
    assert report(
        "spend_by_covering_plan", enrollment=periods, pharmacy_claims=claims
    ) == [
        (False, "", "", 2, 2, 17),
        (True, "May", "", 1, 1, 4),
        (True, "Year", "", 2, 1, 10),
    ]


def test_monthly_executive_metrics(report):
    tables = {
        "members": [{"member_id": "A", "risk_score": "0.9"}, {"member_id": "B"}],
        "enrollment": [
            make_enrollment_period("A", "Tin", "2024-6-1", "2025-1-1"),
            make_enrollment_period("B", "Tin", "2025-1-31"),
        ],
        "pharmacy_claims": [claim("A", f"2025-{month}-5", 10) for month in (1, 3, 3)],
        "audit_history": [
            {"logged_at": datetime(2025, month, 9), "allowed_or_blocked": decision}
            for month, decision in [(1, "Allowed"), (2, "Blocked"), (3, "Blocked")]
        ],
    }
    assert report("monthly_executive_metrics", **tables) == [
        ("2025-01", 2, 1, 1, 10, 0),
        ("2025-03", 1, 0, 2, 20, 1),
    ]


def test_reidentification_risk(report):
    cohort = [
        {"member_id": f"T{n}", "chronic_condition": "None" if n else "Gout"}
        for n in range(11)
    ]
    assert report(
        "reidentification_risk", members=[*cohort, MEMBERS[0], cohort[0], {}]
    ) == [
        ("", "", "", 11, 1, False, False),
        ("young", "", "DE", 1, 1, True, True),
    ]


def test_suppressed_county_spend(report):
    members = [
        {"member_id": f"T{n}", "state": "DE", "county": "Kent"} for n in range(11)
    ]
    claims = [claim(f"T{n}", "2025-1-5", 2) for n in range(11)]
    claims += [
        claim(f"T{n}", "2025-1-5", 9, drug_class="Insulin") for n in range(10)
    ] * 3
    assert report(
        "suppressed_county_spend", members=members, pharmacy_claims=claims
    ) == [
        ("DE", "Kent", "Insulin", True, None, None, None),
        ("DE", "Kent", "Statin", False, 11, 11, 22),
    ]


def test_drug_class_monthly_trend(report):
    fills = {
        "2024-1-5": 100,
        "2024-11-5": 40,
        "2024-12-5": 50,
        "2025-1-5": 150,
        "2025-3-5": 7,
    }
    claims = [claim("A", day, paid) for day, paid in fills.items()]
    assert [
        row[1:] for row in report("drug_class_monthly_trend", pharmacy_claims=claims)
    ] == [
        ("2024-01", 1, 100, 100, None, None),
        ("2024-11", 1, 40, 40, None, None),
        ("2024-12", 1, 50, 90, 0.25, None),
        ("2025-01", 1, 150, 240, 2.0, 0.5),
        ("2025-03", 1, 7, 157, None, None),
    ]


def test_top_drug_classes_by_plan(report):
    fills = [("d", 30), ("d", 20), ("c", 20), ("b", 20), ("a", 10)]
    claims = [
        claim("A", "2025-1-5", paid, drug_class=drug_class)
        for drug_class, paid in fills
    ]
    tables = {
        "enrollment": [make_enrollment_period("A", "Gold", "2025-1-1")],
        "pharmacy_claims": claims,
    }
    assert [row[2:] for row in report("top_drug_classes_by_plan", **tables)] == [
        (1, "d", 2, 50, 0.5),
        (2, "b", 1, 20, 0.2),
        (3, "c", 1, 20, 0.2),
    ]


def test_risk_band_spend(report):
    scores = {"A": "0.9", "B": "1.5", "C": "0.95", "D": "0.99", "E": "none"}
    members = [
        {"member_id": member, "risk_score": score} for member, score in scores.items()
    ]
    claims = [
        claim(member, "2025-1-5", paid) for member, paid in zip("AABC", (1, 2, 7, 90))
    ]
    assert report("risk_band_spend", members=members, pharmacy_claims=claims) == [
        (0, True, 1, 0, 0, 0, 0),
        (9, True, 4, 3, 100, 25, 3),
    ]


def test_claim_amount_outliers(report):
    claims = [
        claim("A", "2025-1-5", paid) for paid in (1, 10, 12, 14, 16, 20, 50, "50.01")
    ]
    claims += [claim("A", "2025-1-5", 999, claim_status="Rejected")]
    assert report("claim_amount_outliers", pharmacy_claims=claims) == [
        (8, "", "Statin", Decimal("50.01"), 50)
    ]


def test_orphan_id_report(report):
    claims = [claim(member, "", "") for member in (" a", " a", "B", "X", "")]
    assert report(
        "orphan_id_report", pharmacy_claims=claims, enrollment=[{"member_id": "X"}]
    ) == [
        ("", 0, 1, None),
        (" a", 0, 2, "A"),
        ("X", 1, 1, None),
    ]


def test_enrollment_consistency(report):
    periods = [
        make_enrollment_period("A", "Gold", "2025-1-1", "2025-6-30")
        | {"status": "Active"},
        make_enrollment_period("A", "Tin", "2025-6-30") | {"status": "Terminated"},
        make_enrollment_period("A", "Tin", "2025-3-2", "2025-3-1"),
        make_enrollment_period("B", "Gold", "2025-1-1", "2025-12-31")
        | {"status": "Active"},
    ]
    assert [
        row[:2] for row in report("enrollment_consistency", enrollment=periods)
    ] == [
        (1, "active_but_ended"),
        (1, "overlap"),
        (2, "overlap"),
        (2, "terminated_without_end"),
        (3, "ends_before_start"),
    ]


def test_questions_naming_members(report):
    shared_fields = {"ssn": "900-11-2222"}
    members = [
        shared_fields | {"member_id": f"M{n}", "email": f"{n}@x.example"}
        for n in (1, 2)
    ]
    texts = [
        "Is m1. m1 in?",
        "Whose SSN is 900-11-2222",
        "ask 2@X.example.",
        "M1-x or M12",
    ]
    questions = [{"question": text} for text in texts]
    assert report("questions_naming_members", members=members, questions=questions) == [
        (1, 1, "member_id", compute_expected_token("M1"), False),
        (2, 1, "ssn", compute_expected_token("M1"), True),
        (2, 2, "ssn", compute_expected_token("M2"), True),
        (3, 2, "email", compute_expected_token("M2"), False),
    ]


def test_requests_about_members_avoids_join_explosion_on_placeholder_ssn(spark):
    # Joining requests to members on the shared placeholder SSN would produce ten billion rows.
    member_ids = [f"M{n}" for n in range(100_000)]
    members_df = make_input_table(
        spark, "members", [{"member_id": m, "ssn": "000-00-0000"} for m in member_ids]
    )
    history = [
        {"question_or_action": f"{member_id} 000-00-0000"} for member_id in member_ids
    ]
    events_df = history_events(make_input_table(spark, "audit_history", history))
    counts_df = (
        requests_about_members(events_df, members_df, DEMO_KEY)
        .groupBy("request_count")
        .count()
    )
    assert counts_df.collect() == [(100_000, 100_000)]


def test_dq_invalid_dates_ignores_missing_columns(spark):
    result_df = dq_invalid_dates(
        make_input_table(spark, "members", MEMBERS), ["claim_date"]
    )
    assert (result_df.columns, result_df.count()) == (
        ["column_name", "pattern", "invalid_dates"],
        0,
    )


def test_totals_reconcile_across_reports(spark):
    def sum_metric(
        report_name: str, metric_expr: str, condition: str = "true"
    ) -> float:
        report_df = reports()[report_name](spark, get_sample_data_dir("sf0.001"))
        return float(
            report_df.where(condition).agg(F.sum(F.expr(metric_expr))).first()[0]
        )

    total_spend = sum_metric("pharmacy_claims_safe", "paid_amount")
    assert [
        sum_metric("executive_metrics", "total_pbm_spend"),
        sum_metric("claims_trend_by_month", "total_pbm_spend"),
        sum_metric("claim_lag_triangle", "total_spend"),
        sum_metric("spend_cube", "total_spend", "rolled_up = 0"),
    ] == pytest.approx([total_spend] * 4)
    covered_spend = sum_metric("plan_spend_per_member_month", "total_spend")
    assert sum_metric("risk_adjusted_plan_spend", "expected_spend") == pytest.approx(
        covered_spend
    )
    decomposition_expr = "base_spend + membership_effect + use_effect + price_effect"
    assert sum_metric("spend_change_drivers", decomposition_expr) == sum_metric(
        "plan_spend_per_member_month", "total_spend", "month LIKE '2025%'"
    )
