"""Test that synthetic data follows its configured distributions and injected defects are detected."""

import hashlib
import math
import re
from collections import Counter
from datetime import date
from functools import partial
from statistics import fmean

import pytest

from rxveil.plans import synthetic as reports
from rxveil.sources.tables import read_table
from rxveil.synthetic import defects, generators
from tests.support import (
    CLUSTER_LIKE_SETTINGS,
    bag,
    make_input_table,
    query_rows,
    records,
    get_sample_data_dir,
    session_settings,
)


def assert_weights(values, weights):
    counts = Counter(values)
    total = sum(weights.values())
    assert counts.keys() == weights.keys()
    for value, weight in weights.items():
        probability = weight / total
        assert abs(counts[value] - probability * len(values)) <= 5 * math.sqrt(
            len(values) * probability * (1 - probability)
        )


def assert_uniform(values, low, high):
    assert low <= min(values) <= max(values) <= high
    assert abs(fmean(values) - (low + high) / 2) <= 5 * (high - low) / math.sqrt(
        12 * len(values)
    )


def days_between(start: str, end: str) -> int:
    return (date.fromisoformat(end) - date.fromisoformat(start)).days


def select_expected_sample(rows, label, count):
    def get_sort_key(row):
        return (
            hashlib.md5(f"42:{label}:{row['row_no']}".encode()).hexdigest()[:8],
            row["row_no"],
        )

    return sorted(rows, key=get_sort_key)[:count]


def test_generated_members(spark):
    members = generators.generate_members(spark, 100_001).toArrow().to_pydict()
    assert members["member_id"] == [f"M{number:05d}" for number in range(1, 100_002)]
    for row_no, name, email in zip(
        members["row_no"], members["member_name"], members["email"]
    ):
        assert email == f"{'.'.join(name.lower().split())}{row_no}@example.com"
    assert all(re.fullmatch(r"555-\d{3}-\d{4}", phone) for phone in members["phone"])
    ssns = [
        re.sub(r"(?!999)9\d\d-\d\d-\d{4}", "plausible", ssn) for ssn in members["ssn"]
    ]
    assert_weights(
        ssns,
        {"plausible": 96, "000-00-0000": 1, "123": 1, "INVALID": 1, "999-99-9999": 1},
    )
    assert_weights(members["age_group"], generators.AGE_WEIGHTS)
    assert_weights(members["chronic_condition"], generators.CONDITION_WEIGHTS)
    location_weights = {
        (county, state): 1
        for county in generators.COUNTIES
        for state in generators.STATES
    }
    assert_weights(list(zip(members["county"], members["state"])), location_weights)
    assert_uniform([float(score) for score in members["risk_score"]], 0.05, 0.98)


def test_generated_enrollment(spark):
    rows = records(reports.generate_enrollment(spark, get_sample_data_dir("sf0.1")))
    ids = query_rows(
        get_sample_data_dir("sf0.1"),
        "SELECT DISTINCT member_id FROM members WHERE member_id <> ''",
    )
    assert sorted(row["member_id"] for row in rows) == sorted(
        row["member_id"] for row in ids
    )
    assert len({row["enrollment_id"] for row in rows}) == len(rows)
    plans = [(row["plan_id"], row["plan_name"], row["plan_type"]) for row in rows]
    assert_weights(plans, dict.fromkeys(generators.PLANS, 1))
    statuses = [(row["status"], bool(row["termination_date"])) for row in rows]
    assert_weights(statuses, {("Active", False): 84, ("Terminated", True): 16})
    assert_uniform(
        [days_between("2025-01-01", row["effective_date"]) for row in rows], 0, 420
    )
    terminated = [row for row in rows if row["termination_date"]]
    assert_uniform(
        [days_between(r["effective_date"], r["termination_date"]) for r in terminated],
        30,
        360,
    )


def test_generated_claims(spark):
    ids = generators.build_roster(
        make_input_table(
            spark, "members", [{"member_id": m} for m in ["a", "a", " ", "b", ""]]
        )
    )
    rows = records(generators.generate_claims(ids, 50_000))
    assert sorted(row["claim_id"] for row in rows) == [
        f"C{n:07d}" for n in range(1, 50_001)
    ]
    assert_weights([row["member_id"] for row in rows], {"a": 1, " ": 1, "b": 1})
    assert_weights([row["claim_status"] for row in rows], generators.STATUS_WEIGHTS)
    assert_weights(
        [row["pharmacy_name"] for row in rows], dict.fromkeys(generators.PHARMACIES, 1)
    )
    weights = {name: weight for name, (weight, _) in generators.DRUG_CLASSES.items()}
    assert_weights([row["drug_class"] for row in rows], weights)
    assert_uniform(
        [days_between("2025-07-01", row["claim_date"]) for row in rows], 0, 350
    )
    assert all(re.fullmatch(r"\d+\.\d\d", row["paid_amount"]) for row in rows)
    for name, (_, factor) in generators.DRUG_CLASSES.items():
        paid = [float(row["paid_amount"]) for row in rows if row["drug_class"] == name]
        assert_uniform([round(amount / float(factor), 2) for amount in paid], 18, 260)


def test_seeded_generation_is_independent_of_partitioning(spark, monkeypatch):
    baseline = list(map(bag, defects.generate_sample_sources(spark, 3000)))
    monkeypatch.setattr(generators, "ROWS_PER_TASK", 100)
    with session_settings(spark, CLUSTER_LIKE_SETTINGS):
        assert list(map(bag, defects.generate_sample_sources(spark, 3000))) == baseline
    assert (
        bag(defects.generate_sample_sources(spark, 3000, seed=1).members) != baseline[0]
    )


def test_quality_checks_detect_exactly_the_injected_defects(spark):
    counts = reports.generate_source_files(spark, get_sample_data_dir("sf0.001"))
    assert sorted(counts.drop("invalid_ssns").collect()) == [
        ("enrollment.csv", 508, 0, 0, 5, 12, 0),
        ("members.csv", 506, 4, 6, 0, 0, 0),
        ("pharmacy_claims.csv", 2018, 12, 8, 5, 10, 12),
    ]


def test_inject_bad_values_selects_rows_with_lowest_hashes(spark, awkward_dir):
    expected = query_rows(
        awkward_dir, "SELECT *, false AS corrupted FROM pharmacy_claims"
    )
    for column, value, count in (
        ("claim_date", "bad-date", 5),
        ("paid_amount", "", 12),
    ):
        for row in select_expected_sample(expected, column, count):
            row.update({column: value, "corrupted": True})
    actual = records(reports.inject_bad_values(spark, awkward_dir))
    assert sorted(map(repr, actual)) == sorted(map(repr, expected))


@pytest.mark.parametrize("count", [6, 10_000])
def test_inject_duplicates_selects_rows_with_lowest_hashes(spark, awkward_dir, count):
    rows = query_rows(awkward_dir, "SELECT *, false AS is_copy FROM members")
    duplicates = [
        row | {"is_copy": True} for row in select_expected_sample(rows, "copy", count)
    ]
    members = read_table(spark, awkward_dir, "members", keep_nulls=True)
    actual = records(defects.inject_duplicates(members, count))
    assert sorted(map(repr, actual)) == sorted(map(repr, rows + duplicates))


def test_orphan_ids_do_not_collide_with_member_ids(spark):
    existing_ids = [
        "MISSING000",
        "MISSING000_",
        "MISSING000___",
        "MISSING001_",
        "MISSING0021",
        "MISSING",
    ]
    members = make_input_table(
        spark, "members", [{"member_id": member_id} for member_id in existing_ids * 2]
    )
    enrollment = make_input_table(spark, "enrollment", [{"row_no": 40}])
    actual_df = defects.inject_orphans(
        enrollment, members, 3, partial(defects.orphan_enrollment, seed=1)
    )
    columns = [
        "row_no",
        "enrollment_id",
        "member_id",
        "effective_date",
        "termination_date",
        "injected",
    ]
    assert sorted(actual_df.select(columns).collect()) == [
        (40, "", "", "", "", False),
        (41, "E999000", "MISSING000__", "2026-02-01", "", True),
        (42, "E999001", "MISSING001", "2026-02-01", "", True),
        (43, "E999002", "MISSING002", "2026-02-01", "", True),
    ]
