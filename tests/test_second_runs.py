"""Test incremental reruns of reports that persist tables, reusing the same output directory."""

from datetime import datetime
from inspect import signature

import pytest

from rxveil.plans.index import reports
from rxveil.plans.insights import audit_append
from rxveil.sources.batches import BatchLog
from tests.awkward import build_tables
from tests.support import Stop, fail_once, write_tables

REPORTS_WITH_OUT_DIR = [
    name
    for name, report in reports().items()
    if "out_dir" in signature(report).parameters
]


@pytest.fixture(scope="module")
def earlier_dir(tmp_path_factory):
    """Write a snapshot of the edge-case tables without the last third of each feed."""
    tables = build_tables()
    order_columns = {
        "pharmacy_claims": "row_no",
        "questions": "question_id",
        "audit_history": "logged_at",
        "claim_file_lines": "file_name",
    }
    for name, column in order_columns.items():
        cutoff = sorted(row[column] for row in tables[name])[len(tables[name]) * 2 // 3]
        tables[name] = [row for row in tables[name] if row[column] < cutoff]
    return write_tables(tmp_path_factory.mktemp("earlier"), tables)


def test_audit_append_logs_interrupted_and_new_batches_after_failure(
    spark, tmp_path, monkeypatch
):
    def ingest_question(question_id: int, question: str):
        row = {
            "question_id": question_id,
            "asked_at": datetime(2025, 1, 1),
            "question": question,
        }
        data_dir = write_tables(
            tmp_path / f"delivery-{question_id}", {"questions": [row]}
        )
        return audit_append(spark, data_dir, str(tmp_path / "kept"))

    def is_decision_event(log, batch, df):
        return log.file_format == "csv" and batch.startswith("decisions")

    fail_once(monkeypatch, BatchLog, "append", when=is_decision_event)
    with pytest.raises(Stop):
        ingest_question(1, "spend by age")
    audit_df = ingest_question(2, "any ssn").select(
        "question_or_action", "allowed_or_blocked"
    )
    assert sorted(audit_df.collect()) == [
        ("any ssn", "Blocked"),
        ("spend by age", "Allowed"),
    ]
