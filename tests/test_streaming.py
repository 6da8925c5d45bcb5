"""Test that each stream matches its batch equivalent after two failures and restarts."""

from collections import defaultdict
from datetime import timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from rxveil.insights.catalog import ANSWERABLE_METRICS
from rxveil.plans.defaults import DEMO_KEY, publish_tables
from rxveil.quality.checks import CLAIM_RULES, count_issues, with_quality_status
from rxveil.schemas import CLAIM_FIELDS
from rxveil.sources.batches import BatchLog
from rxveil.sources.location import Location
from rxveil.sources.tables import read_sources
from rxveil.streaming.claims import (
    DailyQualityStream,
    DistinctClaimsStream,
    PlanSpendStream,
    SafeClaimsStream,
)
from rxveil.streaming.questions import AnswerStream, ProbingStream
from rxveil.streaming.runner import read_feed
from tests.support import bag, fail_once, query_rows, records


@pytest.fixture
def sources(spark, awkward_dir):
    return read_sources(spark, awkward_dir)


@pytest.fixture
def run_with_stops(spark, awkward_dir, tmp_path, monkeypatch):
    """Stream a table in three micro-batches, failing once after a write and once before one."""

    def run(table_name, start_query):
        table = pq.read_table(f"{awkward_dir}/{table_name}.parquet")
        input_dir = tmp_path / "inbox"
        input_dir.mkdir()
        for part, fail_after_write in enumerate([None, True, False]):
            pq.write_table(
                table.take(list(range(part, len(table), 3))),
                input_dir / f"{part}.parquet",
            )
            if fail_after_write is not None:
                fail_once(monkeypatch, BatchLog, "append", after=fail_after_write)
                with pytest.raises(StreamingQueryException, match="Stop"):
                    start_query(
                        read_feed(spark, input_dir, table_name, files_per_batch=1)
                    ).awaitTermination()
            start_query(
                read_feed(spark, input_dir, table_name, files_per_batch=1)
            ).awaitTermination()

    return run


def has_same_rows(df, expected_rows):
    return sorted(map(repr, records(df))) == sorted(map(repr, expected_rows))


def test_plan_totals_count_each_claim_once(
    spark, sources, awkward_dir, tmp_path, run_with_stops
):
    job = PlanSpendStream(spark, tmp_path / "job")
    static_args = (sources.members, sources.enrollment, DEMO_KEY)
    run_with_stops(
        "pharmacy_claims", lambda stream_df: job.start(stream_df, *static_args)
    )
    totals_sql = """
        SELECT plan_name, plan_type, claim_month, sum(paid_amount) AS total_pbm_spend,
               count(*) AS claim_count
        FROM planned_claims GROUP BY ALL
    """
    assert has_same_rows(job.totals.read(), query_rows(awkward_dir, totals_sql))


def test_messages_are_deduplicated_across_restarts(
    spark, sources, tmp_path, run_with_stops
):
    job = DistinctClaimsStream(spark, tmp_path / "job")
    run_with_stops("pharmacy_claims", job.start)
    assert bag(job.messages.read()) == bag(
        sources.pharmacy_claims.select(*CLAIM_FIELDS).distinct()
    )


def test_daily_quality_counts_duplicates_across_batches(
    spark, sources, tmp_path, run_with_stops
):
    job = DailyQualityStream(spark, tmp_path / "job", review_at=12)
    run_with_stops(
        "pharmacy_claims", lambda stream_df: job.start(stream_df, sources.members)
    )
    claims = sources.pharmacy_claims.withColumn(
        "received_date", F.col("received_at").cast("date")
    )
    counts = count_issues(claims, CLAIM_RULES, sources.members, by=["received_date"])
    assert bag(job.grades.read()) == bag(
        with_quality_status(counts.drop("invalid_ssns"), review_at=12)
    )


def test_streamed_answers_match_audit_events(
    spark, awkward_dir, tmp_path, run_with_stops
):
    publication = publish_tables(
        spark, awkward_dir, Location(spark, tmp_path), ANSWERABLE_METRICS
    )
    job = AnswerStream(publication, tmp_path / "job")
    run_with_stops("questions", job.start)
    events = job.desk.audit_log.read()
    assert has_same_rows(
        events, query_rows(awkward_dir, "SELECT * FROM question_events")
    )
    assert bag(job.desk.answers.read().select("question_id")) == bag(
        events.select("question_id")
    )


def test_late_arriving_questions_are_merged_into_sessions(
    spark, awkward_dir, tmp_path, run_with_stops
):
    job = ProbingStream(spark, tmp_path / "job")
    run_with_stops("questions", job.start)

    sessions = defaultdict(list)
    for row in query_rows(
        awkward_dir, "FROM routed_questions WHERE user_id NOTNULL ORDER BY asked_at"
    ):
        user_sessions = sessions[row["user_id"]]
        if not user_sessions or row["asked_at"] - user_sessions[-1][-1][
            "asked_at"
        ] > timedelta(minutes=30):
            user_sessions.append([])
        user_sessions[-1].append(row)
    summaries = [
        (
            user,
            rows[0]["asked_at"],
            rows[-1]["asked_at"],
            len(rows),
            sum(r["blocked"] for r in rows),
        )
        for user, user_sessions in sessions.items()
        for rows in user_sessions
    ]
    flagged = sorted(summary for summary in summaries if summary[-1] >= 3)
    assert 3 < len(flagged) < len(summaries)
    assert sorted(job.flagged().collect()) == flagged
