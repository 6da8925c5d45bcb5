"""Audit events and governance reports built from the audit log."""

from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rxveil.functions.months import month_bucket
from rxveil.insights.answers import NO_TABLES
from rxveil.insights.routing import screen_questions
from rxveil.operators.ordering import number_rows
from rxveil.schemas import AUDIT_FIELDS, AUDIT_LOG_SCHEMA, SOURCE_FIELDS, source_file
from rxveil.sources.tables import create_literal_table

ALLOWED, BLOCKED = "Allowed", "Blocked"


class JobEvent(NamedTuple):
    """An auditable action performed by a batch job."""

    action: str
    reason: str
    tables: tuple[str, ...]
    privacy_status: str
    role: str = "System"


PUBLICATION_EVENTS = (
    JobEvent(
        "Published tables refreshed",
        "Sources graded and pseudonymised.",
        tuple(map(source_file, SOURCE_FIELDS)),
        "Direct identifiers removed",
    ),
    JobEvent(
        "Column policy published",
        "The declared handling of sensitive columns is on record.",
        ("phi_pii_classification",),
        "Policy in force",
        role="Compliance Officer",
    ),
)


def job_events(spark: SparkSession, ts: datetime, *events: JobEvent) -> DataFrame:
    """Build audit log rows for job events at the given timestamp."""
    rows = [
        (
            ts.isoformat(),
            e.role,
            e.action,
            ALLOWED,
            e.reason,
            ",".join(e.tables),
            e.privacy_status,
        )
        for e in events
    ]
    return create_literal_table(spark, rows, AUDIT_LOG_SCHEMA)


def question_events(decisions: DataFrame) -> DataFrame:
    """Build one audit log row per decision or answer, with ``question_id`` as the first column.

    Questions are logged verbatim, so the log may contain PII.
    """
    return decisions.select(
        "question_id",
        "timestamp",
        "user_role",
        F.col("question").alias("question_or_action"),
        F.when(F.col("allowed"), ALLOWED)
        .otherwise(BLOCKED)
        .alias("allowed_or_blocked"),
        "reason",
        F.col("tables_used").alias("tables_accessed"),
        "privacy_status",
    )


def history_events(history: DataFrame) -> DataFrame:
    """Map an ``audit_history`` table to the audit log schema."""
    return history.select(F.col("logged_at").alias("timestamp"), *AUDIT_FIELDS)


def sort_newest_first(audit_log: DataFrame) -> DataFrame:
    """Sort a stored log by descending timestamp and add a stable ``position`` for pagination."""
    # Break ties by scan order so that many identical events can be spread across tasks.
    indexed_df = audit_log.withColumn("scanned", F.monotonically_increasing_id())
    numbered = number_rows(indexed_df, [F.desc("timestamp"), *AUDIT_FIELDS, "scanned"])
    return numbered.rows.drop("scanned")


def activity_by_role(audit_log: DataFrame) -> DataFrame:
    """Aggregate event counts, blocked counts and distinct tables accessed by month and role."""
    counts_df = audit_log.groupBy(
        month_bucket("timestamp").alias("month"), "user_role", "tables_accessed"
    ).agg(
        F.count("*").alias("events"),
        F.count_if(F.col("allowed_or_blocked") == BLOCKED).alias("blocks"),
    )
    is_first_table = F.col("place") == 0
    table = F.col("table")
    event_count = F.sum(F.when(is_first_table, F.col("events")))
    blocked_count = F.sum(F.when(is_first_table, F.col("blocks")))
    tables = F.collect_set(F.when(~table.isin("", NO_TABLES), table))
    return (
        counts_df.select(
            "*", F.posexplode(F.split("tables_accessed", ",")).alias("place", "table")
        )
        .groupBy("month", "user_role")
        .agg(
            event_count.alias("event_count"),
            blocked_count.alias("blocked_count"),
            (blocked_count / event_count).alias("blocked_share"),
            F.sort_array(tables).alias("tables_touched"),
        )
    )


def replay_block_terms(history: DataFrame) -> DataFrame:
    """Return past decisions that the current block terms would change, omitting request text."""
    decision = F.col("allowed_or_blocked")
    is_blocked_now = F.col("blocked")
    change = F.when(is_blocked_now, "newly_blocked").otherwise("newly_allowed")
    return (
        screen_questions(
            history.where(decision.isin(ALLOWED, BLOCKED)), text="question_or_action"
        )
        .where(is_blocked_now != (decision == BLOCKED))
        .select("logged_at", "user_role", change.alias("change"), "matched_terms")
    )
