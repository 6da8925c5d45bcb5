"""Column policy reports, disclosure risk reports and privacy maintenance jobs."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rxveil.functions.masking import TokenKey
from rxveil.insights.audit import history_events
from rxveil.jobs import maintain
from rxveil.operators.relational import union_all
from rxveil.plans.defaults import (
    DEMO_KEY,
    DEMO_RUN_TIME,
    resolve_output_folder,
    publish_tables,
)
from rxveil.privacy import compliance, disclosure, policy, redaction, release
from rxveil.privacy.dictionary import organisation_names
from rxveil.schemas import SAFE_SCHEMAS
from rxveil.sources.formats import store
from rxveil.sources.location import Location
from rxveil.sources.publication import Publication
from rxveil.sources.tables import read_sources, read_table

DEMO_NEXT_KEY = TokenKey("next-salt", length=32)


def classify_source_columns(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the column policy and return each source column's rule and non-empty cell count.

    Columns without a rule have null policy fields, which exposes gaps in policy coverage.
    """
    publication = Publication(
        spark, (resolve_output_folder(spark, out_dir) / "policy").path
    )
    classification = policy.phi_pii_classification(spark)
    publication.write("phi_pii_classification", classification)
    return policy.classify_columns(read_sources(spark, data_dir), classification)


def masked_member_view(
    spark: SparkSession, data_dir: str, key: TokenKey = DEMO_KEY
) -> DataFrame:
    """Return every raw member record with the column policy applied.

    Masking retains enough to verify a caller: initials, email domain and four phone digits.
    """
    return policy.apply_policy(
        read_table(spark, data_dir, "members"), key, keep=("row_no",)
    )


def scan_columns_for_identifiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan source columns for SSNs, phones and emails, and flag leaks into safe tables.

    A policy based on column names cannot catch an identifier entered in the wrong field.
    """
    return disclosure.scan_for_identifiers(read_sources(spark, data_dir))


def redact_audit_history(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write and return a copy of the audit log with emails, SSNs, phones and member ids redacted.

    Requests are logged verbatim; the redacted copy can be shared more widely. The original log
    is not modified.
    """
    history = read_table(spark, data_dir, "audit_history")
    redacted = redaction.redact_identifier_patterns(history, "question_or_action")
    return store(
        redacted,
        resolve_output_folder(spark, out_dir) / "audit_history_redacted.parquet",
    )


def deidentify_question_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Redact names, diagnoses and identifier patterns from every question and audit entry.

    Names and diagnoses follow no fixed pattern. They are looked up in the member table and, if
    ``marked_questions`` exists, also detected from context learned from those labelled examples.
    """
    questions = read_table(spark, data_dir, "questions").selectExpr(
        "'questions' AS source",
        "question_id",
        "asked_at AS timestamp",
        "question AS text",
    )
    audit_entries = read_table(spark, data_dir, "audit_history").selectExpr(
        "'audit_history' AS source",
        "logged_at AS timestamp",
        "question_or_action AS text",
    )
    texts = union_all([questions, audit_entries], fill_missing=True)
    has_labels = (Location(spark, data_dir) / "marked_questions.parquet").exists()
    labelled = read_table(spark, data_dir, "marked_questions") if has_labels else None
    sources = read_sources(spark, data_dir)
    return redaction.deidentify(
        texts, "text", sources.members, organisation_names(sources), labelled
    )


def token_collision_audit(
    spark: SparkSession, data_dir: str, key: TokenKey = DEMO_KEY
) -> DataFrame:
    """Count the members whose tokens would collide at each token length.

    Choose a length with no collisions and headroom for growth.
    """
    return disclosure.count_token_collisions(
        read_table(spark, data_dir, "members"), key
    )


def reidentification_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assess member re-identification risk by age band and location.

    A group is flagged if it has fewer than eleven members, or if they all have the same
    condition flag.
    """
    return disclosure.reidentification_risk(read_table(spark, data_dir, "members"))


def generalize_member_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return risk metrics for groups generalized until each has at least eleven members.

    County is generalized first, then state, then age band, and only for undersized groups.
    """
    return disclosure.generalize_groups(read_table(spark, data_dir, "members"))


def suppressed_county_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate spend by county and drug class with small-cell suppression.

    A cell needs at least eleven distinct members, regardless of its claim count.
    """
    sources = read_sources(spark, data_dir)
    return disclosure.suppressed_county_spend(sources.pharmacy_claims, sources.members)


def suppress_across_tables(
    spark: SparkSession, data_dir: str, key: TokenKey = DEMO_KEY
) -> DataFrame:
    """Return all published aggregates with small-cell and complementary suppression.

    Suppressing only the small cells is not enough, since each could be derived by subtracting
    the other cells from a total.
    """
    return release.build_protected_release(read_sources(spark, data_dir), key)


def measured_compliance_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score compliance by component: data quality, policy coverage, leaks and audit outcomes."""
    audit_log = history_events(read_table(spark, data_dir, "audit_history"))
    return compliance.compliance_score(read_sources(spark, data_dir), audit_log)


def rotate_member_tokens(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    key: TokenKey = DEMO_KEY,
    next_key: TokenKey = DEMO_NEXT_KEY,
    run_time: datetime = DEMO_RUN_TIME,
) -> DataFrame:
    """Publish the safe tables, rotate their tokens and count the stored rows per new token.

    Run this when a salt has leaked or tokens have become too short. The crosswalk is stored
    separately.
    """
    folder = resolve_output_folder(spark, out_dir)
    publication = publish_tables(spark, data_dir, folder, SAFE_SCHEMAS, key, run_time)
    sources = read_sources(spark, data_dir)
    restricted_path = (folder / "restricted").path
    report = maintain.rotate_tokens(
        publication, sources, key, next_key, restricted_path, run_time
    )
    count_columns = {
        "enrollment_safe": "enrollment_rows",
        "pharmacy_claims_safe": "claim_rows",
    }
    for table_name, count_column in count_columns.items():
        by_token = publication.read(table_name).groupBy(
            F.col("member_token").alias("new_token")
        )
        report = report.join(
            by_token.agg(F.count("*").alias(count_column)), "new_token", "left"
        )
    return report.fillna(0)


def erase_deleted_members(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    key: TokenKey = DEMO_KEY,
    run_time: datetime = DEMO_RUN_TIME,
) -> DataFrame:
    """Publish the safe tables, erase members deleted in the change feed and return a report.

    A member counts as deleted if their latest change is a deletion. The audit event does not
    identify any member.
    """
    folder = resolve_output_folder(spark, out_dir)
    publication = publish_tables(spark, data_dir, folder, SAFE_SCHEMAS, key, run_time)
    changes = read_table(spark, data_dir, "member_changes")
    return maintain.erase_deleted_members(publication, changes, key, run_time)
