"""Data quality reports for the raw sources."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rxveil.functions.masking import TokenKey
from rxveil.jobs.ingest import ClaimDeliveries, quarantine_sources
from rxveil.operators.relational import union_all
from rxveil.plans.defaults import DEMO_KEY, resolve_output_folder
from rxveil.privacy.safe_layer import has_claim_status
from rxveil.quality import checks, claim_files, integrity, profiling, rejects, repairs
from rxveil.schemas import CLAIM_FIELDS, source_file
from rxveil.sources.tables import read_sources, read_table

DEMO_AS_OF = date(2025, 12, 31)


def ingestion_quality_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each source's grade and its counts for the six quality checks.

    The checks run on the raw text, so the grade reflects the data as delivered.
    """
    return checks.build_quality_summary(read_sources(spark, data_dir))


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile missing values, cardinality, skew and value lengths for every source column.

    The profile contains no source values, so it can be shared with users who lack data access.
    """
    return profiling.profile_columns(read_sources(spark, data_dir))


def pharmacy_quality_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count claim defects by submitting pharmacy.

    The per-row issue rate makes pharmacies with different claim volumes comparable.
    """
    sources = read_sources(spark, data_dir)
    return checks.build_pharmacy_scorecard(sources.pharmacy_claims, sources.members)


def quarantine_rejected_rows(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Quarantine every raw row that the safe layer drops and list its rejection reasons.

    For each source, the quarantined and safe row counts sum to the raw row count.
    """
    folder = resolve_output_folder(spark, out_dir) / "quarantine"
    quarantined = quarantine_sources(read_sources(spark, data_dir), folder.path)
    return union_all(
        df.select(F.lit(source_file(name)).alias("file_name"), "row_no", "reasons")
        for name, df in quarantined.by_name().items()
    )


def claim_spend_reconciliation(
    spark: SparkSession, data_dir: str, key: TokenKey = DEMO_KEY
) -> DataFrame:
    """Reconcile row counts and amounts between the raw claims and the plan spend report, by cause.

    Each claim is counted under the first cause that applies, so finance can tie the report out.
    """
    return rejects.reconcile_claim_spend(read_sources(spark, data_dir), key)


def claim_feed_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each day's rejected claims with the rejection rate of the previous four weeks.

    Unlike a fixed issue threshold, this detects a bad delivery at any volume.
    """
    sources = read_sources(spark, data_dir)
    return rejects.detect_daily_anomalies(sources.pharmacy_claims, sources.members)


def repairable_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find claims whose date or amount is only misformatted, and suggest corrected values.

    This shows how much spend is excluded from the metrics because of formatting errors.
    """
    return repairs.repairable_claims(read_table(spark, data_dir, "pharmacy_claims"))


def orphan_id_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find member ids with no matching member, and suggest a correction where possible.

    The suggestion is the first member whose id differs only in case or surrounding spaces.
    """
    return integrity.find_orphan_ids(read_sources(spark, data_dir))


def conflicting_member_records(
    spark: SparkSession, data_dir: str, key: TokenKey = DEMO_KEY
) -> DataFrame:
    """Find members with conflicting duplicate records, and list the columns that differ.

    The safe layer silently keeps the first record; this shows where that discards other values.
    """
    return integrity.find_conflicting_records(
        read_table(spark, data_dir, "members"), key
    )


def enrollment_consistency(
    spark: SparkSession,
    data_dir: str,
    key: TokenKey = DEMO_KEY,
    as_of: date = DEMO_AS_OF,
) -> DataFrame:
    """Find enrollments whose dates conflict with each other, their status or another enrollment.

    Both sides of an overlap are listed. An active enrollment counts as ended if its end date is
    before ``as_of``.
    """
    sources = read_sources(spark, data_dir)
    return integrity.find_enrollment_date_conflicts(
        sources.enrollment, sources.members, key, as_of
    )


def double_billed_claims(
    spark: SparkSession, data_dir: str, key: TokenKey = DEMO_KEY
) -> DataFrame:
    """Find fills paid under multiple claim ids, and report the overpayment.

    Resent rows do not count as double billing, and any claim id with a reversal is excluded.
    """
    sources = read_sources(
        spark, data_dir, pharmacy_claims=has_claim_status("Paid", "Reversed")
    )
    return integrity.find_double_billed_fills(
        sources.pharmacy_claims, sources.members, key
    )


def unmatched_reversals(
    spark: SparkSession, data_dir: str, key: TokenKey = DEMO_KEY
) -> DataFrame:
    """Find reversals with no matching payment.

    They either reduce reported spend incorrectly or indicate a payment that was never loaded.
    """
    sources = read_sources(
        spark, data_dir, pharmacy_claims=has_claim_status("Paid", "Reversed")
    )
    return integrity.unmatched_reversals(sources.pharmacy_claims, sources.members, key)


def validate_claim_file_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each delivered claim file's header against the expected fields.

    A file is accepted if no field is missing. Reordered, extra and duplicate fields are only
    reported.
    """
    return claim_files.validate_headers(read_table(spark, data_dir, "claim_file_lines"))


def ingest_claim_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Ingest the delivered claim files and return each stored line with its outcome.

    Parseable lines are loaded into a raw claims table and the rest are quarantined. Ingestion
    is idempotent: a previously ingested file adds no rows.
    """
    deliveries = ClaimDeliveries(
        spark, (resolve_output_folder(spark, out_dir) / "deliveries").path
    )
    deliveries.ingest(read_table(spark, data_dir, "claim_file_lines"))
    loaded = deliveries.claims.read().withColumn("outcome", F.lit("loaded"))
    lines = union_all([loaded, deliveries.quarantine.read()], fill_missing=True)
    return lines.select("line_id", "file_name", "outcome", *CLAIM_FIELDS)
