"""Main pipeline job: publish twelve tables and a manifest from three raw sources."""

import logging
from collections.abc import Callable, Collection, Mapping, Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rxveil.analytics.member_changes import drop_deleted_members
from rxveil.analytics.metrics import (
    GROUPED_METRICS,
    DEFAULT_GOVERNANCE_METRICS,
    GovernanceMetrics,
    executive_metrics,
    aggregate_claims_by_month,
    aggregate_claims_by_token,
)
from rxveil.analytics.source_metrics import claims_per_id, safe_totals
from rxveil.functions.masking import TokenKey
from rxveil.insights.audit import PUBLICATION_EVENTS, job_events
from rxveil.insights.catalog import ANSWERABLE_METRICS
from rxveil.operators.relational import cross_join_single_rows
from rxveil.privacy.compliance import measure_governance
from rxveil.privacy.policy import (
    DEFAULT_POLICY,
    Action,
    Policy,
    get_columns_for_action,
    phi_pii_classification,
)
from rxveil.privacy.release import find_suppressed_cells, apply_suppression
from rxveil.privacy.safe_layer import SafeLayer, build_safe_table
from rxveil.quality.checks import build_quality_summary
from rxveil.quality.date_formats import (
    FORMAT_MATCH_SCHEMA,
    DateCheckConfig,
    check_dates,
)
from rxveil.schemas import PUBLISHED_SCHEMAS, SAFE_SCHEMAS, SOURCE_FIELDS, source_file
from rxveil.session import run_concurrently
from rxveil.sources.formats import FileFormat, read_files, write_and_count_rows
from rxveil.sources.publication import CLAIMS_TABLE, Publication
from rxveil.sources.raw_csv import CsvRules, load_sources
from rxveil.sources.scratch import create_scratch_folder, stage_as_parquet
from rxveil.sources.tables import (
    RawSources,
    create_literal_table,
    create_table_via_arrow,
)

log = logging.getLogger(__name__)

QUALITY = "ingestion_quality_summary"
KPIS = "executive_metrics"
# These metrics share a single per-member aggregation of the claims.
SPEND_BY_MEMBER = ("pbm_spend_by_plan", "rx_spend_by_age_group")

# Milestones reported to the progress callback.
SAFE_TABLES_WRITTEN = "safe tables written"
METRICS_WRITTEN = "metrics written"
PUBLISHED = "published"

# Names of the diagnostic tables passed to the optional findings callback.
DATE_FITS = "date fits"
STRAY_QUOTES = "stray quotes"

ProgressCallback = Callable[[str], None]
FindingsCallback = Callable[[str, DataFrame], None]


def publish_files(
    spark: SparkSession,
    source_dir: str,
    output_dir: str,
    key: TokenKey,
    run_time: datetime,
    file_format: FileFormat = "csv",
    *,
    date_formats: Mapping[str, Sequence[str]] | None = None,
    csv_rules: CsvRules = CsvRules(),
    by_month: bool = False,
    seals_dir: str | None = None,
    measured: bool = False,
    findings: FindingsCallback | None = None,
    **options,
) -> Publication:
    """Load all three CSV sources, then call ``publish`` with the given ``options``.

    A missing source or a record that violates ``csv_rules`` fails the run before anything is
    written. ``date_formats`` maps source names to date patterns that replace the default
    ``yyyy-M-d``. Published dates are always ISO. See ``Publication`` for ``by_month`` and
    ``seals_dir``.

    If ``measured`` is set, the KPI row's blocked count and compliance score are computed from the
    sources and the output directory's audit log. The ``findings`` callback also receives the
    fields that contain stray quotes.
    """
    loaded = load_sources(spark, source_dir, csv_rules)
    if findings:
        findings(STRAY_QUOTES, loaded.stray_quotes)
    sources = loaded.tables.with_date_formats(date_formats or {})
    publication = Publication(spark, output_dir, file_format, by_month, seals_dir)
    if measured:
        options["governance"] = measure_governance(
            sources, publication.audit_log.read()
        )
    publish(sources, publication, key, run_time, findings=findings, **options)
    return publication


def publish(
    sources: RawSources,
    publication: Publication,
    key: TokenKey,
    run_time: datetime,
    tables: Collection[str] = tuple(PUBLISHED_SCHEMAS),
    *,
    changes: DataFrame | None = None,
    governance: GovernanceMetrics = DEFAULT_GOVERNANCE_METRICS,
    min_cell_size: int | None = None,
    date_check: DateCheckConfig = DateCheckConfig(),
    progress: ProgressCallback = log.info,
    findings: FindingsCallback | None = None,
) -> None:
    """Check and pseudonymise the sources, overwrite ``tables``, log the run and write the manifest.

    Poor data quality does not fail the run. Runs are idempotent per ``run_time``: rerunning a
    completed or interrupted run overwrites the same tables without duplicating audit events.
    Members deleted in the ``changes`` feed are included in the quality checks but not published,
    so they stay erased while the sources lag behind the feed.

    ``min_cell_size`` enables small-cell suppression: metric cells covering fewer members are
    suppressed, along with enough complementary cells to prevent deriving them. Answers cannot
    disclose those values either. The safe tables still contain member-level rows, so exclude them
    from ``tables`` if the same users can read them.

    ``date_check`` warns about columns whose dates are mostly unparseable, without modifying the
    data. Its counts are passed to the ``findings`` callback.
    """
    spark = publication.spark
    publication.begin("publishing")
    filtered_sources = sources
    if changes is not None:
        filtered_sources = sources._replace(
            members=drop_deleted_members(sources.members, changes)
        )

    needs_quality_summary = QUALITY in tables or KPIS in tables
    has_member_spend = set(SPEND_BY_MEMBER) <= set(tables)
    # Pre-aggregate so the quality checks, orphan detection and spend metrics share one shuffle.
    claims_by_member, aggregates_by_source = None, {}
    if needs_quality_summary and has_member_spend:
        claims_by_member = stage_as_parquet(
            claims_per_id(sources.pharmacy_claims), "claimants"
        )
        aggregates_by_source["pharmacy_claims"] = claims_by_member

    def process_safe_table(name: str) -> tuple[DataFrame, int]:
        df = build_safe_table(name, filtered_sources, key, claims_by_member)
        if (
            aggregates_by_source
            and name == CLAIMS_TABLE
            and name in tables
            and publication.file_format == "csv"
        ):
            # The other metrics only need monthly aggregates, so skip staging row-level claims.
            return stage_as_parquet(
                aggregate_claims_by_month(df), "months"
            ), publication.write(name, df)
        # Only this metric depends on enrollment order.
        if "pbm_spend_by_plan" not in tables:
            df = df.drop("row_no")
        return _materialize_safe_table(publication, name, df, name in tables)

    def profile_sources() -> tuple[DataFrame | None, dict[str, int]]:
        if needs_quality_summary:
            return materialize_quality_summary(
                build_quality_summary(sources, per_id=aggregates_by_source)
            )
        return None, count_rows(sources.by_name())

    safe_steps = [partial(process_safe_table, name) for name in SafeLayer._fields]
    (quality_df, raw_counts), format_matches, *safe_results = run_concurrently(
        spark,
        profile_sources,
        partial(check_dates, sources.by_name(), date_check),
        *safe_steps,
    )
    safe_tables, safe_counts = zip(*safe_results)
    safe_layer = SafeLayer(*safe_tables)
    if findings:
        findings(
            DATE_FITS,
            create_table_via_arrow(spark, format_matches, FORMAT_MATCH_SCHEMA),
        )
    progress(SAFE_TABLES_WRITTEN)

    summary_builders = {
        QUALITY: lambda: quality_df,
        KPIS: partial(executive_metrics, safe_layer, quality_df, run_time, governance),
        **{
            name: partial(metric, safe_layer)
            for name, metric in GROUPED_METRICS.items()
        },
        "phi_pii_classification": partial(phi_pii_classification, spark),
    }
    if has_member_spend:
        claims = safe_layer.pharmacy_claims_safe
        if aggregates_by_source:
            claims = safe_totals(claims_by_member, filtered_sources.members, key)
        member_totals = stage_as_parquet(aggregate_claims_by_token(claims), "spend")
        aggregated_layer = safe_layer._replace(pharmacy_claims_safe=member_totals)
        summary_builders |= {
            name: partial(GROUPED_METRICS[name], aggregated_layer)
            for name in SPEND_BY_MEMBER
        }

    suppressed_cells = (
        find_suppressed_cells(filtered_sources, key, min_cell_size)
        if min_cell_size
        else None
    )

    def write_summary(name: str) -> None:
        df = summary_builders[name]()
        publication.write(
            name,
            (
                df
                if suppressed_cells is None
                else apply_suppression(name, df, suppressed_cells)
            ),
        )

    run_concurrently(
        spark,
        *[partial(write_summary, name) for name in summary_builders if name in tables],
    )
    progress(METRICS_WRITTEN)

    events = job_events(spark, run_time, *PUBLICATION_EVENTS)
    publication.audit_log.append(run_name("publication", run_time), events)
    publication.finish(
        build_run_manifest(
            raw_counts | dict(zip(SafeLayer._fields, safe_counts)), run_time
        )
    )
    progress(PUBLISHED)


def run_name(job: str, run_time: datetime) -> str:
    """Return the identifier used to record a job run."""
    return f"{job}-{run_time:%Y%m%dT%H%M%S}"


def materialize_quality_summary(
    summary_df: DataFrame,
) -> tuple[DataFrame, dict[str, int]]:
    """Materialize the three-row quality summary and return it with each source's row count."""
    rows = summary_df.collect()
    row_counts = {row.file_name: row.row_count for row in rows}
    materialized_df = create_literal_table(
        summary_df.sparkSession, rows, PUBLISHED_SCHEMAS[QUALITY]
    )
    return materialized_df, {
        name: row_counts[source_file(name)] for name in SOURCE_FIELDS
    }


def count_rows(tables: Mapping[str, DataFrame]) -> dict[str, int]:
    """Count each table's rows in a single job, for use when no other step provides the counts."""
    counts = cross_join_single_rows(
        df.agg(F.count("*").alias(name)) for name, df in tables.items()
    )
    return counts.first().asDict()


def build_run_manifest(
    row_counts: Mapping[str, int], run_time: datetime, policy: Policy = DEFAULT_POLICY
) -> dict:
    """Build a manifest of raw and safe row counts and active controls. Never includes the salt."""
    return {
        "generated_at": run_time.isoformat(timespec="seconds"),
        "raw_files": {name: row_counts[name] for name in SOURCE_FIELDS},
        "safe_tables": {name: row_counts[name] for name in SAFE_SCHEMAS},
        "controls": {
            "tokenized_member_id": "member_id"
            in get_columns_for_action(policy, Action.TOKENIZE),
            "masked_columns": get_columns_for_action(policy, Action.MASK),
            "blocked_columns": get_columns_for_action(policy, Action.BLOCK),
            "aggregate_only_columns": get_columns_for_action(
                policy, Action.AGGREGATE_ONLY
            ),
            "ai_allowed_tables": list(ANSWERABLE_METRICS),
        },
    }


def _materialize_safe_table(
    publication: Publication, name: str, df: DataFrame, should_publish: bool
) -> tuple[DataFrame, int]:
    """Materialize a safe table as Parquet and return it with the number of rows written.

    Several metrics read the result. The published table is reused if it is Parquet and has all
    columns; otherwise a copy is staged.
    """
    has_all_columns = df.columns == SAFE_SCHEMAS[name].names
    if should_publish and has_all_columns and publication.file_format == "parquet":
        row_count = publication.write(name, df)
        return publication.read_written(name), row_count
    staging_path = create_scratch_folder(publication.spark, name) / "rows"
    row_count = write_and_count_rows(df, staging_path)
    staged_df = read_files(publication.spark, [staging_path], df.schema)
    return staged_df, (
        publication.write(name, staged_df) if should_publish else row_count
    )
