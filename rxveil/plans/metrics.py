"""Reports for the safe tables, the six metrics, the run manifest and the dashboard."""

from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from rxveil.analytics import metrics, source_metrics
from rxveil.functions.masking import TokenKey
from rxveil.insights import dashboard
from rxveil.jobs import publish
from rxveil.plans.defaults import (
    DEMO_KEY,
    DEMO_RUN_TIME,
    resolve_output_folder,
    publish_tables,
)
from rxveil.privacy.safe_layer import build_safe_layer, build_safe_table
from rxveil.session import map_concurrently
from rxveil.sources.publication import Publication
from rxveil.sources.tables import read_sources


def members_safe(
    spark: SparkSession, data_dir: str, key: TokenKey = DEMO_KEY
) -> DataFrame:
    """Return pseudonymised members, keeping the first record per id without direct identifiers.

    Exposes age band, location, risk score and a condition flag, keyed by a salted token. A row
    with a blank id is kept with a null token.
    """
    return build_safe_table("members_safe", read_sources(spark, data_dir), key)


def members_safe_permuted(
    spark: SparkSession, data_dir: str, key: TokenKey = DEMO_KEY, id_prefix: str = "M"
) -> DataFrame:
    """Return pseudonymised members with collision-free tokens.

    Hashed 12-digit tokens produce about 18 collisions among 100 million members. These tokens are
    the same length, but come from a keyed permutation of the member numbers.
    """
    return members_safe(spark, data_dir, replace(key, id_prefix=id_prefix))


def enrollment_safe(
    spark: SparkSession, data_dir: str, key: TokenKey = DEMO_KEY
) -> DataFrame:
    """Return pseudonymised enrollments, excluding orphans and rows without a valid start date.

    Dates are parsed, and an unparseable end date is treated as open-ended. Duplicates are kept.
    """
    return build_safe_table("enrollment_safe", read_sources(spark, data_dir), key).drop(
        "row_no"
    )


def pharmacy_claims_safe(
    spark: SparkSession, data_dir: str, key: TokenKey = DEMO_KEY
) -> DataFrame:
    """Return pseudonymised claims with month-level dates, excluding orphans and invalid rows.

    The day and the pharmacy are dropped because together they could re-identify a member.
    Duplicates and all claim statuses are kept.
    """
    return build_safe_table("pharmacy_claims_safe", read_sources(spark, data_dir), key)


def active_members_by_plan(
    spark: SparkSession, data_dir: str, key: TokenKey = DEMO_KEY
) -> DataFrame:
    """Distinct active members per plan, largest first.

    Only the status text decides. A member who is active in two plans counts in both.
    """
    sources = read_sources(spark, data_dir, enrollment=metrics.is_active())
    return metrics.active_members_by_plan(
        build_safe_table("enrollment_safe", sources, key)
    )


def pbm_spend_by_plan(
    spark: SparkSession, data_dir: str, key: TokenKey = DEMO_KEY
) -> DataFrame:
    """Aggregate pharmacy spend by the plan of each member's first enrollment, highest first.

    Using one plan per member avoids join fan-out, which would count a claim once per enrollment.
    """
    return source_metrics.pbm_spend_by_plan(read_sources(spark, data_dir), key)


def rx_spend_by_age_group(
    spark: SparkSession, data_dir: str, key: TokenKey = DEMO_KEY
) -> DataFrame:
    """Compute mean and total pharmacy spend per age band.

    The mean is per claim, not per member.
    """
    return source_metrics.rx_spend_by_age_group(read_sources(spark, data_dir), key)


def claims_trend_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pharmacy spend and claim row counts per service month."""
    return metrics.claims_trend_by_month(pharmacy_claims_safe(spark, data_dir))


def high_risk_members_by_plan(
    spark: SparkSession, data_dir: str, key: TokenKey = DEMO_KEY
) -> DataFrame:
    """Compute the high-risk enrollment count and mean risk score per plan name.

    Counts enrollment rows of any status with a member risk score of at least 0.72, not distinct
    members.
    """
    tables = _build_safe_tables(spark, data_dir, key, "enrollment_safe", "members_safe")
    return metrics.high_risk_members_by_plan(*tables)


def executive_metrics(
    spark: SparkSession,
    data_dir: str,
    key: TokenKey = DEMO_KEY,
    run_time: datetime = DEMO_RUN_TIME,
) -> DataFrame:
    """Return the single-row KPI summary.

    Covers all-time members, spend, risk and quality issues, labelled with the latest claim month.
    """
    return source_metrics.executive_metrics(
        read_sources(spark, data_dir), key, run_time
    )


def run_manifest(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    run_time: datetime = DEMO_RUN_TIME,
) -> DataFrame:
    """Write the JSON manifest of row counts and privacy controls, and read it back.

    It lets an auditor see how many rows a run dropped and which rules it applied.
    """
    sources = read_sources(spark, data_dir)
    row_counts = publish.count_rows(
        sources.by_name() | build_safe_layer(sources, DEMO_KEY).by_name()
    )
    publication = Publication(
        spark, (resolve_output_folder(spark, out_dir) / "manifest").path
    )
    publication.finish(publish.build_run_manifest(row_counts, run_time))
    return publication.manifest_table()


def dashboard_kpi_cards(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    key: TokenKey = DEMO_KEY,
    run_time: datetime = DEMO_RUN_TIME,
) -> DataFrame:
    """Publish the KPI row as CSV and render the eight dashboard cards from that file."""
    folder = resolve_output_folder(spark, out_dir)
    table_names = ["executive_metrics"]
    publication = publish_tables(
        spark, data_dir, folder, table_names, key, run_time, "csv"
    )
    return dashboard.kpi_cards(publication)


def dashboard_chart_points(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    key: TokenKey = DEMO_KEY,
) -> DataFrame:
    """Publish the four charted metrics as CSV and return the chart data points from those files."""
    folder = resolve_output_folder(spark, out_dir)
    table_names = [chart.metric for chart in dashboard.CHARTS]
    publication = publish_tables(
        spark, data_dir, folder, table_names, key, file_format="csv"
    )
    return dashboard.chart_points(publication)


def _build_safe_tables(
    spark: SparkSession, data_dir: str, key: TokenKey, *names: str
) -> list[DataFrame]:
    sources = read_sources(spark, data_dir)
    return map_concurrently(
        spark, lambda name: build_safe_table(name, sources, key), names
    )
