"""Drill-down reports for the published metrics: individual quality checks and row-level joins."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rxveil.analytics import extracts
from rxveil.functions.masking import TokenKey
from rxveil.operators.relational import union_all
from rxveil.plans.defaults import DEMO_KEY
from rxveil.privacy.safe_layer import (
    SAFE_CLAIM_COLUMNS,
    build_token_mapping,
    pharmacy_claims_safe,
    build_safe_table,
)
from rxveil.quality import drilldown
from rxveil.quality.checks import SOURCE_RULES
from rxveil.schemas import source_file
from rxveil.sources.tables import RawSources, read_sources


def dq_missing_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing values in each required source column."""
    return _break_down_by_source(
        read_sources(spark, data_dir), "missing_values", drilldown.dq_missing_values
    )


def dq_duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """List duplicate source records by row number."""
    return _break_down_by_source(
        read_sources(spark, data_dir), "duplicate_rows", drilldown.dq_duplicate_rows
    )


def dq_invalid_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile unparseable dates per source column."""
    return _break_down_by_source(
        read_sources(spark, data_dir), "invalid_dates", drilldown.dq_invalid_dates
    )


def dq_unmatched_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count unmatched member ids by pattern for each source."""
    sources = read_sources(spark, data_dir)
    return _break_down_by_source(
        sources,
        "unmatched_member_ids",
        lambda df, keys: drilldown.dq_unmatched_ids(df, sources.members, *keys),
    )


def dq_invalid_ssns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile malformed SSNs."""
    return _break_down_by_source(
        read_sources(spark, data_dir), "invalid_ssns", drilldown.dq_invalid_ssns
    )


def dq_null_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile missing or invalid claim amounts."""
    sources = read_sources(spark, data_dir)
    return _break_down_by_source(
        sources, "null_paid_amounts", drilldown.dq_null_amounts
    )


def join_claims_first_plan(
    spark: SparkSession, data_dir: str, key: TokenKey = DEMO_KEY
) -> DataFrame:
    """Join safe claims to each member's first plan, as used in the plan spend report."""
    sources = read_sources(spark, data_dir)
    enrollment_df = build_safe_table("enrollment_safe", sources, key)
    return _join_safe_claims(
        sources,
        extracts.with_first_plan(
            build_token_mapping(sources.members, key), enrollment_df
        ),
    )


def join_claims_members(
    spark: SparkSession, data_dir: str, key: TokenKey = DEMO_KEY
) -> DataFrame:
    """Join safe claims to each member's age band, as used in the age band report."""
    sources = read_sources(spark, data_dir)
    members_df = build_safe_table("members_safe", sources, key)
    return _join_safe_claims(
        sources,
        extracts.with_age_group(build_token_mapping(sources.members, key), members_df),
    )


def join_enrollment_risk(
    spark: SparkSession, data_dir: str, key: TokenKey = DEMO_KEY
) -> DataFrame:
    """Join safe enrollments to each member's risk score, as used in the risk report."""
    sources = read_sources(spark, data_dir)
    members_df = build_safe_table("members_safe", sources, key)
    return extracts.with_risk(
        build_safe_table("enrollment_safe", sources, key), members_df
    )


def _break_down_by_source(
    sources: RawSources,
    check: str,
    breakdown_fn: Callable[[DataFrame, tuple[str, ...]], DataFrame],
) -> DataFrame:
    """Run a check's breakdown on every applicable source and union the results."""
    return union_all(
        breakdown_fn(df, fields).select(
            F.lit(source_file(name)).alias("file_name"), "*"
        )
        for name, df in sources.by_name().items()
        if (fields := SOURCE_RULES[name].checked_fields(check))
    )


def _join_safe_claims(sources: RawSources, tokens: DataFrame) -> DataFrame:
    """Build safe claims with the token mapping's extra columns, using only one large join."""
    extra_cols = tuple(tokens.drop("member_id", "member_token").columns)
    claims_df = pharmacy_claims_safe(sources.pharmacy_claims, tokens, keep=extra_cols)
    return claims_df.select(*SAFE_CLAIM_COLUMNS, *extra_cols)
