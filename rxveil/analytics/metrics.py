"""The six published metric tables, computed from the safe layer.

Rejected, reversed and duplicate claims count as spend. Null tokens match each other, so all
rows with a blank member id are attributed to one member. Safe claims and enrollments are
pre-aggregated by token, so a pooled account reduces to a single row and does not skew the joins.
"""

from collections.abc import Callable
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rxveil.functions.amounts import money_total, or_zero, ratio
from rxveil.functions.risk import high_risk_flag
from rxveil.functions.text import or_empty
from rxveil.operators.relational import (
    dedup_keep_first,
    cross_join_single_rows,
    sort_metric,
)
from rxveil.privacy.safe_layer import SafeLayer
from rxveil.quality.checks import sum_quality_issues
from rxveil.schemas import METRIC_SCHEMAS, PLAN_COLUMNS

MEMBER_KEY = "member_key"
# When safe claims are pre-aggregated, this column holds the number of claims per row.
CLAIM_ROWS = "claim_rows"


class GovernanceMetrics(NamedTuple):
    """The two KPI values that are not derived from the payer sources."""

    blocked_query_count: int
    compliance_score: int


# Hard-coded defaults; ``rxveil.privacy.compliance`` computes the actual values.
DEFAULT_GOVERNANCE_METRICS = GovernanceMetrics(
    blocked_query_count=0, compliance_score=91
)


def is_active() -> Column:
    """Check whether an enrollment's status is exactly 'Active', regardless of its dates."""
    return F.col("status") == "Active"


def filter_active(enrollment: DataFrame) -> DataFrame:
    """Keep only active enrollments."""
    return enrollment.where(is_active())


def row_count(df: DataFrame) -> Column:
    """Return an aggregate that counts rows, or the underlying claims if pre-aggregated."""
    return or_zero(F.sum(CLAIM_ROWS)) if CLAIM_ROWS in df.columns else F.count("*")


def mean_risk(score_sum: Column, member_count: Column) -> Column:
    """Return the mean risk score, rounded half to even to three decimal places."""
    return F.bround(
        F.try_divide(score_sum.cast("decimal(28, 6)"), member_count), 3
    ).cast("double")


def with_member_key(df: DataFrame) -> DataFrame:
    """Add the ``member_key`` join key: the token, with nulls replaced by '' so that they match.

    Unlike a null-safe join, a join on this key reuses the partitioning of an aggregate on it.
    """
    return df.withColumn(MEMBER_KEY, or_empty("member_token"))


def first_plans(enrollment_safe: DataFrame) -> DataFrame:
    """Return each member key's first plan in source order, ignoring enrollment status and dates."""
    plans = with_member_key(enrollment_safe).select(MEMBER_KEY, *PLAN_COLUMNS, "row_no")
    return dedup_keep_first(plans, [MEMBER_KEY]).drop("row_no")


def plan_per_member(
    tokens: DataFrame, enrollment_safe: DataFrame, how: str = "inner"
) -> DataFrame:
    """Return ``first_plans`` keyed by member id, so raw claims need only one join to get a plan."""
    return (
        with_member_key(tokens)
        .join(first_plans(enrollment_safe), MEMBER_KEY, how)
        .drop(MEMBER_KEY)
    )


def aggregate_claims_by_token(claims_safe: DataFrame) -> DataFrame:
    """Pre-aggregate claims to one row per token for the member-level metrics."""
    return _aggregate_claims_by(claims_safe, "member_token")


def aggregate_claims_by_month(claims_safe: DataFrame) -> DataFrame:
    """Pre-aggregate claims to one row per month for the trend and the KPI row."""
    return _aggregate_claims_by(claims_safe, "claim_month")


def spend_per_member(claims_safe: DataFrame) -> DataFrame:
    """Return the exact ``spend`` and number of ``claims`` per member key."""
    return (
        with_member_key(claims_safe)
        .groupBy(MEMBER_KEY)
        .agg(
            F.sum("paid_amount").alias("spend"), row_count(claims_safe).alias("claims")
        )
    )


def active_members_by_plan(enrollment_safe: DataFrame) -> DataFrame:
    """Distinct active members per plan, largest first."""
    counts = (
        filter_active(enrollment_safe)
        .groupBy(*PLAN_COLUMNS)
        .agg(F.count_distinct("member_token").alias("active_members"))
    )
    return sort_metric(counts, "active_members", ties=PLAN_COLUMNS)


def pbm_spend_by_plan(claims_safe: DataFrame, enrollment_safe: DataFrame) -> DataFrame:
    """Sum spend and claim counts by first plan, highest spend first. Omits unenrolled members."""
    totals = (
        spend_per_member(claims_safe)
        .join(first_plans(enrollment_safe), MEMBER_KEY)
        .groupBy(*PLAN_COLUMNS)
        .agg(
            F.sum("spend").cast("double").alias("total_pbm_spend"),
            F.sum("claims").alias("claim_count"),
        )
    )
    return sort_metric(totals, "total_pbm_spend", ties=PLAN_COLUMNS)


def rx_spend_by_age_group(claims_safe: DataFrame, members_safe: DataFrame) -> DataFrame:
    """Return mean spend per claim, total spend and claim count per age band, sorted by band."""
    return (
        spend_per_member(claims_safe)
        .join(with_member_key(members_safe), MEMBER_KEY)
        .groupBy("age_group")
        .agg(
            ratio(F.sum("spend"), F.sum("claims")).alias("avg_rx_spend"),
            F.sum("spend").cast("double").alias("total_rx_spend"),
            F.sum("claims").alias("claim_count"),
        )
        .orderBy("age_group")
    )


def claims_trend_by_month(claims_safe: DataFrame) -> DataFrame:
    """Return spend and claim count per service month, oldest first. Empty months are omitted."""
    return (
        claims_safe.groupBy("claim_month")
        .agg(
            F.sum("paid_amount").cast("double").alias("total_pbm_spend"),
            row_count(claims_safe).alias("claim_count"),
        )
        .orderBy("claim_month")
    )


def high_risk_members_by_plan(
    enrollment_safe: DataFrame, members_safe: DataFrame
) -> DataFrame:
    """Return the high-risk count and overall mean risk score per plan name.

    Both are computed over enrollment rows, not distinct members.
    """
    enrollment_count = F.col("count")
    score = F.col("risk_score")
    risk_by_plan = (
        with_member_key(enrollment_safe)
        .groupBy(MEMBER_KEY, "plan_name")
        .count()
        .join(with_member_key(members_safe), MEMBER_KEY)
        .groupBy("plan_name")
        .agg(
            or_zero(F.sum(F.when(high_risk_flag(score), enrollment_count))).alias(
                "high_risk_members"
            ),
            ratio(F.sum(score * enrollment_count), F.sum(enrollment_count)).alias(
                "avg_risk_score"
            ),
        )
    )
    return sort_metric(risk_by_plan, "high_risk_members", ties=["plan_name"])


def executive_metrics(
    safe: SafeLayer,
    quality: DataFrame,
    run_time: datetime,
    governance: GovernanceMetrics = DEFAULT_GOVERNANCE_METRICS,
) -> DataFrame:
    """Build the single-row KPI summary. Values are all-time; ``month`` is only a label."""
    kpis = _kpi_row(
        [*_safe_totals(safe), sum_quality_issues(quality)], run_time, governance
    )
    return kpis.select(*METRIC_SCHEMAS["executive_metrics"].names)


def safe_layer_kpis(
    safe: SafeLayer,
    run_time: datetime,
    governance: GovernanceMetrics = DEFAULT_GOVERNANCE_METRICS,
) -> DataFrame:
    """Return the ``executive_metrics`` columns that do not require access to raw data."""
    return _kpi_row(_safe_totals(safe), run_time, governance)


# Maps each grouped metric to the function that computes it from the safe layer.
GROUPED_METRICS: dict[str, Callable[[SafeLayer], DataFrame]] = {
    "active_members_by_plan": lambda safe: active_members_by_plan(safe.enrollment_safe),
    "pbm_spend_by_plan": lambda safe: pbm_spend_by_plan(
        safe.pharmacy_claims_safe, safe.enrollment_safe
    ),
    "rx_spend_by_age_group": lambda safe: rx_spend_by_age_group(
        safe.pharmacy_claims_safe, safe.members_safe
    ),
    "claims_trend_by_month": lambda safe: claims_trend_by_month(
        safe.pharmacy_claims_safe
    ),
    "high_risk_members_by_plan": lambda safe: high_risk_members_by_plan(
        safe.enrollment_safe, safe.members_safe
    ),
}


def all_metrics(
    safe: SafeLayer, quality: DataFrame, run_time: datetime
) -> dict[str, DataFrame]:
    """Return the six metric tables, keyed by name."""
    grouped = {name: metric_fn(safe) for name, metric_fn in GROUPED_METRICS.items()}
    return grouped | {"executive_metrics": executive_metrics(safe, quality, run_time)}


def with_governance_metrics(
    totals: DataFrame, run_time: datetime, governance: GovernanceMetrics
) -> DataFrame:
    """Add governance metrics to a KPI row. With no claims, ``month`` defaults to the run month."""
    governance_cols = {
        name: F.lit(value).cast("long") for name, value in governance._asdict().items()
    }
    month = F.coalesce("month", F.lit(f"{run_time:%Y-%m}"))
    return totals.withColumns({"month": month, **governance_cols})


def _aggregate_claims_by(claims_safe: DataFrame, group_col: str) -> DataFrame:
    spend = money_total("paid_amount")
    claim_count = row_count(claims_safe)
    return claims_safe.groupBy(group_col).agg(
        spend.alias("paid_amount"), claim_count.alias(CLAIM_ROWS)
    )


def _kpi_row(
    totals: list[DataFrame], run_time: datetime, governance: GovernanceMetrics
) -> DataFrame:
    return with_governance_metrics(cross_join_single_rows(totals), run_time, governance)


def _safe_totals(safe: SafeLayer) -> list[DataFrame]:
    claims = safe.pharmacy_claims_safe
    return [
        safe.members_safe.agg(
            F.count_distinct("member_token").alias("total_members"),
            mean_risk(F.sum("risk_score"), F.count("*")).alias("avg_risk_score"),
            F.count_if(high_risk_flag("risk_score")).alias("high_risk_members"),
        ),
        filter_active(safe.enrollment_safe).agg(
            F.count_distinct("member_token").alias("active_members")
        ),
        claims.groupBy("claim_month")
        .agg(F.sum("paid_amount").alias("spend"), row_count(claims).alias("claims"))
        .agg(
            F.max("claim_month").alias("month"),
            money_total("spend").cast("double").alias("total_pbm_spend"),
            or_zero(F.sum("claims")).alias("claims_count"),
        ),
    ]
