"""Reports on member coverage, identity resolution and expected cost."""

from pyspark.sql import DataFrame, SparkSession

from rxveil.analytics import coverage, identity, plan_costs
from rxveil.functions.masking import TokenKey
from rxveil.insights.audit import history_events
from rxveil.models import members as models
from rxveil.plans.defaults import DEMO_KEY
from rxveil.privacy.safe_layer import build_safe_table
from rxveil.sources.tables import read_sources, read_table

DEMO_BASE_YEAR, DEMO_YEAR = 2024, 2025


def continuous_coverage_spans(
    spark: SparkSession, data_dir: str, key: TokenKey = DEMO_KEY
) -> DataFrame:
    """Return each member's continuous coverage spans and the gaps between them.

    Overlapping or adjacent enrollments are merged, regardless of plan or status.
    """
    enrollment_df = build_safe_table(
        "enrollment_safe", read_sources(spark, data_dir), key
    )
    return coverage.coverage_spans(enrollment_df)


def enrollment_churn_by_month(
    spark: SparkSession, data_dir: str, key: TokenKey = DEMO_KEY
) -> DataFrame:
    """Count new, returning and churned members per month."""
    return coverage.monthly_churn(
        build_safe_table("enrollment_safe", read_sources(spark, data_dir), key)
    )


def plan_switch_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the matrix of plan transitions between members' consecutive enrollments.

    Renewals count as transitions to the same plan, so the diagonal shows retention.
    """
    sources = read_sources(spark, data_dir)
    return coverage.plan_switches(sources.enrollment, sources.members)


def spend_by_covering_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate spend by the plan in effect on the fill date, plus spend outside any coverage.

    If enrollments overlap, the one with the latest start date applies.
    """
    return coverage.spend_by_covering_plan(read_sources(spark, data_dir))


def plan_spend_per_member_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each plan's pharmacy spend per covered member per month (PMPM).

    This makes plans of different sizes comparable. Members are attributed to their plan on the
    first day of the month.
    """
    return coverage.spend_per_member_month(read_sources(spark, data_dir))


def risk_adjusted_plan_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each plan's actual spend with its risk-adjusted expected spend.

    Expected spend is based on members of the same age, risk and condition across all plans.
    A ratio above 1 means the plan costs more than its member mix predicts.
    """
    return plan_costs.risk_adjusted_spend(read_sources(spark, data_dir))


def spend_change_drivers(
    spark: SparkSession,
    data_dir: str,
    base_year: int = DEMO_BASE_YEAR,
    year: int = DEMO_YEAR,
) -> DataFrame:
    """Decompose the spend change per plan and drug class into membership, utilisation and price.

    The three effects sum exactly to the total change.
    """
    return plan_costs.spend_drivers(read_sources(spark, data_dir), base_year, year)


def monthly_executive_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the executive KPIs for each month.

    Coverage comes from enrollment dates, and blocked requests from the audit log.
    """
    audit_log_df = history_events(read_table(spark, data_dir, "audit_history"))
    return coverage.monthly_kpis(read_sources(spark, data_dir), audit_log_df)


def link_member_identities(
    spark: SparkSession, data_dir: str, key: TokenKey = DEMO_KEY
) -> DataFrame:
    """Resolve member ids to individuals by transitively linking shared SSNs and emails.

    Values shared by more than ten members are treated as placeholders and ignored.
    """
    return identity.link_identities(read_table(spark, data_dir, "members"), key)


def similar_member_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely duplicate members: same location and age, with names at most one typo apart."""
    return identity.find_similar_members(read_table(spark, data_dir, "members"))


def impute_risk_scores(
    spark: SparkSession, data_dir: str, key: TokenKey = DEMO_KEY
) -> DataFrame:
    """Estimate each member's risk score from age, condition and claims.

    The safe table defaults invalid scores to 0, which biases averages downward. Imputation gives
    a better estimate.
    """
    sources = read_sources(spark, data_dir)
    return models.impute_risk_scores(sources.members, sources.pharmacy_claims, key)


def predict_high_cost_members(
    spark: SparkSession, data_dir: str, key: TokenKey = DEMO_KEY, year: int = DEMO_YEAR
) -> DataFrame:
    """Predict each member's probability of high spend in a year, using only prior data.

    High spend is 2,000 dollars or more. Every fifth member is held out as 'test'.
    """
    sources = read_sources(spark, data_dir)
    return models.predict_high_cost(sources.members, sources.pharmacy_claims, key, year)


def segment_members(
    spark: SparkSession, data_dir: str, key: TokenKey = DEMO_KEY
) -> DataFrame:
    """Cluster members into five segments by risk, claim frequency and spend."""
    sources = read_sources(spark, data_dir)
    return models.segment_members(sources.members, sources.pharmacy_claims, key)
