"""Plan cost analysis: risk-adjusted spend and year-over-year spend drivers.

Both are based on member months. A member and their claims for a month are attributed to the plan
in effect on the first day of that month.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rxveil.analytics.coverage import monthly_plan_totals
from rxveil.functions.amounts import money_total, or_zero, ratio
from rxveil.functions.risk import risk_band
from rxveil.privacy.safe_layer import (
    deduplicate_members,
    get_distinct_member_ids,
    with_safe_attributes,
)
from rxveil.schemas import MONEY_TOTAL, PLAN_COLUMNS
from rxveil.sources.tables import RawSources

PEER_GROUP = ("age_group", "risk_band", "chronic_condition_flag")


def risk_adjusted_spend(sources: RawSources) -> DataFrame:
    """Compare each plan's actual and expected spend, using monthly peer means across all plans."""
    profiles = with_safe_attributes(deduplicate_members(sources.members))
    peers = profiles.withColumn("risk_band", risk_band("risk_score"))
    member_months, spend = monthly_plan_totals(
        sources, peers.select("member_id", *PEER_GROUP)
    )
    peer_window = Window.partitionBy("month", *PEER_GROUP)
    peer_mean = ratio(
        F.sum("total_spend").over(peer_window), F.sum("member_months").over(peer_window)
    )
    return (
        member_months.join(spend, ["month", *PLAN_COLUMNS, *PEER_GROUP], "left")
        .withColumn("expected", or_zero(peer_mean) * F.col("member_months"))
        .groupBy(*PLAN_COLUMNS)
        .agg(
            F.sum("member_months").alias("member_months"),
            money_total("total_spend").alias("total_spend"),
            F.sum("expected").alias("expected_spend"),
        )
        .withColumn("spend_ratio", ratio("total_spend", "expected_spend"))
    )


def spend_drivers(sources: RawSources, base_year: int, year: int) -> DataFrame:
    """Decompose the spend change per plan and drug class into three effects that sum to it exactly.

    The membership effect is the base spend scaled by the change in member months. The price effect
    is the cost of the claims in ``year`` above the base year's mean cost per claim. The residual
    is the utilization effect.
    """
    member_months, spend = monthly_plan_totals(
        sources, get_distinct_member_ids(sources.members), of_claim=["drug_class"]
    )
    calendar_year = F.expr("month div 12")

    def filter_years(df: DataFrame) -> DataFrame:
        return df.where(calendar_year.isin(base_year, year))

    def sum_for_year(col_name: str, target_year: int) -> Column:
        return or_zero(F.sum(F.when(calendar_year == target_year, F.col(col_name))))

    plan_membership = (
        filter_years(member_months)
        .groupBy(*PLAN_COLUMNS)
        .agg(
            sum_for_year("member_months", base_year).alias("base_member_months"),
            sum_for_year("member_months", year).alias("member_months"),
        )
    )
    drug_class_totals = (
        filter_years(spend)
        .groupBy(*PLAN_COLUMNS, "drug_class")
        .agg(
            sum_for_year("claim_count", base_year).alias("base_claims"),
            sum_for_year("total_spend", base_year)
            .cast(MONEY_TOTAL)
            .alias("base_spend"),
            sum_for_year("claim_count", year).alias("claim_count"),
            sum_for_year("total_spend", year).cast(MONEY_TOTAL).alias("total_spend"),
        )
    )
    base_cols = base_months, base_claims, base_spend = [
        F.col(name) for name in ("base_member_months", "base_claims", "base_spend")
    ]
    current_cols = current_months, current_claims, current_spend = [
        F.col(name) for name in ("member_months", "claim_count", "total_spend")
    ]
    has_base = base_claims > 0
    membership = _divide_rounded_to_cents(
        base_spend * (current_months - base_months), base_months
    )
    price = _divide_rounded_to_cents(
        current_spend * base_claims - base_spend * current_claims, base_claims
    )
    membership, price = (
        or_zero(F.when(has_base, effect)) for effect in (membership, price)
    )
    return drug_class_totals.join(plan_membership, list(PLAN_COLUMNS)).select(
        *PLAN_COLUMNS,
        "drug_class",
        *base_cols,
        *current_cols,
        membership.alias("membership_effect"),
        (current_spend - base_spend - membership - price)
        .cast(MONEY_TOTAL)
        .alias("use_effect"),
        price.alias("price_effect"),
    )


def _divide_rounded_to_cents(amount: Column, count: Column) -> Column:
    """Return ``amount / count`` rounded to cents, half away from zero.

    Uses integer arithmetic to avoid the double rounding of plain decimal division.
    """
    numerator = (F.abs(amount) * 200).cast("decimal(37)") + count
    divisor = 2 * count
    cents = ((numerator - numerator % divisor) / divisor).cast("decimal(28)")
    return (F.when(amount < 0, -cents).otherwise(cents) / 100).cast(MONEY_TOTAL)
