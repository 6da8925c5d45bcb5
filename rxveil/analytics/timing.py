"""Claim timing analytics: reporting lag, outstanding spend and refill gaps."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rxveil.analytics.spend import claim_totals
from rxveil.functions.amounts import money_total, ratio
from rxveil.functions.months import month_label, month_number
from rxveil.privacy.safe_layer import (
    identified,
    get_distinct_member_ids,
    filter_parseable_claims,
    get_valid_claims,
)
from rxveil.schemas import MONEY_TOTAL
from rxveil.sources.scratch import checkpoint

# A service month is considered fully reported after this many months.
SETTLED_AFTER_MONTHS = 12
# A longer gap between two fills of the same drug class counts as a lapse in therapy.
LAPSE_THRESHOLD_DAYS = 60


def lag_triangle(claims: DataFrame, members: DataFrame) -> DataFrame:
    """Build the claims development triangle by service month and reporting lag in months."""
    month_window = Window.partitionBy("month")
    cumulative_window = month_window.orderBy("lag_months")
    completion = F.sum("claim_count").over(cumulative_window) / F.sum(
        "claim_count"
    ).over(month_window)
    return _aggregate_by_month_and_lag(claims, members).select(
        month_label("month").alias("claim_month"),
        "lag_months",
        "claim_count",
        "total_spend",
        F.sum("total_spend")
        .over(cumulative_window)
        .cast(MONEY_TOTAL)
        .alias("cumulative_spend"),
        completion.alias("completion"),
    )


def outstanding_spend(
    claims: DataFrame,
    members: DataFrame,
    settled_after_months: int = SETTLED_AFTER_MONTHS,
) -> DataFrame:
    """Estimate incurred but not reported (IBNR) spend for each recent service month.

    Each month uses the completion factor of the settled months at the same age, measured as of
    the latest received month. The estimate is null if there are no settled months.
    """
    triangle = checkpoint(_aggregate_by_month_and_lag(claims, members))
    lag = F.col("lag_months")
    spend = F.col("total_spend")
    elapsed = F.col("months_elapsed")
    as_of_month = triangle.agg(F.max(F.col("month") + lag)).scalar()
    triangle_with_age = triangle.withColumn(
        "months_elapsed", as_of_month - F.col("month")
    )
    cumulative_spend = money_total(F.when(lag <= elapsed, spend))
    completion_factors = (
        triangle_with_age.where(
            (elapsed >= settled_after_months) & (lag <= settled_after_months)
        )
        .withColumn(
            "months_elapsed", F.explode(F.lit(list(range(settled_after_months))))
        )
        .groupBy(elapsed)
        .agg(ratio(cumulative_spend, F.sum(spend)).alias("completion"))
    )
    outstanding = ratio("reported_spend", "completion") * (1 - F.col("completion"))
    return (
        triangle_with_age.where(elapsed.between(0, settled_after_months - 1))
        .groupBy(month_label("month").alias("claim_month"), elapsed)
        .agg(money_total(spend).alias("reported_spend"))
        .join(completion_factors, "months_elapsed", "left")
        .select("claim_month", elapsed, "reported_spend", "completion")
        .withColumn("outstanding_spend", outstanding)
    )


def refill_gaps(
    claims: DataFrame,
    members: DataFrame,
    lapse_threshold_days: int = LAPSE_THRESHOLD_DAYS,
) -> DataFrame:
    """Summarise the days between each member's paid fills, and therapy lapses, by drug class."""
    paid_claims = filter_parseable_claims(claims.where(F.col("claim_status") == "Paid"))
    therapy_keys = ["member_id", "drug_class"]
    previous_fill_date = F.lag("claim_date").over(
        Window.partitionBy(*therapy_keys).orderBy("claim_date")
    )
    return (
        paid_claims.select(*therapy_keys, "claim_date")
        .distinct()
        .withColumn("gap", F.datediff("claim_date", previous_fill_date))
        .groupBy(*therapy_keys)
        .agg(
            F.count("gap").alias("refills"),
            F.count_if(F.col("gap") > lapse_threshold_days).alias("lapses"),
            F.sum("gap").alias("days"),
        )
        .join(get_distinct_member_ids(identified(members)), "member_id")
        .groupBy("drug_class")
        .agg(
            F.count("*").alias("member_count"),
            F.count_if(F.col("lapses") > 0).alias("members_with_lapse"),
            F.sum("refills").alias("refill_count"),
            F.sum("lapses").alias("lapse_count"),
            ratio(F.sum("days"), F.sum("refills")).alias("avg_gap_days"),
        )
    )


def _aggregate_by_month_and_lag(claims: DataFrame, members: DataFrame) -> DataFrame:
    service_month = month_number("claim_date")
    return (
        get_valid_claims(claims, get_distinct_member_ids(members))
        .groupBy(
            service_month.alias("month"),
            (month_number("received_at") - service_month).alias("lag_months"),
        )
        .agg(*claim_totals())
    )
