"""Pharmacy spend breakdowns by drug class, plan, state and member.

The functions take raw claims and members, and include only claims that qualify for the safe layer.
Window functions run only over aggregated data, so partition sizes are bounded by the number
of months or drug classes.
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rxveil.functions.amounts import money_total, or_zero, ratio
from rxveil.functions.months import month_label, month_number
from rxveil.functions.risk import risk_band
from rxveil.functions.text import is_blank
from rxveil.operators.joins import lookup_join
from rxveil.operators.ordering import exact_quantiles, number_rows
from rxveil.operators.relational import cube_within
from rxveil.privacy.safe_layer import (
    deduplicate_members,
    identified,
    get_distinct_member_ids,
    build_member_profiles,
    filter_parseable_claims,
    get_valid_claims,
)
from rxveil.schemas import MONEY_TOTAL, PLAN_COLUMNS
from rxveil.sources.scratch import checkpoint, stage_as_parquet

# Placeholder for a rolled-up dimension in a subtotal row.
ALL = "*"
QUARTILES = {"q1": Fraction(1, 4), "q3": Fraction(3, 4)}


def claim_totals() -> list[Column]:
    """Return the ``claim_count`` and ``total_spend`` aggregate expressions for typed claims."""
    return [
        F.count("*").alias("claim_count"),
        money_total("paid_amount").alias("total_spend"),
    ]


def with_member_spend(members: DataFrame, claims: DataFrame) -> DataFrame:
    """Add ``claim_count`` and ``total_spend`` (0 if no claims). Expects one row per member id."""
    totals = filter_parseable_claims(claims).groupBy("member_id").agg(*claim_totals())
    return members.join(totals, "member_id", "left").withColumns(
        {name: or_zero(name) for name in ("claim_count", "total_spend")}
    )


def drug_class_trend(claims: DataFrame, members: DataFrame) -> DataFrame:
    """Compute monthly spend per drug class, with trailing 3-month spend and MoM and YoY growth."""
    class_window = Window.partitionBy("drug_class").orderBy("month")

    def sum_spend_between(start_offset: int, end_offset: int) -> Column:
        return (
            F.sum("total_spend")
            .over(class_window.rangeBetween(start_offset, end_offset))
            .cast(MONEY_TOTAL)
        )

    def compute_growth(months: int) -> Column:
        prior_spend = sum_spend_between(-months, -months)
        return ratio(F.col("total_spend") - prior_spend, prior_spend)

    return (
        get_valid_claims(claims, get_distinct_member_ids(members))
        .groupBy("drug_class", month_number("claim_date").alias("month"))
        .agg(*claim_totals())
        .select(
            "drug_class",
            month_label("month").alias("claim_month"),
            "claim_count",
            "total_spend",
            sum_spend_between(-2, 0).alias("trailing_3m_spend"),
            compute_growth(1).alias("month_growth"),
            compute_growth(12).alias("year_growth"),
        )
    )


def spend_cube(claims: DataFrame, members: DataFrame) -> DataFrame:
    """Cube claim counts, distinct members and spend by state, age group, drug class and month.

    Each member has one state and one age group, so distinct counts are additive across both.
    Claims are therefore expanded only for the 4 grouping sets of class and month instead of all
    16, and the other two dimensions are rolled up from the aggregated result.
    """
    member_dims = ["state", "age_group"]
    claim_dims = ["drug_class", "month"]
    claims_with_month = filter_parseable_claims(claims).withColumn(
        "month", month_number("claim_date")
    )
    demographics = deduplicate_members(members).withColumn(
        "member_count", (~is_blank("member_id")).cast("int")
    )
    agg_exprs = [
        F.sum("claim_count").alias("claim_count"),
        F.sum("member_count").alias("member_count"),
        money_total("total_spend").alias("total_spend"),
    ]
    partial_cube = (
        cube_within(claims_with_month, ["member_id"], claim_dims)
        .agg(*claim_totals())
        .join(demographics, "member_id")
        .groupBy(*member_dims, *claim_dims)
        .agg(*agg_exprs)
    )
    cube = cube_within(partial_cube, claim_dims, member_dims).agg(*agg_exprs)
    dimension_bits = zip(member_dims + claim_dims, (8, 4, 2, 1))
    grouping_id = sum(F.isnull(name).cast("int") * bit for name, bit in dimension_bits)
    return cube.select(
        grouping_id.alias("rolled_up"),
        "state",
        "age_group",
        "drug_class",
        month_label("month").alias("claim_month"),
        "claim_count",
        "member_count",
        "total_spend",
    ).fillna(ALL)


def top_drug_classes(
    claims: DataFrame, member_plans: DataFrame, top_n: int = 3
) -> DataFrame:
    """Return each plan's top drug classes by spend. ``member_plans`` has one plan per member id."""
    plan_window = Window.partitionBy(*PLAN_COLUMNS)
    rank_window = plan_window.orderBy(F.desc("total_spend"), "drug_class")
    return (
        get_valid_claims(claims, member_plans.select("member_id", *PLAN_COLUMNS))
        .groupBy(*PLAN_COLUMNS, "drug_class")
        .agg(*claim_totals())
        .select(
            *PLAN_COLUMNS,
            F.row_number().over(rank_window).alias("position"),
            "drug_class",
            "claim_count",
            "total_spend",
            ratio("total_spend", F.sum("total_spend").over(plan_window)).alias(
                "spend_share"
            ),
        )
        .where(F.col("position") <= top_n)
    )


def spend_concentration(claims: DataFrame, members: DataFrame) -> DataFrame:
    """Compute the cumulative spend of the top 1 to 100 percent of members, ranked by spend."""
    member_spend = with_member_spend(
        get_distinct_member_ids(identified(members)), claims
    ).drop("claim_count")
    ranked, member_count = number_rows(
        member_spend, [F.desc("total_spend"), "member_id"]
    )
    # The smallest top percentage that includes this member.
    percentile = F.expr(f"(position - 1) * 100 div {max(member_count, 1)} + 1")
    percentile_totals = ranked.groupBy(percentile.alias("entry")).agg(
        F.count("*").alias("members"),
        money_total("total_spend").alias("spend"),
        F.min("total_spend").alias("lowest"),
    )

    def when_in_top_percent(name: str) -> Column:
        return F.when(F.col("entry") <= F.col("top_percent"), F.col(name))

    return (
        percentile_totals.withColumn(
            "top_percent", F.explode(F.sequence(F.lit(1), F.lit(100)))
        )
        .groupBy("top_percent")
        .agg(
            F.sum(when_in_top_percent("members")).alias("member_count"),
            money_total(when_in_top_percent("spend")).alias("total_spend"),
            F.min(when_in_top_percent("lowest")).alias("lowest_spend"),
            ratio(F.sum(when_in_top_percent("spend")), F.sum("spend")).alias(
                "spend_share"
            ),
        )
    )


def risk_band_spend(claims: DataFrame, members: DataFrame) -> DataFrame:
    """Summarise member spend by risk band (tenths of the score) and chronic condition flag."""
    group_cols = ["risk_band", "chronic_condition_flag"]
    member_spend = checkpoint(
        with_member_spend(build_member_profiles(members), claims)
        .withColumn("risk_band", risk_band("risk_score"))
        .select(*group_cols, "claim_count", "total_spend")
    )
    medians = exact_quantiles(
        member_spend, group_cols, "total_spend", {"median_spend": Fraction(1, 2)}
    )
    return (
        member_spend.groupBy(*group_cols)
        .agg(
            F.count("*").alias("member_count"),
            F.count_if(F.col("claim_count") > 0).alias("members_with_claims"),
            money_total("total_spend").alias("total_spend"),
        )
        .withColumn("avg_spend", ratio("total_spend", "member_count"))
        .join(medians, group_cols)
    )


def amount_outliers(
    claims: DataFrame, members: DataFrame, iqr_multiplier: int = 3
) -> DataFrame:
    """Return paid claims whose amount exceeds ``Q3 + iqr_multiplier * IQR`` for the drug class."""
    paid_claims = get_valid_claims(
        claims.where(F.col("claim_status") == "Paid"), get_distinct_member_ids(members)
    )
    paid_claims = stage_as_parquet(
        paid_claims.select("row_no", "claim_id", "drug_class", "paid_amount"), "paid"
    )
    quartiles = exact_quantiles(paid_claims, ["drug_class"], "paid_amount", QUARTILES)
    upper_fence = (F.col("q3") + (F.col("q3") - F.col("q1")) * iqr_multiplier).cast(
        MONEY_TOTAL
    )
    # Materialize the fences so Spark has size statistics and can broadcast them.
    fences = stage_as_parquet(
        quartiles.select("drug_class", upper_fence.alias("upper_fence")), "fences"
    )
    outliers = lookup_join(paid_claims, fences, "drug_class").where(
        "paid_amount > upper_fence"
    )
    return outliers.select(*paid_claims.columns, "upper_fence")
