"""Approximate metrics from fixed-size sketches, where exact results would shuffle every claim."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rxveil.analytics.spend import ALL
from rxveil.functions.months import month_label, month_number
from rxveil.privacy.safe_layer import (
    identified,
    get_distinct_member_ids,
    get_valid_claims,
)
from rxveil.schemas import MONEY

# 2^14 HyperLogLog registers: at most 16 KB per sketch and a standard error of 0.8%.
HLL_REGISTER_BITS = 14
# A KLL sketch of this size has a rank error within 0.02% at 99% confidence.
KLL_SIZE = 16384
AMOUNT_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def build_member_sketches(claims: DataFrame, members: DataFrame) -> DataFrame:
    """Return the claim count and an HLL sketch of distinct members per month and drug class."""
    return (
        get_valid_claims(claims, get_distinct_member_ids(identified(members)))
        .groupBy(month_number("claim_date").alias("claim_month"), "drug_class")
        .agg(
            F.count("*").alias("claim_count"),
            F.hll_sketch_agg("member_id", HLL_REGISTER_BITS).alias("sketch"),
        )
        .withColumn("claim_month", month_label("claim_month"))
    )


def estimate_members(sketches: DataFrame) -> DataFrame:
    """Estimate distinct members at each level of the month and drug class cube.

    Sketches from multiple loads can be merged; a member present in several is counted once.
    """
    level = F.get(F.lit(["cell", "month", "class", "all"]), F.grouping_id().cast("int"))
    # An unmerged sketch's estimate depends on insertion order. Merging it with itself
    # makes the estimate depend only on the set of members.
    estimate = F.hll_sketch_estimate(F.hll_union("sketch", "sketch"))
    return (
        sketches.cube("claim_month", "drug_class")
        .agg(
            level.alias("level"),
            F.sum("claim_count").alias("claim_count"),
            F.hll_union_agg("sketch").alias("sketch"),
        )
        .withColumn("approx_members", estimate)
        .select("level", "claim_month", "drug_class", "claim_count", "approx_members")
        .fillna(ALL)
    )


def amount_quantiles(
    claims: DataFrame,
    members: DataFrame,
    quantiles: Mapping[str, float] = AMOUNT_QUANTILES,
) -> DataFrame:
    """Return the exact min and max and approximate quantiles of paid amounts per drug class.

    The sketch stores integer cents, so every estimate is an actual paid amount.
    """

    def get_quantile(rank: float) -> Column:
        cents = F.kll_sketch_get_quantile_bigint("sketch", F.lit(rank))
        return (cents.cast("decimal(20,0)") / 100).cast(MONEY)

    cents = (F.col("paid_amount") * 100).cast("long")
    return (
        get_valid_claims(claims, get_distinct_member_ids(members))
        .groupBy("drug_class")
        .agg(
            F.count("*").alias("claim_count"),
            F.min("paid_amount").alias("min_paid"),
            F.max("paid_amount").alias("max_paid"),
            F.kll_sketch_agg_bigint(cents, KLL_SIZE).alias("sketch"),
        )
        .select(
            "drug_class",
            "claim_count",
            "min_paid",
            *[get_quantile(rank).alias(name) for name, rank in quantiles.items()],
            "max_paid",
        )
    )
