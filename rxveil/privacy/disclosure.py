"""Disclosure risk checks for the safe layer, with generalization and small-cell suppression."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rxveil.analytics.spend import ALL, claim_totals
from rxveil.functions.amounts import money_total, ratio
from rxveil.functions.identifiers import contains_identifier
from rxveil.functions.masking import TokenKey, salted_digest
from rxveil.functions.risk import high_risk_flag
from rxveil.operators.relational import sum_by
from rxveil.privacy.safe_layer import (
    identified,
    get_distinct_member_ids,
    build_member_profiles,
    filter_parseable_claims,
)
from rxveil.quality.profiling import aggregate_source_columns
from rxveil.schemas import SOURCE_FIELDS
from rxveil.sources.tables import RawSources, with_zero_rows

# Minimum number of members in a released group (the k-anonymity threshold).
MIN_GROUP_SIZE = 11
TOKEN_LENGTHS = (4, 6, 8, 12, 16, 64)
SCANNED_IDENTIFIER_TYPES = ("ssn", "phone", "email")
# Source columns that are copied to a safe table unchanged.
PASSTHROUGH_COLUMNS = (
    "age_group",
    "county",
    "state",
    "enrollment_id",
    "plan_id",
    "plan_name",
    "plan_type",
    "status",
    "claim_id",
    "drug_class",
    "claim_status",
)
# These are generalized in order from last to first.
QUASI_IDENTIFIERS = ("age_group", "state", "county")


def scan_for_identifiers(
    sources: RawSources, columns: Sequence[str] | None = None
) -> DataFrame:
    """Count cells containing an SSN, phone or email per source column, and flag leak risks."""

    def count_matches(id_type: str, column: Column) -> Column:
        return F.count_if(contains_identifier(column, id_type))

    measures = {
        f"{id_type}_cells": partial(count_matches, id_type)
        for id_type in SCANNED_IDENTIFIER_TYPES
    }
    has_leak_risk = (F.greatest(*measures) > 0) & F.col("column_name").isin(
        *PASSTHROUGH_COLUMNS
    )
    fields = {
        source: [name for name in names if columns is None or name in columns]
        for source, names in SOURCE_FIELDS.items()
    }
    return aggregate_source_columns(sources, fields, **measures).withColumn(
        "leak_risk", has_leak_risk
    )


def count_token_collisions(
    members: DataFrame, key: TokenKey, lengths: Sequence[int] = TOKEN_LENGTHS
) -> DataFrame:
    """Count the members who would share a token at each token length."""
    member_count = F.col("count")
    token_counts = (
        get_distinct_member_ids(identified(members))
        .select(salted_digest("member_id", key).alias("digest"))
        .withColumn("token_length", F.explode(F.lit(list(lengths))))
        .groupBy("token_length", F.left("digest", "token_length"))
        .count()
        .select(
            "token_length",
            member_count.alias("member_count"),
            F.lit(1).cast("long").alias("token_count"),
            F.when(member_count > 1, member_count)
            .otherwise(0)
            .alias("colliding_members"),
            F.expr("count * (count - 1) div 2").alias("colliding_pairs"),
        )
    )
    return sum_by(with_zero_rows(token_counts, zip(lengths)), ["token_length"])


def reidentification_risk(members: DataFrame, k: int = MIN_GROUP_SIZE) -> DataFrame:
    """Flag age band and location groups with under ``k`` members or a uniform condition flag."""
    member_count = F.count("*")
    chronic_count = F.count_if("chronic_condition_flag")
    return (
        build_member_profiles(members)
        .groupBy("age_group", "county", "state")
        .agg(
            member_count.alias("member_count"),
            chronic_count.alias("chronic_members"),
            (member_count < k).alias("too_small"),
            ((chronic_count == 0) | (chronic_count == member_count)).alias(
                "discloses_condition"
            ),
        )
    )


def generalize_groups(members: DataFrame, k: int = MIN_GROUP_SIZE) -> DataFrame:
    """Return risk metrics for groups of at least ``k`` members, generalized only as needed.

    Undersized groups are merged by generalizing one more quasi-identifier at each ``level``.
    Members are scanned once; each later level re-aggregates the previous level's groups.
    """
    groups = (
        build_member_profiles(members)
        .groupBy(F.lit(0).alias("level"), *QUASI_IDENTIFIERS)
        .agg(
            F.count("*").alias("member_count"),
            F.count_if(high_risk_flag("risk_score")).alias("high_risk_members"),
            F.sum("risk_score").alias("risk"),
        )
    )
    is_too_small = F.col("member_count") < k
    for level, column in enumerate(reversed(QUASI_IDENTIFIERS), start=1):
        generalized_columns = {
            "level": F.when(is_too_small, level).otherwise(F.col("level")),
            column: F.when(is_too_small, ALL).otherwise(F.col(column)),
        }
        groups = sum_by(
            groups.withColumns(generalized_columns), ["level", *QUASI_IDENTIFIERS]
        )
    released_groups = groups.where(~is_too_small)
    return released_groups.withColumn(
        "avg_risk_score", ratio("risk", "member_count")
    ).drop("risk")


def suppressed_county_spend(
    claims: DataFrame, members: DataFrame, k: int = MIN_GROUP_SIZE
) -> DataFrame:
    """Aggregate spend by county and drug class, nulling metrics for cells under ``k`` members."""
    meets_min_size = F.count("*") >= k
    return (
        filter_parseable_claims(claims)
        .groupBy("member_id", "drug_class")
        .agg(*claim_totals())
        .join(build_member_profiles(members), "member_id")
        .groupBy("state", "county", "drug_class")
        .agg(
            (~meets_min_size).alias("suppressed"),
            F.when(meets_min_size, F.count("*")).alias("member_count"),
            F.when(meets_min_size, F.sum("claim_count")).alias("claim_count"),
            F.when(meets_min_size, money_total("total_spend")).alias("total_spend"),
        )
    )
