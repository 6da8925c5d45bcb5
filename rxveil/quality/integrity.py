"""Cross-row integrity checks: orphan ids, conflicting records and duplicate payments."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxveil.analytics.coverage import enrollment_intervals
from rxveil.functions.masking import TokenKey, tokenize_id
from rxveil.functions.months import month_bucket
from rxveil.functions.text import is_blank, labels_where
from rxveil.operators.intervals import find_overlapping_intervals
from rxveil.operators.joins import lookup_join
from rxveil.operators.relational import union_all, anti_join_aggregated
from rxveil.privacy.safe_layer import (
    build_token_mapping,
    identified,
    get_distinct_member_ids,
    filter_parseable_claims,
    get_valid_claims,
    get_valid_enrollment,
)
from rxveil.schemas import MEMBER_FIELDS, MONEY_TOTAL
from rxveil.sources.scratch import stage_as_parquet
from rxveil.sources.tables import RawSources


def find_orphan_ids(sources: RawSources) -> DataFrame:
    """Return unmatched member ids, suggesting a match where only case or padding differs."""
    references = union_all(
        df.select("member_id", F.lit(is_claim).alias("is_claim"))
        for df, is_claim in (
            (sources.enrollment, False),
            (sources.pharmacy_claims, True),
        )
    )
    normalized_id = F.upper(F.trim("member_id"))
    suggested_ids = (
        identified(sources.members)
        .groupBy(normalized_id.alias("spelling"))
        .agg(F.min_by("member_id", "row_no").alias("suggested_member_id"))
    )
    reference_counts = references.groupBy("member_id").agg(
        F.count_if(~F.col("is_claim")).alias("enrollment_rows"),
        F.count_if("is_claim").alias("claim_rows"),
    )
    return (
        anti_join_aggregated(reference_counts, sources.members, "member_id")
        .withColumn("spelling", normalized_id)
        .join(suggested_ids, "spelling", "left")
        .select("member_id", "enrollment_rows", "claim_rows", "suggested_member_id")
    )


def find_conflicting_records(members: DataFrame, token_key: TokenKey) -> DataFrame:
    """Return members with conflicting records and the differing columns that deduplication hides."""
    attribute_columns = sorted(name for name in MEMBER_FIELDS if name != "member_id")
    versions = (
        identified(members)
        .groupBy(*MEMBER_FIELDS)
        .agg(F.min("row_no").alias("row_no"), F.count("*").alias("copies"))
    )
    return (
        versions.groupBy("member_id")
        .agg(
            F.min("row_no").alias("kept_row_no"),
            tokenize_id("member_id", token_key).alias("member_token"),
            F.sum("copies").alias("row_count"),
            F.count("*").alias("version_count"),
            labels_where({c: F.min(c) != F.max(c) for c in attribute_columns}).alias(
                "differing_columns"
            ),
        )
        .where("version_count > 1")
        .drop("member_id")
    )


def find_enrollment_date_conflicts(
    enrollment: DataFrame, members: DataFrame, token_key: TokenKey, as_of: date
) -> DataFrame:
    """Return one row per enrollment and type of date conflict."""
    valid_enrollment = get_valid_enrollment(
        enrollment, build_token_mapping(identified(members), token_key)
    )
    end_date = F.col("termination_date")
    status = F.col("status")
    problems = labels_where(
        {
            "ends_before_start": end_date < F.col("effective_date"),
            "active_but_ended": (status == "Active") & (end_date < F.lit(as_of)),
            "terminated_without_end": (status == "Terminated") & end_date.isNull(),
        }
    )
    row_conflicts = valid_enrollment.select(
        "row_no", F.explode(problems).alias("problem"), "member_token"
    )
    overlaps = find_overlapping_intervals(
        enrollment_intervals(valid_enrollment), "member_id", "row_no"
    )
    return row_conflicts.union(
        overlaps.select("row_no", F.lit("overlap"), "member_token")
    )


def find_double_billed_fills(
    claims: DataFrame, members: DataFrame, token_key: TokenKey
) -> DataFrame:
    """Return fills paid under multiple claim ids, excluding reversed claims."""
    claims_with_id = claims.where(~is_blank("claim_id"))
    reversed_ids = (
        claims_with_id.where(F.col("claim_status") == "Reversed")
        .select("claim_id")
        .distinct()
    )
    paid_claims = identified(claims_with_id.where(F.col("claim_status") == "Paid"))
    unreversed_claims = filter_parseable_claims(
        lookup_join(paid_claims, reversed_ids, "claim_id", "left_anti")
    )
    fill_keys = [
        "member_id",
        "pharmacy_name",
        "drug_class",
        "claim_date",
        "paid_amount",
    ]
    payments = stage_as_parquet(
        unreversed_claims.where("paid_amount > 0").select(
            *fill_keys, "claim_id", "row_no"
        ),
        "paid",
    )
    duplicate_keys = (
        payments.groupBy(*fill_keys)
        .agg((F.min("claim_id") != F.max("claim_id")).alias("doubled"))
        .where("doubled")
    )
    duplicate_fills = (
        lookup_join(
            payments,
            stage_as_parquet(duplicate_keys, "doubled"),
            fill_keys,
            "left_semi",
        )
        .groupBy(*fill_keys)
        .agg(
            F.min("row_no").alias("first_row_no"),
            F.collect_set("claim_id").alias("claim_ids"),
        )
    )
    excess_paid = F.col("paid_amount") * (F.size("claim_ids") - 1)
    return duplicate_fills.join(get_distinct_member_ids(members), "member_id").select(
        "first_row_no",
        tokenize_id("member_id", token_key).alias("member_token"),
        month_bucket("claim_date").alias("claim_month"),
        "paid_amount",
        F.sort_array("claim_ids").alias("claim_ids"),
        excess_paid.cast(MONEY_TOTAL).alias("excess_paid"),
    )


def unmatched_reversals(
    claims: DataFrame, members: DataFrame, token_key: TokenKey
) -> DataFrame:
    """Return reversals with no payment matching on claim id, member and absolute amount."""
    status = F.col("claim_status")
    transactions = claims.where(~is_blank("claim_id") & status.isin("Paid", "Reversed"))
    transaction_groups = stage_as_parquet(
        get_valid_claims(transactions, get_distinct_member_ids(members))
        .groupBy("claim_id", "member_id", F.abs("paid_amount").alias("reversed_amount"))
        .agg(
            F.min("row_no").alias("first_row_no"),
            F.count("*").alias("reversal_rows"),
            F.bool_or(status == "Paid").alias("paid"),
        ),
        "movements",
    )
    unmatched = transaction_groups.where("NOT paid").drop("paid")
    paid_ids = transaction_groups.where("paid").select("claim_id", "paid").distinct()
    return lookup_join(
        unmatched, paid_ids, "claim_id", "left", spread="first_row_no"
    ).select(
        "first_row_no",
        "claim_id",
        tokenize_id("member_id", token_key).alias("member_token"),
        "reversed_amount",
        "reversal_rows",
        F.when(F.col("paid"), "differs_from_payment")
        .otherwise("never_paid")
        .alias("problem"),
    )
