"""Report and reconcile rows rejected by the safe layer, so that none is dropped silently."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rxveil.analytics.metrics import plan_per_member
from rxveil.functions.amounts import money_total, ratio
from rxveil.functions.masking import TokenKey
from rxveil.functions.parsing import coerce_number, parse_declared_date
from rxveil.functions.text import labels_where
from rxveil.operators.joins import keys_fit_broadcast, lookup_join
from rxveil.operators.sieve import prefilter_by_keys, find_unknown_keys
from rxveil.privacy.safe_layer import (
    enrollment_safe,
    build_token_mapping,
    get_distinct_member_ids,
    cast_claim_columns,
)
from rxveil.sources.tables import RawSources, with_zero_rows

# Reconciliation outcomes for a claim, in evaluation order.
CLAIM_STAGES = (
    "unmatched_member",
    "bad_date",
    "bad_amount",
    "no_enrollment",
    "reported",
)
# A day is anomalous if its reject count is more than ANOMALY_DEVIATIONS standard deviations
# above the count predicted by the reject rate of the preceding BASELINE_DAYS days.
BASELINE_DAYS, ANOMALY_DEVIATIONS = 28, 5


def get_rejected_rows(sources: RawSources) -> RawSources:
    """Return the raw rows excluded from the safe tables, each with all its reject ``reasons``."""
    known = get_distinct_member_ids(sources.members)
    return RawSources(
        get_rejected_members(sources.members),
        get_rejected_enrollment(sources.enrollment, known),
        get_rejected_claims(sources.pharmacy_claims, known),
    )


def get_rejected_members(members: DataFrame) -> DataFrame:
    """Return duplicate member records: all but the first for each member id."""
    first_rows = (
        members.groupBy("member_id")
        .agg(F.min("row_no").alias("row_no"))
        .select("row_no")
    )
    duplicates = members.join(first_rows, "row_no", "left_anti")
    return duplicates.withColumn("reasons", F.lit(["repeated_member_id"]))


def get_rejected_enrollment(enrollment: DataFrame, known: DataFrame) -> DataFrame:
    """Return enrollments with a member id not in ``known`` or an invalid effective date."""
    effective_date = parse_declared_date(enrollment, "effective_date")
    return _filter_rejected_rows(enrollment, known, bad_date=effective_date.isNull())


def get_rejected_claims(claims: DataFrame, known: DataFrame) -> DataFrame:
    """Return claims with a member id not in ``known`` or an invalid date or amount."""
    return _filter_rejected_rows(
        claims,
        known,
        bad_date=parse_declared_date(claims, "claim_date").isNull(),
        bad_amount=coerce_number("paid_amount").isNull(),
    )


def _with_known_member_flag(df: DataFrame, known: DataFrame) -> DataFrame:
    """Add ``_known``, which is null for orphan rows. Only candidate orphans are shuffled."""
    known_flags = known.withColumn("_known", F.lit(True))
    if keys_fit_broadcast(known_flags):
        return df.join(known_flags, "member_id", "left")
    orphan_ids = find_unknown_keys(df, known, "member_id")
    matched, candidates = prefilter_by_keys(df, orphan_ids, "member_id")
    joined = lookup_join(
        candidates, orphan_ids.withColumn("_orphan", F.lit(True)), "member_id", "left"
    )
    is_known = F.isnotnull("member_id") & F.isnull("_orphan")
    flagged_candidates = joined.withColumn("_known", F.when(is_known, True)).drop(
        "_orphan"
    )
    return matched.withColumn("_known", F.lit(True)).unionByName(flagged_candidates)


def _filter_rejected_rows(
    df: DataFrame, known: DataFrame, **reject_conditions: Column
) -> DataFrame:
    flagged = _with_known_member_flag(df, known)
    reject_conditions = {"unmatched_member_id": F.isnull("_known"), **reject_conditions}
    return flagged.where(F.greatest(*reject_conditions.values())).select(
        *df.columns, labels_where(reject_conditions).alias("reasons")
    )


def detect_daily_anomalies(claims: DataFrame, members: DataFrame) -> DataFrame:
    """Return actual and expected reject counts and an anomaly flag per received date.

    Unlike a status based on the issue count, this is normalized for feed volume.
    """
    received_date = F.col("received_date")
    row_count = F.col("row_count")
    rejected_count = F.col("rejected_rows")
    known = get_distinct_member_ids(members).withColumn("known", F.lit(True))
    is_rejected = F.isnull("known") | F.isnull("claim_date") | F.isnull("paid_amount")
    daily_counts = (
        lookup_join(
            cast_claim_columns(claims), known, "member_id", "left", sample_from=claims
        )
        .groupBy(F.to_date("received_at").alias("received_date"))
        .agg(
            F.count("*").alias("row_count"),
            F.count_if(is_rejected).alias("rejected_rows"),
        )
    )
    # Explode each day's counts onto the later dates whose rolling baseline includes it.
    day_offset = F.col("ahead")
    baseline_rate = ratio(
        F.sum(F.when(day_offset > 0, rejected_count)),
        F.sum(F.when(day_offset > 0, row_count)),
    )
    expected = F.col("expected_rejects")
    threshold = expected + ANOMALY_DEVIATIONS * F.sqrt(expected + 1)
    return (
        daily_counts.withColumn(
            "ahead", F.explode(F.sequence(F.lit(0), F.lit(BASELINE_DAYS)))
        )
        .groupBy(F.date_add(received_date, day_offset).alias("received_date"))
        .agg(
            F.max(F.when(day_offset == 0, row_count)).alias("row_count"),
            F.max(F.when(day_offset == 0, rejected_count)).alias("rejected_rows"),
            baseline_rate.alias("usual_rate"),
        )
        .where(row_count.isNotNull())
        .select(
            received_date,
            row_count,
            rejected_count,
            (F.col("usual_rate") * row_count).alias("expected_rejects"),
        )
        .withColumn("anomalous", F.coalesce(rejected_count > threshold, F.lit(False)))
    )


def reconcile_claim_spend(sources: RawSources, token_key: TokenKey) -> DataFrame:
    """Reconcile raw claims with the plan spend report: rows and spend per first matching stage."""
    tokens = build_token_mapping(sources.members, token_key)
    plans = plan_per_member(tokens, enrollment_safe(sources.enrollment, tokens), "left")
    enrollment_flags = plans.select(
        "member_id", F.isnotnull("plan_name").alias("enrolled")
    )

    parse_error = F.when(F.isnull("claim_date"), "bad_date").when(
        F.isnull("paid_amount"), "bad_amount"
    )
    stage = F.coalesce(
        F.when(F.isnull("enrolled"), "unmatched_member"),
        "fault",
        F.when(F.col("enrolled"), "reported").otherwise("no_enrollment"),
    )
    classified_totals = (
        cast_claim_columns(sources.pharmacy_claims)
        .groupBy("member_id", parse_error.alias("fault"))
        .agg(F.count("*").alias("claim_rows"), F.sum("paid_amount").alias("spend"))
        .join(enrollment_flags, "member_id", "left")
        .select(stage.alias("stage"), "claim_rows", "spend")
    )
    return (
        with_zero_rows(classified_totals, zip(CLAIM_STAGES))
        .groupBy("stage")
        .agg(
            F.sum("claim_rows").alias("claim_rows"), money_total("spend").alias("spend")
        )
    )
