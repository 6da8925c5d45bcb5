"""Metrics that derive coverage from enrollment dates instead of the status column.

An enrollment runs from its effective date through its termination date, and is open-ended if it
has no valid termination date. When a member's enrollments overlap, the latest start takes
precedence, with ties going to the first source row. Blank member ids identify no member and
are excluded.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rxveil.functions.amounts import money_total, or_zero, ratio
from rxveil.functions.months import month_bucket, month_label, month_number
from rxveil.functions.risk import high_risk_flag
from rxveil.operators.intervals import (
    join_as_of,
    count_active_intervals,
    resolve_overlaps_by_latest_start,
    merge_intervals,
)
from rxveil.operators.relational import dedup_keep_first
from rxveil.privacy.safe_layer import (
    filter_enrollment_with_valid_start,
    identified,
    get_distinct_member_ids,
    build_member_profiles,
    filter_parseable_claims,
    get_valid_claims,
)
from rxveil.schemas import MONEY_TOTAL, PLAN_COLUMNS
from rxveil.session import estimate_partition_count
from rxveil.sources.scratch import checkpoint
from rxveil.sources.tables import RawSources

# Sentinel date the enrollment system uses for open-ended coverage.
NO_END = date(9999, 12, 31)
# Target rows per sort task. Each enrollment expands to several points, each sorted several times.
ENROLLMENTS_PER_TASK = 50_000
CLAIMS_PER_TASK = 500_000


def enrollment_intervals(typed_enrollment: DataFrame) -> DataFrame:
    """Convert typed enrollments to epoch-day intervals, dropping any that end before they start."""
    end_date = F.coalesce("termination_date", F.lit(NO_END))
    bounds = {"start": F.unix_date("effective_date"), "end": F.unix_date(end_date)}
    return typed_enrollment.withColumns(bounds).where(F.col("start") <= F.col("end"))


def plan_timeline(enrollment: DataFrame) -> DataFrame:
    """Return non-overlapping epoch-day intervals per member id, each with the plan in effect."""
    intervals = enrollment_intervals(
        filter_enrollment_with_valid_start(identified(enrollment))
    )
    return resolve_overlaps_by_latest_start(
        intervals.select("member_id", "start", "end", "row_no", *PLAN_COLUMNS),
        "member_id",
        ties="row_no",
        partitions=estimate_partition_count(enrollment, ENROLLMENTS_PER_TASK),
    )


def coverage_spans(enrollment_safe: DataFrame) -> DataFrame:
    """Return each member's continuous coverage spans, with the gap in days before each."""
    intervals = enrollment_intervals(enrollment_safe.where(F.isnotnull("member_token")))
    return merge_intervals(intervals, "member_token").select(
        "member_token",
        F.date_from_unix_date("start").alias("span_start"),
        F.nullif(F.date_from_unix_date("end"), F.lit(NO_END)).alias("span_end"),
        F.col("intervals").alias("enrollment_rows"),
        F.col("gap").alias("gap_days"),
    )


def monthly_churn(enrollment_safe: DataFrame) -> DataFrame:
    """Count coverage span starts and ends per month. Plan changes without a gap are not counted."""
    start_type = F.when(F.isnull("gap_days"), "new").otherwise("returning")
    event_dates = F.create_map(start_type, "span_start", F.lit("leaving"), "span_end")
    counts = {
        event: F.count_if(F.col("move") == event)
        for event in ("new", "returning", "leaving")
    }
    return (
        coverage_spans(enrollment_safe)
        .select(F.explode(event_dates).alias("move", "day"))
        .where(F.isnotnull("day"))
        .groupBy(month_bucket("day").alias("month"))
        .agg(
            *[count.alias(f"{event}_members") for event, count in counts.items()],
            (counts["new"] + counts["returning"] - counts["leaving"]).alias(
                "net_change"
            ),
        )
    )


def plan_switches(enrollment: DataFrame, members: DataFrame) -> DataFrame:
    """Count member transitions between plan names, including renewals."""
    valid_enrollment = filter_enrollment_with_valid_start(identified(enrollment))
    prev_plan = F.lag("plan_name").over(
        Window.partitionBy("member_id").orderBy("effective_date")
    )
    outgoing_transitions = F.sum("move_count").over(Window.partitionBy("from_plan"))
    return (
        dedup_keep_first(valid_enrollment, ["member_id", "effective_date"])
        .join(get_distinct_member_ids(members), "member_id")
        .select(
            "member_id",
            prev_plan.alias("from_plan"),
            F.col("plan_name").alias("to_plan"),
        )
        .where(F.isnotnull("from_plan"))
        .groupBy("member_id", "from_plan", "to_plan")
        .count()
        .groupBy("from_plan", "to_plan")
        .agg(F.sum("count").alias("move_count"), F.count("*").alias("member_count"))
        .withColumn("share_of_moves", F.col("move_count") / outgoing_transitions)
    )


def spend_by_covering_plan(sources: RawSources) -> DataFrame:
    """Aggregate spend by the plan in effect on the fill date, plus one row for uncovered claims."""
    daily = _member_totals(
        sources.pharmacy_claims, F.unix_date("claim_date").alias("day")
    )
    partitions = estimate_partition_count(sources.pharmacy_claims, CLAIMS_PER_TASK)
    return (
        join_as_of(
            daily, plan_timeline(sources.enrollment), "member_id", "day", partitions
        )
        .groupBy("member_id", *PLAN_COLUMNS)
        .agg(F.sum("claims").alias("claims"), money_total("spend").alias("spend"))
        .join(get_distinct_member_ids(identified(sources.members)), "member_id")
        .groupBy(F.isnotnull("plan_name").alias("covered"), *PLAN_COLUMNS)
        .agg(
            F.sum("claims").alias("claim_count"),
            F.count("*").alias("member_count"),
            money_total("spend").alias("total_spend"),
        )
        .fillna("")
    )


def monthly_plan_totals(
    sources: RawSources, member_attributes: DataFrame, of_claim: Sequence[str] = ()
) -> tuple[DataFrame, DataFrame]:
    """Return two tables by month and plan: ``member_months``, and ``claim_count``/``total_spend``.

    For each month with claims, members are attributed to the plan in effect on its first day.
    ``member_attributes`` has one row per known id, and its other columns are added to the grouping
    keys of both results. The second is also grouped by the claim columns in ``of_claim``, and
    includes uncovered claims under a null plan.
    """
    attribute_cols = [name for name in member_attributes.columns if name != "member_id"]
    # The first month whose first day is covered is the one after the month containing start - 1.
    month_bounds = {
        "start": _epoch_day_to_month(F.col("start") - 1) + 1,
        "end": _epoch_day_to_month(F.col("end")),
    }
    membership = checkpoint(
        plan_timeline(sources.enrollment)
        .withColumns(month_bounds)
        .where("start <= `end`")
    )
    month = month_number("claim_date").alias("month")
    monthly = _member_totals(sources.pharmacy_claims, month, *of_claim)
    partitions = estimate_partition_count(sources.pharmacy_claims, CLAIMS_PER_TASK)
    spend = checkpoint(
        join_as_of(monthly, membership, "member_id", "month", partitions)
        .join(member_attributes, "member_id")
        .groupBy("month", *PLAN_COLUMNS, *attribute_cols, *of_claim)
        .agg(
            F.sum("claims").alias("claim_count"),
            money_total("spend").alias("total_spend"),
        )
    )
    covered = membership.join(member_attributes, "member_id")
    counts = count_active_intervals(
        covered, spend.select("month").distinct(), by=[*PLAN_COLUMNS, *attribute_cols]
    )
    return counts.withColumnRenamed("count", "member_months"), spend


def spend_per_member_month(sources: RawSources) -> DataFrame:
    """Compute per-member-per-month (PMPM) spend by plan for each month with claims.

    Membership is measured on the first day of the month.
    """
    member_months, spend = monthly_plan_totals(
        sources, get_distinct_member_ids(sources.members)
    )
    return (
        member_months.join(spend.drop("claim_count"), ["month", *PLAN_COLUMNS], "left")
        .withColumns(
            {"month": month_label("month"), "total_spend": or_zero("total_spend")}
        )
        .withColumn("spend_per_member", ratio("total_spend", "member_months"))
    )


def monthly_kpis(sources: RawSources, audit_log: DataFrame) -> DataFrame:
    """Compute the executive KPIs for each month with claims, each scoped to that month."""
    claims = checkpoint(
        get_valid_claims(
            sources.pharmacy_claims, get_distinct_member_ids(sources.members)
        )
        .groupBy(month_number("claim_date").alias("month"))
        .agg(F.count("*").alias("claims_count"), F.sum("paid_amount").alias("spend"))
    )
    intervals = enrollment_intervals(
        filter_enrollment_with_valid_start(sources.enrollment)
    )
    month_intervals = intervals.withColumns(
        {name: _epoch_day_to_month(F.col(name)) for name in ("start", "end")}
    )
    risk = build_member_profiles(sources.members).withColumn(
        "high_risk", high_risk_flag("risk_score")
    )
    spans = merge_intervals(month_intervals, "member_id").join(risk, "member_id")
    covered = (
        count_active_intervals(spans, claims.select("month"), by=["high_risk"])
        .groupBy("month")
        .agg(
            F.sum("count").alias("members"),
            F.sum(F.when(F.col("high_risk"), F.col("count"))).alias("high_risk"),
        )
    )
    blocked_counts = (
        audit_log.where(F.col("allowed_or_blocked") == "Blocked")
        .groupBy(month_number("timestamp").alias("month"))
        .agg(F.count("*").alias("blocked"))
    )
    return (
        claims.join(covered, "month", "left")
        .join(blocked_counts, "month", "left")
        .select(
            month_label("month").alias("month"),
            or_zero("members").alias("covered_members"),
            or_zero("high_risk").alias("high_risk_members"),
            "claims_count",
            F.col("spend").cast(MONEY_TOTAL).alias("total_pbm_spend"),
            or_zero("blocked").alias("blocked_query_count"),
        )
    )


def _member_totals(claims: DataFrame, period: Column, *group_cols: str) -> DataFrame:
    """Aggregate claims and spend by member id and period, reducing skew from hot members."""
    return (
        filter_parseable_claims(claims)
        .groupBy("member_id", period, *group_cols)
        .agg(F.count("*").alias("claims"), F.sum("paid_amount").alias("spend"))
    )


def _epoch_day_to_month(day: Column) -> Column:
    return month_number(F.date_from_unix_date(day))
