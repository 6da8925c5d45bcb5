"""Compute spend metrics and KPIs directly from raw sources, without materializing the safe layer.

Rows are pre-aggregated by member id before any join or tokenisation. A hot key, such as a pooled
account, is reduced to one row per task, so no skew sampling or key salting is needed.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rxveil.analytics import metrics
from rxveil.analytics.metrics import (
    CLAIM_ROWS,
    DEFAULT_GOVERNANCE_METRICS,
    GovernanceMetrics,
)
from rxveil.functions.amounts import money_total, or_zero
from rxveil.functions.masking import TokenKey
from rxveil.functions.months import month_bucket
from rxveil.functions.parsing import coerce_number, parse_declared_date
from rxveil.functions.risk import parse_risk_score, high_risk_flag
from rxveil.operators.joins import shuffled_join
from rxveil.operators.relational import dedup_keep_first, union_all
from rxveil.privacy.safe_layer import (
    filter_enrollment_with_valid_start,
    build_token_mapping,
    get_distinct_member_ids,
    members_safe,
    filter_parseable_claims,
    cast_claim_columns,
    with_member_token,
)
from rxveil.quality.checks import SOURCE_RULES, count_failed_cells
from rxveil.schemas import METRIC_SCHEMAS, MONEY_TOTAL, PLAN_COLUMNS
from rxveil.sources.tables import RawSources

# Spark sums this type as a plain integer, which keeps the partial sums in a shuffle small.
COMPACT_AMOUNT_TYPE = "decimal(8, 2)"


def pbm_spend_by_plan(sources: RawSources, key: TokenKey) -> DataFrame:
    """Compute the safe layer's ``metrics.pbm_spend_by_plan`` directly from raw sources."""
    plans = filter_enrollment_with_valid_start(sources.enrollment).select(
        "member_id", *PLAN_COLUMNS, "row_no"
    )
    first_plans = dedup_keep_first(plans, ["member_id"]).join(
        build_token_mapping(sources.members, key), "member_id"
    )
    return metrics.pbm_spend_by_plan(_aggregate_claims(sources, key), first_plans)


def rx_spend_by_age_group(sources: RawSources, key: TokenKey) -> DataFrame:
    """Compute the safe layer's ``metrics.rx_spend_by_age_group`` directly from raw sources."""
    members = members_safe(sources.members, key)
    return metrics.rx_spend_by_age_group(_aggregate_claims(sources, key), members)


def executive_metrics(
    sources: RawSources,
    key: TokenKey,
    run_time: datetime,
    governance: GovernanceMetrics = DEFAULT_GOVERNANCE_METRICS,
) -> DataFrame:
    """Compute ``metrics.executive_metrics``, scanning each source once for KPIs and issues."""
    totals_by_id = (
        union_all(_build_source_facts(sources), fill_missing=True)
        .groupBy("member_id")
        .agg(
            F.min_by("risk_score", "row_no").alias("risk_score"),
            F.bool_or("active").alias("active"),
            F.max("day").alias("day"),
            *[
                F.sum(name).alias(name)
                for name in ("issues", "child_rows", "spend", "claims")
            ],
        )
    )
    is_member = F.isnotnull("risk_score")

    def when_member(name: str) -> Column:
        return F.when(is_member, F.col(name))

    orphan_count = or_zero(F.when(~is_member, F.col("child_rows")))
    has_token = F.isnotnull("member_token")
    totals = (
        with_member_token(totals_by_id, key)
        .groupBy("member_token")
        .agg(
            F.count_if(is_member).alias("members"),
            F.sum("risk_score").alias("risk"),
            F.count_if(high_risk_flag("risk_score")).alias("high_risk"),
            F.bool_or(when_member("active")).alias("active"),
            F.max(when_member("day")).alias("day"),
            F.sum(when_member("spend")).alias("spend"),
            F.sum(when_member("claims")).alias("claims"),
            F.sum(F.col("issues") + orphan_count).alias("issues"),
        )
        .agg(
            month_bucket(F.max("day")).alias("month"),
            F.count_if(has_token & (F.col("members") > 0)).alias("total_members"),
            F.count_if(has_token & F.col("active")).alias("active_members"),
            money_total("spend").cast("double").alias("total_pbm_spend"),
            metrics.mean_risk(F.sum("risk"), F.sum("members")).alias("avg_risk_score"),
            or_zero(F.sum("high_risk")).alias("high_risk_members"),
            or_zero(F.sum("claims")).alias("claims_count"),
            or_zero(F.sum("issues")).alias("data_quality_issue_count"),
        )
    )
    kpis = metrics.with_governance_metrics(totals, run_time, governance)
    return kpis.select(*METRIC_SCHEMAS["executive_metrics"].names)


def claims_per_id(claims: DataFrame) -> DataFrame:
    """Aggregate ``row_count`` and ``paid_amount`` by member id, including unknown ids.

    Claims without a valid date or amount are counted in ``unpriced`` and excluded from the sum.
    """
    amount = F.when(F.isnotnull("claim_date"), F.col("paid_amount"))
    compact_amount = amount.try_cast(COMPACT_AMOUNT_TYPE)
    total = money_total(F.when(compact_amount.isNull(), amount)) + money_total(
        compact_amount
    )
    return (
        cast_claim_columns(claims)
        .groupBy("member_id")
        .agg(
            F.count_if(amount.isNull()).alias("unpriced"),
            total.cast(MONEY_TOTAL).alias("paid_amount"),
            F.count("*").alias("row_count"),
        )
    )


def safe_totals(
    totals_by_id: DataFrame, members: DataFrame, key: TokenKey
) -> DataFrame:
    """Restrict ``claims_per_id`` to valid claims of known members and tokenise the ids."""
    valid_count = F.col("row_count") - F.col("unpriced")
    matched_totals = shuffled_join(
        totals_by_id.where(valid_count > 0),
        get_distinct_member_ids(members),
        ["member_id"],
    )
    return with_member_token(matched_totals, key).select(
        "member_token", "paid_amount", valid_count.alias(CLAIM_ROWS)
    )


def _aggregate_claims(sources: RawSources, key: TokenKey) -> DataFrame:
    return (
        filter_parseable_claims(sources.pharmacy_claims)
        .groupBy("member_id")
        .agg(F.sum("paid_amount").alias("paid_amount"), F.count("*").alias(CLAIM_ROWS))
        .join(build_token_mapping(sources.members, key), "member_id")
    )


def _build_source_facts(sources: RawSources) -> list[DataFrame]:
    """Return the member id, issue count and measures of each distinct record, per source."""
    occurrences = F.col("copies")

    def build_facts(source_name: str, **columns: Column) -> DataFrame:
        df = sources.by_name()[source_name]
        rules = SOURCE_RULES[source_name]
        issue_count = (
            sum(count_failed_cells(df, rules).values()) * occurrences + occurrences - 1
        )
        agg_exprs = F.count("*").alias("copies"), F.min("row_no").alias("row_no")
        output_cols = [
            expr.alias(name)
            for name, expr in {"issues": issue_count, **columns}.items()
        ]
        return (
            df.groupBy(*rules.fields).agg(*agg_exprs).select("member_id", *output_cols)
        )

    has_valid_start = parse_declared_date(
        sources.enrollment, "effective_date"
    ).isNotNull()
    claim_date = parse_declared_date(sources.pharmacy_claims, "claim_date")
    amount = coerce_number("paid_amount")
    is_parseable = claim_date.isNotNull() & amount.isNotNull()
    return [
        build_facts(
            "members", row_no=F.col("row_no"), risk_score=parse_risk_score("risk_score")
        ),
        build_facts(
            "enrollment",
            child_rows=occurrences,
            active=metrics.is_active() & has_valid_start,
        ),
        build_facts(
            "pharmacy_claims",
            child_rows=occurrences,
            day=F.when(is_parseable, claim_date),
            spend=F.when(is_parseable, amount * occurrences),
            claims=F.when(is_parseable, occurrences),
        ),
    ]
