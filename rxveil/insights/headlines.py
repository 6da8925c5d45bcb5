"""One-sentence summaries of the top or latest row of each intent's published metric."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rxveil.functions.amounts import format_count, format_money, format_out_of_100
from rxveil.insights.catalog import CATALOG
from rxveil.operators.relational import latest_period, top_group, union_all
from rxveil.schemas import PLAN_COLUMNS

NO_DATA = "There is no data for this question yet."
# Placeholder for a KPI that was suppressed because it covers too few members.
WITHHELD = "(withheld)"


def metric_headlines(metrics: Mapping[str, DataFrame]) -> DataFrame:
    """Return exactly five rows, one per intent, with its key values, source tables and headline."""
    spend = format_money("total_pbm_spend")
    headlines = [
        _build_headline(
            "active_members_by_plan",
            top_group(
                metrics["active_members_by_plan"], "active_members", ties=PLAN_COLUMNS
            ),
            F.format_string(
                "With %s active members, the largest plan is %s.",
                format_count("active_members"),
                "plan_name",
            ),
            subject="plan_name",
            item_count="active_members",
        ),
        _build_headline(
            "pbm_spend_by_plan",
            top_group(
                metrics["pbm_spend_by_plan"], "total_pbm_spend", ties=PLAN_COLUMNS
            ),
            F.format_string(
                "No plan spends more on pharmacy than %s, at %s.", "plan_name", spend
            ),
            subject="plan_name",
            amount="total_pbm_spend",
        ),
        _build_headline(
            "rx_spend_by_age_group",
            top_group(
                metrics["rx_spend_by_age_group"], "avg_rx_spend", ties=["age_group"]
            ),
            F.format_string(
                "Claims cost most in age band %s: %s each on average.",
                "age_group",
                format_money("avg_rx_spend"),
            ),
            subject="age_group",
            amount="avg_rx_spend",
        ),
        _build_headline(
            "claims_trend_by_month",
            latest_period(metrics["claims_trend_by_month"], "claim_month"),
            F.format_string(
                "The trend ends in %s with %s claims worth %s.",
                "claim_month",
                format_count("claim_count"),
                spend,
            ),
            subject="claim_month",
            amount="total_pbm_spend",
            item_count="claim_count",
        ),
        _build_headline(
            "executive_summary",
            latest_period(metrics["executive_metrics"], "month"),
            F.format_string(
                "As of %s, %s members are active and %s are high-risk, "
                "pharmacy spend stands at %s and the compliance score at %s.",
                "month",
                F.coalesce(format_count("active_members"), F.lit(WITHHELD)),
                F.coalesce(format_count("high_risk_members"), F.lit(WITHHELD)),
                F.coalesce(spend, F.lit(WITHHELD)),
                format_out_of_100("compliance_score"),
            ),
            subject="month",
            amount="total_pbm_spend",
            item_count="active_members",
        ),
    ]
    return union_all(headlines, fill_missing=True).select(
        "intent", "subject", "amount", "item_count", "tables_used", "headline"
    )


def _build_headline(
    intent: str, top_row: DataFrame, headline: Column, **columns: str
) -> DataFrame:
    """Build an intent's headline. The global aggregation returns one row even for empty input."""
    return top_row.agg(
        F.lit(intent).alias("intent"),
        *[F.first(column).alias(alias) for alias, column in columns.items()],
        F.lit(",".join(CATALOG[intent].tables)).alias("tables_used"),
        F.coalesce(F.first(headline), F.lit(NO_DATA)).alias("headline"),
    )
