"""The five approved aggregate queries. No other SQL is ever run on a user's behalf."""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rxveil.analytics.metrics import safe_layer_kpis
from rxveil.operators.relational import union_all
from rxveil.privacy.safe_layer import SafeLayer


class UnknownIntentError(KeyError):
    """Raised when the catalog has no query for an intent."""


@dataclass(frozen=True)
class SafeQuery:
    """An approved query and the metadata describing its result."""

    metric: str
    """The published metric table that contains the same results."""
    tables: tuple[str, ...]
    """The safe tables bound to the placeholders in ``template``."""
    template: str
    label: str
    measures: tuple[str, ...]
    ranked: bool = False
    """Whether rows are ordered by their first measure instead of their label."""

    @property
    def sql(self) -> str:
        """The SQL text shown to users."""
        return " ".join(
            self.template.format(**{name: name for name in self.tables}).split()
        )


CATALOG = {
    "executive_summary": SafeQuery(
        metric="executive_metrics",
        tables=("executive_metrics",),
        template="""
            SELECT month, total_members, active_members, total_pbm_spend,
                   avg_risk_score, high_risk_members, compliance_score
            FROM {executive_metrics}
        """,
        label="month",
        measures=(
            "total_members",
            "active_members",
            "total_pbm_spend",
            "avg_risk_score",
            "high_risk_members",
            "compliance_score",
        ),
    ),
    "active_members_by_plan": SafeQuery(
        metric="active_members_by_plan",
        tables=("enrollment_safe",),
        template="""
            SELECT plan_name, plan_type, count(DISTINCT member_token) AS active_members
            FROM {enrollment_safe}
            WHERE status = 'Active'
            GROUP BY ALL
            ORDER BY active_members DESC, plan_name, plan_type
        """,
        label="plan_name",
        measures=("active_members",),
        ranked=True,
    ),
    "pbm_spend_by_plan": SafeQuery(
        metric="pbm_spend_by_plan",
        tables=("pharmacy_claims_safe", "enrollment_safe"),
        template="""
            WITH spend AS (
                SELECT coalesce(member_token, '') AS member, sum(paid_amount) AS paid
                FROM {pharmacy_claims_safe} GROUP BY member
            ), first_plan AS (
                SELECT coalesce(member_token, '') AS member, min_by(plan_name, row_no) AS plan_name,
                       min_by(plan_type, row_no) AS plan_type
                FROM {enrollment_safe} GROUP BY member
            )
            SELECT plan_name, plan_type, double(sum(paid)) AS total_pbm_spend
            FROM spend JOIN first_plan USING (member)
            GROUP BY ALL
            ORDER BY total_pbm_spend DESC, plan_name, plan_type
        """,
        label="plan_name",
        measures=("total_pbm_spend",),
        ranked=True,
    ),
    "rx_spend_by_age_group": SafeQuery(
        metric="rx_spend_by_age_group",
        tables=("pharmacy_claims_safe", "members_safe"),
        template="""
            WITH spend AS (
                SELECT coalesce(member_token, '') AS member, sum(paid_amount) AS paid,
                       count(*) AS claims
                FROM {pharmacy_claims_safe} GROUP BY member
            )
            SELECT age_group, double(sum(paid)) / sum(claims) AS avg_rx_spend
            FROM spend JOIN {members_safe} ON member = coalesce(member_token, '')
            GROUP BY ALL
            ORDER BY age_group
        """,
        label="age_group",
        measures=("avg_rx_spend",),
    ),
    "claims_trend_by_month": SafeQuery(
        metric="claims_trend_by_month",
        tables=("pharmacy_claims_safe",),
        template="""
            SELECT claim_month, double(sum(paid_amount)) AS total_pbm_spend,
                   count(*) AS claim_count
            FROM {pharmacy_claims_safe}
            GROUP BY ALL
            ORDER BY claim_month
        """,
        label="claim_month",
        measures=("total_pbm_spend", "claim_count"),
    ),
}
ANSWERABLE_METRICS = tuple(query.metric for query in CATALOG.values())


def safe_views(safe_layer: SafeLayer, run_time: datetime) -> dict[str, DataFrame]:
    """Return all tables available to catalog queries, keyed by name."""
    return {
        **safe_layer.by_name(),
        "executive_metrics": safe_layer_kpis(safe_layer, run_time),
    }


def run_safe_query(views: Mapping[str, DataFrame], intent: str) -> DataFrame:
    """Run a catalog query against its declared tables, without relying on session-level views."""
    if intent not in CATALOG:
        raise UnknownIntentError(f"{intent!r} is not one of: {', '.join(CATALOG)}")
    query = CATALOG[intent]
    bindings = {name: views[name] for name in query.tables}
    return bindings[query.tables[0]].sparkSession.sql(query.template, **bindings)


def run_catalog(
    views: Mapping[str, DataFrame], intents: Iterable[str] = CATALOG
) -> DataFrame:
    """Run catalog queries and union them in long format: one row per intent, result and measure."""
    results_df = union_all(
        _to_common_schema(run_safe_query(views, name), name) for name in intents
    )
    window = Window.partitionBy("intent").orderBy(F.desc("rank"), "label", "plan_type")
    return results_df.withColumn(
        "position", F.row_number().over(window).cast("long")
    ).select(
        "intent",
        "position",
        "label",
        "plan_type",
        F.explode("figures").alias("measure", "value"),
    )


def _to_common_schema(df: DataFrame, intent: str) -> DataFrame:
    query = CATALOG[intent]
    values = [F.col(name).cast("double") for name in query.measures]
    return df.select(
        F.lit(intent).alias("intent"),
        (values[0] if query.ranked else F.lit(0.0)).alias("rank"),
        F.col(query.label).alias("label"),
        (
            "plan_type"
            if "plan_type" in df.columns
            else F.expr("string(NULL) AS plan_type")
        ),
        F.map_from_arrays(F.lit(list(query.measures)), F.array(*values)).alias(
            "figures"
        ),
    )
