"""Executive dashboard data, as tables that any front end can render."""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rxveil.functions.amounts import (
    format_count,
    format_dollars,
    format_out_of_100,
    format_risk,
)
from rxveil.operators.relational import union_all
from rxveil.sources.publication import Publication


class Card(NamedTuple):
    """A KPI card's label, source column and formatter."""

    label: str
    column: str
    render: Callable[[str], Column]


class Chart(NamedTuple):
    """Columns of a published metric, plotted against its label column."""

    metric: str
    label: str
    series: tuple[str, ...]


# The dashboard's cards in display order.
KPI_CARDS = (
    Card("Total Members", "total_members", format_count),
    Card("Active Members", "active_members", format_count),
    Card("Total PBM Spend", "total_pbm_spend", format_dollars),
    Card("Compliance Score", "compliance_score", format_out_of_100),
    Card("Avg Risk Score", "avg_risk_score", format_risk),
    Card("High-Risk Members", "high_risk_members", format_count),
    Card("Claims Count", "claims_count", format_count),
    Card("Data Quality Issues", "data_quality_issue_count", format_count),
)
CHARTS = (
    Chart("active_members_by_plan", "plan_name", ("active_members",)),
    Chart("pbm_spend_by_plan", "plan_name", ("total_pbm_spend",)),
    Chart("rx_spend_by_age_group", "age_group", ("avg_rx_spend",)),
    Chart("claims_trend_by_month", "claim_month", ("total_pbm_spend", "claim_count")),
)


def format_metrics(kpis: DataFrame, cards: Sequence[Card] = KPI_CARDS) -> DataFrame:
    """Unpivot a KPI row into one row per card with ``position``, ``label`` and ``display`` text."""
    card_structs = [
        F.struct(
            F.lit(position).alias("position"),
            F.lit(card.label).alias("label"),
            card.render(card.column).alias("display"),
        )
        for position, card in enumerate(cards, start=1)
    ]
    return kpis.select(F.inline(F.array(*card_structs)))


def kpi_cards(publication: Publication) -> DataFrame:
    """Return the eight KPI cards, or warn and return no rows if the KPIs are not published."""
    return format_metrics(publication.read("executive_metrics", missing_ok=True))


def chart_points(publication: Publication) -> DataFrame:
    """Return the data points for all four charts. Unpublished metrics produce no rows."""

    def build_points(chart: Chart) -> DataFrame:
        metric_df = publication.read(chart.metric, missing_ok=True)
        values = F.array(*[F.col(name).cast("double") for name in chart.series])
        values_by_series = F.map_from_arrays(F.lit(list(chart.series)), values)
        return metric_df.select(
            F.lit(chart.metric).alias("chart"),
            F.col(chart.label).alias("label"),
            *({"plan_type"} & set(metric_df.columns)),
            F.explode(values_by_series).alias("series", "value"),
        )

    return union_all(map(build_points, CHARTS), fill_missing=True)
