"""Build all published aggregates as one release from which no small cell can be derived.

The spend tables break down the same claims by plan, age band, month, and county and drug
class, so each sums to the KPI total. Claims of members without an enrollment get their own
row in the plan table, because differencing against that total would reveal them anyway.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rxveil.analytics.metrics import filter_active, plan_per_member
from rxveil.analytics.spend import ALL, claim_totals
from rxveil.functions.masking import TokenKey
from rxveil.functions.months import month_bucket
from rxveil.functions.risk import high_risk_flag
from rxveil.operators.relational import union_all
from rxveil.operators.suppression import CELL_KEY_COLUMNS, suppress_small_cells
from rxveil.privacy.disclosure import MIN_GROUP_SIZE
from rxveil.privacy.safe_layer import (
    filter_enrollment_with_valid_start,
    enrollment_safe,
    deduplicate_members,
    build_token_mapping,
    filter_parseable_claims,
    with_safe_attributes,
    with_member_token,
)
from rxveil.schemas import MONEY_TOTAL, PLAN_COLUMNS, TEXT_LIST
from rxveil.sources.scratch import checkpoint, stage_as_parquet
from rxveil.sources.tables import RawSources

MONTH_TABLE = "claims_trend_by_month"
COUNTY_TABLE = "spend_by_county_and_drug_class"
# Row dimensions of each spend table.
SPEND_TABLES = {
    "pbm_spend_by_plan": PLAN_COLUMNS,
    "rx_spend_by_age_group": ("age_group",),
    MONTH_TABLE: ("month",),
    COUNTY_TABLE: ("state", "county"),
}
NO_PLAN = "(no enrollment)"
MEASURE_COLUMNS = ("member_count", "row_count", "total_spend")
# Row label columns of each published metric.
METRIC_LABELS = {
    "active_members_by_plan": PLAN_COLUMNS,
    "pbm_spend_by_plan": PLAN_COLUMNS,
    "rx_spend_by_age_group": ("age_group",),
    MONTH_TABLE: ("claim_month",),
    "high_risk_members_by_plan": ("plan_name",),
}
# KPIs that equal a table's grand total, mapped to that table.
KPI_TOTALS = {
    "active_members": "active_members_by_plan",
    "total_pbm_spend": MONTH_TABLE,
    "claims_count": MONTH_TABLE,
    "high_risk_members": "high_risk_members_by_plan",
}


def build_protected_release(
    sources: RawSources, key: TokenKey, k: int = MIN_GROUP_SIZE
) -> DataFrame:
    """Return all cells and totals of the six tables, with null measures where ``suppressed``.

    Primary and complementary suppressions are flagged identically, since distinguishing them would
    narrow the bounds on both. ``row`` and ``column`` hold a cell's labels and are empty for a total.
    ``row_count`` counts claims in the spend tables and enrollments in the others.
    """
    cells = suppress_small_cells(
        _to_two_way_table(build_release_cells(sources, key)), k
    )
    is_published = F.col("status") == "published"
    return cells.where(
        (F.col("table_name") == COUNTY_TABLE) | (F.size("column") == 0)
    ).select(
        *CELL_KEY_COLUMNS,
        (~is_published).alias("suppressed"),
        *[F.when(is_published, F.col(name)).alias(name) for name in MEASURE_COLUMNS],
    )


def find_suppressed_cells(
    sources: RawSources, key: TokenKey, k: int = MIN_GROUP_SIZE
) -> DataFrame:
    """Return ``table_name`` and ``row`` for each row or total ``build_protected_release`` suppresses."""
    suppressed_cells = build_protected_release(sources, key, k).where(
        F.col("suppressed") & (F.size("column") == 0)
    )
    return stage_as_parquet(suppressed_cells.select("table_name", "row"), "hidden")


def apply_suppression(
    name: str, table: DataFrame, suppressed_cells: DataFrame
) -> DataFrame:
    """Drop the rows and null out the KPIs of a table that ``find_suppressed_cells`` flagged."""
    if name == "executive_metrics":
        suppressed_totals = {
            cell.table_name
            for cell in suppressed_cells.where(F.size("row") == 0).collect()
        }
        suppressed_kpis = [
            kpi
            for kpi, table_name in KPI_TOTALS.items()
            if table_name in suppressed_totals
        ]
        return table.withColumns(
            {kpi: F.when(F.lit(False), F.col(kpi)) for kpi in suppressed_kpis}
        )
    if name not in METRIC_LABELS:
        return table
    is_suppressed = (F.col("table_name") == name) & (
        F.col("row") == F.array(*METRIC_LABELS[name])
    )
    return table.join(suppressed_cells, is_suppressed, "left_anti").orderBy(
        *METRIC_LABELS[name]
    )


def build_release_cells(sources: RawSources, key: TokenKey) -> DataFrame:
    """Return the cells and totals before suppression, with exact distinct member counts."""
    records = with_member_token(
        with_safe_attributes(deduplicate_members(sources.members)), key
    )
    enrollment = enrollment_safe(
        sources.enrollment, build_token_mapping(sources.members, key)
    )
    member_profiles = checkpoint(
        plan_per_member(records, enrollment, "left")
        .select(
            "member_id", "age_group", "state", "county", "risk_score", *PLAN_COLUMNS
        )
        .fillna(NO_PLAN, "plan_name")
    )
    contributions = [
        _build_claim_contributions(sources.pharmacy_claims, member_profiles),
        *_build_enrollment_contributions(sources.enrollment, member_profiles),
    ]
    return (
        union_all(contributions, fill_missing=True)
        .groupBy(*CELL_KEY_COLUMNS)
        .agg(
            F.count("*").alias("member_count"),
            F.sum("row_count").alias("row_count"),
            F.sum("total_spend").cast(MONEY_TOTAL).alias("total_spend"),
        )
    )


def _build_claim_contributions(
    claims: DataFrame, member_profiles: DataFrame
) -> DataFrame:
    """Return one row per member and cell of the spend tables."""
    row_keys = {
        name: _build_cell_key(name, labels) for name, labels in SPEND_TABLES.items()
    }
    month_keys = [row_keys.pop(MONTH_TABLE)]
    drug_class_keys = [
        _build_cell_key(COUNTY_TABLE, row, ["drug_class"])
        for row in (["state", "county"], [])
    ]
    member_level_keys = [*row_keys.values(), *map(_build_cell_key, SPEND_TABLES)]
    cell_keys = (
        F.when(F.isnotnull("month"), F.array(*month_keys))
        .when(F.isnotnull("drug_class"), F.array(*drug_class_keys))
        .otherwise(F.array(*member_level_keys))
    )
    grouping_sets = [["member_id", "month"], ["member_id", "drug_class"], ["member_id"]]
    return (
        filter_parseable_claims(claims)
        .withColumn("month", month_bucket("claim_date"))
        .groupingSets(grouping_sets, "member_id", "month", "drug_class")
        .agg(*claim_totals())
        .join(member_profiles, "member_id")
        .select(
            F.inline(cell_keys), F.col("claim_count").alias("row_count"), "total_spend"
        )
    )


def _build_enrollment_contributions(
    enrollment: DataFrame, member_profiles: DataFrame
) -> list[DataFrame]:
    """Return one row per member and cell for each of the two membership tables."""

    def count_per_member(
        name: str, df: DataFrame, members: DataFrame, *labels: str
    ) -> DataFrame:
        return (
            df.select(
                "member_id",
                F.inline(F.array(_build_cell_key(name, labels), _build_cell_key(name))),
            )
            .groupBy("member_id", *CELL_KEY_COLUMNS)
            .agg(F.count("*").alias("row_count"))
            .join(members.select("member_id"), "member_id")
        )

    valid_df = filter_enrollment_with_valid_start(enrollment)
    high_risk = member_profiles.where(high_risk_flag("risk_score"))
    return [
        count_per_member(
            "active_members_by_plan",
            filter_active(valid_df),
            member_profiles,
            *PLAN_COLUMNS,
        ),
        count_per_member("high_risk_members_by_plan", valid_df, high_risk, "plan_name"),
    ]


def _build_cell_key(
    table: str, row: Sequence[str] = (), column: Sequence[str] = ()
) -> Column:
    return F.struct(
        F.lit(table).alias("table_name"),
        F.array(*row).cast(TEXT_LIST).alias("row"),
        F.array(*column).cast(TEXT_LIST).alias("column"),
    )


def _to_two_way_table(cells: DataFrame) -> DataFrame:
    """Add a single ``ALL`` column to each one-way table, so its original cells become row totals."""
    columns = F.when(F.col("table_name") == COUNTY_TABLE, F.array("column")).otherwise(
        F.array("column", F.lit([ALL]))
    )
    return cells.withColumn("column", F.explode(columns))
