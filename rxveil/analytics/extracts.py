"""Row-level joins behind the metrics, for analysts who need custom aggregations.

Each function accepts any DataFrame with a ``member_token`` column. As in the metrics, null tokens
match each other and unmatched rows are dropped.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxveil.analytics.metrics import MEMBER_KEY, first_plans, with_member_key
from rxveil.functions.risk import high_risk_flag
from rxveil.operators.joins import lookup_join


def with_first_plan(df: DataFrame, enrollment_safe: DataFrame) -> DataFrame:
    """Add the plan of the member's first enrollment."""
    return _join_member_attributes(df, first_plans(enrollment_safe))


def with_age_group(df: DataFrame, members_safe: DataFrame) -> DataFrame:
    """Add the member's age band."""
    return _join_member_attributes(
        df, with_member_key(members_safe).select(MEMBER_KEY, "age_group")
    )


def with_risk(df: DataFrame, members_safe: DataFrame) -> DataFrame:
    """Add the member's risk score and a ``high_risk`` flag."""
    scored = _join_member_attributes(
        df, with_member_key(members_safe).select(MEMBER_KEY, "risk_score")
    )
    return scored.withColumn("high_risk", high_risk_flag("risk_score"))


def _join_member_attributes(df: DataFrame, member_attributes: DataFrame) -> DataFrame:
    """Join member attributes onto ``df``, salting hot tokens by ``row_no`` or else the whole row.

    Include ``row_no`` if many rows may be identical, so they can still be distributed.
    """
    salt_col = "row_no" if "row_no" in df.columns else F.struct(*df.columns)
    return lookup_join(
        with_member_key(df), member_attributes, MEMBER_KEY, spread=salt_col
    ).drop(MEMBER_KEY, "row_no")
