"""The PHI/PII column policy and its enforcement on row-level data."""

from enum import StrEnum
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rxveil.functions.masking import (
    TokenKey,
    mask_email,
    mask_name,
    mask_phone,
    tokenize_id,
)
from rxveil.quality.profiling import aggregate_source_columns
from rxveil.schemas import PUBLISHED_SCHEMAS
from rxveil.sources.tables import RawSources, create_literal_table


class Action(StrEnum):
    """How a column must be handled outside the raw layer."""

    TOKENIZE = "Tokenize"
    MASK = "Mask"
    BLOCK = "Block"
    AGGREGATE_ONLY = "Aggregate only"
    ALLOW_AGGREGATED = "Allow aggregated"
    ALLOW_GROUPED = "Allow grouped"


class ColumnRule(NamedTuple):
    """A classification rule that applies to every source column with the given name."""

    column_name: str
    data_type: str
    risk_level: str
    action: Action
    rationale: str


Policy = tuple[ColumnRule, ...]

# The payer's classification of its sensitive columns. Defined manually, not inferred from data.
DEFAULT_POLICY: Policy = (
    ColumnRule(
        "member_id", "Identifier", "Medium", Action.TOKENIZE, "Joins work on a token."
    ),
    ColumnRule("member_name", "PII", "High", Action.MASK, "Initials confirm a record."),
    ColumnRule("email", "PII", "High", Action.MASK, "A mailbox names its owner."),
    ColumnRule("phone", "PII", "High", Action.MASK, "Four digits confirm a caller."),
    ColumnRule("ssn", "PII", "Critical", Action.BLOCK, "No report has a use for it."),
    ColumnRule(
        "chronic_condition", "PHI-like", "High", Action.AGGREGATE_ONLY, "A diagnosis."
    ),
    ColumnRule(
        "drug_class",
        "PHI-like/PBM",
        "High",
        Action.AGGREGATE_ONLY,
        "Implies a diagnosis.",
    ),
    ColumnRule(
        "paid_amount",
        "Financial/Claim",
        "Medium",
        Action.ALLOW_AGGREGATED,
        "Sums serve.",
    ),
    ColumnRule(
        "age_group", "Demographic", "Low", Action.ALLOW_GROUPED, "Already a wide band."
    ),
    ColumnRule(
        "county", "Geography", "Low", Action.ALLOW_GROUPED, "Many people share it."
    ),
)

MASKS = {"member_name": mask_name, "email": mask_email, "phone": mask_phone}
# Fallback for masked columns that have no dedicated masking function.
FULL_MASK = "***"


def get_columns_for_action(policy: Policy, action: Action) -> list[str]:
    """Return the names of the columns with the given action, in policy order."""
    return [rule.column_name for rule in policy if rule.action == action]


def phi_pii_classification(
    spark: SparkSession, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return the policy as a DataFrame with one row per rule."""
    rows = [tuple(map(str, rule)) for rule in policy]
    return create_literal_table(
        spark, rows, PUBLISHED_SCHEMAS["phi_pii_classification"]
    )


def apply_policy(
    df: DataFrame,
    key: TokenKey,
    policy: Policy = DEFAULT_POLICY,
    keep: tuple[str, ...] = (),
) -> DataFrame:
    """Return a row-level view of any raw table with ids tokenized and contact details masked.

    Blocked and aggregate-only columns are dropped. Columns not listed in the policy are also
    dropped unless they are named in ``keep``.
    """
    actions = {rule.column_name: rule.action for rule in policy}

    def apply_rule(name: str) -> Column | None:
        match actions.get(name):
            case Action.TOKENIZE:
                return tokenize_id(name, key).alias(f"{name.removesuffix('_id')}_token")
            case Action.MASK:
                return (MASKS[name](name) if name in MASKS else F.lit(FULL_MASK)).alias(
                    name
                )
            case Action.ALLOW_AGGREGATED | Action.ALLOW_GROUPED:
                return F.col(name)
            case None if name in keep:
                return F.col(name)
        return None

    return df.select(
        *[column for column in map(apply_rule, df.columns) if column is not None]
    )


def classify_columns(sources: RawSources, classification: DataFrame) -> DataFrame:
    """Return each source column with its policy rule, if any, and its non-empty cell count."""
    non_empty_counts = aggregate_source_columns(
        sources, filled_cells=lambda column: F.count_if(column != "")
    )
    return non_empty_counts.join(classification, "column_name", "left").select(
        "file_name", "column_name", "data_type", "risk_level", "action", "filled_cells"
    )
