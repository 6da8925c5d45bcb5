"""Generalisation of clinical fields before they leave the raw layer."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from rxveil.functions.parsing import coerce_number
from rxveil.functions.text import ColumnOrName, as_column
from rxveil.schemas import SCORE

HIGH_RISK_THRESHOLD = Decimal("0.72")
# Sentinel value that the member system uses for a member without a diagnosis.
NO_CONDITION = "None"


def parse_risk_score(text: ColumnOrName) -> Column:
    """Parse a risk score. Missing or invalid scores default to 0, which lowers averages."""
    return F.coalesce(coerce_number(text, SCORE), F.lit(0).cast(SCORE))


def high_risk_flag(
    score: ColumnOrName, threshold: Decimal = HIGH_RISK_THRESHOLD
) -> Column:
    """Return true if the score is at or above the threshold."""
    return as_column(score) >= F.lit(threshold)


def condition_flag(diagnosis: ColumnOrName) -> Column:
    """Return false only for the exact string 'None'. A blank does not rule out a condition."""
    return ~as_column(diagnosis).eqNullSafe(NO_CONDITION)


def risk_band(score: ColumnOrName) -> Column:
    """Bucket a score into bands 0 to 9, each 0.1 wide. Out-of-range scores are clamped."""
    return F.least(F.greatest(F.floor(as_column(score) * 10), F.lit(0)), F.lit(9)).cast(
        "int"
    )
