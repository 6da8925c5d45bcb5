"""Suggested repairs for claim dates and amounts that the safe layer rejects.

The sender must confirm each suggestion: an ambiguous date like 03/04/2025 is parsed month first.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rxveil.functions.months import month_bucket
from rxveil.functions.parsing import coerce_date, coerce_number
from rxveil.functions.text import ColumnOrName, labels_where
from rxveil.operators.relational import drop_incomplete, with_computed_once

# Alternative date formats that senders are known to use.
FALLBACK_DATE_FORMATS = ("MM/dd/yyyy", "yyyyMMdd", "yyyy-MM-dd HH:mm:ss")


def parse_amount_lenient(column: ColumnOrName) -> Column:
    """Parse like ``coerce_number``, also accepting '$1,234.50', '(20.86)' (negative) and '20,46'."""
    signed = F.regexp_replace(F.trim(column), r"\A\((.*)\)\z", "-$1")
    without_currency = F.regexp_replace(signed, r"\A(-?)\$", "$1")
    return coerce_number(
        F.when(
            without_currency.rlike(r"\A-?\d+,\d\d\z"),
            F.translate(without_currency, ",", "."),
        )
        .when(
            without_currency.rlike(r"\A-?\d{1,3}(,\d{3})+\.\d\d\z"),
            F.translate(without_currency, ",", ""),
        )
        .otherwise(without_currency)
    )


def repairable_claims(claims: DataFrame) -> DataFrame:
    """Return claims with an invalid date or amount that lenient parsing can repair."""
    invalid_conditions = {
        "claim_date": coerce_date("claim_date").isNull(),
        "paid_amount": coerce_number("paid_amount").isNull(),
    }
    repair_columns = {
        "repaired_columns": labels_where(invalid_conditions),
        "claim_month": month_bucket(coerce_date("claim_date", FALLBACK_DATE_FORMATS)),
        "paid_amount": parse_amount_lenient("paid_amount"),
    }
    candidates = with_computed_once(
        claims.where(F.greatest(*invalid_conditions.values())), repair_columns
    )
    return drop_incomplete(candidates, repair_columns).select(
        "row_no", "claim_id", *repair_columns
    )
