"""Exact monetary totals, safe division and number formatting for dashboards."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from rxveil.functions.text import ColumnOrName, as_column
from rxveil.schemas import MONEY_TOTAL


def or_zero(value: ColumnOrName) -> Column:
    """Replace null with 0, e.g. after an outer join or an empty sum."""
    return F.coalesce(value, F.lit(0))


def money_total(amount: ColumnOrName) -> Column:
    """Sum amounts exactly (0 if none), keeping the same decimal type across re-aggregations."""
    return or_zero(F.sum(amount)).cast(MONEY_TOTAL)


def ratio(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return ``numerator / denominator`` as a double, or null unless ``denominator > 0``."""
    denominator = as_column(denominator)
    return F.when(
        denominator > 0,
        F.try_divide(as_column(numerator).cast("double"), denominator.cast("double")),
    )


def format_count(count: ColumnOrName) -> Column:
    """Format a count like '1,234', regardless of locale."""
    return F.format_number(count, 0)


def format_money(amount: ColumnOrName, places: int = 2) -> Column:
    """Format an amount like '$1,234.56', using half-even rounding."""
    return F.concat(F.lit("$"), F.format_number(amount, places))


def format_dollars(amount: ColumnOrName) -> Column:
    """Format an amount in whole dollars, like '$1,235'."""
    return format_money(amount, places=0)


def format_risk(score: ColumnOrName) -> Column:
    """Format a risk score to two decimal places, like '0.50'."""
    return F.translate(F.format_number(score, 2), ",", "")


def format_out_of_100(score: ColumnOrName) -> Column:
    """Format a score like '91/100'."""
    return F.concat(as_column(score).cast("string"), F.lit("/100"))
