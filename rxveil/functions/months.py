"""Time-zone-independent conversions between dates, month labels and month indexes."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from rxveil.functions.text import ColumnOrName, as_column


def month_bucket(date_col: ColumnOrName) -> Column:
    """Format a date or timestamp as ``yyyy-MM``."""
    return F.substring(as_column(date_col).cast("date").cast("string"), 1, 7)


def month_number(date_col: ColumnOrName) -> Column:
    """Return the month index (months since January of year 0). Consecutive months differ by one."""
    return F.year(date_col) * 12 + F.month(date_col) - 1


def month_start(month_index: ColumnOrName) -> Column:
    """Return the first day of the month for a month index."""
    month_index = as_column(month_index)
    return F.make_date((month_index / 12).cast("int"), month_index % 12 + 1, F.lit(1))


def month_label(month_index: ColumnOrName) -> Column:
    """Format a month index as ``yyyy-MM``."""
    return month_bucket(month_start(month_index))
