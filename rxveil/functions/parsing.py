"""Lenient parsing of raw strings. Invalid values become null regardless of ANSI mode."""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from rxveil.functions.text import ColumnOrName
from rxveil.schemas import MONEY

ISO_FORMAT = "yyyy-M-d"
FORMATS_KEY = "date_formats"
DATE_FIELD_PATTERNS = {
    "yyyy": "[0-9]{4}",
    **dict.fromkeys(("yy", "MM", "dd"), "[0-9]{2}"),
    **dict.fromkeys(("M", "d"), "[0-9]{1,2}"),
}
# Stricter than Spark's casts, which also accept a bare year, a trailing time and tab padding.
ISO_DATE = r"\A(?!0000)[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\z"
DIGITS = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)"
PLAIN_NUMBER = rf"\A{DIGITS}\z"
SCIENTIFIC_NUMBER = rf"\A{DIGITS}[eE][+-]?[0-9]++\z"
# Well below the smallest positive value that any decimal type can represent.
UNDERFLOW_THRESHOLD = 1e-40


def coerce_date(text: ColumnOrName, fallback_formats: Sequence[str] = ()) -> Column:
    """Parse a date with ``parse_date``, trying ``yyyy-M-d`` before any fallback formats."""
    return parse_date(text, (ISO_FORMAT, *fallback_formats))


def parse_date(text: ColumnOrName, formats: Sequence[str]) -> Column:
    """Trim spaces and parse a date. Return null if it is invalid or outside years 1 to 9999.

    ``formats`` are Spark datetime patterns, and the first full match is used. Formats are never
    inferred from the data, because the result would then depend on row order.
    """
    trimmed = F.trim(text)

    def parse_with_format(fmt: str) -> Column:
        if fmt == ISO_FORMAT:
            return F.when(trimmed.rlike(ISO_DATE), trimmed.try_cast("date"))
        parsed = F.try_to_date(
            F.when(trimmed.rlike(_date_format_to_regex(fmt)), trimmed), fmt
        )
        return F.when(F.year(parsed).between(1, 9999), parsed)

    return F.coalesce(*map(parse_with_format, formats))


def declare_date_formats(
    df: DataFrame, column: str, formats: Sequence[str]
) -> DataFrame:
    """Store a string column's date formats in its metadata without changing its values."""
    if isinstance(formats, str) or not formats:
        raise ValueError(f"{column} needs a list of at least one date format")
    return df.withMetadata(column, {FORMATS_KEY: list(formats)})


def get_declared_formats(df: DataFrame, column: str) -> list[str]:
    """Return the date formats from a column's metadata, defaulting to ``yyyy-M-d``."""
    return df.schema[column].metadata.get(FORMATS_KEY, [ISO_FORMAT])


def parse_declared_date(df: DataFrame, column: str) -> Column:
    """Parse a string column as dates using the formats from ``get_declared_formats``."""
    return parse_date(column, get_declared_formats(df, column))


def _date_format_to_regex(fmt: str) -> str:
    """Convert a date format to an anchored regex, e.g. 'yyyy' to exactly four unsigned digits."""
    parts = [
        (
            DATE_FIELD_PATTERNS.get(part[0], ".+?")
            if part[0][0].isalpha()
            else re.escape(part[0].strip("'"))
        )
        for part in re.finditer(r"([A-Za-z])\1*|'[^']*'|.", fmt)
    ]
    return rf"\A{''.join(parts)}\z"


def coerce_number(text: ColumnOrName, dtype: DecimalType = MONEY) -> Column:
    """Parse a decimal, rounding half away from zero. Return null on invalid input or overflow.

    Signs and exponents are accepted. 'NaN', 'inf', currency signs and commas are not.
    """
    trimmed = F.trim(text)
    number = trimmed.try_cast(dtype)
    # The decimal cast rejects '0e99' and would expand '1e-999999999' digit by digit.
    underflows = F.abs(trimmed.try_cast("double")) < UNDERFLOW_THRESHOLD
    return F.when(trimmed.rlike(PLAIN_NUMBER), number).when(
        trimmed.rlike(SCIENTIFIC_NUMBER),
        F.when(underflows, F.lit(0).cast(dtype)).otherwise(number),
    )
