"""Run individual quality checks on any table, with breakdowns for root-cause analysis.

Invalid values are reported by pattern, such as '99/99/9999' or '$9.99', which reveals the
formatting error without exposing the value. Each breakdown sums to its check's count.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rxveil.functions.text import ColumnOrName, or_empty
from rxveil.operators.relational import anti_join_aggregated
from rxveil.quality.checks import CELL_TESTS, is_missing

FAILURE_TYPE = "struct<column_name: string, pattern: string>"


def to_value_pattern(text: ColumnOrName) -> Column:
    """Replace each digit with '9' and each run of letters with a single 'a'."""
    return F.regexp_replace(
        F.regexp_replace(or_empty(text), r"\p{N}", "9"), r"[\p{L}\p{M}]+", "a"
    )


def dq_missing_values(table: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count the missing values in each column."""
    counts = table.agg(
        *[F.count_if(is_missing(table, name)).alias(name) for name in columns]
    )
    return counts.unpivot([], list(columns), "column_name", "missing_values")


def dq_invalid_dates(table: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count non-blank values that are not valid dates, by column and pattern."""
    return _count_failures_by_pattern(table, columns, "invalid_dates")


def dq_invalid_ssns(table: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count values that do not match the SSN format, by column and pattern."""
    return _count_failures_by_pattern(table, columns, "invalid_ssns")


def dq_null_amounts(table: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count blank or non-numeric values, by column and pattern."""
    return _count_failures_by_pattern(table, columns, "null_paid_amounts")


def dq_duplicate_rows(table: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each duplicated record's first and last row number and its count of extra copies."""
    return (
        table.groupBy(*columns)
        .agg(
            F.min("row_no").alias("first_row_no"),
            F.max("row_no").alias("last_row_no"),
            (F.count("*") - 1).alias("duplicate_rows"),
        )
        .where("duplicate_rows > 0")
        .drop(*columns)
    )


def dq_unmatched_ids(child: DataFrame, parent: DataFrame, join_key: str) -> DataFrame:
    """Count the keys missing from the parent and the child rows that reference them, by pattern."""
    return (
        anti_join_aggregated(child.groupBy(join_key).count(), parent, join_key)
        .groupBy(to_value_pattern(join_key).alias("pattern"))
        .agg(F.count("*").alias("distinct_ids"), F.sum("count").alias("unmatched_rows"))
    )


def _count_failures_by_pattern(
    table: DataFrame, columns: Sequence[str], check: str
) -> DataFrame:
    """Count a check's failures by column and pattern.

    Columns missing from the table are skipped; if none are present, the result is empty.
    """
    failures = [
        F.when(
            CELL_TESTS[check](table, name),
            F.struct(F.lit(name), to_value_pattern(name)),
        )
        for name in columns
        if name in table.columns
    ]
    typed_failures = [
        failure.cast(FAILURE_TYPE) for failure in (*failures, F.lit(None))
    ]
    return (
        table.select(F.inline(F.array_compact(F.array(*typed_failures))))
        .groupBy("column_name", "pattern")
        .agg(F.count("*").alias(check))
    )
