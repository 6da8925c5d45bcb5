"""Detect sources whose dates do not match their declared format.

Rows from such a source would be dropped silently. Formats are never inferred for parsing, since
03/04/2025 is ambiguous; instead, matches are counted per candidate so a warning can suggest one.
"""

import logging
from collections.abc import Mapping, Sequence
from itertools import groupby
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType

from rxveil.functions.amounts import or_zero
from rxveil.functions.parsing import ISO_FORMAT, get_declared_formats, parse_date
from rxveil.functions.text import is_blank
from rxveil.operators.relational import union_all
from rxveil.schemas import (
    DATE_FIELDS,
    LONG,
    TEXT,
    source_file,
    build_schema,
    columns_of_type,
)

log = logging.getLogger(__name__)

FORMAT_MATCH_SCHEMA = build_schema(
    **columns_of_type(TEXT, "file_name", "column_name", "date_format"),
    **columns_of_type(
        LONG, "nonblank_cells", "unreadable_cells", "fitting_cells", "recovered_cells"
    ),
    **columns_of_type(BooleanType(), "warned", "suggested"),
)


class DateCheckConfig(NamedTuple):
    """Candidate formats, and the fraction of unparseable cells above which a warning is logged."""

    candidates: Sequence[str] = (
        ISO_FORMAT,
        "MM/dd/yyyy",
        "dd/MM/yyyy",
        "yyyyMMdd",
        "yyyy-dd-MM",
    )
    warn_above: float = 0.5


class FormatMatchStats(NamedTuple):
    """Match counts for one format and column. Recovered cells match it but no declared format."""

    file_name: str
    column_name: str
    date_format: str
    nonblank_cells: int
    unreadable_cells: int
    fitting_cells: int
    recovered_cells: int
    warned: bool
    suggested: bool


def check_dates(
    tables: Mapping[str, DataFrame], check: DateCheckConfig = DateCheckConfig()
) -> list[FormatMatchStats]:
    """Test the candidate formats on each date column, and warn if too many cells are unparseable.

    The warning suggests the candidates that recover the most cells. Cell values are never exposed.
    """
    columns = [(source, column) for source in tables for column in DATE_FIELDS[source]]
    counts_by_column = _count_format_matches(tables, columns, check.candidates)
    stats = []
    for source, column in columns:
        zeros = [0] * len(check.candidates)
        nonblank, unparseable, match_counts, recovered_counts = counts_by_column.get(
            column, (0, 0, zeros, zeros)
        )
        warned = unparseable > check.warn_above * nonblank
        for pattern, matched, recovered in zip(
            check.candidates, match_counts, recovered_counts
        ):
            metrics = (
                nonblank,
                unparseable,
                matched,
                recovered,
                warned,
                warned and 0 < recovered == max(recovered_counts),
            )
            stats.append(
                FormatMatchStats(source_file(source), column, pattern, *metrics)
            )
    for _, column_stats in groupby(
        (stat for stat in stats if stat.warned), lambda stat: stat.column_name
    ):
        _warn_unparseable_dates(list(column_stats))
    return stats


def _count_format_matches(
    tables: Mapping[str, DataFrame],
    columns: list[tuple[str, str]],
    candidates: Sequence[str],
) -> dict[str, tuple]:
    """Count format matches per column, grouping by value first so each is parsed only once."""

    def get_value_counts(source: str, column: str) -> DataFrame:
        declared_formats = get_declared_formats(tables[source], column)
        value_counts = tables[source].groupBy(F.col(column).alias("text")).count()
        return value_counts.withColumns(
            {
                "column_name": F.lit(column),
                "is_unreadable": parse_date("text", declared_formats).isNull(),
            }
        )

    def count_cells(condition: Column) -> Column:
        return or_zero(F.sum(F.when(condition, F.col("count"))))

    match_flags = [parse_date("text", [pattern]).isNotNull() for pattern in candidates]
    value_counts = union_all(
        get_value_counts(*column) for column in columns
    ).withColumn("fits", F.array(match_flags))
    match_flags, is_nonblank = [
        F.col("fits")[i] for i in range(len(match_flags))
    ], ~is_blank("text")
    totals = value_counts.groupBy("column_name").agg(
        count_cells(is_nonblank),
        count_cells(is_nonblank & F.col("is_unreadable")),
        F.array([count_cells(is_match) for is_match in match_flags]),
        F.array(
            [count_cells(is_match & F.col("is_unreadable")) for is_match in match_flags]
        ),
    )
    return {column: counts for column, *counts in totals.collect()}


def _warn_unparseable_dates(stats: list[FormatMatchStats]) -> None:
    suggested = (stat for stat in stats if stat.suggested)
    hints = [
        f"{stat.date_format} would read {stat.recovered_cells}" for stat in suggested
    ]
    log.warning(
        "%s: %d of the %d dates in %s fit no format in force; %s",
        stats[0].file_name,
        stats[0].unreadable_cells,
        stats[0].nonblank_cells,
        stats[0].column_name,
        ", ".join(hints) or "no candidate format fits them either",
    )
