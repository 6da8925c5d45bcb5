"""The six data-quality checks and the resulting status of each source.

Checks run on raw strings, before any cleaning. One cell can fail two checks: an empty amount
is both missing and unusable.
"""

import operator
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rxveil.functions.amounts import or_zero
from rxveil.functions.identifiers import is_valid_ssn
from rxveil.functions.parsing import coerce_number, parse_declared_date
from rxveil.functions.text import is_blank, or_empty
from rxveil.operators.relational import (
    distinct_keys,
    sum_by,
    union_all,
    anti_join_aggregated,
)
from rxveil.operators.sieve import prefilter_by_keys
from rxveil.schemas import (
    CLAIM_FIELDS,
    DATE_FIELDS,
    ENROLLMENT_FIELDS,
    MEMBER_FIELDS,
    QUALITY_CHECKS,
    source_file,
)
from rxveil.sources.tables import RawSources

# Issue count at which a source needs review. This is an absolute threshold: raise it with volume.
REVIEW_AT = 80
COUNTS = ("row_count", *QUALITY_CHECKS)
# At a billion rows, about 0.1% collide at this hash width and are compared unnecessarily.
HASH_BITS = 40

# Takes a table and a column name, and returns a predicate that is true for failing cells.
CellCheck = Callable[[DataFrame, str], Column]


def is_missing(table: DataFrame, column: str) -> Column:
    """Flag null or empty cells. Whitespace and the string 'None' count as present."""
    return or_empty(column) == ""


def is_invalid_date(table: DataFrame, column: str) -> Column:
    """Flag non-blank cells that are not a valid date in any of the column's declared formats."""
    return parse_declared_date(table, column).isNull() & ~is_blank(column)


def is_invalid_ssn(table: DataFrame, column: str) -> Column:
    """Flag cells that do not match the SSN format, including blank ones."""
    return ~is_valid_ssn(column)


def is_unusable_amount(table: DataFrame, column: str) -> Column:
    """Flag blank or non-numeric cells."""
    return coerce_number(column).isNull()


CELL_TESTS: dict[str, CellCheck] = {
    "missing_values": is_missing,
    "invalid_dates": is_invalid_date,
    "invalid_ssns": is_invalid_ssn,
    "null_paid_amounts": is_unusable_amount,
}


@dataclass(frozen=True)
class QualityRules:
    """Defines which checks apply to which fields of a source."""

    fields: tuple[str, ...]
    optional: tuple[str, ...] = ()
    dates: tuple[str, ...] = ()
    ssns: tuple[str, ...] = ()
    amounts: tuple[str, ...] = ()
    needs_member: bool = False

    def checked_fields(self, check: str) -> tuple[str, ...]:
        """Return the fields a check covers, or an empty tuple if it does not apply to this source."""
        return {
            "missing_values": tuple(
                name for name in self.fields if name not in self.optional
            ),
            "duplicate_rows": self.fields,
            "invalid_dates": self.dates,
            "unmatched_member_ids": ("member_id",) if self.needs_member else (),
            "invalid_ssns": self.ssns,
            "null_paid_amounts": self.amounts,
        }[check]


CLAIM_RULES = QualityRules(
    CLAIM_FIELDS,
    dates=DATE_FIELDS["pharmacy_claims"],
    amounts=("paid_amount",),
    needs_member=True,
)
SOURCE_RULES = {
    "members": QualityRules(MEMBER_FIELDS, ssns=("ssn",)),
    "enrollment": QualityRules(
        ENROLLMENT_FIELDS,
        optional=("termination_date",),
        dates=DATE_FIELDS["enrollment"],
        needs_member=True,
    ),
    "pharmacy_claims": CLAIM_RULES,
}


def build_quality_summary(
    sources: RawSources,
    review_at: int = REVIEW_AT,
    per_id: Mapping[str, DataFrame] | None = None,
) -> DataFrame:
    """Return one row of issue counts and status per source, including empty sources.

    ``per_id`` maps source names to precomputed counts; see ``aggregate_check_counts``.
    """
    per_id = per_id or {}
    counts = union_all(
        count_issues(
            table, SOURCE_RULES[name], sources.members, per_id=per_id.get(name)
        ).select(F.lit(source_file(name)).alias("file_name"), *COUNTS)
        for name, table in sources.by_name().items()
    )
    return with_quality_status(counts, review_at)


def count_issues(
    table: DataFrame,
    rules: QualityRules,
    members: DataFrame,
    by: Sequence[str] = (),
    per_id: DataFrame | None = None,
) -> DataFrame:
    """Count the rows and the failures of all six checks, overall or per group.

    Cell checks run map-side. Only rows that may share a hash with another are shuffled in full,
    to be compared field by field. See ``aggregate_check_counts`` for ``per_id``.
    """
    df = table.select(*dict.fromkeys([*by, *rules.fields]))
    short_hash = F.shiftrightunsigned(F.xxhash64(*df.columns), 64 - HASH_BITS)
    hashed = df.withColumn("_hash", short_hash)
    duplicate_hashes = hashed.groupBy("_hash").count().where("count > 1")
    duplicate_counts = (
        prefilter_by_keys(hashed, duplicate_hashes, "_hash")
        .doubtful.groupBy(*df.columns)
        .agg(F.lit(0).cast("long").alias("copies"), (F.count("*") - 1).alias("repeats"))
    )
    base_rows = df.withColumns(
        {"copies": F.lit(1).cast("long"), "repeats": F.lit(0).cast("long")}
    )
    return aggregate_check_counts(
        base_rows.unionByName(duplicate_counts), rules, members, by, per_id
    )


def count_failed_cells(table: DataFrame, rules: QualityRules) -> dict[str, Column]:
    """Map each cell-level check to an expression that counts a row's failing cells."""

    def count_failures(check: str) -> Column:
        failures = [
            CELL_TESTS[check](table, name) for name in rules.checked_fields(check)
        ]
        return reduce(
            operator.add, [failure.cast("int") for failure in failures], F.lit(0)
        )

    return {check: count_failures(check) for check in CELL_TESTS}


def aggregate_check_counts(
    records: DataFrame,
    rules: QualityRules,
    members: DataFrame,
    by: Sequence[str] = (),
    per_id: DataFrame | None = None,
) -> DataFrame:
    """Sum check counts over records that each represent ``copies`` rows and ``repeats`` duplicates.

    Counts are pre-aggregated by member id before joining the member table, so a skewed id
    is a single row in that join. That shuffle is skipped if ``per_id`` already provides the
    ``row_count`` for each group and member id.
    """
    row_weight = F.col("copies")
    counts = {"row_count": row_weight, "duplicate_rows": F.col("repeats")}
    counts |= {
        check: failures * row_weight
        for check, failures in count_failed_cells(records, rules).items()
    }
    columns = [count.alias(name) for name, count in counts.items()]

    if rules.needs_member and per_id is None:
        known_ids = distinct_keys(members, "member_id").withColumn(
            "_known", F.lit(True)
        )
        partial_counts = (
            sum_by(records.select(*by, "member_id", *columns), [*by, "member_id"])
            .join(known_ids, "member_id", "left")
            .withColumn(
                "unmatched_member_ids", F.when(F.isnull("_known"), F.col("row_count"))
            )
        )
    else:
        partial_counts = records.select(
            *by, *columns, F.lit(0).alias("unmatched_member_ids")
        )
        if rules.needs_member:
            unmatched_ids = anti_join_aggregated(per_id, members, "member_id")
            unmatched_counts = unmatched_ids.select(
                *by, F.col("row_count").alias("unmatched_member_ids")
            )
            partial_counts = union_all(
                [partial_counts, unmatched_counts], fill_missing=True
            )
    return partial_counts.groupBy(*by).agg(
        *[or_zero(F.sum(name)).alias(name) for name in COUNTS]
    )


def with_issue_count(counts: DataFrame) -> DataFrame:
    """Add ``issue_count``, the sum of the check columns present in the table."""
    checks = [F.col(name) for name in QUALITY_CHECKS if name in counts.columns]
    return counts.withColumn("issue_count", reduce(operator.add, checks))


def with_quality_status(counts: DataFrame, review_at: int = REVIEW_AT) -> DataFrame:
    """Add ``issue_count`` and a ``status`` of 'Passed', 'Warning' or 'Needs Review'."""
    issue_count = F.col("issue_count")
    status = F.when(issue_count == 0, "Passed").when(issue_count < review_at, "Warning")
    return with_issue_count(counts).withColumn(
        "status", status.otherwise("Needs Review")
    )


def sum_quality_issues(summary: DataFrame) -> DataFrame:
    """Return a single row with the total issue count across all sources."""
    return summary.agg(or_zero(F.sum("issue_count")).alias("data_quality_issue_count"))


def build_pharmacy_scorecard(claims: DataFrame, members: DataFrame) -> DataFrame:
    """Return the claim check counts and issues per row for each submitting pharmacy."""
    counts = count_issues(claims, CLAIM_RULES, members, by=["pharmacy_name"]).drop(
        "invalid_ssns"
    )
    return with_issue_count(counts).withColumn(
        "issues_per_row", F.col("issue_count") / F.col("row_count")
    )
