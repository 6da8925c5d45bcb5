"""Inject an exact number of defects into any table that has a unique ``row_no``."""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rxveil.functions.amounts import or_zero
from rxveil.functions.draws import DeterministicRandom
from rxveil.operators.ordering import NumberedTable
from rxveil.operators.relational import isin_integers
from rxveil.sources.tables import RawSources
from rxveil.synthetic.generators import (
    CLAIMS_PER_MEMBER,
    DEFAULT_SEED,
    generate_claims,
    generate_enrollment,
    generate_members,
    generate_numbered_rows,
    build_roster,
)


class BadValue(NamedTuple):
    """A defect that sets ``column`` to ``value``; ``rows`` is the number of rows affected."""

    column: str
    value: str
    rows: int


# Defects injected into the sample sources.
BLANK_MEMBER_IDS = BadValue("member_id", "", 4)
DUPLICATE_MEMBER_COUNT = 6
ORPHAN_ENROLLMENT_COUNT = 12
BAD_START_DATES = BadValue("effective_date", "not-a-date", 5)
ORPHAN_CLAIM_COUNT = 10
BAD_CLAIM_DATES = BadValue("claim_date", "bad-date", 5)
BLANK_AMOUNTS = BadValue("paid_amount", "", 12)
DUPLICATE_CLAIM_COUNT = 8

ORPHAN_PREFIX = "MISSING"
ORPHAN_START_DATE = "2026-02-01"


def sample_row_numbers(
    df: DataFrame, count: int, label: str, seed: int = DEFAULT_SEED
) -> list[int]:
    """Sample ``count`` values of ``row_no`` without replacement, independent of row order.

    Each task returns only its ``count`` smallest random keys, avoiding a full sort or shuffle.
    """
    random_keys = df.select(
        DeterministicRandom(seed, "row_no").lot(label).alias("lot"), "row_no"
    )
    return [
        row.row_no
        for row in random_keys.orderBy("lot", "row_no").limit(count).collect()
    ]


def inject_bad_values(
    df: DataFrame, defects: Sequence[BadValue], seed: int = DEFAULT_SEED
) -> DataFrame:
    """Apply each defect to its own sample of rows, and flag those rows as ``corrupted``."""
    samples_by_defect = {
        defect: sample_row_numbers(df, defect.rows, defect.column, seed)
        for defect in defects
    }
    for defect, row_numbers in samples_by_defect.items():
        df = _apply_defect(df, defect, row_numbers)
    corrupted_row_numbers = sorted(
        {row_no for row_numbers in samples_by_defect.values() for row_no in row_numbers}
    )
    return df.withColumn("corrupted", isin_integers("row_no", corrupted_row_numbers))


def inject_duplicates(df: DataFrame, count: int, seed: int = DEFAULT_SEED) -> DataFrame:
    """Append exact duplicates of ``count`` sampled rows, flagged as ``is_copy``."""
    duplicates = df.where(
        isin_integers("row_no", sample_row_numbers(df, count, "copy", seed))
    )
    return _union_with_flag(df, duplicates, "is_copy")


def inject_orphans(
    child_df: DataFrame,
    members: DataFrame,
    count: int,
    make_rows: Callable[[NumberedTable], DataFrame],
) -> DataFrame:
    """Append orphan rows for ``count`` ids not in ``members``, flagged as ``injected``.

    ``make_rows`` builds child rows from a roster of those ids, with ``row_no`` starting at 1.
    """
    max_row_no = child_df.agg(or_zero(F.max("row_no"))).first()[0]
    orphans = make_rows(
        NumberedTable(generate_unused_member_ids(members, count), count)
    )
    return _union_with_flag(
        child_df, _offset_row_numbers(orphans, max_row_no), "injected"
    )


def generate_unused_member_ids(members: DataFrame, count: int) -> DataFrame:
    """Generate MISSING000, MISSING001, etc., appending '_' to each id until it is unused."""
    existing_ids = members.where(F.col("member_id").startswith(ORPHAN_PREFIX)).select(
        "member_id"
    )
    base_ids = _generate_orphan_base_ids(members.sparkSession, count)
    # The shortest unused id is either the base id or an existing id with one more '_'.
    suffixed_ids = existing_ids.select(
        F.concat("member_id", F.lit("_")).alias("member_id")
    )
    unused_ids = (
        suffixed_ids.union(base_ids.select("stem"))
        .distinct()
        .subtract(existing_ids.distinct())
    )
    return (
        base_ids.join(
            unused_ids, F.col("stem") == F.regexp_replace("member_id", r"_+\z", "")
        )
        .groupBy("member_no")
        .agg(F.min("member_id").alias("member_id"))
    )


def orphan_enrollment(ids: NumberedTable, seed: int = DEFAULT_SEED) -> DataFrame:
    """Generate open-ended enrollments numbered from E999000, valid except for ``member_id``."""
    return generate_enrollment(ids, seed).withColumns(
        {
            "enrollment_id": F.format_string("E999%03d", F.col("row_no") - 1),
            "effective_date": F.lit(ORPHAN_START_DATE),
            "termination_date": F.lit(""),
        }
    )


def generate_sample_sources(
    spark: SparkSession, member_count: int, seed: int = DEFAULT_SEED
) -> RawSources:
    """Generate the three synthetic sources with the sample defects, at most one per row."""

    def build_orphan_roster(count: int) -> NumberedTable:
        return NumberedTable(
            _generate_orphan_base_ids(spark, count).toDF("member_no", "member_id"),
            count,
        )

    members = generate_members(spark, member_count, seed)
    members = _inject_disjoint_defects(
        members, member_count, [BLANK_MEMBER_IDS], DUPLICATE_MEMBER_COUNT, seed
    )
    ids = build_roster(members)

    enrollment = _inject_disjoint_defects(
        generate_enrollment(ids, seed), ids.size, [BAD_START_DATES], 0, seed
    )
    orphaned_enrollment = orphan_enrollment(
        build_orphan_roster(ORPHAN_ENROLLMENT_COUNT), seed
    )

    claim_count = CLAIMS_PER_MEMBER * member_count
    claims = generate_claims(ids, claim_count, seed)
    claims = _inject_disjoint_defects(
        claims,
        claim_count,
        [BAD_CLAIM_DATES, BLANK_AMOUNTS],
        DUPLICATE_CLAIM_COUNT,
        seed,
    )
    orphaned_claims = generate_claims(
        build_orphan_roster(ORPHAN_CLAIM_COUNT), ORPHAN_CLAIM_COUNT, seed
    )
    orphaned_claims = orphaned_claims.withColumn(
        "claim_id", F.format_string("CX%06d", "row_no")
    )

    return RawSources(
        members,
        enrollment.unionByName(_offset_row_numbers(orphaned_enrollment, ids.size)),
        claims.unionByName(_offset_row_numbers(orphaned_claims, 2 * claim_count)),
    )


def _inject_disjoint_defects(
    df: DataFrame,
    row_count: int,
    defects: Sequence[BadValue],
    duplicate_count: int,
    seed: int,
) -> DataFrame:
    """Inject defects and duplicates into disjoint subsets of one sample of rows 1 to ``row_count``."""
    sample_size = sum(defect.rows for defect in defects) + duplicate_count
    if row_count < sample_size:
        raise ValueError(f"{sample_size} defects do not fit into {row_count} rows")
    row_numbers = sample_row_numbers(
        generate_numbered_rows(df.sparkSession, row_count),
        sample_size,
        defects[0].column,
        seed,
    )
    for defect in defects:
        df = _apply_defect(df, defect, [row_numbers.pop() for _ in range(defect.rows)])
    duplicate_pair = F.when(
        isin_integers("row_no", row_numbers),
        F.array("row_no", F.col("row_no") + row_count),
    )
    return df.withColumn(
        "row_no", F.explode(duplicate_pair.otherwise(F.array("row_no")))
    )


def _apply_defect(df: DataFrame, defect: BadValue, row_numbers: list[int]) -> DataFrame:
    corrupted_column = F.when(
        isin_integers("row_no", row_numbers), defect.value
    ).otherwise(F.col(defect.column))
    return df.withColumn(defect.column, corrupted_column)


def _generate_orphan_base_ids(spark: SparkSession, count: int) -> DataFrame:
    base_id = F.format_string(f"{ORPHAN_PREFIX}%03d", F.col("row_no") - 1)
    return (
        generate_numbered_rows(spark, count)
        .select("row_no", base_id)
        .toDF("member_no", "stem")
    )


def _offset_row_numbers(df: DataFrame, offset: int) -> DataFrame:
    return df.withColumn("row_no", F.col("row_no") + offset)


def _union_with_flag(df: DataFrame, added_df: DataFrame, flag_column: str) -> DataFrame:
    return df.withColumn(flag_column, F.lit(False)).unionByName(
        added_df.withColumn(flag_column, F.lit(True))
    )
