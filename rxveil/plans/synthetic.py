"""Synthetic data sized to match a real member file, and defect injection for real tables."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from rxveil.jobs import ingest
from rxveil.plans.defaults import resolve_output_folder
from rxveil.quality.checks import build_quality_summary
from rxveil.sources.raw_csv import scan_sources
from rxveil.sources.tables import read_table
from rxveil.synthetic import defects, generators
from rxveil.synthetic.generators import CLAIMS_PER_MEMBER, DEFAULT_SEED

SMALLEST_SAMPLE = 500


def generate_members(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Generate one synthetic member per row of the member file.

    This lets tests and demos run without real data. Output is deterministic for a given seed.
    """
    member_count = read_table(spark, data_dir, "members").count()
    return generators.generate_members(spark, member_count, seed).drop("row_no")


def generate_enrollment(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Generate one synthetic enrollment per member id."""
    roster = generators.build_roster(read_table(spark, data_dir, "members"))
    return generators.generate_enrollment(roster, seed).drop("row_no")


def generate_pharmacy_claims(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Generate four synthetic claims per member id, each assigned to a random member."""
    roster = generators.build_roster(read_table(spark, data_dir, "members"))
    return generators.generate_claims(
        roster, CLAIMS_PER_MEMBER * roster.size, seed
    ).drop("row_no")


def generate_source_files(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Write three synthetic CSV sources with injected defects and count the defects detected.

    The detected counts should equal the injected counts, which tests the quality checks end to end.
    """
    member_count = max(read_table(spark, data_dir, "members").count(), SMALLEST_SAMPLE)
    output_path = (resolve_output_folder(spark, out_dir) / "synthetic_sources").path
    ingest.generate_source_files(spark, member_count, output_path, seed)
    return build_quality_summary(scan_sources(spark, output_path)).drop(
        "issue_count", "status"
    )


def inject_bad_values(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return the claims with five invalid dates and twelve blank amounts injected.

    The quality checks must detect these. Row selection is deterministic for a given seed.
    """
    claims = read_table(spark, data_dir, "pharmacy_claims", keep_nulls=True)
    return defects.inject_bad_values(
        claims, [defects.BAD_CLAIM_DATES, defects.BLANK_AMOUNTS], seed
    )


def inject_duplicates(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return the members with exact duplicates of six rows added."""
    members = read_table(spark, data_dir, "members", keep_nulls=True)
    return defects.inject_duplicates(members, defects.DUPLICATE_MEMBER_COUNT, seed)


def inject_orphans(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return the enrollments plus twelve orphan rows with no matching member."""
    return defects.inject_orphans(
        read_table(spark, data_dir, "enrollment", keep_nulls=True),
        read_table(spark, data_dir, "members", keep_nulls=True),
        defects.ORPHAN_ENROLLMENT_COUNT,
        partial(defects.orphan_enrollment, seed=seed),
    )
