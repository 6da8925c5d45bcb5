"""Tests for the shuffle volume of data quality checks."""

from rxveil.quality.checks import CLAIM_RULES, count_issues
from rxveil.sources.tables import read_sources
from tests.support import FILLER_BYTES, write_padded_sources, measure_shuffle_bytes


def test_shuffles_full_rows_only_for_duplicate_candidates(
    spark, cluster_like, tmp_path
):
    members, _, claims = read_sources(spark, write_padded_sources(tmp_path))
    issue_counts = count_issues(claims, CLAIM_RULES, members)
    assert measure_shuffle_bytes(spark, issue_counts.collect) < FILLER_BYTES / 4
    (result,) = issue_counts.collect()
    assert (result.row_count, result.duplicate_rows, result.unmatched_member_ids) == (
        1010,
        10,
        10,
    )
