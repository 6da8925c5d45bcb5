"""Test sketch-based estimates against exact aggregates."""

from bisect import bisect_left, bisect_right

import pytest

from rxveil.analytics import sketches
from rxveil.plans import spend as reports
from rxveil.sources.tables import read_sources
from tests.support import bag, query_rows, get_sample_data_dir


@pytest.fixture(params=["awkward", "sample"])
def data_dir(request, awkward_dir):
    return awkward_dir if request.param == "awkward" else get_sample_data_dir("sf0.1")


def test_member_estimates_are_within_tolerance_at_every_grouping_level(spark, data_dir):
    exact_sql = """
        SELECT ['cell', 'month', 'class', 'all'][grouping(claim_month, drug_class) + 1],
               coalesce(claim_month, '*'), coalesce(drug_class, '*'), count(*),
               count(DISTINCT member_id)
        FROM kept_claims WHERE member_token IS NOT NULL GROUP BY CUBE (claim_month, drug_class)
    """
    expected = sorted(tuple(row.values()) for row in query_rows(data_dir, exact_sql))
    actual = sorted(reports.approx_members_with_claims(spark, data_dir).collect())
    assert [row[:4] for row in actual] == [row[:4] for row in expected]
    for (*_, estimate), (*_, exact_count) in zip(actual, expected):
        assert abs(estimate - exact_count) <= max(0.05 * exact_count, 2)


def test_member_estimates_are_independent_of_duplicates_and_partitioning(spark):
    members, _, claims = read_sources(spark, get_sample_data_dir("sf0.1"))

    def compute_estimates(df):
        sketches_df = sketches.build_member_sketches(df, members)
        return bag(sketches.estimate_members(sketches_df).drop("claim_count"))

    duplicated_df = claims.union(claims.where("row_no % 3 = 0")).repartition(5)
    assert compute_estimates(claims.coalesce(1)) == compute_estimates(duplicated_df)


def test_quantile_estimates_are_observed_values_within_rank_tolerance(spark, data_dir):
    exact_sql = "SELECT drug_class, list_sort(list(paid_amount)) AS paid FROM kept_claims GROUP BY 1"
    amounts = {
        row["drug_class"]: row["paid"] for row in query_rows(data_dir, exact_sql)
    }
    actual = reports.approx_paid_amount_quantiles(spark, data_dir).collect()
    assert sorted(row.drug_class for row in actual) == sorted(amounts)
    for row in actual:
        paid = amounts[row.drug_class]
        assert (row.claim_count, row.min_paid, row.max_paid) == (
            len(paid),
            paid[0],
            paid[-1],
        )
        for name, quantile in sketches.AMOUNT_QUANTILES.items():
            min_rank = bisect_left(paid, row[name]) + 1
            max_rank = bisect_right(paid, row[name])
            tolerance = 0.001 * len(paid) + 1
            assert min_rank <= max_rank
            assert min_rank - tolerance <= quantile * len(paid) <= max_rank + tolerance
