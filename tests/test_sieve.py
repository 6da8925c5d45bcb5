"""Test Bloom filter joins against the equivalent built-in joins."""

import pytest

from rxveil.operators import sieve
from tests.support import bag

pytestmark = pytest.mark.usefixtures("cluster_like")


@pytest.mark.parametrize("words", [4, sieve.WORDS])
def test_joins_are_exact_with_nulls_duplicates_and_saturated_filter(
    spark, monkeypatch, words
):
    monkeypatch.setattr(sieve, "WORDS", words)
    df = spark.range(900).selectExpr("nullif(id % 300, 7) AS key", "id AS row_no")
    keys_df = spark.range(150).selectExpr("nullif(id % 100 * 2, 8) AS key")
    matched = bag(df.join(keys_df, "key", "left_semi"))
    assert bag(sieve.semi_join_dense(df, keys_df, "key")) == matched
    assert bag(sieve.semi_join_sparse(df, keys_df, "key")) == matched
    assert bag(sieve.anti_join_sparse(df, keys_df, "key")) == bag(df) - matched
