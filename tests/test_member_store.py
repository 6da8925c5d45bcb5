"""Tests for the bucketed safe tables against the reference SQL joins."""

from functools import partial

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from rxveil.functions.masking import TokenKey
from rxveil.jobs.member_store import MemberStore
from rxveil.plans.defaults import DEMO_KEY
from rxveil.plans.sql import load_statements
from rxveil.sources.tables import read_sources
from tests.awkward import HOT_KEY_ID, VALID_IDS
from tests.support import (
    FILLER_BYTES,
    assert_same_table,
    write_padded_sources,
    make_input_table,
    get_physical_plan,
    query_rows,
    run_sql,
    measure_shuffle_bytes,
    get_scan_shuffle_flags,
    compute_expected_token,
)

JOINS = {
    "join_claims_first_plan": lambda store: store.with_first_plan(store.claims.read()),
    "join_claims_members": lambda store: store.with_member(
        store.claims.read(), "age_group"
    ),
    "join_enrollment_risk": lambda store: store.with_member(
        store.enrollment.read(), "risk_score"
    ),
}


@pytest.fixture(scope="module")
def store(spark, cluster_like, awkward_dir, tmp_path_factory):
    """Build a store from half of the claims, load the other half twice, then reopen it."""
    sources = read_sources(spark, awkward_dir)
    store_dir = str(tmp_path_factory.mktemp("store"))
    initial_df, late_df = (
        sources.pharmacy_claims.where(f"pmod(row_no, 2) = {n}") for n in range(2)
    )
    member_store = MemberStore.build(
        sources._replace(pharmacy_claims=initial_df), store_dir, DEMO_KEY
    )
    for _ in range(2):
        member_store.add_claims("late", late_df, DEMO_KEY)
    return MemberStore(spark, store_dir)


@pytest.mark.parametrize("name", JOINS)
def test_bucketed_joins_match_reference_sql_without_shuffle(store, awkward_dir, name):
    joined_df = JOINS[name](store).drop("slot", "row_no")
    assert "Exchange" not in joined_df._jdf.queryExecution().executedPlan().toString()
    expected = run_sql(awkward_dir, load_statements()[name]).select(joined_df.columns)
    assert_same_table(joined_df.toArrow(), expected)


def test_join_spreads_hot_key_across_all_buckets(store):
    joined_df = JOINS["join_claims_members"](store).withColumn(
        "task", F.spark_partition_id()
    )
    partition_ids = [
        row.task
        for row in joined_df.collect()
        if row.member_token == compute_expected_token(HOT_KEY_ID)
    ]
    assert len(set(partition_ids)) == store.layout["buckets"]
    assert max(map(partition_ids.count, partition_ids)) < len(partition_ids) / 3


@pytest.mark.parametrize("member_id, buckets", [(VALID_IDS[0], 1), (HOT_KEY_ID, 8)])
def test_member_claims_lookup_uses_bucket_pruning(
    store, awkward_dir, member_id, buckets
):
    claims_df = store.rows_of(store.claims, compute_expected_token(member_id))
    assert f"SelectedBucketsCount: {buckets} out of 8" in get_physical_plan(claims_df)
    expected = query_rows(
        awkward_dir, f"SELECT 1 FROM kept_claims WHERE member_id = '{member_id}'"
    )
    assert claims_df.count() == len(expected) > 0


def test_add_claims_avoids_member_shuffle_and_requires_same_token_key(
    spark, store, monkeypatch
):
    written_dfs = []
    original_save = DataFrameWriter.saveAsTable
    monkeypatch.setattr(
        DataFrameWriter,
        "saveAsTable",
        lambda writer, name: written_dfs.append(writer._df)
        or original_save(writer, name),
    )
    # This unknown ID is blank, so it gets the same null token as some existing members.
    unmatched_claim = {"member_id": "\n", "claim_date": "2025-1-1", "paid_amount": "1"}
    batch_df = make_input_table(spark, "pharmacy_claims", [unmatched_claim])
    store.add_claims("stranger", batch_df, DEMO_KEY)
    assert [
        is_shuffled for _, is_shuffled in get_scan_shuffle_flags(written_dfs[0])
    ] == [False]
    assert store.claims.read(["stranger"]).isEmpty()
    with pytest.raises(ValueError, match="another token key"):
        store.add_claims("wrong-key", batch_df, TokenKey("typo"))


def test_deferring_unmatched_ids_adds_no_extra_shuffle(spark, cluster_like, tmp_path):
    sources = read_sources(spark, write_padded_sources(tmp_path / "data"))
    store_dir = str(tmp_path / "store")
    build = partial(MemberStore.build, sources, store_dir, DEMO_KEY, hold_unknown=True)
    # The filler is hex-encoded, so one copy takes 2 * FILLER_BYTES.
    assert measure_shuffle_bytes(spark, build) < 3 * FILLER_BYTES
    member_store = MemberStore(spark, store_dir)
    assert (
        member_store.claims.read().count(),
        member_store.waiting["claims"].read().count(),
    ) == (1000, 10)
