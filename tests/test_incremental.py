"""Tests that incremental loads are unaffected by replays, restarts and batch order."""

from functools import partial
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from rxveil.jobs.claim_store import ClaimStore
from rxveil.jobs.current_state import backfill_batches
from rxveil.jobs.ingest import ClaimDeliveries
from rxveil.operators.relational import union_all
from rxveil.plans.defaults import DEMO_KEY
from rxveil.plans.sql import load_statements
from rxveil.privacy.safe_layer import get_distinct_member_ids
from rxveil.sources.batches import BatchLog
from rxveil.sources.tables import read_table
from tests.support import (
    FILLER_BYTES,
    CLUSTER_LIKE_SETTINGS,
    Stop,
    bag,
    write_padded_sources,
    fail_once,
    run_sql,
    session_settings,
    measure_shuffle_bytes,
)


@pytest.fixture
def table(spark, awkward_dir):
    return lambda name: read_table(spark, awkward_dir, name)


@pytest.fixture
def expected(awkward_dir):
    return lambda report: run_sql(awkward_dir, load_statements()[report])


@pytest.fixture
def store(spark, tmp_path):
    return ClaimStore(spark, tmp_path / "safe", tmp_path / "quarantine", DEMO_KEY)


def reverse_and_replay_batches(feed_df, sequence_col):
    batches = list(backfill_batches(feed_df, sequence_col, 4).items())
    return batches[::-1] + batches[:2]


def test_backfill_processes_each_row_once_when_feed_grows(table):
    claims_df = table("pharmacy_claims")
    initial_batches = backfill_batches(claims_df.where("row_no < 900"), "row_no", 2)
    new_batches = backfill_batches(
        claims_df, "row_no", 3, done=["member-file", *initial_batches]
    )
    assert bag(union_all([*initial_batches.values(), *new_batches.values()])) == bag(
        claims_df
    )
    assert (
        backfill_batches(claims_df, "row_no", 3, done=[*initial_batches, *new_batches])
        == {}
    )


@pytest.mark.parametrize("members_then", ["member_id < 'M00000070'", "true"])
def test_retried_load_preserves_quarantine_split_when_members_change(
    store, table, members_then, monkeypatch
):
    claims_df = table("pharmacy_claims")
    member_ids_df = get_distinct_member_ids(table("members"))
    fail_once(monkeypatch, BatchLog, "append", when=lambda log, *_: log is store.safe)
    with pytest.raises(Stop):
        store.load("all", claims_df, member_ids_df.where(members_then))
    store.load("all", claims_df, member_ids_df.where("member_id > 'M00000030'"))
    safe_df = store.safe.read().select("row_no")
    quarantined_df = store.quarantine.read().select("row_no")
    assert bag(safe_df.union(quarantined_df)) == bag(claims_df.select("row_no"))


def test_delivery_ingestion_is_idempotent(
    spark, table, expected, tmp_path, monkeypatch
):
    lines_df = table("claim_file_lines")
    deliveries = ClaimDeliveries(spark, tmp_path)
    fail_once(
        monkeypatch,
        BatchLog,
        "append",
        when=lambda log, *_: log is deliveries.quarantine,
    )
    with pytest.raises(Stop):
        deliveries.ingest(lines_df.where("file_name < 'file3'"))
    deliveries.ingest(lines_df)
    deliveries.ingest(lines_df)

    loaded_df = deliveries.claims.read().select("line_id", F.lit("loaded"))
    quarantined_df = deliveries.quarantine.read()
    expected_outcomes = expected("ingest_claim_files").select(["line_id", "outcome"])
    assert bag(loaded_df.union(quarantined_df.select("line_id", "outcome"))) == bag(
        expected_outcomes
    )
    assert quarantined_df.select(*lines_df.columns).exceptAll(lines_df).isEmpty()


def test_load_shuffles_only_reject_or_duplicate_candidates(spark, store, tmp_path):
    data_dir = write_padded_sources(tmp_path / "data")
    claims_df = read_table(spark, data_dir, "pharmacy_claims")
    member_ids_df = get_distinct_member_ids(read_table(spark, data_dir, "members"))
    with session_settings(spark, CLUSTER_LIKE_SETTINGS):
        for batch_filter in ("row_no < 510", "row_no >= 500"):
            load = partial(store.load_new, claims_df.where(batch_filter), member_ids_df)
            assert measure_shuffle_bytes(spark, load) < FILLER_BYTES / 4
    assert (store.safe.read().count(), store.quarantine.read().count()) == (1000, 10)
