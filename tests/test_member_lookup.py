"""Tests for detecting claims with unmatched member IDs without broadcasting all members."""

import pytest

from rxveil.operators import sieve
from rxveil.operators.joins import fits_broadcast
from rxveil.quality.rejects import get_rejected_claims
from rxveil.sources.scratch import stage_as_parquet
from tests.support import make_input_table, session_settings

BROADCAST_THRESHOLD_SETTING = "spark.sql.autoBroadcastJoinThreshold"


def make_claims(spark, member_ids: list[str]):
    valid_fields = {"claim_date": "2025-1-1", "paid_amount": "1"}
    return make_input_table(
        spark,
        "pharmacy_claims",
        [{"member_id": member_id, **valid_fields} for member_id in member_ids],
    )


def test_large_member_table_in_small_file_is_not_joined_directly(spark):
    member_ids_df = stage_as_parquet(
        spark.range(50_000).selectExpr("concat('M', id) AS member_id"), "members"
    )
    with session_settings(spark, {BROADCAST_THRESHOLD_SETTING: "1m"}):
        assert fits_broadcast(member_ids_df)
        rejected_df = get_rejected_claims(
            make_claims(spark, ["M0", "M50000", "M49999"]), member_ids_df
        )
        assert set(member_ids_df.inputFiles()).isdisjoint(rejected_df.inputFiles())
        assert rejected_df.select("row_no", "reasons").collect() == [
            (2, ["unmatched_member_id"])
        ]


@pytest.mark.parametrize("threshold", ["-1", "10m"])
def test_handles_null_blank_and_duplicate_ids_with_saturated_bloom_filter(
    spark, monkeypatch, threshold
):
    monkeypatch.setattr(sieve, "WORDS", 1)
    matched_ids = ["M1", "M1", ""]
    unmatched_ids = ["null", *[f"X{n // 2}" for n in range(400)]]
    member_ids_df = (
        make_claims(spark, [*matched_ids, "null"]).select("member_id").distinct()
    )
    claims_df = make_claims(spark, matched_ids + unmatched_ids)
    with session_settings(spark, {BROADCAST_THRESHOLD_SETTING: threshold}):
        rejected_df = get_rejected_claims(
            claims_df.replace("null", None), member_ids_df.replace("null", None)
        )
        actual = sorted(rejected_df.select("row_no", "reasons").collect())
    assert actual == [(n, ["unmatched_member_id"]) for n in range(4, 405)]
