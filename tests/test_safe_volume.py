"""Tests for safe table shuffle volume when the members table is too large to broadcast."""

from rxveil.plans.defaults import DEMO_KEY
from rxveil.privacy.safe_layer import (
    build_token_mapping,
    pharmacy_claims_safe,
    build_safe_table,
)
from rxveil.sources.tables import read_sources
from tests.support import FILLER_BYTES, bag, write_padded_sources, measure_shuffle_bytes


def test_shuffles_full_rows_only_for_orphan_candidates(spark, cluster_like, tmp_path):
    sources = read_sources(spark, write_padded_sources(tmp_path))
    safe_claims = build_safe_table("pharmacy_claims_safe", sources, DEMO_KEY)
    assert measure_shuffle_bytes(spark, safe_claims.collect) < FILLER_BYTES / 4
    expected = pharmacy_claims_safe(
        sources.pharmacy_claims, build_token_mapping(sources.members, DEMO_KEY)
    )
    assert bag(safe_claims) == bag(expected)
