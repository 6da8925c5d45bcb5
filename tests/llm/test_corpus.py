"""Tests for filtering documents by ID, using Python set operations as the reference."""

import random

import pytest

from rxveil.llm import corpus
from tests.llm.corpora import make_noisy_documents, table
from tests.support import get_physical_plan, records

BOUNDARY_VALUES = [-(2**63), -65, -64, -1, 0, 63, 64, 2**32, 2**63 - 1]


@pytest.mark.parametrize("broadcast_limit", [0, 20])
def test_keep_ids_and_drop_ids_match_set_operations(
    spark, monkeypatch, broadcast_limit
):
    monkeypatch.setattr(corpus, "MAX_BROADCAST_BITMAPS", broadcast_limit)
    doc_ids = {*range(-200, 200), *BOUNDARY_VALUES, 2**63 - 2}
    filter_ids = [
        *random.Random(1).sample(range(-300, 300), 300),
        *BOUNDARY_VALUES,
        *BOUNDARY_VALUES,
        None,
    ]
    docs = make_noisy_documents(
        spark, [{"doc_id": doc_id, "text": ""} for doc_id in doc_ids]
    )
    docs = docs.selectExpr("*", "0 AS stretch", "0 AS bits")
    ids_df = table(spark, [{"doc_id": doc_id} for doc_id in filter_ids])

    matched_df = corpus.keep_ids(docs, ids_df)
    unmatched_df = corpus.drop_ids(docs, ids_df)
    assert matched_df.columns == unmatched_df.columns == docs.columns
    assert sorted(row["doc_id"] for row in records(matched_df)) == sorted(
        doc_ids & set(filter_ids)
    )
    assert {row["doc_id"] for row in records(unmatched_df)} == doc_ids - set(
        filter_ids
    ) | {None}
    assert ("BroadcastHashJoin" in get_physical_plan(unmatched_df)) == (
        broadcast_limit > 0
    )
