"""Tests for exact deduplication and its extendible hash index against an in-memory reference."""

import hashlib
import random
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from rxveil.llm import corpus
from rxveil.llm.exact_dedup import (
    Bucket,
    HashIndex,
    drop_exact_duplicates,
    find_exact_duplicates,
    build_hash_directory,
)
from rxveil.sources.location import Location
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_document_rows,
    collect_by_doc_id,
    make_noisy_documents,
    generate_text,
    table,
)
from tests.support import records


def groups_by_brute_force(rows: list[dict]) -> dict[int, dict]:
    ids_by_text = defaultdict(list)
    for row in rows:
        ids_by_text[re.sub(r"[\x20\x09-\x0D]+", " ", row["text"] or "")].append(
            row["doc_id"]
        )
    return {
        doc_id: {
            "keep_id": min(ids),
            "group_size": len(ids),
            "kept": doc_id == min(ids),
            "text_sha256": hashlib.sha256(text.encode()).hexdigest(),
        }
        for text, ids in ids_by_text.items()
        for doc_id in ids
    }


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(1)
    texts = [generate_text(rng, 30) for _ in range(150)]
    long_text = generate_text(rng, 50_000)
    texts += [text.replace(" ", " \t") for text in texts[:40]] + [texts[50]] * 150
    texts += [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, long_text, long_text, long_text + "!"]
    rng.shuffle(texts)
    return make_document_rows(texts)


def test_groups_match_brute_force(spark, rows):
    assert collect_by_doc_id(
        find_exact_duplicates(make_noisy_documents(spark, rows, repeat=9))
    ) == groups_by_brute_force(rows)


def test_resolves_hash_collisions_by_comparing_bytes(spark, rows, tmp_path):
    def hash_to_four_keys(text):
        return F.shiftleft(F.length(text).cast("long"), 62)

    index = HashIndex(Location(spark, tmp_path), hash_to_four_keys).build(
        table(spark, rows)
    )
    assert collect_by_doc_id(index.groups()) == groups_by_brute_force(rows)


def test_reopened_index_finds_duplicates_in_overflow_pages(spark, rows, tmp_path):
    HashIndex(Location(spark, tmp_path)).build(table(spark, rows), bucket_bytes=2000)
    index = HashIndex(Location(spark, tmp_path))
    expected = groups_by_brute_force(rows)
    assert collect_by_doc_id(index.groups()) == expected
    assert len({slot["depth"] for slot in records(index.directory())}) > 1
    assert (
        spark.read.parquet(str(tmp_path / "pages")).agg(F.max("copies")).first()[0] < 30
    )

    probes = table(spark, [*rows[:60], {"doc_id": -1, "text": "never seen"}])
    actual = {
        doc_id: row["keep_id"]
        for doc_id, row in collect_by_doc_id(index.find(probes)).items()
    }
    assert actual == {-1: None} | {
        doc_id: expected[doc_id]["keep_id"] for doc_id in range(60)
    }


def test_directory_doubles_only_on_bucket_overflow():
    assert build_hash_directory([1, 1, 1, 1], 4) == [Bucket(0, 0)]
    shared_bucket = Bucket(1, 0)
    assert build_hash_directory([1, 1, 3, 9], 4) == [
        shared_bucket,
        shared_bucket,
        Bucket(2, 2),
        Bucket(2, 3, pages=3),
    ]


@pytest.mark.parametrize("broadcast_limit", [0, 1000])
def test_drop_exact_duplicates_preserves_columns(
    spark, rows, monkeypatch, broadcast_limit
):
    monkeypatch.setattr(corpus, "MAX_BROADCAST_BITMAPS", broadcast_limit)
    docs = make_noisy_documents(spark, rows, repeat=9)
    expected = groups_by_brute_force(rows)
    deduped_df = drop_exact_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert {
        doc_id: row["text"] for doc_id, row in collect_by_doc_id(deduped_df).items()
    } == {row["doc_id"]: row["text"] for row in rows if expected[row["doc_id"]]["kept"]}


def test_duplicate_doc_id_resolves_to_max_text(spark):
    docs = table(
        spark, [{"doc_id": n, "text": t} for n, t in [(1, "a"), (1, "b"), (2, "b")]]
    )
    assert collect_by_doc_id(find_exact_duplicates(docs))[2]["keep_id"] == 1


def test_empty_input_returns_no_rows(spark):
    assert find_exact_duplicates(table(spark, [])).count() == 0
