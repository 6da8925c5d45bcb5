"""Tests for source mixing: per-source targets, epochs and weighted sampling."""

import math
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from rxveil.llm.mixing import mix_sources, plan_mix
from rxveil.sources.scratch import stage_as_parquet
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_document_rows,
    collect_by_doc_id,
    make_noisy_documents,
    generate_text,
    table,
)
from tests.support import get_physical_plan, records, session_settings


def make_documents_by_source(
    counts: dict[str | None, int], words: int = 10
) -> list[dict]:
    sources = [source for source, count in counts.items() for _ in range(count)]
    return [
        {"doc_id": n, "text": "word " * words, "source": s}
        for n, s in enumerate(sources)
    ]


def get_targets_by_source(plan: dict[int, dict]) -> dict[str | None, float]:
    return {row["source"]: row["target"] for row in plan.values()}


def test_redistributes_excess_budget_from_capped_sources(spark):
    # In code point order, Z, a, é and null get weights 5, 2, 1 and 5 of a 1300-word budget. Z hits
    # its cap immediately; a only after receiving Z's excess. The remaining 970 words are split 1:5.
    rows = make_documents_by_source({"a": 8, None: 69, "é": 50, "Z": 3})
    plan = collect_by_doc_id(plan_mix(table(spark, rows), (5, 2, 1)))
    assert get_targets_by_source(plan) == pytest.approx(
        {"Z": 90, "a": 240, "é": 970 / 6, None: 4850 / 6}
    )
    assert Counter((row["source"], row["copies"]) for row in plan.values()) == {
        ("Z", 3): 3,
        ("a", 3): 8,
        ("é", 0): 34,
        ("é", 1): 16,
        (None, 1): 57,
        (None, 2): 12,
    }


def test_supports_named_weights_and_fractional_share(spark):
    rows = make_documents_by_source({"": 10, None: 10, "unlisted": 20})
    plan = collect_by_doc_id(
        plan_mix(table(spark, rows), {"": 3, None: 1, "absent": 9}, share=0.5)
    )
    assert get_targets_by_source(plan) == {"": 150, None: 50, "unlisted": 0}


def test_plan_approximates_targets_on_edge_cases_regardless_of_partitioning(spark):
    rng = random.Random(1)
    rows = make_document_rows(
        [
            *EDGE_CASE_TEXTS,
            generate_text(rng, 9000),
            *(generate_text(rng, n) for n in range(300)),
        ]
    )
    plan = collect_by_doc_id(
        plan_mix(make_noisy_documents(spark, rows, repeat=20), (5, 2, 1))
    )
    assert plan == collect_by_doc_id(
        plan_mix(table(spark, rows[::-1]).repartition(7), (5, 2, 1))
    )
    assert {doc_id: row["size"] for doc_id, row in plan.items()} == {
        row["doc_id"]: len((row["text"] or "").encode().split()) for row in rows
    }
    rows_by_source = defaultdict(list)
    for row in plan.values():
        rows_by_source[row["source"]].append(row)
    for source, target in get_targets_by_source(plan).items():
        sampled_words = sum(
            row["size"] * row["copies"] for row in rows_by_source[source]
        )
        assert (
            abs(sampled_words - target)
            <= max(row["size"] for row in rows_by_source[source]) / 2
        )
        copies = {row["copies"] for row in rows_by_source[source] if row["size"]}
        assert max(copies) - min(copies) <= 1


def test_plan_matches_sequential_sampler(spark):
    rng = random.Random(3)
    rows = make_document_rows(
        generate_text(rng, rng.randint(1, 90)) for _ in range(400)
    )
    plan = collect_by_doc_id(
        plan_mix(table(spark, rows), (5, 2, 1), F.col("n_chars"), seed=9)
    )

    def get_sampling_key(row: dict) -> float:
        # Spark's xxhash64 starts with seed 42 and uses each column's hash to seed the next.
        seed_hash = xxh64_intdigest((9).to_bytes(4, "little"), 42)
        bits = xxh64_intdigest(row["doc_id"].to_bytes(8, "little"), seed_hash) >> 12
        return -math.log((bits + 0.5) / 2**52) / row["n_chars"]

    for source, target in get_targets_by_source(plan).items():
        source_rows = sorted(
            (row for row in rows if row["source"] == source), key=get_sampling_key
        )
        sizes = [len(row["text"].split()) for row in source_rows]
        epochs, budget = divmod(target, sum(sizes))
        for row, size in zip(source_rows, sizes):
            assert plan[row["doc_id"]]["copies"] == epochs + (size / 2 < budget)
            budget -= size


def test_samples_documents_in_proportion_to_quality(spark):
    quality = F.get(
        F.array(F.lit(1.0), F.lit(4.0), F.lit(None)), (F.col("doc_id") % 3).cast("int")
    )
    docs = table(spark, make_documents_by_source({"web": 30_000}, words=1))
    plan = collect_by_doc_id(plan_mix(docs, [1], quality, share=0.03))
    sample_counts = Counter(doc_id % 3 for doc_id, row in plan.items() if row["copies"])
    assert sample_counts.total() == 900 and sample_counts[2] == 0
    assert 3.1 < sample_counts[1] / sample_counts[0] < 4.8


def test_upsampling_repeats_rows_and_preserves_columns(spark):
    docs = make_noisy_documents(
        spark, make_documents_by_source({"a": 2, "b": 10}), repeat=1
    )
    mixed_df = mix_sources(docs, (5, 2, 1))
    assert mixed_df.columns == docs.columns
    assert Counter(row["source"] for row in records(mixed_df)) == {"a": 6, "b": 6}


@pytest.mark.parametrize("broadcast_limit", ["-1", "10MB"])
def test_mix_matches_plan_with_and_without_broadcast_join(spark, broadcast_limit):
    rng = random.Random(2)
    rows = make_document_rows(
        [*EDGE_CASE_TEXTS, *(generate_text(rng, n) for n in range(200))]
    )
    docs = stage_as_parquet(
        table(spark, [*rows, {"doc_id": -1, "text": " ", "source": "blank"}]), "docs"
    )
    # Two thirds of the rows have null quality, so this also covers a cutoff among tied sampling keys.
    quality = F.when(F.col("doc_id") % 3 == 0, F.col("n_chars"))
    with session_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_limit}
    ):
        plan, mixed_df = (
            func(docs, (5, 2, 1), quality, seed=7) for func in (plan_mix, mix_sources)
        )
        planned_copies = Counter(
            {doc_id: row["copies"] for doc_id, row in collect_by_doc_id(plan).items()}
        )
        assert Counter(row["doc_id"] for row in records(mixed_df)) == planned_copies
        assert ("BroadcastHashJoin" in get_physical_plan(mixed_df)) == (
            broadcast_limit != "-1"
        )


@pytest.mark.parametrize("texts", [[], [None, "", " "]])
def test_samples_nothing_from_empty_or_blank_input(spark, texts):
    plan = records(plan_mix(table(spark, make_document_rows(texts)), (5, 2, 1)))
    assert [(row["target"], row["copies"]) for row in plan] == [(0, 0)] * len(texts)
