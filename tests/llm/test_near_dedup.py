"""Tests for near-duplicate detection against brute-force pairwise comparison."""

import random
import re
from collections import defaultdict
from itertools import combinations

import numpy as np
import pytest
from xxhash import xxh3_64_intdigest

from rxveil.llm import near_dedup
from rxveil.llm.minhash import HASH_SPACE_SIZE, CirculantMinHash, SimilarityConfig
from rxveil.llm.near_dedup import drop_near_duplicates, find_near_duplicates
from rxveil.llm.prefix_filter import group_by_rare_shingles
from rxveil.llm.queries import near_copies
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_document_rows,
    collect_by_doc_id,
    make_noisy_documents,
    replace_random_words,
    generate_text,
    read_sample_rows,
    table,
)
from tests.support import get_sample_data_dir


def components_by_brute_force(rows: list[dict], shingle_size: int) -> dict[int, dict]:
    shingles = {}
    for row in rows:
        lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), row["text"] or "")
        words = re.findall(r"[^\x20\x09-\x0D]+", lowercased)
        starts = range(max(len(words) - shingle_size + 1, 1) if words else 0)
        shingles[row["doc_id"]] = {
            tuple(words[start : start + shingle_size]) for start in starts
        }
    labels = {doc_id: doc_id for doc_id in shingles}
    for a, b in combinations(shingles, 2):
        overlap = len(shingles[a] & shingles[b])
        if overlap and 100 * overlap >= 80 * (
            len(shingles[a]) + len(shingles[b]) - overlap
        ):
            low, high = sorted((labels[a], labels[b]))
            labels = {
                doc_id: low if label == high else label
                for doc_id, label in labels.items()
            }
    return {
        doc_id: {
            "n_shingles": len(shingles[doc_id]),
            "component_id": label,
            "kept": label == doc_id,
        }
        for doc_id, label in labels.items()
    }


def test_edge_cases_threshold_ties_and_transitive_chains_match_brute_force(spark):
    rng = random.Random(1)
    words = [f"w{number}" for number in range(400)]
    long_text = generate_text(rng, 30_000)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        # Pairs with Jaccard similarity 8/10 (at the threshold) and 7/9 (just below it).
        *[
            "a b c d e f g h i j",
            "A b c d e f g h i k",
            "m n o p q r s t u",
            "m n o p q r s t v",
        ],
        *[" ".join(words[start : start + 60]) for start in range(0, 100, 5)],
        *[
            long_text,
            replace_random_words(rng, long_text, 200),
            long_text[:5000] + generate_text(rng, 3000),
        ],
        *[generate_text(rng, 40)] * 50,
    ]
    rng.shuffle(texts)
    rows = make_document_rows(texts)
    result = find_near_duplicates(
        make_noisy_documents(spark, rows, repeat=9), SimilarityConfig(shingle_words=2)
    )
    assert collect_by_doc_id(result) == components_by_brute_force(rows, 2)


def test_finds_near_threshold_matches_in_oversized_buckets(spark, monkeypatch):
    monkeypatch.setattr(near_dedup, "CHUNK_WEIGHT", 3000)
    monkeypatch.setattr(near_dedup, "CROWDED_CHUNKS", 4)
    rng = random.Random(2)
    template = generate_text(rng, 120)
    variants = [replace_random_words(rng, template, 3) for _ in range(3)]
    texts = [replace_random_words(rng, template, 2) for _ in range(50)]
    texts += [
        replace_random_words(rng, variant, rng.choice([1, 2]))
        for variant in variants * 45
    ]
    rows = make_document_rows(texts)
    expected = components_by_brute_force(rows, 5)
    assert 5 < sum(row["kept"] for row in expected.values()) < 120
    assert collect_by_doc_id(find_near_duplicates(table(spark, rows))) == expected


def test_shared_template_does_not_cause_all_pairs_comparison(spark, monkeypatch):
    monkeypatch.setattr(near_dedup, "CHUNK_WEIGHT", 3000)
    candidate_counts = []
    original_confirm = near_dedup._confirm
    monkeypatch.setattr(
        near_dedup,
        "_confirm",
        lambda *args: candidate_counts.append(args[0].count())
        or original_confirm(*args),
    )
    rng = random.Random(3)
    template = generate_text(rng, 150)
    texts = [f"{template} {generate_text(rng, 50)}" for _ in range(900)]
    rows = make_document_rows(
        texts + [replace_random_words(rng, text, 2) for text in texts[-20:]]
    )
    assert collect_by_doc_id(
        find_near_duplicates(table(spark, rows))
    ) == components_by_brute_force(rows, 5)
    assert candidate_counts[-1] < len(rows) and sum(candidate_counts) < 20 * len(rows)


def test_similar_pairs_share_a_group_with_at_least_one_side_active(spark):
    rng = random.Random(4)
    words = [f"w{number}" for number in range(16)]
    shingles = [set(rng.sample(words, rng.randint(1, 16))) for _ in range(400)]
    texts = table(spark, make_document_rows(map(" ".join, shingles))).selectExpr(
        "doc_id", "binary(text) AS text"
    )
    groups = defaultdict(set)
    active_groups = defaultdict(set)
    for group_id, doc_id, _, is_passive in group_by_rare_shingles(
        texts, SimilarityConfig(1)
    ).collect():
        groups[doc_id].add(group_id)
        active_groups[doc_id] |= set() if is_passive else {group_id}
    pairs = combinations(range(len(shingles)), 2)
    similar_pairs = [
        (a, b)
        for a, b in pairs
        if 5 * len(shingles[a] & shingles[b]) >= 4 * len(shingles[a] | shingles[b])
    ]
    assert len(similar_pairs) > 1000
    assert all(
        groups[a] & active_groups[b] or groups[b] & active_groups[a]
        for a, b in similar_pairs
    )


def test_minhash_signature_uses_circular_shifts_and_estimates_jaccard_similarity():
    minhash = CirculantMinHash(SimilarityConfig(bands=100, rows=10))
    left, right = (
        {str(n).encode() for n in range(start, start + 900)} for start in (0, 300)
    )
    indices = [
        minhash.initial[xxh3_64_intdigest(shingle) % HASH_SPACE_SIZE]
        for shingle in left
    ]
    permutation = minhash.shifts[:, 0]
    assert np.array_equal(np.sort(permutation), np.arange(HASH_SPACE_SIZE))
    for shift in (0, 1, 999):
        assert (
            minhash.signature(left)[shift]
            == np.roll(permutation, -shift)[indices].min()
        )
    estimated_similarity = np.mean(minhash.signature(left) == minhash.signature(right))
    assert estimated_similarity == pytest.approx(0.5, abs=0.05)


def test_drop_near_duplicates_preserves_columns(spark):
    docs = make_noisy_documents(
        spark, make_document_rows([None, None, "same text", "Same  text"])
    )
    deduped_df = drop_near_duplicates(docs)
    assert (deduped_df.columns, sorted(collect_by_doc_id(deduped_df))) == (
        docs.columns,
        [0, 1, 2],
    )


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicates(table(spark, [])).count() == 0


def test_query_matches_brute_force_on_sample_data(spark):
    result = near_copies(spark, get_sample_data_dir("sf0.001"))
    assert collect_by_doc_id(result) == components_by_brute_force(read_sample_rows(), 2)
