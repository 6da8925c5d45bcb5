"""Test repeated substring detection and removal against a brute-force reference."""

import hashlib
import random
from collections import defaultdict
from itertools import groupby

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rxveil.llm import maximal_repeats
from rxveil.llm.anchors import SLAB, AnchorConfig
from rxveil.llm.queries import repeated_bytes
from rxveil.llm.repeats import remove_repeats, list_repeat_occurrences
from rxveil.llm.suffix_array import (
    DIVERSE,
    enhanced_suffix_array,
    find_maximal_intervals,
)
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
from tests.support import records, get_sample_data_dir


def cleaned_by_brute_force(rows: list[dict], length: int) -> dict[int, dict]:
    seen, cleaned = set(), {}
    for row in sorted(rows, key=lambda row: row["doc_id"]):
        text = (row["text"] or "").encode()
        windows = [
            text[start : start + length] for start in range(len(text) - length + 1)
        ]
        removal_mask = bytearray(len(text))
        for start, window in enumerate(windows):
            if window in seen:
                removal_mask[start : start + length] = b"\1" * length
        seen.update(windows)
        removed_spans = [
            list(span)
            for is_removed, span in groupby(range(len(text)), removal_mask.__getitem__)
            if is_removed
        ]
        cleaned[row["doc_id"]] = {
            "n_bytes": len(text),
            "removed": [
                {"start": span[0], "length": len(span)} for span in removed_spans
            ],
            "kept": bytes(
                byte for byte, is_removed in zip(text, removal_mask) if not is_removed
            ),
        }
    return cleaned


def make_overlapping_texts(seed: int) -> list[str | None]:
    rng = random.Random(seed)
    passage = generate_text(rng, 60)
    long_text = generate_text(rng, 20_000)
    return [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        long_text,
        replace_random_words(rng, long_text, 40),
        long_text,
        *[
            f"{generate_text(rng, 15)} {passage} {generate_text(rng, 9)}"
            for _ in range(60)
        ],
        *[replace_random_words(rng, passage, 2) for _ in range(30)],
        *["".join(rng.choices("a\0", [9, 1], k=400)) for _ in range(20)],
        *[
            "=" * 70_000,
            "=" * 49,
            "=" * 50,
            "é" * 25,
            "xé" + "é" * 30,
            "ab" * 400,
            "ba" * 30,
        ],
    ]


@pytest.mark.parametrize("length, block_bytes", [(50, None), (50, 1500), (9, 40_000)])
def test_removal_matches_brute_force(spark, length, block_bytes):
    texts = make_overlapping_texts(length)
    # Tiny blocks turn anchors into hot keys; exclude the longest texts to limit their number.
    texts = [text for text in texts if block_bytes != 1500 or len(text or "") < 5000]
    random.Random(1).shuffle(texts)
    rows = [
        row | {"doc_id": (row["doc_id"] - 50) * 2**55}
        for row in make_document_rows(texts)
    ]
    result_df = remove_repeats(
        make_noisy_documents(spark, rows, repeat=30), length, block_bytes
    )
    assert collect_by_doc_id(result_df) == cleaned_by_brute_force(rows, length)


def test_ignores_matches_spanning_documents_or_within_one_document(spark):
    left = "abcdefghijklmnopqrstuvwxyz0123"
    right = "ABCDEFGHIJKLMNOPQRSTUVWXYZ4567"
    result_df = remove_repeats(
        table(spark, make_document_rows([left, right, (left + right) * 2]))
    )
    assert [row["removed"] for row in records(result_df)] == [[], [], []]


def groups_by_brute_force(
    texts: list[bytes], length: int
) -> dict[bytes, list[tuple[int, int]]]:
    groups = {}
    candidates = [
        (doc_id, start)
        for doc_id, text in enumerate(texts)
        for start in range(len(text))
    ]
    while candidates:
        occurrences_by_passage = defaultdict(list)
        for doc_id, start in candidates:
            if start + length <= len(texts[doc_id]):
                occurrences_by_passage[texts[doc_id][start : start + length]].append(
                    (doc_id, start)
                )
        for passage, occurrences in occurrences_by_passage.items():
            left_contexts = {
                texts[doc_id][start - 1 : start] or doc_id
                for doc_id, start in occurrences
            }
            right_contexts = {
                texts[doc_id][start + length :][:1] or doc_id
                for doc_id, start in occurrences
            }
            if len(left_contexts) > 1 and len(right_contexts) > 1:
                groups[passage] = occurrences
        candidates = [
            position
            for occurrences in occurrences_by_passage.values()
            if len(occurrences) > 1
            for position in occurrences
        ]
        length += 1
    return groups


def test_repeat_groups_and_occurrences_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(maximal_repeats, "CHUNK_RANKS", 23)
    texts = [text for text in make_overlapping_texts(3) if len(text or "") < 700]
    texts += texts[40:43]
    groups = defaultdict(list)
    for row in records(
        list_repeat_occurrences(
            make_noisy_documents(spark, make_document_rows(texts), repeat=2), 20, 8000
        )
    ):
        passage, length, count, *first_occurrence, doc_id, start = row.values()
        groups[passage, length, count, tuple(first_occurrence)].append((doc_id, start))
    expected = groups_by_brute_force([(text or "").encode() for text in texts], 20)
    assert len(expected) > 500 and max(map(len, expected)) > 300
    assert {key: sorted(positions) for key, positions in groups.items()} == {
        (passage, len(passage), len(occurrences), occurrences[0]): occurrences
        for passage, occurrences in expected.items()
    }


def test_passage_and_its_substring_form_separate_groups(spark):
    passage = generate_text(random.Random(4), 400)[:1000]
    texts = [f"<{passage}>", f"[[{passage}]", f"((({passage[400:600]})"]
    occurrences_df = list_repeat_occurrences(
        table(spark, make_document_rows(texts))
    ).select("length", "doc_id", "start")
    assert sorted(occurrences_df.collect()) == [
        *[(200, 0, 401), (200, 1, 402), (200, 2, 3)],
        *[(1000, 0, 1), (1000, 1, 2)],
    ]


@settings(max_examples=200, deadline=None, database=None)
@given(st.lists(st.sampled_from([0, 1, 255]), min_size=1, max_size=14).map(bytes))
def test_maximal_intervals_match_brute_force(text):
    size = len(text)
    suffixes = np.array(
        [list(text[start:].ljust(size, b"\0")) for start in range(size)], np.uint8
    )
    suffix_array, lcp = enhanced_suffix_array(suffixes, np.arange(size, 0, -1))
    preceding_bytes = [text[start - 1] if start else DIVERSE for start in suffix_array]
    actual = {
        text[suffix_array[first] : suffix_array[first] + length]: sorted(
            suffix_array[first:end]
        )
        for length, first, end in find_maximal_intervals(lcp.tolist(), preceding_bytes)
    }
    expected = {}
    for substring in {text[a:b] for a in range(size) for b in range(a + 1, size + 1)}:
        starts = [start for start in range(size) if text.startswith(substring, start)]
        left_contexts = {text[start - 1 : start] if start else None for start in starts}
        right_contexts = {text[start + len(substring) :][:1] for start in starts}
        if len(left_contexts) > 1 and len(right_contexts) > 1:
            expected[substring] = starts
    assert actual == expected


def test_fragments_cover_each_window_once_across_chunks():
    data = np.frombuffer(random.Random(5).randbytes(3 * SLAB + 49), np.uint8)
    chunks = AnchorConfig(50).fragments(data, np.ones(len(data), bool))
    starts = np.concatenate([chunk.window_by_window().first for chunk in chunks])
    assert starts.tolist() == list(range(3 * SLAB))


def test_handles_empty_input_and_missing_text(spark):
    assert remove_repeats(table(spark, [])).count() == 0
    assert (
        list_repeat_occurrences(table(spark, make_document_rows([None, ""]))).count()
        == 0
    )


def test_repeated_bytes_report_matches_brute_force_on_sample_data(spark):
    expected = {
        doc_id: {
            "n_bytes": row["n_bytes"],
            "n_removed": sum(span["length"] for span in row["removed"]),
            "n_spans": len(row["removed"]),
            "kept_sha256": hashlib.sha256(row["kept"]).hexdigest(),
        }
        for doc_id, row in cleaned_by_brute_force(read_sample_rows(), 50).items()
    }
    assert (
        collect_by_doc_id(repeated_bytes(spark, get_sample_data_dir("sf0.001")))
        == expected
    )
