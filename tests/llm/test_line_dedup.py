"""Tests for frequent-line removal against in-memory document frequency counts."""

import random
from collections import Counter

import pytest

from rxveil.llm.corpus import document_texts
from rxveil.llm.line_dedup import LineCountStore, Run, drop_frequent_lines, hash_lines
from rxveil.sources.batches import BatchLog
from rxveil.sources.location import Location
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_document_rows,
    collect_by_doc_id,
    make_noisy_documents,
    table,
)
from tests.support import Stop, fail_once


def cleaned_by_brute_force(rows: list[dict], min_documents: int) -> dict[int, dict]:
    lines_by_doc = {
        row["doc_id"]: (row["text"] or "").encode().split(b"\n") for row in rows
    }
    doc_frequency = Counter(
        key
        for lines in lines_by_doc.values()
        for key in {x.strip().lower() for x in lines}
    )
    del doc_frequency[b""]
    cleaned = {}
    for doc_id, lines in lines_by_doc.items():
        retained_lines = [
            line
            for line in lines
            if doc_frequency[line.strip().lower()] < min_documents
        ]
        counts = {"n_lines": len(lines), "n_dropped": len(lines) - len(retained_lines)}
        cleaned[doc_id] = counts | {"text": b"\n".join(retained_lines).decode()}
    return cleaned


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(1)

    def generate_line() -> str:
        word = rng.choice(["Menu", "MENU", "menü", "MENÜ", " menu"])
        padding = rng.choice(["", " ", "\t\r", "\x0b"])
        return rng.choice(
            ["", " ", "home", f"{padding}{word} {rng.randrange(14)}{padding}"]
        )

    texts = [
        "\n".join(generate_line() for _ in range(rng.randrange(20))) for _ in range(200)
    ]
    long_text = "\n".join(f"line {number}\nhome" for number in range(30_000))
    return make_document_rows(
        [*texts, *EDGE_CASE_TEXTS, "home", "again\n" * 50, long_text]
    )


@pytest.mark.parametrize("batches", [1, 4])
def test_matches_brute_force_regardless_of_batch_count(spark, rows, batches):
    result = drop_frequent_lines(
        make_noisy_documents(spark, rows, repeat=60), batches=batches
    )
    assert collect_by_doc_id(result) == cleaned_by_brute_force(rows, 10)


def test_store_compacts_runs_and_recovers_from_failure_on_replay(
    spark, rows, tmp_path, monkeypatch
):
    rows = rows[:200]
    batches = [document_texts(table(spark, rows[batch_id::5])) for batch_id in range(5)]
    store = LineCountStore(
        Location(spark, tmp_path), min_documents=10, runs_per_level=2
    )
    store.add(0, hash_lines(batches[0]))
    fail_once(
        monkeypatch, BatchLog, "append", lambda log, name, counts: name.endswith(".1")
    )
    with pytest.raises(Stop):
        store.add(1, hash_lines(batches[1]))
    for batch_id, texts in enumerate(batches):
        store.add(batch_id, hash_lines(texts))

    assert store.runs() == [Run(0, 3, level=2), Run(4, 4, level=0)]
    expected = cleaned_by_brute_force(rows, 10)
    cleaned = collect_by_doc_id(store.clean(batches[4], hash_lines(batches[4])))
    assert cleaned == {doc_id: expected[doc_id] for doc_id in range(4, 200, 5)}
    with pytest.raises(ValueError, match="batch 5 must be added"):
        store.add(7, hash_lines(batches[0]))


def test_empty_input_returns_no_rows(spark):
    assert drop_frequent_lines(table(spark, []), batches=1).count() == 0
