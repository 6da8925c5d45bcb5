"""End-to-end tests for the five-stage pipeline on corpora with known duplicates and edge cases."""

import os
import random
from collections import Counter, defaultdict
from struct import unpack

import pyarrow as pa
import pyarrow.parquet as pq
from tokenizers import Tokenizer

import corpus_pipeline
from rxveil.llm.packing import assemble_sequences
from rxveil.llm.queries import TOKENIZER_FILE
from rxveil.sources.scratch import stage_as_parquet
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    SCHEMA,
    make_document_rows,
    make_noisy_documents,
    replace_random_words,
    generate_text,
    read_sample_rows,
)
from tests.support import records


def test_each_stage_processes_previous_stage_output(spark):
    rng = random.Random(1)
    clean_texts = [generate_text(rng, 200) for _ in range(39)] + [
        generate_text(rng, 3000)
    ]
    exact_duplicates = [clean_texts[0], clean_texts[1].replace(" ", "  ")]
    near_duplicates = [
        replace_random_words(rng, clean_texts[2], 1),
        replace_random_words(rng, clean_texts[39], 9),
    ]
    low_quality_texts = [
        clean_texts[3].replace(" ", " | "),
        "buy it now today please " * 30,
        *EDGE_CASE_TEXTS,
    ]
    docs = make_noisy_documents(
        spark,
        make_document_rows(
            clean_texts + exact_duplicates + near_duplicates + low_quality_texts
        ),
        repeat=1,
    )

    columns, counts = docs.columns, {}
    for name, run_stage in corpus_pipeline.STAGES:
        assert docs.columns == columns
        docs = stage_as_parquet(run_stage(spark, docs, "unused"), name)
        counts[name] = Counter(
            row["doc_id"] for row in records(docs) if not row.get("start")
        )
    assert counts["quality_rules"] == Counter([0, *range(44)])
    assert counts["exact_dedup"] == Counter([*range(40), 42, 43])
    assert counts["near_dedup"] == Counter(range(40))
    assert (
        set(counts["mixing"]) < set(range(40))
        and 1 < max(counts["mixing"].values()) <= 3
    )
    assert counts["packing"] == counts["mixing"]


def test_packed_sequences_preserve_tokens_of_sample_data_and_long_document(
    spark, tmp_path
):
    long_doc = {
        "doc_id": -1,
        "text": generate_text(random.Random(2), 100_000),
        "source": "A book",
    }
    # With source weights 5, 2 and 1, the book fits its target and the smallest source is upsampled.
    rows = [
        row | {"source": "web" if row["doc_id"] % 20 else "wiki"}
        for row in read_sample_rows()
    ]
    rows.append(long_doc)
    pq.write_table(pa.Table.from_pylist(rows, SCHEMA), tmp_path / "documents.parquet")
    pieces = corpus_pipeline.run(spark, str(tmp_path))
    assembled = records(assemble_sequences(pieces, 2048))
    sequences = {row["sequence_id"]: unpack("<2048I", row["ids"]) for row in assembled}

    tokens_by_doc_epoch = defaultdict(list)
    for piece in sorted(records(pieces), key=lambda piece: piece["start"]):
        ids = sequences[piece["sequence_id"]][piece["offset"] :][: piece["length"]]
        tokens_by_doc_epoch[piece["doc_id"], piece["epoch"]] += ids
    assert len(tokens_by_doc_epoch[-1, 0]) > 100_000
    assert {epoch for _, epoch in tokens_by_doc_epoch} == {0, 1, 2}
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    )
    texts = {row["doc_id"]: row["text"] for row in rows}
    for (doc_id, _), ids in tokens_by_doc_epoch.items():
        assert ids == [
            *tokenizer.encode(texts[doc_id], add_special_tokens=False).ids,
            1,
        ]


def test_empty_corpus_returns_no_pieces(spark, tmp_path):
    pq.write_table(pa.Table.from_pylist([], SCHEMA), tmp_path / "documents.parquet")
    pieces = corpus_pipeline.run(spark, str(tmp_path))
    assert pieces.count() == 0 and "sequence_id" in pieces.columns
