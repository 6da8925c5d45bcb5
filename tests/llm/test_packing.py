"""Tests for sequence packing, using a sequential reference and document round trips."""

import os
import random
import zlib
from collections import Counter
from struct import pack, unpack

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from rxveil.llm import tokens
from rxveil.llm.packing import assemble_sequences, pack_pieces, shortest_pack_first
from rxveil.llm.queries import packed_pieces
from rxveil.llm.tokens import tokenize_into_pieces
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_document_rows,
    make_noisy_documents,
    generate_text,
    read_sample_rows,
    table,
)
from tests.support import records, get_sample_data_dir


def get_tokenizer_path(name: str = "word_bpe_49k.json") -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def pieces_by_brute_force(
    rows: list[dict], tokenizer_path: str, max_length: int
) -> Counter:
    tokenizer = Tokenizer.from_file(tokenizer_path)
    pieces = Counter()
    for row in rows:
        ids = (*tokenizer.encode(row["text"] or "", add_special_tokens=False).ids, 1)
        for start in range(0, len(ids), max_length):
            pieces[row["doc_id"], start, ids[start : start + max_length]] += 1
    return pieces


@settings(max_examples=300, deadline=None, database=None)
@given(st.dictionaries(st.integers(1, 16), st.integers(1, 30)))
def test_shortest_pack_first_matches_sequential_packing(histogram):
    expected = []
    for length in sorted(Counter(histogram).elements(), reverse=True):
        if expected and min(expected) + length <= 16:
            expected[expected.index(min(expected))] += length
        else:
            expected.append(length)
    sequence_lengths = Counter()
    piece_counts = Counter()
    for (
        length,
        pieces_per_sequence,
        offset,
        first_id,
        num_sequences,
    ) in shortest_pack_first(histogram, 16):
        piece_counts[length] += pieces_per_sequence * num_sequences
        for sequence_id in range(first_id, first_id + num_sequences):
            assert sequence_lengths[sequence_id] == offset
            sequence_lengths[sequence_id] += pieces_per_sequence * length
    assert (piece_counts, sorted(sequence_lengths.values())) == (
        histogram,
        sorted(expected),
    )


def test_cached_word_encoding_matches_full_text_tokenization(monkeypatch):
    monkeypatch.setattr(tokens, "CACHE_BYTES", 5000)
    rng = random.Random(2)
    fragments = [
        *"aZéİΣ字'.,<|>1  \n\xa0\u0301\u0338\x1c",
        "ll",
        "'s",
        "the",
        "<|endoftext|>",
        "😀",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(3000)]
    tokenizer = Tokenizer.from_file(get_tokenizer_path())
    encoder = tokens.Encoder(tokenizer.to_str())
    for start in range(0, len(texts), 100):
        batch = texts[start : start + 100]
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in batch
        ]
        assert encoder.encode(pa.array(batch)) == [
            pack(f"<{len(ids)}I", *ids) for ids in expected
        ]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_documents_round_trip_through_packed_sequences(spark, name):
    rng = random.Random(1)
    tokenizer_edge_cases = [
        "it's 's a<|endoftext|>b <|startoftext|>",
        "a ́b",
        "z" * 3000,
        "1,2.3  !?",
    ]
    rows = make_document_rows(
        [
            *EDGE_CASE_TEXTS,
            *tokenizer_edge_cases,
            generate_text(rng, 9000),
            *(generate_text(rng, n) for n in range(60)),
        ]
    )
    pieces = tokenize_into_pieces(
        make_noisy_documents(spark, rows, repeat=20),
        get_tokenizer_path(name),
        64,
        end_id=1,
    )
    sequences = records(assemble_sequences(pack_pieces(pieces, 64), 64, pad_id=7))

    actual = Counter()
    for sequence in sequences:
        ids, offset = unpack("<64I", sequence["ids"]), 0
        for piece in sequence["pieces"]:
            assert piece["offset"] == offset
            offset += piece["length"]
            actual[piece["doc_id"], piece["start"], ids[piece["offset"] : offset]] += 1
        assert offset == sequence["n_tokens"] and set(ids[offset:]) <= {7}
    assert actual == pieces_by_brute_force(
        rows + rows[:20], get_tokenizer_path(name), 64
    )
    assert sorted(sequence["sequence_id"] for sequence in sequences) == list(
        range(len(sequences))
    )


def test_equal_length_pieces_fill_sequences_and_preserve_extra_columns(spark):
    pieces = spark.range(1000).selectExpr(
        "id AS doc_id", "0L AS start", "4L AS length", "'x' AS rank", "'y' AS offset"
    )
    packed = records(pack_pieces(pieces, 16))
    assert sorted(
        (row["sequence_id"], row["offset"], row["rank"]) for row in packed
    ) == [
        (sequence_id, offset, "x")
        for sequence_id in range(250)
        for offset in range(0, 16, 4)
    ]


def test_duplicate_pieces_get_distinct_epochs_and_sequences(spark):
    pieces = spark.range(1800).selectExpr(
        "id % 600 doc_id", "0L start", "5 + id % 600 AS length"
    )
    packed = records(pack_pieces(pieces, 2048))
    assert Counter(row["epoch"] for row in packed) == dict.fromkeys(range(3), 600)
    assert len({(row["sequence_id"], row["doc_id"]) for row in packed}) == len(packed)
    sequence_ids = {row["sequence_id"] for row in packed}
    assert sequence_ids == set(range(len(sequence_ids)))
    assert sum(row["length"] for row in packed) > 0.98 * 2048 * len(sequence_ids)


@pytest.mark.parametrize("length", ["17", "0", "NULL"])
def test_rejects_invalid_piece_length(spark, length):
    pieces = spark.sql(
        f"SELECT 1L AS doc_id, 0L AS start, CAST({length} AS long) AS length"
    )
    with pytest.raises(ValueError, match="not 1 to 16"):
        pack_pieces(pieces, 16)


def test_empty_input_returns_no_rows(spark):
    assert (
        pack_pieces(
            tokenize_into_pieces(table(spark, []), get_tokenizer_path(), 8, 1), 8
        ).count()
        == 0
    )


def test_query_packs_sample_data_with_little_padding(spark):
    result = records(packed_pieces(spark, get_sample_data_dir("sf0.001")))
    assert sorted(
        (row["doc_id"], row["start"], row["ids_crc32"]) for row in result
    ) == sorted(
        (doc_id, start, zlib.crc32(pack(f"<{len(ids)}I", *ids)))
        for doc_id, start, ids in pieces_by_brute_force(
            read_sample_rows(), get_tokenizer_path(), 2048
        )
    )
    capacity = 2048 * len({row["sequence_id"] for row in result})
    assert sum(row["length"] for row in result) / capacity > 0.97
