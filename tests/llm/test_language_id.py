"""Tests for language identification on held-out sample data and synthetic languages."""

import random
import re
import zlib
from collections import Counter

import pytest
import zstandard

from rxveil.llm.language_id import COMPRESSION, fit_dictionaries, identify_languages
from rxveil.llm.queries import predicted_languages
from tests.llm.corpora import (
    make_document_rows,
    collect_by_doc_id,
    make_noisy_documents,
    read_sample_rows,
    table,
)
from tests.support import records, get_sample_data_dir

LETTERS = "abcdefghijklmnopqrstuvwx"
TO_GREEK = str.maketrans(LETTERS, "αβγδεζηθικλμνξοπρστυφχψω")
VOCABULARY = [
    "".join(random.Random(n).choices(LETTERS, k=2 + n % 9)) for n in range(300)
]


def make_latin_text(seed: int, num_words: int) -> str:
    return " ".join(random.Random(seed).choices(VOCABULARY, k=num_words))


def make_greek_text(seed: int, num_words: int) -> str:
    return make_latin_text(seed, num_words).translate(TO_GREEK)


@pytest.fixture(scope="module")
def labelled():
    texts = [("la", make_latin_text(seed, 60)) for seed in range(50)]
    texts += [("el", make_greek_text(seed, 60)) for seed in range(40)]
    texts += [(None, "unlabelled"), ("xx", None), ("xx", "123")]
    return [
        {"doc_id": n, "lang": lang, "text": text}
        for n, (lang, text) in enumerate(texts)
    ]


def test_held_out_accuracy_on_sample_data(spark):
    result = collect_by_doc_id(
        predicted_languages(spark, get_sample_data_dir("sf0.01"))
    )
    rows = read_sample_rows(scale="sf0.01")
    held_out = [row for row in rows if zlib.crc32(str(row["doc_id"]).encode()) % 4 == 2]
    assert {n for n, row in result.items() if row["held_out"]} == {
        r["doc_id"] for r in held_out
    }
    num_correct = sum(
        result[row["doc_id"]]["lang_pred"] == row["lang"] for row in held_out
    )
    assert num_correct >= 0.97 * len(held_out)
    assert all(0 <= row["score"] <= 1 for row in result.values())


def test_accuracy_on_three_word_prefixes(spark):
    rows = [
        row for row in read_sample_rows(scale="sf0.01") if len(row["text"].split()) >= 3
    ]
    train_rows, test_rows = rows[::2], rows[1::2]
    prefix_rows = [
        {**row, "text": " ".join(row["text"].split()[:3])} for row in test_rows
    ]
    dictionaries = fit_dictionaries(table(spark, train_rows))
    result = collect_by_doc_id(
        identify_languages(table(spark, prefix_rows), dictionaries)
    )
    num_correct = sum(
        result[row["doc_id"]]["best_lang"] == row["lang"] for row in test_rows
    )
    assert num_correct >= 0.95 * len(test_rows)


def test_classifies_on_full_text_and_rejects_low_margin_predictions(spark, labelled):
    dictionaries = fit_dictionaries(table(spark, labelled))
    texts = [
        make_latin_text(99, 40),
        f"{make_latin_text(98, 2000)} {make_greek_text(97, 100_000)}",
        "字",
        None,
        "",
        "12 + 3 😀",
    ]
    predictions = records(
        identify_languages(
            make_noisy_documents(spark, make_document_rows(texts), repeat=1),
            dictionaries,
        )
    )
    assert sorted(
        (row["doc_id"], row["best_lang"], row["lang"]) for row in predictions
    ) == [
        (0, "la", "la"),
        (0, "la", "la"),
        (1, "el", "el"),
        (2, "la", "und"),
        *[(doc_id, "und", "und") for doc_id in (3, 4, 5)],
    ]


def test_dictionaries_and_margins_match_reference_across_text_lengths(spark):
    rows = [row for row in read_sample_rows() if re.search("[a-z]", row["text"])]
    words_by_text = {
        row["text"]: re.findall(r"[a-z\x80-\U0010ffff]+", row["text"].lower())
        for row in rows
    }

    def encode_as_byte_pairs(text: str) -> bytes:
        return bytes(
            value for byte in text.encode() for value in (byte, (byte + 85) % 256)
        )

    def build_dictionary_text(language: str) -> str:
        texts = {row["text"] for row in rows if row["lang"] == language}
        counts = Counter(word for text in texts for word in set(words_by_text[text]))
        return "".join(f"{word} " for _, word in sorted(zip(counts.values(), counts)))

    def get_compressed_sizes(language: str) -> dict[str, int]:
        params = zstandard.ZstdCompressionParameters(**COMPRESSION)
        zstd_dict = zstandard.ZstdCompressionDict(
            encode_as_byte_pairs(build_dictionary_text(language))
        )
        zstd_dict.precompute_compress(compression_params=params)
        compress = zstandard.ZstdCompressor(
            compression_params=params, dict_data=zstd_dict
        ).compress
        encoded = {
            text: encode_as_byte_pairs(f" {' '.join(words)} ")
            for text, words in words_by_text.items()
        }
        return {
            text: sum(
                len(compress(data[start : start + 2048]))
                for start in range(0, len(data), 2048)
            )
            for text, data in encoded.items()
        }

    dictionaries = fit_dictionaries(table(spark, rows), texts_per_language=len(rows))
    assert dictionaries == {
        language: build_dictionary_text(language).encode() for language in dictionaries
    }
    result = collect_by_doc_id(identify_languages(table(spark, rows), dictionaries))
    sizes_by_language = {
        language: get_compressed_sizes(language) for language in dictionaries
    }
    for row in rows:
        doc_sizes = {
            language: sizes[row["text"]]
            for language, sizes in sizes_by_language.items()
        }
        best, second, *_ = sorted(doc_sizes, key=doc_sizes.get)
        assert (best, 1 - doc_sizes[best] / doc_sizes[second]) == (
            *result[row["doc_id"]].values(),
        )[:2]


def test_training_sample_is_bounded_and_independent_of_duplicates_and_partitioning(
    spark, labelled
):
    dictionaries = fit_dictionaries(table(spark, labelled), texts_per_language=1)
    assert list(dictionaries) == ["la", "el"]
    assert {*dictionaries["la"].decode().split()} in [
        {*make_latin_text(n, 60).split()} for n in range(50)
    ]
    duplicated_df = make_noisy_documents(
        spark, labelled[::-1] + labelled[50:90] * 3
    ).repartition(5)
    assert fit_dictionaries(duplicated_df, texts_per_language=1) == dictionaries


def test_distinguishes_501_languages(spark):
    texts = ("".join(random.Random(n).choices(LETTERS + " ", k=60)) for n in range(501))
    rows = [row | {"lang": f"l{row['doc_id']}"} for row in make_document_rows(texts)]
    result = collect_by_doc_id(
        identify_languages(table(spark, rows), fit_dictionaries(table(spark, rows)))
    )
    assert [result[row["doc_id"]]["lang"] for row in rows] == [
        row["lang"] for row in rows
    ]


def test_rare_labels_do_not_shrink_other_dictionaries(spark, labelled):
    rare_rows = [
        {"doc_id": 100 + n, "lang": f"rare{n}", "text": "word"} for n in range(9)
    ]
    baseline, with_rare_labels = (
        fit_dictionaries(table(spark, labelled + extra_rows))
        for extra_rows in ([], rare_rows)
    )
    assert baseline.items() <= with_rare_labels.items()


def test_handles_empty_and_single_language_input(spark):
    empty_df = table(spark, [])
    docs = table(spark, make_document_rows(["word"]))
    assert identify_languages(empty_df, fit_dictionaries(docs)).count() == 0
    assert identify_languages(docs, fit_dictionaries(empty_df)).first() == (
        0,
        "und",
        0,
        "und",
    )
    assert identify_languages(docs, fit_dictionaries(docs)).first() == (
        0,
        "en",
        1,
        "en",
    )
