"""Test quality metrics against a Python reference, and filter decisions against labels."""

import random
import re
from collections import Counter

import pytest

from rxveil.llm.quality_rules import Rule, assess_quality, filter_by_quality
from rxveil.llm.queries import quality_verdicts
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_document_rows,
    collect_by_doc_id,
    make_noisy_documents,
    generate_text,
    read_sample_rows,
    table,
)
from tests.support import get_physical_plan, records, get_sample_data_dir


def counts_by_brute_force(text: str) -> dict[str, int]:
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if line.encode().split()]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + n
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for n in range(5)
    }
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(character in "#*$%&|<>" for character in text),
        "n_foreign_letters": sum(
            c.isalpha() and c > "ÿ" and c not in "Œœ" for c in text
        ),
        "n_lines": len(lines),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_positions),
        "n_echo_words": sum(
            word == next_word for word, next_word in zip(words, words[1:])
        ),
    }


def test_counts_match_brute_force(spark):
    rng = random.Random(1)
    fragments = ["a ", "b ", "c\n", "é# ", "\t", "\n", "<😀> "]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(150))) for _ in range(300)]
    texts += [
        *EDGE_CASE_TEXTS,
        "a a a a a",
        "a a a a a a",
        generate_text(rng, 150_000, vocabulary=12),
    ]
    result = collect_by_doc_id(
        assess_quality(make_noisy_documents(spark, make_document_rows(texts)))
    )
    assert len(result) == len(texts)
    for doc_id, text in enumerate(texts):
        assert counts_by_brute_force(text or "").items() <= result[doc_id].items()


def test_each_rule_rejects_violating_text(spark):
    rng = random.Random(2)
    lines = [generate_text(rng, 12).replace("\n", " ") for _ in range(12)]
    text = "\n".join(lines)
    text_by_failed_rule = {
        "": text,
        "too_short": "the text has just nine words in it here",
        "repetitive": " ".join(lines + lines[:3]),
        "word_length": " ".join(f"the {'x' * 30}{number}" for number in range(40)),
        "symbols": text.replace(" ", " ### "),
        "stop_words": " ".join(f"item{number}" for number in range(80)),
        "stuttering": " ".join(f"item{number} item{number}" for number in range(10)),
        "duplicate_lines": "\nread more\n".join(lines),
        "bullet_lines": "\n".join(f" - {line}" for line in lines),
        "ellipsis_lines": "... \n".join(lines),
    }
    result = collect_by_doc_id(
        assess_quality(table(spark, make_document_rows(text_by_failed_rule.values())))
    )
    assert [
        ",".join(result[n]["failed_rules"]) for n in range(len(text_by_failed_rule))
    ] == list(text_by_failed_rule)
    assert [doc_id for doc_id, row in result.items() if row["kept"]] == [0]


def test_other_alphabets_are_exempt_from_stop_word_rule(spark):
    rng = random.Random(3)
    word_length_by_alphabet = {
        "абвгдежзик": 6,
        "łężacdeiknorstwyz": 6,
        "天地玄黄宇宙洪荒": 30,
        "çéœüxyz": 6,
    }
    texts = [
        " ".join(
            "".join(rng.choices(alphabet, k=word_length)) for _ in range(num_words)
        )
        for alphabet, word_length in word_length_by_alphabet.items()
        for num_words in (50, 500)
    ]
    assert sorted(
        collect_by_doc_id(filter_by_quality(table(spark, make_document_rows(texts))))
    ) == list(range(6))


def test_threshold_is_inclusive_and_duplicate_rows_are_preserved(spark):
    rules = [Rule("symbols", "n_symbols", "n_words", at_most=0.29)]
    docs_df = make_noisy_documents(
        spark,
        make_document_rows(["# " * n + "a " * (100 - n) for n in (29, 30, 0)]),
        repeat=1,
    )
    filtered_df = filter_by_quality(docs_df, rules)
    assert filtered_df.columns == docs_df.columns
    assert sorted(row["doc_id"] for row in records(filtered_df)) == [0, 0, 2]


def test_accepts_empty_input_and_rejects_unknown_metric(spark):
    assert assess_quality(table(spark, [])).count() == 0
    with pytest.raises(ValueError, match="n_pages"):
        assess_quality(table(spark, []), [Rule("long", "n_pages", at_most=3)])


def test_quality_verdicts_match_sample_labels_in_single_scan(spark):
    verdicts_df = quality_verdicts(spark, get_sample_data_dir("sf0.01"))
    assert not re.search(
        "Exchange|Python|Arrow|Join|Aggregate", get_physical_plan(verdicts_df)
    )
    result = collect_by_doc_id(verdicts_df)
    confusion_matrix = Counter(
        (label["quality"], result[label["doc_id"]]["kept"])
        for label in read_sample_rows("labels", "sf0.01")
        if not result[label["doc_id"]]["base_failed"]
    )
    assert confusion_matrix[1, False] <= 0.01 * confusion_matrix[1, True]
    assert confusion_matrix[0, True] <= 0.1 * confusion_matrix[0, False]
    for row in result.values():
        too_repetitive = 100 * row["n_repeat_words"] > 20 * row["n_words"]
        assert row["base_failed"] == (row["n_words"] < 10 or too_repetitive)
        assert not (row["base_failed"] and row["kept"])
