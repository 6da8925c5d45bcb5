"""Tests for quotation linking and reply ordering. All messages are synthetic."""

import random
import re
import textwrap
from collections import Counter, defaultdict

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxveil.llm import quotations, reply_trees
from rxveil.llm.queries import threaded_conversations
from rxveil.llm.quotations import render_conversations, thread_messages
from tests.llm.corpora import CONFLICTING_COLUMNS, generate_text, read_sample_rows
from tests.support import records, get_sample_data_dir


def messages(spark, rows: list[tuple]) -> DataFrame:
    df = spark.createDataFrame(
        rows, "conv_id long, turn long, role string, text string"
    )
    return df.coalesce(2).withColumns(
        dict.fromkeys(CONFLICTING_COLUMNS, F.lit("clash"))
    )


def collect_in_order(threaded_df: DataFrame, *columns: str) -> list[tuple]:
    rows = sorted(
        records(threaded_df), key=lambda row: (row["conv_id"], row["position"])
    )
    return [tuple(row[name] for name in columns) for row in rows]


def test_links_replies_and_strips_quotes_in_example_thread(spark):
    texts = [
        "Shall we meet on Monday?\nI can bring cake.",
        "Ann wrote:\n\n> Shall we meet\n> on  MONDAY?\n\nMonday is bad.",
        "> I can bring cake.\nLemon, please.",
        ">> Shall we meet on Monday?\r\n> Monday is bad.\r\nTuesday then?",
        "Fine, as Bo wrote:\n3 > 2",
        "> never said\n> > lemon, please.\nNoted.",
        "> Said only later.",
        "Said only later.",
    ]
    rows = [(1, turn, "user", text) for turn, text in enumerate(texts)]
    rows += [(2, 0, "user", "> Monday is bad.\nAnother thread.")]
    threaded_df = thread_messages(messages(spark, rows))
    columns = "turn", "reply_to", "quote_level", "depth", "n_quoted_lines", "text"
    assert collect_in_order(threaded_df, *columns) == [
        (0, None, None, 0, 0, texts[0]),
        (1, 0, 1, 1, 2, "Monday is bad."),
        (3, 1, 1, 2, 2, "Tuesday then?"),
        (4, 3, None, 3, 0, texts[4]),
        (2, 0, 1, 1, 1, "Lemon, please."),
        (5, 2, 2, 2, 2, "Noted."),
        (6, 5, None, 3, 1, ""),
        (7, 6, None, 4, 0, "Said only later."),
        (0, None, None, 0, 1, "Another thread."),
    ]


def test_preserves_code_and_links_quoted_sentence_to_latest_source(spark):
    code = "Try\n```python\n>>> 1 + 1\n~~~\n> 2\n```\n>= 5 only.\n>>= binds\n    >>> indented"
    texts = [
        "The room is booked. Shall we bring cake? Yes",
        code,
        "> Shall we bring cake?\nyes",
        "Unrelated ```ticks```\n```inline``` too\n> nobody said this",
        "> yes\n~~~\n> never closed",
    ]
    threaded_df = thread_messages(
        messages(spark, [(1, n, "", text) for n, text in enumerate(texts)])
    )
    assert sorted(collect_in_order(threaded_df, "turn", "reply_to", "text"))[1:] == [
        (1, 0, code),
        (2, 0, "yes"),
        (3, 2, "Unrelated ```ticks```\n```inline``` too"),
        (4, 2, "~~~\n> never closed"),
    ]


def links_by_brute_force(texts: list[str]) -> list[tuple[int | None, int | None]]:
    latest_turn_by_passage, links = {}, []
    for turn, text in enumerate(texts):
        lines_by_level, in_code_block = defaultdict(list), False
        for line in text.lower().split("\n"):
            quote_prefix = "" if in_code_block else re.match(r"(> ?)*", line)[0]
            lines_by_level[quote_prefix.count(">")].append(
                line.removeprefix(quote_prefix)
            )
            in_code_block ^= line == "```"
        passages = {
            level: {
                part
                for separator in "\n "
                for part in re.split(r"(?<=\.) |\n", separator.join(lines))
            }
            for level, lines in lines_by_level.items()
        }
        quoted_lengths = Counter()
        for level in passages.keys() - {0}:
            for passage in passages[level] & latest_turn_by_passage.keys():
                quoted_lengths[level, latest_turn_by_passage[passage]] += len(passage)
        ranked = sorted(
            (-level, length, source)
            for (level, source), length in quoted_lengths.items()
        )
        links.append((ranked[-1][2], -ranked[-1][0]) if ranked else (turn - 1, None))
        latest_turn_by_passage |= dict.fromkeys(passages.get(0, ()), turn)
    return [(None, None), *links[1:]]


def test_links_match_brute_force_across_chunks(spark, monkeypatch):
    monkeypatch.setattr(quotations, "STRETCH_MESSAGES", 8)
    rng, rows, expected = random.Random(2), [], []
    sentences = [f"{'Very ' * (n % 5)}point {n}." for n in range(40)] + ["yes", "No"]

    def generate_line() -> str:
        content = " ".join(rng.choices(sentences, k=rng.randint(1, 2)))
        return rng.choice(
            [
                "```",
                *(
                    quote_prefix + content
                    for quote_prefix in ["", "", "", "> ", ">", "> > "]
                ),
            ]
        )

    for conv_id, size in enumerate([150, 3, 7, 7, 7]):
        texts = [
            "\n".join(generate_line() for _ in range(rng.randint(1, 5)))
            for _ in range(size)
        ]
        rows += [(conv_id, turn, "user", text) for turn, text in enumerate(texts)]
        expected += [
            (conv_id, turn, *link)
            for turn, link in enumerate(links_by_brute_force(texts))
        ]
    threaded_df = thread_messages(messages(spark, rows))
    assert (
        sorted(
            collect_in_order(threaded_df, "conv_id", "turn", "reply_to", "quote_level")
        )
        == expected
    )


@pytest.mark.parametrize("small_tree_nodes", [0, 120])
def test_reconstructs_generated_reply_trees(spark, monkeypatch, small_tree_nodes):
    monkeypatch.setattr(reply_trees, "SMALL_TREE_NODES", small_tree_nodes)
    rng, rows, expected = random.Random(1), [], []
    for conv_id, size in enumerate([120, 1, *[6] * 20]):
        unquoted_texts = [
            generate_text(rng, 20_000 if size == 1 else 15) for _ in range(size)
        ]
        full_texts, replies = [unquoted_texts[0]], defaultdict(list)
        for turn in range(1, size):
            parent = rng.choice([0, turn - 1, rng.randrange(turn)])
            replies[parent].append(turn)
            quoted_text = rng.choice(
                [full_texts[parent], textwrap.fill(unquoted_texts[parent], 30)]
            )
            full_texts.append(
                f"{textwrap.indent(quoted_text, '> ')}\n{unquoted_texts[turn]}"
            )
        rows += [
            (conv_id, 10 * turn, "user", text) for turn, text in enumerate(full_texts)
        ]
        stack = [(0, 0)]
        for position in range(size):
            turn, depth = stack.pop()
            expected.append((conv_id, position, depth, 10 * turn, unquoted_texts[turn]))
            stack += [(reply, depth + 1) for reply in reversed(replies[turn])]
    rng.shuffle(rows)
    threaded_df = thread_messages(messages(spark, rows))
    assert (
        collect_in_order(threaded_df, "conv_id", "position", "depth", "turn", "text")
        == expected
    )


def test_depth_first_order_handles_mix_of_small_trees_chains_and_large_trees(
    spark, monkeypatch
):
    monkeypatch.setattr(reply_trees, "SMALL_TREE_NODES", 4)
    parents_by_root = {
        1: [None, 1, 1, 2],
        5: [None, 5, 6, 7, 8],
        10: [None, 10, 10, 11, 10],
    }
    rows = [
        (node, parent, root, len(parents))
        for root, parents in parents_by_root.items()
        for node, parent in enumerate(parents, start=root)
    ]
    nodes_df = spark.createDataFrame(
        rows, "node long, parent long, root long, tree_size long"
    )
    _, positions, depths = zip(
        *sorted(reply_trees.depth_first_order(nodes_df.coalesce(1)).collect())
    )
    assert positions == (0, 1, 3, 2) + (0, 1, 2, 3, 4) + (0, 1, 3, 2, 4)
    assert depths == (0, 1, 1, 2) + (0, 1, 2, 3, 4) + (0, 1, 1, 2, 1)


def test_handles_nulls_ties_and_duplicate_rows(spark):
    rows = [(1, None, "user", "last"), (1, 0, None, None), (None, 0, "user", "lost")]
    rows += [(1, 5, "user", "twin")] * 3 + [(1, 5, "assistant", "twin")]
    threaded_df = thread_messages(messages(spark, rows))
    assert collect_in_order(threaded_df, "position", "turn", "text") == [
        (0, 0, ""),
        (1, 5, "twin"),
        (2, 5, "twin"),
        (3, None, "last"),
    ]
    parts = sorted(
        render_conversations(threaded_df, "%.0s[%s]", messages_per_part=3).collect()
    )
    assert parts == [(1, 0, 3, "[][twin][twin]"), (1, 1, 1, "[last]")]


def test_handles_empty_input(spark):
    assert thread_messages(messages(spark, [])).count() == 0


def test_conversations_without_quotes_are_unchanged(spark):
    threaded_df = threaded_conversations(spark, get_sample_data_dir("sf0.001"))
    expected = sorted(tuple(row.values()) for row in read_sample_rows("conversations"))
    assert collect_in_order(threaded_df, "conv_id", "turn", "role", "text") == expected
