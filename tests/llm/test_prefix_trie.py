"""Tests for the prefix trie against brute-force prefix enumeration. All chat turns are synthetic."""

import hashlib
import random
from collections import defaultdict

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from rxveil.llm.prefix_trie import (
    number_turns,
    build_trie_from_steps,
    build_prefix_trie,
    with_ending_digests,
)

SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "turn": pa.int64(),
        "role": pa.string(),
        "text": pa.string(),
    }
)
CONFLICTING_TURN_COLUMNS = (
    "depth step path key band above position count place wording serial first".split()
)


def make_turns_df(spark, rows):
    table = pa.Table.from_pylist([dict(zip(SCHEMA.names, row)) for row in rows], SCHEMA)
    turns = spark.createDataFrame(table).repartition(3, "conv_id", "turn")
    return turns.withColumns(dict.fromkeys(CONFLICTING_TURN_COLUMNS, F.lit("clash")))


def make_turn_rows(conversations):
    return [
        (conv_id, turn, ("user", "assistant")[turn % 2], text)
        for conv_id, texts in conversations.items()
        for turn, text in enumerate(texts)
    ]


def build_reference_trie(rows, turnless=()):
    turns_by_conv = defaultdict(tuple, dict.fromkeys(turnless, ()))
    valid_rows = (
        (c, t is not None, t or 0, r or "", x or "")
        for c, t, r, x in rows
        if c is not None
    )
    for conv_id, _, _, role, text in sorted(valid_rows):
        turns_by_conv[conv_id] += ((role, text),)
    ids_by_prefix = defaultdict(list)
    for conv_id, turns in sorted(turns_by_conv.items()):
        for depth in range(len(turns) + 1):
            ids_by_prefix[turns[:depth]].append(conv_id)
    parents = [node[:-1] for node in ids_by_prefix if node]

    def build_node_row(node):
        subtree = [prefix for prefix in ids_by_prefix if prefix[: len(node)] == node]
        terminal_ids = ",".join(
            str(conv_id)
            for conv_id in ids_by_prefix[node]
            if turns_by_conv[conv_id] == node
        )
        return (
            ids_by_prefix[node][0],
            len(node),
            ids_by_prefix[node[:-1]][0] if node else None,
            len(ids_by_prefix[node]),
            parents.count(node),
            len(set(subtree) - set(parents)),
            sum(
                (len(ids_by_prefix[n]) - 1) * len(n[-1][1].encode())
                for n in subtree
                if n
            ),
            hashlib.sha256(terminal_ids.encode()).hexdigest(),
        )

    return sorted(map(build_node_row, ids_by_prefix))


def collect_trie_nodes(trie):
    return sorted(map(tuple, with_ending_digests(trie).collect()))


def make_branching_conversations():
    rng, conversations = random.Random(2), {}
    for conv_id in rng.sample(range(-20_000, 20_000), 90):
        base_turns = rng.choice([[], *conversations.values()])
        new_turns = rng.choices(["ja", "nein", "schön"], k=rng.randrange(5))
        conversations[conv_id] = base_turns[: rng.randrange(12)] + new_turns or [
            "hallo"
        ]
    return conversations | {99_999: [f"turn {n}" for n in range(25)]}


def test_builds_expected_trie_for_small_example(spark):
    conversations = {
        7: ["hi", "hello", "bye"],
        3: ["hi", "hello"],
        5: ["hi", "hey"],
        9: ["help"],
    }
    trie = build_prefix_trie(make_turns_df(spark, make_turn_rows(conversations)))
    assert sorted(map(tuple, trie.nodes.drop("key").collect())) == [
        (3, 0, None, 4, 2, 3, 9),
        (3, 1, 3, 3, 2, 2, 9),
        (3, 2, 3, 2, 1, 1, 5),
        (5, 2, 3, 1, 0, 1, 0),
        (7, 3, 3, 1, 0, 1, 0),
        (9, 1, 3, 1, 0, 1, 0),
    ]
    terminal_nodes = trie.endings.join(trie.nodes.select("key", "depth"), "key").drop(
        "key"
    )
    assert dict(terminal_nodes.collect()) == {7: 3, 3: 2, 5: 2, 9: 1}


@pytest.mark.parametrize(
    "limits", [{}, {"subtree_nodes": 40}, {"band_turns": 3}], ids=str
)
def test_trie_is_independent_of_subtree_and_band_limits(spark, limits):
    rows = make_turn_rows(make_branching_conversations())
    assert collect_trie_nodes(
        build_prefix_trie(make_turns_df(spark, rows), **limits)
    ) == build_reference_trie(rows)


def test_handles_shared_system_prompt_and_many_duplicates(spark):
    conversations = {
        n: ["be kind", "same"] if n % 3 else ["be kind", f"q{n}", "a"]
        for n in range(240)
    }
    rows = make_turn_rows({n * 100: turns for n, turns in conversations.items()})
    assert collect_trie_nodes(
        build_prefix_trie(make_turns_df(spark, rows), subtree_nodes=1)
    ) == build_reference_trie(rows)


def test_handles_edge_case_rows_and_empty_conversations(spark):
    long_text = "é" * 500_000
    rows = [
        (1, None, None, None),
        (1, 0, "user", long_text + "a"),
        (2, -5, "", ""),
        (2, 8, "user", long_text + "a"),
        (3, 1, "", None),
        (3, 2, "user", long_text + "b"),
        *[(4, 0, "user", text) for text in "dbca"],
        *[(5, turn, "user", text) for turn, text in enumerate("abcd")],
        (6, None, "user", "a"),
        (6, None, "user", "a"),
        (7, 0, "use", "ra"),
        (None, 0, "user", "a"),
    ]
    conv_ids_df = spark.createDataFrame(
        [(0,), (1,), (12,), (12,), (None,)], "conv_id long"
    )
    trie = build_trie_from_steps(number_turns(make_turns_df(spark, rows)), conv_ids_df)
    assert collect_trie_nodes(trie) == build_reference_trie(rows, turnless=[0, 12])


def test_empty_input_returns_no_nodes(spark):
    assert collect_trie_nodes(build_prefix_trie(make_turns_df(spark, []))) == []
