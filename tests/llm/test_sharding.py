"""Tests for Hilbert curve indexing and shard assignment."""

import random
import zlib
from bisect import bisect_left
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from rxveil.llm.queries import curve_shards
from rxveil.llm.sharding import assign_shards, hilbert_index, write_shards
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_document_rows,
    collect_by_doc_id,
    make_noisy_documents,
    read_sample_rows,
    table,
)
from tests.support import records, get_sample_data_dir

DIMENSIONS = ["lang", "source", "n_chars"]


def group_and_check_shards(rows: list[dict]) -> list[list[dict]]:
    """Group rows by shard in slot order, asserting that slots are contiguous and in curve order."""
    rows = sorted(rows, key=lambda row: (row["shard"], row["slot"]))
    assert [row["curve_index"] for row in rows] == sorted(
        row["curve_index"] for row in rows
    )
    shards = defaultdict(list)
    for row in rows:
        assert row["slot"] == len(shards[row["shard"]])
        shards[row["shard"]].append(row)
    return list(shards.values())


@pytest.mark.parametrize("dimensions, bits", [(1, 4), (2, 4), (3, 3), (4, 2), (5, 2)])
def test_hilbert_curve_visits_each_cell_once_in_unit_steps(spark, dimensions, bits):
    coordinates = [
        F.shiftright("id", axis * bits) % 2**bits for axis in range(dimensions)
    ]
    grid_df = spark.range(2 ** (dimensions * bits))
    path = sorted(
        grid_df.select(
            hilbert_index(coordinates, bits), F.array(*coordinates)
        ).collect()
    )
    assert [index for index, _ in path] == list(range(len(path)))
    for (_, cell), (_, next_cell) in zip(path, path[1:]):
        assert sum(abs(a - b) for a, b in zip(cell, next_cell)) == 1


def test_shards_match_recursive_hilbert_curve_order(spark):
    path = [(0, 0)]
    for side in (1, 2, 4):
        path = [
            *[(y, x) for x, y in path],
            *[(x, y + side) for x, y in path],
            *[(x + side, y + side) for x, y in path],
            *[(2 * side - 1 - y, side - 1 - x) for x, y in path],
        ]
    rng = random.Random(2)
    rows = make_document_rows(
        rng.choice([None, "x" * int(rng.expovariate(0.02))]) for _ in range(300)
    )

    def get_quantile_bucket(row: dict, column: str) -> int:
        values = sorted(other[column] for other in rows if other[column] is not None)
        boundaries = [
            values[-(-len(values) * octile // 8) - 1] for octile in range(1, 8)
        ]
        return 0 if row[column] is None else bisect_left(boundaries, row[column])

    indexes = [
        path.index(
            (get_quantile_bucket(row, "source"), get_quantile_bucket(row, "n_chars"))
        )
        for row in rows
    ]
    expected = [[] for _ in range(7)]
    for rank, entry in enumerate(sorted(zip(indexes, range(300)))):
        expected[rank * 7 // 300].append(entry)
    result = records(
        assign_shards(table(spark, rows), ["source", "n_chars"], 7, bits=3)
    )
    actual = [
        [(row["curve_index"], row["doc_id"]) for row in shard]
        for shard in group_and_check_shards(result)
    ]
    assert actual == expected


def test_writes_edge_case_rows_once_and_preserves_columns(spark, tmp_path):
    rows = make_document_rows([*EDGE_CASE_TEXTS, "x" * 500_000])
    path = str(tmp_path / "shards")
    shard_stats = records(
        write_shards(
            make_noisy_documents(spark, rows, repeat=3), ["lang", "a.b"], 3, path
        )
    )
    assert sum(row["documents"] for row in shard_stats) == len(rows)
    written = collect_by_doc_id(
        spark.read.parquet(path).select("doc_id", "text", "size")
    )
    assert written == {
        row["doc_id"]: {"text": row["text"], "size": "clash"} for row in rows
    }


def test_row_counts_are_balanced_with_nulls_ties_and_duplicates(spark):
    rows = make_document_rows([*EDGE_CASE_TEXTS, "x" * 500_000, *["the same"] * 90])
    result = records(
        assign_shards(
            make_noisy_documents(spark, rows, repeat=4), DIMENSIONS, 7, bits=3
        )
    )
    assert {len(shard) for shard in group_and_check_shards(result)} == {15, 16}
    assert sorted((row["doc_id"], row["size"]) for row in result) == sorted(
        (row["doc_id"], len((row["text"] or "").encode()) + 1)
        for row in rows + rows[:4]
    )


def test_shard_bytes_are_balanced_within_max_document_size(spark):
    rng = random.Random(1)
    rows = make_document_rows("x" * int(rng.expovariate(0.01)) for _ in range(600))
    result = records(assign_shards(table(spark, rows), DIMENSIONS, 5, "bytes", bits=3))
    sizes = [row["size"] for row in result]
    for shard in group_and_check_shards(result):
        assert abs(sum(row["size"] for row in shard) - sum(sizes) / 5) <= max(sizes)


def test_filter_on_either_dimension_prunes_most_shards(spark, tmp_path):
    docs_df = spark.range(4096).selectExpr(
        "id AS doc_id", "'a' AS text", "id % 64 x", "id div 64 y"
    )
    shard_stats = records(
        write_shards(docs_df, ["x", "y"], 16, str(tmp_path / "shards"))
    )
    assert [row["documents"] for row in shard_stats] == [256] * 16
    for axis in "xy":
        assert (
            sum(
                row["lowest"][axis] <= 20 <= row["highest"][axis] for row in shard_stats
            )
            == 4
        )


@pytest.mark.parametrize("count", [0, 3])
def test_fewer_rows_than_shards(spark, count):
    result_df = assign_shards(
        table(spark, make_document_rows([None] * count)), DIMENSIONS, 16, bits=2
    )
    assert [len(shard) for shard in group_and_check_shards(records(result_df))] == [
        1
    ] * count


def test_curve_shards_report_on_sample_data(spark):
    result = collect_by_doc_id(curve_shards(spark, get_sample_data_dir("sf0.001")))
    assert {row["shard"] for row in result.values()} == set(range(16))
    assert {doc_id: row["text_crc32"] for doc_id, row in result.items()} == {
        row["doc_id"]: zlib.crc32(row["text"].encode()) for row in read_sample_rows()
    }
