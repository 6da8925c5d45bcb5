"""Tests for DataFrame operators against brute-force results, with skewed keys and many partitions."""

import math
import random
from fractions import Fraction
from itertools import combinations, groupby

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from rxveil.operators import intervals, joins, ordering, relational
from rxveil.operators.components import connected_components
from rxveil.operators.near_match import find_pairs_one_edit_apart
from tests.brute_force import edit_distance, label_connected_components
from tests.support import bag, records, session_settings

pytestmark = pytest.mark.usefixtures("cluster_like")

SPARK_DEFAULTS = {
    "spark.sql.autoBroadcastJoinThreshold": "10MB",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
}


def table(spark, rows):
    return spark.createDataFrame(pa.Table.from_pylist(rows))


def get_max_partition_share(df):
    """Return the fraction of rows in the largest partition."""
    sizes = [
        row["count"] for row in records(df.groupBy(F.spark_partition_id()).count())
    ]
    return max(sizes) / sum(sizes)


@pytest.fixture(scope="module")
def facts(spark):
    """Return a skewed fact table in which half of the rows have key 0."""
    key = F.when(F.col("id") % 2 == 0, 0).otherwise(F.col("id") % 700)
    return spark.range(6000, numPartitions=4).select(
        key.alias("key"), F.col("id").alias("row_no")
    )


@pytest.fixture(scope="module")
def periods():
    rng = random.Random(3)
    starts = [
        (rng.choice([0, rng.randrange(40)]), rng.randrange(-30, 300))
        for _ in range(400)
    ]
    return [
        {
            "key": key,
            "start": start,
            "end": start + rng.choice([0, 1, 3, 20, 90]),
            "id": index,
        }
        for index, (key, start) in enumerate(starts + starts[:60])
    ]


def find_containing_periods(periods, key, point):
    return [p for p in periods if p["key"] == key and p["start"] <= point <= p["end"]]


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("first_key", [0, 1])
def test_lookup_join_matches_standard_join(spark, facts, how, first_key):
    dimension_df = spark.range(first_key, 500).selectExpr("id AS key", "-id AS detail")
    assert bag(joins.lookup_join(facts, dimension_df, "key", how)) == bag(
        facts.join(dimension_df, "key", how)
    )


def test_lookup_join_spreads_hot_key_across_partitions(spark, facts):
    dimension_df = spark.range(700).selectExpr("id % 699 AS key").distinct()
    assert get_max_partition_share(facts.join(dimension_df, "key")) > 0.5
    assert get_max_partition_share(joins.lookup_join(facts, dimension_df, "key")) < 0.25


def test_detects_all_1000_hot_keys(spark):
    df = spark.range(20_000, numPartitions=2).selectExpr("id % 1000 AS key")
    with session_settings(
        spark, SPARK_DEFAULTS | {"spark.sql.shuffle.partitions": "1000"}
    ):
        assert list(joins.hot_keys(df, ["key"]).values()) == [16] * 1000


@pytest.mark.parametrize(
    "settings", [{}, SPARK_DEFAULTS], ids=["cluster-like", "defaults"]
)
def test_many_to_many_join_mitigates_skew_on_both_sides(spark, facts, settings):
    left_df = facts.where("row_no < 400")
    right_df = left_df.withColumnRenamed("row_no", "other_no")
    with session_settings(spark, settings):
        joined_df = joins.join_many_to_many(
            left_df, right_df, ["key"], "row_no", "other_no"
        )
        assert bag(joined_df) == bag(left_df.join(right_df, "key"))
        assert get_max_partition_share(joined_df) < 0.25


def test_dedup_keep_first_and_last_preserve_whole_rows(spark):
    rows = [(None, 2, "b"), (None, 1, None), ("x", 5, "e"), ("x", 9, None)]
    input_df = table(
        spark, [dict(zip(["key", "row_no", "value"], row)) for row in rows]
    )
    assert set(relational.dedup_keep_first(input_df, ["key"]).collect()) == {
        rows[1],
        rows[2],
    }
    assert set(relational.dedup_keep_last(input_df, ["key"], ["row_no"]).collect()) == {
        rows[0],
        rows[3],
    }


def test_number_rows_follows_sort_order_without_partition_skew(facts):
    numbered_df, row_count = ordering.number_rows(facts, [F.desc("key"), "row_no"])
    rows = sorted(facts.collect(), key=lambda row: (-row.key, row.row_no))
    assert row_count == len(rows)
    assert sorted(numbered_df.collect()) == [
        (n, *row) for n, row in enumerate(rows, start=1)
    ]
    assert get_max_partition_share(numbered_df) < 0.25


def test_exact_quantiles(spark):
    rng = random.Random(5)
    groups = {
        key: [rng.randrange(-50, 400) for _ in range(n)]
        for key, n in enumerate([1, 2, 3, 900, 41])
    }
    input_df = table(
        spark,
        [{"key": key, "value": v} for key, values in groups.items() for v in values],
    )
    quantiles = {"low": Fraction(1, 4), "mid": Fraction(1, 2), "top": Fraction(1)}
    assert set(
        ordering.exact_quantiles(input_df, ["key"], "value", quantiles).collect()
    ) == {
        (
            key,
            *(
                sorted(values)[math.ceil(q * len(values)) - 1]
                for q in quantiles.values()
            ),
        )
        for key, values in groups.items()
    }


def test_merge_intervals_returns_contiguous_covered_ranges(spark, periods):
    expected = set()
    for key in {p["key"] for p in periods}:
        previous_end = None
        for is_covered, run in groupby(
            range(-30, 400),
            lambda point: bool(find_containing_periods(periods, key, point)),
        ):
            if is_covered:
                run = list(run)
                count = sum(p["key"] == key and p["start"] in run for p in periods)
                gap = None if previous_end is None else run[0] - previous_end - 1
                expected.add((key, run[0], run[-1], count, gap))
                previous_end = run[-1]
    assert (
        set(intervals.merge_intervals(table(spark, periods), "key").collect())
        == expected
    )


def test_finds_overlapping_intervals(spark, periods):
    expected = {
        period["id"]
        for a, b in combinations(periods, 2)
        if a["key"] == b["key"]
        and max(a["start"], b["start"]) <= min(a["end"], b["end"])
        for period in (a, b)
    }
    actual = records(
        intervals.find_overlapping_intervals(table(spark, periods), "key", "id")
    )
    assert sorted(row["id"] for row in actual) == sorted(expected)


def test_as_of_join_matches_containing_interval_with_latest_start(spark, periods):
    labelled_df = table(spark, periods).withColumn("label", F.col("id"))
    points_df = table(
        spark,
        [{"key": key, "at": point} for key in range(42) for point in range(-35, 400)],
    )
    timeline_df = intervals.resolve_overlaps_by_latest_start(
        labelled_df, "key", ties="id"
    )
    actual = records(intervals.join_as_of(points_df, timeline_df, "key", "at"))
    assert len(actual) == points_df.count()
    for row in actual:
        ranked = sorted(
            (-p["start"], p["id"])
            for p in find_containing_periods(periods, row["key"], row["at"])
        )
        assert row["label"] == (ranked[0][1] if ranked else None)
    covered_count = sum(row["label"] is not None for row in actual)
    assert (
        sum(row["end"] - row["start"] + 1 for row in records(timeline_df))
        == covered_count
    )


def test_counts_active_intervals_at_each_point(spark, periods):
    points = [-31, -1, 0, 119, 120, 240, 1000]
    counts_df = intervals.count_active_intervals(
        table(spark, periods),
        table(spark, [{"at": point} for point in points]),
        ["key"],
    )
    expected = {
        (point, key, len(find_containing_periods(periods, key, point)))
        for point in points
        for key in range(40)
    }
    assert set(counts_df.collect()) == {row for row in expected if row[2]}


def test_connected_components_handles_long_chains_and_large_stars(spark):
    rng = random.Random(11)
    nodes = rng.sample(range(5000), 900)
    chain = nodes[:300]
    star = nodes[300:600]
    other_nodes = nodes[600:]
    edges = [*zip(chain, chain[1:]), *((star[0], leaf) for leaf in star)]
    edges += [tuple(rng.choices(other_nodes, k=2)) for _ in range(200)]
    components_df = connected_components(
        table(spark, [{"a": a, "b": b} for a, b in edges])
    )
    expected = [
        (node, root)
        for node, root in label_connected_components(edges).items()
        if node != root
    ]
    assert sorted(components_df.collect()) == sorted(expected)


def test_finds_pairs_at_edit_distance_one(spark):
    rng = random.Random(13)
    texts = {"".join(rng.choices("ab𠮷", k=rng.randrange(6))) for _ in range(150)}
    long_text = "".join(rng.choices("abc", k=75))
    for position in (0, 1, 2, 37, 73, 74):
        prefix = long_text[:position]
        suffix = long_text[position:]
        texts |= {
            long_text,
            prefix + suffix[1:],
            prefix + "é" + suffix[1:],
            prefix + "é" + suffix,
        }
    input_df = table(
        spark,
        [
            {"place": blocking_key, "text": text}
            for text in texts
            for blocking_key in (1, 2)
        ],
    )
    actual = find_pairs_one_edit_apart(input_df, "text", within=["place"]).collect()
    expected_pairs = [
        pair for pair in combinations(sorted(texts), 2) if edit_distance(*pair) == 1
    ]
    assert sorted((blocking_key, *sorted(pair)) for blocking_key, *pair in actual) == [
        (blocking_key, *pair) for blocking_key in (1, 2) for pair in expected_pairs
    ]
