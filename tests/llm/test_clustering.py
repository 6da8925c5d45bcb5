"""Tests for k-means clustering against a naive implementation of Lloyd's algorithm."""

import hashlib
import math
import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from rxveil.llm.clustering import cluster_vectors, quantise
from rxveil.llm.queries import embedding_clusters
from rxveil.sources.scratch import get_shared_folder
from tests.support import records, session_settings

SCHEMA = pa.schema({"vec_id": pa.int64(), "embedding": pa.list_(pa.float64())})


def embeddings(spark, rows):
    table = pa.Table.from_pylist([dict(zip(SCHEMA.names, row)) for row in rows], SCHEMA)
    conflicting_columns = dict.fromkeys(
        ("vector", "dots", "cluster", "transfers", "distance"), F.lit("clash")
    )
    return (
        spark.createDataFrame(table)
        .repartition(3, "vec_id")
        .withColumns(conflicting_columns)
    )


def run_reference_kmeans(rows, num_clusters, rounds, seed=0):
    vectors = [
        (vec_id, [math.floor(1024 * x) for x in vector]) for vec_id, vector in rows
    ]
    shuffled = sorted(
        (hashlib.sha256(f"{seed}:{i}".encode()).hexdigest(), v) for i, v in vectors
    )
    centroids = [vector for _, vector in shuffled[:num_clusters]]

    def find_nearest_centroid(vector):
        distances = [
            sum((x - c) ** 2 for x, c in zip(vector, centroid))
            for centroid in centroids
        ]
        return distances.index(min(distances)), min(distances)

    for _ in range(rounds):
        groups = [[] for _ in centroids]
        for _, vector in vectors:
            groups[find_nearest_centroid(vector)[0]].append(vector)
        means = [
            [sum(column) // len(group) for column in zip(*group)] for group in groups
        ]
        centroids = [mean or centroid for mean, centroid in zip(means, centroids)]
    return centroids, sorted(
        (vec_id, *find_nearest_centroid(vector)) for vec_id, vector in vectors
    )


def assert_matches_reference_kmeans(spark, rows, num_clusters, rounds, invalid_rows=()):
    vectors = quantise(embeddings(spark, [*rows, *invalid_rows]), len(rows[0][1]))
    result = cluster_vectors(vectors, num_clusters, rounds)
    centroids, assignments = run_reference_kmeans(rows, num_clusters, rounds)
    assert result.centroids == centroids
    assert sorted(map(tuple, result.assignments.collect())) == assignments
    distances = [
        [d for _, cluster, d in assignments if cluster == n]
        for n in range(len(centroids))
    ]
    assert (result.sizes, result.inertias) == (
        list(map(len, distances)),
        list(map(sum, distances)),
    )
    return result


def make_blobs(count, dimensions=6):
    rng = random.Random(1)
    centres = [[rng.uniform(-1, 1) for _ in range(dimensions)] for _ in range(5)]
    return [
        (n, [rng.gauss(c, 0.25) for c in rng.choice(centres)]) for n in range(count)
    ]


@pytest.mark.parametrize("rounds", [0, 3])
def test_unconverged_clusters_match_reference(spark, rounds):
    result = assert_matches_reference_kmeans(spark, make_blobs(400), 7, rounds)
    assert len(result.changed_components) == rounds + 1


@pytest.mark.parametrize(
    "low, high", [(-128, 127), (-129, 128), (-32768, 32767), (0, 32768)]
)
def test_handles_integer_type_boundaries_in_small_arrow_batches(spark, low, high):
    rng = random.Random(2)
    values = [low, low + 1, 0, high // 2, high]
    rows = [
        (n, [value / 1024, rng.choice(values) / 1024])
        for n, value in enumerate(values * 5)
    ]
    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "2"}):
        assert_matches_reference_kmeans(spark, rows, 3, 1)


def test_converging_clusters_update_fewer_components_and_keep_one_distance_matrix(
    spark,
):
    initial_count = get_shared_folder(spark).count("distances-*")
    changed = assert_matches_reference_kmeans(
        spark, make_blobs(150), 5, rounds=40
    ).changed_components
    assert len(changed) < 20 and changed[-1] < changed[0] / 2
    assert get_shared_folder(spark).count("distances-*") == initial_count + 1


def test_handles_ties_duplicates_empty_clusters_and_invalid_vectors(spark):
    identical_vectors = [(n, [0.5, -0.5]) for n in range(30)]
    rows = [
        *identical_vectors,
        *identical_vectors[:3],
        (40, [-0.0001, 0.0]),
        (41, [1.0, -1.0]),
        (-7, [0.0, 0.0]),
    ]
    invalid_rows = [
        (50, None),
        (51, []),
        (52, [1.0, 2.0, 3.0]),
        (53, [1.0, None]),
        (54, [math.nan, 0.0]),
        (55, [0.0, -math.inf]),
        (None, [0.1, 0.1]),
    ]
    assert 0 in assert_matches_reference_kmeans(spark, rows, 6, 3, invalid_rows).sizes


def test_handles_fewer_vectors_than_clusters_and_distances_beyond_double_precision(
    spark,
):
    rows = [(1, [1e6 + 0.001, 3.0]), (2, [-1e6, 0.002]), (3, [7.0, 1e5])]
    assert len(assert_matches_reference_kmeans(spark, rows, 8, 2).centroids) == 3
    assert assert_matches_reference_kmeans(spark, rows, 1, 2).inertias[0] > 2**53


def test_rejects_distances_that_overflow_int64(spark):
    vectors = quantise(embeddings(spark, [(1, [3e38]), (2, [0.0])]), 1)
    with pytest.raises(ValueError, match="smaller scale"):
        cluster_vectors(vectors, 2, 1)


def test_empty_input_returns_no_clusters(spark, tmp_path):
    pq.write_table(SCHEMA.empty_table(), tmp_path / "embeddings.parquet")
    assert records(embedding_clusters(spark, str(tmp_path))) == []
