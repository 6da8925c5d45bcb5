"""K-means clustering of embeddings with exact integers and an incremental distance matrix.

Each vector is stored with its row of the matrix: its dot product with every centroid. Since
|x - c|^2 = |x|^2 - 2 dot(x, c) + |c|^2, that row determines the nearest centroid. When centroids
move, the row is updated using only the changed components, which become fewer as the clusters
converge. Integer arithmetic makes the updates exact, so rounding error does not accumulate and
results do not depend on partitioning.

Cluster sums are also updated incrementally, from the vectors that changed cluster. These deltas
are stored with the matrix, so each iteration reads each vector once and task retries do not double
count. Vectors are never shuffled. Each iteration writes its matrix to the shared directory,
replacing the previous one. Rows are packed as binary to avoid per-element processing in Spark.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from rxveil.sources.scratch import IterationStager

LONG_LIMIT = 2**63
EXACT_SUM = "decimal(38, 0)"
CLUSTER_DELTAS_TYPE = pa.list_(
    pa.struct({"cluster": pa.int32(), "totals": pa.list_(pa.int64())})
)
MATRIX_SCHEMA = pa.schema(
    {
        "vec_id": pa.int64(),
        "vector": pa.binary(),
        "dots": pa.binary(),
        "cluster": pa.int32(),
        "distance": pa.int64(),
        "transfers": CLUSTER_DELTAS_TYPE,
    }
)
UNASSIGNED = -1


class Clustering(NamedTuple):
    """The ``cluster`` and squared ``distance`` of each ``vec_id``, plus per-cluster statistics."""

    assignments: DataFrame
    centroids: list[list[int]]
    sizes: list[int]
    inertias: list[int]
    # Number of changed centroid components applied to the matrix in each iteration.
    changed_components: list[int]


def quantise(embeddings: DataFrame, dimensions: int, scale: int = 1024) -> DataFrame:
    """Quantise each ``embedding`` to an integer ``vector``, floor(scale * x), keyed by ``vec_id``.

    Drops rows with a null id and vectors that are null, have the wrong length or contain a null,
    NaN or infinity. Duplicate rows are kept, and other columns are ignored.
    """
    components = F.col("embedding").cast("array<double>")
    is_finite = F.forall(components, lambda x: F.abs(x) < float("inf"))
    is_valid = F.isnotnull("vec_id") & (F.size(components) == dimensions) & is_finite
    vector = F.transform(components, lambda x: F.floor(x * scale))
    return embeddings.where(is_valid).select(
        F.col("vec_id").cast("long"), vector.alias("vector")
    )


def cluster_vectors(
    vectors: DataFrame, num_clusters: int, max_iterations: int, seed: int = 0
) -> Clustering:
    """Run Lloyd's algorithm on the output of ``quantise``, followed by a final assignment step.

    The initial centroids are the vectors with the smallest SHA-256 of '<seed>:<vec_id>'. Each
    vector is assigned to the nearest centroid, with ties broken by lowest index. Each centroid is
    then updated to the floor of its cluster's mean, or left unchanged if the cluster is empty.
    Iteration stops early on convergence.

    Duplicate rows count once per occurrence. With fewer vectors than ``num_clusters`` there are
    fewer centroids, and empty input yields none. Raises ``ValueError`` if a squared distance could
    overflow 64 bits.
    """
    stager = IterationStager(vectors.sparkSession, "distances")
    bounds = Observation()
    low = F.min(F.array_min("vector")).alias("low")
    high = F.max(F.array_max("vector")).alias("high")
    matrix = stager.advance(
        vectors.select("vec_id", "vector").observe(bounds, low, high)
    )
    centroids = _initial_centroids(matrix, num_clusters, seed)
    dtype = _narrowest_exact_type(
        matrix, bounds.get["low"] or 0, bounds.get["high"] or 0
    )
    # Start with zero dot products, which correspond to centroids at the origin.
    known, dots = np.zeros_like(centroids), np.zeros(len(centroids), np.int64).tobytes()
    matrix = matrix.withColumns({"dots": F.lit(dots), "cluster": F.lit(UNASSIGNED)})

    # Each row of totals holds a cluster's size followed by its per-component sums.
    totals = np.zeros((len(known), 1 + known.shape[1]), object)
    change_counts = []
    sizes, sums = totals[:, :1], totals[:, 1:]
    while True:
        change_counts.append(int(np.count_nonzero(centroids - known)))
        matrix, known = (
            stager.advance(_reassign(matrix, dtype, known, centroids)),
            centroids,
        )
        for cluster, position, delta in _sum_cluster_deltas(matrix).collect():
            totals[cluster, position] += int(delta)
        centroids = np.where(sizes > 0, sums // np.maximum(sizes, 1), known).astype(
            np.int64
        )
        if len(change_counts) > max_iterations or np.array_equal(centroids, known):
            break

    distance = F.col("distance").cast(EXACT_SUM)
    inertias = dict(matrix.groupBy("cluster").agg(F.sum(distance)).collect())
    return Clustering(
        matrix.select("vec_id", "cluster", "distance"),
        known.tolist(),
        sizes.ravel().tolist(),
        [int(inertias.get(cluster, 0)) for cluster in range(len(known))],
        change_counts,
    )


def _initial_centroids(vectors: DataFrame, num_clusters: int, seed: int) -> np.ndarray:
    sort_key = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    sampled = [
        row.vector for row in vectors.orderBy(sort_key, "vector").head(num_clusters)
    ]
    return np.array(sampled, np.int64) if sampled else np.zeros((0, 0), np.int64)


def _narrowest_exact_type(vectors: DataFrame, low: int, high: int) -> np.dtype:
    """Return the smallest integer dtype for ``low`` to ``high``; raise if distances could overflow.

    Squared distances and dot products are at most the squared diagonal of the bounding box of the
    vectors and the origin. For components of up to two bytes, this fits in 64 bits at any array
    length, so the bounding box is not computed.
    """
    dtype = np.min_scalar_type(min(low, ~high))
    if dtype.itemsize > 2:
        components = vectors.select(F.posexplode("vector").alias("component", "value"))
        bounds = (
            components.groupBy("component")
            .agg(F.min("value"), F.max("value"))
            .collect()
        )
        if (
            sum((max(upper, 0) - min(lower, 0)) ** 2 for _, lower, upper in bounds)
            >= LONG_LIMIT
        ):
            raise ValueError(
                "squared distances would not fit 64 bits; use a smaller scale"
            )
    return dtype


def _reassign(
    matrix: DataFrame, dtype: np.dtype, known: np.ndarray, centroids: np.ndarray
) -> DataFrame:
    """Update dot products from ``known`` to ``centroids`` and assign each vector to the nearest."""
    centroid_deltas = [
        (cluster, np.flatnonzero(delta), delta[delta != 0])
        for cluster, delta in enumerate(centroids - known)
        if delta.any()
    ]
    squared_norms = np.einsum("ij,ij->i", centroids, centroids)

    def update_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            vectors = _unpack_rows(batch["vector"], dtype)
            dots = _unpack_rows(batch["dots"], np.int64)
            for cluster, components, deltas in centroid_deltas:
                dots[:, cluster] += vectors[:, components] @ deltas
            distances = (
                np.einsum("ij,ij->i", vectors, vectors)[:, None]
                - 2 * dots
                + squared_norms
            )
            nearest = distances.argmin(axis=1)
            columns = {
                "vec_id": batch["vec_id"],
                "vector": _pack_rows(vectors.astype(dtype)),
                "dots": _pack_rows(dots),
                "cluster": nearest,
                "distance": distances.min(axis=1),
                "transfers": _compute_cluster_deltas(
                    vectors, batch["cluster"].to_numpy(), nearest
                ),
            }
            yield pa.record_batch(columns).cast(MATRIX_SCHEMA)

    input_df = matrix.select("vec_id", "vector", "dots", "cluster")
    return input_df.mapInArrow(update_batches, from_arrow_schema(MATRIX_SCHEMA))


def _compute_cluster_deltas(
    vectors: np.ndarray, old_labels: np.ndarray, new_labels: np.ndarray
) -> pa.Array:
    """Return a column with each cluster's net change in totals in row 0 and nulls elsewhere."""
    is_reassigned = old_labels != new_labels
    contributions = np.insert(vectors[is_reassigned], 0, 1, axis=1)
    sources = old_labels[is_reassigned]
    targets = new_labels[is_reassigned]
    deltas = [
        (
            cluster,
            contributions[targets == cluster].sum(0)
            - contributions[sources == cluster].sum(0),
        )
        for cluster in np.union1d(targets, sources[sources != UNASSIGNED])
    ]
    return pa.concat_arrays(
        [
            pa.array([deltas], CLUSTER_DELTAS_TYPE),
            pa.nulls(len(is_reassigned) - 1, CLUSTER_DELTAS_TYPE),
        ]
    )


def _sum_cluster_deltas(matrix: DataFrame) -> DataFrame:
    """Sum the deltas by cluster and position, reading only the sparse ``transfers`` column."""
    return (
        matrix.select(F.inline("transfers"))
        .select("cluster", F.posexplode("totals").alias("place", "total"))
        .groupBy("cluster", "place")
        .agg(F.sum(F.col("total").cast(EXACT_SUM)))
    )


def _pack_rows(rows: np.ndarray) -> pa.Array:
    return pa.Array.from_buffers(
        pa.binary(rows[0].nbytes), len(rows), [None, pa.py_buffer(rows)]
    )


def _unpack_rows(rows: pa.Array, dtype: np.dtype) -> np.ndarray:
    """Decode packed binary rows, or list-typed input vectors, into an int64 matrix."""
    if pa.types.is_list(rows.type):
        values = rows.flatten().to_numpy()
    else:
        values = np.frombuffer(b"".join(rows.to_numpy(zero_copy_only=False)), dtype)
    return values.reshape(len(rows), -1).astype(np.int64)
