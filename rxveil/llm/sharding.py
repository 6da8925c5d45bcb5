"""Hilbert curve sharding, so that a filter on any of several columns skips most files.

Each dimension is split into quantile buckets with roughly equal row counts, forming a grid of
cells. Cells that are adjacent on the curve are close in every dimension, and each shard is a
contiguous range of the curve.
"""

from collections.abc import Mapping, Sequence
from fractions import Fraction
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rxveil.functions.binding import let
from rxveil.functions.text import or_empty
from rxveil.llm.corpus import identified, named, deduplicate_by_id
from rxveil.operators.ordering import exact_quantiles, number_rows, with_running_total
from rxveil.operators.relational import collection_literal
from rxveil.session import map_concurrently
from rxveil.sources.scratch import stage_as_parquet

# The curve's state transition table has ``n * 4**n`` entries for n dimensions.
MAX_DIMENSIONS = 6


def assign_shards(
    docs: DataFrame,
    dimensions: Sequence[str],
    n_shards: int,
    balance: Literal["rows", "bytes"] = "rows",
    bits: int = 6,
    carry: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Assign each row to a shard by its position on the Hilbert curve.

    The result has ``doc_id``, ``size``, ``curve_index``, ``shard``, ``slot`` (the position within
    the shard) and the passthrough columns in ``carry``.

    ``dimensions`` names sortable columns, each split into ``2**bits`` buckets. A row's size is its
    text length in UTF-8 bytes plus one, so 1 for null or empty text. Shards differ by at most one
    row. With ``balance="bytes"``, they differ from the mean size by at most the longest text.

    Nulls go to the lowest bucket. Rows within a cell are ordered by id, and a large cell can span
    shards. Rows with a null id are dropped, duplicate rows each get a slot, and other columns are
    ignored. Small inputs may leave some shards empty. Text length is unlimited, and empty input
    gives an empty result.
    """
    if n_shards < 1:
        raise ValueError("there must be at least one shard")
    axes = {f"axis_{i}": named(name) for i, name in enumerate(dimensions)}
    passthrough_cols = {
        f"carry_{i}": value for i, value in enumerate((carry or {}).values())
    }
    size = F.octet_length(or_empty("text")).cast("long") + 1
    points = stage_as_parquet(
        identified(docs, size=size, **axes, **passthrough_cols), "points"
    )

    buckets = map_concurrently(
        docs.sparkSession, lambda axis: _quantise(points, axis, bits), axes
    )
    indexed_points = points.withColumn(
        "curve_index", hilbert_index(buckets, bits)
    ).drop(*axes)
    rows, n_rows = number_rows(indexed_points, ["curve_index", "doc_id", "size"])
    if balance == "rows":
        rows = rows.withColumn(
            "shard", F.expr(f"(position - 1) * {n_shards:d} div {n_rows or 1}")
        )
    else:
        doubled_midpoint = "cast(2 * running_total - size AS decimal(20))"
        rows = with_running_total(rows, [], "position", "size").withColumn(
            "shard", F.expr(f"{doubled_midpoint} * {n_shards:d} div (2 * group_total)")
        )
    # Safe to broadcast: one small row per shard.
    shard_starts = rows.groupBy("shard").agg(F.min("position").alias("first_position"))
    return rows.join(F.broadcast(shard_starts), "shard").select(
        "doc_id",
        "size",
        "curve_index",
        F.col("shard").cast("int"),
        (F.col("position") - F.col("first_position")).alias("slot"),
        *[
            F.col(temp_name).alias(name)
            for temp_name, name in zip(passthrough_cols, carry or {})
        ],
    )


def write_shards(
    docs: DataFrame, dimensions: Sequence[str], n_shards: int, path: str
) -> DataFrame:
    """Write ``shard=N`` partitions of similar byte size to a new path and return their statistics.

    The result has each shard's ``documents`` count and the ``lowest`` and ``highest`` value of every
    dimension. Files are also sorted in curve order, so Parquet statistics allow pruning within a
    shard. Rows are deduplicated by id, and existing ``shard`` or ``slot`` columns are replaced.
    """
    docs = deduplicate_by_id(docs)
    assignments = assign_shards(docs, dimensions, n_shards, "bytes").select(
        "doc_id", "shard", "slot"
    )
    sharded_docs = docs.drop("shard", "slot").join(assignments, "doc_id")
    sharded_docs.orderBy("shard", "slot").write.partitionBy("shard").parquet(path)

    def agg_bounds(agg_fn) -> Column:
        return F.struct(*[agg_fn(named(name)).alias(name) for name in dimensions])

    written_docs = docs.sparkSession.read.schema(sharded_docs.schema).parquet(path)
    return written_docs.groupBy("shard").agg(
        F.count("*").alias("documents"),
        agg_bounds(F.min).alias("lowest"),
        agg_bounds(F.max).alias("highest"),
    )


def hilbert_index(coordinates: Sequence[Column], bits: int) -> Column:
    """Return the Hilbert index of a point whose coordinates have ``bits`` bits each."""
    n_dims = len(coordinates)
    if not 1 <= n_dims <= MAX_DIMENSIONS or not 1 <= n_dims * bits <= 62:
        raise ValueError(
            f"a curve has 1 to {MAX_DIMENSIONS} dimensions and at most 62 bits"
        )
    n_corners = 1 << n_dims
    transitions = collection_literal(_build_hilbert_state_table(n_dims), "array<int>")

    def apply_transition(acc: Column, corner: Column) -> Column:
        transition = transitions[acc["state"] * n_corners + corner]
        index = acc["index"] * n_corners + transition % n_corners
        return F.struct(
            index.alias("index"), F.shiftright(transition, n_dims).alias("state")
        )

    def encode_point(point: Column) -> Column:
        def get_corner(level: int) -> Column:
            return sum(
                F.getbit(point[axis], F.lit(level)) * (1 << axis)
                for axis in range(n_dims)
            )

        path = F.array(*map(get_corner, reversed(range(bits))))
        initial = F.struct(
            F.lit(0).cast("long").alias("index"), F.lit(0).alias("state")
        )
        return F.aggregate(path, initial, apply_transition)["index"]

    return let(F.array(*coordinates), encode_point)


def _build_hilbert_state_table(n_dims: int) -> list[int]:
    """Build a table mapping each state and corner to the sub-cube's state and rank on the curve.

    A state is a cube's orientation: an entry corner and a leading axis, as in Hamilton, "Compact
    Hilbert Indices" (2006). The corners are visited in Gray-code order.
    """
    n_corners = 1 << n_dims

    def to_gray(value: int) -> int:
        return value ^ value >> 1

    def rotate_left(corner: int, shift: int) -> int:
        return (corner << shift | corner >> n_dims - shift) % n_corners

    table = [0] * (n_corners * n_dims * n_corners)
    for state in range(n_corners * n_dims):
        entry, axis = divmod(state, n_dims)
        for rank in range(n_corners):
            inner_entry = to_gray(rank - 1 & ~1) if rank else 0
            odd_rank = rank - 1 | 1
            inner_axis = (
                (to_gray(odd_rank) ^ to_gray(odd_rank + 1)).bit_length() - 1
                if rank
                else 0
            )
            next_entry = entry ^ rotate_left(inner_entry, axis + 1)
            next_state = next_entry * n_dims + (axis + inner_axis + 1) % n_dims
            corner = entry ^ rotate_left(to_gray(rank), axis + 1)
            table[state * n_corners + corner] = next_state * n_corners + rank
    return table


def _quantise(points: DataFrame, axis: str, bits: int) -> Column:
    """Return each value's bucket, using binary search over the column's exact quantiles."""
    quantiles = {f"cut_{i}": Fraction(i, 1 << bits) for i in range(1, 1 << bits)}
    bounds = exact_quantiles(
        points.where(F.isnotnull(axis)), [], axis, quantiles
    ).first()

    def find_bucket(low: int, high: int) -> Column:
        if low == high:
            return F.lit(low)
        mid = (low + high) // 2
        exceeds_bound = F.col(axis) > F.lit(bounds[mid]).cast(
            points.schema[axis].dataType
        )
        return F.when(exceeds_bound, find_bucket(mid + 1, high)).otherwise(
            find_bucket(low, mid)
        )

    return find_bucket(0, len(quantiles))
