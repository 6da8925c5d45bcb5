"""Build the prefix trie of a table of conversations, bottom-up.

A node is a distinct prefix of turns. The build starts at the maximum depth. At each depth, the
conversations that end there are merged with the nodes rolled up from below. Each node then drops
its last turn, and nodes with equal prefixes are aggregated into their parent. A node is therefore
emitted as soon as its subtree totals are complete.

Turns are shuffled as 20-byte ``steps`` rather than text. Work is partitioned by subtree, and a task
processes many depths of each subtree in one pass. If a subtree is too large, for example under a
system prompt that most conversations share, its deeper levels are first built as many small
subtrees. Their results are merged by a Spark aggregation, which a hot key cannot overload.
"""

import hashlib
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from itertools import chain, groupby
from operator import itemgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from rxveil.functions.text import or_empty
from rxveil.llm.arrow_rows import iter_record_batches, iter_row_chunks
from rxveil.operators.joins import lookup_join
from rxveil.operators.ordering import number_rows
from rxveil.operators.relational import union_all
from rxveil.session import get_shuffle_partitions
from rxveil.sources.scratch import stage_as_parquet

DIGEST_BYTES, SIZE_BYTES = 16, 4
STEP_BYTES = DIGEST_BYTES + SIZE_BYTES
# Maximum turns per row. Longer conversations continue in the next band (range of depths).
TURNS_PER_BAND = 4096
MAX_SUBTREE_NODES = 100_000
# Skew thresholds: a subtree is also split if its path count exceeds both HOT_SHARES times the
# per-partition average and HOT_PATHS.
HOT_SHARES, HOT_PATHS = 4, 64
ID_RUN_BITS = 12

# ``n_leaves`` and ``saved_bytes`` cover only a node's descendants until the node is complete.
TOTAL_COLUMNS = ("n_convs", "n_children", "n_leaves", "saved_bytes")
NODE_COLUMNS = ("conv_id", "depth", "parent_conv_id", *TOTAL_COLUMNS, "key")
KEY_TYPE = pa.list_(pa.int64())
SUBTREE_SCHEMA = pa.schema(
    dict.fromkeys(NODE_COLUMNS, pa.int64())
    | {"key": KEY_TYPE, "band": pa.int64(), "above": KEY_TYPE, "path": pa.binary()}
)
DIGEST_SCHEMA = pa.schema({"key": KEY_TYPE, "ends_sha256": pa.string()})


class Trie(NamedTuple):
    """Trie ``nodes``, plus ``endings`` mapping each ``conv_id`` to the ``key`` of its last node."""

    nodes: DataFrame
    endings: DataFrame


def build_prefix_trie(turns: DataFrame, **limits: int) -> Trie:
    """Run ``build_trie_from_steps`` on rows of ``conv_id``, ``turn``, ``role`` and ``text``."""
    return build_trie_from_steps(number_turns(turns), **limits)


def number_turns(turns: DataFrame) -> DataFrame:
    """Return each turn's ``conv_id``, 1-based ``depth`` and ``step`` (a digest plus text size).

    Turns are ordered by ``turn``, nulls first, with ties broken by role and text. A null role or
    text is treated as empty, and texts are never truncated. Duplicate rows count as separate
    turns. Rows without a ``conv_id`` are dropped, and other columns are ignored.
    """
    role, text = or_empty("role"), or_empty("text")
    digest = F.sha2(
        F.concat_ws(":", F.octet_length(role).cast("string"), role, text), 256
    )
    size = F.lpad(F.hex(F.octet_length(text)), 2 * SIZE_BYTES, "0")
    df = turns.where(F.isnotnull("conv_id")).select(
        F.col("conv_id").cast("long"),
        "turn",
        F.xxhash64("conv_id", "turn").alias("place"),
        F.struct(role.alias("role"), text.alias("text")).alias("wording"),
        F.unhex(F.concat(F.substring(digest, 1, 2 * DIGEST_BYTES), size)).alias("step"),
    )
    ties = stage_as_parquet(df.groupBy("place").count().where("count > 1"), "ties")
    # Include the text in the sort key only where it is needed as a tiebreaker.
    if ties.isEmpty():
        df = df.withColumn("wording", F.lit(0))
    else:
        df = lookup_join(
            df, ties, "place", "left", F.hash("step", F.spark_partition_id())
        )
        df = df.withColumn("wording", F.when(F.isnotnull("count"), F.col("wording")))
    sort_keys = ["conv_id", "turn", "wording", "serial"]
    df = df.withColumn("serial", F.monotonically_increasing_id()).select(
        *sort_keys, "step"
    )
    numbered = number_rows(stage_as_parquet(df, "turns"), sort_keys).rows.select(
        "conv_id", "position", "step"
    )
    start_positions = numbered.groupBy("conv_id").agg(F.min("position").alias("first"))
    depth = (F.col("position") - F.col("first") + 1).alias("depth")
    return lookup_join(numbered, start_positions, "conv_id", spread="position").select(
        "conv_id", depth, "step"
    )


def build_trie_from_steps(
    steps: DataFrame,
    conversations: DataFrame | None = None,
    band_turns: int = TURNS_PER_BAND,
    subtree_nodes: int = MAX_SUBTREE_NODES,
) -> Trie:
    """Build a trie from the output of ``number_turns`` and any ``conversations`` without turns.

    A node's members are the conversations that start with its prefix. Each node has ``conv_id``
    (its smallest member), ``depth``, ``parent_conv_id`` (null for the root at depth 0),
    ``n_convs`` and ``n_children``. Over its subtree, itself included, ``n_leaves`` counts the
    leaf nodes, and ``saved_bytes`` the text bytes saved by storing each node only once.

    Conversations may have any length, and empty input produces no nodes. ``band_turns`` limits
    the size of a row and ``subtree_nodes`` that of a task's subtree; neither affects the result.
    """
    segments = stage_as_parquet(_split_into_segments(steps, band_turns), "segments")
    last_segments = segments.where("is_last").drop("is_last")
    if conversations is not None:
        ids = conversations.select(F.col("conv_id").cast("long")).dropna().distinct()
        root_columns = {
            "band": F.lit(0).cast("long"),
            "above": _root_key(),
            "path": F.lit(b""),
        }
        last_segments = last_segments.unionByName(
            ids.join(last_segments, "conv_id", "left_anti").withColumns(root_columns)
        )
    builder = _TrieBuilder(band_turns, subtree_nodes)

    # Below the deepest band that two conversations enter with the same prefix, the totals rolled
    # up from deeper bands are known in advance, so all those bands are processed in parallel.
    prefix_counts = segments.where("band > 0").groupBy("band", "above").count()
    max_shared_band, max_band = prefix_counts.agg(
        F.max(F.expr("IF(count > 1, band, 0)")), F.max("band")
    ).first()
    max_shared_band = max_shared_band or 0
    frontier = None
    if (max_band or 0) > max_shared_band:
        unshared = _to_pending_nodes(
            segments.where(F.col("band") > max_shared_band), has_child=~F.col("is_last")
        )
        frontier = builder.descend(unshared).where(F.col("band") == max_shared_band + 1)
    for band in reversed(range(max_shared_band + 1)):
        pending = _to_pending_nodes(
            last_segments.where((F.col("band") == band) & (_path_turn_count() > 0))
        )
        if frontier is not None:
            paths = segments.where(F.col("band") == band).drop("is_last")
            merged = _merge_pending_nodes(frontier).select("conv_id", *TOTAL_COLUMNS)
            pending = pending.unionByName(merged.join(paths, "conv_id"))
        frontier = builder.descend(pending)

    root = _merge_pending_nodes(
        frontier.unionByName(
            _to_pending_nodes(last_segments.where(_path_turn_count() == 0))
        )
    ).withColumns(
        {
            "depth": F.col("band"),
            "n_leaves": F.greatest("n_leaves", F.lit(1)),
            "key": _node_key(),
        }
    )
    nodes = builder.nodes_under(stage_as_parquet(root, "root"))
    return Trie(nodes, last_segments.select("conv_id", _node_key().alias("key")))


def with_ending_digests(trie: Trie) -> DataFrame:
    """Add ``ends_sha256``, the hash of the ascending, comma-joined ids that end at each node.

    Ranges of adjacent ids are serialized in parallel. Hashing must be sequential, but the ranges
    are streamed through it, so a node's ids never have to be in memory all at once.
    """

    def digest_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def hash_runs(runs: Iterable[tuple]) -> str:
            hasher = hashlib.sha256()
            for i, (_, ids) in enumerate(runs):
                hasher.update((f",{ids}" if i else ids).encode())
            return hasher.hexdigest()

        nodes = groupby(chain.from_iterable(iter_row_chunks(batches)), itemgetter(0))
        return iter_record_batches(
            ((key, hash_runs(runs)) for key, runs in nodes), DIGEST_SCHEMA
        )

    serialized_ids = F.array_join(
        F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ","
    )
    digests = (
        trie.endings.groupBy("key", F.shiftright("conv_id", ID_RUN_BITS).alias("run"))
        .agg(serialized_ids.alias("ids"))
        .repartition("key")
        .sortWithinPartitions("key", "run")
        .drop("run")
        .mapInArrow(digest_batches, from_arrow_schema(DIGEST_SCHEMA))
    )
    keyed_nodes = trie.nodes.where(F.isnotnull("key")).join(digests, "key", "left")
    nodes = union_all(
        [trie.nodes.where(F.isnull("key")), keyed_nodes], fill_missing=True
    )
    return nodes.fillna(hashlib.sha256().hexdigest(), "ends_sha256").drop("key")


def _split_into_segments(steps: DataFrame, band_turns: int) -> DataFrame:
    """Return a ``path`` per conversation and ``band``, with ``above``, the key of its prefix."""
    sorted_steps = F.sort_array(F.collect_list(F.struct("depth", "step")))["step"]
    path = F.unhex(
        F.array_join(F.transform(sorted_steps, lambda step: F.hex(step)), "")
    )
    band = F.expr(f"(depth - 1) div {band_turns:d}").alias("band")
    segments = steps.groupBy("conv_id", band).agg(path.alias("path"))
    hashed = segments.select("conv_id", "band", *_hashes())
    window = Window.partitionBy("conv_id").orderBy("band")
    prefix_hashes = [
        F.bit_xor(name).over(window).bitwiseXOR(F.col(name))
        for name in hashed.columns[2:]
    ]
    is_last = F.isnull(F.lead("band").over(window)).alias("is_last")
    prefix_keys = hashed.select(
        "conv_id", "band", F.array(prefix_hashes).alias("above"), is_last
    )
    return segments.join(prefix_keys, ["conv_id", "band"])


def _hashes() -> list[Column]:
    return [
        F.xxhash64("band", "path").alias("high"),
        F.xxhash64("path", "band").alias("low"),
    ]


def _node_key() -> Column:
    """Return a node's 128-bit key. The key of a band's full path is the next band's ``above``."""
    key_parts = [
        F.col("above")[i].bitwiseXOR(path_hash) for i, path_hash in enumerate(_hashes())
    ]
    return F.when(_path_turn_count() > 0, F.array(key_parts)).otherwise(F.col("above"))


def _root_key() -> Column:
    return F.array_repeat(F.lit(0).cast("long"), 2)


def _path_turn_count() -> Column:
    return F.expr(f"length(path) div {STEP_BYTES}")


def _to_pending_nodes(
    segments: DataFrame, has_child: Column | bool = False
) -> DataFrame:
    n_children = F.lit(has_child).cast("long")
    totals = (F.lit(1).cast("long"), n_children, n_children, F.lit(0).cast("long"))
    return segments.withColumns(dict(zip(TOTAL_COLUMNS, totals))).drop("is_last")


def _merge_pending_nodes(pending: DataFrame) -> DataFrame:
    totals = [F.sum(name).alias(name) for name in TOTAL_COLUMNS]
    return pending.groupBy("band", "above", "path").agg(
        F.min("conv_id").alias("conv_id"), *totals
    )


@dataclass
class _TrieBuilder:
    """Builds a trie in bottom-up passes, accumulating each pass's nodes in ``found``."""

    band_turns: int
    subtree_nodes: int
    found: list[DataFrame] = field(default_factory=list)

    def descend(self, pending: DataFrame, prefix_length: int = 0) -> DataFrame:
        """Roll longer paths up to ``prefix_length`` turns and return the new pending nodes."""
        merged = stage_as_parquet(_merge_pending_nodes(pending), "entrants")
        subtree_key = [
            F.col("above"),
            F.substring("path", 1, (prefix_length + 1) * STEP_BYTES),
        ]
        sizes = merged.groupBy(F.xxhash64(*subtree_key)).agg(
            F.sum(_path_turn_count() - prefix_length).alias("nodes"),
            F.max(_path_turn_count()).alias("turns"),
            F.count("*").alias("paths"),
        )
        stats = sizes.agg(*map(F.max, sizes.columns[1:]), F.sum("paths")).fillna(0)
        max_nodes, max_turns, max_paths, total_paths = stats.first()
        paths_per_partition = total_paths / get_shuffle_partitions(merged.sparkSession)
        if max_nodes > max(self.subtree_nodes, 1) or max_paths > max(
            HOT_SHARES * paths_per_partition, HOT_PATHS
        ):
            # Shared prefixes are usually short, so try splitting near the root first.
            split_depth = min(2 * prefix_length + 1, (prefix_length + max_turns) // 2)
            frontier = self.descend(
                merged.where(_path_turn_count() > split_depth), split_depth
            )
            return self.descend(
                frontier.unionByName(merged.where(_path_turn_count() <= split_depth)),
                prefix_length,
            )

        def build_subtrees(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            rows = map(
                _PendingNode._make, chain.from_iterable(iter_row_chunks(batches))
            )
            subtrees = groupby(
                rows,
                lambda row: (row.above, row.path[: (prefix_length + 1) * STEP_BYTES]),
            )
            nodes = (
                _build_subtree_nodes(list(group), prefix_length, band_turns)
                for _, group in subtrees
            )
            return iter_record_batches(chain.from_iterable(nodes), SUBTREE_SCHEMA)

        band_turns = self.band_turns
        partitioned = merged.repartition(*subtree_key).sortWithinPartitions(
            *subtree_key
        )
        keyed = partitioned.withColumn("key", _node_key()).select(*_PendingNode._fields)
        self.found.append(
            stage_as_parquet(
                keyed.mapInArrow(build_subtrees, from_arrow_schema(SUBTREE_SCHEMA)),
                "nodes",
            )
        )
        subtree_roots = self.found[-1].where(F.isnull("parent_conv_id"))
        return subtree_roots.withColumn("n_children", F.lit(1).cast("long")).select(
            *merged.columns
        )

    def nodes_under(self, root: DataFrame) -> DataFrame:
        """Return all nodes, joining each subtree root to its parent from a later pass."""
        nodes = union_all(self.found)
        resolved = union_all(
            [nodes.where(F.isnotnull("parent_conv_id")), root], fill_missing=True
        )
        parents = (
            union_all([nodes, root], fill_missing=True)
            .where("n_children > 0 AND key IS NOT NULL")
            .selectExpr("key AS parent", "conv_id AS parent_conv_id")
        )
        subtree_roots = nodes.where(F.isnull("parent_conv_id")).withColumn(
            "parent", _node_key()
        )
        linked = lookup_join(
            subtree_roots.drop("parent_conv_id"), parents, "parent", spread="conv_id"
        )
        return union_all(df.select(*NODE_COLUMNS) for df in (resolved, linked))


class _PendingNode(NamedTuple):
    band: int
    above: list[int]
    path: bytes
    key: list[int]
    conv_id: int
    n_convs: int
    n_children: int
    n_leaves: int
    saved_bytes: int


@dataclass(slots=True)
class _Node:
    key: list[int] | None
    conv_id: int
    n_convs: int = 0
    n_children: int = 0
    n_leaves: int = 0
    saved_bytes: int = 0

    def row(self, depth: int, parent_conv_id: int | None, *parent_fields) -> tuple:
        totals = self.n_convs, self.n_children, self.n_leaves, self.saved_bytes
        return self.conv_id, depth, parent_conv_id, *totals, self.key, *parent_fields


def _build_subtree_nodes(
    pending: list[_PendingNode], prefix_length: int, band_turns: int
) -> Iterator[tuple]:
    """Yield a subtree's nodes, deepest first. Its root has a parent path instead of a parent id."""
    levels: dict[int, dict[bytes, _Node]] = defaultdict(dict)
    for band, prefix_key, path, *node in pending:
        levels[len(path) // STEP_BYTES][path] = _Node(*node)
    for n_turns in range(max(levels), prefix_length, -1):
        depth = band * band_turns + n_turns
        parents = levels[n_turns - 1]
        children = []
        for path, node in levels.pop(n_turns).items():
            node.n_leaves = node.n_leaves or 1
            node.saved_bytes += (node.n_convs - 1) * int.from_bytes(path[-SIZE_BYTES:])
            parent_path = path[:-STEP_BYTES]
            if n_turns == prefix_length + 1:
                yield node.row(depth, None, band, prefix_key, parent_path)
                continue
            parent = parents.setdefault(parent_path, _Node(None, node.conv_id))
            parent.conv_id = min(parent.conv_id, node.conv_id)
            parent.n_convs += node.n_convs
            parent.n_children += 1
            parent.n_leaves += node.n_leaves
            parent.saved_bytes += node.saved_bytes
            children.append((node, parent))
        for node, parent in children:
            yield node.row(depth, parent.conv_id, None, None, None)
