"""Depth-first ordering of a forest, without requiring any tree to fit in a single task.

Nearly all trees are small and need only one shuffle: sorting root-to-node paths gives the order.

Larger trees use an Euler tour, which enters and exits each node once. The predecessor of each step
depends only on the node's parent, siblings and children. Pointer jumping then ranks this linked
list (Tarjan and Vishkin, 1985) in a number of passes logarithmic in the size of the largest tree.
Every step has at most one successor, so none of the joins has a hot key.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rxveil.operators.joins import lookup_join
from rxveil.operators.ordering import number_rows
from rxveil.operators.relational import union_all
from rxveil.sources.scratch import stage_as_parquet

# The paths of a tree with this many nodes take a megabyte at most.
SMALL_TREE_NODES = 512


def depth_first_order(nodes: DataFrame) -> DataFrame:
    """Return each ``node`` with its preorder ``position`` and ``depth``, both 0 at the root.

    The ``tree_size`` nodes of a tree must have consecutive ids starting at ``root``, each greater
    than its ``parent``. A root's parent is null. Siblings are visited in ascending order.
    """
    is_small = F.col("tree_size") <= SMALL_TREE_NODES
    small_order = _order_by_sorted_paths(nodes.where(is_small))
    large_trees = nodes.where(~is_small)
    # A tree in which every node directly follows its parent is a chain and is already ordered.
    branching = stage_as_parquet(
        large_trees.where("parent < node - 1").select("root").distinct(), "branching"
    )
    if branching.isEmpty():
        return union_all([small_order, _order_linear_chains(large_trees)])
    chains = lookup_join(large_trees, branching, "root", "left_anti", spread="node")
    forest = lookup_join(large_trees, branching, "root", "left_semi", spread="node")
    tour_order = _order_by_euler_tour(
        stage_as_parquet(forest.select("node", "parent"), "forest")
    )
    return union_all([small_order, _order_linear_chains(chains), tour_order])


def _order_linear_chains(chains: DataFrame) -> DataFrame:
    return chains.selectExpr("node", "node - root AS position", "node - root AS depth")


def _order_by_sorted_paths(nodes: DataFrame) -> DataFrame:
    def append_path(paths: Column, edge: Column) -> Column:
        parent_path = F.get(paths, (edge["parent"] - F.col("root")).cast("int"))
        suffix = F.array(edge["node"])
        return F.concat(
            paths, F.array(F.coalesce(F.concat(parent_path, suffix), suffix))
        )

    edges = F.sort_array(F.collect_list(F.struct("node", "parent"))).alias("links")
    paths = F.aggregate("links", F.array().cast("array<array<bigint>>"), append_path)
    return (
        nodes.groupBy("root")
        .agg(edges)
        .select(F.posexplode(F.sort_array(paths)).alias("position", "path"))
        .select(
            F.element_at("path", -1).alias("node"),
            F.col("position").cast("long"),
            (F.size("path") - 1).cast("long").alias("depth"),
        )
    )


def _order_by_euler_tour(nodes: DataFrame) -> DataFrame:
    pending = stage_as_parquet(_build_euler_tour_steps(nodes), "walk")
    finished = []
    while True:
        finished.append(pending.where(F.isnull("before")))
        pending = pending.where(F.isnotnull("before"))
        if pending.isEmpty():
            break
        predecessors = union_all([pending, *finished]).select(
            F.col("step").alias("before"),
            F.struct("before", "entered", "descent").alias("there"),
        )
        updated_steps = pending.join(predecessors, "before").select(
            "step",
            "there.before",
            *[
                (F.col(name) + F.col("there")[name]).alias(name)
                for name in ("entered", "descent")
            ],
        )
        pending = stage_as_parquet(updated_steps, "walk")
    return (
        union_all(finished)
        .where("step % 2 = 0")
        .selectExpr(
            "step div 2 AS node", "entered - 1 AS position", "descent - 1 AS depth"
        )
    )


def _build_euler_tour_steps(nodes: DataFrame) -> DataFrame:
    """Return each Euler tour ``step`` with its predecessor, ``before``.

    ``entered`` counts the nodes entered since the predecessor, and ``descent`` is the depth change.
    """
    children = number_rows(nodes.where(F.isnotnull("parent")), ["parent", "node"]).rows
    prev_siblings = children.selectExpr(
        "position + 1 AS position", "parent", "node AS elder"
    )
    sibling_links = children.join(prev_siblings, ["position", "parent"]).select(
        "node", "elder"
    )
    last_children = children.groupBy(F.col("parent").alias("node")).agg(
        F.max("node").alias("youngest")
    )

    def entry_id(node_col: str) -> Column:
        return 2 * F.col(node_col)

    def exit_id(node_col: str) -> Column:
        return 2 * F.col(node_col) + 1

    def build_step(
        step_id: Column, prev_id: Column, n_entered: int, depth_delta: int
    ) -> Column:
        fields = {
            "step": step_id,
            "before": prev_id,
            "entered": n_entered,
            "descent": depth_delta,
        }
        return F.struct(
            *[F.lit(value).cast("long").alias(name) for name, value in fields.items()]
        )

    entry_step = build_step(
        entry_id("node"), F.coalesce(exit_id("elder"), entry_id("parent")), 1, 1
    )
    exit_step = build_step(
        exit_id("node"), F.coalesce(exit_id("youngest"), entry_id("node")), 0, -1
    )
    linked_nodes = nodes.join(sibling_links, "node", "left").join(
        last_children, "node", "left"
    )
    return linked_nodes.select(F.inline(F.array(entry_step, exit_step)))
