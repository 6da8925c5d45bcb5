"""Connected components by alternating large-star and small-star steps.

The algorithm is from Kiveris et al., "Connected Components in MapReduce and Beyond" (2014).
The iteration count is logarithmic in path length, and the edge list never grows. Each step
is materialised to truncate the lineage and give Spark accurate size statistics.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxveil.operators.joins import lookup_join
from rxveil.sources.scratch import stage_as_parquet


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` in a two-column edge list to ``root``, the lowest id in its component.

    Roots and isolated nodes are omitted from the result.
    """
    src, dst = edges.columns
    oriented = edges.select(
        F.greatest(src, dst).alias("high"), F.least(src, dst).alias("low")
    )
    current_edges = stage_as_parquet(oriented.where("high != low").distinct(), "links")
    while not _is_star_forest(current_edges):
        current_edges = stage_as_parquet(_large_star(current_edges), "links")
        current_edges = stage_as_parquet(_small_star(current_edges), "links")
    return current_edges.toDF("node", "root")


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's higher neighbours to the lowest node in its neighbourhood."""
    min_neighbours = _min_neighbours(edges).withColumnRenamed("high", "low")
    return lookup_join(edges, min_neighbours, "low", "left", spread="high").select(
        "high", F.coalesce("lowest", "low").alias("low")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its other lower neighbours to its lowest neighbour."""
    new_high = F.when(F.col("low") == F.col("lowest"), F.col("high")).otherwise(
        F.col("low")
    )
    return (
        lookup_join(edges, _min_neighbours(edges), "high", spread="low")
        .select(new_high.alias("high"), F.col("lowest").alias("low"))
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a lower neighbour has degree 1."""
    return (
        edges.select(F.posexplode(F.array("low", "high")).alias("is_high", "node"))
        .groupBy("node")
        .agg(F.max("is_high").alias("is_high"), F.count("*").alias("degree"))
        .where("is_high = 1 AND degree > 1")
        .isEmpty()
    )
