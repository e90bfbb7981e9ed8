"""Connected components by alternating large-star and small-star steps.

Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). Each step reconnects edges to
the minimum node in a neighbourhood without increasing the edge count, and each iteration at least
halves the length of a chain.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.operators.joins import join_lookups
from tillbook.storage.workspace import materialize


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``Node`` to its ``Root``, the minimum node in its connected component.

    ``edges`` is a two-column undirected edge list. Roots have no row of their own in the result.
    """
    src, dst = edges.columns
    # Invariant: every edge points from the larger node to the smaller one.
    edges = edges.select(
        F.greatest(src, dst).alias("Node"), F.least(src, dst).alias("Root")
    )
    edges = materialize(edges.where(F.col("Node") != F.col("Root")).distinct(), "edges")
    while not _is_star_forest(edges):
        edges = materialize(_large_star(edges), "edges")
        edges = materialize(_small_star(edges), "edges")
    return edges


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every component is a star, meaning all non-root nodes have degree one."""
    endpoints = edges.union(edges.select("Root", F.lit(None)))
    violates_star = (F.count("Root") > 0) & (F.count("*") > 1)
    return (
        endpoints.groupBy("Node")
        .agg(violates_star.alias("Misplaced"))
        .where("Misplaced")
        .isEmpty()
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum node in its neighbourhood."""
    min_neighbours = _min_neighbours(edges).withColumnRenamed("Node", "Root")
    joined = join_lookups(edges, {"Root": min_neighbours}, "left")
    return joined.select("Node", F.coalesce("Least", "Root").alias("Root"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    child_node = F.when(F.col("Root") == F.col("Least"), F.col("Node")).otherwise(
        F.col("Root")
    )
    return (
        join_lookups(edges, {"Node": _min_neighbours(edges)})
        .select(child_node.alias("Node"), F.col("Least").alias("Root"))
        .distinct()
    )


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("Node").agg(F.min("Root").alias("Least"))
