"""Connected components of a graph given as an edge list.

Every node takes its smallest neighbour as its parent. Each iteration relinks nodes to their
grandparents and all other edges to the parents of their endpoints, until only stars remain (Liu
and Tarjan, "Simple Concurrent Labeling Algorithms for Connected Components", SOSA 2019). Path
lengths halve in each iteration. No step collects a node's adjacency list, so a very large
component does not cause task skew.

A star whose root is not touched by any moved edge has converged. It is removed from the working
set, so that a few long paths do not force all the small components to be reprocessed.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regionfeed.scratch import materialize, materialize_and_count


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each node of the edges ``(a, b)`` with the smallest node in its component.

    Nodes are integers. Returns ``(node, component)`` for nodes with a smaller node in their
    component; every other node is its own label. ``edges`` is read twice and every iteration
    is materialized, so call this inside a scratch scope.
    """
    active_edges = _orient_edges(edges.toDF("a", "b").withColumn("moved", F.lit(True)))
    converged_dfs = []
    while True:
        # Materialize, because AQE only splits a skewed key when both join sides are shuffles.
        parents = materialize(_find_parents(active_edges))
        relinked, n_moved = materialize_and_count(
            _relink_to_parents(active_edges, parents), F.col("moved")
        )
        if not n_moved:
            break
        converged_dfs.append(relinked.filter("retired").select("a", "b"))
        active_edges = _orient_edges(relinked.filter(~F.col("retired")))
    labels = parents.dropna().toDF("node", "component")
    return (
        materialize(reduce(DataFrame.union, converged_dfs, labels).distinct())
        if converged_dfs
        else labels
    )


def _orient_edges(edges: DataFrame) -> DataFrame:
    """Direct each edge from its larger node ``a`` to its smaller node ``b``; drop self-loops."""
    oriented = edges.select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"), "moved"
    )
    return oriented.filter(F.col("a") != F.col("b"))


def _find_parents(edges: DataFrame) -> DataFrame:
    """Return each node ``a`` with its ``parent``.

    Roots have a null parent and are included only if a moved edge points to them.
    """
    source = F.struct("a", F.col("b").alias("parent"))
    target = F.struct(F.col("b").alias("a"), F.lit(None).alias("parent"))
    endpoints = F.when(F.col("moved"), F.array(source, target)).otherwise(
        F.array(source)
    )
    return (
        edges.select(F.inline(endpoints))
        .groupBy("a")
        .agg(F.min("parent").alias("parent"))
    )


def _relink_to_parents(edges: DataFrame, parents: DataFrame) -> DataFrame:
    """Run one iteration. ``moved`` flags edges that did not already link a node to its root.

    ``retired`` flags edges whose root is absent from ``parents``. Each input edge yields one
    output edge, so the edge count never grows and deduplication is not worth a shuffle.
    """
    target_parents = parents.toDF("b", "b_parent").withColumn("is_listed", F.lit(True))
    joined = edges.join(parents, "a").join(target_parents, "b", "left")
    is_parent_edge = F.col("b") == F.col("parent")
    return joined.select(
        F.when(is_parent_edge, F.col("a")).otherwise(F.col("parent")).alias("a"),
        F.coalesce("b_parent", "b").alias("b"),
        (~is_parent_edge | F.col("b_parent").isNotNull()).alias("moved"),
        F.col("is_listed").isNull().alias("retired"),
    )
