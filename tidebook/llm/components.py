"""Connected components: union-find within a task, and hooking with pointer jumping across the cluster."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidebook.llm.frames import Materializer, join_lookup


def union_components(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Union the node pairs in place. On entry and exit, `roots` maps each node to its component's smallest node."""
    while (disjoint := roots[left] != roots[right]).any():
        left = roots[left[disjoint]]
        right = roots[right[disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots[:] = grandparents


def find_component_roots(edges: DataFrame, checkpoint: Materializer) -> DataFrame:
    """Return each connected `node` with the smallest node of its component as `root`. Root nodes are omitted.

    `edges` has the columns `high` and `low`, with high > low. Each iteration hooks every node onto its smallest
    neighbour, rewires edges to the parents of their endpoints, and points nodes at their grandparents. This halves
    long chains, so few iterations are needed. Nodes are only aggregated or looked up, so no single task receives
    all the edges of a high-degree node.
    """
    edges = checkpoint(edges.distinct())
    while True:
        parents = checkpoint(edges.groupBy("high").agg(F.min("low").alias("high_hook")))
        joined = join_lookup(edges, parents, "high", spread="low")
        joined = join_lookup(
            joined, parents.toDF("low", "low_hook"), "low", spread="high"
        )
        joined = joined.withColumn("low_hook", F.coalesce("low_hook", "low"))
        unconverged = joined.filter("high_hook != low_hook")
        if unconverged.isEmpty():
            return parents.toDF("node", "root")
        rewired = unconverged.selectExpr(
            "greatest(high_hook, low_hook) AS high", "least(high_hook, low_hook) AS low"
        )
        shortcuts = joined.filter("low = high_hook").select("high", "low_hook")
        edges = checkpoint(rewired.union(shortcuts).distinct())
