"""Connected components of a graph with 64-bit integer node IDs."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postmart.llm.frames import checkpoint
from postmart.relational.joins import lookup_join


def connected_components(links: DataFrame) -> DataFrame:
    """Given edges (node, parent) with parent < node, set parent to the component's minimum node.

    The minimum node itself has no output row. Large-star and small-star steps (Kiveris et al.,
    2014) alternate until only stars remain, which takes about log n steps. Each step is a
    checkpointed aggregation and join, so no task collects a high-degree node's neighbours.
    """
    current = checkpoint(links.select("node", "parent").distinct())
    unchanged_steps = 0
    step, next_step = _large_star, _small_star
    while unchanged_steps < 2:
        updated = step(current.rows.select("node", "parent"))
        deduped = updated.groupBy("node", "parent").agg(F.max("moved").alias("moved"))
        previous = current
        current = checkpoint(deduped, moved=F.count_if("moved"))
        previous.release()
        unchanged_steps = 0 if current.measures["moved"] else unchanged_steps + 1
        step, next_step = next_step, step
    return current.rows.select("node", "parent")


def local_connected_components(
    src: np.ndarray, dst: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute components in memory, mapping each non-root node to its component's minimum node."""
    nodes, edges = np.unique(np.concatenate([src, dst]), return_inverse=True)
    edges = edges.reshape(2, -1)
    parent = np.arange(len(nodes))
    while edges.size:
        np.minimum.at(parent, edges.max(axis=0), edges.min(axis=0))
        while (parent[parent] != parent).any():
            parent = parent[parent]
        edges = parent[edges]
        edges = edges[:, edges[0] != edges[1]]
    has_parent = parent != np.arange(len(nodes))
    return nodes[has_parent], nodes[parent[has_parent]]


def _min_parents(links: DataFrame) -> DataFrame:
    return links.groupBy("node").agg(F.min("parent").alias("least"))


def _large_star(links: DataFrame) -> DataFrame:
    """Redirect each edge to its parent's minimum parent, if there is one."""
    grandparents = _min_parents(links).withColumnRenamed("node", "parent")
    return lookup_join(links, grandparents, ["parent"], "left").select(
        "node",
        F.coalesce("least", "parent").alias("parent"),
        F.col("least").isNotNull().alias("moved"),
    )


def _small_star(links: DataFrame) -> DataFrame:
    """Connect each node and its other parents to the node's minimum parent."""
    moved = F.col("parent") != F.col("least")
    return lookup_join(links, _min_parents(links), ["node"], "inner").select(
        F.when(moved, F.col("parent")).otherwise(F.col("node")).alias("node"),
        F.col("least").alias("parent"),
        moved.alias("moved"),
    )
