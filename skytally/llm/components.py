"""Connected components of a graph with 64-bit node ids, for any edge count or node degree."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skytally.llm.rows import materialize_lookup
from skytally.sources.workspace import materialize_and_measure


def build_star_edges(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Replace a task's edges with one edge from each non-root node to the smallest node in its component."""
    nodes, node_indices = np.unique(np.append(left, right), return_inverse=True)
    left, right = node_indices[: len(left)], node_indices[len(left) :]
    roots = np.arange(len(nodes))
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(roots, next_roots := roots[roots]):
            roots = next_roots
        roots_differ = roots[left] != roots[right]
        left = roots[left[roots_differ]]
        right = roots[right[roots_differ]]
    is_leaf = roots != np.arange(len(nodes))
    return nodes[is_leaf], nodes[roots[is_leaf]]


def _hash_node_id(column: str, level: int) -> Column:
    """Hash node ids to get a new ordering at each level. XXH64 permutes the 64-bit integers, so ids never collide."""
    return F.xxhash64(F.lit(level), column)


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of the ``left``-``right`` edges with a ``component`` id unique to its connected component.

    At each level, every node is contracted into the minimum of its neighbourhood under a random ordering. This shrinks
    a component of any shape by a constant factor, so the number of levels is logarithmic. See Bögeholz, Brand and
    Todor, "In-database connected component analysis" (2020). Partial aggregation reduces the rows of high-degree nodes
    before the shuffle.
    """
    level_mappings = []
    edges, metrics = materialize_and_measure(edges, "edges", edges=F.count("*"))
    while metrics["edges"] or not level_mappings:
        level = len(level_mappings)
        min_hash = F.least(_hash_node_id("left", level), _hash_node_id("right", level))
        endpoints = edges.select(
            F.explode(F.array("left", "right")).alias("node"), min_hash.alias("merged")
        )
        node_mapping = materialize_lookup(
            endpoints.groupBy("node").agg(F.min("merged").alias("merged")),
            "merged-nodes",
        )
        level_mappings.append(node_mapping)
        for side in ("left", "right"):
            edges = (
                edges.withColumnRenamed(side, "node")
                .join(node_mapping, "node")
                .drop("node")
            )
            edges = edges.withColumnRenamed("merged", side)
        remaining_edges = edges.filter(F.col("left") != F.col("right")).distinct()
        edges, metrics = materialize_and_measure(
            remaining_edges, "edges", edges=F.count("*")
        )

    # A component's id combines the level at which it contracted to a single node with that node's id.
    components = None
    for level, node_mapping in reversed(list(enumerate(level_mappings))):
        component_id = F.struct(F.lit(level).alias("level"), "merged")
        if components is not None:
            node_mapping = node_mapping.join(
                components.withColumnRenamed("node", "merged"), "merged", "left"
            )
            component_id = F.coalesce("component", component_id)
        components = node_mapping.select("node", component_id.alias("component"))
    return components
