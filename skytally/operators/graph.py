"""Iterative graph algorithms over a table of edges from ``node`` to ``other``.

Each algorithm runs to convergence rather than for a fixed number of iterations. State is materialized to the shared
workspace every few iterations, which truncates the lineage and limits recomputation after an executor is lost.
"""

import itertools
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skytally.session import temporary_settings
from skytally.sources.workspace import materialize, materialize_and_measure

EDGES_PER_TASK = 50_000


@contextmanager
def iterating_over(edges: DataFrame) -> Iterator[DataFrame]:
    """Materialize the edges and temporarily set the number of shuffle partitions based on the edge count.

    Adaptive query execution is disabled because the size is already known, so it would only add replanning overhead.
    """
    stored_edges, metrics = materialize_and_measure(edges, "edges", edges=F.count("*"))
    settings = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.shuffle.partitions": str(2 + metrics["edges"] // EDGES_PER_TASK),
        # Iterations have identical plans, so let them reuse the compiled code.
        "spark.sql.codegen.useIdInClassName": "false",
    }
    with temporary_settings(edges.sparkSession, settings):
        yield stored_edges


def add_reverse_edges(edges: DataFrame) -> DataFrame:
    """Return every edge in both directions."""
    attribute_columns = [
        name for name in edges.columns if name not in ("node", "other")
    ]
    return edges.select(
        *attribute_columns,
        F.expr("stack(2, node, other, other, node)").alias("node", "other"),
    )


def _with_self_loops(edges: DataFrame) -> DataFrame:
    """Materialize the edges plus one self-loop per node, with ``is_loop`` set and null for any weights.

    A self-loop sends a node its own previous value, so an iteration can detect changes without a second join.
    """
    nodes = add_reverse_edges(edges).select("node").distinct()
    loops = nodes.withColumns({"other": F.col("node"), "is_loop": F.lit(True)})
    return materialize(
        edges.withColumn("is_loop", F.lit(False)).unionByName(
            loops, allowMissingColumns=True
        ),
        "edges",
    )


def _iterate_until_converged(
    state: DataFrame, step: Callable[[DataFrame], DataFrame], steps_at_once: int
) -> DataFrame:
    """Apply ``step`` until no row is marked as ``changed``."""
    while True:
        for _ in range(steps_at_once):
            state = step(state)
        state, metrics = materialize_and_measure(
            state, "graph-state", changes=F.count_if("changed")
        )
        if not metrics["changes"]:
            return state.drop("changed")


def connected_components(edges: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Label each ``node`` in ``edges`` with the smallest node ID in its ``component``, separately per ``by`` group.

    Large-star and small-star steps (Kiveris et al., 2014) reduce each component to a star centred on that node. Even
    a long chain converges in a logarithmic number of steps.
    """
    node = F.col("node")
    other = F.col("other")
    min_node = F.col("lowest")
    local_min = F.least(node, F.min(other).over(Window.partitionBy(*by, node)))
    large_star = [
        other.alias("node"),
        min_node.alias("other"),
        (min_node != node).alias("changed"),
    ]
    small_star = [
        F.when(other == min_node, node).otherwise(other).alias("node"),
        min_node.alias("other"),
        (F.col("changed") | (other != min_node)).alias("changed"),
    ]

    def step(state: DataFrame) -> DataFrame:
        large_star_df = (
            add_reverse_edges(state)
            .withColumn("lowest", local_min)
            .filter(other > node)
            .select(*by, *large_star)
        )
        deduped_df = (
            large_star_df.repartition(*by, node)
            .groupBy(*by, node, other)
            .agg(F.max("changed").alias("changed"))
        )
        return deduped_df.withColumn("lowest", local_min).select(*by, *small_star)

    undirected_edges = edges.select(
        *by, F.greatest(node, other).alias("node"), F.least(node, other).alias("other")
    )
    with iterating_over(undirected_edges.distinct()) as stored_edges:
        stars = _iterate_until_converged(stored_edges, step, steps_at_once=2)
    return stars.select(
        *by, F.explode(F.array(node, other)).alias("node"), other.alias("component")
    ).distinct()


def pagerank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 0.0009
) -> DataFrame:
    """Compute the PageRank ``score`` of each ``node`` over distinct directed edges with a ``weight``.

    Dangling nodes distribute their score across all nodes. Iteration stops when no score changes by more than
    ``tolerance`` times the uniform teleport term, which also bounds each score's relative error by ``tolerance``.
    """
    transition_prob = F.col("weight") / F.sum("weight").over(Window.partitionBy("node"))
    # Scores are expressed in units of the teleport term and normalized to sum to 1 only at the end.
    new_score = F.expr(f"1 + {damping}d * coalesce(sum(score * share), 0)")
    previous_scores = [
        F.expr(f"max(if(is_loop, {name}, null))") for name in ("score", "before")
    ]
    delta_range = F.expr(
        "greatest(max(score - before), 0) - least(min(score - before), 0)"
    )
    # The slowest errors, in sink components, decay by exactly damping**2 per two steps. One extrapolation removes them.
    extrapolated_score = F.expr(
        f"score + (score - two_before) * {damping**2 / (1 - damping**2)}d"
    )
    with iterating_over(
        edges.select("node", "other", transition_prob.alias("share"))
    ) as stored_edges:
        edges_with_loops = _with_self_loops(stored_edges)
        scores = edges_with_loops.filter("is_loop").selectExpr(
            "node", f"{1 / (1 - damping)}d as score", "0d as before"
        )
        for batch_number in itertools.count(1):
            for _ in range(8):
                contributions = scores.join(edges_with_loops, "node").groupBy("other")
                scores = contributions.agg(new_score, *previous_scores).toDF(
                    "node", "score", "before", "two_before"
                )
            scores, metrics = materialize_and_measure(
                scores, "pagerank", total=F.sum("score"), spread=delta_range
            )
            if metrics["spread"] <= tolerance:
                return scores.select(
                    "node", (F.col("score") / metrics["total"]).alias("score")
                )
            if batch_number == 2:
                scores = scores.withColumn("score", extrapolated_score)


def shortest_paths(edges: DataFrame, sources: DataFrame) -> DataFrame:
    """Compute the minimum ``hops`` and ``distance``, independently, from each ``source`` to each reachable ``node``.

    Edges are directed and have a ``length``. Only nodes updated in the previous iteration message their neighbours.
    """
    is_loop = F.col("is_loop")
    candidates = {
        "hops": F.col("hops") + F.when(is_loop, 0).otherwise(1),
        "distance": F.col("distance") + F.when(is_loop, 0.0).otherwise(F.col("length")),
    }
    min_costs = [F.min(cost).alias(name) for name, cost in candidates.items()]
    same_hops, same_distance = (
        F.min(cost).eqNullSafe(F.min(F.when(is_loop, cost)))
        for cost in candidates.values()
    )
    changed = (~(same_hops & same_distance)).alias("changed")

    def step(state: DataFrame) -> DataFrame:
        messages = state.join(edges_with_loops, "node").filter("is_loop or changed")
        return (
            messages.groupBy("source", "other")
            .agg(*min_costs, changed)
            .withColumnRenamed("other", "node")
        )

    source_nodes = sources.selectExpr(
        "source", "source as node", "0 as hops", "0d as distance", "true as changed"
    )
    initial_state = materialize(source_nodes, "sources")
    with iterating_over(edges) as stored_edges:
        edges_with_loops = _with_self_loops(stored_edges)
        return _iterate_until_converged(initial_state, step, steps_at_once=4)


def core_numbers(edges: DataFrame) -> DataFrame:
    """Compute the ``degree`` and ``core`` number of each ``node`` (k-core decomposition), treating edges as undirected.

    Starting from its degree, each node lowers its estimate to the largest k such that k neighbours have an estimate of
    at least k (Montresor et al., 2013). All cores converge in parallel, whereas peeling would compute them in sequence.
    """
    is_loop = F.col("is_loop")
    neighbour_rank = F.row_number().over(
        Window.partitionBy("other").orderBy(is_loop, F.desc("core"))
    )
    new_core = F.max(F.when(~is_loop, F.least("core", "place")))
    aggregates = [
        F.count_if(~is_loop).alias("degree"),
        new_core.alias("core"),
        (new_core != F.max(F.when(is_loop, F.col("core")))).alias("changed"),
    ]

    def step(state: DataFrame) -> DataFrame:
        messages = state.join(edges_with_loops, "node").withColumn(
            "place", neighbour_rank
        )
        return (
            messages.groupBy("other")
            .agg(*aggregates)
            .withColumnRenamed("other", "node")
        )

    with iterating_over(
        add_reverse_edges(edges.select("node", "other")).distinct()
    ) as stored_edges:
        edges_with_loops = _with_self_loops(stored_edges)
        initial_state = edges_with_loops.filter(is_loop).select(
            "node", F.lit(2**31 - 1).alias("core")
        )
        return _iterate_until_converged(initial_state, step, steps_at_once=5)
