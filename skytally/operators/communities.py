"""Modularity-based community detection that moves all nodes or all communities in parallel.

Edge weights are normalized by the total weight, and a node's ``volume`` is its normalized weighted degree. The
affinity of a node or community for a community is the edge weight between them minus the weight expected from their
volumes. A move changes modularity by twice the difference between the affinities for the target community and the
current one (Blondel et al., 2008).
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skytally.operators.graph import add_reverse_edges, iterating_over
from skytally.sources.workspace import materialize_and_measure


class _MoveUnit(NamedTuple):
    """SQL expressions for the unit being moved: its ID column, volume, target condition and current affinity."""

    column: str
    size: str
    may_join: str
    hold: str


_NODE = _MoveUnit(
    "node", "volume", "target != community", "inside - size * (community_volume - size)"
)
# A merge preserves internal edges. Only the smaller community proposes it, so two communities never swap labels.
_COMMUNITY = _MoveUnit(
    "community", "community_volume", "(target_volume, target) > (size, community)", "0"
)
_OTHER_UNIT = {_NODE: _COMMUNITY, _COMMUNITY: _NODE}
# A unit's gain is repeated on each of its nodes, so weight the sum by each node's fraction of the unit's volume.
_TOTAL_GAIN_SQL = "sum(volume / size * greatest(gain, 0))"


class _GroupingEvaluation(NamedTuple):
    """A grouping, its modularity, and the best candidate move for each node or community."""

    members: DataFrame
    unit: _MoveUnit
    modularity: float
    total_gain: float
    best_gain: float
    best_mover: object


def _evaluate_grouping(
    edges: DataFrame, members: DataFrame, unit: _MoveUnit
) -> _GroupingEvaluation:
    # Sum integers before dividing so that communities of equal volume compare as equal regardless of row order.
    members = members.selectExpr(
        "node",
        "strength",
        "total",
        "community",
        "strength / total as volume",
        "sum(strength) over (partition by community) / total as community_volume",
    ).selectExpr("*", f"{unit.column} as mover", f"{unit.size} as size")
    targets = members.selectExpr(
        "node as other", "community as target", "community_volume as target_volume"
    )
    moves = (
        edges.join(members, "node")
        .join(targets, "other")
        .groupBy("mover", "community", "target")
        .agg(
            F.sum("share").alias("tie"),
            F.max("size").alias("size"),
            F.max("target_volume").alias("target_volume"),
        )
        .groupBy("mover")
        .agg(
            F.expr(
                f"max(if({unit.may_join}, struct(tie - size * target_volume as pull, target), null)) as best"
            ),
            F.expr("sum(if(target = community, tie, 0)) as inside"),
        )
    )
    gain_sql = f"coalesce(2 * (best.pull - ({unit.hold})), 0) as gain"
    scored_members, metrics = materialize_and_measure(
        members.join(moves, "mover").selectExpr(
            *members.columns, "inside", "best.target", gain_sql
        ),
        "communities",
        modularity=F.expr("sum(volume * (inside / size - community_volume))"),
        total_gain=F.expr(_TOTAL_GAIN_SQL),
        best_gain=F.max("gain"),
        best_mover=F.expr("max(struct(gain, mover)).mover"),
    )
    return _GroupingEvaluation(scored_members, unit, **metrics)


def _apply_moves(members: DataFrame, condition: Column) -> DataFrame:
    return members.withColumn(
        "community", F.when(condition, F.col("target")).otherwise(F.col("community"))
    )


def _apply_all_moves(current: _GroupingEvaluation) -> DataFrame:
    """Apply all positive-gain moves. A community moves only if its gain exceeds that of the merges into it."""
    if current.unit is _NODE:
        return _apply_moves(current.members, F.col("gain") > 0)
    incoming_gains = (
        current.members.groupBy("target")
        .agg(F.expr(_TOTAL_GAIN_SQL))
        .toDF("community", "offered")
    )
    return _apply_moves(
        current.members.join(incoming_gains, "community", "left"),
        F.expr("gain > coalesce(offered, 0)"),
    )


def _try_improve_grouping(
    edges: DataFrame, current: _GroupingEvaluation, tolerance: float
) -> _GroupingEvaluation | None:
    """Return a grouping with higher modularity, or None if the available gains are too small.

    Parallel moves can conflict, so they are accepted only if modularity actually increases. Otherwise, fall back to
    the single best move, whose gain is guaranteed.
    """
    if current.total_gain <= tolerance:
        return None
    candidate = _evaluate_grouping(edges, _apply_all_moves(current), current.unit)
    if candidate.modularity > current.modularity + tolerance / 2:
        return candidate
    if current.best_gain > tolerance:
        return _evaluate_grouping(
            edges,
            _apply_moves(current.members, F.col("mover") == current.best_mover),
            current.unit,
        )
    return None


def _optimize_modularity(
    edges: DataFrame, current: _GroupingEvaluation, tolerance: float
) -> _GroupingEvaluation:
    """Alternate between community merges and node moves until both converge on the same grouping."""
    other_unit_converged = False
    while True:
        if improved := _try_improve_grouping(edges, current, tolerance):
            current, other_unit_converged = improved, False
        elif other_unit_converged:
            return current
        else:
            current = _evaluate_grouping(
                edges, current.members, _OTHER_UNIT[current.unit]
            )
            other_unit_converged = True


def find_communities(
    edges: DataFrame, baseline: DataFrame, tolerance: float = 0.0019
) -> DataFrame:
    """Return each ``node`` with its ``strength`` and ``community``, labelled by the community's smallest node ID.

    ``edges`` must list each undirected edge once, with an integer ``weight``. No single node move or merge of two
    communities increases the result's modularity by more than ``tolerance``. The result is never worse than
    ``baseline``, a mapping of ``node`` to ``community`` from which the search restarts if necessary.
    """
    with iterating_over(add_reverse_edges(edges)) as stored_edges:
        (total_weight,) = stored_edges.agg(F.sum("weight")).first()
        nodes = stored_edges.groupBy("node").agg(F.sum("weight").alias("strength"))
        if not total_weight:
            return nodes.withColumn("community", F.col("node"))
        normalized_edges = stored_edges.withColumn(
            "share", F.col("weight") / total_weight
        )
        nodes = nodes.withColumn("total", F.lit(total_weight))
        result = _optimize_modularity(
            normalized_edges,
            _evaluate_grouping(
                normalized_edges,
                nodes.withColumn("community", F.col("node")),
                _COMMUNITY,
            ),
            tolerance,
        )
        baseline_result = _evaluate_grouping(
            normalized_edges, nodes.join(baseline, "node"), _NODE
        )
        if result.modularity < baseline_result.modularity:
            result = _optimize_modularity(normalized_edges, baseline_result, tolerance)
    labels = result.members.groupBy("community").agg(F.min("node").alias("name"))
    return result.members.join(labels, "community").select(
        "node", "strength", F.col("name").alias("community")
    )
