"""Multilevel Louvain community detection using only joins (Blondel et al., 2008; Rotta and Noack, 2011).

In each iteration, every node finds the neighbouring community with the highest modularity gain, and most
nodes move. Once the remaining gain is small, communities are contracted into the nodes of a coarser graph,
which is optimised recursively. The result is refined on the finer graph, so early assignments can be revised.
"""

from __future__ import annotations

from itertools import count
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from highground.operators.components import connected_components, with_component
from highground.operators.joins import lookup_join
from highground.operators.networks import sum_edge_weights
from highground.runtime import materialise, materialise_with_metrics, release

# If all nodes moved at once, neighbours would oscillate between communities and never converge.
_MOVE_FRACTION = 0.7


def _map_to_communities(
    df: DataFrame, column: str, assignments: DataFrame
) -> DataFrame:
    """Replace the node ids in ``column`` with their community ids."""
    joined = lookup_join(
        df, assignments.selectExpr(f"node AS {column}", "community AS _label"), [column]
    )
    return joined.withColumn(column, F.col("_label")).select(df.columns)


def _propose_moves(
    graph: DataFrame, assignments: DataFrame
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialise each node's best community (``choice``) and the modularity ``gain`` of moving to it.

    Also return metrics: the current ``modularity``, the total ``gain`` and the node with the largest
    gain (``keenest``).
    """
    community_weights = (
        lookup_join(
            graph, assignments.selectExpr("node AS target", "community"), ["target"]
        )
        .selectExpr(
            "source AS node",
            "community",
            "strength",
            "weight",
            "source = target AS loop",
        )
        .unionByName(
            assignments.selectExpr("*", "true AS own"), allowMissingColumns=True
        )
        .groupBy("node", "community")
        .agg(
            F.expr("max(strength) AS strength"),
            F.expr("coalesce(sum(weight), 0) AS weight"),
            F.expr("sum(if(NOT loop, weight, 0)) AS pull"),
            F.expr("count(own) > 0 AS own"),
        )
    )
    community_strengths = assignments.groupBy("community").agg(
        F.expr("sum(strength) AS total")
    )
    proposals = (
        lookup_join(community_weights, community_strengths, ["community"])
        .selectExpr("*", "pull - strength * (total - if(own, strength, 0)) AS appeal")
        .groupBy("node")
        .agg(
            F.expr("max(strength) AS strength"),
            F.expr("max(if(own, community, NULL)) AS community"),
            F.expr("max(if(own, appeal, NULL)) AS staying"),
            F.expr("max(if(own, weight - strength * total, NULL)) AS modularity"),
            F.expr("max(struct(appeal, own, community)) AS best"),
        )
        .selectExpr(
            "* EXCEPT (staying, best)",
            "if(best.appeal < 0, xxhash64(node, community), best.community) AS choice",
            "2 * (greatest(best.appeal, 0) - staying) AS gain",
        )
    )
    return materialise_with_metrics(
        proposals,
        modularity="coalesce(sum(modularity), 0)",
        gain="coalesce(sum(gain), 0)",
        keenest="max(struct(gain, node)).node",
    )


def _run_local_moves(
    graph: DataFrame, assignments: DataFrame, tolerance: float
) -> tuple[DataFrame, bool]:
    """Move nodes until the total gain is at most ``tolerance``. Return the assignments and whether any moved.

    An iteration that does not increase modularity is rolled back and retried with fewer nodes. The node
    with the largest gain always moves, and moving it alone is guaranteed to increase modularity.
    """
    state, metrics = _propose_moves(graph, assignments)
    move_fraction = _MOVE_FRACTION
    moved = False
    seeds = count()
    while metrics["gain"] > tolerance:
        is_sampled_sql = f"0.5D + xxhash64(node, community, {next(seeds)}) / {2.0**64}D < {move_fraction}D"
        community_sql = f"if(gain > 0 AND {is_sampled_sql} OR node = {metrics['keenest']}, choice, community) AS community"
        trial, trial_metrics = _propose_moves(
            graph, state.selectExpr("node", "strength", community_sql)
        )
        if trial_metrics["modularity"] > metrics["modularity"]:
            release(state)
            state = trial
            metrics = trial_metrics
            move_fraction = min(1.25 * move_fraction, _MOVE_FRACTION)
            moved = True
        else:
            release(trial)
            move_fraction /= 2
    return state, moved


def _optimise_modularity(edges: DataFrame, tolerance: float) -> DataFrame:
    """Materialise each ``node``'s ``community``, given materialised, symmetric edges whose weights sum to 1."""
    nodes = edges.groupBy("source").agg(F.expr("sum(weight) AS strength"))
    graph = materialise(lookup_join(edges, nodes, ["source"]))
    assignments, moved = _run_local_moves(
        graph,
        nodes.selectExpr("source AS node", "strength", "source AS community"),
        tolerance,
    )
    if moved:
        coarse_edges = materialise(
            sum_edge_weights(
                _map_to_communities(
                    _map_to_communities(edges, "source", assignments),
                    "target",
                    assignments,
                )
            )
        )
        fine_assignments = assignments
        coarse_assignments = _optimise_modularity(coarse_edges, tolerance)
        projected = _map_to_communities(
            fine_assignments.select("node", "strength", "community"),
            "community",
            coarse_assignments,
        )
        assignments, _ = _run_local_moves(graph, projected, tolerance)
        release(coarse_edges, fine_assignments, coarse_assignments)
    release(graph)
    return assignments


def detect_communities(edges: DataFrame, tolerance: float = 0.002) -> DataFrame:
    """Return each ``node``'s ``community`` and the overall ``modularity``. Every community is connected.

    ``edges`` must have a ``source``, a ``target`` and a positive ``weight``, and is treated as undirected.
    """
    symmetrise_sql = "stack(2, source, target, target, source) AS (source, target)"
    symmetric_edges, metrics = materialise_with_metrics(
        sum_edge_weights(edges.selectExpr(symmetrise_sql, "weight")),
        total="sum(weight)",
    )
    symmetric_edges = symmetric_edges.withColumn(
        "weight", F.col("weight") / (metrics["total"] or 1.0)
    )
    edges = symmetric_edges.selectExpr(
        "xxhash64(source) AS source", "xxhash64(target) AS target", "weight"
    )
    assignments = _optimise_modularity(edges, tolerance)

    # Moving a node can disconnect its old community. Splitting that into components can only increase modularity.
    edges_with_endpoints = edges.selectExpr("*", "source AS a", "target AS b")
    internal_edges, internal_metrics = materialise_with_metrics(
        _map_to_communities(
            _map_to_communities(edges_with_endpoints, "source", assignments),
            "target",
            assignments,
        ).filter("source = target"),
        weight="coalesce(sum(weight), 0)",
    )
    nodes = symmetric_edges.groupBy(F.expr("source AS node")).agg(
        F.expr("sum(weight) AS strength")
    )
    keyed_nodes = nodes.withColumn("key", F.xxhash64("node"))
    communities = materialise(
        with_component(keyed_nodes, "key", connected_components(internal_edges))
    )
    release(assignments, internal_edges)
    community_strengths = communities.groupBy("component").agg(
        F.expr("sum(strength) AS total")
    )
    (expected_weight,) = community_strengths.selectExpr(
        "coalesce(sum(total * total), 0)"
    ).first()
    return communities.selectExpr(
        "node",
        "component AS community",
        f"{internal_metrics['weight'] - expected_weight}D AS modularity",
    )
