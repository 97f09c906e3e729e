"""PageRank over a weighted edge list with ``source``, ``target`` and ``weight`` columns.

Parallel edges are aggregated first. Graphs with few nodes, such as flows between areas, have a small
adjacency matrix and are solved directly on the driver. Larger graphs get the same ranks by iterative joins.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from highground.operators.joins import lookup_join
from highground.runtime import (
    create_local_table,
    materialise,
    materialise_with_metrics,
    release,
)

_STEPS_PER_PASS = 8


def sum_edge_weights(edges: DataFrame) -> DataFrame:
    """Merge parallel edges into one per source and target, summing their weights."""
    return edges.groupBy("source", "target").agg(F.expr("sum(weight) AS weight"))


def _solve_page_rank_locally(edges: DataFrame, damping: float) -> DataFrame:
    table = edges.toArrow()
    endpoints = np.concatenate([table["source"].to_numpy(), table["target"].to_numpy()])
    node_ids, node_indices = np.unique(endpoints, return_inverse=True)
    weights = np.zeros((len(node_ids), len(node_ids)))
    weights[tuple(node_indices.reshape(2, -1))] = table["weight"].to_numpy()
    weights[weights.sum(axis=1) == 0] = 1
    transitions = (weights / weights.sum(axis=1, keepdims=True)).T
    visits = np.linalg.solve(
        np.eye(len(node_ids)) - damping * transitions, np.ones(len(node_ids))
    )
    rows = zip(node_ids, visits / visits.sum(), strict=True)
    return create_local_table(edges.sparkSession, rows, "node string, rank double")


def _propagate_visits(
    state: DataFrame, transitions: DataFrame, initial_state: DataFrame
) -> DataFrame:
    outgoing = state.filter("lanes > 0").selectExpr(
        "node", "visits", "explode(sequence(0L, lanes - 1)) AS lane"
    )
    contributions = transitions.join(outgoing, ["node", "lane"]).selectExpr(
        "target", "0L", "visits * share", "0D"
    )
    sums = (F.sum(name).alias(name) for name in ("visits", "previous"))
    return (
        initial_state.union(contributions)
        .groupBy("node")
        .agg(F.max("lanes").alias("lanes"), *sums)
    )


def _iterate_page_rank(
    edges: DataFrame, nodes: DataFrame, damping: float, tolerance: float
) -> DataFrame:
    """Compute ranks from the expected visit counts of random walks that start at every node.

    A walk ends with probability ``1 - damping`` or at a dangling node, and ranks are proportional to visits.
    No step needs a global total, so several run in one query plan. The outgoing edges of high-degree
    nodes are salted into ``lanes`` buckets beforehand.
    """
    transitions = materialise(
        lookup_join(
            edges.withColumnRenamed("source", "node"), nodes, ["node"]
        ).selectExpr(
            "node",
            "pmod(xxhash64(target), lanes) AS lane",
            "target",
            f"{damping}D * weight / strength AS share",
        )
    )
    initial_state = nodes.selectExpr("node", "lanes", "1D AS visits", "0D AS previous")
    state, to_release = initial_state, []
    while True:
        state, metrics = materialise_with_metrics(
            state,
            walks="count(*)",
            ended=f"sum(if(lanes = 0, 1, 1 - {damping}D) * visits)",
            total="sum(visits)",
            change="sum(abs(visits - previous))",
        )
        release(*to_release)
        if metrics["change"] <= tolerance * metrics["total"]:
            release(transitions)
            return state.selectExpr("node", f"visits / {metrics['total']}D AS rank")
        # At convergence, as many walks end as start. Rescaling to enforce this saves most iterations.
        to_release = [state]
        scaled = state.withColumn(
            "visits", F.col("visits") * (metrics["walks"] / metrics["ended"])
        )
        state = scaled
        for _ in range(_STEPS_PER_PASS - 1):
            state = _propagate_visits(state, transitions, initial_state)
        state = _propagate_visits(
            state,
            transitions,
            initial_state.union(scaled.selectExpr("node", "lanes", "0D", "visits")),
        )


def page_rank(
    edges: DataFrame,
    damping: float = 0.85,
    tolerance: float = 1e-10,
    matrix_nodes: int = 1_000,
    edges_per_lane: int = 1_000_000,
) -> DataFrame:
    """Return the ``rank`` of each ``node``. Dangling nodes distribute their rank evenly across all nodes."""
    edges = materialise(sum_edge_weights(edges))
    endpoints = edges.selectExpr(
        "stack(2, source, weight, target, 0D) AS (node, weight)"
    )
    salt_count = F.expr(f"ceil(count_if(weight > 0) / {edges_per_lane}) AS lanes")
    nodes, metrics = materialise_with_metrics(
        endpoints.groupBy("node").agg(F.expr("sum(weight) AS strength"), salt_count),
        size="count(*)",
    )
    fits_on_driver = metrics["size"] <= matrix_nodes
    ranks = (
        _solve_page_rank_locally(edges, damping)
        if fits_on_driver
        else _iterate_page_rank(edges, nodes, damping, tolerance)
    )
    release(edges, nodes)
    return ranks
