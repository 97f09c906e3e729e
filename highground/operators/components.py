"""Connected components by randomised contraction (Bögeholz, Brand and Todor, 2020)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from highground.kernels import forest
from highground.operators.joins import lookup_join
from highground.runtime import (
    materialise,
    materialise_with_metrics,
    release,
    ship_package,
)


def _contract_to_stars(edges: DataFrame, edges_per_task: int) -> DataFrame:
    ship_package(edges.sparkSession)
    return edges.mapInArrow(
        lambda batches: forest.contract_to_stars(batches, edges_per_task),
        "a bigint, b bigint",
    )


def _compute_node_merges(edges: DataFrame, seed: int) -> DataFrame:
    """Group nodes by their lowest-hash neighbour and map each ``node`` to its group's smallest id (``merged``)."""
    neighbours = edges.selectExpr("explode(array(a, b)) AS node", "a", "b").selectExpr(
        "node", "explode(array(a, b)) AS other"
    )
    node_hubs = materialise(
        neighbours.groupBy("node").agg(
            F.expr(f"min_by(other, xxhash64(other, {seed})) AS hub")
        )
    )
    representatives = materialise(
        node_hubs.groupBy("hub").agg(F.min("node").alias("merged"))
    )
    merges = materialise(
        lookup_join(node_hubs, representatives, ["hub"]).select("node", "merged")
    )
    release(node_hubs, representatives)
    return merges


def connected_components(
    edges: DataFrame, edges_per_task: int = 1_000_000
) -> DataFrame:
    """Label each ``node`` of the edges (``a``, ``b``) with its ``component``, identified by its smallest node id.

    Each iteration merges every node into its lowest-hash neighbour. This shrinks the graph by a constant
    factor even on long paths, and a high-degree node costs only a partial aggregation and a salted join.
    Once at most ``edges_per_task`` edges remain, a single task finishes the work with the same result.
    """
    edges, metrics = materialise_with_metrics(edges.select("a", "b"), edges="count(*)")
    merge_maps = []
    while metrics["edges"] > edges_per_task:
        merge_maps.append(merge_map := _compute_node_merges(edges, len(merge_maps)))
        partly_contracted = materialise(
            lookup_join(edges, merge_map.toDF("a", "new"), ["a"]).selectExpr(
                "new AS a", "b"
            )
        )
        release(edges)
        contracted = lookup_join(
            partly_contracted, merge_map.toDF("b", "new"), ["b"]
        ).selectExpr("a", "new AS b")
        edges, metrics = materialise_with_metrics(
            _contract_to_stars(contracted.filter("a != b"), edges_per_task)
            .filter("a != b")
            .distinct(),
            edges="count(*)",
        )
        release(partly_contracted)

    labels = materialise(
        _contract_to_stars(edges.coalesce(1), edges_per_task).toDF("node", "component")
    )
    release(edges)
    for merge_map in reversed(merge_maps):
        resolved = lookup_join(
            merge_map,
            (coarse_labels := labels).toDF("merged", "component"),
            ["merged"],
            "left",
        )
        labels = materialise(
            resolved.selectExpr("node", "coalesce(component, merged) AS component")
        )
        release(merge_map, coarse_labels)
    return labels


def with_component(df: DataFrame, node_col: str, labels: DataFrame) -> DataFrame:
    """Add a ``component`` column. An isolated node forms its own component."""
    labelled = lookup_join(df, labels.toDF(node_col, "component"), [node_col], "left")
    return labelled.withColumn("component", F.coalesce("component", node_col))
