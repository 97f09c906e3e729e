"""Exact grid-based DBSCAN clustering that avoids enumerating all pairs of neighbouring points.

Cells are small enough that any two points in the same cell are within the radius. Every point in a
dense cell is therefore a core point, and clusters are connected components of cells, which need only
one edge per pair of cells.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from highground.operators.components import connected_components, with_component
from highground.operators.joins import skew_join, lookup_join
from highground.operators.nearest import join_nearest
from highground.runtime import materialise, materialise_with_metrics

# Cell width is just under radius / sqrt(2), so points within the radius are at most two cells apart.
_CELL_RADIUS_RATIO = 0.7
_CELL_X_STRIDE = 1 << 32
_NEIGHBOUR_OFFSETS = [
    dx * _CELL_X_STRIDE + dy for dx in range(-2, 3) for dy in range(-2, 3)
]
_NEIGHBOUR_OFFSETS_SQL = ", ".join(f"{offset}L" for offset in _NEIGHBOUR_OFFSETS)


def _find_missing_links(
    core_points: DataFrame, links: DataFrame, radius: float
) -> DataFrame:
    """Use a nearest-neighbour join to find the links between sampled cells that the probe points missed."""
    bbox = F.expr(
        "struct(min(x) AS x1, min(y) AS y1, max(x) AS x2, max(y) AS y2) AS box"
    )
    cell_bboxes = core_points.groupBy("cell").agg(bbox)
    gaps_sql = ", ".join(
        f"greatest(0, p.{axis}1 - q.{axis}2, q.{axis}1 - p.{axis}2)" for axis in "xy"
    )
    candidate_pairs, metrics = materialise_with_metrics(
        cell_bboxes.selectExpr(
            "cell AS a", "box AS p", f"explode(array({_NEIGHBOUR_OFFSETS_SQL})) AS step"
        )
        .filter("step > 0")
        .selectExpr("a", "p", "a + step AS b")
        .join(cell_bboxes.toDF("b", "q"), "b")
        .filter(f"hypot({gaps_sql}) <= {radius}D")
        .select("a", "b")
        .join(links, ["a", "b"], "anti"),
        pairs="count(*)",
    )
    if not metrics["pairs"]:
        return candidate_pairs
    points = candidate_pairs.join(core_points.selectExpr("cell AS a", "x", "y"), "a")
    sites = candidate_pairs.join(
        core_points.selectExpr("cell AS b", "x", "y", "first_key"), "b"
    )
    nearest = join_nearest(points, sites, "first_key", by=["a", "b"])
    return nearest.filter(f"distance <= {radius}D").select("a", "b").distinct()


def dbscan(
    points: DataFrame,
    key: str,
    radius: float,
    min_points: int,
    probes_per_cell: int = 16,
) -> DataFrame:
    """Add ``kind`` (core, border or noise), ``cluster_id`` and ``cluster_size`` to each point.

    A cluster's id is the smallest ``key`` among its core points, and a border point is assigned to the
    neighbouring cluster with the smallest id. In cells with many distinct locations, only a sample of
    about ``probes_per_cell`` is used for the neighbour search.
    """
    cell_width = radius * _CELL_RADIUS_RATIO
    probes_per_cell = max(probes_per_cell, min_points)
    locations = (
        points.groupBy("x", "y")
        .agg(F.expr("count(*) AS weight"), F.expr(f"min({key}) AS first_key"))
        .selectExpr(
            "*",
            f"floor(x / {cell_width}D) * {_CELL_X_STRIDE} + floor(y / {cell_width}D) AS cell",
        )
    )
    cell_stats = locations.groupBy("cell").agg(
        F.expr("count(*) AS crowd"), F.expr(f"sum(weight) >= {min_points} AS dense")
    )
    locations, metrics = materialise_with_metrics(
        lookup_join(locations, cell_stats, ["cell"]), crowd="coalesce(max(crowd), 0)"
    )

    probes = (
        locations.filter(f"pmod(xxhash64(x, y), crowd) < {probes_per_cell}")
        .selectExpr("*", f"explode(array({_NEIGHBOUR_OFFSETS_SQL})) AS step")
        .selectExpr("x", "y", "cell", "dense", "cell + step AS cell2")
    )
    neighbour_pairs = skew_join(
        probes,
        locations.selectExpr("x AS x2", "y AS y2", "cell AS cell2", "weight"),
        ["cell2"],
        f"sqrt((x - x2) * (x - x2) + (y - y2) * (y - y2)) <= {radius}D",
        left_copies=len(_NEIGHBOUR_OFFSETS),
    )
    neighbour_counts = (
        neighbour_pairs.filter("NOT dense")
        .groupBy("x", "y")
        .agg(F.expr("sum(weight) AS support"))
    )
    core_points = materialise(
        locations.join(neighbour_counts, ["x", "y"], "left").filter(
            f"dense OR support >= {min_points}"
        )
    )

    # For each probe, find the cells that contain a core point within the radius.
    reachable_cells = neighbour_pairs.join(
        core_points.selectExpr("x AS x2", "y AS y2"), ["x2", "y2"], "semi"
    )
    reachable_cells = materialise(
        reachable_cells.select("x", "y", "cell", "cell2").distinct()
    )
    links = (
        reachable_cells.join(core_points, ["x", "y"], "semi")
        .filter("cell != cell2")
        .selectExpr("least(cell, cell2) AS a", "greatest(cell, cell2) AS b")
        .distinct()
    )
    if metrics["crowd"] > probes_per_cell:
        links = links.union(
            _find_missing_links(
                core_points.filter(f"crowd > {probes_per_cell}"), links, radius
            )
        )

    core_cells = core_points.groupBy("cell").agg(F.expr("min(first_key) AS first_key"))
    core_cells = materialise(
        with_component(core_cells, "cell", connected_components(links))
    )
    cluster_ids = core_cells.groupBy("component").agg(
        F.expr("min(first_key) AS cluster_id")
    )
    cell_clusters = lookup_join(core_cells, cluster_ids, ["component"]).select(
        "cell", "cluster_id"
    )
    assignments = (
        core_points.selectExpr("x", "y", "cell", "true AS core")
        .union(reachable_cells.selectExpr("x", "y", "cell2", "false"))
        .join(cell_clusters, "cell")
        .groupBy("x", "y")
        .agg(
            F.expr("if(max(core), 'core', 'border') AS kind"),
            F.expr("min(cluster_id) AS cluster_id"),
        )
    )
    labelled = materialise(
        lookup_join(points, assignments, ["x", "y"], "left").fillna("noise", ["kind"])
    )
    cluster_sizes = labelled.groupBy("cluster_id").agg(
        F.expr("count(*) AS cluster_size")
    )
    return lookup_join(labelled, cluster_sizes, ["cluster_id"], "left")
