"""Local authority geometry: centroids, adjacency and flood coverage."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from highground.functions import geometry
from highground.kernels.pieces import LEVEL_FACTOR
from highground.operators import coverage
from highground.operators.containment import CELL_SIZE_METRES, index_polygons
from highground.runtime import run_concurrently, materialise


def compute_vertex_centroids(boundaries: DataFrame) -> DataFrame:
    """Compute the unweighted mean of each area's stored vertices, omitting areas with none."""
    return (
        boundaries.select("area_code", F.inline(geometry.vertices()))
        .groupBy("area_code")
        .agg(
            F.expr("int(count(*)) AS vertex_count"),
            F.expr("avg(x) AS centre_x"),
            F.expr("avg(y) AS centre_y"),
        )
    )


def find_adjacent_areas(boundaries: DataFrame) -> DataFrame:
    """Return (``area_code``, ``neighbour``) pairs, in both directions, for areas sharing a ring segment."""
    next_vertices = "concat(slice(ring, 2, size(ring)), slice(ring, 1, 1))"
    segments = materialise(
        boundaries.selectExpr("area_code", "explode(flatten(geometry)) AS ring")
        .selectExpr("area_code", f"inline(arrays_zip(ring, {next_vertices})) AS (a, b)")
        .filter("a != b")
        .selectExpr("least(a, b) AS start", "greatest(a, b) AS end", "area_code")
    )
    return (
        segments.join(segments.toDF("start", "end", "neighbour"), ["start", "end"])
        .filter("area_code != neighbour")
        .select("area_code", "neighbour")
        .distinct()
    )


def compute_hazard_coverage(
    boundaries: DataFrame, hazard_layer: DataFrame
) -> DataFrame:
    """Compute each area's land area in square metres and how much of it ``hazard_layer`` covers."""
    boundary_cell_size = CELL_SIZE_METRES * LEVEL_FACTOR
    hazard_union, land_union = run_concurrently(
        boundaries.sparkSession,
        lambda: coverage.union_polygons(
            index_polygons(hazard_layer.select("geometry"))
        ),
        lambda: coverage.union_polygons(
            index_polygons(
                boundaries.select("area_code", "geometry"), boundary_cell_size
            ),
            ["area_code"],
        ),
    )
    land_totals = coverage.compute_covered_area(land_union, ["area_code"]).toDF(
        "area_code", "land_m2"
    )
    return (
        boundaries.select("area_code")
        .join(land_totals, "area_code", "left")
        .join(
            coverage.compute_intersection_area(hazard_union, land_union, ["area_code"]),
            "area_code",
            "left",
        )
        .fillna(0.0)
        .selectExpr(
            "area_code", "land_m2", "least(greatest(area, 0), land_m2) AS flooded_m2"
        )
        .selectExpr("*", "try_divide(100 * flooded_m2, land_m2) AS flooded_pct")
    )
