"""Polygon union (dissolve) and area calculations that count overlaps only once.

A coverage consists of disjoint grid cells. A coarse cell is subdivided only if it contains finer or
complex pieces, so a very large or outlying polygon costs only a few coarse cells along its boundary.
The pieces in a cell are merged by tree reduction, so there is no limit on the number per cell.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from highground.functions.geometry import EDGES
from highground.kernels import overlay
from highground.kernels.pieces import LEVEL_FACTOR, subdivide
from highground.operators.containment import PolygonIndex
from highground.operators.joins import lookup_join, union_all
from highground.runtime import (
    apply_arrow_udf,
    materialise,
    materialise_with_metrics,
    release,
    repartition_for_compute,
)

CELL_KEYS = ["width", "cell_x", "cell_y"]

# Pieces with many edges are merged in smaller batches.
_EDGES_PER_MERGE, _LEAST_PIECES_PER_MERGE = 512, 4

_CELL_PARTS_TYPE = f"array<struct<cell_x:bigint,cell_y:bigint,piece:struct<edges:{EDGES},steps:array<double>>>>"


@dataclass(frozen=True)
class PolygonCoverage:
    """Dissolved polygons as directed boundary ``edges`` per group and cell. Each cell has one of the ``widths``."""

    cells: DataFrame
    widths: tuple[float, ...]


def _overlay(pieces: Column | str, depth: int) -> Column:
    return apply_arrow_udf(overlay.overlay, EDGES, pieces, *CELL_KEYS, depth=depth)


def _outline_piece_sql(edges: str) -> str:
    return f"struct({edges} AS edges, CAST(array() AS array<double>) AS steps)"


def _enclosed_area_sql(edges: str) -> str:
    """Return SQL for the area enclosed by directed edges. Horizontal edges contribute nothing and may be omitted."""
    trapezoid_area = f"(e.x1 + e.x2 - 2 * {edges}[0].x1) * (e.y2 - e.y1) / 2"
    return f"aggregate({edges}, 0D, (total, e) -> total + {trapezoid_area})"


def _parent_cell_sql(width: str) -> list[str]:
    """Return SQL for the keys of the coarser cell of the given ``width`` that contains a row's cell."""
    return [width, *(f"floor(cell_{axis} / ({width} / width))" for axis in "xy")]


def _subdivide_shared_cells(
    coarse_pieces: DataFrame, finer_pieces: DataFrame, by: list[str], width: float
) -> DataFrame:
    """Subdivide ``coarse_pieces`` in the cells of this ``width`` that contain a complex or finer piece."""
    keys = [*by, *CELL_KEYS]
    complex_pieces = coarse_pieces.filter(
        f"width = {width}D AND size(piece.edges) > {_EDGES_PER_MERGE}"
    )
    cells_to_split = (
        complex_pieces.select(keys)
        .union(finer_pieces.selectExpr(*by, *_parent_cell_sql(f"{width}D")))
        .distinct()
    )
    flagged = lookup_join(
        coarse_pieces, cells_to_split.selectExpr("*", "true AS shared"), keys, "left"
    )
    child_pieces = F.inline(
        apply_arrow_udf(
            subdivide, _CELL_PARTS_TYPE, "piece", "cell_x", "cell_y", size=width
        )
    )
    subdivided = flagged.filter("shared").select(
        *by, F.lit(width / LEVEL_FACTOR), child_pieces
    )
    return materialise(
        flagged.filter("shared IS NULL")
        .select(*keys, "piece")
        .union(subdivided)
        .distinct()
    )


def _split_into_disjoint_cells(
    index: PolygonIndex, by: list[str], widths: Sequence[float]
) -> DataFrame:
    """Return all pieces, subdivided as needed so that no two cells in a group overlap."""
    pieces = index.pieces.selectExpr(
        *by,
        f"{index.width} AS width",
        "cell_x",
        "cell_y",
        "struct(piece.edges, piece.steps) AS piece",
    )
    coarse_pieces = pieces.filter(f"width > {widths[0]}D")
    for width in reversed(widths[1:]):
        previous = coarse_pieces
        coarse_pieces = _subdivide_shared_cells(
            coarse_pieces, pieces.filter(f"width < {width}D"), by, width
        )
        if width < widths[-1]:
            release(previous)
    return coarse_pieces.union(pieces.filter(f"width = {widths[0]}D"))


def union_polygons(
    index: PolygonIndex, by: Sequence[str] = (), pieces_per_merge: int = 16
) -> PolygonCoverage:
    """Compute the union of the polygons in each group."""
    keys = [*by, *CELL_KEYS]
    widths = tuple(
        float(index.cell_size * LEVEL_FACTOR**level)
        for level in range(index.levels[-1] + 1)
    )
    buckets_by_edges_sql = f"least(sum(size(piece.edges)) / {_EDGES_PER_MERGE}, count(*) / {_LEAST_PIECES_PER_MERGE})"
    num_buckets = F.expr(
        f"ceil(greatest(count(*) / {pieces_per_merge}, {buckets_by_edges_sql})) AS lanes"
    )
    pending = _split_into_disjoint_cells(index, list(by), widths)
    finished = []
    while True:
        # Deduplicate first: identical pieces would all hash to one salt bucket and don't affect the union.
        pending = materialise(pending.distinct())
        hot_keys = pending.groupBy(keys).agg(num_buckets).filter("lanes > 1")
        salted = lookup_join(pending, hot_keys, keys, "left").selectExpr(
            "*", "pmod(xxhash64(piece), lanes) AS lane"
        )
        merged, metrics = materialise_with_metrics(
            repartition_for_compute(salted, [*keys, "lane"])
            .groupBy(*keys, "lane")
            .agg(F.expr("sort_array(collect_list(piece)) AS pieces"))
            .select(*keys, "lane", _overlay("pieces", 1).alias("edges")),
            lanes="count(lane)",
        )
        release(pending)
        finished.append(merged.filter("lane IS NULL AND size(edges) > 0").drop("lane"))
        if not metrics["lanes"]:
            return PolygonCoverage(union_all(finished), widths)
        pending = merged.filter("lane IS NOT NULL").selectExpr(
            *keys, f"{_outline_piece_sql('edges')} AS piece"
        )


def compute_covered_area(
    coverage: PolygonCoverage, by: Sequence[str] = ()
) -> DataFrame:
    """Return the covered ``area`` for each group."""
    return coverage.cells.groupBy(*by).agg(
        F.expr(f"sum({_enclosed_area_sql('edges')}) AS area")
    )


def _join_enclosing_cells(
    inner: PolygonCoverage, outer: PolygonCoverage, comparison_op: str
) -> DataFrame:
    """Join each ``inner`` cell to the ``outer_edges`` of enclosing cells, comparing widths with ``comparison_op``."""
    column_mapping = {name: f"outer_{name}" for name in (*CELL_KEYS, "edges")}
    _, parent_x_sql, parent_y_sql = _parent_cell_sql("outer_width")
    keyed_cells = (
        inner.cells.withColumn("outer_width", F.explode(F.lit(list(outer.widths))))
        .filter(f"outer_width {comparison_op} width")
        .selectExpr(
            "*", f"{parent_x_sql} AS outer_cell_x", f"{parent_y_sql} AS outer_cell_y"
        )
    )
    return lookup_join(
        keyed_cells,
        outer.cells.withColumnsRenamed(column_mapping),
        [column_mapping[name] for name in CELL_KEYS],
    )


def compute_intersection_area(
    coverage: PolygonCoverage, regions: PolygonCoverage, by: Sequence[str]
) -> DataFrame:
    """Return the ``area`` of the intersection of ``coverage`` with each group of ``regions``."""
    cell_pairs = _join_enclosing_cells(coverage, regions, ">=").unionByName(
        _join_enclosing_cells(regions, coverage, ">")
    )
    piece_pair = F.expr(
        f"array({_outline_piece_sql('edges')}, {_outline_piece_sql('outer_edges')})"
    )
    intersections = cell_pairs.select(*by, _overlay(piece_pair, 2).alias("edges"))
    return intersections.groupBy(*by).agg(
        F.expr(f"sum({_enclosed_area_sql('edges')}) AS area")
    )
