"""Exact distance from points to the nearest polygon, up to a maximum distance.

Any edge in a cell gives an upper bound on the distance for nearby points, which prunes the cells beyond
that bound. Cells with many edges are subdivided and the step is repeated, so each point is compared with
a few dozen edges regardless of the layer's density. Edges far outnumber points, so edges in cells that
no point needs are filtered out before each shuffle.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from highground.operators.containment import PolygonIndex, join_any_containing
from highground.operators.joins import skew_join, lookup_join, union_all
from highground.operators.screening import BloomFilter, prefilter_by_keys
from highground.runtime import (
    estimated_bytes,
    fits_broadcast,
    materialise,
    materialise_with_metrics,
)

_CELL_KEYS = ["width", "cell_x", "cell_y"]
_EDGE_COLUMNS = ["x1", "y1", "x2", "y2"]

# Subdivisions per axis, and the minimum cell width, at which a cell's edges nearly coincide.
_PARTS, _LEAST_WIDTH = 4, 1 / 16

# Allows for coordinate rounding error, so that borderline edges and cells are not pruned.
_DISTANCE_TOLERANCE = 1e-6


def _filter_within_search_radius(point_cells: DataFrame) -> DataFrame:
    gaps = [
        f"greatest(0, cell_{axis} * width - {axis}, {axis} - (cell_{axis} + 1) * width)"
        for axis in "xy"
    ]
    return point_cells.filter(
        f"sqrt({' + '.join(f'{gap} * {gap}' for gap in gaps)}) <= reach + {_DISTANCE_TOLERANCE}"
    )


def _filter_edges_crossing_cell(edges: DataFrame) -> DataFrame:
    """Keep the edges whose line intersects their cell."""
    cross_product = "(x2 - x1) * ((cell_y + 0.5D) * width - y1) - (y2 - y1) * ((cell_x + 0.5D) * width - x1)"
    return edges.filter(
        f"abs({cross_product}) <= (abs(x2 - x1) + abs(y2 - y1)) * (width / 2 + {_DISTANCE_TOLERANCE})"
    )


def _subdivide_cells(rows: DataFrame, low: str, high: str) -> DataFrame:
    """Explode each row into its subcells from ``low`` to ``high``, SQL templates with ``{0}`` for the axis."""
    rows = rows.withColumn("width", F.col("width") / _PARTS)
    for axis in "xy":
        first_cell, last_cell = (
            f"least(greatest(floor(({bound.format(axis)}) / width), cell_{axis} * {_PARTS}),"
            f" (cell_{axis} + 1) * {_PARTS} - 1)"
            for bound in (low, high)
        )
        rows = rows.withColumn(
            f"cell_{axis}", F.expr(f"explode(sequence({first_cell}, {last_cell}))")
        )
    return rows


def _with_distance(pairs: DataFrame) -> DataFrame:
    """Add the ``distance`` between each row's point and edge."""
    projection = "((x - x1) * dx + (y - y1) * dy) / nullif(dx * dx + dy * dy, 0)"
    return (
        pairs.selectExpr("*", "x2 - x1 AS dx", "y2 - y1 AS dy")
        .selectExpr("*", f"least(1, greatest(0, {projection})) AS along")
        .selectExpr("*", "x - x1 - along * dx AS off_x", "y - y1 - along * dy AS off_y")
        .selectExpr(*pairs.columns, "sqrt(off_x * off_x + off_y * off_y) AS distance")
    )


def compute_edge_distances(
    locations: DataFrame,
    index: PolygonIndex,
    limit: float,
    edges_per_cell: int = 16,
    pairs_per_pass: int = 2_000_000,
) -> DataFrame:
    """Return the ``distance`` from each distinct location (``x``, ``y``) to each of its candidate edges.

    The candidates include the nearest edge if it is within ``limit``. Subdivision stops once the dense
    cells need at most ``pairs_per_pass`` comparisons in total.
    """
    edges = index.pieces.selectExpr(
        f"{index.width} AS width", "cell_x", "cell_y", "inline(piece.edges)"
    )
    point_cells = index.on_every_level(locations).selectExpr(
        "x", "y", f"{limit}D AS reach", f"{index.width} AS width"
    )
    for axis in "xy":
        low, high = (f"floor(({axis} {sign} reach) / width)" for sign in "-+")
        point_cells = point_cells.selectExpr(
            "*", f"explode(sequence({low}, {high})) AS cell_{axis}"
        )
    if not fits_broadcast(estimated_bytes(index.pieces), locations.sparkSession):
        edges = BloomFilter.of(
            _filter_within_search_radius(point_cells).select(_CELL_KEYS)
        ).candidates(edges)

    distance_dfs = []
    for depth in count():
        edges = _filter_edges_crossing_cell(edges).select(*_CELL_KEYS, *_EDGE_COLUMNS)
        edges = materialise(edges if depth else edges.distinct())
        sample_sql = f"min_by(struct({', '.join(_EDGE_COLUMNS)}), xxhash64({', '.join(_EDGE_COLUMNS)})) AS sample"
        cell_stats = edges.groupBy(_CELL_KEYS).agg(
            F.expr("count(*) AS edges"), F.expr(sample_sql)
        )
        fanout = (
            _PARTS**2
            if depth
            else len(index.levels) * (int(2 * limit / index.cell_size) + 2) ** 2
        )
        sampled = skew_join(
            _filter_within_search_radius(point_cells),
            cell_stats,
            _CELL_KEYS,
            rows_per_lane=1_000_000,
            left_copies=fanout,
        )
        bounded = (
            _with_distance(sampled.selectExpr("* EXCEPT (sample)", "sample.*"))
            .withColumn(
                "reach", F.expr("least(reach, min(distance) OVER (PARTITION BY x, y))")
            )
            .selectExpr(
                "*", f"edges > {edges_per_cell} AND width > {_LEAST_WIDTH} AS full"
            )
        )
        point_cells, metrics = materialise_with_metrics(
            _filter_within_search_radius(bounded).drop(*_EDGE_COLUMNS),
            pairs="sum(if(full, edges, 0))",
        )
        is_last_pass = (metrics["pairs"] or 0) <= pairs_per_pass
        leaf_cells = (
            point_cells if is_last_pass else point_cells.filter("NOT full")
        ).select("x", "y", *_CELL_KEYS)
        can_broadcast = fits_broadcast(
            min(map(estimated_bytes, (leaf_cells, edges))), locations.sparkSession
        )
        candidate_edges = (
            edges
            if can_broadcast
            else prefilter_by_keys(edges, leaf_cells.select(_CELL_KEYS))
        )
        distance_dfs.append(
            _with_distance(skew_join(leaf_cells, candidate_edges, _CELL_KEYS))
        )
        if is_last_pass:
            break
        point_cells = point_cells.filter("full").select("x", "y", "reach", *_CELL_KEYS)
        edges = prefilter_by_keys(edges, point_cells.select(_CELL_KEYS))
        edges = _subdivide_cells(edges, "least({0}1, {0}2)", "greatest({0}1, {0}2)")
        point_cells = _subdivide_cells(
            point_cells,
            f"{{0}} - reach - {_DISTANCE_TOLERANCE}",
            f"{{0}} + reach + {_DISTANCE_TOLERANCE}",
        )
    return union_all(distance_dfs).select("x", "y", "distance")


def with_polygon_distance(
    points: DataFrame, index: PolygonIndex, limit: float, **search_options: int
) -> DataFrame:
    """Add the ``distance`` to the nearest polygon: 0 inside a polygon, null beyond ``limit``."""
    locations = points.select("x", "y").distinct()
    inside = materialise(
        join_any_containing(locations, index)
        .selectExpr("x", "y", "0D AS distance")
        .distinct()
    )
    outside = materialise(locations.join(inside, ["x", "y"], "anti"))
    within_limit = compute_edge_distances(
        outside, index, limit, **search_options
    ).filter(f"distance <= {limit}D")
    nearest = within_limit.groupBy("x", "y").agg(F.expr("min(distance) AS distance"))
    return lookup_join(points, nearest.union(inside), ["x", "y"], "left")
