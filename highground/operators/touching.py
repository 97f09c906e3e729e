"""Connected components of polygons that touch or overlap, directly or transitively."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from highground.kernels.pieces import LEVEL_FACTOR
from highground.operators.components import connected_components, with_component
from highground.operators.containment import (
    CELL_KEYS,
    PolygonIndex,
    strictly_inside_sql,
)
from highground.operators.joins import skew_join, lookup_join
from highground.runtime import materialise


def _box(piece: str) -> tuple[str, ...]:
    return tuple(f"{piece}.{bound}" for bound in ("min_x", "min_y", "max_x", "max_y"))


def _edge_bbox_sql(edge: str) -> tuple[str, ...]:
    return (
        f"least({edge}.x1, {edge}.x2)",
        f"{edge}.y1",
        f"greatest({edge}.x1, {edge}.x2)",
        f"{edge}.y2",
    )


def _bboxes_intersect_sql(a: tuple[str, ...], b: tuple[str, ...]) -> str:
    return " AND ".join(
        f"{a[i]} <= {b[i + 2]} AND {b[i]} <= {a[i + 2]}" for i in (1, 0)
    )


def _straddles_sql(edge: str, other: str) -> str:
    """Return a SQL predicate for whether ``other`` touches or crosses the line through ``edge``."""
    orientations = (
        f"signum(({edge}.x2 - {edge}.x1) * ({other}.y{endpoint} - {edge}.y1)"
        f" - ({edge}.y2 - {edge}.y1) * ({other}.x{endpoint} - {edge}.x1))"
        for endpoint in "12"
    )
    return " * ".join(orientations) + " <= 0"


def _has_ring_inside_sql(inner: str, outer: str) -> str:
    return (
        f"exists({inner}.anchors, at -> {strictly_inside_sql(outer, 'at.x', 'at.y')})"
    )


def _replicate_to_coarser_levels(pieces: DataFrame, index: PolygonIndex) -> DataFrame:
    """Emit each piece for its own cell and for the enclosing cell on every coarser level."""
    shift = f"(level - own_level) * {LEVEL_FACTOR.bit_length() - 1}"
    return (
        index.on_every_level(pieces.withColumnRenamed("level", "own_level"))
        .filter("level >= own_level")
        .withColumns(
            {axis: F.expr(f"shiftright({axis}, {shift})") for axis in CELL_KEYS[1:]}
        )
    )


def _find_intersecting_pairs(
    left: DataFrame, right: DataFrame, join_keys: list[str], index: PolygonIndex
) -> DataFrame:
    """Return the pairs of distinct components that have intersecting pieces with the same join keys.

    Two polygons intersect if any of their edges do. Otherwise each ring lies entirely inside or outside
    the other polygon, so testing one vertex per ring is enough.
    """
    candidate_pairs = skew_join(
        left.selectExpr(*join_keys, "own_level", "component AS a", "piece AS p"),
        right.selectExpr(*join_keys, "component AS b", "piece AS q"),
        join_keys,
        f"(a < b OR a > b AND own_level < level) AND {_bboxes_intersect_sql(_box('p'), _box('q'))}",
        left_copies=len(index.levels),
        crowded=index.crowded,
    )
    is_nested = f"{_has_ring_inside_sql('p', 'q')} OR {_has_ring_inside_sql('q', 'p')}"
    edges_intersect = (
        _bboxes_intersect_sql(_edge_bbox_sql("u"), _edge_bbox_sql("v")),
        _straddles_sql("u", "v"),
        _straddles_sql("v", "u"),
    )
    return (
        candidate_pairs.selectExpr("a", "b", "p.edges", "q", f"{is_nested} AS nested")
        .selectExpr("*", "explode_outer(if(nested, NULL, edges)) AS u")
        .filter(f"nested OR {_bboxes_intersect_sql(_edge_bbox_sql('u'), _box('q'))}")
        .selectExpr("*", "explode_outer(if(nested, NULL, q.edges)) AS v")
        .filter(f"nested OR {' AND '.join(edges_intersect)}")
        .select("a", "b")
        .distinct()
    )


def _find_links_within_buckets(
    pieces: DataFrame, bucket_counts: DataFrame, index: PolygonIndex
) -> DataFrame:
    """Find links at linear cost by hashing the pieces of dense cells into small buckets."""
    bucketed = materialise(
        lookup_join(pieces, bucket_counts, CELL_KEYS).selectExpr(
            "*",
            "level AS own_level",
            "pmod(xxhash64(component, cell_x, cell_y), lanes) AS lane",
        )
    )
    return _find_intersecting_pairs(bucketed, bucketed, [*CELL_KEYS, "lane"], index)


def _find_links_between_components(pieces: DataFrame, index: PolygonIndex) -> DataFrame:
    """Find all remaining links, skipping comparisons within each cell's largest component."""
    largest_components = materialise(
        pieces.groupBy(*CELL_KEYS, "component")
        .count()
        .groupBy(*CELL_KEYS)
        .agg(F.expr("max_by(component, struct(count, component)) AS largest"))
    )
    left = lookup_join(
        _replicate_to_coarser_levels(pieces, index), largest_components, CELL_KEYS
    )
    right = lookup_join(pieces, largest_components, CELL_KEYS).selectExpr(
        "*", "explode(array(false, true)) AS in_largest"
    )
    return _find_intersecting_pairs(
        left.selectExpr("*", "component = largest AS in_largest"),
        right.filter("NOT (in_largest AND component = largest)"),
        [*CELL_KEYS, "in_largest"],
        index,
    )


def touching_components(
    index: PolygonIndex, id_col: str, pieces_per_lane: int = 32
) -> DataFrame:
    """Return ``node`` (the integer ``id_col``) and ``component`` for each feature that intersects another.

    All pairs of pieces are compared only in sparse cells. In dense cells, a first pass within small
    hash buckets (the ``lane`` column) merges most pieces into one component, whose members then
    do not need to be compared with each other.
    """
    pieces = index.pieces.selectExpr(*CELL_KEYS, "piece", f"{id_col} AS node")
    singletons = pieces.withColumnRenamed("node", "component")
    if not index.crowded:
        return connected_components(
            _find_intersecting_pairs(
                _replicate_to_coarser_levels(singletons, index),
                singletons,
                CELL_KEYS,
                index,
            )
        )

    # Use two different bucket counts so that the buckets of one assignment connect those of the other.
    bucket_counts = pieces.groupBy(CELL_KEYS).agg(
        F.expr(f"ceil(count(*) / {pieces_per_lane}) AS lanes")
    )
    dense_bucket_counts = materialise(
        bucket_counts.filter("lanes > 4").selectExpr(
            *CELL_KEYS, "explode(array(lanes, lanes + 1)) AS lanes"
        )
    )
    partial_components = connected_components(
        _find_links_within_buckets(singletons, dense_bucket_counts, index)
    )
    labelled_pieces = materialise(with_component(pieces, "node", partial_components))
    return connected_components(
        _find_links_between_components(labelled_pieces, index).union(partial_components)
    )
