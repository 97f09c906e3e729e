"""Point-in-polygon joins implemented as equi-joins on grid cells.

Polygons are split into one piece per cell, each storing only the nearby edges, so the cost of testing
a point does not depend on the polygon's total vertex count. Large, simple polygons are assigned to a
coarser grid level, which keeps the number of pieces proportional to the input size.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, replace
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from highground.functions.geometry import EDGES, VERTEX
from highground.kernels import pieces as piece_kernel
from highground.kernels.arrays import iter_chunked
from highground.operators.joins import skew_join, lookup_join
from highground.runtime import (
    apply_arrow_iter_udf,
    materialise,
    materialise_with_metrics,
    prepare_workers,
)

CELL_KEYS = ["level", "cell_x", "cell_y"]

# A power of two, so that dividing a coordinate by it is exact.
CELL_SIZE_METRES = 256.0

# A top-k sketch estimates the largest cell count without an extra pass. Up to this many pieces, its error is below 60.
_SKETCHED_PIECES = 250_000
_PIECES_IN_A_CROWD = 400
_MAX_CELL_COUNT_SQL = f"get(approx_top_k(xxhash64({', '.join(CELL_KEYS)}), 1), 0).count"

_BATCH_GROWTH_FACTOR = 16

_BBOX_FIELDS = "min_x:double,min_y:double,max_x:double,max_y:double"
_PIECE_TYPE = (
    f"struct<{_BBOX_FIELDS},edges:{EDGES},steps:array<double>,anchors:array<{VERTEX}>>"
)
_CELL_PIECES_TYPE = (
    f"array<struct<level:int,cell_x:bigint,cell_y:bigint,piece:{_PIECE_TYPE}>>"
)


@dataclass(frozen=True)
class PolygonIndex:
    """A materialised grid index with one row per polygon and cell: attributes, cell keys and ``piece``.

    ``crowded`` flags possible skew. It is false only if no cell has more than a few hundred pieces.
    """

    pieces: DataFrame
    levels: tuple[int, ...]
    cell_size: float
    crowded: bool

    @property
    def width(self) -> str:
        """SQL expression for the cell width at a row's ``level``."""
        cases = " ".join(
            f"WHEN {level} THEN {self.cell_size * piece_kernel.LEVEL_FACTOR**level}D"
            for level in self.levels
        )
        return f"(CASE level {cases} END)"

    def on_every_level(self, df: DataFrame) -> DataFrame:
        return df.selectExpr(
            "*", f"explode(array({', '.join(map(str, self.levels))})) AS level"
        )


def index_polygons(
    layer: DataFrame, cell_size: float = CELL_SIZE_METRES
) -> PolygonIndex:
    """Build a grid index by splitting a layer's ``geometry`` into per-cell pieces, keeping its other columns."""
    prepare_workers(layer.sparkSession)
    kernel = iter_chunked(piece_kernel.cut, most_items=piece_kernel.most_pieces)
    pieces_col = apply_arrow_iter_udf(
        kernel, _CELL_PIECES_TYPE, "geometry", cell_size=cell_size
    )
    # As a separate column, this UDF shares a Python worker with any upstream geometry repair. A non-outer
    # explode would make Spark evaluate both UDFs again to filter out empty arrays.
    exploded = layer.withColumn("geometry", pieces_col).selectExpr(
        "* EXCEPT (geometry)", "inline_outer(geometry)"
    )
    pieces, metrics = materialise_with_metrics(
        exploded.filter("level IS NOT NULL"),
        levels="collect_set(level)",
        size="count(*)",
        fullest=f"coalesce({_MAX_CELL_COUNT_SQL}, 0)",
    )
    if metrics["size"] <= _SKETCHED_PIECES:
        is_skewed = metrics["fullest"] > _PIECES_IN_A_CROWD
    else:
        is_skewed = (
            not pieces.groupBy(CELL_KEYS)
            .count()
            .filter(f"count > {_PIECES_IN_A_CROWD}")
            .isEmpty()
        )
    return PolygonIndex(
        pieces, tuple(sorted(metrics["levels"])) or (0,), cell_size, is_skewed
    )


def strictly_inside_sql(piece: str, x: str, y: str) -> str:
    """Return a SQL predicate that tests whether a point is strictly inside a piece, using the even-odd rule.

    For a point on an edge the crossing count is null, so the predicate is false.
    """
    cross_product = f"(e.x2 - e.x1) * ({y} - e.y1) - (e.y2 - e.y1) * ({x} - e.x1)"
    crossings = f"""aggregate(
        {piece}.edges,
        size(filter({piece}.steps, step -> step > {y})),
        (crossed, e) -> CASE
            WHEN {y} < e.y1 OR {y} > e.y2 THEN crossed
            WHEN {cross_product} < 0 THEN crossed + int({y} < e.y2)
            WHEN {cross_product} > 0 OR {x} < least(e.x1, e.x2) OR {x} > greatest(e.x1, e.x2) THEN crossed
        END)"""
    return f"""CASE
        WHEN {x} >= {piece}.min_x AND {x} < {piece}.max_x
         AND {y} >= {piece}.min_y AND {y} < {piece}.max_y THEN {crossings} % 2 <=> 1
        ELSE false END"""


def _assign_cells(points: DataFrame, index: PolygonIndex) -> DataFrame:
    return index.on_every_level(points).selectExpr(
        "*",
        f"floor(x / {index.width}) AS cell_x",
        f"floor(y / {index.width}) AS cell_y",
    )


def filter_candidate_points(points: DataFrame, index: PolygonIndex) -> DataFrame:
    """Return the distinct points that share a cell with a piece. The rest are not shuffled if the index is small."""
    return (
        lookup_join(
            _assign_cells(points, index),
            index.pieces.select(CELL_KEYS).distinct(),
            CELL_KEYS,
        )
        .drop(*CELL_KEYS)
        .distinct()
    )


def join_containing(points: DataFrame, index: PolygonIndex) -> DataFrame:
    """Inner join each point (``x``, ``y``) to the polygons that strictly contain it.

    A feature with overlapping polygons can therefore match the same point more than once.
    """
    return skew_join(
        _assign_cells(points, index),
        index.pieces,
        CELL_KEYS,
        strictly_inside_sql("piece", "x", "y"),
        left_copies=len(index.levels),
        crowded=index.crowded,
    ).drop(*CELL_KEYS, "piece")


def _distinct_locations(points: DataFrame) -> DataFrame:
    """Deduplicate coordinates so that coincident points are tested only once."""
    return points.select("x", "y").distinct()


def join_containing_polygons(points: DataFrame, index: PolygonIndex) -> DataFrame:
    """Left join points to the distinct attributes of the features that contain them."""
    return lookup_join(
        points,
        join_containing(_distinct_locations(points), index).distinct(),
        ["x", "y"],
        "left",
    )


def _split_into_batches(
    pieces: DataFrame, group_keys: list[str], first_wave: int
) -> tuple[DataFrame, list[DataFrame]]:
    """Return the keys of groups with over ``first_wave`` pieces, and those pieces in batches of increasing size."""
    num_buckets = F.expr(f"ceil(count(*) / {first_wave}) AS slots")
    hot_keys, metrics = materialise_with_metrics(
        pieces.groupBy(group_keys).agg(num_buckets).filter("slots > 1"),
        slots="max(slots)",
    )
    if not metrics["slots"]:
        return hot_keys.select(group_keys), []
    bucketed = lookup_join(pieces, hot_keys, group_keys).selectExpr(
        *group_keys, "piece", "pmod(xxhash64(piece), slots) AS slot"
    )
    bucketed, bounds = materialise(bucketed.distinct()), [0, 1]
    while bounds[-1] < metrics["slots"]:
        bounds.append(bounds[-1] * _BATCH_GROWTH_FACTOR)
    batches = [
        bucketed.filter(f"slot >= {low} AND slot < {high}").drop("slot")
        for low, high in pairwise(bounds)
    ]
    return hot_keys.select(group_keys), batches


def join_any_containing(
    points: DataFrame, index: PolygonIndex, first_wave: int = 64
) -> DataFrame:
    """Like :func:`join_containing`, but may return only one match among polygons with identical attributes.

    When a cell has many such polygons, they are tested in batches, and a point skips the remaining batches
    after its first match. This keeps the work per point roughly constant as the layer gets denser.
    """
    if not index.crowded:
        return join_containing(points, index)
    attribute_cols = [
        name for name in index.pieces.columns if name not in (*CELL_KEYS, "piece")
    ]
    pieces = index.pieces.withColumn("kind", F.struct(F.lit(0), *attribute_cols))
    group_keys = [*CELL_KEYS, "kind"]
    hot_keys, batches = _split_into_batches(pieces, group_keys, first_wave)
    unskewed_index = replace(
        index,
        pieces=pieces.join(hot_keys, group_keys, "anti").drop("kind"),
        crowded=False,
    )
    matches = join_containing(points, unskewed_index)
    unmatched = _assign_cells(points, index).join(hot_keys, CELL_KEYS)
    for batch in batches:
        unmatched = materialise(unmatched)
        batch_matches = skew_join(
            unmatched,
            batch,
            group_keys,
            strictly_inside_sql("piece", "x", "y"),
            crowded=True,
        )
        batch_matches = materialise(
            batch_matches.select(*points.columns, "kind").distinct()
        )
        matches = matches.unionByName(
            batch_matches.select(
                *points.columns, *(f"kind.{name}" for name in attribute_cols)
            )
        )
        unmatched = unmatched.join(batch_matches, batch_matches.columns, "anti")
    return matches


def aggregate_containing_polygons(
    points: DataFrame,
    index: PolygonIndex,
    aggregations: Mapping[str, Column],
    shared_attributes: bool = False,
) -> DataFrame:
    """Add aggregates over the polygons that contain each point, or nulls if there are none.

    The aggregations must be insensitive to duplicate attribute rows. Set ``shared_attributes``
    if the attributes are labels shared by many polygons rather than unique ids.
    """
    join_fn = join_any_containing if shared_attributes else join_containing
    aggregated = (
        join_fn(_distinct_locations(points), index)
        .groupBy("x", "y")
        .agg(*(aggregation.alias(name) for name, aggregation in aggregations.items()))
    )
    return lookup_join(points, aggregated, ["x", "y"], "left")
