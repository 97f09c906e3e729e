"""Build the outlines of dissolved polygons, for connected regions of any size.

The coverage is traced independently in each cell. Parts that share a section of a cell boundary belong to
the same outline, and the shared sections cancel out. The remaining segments are linked into chains within
each batch, and the chains are ordered within their rings by pointer jumping. No task holds a whole region.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from highground.functions.geometry import EDGES, VERTEX
from highground.kernels import rings
from highground.operators.components import connected_components, with_component
from highground.operators.coverage import CELL_KEYS, PolygonCoverage
from highground.operators.joins import lookup_join
from highground.runtime import (
    apply_arrow_udf,
    materialise,
    materialise_with_metrics,
    release,
    ship_package,
)

# Vertices are partitioned by square tiles with this side length in metres.
_TILE_SIZE = 8192

_CHAIN_SCHEMA = f"id bigint, next bigint, head struct<x:double,y:double,angle:double,id:bigint>, vertices array<{VERTEX}>"


def _extract_part_segments(coverage: PolygonCoverage, by: list[str]) -> DataFrame:
    """Return the directed boundary segments of each ``part``, a connected area within one cell."""
    traced = F.posexplode(
        apply_arrow_udf(rings.trace_parts, f"array<{EDGES}>", "edges")
    ).alias("number", "segments")
    return materialise(
        coverage.cells.select(*by, *CELL_KEYS, traced).selectExpr(
            *by,
            "width",
            f"xxhash64({', '.join([*by, *CELL_KEYS])}, number) AS part",
            "inline(segments)",
        )
    )


def _find_adjacent_parts(parts: DataFrame, by: list[str]) -> DataFrame:
    """Return the pairs of parts whose segments overlap on a cell boundary in opposite directions."""
    window = f"OVER (PARTITION BY {', '.join(by)}, upright, line ORDER BY low, forward ROWS UNBOUNDED PRECEDING)"
    last_by_direction = [
        f"last(if({direction}, struct(high, a), NULL), true) {window}"
        for direction in ("NOT forward", "forward")
    ]
    return (
        parts.filter("x1 = x2 AND x1 % width = 0 OR y1 = y2 AND y1 % width = 0")
        .selectExpr(
            "*",
            "x1 = x2 AS upright",
            "if(x1 = x2, y1, x1) AS start",
            "if(x1 = x2, y2, x2) AS end",
        )
        .selectExpr(
            *by,
            "part AS a",
            "upright",
            "if(upright, x1, y1) AS line",
            "least(start, end) AS low",
            "greatest(start, end) AS high",
            "start < end AS forward",
        )
        .selectExpr(
            "a", "low", f"if(forward, {', '.join(last_by_direction)}) AS opposite"
        )
        .filter("opposite.high > low")
        .selectExpr("a", "opposite.a AS b")
    )


def _simplify_segments(segments: DataFrame) -> DataFrame:
    """Cancel opposing axis-aligned segments and merge collinear ones, except where a diagonal meets them."""
    window = "OVER (PARTITION BY outline, upright, line ORDER BY position)"
    sweep_events = """stack(4,
        false, y1, x1, int(y1 = y2), false, y2, x2, -int(y1 = y2),
        true, x1, y1, int(x1 = x2), true, x2, y2, -int(x1 = x2)) AS (upright, line, position, change)"""
    axis_aligned = (
        segments.selectExpr("*", sweep_events)
        .filter("change != 0 OR x1 != x2 AND y1 != y2")
        .groupBy("outline", "upright", "line", "position")
        .agg(F.expr("sum(change) AS change"), F.expr("any(change = 0) AS met"))
        .filter("change != 0 OR met")
        .selectExpr(
            "*", f"sum(change) {window} AS flow", f"lead(position) {window} AS next"
        )
        .selectExpr("*", "explode(array_repeat(flow > 0, int(abs(flow)))) AS forward")
        .selectExpr(
            "*", "if(forward, position, next) AS a", "if(forward, next, position) AS b"
        )
        .selectExpr(
            "outline",
            "if(upright, line, a) AS x1",
            "if(upright, a, line) AS y1",
            "if(upright, line, b) AS x2",
            "if(upright, b, line) AS y2",
        )
    )
    return axis_aligned.union(
        segments.filter("x1 != x2 AND y1 != y2").select(axis_aligned.columns)
    )


def _link_segments(segments: DataFrame) -> DataFrame:
    """Return each segment's end vertex and ``id``, with the ID, angle and end vertex of the ``next`` segment.

    Where an outline touches itself, taking the sharpest right turn avoids self-touching rings.
    """

    def sorted_rays_sql(condition: str) -> str:
        ray = "struct(atan2(far_y - y, far_x - x) AS angle, id, far_x, far_y)"
        return f"sort_array(collect_list(if({condition}, {ray}, NULL)))"

    endpoints = "stack(2, true, x1, y1, x2, y2, false, x2, y2, x1, y1) AS (leaves, x, y, far_x, far_y)"
    vertex_keys = ["sheet", "outline", "x", "y"]
    return (
        segments.selectExpr("outline", "id", endpoints)
        .selectExpr(
            "*",
            f"xxhash64(outline, floor(x / {_TILE_SIZE}), floor(y / {_TILE_SIZE})) AS sheet",
        )
        .repartition("sheet")
        .groupBy(vertex_keys)
        .agg(
            F.expr(f"{sorted_rays_sql('leaves')} AS exits"),
            F.expr(f"{sorted_rays_sql('NOT leaves')} AS entries"),
        )
        .selectExpr("*", "posexplode(entries.id) AS (turn, id)")
        .selectExpr(
            "*",
            "exits[(turn + int(exits[0].angle < entries[0].angle)) % size(exits)] AS exit",
        )
        .sortWithinPartitions(vertex_keys)
        .selectExpr(
            "outline",
            "x",
            "y",
            "exit.angle",
            "id",
            "exit.id AS next",
            "exit.far_x",
            "exit.far_y",
        )
    )


def _assign_ring_positions(chains: DataFrame) -> DataFrame:
    """Assign each chain a ``ring``, identified by its minimum vertex, and a ``position`` relative to that vertex.

    Each open chain tracks the minimum ``head`` over a range of its predecessors. Every pass doubles that
    range (pointer jumping), until the minimums converge.
    """
    closed_chains = chains.filter("id = next")
    open_chains = chains.filter("id != next")
    state, metrics = materialise_with_metrics(
        open_chains.selectExpr(
            "id",
            "next",
            "head AS ring",
            "size(vertices) - 1L AS span",
            "size(vertices) - 1L AS since",
        ),
        unsure="count(*)",
    )
    while metrics["unsure"]:
        predecessors = state.selectExpr(
            "next AS id", "struct(id, ring, span, since) AS before"
        )
        next_state = state.join(predecessors, "id").selectExpr(
            "before.id",
            "next",
            "least(ring, before.ring) AS ring",
            "span + before.span AS span",
            "if(before.ring < ring, span + before.since, since) AS since",
            "ring != before.ring AS unsure",
        )
        next_state, metrics = materialise_with_metrics(
            next_state, unsure="count_if(unsure)"
        )
        release(state)
        state = next_state
    joined = open_chains.join(state.drop("id"), "next")
    return closed_chains.selectExpr(
        "outline", "head AS ring", "0L AS position", "vertices"
    ).union(
        joined.selectExpr("outline", "ring", "since - size(vertices) + 1", "vertices")
    )


def _chunk_rings(positioned_chains: DataFrame, chunk_size: int) -> DataFrame:
    """Split each ring's ``vertices`` into numbered chunks of at most ``chunk_size`` edges."""
    start = f"greatest(chunk_no * {chunk_size} - position, 0)"
    end = f"(chunk_no + 1) * {chunk_size} - position"
    chunk_numbers = f"sequence(position DIV {chunk_size}, (position + size(vertices) - 2) DIV {chunk_size})"
    merged_vertices = "flatten(transform(stretches.vertices, (v, i) -> if(i = 0, v, slice(v, 2, size(v)))))"
    return (
        positioned_chains.selectExpr("*", f"explode({chunk_numbers}) AS chunk_no")
        .withColumn(
            "vertices",
            F.expr(f"slice(vertices, int({start} + 1), int({end} - {start} + 1))"),
        )
        .groupBy("outline", "ring", "chunk_no")
        .agg(
            F.expr("sort_array(collect_list(struct(position, vertices))) AS stretches")
        )
        .selectExpr("outline", "ring", "chunk_no", f"{merged_vertices} AS vertices")
    )


def build_outlines(
    coverage: PolygonCoverage, by: Sequence[str], edges_per_row: int = 100_000
) -> DataFrame:
    """Return the connected regions of each group, each with an ``outline_id`` and its total ``area``.

    A region whose edges fit in one row is returned as a Polygon. Larger regions are returned as LineStrings:
    each ring (``ring_id``, 0 for the shell) is split into chunks numbered from 1, each starting where the
    previous one ends. The IDs, rings and vertices do not depend on ``edges_per_row``.
    """
    by = list(by)
    parts = _extract_part_segments(coverage, by)
    segments = with_component(
        parts, "part", connected_components(_find_adjacent_parts(parts, by))
    )
    segments = segments.withColumn(
        "outline", F.struct(*by, F.col("component").alias("outline_id"))
    )
    segments = materialise(
        _simplify_segments(segments).withColumn("id", F.monotonically_increasing_id())
    )
    ship_package(segments.sparkSession)
    schema = (
        f"outline {segments.schema['outline'].dataType.simpleString()}, {_CHAIN_SCHEMA}"
    )
    chains = materialise(
        _link_segments(segments).mapInArrow(
            lambda batches: map(rings.chains, batches), schema
        )
    )
    release(parts, segments)

    shoelace_terms = "transform(vertices, (v, i) -> if(i = 0, 0, (v.x + vertices[i - 1].x) * (v.y - vertices[i - 1].y)))"
    outline_stats = chains.groupBy("outline").agg(
        F.expr(f"sum(size(vertices) - 1) <= {edges_per_row} AS whole"),
        F.expr(f"sum(aggregate({shoelace_terms}, 0D, (a, b) -> a + b)) / 2 AS area"),
        F.expr("min(head) AS shell"),
    )
    ring_id = "if(whole, NULL, if(ring = shell, 0, xxhash64(ring.x, ring.y, ring.angle))) AS ring_id"
    return (
        lookup_join(
            materialise(_chunk_rings(_assign_ring_positions(chains), edges_per_row)),
            materialise(outline_stats),
            ["outline"],
        )
        .groupBy("outline", F.expr(ring_id), "chunk_no", "area")
        .agg(
            F.expr(
                "array(sort_array(collect_list(struct(ring, vertices))).vertices) AS geometry"
            )
        )
        .selectExpr(
            "outline.*",
            "ring_id",
            "chunk_no + 1 AS chunk_no",
            "area",
            "nvl2(ring_id, 'LineString', 'Polygon') AS geometry_type",
            "geometry",
        )
    )
