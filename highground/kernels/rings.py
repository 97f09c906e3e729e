"""Repair, reprojection and assembly of polygon rings."""

from __future__ import annotations

from collections import defaultdict
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from highground.config import NATIONAL_GRID, WGS84
from highground.kernels import forest, geodesy, wkb
from highground.kernels.arrays import (
    Shapes,
    expand_counts,
    fields,
    make_list_array,
    parent_indices,
    run_start_mask,
    start_offsets,
    struct,
    flatten_list_array,
)

# Maximum distance that float64 rounding can move a vertex off a line, relative to its coordinates.
_ROUNDING_TOLERANCE = 2 * np.finfo(float).eps

# Outline vertices are snapped to 1 / _SNAP_SCALE of a metre, so that touching endpoints compare equal.
_SNAP_SCALE = 2**16


def _drop_repeated_vertices(shapes: Shapes) -> Shapes:
    """Remove consecutive duplicate vertices, including the closing vertex of each ring."""
    next_vertex = shapes.next_vertex()
    is_distinct = (shapes.x != shapes.x[next_vertex]) | (
        shapes.y != shapes.y[next_vertex]
    )
    return shapes.keep_vertices(is_distinct)


def _non_degenerate_mask(shapes: Shapes) -> np.ndarray:
    """Return a mask of rings with a vertex that is not collinear with their first and farthest vertices."""
    ring = parent_indices(shapes.vertices)
    ring_count = len(shapes.vertices)
    dx, dy = shapes.ring_offsets()
    distance = np.abs(dx) + np.abs(dy)
    max_distance = np.zeros(ring_count)
    farthest = np.zeros(ring_count, np.int64)
    np.fmax.at(max_distance, ring, distance)
    max_indices = np.flatnonzero(distance == max_distance[ring])
    farthest[ring[max_indices]] = max_indices
    cross = dx * dy[farthest[ring]] - dy * dx[farthest[ring]]
    tolerance = (
        _ROUNDING_TOLERANCE
        * (np.abs(shapes.x) + np.abs(shapes.y) + distance)
        * max_distance[ring]
    )
    return np.bincount(ring[np.abs(cross) > tolerance], minlength=ring_count) > 0


def _project_to_grid(shapes: Shapes, epsg: np.ndarray) -> Shapes:
    is_wgs84 = np.repeat(epsg[shapes.shape_of_ring()] == WGS84, shapes.vertices)
    x, y = shapes.x.copy(), shapes.y.copy()
    x[is_wgs84], y[is_wgs84] = geodesy.to_grid(x[is_wgs84], y[is_wgs84])
    return shapes._replace(x=x, y=y)


def _close_and_orient_rings(shapes: Shapes) -> Shapes:
    """Close open rings, orienting shells anticlockwise and holes clockwise."""
    expected_sign = np.where(expand_counts(shapes.rings)[1] == 0, 1, -1)
    direction = np.where(shapes.signed_areas() * expected_sign < 0, -1, 1)
    ring, position = expand_counts(shapes.vertices + 1)
    source = (
        start_offsets(shapes.vertices)[ring]
        + (direction[ring] * position) % shapes.vertices[ring]
    )
    return shapes._replace(
        vertices=shapes.vertices + 1, x=shapes.x[source], y=shapes.y[source]
    )


def _repair(raw: Shapes, epsg: pa.Array) -> tuple[Shapes, np.ndarray]:
    """Return the repaired shapes and a mask of the input rings that were retained."""
    epsg_codes = epsg.to_numpy(zero_copy_only=False)
    shapes = _drop_repeated_vertices(raw)
    has_supported_crs = np.isin(epsg_codes, (NATIONAL_GRID, WGS84))[raw.shape_of_ring()]
    with np.errstate(invalid="ignore", over="ignore"):
        is_valid = has_supported_crs & raw.finite_rings() & _non_degenerate_mask(shapes)
    keep_mask = is_valid & is_valid[np.repeat(start_offsets(raw.rings), raw.rings)]
    return (
        _close_and_orient_rings(
            _project_to_grid(shapes.keep_rings(keep_mask), epsg_codes)
        ),
        keep_mask,
    )


def repair(geometry: pa.Array, epsg: pa.Array) -> pa.Array:
    return _repair(Shapes.from_arrow(geometry), epsg)[0].to_arrow()


def repair_wkb(blobs: pa.Array, epsg: pa.Array) -> pa.Array:
    return repair(wkb.decode_polygons(blobs).field("geometry"), epsg)


def repair_report(geometry: pa.Array, epsg: pa.Array) -> pa.Array:
    raw = Shapes.from_arrow(geometry)
    repaired, keep_mask = _repair(raw, epsg)
    polygon, ring_position = expand_counts(raw.rings)
    rings = struct(
        polygon_no=expand_counts(raw.polygons)[1][polygon][keep_mask] + 1,
        ring_no=ring_position[keep_mask] + 1,
        vertices_in=raw.vertices[keep_mask],
        vertices_out=repaired.vertices,
        signed_area=repaired.signed_areas(),
    )
    return make_list_array(
        np.bincount(raw.shape_of_ring()[keep_mask], minlength=len(geometry)), rings
    )


def to_grid(geometry: pa.Array, epsg: pa.Array) -> pa.Array:
    return _project_to_grid(
        Shapes.from_arrow(geometry), epsg.to_numpy(zero_copy_only=False)
    ).to_arrow()


def to_degrees(geometry: pa.Array) -> pa.Array:
    shapes = Shapes.from_arrow(geometry)
    lon, lat = geodesy.to_degrees(shapes.x, shapes.y)
    return shapes._replace(x=lon, y=lat).to_arrow()


def _contains_hole(shell: np.ndarray, hole: np.ndarray) -> bool:
    """Test whether ``shell`` contains the first vertex or edge midpoint of ``hole`` not on its boundary."""
    (x1, y1), (x2, y2) = shell.T, np.roll(shell, -1, axis=0).T
    for x, y in np.concatenate([hole, (hole[1:] + hole[:-1]) / 2]):
        orientation = (x2 - x1) * (y - y1) - (y2 - y1) * (x - x1)
        if not np.any(
            (orientation == 0) & ((x - x1) * (x - x2) + (y - y1) * (y - y2) <= 0)
        ):
            crossings = ((y1 > y) != (y2 > y)) & ((orientation > 0) == (y2 > y1))
            return bool(np.count_nonzero(crossings) % 2)
    return len(hole) > 0


def attach_holes(rings: list[np.ndarray], areas: np.ndarray) -> list[list[np.ndarray]]:
    """Assemble rings into polygons. Rings with positive area are shells, and every other ring becomes
    a hole of the smallest shell that contains it, or is dropped if there is none."""
    polygons = {index: [rings[index]] for index in np.flatnonzero(areas > 0)}
    holes = [rings[index] for index in np.flatnonzero(areas <= 0) if len(rings[index])]
    if polygons and holes:
        shells = np.array(sorted(polygons, key=lambda index: areas[index]))
        bbox_min = np.array([rings[shell].min(axis=0) for shell in shells])
        bbox_max = np.array([rings[shell].max(axis=0) for shell in shells])
        for hole in holes:
            candidates = shells[
                np.all((bbox_min <= hole[0]) & (hole[0] <= bbox_max), axis=1)
            ]
            parent_shell = next(
                (shell for shell in candidates if _contains_hole(rings[shell], hole)),
                None,
            )
            if parent_shell is not None:
                polygons[parent_shell].append(hole)
    return list(polygons.values())


def _trace_loops(origins: list[complex], targets: list[complex]) -> list[list[complex]]:
    """Chain directed segments into simple loops. Each vertex must have equal in-degree and out-degree.

    Taking the sharpest left turn separates shapes that touch only at a corner.
    """
    adjacency = defaultdict(list)
    for origin, target in zip(origins, targets, strict=True):
        adjacency[origin].append(target)
    loops = []
    for start in adjacency:
        path, visited, heading = [start], {start: 0}, 1
        while successors := adjacency[path[-1]]:
            current = path[-1]
            leftmost = (
                np.argmax(np.angle((np.array(successors) - current) / heading))
                if successors[1:]
                else 0
            )
            next_vertex = successors.pop(leftmost)
            heading = next_vertex - current
            if next_vertex in visited:
                loops.append(path[visited[next_vertex] :])
                while path[-1] != next_vertex:
                    del visited[path.pop()]
            else:
                visited[next_vertex] = len(path)
                path.append(next_vertex)
    return loops


def _merge_collinear_segments(events: np.ndarray) -> np.ndarray:
    """Build segments (row, line, start, end) from sweep events (row, line, position, delta)."""
    events = events[:, np.lexsort(events[2::-1])]
    run_starts = np.flatnonzero(run_start_mask(*events[:3]))
    row, line, position = events[:3, run_starts]
    net_count = np.cumsum(np.add.reduceat(events[3], run_starts)).astype(np.int64)
    lower = parent_indices(np.abs(net_count))
    return np.array(
        [
            row[lower],
            line[lower],
            position[lower + (net_count[lower] < 0)],
            position[lower + (net_count[lower] > 0)],
        ]
    )


def _close_outline(edges: pa.Array) -> np.ndarray:
    """Return the row and endpoints of the snapped edges and of the horizontal segments that connect them.

    Horizontal and vertical segments are split at every vertex on them, so shapes touching there stay separate.
    """
    edge_counts, flat_edges = flatten_list_array(edges)
    segments = np.vstack(
        [
            parent_indices(edge_counts),
            np.rint(np.array(fields(flat_edges)) * _SNAP_SCALE) / _SNAP_SCALE + 0.0,
        ]
    )
    row, x1, y1, x2, y2 = segments = segments[:, segments[2] != segments[4]]
    ones = np.ones_like(row)
    is_vertical = 1.0 * (x1 == x2)
    horizontal = _merge_collinear_segments(
        np.hstack([[row, y2, x2, ones], [row, y1, x1, -ones]])
    )
    vertical = _merge_collinear_segments(
        np.hstack([[row, x1, y1, is_vertical], [row, x2, y2, -is_vertical]])
    )
    segments = np.hstack(
        [segments[:, x1 != x2], horizontal[[0, 2, 1, 3, 1]], vertical[[0, 1, 2, 1, 3]]]
    )
    return segments[:, np.lexsort(segments[::-1])]


def trace_parts(edges: pa.Array) -> pa.Array:
    """Return the directed boundary segments of each connected part enclosed by a row's non-horizontal edges."""
    row, x1, y1, x2, y2 = _close_outline(edges)
    origins = (x1 + 1j * y1).tolist()
    targets = (x2 + 1j * y2).tolist()
    shapes = []
    for start, end in pairwise(np.searchsorted(row, np.arange(len(edges) + 1))):
        loops = _trace_loops(origins[start:end], targets[start:end])
        rings = [np.array(loop).view(float).reshape(-1, 2) for loop in loops]
        areas = Shapes.from_lists([[rings]]).signed_areas()
        non_degenerate = np.flatnonzero(areas)
        shapes.append(
            attach_holes(
                [rings[index] for index in non_degenerate], areas[non_degenerate]
            )
        )
    parts = Shapes.from_lists(shapes)
    next_vertex = parts.next_vertex()
    segment_counts = np.bincount(parent_indices(parts.rings), parts.vertices).astype(
        np.int64
    )
    segments = struct(
        x1=parts.x, y1=parts.y, x2=parts.x[next_vertex], y2=parts.y[next_vertex]
    )
    return make_list_array(parts.polygons, make_list_array(segment_counts, segments))


def chains(corners: pa.RecordBatch) -> pa.RecordBatch:
    """Link corners into chains by matching the ``next`` segment of one to the ``id`` of another.

    A new chain also starts at the first corner in sort order of each connected component, so a
    ring's minimum corner is always the head of a chain.
    """
    sort_keys = ["x", "y", "angle", "id"]
    corners = corners.sort_by([(name, "ascending") for name in sort_keys])
    x, y, ids, next_ids, far_x, far_y = (
        corners[n].to_numpy() for n in ("x", "y", "id", "next", "far_x", "far_y")
    )
    indices = np.arange(len(ids))
    predecessor = pc.coalesce(
        pc.index_in(ids, pa.array(next_ids)).cast(pa.int64()), indices
    ).to_numpy()
    head = np.where(
        forest.find_component_roots(indices, predecessor)[1] == indices,
        indices,
        predecessor,
    )
    depth = (head != indices).astype(np.int64)
    while not np.array_equal(head, head[head]):
        depth, head = depth + depth[head], head[head]
    order = np.lexsort((depth, head))
    heads, lengths = np.unique(head, return_counts=True)
    ends = np.cumsum(lengths)
    tails = order[ends - 1]
    vertices = struct(
        x=np.insert(x[order], ends, far_x[tails]),
        y=np.insert(y[order], ends, far_y[tails]),
    )
    return pa.record_batch(
        {
            "outline": corners["outline"].take(heads),
            "id": ids[heads],
            "next": next_ids[tails],
            "head": corners.select(sort_keys).take(heads).to_struct_array(),
            "vertices": make_list_array(lengths + 1, vertices),
        }
    )
