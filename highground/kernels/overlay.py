"""Compute the union or intersection of a few polygon pieces within one grid cell.

The cell is decomposed into horizontal slabs in which no edges cross. In a west-to-east sweep of a
slab, each edge enters or exits its piece. The result's outline lies where the number of overlapping
pieces reaches or falls below the requested depth.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from highground.kernels.arrays import (
    expand_counts,
    fields,
    make_list_array,
    parent_indices,
    run_start_indices,
    run_start_mask,
    struct,
    flatten_list_array,
)

# Edges closer than this fraction of the cell width are treated as coincident.
_TOLERANCE = 4e-11

# The cell is added as a piece whose weight exceeds all others combined, which clips the result to it.
_CELL_WEIGHT = 1 << 20

_EDGES_PER_CHUNK = 10_000


class _Edges(NamedTuple):
    """Upward-directed edges, with coordinates relative to the cell origin in units of cell width."""

    cell: np.ndarray
    piece: np.ndarray
    weight: np.ndarray
    x1: np.ndarray
    y1: np.ndarray
    slope: np.ndarray
    y2: np.ndarray

    def x_at(self, edge: np.ndarray, y: np.ndarray) -> np.ndarray:
        return self.x1[edge] + self.slope[edge] * (y - self.y1[edge])


def _collect_edges(
    pieces: pa.Array, west: np.ndarray, south: np.ndarray, size: np.ndarray
) -> _Edges:
    """Collect the pieces' edges, their steps as vertical edges west of the cell, and the cell's two sides."""
    piece_counts, flat_pieces = flatten_list_array(pieces)
    piece_to_cell = parent_indices(piece_counts)

    edge_counts, edges = flatten_list_array(flat_pieces.field("edges"))
    x1, y1, x2, y2 = fields(edges)
    piece, x1, y1, x2, y2 = (
        v[y1 != y2] for v in (parent_indices(edge_counts), x1, y1, x2, y2)
    )
    cell = piece_to_cell[piece]
    slope = (x2 - x1) / (y2 - y1)
    y_min = np.minimum(y1, y2) - south[cell]
    y_max = np.maximum(y1, y2) - south[cell]
    # Clip edges that start below the cell to its bottom boundary, so they are rounded only once.
    x_bottom = np.where(y1 < y2, x1, x2) - west[cell] - slope * np.minimum(y_min, 0)
    piece_edges = (
        cell,
        piece,
        1,
        x_bottom / size[cell],
        np.maximum(y_min, 0) / size[cell],
        slope,
        y_max / size[cell],
    )

    step_counts, steps = flatten_list_array(flat_pieces.field("steps"))
    piece = parent_indices(step_counts)
    cell = piece_to_cell[piece]
    step_edges = (
        cell,
        piece,
        1,
        -1.0,
        0.0,
        0.0,
        (steps.to_numpy() - south[cell]) / size[cell],
    )

    cell, side = expand_counts(np.full(len(pieces), 2))
    cell_edges = (cell, len(flat_pieces) + cell, _CELL_WEIGHT, side, 0.0, 0.0, 1.0)

    edge_groups = (
        np.broadcast_arrays(*group) for group in (piece_edges, step_edges, cell_edges)
    )
    return _Edges(*map(np.concatenate, zip(*edge_groups, strict=True)))


def _split_spans(
    group: np.ndarray,
    edge: np.ndarray,
    y_min: np.ndarray,
    y_max: np.ndarray,
    split_points: np.ndarray,
) -> tuple[np.ndarray, ...]:
    """Split edge spans at every endpoint and split point (``group + 1j * height``) in their group."""
    events = np.concatenate([group + 1j * y_min, group + 1j * y_max, split_points])
    slab_bounds, inverse = np.unique(events, return_inverse=True)
    start, end = inverse[: 2 * len(edge)].reshape(2, -1)
    span, position = expand_counts(end - start)
    slab = start[span] + position
    return slab, edge[span], slab_bounds.imag[slab], slab_bounds.imag[slab + 1]


def _classify_boundary_sides(
    slab: np.ndarray,
    piece: np.ndarray,
    weight: np.ndarray,
    is_coincident: np.ndarray,
    depth: int,
) -> np.ndarray:
    """Label spans sorted west to east: 1 on entering the result, -1 on exiting it, otherwise 0."""
    piece_order = np.argsort(piece, kind="stable")
    crossing_index = np.empty(len(slab), np.int64)
    crossing_index[piece_order] = np.arange(len(slab)) - run_start_indices(
        piece[piece_order], slab[piece_order]
    )
    delta = np.where(crossing_index % 2, -weight, weight)
    running_total = np.cumsum(delta)
    is_inside = (
        running_total - (running_total - delta)[run_start_indices(slab)]
        >= _CELL_WEIGHT + depth
    )
    side = np.zeros(len(slab), np.int64)
    side[~is_coincident] = np.diff(
        is_inside[~is_coincident].astype(np.int64), prepend=0
    )
    return side


def _find_outline_spans(edges: _Edges, depth: int) -> list[np.ndarray]:
    """Return the edge index, side, minimum y and maximum y of every span on the result's outline."""
    y_min, y_max = np.clip(edges.y1, 0, 1), np.clip(edges.y2, 0, 1)
    edge = np.flatnonzero(y_min < y_max)
    pending = (edges.cell[edge], edge, y_min[edge], y_max[edge])
    split_points = np.empty(0)
    outline_spans = []
    while len(pending[0]):
        slab, edge, y_min, y_max = _split_spans(*pending, split_points)
        x_bottom, x_top = edges.x_at(edge, y_min), edges.x_at(edge, y_max)
        order = np.lexsort((x_bottom + x_top, slab))
        slab, edge, y_min, y_max, x_bottom, x_top = (
            v[order] for v in (slab, edge, y_min, y_max, x_bottom, x_top)
        )

        # Adjacent spans that are out of order at either end intersect, so split their slab there.
        same_slab = np.diff(slab) == 0
        dx_bottom = np.diff(x_bottom)
        dx_top = np.diff(x_top)
        idx = np.flatnonzero(same_slab & (np.minimum(dx_bottom, dx_top) < -_TOLERANCE))
        crossing_y = y_min[idx] + (y_max[idx] - y_min[idx]) * dx_bottom[idx] / (
            dx_bottom[idx] - dx_top[idx]
        )
        split_points = (slab[idx] + 1j * crossing_y)[
            (y_min[idx] < crossing_y) & (crossing_y < y_max[idx])
        ]
        needs_split = np.isin(slab, split_points.real.astype(np.int64))
        pending = tuple(v[needs_split] for v in (slab, edge, y_min, y_max))

        is_coincident = np.append(
            same_slab & (np.abs(dx_bottom) + np.abs(dx_top) < _TOLERANCE), False
        )
        side = _classify_boundary_sides(
            slab, edges.piece[edge], edges.weight[edge], is_coincident, depth
        )
        outline_spans.append(
            [v[~needs_split & (side != 0)] for v in (edge, side, y_min, y_max)]
        )
    return [np.concatenate(parts) for parts in zip(*outline_spans, strict=True)]


def _overlay_chunk(
    pieces: pa.Array, west: np.ndarray, south: np.ndarray, size: np.ndarray, depth: int
) -> pa.Array:
    edges = _collect_edges(pieces, west, south, size)
    spans = _find_outline_spans(edges, depth)
    edge, side, y_min, y_max = spans
    edge, side, y_min, y_max = (
        v[np.lexsort((y_min, edge, edges.cell[edge]))] for v in spans
    )

    # Merge consecutive spans of each edge, and orient it so that the interior is on its left.
    is_start = run_start_mask(edge, side) | (y_min != np.roll(y_max, 1))
    edge, side, y_min, y_max = (
        edge[is_start],
        side[is_start],
        y_min[is_start],
        y_max[np.roll(is_start, -1)],
    )
    y1 = np.where(side > 0, y_max, y_min)
    y2 = np.where(side > 0, y_min, y_max)
    cell = edges.cell[edge]
    outline = struct(
        x1=edges.x_at(edge, y1) * size[cell] + west[cell],
        y1=y1 * size[cell] + south[cell],
        x2=edges.x_at(edge, y2) * size[cell] + west[cell],
        y2=y2 * size[cell] + south[cell],
    )
    return make_list_array(np.bincount(cell, minlength=len(pieces)), outline)


def overlay(
    pieces: pa.Array, width: pa.Array, cell_x: pa.Array, cell_y: pa.Array, depth: int
) -> pa.Array:
    """Return each row's non-horizontal outline edges for the area covered by at least ``depth`` pieces."""
    size = width.to_numpy()
    west = cell_x.to_numpy() * size
    south = cell_y.to_numpy() * size
    piece_counts, flat_pieces = flatten_list_array(pieces)
    row_costs = np.bincount(
        parent_indices(piece_counts),
        flatten_list_array(flat_pieces.field("edges"))[0] + 1,
        len(pieces),
    )
    chunk_starts = np.flatnonzero(
        run_start_mask(np.cumsum(row_costs) // _EDGES_PER_CHUNK)
    )
    chunks = map(slice, chunk_starts, [*chunk_starts[1:], len(pieces)])
    return pa.concat_arrays(
        [
            _overlay_chunk(pieces[rows], west[rows], south[rows], size[rows], depth)
            for rows in chunks
        ]
    )
