"""Split polygons into per-cell grid pieces that can be tested without the rest of the polygon.

A piece stores the unclipped edges near its cell, so tests against them stay exact. All edges
further west are summarised in its ``steps``: a ray cast west from a point in the cell crosses them
an odd number of times if and only if an odd number of steps lie above the point. A cell deep in a
polygon's interior therefore has no edges and one step at infinity. The ``anchors`` are one vertex
per ring, each stored in the piece whose cell contains it.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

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

# Ratio between the cell widths of consecutive grid levels.
LEVEL_FACTOR = 16

# Each polygon is assigned the finest level at which its cell count fits within this budget.
_CELLS_PER_POLYGON, _CELLS_PER_EDGE = 256, 8


def _cell_budget(edge_counts: np.ndarray) -> np.ndarray:
    return _CELLS_PER_POLYGON + _CELLS_PER_EDGE * edge_counts


def _cell_ranges(bboxes: np.ndarray, size: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the first column and row of each bounding box, and the number of columns and rows it spans."""
    cells = np.floor(bboxes / size)
    return cells[:2], cells[2:] - cells[:2] + 1


def _choose_levels(
    bboxes: np.ndarray,
    edge_bboxes: np.ndarray,
    edge_counts: np.ndarray,
    cell_size: float,
) -> np.ndarray:
    level = np.zeros(len(edge_counts), np.int64)
    polygon = parent_indices(edge_counts)
    budget = _cell_budget(edge_counts)
    while True:
        size = cell_size * float(LEVEL_FACTOR) ** level
        cells_per_edge = _cell_ranges(edge_bboxes, size[polygon])[1].prod(axis=0)
        required_cells = _cell_ranges(bboxes, size)[1].prod(axis=0) + np.bincount(
            polygon, cells_per_edge
        )
        if not np.any(required_cells > budget):
            return level
        level += required_cells > budget


def _group_by_cell(cells: np.ndarray, keys: np.ndarray, values: pa.Array) -> pa.Array:
    """Group ``values`` by key into one list per entry of ``cells``, which must be sorted."""
    counts = np.bincount(np.searchsorted(cells, keys), minlength=len(cells))
    return make_list_array(counts, values.take(np.argsort(keys, kind="stable")))


def _drop_invalid_rings(geometry: pa.Array) -> Shapes:
    shapes = Shapes.from_arrow(geometry)
    return shapes.keep_rings(shapes.finite_rings() & (shapes.vertices > 0))


def most_pieces(geometry: pa.Array, cell_size: float) -> np.ndarray:
    """Return an upper bound on the pieces :func:`cut` produces per geometry, based on polygon bounding boxes."""
    shapes = _drop_invalid_rings(geometry)
    edge_counts = np.add.reduceat(shapes.vertices, start_offsets(shapes.rings))
    offsets = start_offsets(edge_counts)
    bboxes = np.array(
        [
            ufunc.reduceat(axis, offsets)
            for ufunc in (np.minimum, np.maximum)
            for axis in (shapes.x, shapes.y)
        ]
    )
    cell_counts = np.minimum(
        _cell_ranges(bboxes, cell_size)[1].prod(axis=0), _cell_budget(edge_counts)
    )
    return np.bincount(parent_indices(shapes.polygons), cell_counts, len(geometry))


def cut(geometry: pa.Array, cell_size: float) -> pa.Array:
    """Split each geometry into a list of pieces. Edges are returned with their lower endpoint first."""
    shapes = _drop_invalid_rings(geometry)
    polygon = np.repeat(parent_indices(shapes.rings), shapes.vertices)
    edge_counts = np.bincount(polygon)

    vertex = np.arange(len(polygon))
    next_vertex = shapes.next_vertex()
    is_upward = shapes.y <= shapes.y[next_vertex]
    lower = np.where(is_upward, vertex, next_vertex)
    upper = np.where(is_upward, next_vertex, vertex)
    x1 = shapes.x[lower]
    y1 = shapes.y[lower]
    x2 = shapes.x[upper]
    y2 = shapes.y[upper]
    edge_bboxes = np.array([np.minimum(x1, x2), y1, np.maximum(x1, x2), y2])
    bbox_min = np.minimum.reduceat(edge_bboxes[:2], start_offsets(edge_counts), axis=1)
    bbox_max = np.maximum.reduceat(edge_bboxes[2:], start_offsets(edge_counts), axis=1)
    bboxes = np.concatenate([bbox_min, bbox_max])

    # Assign consecutive keys to the cells of all polygon bounding boxes, in column-major order.
    level = _choose_levels(bboxes, edge_bboxes, edge_counts, cell_size)
    size = cell_size * float(LEVEL_FACTOR) ** level
    origin, (column_counts, row_counts) = np.array(_cell_ranges(bboxes, size), np.int64)
    key_offsets = start_offsets(column_counts * row_counts)

    # Assign each edge to every cell in its bounding box.
    edge_origin, (edge_columns, edge_rows) = np.array(
        _cell_ranges(edge_bboxes, size[polygon]), np.int64
    )
    column, row = edge_origin - origin[:, polygon]
    origin_key = key_offsets[polygon] + column * row_counts[polygon] + row
    edge, position = expand_counts(edge_columns * edge_rows * ((x1 != x2) | (y1 != y2)))
    column_offset, row_offset = np.divmod(position, edge_rows[edge])
    edge_key = origin_key[edge] + column_offset * row_counts[polygon[edge]] + row_offset

    # An edge that enters a column from the west adds a step at the height of its western endpoint.
    # From bottom to top of the column, these edges alternately start and end a run of interior cells.
    entering_edges = edge[column_offset > 0]
    heights = np.where(x1 < x2, y1, y2)[entering_edges]
    run_starts, run_ends = (
        np.sort(edge_key[(column_offset > 0) & (row_offset == 0)]).reshape(-1, 2).T
    )
    run, position = expand_counts(run_ends - run_starts)
    step_key = np.concatenate([edge_key[column_offset > 0], run_starts[run] + position])
    steps = np.concatenate([heights, np.full(len(run), np.inf)])

    cells = np.union1d(edge_key, step_key)
    cell_polygon = np.searchsorted(key_offsets, cells, side="right") - 1
    cell = origin[:, cell_polygon] + np.divmod(
        cells - key_offsets[cell_polygon], row_counts[cell_polygon]
    )
    min_x, min_y = np.maximum(bbox_min[:, cell_polygon], cell * size[cell_polygon])
    max_x, max_y = np.minimum(
        bbox_max[:, cell_polygon], (cell + 1) * size[cell_polygon]
    )
    ring_starts = start_offsets(shapes.vertices)
    ring_polygon = polygon[ring_starts]
    column, row = (
        np.floor([shapes.x[ring_starts], shapes.y[ring_starts]] / size[ring_polygon])
        - origin[:, ring_polygon]
    )
    anchor_key = key_offsets[ring_polygon] + (
        column * row_counts[ring_polygon] + row
    ).astype(np.int64)
    has_piece = np.isin(anchor_key, cells)
    anchors = struct(
        x=shapes.x[ring_starts][has_piece], y=shapes.y[ring_starts][has_piece]
    )
    piece = struct(
        min_x=min_x,
        min_y=min_y,
        max_x=max_x,
        max_y=max_y,
        edges=_group_by_cell(
            cells, edge_key, struct(x1=x1, y1=y1, x2=x2, y2=y2).take(edge)
        ),
        steps=_group_by_cell(cells, step_key, pa.array(steps)),
        anchors=_group_by_cell(cells, anchor_key[has_piece], anchors),
    )
    return make_list_array(
        np.bincount(
            parent_indices(shapes.polygons)[cell_polygon], minlength=len(geometry)
        ),
        struct(level=level[cell_polygon], cell_x=cell[0], cell_y=cell[1], piece=piece),
    )


def _propagate_steps(
    key: np.ndarray, heights: np.ndarray, start_column: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Propagate steps east from ``start_column`` along the cell row at ``key``. Equal steps cancel in pairs."""
    order = np.lexsort((heights, key))
    run_starts = np.flatnonzero(run_start_mask(key[order], heights[order]))
    column_bitmasks = np.bitwise_xor.reduceat(-1 << start_column[order], run_starts)
    step, column_offset = np.nonzero(
        column_bitmasks[:, None] >> np.arange(LEVEL_FACTOR) & 1
    )
    return (
        key[order[run_starts[step]]] + column_offset,
        heights[order[run_starts[step]]],
    )


def subdivide(
    pieces: pa.Array, cell_x: pa.Array, cell_y: pa.Array, size: float
) -> pa.Array:
    """Split each piece into one part per cell that it covers or crosses at the next finer level."""
    subcell_size = size / LEVEL_FACTOR
    origin = np.array([cell_x, cell_y]) * LEVEL_FACTOR

    def to_subcell_index(
        coordinate: np.ndarray, origin_index: np.ndarray
    ) -> np.ndarray:
        return np.clip(
            np.floor(coordinate / subcell_size) - origin_index, -1, LEVEL_FACTOR
        ).astype(np.int64)

    def expand_ranges(
        first: np.ndarray, last: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        range_index, position = expand_counts(
            np.minimum(last + 1, LEVEL_FACTOR) - np.maximum(first, 0)
        )
        return range_index, np.maximum(first, 0)[range_index] + position

    # Rasterise each edge: for every row of subcells, find the columns that the edge crosses.
    edge_counts, edges = flatten_list_array(pieces.field("edges"))
    parent = parent_indices(edge_counts)
    endpoints = np.array(fields(edges))
    edge, row = expand_ranges(*to_subcell_index(endpoints[1::2], origin[1, parent]))
    parent, (x1, y1, x2, y2) = parent[edge], endpoints[:, edge]
    heights = np.clip((origin[1, parent] + [row, row + 1]) * subcell_size, y1, y2)
    fractions = np.where(
        y1 == y2, [[0], [1]], (heights - y1) / np.where(y1 == y2, 1, y2 - y1)
    )
    x_range = (
        np.sort(x1 + fractions * (x2 - x1), axis=0)
        + np.array([[-1e-6], [1e-6]]) * subcell_size
    )
    first_column, last_column = to_subcell_index(x_range, origin[0, parent])
    row_key = (parent * LEVEL_FACTOR + row) * LEVEL_FACTOR
    span, column = expand_ranges(first_column, last_column)
    edge_key = row_key[span] + column

    # In subcells further east, the edge becomes one step per endpoint. Existing steps apply to every subcell.
    step_counts, steps = flatten_list_array(pieces.field("steps"))
    step, row = expand_counts(np.full(len(steps), LEVEL_FACTOR))
    key = np.concatenate(
        [
            row_key,
            row_key,
            (parent_indices(step_counts)[step] * LEVEL_FACTOR + row) * LEVEL_FACTOR,
        ]
    )
    heights = np.concatenate([y1, y2, steps.to_numpy()[step]])
    column = np.concatenate([last_column + 1, last_column + 1, np.zeros_like(step)])
    bottom = (
        origin[1, key // LEVEL_FACTOR**2] + key // LEVEL_FACTOR % LEVEL_FACTOR
    ) * subcell_size
    affects_row = heights > bottom
    heights = np.where(heights >= bottom + subcell_size, np.inf, heights)
    step_key, heights = _propagate_steps(
        key[affects_row], heights[affects_row], column[affects_row]
    )

    cells = np.union1d(edge_key, step_key)
    parent, row, column = np.unravel_index(
        cells, (len(pieces), LEVEL_FACTOR, LEVEL_FACTOR)
    )
    piece = struct(
        edges=_group_by_cell(cells, edge_key, edges.take(edge[span])),
        steps=_group_by_cell(cells, step_key, pa.array(heights)),
    )
    parts = struct(
        cell_x=origin[0, parent] + column, cell_y=origin[1, parent] + row, piece=piece
    )
    return make_list_array(np.bincount(parent, minlength=len(pieces)), parts)
