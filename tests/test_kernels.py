"""Property-based tests of the batch kernels on small grids, where vertices and edges often coincide."""

from __future__ import annotations

import io
import json

import numpy as np
import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from highground.kernels import arrays, json_ranges, overlay, pieces, rings, wkb
from highground.kernels.arrays import Shapes
from tests import brute

VERTEX = st.tuples(st.integers(-5, 5), st.integers(-5, 5))
SHAPES = st.lists(
    st.lists(st.lists(st.lists(VERTEX, max_size=6), max_size=2), max_size=2), max_size=3
)
HYPOTHESIS_SETTINGS = settings(
    deadline=None, derandomize=True, database=None, max_examples=200
)


def shapes_to_arrow(shapes: list, scale: float = 1, offset: float = 0) -> pa.Array:
    coords = [
        [[np.reshape(r, (-1, 2)) * scale + offset for r in polygon] for polygon in s]
        for s in shapes
    ]
    return Shapes.from_lists(coords).to_arrow()


@HYPOTHESIS_SETTINGS
@given(SHAPES)
def test_repair_is_idempotent(shapes):
    epsg = pa.array([27700] * len(shapes), pa.int32())
    repaired = rings.repair(shapes_to_arrow(shapes, 0.1, 400_000), epsg)
    assert rings.repair(repaired, epsg) == repaired
    assert all(len(ring) >= 4 for ring in repaired.flatten().flatten())


@HYPOTHESIS_SETTINGS
@given(SHAPES)
def test_wkb_round_trip_preserves_all_rings(shapes):
    geometry = shapes_to_arrow(shapes, 0.1)
    assert (
        wkb.decode_polygons(wkb.encode_polygons(geometry, pa.nulls(len(shapes)))).field(
            1
        )
        == geometry
    )


@HYPOTHESIS_SETTINGS
@given(SHAPES, st.sampled_from([(1, 0), (0.7, 400_000.1)]))
def test_merged_piece_area_equals_union_area(shapes, transform):
    pieces_by_cell, area = {}, 0
    for record in (
        pieces.cut(shapes_to_arrow(shapes, *transform), cell_size=4.0)
        .flatten()
        .to_pylist()
    ):
        pieces_by_cell.setdefault((record["cell_x"], record["cell_y"]), []).append(
            record["piece"]
        )
    piece_type = (
        pieces.cut(shapes_to_arrow([]), 4.0).type.value_type.field("piece").type
    )
    for (x, y), cell_pieces in pieces_by_cell.items():
        piece_group = pa.array([cell_pieces], pa.list_(piece_type))
        for edge in overlay.overlay(
            piece_group, pa.array([4.0]), pa.array([x]), pa.array([y]), depth=1
        )[0].as_py():
            area += (edge["x1"] + edge["x2"] - 8 * x) * (edge["y2"] - edge["y1"]) / 2
    assert area == pytest.approx(
        brute.exact_intersection_area(shapes) * transform[0] ** 2, abs=1e-7
    )


@HYPOTHESIS_SETTINGS
@given(SHAPES, st.sampled_from([(1, 0), (0.7, 400_000.1)]))
def test_subdivide_preserves_area(shapes, transform):
    def compute_area(cells: pa.Array, cell_size: float) -> float:
        piece_groups = arrays.make_list_array(
            np.ones(len(cells), int), cells.field("piece")
        )
        edges = overlay.overlay(
            piece_groups,
            pa.array([cell_size] * len(cells)),
            cells.field("cell_x"),
            cells.field("cell_y"),
            1,
        )
        x1, y1, x2, y2 = arrays.fields(rings.trace_parts(edges).flatten().flatten())
        return ((x1 + x2 - 2 * transform[1]) * (y2 - y1)).sum() / 2

    if len(
        coarse := pieces.cut(
            shapes_to_arrow(shapes, *transform), cell_size=16.0
        ).flatten()
    ):
        fine = pieces.subdivide(
            coarse.field("piece"), coarse.field("cell_x"), coarse.field("cell_y"), 16.0
        )
        assert compute_area(fine.flatten(), 1.0) == pytest.approx(
            compute_area(coarse, 16.0), abs=0.002
        )


@HYPOTHESIS_SETTINGS
@given(
    st.lists(
        st.dictionaries(st.text('{}"\\é'), st.dictionaries(st.text("{\\"), st.none()))
    ),
    st.integers(1, 9),
)
def test_byte_ranges_read_each_object_exactly_once(members, range_bytes):
    payload = json.dumps({"members": members}, ensure_ascii=False).encode()
    file = io.BytesIO(payload)
    objects = []
    in_string = 0
    depth = 0
    for start in range(0, len(payload), range_bytes):
        end = min(start + range_bytes, len(payload))
        objects += json_ranges.read_objects(
            file, start, end, len(payload), in_string, depth, level=2
        ).values()
        counts = json_ranges.count_delimiters(file, start, end)
        in_string, depth = (in_string + counts["quotes"]) % 2, depth + counts["opened"][
            in_string
        ]
    assert list(map(json.loads, objects)) == members
