"""Well-known binary (WKB) serialisation for points, lines, polygons and multipolygons."""

from __future__ import annotations

import struct as binary

import numpy as np
import pyarrow as pa

from highground.kernels.arrays import Shapes, struct

POINT, LINE, POLYGON, MULTIPOLYGON = 1, 2, 3, 6
_HAS_Z = 0x80000000
_HAS_M = 0x40000000
_HAS_SRID = 0x20000000
_LITTLE_ENDIAN = 1
_POINT_RECORD = np.dtype([("order", "u1"), ("kind", "<u4"), ("x", "<f8"), ("y", "<f8")])
_PARSE_ERRORS = (binary.error, IndexError, ValueError)


def _parse_header(blob: bytes, offset: int) -> tuple[str, int, int, int]:
    """Parse an ISO WKB or EWKB header into byte order, geometry type, dimension count and body offset."""
    byte_order = "><"[blob[offset]]
    (type_code,) = binary.unpack_from(byte_order + "I", blob, offset + 1)
    dimension_code, geometry_type = divmod(type_code & 0x0FFFFFFF, 1000)
    dimensions = (
        (2, 3, 3, 4)[dimension_code]
        + bool(type_code & _HAS_Z)
        + bool(type_code & _HAS_M)
    )
    return (
        byte_order,
        geometry_type,
        dimensions,
        offset + (9 if type_code & _HAS_SRID else 5),
    )


def _parse_polygon(blob: bytes, offset: int) -> tuple[list[np.ndarray], int]:
    byte_order, geometry_type, dimensions, offset = _parse_header(blob, offset)
    if geometry_type != POLYGON:
        raise ValueError("Not a polygon")
    (ring_count,) = binary.unpack_from(byte_order + "I", blob, offset)
    rings, offset = [], offset + 4
    for _ in range(ring_count):
        (vertex_count,) = binary.unpack_from(byte_order + "I", blob, offset)
        coordinates = np.frombuffer(
            blob, byte_order + "f8", vertex_count * dimensions, offset + 4
        )
        rings.append(coordinates.reshape(vertex_count, dimensions)[:, :2])
        offset += 4 + coordinates.nbytes
    return rings, offset


def _shape(blob: bytes) -> tuple[str | None, list[list[np.ndarray]]]:
    try:
        byte_order, geometry_type, _, offset = _parse_header(blob, 0)
        if geometry_type != MULTIPOLYGON:
            return "Polygon", [_parse_polygon(blob, 0)[0]]
        (polygon_count,) = binary.unpack_from(byte_order + "I", blob, offset)
        polygons, offset = [], offset + 4
        for _ in range(polygon_count):
            rings, offset = _parse_polygon(blob, offset)
            polygons.append(rings)
        return "MultiPolygon", polygons
    except _PARSE_ERRORS:
        return None, []


def decode_polygons(blobs: pa.Array) -> pa.Array:
    decoded = [_shape(blob or b"") for blob in blobs.to_pylist()]
    shapes = Shapes.from_lists([polygons for _, polygons in decoded])
    invalid_rows = np.unique(shapes.shape_of_ring()[~shapes.finite_rings()])
    if len(invalid_rows):
        for row in invalid_rows:
            decoded[row] = None, []
        shapes = Shapes.from_lists([polygons for _, polygons in decoded])
    geometry_types = pa.array(
        [geometry_type for geometry_type, _ in decoded], pa.string()
    )
    return struct(geometry_type=geometry_types, geometry=shapes.to_arrow())


def encode_polygons(geometry: pa.Array, kinds: pa.Array) -> pa.Array:
    """Encode geometries as WKB. A LineString must be given as a single open ring."""
    shapes = Shapes.from_arrow(geometry)
    vertex_bytes = np.column_stack([shapes.x, shapes.y]).astype("<f8").tobytes()
    ring_counts = iter(shapes.rings.tolist())
    vertex_counts = iter(shapes.vertices.tolist())
    blobs, offset = [], 0
    for polygon_count, geometry_type in zip(
        shapes.polygons.tolist(), kinds.to_pylist(), strict=True
    ):
        parts = []
        if polygon_count != 1 or geometry_type == "MultiPolygon":
            parts.append(
                binary.pack("<BII", _LITTLE_ENDIAN, MULTIPOLYGON, polygon_count)
            )
        for _ in range(polygon_count):
            ring_count = next(ring_counts)
            header = (LINE,) if geometry_type == "LineString" else (POLYGON, ring_count)
            parts.append(binary.pack(f"<B{len(header)}I", _LITTLE_ENDIAN, *header))
            for _ in range(ring_count):
                vertex_count = next(vertex_counts)
                parts += (
                    binary.pack("<I", vertex_count),
                    vertex_bytes[offset : offset + 16 * vertex_count],
                )
                offset += 16 * vertex_count
        blobs.append(b"".join(parts))
    return pa.array(blobs, pa.binary())


def _parse_point(blob: bytes) -> tuple[float, float]:
    try:
        byte_order, geometry_type, _, offset = _parse_header(blob, 0)
        return (
            binary.unpack_from(byte_order + "2d", blob, offset)
            if geometry_type == POINT
            else (np.nan, np.nan)
        )
    except _PARSE_ERRORS:
        return np.nan, np.nan


def decode_points(blobs: pa.Array) -> pa.Array:
    x, y = (
        np.array([_parse_point(blob or b"") for blob in blobs.to_pylist()])
        .reshape(-1, 2)
        .T
    )
    return struct(x=pa.array(x, mask=np.isnan(x)), y=pa.array(y, mask=np.isnan(y)))


def encode_points(x: pa.Array, y: pa.Array) -> pa.Array:
    records = np.empty(len(x), _POINT_RECORD)
    records["order"], records["kind"] = _LITTLE_ENDIAN, POINT
    records["x"], records["y"] = (
        axis.to_numpy(zero_copy_only=False) for axis in (x, y)
    )
    buffers = [None, pa.py_buffer(records.tobytes())]
    return pa.Array.from_buffers(pa.binary(records.itemsize), len(x), buffers).cast(
        pa.binary()
    )
