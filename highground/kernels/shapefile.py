"""Decode a range of records from a Shapefile dataset."""

from __future__ import annotations

import struct as binary
from collections.abc import Iterator
from itertools import accumulate, islice
from typing import BinaryIO

import numpy as np
import pyarrow as pa

from highground.kernels.arrays import Shapes, struct
from highground.kernels.rings import attach_holes

HEADER_BYTES = 100
INDEX_ENTRY_BYTES = 8
PARSE_ERRORS = (binary.error, ValueError, IndexError)

_FILE_CODE = 9994
_POLYGON_SHAPE_TYPES = (5, 15, 25)
_DELETED_FLAG = ord("*")
_ATTRIBUTES_TYPE = pa.list_(pa.struct([("name", pa.string()), ("value", pa.string())]))


def _size(file: BinaryIO) -> int:
    file.seek(0, 2)
    return file.tell()


def _read_at(file: BinaryIO, offset: int, length: int) -> bytes:
    file.seek(offset)
    return file.read(length)


def _read_attributes(
    dbf: BinaryIO, encoding: str, record_range: slice
) -> list[list[tuple] | None]:
    """Return the (name, value) pairs of each record in the range, or ``None`` for a deleted record."""
    record_count, header_size, record_size = binary.unpack("<IHH", _read_at(dbf, 4, 8))
    if header_size <= 32 or header_size + record_count * record_size > _size(dbf):
        raise ValueError("The attribute table is cut short")
    header = _read_at(dbf, 0, header_size)
    names = []
    sizes = []
    for offset in range(32, header_size - 31, 32):
        if header[offset] == ord("\r"):
            break
        names.append(
            header[offset : offset + 11]
            .split(b"\0")[0]
            .decode(encoding, "replace")
            .lower()
        )
        sizes.append(header[offset + 16])
    fields = list(zip(names, accumulate(sizes, initial=1), sizes, strict=False))

    record_indices = range(record_count)[record_range]
    block = _read_at(
        dbf,
        header_size + record_indices.start * record_size,
        len(record_indices) * record_size,
    )
    rows = (
        block[offset : offset + record_size]
        for offset in range(0, len(block), record_size)
    )
    return [
        (
            None
            if row[0] == _DELETED_FLAG
            else [
                (
                    name,
                    row[offset : offset + size]
                    .strip(b" \0")
                    .decode(encoding, "replace"),
                )
                for name, offset, size in fields
            ]
        )
        for row in rows
    ]


def _read_rings(shp: BinaryIO, offset: int) -> Iterator[list[np.ndarray]]:
    """Yield the rings of each record starting at byte ``offset``. Non-polygon shapes yield an empty list."""
    file_code, file_length_words = binary.unpack(">i20xi", _read_at(shp, 0, 28))
    if file_code != _FILE_CODE or 2 * file_length_words > _size(shp):
        raise ValueError("The geometry file is damaged")
    while offset < 2 * file_length_words:
        content_length = 2 * binary.unpack(">4xI", _read_at(shp, offset, 8))[0]
        content = shp.read(min(content_length, 2 * file_length_words - offset))
        offset += 8 + content_length
        if binary.unpack_from("<i", content)[0] not in _POLYGON_SHAPE_TYPES:
            yield []
            continue
        part_count, point_count = binary.unpack_from("<II", content, 36)
        part_offsets = [
            *binary.unpack_from(f"<{part_count}I", content, 44),
            point_count,
        ]
        vertices = np.frombuffer(
            content, "<f8", 2 * point_count, 44 + 4 * part_count
        ).reshape(-1, 2)
        yield [
            vertices[start:end]
            for start, end in zip(part_offsets, part_offsets[1:], strict=False)
        ]


def decode(
    shp: BinaryIO,
    dbf: BinaryIO,
    shx: BinaryIO | None,
    encoding: str,
    record_range: slice,
) -> pa.Array:
    """Decode the non-deleted records in the range. ``shx`` is required only if the range starts after record 0."""
    attributes = _read_attributes(dbf, encoding, record_range)
    offset = HEADER_BYTES
    if record_range.start:
        index_entry = _read_at(
            shx, HEADER_BYTES + INDEX_ENTRY_BYTES * record_range.start, 4
        )
        offset = 2 * binary.unpack(">I", index_entry)[0]
    records = zip(
        attributes, islice(_read_rings(shp, offset), len(attributes)), strict=True
    )
    active_records = {
        record_no: record
        for record_no, record in enumerate(records, record_range.start + 1)
        if record[0] is not None
    }

    raw_shapes = Shapes.from_lists([[rings] for _, rings in active_records.values()])
    clockwise_areas = np.split(-raw_shapes.signed_areas(), np.cumsum(raw_shapes.rings))[
        :-1
    ]
    polygons = map(
        attach_holes, (rings for _, rings in active_records.values()), clockwise_areas
    )
    return struct(
        record_no=pa.array(list(active_records), pa.int32()),
        attributes=pa.array(
            [values for values, _ in active_records.values()], _ATTRIBUTES_TYPE
        ),
        rings=raw_shapes.to_arrow().flatten(),
        geometry=Shapes.from_lists(list(polygons)).to_arrow(),
    )
