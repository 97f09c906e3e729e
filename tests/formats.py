"""Encoders written from the format specifications, sharing no code with the library's decoders."""

from __future__ import annotations

import json
from pathlib import Path
from struct import pack

import numpy as np

GRID_PRJ = 'PROJCS["British_National_Grid",GEOGCS["GCS_OSGB_1936"],PROJECTION["Transverse_Mercator"]]'
WGS84_PRJ = 'GEOGCS["GCS_WGS_1984",DATUM["D_WGS_1984"]]'


def wkb(shape: list, order: str = "<", kind: int = 3) -> bytes:
    """Encode a shape as a WKB Polygon with type code ``kind``, or a MultiPolygon unless it has exactly one."""

    def encode_polygon(rings: list) -> bytes:
        body = (
            pack(f"{order}I", len(ring)) + np.array(ring, f"{order}f8").tobytes()
            for ring in rings
        )
        return pack(f"{order}BII", order == "<", kind, len(rings)) + b"".join(body)

    if len(shape) == 1:
        return encode_polygon(shape[0])
    return pack(f"{order}BII", order == "<", 6, len(shape)) + b"".join(
        map(encode_polygon, shape)
    )


def geojson(shape: list) -> dict:
    if len(shape) == 1:
        return {"type": "Polygon", "coordinates": shape[0]}
    return {"type": "MultiPolygon", "coordinates": shape}


def make_feature(shape: list, **properties: object) -> dict:
    return {"type": "Feature", "properties": properties, "geometry": geojson(shape)}


def make_feature_collection(features: list[dict], **json_options: object) -> str:
    crs = {"type": "name", "properties": {"name": "urn:ogc:def:crs:EPSG::27700"}}
    return json.dumps(
        {"type": "FeatureCollection", "crs": crs, "features": features}, **json_options
    )


def _encode_shape_record(rings: list | None, heights: bool) -> bytes:
    if rings is None:
        return pack("<i", 0)
    points = [vertex for ring in rings for vertex in ring]
    part_offsets = np.cumsum([0, *map(len, rings)])[:-1].astype("<i4").tobytes()
    header = pack("<i4dii", 15 if heights else 5, 0, 0, 0, 0, len(rings), len(points))
    return (
        header
        + part_offsets
        + np.array(points, "<f8").tobytes()
        + bytes(8 * (len(points) + 2) * heights)
    )


def make_shapefile(
    stem: str,
    fields: list[str],
    records: list[tuple],
    prj: str = GRID_PRJ,
    encoding: str = "utf-8",
    deleted: tuple[int, ...] = (),
    heights: bool = False,
) -> dict[str, bytes]:
    """Return a shapefile's component files by name. Each record is ``(rings, *field_values)``."""

    def with_header(body: bytes) -> bytes:
        return (
            pack(">i20xi", 9994, 50 + len(body) // 2) + pack("<ii64x", 1000, 5) + body
        )

    shp, shx, field_width = b"", b"", 24
    dbf = pack(
        "<B3xIHH20x",
        3,
        len(records),
        33 + 32 * len(fields),
        1 + field_width * len(fields),
    )
    dbf += (
        b"".join(
            pack("<11sc4xB15x", name.encode(), b"C", field_width) for name in fields
        )
        + b"\r"
    )
    for record_number, (rings, *values) in enumerate(records, 1):
        content = _encode_shape_record(rings, heights)
        shx += pack(">ii", 50 + len(shp) // 2, len(content) // 2)
        shp += pack(">ii", record_number, len(content) // 2) + content
        dbf += b"*" if record_number in deleted else b" "
        dbf += b"".join(value.encode(encoding).ljust(field_width) for value in values)
    files = {
        "shp": with_header(shp),
        "shx": with_header(shx),
        "dbf": dbf + b"\x1a",
        "prj": prj.encode(),
    }
    if encoding == "utf-8":
        files["cpg"] = b"UTF-8"
    return {f"{stem}.{extension}": content for extension, content in files.items()}


def make_netcdf(variables: dict[str, tuple], unlimited: str | None = None) -> bytes:
    """Encode a 64-bit offset NetCDF file. Each variable is ``(dimension_names, values, attributes)``."""
    type_codes = {"int16": 3, "int32": 4, "float32": 5, "float64": 6}

    def pad(content: bytes) -> bytes:
        return content + bytes(-len(content) % 4)

    def encode_string(value: str) -> bytes:
        return pack(">i", len(value)) + pad(value.encode())

    def encode_array(values: np.ndarray) -> bytes:
        return pad(np.asarray(values).astype(values.dtype.newbyteorder(">")).tobytes())

    def encode_attribute(value: str | np.generic) -> bytes:
        if isinstance(value, str):
            return pack(">i", 2) + encode_string(value)
        return pack(">ii", type_codes[value.dtype.name], 1) + encode_array(value)

    dim_sizes = {
        dim: size
        for dims, values, _ in variables.values()
        for dim, size in zip(dims, values.shape, strict=True)
    }
    record_variables = [
        name for name, (dims, _, _) in variables.items() if dims[0] == unlimited
    ]
    blocks = {
        name: encode_array(values)
        for name, (_, values, _) in variables.items()
        if name not in record_variables
    }
    data = b"".join(blocks.values())
    for record in range(dim_sizes.get(unlimited, 0)):
        blocks |= {
            name: encode_array(variables[name][1][record]) for name in record_variables
        }
        data += b"".join(blocks[name] for name in record_variables)

    def encode_header(header_length: int) -> bytes:
        offsets = dict(
            zip(
                blocks,
                np.cumsum([header_length, *map(len, blocks.values())]),
                strict=False,
            )
        )
        header = b"CDF\x02" + pack(
            ">3i", dim_sizes.get(unlimited, 0), 10, len(dim_sizes)
        )
        header += b"".join(
            encode_string(name) + pack(">i", size * (name != unlimited))
            for name, size in dim_sizes.items()
        )
        header += pack(">4i", 0, 0, 11, len(variables))
        for name, (dims, values, attributes) in variables.items():
            header += encode_string(name) + pack(
                f">{len(dims) + 1}i", len(dims), *map(list(dim_sizes).index, dims)
            )
            header += pack(">ii", 12 * bool(attributes), len(attributes))
            header += b"".join(
                encode_string(key) + encode_attribute(value)
                for key, value in attributes.items()
            )
            header += pack(
                ">iiq", type_codes[values.dtype.name], len(blocks[name]), offsets[name]
            )
        return header

    return encode_header(len(encode_header(0))) + data


def write_files(folder: Path, contents: dict[str, bytes | str]) -> str:
    for name, content in contents.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(
            content.encode() if isinstance(content, str) else content
        )
    return str(folder)
