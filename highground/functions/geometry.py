"""Column functions for geometries.

A geometry is an array of polygons. Each polygon is an array of rings with the shell first, and each
ring is an array of ``x``, ``y`` structs. Using plain nested arrays lets Spark's built-in functions
measure and explode geometries. Well-known binary (WKB) and GeoJSON are used only for input and output.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from highground.kernels import rings, wkb
from highground.kernels.arrays import iter_chunked, chunked
from highground.runtime import apply_arrow_udf, apply_arrow_iter_udf

VERTEX = "struct<x:double,y:double>"
GEOMETRY = f"array<array<array<{VERTEX}>>>"
EDGES = "array<struct<x1:double,y1:double,x2:double,y2:double>>"
POLYGON_TYPES = ("Polygon", "MultiPolygon")


def polygons_from_wkb(blob: Column | str) -> Column:
    """Decode WKB into a struct of ``geometry_type`` and ``geometry``.

    Input that cannot be parsed as a polygon yields a null type and an empty geometry.
    """
    return_type = f"struct<geometry_type:string,geometry:{GEOMETRY}>"
    return apply_arrow_udf(wkb.decode_polygons, return_type, blob)


def polygons_to_wkb(
    geometry: Column | str, geometry_type: Column | str | None = None
) -> Column:
    """Encode as WKB. A single polygon is written as a Polygon unless ``geometry_type`` is MultiPolygon."""
    type_col = F.lit("Polygon") if geometry_type is None else geometry_type
    return apply_arrow_udf(wkb.encode_polygons, "binary", geometry, type_col)


def point_from_wkb(blob: Column | str) -> Column:
    return apply_arrow_udf(wkb.decode_points, VERTEX, blob)


def repair(geometry: Column | str, epsg: Column | str) -> Column:
    """Reproject a geometry to national grid metres and repair it for point-in-polygon tests.

    Rings are closed and repeated vertices are removed. Collinear rings are dropped, and dropping a
    shell also drops its holes. Shells are oriented anticlockwise and holes clockwise.
    Self-intersecting rings are kept. Non-finite coordinates or an unsupported CRS yield an empty
    geometry.
    """
    return apply_arrow_iter_udf(iter_chunked(rings.repair), GEOMETRY, geometry, epsg)


def repair_wkb(blob: Column | str, epsg: Column | str) -> Column:
    """Apply :func:`polygons_from_wkb` and :func:`repair` in one UDF, since two would need a Python worker each."""
    return apply_arrow_iter_udf(iter_chunked(rings.repair_wkb), GEOMETRY, blob, epsg)


def repair_report(geometry: Column | str, epsg: Column | str) -> Column:
    """Return the input position, vertex counts and signed area of each ring that :func:`repair` keeps."""
    ring_fields = (
        "polygon_no:int,ring_no:int,vertices_in:int,vertices_out:int,signed_area:double"
    )
    return apply_arrow_udf(
        chunked(rings.repair_report), f"array<struct<{ring_fields}>>", geometry, epsg
    )


def to_grid(geometry: Column | str, epsg: Column | str) -> Column:
    """Reproject each vertex to national grid metres if the geometry is in degrees."""
    return apply_arrow_iter_udf(iter_chunked(rings.to_grid), GEOMETRY, geometry, epsg)


def to_degrees(geometry: Column | str) -> Column:
    """Reproject each vertex from national grid metres to longitude and latitude."""
    return apply_arrow_iter_udf(iter_chunked(rings.to_degrees), GEOMETRY, geometry)


def vertices(column: str = "geometry") -> Column:
    return F.flatten(F.flatten(column))


def geometry_stats(column: str = "geometry") -> dict[str, Column]:
    """Return count and bounding box expressions for ``withColumns``. Empty geometries have null bounds."""
    vertices_sql = f"flatten(flatten({column}))"
    expressions = {
        "polygon_count": f"coalesce(array_size({column}), 0)",
        "ring_count": f"coalesce(array_size(flatten({column})), 0)",
        "vertex_count": f"coalesce(array_size({vertices_sql}), 0)",
        "min_x": f"array_min({vertices_sql}.x)",
        "min_y": f"array_min({vertices_sql}.y)",
        "max_x": f"array_max({vertices_sql}.x)",
        "max_y": f"array_max({vertices_sql}.y)",
    }
    return {name: F.expr(sql) for name, sql in expressions.items()}


def area(column: str = "geometry") -> Column:
    """Compute the area with the shoelace formula. Requires closed rings, anticlockwise shells and clockwise holes."""
    edge_terms = "transform(r, (v, i) -> if(i = 0, 0, (v.x + r[i - 1].x - 2 * r[0].x) * (v.y - r[i - 1].y)))"
    return F.expr(
        f"aggregate(flatten(transform(flatten({column}), r -> {edge_terms})), 0D, (a, b) -> a + b) / 2"
    )
