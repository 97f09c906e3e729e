"""Coordinate conversion of point tables, in generated JVM code."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from highground.config import ROTATED_POLE
from highground.kernels import geodesy as g

_REFINED_TAN = (
    f"(_z + {g.AIRY_E2 * g.AIRY_A}D * _tan / sqrt(1 + {1 - g.AIRY_E2}D * _tan * _tan))"
)
_MERIDIAN_ARC_TERMS = " + ".join(
    f"{g.MERIDIAN_ARC_COEFFICIENTS[k]}D * sin({k} * _rise) * cos({k} * _span)"
    for k in (1, 2, 3)
)

# The steps of ``geodesy.to_grid``. Each stage is a projection of its own, because inlining the
# intermediate values would make the expression grow exponentially.
_STAGES = (
    {"_radius": f"{g.WGS84_A}D / sqrt(1 - {g.WGS84_E2}D * _sin * _sin)"},
    {
        "_x": "_radius * _cos * cos(_lon)",
        "_y": "_radius * _cos * sin(_lon)",
        "_z": f"{1 - g.WGS84_E2}D * _radius * _sin",
    },
    {
        "_x": f"{g.TX}D + {g.HELMERT_SCALE}D * _x - {g.RZ}D * _y + {g.RY}D * _z",
        "_y": f"{g.TY}D + {g.RZ}D * _x + {g.HELMERT_SCALE}D * _y - {g.RX}D * _z",
        "_z": f"{g.TZ}D - {g.RY}D * _x + {g.RX}D * _y + {g.HELMERT_SCALE}D * _z",
    },
    {
        "_from_axis": "sqrt(_x * _x + _y * _y)",
        "_tan": f"_z / (sqrt(_x * _x + _y * _y) * {1 - g.AIRY_E2}D)",
    },
    *[{"_tan": f"{_REFINED_TAN} / _from_axis"}] * g.LATITUDE_ITERATIONS,
    {
        "_t2": "_tan * _tan",
        "_eta2": f"{g.AIRY_E2 / (1 - g.AIRY_E2)}D / (1 + _tan * _tan)",
        "_nu": f"{g.AIRY_A * g.GRID_SCALE}D"
        f" / sqrt(1 - {g.AIRY_E2}D * _tan * _tan / (1 + _tan * _tan))",
        "_w": f"(atan2(_y, _x) - {g.ORIGIN_LON}D) / sqrt(1 + _tan * _tan)",
        "_rise": f"atan(_tan) - {g.ORIGIN_LAT}D",
        "_span": f"atan(_tan) + {g.ORIGIN_LAT}D",
    },
    {
        "x": f"""{g.FALSE_EASTING}D + _nu * _w * (1 + _w * _w * (
            (1 - _t2 + _eta2) / 6
            + _w * _w * (5 - 18 * _t2 + _t2 * _t2 + (14 - 58 * _t2) * _eta2) / 120))""",
        "y": f"""{g.FALSE_NORTHING}D + {g.MERIDIAN_ARC_COEFFICIENTS[0]}D * _rise + {_MERIDIAN_ARC_TERMS}
            + _nu * _tan * _w * _w * (0.5D + _w * _w * (
                (5 - _t2 + 9 * _eta2) / 24 + _w * _w * (61 - 58 * _t2 + _t2 * _t2) / 720))""",
    },
)


def with_grid_coordinates(
    points: DataFrame, lon: str = "lon", lat: str = "lat"
) -> DataFrame:
    """Add ``x`` and ``y``, the national grid metres of a WGS84 position."""
    angles = {
        "_lon": f"radians({lon})",
        "_sin": f"sin(radians({lat}))",
        "_cos": f"cos(radians({lat}))",
    }
    staged = points
    for stage in (angles, *_STAGES):
        staged = staged.withColumns({name: F.expr(sql) for name, sql in stage.items()})
    # A later filter on x or y cannot be pushed through a generator, which would inline all stages.
    result = F.expr("stack(1, x, y) AS (x, y)")
    return staged.select(
        *(name for name in points.columns if name not in ("x", "y")), result
    )


def wrap_longitude(lon: Column) -> Column:
    """The same meridian, from -180 to 180 degrees."""
    return lon - F.rint(lon / 360) * 360


def unrotate_coordinates(
    lon: str, lat: str, pole: tuple[float, float] = ROTATED_POLE
) -> tuple[Column, Column]:
    """True longitude and latitude of a position on a sphere whose north pole was moved."""
    sine = math.sin(math.radians(pole[1]))
    cosine = math.cos(math.radians(pole[1]))
    forward = f"cos(radians({lat})) * cos(radians({lon}))"
    east = f"cos(radians({lat})) * sin(radians({lon}))"
    up = f"sin(radians({lat}))"
    bearing = f"atan2({east}, {sine}D * {forward} - {cosine}D * {up})"
    height = f"least(1, greatest(-1, {sine}D * {up} + {cosine}D * {forward}))"
    return F.expr(f"{pole[0] - 180}D + degrees({bearing})"), F.expr(
        f"degrees(asin({height}))"
    )
