"""Conversion of vertex arrays between WGS84 degrees and British National Grid metres.

The formulas are from Ordnance Survey's "A Guide to Coordinate Systems in Great Britain".
"""

from __future__ import annotations

import math

import numpy as np

# Semi-axes of the two ellipsoids in metres, and their squared eccentricities.
WGS84_A, WGS84_B = 6378137.0, 6356752.3142
AIRY_A, AIRY_B = 6377563.396, 6356256.909
WGS84_E2 = 1 - (WGS84_B / WGS84_A) ** 2
AIRY_E2 = 1 - (AIRY_B / AIRY_A) ** 2

# Position-vector Helmert transform from WGS84 to OSGB36: translation (metres), scale and rotation (arcseconds).
TX, TY, TZ = -446.448, 125.157, -542.060
HELMERT_SCALE = 1 + 20.4894e-6
RX, RY, RZ = (
    math.radians(arcseconds / 3600) for arcseconds in (-0.1502, -0.2470, -0.8421)
)

# Transverse Mercator projection: scale on the central meridian, true origin and false origin.
GRID_SCALE = 0.9996012717
ORIGIN_LAT = math.radians(49)
ORIGIN_LON = math.radians(-2)
FALSE_EASTING = 400000.0
FALSE_NORTHING = -100000.0

# Coefficients, in grid metres, of the series for the length of a meridian arc.
_N = (AIRY_A - AIRY_B) / (AIRY_A + AIRY_B)
MERIDIAN_ARC_COEFFICIENTS = tuple(
    AIRY_B * GRID_SCALE * factor
    for factor in (
        1 + _N + 5 / 4 * _N**2 + 5 / 4 * _N**3,
        -(3 * _N + 3 * _N**2 + 21 / 8 * _N**3),
        15 / 8 * (_N**2 + _N**3),
        -35 / 24 * _N**3,
    )
)

LATITUDE_ITERATIONS = 3
METRES_PER_DEGREE = 111_300.0


def to_grid(lon: np.ndarray, lat: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return project(*shift_datum(np.radians(lon), np.radians(lat)))


def shift_datum(lon: np.ndarray, lat: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Convert WGS84 to OSGB36, both in radians, via Earth-centred (ECEF) coordinates."""
    sin_lat = np.sin(lat)
    radius = WGS84_A / np.sqrt(1 - WGS84_E2 * sin_lat**2)
    axis_distance = radius * np.cos(lat)
    x = axis_distance * np.cos(lon)
    y = axis_distance * np.sin(lon)
    z = (1 - WGS84_E2) * radius * sin_lat
    x, y, z = (
        TX + HELMERT_SCALE * x - RZ * y + RY * z,
        TY + RZ * x + HELMERT_SCALE * y - RX * z,
        TZ - RY * x + RX * y + HELMERT_SCALE * z,
    )
    axis_distance = np.sqrt(x**2 + y**2)
    tan_lat = z / (axis_distance * (1 - AIRY_E2))
    for _ in range(LATITUDE_ITERATIONS):
        tan_lat = (
            z + AIRY_E2 * AIRY_A * tan_lat / np.sqrt(1 + (1 - AIRY_E2) * tan_lat**2)
        ) / axis_distance
    return np.arctan2(y, x), np.arctan(tan_lat)


def project(lon: np.ndarray, lat: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Project OSGB36 coordinates in radians to easting and northing."""
    tan_lat = np.tan(lat)
    t2 = tan_lat**2
    eta2 = AIRY_E2 / (1 - AIRY_E2) / (1 + t2)
    nu = AIRY_A * GRID_SCALE / np.sqrt(1 - AIRY_E2 * t2 / (1 + t2))
    w = (lon - ORIGIN_LON) / np.sqrt(1 + t2)
    w2 = w**2
    lat_diff = lat - ORIGIN_LAT
    lat_sum = lat + ORIGIN_LAT
    arc = MERIDIAN_ARC_COEFFICIENTS[0] * lat_diff + sum(
        MERIDIAN_ARC_COEFFICIENTS[k] * np.sin(k * lat_diff) * np.cos(k * lat_sum)
        for k in (1, 2, 3)
    )
    easting_terms = (1 - t2 + eta2) / 6 + w2 * (
        5 - 18 * t2 + t2**2 + (14 - 58 * t2) * eta2
    ) / 120
    northing_terms = (5 - t2 + 9 * eta2) / 24 + w2 * (61 - 58 * t2 + t2**2) / 720
    return (
        FALSE_EASTING + nu * w * (1 + w2 * easting_terms),
        FALSE_NORTHING + arc + nu * tan_lat * w2 * (0.5 + w2 * northing_terms),
    )


def to_degrees(x: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Invert :func:`to_grid`, accurate to well under a millimetre in and around Britain.

    Each iteration rotates the residual by the grid convergence (the angle between grid north and true
    north) and scales it to degrees, which gains more than two digits of accuracy.
    """
    lon = np.full(len(x), math.degrees(ORIGIN_LON))
    lat = math.degrees(ORIGIN_LAT) + (y - FALSE_NORTHING) / METRES_PER_DEGREE
    for _ in range(5):
        estimated_x, estimated_y = to_grid(lon, lat)
        grid_convergence = (np.radians(lon) - ORIGIN_LON) * np.sin(np.radians(lat))
        residual = (
            ((x - estimated_x) + 1j * (y - estimated_y))
            * np.exp(-1j * grid_convergence)
            / METRES_PER_DEGREE
        )
        lon = lon + residual.real / np.cos(np.radians(lat))
        lat = lat + residual.imag
    return lon, lat
