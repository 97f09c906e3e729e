"""PROJJSON definitions of the two supported EPSG coordinate systems, for GeoParquet metadata."""

from __future__ import annotations

from highground.config import NATIONAL_GRID, WGS84


def _build_identifier(name: str, code: int) -> dict:
    return {"name": name, "id": {"authority": "EPSG", "code": code}}


def _build_coordinate_system(
    subtype: str, unit: str, *axes: tuple[str, str, str]
) -> dict:
    return {
        "subtype": subtype,
        "axis": [
            {
                "name": name,
                "abbreviation": abbreviation,
                "direction": direction,
                "unit": unit,
            }
            for name, abbreviation, direction in axes
        ],
    }


def _build_geographic_crs(
    datum_name: str,
    ellipsoid_name: str,
    semi_major_axis: float,
    inverse_flattening: float,
) -> dict:
    ellipsoid = {
        "name": ellipsoid_name,
        "semi_major_axis": semi_major_axis,
        "inverse_flattening": inverse_flattening,
    }
    return {
        "type": "GeographicCRS",
        "datum": {
            "type": "GeodeticReferenceFrame",
            "name": datum_name,
            "ellipsoid": ellipsoid,
        },
        "coordinate_system": _build_coordinate_system(
            "ellipsoidal",
            "degree",
            ("Geodetic latitude", "Lat", "north"),
            ("Geodetic longitude", "Lon", "east"),
        ),
    }


COORDINATE_SYSTEMS = {
    WGS84: {
        **_build_identifier("WGS 84", WGS84),
        **_build_geographic_crs(
            "World Geodetic System 1984", "WGS 84", 6378137, 298.257223563
        ),
    },
    NATIONAL_GRID: {
        **_build_identifier("OSGB36 / British National Grid", NATIONAL_GRID),
        "type": "ProjectedCRS",
        "base_crs": {
            **_build_identifier("OSGB36", 4277),
            **_build_geographic_crs(
                "Ordnance Survey of Great Britain 1936",
                "Airy 1830",
                6377563.396,
                299.3249646,
            ),
        },
        "conversion": {
            "name": "British National Grid",
            "method": _build_identifier("Transverse Mercator", 9807),
            "parameters": [
                {**_build_identifier(name, code), "value": value, "unit": unit}
                for name, code, value, unit in (
                    ("Latitude of natural origin", 8801, 49, "degree"),
                    ("Longitude of natural origin", 8802, -2, "degree"),
                    ("Scale factor at natural origin", 8805, 0.9996012717, "unity"),
                    ("False easting", 8806, 400000, "metre"),
                    ("False northing", 8807, -100000, "metre"),
                )
            ],
        },
        "coordinate_system": _build_coordinate_system(
            "Cartesian", "metre", ("Easting", "E", "east"), ("Northing", "N", "north")
        ),
    },
}
