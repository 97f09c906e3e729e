"""Synthetic test dataset of five postcodes in three areas, in the publishers' file formats."""

from __future__ import annotations

from pathlib import Path

import numpy as np

from highground.kernels import geodesy
from tests import formats
from tests.brute import box

# Postcode coordinates: all share the same northing. Areas A and B are 2 km wide.
NORTHING = 300_000
EASTINGS = {
    "AA1 1": 400_500,
    "AA1 2": 401_500,
    "BB1 1": 402_500,
    "CC1 1": 403_500,
    "CC1 2": 409_000,
}
EASTINGS_WITHOUT_SALES = {"DD1 1": 404_500}


def make_sale_line(
    transaction_id: str,
    price: object,
    year: int,
    postcode: str,
    status: str = "A",
    town: str = "TOWN",
    house: str = "1",
) -> str:
    return f'"{transaction_id}",{price},{year}-06-01 00:00,{postcode},D,N,F,{house},,ROAD,,{town},COUNCIL,SHIRE,A,{status}'


SALES = [
    make_sale_line("1", 100, 2017, "AA1 1"),
    make_sale_line("2", 200, 2019, " aa1 2 ", town="KING'S LYNN"),
    make_sale_line("3", 225, 2022, "AA1 1"),
    make_sale_line("4", 200, 2018, "BB1 1"),
    make_sale_line("5", 180.9, 2024, "BB1 1"),
    make_sale_line("6", 300, 2023, "CC1 1"),
    make_sale_line("7", 300, 2023, "CC1 2"),
    make_sale_line("8", 0, 2023, "DD1 1"),
    make_sale_line("9", "", 2023, "NA"),
    make_sale_line("10", 5, 2023, "DD1 1", status="C"),
    make_sale_line("11", 5, 2023, "DD1 1") + ",surplus",
]


def _box_around(postcode: str, half_width: int = 50) -> list:
    x = (EASTINGS | EASTINGS_WITHOUT_SALES)[postcode]
    return box(
        x - half_width, NORTHING - half_width, x + half_width, NORTHING + half_width
    )


def _make_directory_csv() -> str:
    eastings = EASTINGS | EASTINGS_WITHOUT_SALES
    lon, lat = geodesy.to_degrees(
        np.array([*eastings.values()], float), np.full(len(eastings), NORTHING)
    )
    return "\n".join(["long,pcds,lat", *map("{},{},{}".format, lon, eastings, lat)])


def _make_temperature_netcdf() -> bytes:
    """Build a NetCDF file with two ensemble members and two grid cells. Only the eastern cell has a hot day."""
    day_offsets = np.float64([59, 3780, 7529, 7530])
    east_kelvin = np.float64([[29, 25, 30, 40], [33, 33, 30, 40]]) + 273.15
    temperatures = np.stack([east_kelvin - 20, east_kelvin], axis=-1)[:, :, None, :]
    return formats.make_netcdf(
        {
            "time": (
                ("time",),
                day_offsets,
                {"units": "days since 2040-01-01", "calendar": "360_day"},
            ),
            "lat": (("lat",), np.float64([52.6]), {}),
            "lon": (("lon",), np.float64([-2.1, -1.843]), {}),
            "tas": (("member", "time", "lat", "lon"), temperatures, {}),
        }
    )


def write(folder: Path) -> dict[str, str]:
    """Write the input files and return their paths keyed by input name."""
    floods = [
        ("AA1 1", "FZ2"),
        ("AA1 1", "FZ3"),
        ("AA1 2", "FZ2"),
        ("DD1 1", "FZ3"),
        ("CC1 2", None),
    ]
    erosion = [
        ("BB1 1", "11"),
        ("BB1 1", " 0.3"),
        ("CC1 1", "0.5"),
        ("CC1 1", "No data"),
    ]
    areas = [
        (
            [box(x, NORTHING - 900, x + 2000, NORTHING + 900)[::-1]],
            f"Ardal {code}",
            code,
            f"Área {code}",
        )
        for code, x in zip("ABC", (400_000, 402_000, 404_000), strict=True)
    ]
    contents = {
        "price_paid/all.csv": "\n".join(SALES),
        "postcode_directory/all.csv": _make_directory_csv(),
        "flood_features/all.geojson": formats.make_feature_collection(
            [
                formats.make_feature([[_box_around(postcode)]], flood_zone=zone)
                for postcode, zone in floods
            ]
        ),
        "migration_flows/all.csv": "outla,inla,age,sex,moves\nA,B,30,F,50\nB,A,4,M,30\nA,B,,,NaN\n",
        "climate_readings/tas.nc": _make_temperature_netcdf(),
        **formats.make_shapefile(
            "erosion_zones/a/b",
            ["NFI2055_95"],
            [([_box_around(p)[::-1]], m) for p, m in erosion],
        ),
        **formats.make_shapefile(
            "area_boundaries/lad", ["LAD21NMW", "LAD21CD", "LAD21NM"], areas
        ),
    }
    formats.write_files(folder, contents)
    return {path.name: str(path) for path in folder.iterdir()}
