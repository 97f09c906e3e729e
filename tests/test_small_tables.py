"""Query tests on small hand-written tables, including edge cases. All data is synthetic."""

from __future__ import annotations

import json
import math

import numpy as np
import pytest

from highground.kernels import geodesy
from highground.queries import heat, layers, migration, postcodes, prices, sales
from highground.queries.statements import load_sql
from tests import formats
from tests.brute import box
from tests.compare import assert_same_rows, run_sql
from tests.village import make_sale_line


@pytest.mark.parametrize(
    "query",
    [
        sales.clean_sales,
        sales.sales_profile,
        prices.postcode_price_growth,
        prices.repeat_sales,
    ],
)
def test_queries_match_reference_sql_on_edge_case_sales(spark, folder, query):
    tables = folder(
        price_paid=[
            make_sale_line("1", "9.9e14", 1066, "A1 1", town="\xa0"),
            make_sale_line("2", 0.5, 9999, "a1 1\t", town="NA"),
            make_sale_line("NA", 0.9, 2018, "B22"),
            make_sale_line("3", 7, 2023, "B22"),
            make_sale_line("4", "1e15", 2023, "C3"),
            make_sale_line("5", " +7. ", 2023, " ", town="l'ÉTÉ-2x"),
        ]
    )
    assert_same_rows(
        query(spark, tables).toArrow(), run_sql(load_sql(query.__name__), tables)
    )


def test_shapefile_scan_and_schema_standardisation(spark, folder):
    shell = box(0, 0, 9, 9)[::-1]
    hole = box(1, 1, 2, 2)
    degenerate_ring = [(20, 5), (21, 5), (20, 5)]
    records = [
        ([shell, hole, degenerate_ring], "Un", "One", "E1"),
        (None, "", "", "E1"),
    ]
    contents = formats.make_shapefile(
        "boundaries/a", ["LAD09NMW", "Lad09Nm", "LAD09CD"], records
    )
    contents |= formats.make_shapefile(
        "other/boundaries/b", ["x"], [([shell], "1")], prj=""
    )
    tables = folder(shape_files=contents.items())
    assert sorted(layers.scan_shapefiles(spark, tables).collect()) == [
        (
            "boundaries/a.shp",
            1,
            "lad09nmw=Un|lad09nm=One|lad09cd=E1",
            27700,
            1,
            2,
            13,
            0,
            0,
            21,
            9,
        ),
        (
            "boundaries/a.shp",
            2,
            "lad09nmw=|lad09nm=|lad09cd=E1",
            27700,
            0,
            0,
            0,
            *[None] * 4,
        ),
        ("other/boundaries/b.shp", 1, "x=1", None, 1, 0, 5, 0, 0, 9, 9),
    ]
    assert [
        row[1:] for row in sorted(layers.standardise_schema(spark, tables).collect())
    ] == [
        (1, "lad09cd", "lad09nm", "E1", "One"),
        (2, "lad09cd", "lad09nm", "E1", None),
    ]


def test_detects_erosion_band_changes_between_editions(spark, folder):
    eastings = {
        name: 400_000.0 + 100 * n
        for n, name in enumerate(["SAME", "HOLE", "GONE", "BLANK"])
    }
    lon, lat = geodesy.to_degrees(
        np.array([*eastings.values()]), np.full(len(eastings), 300_000)
    )

    def box_around(name, half_width=9):
        return box(
            eastings[name] - half_width,
            300_000 - half_width,
            eastings[name] + half_width,
            300_000 + half_width,
        )

    legacy_records = [
        ([box_around("SAME")[::-1]], "1"),
        (
            [box_around("HOLE", 3), box_around("HOLE")[::-1], box_around("GONE")[::-1]],
            "1.2e1",
        ),
    ]
    wgs84_ring = box(lon[3] - 1e-4, lat[3] - 1e-4, lon[3] + 1e-4, lat[3] + 1e-4)[::-1]
    contents = formats.make_shapefile(
        "coastal_erosion/a", ["Nfi2055_95"], legacy_records
    )
    contents |= formats.make_shapefile(
        "coastal_erosion/b", ["name"], [([wgs84_ring], "?")], formats.WGS84_PRJ
    )
    tables = folder(
        price_paid=[make_sale_line("1", 5, 2020, name) for name in eastings],
        postcode_directory=zip(eastings, lat, lon, strict=True),
        shape_files=contents.items(),
        erosion_zones=[
            (
                1,
                " 2 ",
                27700,
                formats.wkb([[box_around("SAME")], [box_around("HOLE")]]),
                None,
                None,
            ),
            (2, "9", 27700, None, None, None),
        ],
    )
    assert sorted(postcodes.erosion_edition_change(spark, tables).collect()) == [
        ("BLANK", "unknown", "none", False),
        ("GONE", "critical", "none", False),
        ("HOLE", "none", "medium", True),
    ]


def test_flood_systems_link_only_labelled_features(spark, folder):
    features = [
        (9, "FZ3", [[box(0, 0, 10, 10)], [box(5000, 0, 5010, 10)]]),
        (8, "FZ2", [[box(5010, 10, 5020, 20)]]),
        (7, "fz3", [[box(0, 0, 30, 10)]]),
        (6, "FZ3", [[box(20, 0, 30, 10)]]),
        (5, "FZ3", [[[(0, 5), (30, 5), (0, 5)]]]),
    ]
    rows = [
        (feature_id, zone, None, 27700, json.dumps(formats.geojson(shape)))
        for feature_id, zone, shape in features
    ]
    tables = folder(flood_features=[*rows, (4, "FZ2", None, 27700, None)])
    assert sorted(layers.flood_systems(spark, tables).collect()) == [
        (6, 6, 1),
        (8, 8, 2),
        (9, 8, 2),
    ]


def test_held_out_prices_do_not_influence_predictions(spark, folder):
    training_sales = [
        make_sale_line(f"{year}{n}", 100 * n + year, year, f"A{n} 1")
        for year in (2021, 2022)
        for n in (1, 9)
    ]

    def predict_prices(holdout_price):
        holdout_sales = [
            make_sale_line(str(n), holdout_price, 2024, postcode)
            for n, postcode in enumerate(["A1 1", "A9 1", "B1", " "])
        ]
        tables = folder(
            price_paid=training_sales + holdout_sales,
            postcode_directory=[],
            flood_features=[],
            erosion_zones=[],
        )
        rows = prices.sale_price_model(spark, tables).collect()
        return [row.predicted_price for row in sorted(rows)]

    cheap, expensive, unseen, blank = baseline = predict_prices(1)
    assert 0 < cheap < unseen == blank < expensive
    assert predict_prices(10**9) == pytest.approx(baseline)


def test_migration_graphs_ignore_self_loops_and_invalid_flows(spark, folder):
    valid_flows = [
        ("A", "B", 1, 2),
        ("A", "B", 1, 2),
        ("B", "A", None, 4),
        ("a", "b", 1, 8),
        ("b", "a", 1, 0.5),
    ]
    invalid_flows = [("A", "A", 1, 9), ("A", None, 1, 9)] + [
        ("A", "Z", 1, n) for n in (0, -1, None, math.nan, math.inf)
    ]
    tables = folder(migration_flows=valid_flows + invalid_flows)
    assert dict(
        migration.migration_attraction_rank(spark, tables).collect()
    ) == pytest.approx(dict.fromkeys("ABab", 0.25))
    markets = sorted(migration.migration_market_areas(spark, tables).collect())
    assert [row[1:3] for row in markets] == [("A", 2), ("A", 2), ("a", 2), ("a", 2)]


def test_heatwaves_span_year_boundaries_and_end_at_gaps(spark, folder):
    tas_by_day = {
        (2050, 12, 29): 304,
        (2050, 12, 30): 306.15,
        (2050, 12, 31): 330,
        (2051, 1, 1): 304,
        (2051, 1, 2): 303.15,
        (2051, 1, 3): 304,
        (2051, 1, 4): 304,
        (2051, 1, 5): math.nan,
        (2051, 1, 6): 304,
    }
    tables = folder(
        climate_readings=[
            (1, 1, *day, tas, None, "f") for day, tas in tas_by_day.items()
        ]
    )
    assert heat.heatwave_spells(spark, tables).collect() == [
        (1, 2050, 12, 29, 3, pytest.approx(33))
    ]
