"""Edge-case tests that compare query output with hand-calculated results. All data is synthetic."""

from __future__ import annotations

import math
from datetime import date, datetime

from pytest import approx

from highground.queries import heat, layers, migration, prices, sales
from tests import formats
from tests.brute import box
from tests.village import make_sale_line

INVALID_SALES = {
    "no_postcode": [
        make_sale_line("1", 5, 2020, "NA"),
        make_sale_line("2", "", 2020, ""),
    ],
    "unreadable_price": [make_sale_line("3", "5k", 2020, "A1")],
    "price_out_of_range": [
        make_sale_line("4", 0, 2020, "A1"),
        make_sale_line("5", -1, 2020, "A1"),
        make_sale_line("6", "1e15", 2020, "A1"),
    ],
    "unreadable_date": [make_sale_line("7", 5, 2021, "A1").replace("06-01", "02-29")],
    "not_standard": [
        make_sale_line("8", 5, 2020, "A1", "D").replace("SHIRE,A", "SHIRE,B")
    ],
    "not_an_addition": [make_sale_line("9", 5, 2020, "A1", "C")],
    "kept": [
        make_sale_line("10", 0.5, 2020, " a1", town="ash ").replace("06-01", "02-29"),
        *[make_sale_line("11", 5, 2001, "A1", town="ASH")] * 2,
        make_sale_line("12", 5, 2010, " ", town="").replace(",D,", ",d,"),
    ],
}
INVALID_LINES = [line for lines in INVALID_SALES.values() for line in lines]


def make_sales(postcode: str, year: int, *amounts: float) -> list[str]:
    return [
        make_sale_line(f"{postcode} {amount}", amount, year, postcode)
        for amount in amounts
    ]


def readings(
    cell: int, member: int, year: int, *temperatures: float | None, month: int = 7
) -> list[tuple]:
    return [
        (cell, member, year, month, day, tas, "degC", "f")
        for day, tas in enumerate(temperatures, 1)
    ]


def test_dropped_sales_are_counted_under_first_failed_check(spark, folder):
    tables = folder(price_paid=INVALID_LINES)
    actual = sales.sales_drop_reasons(spark, tables).collect()
    assert sorted(actual) == sorted(
        ("f", reason, len(lines)) for reason, lines in INVALID_SALES.items()
    )
    assert sales.ingest_summary(spark, tables).collect() == [
        (13, 4, 9, approx(900 / 13), date(2001, 6, 1), date(2020, 2, 29), 2, 1)
    ]


def test_ingest_accounts_for_every_line_in_each_file(spark, folder):
    contents = [
        *(("full", line) for line in [*INVALID_LINES, '"cut', "short,5"]),
        ("void", ""),
        ("void", INVALID_LINES[-1] + ","),
    ]
    updates = [
        (n, name, datetime(2025, 1, 1), line) for n, (name, line) in enumerate(contents)
    ]
    assert sorted(
        sales.ingest_sales_files(spark, folder(price_paid_updates=updates)).collect()
    ) == [
        ("full", 15, 1, 14, 1, 3, 1, 1, 2, 4),
        ("void", 2, 2, 0, 0, 0, 0, 0, 0, 0),
    ]


def test_sales_profile_interpolates_quartiles_keeps_eleven_years_and_breaks_ties_by_name(
    spark, folder
):
    lines = [
        make_sale_line(str(n), 10 * n, 2024, f"A{n % 2} {n % 3}", town=f"T{n:02}")
        for n in range(1, 22)
    ]
    lines += [
        make_sale_line("NA", 220, 2014, " ", town="T21"),
        make_sale_line("x", 230, 2013, "9", town="Z"),
    ]
    lines += [make_sale_line("y", 240, 2013, "9", town="Z").replace(",D,", ",,")]
    actual = {}
    for section, item, value in sales.sales_profile(
        spark, folder(price_paid=lines)
    ).collect():
        actual.setdefault(section, {})[item] = value
    quartiles = {"p25": 67.5, "p50": 125, "p75": 182.5}
    assert actual == {
        "price": approx(
            {"count": 24, "mean": 125, "std": math.sqrt(5_000), "min": 10, "max": 240}
            | quartiles
        ),
        "property_type": {"D": 23},
        "median_by_year": {"2013": 235, "2014": 220, "2024": 110},
        "recent_sales": {"2014": 1, "2024": 21},
        "top_towns": {"Z": 2} | {f"T{n:02}": 1 for n in range(1, 20)},
        "coverage": {"postcodes": 8, "missing_postcodes": 0, "districts": 2},
    }


def test_repeat_sales_deduplicates_same_day_sales_and_requires_house_number(
    spark, folder
):
    history = [
        (0.5, 2000, "1a"),
        (100, 2001, " 1A"),
        (150, 2001, "1A"),
        (300, 2004, "1a"),
        (7, 2002, "2"),
    ]
    history += [(1, 2000, ""), (2, 2001, "")]
    tables = folder(
        price_paid=[
            make_sale_line("1", price, year, "A1", house=house)
            for price, year, house in history
        ]
    )
    assert sorted(prices.repeat_sales(spark, tables).collect()) == [
        ("A1", "1A", "", "ROAD", date(2001, 6, 1), 150, date(2000, 6, 1), 0, 365, None),
        ("A1", "1A", "", "ROAD", date(2004, 6, 1), 300, date(2001, 6, 1), 150, 1096, 2),
    ]


def test_price_exactly_five_times_median_is_not_an_outlier(spark, folder):
    lines = make_sales("A1", 2020, 19, 20, 90, 110, 500, 501) + make_sales(
        "A1", 2021, 1, 100, 100, 9_999
    )
    lines += make_sales("B1", 2020, 1, 1, 50, 50, 50) + make_sales(
        "7", 2020, 1, 50, 50, 50, 50
    )
    assert sorted(prices.price_outliers(spark, folder(price_paid=lines)).collect()) == [
        ("A1 19", "A1", 2020, 19, 100, 6, "low"),
        ("A1 501", "A1", 2020, 501, 100, 6, "high"),
        *[("B1 1", "B1", 2020, 1, 50, 5, "low")] * 2,
    ]


def test_forecast_requires_sales_in_three_of_last_eleven_years(spark, folder):
    lines = (
        make_sales("A1", 2013, 9_999)
        + make_sales("A1", 2014, 50, 150)
        + make_sales("A1", 2015, 200, 0.5)
    )
    lines += (
        make_sales("A1", 2017, 800)
        + make_sales("B1", 2013, 1)
        + make_sales("B1", 2023, 1)
        + make_sales("B1", 2024, 1)
    )
    actual = prices.district_price_forecast(spark, folder(price_paid=lines)).collect()
    assert actual == [("A1", 3, approx(2), 2025, approx(100 * 2**11))]


def test_download_audit_marks_request_failed_only_if_all_attempts_fail(spark, folder):
    one_feature_page, two_feature_page = (
        formats.make_feature_collection(
            [formats.make_feature([[box(0, 0, 1, 1)]])] * count
        )
        for count in (1, 2)
    )
    pages = [
        (1, 0, "<error/>"),
        (1, 0, two_feature_page),
        (1, 0, two_feature_page),
        (1, 2, one_feature_page),
        (1, 4, None),
        (2, 0, formats.make_feature_collection([])),
    ]
    tables = folder(flood_pages=[(n, "FZ3", *page) for n, page in enumerate(pages)])
    actual = sorted(layers.flood_download_audit(spark, tables).collect())
    assert actual == [("FZ3", 1, 3, 1, 5, 2, 3), ("FZ3", 2, 1, 0, 1, 0, 0)]


def test_reprojection_converts_only_lonlat_vertices_and_skips_repair(
    spark, folder, caplog
):
    # The control point in Ordnance Survey's guide to its coordinate systems.
    control_point = formats.wkb(
        [[[(1 + 42 / 60 + 57.8663 / 3600, 52 + 39 / 60 + 28.8282 / 3600)]]]
    )
    open_rings = formats.wkb([[[(1, 2), (1, 2)]], [[(3, 4)], [(5, 6)]]])
    zones = [
        (1, 4326, control_point),
        (2, 27700, open_rings),
        (3, 3857, open_rings),
        (4, 27700, b"?"),
    ]
    tables = folder(
        erosion_zones=[(key, None, epsg, blob, None, None) for key, epsg, blob in zones]
    )
    assert sorted(layers.reproject_polygons(spark, tables).collect()) == [
        (1, 1, 1, 1, approx(651_409.8, abs=5), approx(313_177.4, abs=5)),
        (2, 1, 1, 1, 1, 2),
        (2, 1, 1, 2, 1, 2),
        (2, 2, 1, 1, 3, 4),
        (2, 2, 2, 1, 5, 6),
    ]
    assert "1 erosion zones are in an unsupported" in caplog.text


def test_vertex_centre_includes_closing_vertex(spark, folder):
    shapes = {
        "plain": [[box(0, 0, 10, 10)]],
        "holed": [[box(0, 0, 10, 10), box(4, 2, 9, 7)]],
        "void": [],
    }
    tables = folder(
        area_boundaries=[
            (formats.wkb(shape), code, code) for code, shape in shapes.items()
        ]
    )
    assert sorted(layers.area_vertex_centre(spark, tables).collect()) == [
        ("holed", 10, 5, 4),
        ("plain", 5, 4, 4),
    ]


def test_heat_by_decade_averages_members_first_and_counts_only_years_with_data(
    spark, folder
):
    rows = readings(1, 1, 2039, 29, 25, 30) + readings(1, 2, 2039, 33, 33, 30)
    rows += (
        readings(1, 1, 2040, 31, 31, 31)
        + readings(1, 1, 2049, 0)
        + readings(1, 1, 2045, None)
    )
    assert sorted(
        heat.heat_by_decade(spark, folder(climate_readings=rows)).collect()
    ) == [
        (1, 2030, 1, 1, 1, "negligible"),
        (1, 2040, 2, 3, 1.5, "low"),
    ]


def test_ensemble_spread_aggregates_each_member_separately(spark, folder):
    rows = (
        readings(1, 1, 2050, 29, 25)
        + readings(1, 1, 2050, 33, 33)
        + readings(1, 2, 2050, 31, 31)
    )
    rows += (
        readings(1, 3, 2050, 30)
        + readings(1, 4, 2050, *[31] * 8)
        + readings(1, 5, 2050, None)
    )
    rows += readings(1, 3, 2060, 40, month=12)
    assert heat.ensemble_spread(spark, folder(climate_readings=rows)).collect() == [
        (1, 4, 0, 0.075, 0.4)
    ]


def test_warming_trend_weights_each_summer_equally(spark, folder):
    rows = (
        readings(1, 1, 2040, 19, 21)
        + readings(1, 1, 2050, 24, month=6)
        + readings(1, 1, 2060, 22, month=8)
    )
    rows += (
        readings(1, 1, 2055, 99, month=9)
        + readings(2, 1, 2040, 1)
        + readings(2, 1, 2041, 2)
    )
    actual = heat.cell_warming_trend(spark, folder(climate_readings=rows)).collect()
    assert actual == [(1, 3, approx(1), approx(22), approx(math.sqrt(2)))]


def test_corridors_break_ties_by_code_and_compute_share_over_all_positive_totals(
    spark, folder
):
    outflows = [
        ("B", 0.3),
        ("C", 0.1),
        ("C", 0.2),
        ("D", 5),
        ("D", -1),
        ("E", 3),
        ("F", 2.2),
        ("G", 0.2),
    ]
    outflows += [("H", -7), ("A", 9), (None, 9), ("E", math.nan)]
    flows = [("A", code, 1, moves) for code, moves in outflows] + [("D", "A", 1, -2)]
    assert sorted(
        migration.migration_corridors(spark, folder(migration_flows=flows)).collect()
    ) == [
        ("A", 1, "D", 4, -2, approx(40)),
        ("A", 2, "E", 3, 0, approx(30)),
        ("A", 3, "F", 2.2, 0, approx(22)),
        ("A", 4, "B", 0.3, 0, approx(3)),
        ("A", 5, "C", 0.3, 0, approx(3)),
    ]
