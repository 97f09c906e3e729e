"""Tests for multi-input queries on a synthetic county with hand-calculated scores.

Areas A, B and C lie side by side. D meets C at a corner only, and E overlaps C.

    postcode  area  flood  erosion   migration  growth  hot days  score
    AA1 1     A     FZ3    none      lowest     0       0         27.5
    AA1 2     A     FZ2    critical  lowest     0       0         20
    BB1 1     B     none   none      highest    100     2         92.5
    BB1 2     B     other  low       highest    100     2         87.5
    CC1 1     C     FZ2    critical  lowest     0       2         20
    CC1 2     -     none   none      middle     0       2         62.5
"""

from __future__ import annotations

import json
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime

import numpy as np
import pytest
from pytest import approx

from highground.kernels import geodesy
from highground.plans.exposure import compute_flood_price_gap
from highground.plans.reports import build_leaderboard
from highground.queries import exposure, heat, migration, postcodes, scores
from tests import formats
from tests.brute import box
from tests.village import make_sale_line

WEST, SOUTH = 400_000, 300_000
EASTINGS = {
    "AA1 1": 200,
    "AA1 2": 600,
    "BB1 1": 1200,
    "BB1 2": 1600,
    "CC1 1": 2500,
    "CC1 2": 5000,
}

QUERIES = (
    postcodes.assign_area,
    postcodes.worst_erosion_zone,
    postcodes.unlocated_sales,
    heat.climate_grid_coverage,
    migration.migration_between_bands,
    exposure.area_flood_exposure,
    exposure.property_value_at_risk,
    exposure.flood_price_gap,
    exposure.multi_hazard_cube,
    scores.area_scores_with_heat,
    scores.risk_category_shares,
    scores.signal_extremes,
    scores.area_leaderboard,
    scores.weight_sensitivity,
    scores.best_postcodes_in_budget,
    scores.area_neighbour_scores,
)


def square(west: int, south: int, side: int) -> list:
    return [[box(WEST + west, SOUTH + south, WEST + west + side, SOUTH + south + side)]]


def square_around(postcode: str) -> list:
    return square(EASTINGS[postcode] - 50, 450, 100)


def eastings_to_degrees(*eastings: int) -> tuple[np.ndarray, np.ndarray]:
    return geodesy.to_degrees(
        WEST + np.array(eastings, float), np.full(len(eastings), SOUTH + 500.0)
    )


def county() -> dict[str, list]:
    sales = [
        ("AA1 1", "1", 2018, 300_000),
        ("AA1 1", "1", 2023, 200_000),
        ("AA1 1", "2", 2023, 400_000),
        ("AA1 2", "1", 2024, 300_000),
        ("BB1 1", "1", 2018, 150_000),
        ("BB1 1", "1", 2023, 300_001),
        ("BB1 2", "1", 2023, 299_999),
        ("CC1 1", "1", 2018, 70),
        ("CC1 1", "1", 2018, 90),
        ("CC1 2", "1", 2022, 80),
        ("ZZ1 1", "1", 2001, 5),
        ("ZZ1 1", "1", 2002, 6),
        ("ZZ1 2", "1", 2003, 7),
    ]
    floods = [
        ("AA1 1", "FZ3"),
        ("AA1 1", "FZ2"),
        ("AA1 2", "FZ2"),
        ("BB1 2", "other"),
        ("CC1 1", "FZ2"),
    ]
    erosion = [
        ("AA1 2", "11", "x"),
        ("AA1 2", "11.0", "40"),
        ("AA1 2", None, "50"),
        ("BB1 2", "0.5", "1"),
    ]
    erosion += [("CC1 1", "3", "9"), ("CC1 1", "12", "2e1")]
    areas = {
        "A": (0, 0, 1000),
        "B": (1000, 0, 1000),
        "C": (2000, 0, 1000),
        "D": (3000, 1000, 1000),
    }
    areas["E"] = (2400, 400, 200)
    lon, lat = eastings_to_degrees(*EASTINGS.values())
    return {
        "price_paid": [
            make_sale_line("1", price, year, postcode, house=house)
            for postcode, house, year, price in sales
        ],
        "postcode_directory": [
            *zip(EASTINGS, lat, lon, strict=True),
            (" zz1 2", 99.999999, 0),
        ],
        "flood_features": [
            (n, zone, None, 27700, json.dumps(formats.geojson(square_around(postcode))))
            for n, (postcode, zone) in enumerate(floods)
        ],
        "erosion_zones": [
            (
                n,
                near_term,
                27700,
                formats.wkb(square_around(postcode)),
                f"Shore {n}",
                long_term,
            )
            for n, (postcode, near_term, long_term) in enumerate(erosion)
        ],
        "area_boundaries": [
            (formats.wkb(square(*extent)), code, f"Area {code}")
            for code, extent in areas.items()
        ],
        "migration_flows": [
            ("A", "B", 17, 3),
            ("A", "B", 0, 1),
            ("C", "B", 18, 4),
            ("A", "C", 65, None),
            ("D", "B", -1, 2),
            ("X", "B", None, 1),
            ("X", "X", 30, 9),
        ],
        "climate_axes": [
            ("g", name, n, degrees)
            for name, axis in zip(
                ("lon", "lat"), eastings_to_degrees(0, 2000), strict=True
            )
            for n, degrees in enumerate(axis)
        ],
        "climate_cells": [(1, "g", 0, 0), (2, "g", 1, 1), (0, "g", 0, 0)],
        "climate_readings": [(1, 1, 2050, 7, 1, 20, None, "f")]
        + [(2, 1, 2050, 7 + n // 30, 1 + n % 30, 35, None, "f") for n in range(40)],
    }


@pytest.fixture(scope="module")
def result(spark, folder):
    """Yield a function that returns a query's sorted rows. Small jobs mostly wait, so queries run concurrently."""
    tables = folder(**county())
    pool = ThreadPoolExecutor(4)
    futures = {
        query: pool.submit(lambda q: sorted(q(spark, tables).collect()), query)
        for query in QUERIES
    }
    yield lambda query: futures[query].result()
    pool.shutdown(cancel_futures=True)


def test_assign_area_picks_smallest_code_when_areas_overlap(result):
    assert result(postcodes.assign_area)[3:] == [
        ("BB1 2", "B", "Area B", 1),
        ("CC1 1", "C", "Area C", 2),
        ("CC1 2", None, None, 0),
    ]


def test_worst_erosion_zone_takes_all_fields_from_same_zone(result):
    assert result(postcodes.worst_erosion_zone) == [
        ("AA1 2", 0, "Shore 0", 11, "critical", None, 3),
        ("BB1 2", 3, "Shore 3", 0.5, "low", 1, 1),
        ("CC1 1", 5, "Shore 5", 12, "critical", 20, 2),
    ]


def test_unlocated_sales_reports_first_matching_reason_per_postcode(result):
    assert result(postcodes.unlocated_sales) == [
        ("CC1 2", "no_area", 1, 80, datetime(2022, 6, 1)),
        ("ZZ1 1", "not_listed", 2, 11, datetime(2002, 6, 1)),
        ("ZZ1 2", "no_coordinates", 1, 7, datetime(2003, 6, 1)),
    ]


def test_grid_coverage_excludes_cells_without_readings(result):
    assert result(heat.climate_grid_coverage) == [
        approx((1, 0, 2, 400, 600), abs=0.01),
        approx((2, 2, 4, 1175, 3000), abs=0.01),
    ]


def test_migration_between_bands_groups_by_age(result):
    assert result(migration.migration_between_bands) == [
        ("E", "A", "0-17", 2, 4),
        ("E", "A", "18-29", 1, 4),
        ("E", "E", "65+", 1, 0),
        ("unscored", "A", "unknown", 2, 3),
    ]


def test_flood_exposure_ranks_by_count_then_code(result):
    assert [row[2:] for row in result(exposure.area_flood_exposure)] == [
        (2, 1, 1, 100, 1),
        (2, 0, 0, 0, 3),
        (1, 0, 1, 100, 2),
        (0, 0, 0, None, 4),
        (0, 0, 0, None, 5),
    ]


def test_property_value_uses_latest_sale_and_breaks_ties_by_highest_price(result):
    assert result(exposure.property_value_at_risk) == [
        ("A", "both", 1, 300_000),
        ("A", "flood", 2, 600_000),
        ("B", "erosion", 1, 299_999),
        ("B", "neither", 1, 300_001),
        ("C", "both", 1, 90),
    ]


def test_price_gap_excludes_sales_in_unrecognised_flood_zones(result):
    assert result(exposure.flood_price_gap) == [
        ("A", 2018, 1, 0, 300_000, None, None),
        ("A", 2023, 2, 0, 300_000, None, None),
        ("A", 2024, 1, 0, 300_000, None, None),
        ("B", 2018, 0, 1, None, 150_000, None),
        ("B", 2023, 0, 1, None, 300_001, None),
        ("C", 2018, 2, 0, 80, None, None),
    ]


def test_price_gap_divides_exposed_median_by_dry_median(frame):
    sales = [
        ("wet", 2020, 30),
        ("dry", 2020, 40),
        ("dry", 2020, 80),
        ("wet", 2021, 1),
        ("dry", 2021, 0),
    ]
    postcodes_df = frame(
        [("wet", "A", "FZ3"), ("dry", "A", "none")],
        "postcode string, area_code string, flood_zone string",
    )
    gaps_df = compute_flood_price_gap(
        frame(sales, "postcode string, year int, price bigint"), postcodes_df
    )
    assert [row.price_ratio for row in sorted(gaps_df.collect())] == [0.5, None]


def test_hazard_cube_includes_all_subtotals(result):
    cube = {row[:3]: row[3:] for row in result(exposure.multi_hazard_cube)}
    assert np.sum([*cube.values()], axis=0).tolist() == [8 * 6, 8 * 10]
    assert cube["(all)", "(all)", "(all)"] == (6, 10)
    assert cube["FZ2", "critical", "(all)"] == (2, 3)
    assert cube["(all)", "none", "low"] == (2, 3)
    assert cube["FZ3", "none", "negligible"] == (1, 3)


def test_heat_changes_score_by_up_to_seven_and_a_half_points(result):
    assert result(scores.area_scores_with_heat) == [
        ("A", 2, 1, 31.25, "D — At Risk", 23.75),
        ("B", 2, 0, 82.5, "A — Very Attractive", 90),
        ("C", 1, 0, 12.5, "E — High Risk", 20),
    ]


def test_labels_rank_by_count_then_code_point(result):
    rows = sorted(
        result(scores.risk_category_shares), key=lambda row: (row.layer, row.label_rank)
    )
    expected_counts = {
        "area_band": {"E — High Risk": 2, "A — Very Attractive": 1},
        "erosion": {"none": 3, "critical": 2, "low": 1},
        "flood": {"FZ2": 2, "none": 2, "FZ3": 1, "other": 1},
        "heat": {"low": 4, "negligible": 2},
        "migration": {"strong_decline": 3, "strong_growth": 2, "unknown": 1},
    }
    assert rows == [
        (layer, label, count, approx(100 * count / sum(counts.values())), rank)
        for layer, counts in expected_counts.items()
        for rank, (label, count) in enumerate(counts.items(), 1)
    ]


def test_signal_extremes_use_same_overall_rank_for_top_and_bottom(result):
    rankings = {
        "climate_score": {"B": 90, "A": 23.75, "C": 20},
        "net_migration": {"B": 11, "X": -1, "D": -2, "A": -4, "C": -4},
        "price_growth_pct": {"BB1": 100, "AA1": 0, "CC1": 0},
    }
    assert result(scores.signal_extremes) == [
        (measure, side, rank, *entry)
        for measure, ranking in rankings.items()
        for side in (["top"] if measure == "price_growth_pct" else ["bottom", "top"])
        for rank, entry in enumerate(ranking.items(), 1)
    ]


def test_leaderboard_ranks_from_top_and_bottom(result):
    assert [row[:3] for row in result(scores.area_leaderboard)] == [
        *(("bottom", f"0{rank}", code) for rank, code in enumerate("CAB", 1)),
        *(("top", f"0{rank}", code) for rank, code in enumerate("BAC", 1)),
    ]


def test_leaderboard_bottom_list_breaks_ties_by_descending_code(frame):
    schema = (
        "area_code string, area_name string, climate_score double, score_band string"
    )
    rows = sorted(
        build_leaderboard(
            frame([(code, None, 50, None) for code in "ABCDEFGHIJKL"], schema)
        ).collect()
    )
    assert "".join(row.area_code for row in rows) == "LKJIHGFEDC" + "ABCDEFGHIJ"


def test_excluding_erosion_weight_improves_rank_of_eroding_area(result):
    actual = {row[:2]: row[2:] for row in result(scores.weight_sensitivity)}
    assert len(actual) == 15
    assert actual["base", "A"] == approx((23.75, 2, 0))
    assert actual["no_erosion", "A"] == approx((13.75 / 0.8, 3, -1))
    assert actual["no_erosion", "C"] == approx((20 / 0.8, 2, 1))
    assert actual["no_flood", "B"] == approx((65 / 0.75, 1, 0))


def test_budget_filter_includes_median_equal_to_budget(result):
    assert result(scores.best_postcodes_in_budget) == [
        ("A", 1, "AA1 1", 27.5, 300_000, 2),
        ("A", 2, "AA1 2", 20, 300_000, 1),
        ("B", 1, "BB1 2", 87.5, 299_999, 1),
    ]


def test_corner_touching_and_overlapping_areas_are_not_neighbours(result):
    assert result(scores.area_neighbour_scores) == [
        ("A", 23.75, 1, 90, "B", 90),
        ("B", 90, 2, 21.875, "A", 23.75),
        ("C", 20, 1, 90, "B", 90),
        ("D", None, 0, None, None, None),
        ("E", None, 0, None, None, None),
    ]
