from __future__ import annotations

import math
from datetime import datetime

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from highground import config
from highground.functions import geometry, labels, numbers, projection, roles, text
from highground.functions.geometry import GEOMETRY
from highground.kernels import geodesy
from tests import formats
from tests.brute import box


@pytest.fixture
def evaluate(frame):
    def run(function, values, data_type="string"):
        df = frame([(value,) for value in values], f"value {data_type}").select(
            function("value")
        )
        return [row[0] for row in df.collect()]

    return run


def test_null_if_missing_matches_only_exact_tokens(evaluate):
    non_missing = [" ", "na", " NA", "NONE", "A,N", "N/A,", ",,"]
    assert (
        evaluate(text.null_if_missing, [*text.MISSING_TOKENS, None, *non_missing])
        == [None] * 10 + non_missing
    )


def test_normalise_code_and_title_case_match_python(evaluate):
    values = [
        " sw1a 1aa ",
        "\tab\xa0",
        "STOKE-ON-TRENT",
        "KING'S LYNN",
        "pont-y-ŵr ",
        "ÉCOLE  2B",
        "a",
        " ",
        "x  y",
    ]
    assert evaluate(text.normalise_code, [*values, None]) == [
        v.strip().upper() for v in values
    ] + [None]
    assert evaluate(text.title_case, [*values, None]) == [
        v.strip().title() for v in values
    ] + [None]


def test_postcode_district_extracts_leading_letters_and_digits(evaluate):
    cases = {"SW1A 1AA": "SW1", "E123": "E12", "ABC1": None, "": None, " A1": None}
    assert evaluate(text.postcode_district, cases) == list(cases.values())


def test_decimals_are_parsed_strictly(evaluate):
    cases = {"12": 12, "\xa0-1.5e2\t": -150, "+.5": 0.5, "5.": 5, "007": 7, "9\n": 9}
    rejected = [
        "1,000",
        "£5",
        "1e999",
        "Infinity",
        "NaN",
        "1d",
        "0x10",
        "1 2",
        "",
        ".",
        "\x015",
    ]
    assert evaluate(text.parse_decimal, [*cases, *rejected]) == [*cases.values()] + [
        None
    ] * len(rejected)


def test_timestamps_are_parsed_strictly(evaluate):
    cases = {
        "2020-02-29": datetime(2020, 2, 29),
        " 2019-05-13 00:07\xa0": datetime(2019, 5, 13, 0, 7),
        "2019-03-31T01:30:05": datetime(2019, 3, 31, 1, 30, 5),
    }
    rejected = [
        "2019-02-29",
        "2019-5-13",
        "2019",
        "13/05/2019",
        "2019-05-13 24:00",
        "2019-05-13T10:00Z",
    ]
    assert evaluate(text.parse_timestamp, [*cases, *rejected]) == [*cases.values()] + [
        None
    ] * len(rejected)


def test_rounding_matches_numpy(evaluate):
    values = np.arange(-3000, 3000) / 1000
    rounded = evaluate(
        lambda name: numbers.round_half_even(F.col(name), 2), values, "double"
    )
    assert rounded == values.round(2).tolist()
    assert math.copysign(1, rounded[2999]) == 1


def test_clip_preserves_null_and_min_max_scale_maps_constant_to_zero(evaluate):
    assert evaluate(
        lambda c: numbers.clip(F.col(c), 1.0, 2.0), [0, 1.5, 3, None], "double"
    ) == [1, 1.5, 2, None]
    assert evaluate(
        lambda c: numbers.min_max_scale(F.col(c), 3.0, 3.0), [3], "double"
    ) == [0]


@pytest.mark.parametrize(
    ("bands", "values", "expected"),
    [
        (
            config.EROSION_BANDS,
            [-1, 0, 0.5, 2, 10, 10.1, None],
            "none none low medium high critical unknown",
        ),
        (
            config.HEAT_BANDS,
            [1, 5, 15, 30, 30.05, math.nan],
            "negligible low moderate high extreme unknown",
        ),
        (
            config.MIGRATION_BANDS,
            [-5, -1, 1, 5.01],
            "strong_decline mild_decline stable strong_growth",
        ),
        (config.SCORE_BANDS, [29.99, 30, 45, 60, 75, None], "E D C B A None"),
        (
            config.AGE_BANDS,
            [-1, 0, 17, 18, 64, 65, None],
            "unknown 0-17 0-17 18-29 30-64 65+ unknown",
        ),
    ],
)
def test_band_boundaries(evaluate, bands, values, expected):
    actual = evaluate(lambda name: labels.band(name, bands), values, "double")
    assert [str(label).split()[0] for label in actual] == expected.split()


def test_first_label_prefers_listed_then_smallest(frame):
    groups = {
        1: ["FZ2", "FZ3", None],
        2: ["fz3", "FZ2 ", None],
        3: [None],
        4: ["A", "FZ2"],
    }
    df = frame(
        [(key, label) for key in groups for label in groups[key]],
        "key int, label string",
    )
    result_df = df.groupBy("key").agg(labels.first_label("label", config.FLOOD_ZONES))
    assert dict(result_df.collect()) == {1: "FZ3", 2: "FZ2 ", 3: None, 4: "FZ2"}


def test_settings_are_validated():
    with pytest.raises(ValueError, match="sum to 1"):
        config.Weights(flood=0.25 + 1e-8)
    with pytest.raises(ValueError, match="ascending"):
        config.Bands((2, 1), ("a", "b", "c"))
    with pytest.raises(ValueError, match="baseline"):
        config.GrowthPeriods((2017, 2022))
    assert config.WEIGHTS.without("flood").heat == pytest.approx(0.2)


def test_field_name_lookup_is_consistent_in_python_and_spark(evaluate):
    schema_versions = [
        ["FID", "LAD_NAME", "LAD23NMW", "LAD23CD", "LAD23NM"],
        ["id", "geo_code", "WNM"],
        ["ref", "name"],
    ]
    for role, expected in (
        (roles.AREA_CODE, ["LAD23CD", "geo_code", "ref"]),
        (roles.AREA_NAME, ["LAD23NM", None, None]),
    ):
        assert [
            roles.find_field_name(names, role) for names in schema_versions
        ] == expected
        assert (
            evaluate(
                lambda c, role=role: roles.find_field_name_expr(c, role),
                schema_versions,
                "array<string>",
            )
            == expected
        )


def test_projection_matches_published_worked_example():
    lat, lon = np.radians([52 + 39 / 60 + 27.2531 / 3600, 1 + 43 / 60 + 4.5177 / 3600])
    assert geodesy.project(lon, lat) == pytest.approx(
        (651409.903, 313177.270), abs=1e-3
    )


@given(st.floats(-9, 3), st.floats(49, 61))
def test_degrees_to_grid_round_trip(lon, lat):
    round_tripped = geodesy.to_degrees(
        *geodesy.to_grid(np.array([lon]), np.array([lat]))
    )
    assert np.concatenate(round_tripped) == pytest.approx([lon, lat], abs=1e-9)


def test_point_projection_matches_vertex_projection(frame):
    lon, lat = np.random.default_rng(1).uniform((-9, 49), (3, 61), (200, 2)).T
    points_df = projection.with_grid_coordinates(
        frame(zip(lon, lat, strict=True), "lon double, lat double")
    )
    assert np.array(points_df.select("x", "y").collect()).T == pytest.approx(
        np.array(geodesy.to_grid(lon, lat)), abs=1e-6
    )


def test_rotated_grid_is_centred_on_britain(frame):
    lon, lat = projection.unrotate_coordinates("a", "b")
    df = frame([(0, 0), (360, 0), (0, 2), (1, 0)], "a double, b double")
    *on_meridian, east = df.select(projection.wrap_longitude(lon), lat).collect()
    assert np.array(on_meridian) == pytest.approx(
        np.array([(-2.5, 52.5), (-2.5, 52.5), (-2.5, 54.5)])
    )
    assert east[0] > -2.5


def test_repair_closes_drops_and_orients_rings(frame):
    square, hole = box(0, 0, 10, 10), box(4, 4, 6, 6)
    line = [(0.1, 0.7), (0.2, 0.9), (0.4, 1.3)]
    bow_tie = [(0, 0), (2, 2), (2, 0), (0, 2), (0, 0)]
    cases = [
        ([[square[:-1]]], 27700, [[square]]),
        ([[[square[0], *square, square[0]]]], 27700, [[square]]),
        ([[square[::-1], line, hole]], 27700, [[square, hole[::-1]]]),
        ([[line, hole], [], [[]], [square]], 27700, [[square]]),
        ([[bow_tie]], 27700, [[bow_tie]]),
        ([[square], [[(0, 0), (math.inf, 1), (1, None)]]], 27700, []),
        ([[square]], 3857, []),
        ([[square]], None, []),
        (None, 27700, []),
    ]
    df = frame([case[:2] for case in cases], f"geometry {GEOMETRY}, epsg int")
    repaired_once = geometry.repair("geometry", "epsg")
    actual = df.select(repaired_once, geometry.repair(repaired_once, "epsg")).collect()
    assert actual == [(expected, expected) for *_, expected in cases]


def test_wkb_parser_reads_dialects_and_rejects_malformed_input(evaluate):
    shape = [[box(0, 0, 9, 9), box(1, 1, 2, 2)], [box(20, 0, 21, 1)]]
    shape_with_z = [[[(x, y, 5) for x, y in box(20, 0, 21, 1)]]]
    valid_blobs = [
        formats.wkb(shape),
        formats.wkb(shape, ">"),
        formats.wkb(shape_with_z, kind=1003),
        formats.wkb(shape_with_z, kind=0x80000003),
    ]
    # Synthetic blobs that are deliberately malformed or unsupported.
    invalid_blobs = [
        None,
        b"",
        b"\x07junk",
        valid_blobs[0][:-3],
        formats.wkb(shape[1:], kind=2),
    ]
    invalid_blobs += [
        formats.wkb([[[(0, math.nan)]]]),
        valid_blobs[0][:5] + b"\xff" * 4,
    ]
    assert evaluate(
        geometry.polygons_from_wkb, valid_blobs + invalid_blobs, "binary"
    ) == (
        [("MultiPolygon", shape)] * 2
        + [("Polygon", shape[1:])] * 2
        + [(None, [])] * len(invalid_blobs)
    )
    shapes = [shape, shape[:1], []]
    assert evaluate(geometry.polygons_to_wkb, shapes, GEOMETRY) == [
        formats.wkb(geom) for geom in shapes
    ]
