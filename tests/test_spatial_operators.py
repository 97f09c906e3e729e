from __future__ import annotations

import math
import random
from collections import defaultdict
from dataclasses import replace
from itertools import combinations, product

import pytest
from pyspark.sql import functions as F

from highground.functions import geometry
from highground.functions.geometry import GEOMETRY
from highground.operators import containment, coverage, distance
from highground.operators.density import dbscan
from highground.operators.nearest import join_nearest
from highground.operators.outlines import build_outlines
from highground.operators.touching import touching_components
from highground.plans import areas, layers
from tests import brute
from tests.brute import box

MAX_BATCH_ROWS_KEY = "spark.sql.execution.arrow.maxRecordsPerBatch"


@pytest.fixture
def layer(frame):
    return lambda shapes: frame(enumerate(shapes), f"id bigint, geometry {GEOMETRY}")


@pytest.fixture
def points(frame):
    def build(coords, key="name"):
        return frame(
            [(f"p{n:04}", *xy) for n, xy in enumerate(coords)],
            f"{key} string, x double, y double",
        )

    return build


def test_containment_excludes_edges_vertices_and_holes(layer, points):
    shapes = [
        [[box(0, 0, 10, 10), box(4, 4, 6, 6)]],
        [[[(100, -2), (102, 0), (100, 2), (98, 0)]]],
        [[[(200, 0), (204, 4), (204, 0), (200, 4)]]],
    ]
    inside = [(1, 1), (2, 4), (99, 0), (201, 2), (203, 2)]
    outside = [
        (5, 5),
        (4, 5),
        (0, 5),
        (0, 0),
        (5, 10),
        (11, 5),
        (101, 1),
        (101.5, 1.5),
        (202, 2),
        (202, 1),
    ]
    result_df = containment.join_containing(
        points(inside + outside), containment.index_polygons(layer(shapes))
    )
    assert sorted(result_df.select("x", "y").collect()) == inside


@pytest.mark.parametrize(
    ("cell_size", "fixtures"), [(1, []), (4, ["no_broadcast"]), (256, [])]
)
def test_containment_matches_brute_force_at_any_cell_size(
    request, layer, points, cell_size, fixtures
):
    for name in fixtures:
        request.getfixturevalue(name)
    rng = random.Random(cell_size)
    shapes = [brute.random_shape(rng, 15, rng.choice((6, 12, 40))) for _ in range(40)]
    shapes += [
        [],
        [[[]]],
        [[[(3, 3)]]],
        [[box(-1e9, -1e9, 1e9, 0)]],
        [[box(-8, -8, 8, 8)]],
    ]
    coords = [*product(range(-20, 21), repeat=2), (0.5, 0.5), (0.5, 0.5)]
    index = containment.index_polygons(layer([*shapes, None]), cell_size)
    result_df = (
        containment.join_containing_polygons(points(coords), index)
        .fillna(-1)
        .select("x", "y", "id")
    )
    expected = [
        (*point, shape_id)
        for point in coords
        for shape_id in [
            n for n, shape in enumerate(shapes) if brute.inside(point, shape)
        ]
        or [-1]
    ]
    assert sorted(result_df.collect()) == sorted(expected)


def test_multi_pass_join_finds_all_labels_of_overlapping_polygons(layer, points):
    rng = random.Random(14)
    shapes = [brute.random_shape(rng, 6, 5) for _ in range(240)]
    shapes += [shapes[0]] * 450
    coords = [(rng.uniform(-8, 13), rng.uniform(-8, 13)) for _ in range(300)]
    labelled_df = layer(shapes).selectExpr("nullif(id % 2, 0) AS label", "geometry")
    index = containment.index_polygons(labelled_df, cell_size=8)
    result_df = containment.join_any_containing(points(coords), index, first_wave=3)
    assert index.crowded
    assert set(map(tuple, result_df.select("x", "y", "label").collect())) == {
        (*point, n % 2 or None)
        for point in coords
        for n, shape in enumerate(shapes)
        if brute.inside(point, shape)
    }


def test_index_splits_large_ring_into_small_pieces(layer):
    angles = (2 * math.pi * n / 20_000 for n in range(20_000))
    ring = [(9_000 * math.cos(angle), 9_000 * math.sin(angle)) for angle in angles]
    sizes_df = containment.index_polygons(layer([[[ring]]])).pieces.selectExpr(
        "size(piece.edges) AS n"
    )
    max_edges, total_edges = sizes_df.selectExpr("max(n)", "sum(n)").first()
    assert max_edges < 150
    assert total_edges < 1.1 * len(ring)


@pytest.mark.parametrize("search", [{}, {"edges_per_cell": 6, "pairs_per_pass": 0}])
def test_polygon_distance_matches_brute_force(layer, points, search):
    rng = random.Random(6)
    shapes = [brute.random_shape(rng, 90, 15) for _ in range(15)] + [
        [[box(95, -900, 2000, 900)]]
    ]
    shapes += [brute.random_shape(rng, 4, 15) for _ in range(15)]
    coords = [(rng.uniform(-130, 130), rng.uniform(-130, 130)) for _ in range(400)] + [
        (95, 0),
        (75, 500),
    ]
    coords += [(rng.randint(-8, 24), rng.randint(-8, 24)) for _ in range(100)]
    index = containment.index_polygons(layer(shapes), cell_size=8)
    for row in distance.with_polygon_distance(
        points(coords), index, 20, **search
    ).collect():
        min_distance = min(brute.distance((row.x, row.y), shape) for shape in shapes)
        assert row.distance == (
            pytest.approx(min_distance) if min_distance <= 20 else None
        )


def test_comparisons_per_point_stay_bounded_as_layer_density_grows(layer, points):
    rng = random.Random(15)
    points_df = points(
        [(rng.uniform(-100, 612), rng.uniform(-100, 612)) for _ in range(300)]
    )

    def comparisons_per_point(polygon_count: int) -> float:
        corners = (
            (rng.uniform(0, 512), rng.uniform(0, 512)) for _ in range(polygon_count)
        )
        index = containment.index_polygons(
            layer([[box(x, y, x + 3, y + 3)]] for x, y in corners)
        )
        return (
            distance.compute_edge_distances(
                points_df, index, 250, pairs_per_pass=0
            ).count()
            / 300
        )

    sparse = comparisons_per_point(1_000)
    dense = comparisons_per_point(10_000)
    assert dense < 1.5 * sparse < 100


@pytest.mark.parametrize(("k", "pairs_per_pass"), [(1, 0), (3, 0), (3, 10**9)])
def test_join_nearest_matches_brute_force(points, k, pairs_per_pass):
    rng = random.Random(7)

    def make_cluster(x, y, stddev, count):
        return [
            (round(rng.gauss(x, stddev)), round(rng.gauss(y, stddev)))
            for _ in range(count)
        ]

    sites = (
        make_cluster(0, 0, 30, 500)
        + make_cluster(9_000, 400, 2_000, 100)
        + [(7, 7)] * 300
    )
    coords = (
        make_cluster(100, 0, 40, 300)
        + make_cluster(0, 0, 9_000, 60)
        + [(7, 7)] * 50
        + [(-90_000, 5)]
    )
    result_df = join_nearest(
        points(coords), points(sites, "site"), "site", k, pairs_per_pass=pairs_per_pass
    )
    expected = []
    for point_id, (x, y) in enumerate(coords):
        neighbours = sorted(
            ((x - a) ** 2 + (y - b) ** 2, n) for n, (a, b) in enumerate(sites)
        )
        expected += [
            (f"p{point_id:04}", rank + 1, f"p{n:04}", math.sqrt(d))
            for rank, (d, n) in enumerate(neighbours[:k])
        ]
    assert (
        sorted(result_df.select("name", "rank", "site", "distance").collect())
        == expected
    )


@pytest.mark.parametrize(
    ("sites", "expected"), [([], [None]), ([(3, 4), (math.nan, 0), (None, 1)], [5])]
)
def test_join_nearest_with_fewer_than_k_sites(points, sites, expected):
    result_df = join_nearest(points([(0, 0)]), points(sites, "site"), "site", k=3)
    assert [row.distance for row in result_df.collect()] == expected


@pytest.mark.parametrize("probes_per_cell", [4, 1_000])
def test_dbscan_matches_brute_force(points, probes_per_cell):
    rng = random.Random(8)
    coords = [(rng.randint(-90, 90), rng.randint(-90, 90)) for _ in range(300)] + [
        (500, 500)
    ] * 4
    # Pairs of dense cells whose connectivity depends on a single point pair, at or just beyond eps.
    for y, gap in ((700, 10), (1400, 10), (2100, 10.01)):
        coords += [
            (x + rng.random(), y + rng.random()) for x in (700, 719) for _ in range(80)
        ]
        coords += [(705, y), (705 + gap, y), (705.5, y + 6.5)]
    points_df = points(coords)
    rows = dbscan(points_df, "name", 10, 4, probes_per_cell).collect()
    assert {
        row.name: (row.kind, row.cluster_id, row.cluster_size) for row in rows
    } == brute.dbscan({row.name: (row.x, row.y) for row in points_df.collect()}, 10, 4)


@pytest.mark.parametrize("crowded", [False, True])
def test_touching_components_match_brute_force(layer, crowded):
    rng = random.Random(9)
    shapes = [brute.random_shape(rng, 60, 12) for _ in range(70)]
    shapes += [shapes[0]] * 40
    shapes += [
        [[box(1000, 0, 3000, 2000), box(1500, 500, 2500, 1500)]],
        [[box(1600, 600, 1602, 602)]],
        [[box(1100, 100, 1102, 102)]],
        [[box(3000, 2000, 3004, 2004)]],
        [[box(200, 0, 208, 8)]],
        [[box(208, 2, 216, 4)]],
    ]
    index = replace(
        containment.index_polygons(layer(shapes), cell_size=8), crowded=crowded
    )
    result_df = touching_components(index, "id", pieces_per_lane=2)
    labels = {n: n for n in range(len(shapes))} | dict(result_df.collect())
    edges = [
        (a, b)
        for a, b in combinations(range(len(shapes)), 2)
        if brute.shapes_intersect(shapes[a], shapes[b])
    ]
    assert len(index.levels) > 1
    assert brute.partition(labels.items()) == brute.components(labels, edges)


def test_flooded_area_is_exact_with_overlapping_polygons(frame, layer):
    rng = random.Random(10)
    floods = [brute.random_shape(rng, 8, 9, step=50) for _ in range(7)]
    floods += [floods[0], [[box(0, 0, 256, 256)]], [[box(256, 0, 300, 100)]]]
    regions = {
        "holed": [[box(-300, -300, 300, 300), box(-50, -50, 90, 70)]],
        "tangled": brute.random_shape(rng, 3, 12, step=50),
        "overlapping parts": [[box(0, 0, 500, 500)], [box(250, 250, 9000, 600)]],
        "dry": [[box(50_000, 0, 50_010, 10)]],
        "unreadable": [],
    }
    result_df = areas.compute_hazard_coverage(
        frame(regions.items(), f"area_code string, geometry {GEOMETRY}"), layer(floods)
    )
    assert {
        row.area_code: (row.land_m2, row.flooded_m2) for row in result_df.collect()
    } == {
        name: pytest.approx(
            (
                brute.exact_intersection_area([shape]),
                brute.exact_intersection_area([shape], floods),
            )
        )
        for name, shape in regions.items()
    }


@pytest.mark.parametrize(
    "stray", [(0, 0), (400_050_000, 300_100_000)], ids=["origin", "millimetres"]
)
def test_outlier_vertex_keeps_cell_count_bounded(frame, layer, stray):
    floods = [
        [[[(400_000, 300_000), (400_100, 299_900), stray]]],
        [[box(399_900, 299_900, 400_040, 299_990)]],
    ]
    region = [[box(398_000, 298_000, 403_000, 302_000)]]
    union = coverage.union_polygons(containment.index_polygons(layer(floods)))
    assert union.cells.count() < 500
    assert coverage.compute_covered_area(union).first().area == pytest.approx(
        brute.exact_intersection_area(floods)
    )
    boundaries_df = frame([("A", region)], f"area_code string, geometry {GEOMETRY}")
    (row,) = areas.compute_hazard_coverage(boundaries_df, layer(floods)).collect()
    assert (row.land_m2, row.flooded_m2) == pytest.approx(
        (20e6, brute.exact_intersection_area([region], floods))
    )


def reassemble_outlines(rows: list) -> dict[int, list]:
    """Return the rings of each outline, shell first, from either whole-polygon or chunked rows."""
    outlines = defaultdict(dict)
    for row in sorted(rows, key=lambda row: (row.ring_id != 0, row.chunk_no)):
        for ring_index, vertices in enumerate(row.geometry[0]):
            ring = outlines[row.outline_id].setdefault(
                (row.ring_id, ring_index), vertices[:1]
            )
            assert ring[-1] == vertices[0]
            ring += vertices[1:]
    return {
        key: [shell, *sorted(holes)]
        for key, rings in outlines.items()
        for shell, *holes in [rings.values()]
    }


def test_outlines_are_valid_and_independent_of_chunk_size(spark, layer):
    rng = random.Random(11)
    shapes = [brute.random_shape(rng, 12, 14) for _ in range(40)]
    shapes += [
        [
            [
                [(20, 5), (9_000, 5), (9_000, 8_500)],
                [(900, 50), (8_900, 50), (8_900, 8_300)],
            ]
        ]
    ]
    index = containment.index_polygons(
        layer(shapes).withColumn("zone", F.lit(1)), cell_size=8
    )
    union = coverage.union_polygons(index, ["zone"], pieces_per_merge=4)
    rows = (
        build_outlines(union, ["zone"])
        .withColumn("measured", geometry.area())
        .collect()
    )
    polygons = list(reassemble_outlines(rows).values())

    assert [row.area for row in rows] == pytest.approx([row.measured for row in rows])
    assert sum(row.area for row in rows) == pytest.approx(
        coverage.compute_covered_area(union).first().area
    )
    for ring in (ring for polygon in polygons for ring in polygon):
        assert ring[0] == ring[-1]
        assert len(set(ring)) == len(ring) - 1 >= 3
    assert not any(
        brute.edges_cross(*pair) for pair in combinations(brute.edges(polygons), 2)
    )
    for point in ((rng.uniform(-13, 40), rng.uniform(-13, 27)) for _ in range(500)):
        is_covered = any(brute.inside(point, shape) for shape in shapes)
        in_rings = [
            [brute.inside(point, [[ring]]) for ring in polygon] for polygon in polygons
        ]
        assert (
            sum(in_shell and not any(in_holes) for in_shell, *in_holes in in_rings)
            == is_covered
        )

    spark.conf.set(MAX_BATCH_ROWS_KEY, 7)
    try:
        chunks = build_outlines(union, ["zone"], edges_per_row=5).collect()
    finally:
        spark.conf.unset(MAX_BATCH_ROWS_KEY)
    assert max(sum(len(ring) - 1 for ring in row.geometry[0]) for row in chunks) == 5
    assert reassemble_outlines(chunks) == reassemble_outlines(rows)


def test_dissolve_merges_polygons_per_zone_and_detects_holes(frame):
    hollow_square = [
        box(200, 200, 300, 220),
        box(200, 280, 300, 300),
        box(200, 200, 220, 300),
        box(280, 200, 300, 300),
    ]
    self_touching = [
        box(500, 500, 530, 510),
        box(500, 510, 510, 530),
        box(520, 510, 530, 520),
        box(510, 520, 520, 530),
    ]
    rings = [
        ("FZ3", ring)
        for ring in (*hollow_square, box(300, 300, 310, 310), *self_touching)
    ]
    rings += [
        ("FZ2", box(200, 200, 300, 300)),
        ("FZ2", box(300, 200, 40_200, 300)),
        (None, box(1, 1, 2, 2)),
    ]
    flood_df = frame(
        [(zone, [[ring]]) for zone, ring in rings],
        f"flood_zone string, geometry {GEOMETRY}",
    )
    dissolved_df = layers.dissolve(flood_df, "flood_zone").withColumns(
        geometry.geometry_stats()
    )
    assert sorted(
        dissolved_df.select(
            "flood_zone", "ring_count", "vertex_count", "area_m2"
        ).collect()
    ) == [
        ("FZ2", 1, 5, 4_000_000),
        ("FZ3", 1, 5, 100),
        ("FZ3", 2, 10, 6_400),
        ("FZ3", 2, 12, 700),
    ]
