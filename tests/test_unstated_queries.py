"""Test queries that have no SQL equivalent against brute-force results or their guaranteed error bounds."""

from __future__ import annotations

import json

import numpy as np
import pytest

from highground.config import FLOOD_ZONES, PROPERTY_TYPES, REGION_BBOXES
from highground.functions.geometry import GEOMETRY
from highground.kernels import geodesy
from highground.plans import layers as layer_plans
from highground.plans import prices as price_plans
from highground.plans import profiles, sketches
from highground.plans.postcodes import FLOOD_EXPOSED
from highground.plans.scores import FACTORS
from highground.plans.study import Study
from highground.queries import (
    exposure,
    layers,
    migration,
    postcodes,
    prices,
    runs,
    sales,
    scores,
)
from highground.queries.statements import load_sql
from tests import brute, formats
from tests.compare import run_sql
from tests.test_graph_operators import assert_valid_communities


@pytest.fixture(scope="module")
def stated(tables):
    return lambda name: run_sql(load_sql(name), tables).to_pandas()


@pytest.fixture(scope="module")
def clean(stated):
    return stated("sales_with_district")


def assert_quantile(estimate: float, values: np.ndarray, probability: float) -> None:
    assert (values < estimate).sum() <= (probability + 0.005) * len(values) + 1
    assert (values <= estimate).sum() >= (probability - 0.005) * len(values) - 1


def test_approx_price_quantiles_within_error_bound(spark, tables, clean):
    groups = dict(list(clean.groupby(["year", "property_type"]).price))
    rows = prices.approx_price_quantiles(spark, tables).collect()
    assert {row[:2]: row.sale_count for row in rows} == {
        key: len(group) for key, group in groups.items()
    }
    for row in rows:
        for estimate, probability in zip(
            row[3:], (0.05, 0.25, 0.5, 0.75, 0.95), strict=True
        ):
            assert_quantile(estimate, groups[row[:2]], probability)


def test_approx_district_growth_within_error_bound(spark, tables, clean, stated):
    rows = prices.approx_district_growth(spark, tables).collect()
    assert {row.postcode_district for row in rows} == set(
        stated("district_price_growth").postcode_district
    )
    for row in rows:
        district_pdf = clean[
            (clean.postcode_district == row.postcode_district) & (clean.price > 0)
        ]
        assert_quantile(
            row.baseline_median,
            district_pdf.price[district_pdf.year.between(2017, 2019)],
            0.5,
        )
        assert_quantile(
            row.recent_median,
            district_pdf.price[district_pdf.year.between(2022, 2024)],
            0.5,
        )


def test_approx_top_towns_within_error_bound(spark, tables, clean):
    counts = clean[clean.transaction_id.notna()].town_city.value_counts()
    actual = {
        row.town_city: row.estimated_count
        for row in sales.approx_top_towns(spark, tables).collect()
    }
    shares = counts / counts.sum()
    assert (
        set(shares.index[shares >= 0.01])
        <= set(actual)
        <= set(shares.index[shares >= 0.008])
    )
    assert actual == pytest.approx(
        counts[list(actual)].to_dict(), abs=0.001 * counts.sum()
    )


def test_approx_key_coverage_within_error_bound(spark, tables, clean, stated):
    homes_pdf = stated("sales_of_homes")
    years, homes_pdf = (
        homes_pdf.date_of_transfer.dt.year,
        homes_pdf[list(price_plans.ADDRESS_COLUMNS)],
    )
    rows = sales.approx_key_coverage(spark, tables).collect()
    assert {
        row.year: row.sale_count for row in rows
    } == clean.year.value_counts().to_dict()
    for row in rows:
        exact_counts = [
            count
            for year_range in ((row.year, row.year), (0, row.year))
            for count in (
                clean.postcode[clean.year.between(*year_range)].nunique(),
                len(homes_pdf[years.between(*year_range)].drop_duplicates()),
            )
        ]
        assert list(row[2:]) == pytest.approx(exact_counts, rel=0.05)


def test_coverage_sketches_within_error_bound_at_high_cardinality(spark):
    sales_df = spark.range(300_000).selectExpr(
        "int(2000 + id DIV 150000) AS year",
        "'P' || (id % 200000 DIV 2) AS postcode",
        "string(id % 2) AS paon",
        "'' AS saon",
        "'ROAD' AS street",
    )
    estimates = [
        list(row[2:])
        for row in sorted(
            sketches.estimate_distinct_counts(
                sketches.coverage_sketches(sales_df)
            ).collect()
        )
    ]
    exact_counts = [
        [75_000, 150_000, 75_000, 150_000],
        [75_000, 150_000, 100_000, 200_000],
    ]
    assert estimates != exact_counts
    assert estimates == [pytest.approx(counts, rel=0.03) for counts in exact_counts]


def test_flood_price_effect_matches_least_squares_fit(spark, tables, clean, stated):
    sales_pdf = clean.merge(stated("postcode_flood_risk")).dropna(
        subset="postcode_district"
    )
    sales_pdf = sales_pdf[sales_pdf.property_type.isin(PROPERTY_TYPES)]
    sales_pdf = sales_pdf.query("price > 0 and flood_zone in ('FZ3', 'FZ2', 'none')")
    terms = [sales_pdf.flood_zone == zone for zone in ("FZ3", "FZ2")]
    terms += [
        *(sales_pdf.property_type == property_type for property_type in "STFO"),
        sales_pdf.old_new == "Y",
    ]
    group_keys = [sales_pdf.postcode_district, sales_pdf.year]
    *design, target = (
        v - v.groupby(group_keys).transform("mean")
        for v in (*terms, np.log(sales_pdf.price))
    )
    rows = exposure.flood_price_effect(spark, tables).collect()
    assert [row.coefficient for row in rows] == pytest.approx(
        np.linalg.lstsq(np.column_stack(design), target)[0]
    )
    assert [row[2:] for row in rows] == [(term.sum(), len(sales_pdf)) for term in terms]


def test_repeat_sales_index_matches_least_squares_fit(spark, tables, stated):
    pairs_pdf = stated("repeat_sales").query("price > 0 and previous_price > 0")
    purchase_years, sale_years = (
        np.array([day.year for day in pairs_pdf[name]])
        for name in ("previous_date", "sale_date")
    )
    rows = sorted(prices.repeat_sales_index(spark, tables).collect())
    design = np.array(
        [1.0 * (sale_years == row.year) - (purchase_years == row.year) for row in rows]
    ).T
    log_index = np.linalg.lstsq(design[:, 1:], np.log(pairs_pdf.price_ratio))[0]
    assert [row.price_index for row in rows] == pytest.approx(
        [100, *100 * np.exp(log_index)]
    )
    assert [row.pair_count for row in rows] == np.abs(design).sum(axis=0).tolist()


def test_repeat_sales_index_is_null_for_years_disconnected_from_base_year(frame):
    pairs_df = frame(
        [(2000, 2002, 2), (2001, 2003, 5), (2004, 2004, 9)],
        "a int, b int, price_ratio double",
    ).selectExpr(
        "*",
        "make_date(a, 1, 1) AS previous_date",
        "make_date(b, 2, 1) AS sale_date",
        "1 AS price",
        "1 AS previous_price",
    )
    assert [
        row.price_index for row in price_plans.repeat_sales_index(pairs_df).collect()
    ] == [100, None, 200, None]


def test_price_model_beats_prior_year_median_on_held_out_sales(spark, tables, clean):
    priced_pdf = clean[clean.price > 0]
    latest_year = clean.year.max()
    result_pdf = prices.sale_price_model(spark, tables).toPandas()
    assert sorted(result_pdf.price) == sorted(
        priced_pdf.price[priced_pdf.year == latest_year]
    )
    baseline_error = (
        np.log(
            result_pdf.price
            / priced_pdf.price[priced_pdf.year == latest_year - 1].median()
        )
        .abs()
        .mean()
    )
    assert (
        np.log(result_pdf.price / result_pdf.predicted_price).abs().mean(skipna=False)
        < 0.6 * baseline_error
    )


def test_score_segments_and_principal_components(spark, stated):
    scores_pdf = stated("postcode_scores").sort_values("postcode")
    scores_df = spark.createDataFrame(scores_pdf)
    factors = scores_pdf[list(FACTORS)].to_numpy()

    segments_pdf = profiles.segments(scores_df).toPandas().sort_values("postcode")
    assigned_centroids = segments_pdf.iloc[:, 3:].to_numpy()
    labels = segments_pdf.segment_no.to_numpy()
    centroids = np.array(
        [assigned_centroids[labels == segment_no][0] for segment_no in range(1, 6)]
    )
    assert centroids == pytest.approx(
        np.array([factors[labels == n].mean(axis=0) for n in range(1, 6)]), abs=0.01
    )
    assert np.array_equal(
        np.linalg.norm(factors[:, None] - centroids, axis=2).argmin(axis=1) + 1, labels
    )
    band_means = scores_pdf.groupby(
        np.digitize(scores_pdf.climate_score, (30, 45, 60, 75))
    )[list(FACTORS)].transform("mean")
    assert ((factors - assigned_centroids) ** 2).sum() <= (
        (factors - band_means.to_numpy()) ** 2
    ).sum()

    components = np.array(profiles.compute_factor_components(scores_df).collect())
    variances = components[:, 1]
    loadings = components[:, 3:]
    assert loadings @ np.cov(factors.T) @ loadings.T == pytest.approx(
        np.diag(sorted(variances)[::-1])
    )
    assert np.array_equal(loadings.max(axis=1), np.abs(loadings).max(axis=1))


def test_attraction_ranks_and_markets_cover_the_same_areas(spark, tables):
    ranks = dict(migration.migration_attraction_rank(spark, tables).collect())
    markets = migration.migration_market_areas(spark, tables).collect()
    assert sum(ranks.values()) == pytest.approx(1)
    assert sorted(row.area_code for row in markets) == sorted(ranks)
    groups = brute.partition(row[:2] for row in markets)
    assert {row[1:3] for row in markets} == {
        (min(group), len(group)) for group in groups
    }
    valid_flows_sql = "SELECT outla, inla, moves FROM migration_flows WHERE outla != inla AND moves > 0 AND isfinite(moves)"
    flows = [
        tuple(row.values()) for row in run_sql(valid_flows_sql, tables).to_pylist()
    ]
    assert_valid_communities(
        flows, [(row.area_code, row.market_id, row.modularity) for row in markets]
    )


def test_exposed_postcode_clusters_match_brute_force(spark, tables, stated):
    exposed_pdf = stated("postcode_flood_risk").query("flood_zone in ('FZ3', 'FZ2')")
    expected = brute.dbscan(
        {row.postcode: (row.x, row.y) for row in exposed_pdf.itertuples()}, 250, 4
    )
    assert {
        row.postcode: row[1:]
        for row in postcodes.exposed_postcode_clusters(spark, tables).collect()
    } == expected


def test_approx_flood_lookup_misclassifies_only_within_five_metres_of_an_edge(
    spark, tables, stated
):
    approx_zones = dict(postcodes.approx_flood_lookup(spark, tables).collect())
    exact_pdf = stated("postcode_flood_risk")
    shapes = [
        row.geometry
        for row in Study.of(spark, tables).flood_layer.where(FLOOD_EXPOSED).collect()
    ]
    assert len(approx_zones) > len(exact_pdf)
    exact_zones = exact_pdf.flood_zone.where(
        exact_pdf.flood_zone.isin(FLOOD_ZONES), "none"
    )
    for row in exact_pdf[
        exact_zones != exact_pdf.postcode.map(approx_zones)
    ].itertuples():
        assert any(brute.edge_distance((row.x, row.y), shape) <= 5 for shape in shapes)


def test_approx_flood_lookup_is_exact_just_beyond_five_metres(spark, folder):
    rng = np.random.default_rng(16)
    edge_offsets = rng.uniform(20, 980, 400)
    inside_mask = rng.random(400) < 0.5
    normal_offsets = np.where(inside_mask, 5.02, -5.02) / np.sqrt(2)
    lon, lat = geodesy.to_degrees(
        400_000 + edge_offsets + normal_offsets, 300_002 + edge_offsets - normal_offsets
    )
    zone = formats.geojson(
        [[[(400_000, 300_002), (401_000, 300_002), (401_000, 301_002)]]]
    )
    tables = folder(
        postcode_directory=zip(map(str, range(400)), lat, lon, strict=True),
        flood_features=[(1, "FZ2", None, 27700, json.dumps(zone))],
    )
    actual = dict(postcodes.approx_flood_lookup(spark, tables).collect())
    assert actual == {
        str(n): "FZ2" if is_inside else "none"
        for n, is_inside in enumerate(inside_mask)
    }


def test_features_are_tagged_with_intersecting_regions(frame):
    def make_shape(*bounds):
        return [
            [list(zip(*geodesy.to_grid(*np.array(brute.box(*bounds)).T), strict=True))]
        ]

    shapes = [
        make_shape(-5, 50, -4.9, 50.1),
        make_shape(0.39, 51.5, 0.5, 51.6),
        make_shape(-6, 49.5, 2, 56),
        make_shape(-4, 57, -3, 58),
        [],
    ]
    tagged_df = layer_plans.join_regions_by_bbox(
        frame(enumerate(shapes), f"id int, geometry {GEOMETRY}")
    )
    expected = [
        (0, "south_west"),
        (1, "east_england"),
        (1, "london"),
        (1, "south_east"),
    ]
    assert tagged_df.select("id", "tile_name").collect() == expected + [
        (2, name) for name in REGION_BBOXES
    ]


def test_bbox_tile_join_matches_vertex_bounding_boxes(spark, tables):
    edges_sql = f"WITH shapes AS ({load_sql('flood_shapes')}) FROM ({load_sql('repaired_edges')})"
    vertices_pdf = run_sql(edges_sql, tables).to_pandas()
    vertices_pdf["lon"], vertices_pdf["lat"] = geodesy.to_degrees(
        vertices_pdf.x1.to_numpy(), vertices_pdf.y1.to_numpy()
    )
    coords_by_feature = vertices_pdf.groupby("id")[["lon", "lat"]]
    min_coords = coords_by_feature.min()
    max_coords = coords_by_feature.max()
    expected = [
        (feature_id, name)
        for name, bbox in REGION_BBOXES.items()
        for feature_id in min_coords.index[
            ((max_coords >= bbox[:2]) & (min_coords <= bbox[2:])).all(axis=1)
        ]
    ]
    assert sorted(
        row[:2] for row in layers.bbox_tile_join(spark, tables).collect()
    ) == sorted(expected)


def test_flooded_and_dissolved_areas_match_scanline_estimates(spark, tables):
    study = Study.of(spark, tables)
    floods = [
        row.geometry for row in study.flood_layer.where("flood_zone = 'FZ3'").collect()
    ]
    flood_intervals = brute.scanline_intervals(floods)
    outlines_pdf = layers.dissolve_flood_zones(spark, tables).toPandas()
    assert (outlines_pdf.area_m2 > 0).all()
    assert outlines_pdf.area_m2[
        outlines_pdf.flood_zone == "FZ3"
    ].sum() == pytest.approx(
        brute.approximate_intersection_area(flood_intervals), rel=1e-3
    )

    flooded_by_area = dict(
        layers.area_flood_land_share(spark, tables)
        .select("area_code", "flooded_m2")
        .collect()
    )
    sampled_codes = sorted(flooded_by_area, key=flooded_by_area.get)[::-20]
    for area in study.boundaries.where(
        study.boundaries.area_code.isin(sampled_codes)
    ).collect():
        expected = brute.approximate_intersection_area(
            flood_intervals, brute.scanline_intervals([area.geometry])
        )
        assert flooded_by_area[area.area_code] == pytest.approx(
            expected, rel=2e-3, abs=20
        )


def test_area_export_preserves_scores_and_vertices(spark, tables, stated):
    columns = [
        "area_code",
        "area_name",
        "climate_score",
        "postcode_count",
        "score_band",
        "vertex_count",
    ]
    expected = (
        stated("area_scores")
        .merge(stated("area_vertex_centre"))
        .sort_values("area_code", ignore_index=True)
    )
    actual = (
        scores.export_area_geojson(spark, tables)
        .toPandas()
        .sort_values("area_code", ignore_index=True)
    )
    assert actual[columns].equals(expected[columns])
    lon, lat = geodesy.to_degrees(
        expected.centre_x.to_numpy(), expected.centre_y.to_numpy()
    )
    assert (
        (actual.min_lon < lon)
        & (lon < actual.max_lon)
        & (actual.min_lat < lat)
        & (lat < actual.max_lat)
    ).all()


def test_manifest_reports_row_counts_for_all_published_datasets(
    spark, tables, stated, clean
):
    manifest = runs.publish_layers(spark, tables).collect()
    flood_count, erosion_count, point_count, area_count = (
        len(stated(name))
        for name in (
            "flood_layer",
            "erosion_layer",
            "postcode_points",
            "area_vertex_centre",
        )
    )
    assert [row.row_count for row in manifest] == [
        len(clean),
        flood_count,
        erosion_count,
        *[point_count] * 4,
        area_count,
        area_count,
    ]
    assert all(row.status == "published" and row.size_bytes > 0 for row in manifest)


def test_resumed_refresh_reuses_completed_stages(spark, tables, stated, clean):
    report = runs.full_refresh(spark, tables).collect()
    flood_count, point_count, erosion_count, area_count = (
        len(stated(name))
        for name in (
            "flood_layer",
            "postcode_points",
            "erosion_layer",
            "area_vertex_centre",
        )
    )
    assert [row.row_count for row in report] == [
        len(clean),
        flood_count,
        point_count,
        erosion_count,
        *[point_count] * 4,
        area_count,
    ]
    assert [row.reused for row in report] == [True] * 4 + [False] * 5
