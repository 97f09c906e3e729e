"""Tests that per-task memory use and shuffle volume do not grow with table size. All data is synthetic."""

from __future__ import annotations

import re
import tracemalloc

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, DataFrameWriter

from highground.functions import geometry
from highground.jobs.scores import export_areas
from highground.kernels import arrays, forest, pieces, rings
from highground.operators import containment, distance
from highground.plans import heat, layers
from highground.plans.scores import AREA_METRICS
from highground.plans.study import EROSION, FLOOD, Study
from highground.queries import scores
from highground.runtime import apply_arrow_udf, materialise
from highground.sources import geoparquet, shapefile
from highground.sources.inputs import SCHEMAS
from highground.streaming import signals
from highground.streaming.job import StreamJob, backfill, create_batch_writer
from tests import formats
from tests.brute import box
from tests.test_county import county

MAX_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


@pytest.fixture(autouse=True)
def default_batches(spark):
    spark.conf.unset(MAX_BATCH_BYTES_KEY)


def lakes(spark, count: int) -> DataFrame:
    """Return a single-partition DataFrame of polygons of 16 kB each."""
    ring = "transform(sequence(1, 1000), n -> named_struct('x', id + 99 * cos(n / 160), 'y', 99 * sin(n / 160)))"
    return spark.range(count, numPartitions=1).selectExpr(
        "id", f"array(array({ring})) AS geometry"
    )


def measure_max_batch_size(spark) -> int:
    def get_batch_size(shapes):
        return pa.array([shapes.nbytes] * len(shapes))

    return max(
        lakes(spark, 300)
        .select(apply_arrow_udf(get_batch_size, "bigint", "geometry"))
        .collect()
    )[0]


def test_arrow_batch_size_is_limited_unless_session_overrides_it(spark):
    assert measure_max_batch_size(spark) < 2 << 20
    spark.conf.set(MAX_BATCH_BYTES_KEY, 3 << 20)
    assert measure_max_batch_size(spark) > 2 << 20


def test_geoparquet_writer_limits_row_group_size(spark, tmp_path):
    geoparquet.write_polygons(lakes(spark, 800), str(tmp_path / "lakes"))
    metadata = pq.read_metadata(tmp_path / "lakes/part-00000.parquet")
    sizes = [metadata.row_group(i).num_rows for i in range(metadata.num_row_groups)]
    assert sum(sizes) == 800
    assert max(sizes) < 400


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def written(monkeypatch) -> list[str]:
    """Record the executed plan of each DataFrame written to Parquet during a test."""
    plans = []
    original_write = DataFrameWriter.parquet

    def record_plan(writer, *args, **kwargs):
        plans.append(get_executed_plan(writer._df))
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_plan)
    return plans


def test_layer_repair_and_cut_share_one_python_worker(spark, written):
    layer = lakes(spark, 3).selectExpr(
        "id", "if(id = 1, NULL, geometry) AS geometry", "27700 AS epsg"
    )
    index = containment.index_polygons(
        layer.select("id", geometry.repair("geometry", "epsg").alias("geometry"))
    )
    assert written[-1].count("ArrowEvalPython") == 1
    assert {row.id for row in index.pieces.select("id").collect()} == {0, 2}


def test_export_reprojects_boundaries_in_small_batches(spark, monkeypatch, tmp_path):
    def to_degrees(shapes):
        if shapes.nbytes > 2 << 20:
            raise MemoryError
        return shapes

    monkeypatch.setattr(rings, "to_degrees", to_degrees)
    columns = (f"id AS {name}" for name in ("area_code", "area_name", *AREA_METRICS))
    export_areas(
        lakes(spark, 200).selectExpr(
            *columns, "'Polygon' AS geometry_type", "geometry"
        ),
        f"{tmp_path}/map",
    )
    assert (tmp_path / "map").read_text().count('"Feature"') == 200


def test_shapefile_scan_limits_arrow_batch_size(frame, spark):
    shapefile.scan_contents(frame([("a.shp", b"")], SCHEMAS["shape_files"]))
    assert spark._jconf.arrowMaxBytesPerBatch() < 2 << 20


def test_star_contraction_reduces_edges_incrementally_for_few_nodes():
    def generate_edge_batches():
        for seed in range(80):
            a, b = (
                np.random.default_rng(seed).integers(500, size=(2, 10_000)) * 2
                + seed % 2
            )
            yield pa.record_batch({"a": a, "b": b})

    tracemalloc.start()
    try:
        (stars,) = forest.contract_to_stars(generate_edge_batches(), 1_000_000)
        _, peak = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert stars.to_pydict() == {"a": list(range(1000)), "b": [0, 1] * 500}
    assert peak < 20 << 20


def test_streaming_micro_batches_limit_arrow_batch_size(spark):
    sizes = []

    def build_job(df: DataFrame, folder: str) -> StreamJob:
        writer = create_batch_writer(
            df,
            folder,
            lambda batch, _: sizes.append(measure_max_batch_size(batch.sparkSession)),
        )
        return StreamJob(writer, lambda: df)

    backfill(spark.range(1), build_job)
    assert max(sizes) < 2 << 20


@pytest.fixture
def readings(frame) -> DataFrame:
    rows = [
        (1, member, 2050, 7, day, 27.0 + day + member, "degC", "f")
        for member in (0, 2)
        for day in (1, 2, 3, 4)
    ]
    return materialise(frame(rows, SCHEMAS["climate_readings"]).coalesce(1))


def aggregates_days_before_shuffle(plans: list[str]) -> bool:
    return any(
        re.search(r"Exchange hashpartitioning.*cal_day.*\n.*partial_", plan)
        for plan in plans
    )


def test_heat_days_stream_repartitions_readings_before_aggregating(readings, written):
    assert backfill(readings, signals.heat_days).collect() == [(1, 2050, 4, 2)]
    assert not aggregates_days_before_shuffle(written)


def test_ensemble_spread_repartitions_readings_before_aggregating(readings, written):
    spread_df = heat.compute_ensemble_spread(readings)
    assert not aggregates_days_before_shuffle([*written, get_executed_plan(spread_df)])
    assert spread_df.collect() == [(1, 2, 0.05, 0.1, 0.15)]


def test_dropping_empty_geometries_does_not_recompute_repair(spark):
    raw_df = lakes(spark, 3).selectExpr(
        "id", "geometry", "'FZ3' AS flood_zone", "if(id = 1, 0, 27700) AS epsg"
    )
    non_empty_df = layers.drop_empty_geometries(
        layers.flood_layer(raw_df.repartition(2))
    )
    assert get_executed_plan(non_empty_df).count("ArrowEvalPython") == 1
    assert sorted(row.id for row in non_empty_df.collect()) == [0, 2]


def test_layers_indexed_together_use_one_python_worker_each(spark, written):
    raw_df = lakes(spark, 2).selectExpr(
        "geometry", "'FZ3' AS flood_zone", "'3' AS nfi2055_95", "27700 AS epsg"
    )
    study = Study.of(spark, "unused")
    study.flood_layer, study.erosion_layer = layers.flood_layer(
        raw_df
    ), layers.erosion_layer(raw_df)
    study.index(FLOOD, EROSION)
    assert re.findall("Union|ArrowEvalPython", written[-1]) == [
        "Union",
        "ArrowEvalPython",
        "ArrowEvalPython",
    ]


def count_python_workers_per_task(plans: list[str]) -> int:
    """Return the maximum number of Python operators on any path through a plan. Each runs in its own process."""
    max_workers, path = 0, []
    for indent, node in re.findall(r"^([ :+-]*)(.*)", "\n".join(plans), re.MULTILINE):
        path = [depth for depth in path if depth < len(indent)]
        if re.match("ArrowEvalPython|MapInArrow", node):
            path.append(len(indent))
        max_workers = max(max_workers, len(path))
    return max_workers


def test_erosion_zone_decode_and_repair_share_one_python_worker(spark, folder):
    grid_wkb = formats.wkb([[box(0, 0, 9, 9)[::-1]]])
    lonlat_wkb = formats.wkb([[box(-2, 52, -1, 53)], [box(0, 52, 1, 53)]])
    zones = [
        (27700, grid_wkb),
        (4326, lonlat_wkb),
        (3857, grid_wkb),
        (None, grid_wkb),
        (27700, grid_wkb[:-1]),
        (27700, b""),
        (27700, None),
    ]
    study = Study.of(
        spark,
        folder(
            erosion_zones=[
                (n, "3", *zone, "Shore", None) for n, zone in enumerate(zones)
            ]
        ),
    )
    assert count_python_workers_per_task([get_executed_plan(study.erosion_layer)]) == 1
    actual = sorted(study.erosion_layer.collect())
    two_step_df = layers.erosion_layer(study.inputs.erosion_zones)
    assert [len(zone.geometry) for zone in actual] == [1, 2, 0, 0, 0, 0, 0]
    assert (study.erosion_layer.schema, actual) == (
        two_step_df.schema,
        sorted(two_step_df.collect()),
    )


@pytest.fixture(scope="module")
def county_tables(folder) -> str:
    return folder(**county())


def test_export_uses_one_python_worker_per_task(spark, county_tables, written):
    features_df = materialise(scores.export_area_geojson(spark, county_tables))
    actual = {
        row.area_code: (row.climate_score, row.vertex_count)
        for row in features_df.collect()
    }
    assert actual == {
        "A": (23.75, 5),
        "B": (90, 5),
        "C": (20, 5),
        "D": (None, 5),
        "E": (None, 5),
    }
    assert count_python_workers_per_task(written) == 1


@pytest.mark.parametrize(
    ("query", "rows"),
    [
        (scores.risk_profile_segments, 6),
        (scores.factor_breakdown, 20),
        (scores.area_scores_with_heat, 3),
        (scores.area_leaderboard, 6),
    ],
)
def test_score_query_uses_one_python_worker_per_task(
    spark, county_tables, written, query, rows
):
    assert materialise(query(spark, county_tables)).count() == rows
    assert count_python_workers_per_task(written) == 1


@pytest.fixture
def batch_limits(monkeypatch) -> list[int]:
    """Record the Arrow batch size limit, in bytes, for each Parquet write whose plan uses a Python worker."""
    limits = []
    original_write = DataFrameWriter.parquet

    def record_limit(writer, *args, **kwargs):
        if count_python_workers_per_task([get_executed_plan(writer._df)]):
            limits.append(writer._df.sparkSession._jconf.arrowMaxBytesPerBatch())
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_limit)
    return limits


@pytest.mark.parametrize(
    "step",
    [
        containment.index_polygons,
        lambda layer: materialise(layers.flood_layer(layer)),
        lambda layer: materialise(layers.explode_repaired_rings(layer, "id")),
        lambda layer: materialise(layers.explode_grid_vertices(layer, "id")),
        lambda layer: materialise(layers.join_regions_by_bbox(layer)),
    ],
    ids=["index", "repair", "report", "reproject", "regions"],
)
def test_polygon_step_limits_batch_size_in_non_active_session(
    spark, batch_limits, step
):
    step(
        lakes(spark.newSession(), 2).selectExpr(
            "*", "'FZ3' AS flood_zone", "27700 AS epsg"
        )
    )
    assert max(batch_limits) < 2 << 20


def test_polygon_read_and_export_limit_batch_size_in_own_session(spark, tmp_path):
    read_session = spark.newSession()
    export_session = spark.newSession()
    geoparquet.write_polygons(lakes(spark, 2), f"{tmp_path}/lakes")
    assert geoparquet.read_geoparquet(read_session, f"{tmp_path}/lakes").count() == 2
    columns = (f"id AS {name}" for name in ("area_code", "area_name", *AREA_METRICS))
    export_areas(
        lakes(export_session, 2).selectExpr(
            *columns, "'Polygon' AS geometry_type", "geometry"
        ),
        f"{tmp_path}/map",
    )
    assert read_session._jconf.arrowMaxBytesPerBatch() < 2 << 20
    assert export_session._jconf.arrowMaxBytesPerBatch() < 2 << 20


@pytest.mark.parametrize(
    ("query", "rows"),
    [
        (scores.risk_profile_segments, 6),
        (scores.factor_breakdown, 20),
        (scores.area_scores_with_heat, 3),
        (scores.area_leaderboard, 6),
    ],
)
def test_score_query_limits_batch_size_in_own_session(
    spark, county_tables, batch_limits, query, rows
):
    assert materialise(query(spark.newSession(), county_tables)).count() == rows
    assert max(batch_limits) < 2 << 20


def test_large_batch_is_repaired_and_cut_in_chunks(spark, monkeypatch):
    def with_memory_limit(kernel):
        def wrapper(shapes, *args, **kwargs):
            if shapes.nbytes > 1 << 20:
                raise MemoryError
            return kernel(shapes, *args, **kwargs)

        return wrapper

    monkeypatch.setattr(rings, "repair", with_memory_limit(rings.repair))
    monkeypatch.setattr(pieces, "cut", with_memory_limit(pieces.cut))
    session = spark.newSession()
    session.conf.set(MAX_BATCH_BYTES_KEY, 64 << 20)
    layer = layers.flood_layer(
        lakes(session, 200).selectExpr("*", "'FZ3' AS flood_zone", "27700 AS epsg")
    )
    assert (
        containment.index_polygons(layer).pieces.select("id").distinct().count() == 200
    )


def test_chunked_kernels_match_unchunked_results():
    angles = np.linspace(0, 6, 40_000)
    large_shape = [[900 * np.column_stack([np.cos(angles), np.sin(angles)])]]
    small_shape = [[np.array(box(-2, 52, -1.99, 52.01))]]
    shapes = (
        arrays.Shapes.from_lists([large_shape, small_shape, []])
        .to_arrow()
        .take([1, 0, None, 2, 1, 1, 0, None, 0, 2])
    )
    epsg = pa.array(
        [4326, 27700, 27700, 27700, None, 27700, 27700, None, 3857, 4326], pa.int32()
    )
    for num_rows in (0, 1, 2, 10):
        batch = shapes[:num_rows], epsg[:num_rows]
        repaired = rings.repair(*batch)
        assert arrays.chunked(rings.repair)(*batch).equals(repaired)
        assert arrays.chunked(rings.repair_report)(*batch).equals(
            rings.repair_report(*batch)
        )
        assert arrays.chunked(pieces.cut)(repaired, cell_size=256.0).equals(
            pieces.cut(repaired, 256.0)
        )


def test_worker_yields_pieces_incrementally(spark, monkeypatch):
    original_cut, allocated_bytes = pieces.cut, []

    def cut_with_memory_limit(shapes, cell_size):
        allocated_bytes.append(pa.total_allocated_bytes())
        if allocated_bytes[-1] - allocated_bytes[0] > 4 << 20:
            raise MemoryError
        return original_cut(shapes, cell_size)

    monkeypatch.setattr(pieces, "cut", cut_with_memory_limit)
    session = spark.newSession()
    session.conf.set(MAX_BATCH_BYTES_KEY, 64 << 20)
    layer = layers.flood_layer(
        lakes(session, 400).selectExpr("*", "'FZ3' AS flood_zone", "27700 AS epsg")
    )
    anchors = (
        containment.index_polygons(layer)
        .pieces.selectExpr("id", "inline(piece.anchors)")
        .collect()
    )
    assert sorted((row.id, round(row.x)) for row in anchors) == [
        (n, n + 99) for n in range(400)
    ]


def test_wide_polygons_are_cut_in_small_chunks(frame, monkeypatch):
    original_cut = pieces.cut

    def cut_with_memory_limit(shapes, cell_size):
        result = original_cut(shapes, cell_size)
        if result.nbytes > 4 << 20:
            raise MemoryError
        return result

    monkeypatch.setattr(pieces, "cut", cut_with_memory_limit)
    polygons_df = frame(
        [(n, [[box(10, 10, 3800, 3800)]]) for n in range(600)],
        f"id int, geometry {geometry.GEOMETRY}",
    )
    counts_df = (
        containment.index_polygons(polygons_df.coalesce(1)).pieces.groupBy("id").count()
    )
    assert sorted(counts_df.collect()) == [(n, 15 * 15) for n in range(600)]


def test_chunking_by_piece_count_matches_unchunked_results():
    small, large, huge, invalid = (
        [np.array(box(10, 10, side, side), float)] for side in (20, 3800, 1e6, np.nan)
    )
    samples = arrays.Shapes.from_lists(
        [
            [small],
            [large],
            [huge],
            [invalid],
            [],
            [[]],
            [[np.empty((0, 2))]],
            [large] * 100,
        ]
    )
    shapes = samples.to_arrow().take([None, 3, 4, 5, 6, 0, 2, 7, *[1] * 150, 0, None])
    assert pieces.most_pieces(shapes[:9], 256.0).tolist() == [
        0,
        0,
        0,
        0,
        0,
        1,
        296,
        22_500,
        225,
    ]
    for num_rows, num_chunks in ((1, 1), (5, 1), (9, 2), (160, 3)):
        chunks = list(
            arrays.iter_chunked(pieces.cut, pieces.most_pieces)(
                shapes[:num_rows], cell_size=256.0
            )
        )
        assert len(chunks) == num_chunks
        assert pa.concat_arrays(chunks).equals(pieces.cut(shapes[:num_rows], 256.0))


def test_repair_and_region_join_share_one_python_worker(spark):
    layer = layers.flood_layer(
        lakes(spark, 2).selectExpr("*", "'FZ3' AS flood_zone", "27700 AS epsg")
    )
    assert (
        count_python_workers_per_task(
            [
                get_executed_plan(
                    layers.join_regions_by_bbox(layer).select("id", "tile_name")
                )
            ]
        )
        == 1
    )


@pytest.mark.usefixtures("no_broadcast")
def test_edges_beyond_search_radius_are_filtered_before_shuffle(frame, monkeypatch):
    def count_and_materialise(edges):
        edge_counts.append(edges.count())
        return materialise(edges)

    near = range(0, 240, 40)
    far = range(2_000, 200_000, 1_000)
    edge_counts = []
    shapes = [([[box(x, 0, x + 10, 10)]],) for x in (*near, *far)]
    index = containment.index_polygons(frame(shapes, f"geometry {geometry.GEOMETRY}"))
    monkeypatch.setattr(distance, "materialise", count_and_materialise)
    distances_df = distance.compute_edge_distances(
        frame([(45, 40), (213, 14)], "x double, y double"), index, 250, pairs_per_pass=0
    )
    assert sorted(distances_df.groupBy("x").min("distance").collect()) == [
        (45, 30),
        (213, 5),
    ]
    assert max(edge_counts) < 100
