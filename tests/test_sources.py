from __future__ import annotations

import gzip
import json
from datetime import datetime
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest

from highground.functions.geometry import GEOMETRY
from highground.plans import heat, layers
from highground.sources import delimited, geojson, geoparquet, shapefile
from highground.sources.batches import BatchLog, UpsertTable
from highground.sources.inputs import (
    SCHEMAS,
    Inputs,
    add_boundary_columns,
    read_directory_csv,
)
from highground.sources.netcdf import ClimateFiles
from tests import formats
from tests.brute import box

SQUARE = [[box(0, 0, 10, 10)]]


def clockwise_box(*bounds: float) -> list:
    return box(*bounds)[::-1]


def test_split_lines_parses_csv_strictly(frame):
    cases = {
        'a,"b,""c""",d\\': ("a", 'b,"c"', "d\\"),
        ' a ,"NA"': (" a ", None, None),
        '#,"",': ("#", None, None),
        '"two\nlines"': ("two\nlines", None, None),
        '"' + '""' * 20_000 + '"': ('"' * 20_000, None, None),
    }
    # Synthetic malformed lines.
    malformed = ["", "a,b,c,", 'a,"b', 'a"b', '"a"b', ' "a"', None]
    lines_df = frame([(line,) for line in [*cases, *malformed]], "line_text string")
    assert delimited.split_lines(lines_df, ["p", "q", "r"]).collect() == (
        [(*fields, True) for fields in cases.values()]
        + [(None, None, None, False)] * len(malformed)
    )


def test_csv_columns_are_resolved_from_each_file_header(spark, tmp_path):
    contents = {
        "a.csv": '﻿pcds,other,lat,long\n 01 a ,"x,y",51.5,-1\n,,,\n',
        "deep er/b.csv.gz": gzip.compress(b"long,lat,pcds\r\n2,NaN,NA\r\n3,far,B1\r\n"),
        "empty.csv": "",
    }
    rows = read_directory_csv(spark, formats.write_files(tmp_path, contents)).collect()
    assert set(map(tuple, rows)) == {
        (" 01 a ", 51.5, -1),
        (None, None, None),
        (None, None, 2),
        ("B1", None, 3),
    }
    with pytest.raises(ValueError, match="c.csv has no column long"):
        read_directory_csv(
            spark, formats.write_files(tmp_path, {"c.csv": "pcds,lat,lon\n"})
        )


def test_only_well_formed_polygons_are_parsed(frame):
    valid = json.dumps(formats.geojson(SQUARE))
    valid_3d = json.dumps(
        {
            "coordinates": [[[[*vertex, 7] for vertex in SQUARE[0][0]]]],
            "type": "MultiPolygon",
        },
        indent=1,
    )
    # Synthetic malformed or unsupported geometries.
    invalid = [
        None,
        "",
        valid[:-1],
        valid[:-3],
        valid + "}",
        valid + valid,
        f"[{valid}]",
        valid.replace('"', "'"),
    ]
    invalid += [
        '{"type":"Point","coordinates":[1,2]}',
        '{"type":"Polygon"}',
        valid.replace("Polygon", "MultiPolygon"),
    ]
    parsed_df = geojson.parse_geometry(
        frame([(text,) for text in [valid, valid_3d, *invalid]], "text string"), "text"
    )
    assert [row.geometry for row in parsed_df.collect()] == [SQUARE, SQUARE] + [
        []
    ] * len(invalid)


def test_page_geometries_are_deduplicated_per_zone(frame):
    feature = formats.make_feature(SQUARE, flood_source="sea") | {"id": 7}
    equivalent_feature = formats.make_feature(
        [[[(-0.0, 0.0), *box(0.0, 0.0, 1e1, 1e1)[1:]]]]
    )
    multipolygon_feature = {
        "geometry": {"type": "MultiPolygon", "coordinates": SQUARE},
        "properties": None,
    }
    page = formats.make_feature_collection(
        [feature, None, {"geometry": None}, multipolygon_feature]
    )
    pages = [
        (
            1,
            "FZ3",
            2,
            0,
            formats.make_feature_collection(
                [equivalent_feature], indent=2, sort_keys=True
            ),
        ),
        (2, "FZ3", 1, 0, page),
        (3, "FZ3", 1, 0, page),
        (4, "FZ2", 1, 0, formats.make_feature_collection([feature])),
    ]
    # Simulate failed downloads.
    failed_pages = [None, page[:-2], page + " x", "<error/>", '{"features":{}}', "{}"]
    pages += [(10 + n, "FZ3", 3, 0, text) for n, text in enumerate(failed_pages)]
    features_df = layers.explode_page_features(
        geojson.parse_collections(frame(pages, SCHEMAS["flood_pages"]), "page_text")
    )
    assert dict(features_df.groupBy("page_id").count().collect()) == {
        1: 1,
        2: 4,
        3: 4,
        4: 1,
    }
    deduplicated_df = layers.deduplicate_geometries(features_df)
    assert sorted(
        deduplicated_df.select(
            "page_id", "feature_no", "feature_ref", "flood_source", "copies", "tiles"
        ).collect()
    ) == [
        (2, 1, "7", "sea", 3, 2),
        (2, 4, None, None, 2, 1),
        (4, 1, "7", "sea", 1, 1),
    ]


@pytest.mark.parametrize("range_bytes", [1, 97, 1 << 20])
def test_geojson_files_are_splittable_in_every_layout(spark, tmp_path, range_bytes):
    shapes = {"Ŵ": SQUARE, '}}\\"{\\': SQUARE * 2}
    features = [
        formats.make_feature(shape, name=name) for name, shape in shapes.items()
    ]
    lines = [json.dumps(feature, ensure_ascii=False) for feature in features]
    contents = {
        "compact.geojson": formats.make_feature_collection(features),
        "in dented+.geojson": formats.make_feature_collection(
            features, indent=2, sort_keys=True
        ),
        "by line.geojson": formats.make_feature_collection([]).replace(
            "[]", "[\n" + ",\n".join(lines) + "\n]"
        ),
        "sequence.geojsonl": "\n".join(lines),
    }
    rows = geojson.read_geojson(
        spark, formats.write_files(tmp_path, contents), range_bytes
    ).collect()
    assert sorted(
        (row.epsg, row.properties["name"], row.geometry) for row in rows
    ) == sorted(
        (epsg, *feature)
        for epsg in (27700, 27700, 27700, 4326)
        for feature in shapes.items()
    )


@pytest.mark.parametrize("missing", [1, 2, 9])
def test_rejects_truncated_geojson_file(spark, tmp_path, missing):
    # Simulate an interrupted download.
    text = formats.make_feature_collection([formats.make_feature(SQUARE)])[:-missing]
    with pytest.raises(ValueError, match="cut.geojson is no FeatureCollection"):
        geojson.read_geojson(
            spark, formats.write_files(tmp_path, {"cut.geojson": text})
        )


def test_feature_collection_is_written_as_single_valid_file(frame, tmp_path):
    rows = [("Ŵ", "Polygon", SQUARE), ('"', "MultiPolygon", SQUARE), (None, None, [])]
    df = frame(rows, f"name string, geometry_type string, geometry {GEOMETRY}")
    path = tmp_path / "map.geojson"
    geojson.write_feature_collection(
        geojson.serialize_features(df, ["name"]), str(path)
    )
    assert [
        (f["properties"], f["geometry"])
        for f in json.loads(path.read_text())["features"]
    ] == [
        (
            {"name": "Ŵ"},
            {"type": "Polygon", "coordinates": np.array(SQUARE[0]).tolist()},
        ),
        (
            {"name": '"'},
            {"type": "MultiPolygon", "coordinates": np.array(SQUARE).tolist()},
        ),
        ({"name": None}, None),
    ]
    geojson.write_feature_collection(
        geojson.serialize_features(df.filter("false"), ["name"]), str(path)
    )
    assert json.loads(path.read_text()) == {"type": "FeatureCollection", "features": []}


def test_every_geoparquet_part_file_has_crs_metadata(spark, frame, tmp_path):
    path = tmp_path / "a layer"
    shapes = [
        SQUARE,
        [[box(0.1, 0.2, 1 / 3, 1e9)], [box(5, 5, 9, 9), box(6, 6, 7, 7)]],
        [],
    ]
    geoparquet.write_points(
        frame([("old", -1.5, 52.25)], "name string, x double, y double"),
        str(path),
        4326,
    )
    assert geoparquet.read_geoparquet(spark, str(path)).collect() == [
        ("old", 4326, "Point", -1.5, 52.25)
    ]

    geoparquet.write_polygons(
        frame(enumerate(shapes), f"id int, geometry {GEOMETRY}"), str(path)
    )
    part_files = list(path.glob("*.parquet"))
    assert len(part_files) > 1
    for part_file in part_files:
        metadata = json.loads(pq.read_schema(part_file).metadata[b"geo"])["columns"][
            "geometry"
        ]
        assert (metadata["encoding"], metadata["crs"]["id"]["code"]) == ("WKB", 27700)
    assert pq.read_table(path).sort_by("id")["geometry"].to_pylist() == list(
        map(formats.wkb, shapes)
    )
    assert [
        row.geometry
        for row in sorted(geoparquet.read_geoparquet(spark, str(path)).collect())
    ] == shapes


@pytest.mark.parametrize("source", ["table", "folder"])
def test_reads_shapefiles_and_skips_unreadable_ones(
    spark, frame, tmp_path, caplog, source
):
    outer = clockwise_box(0, 0, 9, 9)
    lake = box(1, 1, 8, 8)
    island = clockwise_box(2, 2, 7, 7)
    pond = box(2, 2, 4, 4)
    records = [
        ([pond, outer, island, lake, box(50, 50, 51, 51)], " Ŵ ", ""),
        ([outer], "gone", "x"),
        (None, "void", "y"),
    ]
    contents = formats.make_shapefile(
        "a/b/new", ["NAME", "Geo_Code"], records, deleted=(2,), heights=True
    )
    contents |= formats.make_shapefile(
        "old",
        ["LAD11NM", "LAD11CD"],
        [([outer], "Ré", "E1")],
        formats.WGS84_PRJ,
        "latin-1",
    )
    contents |= formats.make_shapefile(
        "elsewhere", ["id"], [([outer], "1")], 'PROJCS["WGS 84 / UTM"]'
    )
    contents |= formats.make_shapefile("partial", ["id"], [([outer], "1")]) | {
        "notes.txt": b"?"
    }
    contents |= formats.make_shapefile(
        "cut", ["id"], [([outer], "1")] * 5
    ) | formats.make_shapefile("none", ["id"], [])
    del contents["old.shx"], contents["partial.prj"]
    contents["cut.shp"] = contents["cut.shp"][:-10]

    if source == "table":
        scan = shapefile.scan_contents(frame(contents.items(), SCHEMAS["shape_files"]))
    else:
        scan = shapefile.scan_folder(
            spark, formats.write_files(tmp_path, contents), records_per_task=2
        )
    rows = sorted(
        add_boundary_columns(shapefile.filter_readable_records(scan)).collect()
    )
    assert [
        (Path(r.shp_path).stem, r.record_no, r.epsg, r.area_code, r.area_name)
        for r in rows
    ] == [
        ("new", 1, 27700, None, None),
        ("new", 3, 27700, "y", None),
        ("elsewhere", 1, None, "1", None),
        ("old", 1, 4326, "E1", "Ré"),
    ]
    assert rows[0].attributes == [("name", "Ŵ"), ("geo_code", "")]
    assert (rows[0].rings, rows[0].geometry) == (
        records[0][0],
        [[outer, lake], [island, pond]],
    )
    assert (rows[1].rings, rows[1].geometry) == ([], [])
    assert "Skipped 2 " in caplog.text


def test_rejects_folder_without_shapefiles(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="No .shp file"):
        shapefile.scan_folder(
            spark, formats.write_files(tmp_path, {"download.zip": b"PK"})
        )


def test_reads_climate_files_in_any_dimension_order(spark, tmp_path):
    cube = np.arange(2 * 3 * 2 * 3).reshape(2, 3, 2, 3)
    time_attrs = {"units": "hours since 2040-02-29 00:00:00", "calendar": "360_day"}
    axes = {
        "ensemble_member": np.int32([4, 9]),
        "time": np.float64([12, 36, 60]),
        "grid_latitude": np.float32([0, 0.5]),
        "grid_longitude": np.float64([359, 360, 361]),
    }
    coord_vars = {
        name: ((name,), values, time_attrs if name == "time" else {})
        for name, values in axes.items()
    }
    unpacked_vars = {
        "pressure": (tuple(axes), np.float32(cube * 0), {}),
        "tasmax": (tuple(axes), np.float32(cube), {"units": "K"}),
    }
    packing_attrs = {
        "scale_factor": np.float64(0.5),
        "add_offset": np.float64(1),
        "_FillValue": np.int16(-2),
    }
    transposed_dims = ("time", "grid_longitude", "ensemble_member", "grid_latitude")
    packed_vars = {
        "air_temp": (
            transposed_dims,
            np.int16(cube * 2 - 2).transpose(1, 3, 0, 2),
            packing_attrs,
        )
    }
    contents = {
        "plain.nc": formats.make_netcdf(coord_vars | unpacked_vars),
        "a/packed.nc": formats.make_netcdf(coord_vars | packed_vars, "time"),
    }

    climate_files = ClimateFiles(
        spark,
        formats.write_files(tmp_path, contents | {"read.me": "?"}),
        readings_per_slab=12,
    )
    rows = climate_files.readings().join(climate_files.cells(), "cell_id").collect()
    assert len(rows) == 2 * cube.size
    for row in rows:
        day_index = [(2040, 2, 29), (2040, 2, 30), (2040, 3, 1)].index(
            (row.cal_year, row.cal_month, row.cal_day)
        )
        expected = cube[
            [4, 9].index(row.ensemble_member), day_index, row.y_index, row.x_index
        ]
        assert (row.tas, row.units) == (
            (expected, "K") if "plain" in row.source_file else (expected or None, None)
        )
    assert sorted(climate_files.axes().drop("grid_name").collect()) == [
        (name, *entry)
        for name in ("grid_latitude", "grid_longitude")
        for entry in enumerate(axes[name])
    ]


@pytest.mark.parametrize(
    "space", [{"region": 4}, {"projection_y": 2, "projection_x": 2}]
)
def test_reads_climate_files_with_explicit_lon_lat(spark, tmp_path, space):
    lon = np.float64([-3, -2, -1, 0]).reshape(*space.values())
    variables = {
        "time": (
            ("time",),
            np.float64([0]),
            {"units": "days since 2050-01-01", "calendar": "360_day"},
        ),
        "longitude": (tuple(space), lon, {}),
        "latitude": (tuple(space), 51 - lon, {}),
        "tas": (("time", *space), 20 + lon[None], {}),
    }
    climate_files = ClimateFiles(
        spark, formats.write_files(tmp_path, {"a.nc": formats.make_netcdf(variables)})
    )
    readings_df = climate_files.readings().join(
        heat.cell_centres(climate_files.cells(), climate_files.axes()), "cell_id"
    )
    assert sorted(readings_df.select("lon", "lat", "tas").collect()) == [
        (x, 51 - x, 20 + x) for x in lon.flat
    ]


@pytest.mark.parametrize(
    ("x", "y", "names"),
    [
        ("projection_x_coordinate", "projection_y_coordinate", {}),
        ("Easting", "Northing", {}),
        ("across", "along", {"x": "across", "y": "ALONG", "temperature": "warmth"}),
    ],
)
def test_reads_climate_files_on_national_grid(spark, tmp_path, x, y, names):
    variables = {
        "time": (
            ("time",),
            np.float64([0]),
            {"units": "days since 2050-01-01", "calendar": "360_day"},
        ),
        x: ((x,), np.float64([400_000, 412_000]), {"units": "m"}),
        y: ((y,), np.float64([300_000, 312_000]), {"units": "m"}),
        "pressure": (("time", y, x), np.zeros((1, 2, 2)), {}),
        names.get("temperature", "tas"): (
            ("time", y, x),
            np.float64([[[1, 2], [3, 4]]]),
            {},
        ),
    }
    paths = {
        "climate_readings": formats.write_files(
            tmp_path, {"a.nc": formats.make_netcdf(variables)}
        )
    }
    inputs = Inputs(spark, paths=paths, names=names)
    readings_df = inputs.climate_readings.join(
        heat.cell_centres(inputs.climate_cells, inputs.climate_axes), "cell_id"
    )
    assert sorted(readings_df.selectExpr("tas", "round(x)", "round(y)").collect()) == [
        (1, 400_000, 300_000),
        (2, 412_000, 300_000),
        (3, 400_000, 312_000),
        (4, 412_000, 312_000),
    ]


def test_area_boundary_merges_all_records_from_first_file(spark, tmp_path, caplog):
    mainland = clockwise_box(0, 0, 9, 9)
    island = clockwise_box(20, 0, 22, 2)
    records = [
        ([mainland], "E1", "", "X"),
        ([island], "E1", "One", "Y"),
        ([island], "", "Nameless", "Z"),
    ]
    contents = formats.make_shapefile("a", ["LADCD", "LADNM", "OWN"], records)
    contents |= formats.make_shapefile(
        "b", ["LADCD", "LADNM"], [([clockwise_box(0, 0, 1, 1)], "E1", "Older")]
    )
    contents |= formats.make_shapefile(
        "c", ["LADCD", "LADNM"], [([island], "E2", "Abroad")], 'PROJCS["UTM"]'
    )
    paths = {"area_boundaries": formats.write_files(tmp_path, contents)}
    boundaries_df = Inputs(spark, paths=paths).area_boundaries
    assert boundaries_df.collect() == [
        ("E1", "One", "MultiPolygon", [[mainland], [island]])
    ]
    assert "Skipped 2 boundary records" in caplog.text
    custom_code_df = Inputs(
        spark, paths=paths, names={"area_code": "Own"}
    ).area_boundaries
    assert sorted(row.area_code for row in custom_code_df.collect()) == ["X", "Y", "Z"]


def test_flood_properties_become_columns_and_ids_are_independent_of_root_dir(
    spark, tmp_path
):
    properties = {"Flood_Zone": "FZ3", "epsg": "?", "a.b": 1}, {"flood_zone": "FZ2"}
    features = [formats.make_feature(SQUARE, **values) for values in properties]
    contents = dict.fromkeys(
        ["north/a.geojson", "south/a.geojson"],
        formats.make_feature_collection(features),
    )
    original_dir, moved_dir = (
        formats.write_files(tmp_path / name, contents)
        for name in ("here", "over there/too")
    )
    rows = Inputs(
        spark, paths={"flood_features": original_dir}
    ).flood_features.collect()
    assert {
        (row.flood_zone, row.flood_source, row.property_epsg, row["a.b"])
        for row in rows
    } == {("FZ3", None, "?", "1"), ("FZ2", None, None, None)}
    moved_ids = {
        row.feature_id
        for row in geojson.read_geojson(spark, moved_dir, range_bytes=50).collect()
    }
    assert sorted(row.feature_id for row in rows) == sorted(moved_ids)


def test_source_file_and_release_date_are_derived_from_path(spark, tmp_path):
    default_date = datetime(2030, 1, 2)
    expected_dates = {
        "2025-03/a+b c.csv": datetime(2025, 3, 1),
        "2025/04/a+b c.csv": datetime(2025, 4, 1),
        "update_20250517.csv": datetime(2025, 5, 17),
        "office-120250.csv": default_date,
    }
    folder = formats.write_files(
        tmp_path / "saved 1999-12", dict.fromkeys(expected_dates, "line")
    )
    assert {
        row[1]: row[2]
        for row in delimited.read_lines(spark, folder, default_date).collect()
    } == expected_dates
    assert delimited.read_lines(spark, f"{folder}/office-120250.csv").first()[1:3] == (
        "office-120250.csv",
        None,
    )


def test_upsert_table_ignores_replayed_and_uncommitted_batches(spark, frame, tmp_path):
    table = UpsertTable(spark, str(tmp_path), ["key"])
    for batch_id, rows in [
        (0, [(1, "a"), (2, "a")]),
        (1, [(2, "b")]),
        (1, [(2, "again")]),
        (2, []),
        (3, [(1, "d")]),
    ]:
        table.upsert(frame(rows, "key int, value string"), batch_id)
    # Simulate a partial file left by a crashed writer.
    formats.write_files(tmp_path, {"batch-4/part-0.parquet": b"PAR1"})
    assert sorted(table.read().collect()) == [(1, "d"), (2, "b")]
    assert not any("batch-1" in path for path in table.read().inputFiles())
    table.upsert(frame([(3, "e")], "key int, value string"), 4)
    assert sorted(table.read().collect()) == [(1, "d"), (2, "b"), (3, "e")]


def test_batch_log_reads_few_files_regardless_of_batch_count(spark, tmp_path):
    table = BatchLog(spark, str(tmp_path))
    files_per_read = []
    table.append(0, spark.range(-50_000, 1))
    for batch_id in range(1, 30):
        table.append(batch_id, spark.range(batch_id, batch_id + 1, numPartitions=1))
        files_per_read.append(table.read().inputFiles())
    assert max(map(len, files_per_read)) <= 4
    assert any("batch-0" in path for path in files_per_read[-1])
    assert len(table.superseded()) == 30 - len(files_per_read[-1])
    assert table.read().selectExpr("count(*)", "count(DISTINCT id)").first() == (
        50_030,
        50_030,
    )
    assert sorted(table.read(through=20, after=17).collect()) == [
        (18, 18),
        (19, 19),
        (20, 20),
    ]
