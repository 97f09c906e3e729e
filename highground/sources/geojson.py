"""Parse and serialize GeoJSON geometries, paginated responses and files with Spark's JSON functions."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from highground.config import WGS84
from highground.functions.geometry import GEOMETRY
from highground.kernels import json_ranges
from highground.runtime import (
    apply_arrow_udf,
    materialise_with_metrics,
    scratch_path,
    task_count,
)
from highground.sources import files, task_files

FEATURE_SCHEMA = (
    "type string, id string, properties map<string,string>, geometry string"
)

_STRICT_JSON_OPTIONS = (
    "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false',"
    " 'columnNameOfCorruptRecord', 'damage')"
)

# Pattern for the EPSG code in the optional "crs" member, and the maximum expected length of that member.
_EPSG_CODE_PATTERN = re.compile(rb'"crs"\s*:\s*\{[^}]*?EPSG:(?:[\d.]*:)?(\d+)')
_CRS_BYTES = 1024

# Files with these extensions contain a sequence of features with no enclosing FeatureCollection.
_SEQUENCE_FILE_PATTERN = r"(?i)\.(geojsonl|geojsons|jsonl|ndjson)$"

_MAX_COLUMNS = 1_000
_TASK_BYTES = 32 << 20
_SCAN_STATS_TYPE = (
    "struct<quotes:bigint,braces:bigint,opened:array<bigint>,named_epsg:int>"
)


def _with_parsed_json(
    df: DataFrame, json_sql: str, schema: str, output_col: str
) -> DataFrame:
    """Add a struct parsed from ``json_sql``, or null unless it is one complete JSON object matching ``schema``.

    ``from_json`` alone returns partial results for malformed input and ignores trailing content. Wrapping
    the text in an outer object that ends with a sentinel field detects both cases.
    """
    wrapped_sql = f"""concat('{{"found":[', {json_sql}, '],"whole":true}}')"""
    wrapper_schema = f"found array<struct<{schema}>>, whole boolean, damage string"
    is_valid = "_outer.whole AND _outer.damage IS NULL AND size(_outer.found) = 1"
    return df.selectExpr(
        "*",
        f"from_json({wrapped_sql}, '{wrapper_schema}', {_STRICT_JSON_OPTIONS}) AS _outer",
    ).selectExpr(
        "* EXCEPT (_outer)", f"if({is_valid}, _outer.found[0], NULL) AS {output_col}"
    )


def parse_geometry(df: DataFrame, column: str, with_hash: bool = False) -> DataFrame:
    """Replace a GeoJSON geometry string column with ``geometry_type`` and ``geometry``.

    Z coordinates are dropped. Anything other than a parseable Polygon or MultiPolygon yields an empty geometry.
    ``with_hash`` adds a ``coordinate_hash`` of all coordinates, including Z.
    """
    ring_type = "array<array<double>>"
    df = df.withColumnRenamed(column, "_text").selectExpr(
        "*", "from_json(_text, 'type string').type AS geometry_type"
    )
    for geometry_type, coords_type in (
        ("Polygon", f"array<{ring_type}>"),
        ("MultiPolygon", f"array<array<{ring_type}>>"),
    ):
        json_sql = f"if(geometry_type = '{geometry_type}', _text, NULL)"
        df = _with_parsed_json(
            df, json_sql, f"coordinates {coords_type}", f"_{geometry_type}"
        )
    geometry_sql = """transform(
        nvl2(_Polygon.coordinates, array(_Polygon.coordinates), _MultiPolygon.coordinates),
        polygon -> transform(
            coalesce(polygon, array()),
            ring -> transform(
                coalesce(ring, array()), at -> named_struct('x', get(at, 0), 'y', get(at, 1)))))"""
    return df.selectExpr(
        "* EXCEPT (_text, _Polygon, _MultiPolygon)",
        f"coalesce({geometry_sql}, CAST(array() AS {GEOMETRY})) AS geometry",
        *(
            ["xxhash64(_Polygon, _MultiPolygon) AS coordinate_hash"]
            if with_hash
            else []
        ),
    )


def parse_collections(pages_df: DataFrame, column: str) -> DataFrame:
    """Replace a FeatureCollection string column with ``features`` and ``feature_count``, both null if malformed."""
    parsed_df = _with_parsed_json(pages_df, column, "features array<string>", "_page")
    return parsed_df.selectExpr(
        f"* EXCEPT ({column}, _page)",
        "_page.features",
        "array_size(_page.features) AS feature_count",
    )


def _parse_features(df: DataFrame) -> DataFrame:
    fields_sql = f"inline(array(from_json(_feature, '{FEATURE_SCHEMA}')))"
    return parse_geometry(
        df.selectExpr("* EXCEPT (_feature)", fields_sql), "geometry", with_hash=True
    )


def explode_features(collections_df: DataFrame) -> DataFrame:
    """Return one row per feature, with a 1-based ``feature_no``, ``id``, ``properties`` and the geometry."""
    explode_sql = "posexplode(coalesce(features, array())) AS (feature_no, _feature)"
    features_df = collections_df.selectExpr("* EXCEPT (features)", explode_sql)
    return _parse_features(
        features_df.withColumn("feature_no", F.expr("feature_no + 1"))
    )


def expand_property_columns(features_df: DataFrame) -> DataFrame:
    """Flatten the ``properties`` map of materialised features into one string column per key.

    Names are lowercased, and prefixed with ``property_`` if they collide with an existing column. If there are
    more than ``_MAX_COLUMNS`` keys, only the most frequent become columns and the map is retained.
    """
    counts_df = (
        features_df.selectExpr("explode(map_keys(properties)) AS name")
        .groupBy("name")
        .count()
    )
    names = [
        row.name
        for row in counts_df.orderBy(F.desc("count"), "name").take(_MAX_COLUMNS + 1)
    ]
    values_by_column = defaultdict(list)
    for name in sorted(names[:_MAX_COLUMNS]):
        prefix = "property_" if name.lower() in features_df.columns else ""
        values_by_column[prefix + name.lower()].append(
            F.try_element_at("properties", F.lit(name))
        )
    features_df = features_df.withColumns(
        {name: F.coalesce(*values) for name, values in values_by_column.items()}
    )
    return features_df if len(names) > _MAX_COLUMNS else features_df.drop("properties")


def _tallies(ranges: pa.Array) -> pa.Array:
    range_stats = []
    for path, start, end in (row.values() for row in ranges.to_pylist()):
        with task_files.open_file(path) as file:
            epsg_match = _EPSG_CODE_PATTERN.search(
                file.read_at(end - start + _CRS_BYTES, start)
            )
            range_stats.append(
                json_ranges.count_delimiters(file, start, end)
                | {"named_epsg": epsg_match and int(epsg_match[1])}
            )
    return pa.array(range_stats)


def _parse_feature_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for path, file_key, epsg, *range_args in (
        row.values() for batch in batches for row in batch.to_pylist()
    ):
        with task_files.open_file(path) as file:
            json_by_offset = json_ranges.read_objects(file, *range_args)
        if json_by_offset:
            file_cols = {
                "file_key": [file_key] * len(json_by_offset),
                "epsg": pa.array([epsg] * len(json_by_offset), pa.int32()),
            }
            yield pa.record_batch(
                file_cols
                | {
                    "offset": list(json_by_offset),
                    "_feature": list(json_by_offset.values()),
                }
            )


def _plan_byte_ranges(
    spark: SparkSession, path: str, range_bytes: int, num_partitions: int
) -> DataFrame:
    """Split the files into byte ranges and compute the JSON parser state at the start of each range."""
    file_window = "OVER (PARTITION BY path)"
    cumulative_window = "OVER (PARTITION BY path ORDER BY start)"
    return (
        files.list_files(spark, path)
        .selectExpr(
            "path",
            "length",
            f"explode(sequence(0, length - 1, {range_bytes})) AS start",
        )
        .selectExpr("*", f"least(start + {range_bytes}, length) AS end")
        .repartition(num_partitions)
        .select(
            "*",
            F.inline(
                F.array(
                    apply_arrow_udf(
                        _tallies, _SCAN_STATS_TYPE, F.struct("path", "start", "end")
                    )
                )
            ),
        )
        .selectExpr(
            "*", f"int((sum(quotes) {cumulative_window} - quotes) % 2) AS in_string"
        )
        .selectExpr(
            "*",
            f"sum(opened[in_string]) {cumulative_window} - opened[in_string] AS depth",
            f"if(path RLIKE r'{_SEQUENCE_FILE_PATTERN}', 1, 2) AS level",
            f"coalesce(min(named_epsg) {file_window}, {WGS84}) AS epsg",
            f"sum(opened[in_string]) {file_window} = 0 AND sum(braces) {file_window} > 0 AS balanced",
        )
    )


def read_geojson(
    spark: SparkSession, path: str, range_bytes: int = 8 << 20
) -> DataFrame:
    """Read GeoJSON files as one row per feature: ``feature_id``, ``epsg``, ``id``, ``properties`` and the geometry.

    Files are split across tasks regardless of size or layout, even single-line files. A truncated or
    non-JSON file fails the read. ``feature_id`` is a hash of the file's path relative to ``path``
    and the feature's byte offset, so it is deterministic across runs.
    """
    num_partitions = task_count(spark, files.size_in_bytes(spark, path), _TASK_BYTES)
    ranges_df, metrics = materialise_with_metrics(
        _plan_byte_ranges(spark, path, range_bytes, num_partitions),
        damaged="min(if(balanced, NULL, path))",
        size="count(*)",
    )
    if metrics["damaged"] or not metrics["size"]:
        raise ValueError(f"{metrics['damaged'] or path} is no FeatureCollection")
    file_key = F.xxhash64(files.relative_path(spark, path, F.col("path"))).alias(
        "file_key"
    )
    ranges_df = ranges_df.select(
        "path",
        file_key,
        "epsg",
        "start",
        "end",
        "length",
        "in_string",
        "depth",
        "level",
    )
    ranges_df = ranges_df.repartition(
        min(num_partitions, metrics["size"])
    ).sortWithinPartitions("path", "start")
    objects_df = ranges_df.mapInArrow(
        _parse_feature_batches,
        "file_key bigint, epsg int, offset bigint, _feature string",
    )
    objects_df = objects_df.selectExpr(
        "xxhash64(file_key, offset) AS feature_id", "epsg", "_feature"
    )
    return (
        _parse_features(objects_df)
        .filter("type = 'Feature'")
        .drop("type", "coordinate_hash")
    )


def serialize_features(df: DataFrame, properties: Sequence[str]) -> DataFrame:
    """Serialize rows with ``geometry_type`` and ``geometry`` to single-line GeoJSON features, keeping nulls."""
    coordinates_sql = "transform(geometry, p -> transform(p, r -> transform(r, v -> array(v.x, v.y))))"
    geometry_sql = """CASE geometry_type
        WHEN 'Polygon' THEN to_json(struct(geometry_type AS type, coordinates[0] AS coordinates))
        WHEN 'MultiPolygon' THEN to_json(struct(geometry_type AS type, coordinates))
        ELSE 'null' END"""
    quoted_names = ", ".join(f"`{name}`" for name in properties)
    properties_sql = (
        f"to_json(struct({quoted_names}), map('ignoreNullFields', 'false'))"
    )
    return df.selectExpr("*", f"{coordinates_sql} AS coordinates").selectExpr(
        f"""concat('{{"type":"Feature","properties":', {properties_sql}, ',"geometry":', {geometry_sql}, '}}')
        AS value"""
    )


def write_feature_collection(features_df: DataFrame, path: str) -> None:
    """Write serialized features as a single FeatureCollection file, overwriting ``path``.

    Tasks write part files in parallel, which the driver then concatenates.
    """
    spark, separator = features_df.sparkSession, ",\n"
    staging_folder = scratch_path(spark, "features")
    features_df.write.text(staging_folder, compression="none", lineSep=separator)
    part_files = [
        f"{staging_folder}/{name}"
        for name in files.list_child_names(spark, staging_folder)
        if name[0] not in "._"
    ]
    header = b'{"type":"FeatureCollection","features":[\n'
    footer = b"\n]}\n"
    files.concatenate(spark, part_files, path, header, footer, trim=len(separator))
