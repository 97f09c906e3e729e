"""GeoParquet 1.0: Parquet files with a WKB column and a ``geo`` entry in every footer."""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable, Iterator
from itertools import chain
from urllib.parse import unquote

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from highground.config import NATIONAL_GRID, WGS84
from highground.functions import geometry
from highground.kernels import wkb
from highground.runtime import prepare_workers
from highground.sources import files, task_files
from highground.sources.projjson import COORDINATE_SYSTEMS

_GEO_METADATA_KEY = b"geo"

# Each task buffers a full row group in memory, and encoding needs several times that size.
_ROW_GROUP_BYTES = 4 << 20


def _write_parquet_file(
    batches: Iterable[pa.RecordBatch], stream: pa.NativeFile, schema: pa.Schema
) -> None:
    with pq.ParquetWriter(stream, schema) as writer:
        buffer, buffered_bytes = [], 0
        for batch in batches:
            buffer.append(batch)
            buffered_bytes += batch.nbytes
            if buffered_bytes >= _ROW_GROUP_BYTES:
                writer.write_table(pa.Table.from_batches(buffer, schema))
                buffer, buffered_bytes = [], 0
        if buffer:
            writer.write_table(pa.Table.from_batches(buffer, schema))


def write_with_geo_metadata(
    df: DataFrame,
    path: str,
    geo_metadata: dict,
    encoder: Callable[[pa.RecordBatch], pa.Array] | None = None,
) -> None:
    """Overwrite a GeoParquet dataset. Geometry must be WKB unless ``encoder`` produces it for each batch.

    Spark's writer cannot add footer metadata, so each task writes its own file, which is replaced if the
    task is retried. The success marker is written once all tasks have finished.
    """
    spark = df.sparkSession
    output_dir = files.qualify_path(df.sparkSession, path)
    schema = to_arrow_schema(df.schema)
    if encoder:
        attributes = [
            field for field in schema if field.name not in ("geometry_type", "geometry")
        ]
        schema = pa.schema([*attributes, ("geometry", pa.binary())])
    schema = schema.with_metadata({_GEO_METADATA_KEY: json.dumps(geo_metadata)})

    def encode_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        columns = (
            encoder(batch) if encoder and name == "geometry" else batch[name]
            for name in schema.names
        )
        return pa.record_batch(list(columns), schema)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (first_batch := next(batches, None)) is not None:
            file_name = f"part-{TaskContext.get().partitionId():05d}.parquet"
            with task_files.created(output_dir, file_name) as stream:
                _write_parquet_file(
                    map(encode_batch, chain([first_batch], batches)), stream, schema
                )
            yield pa.record_batch({"name": [file_name]})

    prepare_workers(spark)
    # Clear the directory with an empty overwrite. Partitioning it stops Spark from writing an empty file.
    empty_writer = spark.sql("SELECT 0 AS part, 0 AS value WHERE false").write
    empty_writer.options(
        **files.FULL_OVERWRITE_OPTIONS | files.DATA_FILES_ONLY_OPTIONS
    ).parquet(path, "overwrite", "part")
    if not df.mapInArrow(write_partition, "name string").collect():
        _write_parquet_file([], empty_file := pa.BufferOutputStream(), schema)
        files.write_bytes(
            spark, f"{path}/part-00000.parquet", empty_file.getvalue().to_pybytes()
        )
    files.write_bytes(spark, f"{path}/{files.SUCCESS_MARKER}", b"")


def _build_geo_metadata(geometry_types: tuple[str, ...], epsg: int) -> dict:
    column_metadata = {
        "encoding": "WKB",
        "geometry_types": geometry_types,
        "crs": COORDINATE_SYSTEMS[epsg],
    }
    return {
        "version": "1.0.0",
        "primary_column": "geometry",
        "columns": {"geometry": column_metadata},
    }


def write_polygons(
    df: DataFrame,
    path: str,
    epsg: int = NATIONAL_GRID,
    kinds: tuple[str, ...] = geometry.POLYGON_TYPES,
) -> None:
    """Overwrite a polygon dataset. Any ``geometry_type`` column is encoded in the WKB and then dropped."""

    def encode_geometry(batch: pa.RecordBatch) -> pa.Array:
        declared_types = (
            batch["geometry_type"]
            if "geometry_type" in batch.schema.names
            else pa.nulls(len(batch))
        )
        return wkb.encode_polygons(batch["geometry"], declared_types)

    write_with_geo_metadata(df, path, _build_geo_metadata(kinds, epsg), encode_geometry)


def write_points(points: DataFrame, path: str, epsg: int = NATIONAL_GRID) -> None:
    """Overwrite a point dataset, keeping the ``x`` and ``y`` columns so Spark can skip WKB decoding."""
    write_with_geo_metadata(
        points,
        path,
        _build_geo_metadata(("Point",), epsg),
        lambda batch: wkb.encode_points(batch["x"], batch["y"]),
    )


def read_geo_metadata(df: DataFrame) -> dict | None:
    """Return the ``geo`` metadata, if any, of a Parquet scan's first file, which also supplies its schema."""
    spark = df.sparkSession
    path = unquote(min(df.inputFiles()))
    footer_length = int.from_bytes(files.read_bytes(spark, path, last=8)[:4], "little")
    footer_bytes = files.read_bytes(spark, path, last=footer_length + 8)
    metadata = pq.read_metadata(pa.BufferReader(footer_bytes)).metadata or {}
    return (
        json.loads(metadata[_GEO_METADATA_KEY])
        if _GEO_METADATA_KEY in metadata
        else None
    )


def _get_epsg(column_metadata: dict) -> int | None:
    """Return a geometry column's EPSG code. GeoParquet defaults to WGS84 when ``crs`` is omitted."""
    identifier = (column_metadata.get("crs") or {}).get("id", {})
    if "crs" not in column_metadata or identifier.get("code") == "CRS84":
        return WGS84
    return int(identifier["code"]) if identifier.get("authority") == "EPSG" else None


def read_geoparquet(spark: SparkSession, path: str) -> DataFrame:
    """Read a GeoParquet dataset's attributes, ``epsg`` and ``geometry_type``, plus ``x`` and ``y``
    for point datasets or ``geometry`` otherwise."""
    df = spark.read.parquet(path)
    geo_metadata = read_geo_metadata(df)
    if geo_metadata is None:
        raise ValueError(f"{path} is not GeoParquet")
    geometry_col = geo_metadata["primary_column"]
    column_metadata = geo_metadata["columns"][geometry_col]
    if column_metadata["encoding"] != "WKB":
        raise ValueError(
            f"{path} has geometry encoded as {column_metadata['encoding']}, not WKB"
        )
    prepare_workers(spark)
    extra_exprs = [f"int({_get_epsg(column_metadata) or 'NULL'}) AS epsg"]
    if column_metadata["geometry_types"] == ["Point"]:
        df = df.drop("x", "y").withColumn(
            "_shape", geometry.point_from_wkb(geometry_col)
        )
        extra_exprs.append("'Point' AS geometry_type")
    else:
        df = df.withColumn("_shape", geometry.polygons_from_wkb(geometry_col))
    df = df.drop(geometry_col, "epsg", "geometry_type")
    return df.selectExpr("* EXCEPT (_shape)", *extra_exprs, "_shape.*")
