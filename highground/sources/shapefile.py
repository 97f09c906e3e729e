"""Read polygon Shapefiles from a directory tree or from a table of file contents.

A scan returns one row per non-deleted record: ``shp_path``, ``epsg``, ``record_no``, ``attributes``
(lowercase names and string values, in field order), the raw ``rings``, and their ``geometry`` in the
source CRS. Incomplete or corrupt Shapefiles are reported as rows with a null ``record_no``.
"""

from __future__ import annotations

import io
import logging
from collections.abc import Iterator
from contextlib import ExitStack
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from highground.config import NATIONAL_GRID, WGS84
from highground.functions.geometry import GEOMETRY, VERTEX
from highground.functions.labels import sql_literal
from highground.kernels import shapefile as codec
from highground.runtime import materialise_with_metrics, prepare_workers, task_count
from highground.sources import files, task_files

log = logging.getLogger(__name__)

_SCHEMA = (
    "shp_path string, epsg int, record_no int, attributes array<struct<name:string,value:string>>,"
    f" rings array<array<{VERTEX}>>, geometry {GEOMETRY}"
)
_BYTES_PER_TASK = 32 << 20
_FILE_EXTENSIONS = ("shp", "shx", "dbf", "prj", "cpg")

# Patterns that detect the two supported coordinate systems in a .prj file, and UTF-8 in a .cpg file.
_NATIONAL_GRID_WKT_PATTERN = r"(?is)^\W*PROJC.*British.National.Grid"
_WGS84_WKT_PATTERN = r'(?is)^\W*GEOGC\w+\s*\[\s*"(GCS.)?WGS.?(19)?84"'
_UTF8_NAME_PATTERN = r"(?i)^\W*(UTF.?8|65001)"


def _pivot_by_shapefile(
    members: DataFrame, **column_specs: tuple[str, str]
) -> DataFrame:
    """Pivot component files to one row per Shapefile, with a column per (extension, source column) spec."""
    extension_expr = r"lower(regexp_extract(path, r'\.(\w+)\z'))"
    column_specs = {
        "shp_path": ("shp", "path"),
        "prj": ("prj", "content"),
        "cpg": ("cpg", "content"),
    } | column_specs
    agg_exprs = [
        F.expr(
            f"min_by({source_col}, if(ending = '{extension}' AND {source_col} IS NOT NULL, path, NULL)) AS {name}"
        )
        for name, (extension, source_col) in column_specs.items()
    ]
    return (
        members.selectExpr("*", f"{extension_expr} AS ending")
        .where(f"ending IN {_FILE_EXTENSIONS}")
        .groupBy(F.expr("left(path, length(path) - 4) AS stem"))
        .agg(*agg_exprs)
        .selectExpr(
            "* EXCEPT (stem, shp_path, prj, cpg)",
            "coalesce(shp_path, stem || '.shp') AS shp_path",
            "shp IS NOT NULL AND dbf IS NOT NULL AND prj IS NOT NULL AS complete",
            f"""CASE WHEN string(prj) RLIKE r'{_NATIONAL_GRID_WKT_PATTERN}' THEN {NATIONAL_GRID}
                     WHEN string(prj) RLIKE r'{_WGS84_WKT_PATTERN}' THEN {WGS84} END AS epsg""",
            f"if(string(cpg) RLIKE r'{_UTF8_NAME_PATTERN}', 'utf-8', 'latin-1') AS encoding",
        )
    )


def _open_buffered(source: bytes | str) -> BinaryIO:
    if isinstance(source, bytes):
        return io.BytesIO(source)
    return io.BufferedReader(task_files.open_file(source), 1 << 20)


def _decode_range(record_range: dict) -> pa.Array | None:
    if not record_range["complete"]:
        return None
    with ExitStack() as stack:
        shp, dbf, shx = (
            stack.enter_context(_open_buffered(record_range.get(ext) or b""))
            for ext in ("shp", "dbf", "shx")
        )
        try:
            return codec.decode(
                shp,
                dbf,
                shx,
                record_range["encoding"],
                slice(record_range["start"], record_range["stop"]),
            )
        except codec.PARSE_ERRORS:
            return None


def _decode_ranges(ranges_df: DataFrame) -> DataFrame:
    schema = to_arrow_schema(StructType.fromDDL(_SCHEMA))

    def decode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for record_range in (row for batch in batches for row in batch.to_pylist()):
            records = _decode_range(record_range)
            if records is None:
                yield pa.RecordBatch.from_pylist(
                    [{"shp_path": record_range["shp_path"]}], schema
                )
            elif len(records):
                metadata_cols = (
                    [record_range[name]] * len(records) for name in ("shp_path", "epsg")
                )
                yield pa.record_batch([*metadata_cols, *records.flatten()], schema)

    prepare_workers(ranges_df.sparkSession)
    return ranges_df.mapInArrow(decode_partition, _SCHEMA)


def scan_contents(contents_df: DataFrame) -> DataFrame:
    """Scan the Shapefiles stored in a table of ``file_path`` and ``file_bytes``."""
    files_df = contents_df.selectExpr("file_path AS path", "file_bytes AS content")
    shapefiles_df = _pivot_by_shapefile(
        files_df, shp=("shp", "content"), dbf=("dbf", "content")
    )
    return _decode_ranges(
        shapefiles_df.selectExpr("*", "0 AS start", "int(NULL) AS stop")
    )


def scan_folder(
    spark: SparkSession, folder: str, records_per_task: int = 20_000
) -> DataFrame:
    """Recursively scan the Shapefiles under ``folder``. Those with a .shx index are split across tasks."""
    files_df = files.list_files(spark, folder)
    if files_df.where("lower(path) LIKE '%.shp'").isEmpty():
        raise FileNotFoundError(
            f"No .shp file under {folder}; unzip the download there"
        )
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", True)
    sidecars_df = reader.option("pathGlobFilter", "*.{[pP][rR][jJ],[cC][pP][gG]}").load(
        folder
    )
    shapefiles_df = _pivot_by_shapefile(
        files_df.unionByName(sidecars_df, allowMissingColumns=True),
        **{extension: (extension, "path") for extension in ("shp", "dbf", "shx")},
        index_bytes=("shx", "length"),
    )
    last_index_expr = f"greatest((index_bytes - {codec.HEADER_BYTES}) DIV {codec.INDEX_ENTRY_BYTES} - 1, 0)"
    ranges_df = shapefiles_df.selectExpr(
        "*", f"explode(sequence(0, {last_index_expr}, {records_per_task})) AS start"
    )
    stop_expr = f"start + {records_per_task}"
    ranges_df = ranges_df.selectExpr(
        "*", f"if({stop_expr} > {last_index_expr}, NULL, {stop_expr}) AS stop"
    )
    return _decode_ranges(
        ranges_df.repartition(
            task_count(spark, files.size_in_bytes(spark, folder), _BYTES_PER_TASK)
        )
    )


def filter_readable_records(scan: DataFrame) -> DataFrame:
    """Materialise a scan and drop all records from incomplete or corrupt Shapefiles, logging a warning."""
    scan, metrics = materialise_with_metrics(
        scan, skipped="count_if(record_no IS NULL)"
    )
    if not metrics["skipped"]:
        return scan
    skipped_df = scan.where("record_no IS NULL").select("shp_path").distinct()
    sample_paths = ", ".join(
        row.shp_path for row in skipped_df.orderBy("shp_path").take(10)
    )
    log.warning(
        "Skipped %d incomplete or damaged Shapefiles, such as %s",
        skipped_df.count(),
        sample_paths,
    )
    return scan.join(skipped_df, "shp_path", "anti")


def attribute_sql(name_expr: str) -> str:
    """Build SQL that looks up the attribute named by the SQL expression ``name_expr``, or null if empty."""
    return f"nullif(get(attributes.value, int(array_position(attributes.name, {name_expr})) - 1), '')"


def expand_attribute_columns(records: DataFrame) -> DataFrame:
    """Add a string column for each distinct attribute name that is not already a column."""
    name_rows = (
        records.selectExpr("explode(attributes.name) AS name").distinct().collect()
    )
    new_cols = sorted({row.name for row in name_rows} - set(records.columns))
    return records.withColumns(
        {name: F.expr(attribute_sql(sql_literal(name))) for name in new_cols}
    )
