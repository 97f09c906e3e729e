"""Readers for the raw inputs, from either Parquet tables or the publishers' native file formats."""

from __future__ import annotations

import logging
from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from highground.config import NATIONAL_GRID, WGS84
from highground.functions import geometry, roles
from highground.runtime import (
    run_concurrently,
    materialise,
    prepare_workers,
    shared_property,
    repartition_small_input,
)
from highground.sources import delimited, files, geojson, netcdf, shapefile

log = logging.getLogger(__name__)

# Sales record fields, in the column order of the headerless CSV files.
SALE_FIELDS = (
    "transaction_id",
    "price",
    "date_of_transfer",
    "postcode",
    "property_type",
    "old_new",
    "duration",
    "paon",
    "saon",
    "street",
    "locality",
    "town_city",
    "district",
    "county",
    "ppd_category",
    "record_status",
)

# Required columns for each input table. Extra columns are allowed.
SCHEMAS = {
    "price_paid": ", ".join(f"{name} string" for name in (*SALE_FIELDS, "source_file")),
    "price_paid_updates": "line_id bigint, file_name string, published_at timestamp_ntz, line_text string",
    "postcode_directory": "pcds string, lat double, lon double",
    "flood_features": "feature_id bigint, flood_zone string, flood_source string, epsg int, geom_json string",
    "flood_pages": "page_id bigint, flood_zone string, tile_no int, start_index int, page_text string",
    "erosion_zones": "zone_id bigint, nfi2055_95 string, epsg int, geom_wkb binary",
    "shape_files": "file_path string, file_bytes binary",
    "area_boundaries": "geom_wkb binary",
    "migration_flows": "outla string, inla string, age int, moves double",
    "climate_readings": (
        "cell_id bigint, ensemble_member bigint, cal_year int, cal_month int, cal_day int,"
        " tas double, units string, source_file string"
    ),
    "climate_cells": "cell_id bigint, grid_name string, x_index bigint, y_index bigint",
    "climate_axes": "grid_name string, axis_name string, axis_index bigint, axis_degrees double",
}

_DIRECTORY_CSV_TYPES = {"pcds": "string", "lat": "double", "long": "double"}
_EROSION_FIELDS = ("frontage", "nfi2055_95", "nfi2105_95")


class InputError(ValueError):
    """Raised when an input is missing or lacks a required column."""


def _get_column_types(name: str) -> dict[str, str]:
    return dict(column.split() for column in SCHEMAS[name].split(","))


def _parse_sales_lines(lines: DataFrame) -> DataFrame:
    return delimited.split_lines(
        lines.selectExpr("file_name AS source_file", "line_text"), SALE_FIELDS
    )


def read_directory_csv(
    spark: SparkSession, path: str, multiline: bool = False
) -> DataFrame:
    """Read ``pcds``, ``lat`` and ``lon`` from the postcode directory's wide CSV files."""
    return delimited.read_columns(spark, path, _DIRECTORY_CSV_TYPES, multiline).toDF(
        "pcds", "lat", "lon"
    )


def add_erosion_columns(records: DataFrame) -> DataFrame:
    """Add the erosion zone columns to Shapefile records, using null where a file lacks the field."""
    attribute_cols = {
        name: F.expr(shapefile.attribute_sql(f"'{name}'")) for name in _EROSION_FIELDS
    }
    return records.withColumns(
        {"zone_id": F.xxhash64("shp_path", "record_no")} | attribute_cols
    )


def add_boundary_columns(
    records: DataFrame, field_overrides: Mapping[str, str] | None = None
) -> DataFrame:
    """Add the area code and name, and their source field names, detected per Shapefile unless overridden."""
    role_by_column = {"code_field": "area_code", "name_field": "area_name"}
    return records.withColumns(
        {
            name: roles.find_field_name_expr(
                "attributes.name", roles.get_role_patterns(role, field_overrides)
            )
            for name, role in role_by_column.items()
        }
    ).selectExpr(
        "*",
        f"{shapefile.attribute_sql('code_field')} AS area_code",
        f"{shapefile.attribute_sql('name_field')} AS area_name",
    )


def _group_records_by_area(records: DataFrame) -> DataFrame:
    """Return one row per area code, combining its polygons from the first file that contains the code."""
    is_valid = f"(area_code IS NOT NULL AND epsg IN {NATIONAL_GRID, WGS84}) <=> true"
    if skipped_count := records.filter(f"NOT {is_valid}").count():
        log.warning(
            "Skipped %d boundary records without a code or in an unknown coordinate system",
            skipped_count,
        )
    projected_df = records.filter(is_valid).withColumn(
        "geometry", geometry.to_grid("geometry", "epsg")
    )
    geometry_type_expr = "CASE size(geometry) WHEN 0 THEN NULL WHEN 1 THEN 'Polygon' ELSE 'MultiPolygon' END"
    first_files_df = projected_df.groupBy("area_code").agg(
        F.min("shp_path").alias("shp_path")
    )
    return (
        projected_df.join(first_files_df, ["area_code", "shp_path"])
        .groupBy("area_code")
        .agg(
            F.expr("min_by(area_name, nvl2(area_name, record_no, NULL)) AS area_name"),
            F.expr(
                "flatten(sort_array(collect_list(struct(record_no, geometry))).geometry) AS geometry"
            ),
        )
        .selectExpr(
            "area_code",
            "area_name",
            f"{geometry_type_expr} AS geometry_type",
            "geometry",
        )
    )


def _decode_wkb(df: DataFrame) -> DataFrame:
    prepare_workers(df.sparkSession)
    decoded_df = repartition_small_input(df, costly=True).withColumn(
        "geom_wkb", geometry.polygons_from_wkb("geom_wkb")
    )
    return decoded_df.selectExpr("* EXCEPT (geom_wkb)", "geom_wkb.*")


@dataclass
class Inputs:
    """Input tables, read from ``<folder>/<name>.parquet`` unless ``paths`` overrides the location.

    A path that does not end in ``.parquet`` is read in the publisher's native format: CSV for
    sales, postcodes and flows, GeoJSON for floods, Shapefiles for erosion and boundaries, and NetCDF
    for temperatures. ``names`` maps any of the :data:`roles.ROLES` to a field name, for fields that cannot
    be detected by name. ``published_at`` is the release time for change files with none in their path.
    Streams read about ``bytes_per_batch`` per micro-batch, regardless of the backlog.
    """

    spark: SparkSession
    folder: str | None = None
    paths: Mapping[str, str] = field(default_factory=dict)
    names: Mapping[str, str] = field(default_factory=dict)
    published_at: datetime | None = None
    bytes_per_batch: int = 16 << 30

    def path(self, name: str) -> str:
        if name in self.paths:
            return self.paths[name].rstrip("/")
        if name in ("climate_cells", "climate_axes") and self._is_native(
            "climate_readings"
        ):
            return self.path("climate_readings")
        if self.folder is None:
            raise InputError(f"No location is given for {name}")
        return f"{self.folder.rstrip('/')}/{name}.parquet"

    def _is_native(self, name: str) -> bool:
        return not self.path(name).endswith(".parquet")

    def _existing(self, name: str) -> str:
        if not files.exists(self.spark, self.path(name)):
            raise InputError(f"{name} is missing: {self.path(name)} does not exist")
        return self.path(name)

    def table(self, name: str) -> DataFrame:
        """Read a Parquet input, lowercase its column names and check that the required columns exist."""
        df = self.spark.read.parquet(self._existing(name))
        lowercase_cols = [column.lower() for column in df.columns]
        if missing_cols := [
            column for column in _get_column_types(name) if column not in lowercase_cols
        ]:
            raise InputError(
                f"{self.path(name)} has no column {', '.join(missing_cols)}"
            )
        return df if lowercase_cols == df.columns else df.toDF(*lowercase_cols)

    def stream(self, name: str) -> DataFrame:
        """Stream the files that arrive in an input's directory. Supports Parquet, and CSV for sales."""
        reader = self.spark.readStream.option(
            "maxBytesPerTrigger", self.bytes_per_batch
        )
        if not self._is_native(name):
            return reader.schema(SCHEMAS[name]).parquet(self._existing(name))
        if name != "price_paid":
            raise InputError(
                f"{name} can be streamed only from a folder whose name ends in .parquet"
            )
        file_name = delimited.file_name(self.spark, self._existing(name))
        return _parse_sales_lines(
            reader.text(self.path(name))
            .select(file_name, "value")
            .toDF("file_name", "line_text")
        )

    def check(self, input_names: Iterable[str]) -> None:
        """Validate the named inputs by loading them, and raise one ``InputError`` listing all failures."""

        def get_load_error(name: str) -> str | None:
            try:
                getattr(self, name)
            except (ValueError, FileNotFoundError) as error:
                return str(error)
            return None

        errors = run_concurrently(
            self.spark, *(partial(get_load_error, name) for name in sorted(input_names))
        )
        if any(errors):
            raise InputError("; ".join(filter(None, errors)))

    def _shapefiles(self, name: str) -> DataFrame:
        return shapefile.filter_readable_records(
            shapefile.scan_folder(self.spark, self._existing(name))
        )

    @shared_property
    def price_paid(self) -> DataFrame:
        """Raw sales, with the :data:`SALE_FIELDS` and ``source_file`` as string columns.

        Malformed CSV lines are kept as rows of nulls with ``well_formed`` false, so they can be counted.
        """
        if not self._is_native("price_paid"):
            return self.table("price_paid")
        return _parse_sales_lines(
            delimited.read_lines(self.spark, self._existing("price_paid"))
        )

    @shared_property
    def price_paid_updates(self) -> DataFrame:
        """The unparsed lines of the monthly change files."""
        if self._is_native("price_paid_updates"):
            return delimited.read_lines(
                self.spark, self._existing("price_paid_updates"), self.published_at
            )
        return self.table("price_paid_updates")

    @shared_property
    def postcode_directory(self) -> DataFrame:
        if self._is_native("postcode_directory"):
            return read_directory_csv(self.spark, self._existing("postcode_directory"))
        return self.table("postcode_directory")

    @shared_property
    def flood_features(self) -> DataFrame:
        """Flood features with their ``epsg`` and unrepaired ``geometry``."""
        if not self._is_native("flood_features"):
            features = geojson.parse_geometry(
                repartition_small_input(self.table("flood_features"), costly=True),
                "geom_json",
            )
            return features.drop("geometry_type")
        features = geojson.read_geojson(self.spark, self._existing("flood_features"))
        features = geojson.expand_property_columns(
            materialise(features.withColumnRenamed("id", "feature_ref"))
        )
        if "flood_zone" not in features.columns:
            raise InputError(f"{self.path('flood_features')} has no column flood_zone")
        if "flood_source" not in features.columns:
            features = features.selectExpr("*", "string(NULL) AS flood_source")
        return features.drop("geometry_type")

    @shared_property
    def flood_pages(self) -> DataFrame:
        return repartition_small_input(self.table("flood_pages"), costly=True)

    @shared_property
    def erosion_zones(self) -> DataFrame:
        """Erosion zones with all their attributes, their ``epsg`` and unrepaired ``geometry``."""
        if self._is_native("erosion_zones"):
            zones = add_erosion_columns(self._shapefiles("erosion_zones"))
            return shapefile.expand_attribute_columns(zones).drop("attributes", "rings")
        return _decode_wkb(self.table("erosion_zones")).drop("geometry_type")

    @shared_property
    def encoded_erosion_zones(self) -> DataFrame:
        """Like :attr:`erosion_zones`, but Parquet inputs keep ``geometry`` as WKB, to be decoded during repair."""
        if self._is_native("erosion_zones"):
            return self.erosion_zones
        zones = repartition_small_input(self.table("erosion_zones"), costly=True)
        return zones.selectExpr("* EXCEPT (geom_wkb)", "geom_wkb AS geometry").drop(
            "geometry_type"
        )

    def shapefile_records(self, subfolder: str = "") -> DataFrame:
        """Read the Shapefile records under ``subfolder`` of the ``shape_files`` input."""
        if self._is_native("shape_files"):
            scan = shapefile.scan_folder(
                self.spark, f"{self._existing('shape_files')}/{subfolder}"
            )
        else:
            contents = self.table("shape_files")
            scan = shapefile.scan_contents(
                contents.filter(F.col("file_path").startswith(subfolder))
            )
        return shapefile.filter_readable_records(scan)

    @shared_property
    def area_boundaries(self) -> DataFrame:
        """One row per ``area_code``, with ``area_name`` and the boundary in national grid coordinates.

        If several Shapefiles contain a code, all matching records from the first in path order are used.
        """
        if self._is_native("area_boundaries"):
            return _group_records_by_area(
                add_boundary_columns(self._shapefiles("area_boundaries"), self.names)
            )
        df = self.table("area_boundaries")
        attribute_cols = [column for column in df.columns if column != "geom_wkb"]
        code_col, name_col = (
            roles.find_field_name(
                attribute_cols, roles.get_role_patterns(role, self.names)
            )
            for role in ("area_code", "area_name")
        )
        if code_col is None or name_col is None:
            raise InputError(
                f"{self.path('area_boundaries')} has no area code and name columns"
            )
        return _decode_wkb(
            df.select(code_col, name_col, "geom_wkb").toDF(
                "area_code", "area_name", "geom_wkb"
            )
        )

    @shared_property
    def migration_flows(self) -> DataFrame:
        if self._is_native("migration_flows"):
            return delimited.read_columns(
                self.spark,
                self._existing("migration_flows"),
                _get_column_types("migration_flows"),
            )
        return self.table("migration_flows")

    @shared_property
    def _climate_files(self) -> netcdf.ClimateFiles:
        return netcdf.ClimateFiles(
            self.spark, self._existing("climate_readings"), self.names
        )

    @shared_property
    def climate_readings(self) -> DataFrame:
        is_native = self._is_native("climate_readings")
        return (
            self._climate_files.readings()
            if is_native
            else self.table("climate_readings")
        )

    @shared_property
    def climate_cells(self) -> DataFrame:
        is_native = self._is_native("climate_cells")
        return self._climate_files.cells() if is_native else self.table("climate_cells")

    @shared_property
    def climate_axes(self) -> DataFrame:
        is_native = self._is_native("climate_axes")
        return self._climate_files.axes() if is_native else self.table("climate_axes")
