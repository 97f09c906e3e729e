"""Queries on spatial files and the hazard layers derived from them."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from highground.config import WGS84
from highground.functions import geometry
from highground.jobs import layers as jobs
from highground.operators.joins import union_tagged
from highground.plans import areas, layers
from highground.plans.postcodes import AT_HIGH_FLOOD_RISK, FLOOD_EXPOSED
from highground.plans.study import Study
from highground.runtime import run_concurrently, scratch_path
from highground.sources import geojson, geoparquet
from highground.sources.inputs import Inputs, add_boundary_columns
from highground.sources.workspace import Workspace

log = logging.getLogger(__name__)

_BOUNDS_COLUMNS = ("min_x", "min_y", "max_x", "max_y")


def _select_with_measures(layer: DataFrame, *columns: str) -> DataFrame:
    return layer.withColumns(geometry.geometry_stats()).selectExpr(*columns)


def flood_layer(spark: SparkSession, folder: str) -> DataFrame:
    """Repair, reproject and write the flood features, and return their geometry counts and bounds."""
    stored = jobs.store_flood_layer(Study.of(spark, folder), Workspace.temporary(spark))
    count_cols = ("polygon_count", "ring_count", "vertex_count")
    return _select_with_measures(
        stored,
        "feature_id",
        "flood_zone",
        "flood_source",
        *count_cols,
        *_BOUNDS_COLUMNS,
    )


def erosion_layer(spark: SparkSession, folder: str) -> DataFrame:
    """Repair and write the erosion zones, and return their erosion distance, risk band and geometry counts."""
    stored = jobs.store_erosion_layer(
        Study.of(spark, folder), Workspace.temporary(spark)
    )
    risk_cols = ("erosion_metres", "erosion_risk")
    return _select_with_measures(
        stored, "zone_id", "frontage", *risk_cols, "polygon_count", "vertex_count"
    )


def scan_geojson_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Return every feature from the parseable pages of the flood map download."""
    features = layers.explode_page_features(
        jobs.read_pages(Inputs(spark, folder).flood_pages)
    )
    source_cols = ("page_id", "feature_no", "flood_zone", "tile_no")
    return _select_with_measures(
        features,
        *source_cols,
        "feature_ref",
        "flood_source",
        "geometry_type",
        "vertex_count",
    )


def flood_download_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Report which tiles of the flood map download are incomplete and need to be fetched again."""
    return layers.audit_downloads(
        geojson.parse_collections(Inputs(spark, folder).flood_pages, "page_text")
    )


def flood_layer_from_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate the downloaded flood polygons, counting each one's copies and source tiles."""
    stored = jobs.assemble_flood_layer(
        Study.of(spark, folder), Workspace.temporary(spark)
    )
    source_cols = ("page_id", "feature_no", "flood_zone", "tile_no")
    return stored.select(*source_cols, "feature_ref", "flood_source", "copies", "tiles")


def scan_shapefiles(spark: SparkSession, folder: str) -> DataFrame:
    """Return the attributes, CRS, ring counts and bounds of every Shapefile record."""
    records = (
        Inputs(spark, folder)
        .shapefile_records()
        .selectExpr(
            "* EXCEPT (geometry)",
            "size(geometry) AS shell_count",
            "array(rings) AS geometry",
        )
    )
    return _select_with_measures(
        records,
        "shp_path",
        "record_no",
        "array_join(transform(attributes, a -> a.name || '=' || a.value), '|') AS attributes",
        "epsg",
        "shell_count",
        "ring_count - shell_count AS hole_count",
        "vertex_count",
        *_BOUNDS_COLUMNS,
    )


def standardise_schema(spark: SparkSession, folder: str) -> DataFrame:
    """Map each boundary record's vintage-specific fields to the standard area code and name columns."""
    records = add_boundary_columns(
        Inputs(spark, folder).shapefile_records("boundaries/")
    )
    return records.select(
        "shp_path", "record_no", "code_field", "name_field", "area_code", "area_name"
    )


def geoparquet_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Write the flood polygons and postcode directory points to GeoParquet and read them back."""
    study = Study.of(spark, folder)

    def round_trip_polygons() -> DataFrame:
        path = scratch_path(spark, "flood")
        df = study.flood_layer.selectExpr(
            "string(feature_id) AS feature_key", "geometry"
        )
        geoparquet.write_polygons(layers.drop_empty_geometries(df), path)
        return geoparquet.read_geoparquet(spark, path)

    def round_trip_points() -> DataFrame:
        path = scratch_path(spark, "directory")
        df = study.inputs.postcode_directory.selectExpr(
            "pcds AS feature_key", "lon AS x", "lat AS y"
        )
        geoparquet.write_points(
            df.filter("abs(x) < double('inf') AND abs(y) < double('inf')"), path, WGS84
        )
        stored = geoparquet.read_geoparquet(spark, path)
        return stored.selectExpr("*", "array(array(array(struct(x, y)))) AS geometry")

    flood, directory = run_concurrently(spark, round_trip_polygons, round_trip_points)
    combined = union_tagged("layer", flood=flood, directory=directory)
    return _select_with_measures(
        combined,
        "layer",
        "feature_key",
        "epsg",
        "geometry_type",
        "vertex_count",
        *_BOUNDS_COLUMNS,
    )


def clean_polygons(spark: SparkSession, folder: str) -> DataFrame:
    """Return each flood ring retained by geometry repair, with its area and vertex counts before and after."""
    return layers.explode_repaired_rings(
        Inputs(spark, folder).flood_features, "feature_id"
    )


def reproject_polygons(spark: SparkSession, folder: str) -> DataFrame:
    """Return every erosion zone vertex, reprojected to British National Grid metres."""
    zones = Inputs(spark, folder).erosion_zones
    if unsupported_count := zones.filter(f"NOT ({layers.HAS_SUPPORTED_CRS})").count():
        log.warning(
            "%d erosion zones are in an unsupported coordinate system",
            unsupported_count,
        )
    return layers.explode_grid_vertices(zones, "zone_id")


def bbox_tile_join(spark: SparkSession, folder: str) -> DataFrame:
    """Join each flood feature to every delivery region whose bounding box intersects its envelope."""
    joined = layers.join_regions_by_bbox(Study.of(spark, folder).flood_layer)
    return joined.select("feature_id", "tile_name", "flood_zone")


def area_vertex_centre(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each area's vertex centroid, used to centre the map."""
    return areas.compute_vertex_centroids(Inputs(spark, folder).area_boundaries)


def area_flood_land_share(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the share of each area's land at high flood risk, without double-counting overlaps."""
    study = Study.of(spark, folder)
    return areas.compute_hazard_coverage(
        study.boundaries, study.flood_layer.filter(AT_HIGH_FLOOD_RISK)
    )


def dissolve_flood_zones(spark: SparkSession, folder: str) -> DataFrame:
    """Dissolve each flood zone and return the stored, non-overlapping polygons as WKB, chunked if very large."""
    stored = jobs.store_flood_outlines(
        Study.of(spark, folder), Workspace.temporary(spark)
    )
    return stored.withColumnRenamed("geometry", "geom_wkb")


def flood_systems(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each flood polygon to a connected component of touching or overlapping polygons."""
    return layers.find_connected_features(
        Study.of(spark, folder).flood_layer.filter(FLOOD_EXPOSED)
    )
