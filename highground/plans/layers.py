"""Flood and erosion layers: hazard polygons, repaired and projected to national grid metres."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from highground.config import EROSION_BANDS, NATIONAL_GRID, REGION_BBOXES, WGS84, Bands
from highground.functions import geometry, labels, text
from highground.operators import coverage
from highground.operators.components import with_component
from highground.operators.containment import index_polygons
from highground.operators.joins import lookup_join
from highground.operators.outlines import build_outlines
from highground.operators.touching import touching_components
from highground.runtime import materialise, prepare_workers
from highground.sources import geojson

HAS_SUPPORTED_CRS = f"(epsg IN ({NATIONAL_GRID}, {WGS84})) <=> true"


def _repair_geometries(features: DataFrame) -> DataFrame:
    prepare_workers(features.sparkSession)
    repair = (
        geometry.repair_wkb
        if ("geometry", "binary") in features.dtypes
        else geometry.repair
    )
    return features.withColumn("geometry", repair("geometry", "epsg")).drop("epsg")


def flood_layer(features: DataFrame) -> DataFrame:
    if "flood_zone" not in features.columns:
        raise ValueError("The flood features have no column flood_zone")
    return _repair_geometries(features)


def erosion_layer(
    zones: DataFrame, metres_col: str = "nfi2055_95", bands: Bands = EROSION_BANDS
) -> DataFrame:
    """Repair the geometry, which may be WKB, and add ``erosion_metres`` (land lost) and its ``erosion_risk`` band."""
    parsed_zones = _repair_geometries(zones).withColumn(
        "erosion_metres", text.parse_decimal(metres_col)
    )
    return parsed_zones.withColumn("erosion_risk", labels.band("erosion_metres", bands))


def drop_empty_geometries(layer: DataFrame) -> DataFrame:
    """Drop features with no polygons. A plain filter would rerun the repair UDF in a separate Python worker."""
    pushdown_barrier = layer.selectExpr(
        "* EXCEPT (geometry)", "stack(1, geometry) AS geometry"
    )
    return pushdown_barrier.filter("size(geometry) > 0").select(layer.columns)


def explode_repaired_rings(features: DataFrame, id_col: str) -> DataFrame:
    """Return one row per ring remaining after repair, with the repairs applied to it."""
    prepare_workers(features.sparkSession)
    return features.select(id_col, F.inline(geometry.repair_report("geometry", "epsg")))


def explode_grid_vertices(features: DataFrame, id_col: str) -> DataFrame:
    """Return one row per stored vertex, without repair, with 1-based polygon, ring and vertex numbers."""
    prepare_workers(features.sparkSession)
    grid_geometry = geometry.to_grid("geometry", "epsg")
    return (
        features.filter(HAS_SUPPORTED_CRS)
        .select(id_col, F.posexplode(grid_geometry).alias("p", "polygon"))
        .selectExpr(id_col, "p", "posexplode(polygon) AS (r, ring)")
        .selectExpr(id_col, "p", "r", "posexplode(ring) AS (v, vertex)")
        .selectExpr(
            id_col,
            "p + 1 AS polygon_no",
            "r + 1 AS ring_no",
            "v + 1 AS vertex_no",
            "vertex.*",
        )
    )


def audit_downloads(collections: DataFrame) -> DataFrame:
    """Count requests, failed requests (those with no readable page), pages and features by zone and tile."""
    requests = collections.groupBy("flood_zone", "tile_no", "start_index").agg(
        F.expr("count(*) AS pages"),
        F.expr("count(feature_count) AS readable"),
        F.expr("max(feature_count) AS features"),
    )
    return requests.groupBy("flood_zone", "tile_no").agg(
        F.expr("count(*) AS requests"),
        F.expr("count_if(readable = 0) AS failed_requests"),
        F.expr("sum(pages) AS pages"),
        F.expr("sum(pages - readable) AS unreadable_pages"),
        F.expr("coalesce(sum(features), 0) AS features"),
    )


def explode_page_features(collections: DataFrame) -> DataFrame:
    """Explode the parsed pages of a flood-map download into one row per feature."""
    return geojson.explode_features(collections).selectExpr(
        "* EXCEPT (id)",
        "id AS feature_ref",
        "try_element_at(properties, 'flood_source') AS flood_source",
    )


def deduplicate_geometries(features: DataFrame) -> DataFrame:
    """Deduplicate each zone's polygons, keeping the first fetched and counting its ``copies`` and ``tiles``."""
    fetch_order = "tile_no, start_index, page_id, feature_no"
    other_properties = (
        "map_filter(properties, (name, value) -> name != 'flood_source') AS properties"
    )
    first_record = f"min_by(struct({fetch_order}, feature_ref, flood_source, {other_properties}), struct({fetch_order}))"
    region = F.expr(
        f"get(array({labels.sql_list(REGION_BBOXES)}), first.tile_no - 1) AS region"
    )
    # The hash speeds up sorting. The geometry stays in the key so a hash collision cannot drop a shape.
    return (
        features.filter(f"geometry_type IN {geometry.POLYGON_TYPES}")
        .groupBy("coordinate_hash", "flood_zone", "geometry_type", "geometry")
        .agg(
            F.expr(f"{first_record} AS first"),
            F.expr("count(*) AS copies"),
            F.expr("bigint(size(collect_set(tile_no))) AS tiles"),
        )
        .select(
            "first.*",
            region,
            "flood_zone",
            "copies",
            "tiles",
            "geometry_type",
            "geometry",
        )
    )


def join_regions_by_bbox(
    layer: DataFrame,
    bboxes: Mapping[str, tuple[float, float, float, float]] = REGION_BBOXES,
) -> DataFrame:
    """Return one row per feature and ``tile_name`` whose bounding box, in degrees, intersects its envelope."""
    prepare_workers(layer.sparkSession)
    match_exprs = ", ".join(
        f"if(min_x <= {east}D AND max_x >= {west}D AND min_y <= {north}D AND max_y >= {south}D,"
        f" {labels.sql_literal(name)}, NULL)"
        for name, (west, south, east, north) in bboxes.items()
    )
    return (
        layer.withColumn("degrees", geometry.to_degrees("geometry"))
        .withColumns(geometry.geometry_stats("degrees"))
        .select(
            *layer.columns,
            F.expr(f"explode(array_compact(array({match_exprs}))) AS tile_name"),
        )
    )


def find_connected_features(layer: DataFrame) -> DataFrame:
    """Return the minimum feature id and the size of each non-empty feature's connected component."""
    index = index_polygons(layer.select("feature_id", "geometry"))
    feature_ids = index.pieces.select("feature_id").distinct()
    members = materialise(
        with_component(
            feature_ids, "feature_id", touching_components(index, "feature_id")
        )
    )
    component_stats = members.groupBy("component").agg(
        F.expr("min(feature_id) AS system_id"), F.expr("count(*) AS system_size")
    )
    return lookup_join(members, component_stats, ["component"]).drop("component")


def dissolve(layer: DataFrame, label_col: str) -> DataFrame:
    """Merge the polygons of each label into non-overlapping outlines using :func:`build_outlines`."""
    index = index_polygons(
        layer.filter(f"{label_col} IS NOT NULL").select(label_col, "geometry")
    )
    return build_outlines(
        coverage.union_polygons(index, [label_col]), [label_col]
    ).withColumnRenamed("area", "area_m2")
