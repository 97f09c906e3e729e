"""Jobs that write the hazard layers as GeoParquet."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from highground.config import REGION_BBOXES
from highground.functions import geometry
from highground.jobs.reporting import MAX_LOGGED_ROWS, log_label_distribution, log_table
from highground.plans import layers
from highground.plans.study import Study
from highground.runtime import materialise, materialise_with_metrics, observe_metrics
from highground.sources import geojson, geoparquet
from highground.sources import workspace as datasets
from highground.sources.workspace import Workspace

log = logging.getLogger(__name__)


def store_flood_layer(study: Study, workspace: Workspace) -> DataFrame:
    """Write the repaired flood polygons."""
    layer, metrics = observe_metrics(
        study.flood_layer, saved="count(*)", empty="count_if(size(geometry) = 0)"
    )
    stored = workspace.save_polygons(datasets.FLOOD_LAYER, layer)
    log.info(
        "Saved %(saved)d flood features, of which %(empty)d are empty", metrics.get
    )
    return stored


def store_erosion_layer(study: Study, workspace: Workspace) -> DataFrame:
    """Write the repaired erosion polygons with their risk bands."""
    metric_exprs = {name: f"{name}(erosion_metres)" for name in ("min", "max", "mean")}
    layer, metrics = observe_metrics(
        study.erosion_layer, nulls="count_if(erosion_metres IS NULL)", **metric_exprs
    )
    stored = workspace.save_polygons(datasets.EROSION_LAYER, layer)
    log.info(
        "Metres lost: min %(min)s, max %(max)s, mean %(mean)s, %(nulls)d unknown",
        metrics.get,
    )
    log_label_distribution("Erosion zones by band", stored, "erosion_risk")
    return stored


def read_pages(pages: DataFrame) -> DataFrame:
    """Parse and materialise the downloaded GeoJSON pages, logging the number of parse failures."""
    collections, metrics = materialise_with_metrics(
        geojson.parse_collections(pages, "page_text"),
        pages="count(*)",
        unreadable="count_if(features IS NULL)",
    )
    level = logging.WARNING if metrics["unreadable"] else logging.INFO
    log.log(level, "%(unreadable)d of %(pages)d flood pages are unreadable", metrics)
    return collections


def _check_tiles(collections: DataFrame) -> None:
    """Warn about tiles that returned no features for a flood zone, and raise if all tiles are empty."""
    if collections.filter("feature_count > 0").isEmpty():
        raise ValueError("No flood page holds a feature")
    non_empty_tiles = "collect_set(if(feature_count > 0, tile_no, NULL))"
    empty_tiles = F.expr(
        f"array_except(sequence(1, {len(REGION_BBOXES)}), {non_empty_tiles}) AS empty"
    )
    incomplete_zones = (
        collections.groupBy("flood_zone").agg(empty_tiles).filter("size(empty) > 0")
    )
    rows = incomplete_zones.orderBy("flood_zone").take(MAX_LOGGED_ROWS + 1)
    if len(rows) > MAX_LOGGED_ROWS:
        log.warning(
            "%d zones have empty tiles; only the first %d are shown",
            incomplete_zones.count(),
            MAX_LOGGED_ROWS,
        )
    for zone, tiles in rows[:MAX_LOGGED_ROWS]:
        log.warning(
            "No %s features came for %s",
            zone,
            ", ".join(list(REGION_BBOXES)[n - 1] for n in tiles),
        )


def assemble_flood_layer(study: Study, workspace: Workspace) -> DataFrame:
    """Write the flood layer from downloaded pages, deduplicating geometries across overlapping tiles."""
    collections = read_pages(study.inputs.flood_pages)
    _check_tiles(collections)
    layer = geojson.expand_property_columns(
        materialise(
            layers.deduplicate_geometries(layers.explode_page_features(collections))
        )
    )
    stored = workspace.save_polygons(datasets.FLOOD_LAYER, layer)
    counts = stored.groupBy("flood_zone").agg(
        F.expr("sum(copies) AS downloaded"), F.expr("count(*) AS without_copies")
    )
    log_table("Flood features by zone", counts.orderBy("flood_zone"))
    return stored


def store_flood_outlines(study: Study, workspace: Workspace) -> DataFrame:
    """Dissolve each flood zone into non-overlapping outlines and write them for map rendering."""
    outlines = layers.dissolve(study.flood_layer, "flood_zone").withColumns(
        geometry.geometry_stats()
    )
    path = workspace.path(datasets.FLOOD_OUTLINES)
    geoparquet.write_polygons(
        outlines.drop("polygon_count"), path, kinds=("Polygon", "LineString")
    )
    return workspace.spark.read.parquet(path)
