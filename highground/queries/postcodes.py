"""Queries that geocode postcodes and spatially join them to hazards and areas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from highground.jobs import postcodes as jobs
from highground.jobs.layers import store_erosion_layer
from highground.operators import containment
from highground.operators.density import dbscan
from highground.operators.distance import with_polygon_distance
from highground.plans import layers, postcodes
from highground.plans.postcodes import AT_HIGH_FLOOD_RISK, FLOOD_EXPOSED
from highground.plans.study import AREA, EROSION, FLOOD, Study
from highground.runtime import run_concurrently, materialise
from highground.sources.inputs import add_erosion_columns
from highground.sources.workspace import Workspace

MAX_FLOOD_DISTANCE_METRES = 250.0
MIN_CLUSTER_POSTCODES = 4

# Snapping to a grid with this spacing moves a point by at most 4.3 metres.
SNAP_SPACING_METRES = 6.0


def postcode_points(spark: SparkSession, folder: str) -> DataFrame:
    """Geocode every postcode with sales, in both degrees and British National Grid metres."""
    study = Study.of(spark, folder)
    return postcodes.geocode_postcodes(study.inputs.postcode_directory, study.sales)


def postcode_flood_risk(spark: SparkSession, folder: str) -> DataFrame:
    """Return the highest-risk flood zone containing each postcode with sales."""
    return jobs.store_flood_risk(Study.of(spark, folder), Workspace.temporary(spark))


def postcode_erosion_risk(spark: SparkSession, folder: str) -> DataFrame:
    """Return the worst erosion band for each postcode with sales, under the current and legacy orderings."""
    study = Study.of(spark, folder)
    workspace = Workspace.temporary(spark)
    study.erosion_layer, _ = run_concurrently(
        spark, lambda: store_erosion_layer(study, workspace), lambda: study.points
    )
    return jobs.store_erosion_risk(study, workspace).drop("x", "y")


def postcode_migration(spark: SparkSession, folder: str) -> DataFrame:
    """Return the area-level net migration, rate and trend for each postcode with sales."""
    return jobs.store_migration(
        Study.of(spark, folder), Workspace.temporary(spark)
    ).drop("x", "y")


def point_in_polygon(spark: SparkSession, folder: str) -> DataFrame:
    """Join each postcode, rounded to the nearest metre, to every flood feature that strictly contains it."""
    study = Study.of(spark, folder)
    points, index = study.points_and_index(
        study.flood_layer, "feature_id", "flood_zone"
    )
    points = points.selectExpr("postcode", "rint(x) AS x", "rint(y) AS y")
    return containment.join_containing_polygons(points, index).drop("x", "y")


def worst_erosion_zone(spark: SparkSession, folder: str) -> DataFrame:
    """For each postcode in an erosion zone, return the containing zone with the greatest erosion distance."""
    study = Study.of(spark, folder)
    zone_cols = ("zone_id", "frontage", "erosion_metres", "erosion_risk", "nfi2105_95")
    return postcodes.find_worst_erosion_zone(
        *study.points_and_index(study.erosion_layer, *zone_cols)
    )


def assign_area(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each postcode with sales to a local authority and count its matching boundaries."""
    study = Study.of(spark, folder)
    points, index = study.points_and_index(study.boundaries, "area_code", "area_name")
    return postcodes.assign_area(points, index).drop("x", "y")


def unlocated_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Return the postcodes with sales that match no area, with the reason and their sales totals."""
    study = Study.of(spark, folder).sharing_sales("date_of_transfer")
    return postcodes.find_unmatched_postcodes(
        study.trades, study.inputs.postcode_directory, study.labelled(AREA)
    )


def erosion_edition_change(spark: SparkSession, folder: str) -> DataFrame:
    """Find the postcodes whose erosion band has changed since the previous edition's Shapefiles."""
    study = Study.of(spark, folder)

    def label_previous_edition() -> DataFrame:
        zones = add_erosion_columns(study.inputs.shapefile_records("coastal_erosion/"))
        return postcodes.label(
            *study.points_and_index(layers.erosion_layer(zones), EROSION)
        )

    return postcodes.find_erosion_changes(
        *run_concurrently(
            spark, label_previous_edition, lambda: study.labelled(EROSION)
        )
    )


def flood_zone_distance(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each postcode's distance to the high-risk flood zone, if within 250 metres."""
    study = Study.of(spark, folder)
    points, index = study.points_and_index(study.flood_layer.filter(AT_HIGH_FLOOD_RISK))
    distances = with_polygon_distance(points, index, MAX_FLOOD_DISTANCE_METRES)
    return distances.selectExpr("postcode", "distance AS distance_m")


def nearest_safe_postcodes(spark: SparkSession, folder: str) -> DataFrame:
    """For each postcode at high flood risk, find the three nearest with no flood or erosion risk."""
    return postcodes.find_nearest_safe_postcodes(Study.of(spark, folder).hazards)


def exposed_postcode_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster flood-exposed postcodes by location using DBSCAN."""
    exposed = Study.of(spark, folder).labelled(FLOOD).filter(FLOOD_EXPOSED)
    clustered = dbscan(
        materialise(exposed),
        "postcode",
        MAX_FLOOD_DISTANCE_METRES,
        MIN_CLUSTER_POSTCODES,
    )
    return clustered.select("postcode", "kind", "cluster_id", "cluster_size")


def approx_flood_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Look up the flood zone of every directory postcode, with or without sales, to within five metres."""
    study = Study.of(spark, folder)
    geocoded = postcodes.geocode_postcodes(study.inputs.postcode_directory).select(
        "postcode", "x", "y"
    )
    points, index = run_concurrently(
        spark,
        lambda: materialise(postcodes.snap_to_grid(geocoded, SNAP_SPACING_METRES)),
        lambda: containment.index_polygons(
            study.flood_layer.filter(FLOOD_EXPOSED).select(FLOOD, "geometry")
        ),
    )
    return postcodes.label(points, index).drop("x", "y")
