"""Postcode geocoding and spatial joins to hazard zones and areas."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from highground import config
from highground.config import HIGH_FLOOD_RISK, NO_RISK
from highground.functions import text
from highground.functions.labels import first_label, label_rank
from highground.functions.projection import with_grid_coordinates
from highground.operators.containment import PolygonIndex, aggregate_containing_polygons
from highground.operators.nearest import join_nearest

FLOOD_EXPOSED = f"flood_zone IN {config.FLOOD_ZONES}"
AT_HIGH_FLOOD_RISK = f"flood_zone = '{HIGH_FLOOD_RISK}'"


def _select_directory_entries(directory: DataFrame) -> DataFrame:
    return directory.select(text.normalise_code("pcds").alias("postcode"), "lat", "lon")


def geocode_postcodes(
    directory: DataFrame,
    sales: DataFrame | None = None,
    bbox: tuple[float, float, float, float] = config.COUNTRY_BBOX,
) -> DataFrame:
    """Return one position, in degrees and as grid ``x`` and ``y``, per directory postcode inside ``bbox``.

    If ``sales`` is given, only postcodes with a sale are kept. Duplicates resolve to the southernmost position.
    """
    west, south, east, north = bbox
    points = (
        _select_directory_entries(directory)
        .filter(
            f"lat BETWEEN {south}D AND {north}D AND lon BETWEEN {west}D AND {east}D"
        )
        .filter("postcode IS NOT NULL")
        .groupBy("postcode")
        .agg(F.expr("min(struct(lat, lon)) AS position"))
        .select("postcode", "position.*")
    )
    if sales is not None:
        points = points.join(sales.select("postcode").distinct(), "postcode", "semi")
    return with_grid_coordinates(points)


def label(points: DataFrame, index: PolygonIndex) -> DataFrame:
    """Add each point's worst ``flood_zone``, worst ``erosion_risk`` and minimum ``area_code``.

    Only columns present in the index are added. ``legacy_risk`` is the worst ``erosion_risk`` under the
    legacy ordering. Indexing several layers together applies all of their labels in a single join.
    """
    index_cols = index.pieces.columns
    aggregations = {}
    if "flood_zone" in index_cols:
        aggregations["flood_zone"] = first_label("flood_zone", config.FLOOD_ZONES)
    if "erosion_risk" in index_cols:
        aggregations["erosion_risk"] = first_label("erosion_risk", config.EROSION_ORDER)
        aggregations["legacy_risk"] = first_label(
            "erosion_risk", config.LEGACY_EROSION_ORDER
        )
    hazard_cols = list(aggregations)
    if "area_code" in index_cols:
        aggregations["area_code"] = F.min("area_code")
    return aggregate_containing_polygons(
        points, index, aggregations, shared_attributes=True
    ).fillna(NO_RISK, hazard_cols)


def assign_area(points: DataFrame, area_index: PolygonIndex) -> DataFrame:
    """Add each point's containing area (lowest code if several) and the ``match_count`` of containing areas."""
    aggregations = {
        "area_code": F.min("area_code"),
        "area_name": F.min_by("area_name", "area_code"),
        "match_count": F.count_distinct("area_code"),
    }
    return aggregate_containing_polygons(points, area_index, aggregations).fillna(
        0, ["match_count"]
    )


def find_worst_erosion_zone(points: DataFrame, zone_index: PolygonIndex) -> DataFrame:
    """For each point in an erosion zone, return the containing zone with the greatest land loss."""
    zone_struct = "struct(zone_id, frontage, erosion_metres, erosion_risk, nfi2105_95)"
    aggregations = {
        "worst": F.expr(
            f"min_by({zone_struct}, struct(erosion_metres IS NULL, -erosion_metres + 0, zone_id))"
        ),
        "zone_count": F.count_distinct("zone_id"),
    }
    return (
        aggregate_containing_polygons(points, zone_index, aggregations)
        .filter("zone_count > 0")
        .select("postcode", "worst.*", "zone_count")
        .withColumn("nfi2105_95", text.parse_decimal("nfi2105_95"))
        .withColumnRenamed("nfi2105_95", "metres_2105")
    )


def find_erosion_changes(old_labels: DataFrame, new_labels: DataFrame) -> DataFrame:
    """Return the postcodes whose erosion band changed, and whether the new band is ``worse``."""
    is_worse = label_rank("new_risk", config.EROSION_ORDER) < label_rank(
        "old_risk", config.EROSION_ORDER
    )
    return (
        old_labels.selectExpr("postcode", "erosion_risk AS old_risk")
        .join(new_labels.selectExpr("postcode", "erosion_risk AS new_risk"), "postcode")
        .filter("old_risk != new_risk")
        .withColumn("worse", is_worse)
    )


def snap_to_grid(points: DataFrame, spacing: float) -> DataFrame:
    """Snap points to the cell centres of a square grid, capping the distinct locations per square kilometre."""
    return points.withColumns(
        {
            axis: F.expr(f"(floor({axis} / {spacing}D) + 0.5D) * {spacing}D")
            for axis in "xy"
        }
    )


def find_unmatched_postcodes(
    sales: DataFrame, directory: DataFrame, postcode_areas: DataFrame
) -> DataFrame:
    """Summarise sales for each postcode with no area in ``postcode_areas``, along with the ``reason``."""
    sales_by_postcode = sales.groupBy("postcode").agg(
        F.expr("count(*) AS sale_count"),
        F.expr("sum(price) AS total_price"),
        F.expr("max(date_of_transfer) AS last_sale"),
    )
    reason_sql = """CASE WHEN listed IS NULL THEN 'not_listed'
                     WHEN x IS NULL THEN 'no_coordinates' ELSE 'no_area' END AS reason"""
    listed_postcodes = (
        _select_directory_entries(directory)
        .selectExpr("postcode", "true AS listed")
        .distinct()
    )
    return (
        sales_by_postcode.join(
            postcode_areas.select("postcode", "x", "area_code"), "postcode", "left"
        )
        .filter("area_code IS NULL")
        .join(listed_postcodes, "postcode", "left")
        .selectExpr("postcode", reason_sql, "sale_count", "total_price", "last_sale")
    )


def find_nearest_safe_postcodes(labelled_postcodes: DataFrame, k: int = 3) -> DataFrame:
    """For each postcode at high flood risk, find the ``k`` nearest with no flood or erosion risk."""
    exposed = labelled_postcodes.filter(AT_HIGH_FLOOD_RISK).select("postcode", "x", "y")
    safe = labelled_postcodes.filter(
        f"flood_zone = '{NO_RISK}' AND erosion_risk = '{NO_RISK}'"
    )
    safe = safe.selectExpr("postcode AS safe_postcode", "x", "y")
    return join_nearest(exposed, safe, "safe_postcode", k, how="inner").selectExpr(
        "postcode", "rank AS choice_no", "safe_postcode", "distance AS distance_m"
    )
