"""Jobs that write the scores of postcodes, areas and map tiles."""

from __future__ import annotations

import logging
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from highground.config import NEUTRAL_HEAT_SCORE
from highground.functions import geometry
from highground.jobs import postcodes
from highground.jobs.reporting import log_label_distribution, log_table
from highground.plans import reports, scores
from highground.plans.study import Study
from highground.runtime import run_concurrently, materialise, prepare_workers
from highground.sources import geojson
from highground.sources import workspace as datasets
from highground.sources.workspace import Workspace

log = logging.getLogger(__name__)

# The GeoJSON property names that the web map expects for an area's code and name.
MAP_PROPERTIES = {"area_code": "LAD23CD", "area_name": "LAD23NM"}

_REPORTED_AREAS, _REPORTED_DISTRICTS = 15, 5


def _log_growth(growth_df: DataFrame) -> None:
    log_table(
        "Price growth",
        growth_df.selectExpr(
            "count(*) AS districts", "median(price_growth_pct) AS median_pct"
        ),
    )
    top_districts_df = growth_df.orderBy(
        F.desc("price_growth_pct"), "postcode_district"
    ).limit(_REPORTED_DISTRICTS)
    log_table(
        "Fastest-growing districts",
        top_districts_df.select("postcode_district", "price_growth_pct"),
    )


def store_postcode_scores(study: Study, workspace: Workspace) -> DataFrame:
    """Write the score and its factors for every postcode with sales."""
    scores_df = study.postcode_scores.selectExpr(*scores.POSTCODE_COLUMNS)
    stored_df = workspace.save_table(datasets.POSTCODE_SCORES, scores_df)
    log.warning(
        "The heat score is a neutral placeholder of %s for every postcode",
        NEUTRAL_HEAT_SCORE,
    )
    # A score has at most 1,001 distinct values, so its exact quartiles take little memory.
    summary_exprs = [
        f"{name}(climate_score) AS {name}"
        for name in ("count", "mean", "std", "min", "max")
    ]
    quartiles_expr = "percentile(climate_score, array(0.25, 0.5, 0.75)) AS quartiles"
    log_table("Postcode scores", stored_df.selectExpr(*summary_exprs, quartiles_expr))
    _log_growth(study.growth)
    return stored_df


def export_areas(areas_df: DataFrame, path: str) -> None:
    """Overwrite the map's GeoJSON file with scored boundaries, in longitude and latitude."""
    prepare_workers(areas_df.sparkSession)
    features_df = areas_df.withColumn("geometry", geometry.to_degrees("geometry"))
    properties = [*MAP_PROPERTIES.values(), *scores.AREA_METRICS]
    serialized_df = geojson.serialize_features(
        features_df.withColumnsRenamed(MAP_PROPERTIES), properties
    )
    geojson.write_feature_collection(serialized_df, path)


def store_area_scores(study: Study, workspace: Workspace) -> DataFrame:
    """Write every area's scores with its boundary, as GeoParquet and as GeoJSON."""
    areas_df = scores.score_areas(study.postcode_scores, study.boundaries)
    stored_df = workspace.save_polygons(datasets.AREA_SCORES, areas_df)
    run_concurrently(
        study.spark,
        lambda: export_areas(stored_df, workspace.path(datasets.AREA_GEOJSON)),
        lambda: log_table(
            "Best and worst areas",
            reports.build_leaderboard(stored_df, _REPORTED_AREAS),
        ),
        lambda: log_label_distribution("Areas by band", stored_df, "score_band"),
    )
    return stored_df.selectExpr(*scores.AREA_COLUMNS)


def store_scores(study: Study, workspace: Workspace) -> DataFrame:
    """Write the postcode and area scores, and return the area scores."""
    _, areas_df = run_concurrently(
        study.spark,
        lambda: store_postcode_scores(study, workspace),
        lambda: store_area_scores(study, workspace),
    )
    return areas_df


def write_signals_and_scores(study: Study, workspace: Workspace) -> DataFrame:
    """Write the flood, erosion and migration tables and all scores, and return the area scores."""
    # Materialise first, because the signals may be read from the tables that are about to be overwritten.
    study.signals = materialise(study.signals)
    write_tasks = (
        partial(postcodes.store, study.signals, workspace, name)
        for name in postcodes.SIGNAL_TABLES
    )
    areas_df, *_ = run_concurrently(
        study.spark, partial(store_scores, study, workspace), *write_tasks
    )
    return areas_df


def store_map_tiles(study: Study, workspace: Workspace) -> DataFrame:
    """Write score tiles partitioned by tile size, so that each zoom level can be read independently."""
    tiles_df = reports.map_tiles(study.postcode_scores)
    return workspace.save_table(
        datasets.SCORE_TILES, tiles_df, partition_by="tile_size"
    )
