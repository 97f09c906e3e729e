"""Queries on the climate scores of postcodes and areas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from highground.functions import geometry
from highground.jobs import scores as jobs
from highground.operators.joins import union_tagged
from highground.operators.quantiles import describe
from highground.plans import areas, migration, profiles, reports, scores
from highground.plans.study import Study
from highground.runtime import run_concurrently, materialise
from highground.sources import geojson
from highground.sources.workspace import AREA_GEOJSON, Workspace


def postcode_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return the factors and the climate score (0 to 100) for every postcode with sales."""
    return jobs.store_postcode_scores(
        Study.of(spark, folder), Workspace.temporary(spark)
    )


def area_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return the pipeline's main output: each local authority's mean score, mean factors and band."""
    return jobs.store_scores(Study.of(spark, folder), Workspace.temporary(spark))


def export_area_geojson(spark: SparkSession, folder: str) -> DataFrame:
    """Export the map's GeoJSON file and read back each area's score, counts and bounds in degrees."""
    study = Study.of(spark, folder)
    path = Workspace.temporary(spark).path(AREA_GEOJSON)
    jobs.export_areas(scores.score_areas(study.postcode_scores, study.boundaries), path)
    features = geojson.read_geojson(spark, path).withColumns(geometry.geometry_stats())
    return features.selectExpr(
        *(
            f"properties['{key}'] AS {name}"
            for name, key in jobs.MAP_PROPERTIES.items()
        ),
        "double(properties['climate_score']) AS climate_score",
        "bigint(properties['postcode_count']) AS postcode_count",
        "properties['score_band'] AS score_band",
        "geometry_type",
        "vertex_count",
        "min_x AS min_lon",
        "min_y AS min_lat",
        "max_x AS max_lon",
        "max_y AS max_lat",
    )


def _compute_scores_and_heat(study: Study) -> list[DataFrame]:
    study.sharing_sales()
    return run_concurrently(
        study.spark, lambda: study.postcode_scores, lambda: study.postcode_heat
    )


def area_scores_with_heat(spark: SparkSession, folder: str) -> DataFrame:
    """Compare area scores using projected heat as the fifth factor with those using a neutral value."""
    scored, heat = _compute_scores_and_heat(Study.of(spark, folder))
    rescored = scores.rescore_with_heat(
        materialise(scored.join(heat.drop("x", "y"), "postcode"))
    )
    return scores.aggregate_area_scores(
        rescored, ("climate_score", "neutral_score"), ("heat_score",)
    ).select(
        "area_code",
        "postcode_count",
        "heat_score",
        "climate_score",
        "score_band",
        "neutral_score",
    )


def risk_category_shares(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the distribution of postcodes across each layer's labels and of areas across score bands."""
    study = Study.of(spark, folder)
    scored, heat = _compute_scores_and_heat(study)
    return reports.compute_label_shares(
        flood=scored.select("flood_zone"),
        erosion=scored.select("erosion_risk"),
        heat=heat.select("heat_risk"),
        migration=scored.select("migration_trend"),
        area_band=scores.aggregate_area_scores(scored).select("score_band"),
    )


def layer_statistics(spark: SparkSession, folder: str) -> DataFrame:
    """Compute counts, moments and quartiles for erosion distance, the climate score and its numeric inputs."""
    study = Study.of(spark, folder)
    metric_cols = (
        "net_migration_rate",
        "price_growth_pct",
        "price_growth_capped",
        "climate_score",
    )
    measures = {name: study.postcode_scores.select(name) for name in metric_cols}
    return describe(
        erosion_metres=study.erosion_layer.select("erosion_metres"), **measures
    )


def signal_extremes(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top and bottom areas by net migration and by score, and the top districts by price growth."""
    study = Study.of(spark, folder).sharing_sales()
    net_migration = study.net_flows.select(
        "area_code", migration.settled("net_migration")
    )
    migration_ranks, score_ranks, growth_ranks = run_concurrently(
        spark,
        lambda: reports.rank_top_and_bottom(net_migration, 10),
        lambda: reports.rank_top_and_bottom(
            study.area_scores.select("area_code", "climate_score"), 15
        ),
        lambda: reports.rank_top_and_bottom(
            study.growth.select("postcode_district", "price_growth_pct"), 5
        ),
    )
    return union_tagged(
        "measure",
        net_migration=migration_ranks,
        climate_score=score_ranks,
        price_growth_pct=growth_ranks.filter("side = 'top'"),
    )


def area_leaderboard(spark: SparkSession, folder: str) -> DataFrame:
    """Rank the top ten and bottom ten areas for the map's leaderboard."""
    return reports.build_leaderboard(Study.of(spark, folder).area_scores)


def factor_breakdown(spark: SparkSession, folder: str) -> DataFrame:
    """Return each area's four factors as integer percentages for the map's detail panel."""
    return reports.build_factor_breakdown(Study.of(spark, folder).area_scores)


def weight_sensitivity(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the change in each area's score and rank when one factor at a time is left out."""
    return reports.compute_weight_sensitivity(Study.of(spark, folder).postcode_scores)


def best_postcodes_in_budget(spark: SparkSession, folder: str) -> DataFrame:
    """Return each area's five highest-scoring postcodes among those with a median price up to 300,000."""
    study = Study.of(spark, folder)
    return reports.find_best_in_budget(study.postcode_scores, study.trades)


def score_map_tiles(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate postcode scores into square map tiles at four resolutions."""
    return jobs.store_map_tiles(Study.of(spark, folder), Workspace.temporary(spark))


def area_neighbour_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each area's score with the scores of adjacent areas."""
    study = Study.of(spark, folder)
    scored, adjacency = run_concurrently(
        spark,
        lambda: study.area_scores,
        lambda: areas.find_adjacent_areas(study.boundaries),
    )
    return reports.compare_neighbour_scores(scored, adjacency)


def risk_profile_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each postcode to the nearest of five risk profile clusters, based on its factors."""
    return profiles.segments(Study.of(spark, folder).postcode_scores)


def score_factor_components(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the principal components of the postcode factors, as a check on the fixed weights."""
    return profiles.compute_factor_components(Study.of(spark, folder).postcode_scores)
