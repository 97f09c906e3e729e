"""Rankings and breakdowns of scored postcodes and areas, for the map and for review."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from highground.config import GROWTH_PERIODS, WEIGHTS, Weights
from highground.functions.numbers import round_half_even
from highground.operators.joins import union_tagged
from highground.operators.quantiles import exact_median
from highground.operators.ranking import (
    category_shares,
    top_and_bottom_k,
    top_k_per_key,
    with_rank,
)
from highground.plans.postcodes import FLOOD_EXPOSED
from highground.plans.scores import FACTORS, weighted_sum_sql
from highground.runtime import materialise_with_metrics

# Display names for the factors in the map's detail panel.
_FACTOR_LABELS = ("Flood safety", "Erosion safety", "Migration", "Price trend")


def compute_label_shares(**layers: DataFrame) -> DataFrame:
    """Compute the count, percentage and rank of every label in each named single-column DataFrame."""
    labels = union_tagged(
        "layer", **{name: df.toDF("label") for name, df in layers.items()}
    )
    shares = category_shares(labels, "label", ["layer"])
    return with_rank(shares, [F.desc("row_count"), "label"], "label_rank", ["layer"])


def rank_top_and_bottom(df: DataFrame, k: int) -> DataFrame:
    """Return the top and bottom ``k`` rows of a (code, value) DataFrame, with their ``overall_rank``."""
    df, metrics = materialise_with_metrics(
        df.toDF("code", "figure"), rows="count(figure)"
    )
    rank_sql = (
        f"int(if(side = 'top', place, {metrics['rows'] + 1} - place)) AS overall_rank"
    )
    return top_and_bottom_k(df, "figure", "code", k).selectExpr(
        "side", rank_sql, "code", "figure"
    )


def build_leaderboard(areas: DataFrame, k: int = 10) -> DataFrame:
    """Return the top and bottom ``k`` areas by score, numbered from the best and the worst respectively."""
    return top_and_bottom_k(areas, "climate_score", "area_code", k).selectExpr(
        "side",
        "format_string('%02d', place) AS place",
        "area_code",
        "area_name",
        "climate_score",
        "score_band",
    )


def build_factor_breakdown(
    areas: DataFrame, area_codes: Sequence[str] | None = None
) -> DataFrame:
    """Unpivot the factors of all areas, or only ``area_codes``, as integer percentages. Nulls default to 50."""
    if area_codes is not None:
        areas = areas.filter(F.col("area_code").isin(list(area_codes)))
    stack_args = ", ".join(
        f"{factor_no}, '{label}', coalesce(int(round({factor} * 100)), 50)"
        for factor_no, (label, factor) in enumerate(
            zip(_FACTOR_LABELS, FACTORS, strict=True), 1
        )
    )
    return areas.selectExpr(
        "area_code",
        "area_name",
        f"stack({len(FACTORS)}, {stack_args}) AS (factor_no, factor, pct)",
    )


def compute_weight_sensitivity(
    scored: DataFrame, weights: Weights = WEIGHTS
) -> DataFrame:
    """Compute each area's mean score and rank under the base weights and each leave-one-factor-out scenario."""
    factor_names = [factor.removesuffix("_score") for factor in FACTORS]
    scenarios = {"base": weights} | {
        f"no_{name}": weights.without(name) for name in factor_names
    }
    mean_scores = (
        scored.filter("area_code IS NOT NULL")
        .groupBy("area_code")
        .agg(
            *(
                F.expr(f"avg({weighted_sum_sql(weighting)}) AS {name}")
                for name, weighting in scenarios.items()
            )
        )
        .unpivot("area_code", None, "scenario", "mean_score")
    )
    order_by = [round_half_even(F.col("mean_score"), 6).desc(), "area_code"]
    ranked = with_rank(mean_scores, order_by, "area_rank", ["scenario"])
    base_ranks = ranked.filter("scenario = 'base'").selectExpr(
        "area_code", "area_rank AS base_rank"
    )
    return ranked.join(base_ranks, "area_code").selectExpr(
        "scenario",
        "area_code",
        "mean_score",
        "area_rank",
        "base_rank - area_rank AS rank_gain",
    )


def find_best_in_budget(
    scored: DataFrame,
    sales: DataFrame,
    budget: int = 300_000,
    year_range: tuple[int, int] = GROWTH_PERIODS.recent,
    k: int = 5,
) -> DataFrame:
    """Return each area's top ``k`` postcodes by score among those with a recent median price within ``budget``."""
    recent_sales = sales.filter(f"year BETWEEN {year_range[0]} AND {year_range[1]}")
    medians = exact_median(
        recent_sales, ["postcode"], "price", "median_price", "sale_count"
    )
    candidates = scored.join(medians, "postcode").filter(
        f"median_price <= {budget} AND area_code IS NOT NULL"
    )
    order_by = [F.desc("climate_score"), "median_price", "postcode"]
    return top_k_per_key(candidates, ["area_code"], order_by, k, "choice_no").select(
        "area_code",
        "choice_no",
        "postcode",
        "climate_score",
        "median_price",
        "sale_count",
    )


def map_tiles(
    scored: DataFrame, base_size: int = 1000, zooms: Sequence[int] = (1, 4, 16, 64)
) -> DataFrame:
    """Aggregate scores into square tiles of ``base_size`` metres multiplied by each of ``zooms``.

    Postcodes are aggregated once, and the larger tiles are rolled up from the base tiles.
    """
    tile_coords = [F.expr(f"floor({axis} / {base_size}) AS {axis}") for axis in "xy"]
    return (
        scored.groupBy(*tile_coords)
        .agg(
            F.expr("count(*) AS postcodes"),
            F.expr(f"count_if({FLOOD_EXPOSED}) AS exposed"),
            F.expr("sum(climate_score) AS total"),
            F.expr("min(climate_score) AS lowest"),
            F.expr("max(climate_score) AS highest"),
        )
        .selectExpr("*", f"explode(array({', '.join(map(str, zooms))})) AS zoom")
        .groupBy(
            F.expr(f"zoom * {base_size} AS tile_size"),
            *(F.expr(f"int(floor({axis} / zoom)) AS tile_{axis}") for axis in "xy"),
        )
        .agg(
            F.expr("sum(postcodes) AS postcode_count"),
            F.expr("sum(exposed) AS exposed_count"),
            F.expr("sum(total) / sum(postcodes) AS mean_score"),
            F.expr("min(lowest) AS min_score"),
            F.expr("max(highest) AS max_score"),
        )
    )


def compare_neighbour_scores(areas: DataFrame, neighbours: DataFrame) -> DataFrame:
    """Return each area's score with its neighbour count, mean neighbour score and best-scoring neighbour."""
    scores = areas.select("area_code", "climate_score")
    neighbour_stats = (
        neighbours.join(scores.toDF("neighbour", "score"), "neighbour")
        .groupBy("area_code")
        .agg(
            F.expr("count(*) AS neighbour_count"),
            F.expr("avg(score) AS neighbour_mean"),
            F.expr(
                "min_by(neighbour, nvl2(score, struct(-score, neighbour), NULL)) AS best_neighbour"
            ),
            F.expr("max(score) AS best_score"),
        )
    )
    return scores.join(neighbour_stats, "area_code", "left").fillna(
        0, ["neighbour_count"]
    )
