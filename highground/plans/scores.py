"""Climate scoring: a weighted sum of five factors, each from 0 (worst) to 1 (best), scaled to 0-100."""

from __future__ import annotations

from dataclasses import asdict

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from highground import config
from highground.config import NEUTRAL_HEAT_SCORE, WEIGHTS, Weights
from highground.functions.labels import band, map_labels
from highground.functions.numbers import clip, round_half_even, min_max_scale

FACTORS = ("flood_score", "erosion_score", "migration_score", "price_score")

POSTCODE_COLUMNS = (
    "postcode",
    "flood_penalty",
    "erosion_penalty",
    "net_migration_rate",
    "price_growth_pct",
    "flood_score",
    "erosion_score",
    "migration_score",
    "price_growth_capped",
    "price_score",
    "heat_score",
    "climate_score",
)
AREA_METRICS = ("climate_score", *FACTORS, "postcode_count", "score_band")
AREA_COLUMNS = ("area_code", "area_name", *AREA_METRICS)


def join_layers(flood: DataFrame, *other_layers: DataFrame) -> DataFrame:
    """Left join the other stored layers to the flood table on ``postcode``."""
    for layer in other_layers:
        flood = flood.join(layer.drop("x", "y"), "postcode", "left")
    return flood


def weighted_sum_sql(weights: Weights) -> str:
    """Return the SQL expression for the unrounded score."""
    return f"({' + '.join(f'{name}_score * {w}D' for name, w in asdict(weights).items())}) * 100"


def _climate_score(weights: Weights) -> Column:
    return round_half_even(F.expr(weighted_sum_sql(weights)), 1)


def score_postcodes(
    signals: DataFrame,
    weights: Weights = WEIGHTS,
    clip_quantiles: tuple[float, float] = (0.05, 0.95),
) -> DataFrame:
    """Score postcodes by ``flood_zone``, ``erosion_risk``, ``net_migration_rate`` and
    ``price_growth_pct``, with a neutral heat factor.

    Migration and growth are min-max scaled over all postcodes, with growth first clipped to
    ``clip_quantiles``. Growth has one value per district, which bounds the memory needed for
    those quantiles. The input is scanned twice, so it should be materialised.
    """
    signals = signals.fillna(0.0, ["net_migration_rate", "price_growth_pct"])
    min_migration, max_migration, growth_bounds = signals.selectExpr(
        "min(net_migration_rate)",
        "max(net_migration_rate)",
        f"coalesce(percentile(price_growth_pct, array{clip_quantiles}), array(0D, 0D))",
    ).first()
    return (
        signals.withColumns(
            {
                "flood_penalty": map_labels("flood_zone", config.FLOOD_PENALTIES),
                "erosion_penalty": map_labels("erosion_risk", config.EROSION_PENALTIES),
                "price_growth_capped": clip(F.col("price_growth_pct"), *growth_bounds),
            }
        )
        .withColumns(
            {
                "flood_score": F.expr("1 - flood_penalty"),
                "erosion_score": F.expr("1 - erosion_penalty"),
                "migration_score": min_max_scale(
                    F.col("net_migration_rate"), min_migration, max_migration
                ),
                "price_score": min_max_scale(
                    F.col("price_growth_capped"), *growth_bounds
                ),
                "heat_score": F.lit(NEUTRAL_HEAT_SCORE),
            }
        )
        .withColumn("climate_score", _climate_score(weights))
    )


def rescore_with_heat(scored: DataFrame, weights: Weights = WEIGHTS) -> DataFrame:
    """Rescore with a heat factor based on ``heat_days_per_year``, keeping the old score as ``neutral_score``."""
    min_days, max_days = scored.selectExpr(
        "min(heat_days_per_year)", "max(heat_days_per_year)"
    ).first()
    heat_score = F.lit(NEUTRAL_HEAT_SCORE)
    if min_days != max_days:
        heat_score = F.coalesce(
            1 - min_max_scale(F.col("heat_days_per_year"), min_days, max_days),
            heat_score,
        )
    return (
        scored.withColumnRenamed("climate_score", "neutral_score")
        .withColumn("heat_score", heat_score)
        .withColumn("climate_score", _climate_score(weights))
    )


def aggregate_area_scores(
    scored: DataFrame,
    score_cols: tuple[str, ...] = ("climate_score",),
    factor_cols: tuple[str, ...] = FACTORS,
) -> DataFrame:
    """Aggregate postcodes by area into means (to two decimal places), a postcode count and a score band.

    Scores are summed as whole tenths, so rounding ties are exact regardless of partitioning.
    """
    mean_exprs = [
        f"rint(sum(rint({name} * 10)) * 10 / count(*)) / 100 AS {name}"
        for name in score_cols
    ]
    mean_exprs += [
        f"rint(sum({name}) * 100 / count(*)) / 100 AS {name}" for name in factor_cols
    ]
    return (
        scored.filter("area_code IS NOT NULL")
        .groupBy("area_code")
        .agg(*map(F.expr, mean_exprs), F.expr("count(*) AS postcode_count"))
        .withColumn("score_band", band("climate_score", config.SCORE_BANDS))
    )


def score_areas(scored: DataFrame, boundaries: DataFrame) -> DataFrame:
    """Left join aggregated postcode scores to the boundaries. Areas without postcodes get nulls."""
    return boundaries.join(aggregate_area_scores(scored), "area_code", "left")
