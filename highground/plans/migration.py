"""Migration metrics from flows between an origin area ``outla`` and a destination area ``inla``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from highground.config import AGE_BANDS, MIGRATION_BANDS, Bands
from highground.functions.labels import band
from highground.functions.numbers import round_half_even
from highground.operators.communities import detect_communities
from highground.operators.joins import lookup_join
from highground.operators.networks import page_rank
from highground.operators.ranking import top_k_per_key, with_rank
from highground.runtime import materialise

MOVES_OR_ZERO = "coalesce(nanvl(moves, 0), 0)"


def settled(sum_expr: str) -> Column:
    """Round a sum to six decimal places so that floating-point summation order cannot affect ties."""
    return round_half_even(F.expr(sum_expr), 6)


def net_flows(flows: DataFrame) -> DataFrame:
    """Compute each area's outflow, inflow, net migration and net rate as a percentage of gross flow.

    Each flow is unpivoted into an origin row and a destination row, so a single aggregation is enough
    and streaming input is also supported.
    """
    unpivot_sql = f"stack(2, outla, {MOVES_OR_ZERO}, 0D, inla, 0D, {MOVES_OR_ZERO})"
    rate = F.expr("try_divide(inflow - outflow, outflow + inflow) * 100")
    return (
        flows.selectExpr(f"{unpivot_sql} AS (area_code, outflow, inflow)")
        .filter("area_code IS NOT NULL")
        .groupBy("area_code")
        .agg(F.expr("sum(outflow) AS outflow"), F.expr("sum(inflow) AS inflow"))
        .selectExpr("*", "inflow - outflow AS net_migration")
        .withColumn("net_migration_rate", round_half_even(rate, 2))
    )


def rank_by_net_migration(net_migration: DataFrame) -> DataFrame:
    return with_rank(
        net_migration, [settled("net_migration").desc(), "area_code"], "net_rank"
    )


def build_area_lookup(boundaries: DataFrame, net_migration: DataFrame) -> DataFrame:
    """Return net migration for every area, with zeros and ``matched`` false for areas with no flows."""
    return boundaries.join(net_migration, "area_code", "left").selectExpr(
        "area_code",
        "area_name",
        "net_migration IS NOT NULL AS matched",
        "coalesce(net_migration, 0) AS net_migration",
        "coalesce(net_migration_rate, 0) AS net_migration_rate",
    )


def with_migration_trend(df: DataFrame, bands: Bands = MIGRATION_BANDS) -> DataFrame:
    return df.withColumn("migration_trend", band("net_migration_rate", bands))


def with_migration(postcode_areas: DataFrame, areas: DataFrame) -> DataFrame:
    """Add the net migration, rate and trend of each postcode's area."""
    area_metrics = areas.select("area_code", "net_migration", "net_migration_rate")
    return with_migration_trend(
        lookup_join(postcode_areas, area_metrics, ["area_code"], "left")
    )


def find_top_corridors(flows: DataFrame, k: int = 5) -> DataFrame:
    """Return each origin's top ``k`` destinations, with the reverse flow and share of the origin's outflow."""
    totals = materialise(
        flows.filter("outla != inla")
        .groupBy("outla", "inla")
        .agg(settled(f"sum({MOVES_OR_ZERO})").alias("total_moves"))
    )
    positive_totals = totals.filter("total_moves > 0")
    outflows = positive_totals.groupBy("outla").agg(
        F.expr("sum(total_moves) AS leavers")
    )
    return (
        top_k_per_key(
            positive_totals, ["outla"], [F.desc("total_moves"), "inla"], k, "choice_no"
        )
        .join(outflows, "outla")
        .join(totals.toDF("inla", "outla", "return_moves"), ["outla", "inla"], "left")
        .selectExpr(
            "outla",
            "choice_no",
            "inla",
            "total_moves",
            "coalesce(return_moves, 0) AS return_moves",
            "100 * total_moves / leavers AS share_pct",
        )
    )


def aggregate_moves_by_band(flows: DataFrame, scored_areas: DataFrame) -> DataFrame:
    """Aggregate moves by age group and the score band letters of the origin and destination."""
    route_totals = (
        flows.filter("outla != inla")
        .groupBy("outla", "inla", band("age", AGE_BANDS).alias("age_group"))
        .agg(
            F.expr("count(*) AS flow_count"),
            F.expr(f"sum({MOVES_OR_ZERO}) AS total_moves"),
        )
    )
    area_bands = materialise(
        scored_areas.selectExpr("area_code", "left(score_band, 1) AS letter")
    )
    return (
        route_totals.join(area_bands.toDF("outla", "from_band"), "outla", "left")
        .join(area_bands.toDF("inla", "to_band"), "inla", "left")
        .fillna("unscored", ["from_band", "to_band"])
        .groupBy("from_band", "to_band", "age_group")
        .agg(
            F.expr("sum(flow_count) AS flow_count"),
            F.expr("sum(total_moves) AS total_moves"),
        )
    )


def _flows_to_edges(flows: DataFrame) -> DataFrame:
    valid_flows = flows.filter("outla != inla AND moves > 0 AND moves < double('inf')")
    return valid_flows.selectExpr(
        "outla AS source", "inla AS target", "moves AS weight"
    )


def attraction(flows: DataFrame) -> DataFrame:
    """Compute each area's PageRank: its steady-state population share under the observed flows."""
    return page_rank(_flows_to_edges(flows)).toDF("area_code", "attraction")


def detect_market_areas(flows: DataFrame) -> DataFrame:
    """Cluster areas into largely self-contained markets, each identified by its minimum area code."""
    members = detect_communities(_flows_to_edges(flows))
    markets = members.groupBy("community").agg(
        F.expr("min(node) AS market_id"), F.expr("count(*) AS market_size")
    )
    return lookup_join(members, markets, ["community"]).selectExpr(
        "node AS area_code", "market_id", "market_size", "modularity"
    )
