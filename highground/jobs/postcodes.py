"""Jobs that each compute one signal for all postcodes with sales and write it as GeoParquet points."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame

from highground.jobs.reporting import log_label_distribution, log_table
from highground.operators.ranking import top_and_bottom_k
from highground.plans import migration
from highground.plans.study import AREA, EROSION, FLOOD, Study
from highground.runtime import run_concurrently, observe_metrics
from highground.sources.workspace import (
    POSTCODE_EROSION,
    POSTCODE_FLOOD,
    POSTCODE_HEAT,
    POSTCODE_MIGRATION,
    Workspace,
)

log = logging.getLogger(__name__)

# Input tables for postcode scoring.
SIGNAL_TABLES = (POSTCODE_FLOOD, POSTCODE_EROSION, POSTCODE_MIGRATION)

# Table -> (columns besides the postcode and coordinates, label column whose distribution is logged).
_TABLES = {
    POSTCODE_FLOOD: (("flood_zone",), "flood_zone"),
    POSTCODE_EROSION: (("erosion_risk", "legacy_risk"), "erosion_risk"),
    POSTCODE_HEAT: (("cell_id", "heat_days_per_year", "heat_risk"), "heat_risk"),
    POSTCODE_MIGRATION: (
        ("area_code", "net_migration", "net_migration_rate", "migration_trend"),
        "migration_trend",
    ),
}


def store(points: DataFrame, workspace: Workspace, dataset: str) -> DataFrame:
    """Overwrite a postcode table and log its label distribution."""
    columns, label_col = _TABLES[dataset]
    stored = workspace.save_points(
        dataset, points.select("postcode", *columns, "x", "y")
    )
    log_label_distribution(f"Postcodes by {label_col}", stored, label_col)
    return stored


def store_flood_risk(study: Study, workspace: Workspace) -> DataFrame:
    """Write the most severe flood zone for each postcode with sales."""
    return store(study.labelled(FLOOD), workspace, POSTCODE_FLOOD)


def store_erosion_risk(study: Study, workspace: Workspace) -> DataFrame:
    """Write the most severe erosion band for each postcode with sales."""
    return store(study.labelled(EROSION), workspace, POSTCODE_EROSION)


def store_heat_risk(study: Study, workspace: Workspace) -> DataFrame:
    """Write the hot days per year and heat band for each postcode with sales."""
    points, metrics = observe_metrics(
        study.postcode_heat,
        farthest="max(distance)",
        mean="avg(heat_days_per_year)",
        most="max(heat_days_per_year)",
    )
    extent_exprs = (
        "min(x) AS west",
        "min(y) AS south",
        "max(x) AS east",
        "max(y) AS north",
    )
    stored, _ = run_concurrently(
        study.spark,
        lambda: store(points, workspace, POSTCODE_HEAT),
        lambda: log_table(
            "Extent of the climate grid", study.heat_grid.selectExpr(*extent_exprs)
        ),
    )
    log.info(
        "Hot days a year: mean %(mean)s, max %(most)s; farthest cell %(farthest)s m",
        metrics.get,
    )
    return stored


def log_migration_flows(flows: DataFrame) -> None:
    totals = flows.selectExpr(
        "count(*) AS rows", f"sum({migration.MOVES_OR_ZERO}) AS total_moves"
    )
    log_table("Migration flows", totals)


def store_migration(study: Study, workspace: Workspace) -> DataFrame:
    """Write the area code, net migration and migration trend for each postcode with sales."""
    net_flows = study.net_flows.select(
        "area_code", migration.settled("net_migration").alias("net_migration")
    )
    postcode_areas, area_migration, *_ = run_concurrently(
        study.spark,
        lambda: study.labelled(AREA),
        lambda: study.area_migration,
        lambda: log_migration_flows(study.inputs.migration_flows),
        lambda: log_table(
            "Areas that gain and lose most people",
            top_and_bottom_k(net_flows, "net_migration", "area_code", 10),
        ),
    )
    return store(
        migration.with_migration(postcode_areas, area_migration),
        workspace,
        POSTCODE_MIGRATION,
    )
