"""Monthly incremental job: merge sales updates and rescore, running spatial joins only for new postcodes."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from highground.functions.numbers import round_half_even
from highground.jobs import postcodes, scores
from highground.jobs.postcodes import SIGNAL_TABLES
from highground.jobs.sales_table import SalesTable
from highground.plans import heat
from highground.plans.scores import join_layers
from highground.plans.study import Study
from highground.runtime import (
    run_concurrently,
    create_local_table,
    materialise,
    materialise_with_metrics,
)
from highground.sources import files
from highground.sources.workspace import AREA_SCORES, POSTCODE_HEAT, Workspace


def _select_area_scores(areas: DataFrame, prefix: str) -> DataFrame:
    area_scores = areas.select(
        "area_code", "climate_score", "score_band", "postcode_count"
    )
    return area_scores.toDF(
        "area_code", f"{prefix}_score", f"{prefix}_band", f"{prefix}_postcodes"
    )


def _snapshot_area_scores(workspace: Workspace) -> DataFrame:
    """Snapshot the stored area scores, or return an empty DataFrame if an interrupted run left them incomplete."""
    if workspace.has(AREA_SCORES):
        return materialise(_select_area_scores(workspace.table(AREA_SCORES), "old"))
    schema = "area_code string, old_score double, old_band string, old_postcodes bigint"
    return create_local_table(workspace.spark, [], schema)


def _get_current_signals(study: Study, workspace: Workspace) -> DataFrame:
    """Reuse stored signals for postcodes that still have sales, and compute signals for new postcodes.

    Falls back to a full recompute if an interrupted run left any signal table incomplete.
    """
    if not all(map(workspace.has, SIGNAL_TABLES)):
        return study.signals
    stored = join_layers(*map(workspace.table, SIGNAL_TABLES))
    stored = stored.filter("erosion_risk IS NOT NULL AND migration_trend IS NOT NULL")
    reused_signals = stored.join(study.points, "postcode", "semi")
    incremental_study = replace(study)
    incremental_study.points, metrics = materialise_with_metrics(
        study.points.join(stored, "postcode", "anti"), postcodes="count(*)"
    )
    return (
        reused_signals.unionByName(incremental_study.signals)
        if metrics["postcodes"]
        else reused_signals
    )


def _update_heat(study: Study, workspace: Workspace) -> None:
    """Sync the heat table, if it exists, with the postcodes that currently have sales."""
    if workspace.has(POSTCODE_HEAT):
        stored = workspace.table(POSTCODE_HEAT)
        postcode_heat = stored.join(study.points, "postcode", "semi")
        new_points = study.points.join(stored, "postcode", "anti")
        if not new_points.isEmpty():
            postcode_heat = postcode_heat.unionByName(
                heat.with_heat_risk(new_points, study.heat_grid).drop("distance")
            )
        postcodes.store(materialise(postcode_heat), workspace, POSTCODE_HEAT)
    elif files.exists(study.spark, workspace.path(POSTCODE_HEAT)):
        postcodes.store_heat_risk(study, workspace)


def monthly_refresh(study: Study, workspace: Workspace) -> DataFrame:
    """Merge sales change files into a scored workspace and compare old and new scores for each area."""
    old_scores, _ = run_concurrently(
        study.spark,
        lambda: _snapshot_area_scores(workspace),
        lambda: SalesTable(workspace).merge(study.inputs.price_paid_updates),
    )
    study = replace(study)
    study.sales = SalesTable(workspace).read()
    study.signals, *_ = run_concurrently(
        study.spark,
        lambda: _get_current_signals(study, workspace),
        lambda: _update_heat(study, workspace),
        lambda: study.growth,
    )
    new_scores = _select_area_scores(
        scores.write_signals_and_scores(study, workspace), "new"
    )
    return new_scores.join(old_scores, "area_code", "left").select(
        "area_code",
        "old_score",
        "new_score",
        round_half_even(F.expr("new_score - old_score"), 2).alias("score_change"),
        "old_band",
        "new_band",
        F.expr("old_band IS DISTINCT FROM new_band AS band_changed"),
        "old_postcodes",
        "new_postcodes",
    )
