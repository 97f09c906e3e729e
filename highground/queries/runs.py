"""Queries that run a pipeline end to end and return a summary of the run."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from highground.jobs import layers, monthly, sales, scores
from highground.jobs.publish import publish
from highground.jobs.refresh import STAGES, refresh
from highground.plans.study import Study
from highground.runtime import run_concurrently, scratch_path
from highground.sources.workspace import Workspace


def full_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Run a refresh, stop after the fourth stage, resume it, and return each stage's row count."""
    workspace = Workspace.temporary(spark)
    refresh(Study.of(spark, folder), workspace, stop_after=STAGES[3].name)
    return refresh(Study.of(spark, folder), workspace, lake=scratch_path(spark, "lake"))


def publish_layers(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the silver and gold datasets to a temporary data lake and return its manifest."""
    study = Study.of(spark, folder)
    workspace = Workspace.temporary(spark)
    jobs = (sales.ingest, layers.store_flood_layer, layers.store_erosion_layer)
    stored = run_concurrently(spark, *(partial(job, study, workspace) for job in jobs))
    study.sales, study.flood_layer, study.erosion_layer = stored
    scores.write_signals_and_scores(study, workspace)
    return publish(workspace, scratch_path(spark, "lake"))


def monthly_score_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Return each area's score, band and postcode count before and after the monthly sales updates."""
    study = Study.of(spark, folder)
    workspace = Workspace.temporary(spark)
    study.sales = sales.write_clean_sales(study.inputs.price_paid, workspace)
    scores.write_signals_and_scores(study, workspace)
    return monthly.monthly_refresh(study, workspace)
