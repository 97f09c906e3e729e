"""Queries that backfill a streaming job from a stored table, restarting the job partway through."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from highground.plans.study import EROSION, FLOOD, Study
from highground.sources.inputs import Inputs
from highground.streaming import sales, signals
from highground.streaming.job import backfill


def stream_sales_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest the clean sales, deduplicating records that are delivered more than once."""
    return backfill(Inputs(spark, folder).price_paid, sales.ingest)


def stream_monthly_district_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate sales volume and prices by district and month, including late-arriving registrations."""
    return backfill(Inputs(spark, folder).price_paid, sales.monthly_district_sales)


def stream_sales_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest state of each transaction from change files that arrive out of order."""
    return backfill(Inputs(spark, folder).price_paid_updates, sales.transaction_states)


def stream_risky_sale_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Emit an alert for each sale in a postcode at high flood or erosion risk."""
    study = Study.of(spark, folder)
    hazards = study.labelled(FLOOD, EROSION)
    return backfill(
        study.inputs.price_paid, partial(sales.risk_alerts, hazards=hazards)
    )


def stream_flood_risk_updates(spark: SparkSession, folder: str) -> DataFrame:
    """Update each postcode's highest-risk flood zone and flood feature count as features arrive."""
    study = Study.of(spark, folder)
    job = partial(signals.flood_risk, points=study.points)
    return backfill(study.inputs.table("flood_features"), job)


def stream_net_migration(spark: SparkSession, folder: str) -> DataFrame:
    """Update each area's net migration and trend as flows arrive."""
    return backfill(Inputs(spark, folder).migration_flows, signals.net_migration)


def stream_heat_days(spark: SparkSession, folder: str) -> DataFrame:
    """Update each cell's day and hot-day counts per year as ensemble members arrive."""
    return backfill(Inputs(spark, folder).climate_readings, signals.heat_days)
