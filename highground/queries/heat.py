"""Queries on heat projections."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from highground.jobs.postcodes import store_heat_risk
from highground.operators.nearest import join_nearest
from highground.plans import heat
from highground.plans.study import Study
from highground.runtime import run_concurrently, materialise
from highground.sources.inputs import Inputs
from highground.sources.workspace import Workspace


def climate_cell_centres(spark: SparkSession, folder: str) -> DataFrame:
    """Return the true coordinates of each climate cell centre, for both regular and rotated-pole grids."""
    return Study.of(spark, folder).cell_centres


def nearest_climate_cell(spark: SparkSession, folder: str) -> DataFrame:
    """Find each postcode's nearest climate cell and its distance, to reveal gaps in grid coverage."""
    study = Study.of(spark, folder)
    points, cells = run_concurrently(
        spark,
        lambda: study.points,
        lambda: materialise(study.cell_centres.select("cell_id", "x", "y")),
    )
    nearest = join_nearest(points, cells, "cell_id")
    return nearest.selectExpr("postcode", "cell_id", "distance AS distance_m")


def ensemble_mean(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ensemble mean temperature in Celsius for each cell and day of the scenario period."""
    return Study.of(spark, folder).daily_means


def cell_heat_days(spark: SparkSession, folder: str) -> DataFrame:
    """Count the days per year on which each cell's ensemble mean exceeds 30 degrees Celsius."""
    return heat.heat_days(ensemble_mean(spark, folder))


def postcode_heat_risk(spark: SparkSession, folder: str) -> DataFrame:
    """Return hot days per year and the heat band for each postcode with sales, from its nearest cell with data."""
    return store_heat_risk(Study.of(spark, folder), Workspace.temporary(spark)).drop(
        "x", "y"
    )


def climate_grid_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Summarise the count and distance of postcodes assigned to each cell, to show where more cells are needed."""
    return heat.summarise_grid_coverage(Study.of(spark, folder).postcode_heat)


def heat_by_decade(spark: SparkSession, folder: str) -> DataFrame:
    """Return each cell's hot days per year and heat band for every decade that has readings."""
    return heat.count_hot_days_by_decade(
        heat.daily_means(Inputs(spark, folder).climate_readings)
    )


def ensemble_spread(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the spread of each cell's hot days per year across ensemble members."""
    return heat.compute_ensemble_spread(
        heat.filter_to_period(Inputs(spark, folder).climate_readings)
    )


def heatwave_spells(spark: SparkSession, folder: str) -> DataFrame:
    """Return the start, duration and peak of each run of three or more consecutive hot days per cell."""
    return heat.find_heatwaves(ensemble_mean(spark, folder))


def cell_warming_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Fit each cell's summer warming trend over the scenario period."""
    return heat.fit_warming_trend(ensemble_mean(spark, folder))
