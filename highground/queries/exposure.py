"""Queries on hazard exposure and its effect on property values."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from highground.plans import exposure
from highground.plans.prices import ADDRESS_COLUMNS
from highground.plans.study import AREA, EROSION, FLOOD, Study
from highground.runtime import run_concurrently, materialise


def area_flood_exposure(spark: SparkSession, folder: str) -> DataFrame:
    """Rank areas by the number of postcodes in a flood zone."""
    study = Study.of(spark, folder)
    return exposure.summarise_exposure_by_area(
        study.labelled(FLOOD, AREA), study.boundaries
    )


def property_value_at_risk(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate homes and their latest sale prices by area and by flood and erosion exposure."""
    study = Study.of(spark, folder).sharing_sales(*ADDRESS_COLUMNS, "date_of_transfer")
    return exposure.compute_value_at_risk(
        study.trades, study.labelled(FLOOD, EROSION, AREA)
    )


def flood_price_gap(spark: SparkSession, folder: str) -> DataFrame:
    """Compare median prices inside and outside flood zones, by area and year."""
    study = Study.of(spark, folder).sharing_sales()
    return exposure.compute_flood_price_gap(
        study.trades, materialise(study.labelled(FLOOD, AREA))
    )


def flood_price_effect(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the flood zone discount, controlling for district, year, property type and new-build status."""
    study = Study.of(spark, folder).sharing_sales("property_type", "old_new")
    return exposure.estimate_price_effects(
        study.trades, materialise(study.labelled(FLOOD))
    )


def multi_hazard_cube(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate postcodes and sales in a cube over the flood, erosion and heat labels, with all subtotals."""
    study = Study.of(spark, folder).sharing_sales()
    hazards, heat = run_concurrently(
        spark, lambda: study.labelled(FLOOD, EROSION), lambda: study.postcode_heat
    )
    return exposure.build_hazard_cube(
        study.trades, hazards.join(heat.drop("x", "y"), "postcode")
    )
