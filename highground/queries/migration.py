"""Queries on migration between areas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from highground.jobs.postcodes import log_migration_flows
from highground.plans import migration
from highground.plans.study import Study
from highground.sources.inputs import Inputs


def net_migration(spark: SparkSession, folder: str) -> DataFrame:
    """Return each area's outflow, inflow and net migration, ranked by descending net migration."""
    flows = Inputs(spark, folder).migration_flows
    log_migration_flows(flows)
    return migration.rank_by_net_migration(migration.net_flows(flows))


def area_migration_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Return net migration for every boundary. Those without flows default to zero and are flagged."""
    return Study.of(spark, folder).area_migration


def migration_corridors(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top five destinations for each origin area, with the reverse flow."""
    return migration.find_top_corridors(Inputs(spark, folder).migration_flows)


def migration_between_bands(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate moves between score bands by age group, to show whether people move to safer areas."""
    study = Study.of(spark, folder)
    return migration.aggregate_moves_by_band(
        study.inputs.migration_flows, study.area_scores
    )


def migration_attraction_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each area's long-run share of movers by running PageRank on the migration flows."""
    return migration.attraction(Inputs(spark, folder).migration_flows)


def migration_market_areas(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster areas into housing markets, so that most moves start and end in the same market."""
    return migration.detect_market_areas(Inputs(spark, folder).migration_flows)
