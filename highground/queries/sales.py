"""Queries that ingest, clean, profile and upsert the sales data."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from highground.jobs import sales as jobs
from highground.jobs.sales_table import SalesTable
from highground.plans import sales, sketches
from highground.plans.study import Study
from highground.runtime import materialise_with_metrics
from highground.sources.inputs import Inputs
from highground.sources.workspace import Workspace

log = logging.getLogger(__name__)


def clean_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Return the valid sales, typed and normalised, as written by the ingest job."""
    return jobs.ingest(Study.of(spark, folder), Workspace.temporary(spark))


def scan_sales_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the monthly CSV files into sixteen string columns, skipping malformed lines."""
    lines = Inputs(spark, folder).price_paid_updates.select(
        "line_id", "file_name", "line_text"
    )
    parsed, counts = materialise_with_metrics(
        sales.parse_lines(lines), lines="count(*)", skipped="count_if(NOT well_formed)"
    )
    log.info("Skipped %(skipped)d malformed lines of %(lines)d", counts)
    return parsed.filter("well_formed").drop("well_formed")


def ingest_sales_files(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest the monthly files and return the skipped, invalid and written line counts for each."""
    return jobs.ingest_files(Study.of(spark, folder), Workspace.temporary(spark))


def sales_quality_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Count the missing fields, zero prices and unknown property types in each raw sales file."""
    metrics = sales.quality_metrics(Inputs(spark, folder).price_paid)
    return jobs.write_audit_log(metrics, Workspace.temporary(spark))


def sales_drop_reasons(spark: SparkSession, folder: str) -> DataFrame:
    """Count the rows kept and the rows dropped, by reason, for each raw sales file."""
    return sales.count_drop_reasons(Inputs(spark, folder).price_paid)


def ingest_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Summarise the sales kept and dropped by cleaning, with date range and postcode and town coverage."""
    study = Study.of(spark, folder)
    return sales.ingest_summary(
        sales.quality_metrics(study.inputs.price_paid), study.sales
    )


def sales_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile the stored clean sales: price statistics, yearly medians, top towns by volume and coverage."""
    study = Study.of(spark, folder)
    workspace = Workspace.temporary(spark)
    study.sales = jobs.write_clean_sales(study.inputs.price_paid, workspace)
    return jobs.profile(study, workspace)


def monthly_sales_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the change files in two batches, in arbitrary order, and return the resulting sales table."""
    inputs = Inputs(spark, folder)
    workspace = Workspace.temporary(spark)
    jobs.write_clean_sales(inputs.price_paid, workspace)
    for batch_filter in ("xxhash64(file_name) < 0", "xxhash64(file_name) >= 0"):
        SalesTable(workspace).merge(inputs.price_paid_updates.filter(batch_filter))
    return (
        SalesTable(workspace)
        .read()
        .select(
            "transaction_id",
            "price",
            "date_of_transfer",
            "postcode",
            "property_type",
            "town_city",
            "year",
            "updated_by",
        )
    )


def approx_key_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the distinct counts of postcodes and homes with sales, per year and cumulatively."""
    return jobs.store_coverage(Study.of(spark, folder), Workspace.temporary(spark))


def approx_top_towns(spark: SparkSession, folder: str) -> DataFrame:
    """Find the towns with roughly 1% or more of all sales, using bounded memory."""
    return sketches.find_frequent_towns(Study.of(spark, folder).sales)
