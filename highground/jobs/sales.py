"""Jobs that build and profile the clean sales table."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from highground.jobs.reporting import log_table
from highground.jobs.sales_table import SalesTable
from highground.plans import sales, sketches
from highground.plans.study import Study
from highground.runtime import (
    run_concurrently,
    materialise_with_metrics,
    repartition_small_input,
)
from highground.sources import delimited
from highground.sources import workspace as datasets
from highground.sources.workspace import Workspace

log = logging.getLogger(__name__)


def write_audit_log(metrics_df: DataFrame, workspace: Workspace) -> DataFrame:
    """Write per-file quality metrics as the CSV validation log, and warn about nulls and malformed lines."""
    has_nulls = "null_price + null_postcode > 0"
    metrics_df, summary = materialise_with_metrics(
        metrics_df,
        files=f"count_if({has_nulls})",
        example=f"min(if({has_nulls}, {metrics_df.columns[0]}, NULL))",
        prices="sum(null_price)",
        postcodes="sum(null_postcode)",
        skipped=(
            "sum(lines_skipped)" if "lines_skipped" in metrics_df.columns else "sum(0)"
        ),
    )
    if summary["skipped"]:
        log.warning("Skipped %(skipped)d malformed lines", summary)
    if summary["files"]:
        message = "%(files)d files, such as %(example)s, lack %(prices)d prices and %(postcodes)d postcodes"
        log.warning(message, summary)
    delimited.write_csv(metrics_df, workspace.path(datasets.SALES_AUDIT))
    return metrics_df


def write_clean_sales(
    raw_df: DataFrame, workspace: Workspace, file_column: str = "source_file"
) -> DataFrame:
    """Overwrite the clean sales table, partitioned by year and keeping each row's source file."""
    partitioned_df = repartition_small_input(
        raw_df, together="left(date_of_transfer, 4)"
    )
    clean_df = sales.clean(partitioned_df, keep=[file_column])
    # Without a shuffle by year, every task of a large input would write a small file for every year.
    return SalesTable(workspace).replace(
        clean_df.hint("rebalance", "year") if partitioned_df is raw_df else clean_df
    )


def ingest(study: Study, workspace: Workspace) -> DataFrame:
    """Audit the raw sales, write the clean sales table and log an ingest summary."""
    raw_df = study.inputs.price_paid
    audit_df, stored_df = run_concurrently(
        study.spark,
        lambda: write_audit_log(sales.quality_metrics(raw_df), workspace),
        lambda: write_clean_sales(raw_df, workspace),
    )
    log_table("Sales ingest", sales.ingest_summary(audit_df, stored_df))
    return stored_df.select(*sales.CLEAN_COLUMNS)


def ingest_files(study: Study, workspace: Workspace) -> DataFrame:
    """Write the clean sales from the monthly files, and return a per-file reconciliation of line counts."""
    parsed_df = sales.parse_lines(
        study.inputs.price_paid_updates.select("file_name", "line_text")
    )
    audit_df, stored_df = run_concurrently(
        workspace.spark,
        lambda: write_audit_log(sales.audit_files(parsed_df), workspace),
        lambda: write_clean_sales(parsed_df, workspace, "file_name"),
    )
    output_counts_df = stored_df.groupBy("file_name").agg(
        F.expr("count(*) AS rows_out")
    )
    return audit_df.join(output_counts_df, "file_name", "left").fillna(0, ["rows_out"])


def profile(study: Study, workspace: Workspace) -> DataFrame:
    """Log the schema and sample rows of the clean sales, and write their summary statistics."""
    log.info("Clean sales\n%s", study.sales.schema.treeString())
    log_table("Example sales", study.sales, limit=3)
    return workspace.save_table(
        datasets.SALES_PROFILE, sales.profile_sales(study.sales)
    )


def store_coverage(study: Study, workspace: Workspace) -> DataFrame:
    """Write yearly sketches of the postcodes and properties with sales, and return distinct count estimates."""
    sketches_df = workspace.save_table(
        datasets.COVERAGE_SKETCHES, sketches.coverage_sketches(study.sales)
    )
    return sketches.estimate_distinct_counts(sketches_df)
