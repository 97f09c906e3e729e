"""Streaming jobs for sales. Each job stores its table and checkpoint in the given folder."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from highground.operators.joins import lookup_join
from highground.plans import prices, sales
from highground.plans.exposure import SEVERE_RISK
from highground.runtime import run_concurrently, materialise, materialise_with_metrics
from highground.sources.batches import BatchLog
from highground.streaming.job import (
    StreamJob,
    create_batch_writer,
    upsert_aggregate,
    table_path,
)

log = logging.getLogger(__name__)

_SALE_KEY_COLUMNS = ("transaction_id", "price", "date_of_transfer", "postcode")


def _filter_new_sales(incoming_df: DataFrame, stored_df: DataFrame | None) -> DataFrame:
    """Return the incoming sales that are not already stored.

    Only the year partitions present in the batch are read, and those rows are first semi-joined to
    the incoming sales, so a small batch never shuffles the stored table.
    """
    if stored_df is None:
        return incoming_df
    incoming_df, metrics = materialise_with_metrics(
        incoming_df, years="collect_set(year)"
    )
    join_condition = F.expr(
        " AND ".join(f"stored.{name} <=> new.{name}" for name in _SALE_KEY_COLUMNS)
    )
    incoming_df = incoming_df.alias("new")
    existing_df = (
        stored_df.filter(F.col("year").isin(metrics["years"]))
        .alias("stored")
        .join(incoming_df, join_condition, "semi")
    )
    return incoming_df.join(existing_df, join_condition, "anti")


def ingest(raw: DataFrame, folder: str) -> StreamJob:
    """Append each cleaned sale exactly once, even if it is redelivered or arrives late.

    Sales are deduplicated against the output table, because a state store would have to retain a
    second copy of it indefinitely.
    """
    table = BatchLog(
        raw.sparkSession,
        table_path(folder),
        partition_by="year",
        sort_by=["date_of_transfer"],
    )

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        incoming_df = (
            sales.clean(batch_df).select(*_SALE_KEY_COLUMNS, "year", "month").distinct()
        )
        counters, _ = run_concurrently(
            batch_df.sparkSession,
            batch_df.agg(*sales.quality_counters(batch_df)).first,
            lambda: table.append(
                batch_id, _filter_new_sales(incoming_df, table.read(batch_id - 1))
            ),
        )
        log.info("Sales batch %d: %s", batch_id, counters.asDict())

    return StreamJob(
        create_batch_writer(raw, folder, append_batch),
        lambda: table.read().drop("batch"),
    )


def monthly_district_sales(raw: DataFrame, folder: str) -> StreamJob:
    """Maintain the sale count and the total, minimum and maximum price per district and month."""
    month_start = F.expr("make_date(year, month, 1) AS month_start")
    totals_df = (
        prices.filter_with_district(sales.clean(raw))
        .groupBy("postcode_district", month_start)
        .agg(
            F.expr("count(*) AS sale_count"),
            F.expr("sum(price) AS total_price"),
            F.expr("min(price) AS min_price"),
            F.expr("max(price) AS max_price"),
        )
    )
    return upsert_aggregate(totals_df, ["postcode_district", "month_start"], folder)


def transaction_states(lines: DataFrame, folder: str) -> StreamJob:
    """Maintain the latest published record for each transaction in the change files, including deletes."""
    value_columns = ("price", "date_of_transfer", "postcode")
    struct_fields = ", ".join(
        (*sales.CHANGE_ORDER, "record_status", "active", *value_columns)
    )
    states_df = (
        sales.parse_change_records(lines)
        .groupBy("transaction_id")
        .agg(
            F.expr(f"max(struct({struct_fields})) AS latest"),
            F.expr("count(*) AS record_count"),
        )
        .selectExpr(
            "transaction_id",
            "latest.record_status",
            "latest.published_at",
            "record_count",
            "latest.active",
            *(
                f"if(latest.active, latest.{name}, NULL) AS {name}"
                for name in value_columns
            ),
        )
    )
    return upsert_aggregate(states_df, ["transaction_id"], folder)


def risk_alerts(raw: DataFrame, folder: str, hazards: DataFrame) -> StreamJob:
    """Append an alert for every sale in a postcode that ``hazards`` classifies as severe risk."""
    table = BatchLog(raw.sparkSession, table_path(folder))
    severe_risk_df = materialise(
        hazards.filter(SEVERE_RISK).select("postcode", "flood_zone", "erosion_risk")
    )
    cleaned_df = sales.clean(raw).select(
        "transaction_id", "postcode", "date_of_transfer", "price"
    )

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        alerts_df = lookup_join(batch_df, severe_risk_df, ["postcode"])
        table.append(
            batch_id, alerts_df.select(*batch_df.columns, "flood_zone", "erosion_risk")
        )

    return StreamJob(
        create_batch_writer(cleaned_df, folder, append_batch),
        lambda: table.read().drop("batch"),
    )
