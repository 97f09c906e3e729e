"""Streaming jobs, each pairing a configured stream writer with a reader for its output table."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from highground.runtime import (
    materialise_with_metrics,
    prepare_workers,
    release,
    scratch_path,
    scratch_scope,
    repartition_small_input,
)
from highground.sources.batches import UpsertTable


@dataclass(frozen=True)
class StreamJob:
    """Start ``writer`` with any trigger to run continuously, or call :meth:`catch_up` on a schedule."""

    writer: DataStreamWriter
    read: Callable[[], DataFrame]

    def catch_up(self) -> None:
        """Resume from the checkpoint, process all available data, and stop."""
        self.writer.trigger(availableNow=True).start().awaitTermination()


def table_path(job_dir: str) -> str:
    return f"{job_dir}/table"


def create_batch_writer(
    stream_df: DataFrame, job_dir: str, process_batch: Callable[[DataFrame, int], None]
) -> DataStreamWriter:
    """Create a ``foreachBatch`` writer that calls ``process_batch`` and checkpoints under ``job_dir``."""

    def process_in_scratch_scope(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(batch_df.sparkSession):
            process_batch(batch_df, batch_id)

    # Micro-batches run in a cloned session, which only inherits settings applied before the stream starts.
    prepare_workers(stream_df.sparkSession)
    return stream_df.writeStream.option(
        "checkpointLocation", f"{job_dir}/progress"
    ).foreachBatch(process_in_scratch_scope)


def upsert_aggregate(
    aggregated_df: DataFrame, keys: Sequence[str], job_dir: str
) -> StreamJob:
    """Upsert the changed groups of a streaming aggregation into a table after every micro-batch.

    No watermark is set, because records that arrive years late must still be included.
    """
    table = UpsertTable(aggregated_df.sparkSession, table_path(job_dir), keys)
    return StreamJob(
        create_batch_writer(aggregated_df, job_dir, table.upsert).outputMode("update"),
        table.read,
    )


def backfill(
    history_df: DataFrame,
    job_factory: Callable[[DataFrame, str], StreamJob],
    num_deliveries: int = 2,
) -> DataFrame:
    """Replay a stored table through a streaming job and return the job's output table.

    Rows are split round-robin into deliveries, which are written to a landing directory one at a time.
    The job is recreated for each delivery, so only its persisted state carries over between runs.
    """
    spark = history_df.sparkSession
    job_dir = scratch_path(spark, "backfill")
    delivery_expr = f"pmod(monotonically_increasing_id(), {num_deliveries}) AS delivery"
    # Materialise once and filter per delivery, since a partitionBy write would sort all rows in each task.
    deliveries_df, metrics = materialise_with_metrics(
        repartition_small_input(history_df).selectExpr("*", delivery_expr),
        due="collect_set(delivery)",
    )
    for delivery_id in sorted(metrics["due"]) or [0]:
        deliveries_df.filter(f"delivery = {delivery_id}").drop(
            "delivery"
        ).write.parquet(f"{job_dir}/landed/{delivery_id}")
        job = job_factory(
            spark.readStream.schema(history_df.schema).parquet(f"{job_dir}/landed/*"),
            job_dir,
        )
        job.catch_up()
    release(deliveries_df)
    return job.read()
