"""Handing Arrow batches to Python tasks in portions of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from highground.runtime import apply_arrow_udf, prepare_workers, ship_package

Batches = Iterator[pa.RecordBatch]

_BATCH_BYTES = 4 << 20

# Beyond this, a task takes several groups, one after another.
_MAX_TASKS = 100_000


def batch_call(
    kernel: Callable[..., pa.Array], returns: str, column: Column | str, **settings: Any
) -> Column:
    """The column that ``kernel`` computes from batches of another."""
    prepare_workers(SparkSession.active(), _BATCH_BYTES)
    return apply_arrow_udf(kernel, returns, column, **settings)


def map_batches(
    rows: DataFrame, task: Callable[..., Batches], schema: str, **settings: Any
) -> DataFrame:
    """The rows that ``task`` makes of each partition's batches."""
    prepare_workers(rows.sparkSession, _BATCH_BYTES)

    def call(batches):
        return task(batches, **settings)

    call.__name__ = task.__name__
    return rows.mapInArrow(call, schema)


def cogroup_by_cell(
    left: DataFrame,
    right: DataFrame,
    cells: int,
    task: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Apply ``task`` to both sides' rows with each of ``cells`` numbers in ``cell``, which are bounded groups."""
    ship_package(left.sparkSession)
    # Naming the columns anew keeps the sides apart where both derive from one table.
    left_cells, right_cells = (
        partition_round_robin(side.toDF(*side.columns), "cell", cells).groupBy(
            "task", "cell"
        )
        for side in (left, right)
    )
    return left_cells.cogroup(right_cells).applyInArrow(
        lambda ours, theirs: task(ours, theirs), schema
    )


def partition_round_robin(rows: DataFrame, number: str, count: int) -> DataFrame:
    """Give each of ``count`` numbered groups a ``task`` of its own.

    Such groups cost far more than their bytes suggest. Hashing would give some tasks several and a third
    of the tasks none.
    """
    tasks = min(count, _MAX_TASKS)
    return rows.withColumn(
        "task", F.expr(f"int(pmod({number}, {tasks}))")
    ).repartitionById(tasks, "task")


def split_batches(
    batches: Iterable[pa.RecordBatch], text_bytes: int, rows: int = 10_000
) -> Batches:
    """Cut batches to at most ``rows`` rows and ``text_bytes`` of ``text``. A longer text comes alone."""
    for batch in batches:
        offsets = lengths_to_offsets(pc.binary_length(batch["text"]).to_numpy())
        start = 0
        while start < len(batch):
            fitting = (
                np.searchsorted(offsets, offsets[start] + text_bytes, side="right")
                - 1
                - start
            )
            count = min(max(fitting, 1), rows)
            yield batch.slice(start, count)
            start += count


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Where each of consecutive runs starts, followed by where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def to_list_array(
    values: np.ndarray, lengths: Sequence[int] | np.ndarray
) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), pa.array(values)
    )
