"""Column expressions shared by the corpus operators. All of them run in the JVM."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def valid_text(col_name: str = "text") -> Column:
    """Return the column as valid UTF-8, replacing null with an empty string."""
    return F.coalesce(F.make_valid_utf8(F.col(col_name).cast("string")), F.lit(""))


def select_texts(docs: DataFrame) -> DataFrame:
    """Select only ``doc_id`` and :func:`valid_text`, to avoid name collisions with other columns."""
    return docs.select(F.col("doc_id").cast("bigint"), valid_text().alias("text"))


def select_with_barrier(rows: DataFrame, **columns: Column) -> DataFrame:
    """Select ``columns`` behind an optimiser barrier, so later filters and explodes cannot re-evaluate them."""
    return rows.select(
        F.inline(
            F.array(F.struct(*(column.alias(name) for name, column in columns.items())))
        )
    )


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once however often ``body`` references it."""
    return F.transform(F.array(value), lambda x: body(x))[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Return the inclusive prefix scan (running totals) of an array under ``combine``.

    Uses the Hillis-Steele algorithm, which doubles the stride at each step, so ``n`` values cost
    ``n log n``. Appending one total at a time would copy the array ``n`` times.
    """

    def scan_step(acc: Column, step: Column) -> Column:
        stride = F.call_function("shiftleft", F.lit(1), step)
        return F.transform(
            acc,
            lambda x, i: F.when(i < stride, x).otherwise(combine(acc[i - stride], x)),
        )

    def scan(array: Column) -> Column:
        steps = F.sequence(F.lit(0), F.log2(F.size(array)).cast("int"))
        return F.when(
            F.size(array) > 1, F.aggregate(steps, array, scan_step)
        ).otherwise(array)

    return bind(values, scan)
