"""Row numbering and top-k selection that avoid sorting a whole table in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from highground.runtime import materialise, materialise_with_metrics

SortOrder = Sequence[Column | str]


def with_rank(
    df: DataFrame,
    order_by: SortOrder,
    rank_col: str,
    by: Sequence[str] = (),
    rows_per_task: int = 1_000_000,
) -> DataFrame:
    """Add a 1-based row number within each group, where a group may be as large as the table.

    Inputs larger than ``rows_per_task`` are range-partitioned. Each partition is numbered independently
    and then offset by the group's row count in the preceding partitions.
    """
    df, metrics = materialise_with_metrics(df, rows="count(*)")
    if metrics["rows"] <= rows_per_task:
        return df.withColumn(
            rank_col, F.row_number().over(Window.partitionBy(*by).orderBy(*order_by))
        )

    partitioned = materialise(
        df.repartitionByRange(*by, *order_by).withColumn(
            "_range", F.spark_partition_id()
        )
    )
    preceding_count = F.sum("count").over(
        Window.partitionBy(*by).orderBy("_range")
    ) - F.col("count")
    offsets = (
        partitioned.groupBy(*by, "_range")
        .count()
        .select(*by, "_range", preceding_count.alias("_offset"))
    )
    local_rank = F.row_number().over(
        Window.partitionBy(*by, "_range").orderBy(*order_by)
    )
    return partitioned.join(offsets, [*by, "_range"]).select(
        *df.columns, (local_rank + F.col("_offset")).cast("int").alias(rank_col)
    )


def top_k_per_key(
    df: DataFrame, keys: Sequence[str], order_by: SortOrder, k: int, rank_col: str
) -> DataFrame:
    """Return the first ``k`` rows per key, with all their columns and a 1-based ``rank_col``.

    Spark also applies the limit before the shuffle, so a hot key shuffles at most ``k`` rows per task.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(f"{rank_col} <= {k}")


def top_and_bottom_k(df: DataFrame, value_col: str, key: str, k: int) -> DataFrame:
    """Return the ``k`` highest and ``k`` lowest rows by non-null ``value_col``, breaking ties by ``key``.

    ``side`` is ``top`` or ``bottom``, and ``place`` is the 1-based rank from that end.
    """
    df = df.filter(f"{value_col} IS NOT NULL")

    def take_k(side: str, *order_by: Column) -> DataFrame:
        rank = F.row_number().over(Window.orderBy(*order_by))
        return (
            df.orderBy(*order_by)
            .limit(k)
            .withColumns({"side": F.lit(side), "place": rank})
        )

    top = take_k("top", F.desc(value_col), F.asc(key))
    return top.union(take_k("bottom", F.asc(value_col), F.desc(key)))


def category_shares(
    df: DataFrame, category_col: str, by: Sequence[str] = ()
) -> DataFrame:
    """Return the ``row_count`` and ``share_pct`` of each non-null category within its group."""
    counts = df.filter(f"{category_col} IS NOT NULL").groupBy(*by, category_col).count()
    totals = counts.groupBy(*by).agg(F.expr("sum(count) AS total"))
    counts = (
        counts.join(totals, list(by))
        if by
        else counts.withColumn("total", totals.scalar())
    )
    return counts.selectExpr(
        *by, category_col, "count AS row_count", "100 * count / total AS share_pct"
    )
