"""Skew-tolerant equi-joins for data in which a single key holds a large share of the rows."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from highground.runtime import estimated_bytes, fits_broadcast, repartition_for_compute

# Salting at most this many keys bounds the broadcast table of salt counts. Any remaining key holds
# less than 1 / _MAX_HOT_KEYS of the rows.
_MAX_HOT_KEYS = 10_000
_MAX_SALT_BUCKETS = 1024


def _with_salt_count(
    df: DataFrame, salt_counts: DataFrame, keys: list[str]
) -> DataFrame:
    return df.join(F.broadcast(salt_counts), keys, "left").fillna(1, ["_lanes"])


def _salt_hot_keys(
    skewed: DataFrame,
    other: DataFrame,
    key_counts: DataFrame,
    salt_col: str,
    rows_per_lane: int,
) -> tuple[DataFrame, DataFrame]:
    """Salt the hot keys of ``skewed``, and replicate the matching rows of ``other`` to every salt bucket."""
    keys = key_counts.columns[:-1]
    salt_counts = (
        key_counts.filter(f"count > {rows_per_lane}")
        .orderBy(F.desc("count"), *keys)
        .limit(_MAX_HOT_KEYS)
        .selectExpr(
            *keys,
            f"least(ceil(count / {rows_per_lane}), {_MAX_SALT_BUCKETS}) AS _lanes",
        )
    )
    # The partition ID spreads duplicate rows across buckets and, unlike a random number, stays the
    # same when a task is retried.
    hashable_cols = [
        F.col(name).cast("string") if "map<" in dtype else name
        for name, dtype in skewed.dtypes
    ]
    salt = F.xxhash64(F.spark_partition_id(), *hashable_cols)
    salted = _with_salt_count(skewed, salt_counts, keys).withColumn(
        salt_col, F.pmod(salt, "_lanes")
    )
    replicated = _with_salt_count(other, salt_counts, keys).withColumn(
        salt_col, F.expr("explode(sequence(0, _lanes - 1))")
    )
    return salted.drop("_lanes"), replicated.drop("_lanes")


def lookup_join(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    rows_per_lane: int = 1_000_000,
) -> DataFrame:
    """Inner or left join skewed ``facts`` to a ``lookup`` table with at most a few rows per key.

    The lookup table is broadcast if its estimated size allows. Otherwise hot keys are salted, at the
    cost of an extra pass over the fact keys, unless ``facts`` is too small for skew to matter.
    """
    keys = list(keys)
    if fits_broadcast(estimated_bytes(lookup), facts.sparkSession):
        return facts.join(F.broadcast(lookup), keys, how)
    if fits_broadcast(estimated_bytes(facts), facts.sparkSession):
        return facts.join(lookup, keys, how)
    key_counts = facts.groupBy(keys).count()
    facts, lookup = _salt_hot_keys(facts, lookup, key_counts, "_lane", rows_per_lane)
    return facts.join(lookup, [*keys, "_lane"], how).drop("_lane")


def skew_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    condition: Column | str = "true",
    rows_per_lane: int = 2_000,
    left_copies: int = 1,
    crowded: bool = False,
) -> DataFrame:
    """Inner join two DataFrames in which a key may have many rows on both sides.

    The smaller side is broadcast if it fits. ``left_copies`` is the fan-out of any earlier explode on
    the left side, which size estimates miss. Otherwise hot keys are salted on both sides, so that a task
    compares only one salt bucket with one other. Set ``crowded`` to force salting when keys are known
    to be hot, since even small tables can produce a very large number of pairs.
    """
    keys, spark = list(keys), left.sparkSession
    left_bytes = left_copies * estimated_bytes(left)
    right_bytes = estimated_bytes(right)
    if not crowded and fits_broadcast(min(left_bytes, right_bytes), spark):
        if left_bytes < right_bytes:
            return F.broadcast(left).join(right, keys).filter(condition)
        return left.join(F.broadcast(right), keys).filter(condition)

    left_counts = left.groupBy(keys).count()
    right_counts = right.groupBy(keys).count()
    left, right = _salt_hot_keys(left, right, left_counts, "_left_lane", rows_per_lane)
    right, left = _salt_hot_keys(
        right, left, right_counts, "_right_lane", rows_per_lane
    )
    keys += ["_left_lane", "_right_lane"]
    left, right = (repartition_for_compute(side, keys) for side in (left, right))
    return (
        left.hint("merge")
        .join(right, keys)
        .filter(condition)
        .drop("_left_lane", "_right_lane")
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_tagged(tag_col: str, **dfs: DataFrame) -> DataFrame:
    """Union DataFrames, recording each one's keyword name in a leading ``tag_col`` column."""
    return union_all(
        df.selectExpr(f"'{name}' AS {tag_col}", "*") for name, df in dfs.items()
    )
