"""Exact, linearly interpolated quantiles that avoid loading a whole group into one task.

Spark's ``percentile`` keeps all distinct values of a group in the memory of one task. This module
first builds a coarse histogram to locate the bucket containing each target rank, then sorts only
the distinct values in those buckets.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from highground.operators.joins import lookup_join, union_all, union_tagged
from highground.runtime import materialise, materialise_with_metrics

QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}

# Order-preserving log-scale bucket ID, with 64 buckets per power of two. Every non-zero double exceeds
# 2 ** -1075 in magnitude, so the offset logarithm is positive and the sign can be reapplied.
_LOG_BUCKET_SQL = (
    "coalesce(bigint(signum(_value)) * floor((log2(abs(_value)) + 1075) * 64), 0)"
)


def exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    probabilities: Mapping[str, float],
    count_col: str = "count",
    weight: str = "1",
) -> DataFrame:
    """Return each group's non-null count and one quantile column per entry in ``probabilities``.

    ``weight`` is a SQL expression for each row's frequency weight. Groups with only nulls are omitted.
    """
    value_counts = (
        df.selectExpr(*keys, f"double({value_col}) AS _value", f"{weight} AS _n")
        .filter("_value IS NOT NULL")
        .groupBy(*keys, "_value")
        .agg(F.expr("sum(_n) AS _n"))
        .selectExpr("*", f"{_LOG_BUCKET_SQL} AS _bucket")
    )
    partition_by = f"PARTITION BY {', '.join(keys)}"
    bucket_keys = [*keys, "_bucket"]
    positions = {name: f"({q}D * (_total - 1))" for name, q in probabilities.items()}
    ranks = [
        f"{rounding}{position}"
        for position in positions.values()
        for rounding in ("floor", "ceil")
    ]
    target_buckets = (
        value_counts.groupBy(bucket_keys)
        .agg(F.expr("sum(_n) AS _size"))
        .selectExpr(
            *(f"{name} AS _of_{name}" for name in bucket_keys),
            "_size",
            f"sum(_size) OVER ({partition_by} ORDER BY _bucket) - _size AS _before",
            f"sum(_size) OVER ({partition_by}) AS _total",
        )
        .filter(
            " OR ".join(
                f"{rank} BETWEEN _before AND _before + _size - 1" for rank in ranks
            )
        )
    )
    # Besides matching null keys, the null-safe <=> stops Spark from inferring filters on one side of
    # the join, which would prevent the two sides from reusing the same scan and shuffle.
    join_condition = F.expr(
        " AND ".join(f"{name} <=> _of_{name}" for name in bucket_keys)
    )
    ranked = value_counts.join(target_buckets, join_condition).selectExpr(
        "*",
        f"_before + sum(_n) OVER ({partition_by}, _bucket ORDER BY _value) AS _through",
    )

    def interpolation_sql(position: str) -> str:
        low = f"min(if(_through > floor{position}, _value, NULL))"
        high = f"min(if(_through > ceil{position}, _value, NULL))"
        return f"{low} + ({high} - {low}) * max({position} - floor{position})"

    quantiles = [
        F.expr(f"{interpolation_sql(position)} AS {name}")
        for name, position in positions.items()
    ]
    return ranked.groupBy(*keys).agg(F.expr(f"max(_total) AS {count_col}"), *quantiles)


def exact_median(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    median_col: str = "median",
    count_col: str = "count",
) -> DataFrame:
    return exact_quantiles(df, keys, value_col, {median_col: 0.5}, count_col)


def rolling_medians(
    df: DataFrame,
    keys: Sequence[str],
    step_col: str,
    value_col: str,
    span: int,
    values_per_step: int = 2_000,
) -> DataFrame:
    """Return the ``count`` and exact ``median`` over a trailing window of ``span`` integer steps.

    There is one row per group and step with non-null values, and ``step_count`` is that step's own count.
    Groups that never exceed ``values_per_step`` use a sliding window over small arrays. For larger
    groups, each distinct value's count is exploded into its windows and passed to :func:`exact_quantiles`.
    """
    step_keys = [*keys, step_col]
    values = materialise(
        df.selectExpr(*step_keys, f"double({value_col}) AS _value").filter(
            "_value IS NOT NULL"
        )
    )
    step_counts = materialise(
        values.groupBy(step_keys).agg(F.expr("count(*) AS step_count"))
    )
    groups, metrics = materialise_with_metrics(
        step_counts.groupBy(*keys).agg(
            F.expr(f"max(step_count) > {values_per_step} AS _large")
        ),
        large="count_if(_large)",
    )
    values = lookup_join(values, groups, keys)

    window = (
        f"PARTITION BY {', '.join(keys)} ORDER BY {step_col} RANGE {span - 1} PRECEDING"
    )
    median_sql = "(_all[int((size(_all) - 1) / 2)] + _all[int(size(_all) / 2)]) / 2"
    medians = (
        values.filter("NOT _large")
        .groupBy(step_keys)
        .agg(F.expr("collect_list(_value) AS _own"))
        .selectExpr(
            *step_keys,
            f"sort_array(flatten(collect_list(_own) OVER ({window}))) AS _all",
        )
        .selectExpr(
            *step_keys, "bigint(size(_all)) AS count", f"{median_sql} AS median"
        )
    )
    if metrics["large"]:
        value_counts = (
            values.filter("_large")
            .groupBy(*step_keys, "_value")
            .count()
            .repartition(*keys, "_value")
        )
        exploded = value_counts.withColumn(
            step_col, F.expr(f"explode(sequence({step_col}, {step_col} + {span - 1}))")
        )
        medians = medians.union(
            exact_quantiles(
                exploded, step_keys, "_value", {"median": 0.5}, weight="count"
            )
        )
    return step_counts.join(medians, step_keys)


def describe(**measures: DataFrame) -> DataFrame:
    """Return one row of counts, moments and exact quartiles for each named single-column DataFrame."""
    value_dfs = {
        name: df.toDF("raw").selectExpr("double(raw) AS value")
        for name, df in measures.items()
    }
    agg_exprs = (
        "count(value) AS value_count",
        "count_if(value IS NULL) AS null_count",
        "avg(value) AS mean_value",
        "stddev_samp(value) AS std_value",
        "min(value) AS min_value",
        "max(value) AS max_value",
    )
    moments = union_tagged(
        "measure", **{name: df.selectExpr(*agg_exprs) for name, df in value_dfs.items()}
    )
    quartiles = exact_quantiles(
        union_tagged("measure", **value_dfs), ["measure"], "value", QUARTILES
    )
    columns = [*moments.columns[1:-1], *QUARTILES, "max_value"]
    return (
        union_all([moments, quartiles])
        .groupBy("measure")
        .agg(*(F.max(name).alias(name) for name in columns))
    )
