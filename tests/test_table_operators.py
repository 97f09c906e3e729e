from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from highground.operators import fitting, joins, quantiles, ranking


def test_exact_quantiles_match_numpy(frame):
    rng = np.random.default_rng(2)
    groups = {
        "hot": rng.lognormal(12, 0.5, 3000).round(),
        "repeats": rng.integers(-2, 3, 200),
        "wide": rng.normal(size=50) * 10.0 ** rng.integers(-300, 300, 50),
        "pair": [1, 1e9],
        None: [7],
    }
    rows = [(key, float(value)) for key in groups for value in groups[key]] + [
        ("hot", None),
        ("void", None),
    ]
    probabilities = {"least": 0, "p05": 0.05, "median": 0.5, "p90": 0.9, "most": 1}
    result_df = quantiles.exact_quantiles(
        frame(rows, "key string, value double"), ["key"], "value", probabilities
    )
    assert {key: stats for key, *stats in result_df.collect()} == {
        key: pytest.approx(
            [len(values), *np.quantile(values, list(probabilities.values()))],
            rel=1e-12,
            abs=0,
        )
        for key, values in groups.items()
    }


def test_rolling_medians_of_small_and_large_groups(frame):
    rng = random.Random(3)
    rows = [
        (key, rng.randrange(30), rng.randrange(50))
        for key in ["large"] * 400 + ["small"] * 20
    ]
    df = frame([*rows, ("small", 99, None)], "key string, step int, value int")
    result_df = quantiles.rolling_medians(
        df, ["key"], "step", "value", span=4, values_per_step=5
    )
    expected = []
    for (key, step), count in Counter(row[:2] for row in rows).items():
        window = [value for k, s, value in rows if k == key and step - 4 < s <= step]
        expected.append((key, step, count, len(window), np.median(window)))
    assert sorted(result_df.collect()) == sorted(expected)


def test_describe_handles_single_value_and_empty_input(frame):
    summary_df = quantiles.describe(
        one=frame([(4,), (None,)], "v int"), empty=frame([], "v double")
    )
    assert sorted(summary_df.collect()) == [
        ("empty", 0, 0, *[None] * 7),
        ("one", 1, 1, 4, None, 4, 4, 4, 4, 4),
    ]


@pytest.mark.usefixtures("no_broadcast")
def test_salted_lookup_join_preserves_all_rows(frame):
    facts = (
        [("hot", i % 7) for i in range(300)]
        + [("cold", 1), ("unlisted", 2)]
        + [(None, 3)] * 30
    )
    lookup = {"hot": 10, "cold": 20, "unused": 30}
    joined_df = joins.lookup_join(
        frame(facts, "key string, n int"),
        frame(lookup.items(), "key string, v int"),
        ["key"],
        "left",
        20,
    )
    assert Counter(map(tuple, joined_df.collect())) == Counter(
        (key, n, lookup.get(key)) for key, n in facts
    )


@pytest.mark.usefixtures("no_broadcast")
def test_skew_join_distributes_hot_key_across_partitions(spark, frame):
    left = [(1, n) for n in range(60)] + [(2, 0), (2, 0), (3, 0), (None, 0)]
    right = [(1, n) for n in range(40)] + [(2, n) for n in range(30)] + [(None, 1)]
    joined_df = joins.skew_join(
        frame(left, "k int, a int"), frame(right, "k int, b int"), ["k"], "a != b", 10
    )
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    try:
        rows = joined_df.withColumn("task", F.spark_partition_id()).collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    expected = [
        (k, a, b)
        for k, a in left
        for right_k, b in right
        if k and k == right_k and a != b
    ]
    assert sorted(row[:3] for row in rows) == sorted(expected)
    assert max(Counter(row.task for row in rows).values()) < len(rows) / 3


@pytest.mark.parametrize("rows_per_task", [1_000, 10])
def test_ranks_are_independent_of_partitioning(spark, frame, rows_per_task):
    rng = random.Random(4)
    rows = [(rng.choice("aab"), rng.randrange(20), key) for key in range(300)]
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    try:
        df = frame(rows, "team string, figure int, key int")
        ranked_rows = ranking.with_rank(
            df, [F.desc("figure"), "key"], "rank", ["team"], rows_per_task
        ).collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    for team in "ab":
        sorted_rows = sorted(
            (row for row in rows if row[0] == team), key=lambda row: (-row[1], row[2])
        )
        assert {row.rank: row[:3] for row in ranked_rows if row.team == team} == dict(
            enumerate(sorted_rows, 1)
        )


def test_top_and_bottom_k_break_ties_in_opposite_key_order(frame):
    df = frame([("a", 1), ("b", 1), ("c", 5), ("d", None)], "key string, figure int")
    rows = (
        ranking.top_and_bottom_k(df, "figure", "key", 2)
        .select("side", "place", "key")
        .collect()
    )
    assert sorted(rows) == [
        ("bottom", 1, "b"),
        ("bottom", 2, "a"),
        ("top", 1, "c"),
        ("top", 2, "a"),
    ]


def test_fixed_effects_fit_matches_ols_with_group_dummies(frame):
    rng = np.random.default_rng(5)
    group, (a, b) = rng.integers(6, size=200), rng.integers(2, size=(2, 200)).astype(
        float
    )
    y = group + 2 * a - b + rng.normal(size=200)
    rows = np.column_stack([group, a, 1 - a, group == 2, b, 0 * a, y]).tolist()
    df = frame(
        rows,
        "g double, a double, not_a double, fixed double, b double, never double, y double",
    )
    fit = fitting.fit_fixed_effects(
        df, ["g"], ["a", "not_a", "fixed", "b", "never"], "y"
    )
    expected = np.linalg.lstsq(np.column_stack([a, b, np.eye(6)[group]]), y)[0]
    assert list(fit.coefficients.values()) == [
        pytest.approx(expected[0]),
        None,
        None,
        pytest.approx(expected[1]),
        None,
    ]
    assert (fit.row_count, fit.term_totals["a"]) == (200, a.sum())


def test_k_means_initialises_missing_centroids(frame):
    df = frame([(0, 5), (0.1, 5), (1, 1), (5, 2)], "v double, weight bigint")
    initial_centroids = np.array([[0.5], [0.5]])
    assert sorted(
        fitting.k_means(df, ["v"], 3, initial_centroids).ravel()
    ) == pytest.approx([0.05, 1, 5])
    assert sorted(
        fitting.k_means(df, ["v"], 9, initial_centroids).ravel()
    ) == pytest.approx([0, 0.1, 1, 5])
