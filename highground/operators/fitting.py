"""Least squares, principal components and k-means computed from Spark aggregates.

Only the aggregates are collected to the driver. Their size depends on the number of features, not rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from highground.functions.labels import sql_literal

# A term is collinear if earlier terms leave less than this fraction of its variance unexplained.
_COLLINEARITY_TOLERANCE = 1e-9


def _build_symmetric_matrix(
    upper_triangle: Sequence[float | None], size: int
) -> np.ndarray:
    matrix = np.zeros((size, size))
    matrix[np.triu_indices(size)] = [value or 0.0 for value in upper_triangle]
    return matrix + np.triu(matrix, 1).T


def solve_normal_equations(gram: np.ndarray, moments: np.ndarray) -> list[float | None]:
    """Return least-squares coefficients, with ``None`` for each term collinear with earlier ones."""
    residual_gram, independent_terms = gram.copy(), []
    for term in range(len(gram)):
        pivot = residual_gram[term, term]
        if pivot > _COLLINEARITY_TOLERANCE * gram[term, term]:
            independent_terms.append(term)
            residual_gram -= np.outer(residual_gram[term], residual_gram[term]) / pivot
    solution = np.linalg.solve(
        gram[np.ix_(independent_terms, independent_terms)], moments[independent_terms]
    )
    coefficients = dict(zip(independent_terms, solution.tolist(), strict=True))
    return [coefficients.get(term) for term in range(len(gram))]


@dataclass(frozen=True)
class RegressionResult:
    coefficients: dict[str, float | None]
    term_totals: dict[str, float]
    row_count: int


def fit_fixed_effects(
    df: DataFrame, keys: Sequence[str], terms: Sequence[str], target: str
) -> RegressionResult:
    """Regress ``target`` on the double columns ``terms``, with a separate intercept per group.

    Demeaning within each group eliminates the intercepts, regardless of the number of groups.
    """
    column_pairs = list(combinations_with_replacement([*terms, target], 2))
    agg_exprs = [
        f"sum({a} * {b}) - sum({a}) * sum({b}) / count(*)" for a, b in column_pairs
    ]
    agg_exprs += [f"sum({term})" for term in terms] + ["count(*)"]
    group_sums = df.groupBy(*keys).agg(
        *(F.expr(f"{sql} AS s{i}") for i, sql in enumerate(agg_exprs))
    )
    totals = group_sums.selectExpr(
        *(f"coalesce(sum(s{i}), 0)" for i in range(len(agg_exprs)))
    ).first()
    matrix = _build_symmetric_matrix(totals[: len(column_pairs)], len(terms) + 1)
    coefficients = solve_normal_equations(matrix[:-1, :-1], matrix[:-1, -1])
    return RegressionResult(
        dict(zip(terms, coefficients, strict=True)),
        dict(zip(terms, totals[len(column_pairs) : -1], strict=True)),
        totals[-1],
    )


def fit_linear_trends(df: DataFrame, keys: Sequence[str], x: str, y: str) -> DataFrame:
    """Fit a line to each group of bounded size, returning ``points``, ``slope``, ``intercept`` and ``rmse``.

    Residuals are computed per row, since deriving them from sums loses precision on a near-perfect fit.
    """
    window = f"OVER (PARTITION BY {', '.join(keys)})"
    return (
        df.selectExpr(
            "*",
            f"regr_slope({y}, {x}) {window} AS slope",
            f"regr_intercept({y}, {x}) {window} AS intercept",
        )
        .groupBy(*keys, "slope", "intercept")
        .agg(
            F.expr("count(*) AS points"),
            F.expr(f"sqrt(avg(pow({y} - intercept - slope * ({x}), 2))) AS rmse"),
        )
    )


def principal_components(
    df: DataFrame, columns: Sequence[str]
) -> list[tuple[float, list[float]]]:
    """Return each component's variance and unit eigenvector, in descending order of variance.

    Each eigenvector is signed so that its largest-magnitude entry is positive. The result is empty
    for fewer than two rows.
    """
    column_pairs = combinations_with_replacement(columns, 2)
    row_count, *covariances = df.selectExpr(
        "count(*)", *(f"covar_samp({a}, {b})" for a, b in column_pairs)
    ).first()
    if row_count < 2:
        return []
    variances, eigenvectors = np.linalg.eigh(
        _build_symmetric_matrix(covariances, len(columns))
    )
    components = []
    for variance, eigenvector in zip(
        variances[::-1], eigenvectors.T[::-1], strict=True
    ):
        largest_entry = eigenvector[np.abs(eigenvector).round(12).argmax()]
        components.append(
            (
                max(float(variance), 0.0),
                (eigenvector * np.sign(largest_entry) + 0.0).tolist(),
            )
        )
    return components


def nearest_centre(columns: Sequence[str], centroids: np.ndarray) -> dict[str, Column]:
    """Build the ``segment`` (1-based index of the nearest centroid) and ``error`` (squared distance) columns."""

    def squared_distance_sql(centroid: np.ndarray) -> str:
        deltas = (
            f"({name} - {sql_literal(value)})"
            for name, value in zip(columns, centroid, strict=True)
        )
        return " + ".join(f"{delta} * {delta}" for delta in deltas)

    squared_distances = f"array({', '.join(map(squared_distance_sql, centroids))})"
    return {
        "segment": F.expr(
            f"int(array_position({squared_distances}, array_min({squared_distances})))"
        ),
        "error": F.expr(f"array_min({squared_distances})"),
    }


def k_means(
    df: DataFrame,
    columns: Sequence[str],
    k: int,
    initial_centroids: np.ndarray,
    tolerance: float = 0.002,
) -> np.ndarray:
    """Fit centroids to rows with a ``weight`` column, using Lloyd's algorithm from at least one initial centroid.

    A missing or empty cluster is reseeded at the row farthest from its centroid, so the result has ``k``
    non-empty clusters unless there are fewer distinct rows. The sum of squared distances never increases
    between iterations, and each returned centroid is within ``tolerance`` of its cluster's mean.
    """
    weighted_means = ", ".join(
        f"sum({name} * weight) / sum(weight)" for name in columns
    )
    agg_exprs = (
        F.expr(f"array({weighted_means}) AS mean"),
        F.expr(f"max(struct(error, {', '.join(columns)})) AS worst"),
        F.expr(
            " OR ".join(f"min({name}) < max({name})" for name in columns) + " AS mixed"
        ),
    )
    centroids = initial_centroids
    while True:
        assigned = df.withColumns(nearest_centre(columns, centroids))
        clusters = sorted(assigned.groupBy("segment").agg(*agg_exprs).collect())
        farthest_points = sorted(
            (row.worst for row in clusters if row.mixed), reverse=True
        )
        new_centroids = np.array(
            [row.mean for row in clusters] + [row[1:] for row in farthest_points]
        )[:k]
        if (
            len(clusters) == len(new_centroids) == len(centroids)
            and np.abs(new_centroids - centroids).max() <= tolerance
        ):
            return centroids
        centroids = new_centroids
