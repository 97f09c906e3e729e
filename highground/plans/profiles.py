"""K-means clustering and principal component analysis of the four postcode score factors."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from highground.config import SCORE_BANDS
from highground.functions.labels import band, sql_list
from highground.operators.fitting import k_means, nearest_centre, principal_components
from highground.plans.scores import FACTORS
from highground.runtime import run_concurrently, create_local_table, materialise

_FACTOR_NAMES = [factor.removesuffix("_score") for factor in FACTORS]


def segments(scored: DataFrame, k: int = len(SCORE_BANDS.labels)) -> DataFrame:
    """Cluster postcodes with k-means and return each postcode's segment and centroid.

    Centroids are initialised from the score band means, so the fit is at least as good as the bands'.
    """
    weighted_points, band_means = run_concurrently(
        scored.sparkSession,
        lambda: materialise(scored.groupBy(*FACTORS).agg(F.expr("count(*) AS weight"))),
        scored.groupBy(band("climate_score", SCORE_BANDS)).avg(*FACTORS).collect,
    )
    centroids = np.zeros((1, len(FACTORS)))
    if band_means:
        centroids = k_means(
            weighted_points,
            FACTORS,
            k,
            np.array([row[1:] for row in sorted(band_means)[:k]]),
        )
    segment = nearest_centre(FACTORS, centroids)["segment"]
    return scored.withColumn("segment_no", segment).selectExpr(
        "postcode",
        "climate_score",
        "segment_no",
        *(
            f"element_at(array({sql_list(values)}), segment_no) AS centre_{name}"
            for name, values in zip(_FACTOR_NAMES, centroids.T, strict=True)
        ),
    )


def compute_factor_components(scored: DataFrame) -> DataFrame:
    """Compute the principal components of the factors and their explained variance ratios."""
    components = principal_components(scored, FACTORS)
    total_variance = sum(variance for variance, _ in components)
    loadings_schema = ", ".join(f"{name}_loading double" for name in _FACTOR_NAMES)
    return create_local_table(
        scored.sparkSession,
        [
            (
                component_no,
                variance,
                variance / total_variance if total_variance else None,
                *loadings,
            )
            for component_no, (variance, loadings) in enumerate(components, 1)
        ],
        f"component_no int, eigenvalue double, variance_share double, {loadings_schema}",
    )
