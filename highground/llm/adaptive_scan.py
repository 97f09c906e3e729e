"""Nearest-neighbour scan with adaptive dimension sampling (ADSampling; Gao and Long, 2023).

After a random rotation, the first ``d`` of ``D`` dimensions account for about ``d / D`` of any squared
distance. A candidate whose partial distance is too large for it to beat the query's k-th best match is
pruned without reading its remaining dimensions.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

# Allows for float32 rounding error in squared distances between unit vectors.
_ROUNDING_TOLERANCE = 1e-5


def _rescale_vectors(vectors: np.ndarray) -> np.ndarray:
    """Scale each vector losslessly by a power of two to avoid overflow and underflow when squaring."""
    _, exponents = np.frexp(np.abs(vectors).max(axis=1, keepdims=True, initial=0))
    return np.ldexp(vectors.astype(np.float64), -exponents)


def unit(vectors: np.ndarray) -> np.ndarray:
    vectors = _rescale_vectors(vectors)
    return vectors / np.maximum(
        np.linalg.norm(vectors, axis=1, keepdims=True), np.finfo(float).tiny
    )


def cosine_similarities(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute row-wise cosine similarity in double precision. Identical pairs give identical results."""
    left = _rescale_vectors(left)
    right = _rescale_vectors(right)
    return (left * right).sum(axis=1) / (
        np.linalg.norm(left, axis=1) * np.linalg.norm(right, axis=1)
    )


def random_rotation(width: int, rng: np.random.Generator) -> np.ndarray:
    rotation, upper_triangular = np.linalg.qr(rng.standard_normal((width, width)))
    return rotation * np.sign(np.diag(upper_triangular))


def nearest_centres(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    batches = np.array_split(vectors, 1 + len(vectors) * len(centroids) // (4 << 20))
    return np.concatenate([(batch @ centroids.T).argmax(axis=1) for batch in batches])


def spherical_kmeans(
    sample: np.ndarray,
    num_clusters: int,
    rng: np.random.Generator,
    num_iterations: int = 10,
) -> np.ndarray:
    """Deduplicate a sample of unit vectors and fit at most ``num_clusters`` unit-length centroids to it."""
    sample = np.unique(sample, axis=0)
    centroids = rng.permutation(sample)[:num_clusters]
    for _ in range(num_iterations):
        sums = centroids * 1e-3
        np.add.at(sums, nearest_centres(sample, centroids), sample)
        centroids = unit(sums).astype(np.float32)
    return centroids


@dataclass(frozen=True)
class DimensionScan:
    """Prunes candidates after every ``block_width`` dimensions. A larger ``margin`` prunes more conservatively.

    At the default margin, each pruning test wrongly discards about one in a thousand of the candidates
    at exactly the k-th best distance, and far fewer of the nearer ones.
    """

    block_width: int = 16
    margin: float = 2.1

    def column_blocks(self, rotated: np.ndarray) -> list[np.ndarray]:
        starts = range(0, rotated.shape[1], self.block_width)
        return [
            np.ascontiguousarray(rotated[:, start : start + self.block_width])
            for start in starts
        ]

    def _plausible_shares(self, block_widths: list[int]) -> np.ndarray:
        """Return, per block, the maximum fraction of a squared distance allowed in the dimensions read so far."""
        dims_read = np.cumsum(block_widths)
        fraction = dims_read / dims_read[-1]
        return np.minimum(
            fraction * (1 + self.margin * np.sqrt((1 - fraction) / dims_read)) ** 2, 1
        )

    def survivors(
        self,
        queries: list[np.ndarray],
        candidates: list[np.ndarray],
        bounds: np.ndarray,
        k: int,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the (query, candidate) indices that may be in a query's top ``k`` and within its squared distance bound.

        Both ``queries`` and ``candidates`` must be :meth:`column_blocks` of rotated unit vectors.
        """
        max_fractions = self._plausible_shares([block.shape[1] for block in queries])
        query_prefixes = queries[0]
        candidate_prefixes = candidates[0]
        distance_matrix = (
            (query_prefixes**2).sum(axis=1)[:, None]
            + (candidate_prefixes**2).sum(axis=1)
            - 2 * query_prefixes @ candidate_prefixes.T
        )
        rows, columns = np.nonzero(
            distance_matrix <= bounds[:, None] * max_fractions[0] + _ROUNDING_TOLERANCE
        )
        distances = distance_matrix[rows, columns]
        for query_block, candidate_block, max_fraction in zip(
            queries[1:], candidates[1:], max_fractions[1:], strict=True
        ):
            diffs = query_block.take(rows, axis=0) - candidate_block.take(
                columns, axis=0
            )
            distances += np.einsum("ij,ij->i", diffs, diffs)
            within_bound = (
                distances <= bounds[rows] * max_fraction + _ROUNDING_TOLERANCE
            )
            rows = rows[within_bound]
            columns = columns[within_bound]
            distances = distances[within_bound]
        if len(candidate_prefixes) <= k:
            return rows, columns
        distance_matrix[:] = np.inf
        distance_matrix[rows, columns] = distances
        in_top_k = (
            distances
            <= np.partition(distance_matrix, k - 1, axis=1)[rows, k - 1]
            + _ROUNDING_TOLERANCE
        )
        return rows[in_top_k], columns[in_top_k]
