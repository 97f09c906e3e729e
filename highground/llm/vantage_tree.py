"""A vantage-point tree over 64-bit fingerprints under the Hamming distance (Yianilos, 1993)."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count

import numpy as np

_VANTAGE_TRIALS, _TRIAL_POINTS = 8, 128


@dataclass(frozen=True)
class SplitNode:
    """An internal node. Fingerprints within ``radius`` bits of ``vantage`` go ``inside``, the rest ``outside``."""

    vantage: np.uint64
    radius: int
    inside: Tree
    outside: Tree


# A leaf is represented by its integer id. Ids are assigned depth-first, inside branch first.
Tree = SplitNode | int


def _select_vantage_point(points: np.ndarray) -> np.uint64:
    """Pick the sampled candidate with the highest distance variance, to minimise points near the boundary."""
    candidates, sample = (
        points[:: 1 + len(points) // size] for size in (_VANTAGE_TRIALS, _TRIAL_POINTS)
    )
    return candidates[
        np.bitwise_count(candidates[:, None] ^ sample).var(axis=1).argmax()
    ]


def build_tree(points: np.ndarray, leaf_size: int) -> Tree:
    """Recursively split distinct fingerprints near the median distance into leaves of at most ``leaf_size``."""
    leaf_ids = count()

    def build_subtree(subset: np.ndarray) -> Tree:
        if len(subset) <= leaf_size:
            return next(leaf_ids)
        vantage = _select_vantage_point(subset)
        distances = np.bitwise_count(subset ^ vantage)
        cumulative_counts = np.bincount(distances).cumsum()[:-1]
        radius = int(np.abs(2 * cumulative_counts - len(subset)).argmin())
        return SplitNode(
            vantage,
            radius,
            build_subtree(subset[distances <= radius]),
            build_subtree(subset[distances > radius]),
        )

    return build_subtree(points)


def leaf_count(tree: Tree) -> int:
    return leaf_count(tree.outside) if isinstance(tree, SplitNode) else tree + 1


def route_to_leaves(
    tree: Tree, points: np.ndarray, max_distance: int
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each leaf id with the indices of points that may have a neighbour there within ``max_distance``.

    By the triangle inequality, the distances from a point and its neighbour to a vantage point differ by
    at most ``max_distance``, so branches outside that range are pruned. With ``max_distance`` 0, each
    point is routed only to its own leaf.
    """
    stack = [(tree, np.arange(len(points)))]
    while stack:
        node, indices = stack.pop()
        if not len(indices):
            continue
        if isinstance(node, SplitNode):
            distances = np.bitwise_count(points[indices] ^ node.vantage)
            stack.append(
                (node.outside, indices[distances > node.radius - max_distance])
            )
            stack.append(
                (node.inside, indices[distances <= node.radius + max_distance])
            )
        else:
            yield node, indices


class HammingSearcher:
    """An index over distinct ``points`` for Hamming-distance range queries."""

    def __init__(self, points: np.ndarray, leaf_size: int = 128):
        self.points = points
        self.tree = build_tree(points, leaf_size)
        self.leaves = dict(route_to_leaves(self.tree, points, 0))

    def pairs(
        self, queries: np.ndarray, max_distance: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the query and point indices of all pairs within ``max_distance`` bits, in bounded chunks."""
        for leaf, query_indices in (
            route_to_leaves(self.tree, queries, max_distance) if self.leaves else ()
        ):
            point_indices = self.leaves[leaf]
            for chunk in np.array_split(query_indices, 1 + len(query_indices) // 2048):
                rows, columns = np.nonzero(
                    np.bitwise_count(queries[chunk, None] ^ self.points[point_indices])
                    <= max_distance
                )
                yield chunk[rows], point_indices[columns]
