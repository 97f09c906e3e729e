"""Brute-force reference implementations of the spatial algorithms. A shape is a list of lists of rings."""

from __future__ import annotations

import math
import random
from collections.abc import Hashable, Iterable
from fractions import Fraction
from itertools import combinations, pairwise

import numpy as np

# Scanline spacing in metres, and the length allotted to each scanline when flattened onto a single axis.
_SPACING, _LINE_LENGTH = 0.25, 2e6


def box(
    west: float, south: float, east: float, north: float
) -> list[tuple[float, float]]:
    """Return a rectangle as a closed, anticlockwise ring."""
    return [(west, south), (east, south), (east, north), (west, north), (west, south)]


def random_shape(rng: random.Random, extent: int, size: int, step: int = 1) -> list:
    """Generate one or two polygons on a grid. Rings may be unclosed, self-intersecting or outside the shell."""

    def random_ring(x: int, y: int) -> list[tuple[int, int]]:
        vertex_indices = range(rng.randint(3, 7))
        return [
            ((x + rng.randint(0, size)) * step, (y + rng.randint(0, size)) * step)
            for _ in vertex_indices
        ]

    origins = [
        (rng.randint(-extent, extent), rng.randint(-extent, extent))
        for _ in range(rng.choice((1, 1, 2)))
    ]
    return [
        [random_ring(*origin) for _ in range(rng.choice((1, 1, 2)))]
        for origin in origins
    ]


def edges(shape: list) -> list[tuple]:
    return [
        pair
        for polygon in shape
        for ring in polygon
        for pair in pairwise([*ring, *ring[:1]])
    ]


def _cross_product(a: tuple, b: tuple, p: tuple) -> float:
    return (b[0] - a[0]) * (p[1] - a[1]) - (b[1] - a[1]) * (p[0] - a[0])


def _is_on_edge(p: tuple, a: tuple, b: tuple) -> bool:
    return _cross_product(a, b, p) == 0 and all(
        min(a[i], b[i]) <= p[i] <= max(a[i], b[i]) for i in (0, 1)
    )


def inside(point: tuple, shape: list) -> bool:
    def is_in_polygon(polygon_edges: list[tuple]) -> bool:
        ray_crossings = [
            (_cross_product(a, b, point) > 0) == (b[1] > a[1])
            for a, b in polygon_edges
            if (a[1] > point[1]) != (b[1] > point[1])
        ]
        return sum(ray_crossings) % 2 == 1 and not any(
            _is_on_edge(point, a, b) for a, b in polygon_edges
        )

    return any(is_in_polygon(edges([polygon])) for polygon in shape)


def edge_distance(point: tuple, shape: list) -> float:
    def distance_to_segment(a: tuple, b: tuple) -> float:
        start = complex(*a)
        direction = complex(*b) - complex(*a)
        t = (
            min(max(((complex(*point) - start) / direction).real, 0), 1)
            if direction
            else 0
        )
        return abs(complex(*point) - start - t * direction)

    return min((distance_to_segment(*edge) for edge in edges(shape)), default=math.inf)


def distance(point: tuple, shape: list) -> float:
    return 0.0 if inside(point, shape) else edge_distance(point, shape)


def edges_cross(first: tuple, second: tuple) -> bool:
    """Return whether two edges cross at a point interior to both."""
    (a, b), (c, d) = first, second
    return (
        _cross_product(a, b, c) * _cross_product(a, b, d) < 0
        and _cross_product(c, d, a) * _cross_product(c, d, b) < 0
    )


def shapes_intersect(first: list, second: list) -> bool:
    edge_pairs = ((u, v) for u in edges(first) for v in edges(second))
    return (
        any(
            edges_cross(u, v) or _is_on_edge(u[0], *v) or _is_on_edge(v[0], *u)
            for u, v in edge_pairs
        )
        or any(inside(a, second) for a, _ in edges(first))
        or any(inside(a, first) for a, _ in edges(second))
    )


def components(nodes: Iterable[Hashable], links: Iterable[tuple]) -> set[frozenset]:
    component_by_node = {node: frozenset([node]) for node in nodes}
    for a, b in links:
        if component_by_node[a] is not component_by_node[b]:
            component_by_node |= dict.fromkeys(
                merged := component_by_node[a] | component_by_node[b], merged
            )
    return set(component_by_node.values())


def partition(labels: Iterable[tuple]) -> set[frozenset]:
    """Group (member, label) pairs by label and return the sets of members."""
    groups = {}
    for member, label in labels:
        groups.setdefault(label, set()).add(member)
    return set(map(frozenset, groups.values()))


def greedy_modularity(links: list[tuple]) -> float:
    """Return the modularity reached by repeatedly merging the two communities with the highest gain."""
    node_index = {
        node: n
        for n, node in enumerate(sorted({node for link in links for node in link[:2]}))
    }
    adjacency = np.zeros((len(node_index), len(node_index)))
    for a, b, weight in links:
        adjacency[node_index[a], node_index[b]] += weight
    adjacency = (adjacency + adjacency.T) / adjacency.sum() / 2
    gain = adjacency - np.outer(adjacency.sum(axis=0), adjacency.sum(axis=0))
    modularity = gain.trace()
    np.fill_diagonal(gain, -np.inf)
    upper_bounds = gain.max(axis=1)
    while upper_bounds[a := upper_bounds.argmax()] > 0:
        if gain[a, b := gain[a].argmax()] == upper_bounds[a]:
            modularity += 2 * gain[a, b]
            gain[a] = gain[:, a] = gain[a] + gain[b]
            gain[b] = gain[:, b] = -np.inf
            upper_bounds = np.maximum(upper_bounds, gain[a])
        upper_bounds[a] = gain[a].max()
    return modularity


def exact_intersection_area(*layers: list) -> float:
    """Return the exact area covered by at least one shape of every layer. Coordinates must be integers."""
    all_edges = [edge for layer in layers for shape in layer for edge in edges(shape)]
    y_breaks = {Fraction(a[1]) for a, _ in all_edges}
    for (a, b), (c, d) in filter(
        lambda pair: edges_cross(*pair), combinations(all_edges, 2)
    ):
        y_breaks.add(
            a[1]
            + (b[1] - a[1])
            * Fraction(
                _cross_product(c, d, a),
                _cross_product(c, d, a) - _cross_product(c, d, b),
            )
        )
    area = 0
    for low, high in pairwise(sorted(y_breaks)):
        y = (low + high) / 2
        xs = {
            a[0] + (b[0] - a[0]) * (y - a[1]) / (b[1] - a[1])
            for a, b in all_edges
            if (a[1] > y) != (b[1] > y)
        }
        for west, east in pairwise(sorted(xs)):
            midpoint = float(west + east) / 2, float(y)
            if all(any(inside(midpoint, shape) for shape in layer) for layer in layers):
                area += (east - west) * (high - low)
    return float(area)


def scanline_intervals(shapes: list) -> np.ndarray:
    """Return the start and end of each horizontal scanline interval inside one of the polygons."""
    intervals = []
    for polygon in (polygon for shape in shapes for polygon in shape):
        crossings = []
        for (x1, y1), (x2, y2) in edges([polygon]):
            scanlines = np.arange(
                *sorted(math.ceil(y / _SPACING - 0.5) for y in (y1, y2))
            )
            crossings.append(
                scanlines * _LINE_LENGTH
                + x1
                + ((scanlines + 0.5) * _SPACING - y1) * (x2 - x1) / (y2 - y1)
            )
        intervals.append(np.sort(np.concatenate(crossings)).reshape(-1, 2))
    return np.concatenate(intervals)


def approximate_intersection_area(*layers: np.ndarray) -> float:
    """Estimate the intersection area of the layers, each given as its :func:`scanline_intervals`."""
    breakpoints = np.sort(np.concatenate(layers), axis=None)
    cumulative_counts = [
        [
            np.searchsorted(np.sort(endpoints), breakpoints[:-1], "right")
            for endpoints in layer.T
        ]
        for layer in layers
    ]
    return (
        _SPACING
        * np.diff(breakpoints)[
            np.all([starts > ends for starts, ends in cumulative_counts], axis=0)
        ].sum()
    )


def dbscan(
    points: dict[str, tuple], radius: float, min_points: int
) -> dict[str, tuple]:
    """Return each point's type (core, border or noise), cluster ID and cluster size."""
    neighbours = {
        a: {b for b in points if math.dist(points[a], points[b]) <= radius}
        for a in points
    }
    cores = {point_id for point_id in points if len(neighbours[point_id]) >= min_points}
    core_components = components(
        cores, ((a, b) for a in cores for b in neighbours[a] & cores)
    )
    cluster_by_core = {
        core: min(component) for component in core_components for core in component
    }
    cluster_by_point = {
        a: min((cluster_by_core[b] for b in neighbours[a] & cores), default=None)
        for a in points
    }
    cluster_sizes = {
        cluster_id: list(cluster_by_point.values()).count(cluster_id)
        for cluster_id in cluster_by_core.values()
    }
    point_types = {
        a: "core" if a in cores else "border" if cluster_by_point[a] else "noise"
        for a in points
    }
    return {
        a: (point_types[a], cluster_by_point[a], cluster_sizes.get(cluster_by_point[a]))
        for a in points
    }
