"""Connected components of the edges within a single task."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

_EDGES_PER_STEP = 1 << 16


def find_component_roots(
    src: np.ndarray, dst: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct nodes and, for each, the smallest node in its connected component."""
    nodes, endpoints = np.unique(np.concatenate([src, dst]), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    parent = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(parent, grandparent := parent[parent]):
            parent = grandparent
        endpoints = parent[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    return nodes, nodes[parent]


def _build_star_edges(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
    edges = pa.Table.from_batches(batches)
    nodes, roots = find_component_roots(edges["a"].to_numpy(), edges["b"].to_numpy())
    return pa.record_batch({"a": nodes, "b": roots})


def contract_to_stars(
    batches: Iterator[pa.RecordBatch], flush_threshold: int
) -> Iterator[pa.RecordBatch]:
    """Contract edges to one from each node to its root, flushing once input edges exceed ``flush_threshold``.

    Contraction is incremental, so memory scales with the number of nodes between flushes, not edges.
    """
    buffer, edge_count, uncontracted_count = [], 0, 0
    for batch in batches:
        buffer.append(batch)
        edge_count = edge_count + len(batch)
        uncontracted_count = uncontracted_count + len(batch)
        if edge_count > flush_threshold:
            yield _build_star_edges(buffer)
            buffer, edge_count, uncontracted_count = [], 0, 0
        elif uncontracted_count > max(_EDGES_PER_STEP, len(buffer[0])):
            buffer = [_build_star_edges(buffer)]
            uncontracted_count = 0
    if edge_count:
        yield _build_star_edges(buffer)
