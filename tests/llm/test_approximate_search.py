from __future__ import annotations

import math

import numpy as np
import pytest

from highground.llm import adaptive_scan, queries
from highground.llm.adaptive_scan import DimensionScan
from highground.llm.approximate_search import (
    build_index,
    exact_neighbours,
    nearest_neighbours,
    recall,
)
from tests.llm.corpus import read_sample_rows, add_conflicting_columns

VECTOR_SCHEMA = "vec_id bigint, vector array<double>"


def find_exact_neighbours(
    ids: np.ndarray, vectors: np.ndarray, step: int, k: int
) -> dict[tuple, float]:
    """Return the cosine similarity of each ID divisible by ``step`` to its ``k`` nearest neighbours."""
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    similarities = {}
    for query in np.flatnonzero(ids % step == 0):
        cosines = (unit_vectors * unit_vectors[query]).sum(axis=1)
        order = np.lexsort((ids, -cosines))
        similarities |= {
            (ids[query], ids[neighbour]): cosines[neighbour]
            for neighbour in order[order != query][:k]
        }
    return similarities


def make_clustered_vectors(count: int, width: int) -> np.ndarray:
    rng = np.random.default_rng(2)
    return rng.normal(size=(25, width))[
        rng.integers(25, size=count)
    ] + 0.4 * rng.normal(size=(count, width))


def test_query_has_high_recall_and_exact_scores(spark, tables):
    rows = read_sample_rows(tables, "embeddings")
    ids, vectors = (
        np.array([row[name] for row in rows]) for name in ("vec_id", "embedding")
    )
    ground_truth, cosines = (
        find_exact_neighbours(ids, vectors, 50, k) for k in (5, len(rows))
    )
    results = sorted(queries.nearest_embeddings(spark, tables).collect())

    assert [row.rank for row in results] == [1, 2, 3, 4, 5] * (len(ground_truth) // 5)
    assert results == sorted(
        results, key=lambda row: (row.query_id, -row.score, row.vec_id)
    )
    assert [row.score for row in results] == pytest.approx(
        [cosines[row[0], row[2]] for row in results], abs=1e-14
    )
    assert (
        np.mean([(row.query_id, row.vec_id) in ground_truth for row in results]) >= 0.9
    )


@pytest.mark.usefixtures("no_broadcast")
def test_skewed_inverted_list_is_split_across_tasks(frame):
    vectors = make_clustered_vectors(3_000, 48)
    vectors[::3] = vectors[0]
    vectors_df = frame(enumerate(vectors.tolist()), VECTOR_SCHEMA)
    index = build_index(vectors_df, bytes_per_task=64 * 8 * 48)
    num_probes = index.probes_for(0.98, 5)
    assert index.sizes.sum() == len(vectors)
    assert index.sizes.max() > 15 * index.rows_per_task
    assert num_probes < len(index.sizes) / 4

    query_df = vectors_df.filter("vec_id % 10 = 0")
    result_df = index.search(query_df, 5, num_probes)
    ground_truth = find_exact_neighbours(np.arange(len(vectors)), vectors, 10, 5)
    hits = [(row.query_id, row.vec_id) for row in sorted(result_df.collect())]
    measured_recall = np.mean([hit in ground_truth for hit in hits])
    assert hits[:5] == [(0, 3), (0, 6), (0, 9), (0, 12), (0, 15)]
    assert len(set(hits)) == len(ground_truth)
    assert measured_recall >= 0.95
    assert recall(
        result_df, exact_neighbours(query_df, vectors_df, 5)
    ) == pytest.approx(measured_recall, abs=0.01)


def test_scan_prunes_distant_candidates_early_and_keeps_nearest():
    class ReadCountingBlock(np.ndarray):
        rows_read = 0

        def take(self, rows, axis):
            ReadCountingBlock.rows_read += len(rows)
            return np.asarray(self).take(rows, axis)

    rotated = adaptive_scan.unit(
        make_clustered_vectors(2_000, 128)
    ) @ adaptive_scan.random_rotation(128, np.random.default_rng(3))
    query_vectors = rotated[:100]
    candidates = rotated[100:]
    scan = DimensionScan()
    distances = 2 - 2 * query_vectors @ candidates.T
    bounds = np.sort(distances, axis=1)[:, 4]
    first_block, *remaining_blocks = scan.column_blocks(candidates)
    survivors = scan.survivors(
        scan.column_blocks(query_vectors),
        [first_block, *(b.view(ReadCountingBlock) for b in remaining_blocks)],
        bounds,
        5,
    )

    assert ReadCountingBlock.rows_read < 0.05 * len(remaining_blocks) * distances.size
    assert (distances <= bounds[:, None])[survivors].sum() >= 0.99 * 5 * len(
        query_vectors
    )


def test_handles_edge_case_rows(frame):
    invalid_rows = [
        (1, None),
        (2, [None, 1]),
        (3, [math.nan, 1]),
        (4, [math.inf, 1]),
        (5, [0, 0]),
        (6, []),
        (None, [1]),
    ]
    valid_rows = [
        (0, [3, 4]),
        (7, [6e200, 8e200]),
        (8, [1e-200]),
        (9, [-3, -4]),
        (9, [-3, -4]),
        (10, [2, 0]),
    ]
    vectors_df = add_conflicting_columns(
        frame(invalid_rows + valid_rows, VECTOR_SCHEMA)
    )
    assert sorted(
        nearest_neighbours(vectors_df.filter("vec_id < 7"), vectors_df, 5).collect()
    ) == [
        (0, 1, 7, pytest.approx(1)),
        (0, 2, 8, pytest.approx(0.6)),
        (0, 3, 10, pytest.approx(0.6)),
        (0, 4, 9, pytest.approx(-1)),
    ]


def test_returns_empty_without_queries_or_candidates(frame):
    empty_df = frame([], VECTOR_SCHEMA)
    single_row_df = frame([(1, [1])], VECTOR_SCHEMA)
    for inputs in (
        (empty_df, single_row_df),
        (single_row_df, empty_df),
        (single_row_df, single_row_df),
    ):
        assert nearest_neighbours(*inputs, 5).collect() == []
