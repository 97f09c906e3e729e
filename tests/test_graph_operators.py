from __future__ import annotations

import random
from collections import Counter
from itertools import pairwise
from pathlib import Path

import numpy as np
import pytest

from highground.operators.communities import detect_communities
from highground.operators.components import connected_components
from highground.operators.networks import page_rank
from highground.runtime import scratch_path, scratch_scope
from tests import brute

EDGE_SCHEMA = "source string, target string, weight double"


def modularity(edges: list[tuple], labels: dict) -> float:
    total = sum(weight for *_, weight in edges)
    strengths = Counter()
    for a, b, weight in edges:
        strengths[labels[a]] += weight / total / 2
        strengths[labels[b]] += weight / total / 2
    return sum(w for a, b, w in edges if labels[a] == labels[b]) / total - sum(
        s**2 for s in strengths.values()
    )


def assert_valid_communities(edges: list[tuple], rows: list[tuple]) -> None:
    """Assert that (node, community, modularity) rows form connected communities with correct, near-greedy modularity."""
    labels = {node: community for node, community, _ in rows}
    assert sorted(node for node, *_ in rows) == sorted(
        {node for edge in edges for node in edge[:2]}
    )
    internal_edges = ((a, b) for a, b, _ in edges if labels[a] == labels[b])
    assert brute.partition(labels.items()) == brute.components(labels, internal_edges)
    assert [reported for *_, reported in rows] == pytest.approx(
        [modularity(edges, labels)] * len(rows)
    )
    assert rows[0][2] >= brute.greedy_modularity(edges) - 0.02


@pytest.mark.parametrize("edges_per_task", [20, 1_000_000])
def test_connected_components_handles_chains_hubs_and_self_loops(frame, edges_per_task):
    rng = random.Random(12)
    edges = list(pairwise(range(200))) + [(1000, leaf) for leaf in range(1001, 1150)]
    edges += [(rng.randrange(-300, 0), rng.randrange(-300, 0)) for _ in range(120)] + [
        (2**62, 2**62),
        (0, 1),
    ]
    labels = connected_components(
        frame(edges, "a bigint, b bigint"), edges_per_task
    ).collect()
    expected = brute.components({node for edge in edges for node in edge}, edges)
    assert brute.partition(labels) == expected
    assert all(
        any({node, label} <= component for component in expected)
        for node, label in labels
    )


@pytest.mark.parametrize("matrix_nodes", [0, 1_000])
def test_page_rank_converges_to_stationary_distribution(spark, frame, matrix_nodes):
    edges = [
        ("a", "b", 1),
        ("a", "b", 2),
        ("a", "c", 1),
        ("b", "c", 5),
        ("b", "a", 1),
        ("d", "a", 9),
    ]
    transition_matrix = np.array(
        [[0, 3 / 4, 1 / 4, 0], [1 / 6, 0, 5 / 6, 0], [1 / 4] * 4, [1, 0, 0, 0]]
    )
    expected = np.linalg.matrix_power(0.15 / 4 + 0.85 * transition_matrix, 500)[0]
    with scratch_scope(spark):
        ranks_df = page_rank(
            frame(edges, EDGE_SCHEMA),
            tolerance=1e-5,
            matrix_nodes=matrix_nodes,
            edges_per_lane=1,
        )
        assert [rank for _, rank in sorted(ranks_df.collect())] == pytest.approx(
            expected, abs=1e-6
        )
        assert len(list(Path(scratch_path(spark, "probe")).parent.iterdir())) <= 1


def test_community_detection_matches_greedy_modularity_on_large_noisy_graph(frame):
    rng, edges = random.Random(13), [("x", "y", 0.01)]
    for node in list(range(3_000)) * 10:
        neighbour = (
            node // 300 * 300 + rng.randrange(300)
            if rng.random() < 0.55
            else rng.randrange(3_000)
        )
        if neighbour != node:
            edges.append((f"n{node}", f"n{neighbour}", rng.lognormvariate(0, 1)))
    assert_valid_communities(
        edges, detect_communities(frame(edges, EDGE_SCHEMA)).collect()
    )


def test_community_detection_does_not_oscillate_on_two_nodes(frame):
    assert_valid_communities(
        [("a", "b", 1)],
        detect_communities(frame([("a", "b", 1)], EDGE_SCHEMA)).collect(),
    )
    assert detect_communities(frame([], EDGE_SCHEMA)).collect() == []
