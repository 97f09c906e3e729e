from __future__ import annotations

import random
import re
import string
from itertools import combinations

import numpy as np
import pytest
import xxhash

from highground.llm import queries, simhash, vantage_tree
from tests.llm import corpus
from tests.llm.corpus import (
    document,
    make_edge_case_documents,
    generate_text,
    read_sample_rows,
)

ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def reference_simhash(text: str) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", text.translate(ASCII_LOWERCASE_TABLE))
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [
        f"{xxhash.xxh64(shingle.encode(), seed=42).intdigest():064b}"
        for shingle in shingles
    ]
    return int(
        "0"
        + "".join(
            "01"[2 * bits.count("1") > len(hashes)]
            for bits in zip(*hashes, strict=True)
        ),
        2,
    )


def reference_component_labels(
    ids: list[int], fingerprints: list[int], max_distance: int
) -> list[int]:
    points = np.array(fingerprints, np.uint64)
    labels = np.array(ids)
    adjacency = np.bitwise_count(points[:, None] ^ points) <= max_distance
    while (
        (min_labels := np.where(adjacency, labels, max(ids)).min(axis=1)) < labels
    ).any():
        labels = min_labels
    return labels.tolist()


def make_fingerprint_chains(rng: random.Random, count: int) -> list[int]:
    """Generate fingerprints, most of which are within Hamming distance 3 of the previous one."""
    fingerprints = [0]
    while len(fingerprints) < count:
        flip_mask = sum(1 << bit for bit in rng.sample(range(64), rng.randint(0, 3)))
        fingerprints.append(
            fingerprints[-1] ^ flip_mask if rng.random() < 0.8 else rng.getrandbits(64)
        )
    return fingerprints


def test_fingerprint_matches_reference_implementation():
    for text in (
        "",
        " \x0b\r",
        "One",
        "two WORDS",
        "a b c d",
        "É\xa0é \x1c İ \x85 x",
        "a b " * 70_000 + generate_text(1, 9),
    ):
        assert simhash.fingerprint(text.encode(), 3) % 2**64 == reference_simhash(text)


@pytest.mark.parametrize("reach", [0, 2, 5])
def test_vp_tree_search_matches_brute_force(reach):
    points = np.unique(
        np.array(make_fingerprint_chains(random.Random(reach), 2_000), np.uint64)
    )
    actual = np.hstack(
        [
            np.array(pairs)
            for pairs in vantage_tree.HammingSearcher(points, 8).pairs(
                points[::2], reach
            )
        ]
    )
    expected = np.argwhere(np.bitwise_count(points[::2, None] ^ points) <= reach)
    assert sorted(actual.T.tolist()) == expected.tolist()


def test_vp_tree_prunes_most_branches():
    points = np.random.default_rng(9).integers(2**64, size=20_000, dtype=np.uint64)
    queries_per_leaf = [
        len(leaf_queries)
        for _, leaf_queries in vantage_tree.route_to_leaves(
            vantage_tree.build_tree(points, 16), points, 2
        )
    ]
    assert sum(queries_per_leaf) < 0.03 * len(queries_per_leaf) * len(points)


@pytest.mark.usefixtures("no_broadcast")
@pytest.mark.parametrize("max_distance", [2, 3])
def test_clustering_preserves_connectivity_across_shards_and_dense_clusters(
    frame, max_distance
):
    rng = random.Random(10)
    centre = rng.getrandbits(64)
    near_duplicates = [centre ^ 1 << a ^ 1 << b for a, b in combinations(range(40), 2)]
    fingerprints = (
        make_fingerprint_chains(rng, 1_200) + near_duplicates + [2**64 - 1] * 1_000
    )
    ids = rng.sample(range(-(10**12), 10**12), len(fingerprints))
    rows = zip(
        ids, np.array(fingerprints, np.uint64).view(np.int64).tolist(), strict=True
    )
    clusters_df = simhash.cluster_fingerprints(
        frame(rows, "doc_id bigint, fingerprint bigint"), max_distance, 40
    )
    expected = zip(
        ids, reference_component_labels(ids, fingerprints, max_distance), strict=True
    )
    assert sorted(clusters_df.select("doc_id", "component_id").collect()) == sorted(
        expected
    )


def test_handles_edge_case_rows(cluttered):
    uppercase_doc = document(
        1, generate_text(corpus.LONG_TEXT, 200_000).upper() + " and a little more"
    )
    docs = cluttered([*make_edge_case_documents(), uppercase_doc])
    assert sorted(
        simhash.find_near_duplicates(docs).select("doc_id", "component_id").collect()
    ) == [
        (1, 1),
        *(
            (doc_id, corpus.NULL_TEXT)
            for doc_id in (corpus.NULL_TEXT, corpus.EMPTY_TEXT, corpus.BLANK_TEXT)
        ),
        (corpus.LONG_TEXT, 1),
        *(
            (doc_id, doc_id)
            for doc_id in (corpus.UNLABELLED, corpus.REPEATED, corpus.REPEATED)
        ),
    ]
    deduplicated_df = simhash.drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    ids = [
        row.doc_id
        for row in deduplicated_df.select("doc_id").orderBy("doc_id").collect()
    ]
    assert ids == [None, None, 1, corpus.NULL_TEXT, corpus.UNLABELLED, corpus.REPEATED]


def test_deduplication_handles_empty_input(documents):
    assert simhash.drop_near_duplicates(documents([])).collect() == []


def test_query_matches_brute_force(spark, tables):
    rows = read_sample_rows(tables, "documents")
    ids = [row["doc_id"] for row in rows]
    fingerprints = [reference_simhash(row["text"]) for row in rows]
    component_ids = reference_component_labels(ids, fingerprints, 2)
    assert len(set(component_ids)) < len(ids)
    expected = zip(ids, map("{:016x}".format, fingerprints), component_ids, strict=True)
    assert sorted(queries.near_duplicate_groups(spark, tables).collect()) == sorted(
        expected
    )
