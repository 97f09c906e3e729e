from __future__ import annotations

import math

import duckdb
import numpy as np
import pytest

from highground.llm import queries
from highground.llm.exact_search import top_k
from highground.llm.vectors import quantise_vectors
from tests.compare import assert_same_rows
from tests.llm.corpus import add_conflicting_columns

INTEGERS, DOUBLES = (
    f"vec_id bigint, vector array<{element_type}>"
    for element_type in ("bigint", "double")
)


def brute_force_knn(vectors: np.ndarray, query_ids: range, k: int) -> list[tuple]:
    results = []
    for query_id in query_ids:
        scores = vectors @ vectors[query_id]
        order = np.argsort(-scores, kind="stable")
        results += [
            (query_id, rank, neighbour_id, scores[neighbour_id])
            for rank, neighbour_id in enumerate(order[order != query_id][:k], 1)
        ]
    return results


@pytest.mark.parametrize(
    ("count", "step", "settings"),
    [(20_000, 64, {}), (300, 3, {"bytes_per_side": 2_400, "fan_in": 2})],
    ids=["many tiles", "many blocks and merge levels"],
)
def test_matches_brute_force_with_ties_and_duplicates(frame, count, step, settings):
    vectors = np.random.default_rng(1).integers(-6, 7, (count, 4))
    vectors[::3] = vectors[0]
    vectors_df = frame(enumerate(vectors.tolist()), INTEGERS)
    result_df = top_k(
        vectors_df.filter(f"vec_id % {step} = 1"), vectors_df, 5, **settings
    )
    assert sorted(result_df.collect()) == brute_force_knn(
        vectors, range(1, count, step), 5
    )


def test_integer_scores_are_exact_and_saturate_on_overflow(frame):
    def get_scores(query, *candidates):
        result_df = top_k(
            frame([(0, query)], INTEGERS), frame(enumerate(candidates, 1), INTEGERS), 2
        )
        return [row[2:] for row in sorted(result_df.collect())]

    assert get_scores([2**30, 1], [2**30, 0], [2**30, 1]) == [
        (2, 2**60 + 1),
        (1, 2**60),
    ]
    assert get_scores([2**40], [-(2**40)], [2**40]) == [(2, 2**63 - 1), (1, 1 - 2**63)]


def test_handles_edge_case_rows(frame):
    invalid_rows = [
        (1, None),
        (2, [None, 1]),
        (3, [math.nan, 1]),
        (4, [-math.inf, 1]),
        (None, [9, 9]),
    ]
    valid_rows = [
        (0, [1, 2]),
        (5, [0.5]),
        (6, []),
        (7, [3, 1]),
        (7, [3, 1]),
        (7, [8, 8]),
        (8, [0, 0]),
    ]
    vectors_df = add_conflicting_columns(frame(invalid_rows + valid_rows, DOUBLES))
    assert sorted(top_k(vectors_df.filter("vec_id < 5"), vectors_df, 9).collect()) == [
        (0, 1, 7, 5),
        (0, 2, 5, 0.5),
        (0, 3, 6, 0),
        (0, 4, 8, 0),
    ]


def test_returns_empty_without_queries_or_candidates(frame):
    empty_df = frame([], DOUBLES)
    single_row_df = frame([(1, [1])], DOUBLES)
    for inputs in (
        (empty_df, single_row_df),
        (single_row_df, empty_df),
        (single_row_df, single_row_df),
    ):
        assert top_k(*inputs, 5).collect() == []


def test_quantisation_rounds_down(frame):
    vectors_df = frame([(1, [0.999, -0.001, 1e300]), (2, [math.nan])], DOUBLES)
    assert quantise_vectors(vectors_df, 256).collect() == [(1, [255, -1, 2**63 - 1])]


def test_query_matches_reference_sql(spark, tables):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{tables}/embeddings.parquet").create_view(
            "embeddings"
        )
        expected = connection.sql(queries.TOP_INNER_PRODUCTS_SQL).to_arrow_table()
    assert expected.num_rows
    assert_same_rows(queries.top_inner_products(spark, tables).toArrow(), expected)
