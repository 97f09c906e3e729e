"""Exact top-k search by inner product.

Queries are hash-partitioned into blocks and candidates into shards. Each block-shard pair runs in its own
task, so neither side is broadcast or has to fit in memory. A task performs a tiled matrix multiplication
and keeps only the top scores of each tile. The per-shard results are then merged by tree reduction.
"""

from __future__ import annotations

import math
from functools import partial
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import IntegralType

from highground.llm.batches import cogroup_by_cell
from highground.llm.vectors import (
    TopKAccumulator,
    select_finite_vectors,
    to_matrix,
    merge_top_k,
    deduplicate_and_materialize,
)

_TILE_QUERIES, _TILE_CANDIDATES = 256, 2048
_MAX_SCORE = 2**63 - 1


def _inner_products(queries: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """Compute pairwise inner products. Integers use the fastest dtype that cannot round or overflow."""
    left = queries.astype(np.float64)
    right = candidates.astype(np.float64)
    if queries.dtype.kind == "f":
        return left @ right.T
    upper_bound = (
        np.linalg.norm(left, axis=1).max() * np.linalg.norm(right, axis=1).max()
    )
    if upper_bound < 2.0**52:
        return (left @ right.T).astype(np.int64)
    if upper_bound < 2.0**62:
        return queries @ candidates.T
    exact_scores = queries.astype(object) @ candidates.astype(object).T
    return exact_scores.clip(-_MAX_SCORE, _MAX_SCORE).astype(np.int64)


def _select_top_k(scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the row and column indices of each row's top ``k`` scores, without sorting. Ties favour lower columns."""
    kth = max(scores.shape[1] - k, 0)
    threshold = np.partition(scores, kth, axis=1)[:, kth, None]
    above = scores > threshold
    tied = scores == threshold
    remaining_slots = k - above.sum(axis=1, keepdims=True)
    return np.nonzero(
        above | tied & (tied.cumsum(axis=1, dtype=np.int32) <= remaining_slots)
    )


def search_tiles(
    accumulator: TopKAccumulator,
    queries: np.ndarray,
    ids: np.ndarray,
    candidates: np.ndarray,
) -> None:
    """Update ``accumulator`` with each query's highest inner products. Candidates must be sorted by ``ids``."""
    tiles = product(
        range(0, len(queries), _TILE_QUERIES),
        range(0, len(candidates), _TILE_CANDIDATES),
    )
    for row, col in tiles:
        scores = _inner_products(
            queries[row : row + _TILE_QUERIES], candidates[col : col + _TILE_CANDIDATES]
        )
        # Select k + 1 because one result may be a self-match.
        rows, columns = _select_top_k(scores, accumulator.k + 1)
        accumulator.offer(row + rows, ids[col + columns], scores[rows, columns])


def _search_shard(
    block: pa.Table, shard: pa.Table, shards: int, k: int, width: int
) -> pa.Table:
    shard = shard.sort_by("vec_id")
    queries = to_matrix(block["vector"], width)
    accumulator = TopKAccumulator(block["vec_id"].to_numpy(), k, queries.dtype)
    search_tiles(
        accumulator,
        queries,
        shard["vec_id"].to_numpy(),
        to_matrix(shard["vector"], width),
    )
    return accumulator.table(block["cell"][0].as_py() % shards if len(block) else 0)


def top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    bytes_per_side: int = 32 << 20,
    fan_in: int = 32,
) -> DataFrame:
    """Return each query's ``k`` highest inner products as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both inputs need ``vec_id`` and ``vector``; other columns are ignored. A task holds about
    ``bytes_per_side`` of each. If both hold integer vectors, scores are exact integers clamped to the
    64-bit range. Otherwise they are doubles.

    A query never matches its own id, and ties are broken by the smaller id. If there are fewer than ``k``
    candidates, all are returned. Rows are dropped if the id is null, or the vector is null or has a null
    or non-finite component. Rows are deduplicated by id, keeping the minimum vector. Shorter or empty
    vectors are zero-padded. If either input is empty, the result is empty.
    """
    if k < 1 or fan_in < 2:
        raise ValueError("k must be at least 1 and fan_in at least 2")
    inputs = [select_finite_vectors(df) for df in (queries, candidates)]
    is_integral = all(
        isinstance(df.schema["vector"].dataType.elementType, IntegralType)
        for df in inputs
    )
    element_type = "bigint" if is_integral else "double"
    (queries, query_count, query_width), (candidates, count, width) = (
        deduplicate_and_materialize(
            df.selectExpr("vec_id", f"CAST(vector AS array<{element_type}>)")
        )
        for df in inputs
    )

    rows_per_side = max(bytes_per_side // (8 * max(query_width, width, k)), 1)
    blocks = max(math.ceil(query_count / rows_per_side), 1)
    shards_for_parallelism = min(
        queries.sparkSession.sparkContext.defaultParallelism // blocks, count // 256
    )
    shards = max(math.ceil(count / rows_per_side), shards_for_parallelism, 1)
    block_id, shard_id = (
        f"pmod(xxhash64(vec_id), {num_buckets})" for num_buckets in (blocks, shards)
    )
    partial_top_k = cogroup_by_cell(
        queries.selectExpr(
            "*",
            f"explode(sequence({block_id} * {shards}, ({block_id} + 1) * {shards} - 1)) AS cell",
        ),
        candidates.selectExpr(
            "*",
            f"explode(sequence({shard_id}, {blocks * shards - 1}, {shards})) AS cell",
        ),
        blocks * shards,
        partial(
            _search_shard, shards=shards, k=k, width=max(min(query_width, width), 1)
        ),
        TopKAccumulator.schema(element_type),
    )
    return merge_top_k(partial_top_k, shards, k, fan_in)
