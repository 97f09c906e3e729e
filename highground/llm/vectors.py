"""Input preparation and top-k utilities shared by exact and approximate vector search."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from highground.llm.batches import to_list_array
from highground.runtime import materialise_with_metrics


def select_finite_vectors(df: DataFrame, vector_col: str = "vector") -> DataFrame:
    """Select ``vec_id`` and ``vector`` from rows with a non-null id and only finite vector components."""
    df = df.select(F.col("vec_id").cast("bigint"), F.col(vector_col).alias("vector"))
    return df.filter(
        "vec_id IS NOT NULL AND forall(vector, x -> abs(double(x)) < double('inf'))"
    )


def quantise_vectors(vectors: DataFrame, scale: int) -> DataFrame:
    """Quantise each component ``x`` to ``floor(scale * x)``, clamped to the 64-bit integer range."""
    clamped = f"greatest(least({scale} * double(x), {2.0**63}), {-(2.0**63)})"
    return select_finite_vectors(vectors).selectExpr(
        "vec_id", f"transform(vector, x -> floor({clamped})) AS vector"
    )


def deduplicate_and_materialize(vectors: DataFrame) -> tuple[DataFrame, int, int]:
    """Materialise the minimum vector per id. Return the DataFrame, its row count and the maximum dimension."""
    deduplicated = vectors.groupBy("vec_id").agg(F.min("vector").alias("vector"))
    materialised, metrics = materialise_with_metrics(
        deduplicated, rows="count(*)", width="max(size(vector))"
    )
    return materialised, metrics["rows"], metrics["width"] or 0


def to_matrix(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Stack vectors into a matrix, truncating or zero-padding each row to ``width`` components."""
    lengths = pc.list_value_length(vectors).to_numpy()
    if (lengths == width).all():
        return pc.list_flatten(vectors).to_numpy().reshape(len(lengths), width)
    values = pc.list_flatten(pc.list_slice(vectors, 0, width)).to_numpy()
    padded = np.zeros((len(lengths), width), values.dtype)
    padded[np.arange(width) < lengths[:, None]] = values
    return padded


class TopKAccumulator:
    """Tracks the top ``k`` matches per query within a task, by descending score and then ascending id."""

    def __init__(self, query_ids: np.ndarray, k: int, score_type: np.dtype):
        self.query_ids, self.k = query_ids, k
        self.ids = np.zeros((len(query_ids), k), np.int64)
        self.scores = np.zeros((len(query_ids), k), score_type)
        self.filled = np.zeros((len(query_ids), k), bool)

    def offer(
        self, query_indices: np.ndarray, ids: np.ndarray, scores: np.ndarray
    ) -> None:
        """Merge candidate matches for the queries at ``query_indices``, excluding self-matches."""
        not_self = ids != self.query_ids[query_indices]
        affected = np.flatnonzero(np.bincount(query_indices[not_self]))
        occupied = self.filled[affected]
        query_indices = np.concatenate(
            [query_indices[not_self], np.repeat(affected, occupied.sum(axis=1))]
        )
        ids = np.concatenate([ids[not_self], self.ids[affected][occupied]])
        scores = np.concatenate([scores[not_self], self.scores[affected][occupied]])

        order = np.lexsort((ids, -scores, query_indices))
        ranks = np.arange(len(order)) - np.searchsorted(
            query_indices[order], query_indices[order]
        )
        top_k = order[ranks < self.k]
        slots = query_indices[top_k], ranks[ranks < self.k]
        self.ids[slots], self.scores[slots], self.filled[slots] = (
            ids[top_k],
            scores[top_k],
            True,
        )

    def table(self, shard: int) -> pa.Table:
        lengths = self.filled.sum(axis=1)
        return pa.table(
            {
                "query_id": self.query_ids,
                "shard": np.full(len(lengths), shard, np.int64),
                "ids": to_list_array(self.ids[self.filled], lengths),
                "scores": to_list_array(self.scores[self.filled], lengths),
            }
        )

    @staticmethod
    def schema(score_type: str) -> str:
        return f"query_id bigint, shard bigint, ids array<bigint>, scores array<{score_type}>"


def merge_top_k(
    shard_results: DataFrame, shards: int, k: int, fan_in: int = 32
) -> DataFrame:
    """Merge each query's :class:`TopKAccumulator` rows into ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Uses tree aggregation over ``fan_in`` shards at a time, so no group holds more than
    ``fan_in * k`` matches regardless of the number of shards.
    """
    merged = shard_results.selectExpr(
        "query_id",
        "shard",
        "zip_with(scores, ids, (s, i) -> named_struct('cost', -s, 'id', i)) AS best",
    )
    while True:
        merged = merged.groupBy("query_id", F.expr(f"shard DIV {fan_in} AS shard")).agg(
            F.expr(f"slice(sort_array(flatten(collect_list(best))), 1, {k}) AS best")
        )
        shards = -(-shards // fan_in)
        if shards <= 1:
            break
    return merged.selectExpr("query_id", "posexplode(best) AS (place, hit)").selectExpr(
        "query_id", "place + 1 AS rank", "hit.id AS vec_id", "0 - hit.cost AS score"
    )
