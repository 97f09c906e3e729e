"""Approximate nearest neighbour search by cosine similarity, using an inverted file (IVF) index.

Each vector is assigned to the inverted list of its nearest centroid. The lists are concatenated and split
into equal-sized shards, so small lists share a task and a skewed list is spread over many. Each task rotates
its shard and converts it to column blocks, which is cheaper than shuffling a second copy. A query first
scans its nearest list. The k-th best score there is the pruning threshold for its remaining lists, where
:mod:`adaptive_scan` discards most candidates early. The rest are rescored on the original vectors.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from highground.llm import adaptive_scan, exact_search
from highground.llm.adaptive_scan import DimensionScan
from highground.llm.batches import (
    Batches,
    to_list_array,
    map_batches,
    cogroup_by_cell,
    lengths_to_offsets,
)
from highground.llm.sampling import hashed_sample
from highground.llm.vectors import (
    TopKAccumulator,
    select_finite_vectors,
    to_matrix,
    merge_top_k,
    deduplicate_and_materialize,
)
from highground.operators.joins import lookup_join
from highground.runtime import (
    create_local_table,
    materialise,
    materialise_with_metrics,
    release,
)

logger = logging.getLogger(__name__)

_TILE_QUERIES, _TILE_CANDIDATES = 256, 512
_SAMPLE_ROWS_PER_LIST = 16
_MAX_VALUES_PER_CHUNK = 1 << 20


@dataclass(frozen=True)
class _Quantiser:
    """Coarse quantiser: a random rotation matrix and the list centroids in the rotated space."""

    rotation: np.ndarray
    centres: np.ndarray

    def rotate(self, vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
        return (
            adaptive_scan.unit(to_matrix(vectors, len(self.rotation))) @ self.rotation
        ).astype(np.float32)

    def lists_by_nearness(
        self, vectors: pa.Array | pa.ChunkedArray
    ) -> Iterator[np.ndarray]:
        return (
            np.argsort(-(self.centres @ vector), kind="stable")
            for vector in self.rotate(vectors)
        )


def _select_valid_vectors(vectors: DataFrame) -> DataFrame:
    """Select finite, non-zero vectors. Single precision is preserved, which halves storage and shuffle size."""
    vectors = select_finite_vectors(vectors).filter("exists(vector, x -> x != 0)")
    is_float32 = dict(vectors.dtypes)["vector"] == "array<float>"
    return (
        vectors
        if is_float32
        else vectors.selectExpr("vec_id", "CAST(vector AS array<double>)")
    )


def _schema_with(vectors: DataFrame, column_ddl: str) -> str:
    return f"vec_id bigint, vector {dict(vectors.dtypes)['vector']}, {column_ddl}"


def _normalise(batches: Batches) -> Batches:
    for batch in batches:
        width = pc.max(pc.list_value_length(batch["vector"])).as_py()
        normed = adaptive_scan.unit(to_matrix(batch["vector"], width))
        yield pa.record_batch(
            {
                "vec_id": batch["vec_id"],
                "vector": to_list_array(normed.ravel(), [width] * len(normed)),
            }
        )


def exact_neighbours(queries: DataFrame, vectors: DataFrame, k: int) -> DataFrame:
    """Return the exact top ``k`` by brute force, as ground truth for :meth:`VectorIndex.search`."""
    schema = "vec_id bigint, vector array<double>"
    return exact_search.top_k(
        *(
            map_batches(_select_valid_vectors(df), _normalise, schema)
            for df in (queries, vectors)
        ),
        k,
    )


def recall(approx_df: DataFrame, exact_df: DataFrame) -> float:
    """Return the fraction of neighbours in ``exact_df`` that are in ``approx_df``, or 1 if ``exact_df`` is empty."""
    hits = exact_df.join(
        approx_df.selectExpr("query_id", "vec_id", "1 AS hit"),
        ["query_id", "vec_id"],
        "left",
    )
    return hits.selectExpr("coalesce(avg(coalesce(hit, 0)), 1)").first()[0]


def _file_vectors(batches: Batches, quantiser: Broadcast[_Quantiser]) -> Batches:
    for batch in batches:
        list_ids = adaptive_scan.nearest_centres(
            quantiser.value.rotate(batch["vector"]), quantiser.value.centres
        )
        yield batch.append_column("list", pa.array(list_ids))


def _compare_in_full(
    batches: Batches, sample: Broadcast[pa.Table], k: int, width: int, shards: int
) -> Batches:
    """Yield the exact top ``k`` within one partition for each query in the broadcast ``sample``."""
    queries = adaptive_scan.unit(to_matrix(sample.value["vector"], width))
    accumulator = TopKAccumulator(sample.value["vec_id"].to_numpy(), k, np.float64)
    for batch in (batch.sort_by("vec_id") for batch in batches):
        candidates = adaptive_scan.unit(to_matrix(batch["vector"], width))
        exact_search.search_tiles(
            accumulator, queries, batch["vec_id"].to_numpy(), candidates
        )
    yield from accumulator.table(TaskContext.get().partitionId() % shards).to_batches()


def _choose_lists(
    batches: Batches,
    quantiser: Broadcast[_Quantiser],
    sizes: np.ndarray,
    probes: int,
    least_rows: int,
) -> Batches:
    """Select each query's ``probes`` nearest lists, adding more if they hold fewer than ``least_rows`` vectors."""
    for batch in batches:
        probe_lists = []
        for ranking in quantiser.value.lists_by_nearness(batch["vector"]):
            list_ids = ranking[
                : max(
                    probes, np.searchsorted(np.cumsum(sizes[ranking]), least_rows) + 1
                )
            ]
            probe_lists.append(list_ids[sizes[list_ids] > 0])
        yield batch.append_column(
            "lists",
            to_list_array(np.concatenate(probe_lists), list(map(len, probe_lists))),
        )


def _iter_probe_tiles(
    probe_lists: pa.ChunkedArray, sorted_list_ids: np.ndarray
) -> Iterator[tuple[np.ndarray, slice]]:
    """Yield tiles as pairs of query indices and a slice of ``sorted_list_ids`` that all those queries probe."""
    list_ids = pc.list_flatten(probe_lists).to_numpy()
    order = np.argsort(list_ids, kind="stable")
    list_ids = list_ids[order]
    query_idx = np.repeat(
        np.arange(len(probe_lists)), pc.list_value_length(probe_lists)
    )[order]
    for list_id in np.unique(list_ids):
        queries = query_idx[slice(*np.searchsorted(list_ids, [list_id, list_id + 1]))]
        start, stop = np.searchsorted(sorted_list_ids, [list_id, list_id + 1])
        for row, col in product(
            range(0, len(queries), _TILE_QUERIES), range(start, stop, _TILE_CANDIDATES)
        ):
            yield queries[row : row + _TILE_QUERIES], slice(
                col, min(col + _TILE_CANDIDATES, stop)
            )


def _scan_shard(
    visits: pa.Table,
    shard: pa.Table,
    quantiser: Broadcast[_Quantiser],
    scan: DimensionScan,
    k: int,
    width: int,
) -> pa.Table:
    accumulator = TopKAccumulator(visits["vec_id"].to_numpy(), k, np.float64)
    if not len(visits) or not len(shard):
        return accumulator.table(0).slice(0, 0)
    shard = shard.sort_by([("list", "ascending"), ("vec_id", "ascending")])
    ids = shard["vec_id"].to_numpy()
    min_scores = visits["floor"].to_numpy()
    queries = to_matrix(visits["vector"], width)
    candidates = to_matrix(shard["vector"], width)
    query_blocks, blocks = (
        scan.column_blocks(quantiser.value.rotate(table["vector"]))
        for table in (visits, shard)
    )

    for query_idx, span in _iter_probe_tiles(visits["lists"], shard["list"].to_numpy()):
        thresholds = np.maximum(
            min_scores[query_idx],
            np.where(
                accumulator.filled[query_idx, -1],
                accumulator.scores[query_idx, -1],
                -np.inf,
            ),
        )
        rows, columns = scan.survivors(
            [block[query_idx] for block in query_blocks],
            [block[span] for block in blocks],
            2 - 2 * thresholds,
            k + 1,
        )
        pairs = np.stack([query_idx[rows], span.start + columns])
        for query_rows, shard_rows in np.array_split(
            pairs, 1 + len(rows) * width // _MAX_VALUES_PER_CHUNK, axis=1
        ):
            accumulator.offer(
                query_rows,
                ids[shard_rows],
                adaptive_scan.cosine_similarities(
                    queries[query_rows], candidates[shard_rows]
                ),
            )
    return accumulator.table(shard["shard"][0].as_py())


@dataclass(frozen=True)
class VectorIndex:
    """A materialised IVF index, created by :func:`build_index`."""

    entries: DataFrame
    quantiser: Broadcast[_Quantiser]
    sizes: np.ndarray
    rows_per_task: int

    @property
    def _shards(self) -> int:
        return max(math.ceil(self.sizes.sum() / self.rows_per_task), 1)

    def _with_extent(self, df: DataFrame) -> DataFrame:
        """Add the ``start`` offset and ``size`` of each row's list."""
        extents = zip(
            range(len(self.sizes)),
            lengths_to_offsets(self.sizes)[:-1],
            self.sizes,
            strict=True,
        )
        extents_df = create_local_table(
            df.sparkSession, extents, "list bigint, start bigint, size bigint"
        )
        # Safe to broadcast: there are fewer lists than sampled rows.
        return df.join(F.broadcast(extents_df), "list")

    def probes_for(self, target_recall: float, k: int, num_queries: int = 256) -> int:
        """Estimate how many lists to probe for ``target_recall``, using a sample of indexed vectors as queries."""
        vectors = self.entries.select("vec_id", "vector")
        sample = hashed_sample(
            vectors, "vec_id", num_queries, int(self.sizes.sum()), seed=1
        ).toArrow()
        sample_bc = vectors.sparkSession.sparkContext.broadcast(sample)
        width = len(self.quantiser.value.rotation)
        settings = {"sample": sample_bc, "k": k, "width": width, "shards": self._shards}
        partial_top_k = map_batches(
            vectors, _compare_in_full, TopKAccumulator.schema("double"), **settings
        )
        ground_truth = F.broadcast(
            materialise(merge_top_k(partial_top_k, self._shards, k))
        ).join(self.entries, "vec_id")
        if not (
            true_lists := dict(
                ground_truth.groupBy("query_id").agg(F.collect_list("list")).collect()
            )
        ):
            return 1
        rankings = self.quantiser.value.lists_by_nearness(sample["vector"])
        required_probes = [
            np.argsort(ranking)[true_lists[query_id]] + 1
            for query_id, ranking in zip(
                sample["vec_id"].to_pylist(), rankings, strict=True
            )
        ]
        probes = int(
            np.quantile(np.concatenate(required_probes), target_recall, method="higher")
        )
        logger.info(
            "A recall of %.2f takes %d of %d lists",
            target_recall,
            probes,
            len(self.sizes),
        )
        return probes

    def _scan(
        self, probes: DataFrame, scan: DimensionScan, k: int, width: int
    ) -> DataFrame:
        """Return each query's top ``k`` per shard holding any of its ``lists``, pruning by its ``floor`` score."""
        shard_size = self.rows_per_task
        query_shards = materialise(
            self._with_extent(probes.selectExpr("vec_id", "explode(lists) AS list"))
            .selectExpr(
                "*",
                f"explode(sequence(start DIV {shard_size}, (start + size - 1) DIV {shard_size})) AS shard",
            )
            .groupBy("vec_id", "shard")
            .agg(F.collect_list("list").alias("lists"))
        )
        # Handle skew by salting: replicate hot shards and hash their queries across the replicas.
        replica_counts, metrics = materialise_with_metrics(
            query_shards.groupBy("shard").agg(
                F.expr(f"ceil(count(*) / {shard_size}) AS lanes")
            ),
            cells="sum(lanes)",
        )
        entries = self._with_extent(self.entries).selectExpr(
            *self.entries.columns,
            f"(start + pmod(xxhash64(vec_id), size)) DIV {shard_size} AS shard",
        )
        salted_cell = F.expr(f"shard + {self._shards} * pmod(xxhash64(vec_id), lanes)")
        replica_cells = F.expr(
            f"explode(sequence(shard, {self._shards} * lanes - 1, {self._shards}))"
        )
        return cogroup_by_cell(
            lookup_join(query_shards, replica_counts, ["shard"])
            .join(probes.drop("lists"), "vec_id")
            .withColumn("cell", salted_cell),
            lookup_join(entries, replica_counts, ["shard"]).withColumn(
                "cell", replica_cells
            ),
            metrics["cells"] or 1,
            partial(_scan_shard, quantiser=self.quantiser, scan=scan, k=k, width=width),
            TopKAccumulator.schema("double"),
        )

    def search(
        self,
        queries: DataFrame,
        k: int,
        probes: int,
        scan: DimensionScan = DimensionScan(),
    ) -> DataFrame:
        """Return the ``k`` nearest vectors found in each query's ``probes`` nearest lists.

        The result has ``query_id``, ``rank``, ``vec_id`` and ``score``, the cosine similarity of the
        original vectors. A query never matches its own id, and ties are broken by the smaller id. If
        there are fewer than ``k`` candidates, all are returned. Queries are filtered and deduplicated
        like the vectors in :func:`build_index`.
        """
        if k < 1 or probes < 1:
            raise ValueError("k and probes must be at least 1")
        queries, _, width = deduplicate_and_materialize(_select_valid_vectors(queries))
        width = max(width, len(self.quantiser.value.rotation))
        schema = _schema_with(queries, "lists array<bigint>")
        settings = {
            "quantiser": self.quantiser,
            "sizes": self.sizes,
            "probes": probes,
            "least_rows": k + 1,
        }
        queries = materialise(map_batches(queries, _choose_lists, schema, **settings))

        first_probes = queries.selectExpr(
            "vec_id", "vector", "slice(lists, 1, 1) AS lists", "double('-inf') AS floor"
        )
        first_pass = materialise(self._scan(first_probes, scan, k, width))
        min_scores = first_pass.groupBy(F.expr("query_id AS vec_id")).agg(
            F.expr(f"max(get(scores, {k - 1})) AS floor")
        )
        remaining_probes = queries.join(min_scores, "vec_id", "left").selectExpr(
            "vec_id",
            "vector",
            "slice(lists, 2, size(lists)) AS lists",
            "coalesce(floor, double('-inf')) AS floor",
        )
        return merge_top_k(
            first_pass.union(self._scan(remaining_probes, scan, k, width)),
            self._shards,
            k,
        )


def build_index(
    vectors: DataFrame,
    sample_bytes: int = 64 << 20,
    bytes_per_task: int = 16 << 20,
    seed: int = 0,
) -> VectorIndex:
    """Build an IVF index over the ``vec_id`` and ``vector`` columns; other columns are ignored.

    About ``sqrt(row count)`` centroids are fitted on a sample of at most ``sample_bytes``, which also
    bounds the broadcast size.

    Rows are dropped if the id is null, or the vector is null, empty, zero or has a null or non-finite
    component. Rows are deduplicated by id, keeping the minimum vector. Shorter vectors are
    zero-padded. An empty input produces an index that returns no matches.
    """
    spark = vectors.sparkSession
    vectors, count, width = deduplicate_and_materialize(_select_valid_vectors(vectors))
    width = max(width, 1)
    rng = np.random.default_rng(seed)
    rotation = adaptive_scan.random_rotation(width, rng)
    quantiser = _Quantiser(rotation, rotation[:1].astype(np.float32))
    if count:
        size = max(min(sample_bytes // (8 * width), 64 * math.isqrt(count)), 1)
        sample = quantiser.rotate(
            hashed_sample(vectors, "vec_id", size, count).toArrow()["vector"]
        )
        num_lists = max(min(math.isqrt(count), len(sample) // _SAMPLE_ROWS_PER_LIST), 1)
        quantiser = _Quantiser(
            rotation, adaptive_scan.spherical_kmeans(sample, num_lists, rng)
        )

    quantiser_bc = spark.sparkContext.broadcast(quantiser)
    entries = materialise(
        map_batches(
            vectors,
            _file_vectors,
            _schema_with(vectors, "list bigint"),
            quantiser=quantiser_bc,
        )
    )
    release(vectors)
    sizes = np.zeros(len(quantiser.centres), np.int64)
    for list_id, size in entries.groupBy("list").count().collect():
        sizes[list_id] = size
    rows_per_core = max(
        math.ceil(count / spark.sparkContext.defaultParallelism), _TILE_CANDIDATES
    )
    return VectorIndex(
        entries,
        quantiser_bc,
        sizes,
        max(min(bytes_per_task // (8 * width), rows_per_core), 1),
    )


def nearest_neighbours(
    queries: DataFrame, vectors: DataFrame, k: int, target_recall: float = 0.98
) -> DataFrame:
    """Index and search ``vectors``, tuning the probe count to ``target_recall`` by brute force on a sample.

    See :func:`build_index` and :meth:`VectorIndex.search` for the schemas and the handling of invalid rows.
    """
    index = build_index(vectors)
    return index.search(queries, k, index.probes_for(target_recall, k))
