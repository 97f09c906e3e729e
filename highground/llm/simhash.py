"""Near-duplicate detection with SimHash fingerprints (Charikar, 2002) and vantage-point trees.

Rows are first deduplicated by fingerprint. A small tree partitions the fingerprints into shards and
replicates those near a boundary to neighbouring shards as queries. Each shard searches a local tree and
emits only a spanning forest of its edges, so a large cluster of near-duplicates never expands to all pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import batched, groupby, islice, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from highground.kernels import forest
from highground.llm import vantage_tree
from highground.llm.batches import (
    Batches,
    partition_round_robin,
    map_batches,
    split_batches,
)
from highground.llm.expressions import select_texts
from highground.llm.sampling import hashed_sample
from highground.operators.components import connected_components
from highground.operators.joins import lookup_join
from highground.operators.ranking import top_k_per_key
from highground.runtime import materialise, materialise_with_metrics

_HASH_SEED = 42
_SAMPLE_PER_SHARD, _GREATEST_SAMPLE = 32, 1 << 22


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Compute the SimHash of a text: a bit is set if it is set in more than half of the shingle hashes."""
    # On bytes, lower() and split() are ASCII-only: A-Z, and space plus tab through carriage return.
    words = text.lower().split()
    shingle_size = min(shingle_words, len(words))
    shingles = map(
        b" ".join,
        zip(
            *(islice(words, offset, None) for offset in range(shingle_size)),
            strict=False,
        ),
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(_HASH_SEED)), ">u8"
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), 1 << 15):
        bits = np.unpackbits(hashes[start : start + (1 << 15)].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes)).tobytes(), signed=True
    )


def _fingerprint_texts(batches: Batches, shingle_words: int) -> Batches:
    for batch in split_batches(batches, 4 << 20):
        fingerprints = [
            fingerprint(text, shingle_words)
            for text in batch["text"].cast(pa.large_binary()).to_pylist()
        ]
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "fingerprint": pa.array(fingerprints, pa.int64()),
            }
        )


def compute_fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Return ``doc_id`` and the ``fingerprint`` of each full text as a signed 64-bit integer.

    Lowercasing and whitespace splitting are ASCII-only, and every occurrence of a shingle counts. A text
    with fewer than ``shingle_words`` words is a single shingle. Null or blank texts have fingerprint 0.
    """
    schema = "doc_id bigint, fingerprint bigint"
    return map_batches(
        select_texts(docs), _fingerprint_texts, schema, shingle_words=shingle_words
    )


def _bits(rows: pa.RecordBatch | pa.Table) -> np.ndarray:
    return rows["fingerprint"].to_numpy().view(np.uint64)


def _deal(
    batches: Batches, tree: Broadcast[vantage_tree.Tree], max_distance: int
) -> Batches:
    """Route each fingerprint to its home shard, and as a ``guest`` replica to shards within ``max_distance``.

    Each pair of shards only needs replication in one direction. The direction alternates to balance the load.
    """
    for batch in batches:
        points = _bits(batch)
        home_shards = np.zeros(len(batch), np.int64)
        for shard, positions in vantage_tree.route_to_leaves(tree.value, points, 0):
            home_shards[positions] = shard
        for routes in batched(
            vantage_tree.route_to_leaves(tree.value, points, max_distance), 256
        ):
            positions = np.concatenate([indices for _, indices in routes])
            shards = np.repeat(
                [shard for shard, _ in routes], [len(indices) for _, indices in routes]
            )
            routed = batch.take(positions).append_column("shard", pa.array(shards))
            shard_delta = shards - home_shards[positions]
            yield routed.append_column("guest", pa.array(shard_delta != 0)).filter(
                (shard_delta > 0) == (shard_delta % 2 == 1)
            )


def _iter_shard_chunks(
    batches: Batches, replica_chunk_size: int
) -> Iterator[tuple[int, bool, pa.Table]]:
    """Yield each shard's home rows as one table, then its replicas in bounded chunks. Input must be sorted."""

    def iter_keyed_slices() -> Iterator[tuple[tuple[int, bool, int], pa.RecordBatch]]:
        rows_seen = 0
        for batch in batches:
            keys = 2 * batch["shard"].to_numpy() + batch["guest"].to_numpy(
                zero_copy_only=False
            )
            for key, start, length in zip(
                *np.unique(keys, return_index=True, return_counts=True), strict=True
            ):
                shard, is_replica = divmod(int(key), 2)
                yield (
                    shard,
                    bool(is_replica),
                    rows_seen // replica_chunk_size if is_replica else 0,
                ), batch.slice(start, length)
                rows_seen += length

    for (shard, is_replica, _), group in groupby(
        iter_keyed_slices(), key=lambda item: item[0]
    ):
        yield shard, is_replica, pa.Table.from_batches([rows for _, rows in group])


def _find_similar_pairs(
    batches: Batches, max_distance: int, replica_chunk_size: int
) -> Batches:
    indexed_shard = searcher = indexed_ids = None
    for shard, is_replica, rows in _iter_shard_chunks(batches, replica_chunk_size):
        query_ids = rows["doc_id"].to_numpy()
        if not is_replica:
            indexed_shard = shard
            searcher = vantage_tree.HammingSearcher(_bits(rows))
            indexed_ids = query_ids
        for query_indices, match_indices in (
            searcher.pairs(_bits(rows), max_distance) if shard == indexed_shard else ()
        ):
            a = query_ids[query_indices]
            b = indexed_ids[match_indices]
            pair_filter = slice(None) if is_replica else a > b
            if len(a[pair_filter]):
                yield pa.record_batch({"a": a[pair_filter], "b": b[pair_filter]})


def _link_shards(batches: Batches, max_distance: int, rows_per_shard: int) -> Batches:
    for star_edges in forest.contract_to_stars(
        _find_similar_pairs(batches, max_distance, rows_per_shard), rows_per_shard
    ):
        yield star_edges.filter(pc.field("a") != pc.field("b"))


def cluster_fingerprints(
    fingerprints: DataFrame, max_distance: int = 2, rows_per_shard: int = 1 << 20
) -> DataFrame:
    """Add ``component_id``, the smallest connected id, to materialised ``doc_id`` and ``fingerprint`` rows.

    Fingerprints are connected if their Hamming distance is at most ``max_distance``. The search is exact:
    sampling (32 fingerprints per shard, about 4 million at most) only determines the shard boundaries.
    """
    spark = fingerprints.sparkSession
    fingerprints = fingerprints.select("doc_id", "fingerprint").dropna()
    distinct, metrics = materialise_with_metrics(
        fingerprints.groupBy("fingerprint").agg(
            F.min("doc_id").alias("doc_id"), F.count("*").alias("copies")
        ),
        rows="count(*)",
    )
    parallelism = min(spark.sparkContext.defaultParallelism, metrics["rows"] // 256)
    num_shards = max(math.ceil(metrics["rows"] / rows_per_shard), parallelism, 1)
    leaf_size = max(
        min(
            _SAMPLE_PER_SHARD,
            _GREATEST_SAMPLE // num_shards,
            metrics["rows"] // (8 * num_shards),
        ),
        1,
    )
    sample = hashed_sample(
        distinct.select("fingerprint"),
        "fingerprint",
        num_shards * leaf_size,
        metrics["rows"],
    )
    tree = spark.sparkContext.broadcast(
        vantage_tree.build_tree(_bits(sample.toArrow()), leaf_size)
    )

    schema = "doc_id bigint, fingerprint bigint, shard bigint, guest boolean"
    routed = map_batches(
        distinct.select(fingerprints.columns),
        _deal,
        schema,
        tree=tree,
        max_distance=max_distance,
    )
    routed = partition_round_robin(
        routed, "shard", vantage_tree.leaf_count(tree.value)
    ).sortWithinPartitions("shard", "guest")
    search_kwargs = {"max_distance": max_distance, "rows_per_shard": rows_per_shard}
    labels = connected_components(
        map_batches(routed, _link_shards, "a bigint, b bigint", **search_kwargs)
    )

    component_lookup = materialise(
        distinct.join(labels.toDF("doc_id", "component"), "doc_id", "left")
        .filter("copies > 1 OR component IS NOT NULL")
        .selectExpr("fingerprint", "coalesce(component, doc_id) AS component")
    )
    return lookup_join(
        fingerprints, component_lookup, ["fingerprint"], "left"
    ).selectExpr("doc_id", "fingerprint", "coalesce(component, doc_id) AS component_id")


def find_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return the ``doc_id``, ``fingerprint`` and near-duplicate cluster (``component_id``) of each document.

    Null, empty and blank texts all have fingerprint 0 and are clustered like any other text. Long texts
    are not truncated. Duplicate rows are kept and rows with a null id are excluded. Other columns are
    ignored, and empty input gives an empty result.
    """
    return cluster_fingerprints(
        materialise(compute_fingerprints(docs, shingle_words)), max_distance
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep only the document with the smallest id in each :func:`find_near_duplicates` cluster.

    If several rows share that id, the one whose text sorts first is kept. All columns are preserved,
    and rows with a null id are always kept.
    """
    clusters = find_near_duplicates(docs, shingle_words, max_distance)
    duplicate_ids, metrics = materialise_with_metrics(
        clusters.groupBy("doc_id")
        .agg(
            F.expr("bool_or(doc_id = component_id) AS stays"),
            F.count("*").alias("repeats"),
        )
        .filter("NOT stays OR repeats > 1")
        .drop("repeats"),
        repeated="count_if(stays)",
    )
    rows = docs.select(F.col("doc_id").cast("bigint"), F.struct("*").alias("row"))
    unique_rows = (
        lookup_join(rows, duplicate_ids, ["doc_id"], "left")
        .filter("stays IS NULL")
        .select("row.*")
    )
    if not metrics["repeated"]:
        return unique_rows
    tied_rows = lookup_join(rows, duplicate_ids.filter("stays"), ["doc_id"])
    order_by = ["row.text", F.col("row").cast("string")]
    return unique_rows.union(
        top_k_per_key(tied_rows, ["doc_id"], order_by, 1, "place").select("row.*")
    )
