"""Bounded-size sampling for model training. Samples are independent of row order."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from highground.llm.expressions import bind, select_texts
from highground.operators.joins import lookup_join
from highground.runtime import materialise, materialise_with_metrics

_SHINGLE_WORDS, _SKETCH_SIZE = 5, 3


def held_out(num_folds: int = 4, fold: int = 2) -> Column:
    """Return whether a document is in the held-out fold, based on a checksum of its id."""
    return F.expr(f"crc32(string(doc_id)) % {num_folds} <=> {fold}")


def _uniform_hash(key: str, seed: int = 0) -> Column:
    """Hash ``key`` and the seed to a deterministic, uniformly distributed value between 0 and 1."""
    return 0.5 + F.xxhash64(key, F.lit(seed)) / 2.0**64


def _oversampling_threshold(size: int, population: int) -> float:
    """Return a hash threshold that keeps at least ``size`` of the ``population`` rows with very high probability.

    Without this pre-filter, every task would send ``size`` rows to the single task that computes the global top-k.
    """
    return (size + 8 * math.sqrt(size) + 32) / max(population, 1)


def hashed_sample(
    df: DataFrame, key: str, size: int, population: int, seed: int = 0
) -> DataFrame:
    """Sample the ``size`` of ``population`` rows with the lowest ``key`` hash, or fewer if many keys are duplicated."""
    hash_value = _uniform_hash(key, seed)
    return (
        df.filter(hash_value <= _oversampling_threshold(size, population))
        .orderBy(hash_value, key)
        .limit(size)
    )


def balanced_sample(labels: DataFrame, size: int) -> DataFrame:
    """Sample up to ``size`` rows of (``doc_id``, ``label``), adding each label's row count as ``population``.

    Labels are sampled in proportion to the square root of their frequency, so a majority class does not
    crowd out rare ones.
    """
    label_counts, metrics = materialise_with_metrics(
        labels.groupBy("label").agg(F.count("*").alias("population")),
        largest="coalesce(max(population), 0)",
    )
    weighted_hash = _uniform_hash("doc_id") * F.sqrt("population")
    threshold = _oversampling_threshold(size, metrics["largest"]) * math.sqrt(
        metrics["largest"]
    )
    return (
        lookup_join(labels, label_counts, ["label"])
        .filter(weighted_hash <= threshold)
        .orderBy(weighted_hash, "doc_id", "label")
        .limit(size)
    )


def join_texts(sample: DataFrame, docs: DataFrame) -> DataFrame:
    """Join document ``text`` to the distinct rows of a bounded ``sample``, taking the minimum if there are several."""
    joined = select_texts(docs).join(F.broadcast(sample.distinct()), "doc_id")
    return joined.groupBy(sample.columns).agg(F.min("text").alias("text"))


def _minhash_signature(words: Column) -> Column:
    def minhash(shingles: Column, seed: int) -> Column:
        return F.array_min(
            F.transform(shingles, lambda shingle: F.xxhash64(shingle, F.lit(seed)))
        )

    shingle_hashes = F.transform(
        words, lambda _, i: F.xxhash64(F.slice(words, i + 1, _SHINGLE_WORDS))
    )
    return bind(
        shingle_hashes,
        lambda shingles: F.array(
            *(minhash(shingles, seed) for seed in range(_SKETCH_SIZE))
        ),
    )


def sample_training_texts(labels: DataFrame, docs: DataFrame, size: int) -> DataFrame:
    """Return the materialised texts of a :func:`balanced_sample`, approximately deduplicated with MinHash.

    Without deduplication, the words of one heavily duplicated text would appear predictive of its label. A text
    is kept only if no document with the same label and a smaller id shares any of its MinHash values.
    """
    signature = bind(F.split("text", r"\s+"), _minhash_signature)
    sample = materialise(
        join_texts(balanced_sample(labels, size), docs).withColumn("sketch", signature)
    )
    bucket_min_ids = (
        sample.selectExpr("doc_id", "label", "posexplode(sketch) AS (seed, least)")
        .groupBy("label", "seed", "least")
        .agg(F.min("doc_id").alias("doc_id"))
    )
    deduplicated_ids = materialise(
        bucket_min_ids.groupBy("doc_id", "label")
        .count()
        .filter(f"count = {_SKETCH_SIZE}")
    )
    return sample.join(
        F.broadcast(deduplicated_ids), ["doc_id", "label"], "left_semi"
    ).drop("sketch")
