"""Licence notice detection using only DataFrame operations.

Texts are split into overlapping windows whose sizes are derived from the template lengths. MinHash LSH
(Broder, 1997) retrieves candidate templates for each window, and candidates are verified by exact
containment: the fraction of the template's shingles that appear in the window.

Shingles that appear in no template cannot contribute to containment, so they are filtered out during the
scan. This can only increase a window's similarity to a template, and avoids rehashing or shuffling ordinary
prose. Filtered windows are deduplicated, so a notice repeated on a million pages is searched only once.
"""

from __future__ import annotations

import json
import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from highground.llm.expressions import select_with_barrier
from highground.llm.license_templates import COMMON_LICENSES, LicenseTemplate
from highground.operators.joins import lookup_join
from highground.runtime import (
    materialise,
    materialise_with_metrics,
    repartition_for_compute,
)

# Limit the size of the template shingles and LSH bands, which are broadcast.
_MAX_TEMPLATES = 10_000
_MAX_TEMPLATE_CHARACTERS = 16 << 20

# A window spans three strides, so any passage of up to two strides fits entirely in one window. Two
# strides are at least 25% longer than the template, which leaves room for inserted names.
_STRIDES_PER_WINDOW, _ROOM = 3, 1.25


def required_band_count(
    similarity: float, rows_per_band: int, miss_probability: float
) -> int:
    """Return the number of LSH bands needed to miss a pair of this Jaccard similarity with at most ``miss_probability``."""
    collision_probability = similarity**rows_per_band
    return (
        1
        if collision_probability >= 1
        else math.ceil(math.log(miss_probability) / math.log1p(-collision_probability))
    )


def _hash_shingles(df: DataFrame, key: str, shingle_words: int) -> DataFrame:
    """Return the ``shingle`` hash at each word ``position``. ``version`` distinguishes texts with the same key."""
    words = F.expr(r"array_remove(split(lower(text), r'[^\p{L}\p{N}]+'), '')")
    df = select_with_barrier(
        df, **{key: F.col(key)}, version=F.xxhash64("text"), words=words
    )
    num_shingles = f"greatest(size(words) - {shingle_words - 1}, 0)"
    slices = ", ".join(
        f"slice(words, {offset + 1}, {num_shingles})" for offset in range(shingle_words)
    )
    return df.selectExpr(
        key, "version", f"posexplode(arrays_zip({slices})) AS (position, run)"
    ).selectExpr(key, "version", "position", "xxhash64(run) AS shingle")


def _build_template_catalogue(
    spark: SparkSession,
    templates: Sequence[LicenseTemplate],
    shingle_words: int,
    containment: float,
) -> tuple[DataFrame, float]:
    """Return the templates with their shingles and strides, and the minimum Jaccard similarity of a match."""
    if (
        len(templates) > _MAX_TEMPLATES
        or sum(len(text) for _, text in templates) > _MAX_TEMPLATE_CHARACTERS
    ):
        raise ValueError(
            f"At most {_MAX_TEMPLATES} templates of {_MAX_TEMPLATE_CHARACTERS} characters in all"
        )
    templates_json = json.dumps(
        [
            {"template": i, "license": name, "text": text}
            for i, (name, text) in enumerate(templates)
        ]
    )
    templates_df = spark.range(1, numPartitions=1).select(
        F.inline(
            F.from_json(
                F.lit(templates_json),
                "array<struct<template: int, license: string, text: string>>",
            )
        )
    )
    log2_stride = f"ceil(log2(ceil(length * {_ROOM} / {_STRIDES_PER_WINDOW - 1})))"
    catalogue, metrics = materialise_with_metrics(
        _hash_shingles(
            templates_df.selectExpr("(template, license) AS name", "text"),
            "name",
            shingle_words,
        )
        .groupBy("name")
        .agg(F.collect_set("shingle").alias("wanted"), F.count("*").alias("length"))
        .selectExpr(
            "name.*",
            "wanted",
            f"shiftleft(1, int({log2_stride})) AS stride",
            f"ceil({containment!r} * size(wanted)) AS needed",
        ),
        usable="count(*)",
        similarity=f"min(double(needed) / ({_STRIDES_PER_WINDOW} * stride + size(wanted) - needed))",
    )
    if not templates or metrics["usable"] < len(templates):
        raise ValueError(
            f"There must be templates, each of at least {shingle_words} words"
        )
    return catalogue, metrics["similarity"]


def _find_candidate_windows(
    docs: DataFrame, catalogue: DataFrame, shingle_words: int
) -> DataFrame:
    """Return windows with enough template shingles to match, with their ordered ``shingles`` and ``positions``."""
    stride_thresholds = catalogue.groupBy("stride").agg(F.min("needed")).collect()
    stride_thresholds = ", ".join(
        f"named_struct('stride', {stride}, 'least', {min_hits})"
        for stride, min_hits in stride_thresholds
    )
    template_shingles = catalogue.selectExpr("explode(wanted) AS shingle")
    last_window = "position DIV stride"
    return (
        _hash_shingles(docs, "doc_id", shingle_words)
        .join(F.broadcast(template_shingles), "shingle", "left_semi")
        .selectExpr("*", f"inline(array({stride_thresholds}))")
        .withColumn(
            "window",
            F.expr(
                f"explode(sequence(greatest({last_window} - {_STRIDES_PER_WINDOW - 1}, 0), {last_window}))"
            ),
        )
        .groupBy("doc_id", "version", "stride", "least", "window")
        .agg(F.expr("sort_array(collect_set((position, shingle))) AS hits"))
        .filter("size(hits) >= least")
        .selectExpr(
            "doc_id",
            "stride",
            "hits.position AS positions",
            "hits.shingle AS shingles",
            "xxhash64(stride, hits.shingle) AS content",
        )
    )


def _with_lsh_bands(
    df: DataFrame, shingles_col: str, num_bands: int, rows_per_band: int
) -> DataFrame:
    minhashes = ", ".join(
        f"array_min(transform({shingles_col}, s -> xxhash64(s, n, {row})))"
        for row in range(rows_per_band)
    )
    band_keys = (
        f"transform(sequence(1, {num_bands}), n -> xxhash64(stride, n, {minhashes}))"
    )
    return df.withColumn("band", F.expr(f"explode({band_keys})"))


def _suppress_overlapping_matches(matches: DataFrame) -> DataFrame:
    """Keep the best match per document and licence, dropping matches mostly overlapped by a higher-scoring one."""
    best_matches = matches.groupBy("doc_id", "template").agg(
        F.expr(
            "max((merit, -first_word AS earliness, first_word, last_word, containment, license)) AS best"
        )
    )
    overlap = (
        "least(a.last_word, b.last_word) - greatest(a.first_word, b.first_word) + 1"
    )
    is_suppressed = f"exists(found, b -> b.merit > a.merit AND 2 * ({overlap}) > a.last_word - a.first_word + 1)"
    is_duplicate_license = "exists(standing, b -> b.license = a.license AND b > a)"
    return (
        best_matches.groupBy("doc_id")
        .agg(F.collect_set("best").alias("found"))
        .selectExpr("doc_id", f"filter(found, a -> NOT {is_suppressed}) AS standing")
        .selectExpr(
            "doc_id", f"inline(filter(standing, a -> NOT {is_duplicate_license}))"
        )
        .select("doc_id", "license", "containment", "first_word", "last_word")
    )


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = COMMON_LICENSES,
    containment: float = 0.8,
    shingle_words: int = 3,
    rows_per_band: int = 2,
    miss_probability: float = 1e-4,
) -> DataFrame:
    """Detect licences in each full text. Return ``doc_id``, ``license``, ``containment``, ``first_word``, ``last_word``.

    A template matches if a single window contains at least the fraction ``containment`` of its shingles,
    ignoring case, punctuation and line breaks. Shingles are short to catch short notices such as
    "All rights reserved". The band count is chosen so that even the least similar matching window is
    missed with at most ``miss_probability``. Word positions are zero-based.

    When related templates match the same passage, such as two versions of a licence, the one with the highest
    score (shingles present minus shingles missing) is kept; ties keep both. Each licence is reported once per
    ``doc_id``, including null, at its best and then earliest match, so duplicate rows do not affect the result.
    Texts without a licence, including null and empty texts, produce no rows. Other columns are ignored.
    """
    if not 0 < containment <= 1 or not 0 < miss_probability < 1:
        raise ValueError("containment and miss_probability must be shares above 0")
    catalogue, min_similarity = _build_template_catalogue(
        docs.sparkSession, templates, shingle_words, containment
    )
    lsh_params = (
        required_band_count(min_similarity, rows_per_band, miss_probability),
        rows_per_band,
    )
    windows = materialise(_find_candidate_windows(docs, catalogue, shingle_words))

    distinct_windows = materialise(
        windows.select("content", "stride", "shingles").distinct()
    )
    candidates = (
        _with_lsh_bands(
            repartition_for_compute(distinct_windows, ["content"]),
            "shingles",
            *lsh_params,
        )
        .join(
            F.broadcast(
                _with_lsh_bands(catalogue, "wanted", *lsh_params).select(
                    "band", "template"
                )
            ),
            "band",
        )
        .select("content", "template")
        .distinct()
    )
    verified = materialise(
        candidates.join(distinct_windows, "content")
        .join(F.broadcast(catalogue.drop("stride")), "template")
        .withColumn("shared", F.array_intersect("shingles", "wanted"))
        .filter("size(shared) >= needed")
        .selectExpr(
            "content",
            "template",
            "license",
            "size(shared) / size(wanted) AS containment",
            "2 * size(shared) - size(wanted) AS merit",
            "int(array_position(shingles, shared[0])) AS first_hit",
            "int(array_position(shingles, element_at(shared, -1))) AS last_hit",
        )
    )
    matches = lookup_join(
        windows.select("doc_id", "content", "positions"), verified, ["content"]
    ).selectExpr(
        "*",
        "element_at(positions, first_hit) AS first_word",
        f"element_at(positions, last_hit) + {shingle_words - 1} AS last_word",
    )
    return _suppress_overlapping_matches(matches)
