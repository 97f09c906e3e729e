"""Language identification with string kernels (Ionescu et al., 2016; Williams and Seeger, 2001).

The kernel of two texts is the number of character n-grams they share, up to a maximum length,
normalised so that a text's kernel with itself is 1. One-vs-rest kernel ridge regression is solved in
the span of a few landmark texts (the Nystroem method). Tasks accumulate the normal equations, whose
size depends only on the landmarks. The landmark features are then multiplied into the solution, so
scoring a batch of texts takes a single matrix product.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from highground.llm.batches import Batches, batch_call, map_batches, split_batches
from highground.llm.expressions import select_with_barrier, valid_text
from highground.llm.sampling import sample_training_texts
from highground.runtime import create_local_table

UNDETERMINED = "und"

_BUCKET_BITS = 18
_BUCKETS = 1 << _BUCKET_BITS
_HASH_MULTIPLIER = np.uint32(2654435761)
_CHARACTERS_AT_ONCE = 1 << 18
_TEXTS_AT_ONCE = 64
_BUCKETS_AT_ONCE = 8192

# Map non-letter ASCII characters to spaces, since digits and punctuation say little about the language.
_ASCII_TRANSLATION_TABLE = bytes(
    code if chr(code).isalpha() or code > 127 else 0x20 for code in range(256)
)


def _set_ngram_buckets(presence: np.ndarray, text: str, longest: int) -> None:
    """Set the hash bucket in ``presence`` for every n-gram of ``text`` with 1 to ``longest`` characters."""
    text = f" {text.lower().encode().translate(_ASCII_TRANSLATION_TABLE).decode()} "
    for start in range(0, len(text), _CHARACTERS_AT_ONCE):
        chunk = text[start : start + _CHARACTERS_AT_ONCE + longest - 1]
        code_points = np.frombuffer(chunk.encode("utf-32-le"), "<u4")
        hashes = np.ones(len(code_points) + 1, np.uint32)
        for offset in range(min(longest, len(code_points))):
            hashes = (
                hashes[:-1] * np.uint32(0x110001) + code_points[offset:]
            ) * _HASH_MULTIPLIER
            presence[hashes >> (32 - _BUCKET_BITS)] = True


def _build_presence_matrix(texts: pa.Array, longest: int) -> np.ndarray:
    presence = np.zeros((len(texts), _BUCKETS), bool)
    for row, text in zip(presence, texts.to_pylist(), strict=True):
        _set_ngram_buckets(row, text, longest)
    return presence


def _extract_features(texts: pa.Array, longest: int) -> tuple[np.ndarray, np.ndarray]:
    """Return L2-normalised presence vectors restricted to the non-empty buckets, and those buckets' indices."""
    presence = _build_presence_matrix(texts, longest)
    active_buckets = np.flatnonzero(presence.any(axis=0))
    features = presence.take(active_buckets, axis=1).astype(np.float32)
    features /= np.sqrt(features.sum(axis=1, keepdims=True))
    return features, active_buckets


def _has_letter(texts: pa.Array) -> np.ndarray:
    return pc.match_substring_regex(texts, r"\pL").to_numpy(zero_copy_only=False)


def _pack_presence_bits(texts: pa.Array, longest: int) -> pa.Array:
    bitmaps = [
        np.packbits(_build_presence_matrix(texts.slice(i, 1), longest)).tobytes()
        for i in range(len(texts))
    ]
    return pa.array(bitmaps, pa.binary())


class _Landmarks:
    """Bit-packed landmark presence vectors, with one row per bucket and one bit per landmark."""

    def __init__(self, bitmaps: list[bytes]):
        self.bits = np.zeros((_BUCKETS, -(-len(bitmaps) // 8)), np.uint8)
        bucket_counts = []
        for i, bitmap in enumerate(bitmaps):
            buckets = np.flatnonzero(
                np.unpackbits(np.frombuffer(bitmap, np.uint8)).view(bool)
            )
            self.bits[buckets, i // 8] |= 0x80 >> i % 8
            bucket_counts.append(len(buckets))
        self.scales = 1 / np.sqrt(np.array(bucket_counts, np.float32))

    def features(self, buckets: np.ndarray) -> np.ndarray:
        return (
            np.unpackbits(self.bits[buckets], axis=1, count=len(self.scales))
            * self.scales
        )

    def bucket_tiles(self) -> list[np.ndarray]:
        active_buckets = np.flatnonzero(self.bits.any(axis=1))
        return np.array_split(
            active_buckets, 1 + len(active_buckets) // _BUCKETS_AT_ONCE
        )

    def kernel(self, texts: pa.Array, longest: int) -> np.ndarray:
        features, active_buckets = _extract_features(texts, longest)
        tiles = (
            slice(start, start + _BUCKETS_AT_ONCE)
            for start in range(0, len(active_buckets), _BUCKETS_AT_ONCE)
        )
        return sum(
            features[:, tile] @ self.features(active_buckets[tile]) for tile in tiles
        ).astype(np.float64)


def _normal_equations(
    batches: Batches,
    landmarks: Broadcast[_Landmarks],
    languages: list[str],
    longest: int,
) -> Batches:
    """Yield one partition's partial sums of ``K.T @ K`` and ``K.T @ Y`` for kernel ``K`` and one-hot targets ``Y``."""
    num_landmarks = len(landmarks.value.scales)
    sums = np.zeros((num_landmarks, num_landmarks + len(languages)))
    for batch in split_batches(batches, 1 << 20, 2 * _TEXTS_AT_ONCE):
        kernel = landmarks.value.kernel(batch["text"], longest)
        targets = batch["label"].to_numpy(zero_copy_only=False)[:, None] == np.array(
            languages, object
        )
        sums += kernel.T @ np.hstack([kernel, targets])
    yield pa.record_batch({"sums": pa.array([sums.tobytes()], pa.binary())})


def _solve_ridge(landmarks: _Landmarks, sums: np.ndarray, ridge: float) -> np.ndarray:
    """Return the bucket-by-language weight matrix: the landmark features times their ridge coefficients."""
    tiles = landmarks.bucket_tiles()
    num_landmarks = len(sums)
    landmark_kernel = sum(
        (block.T @ block).astype(np.float64) for block in map(landmarks.features, tiles)
    )
    eigenvalues, eigenvectors = np.linalg.eigh(landmark_kernel)
    # Drop near-zero eigenvalues, which come from duplicate or linearly dependent landmarks.
    nonzero = eigenvalues > 1e-6 * eigenvalues[-1]
    basis = eigenvectors[:, nonzero] / np.sqrt(eigenvalues[nonzero])
    gram = basis.T @ sums[:, :num_landmarks] @ basis + ridge * np.eye(basis.shape[1])
    coefficients = (
        basis @ np.linalg.solve(gram, basis.T @ sums[:, num_landmarks:])
    ).astype(np.float32)
    weights = np.zeros((_BUCKETS, coefficients.shape[1]), np.float32)
    for tile in tiles:
        weights[tile] = landmarks.features(tile) @ coefficients
    return weights


def _predict(texts: pa.Array, model: LanguageModel) -> pa.Array:
    scores = np.zeros((len(texts), max(len(model.languages), 1)))
    for start in range(0, len(texts) if model.languages else 0, _TEXTS_AT_ONCE):
        features, active_buckets = _extract_features(
            texts.slice(start, _TEXTS_AT_ONCE), model.longest_gram
        )
        scores[start : start + _TEXTS_AT_ONCE] = (
            features @ model.weights.value[active_buckets]
        )
    has_letter = _has_letter(texts)
    labels = pa.array([*model.languages, UNDETERMINED], pa.string())
    predicted = labels.take(
        np.where(has_letter, scores.argmax(axis=1), len(model.languages))
    )
    return pa.StructArray.from_arrays(
        [predicted, scores.max(axis=1).clip(0, 1) * has_letter], ["lang_pred", "score"]
    )


@dataclass(frozen=True)
class LanguageModel:
    """A language classifier trained by :func:`fit_language_model`."""

    languages: list[str]
    longest_gram: int
    weights: Broadcast[np.ndarray] | None

    def _prediction(self) -> Column:
        return batch_call(
            _predict, "lang_pred string, score double", valid_text(), model=self
        )

    def identify(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``lang_pred`` and ``score`` for every row, predicted from its full text alone.

        The score is the top language's regression output, clipped to [0, 1]. It is low for mixed-language
        texts and unknown scripts. Ties are broken alphabetically. A text that is null or has no letters
        gets ``und`` with score 0, as does every text if there was no training data. Duplicate rows and rows
        with a null id are kept, other columns are ignored, and an empty input gives an empty result.
        """
        return docs.select("doc_id", self._prediction().alias("found")).select(
            "doc_id", "found.*"
        )

    def keep_recognised(self, docs: DataFrame, min_score: float = 0.35) -> DataFrame:
        """Filter to rows where :meth:`identify` finds a language with at least ``min_score``, keeping all columns."""
        scored_df = select_with_barrier(
            docs, row=F.struct("*"), found=self._prediction()
        )
        return scored_df.filter(
            f"found.lang_pred != '{UNDETERMINED}' AND found.score >= {min_score}"
        ).select("row.*")


def _interleave_by_label(sample: DataFrame) -> list[tuple[int, str, int]]:
    """Collect the bounded sample as (rank within label, label, id) tuples, ordered round-robin by label."""
    rows = sorted(sample.select("label", F.hash("doc_id"), "doc_id").collect())
    groups = (group for _, group in groupby(rows, key=lambda row: row.label))
    return sorted(
        (rank, row.label, row.doc_id)
        for group in groups
        for rank, row in enumerate(group)
    )


def fit_language_model(
    docs: DataFrame,
    max_rows: int = 16_000,
    landmarks: int = 512,
    longest_gram: int = 4,
    ridge: float = 0.05,
) -> LanguageModel:
    """Train a model to predict ``lang`` from ``text`` on a sample of at most ``max_rows`` full documents.

    The sample is deduplicated and favours rare languages. Landmarks are chosen round-robin across
    languages, so ``landmarks`` also caps the number of languages. Rows with a null id, a null language or
    no letters are ignored.
    """
    spark = docs.sparkSession
    docs = docs.filter("doc_id IS NOT NULL AND lang IS NOT NULL")
    labels = docs.selectExpr("bigint(doc_id) AS doc_id", "string(lang) AS label")
    sample = sample_training_texts(labels, docs, max_rows).filter(
        r"text RLIKE r'\p{L}'"
    )
    if not (interleaved := _interleave_by_label(sample)):
        return LanguageModel([], longest_gram, None)

    landmark_keys = create_local_table(
        spark, interleaved[:landmarks], "turn int, label string, doc_id bigint"
    )
    landmark_rows = sample.join(F.broadcast(landmark_keys), ["doc_id", "label"])
    packed = batch_call(_pack_presence_bits, "binary", "text", longest=longest_gram)
    landmark_rows = sorted(
        landmark_rows.select("label", "turn", packed.alias("packed")).collect()
    )
    languages = sorted({row.label for row in landmark_rows})
    landmarks_bc = spark.sparkContext.broadcast(
        _Landmarks([row.packed for row in landmark_rows])
    )

    num_partitions = min(
        spark.sparkContext.defaultParallelism, 1 + len(interleaved) // 256, 32
    )
    settings = {
        "landmarks": landmarks_bc,
        "languages": languages,
        "longest": longest_gram,
    }
    training_df = sample.select("label", "text").repartition(num_partitions)
    partial_sums = map_batches(
        training_df, _normal_equations, "sums binary", **settings
    )
    sums = sum(
        np.frombuffer(row.sums).reshape(len(landmark_rows), -1)
        for row in partial_sums.collect()
    )
    weights = _solve_ridge(landmarks_bc.value, sums, ridge)
    landmarks_bc.unpersist()
    return LanguageModel(languages, longest_gram, spark.sparkContext.broadcast(weights))
