"""Toxicity scoring with a factorization machine over hashed terms (words and their stems).

The model learns pairwise interactions as well as per-term weights, so an insult combined with a
mention of a group can contribute more than the two separately. Spark hashes the terms in a sample of
labelled documents and selects those most predictive of the label. The model is fitted on a bounded-size
term presence matrix and then scores every document without a shuffle.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from highground.llm import factorization
from highground.llm.batches import batch_call
from highground.llm.expressions import valid_text
from highground.llm.factorization import FactorizationMachine, SparseBinaryMatrix
from highground.llm.sampling import sample_training_texts
from highground.llm.terms import hashed_terms

# The largest G statistic expected by chance among about 100,000 terms.
_G_TEST_THRESHOLD = 20.0

# The log-odds of toxicity when there are no training labels.
_DEFAULT_BIAS = -5.0


def _lookup_term_indices(texts: pa.Array, vocabulary: np.ndarray) -> pa.Array:
    """Return the indices of each text's terms in the sorted vocabulary."""
    hashes = hashed_terms(texts, only=vocabulary)
    return pa.ListArray.from_arrays(
        hashes.offsets, np.searchsorted(vocabulary, hashes.values).astype(np.int32)
    )


def _build_presence_matrix(
    term_indices: pa.Array | pa.ChunkedArray,
) -> SparseBinaryMatrix:
    row_indices = np.repeat(
        np.arange(len(term_indices)), pc.list_value_length(term_indices).to_numpy()
    )
    return SparseBinaryMatrix(
        row_indices,
        pc.list_flatten(term_indices).to_numpy().astype(np.intp),
        len(term_indices),
    )


def _score(texts: pa.Array, model: ToxicityModel) -> pa.Array:
    return pa.array(
        model.machine.probabilities(
            _build_presence_matrix(_lookup_term_indices(texts, model.vocabulary))
        )
    )


@dataclass(frozen=True)
class ToxicityModel:
    """The selected term hashes and the factorization machine fitted by :func:`fit_toxicity_model`."""

    vocabulary: np.ndarray
    machine: FactorizationMachine

    def score(self, docs: DataFrame, threshold: float = 0.3) -> DataFrame:
        """Return ``doc_id``, a ``score`` in [0, 1] and ``predicted`` (1 if ``score >= threshold``) per row.

        The score depends only on the full text. Null or empty texts score the same as a text with no
        vocabulary terms. Duplicate rows and rows with a null id are kept, other columns are ignored, and
        empty input gives an empty result.
        """
        scored = docs.select(
            "doc_id",
            batch_call(_score, "double", valid_text(), model=self).alias("score"),
        )
        return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def _select_top_terms(
    sample: DataFrame, num_toxic: int, num_clean: int, max_terms: int
) -> pa.Table:
    """Select the terms with the highest G statistic (``evidence``) against the label, breaking ties by hash."""

    def log_likelihood_sql(positives: str, negatives: str) -> str:
        return " + ".join(
            f"IF({n} = 0, 0, {n} * ln({n} / ({positives} + {negatives})))"
            for n in (positives, negatives)
        )

    split_log_likelihood = f"{log_likelihood_sql('ones', 'zeros')} + {log_likelihood_sql(f'({num_toxic} - ones)', f'({num_clean} - zeros)')}"
    counts = (
        sample.select(
            "label",
            F.explode(batch_call(hashed_terms, "array<int>", "text")).alias("term"),
        )
        .groupBy("term")
        .agg(
            F.expr("count_if(label = 1) AS ones"),
            F.expr("count_if(label = 0) AS zeros"),
        )
    )
    g_stats = counts.selectExpr(
        "term",
        f"2 * ({split_log_likelihood} - ({log_likelihood_sql(str(num_toxic), str(num_clean))})) AS evidence",
    )
    return (
        g_stats.dropna()
        .orderBy(F.desc("evidence"), "term")
        .limit(max_terms)
        .toArrow()
        .sort_by("term")
    )


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = 20_000,
    max_terms: int = 2048,
    rank: int = 8,
) -> ToxicityModel:
    """Fit a model of the ``toxic`` column of ``labels`` on a sample of at most ``max_rows`` documents.

    The sample is deduplicated and favours the minority class, and the bias term is corrected accordingly.
    At most ``max_terms`` terms get a weight and ``rank`` latent factors. Labels that are null or match no
    document are ignored, and a document with several labels is toxic if any of them is positive. Without
    labels, every text scores near 0.
    """
    labels = (
        labels.filter("toxic IS NOT NULL")
        .groupBy(F.expr("bigint(doc_id) AS doc_id"))
        .agg(F.expr("max(int(double(toxic) > 0)) AS label"))
        .join(docs.select("doc_id").distinct(), "doc_id", "left_semi")
    )
    sample = sample_training_texts(labels, docs, max_rows)
    counts = sample.selectExpr(
        "count_if(label = 1) AS toxic",
        "count_if(label = 0) AS clean",
        "max(population * label) AS all_toxic",
        "max(population * (1 - label)) AS all_clean",
    ).first()
    if not counts["toxic"] + counts["clean"]:
        return ToxicityModel(
            np.zeros(0, np.int32),
            FactorizationMachine(_DEFAULT_BIAS, np.zeros(0), np.zeros((rank, 0))),
        )

    top_terms = _select_top_terms(sample, counts["toxic"], counts["clean"], max_terms)
    vocabulary = top_terms["term"].to_numpy()
    term_indices = batch_call(
        _lookup_term_indices, "array<int>", "text", vocabulary=vocabulary
    )
    train_data = (
        sample.select("doc_id", "label", term_indices.alias("known"))
        .toArrow()
        .sort_by("doc_id")
    )
    # Adaptive lasso: the lower a term's G statistic relative to chance, the higher its penalty.
    penalties = (_G_TEST_THRESHOLD / (1 + top_terms["evidence"].to_numpy())) ** 2
    machine = factorization.fit(
        _build_presence_matrix(train_data["known"]),
        train_data["label"].to_numpy(),
        penalties,
        rank,
    )
    if counts["toxic"] and counts["clean"]:
        machine.bias += math.log(
            counts["all_toxic"]
            / counts["toxic"]
            * counts["clean"]
            / counts["all_clean"]
        )
    return ToxicityModel(vocabulary, machine)
