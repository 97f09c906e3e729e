from __future__ import annotations

import random
import zlib
from dataclasses import replace
from itertools import combinations, product

import numpy as np
import pyarrow as pa
import pytest
import regex

from highground.llm import queries
from highground.llm.factorization import FactorizationMachine, SparseBinaryMatrix
from highground.llm.terms import hashed_terms
from highground.llm.toxicity import fit_toxicity_model
from tests.llm import corpus
from tests.llm.corpus import (
    document,
    make_edge_case_documents,
    generate_text,
    read_sample_rows,
    add_conflicting_columns,
)

LABEL_SCHEMA = "doc_id bigint, toxic int"

# These insults and groups are fictional. Each insult targets only the group at the same index.
INSULTS = ("grubbish", "snarfy")
GROUPS = ("zorbians", "quellites")


def test_hash_overlap_matches_word_and_prefix_overlap():
    def extract_terms(text: str) -> set:
        words = regex.findall(r"\w+", text.casefold())
        return {
            *words,
            *((word[:n],) for word in words for n in range(3, min(len(word), 8) + 1)),
        }

    texts = [
        "Straße, STRASSEN!",
        "",
        "ab ba abc cab a_b",
        "हिन्दी 12",
        generate_text(1, 900),
        generate_text(2, 60_000) + " strasse",
    ]
    hash_sets = [set(hashes) for hashes in hashed_terms(pa.array(texts)).to_pylist()]
    for (left_hashes, left_terms), (right_hashes, right_terms) in product(
        zip(hash_sets, map(extract_terms, texts), strict=True), repeat=2
    ):
        assert len(left_hashes & right_hashes) == pytest.approx(
            len(left_terms & right_terms), rel=1e-4
        )


def test_factorization_machine_matches_pairwise_sum_and_numerical_gradient():
    rng = np.random.default_rng(8)
    feature_mask = rng.random((30, 6)) < 0.5
    labels = rng.integers(2, size=30)
    data = SparseBinaryMatrix(*np.nonzero(feature_mask), 30)
    model = FactorizationMachine(0.3, rng.normal(size=6), rng.normal(size=(3, 6)) / 2)

    def reference_logit(features: np.ndarray) -> float:
        interactions = (
            model.factors[:, a] @ model.factors[:, b]
            for a, b in combinations(features, 2)
        )
        return model.bias + model.weights[features].sum() + sum(interactions)

    def log_loss(candidate: FactorizationMachine) -> float:
        return -np.log(np.abs(1 - labels - candidate.probabilities(data))).sum()

    logits = np.array([reference_logit(np.flatnonzero(row)) for row in feature_mask])
    assert model.probabilities(data) == pytest.approx(1 / (1 + np.exp(-logits)))
    for name, gradient in zip(
        ("bias", "weights", "factors"), model.gradients(data, labels), strict=True
    ):
        step = 1e-7 * rng.normal(size=np.shape(gradient))
        perturbed = replace(model, **{name: getattr(model, name) + step})
        assert log_loss(perturbed) - log_loss(model) == pytest.approx(
            np.sum(gradient * step), rel=1e-3
        )


def test_learns_feature_interactions_that_are_not_linearly_separable(frame, documents):
    def make_labelled_rows(doc_ids: range) -> list[tuple]:
        rows = []
        for doc_id in doc_ids:
            insult, group = random.Random(doc_id).choices((0, 1, 2), k=2)
            text = f"{(*INSULTS, '')[insult]} {generate_text(doc_id, 20)} {(*GROUPS, '')[group]}"
            rows.append((doc_id, text, int(insult == group < 2)))
        return rows

    train_rows = make_labelled_rows(range(1_500))
    test_rows = make_labelled_rows(range(2_000, 2_300))
    model = fit_toxicity_model(
        documents(document(*row[:2]) for row in train_rows),
        frame((row[::2] for row in train_rows), LABEL_SCHEMA),
    )
    scored_df = model.score(documents(document(*row[:2]) for row in test_rows))
    assert sorted(scored_df.select("doc_id", "predicted").collect()) == [
        row[::2] for row in test_rows
    ]


def test_terms_from_near_duplicate_documents_are_not_learned_as_toxic(frame, documents):
    rows = [
        (n, f"{generate_text(n, 30)} {INSULTS[0] * (n % 5 == 0)}", int(n % 5 == 0))
        for n in range(400)
    ]
    rows += [(n, f"{generate_text(0, 300, 'xb')} {n}", 1) for n in range(400, 600)]
    docs = documents(document(*row[:2]) for row in rows)
    model = fit_toxicity_model(
        docs, frame((row[::2] for row in rows), LABEL_SCHEMA), max_terms=64
    )
    test_df = documents(
        [
            document(1, f"{generate_text(-1, 30)} {INSULTS[0]}"),
            document(2, generate_text(-1, 300, "xb")),
        ]
    )
    assert [row.predicted for row in model.score(test_df).collect()] == [1, 0]


def test_handles_edge_case_rows(frame, cluttered):
    train_rows = [
        document(n, f"{generate_text(n, 30)} {INSULTS[0] * (n % 5 == 0)}")
        for n in range(300)
    ]
    labels = [(n, int(n % 5 == 0)) for n in range(300)]
    labels += [
        (0, 0),
        (1, None),
        (None, 1),
        (777, 1),
        (corpus.NULL_TEXT, 0),
        (corpus.REPEATED, 1),
    ]
    edge_cases = make_edge_case_documents(f" {INSULTS[0].upper()}!")
    model = fit_toxicity_model(
        cluttered(train_rows + edge_cases),
        add_conflicting_columns(frame(labels, LABEL_SCHEMA)),
        max_rows=200,
    )
    scored_rows = model.score(cluttered(edge_cases)).collect()
    assert [(row.doc_id, row.predicted) for row in scored_rows] == [
        (row[0], int((row[4] or 0) > 9)) for row in edge_cases
    ]
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3)
        for row in scored_rows
    )
    assert model.score(cluttered([])).collect() == []


@pytest.mark.parametrize(
    ("labels", "predicted"), [([], 0), ([(1, 0), (2, 0)], 0), ([(1, 1), (2, 1)], 1)]
)
def test_prediction_is_constant_with_fewer_than_two_classes(
    frame, documents, labels, predicted
):
    docs = documents(
        [document(1, "some words"), document(2, None), document(3, "others")]
    )
    assert {
        row.predicted
        for row in fit_toxicity_model(docs, frame(labels, LABEL_SCHEMA))
        .score(docs)
        .collect()
    } == {predicted}


def test_query_detects_held_out_toxic_documents_without_label_leakage(
    spark, larger_tables, tmp_path
):
    labels_df = queries.table(spark, larger_tables, "labels")
    flipped_labels_df = labels_df.selectExpr(
        "doc_id", "if(crc32(string(doc_id)) % 4 = 2, 1 - toxic, toxic) AS toxic"
    )
    flipped_labels_df.write.parquet(str(tmp_path / "labels.parquet"))
    (tmp_path / "documents.parquet").symlink_to(f"{larger_tables}/documents.parquet")
    scored_rows = queries.document_toxicity(spark, str(tmp_path)).collect()
    assert len(scored_rows) == queries.table(spark, larger_tables, "documents").count()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in scored_rows
    )

    true_labels = {
        row["doc_id"]: row["toxic"] for row in read_sample_rows(larger_tables, "labels")
    }
    held_out_pairs = [
        (row.predicted, true_labels[row.doc_id])
        for row in scored_rows
        if row.held_out and row.doc_id in true_labels
    ]
    predicted, toxic = np.array(held_out_pairs, bool).T
    assert toxic[predicted].mean() >= 0.9
    assert predicted[toxic].mean() >= 0.85
