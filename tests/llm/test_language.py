from __future__ import annotations

import zlib

import numpy as np
import pytest

from highground.llm import queries
from highground.llm.language import fit_language_model
from tests.llm import corpus
from tests.llm.corpus import (
    SYLLABLES,
    document,
    make_edge_case_documents,
    generate_text,
    read_sample_rows,
)

LANGUAGES = sorted(SYLLABLES)


def make_labelled_documents(
    count: int, num_words: int, first_id: int = 0
) -> list[tuple]:
    doc_ids = range(first_id, first_id + count)
    return [
        document(n, generate_text(n, num_words, LANGUAGES[n % 3]), LANGUAGES[n % 3])
        for n in doc_ids
    ]


@pytest.fixture(scope="module")
def model(cluttered):
    return fit_language_model(
        cluttered([*make_labelled_documents(150, 40), *make_edge_case_documents()]),
        landmarks=48,
    )


def test_scores_match_kernel_ridge_regression_when_all_texts_are_landmarks(documents):
    def compute_kernel(left_rows: list[tuple], right_rows: list[tuple]) -> np.ndarray:
        left_ngrams, right_ngrams = (
            [
                {
                    f" {row[1]} "[i : i + n]
                    for n in (1, 2, 3)
                    for i in range(row[4] + 3 - n)
                }
                for row in rows
            ]
            for rows in (left_rows, right_rows)
        )
        return np.array(
            [
                [len(a & b) / np.sqrt(len(a) * len(b)) for b in right_ngrams]
                for a in left_ngrams
            ]
        )

    train_rows = make_labelled_documents(24, 6)
    test_rows = make_labelled_documents(15, 3, first_id=100)
    targets = np.array([[row[2] == lang for lang in LANGUAGES] for row in train_rows])
    expected = compute_kernel(test_rows, train_rows) @ np.linalg.solve(
        compute_kernel(train_rows, train_rows) + 0.3 * np.eye(24), targets
    )
    predictions = sorted(
        fit_language_model(documents(train_rows), longest_gram=3, ridge=0.3)
        .identify(documents(test_rows))
        .collect()
    )
    assert [row.lang_pred for row in predictions] == [
        LANGUAGES[lang_index] for lang_index in expected.argmax(axis=1)
    ]
    assert [row.score for row in predictions] == pytest.approx(
        expected.max(axis=1), abs=0.01
    )


def test_learns_rare_language_from_small_sample(documents):
    rows = [
        document(n, generate_text(n, 30, lang), lang)
        for n, lang in enumerate(["xa"] * 2_000 + ["xb"] * 25)
    ]
    fitted_model = fit_language_model(documents(rows), max_rows=100, landmarks=16)
    assert (
        fitted_model.identify(documents([document(1, generate_text(-1, 30, "xb"))]))
        .first()
        .lang_pred
        == "xb"
    )


def test_long_text_is_not_truncated(documents, model):
    text = "bado " * 100_000 + generate_text(1, 300, "xb")
    assert model.identify(documents([document(1, text)])).first().lang_pred == "xb"


def test_handles_edge_case_rows(cluttered, model):
    docs_df = cluttered(
        [
            *make_edge_case_documents(),
            document(1, "12 + 3 = 15 … ½"),
            document(2, "これは日本語の文章です"),
        ]
    )
    predictions = (
        model.identify(docs_df)
        .filter("NOT doc_id <=> 2")
        .orderBy("doc_id", "score")
        .collect()
    )
    assert [(row.doc_id, row.lang_pred) for row in predictions] == [
        (None, "und"),
        (None, "xa"),
        *(
            (doc_id, "und")
            for doc_id in (1, corpus.NULL_TEXT, corpus.EMPTY_TEXT, corpus.BLANK_TEXT)
        ),
        *(
            (doc_id, "xa")
            for doc_id in (
                corpus.LONG_TEXT,
                corpus.UNLABELLED,
                corpus.REPEATED,
                corpus.REPEATED,
            )
        ),
    ]
    assert all(
        row.score == 0 if row.lang_pred == "und" else 0.5 < row.score <= 1
        for row in predictions
    )

    recognised_df = model.keep_recognised(docs_df)
    assert recognised_df.columns == docs_df.columns
    assert recognised_df.select("doc_id").orderBy("doc_id").collect() == [
        row[:1] for row in predictions if row.score
    ]


def test_handles_empty_input(documents, model):
    assert model.identify(documents([])).collect() == []
    assert fit_language_model(documents([])).identify(
        documents(make_labelled_documents(1, 9))
    ).collect() == [(0, "und", 0)]


def test_breaks_language_ties_alphabetically(documents):
    docs_df = documents([document(1, "bado", "xb"), document(2, "bado", "xa")])
    assert [
        row.lang_pred for row in fit_language_model(docs_df).identify(docs_df).collect()
    ] == ["xa", "xa"]


def test_query_is_accurate_on_held_out_documents_without_label_leakage(
    spark, tables, tmp_path
):
    docs_df = queries.table(spark, tables, "documents")
    mislabelled_df = docs_df.selectExpr(
        "* EXCEPT (lang)", "if(crc32(string(doc_id)) % 4 = 2, 'wrong', lang) AS lang"
    )
    mislabelled_df.write.parquet(str(tmp_path / "documents.parquet"))
    true_labels = {
        row["doc_id"]: row["lang"] for row in read_sample_rows(tables, "documents")
    }
    predictions = queries.document_languages(spark, str(tmp_path)).collect()

    assert sorted(row[:2] for row in predictions) == [
        (n, zlib.crc32(b"%d" % n) % 4 == 2) for n in sorted(true_labels)
    ]
    assert {row.lang_pred for row in predictions} == set(true_labels.values())
    assert (
        np.mean(
            [
                row.lang_pred == true_labels[row.doc_id]
                for row in predictions
                if row.held_out
            ]
        )
        >= 0.99
    )
