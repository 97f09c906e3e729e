from __future__ import annotations

from collections import Counter

import pytest

import corpus_pipeline
from corpus_pipeline import STAGES
from tests.llm import corpus
from tests.llm.corpus import (
    document,
    make_edge_case_documents,
    generate_text,
    read_sample_rows,
)
from tests.llm.test_packing import expected_chunks, sequences

CLEAN_DOCUMENTS = [
    document(n, generate_text(n, 300), "xa", "web") for n in range(1, 160)
]
CLEAN_DOCUMENTS += [
    document(n, generate_text(n, 300, "xb"), "xb", "books") for n in range(160, 200)
]

FOREIGN, NUMBERS, COPY, NEAR_COPY, LEAK = range(500, 505)
BAD_DOCUMENTS = [
    document(FOREIGN, "これは日本語の文章です。" * 20, None),
    document(NUMBERS, "1 2 3 " * 50),
    document(COPY, CLEAN_DOCUMENTS[0][1]),
    document(NEAR_COPY, CLEAN_DOCUMENTS[1][1].upper().replace(" ", "\n")),
    # The password and key are fake test values.
    document(
        LEAK,
        f"{generate_text(LEAK, 300, 'xb')} password = hunter22 q8ZxK2vJ0pTm7WbR4nYc9LsD",
        "xb",
        "books",
    ),
]


def ids(rows: list[tuple]) -> Counter:
    return Counter(row[0] for row in rows)


@pytest.fixture(scope="module")
def staged(spark, cluttered, tmp_path_factory):
    """Return the input rows, then each stage's output rows. Each stage reads the previous stage's Parquet output."""
    stage_dir = tmp_path_factory.mktemp("stages")
    docs = cluttered(CLEAN_DOCUMENTS + BAD_DOCUMENTS + make_edge_case_documents())
    input_dtypes = docs.dtypes
    results = [docs.collect()]
    for name, stage in STAGES:
        assert docs.dtypes == input_dtypes
        stage(spark, docs, str(stage_dir)).write.parquet(str(stage_dir / name))
        docs = spark.read.parquet(str(stage_dir / name))
        results.append(docs.collect())
    return results


def test_language_filter_drops_only_unknown_language_documents(staged):
    rejected_ids = [
        FOREIGN,
        NUMBERS,
        corpus.NULL_TEXT,
        corpus.EMPTY_TEXT,
        corpus.BLANK_TEXT,
        None,
    ]
    assert ids(staged[0]) - ids(staged[1]) == Counter(rejected_ids)
    assert Counter(staged[1]) <= Counter(staged[0])


def test_deduplication_keeps_one_document_per_cluster(staged):
    assert ids(staged[1]) - ids(staged[2]) == Counter(
        [COPY, NEAR_COPY, corpus.REPEATED]
    )
    assert Counter(staged[2]) <= Counter(staged[1])


def test_redaction_masks_secrets_and_preserves_other_documents(staged):
    (redacted_row,) = Counter(staged[3]) - Counter(staged[2])
    assert redacted_row[:5] == document(
        LEAK,
        f"{generate_text(LEAK, 300, 'xb')} password = <SECRET> <SECRET>",
        "xb",
        "books",
    )
    assert ids(staged[3]) == ids(staged[2])


def test_mixing_upsamples_small_source_and_downsamples_large_source(staged):
    before, after = (Counter(row.source for row in rows) for rows in staged[3:5])
    assert set(staged[4]) <= set(staged[3])
    assert before["books"] < after["books"] <= 4 * before["books"]
    assert 0 < after["web"] < before["web"]


def test_packing_preserves_all_tokens_in_mixture(staged):
    expected = Counter(
        chunk for row in staged[4] for chunk in expected_chunks(row.doc_id, row.text)
    )
    assert (
        Counter(
            chunk[:5] for chunks in sequences(staged[5]).values() for chunk in chunks
        )
        == expected
    )


def test_pipeline_handles_empty_input(spark, documents, tmp_path):
    documents([]).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []


def test_cli_packs_most_sample_documents_into_full_sequences(spark, tables, tmp_path):
    argv = ["--inputs", tables, "--output", str(tmp_path / "sequences.parquet")]
    corpus_pipeline.main(argv)
    output_rows = read_sample_rows(str(tmp_path), "sequences")
    input_ids = {row["doc_id"] for row in read_sample_rows(tables, "documents")}
    packed_ids = {doc_id for row in output_rows for doc_id in row["doc_ids"]}
    assert packed_ids <= input_ids
    assert len(packed_ids) > 0.8 * len(input_ids)
    assert all(
        len(row["ids"]) == 4 * sum(row["lengths"]) <= 4 * 1024 for row in output_rows
    )
    assert (
        len(output_rows)
        <= 1.005 * sum(sum(row["lengths"]) for row in output_rows) / 1024
    )
    with pytest.raises(SystemExit):
        corpus_pipeline.main(argv)
