"""Tests for secret detection and redaction. All keys, tokens and passwords here are fake."""

from __future__ import annotations

import builtins
import hashlib
import random
import re
import string
import unittest

import numpy as np
import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from highground.llm import queries
from highground.llm.markov import fit_randomness_model, generate_labelled_samples
from highground.llm.secret_scan import PATTERN_KINDS, SecretScanner
from tests.llm.corpus import (
    document,
    make_edge_case_documents,
    generate_text,
    read_sample_rows,
    add_conflicting_columns,
)

ASSIGNMENT_PATTERN = r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
RULES = (
    ("assign", ASSIGNMENT_PATTERN, 2, 6),
    ("access", "AKIA[A-Z0-9]+", 0, 20),
    ("hex", "[0-9a-f]+", 0, 24),
)

FAKE_SECRET = "q8ZxK2vJ0pTm7WbR4nYc9LsD"
SAMPLE_SCHEMA = "token string, is_random boolean"


def pattern_spans(text: str, whole_matches: bool = False) -> list[tuple]:
    spans = [
        (kind, *match.span(0 if whole_matches else group))
        for kind, pattern, group, min_length in RULES
        for match in re.finditer(pattern, text)
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def make_fuzz_texts(count: int) -> list[str]:
    parts = [
        "Password",
        "TOKEN",
        "api_key",
        "apikey",
        "ſecret",
        "to\u212aen",
        "=",
        "=",
        ":",
        " ",
        "'",
        '"',
        "\n",
    ]
    parts += [
        "😀",
        "é",
        "AKIA",
        "ABCDEFGH",
        "01234567",
        "0123456789abcdef",
        "abc",
        ".",
        FAKE_SECRET,
        "x " * 600,
    ]
    rng = random.Random(11)
    return ["".join(rng.choices(parts, k=rng.randrange(60))) for _ in range(count)]


@pytest.fixture(scope="module")
def scanner(cluttered):
    docs = cluttered(
        [
            *(document(n, generate_text(n, 200)) for n in range(60)),
            *make_edge_case_documents(),
        ]
    )
    return SecretScanner(fit_randomness_model(generate_labelled_samples(docs)))


@pytest.fixture(scope="module")
def spans_of(documents, scanner):
    def scan_texts(texts: list[str]) -> list[list]:
        spans_df = scanner.scan(documents(document(*pair) for pair in enumerate(texts)))
        return [row.spans for row in sorted(spans_df.collect())]

    return scan_texts


def test_pattern_spans_match_reference_regex_search(spans_of):
    edge_cases = [
        "token=12345",
        "token=123456",
        "token=token=1",
        "secret:token: abcdef",
        "a" * 23,
        "a" * 24,
    ]
    texts = [*make_fuzz_texts(600), *edge_cases, "AKIA" + "Z" * 15, "AKIA" + "Z" * 16]
    actual = [
        [span for span in spans if span.kind != "random"] for spans in spans_of(texts)
    ]
    assert actual == list(map(pattern_spans, texts))
    assert {span.kind for spans in actual for span in spans} == set(PATTERN_KINDS)


def test_whole_match_includes_key_name_and_requires_min_value_length(
    documents, scanner
):
    texts = ['é token = "abcdef"', "password=12345", *make_fuzz_texts(300)]
    spans_df = SecretScanner(scanner.model, whole_matches=True).scan(
        documents(document(*pair) for pair in enumerate(texts))
    )
    actual = [
        [span for span in row.spans if span.kind != "random"]
        for row in sorted(spans_df.collect())
    ]
    assert actual[:2] == [[("assign", 2, 17)], []]
    assert actual == [pattern_spans(text, whole_matches=True) for text in texts]


def test_distinguishes_unseen_keys_from_real_identifiers(spans_of):
    rng = random.Random(12)
    alphabets = (
        string.ascii_letters + string.digits + "+/",
        string.ascii_lowercase + string.digits,
        "ABCDEF012345",
    )
    keys = [
        "".join(rng.choices(rng.choice(alphabets), k=rng.randint(20, 44)))
        for _ in range(600)
    ]
    identifiers = [
        name
        for namespace in (builtins, unittest.TestCase, DataFrame, F)
        for name in dir(namespace)
        if len(name) >= 16
    ]
    identifiers += [generate_text(n, 6).replace(" ", "") for n in range(100, 200)]
    flagged = [
        bool(spans)
        for spans in spans_of([f"é {token}." for token in keys + identifiers])
    ]
    assert np.mean(flagged[: len(keys)]) >= 0.97
    assert np.mean(flagged[len(keys) :]) <= 0.01


def test_separators_repeats_numbers_and_paths_are_not_flagged_as_random(spans_of):
    benign_texts = [
        unit * 60 for unit in ("-", "_", "/", "+", "+---", "X", "ha", "12", "zZ")
    ]
    benign_texts += [
        "6717306450380466",
        "+44-20-7946-0958-12",
        "2024-01-31/2024-02-29",
        "org/wiki/Main_Page/history",
    ]
    assert [
        span
        for spans in spans_of(benign_texts)
        for span in spans
        if span.kind == "random"
    ] == []


def test_random_span_is_reported_only_when_not_covered_by_pattern(spans_of):
    assert spans_of([f"😀 {FAKE_SECRET} token: {FAKE_SECRET}"]) == [
        [("random", 2, 26), ("assign", 34, 58)]
    ]


def test_training_labels_determine_log_likelihood_ratio(frame):
    def fit_and_score(*samples: tuple) -> list[float]:
        model = fit_randomness_model(
            add_conflicting_columns(frame(samples, SAMPLE_SCHEMA))
        )
        tokens_df = frame([("abab", None), ("1212", None)], SAMPLE_SCHEMA)
        return [
            ratio
            for (ratio,) in tokens_df.select(
                model.log_likelihood_ratio(F.col("token"))
            ).collect()
        ]

    ignored_samples = [(None, True), ("abab", None), ("é ab", False), ("", True)]
    letters_score, digits_score = fit_and_score(
        ("ababab", True), ("121212", False), *ignored_samples
    )
    assert letters_score > 0 > digits_score
    assert fit_and_score(("ababab", False), ("121212", True)) == pytest.approx(
        [-letters_score, -digits_score]
    )
    assert fit_and_score() == [0, 0]


def test_redaction_merges_overlapping_spans_and_preserves_other_text(
    documents, scanner, spans_of
):
    def reference_redact(text: str, spans: list) -> str:
        parts, cursor = [], 0
        for span in spans:
            if span.start >= cursor:
                parts += [text[cursor : span.start], "#"]
            cursor = max(cursor, span.end)
        return "".join([*parts, text[cursor:]])

    texts = make_fuzz_texts(300)
    redacted_df = scanner.redact(
        documents(document(*pair) for pair in enumerate(texts)), "#"
    )
    assert sorted(redacted_df.collect()) == [
        document(*pair)
        for pair in enumerate(map(reference_redact, texts, spans_of(texts)))
    ]


def test_redacts_long_texts_with_many_secrets(documents, scanner):
    docs = documents(
        [document(1, f"é {FAKE_SECRET}\n" * 20_000), document(2, FAKE_SECRET * 40_000)]
    )
    assert [row.text for row in sorted(scanner.redact(docs, "#").collect())] == [
        "é #\n" * 20_000,
        "#",
    ]


def test_handles_edge_case_rows(cluttered, scanner):
    rows = make_edge_case_documents(f" {FAKE_SECRET}")
    assert scanner.scan(cluttered(rows)).collect() == [
        (
            doc_id,
            (
                [("random", length - len(FAKE_SECRET), length)]
                if FAKE_SECRET in (text or "")
                else []
            ),
        )
        for doc_id, text, *_, length in rows
    ]
    assert (
        scanner.redact(cluttered(rows)).collect()
        == cluttered(make_edge_case_documents(" <SECRET>")).collect()
    )
    assert scanner.scan(cluttered([])).collect() == []


def test_query_counts_and_hashes_spans_without_python_udfs(
    spark, tables, assert_native
):
    expected = []
    for row in read_sample_rows(tables, "documents"):
        spans = pattern_spans(row["text"], whole_matches=True)
        serialized = ",".join("{}:{}:{}".format(*span) for span in spans)
        counts = (sum(span[0] == kind for span in spans) for kind in PATTERN_KINDS)
        expected.append(
            (
                row["doc_id"],
                *counts,
                hashlib.sha256(serialized.encode()).hexdigest(),
                serialized,
            )
        )
    result_df = queries.document_secrets(spark, tables)
    assert any(serialized for *_, serialized in expected)
    assert sorted(result_df.collect()) == sorted(expected)
    assert_native(result_df)
