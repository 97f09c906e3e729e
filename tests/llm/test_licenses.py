from __future__ import annotations

import random
import re

import pytest

from highground.llm import queries
from highground.llm.license_templates import COMMON_LICENSES, LicenseTemplate
from highground.llm.licenses import required_band_count, scan_licenses
from tests.llm.corpus import (
    LONG_TEXT,
    REPEATED,
    UNLABELLED,
    document,
    make_edge_case_documents,
    generate_text,
    read_sample_rows,
)


def shingles(text: str) -> set[tuple]:
    words = re.findall(r"[^\W_]+", text.lower())
    return set(zip(words, words[1:], words[2:], strict=False))


def test_distinguishes_similar_licenses_regardless_of_formatting(documents):
    notices = [text.upper().replace(" ", "\n * ") for _, text in COMMON_LICENSES]
    rows = [
        document(n, f"{generate_text(n, 7 * n)} {notice} {generate_text(-n, 50)}")
        for n, notice in enumerate(notices)
    ]
    matches_df = scan_licenses(documents(rows)).select(
        "doc_id", "license", "containment", "first_word"
    )
    assert sorted(matches_df.collect()) == [
        (n, name, 1, 7 * n) for n, (name, _) in enumerate(COMMON_LICENSES)
    ]


@pytest.mark.usefixtures("no_broadcast")
def test_edited_notices_match_iff_containment_meets_threshold(documents):
    # These license templates are synthetic.
    templates = [
        LicenseTemplate(f"L{word_count}", generate_text(word_count, word_count, "xb"))
        for word_count in (12, 30, 53, 200)
    ]
    rng, rows, expected = random.Random(4), [], []
    for doc_id in range(400):
        name, text = rng.choice(templates)
        edited = " ".join(
            "edit" if rng.random() < 0.07 else word for word in text.split()
        )
        rows.append(
            document(
                doc_id,
                f"{generate_text(doc_id, rng.randrange(600))} {edited} {generate_text(1, rng.randrange(9))}",
            )
        )
        if (
            containment := len(shingles(edited) & shingles(text)) / len(shingles(text))
        ) >= 0.8:
            expected.append((doc_id, name, containment))
    matches_df = scan_licenses(documents(rows), templates).select(
        "doc_id", "license", "containment"
    )
    assert 100 < len(expected) < 300
    assert sorted(matches_df.collect()) == expected


def test_scattered_license_phrases_do_not_match(documents):
    words = generate_text(1, 40, "xb").split()
    scattered = f" {generate_text(2, 150)} ".join(
        " ".join(words[start : start + 12]) for start in range(0, 40, 10)
    )
    assert shingles(scattered) >= shingles(" ".join(words))
    assert (
        scan_licenses(
            documents([document(1, scattered)]), [LicenseTemplate("L", " ".join(words))]
        ).collect()
        == []
    )


@pytest.mark.parametrize("similarity", [0.1, 0.5, 0.99])
def test_band_count_is_minimal_for_target_false_negative_rate(similarity):
    bands = required_band_count(similarity, 2, 1e-4)
    band_miss_probability = 1 - similarity**2
    assert band_miss_probability**bands <= 1e-4 < band_miss_probability ** (bands - 1)


def test_handles_edge_case_rows(cluttered):
    repeated_notice_doc = document(
        1, "All rights reserved. Released under the MIT License. All rights reserved."
    )
    matches_df = scan_licenses(
        cluttered(
            [*make_edge_case_documents(" All rights reserved."), repeated_notice_doc]
        )
    )
    assert matches_df.orderBy("doc_id", "license").drop("containment").collect() == [
        (None, "Proprietary", 40, 42),
        (1, "MIT", 4, 7),
        (1, "Proprietary", 0, 2),
        (LONG_TEXT, "Proprietary", 200_000, 200_002),
        (UNLABELLED, "Proprietary", 40, 42),
        (REPEATED, "Proprietary", 40, 42),
    ]
    assert scan_licenses(cluttered([])).collect() == []


def test_rejects_template_shorter_than_one_shingle(documents):
    with pytest.raises(ValueError, match="at least 3 words"):
        scan_licenses(documents([]), [LicenseTemplate("short", "Two words")])


def test_query_detects_sample_licenses_without_python_udfs(
    spark, tables, assert_native
):
    phrases = {
        "MIT": "under the MIT License",
        "Apache-2.0": "under the Apache License, Version 2.0",
        "GPL-3.0": "under the GNU General Public License, version 3",
        "CC-BY-NC-4.0": "under CC BY-NC 4.0",
        "Proprietary": "All rights reserved",
    }
    rows = read_sample_rows(tables, "documents")
    expected = [
        (row["doc_id"], name)
        for row in rows
        for name, phrase in phrases.items()
        if phrase in row["text"]
    ]
    matches_df = queries.document_licenses(spark, tables)
    assert expected
    assert sorted(row[:2] for row in matches_df.collect()) == sorted(expected)
    assert_native(matches_df)
