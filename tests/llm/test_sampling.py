from __future__ import annotations

from collections import Counter

import pytest

from highground.llm.sampling import (
    balanced_sample,
    hashed_sample,
    sample_training_texts,
)
from tests.llm.corpus import document, generate_text


def test_population_prefilter_does_not_change_sample(spark):
    df = spark.range(200_000, numPartitions=16)
    sample = hashed_sample(df, "id", 300, population=200_000).collect()
    assert len(sample) == 300
    assert sample == hashed_sample(df.repartition(3), "id", 300, population=1).collect()


def test_labels_are_sampled_proportionally_to_sqrt_frequency(spark):
    labels_df = spark.range(101_000).selectExpr(
        "id AS doc_id", "if(id < 1000, 'rare', 'common') AS label"
    )
    label_counts = Counter(
        row.label for row in balanced_sample(labels_df, 2_200).collect()
    )
    assert label_counts.total() == 2_200
    assert label_counts["rare"] == pytest.approx(200, rel=0.2)


def test_training_sample_keeps_one_near_duplicate_per_label(documents):
    rows = [document(n, generate_text(n, 200)) for n in range(50)]
    rows += [
        document(n, f"{generate_text(0, 200)} {n}", "xb" if n % 2 else "xa")
        for n in range(50, 350)
    ]
    docs = documents(rows)
    sample_df = sample_training_texts(
        docs.selectExpr("doc_id", "lang AS label"), docs, 1_000
    )
    assert sorted(row.doc_id for row in sample_df.collect()) == [*range(50), 51]
