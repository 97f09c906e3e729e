from __future__ import annotations

from collections import Counter

import pytest

from highground.operators.screening import BloomFilter


@pytest.mark.parametrize(("max_words", "most"), [(1 << 20, 600), (1, 5000)])
def test_bloom_filter_splits_rows_without_false_negatives(spark, max_words, most):
    df = spark.range(5000).selectExpr("int(nullif(id, 7)) AS id")
    bloom_filter = BloomFilter.of(spark.range(0, 5000, 10), max_words)
    candidate_ids, rejected_ids = (
        [row.id for row in filter_fn(df).collect()]
        for filter_fn in (bloom_filter.candidates, bloom_filter.others)
    )
    assert Counter(candidate_ids + rejected_ids) == Counter(
        row.id for row in df.collect()
    )
    assert set(range(0, 5000, 10)) <= set(candidate_ids)
    assert None in rejected_ids
    assert len(candidate_ids) <= most
    assert bloom_filter.overfull == (max_words == 1)
