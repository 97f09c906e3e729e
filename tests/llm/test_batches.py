from __future__ import annotations

import pyarrow as pa

from highground.llm.batches import (
    batch_call,
    partition_round_robin,
    map_batches,
    split_batches,
)


def test_arrow_batch_size_is_bounded_for_long_texts(spark):
    def measure_batches(batches):
        return (pa.record_batch({"size": [batch.nbytes]}) for batch in batches)

    def measure_array(texts):
        return pa.array([texts.nbytes] * len(texts))

    texts_df = spark.range(300, numPartitions=1).selectExpr(
        "repeat(string(id % 10), 100000) AS text"
    )
    for sizes_df in (
        map_batches(texts_df, measure_batches, "size bigint"),
        texts_df.select(batch_call(measure_array, "bigint", "text")),
    ):
        assert max(sizes_df.collect())[0] < 5 << 20


def test_oversized_text_gets_its_own_batch():
    batch = pa.record_batch({"text": ["a", "bb", "c" * 9, "", "dd", "d"]})
    assert [chunk["text"].to_pylist() for chunk in split_batches([batch], 3)] == [
        ["a", "bb"],
        ["c" * 9],
        ["", "dd", "d"],
    ]


def test_round_robin_gives_each_group_its_own_partition(spark):
    partitioned_df = partition_round_robin(
        spark.range(500).selectExpr("id % 20 AS number"), "number", 20
    )
    assert partitioned_df.selectExpr("spark_partition_id()").distinct().count() == 20
