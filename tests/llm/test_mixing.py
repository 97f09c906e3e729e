from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from highground.llm import queries
from highground.llm.mixing import plan_mixture
from tests.llm.corpus import (
    LONG_TEXT,
    REPEATED,
    UNLABELLED,
    document,
    make_edge_case_documents,
    read_sample_rows,
)

MAX_SIZE = 400


@pytest.fixture(scope="module")
def sizes(frame):
    rng = random.Random(5)
    sources = ["web"] * 4_000 + ["books"] * 800 + [None] * 300 + [""] * 60
    rows = [
        (doc_id, source, rng.randint(0, MAX_SIZE))
        for doc_id, source in enumerate(sources)
    ]
    return frame(rows, "doc_id bigint, source string, size bigint")


def make_mixture_plan(sizes_df, **overrides):
    return plan_mixture(
        sizes_df, F.col("size"), **{"max_epochs": 50, "block_tokens": 2_000} | overrides
    )


def test_exponent_meets_target_entropy(sizes):
    mixture = make_mixture_plan(sizes, target_bits=1.7)
    sources = mixture.sources.toPandas()
    raw_weights = (sources.tokens / sources.tokens.sum()) ** mixture.exponent
    assert sources.weight.tolist() == pytest.approx(
        (raw_weights / raw_weights.sum()).tolist()
    )
    assert 1.7 <= -(sources.weight * np.log2(sources.weight)).sum() < 1.7 + 1e-6


def test_max_epochs_takes_precedence_over_target_entropy(sizes):
    mixture = make_mixture_plan(sizes, target_bits=2, max_epochs=3)
    sources = mixture.sources.toPandas()
    assert mixture.entropy_bits < 1.5
    assert 3 - 1e-3 < (sources.budget / sources.tokens).max() <= 3
    with pytest.raises(ValueError, match="cannot supply"):
        make_mixture_plan(sizes, budget=4 * int(sources.tokens.sum()), max_epochs=3)


@pytest.mark.usefixtures("no_broadcast")
def test_fills_budgets_by_block_and_reshuffles_each_epoch(sizes):
    mixture = make_mixture_plan(sizes, budget=900_000, evenness=1)
    sampled = (
        mixture.apply(sizes).fillna("null").orderBy("progress", "doc_id").toPandas()
    )
    source_counts = sizes.fillna("null").toPandas().source.value_counts()
    assert not sampled.duplicated(["doc_id", "epoch"]).any()
    for source, rows in sampled.groupby("source"):
        assert 225_000 - MAX_SIZE < rows["size"].sum() <= 225_000
        assert rows.epoch.is_monotonic_increasing
        assert set(rows.groupby("epoch").size()[:-1]) <= {source_counts[source]}
        assert rows.progress.median() == pytest.approx(0.5, abs=0.15)

    first_epoch, second_epoch, *_, last_epoch = (
        rows for _, rows in sampled[sampled.source == "null"].groupby("epoch")
    )
    assert first_epoch.block.tolist() != second_epoch.block.tolist()
    assert sorted(first_epoch.block) == sorted(second_epoch.block)
    assert (
        sum(
            count < (first_epoch.block == block).sum()
            for block, count in last_epoch.block.value_counts().items()
        )
        <= 1
    )


def test_sample_depends_on_seed_but_not_partitioning(sizes):
    def collect_sample(df, seed):
        return sorted(
            make_mixture_plan(df, seed=seed)
            .apply(df)
            .select("doc_id", "epoch")
            .collect()
        )

    assert (
        collect_sample(sizes.repartition(5), 0)
        == collect_sample(sizes, 0)
        != collect_sample(sizes, 1)
    )


def test_handles_edge_case_rows(cluttered):
    docs = cluttered([*make_edge_case_documents(), document(1, None, source="silent")])
    sampled_df = plan_mixture(docs, budget=2 * 200_160, evenness=0).apply(docs)
    assert sorted(sampled_df.columns) == sorted(docs.columns)
    sample_counts = Counter(
        row.doc_id
        for row in sampled_df.where("n_chars > 3 OR source = 'silent'")
        .select("doc_id")
        .collect()
    )
    assert sample_counts == {LONG_TEXT: 2, UNLABELLED: 2, REPEATED: 4, None: 2}


@pytest.mark.parametrize("rows", [[], [document(1, "")]])
def test_sample_is_empty_when_input_has_no_tokens(documents, rows):
    assert plan_mixture(documents(rows)).apply(documents(rows)).collect() == []


def test_equal_sized_sources_are_sampled_for_one_epoch(documents):
    docs = documents(
        [document(doc_id, "two words", source=f"s{doc_id % 3}") for doc_id in range(30)]
    )
    assert sorted(
        plan_mixture(docs).apply(docs).select("doc_id", "epoch").collect()
    ) == [(n, 0) for n in range(30)]


def test_query_rebalances_sources_without_python_udfs(spark, tables, assert_native):
    tokens_before = Counter()
    for row in read_sample_rows(tables, "documents"):
        tokens_before[row["source"]] += len(row["text"].split())
    sampled_df = queries.source_mixture(spark, tables)
    tokens_after = dict(sampled_df.groupBy("source").sum("tokens").collect())
    assert tokens_after.keys() == tokens_before.keys()
    assert (
        0.9 * tokens_before.total()
        < sum(tokens_after.values())
        <= tokens_before.total()
    )
    assert np.std([*tokens_after.values()]) < np.std([*tokens_before.values()])
    assert_native(sampled_df)
