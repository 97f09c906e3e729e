from __future__ import annotations

import re
from collections.abc import Callable, Iterable
from pathlib import Path

import pytest
from pyspark.sql import DataFrame, DataFrameWriter

from tests.llm.corpus import DOCUMENT_SCHEMA, add_conflicting_columns


@pytest.fixture(scope="session")
def larger_tables(tables) -> str:
    """Return the path to sample tables with enough labelled rows for training."""
    return str(Path(tables).resolve().with_name("sf0.1"))


@pytest.fixture(scope="session")
def documents(frame) -> Callable[[Iterable[tuple]], DataFrame]:
    return lambda rows: frame(rows, DOCUMENT_SCHEMA)


@pytest.fixture(scope="session")
def cluttered(documents) -> Callable[[Iterable[tuple]], DataFrame]:
    """Return a factory for documents with extra columns that collide with the operators' internal names."""
    return lambda rows: add_conflicting_columns(documents(rows))


@pytest.fixture
def assert_native(monkeypatch, capsys) -> Callable[[DataFrame], None]:
    """Assert that the plans of a result and its intermediate writes have no Python stages or cross joins."""
    original_write = DataFrameWriter.parquet

    def explain_and_write(writer, *args, **kwargs):
        writer._df.explain()
        original_write(writer, *args, **kwargs)

    def check_plans(result_df: DataFrame) -> None:
        result_df.explain()
        assert not re.search(
            "Python|Pandas|Arrow|ExistingRDD|Cartesian|NestedLoop",
            capsys.readouterr().out,
        )

    monkeypatch.setattr(DataFrameWriter, "parquet", explain_and_write)
    return check_plans
