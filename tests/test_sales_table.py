"""Tests for merging monthly changes into the sales table. All sales data is synthetic."""

from __future__ import annotations

import os
from datetime import datetime

import pytest

from highground.jobs.sales import write_clean_sales
from highground.jobs.sales_table import SalesTable
from highground.plans.sales import apply_changes, parse_lines
from highground.sources import delimited, files
from highground.sources.workspace import CLEAN_SALES, Workspace
from tests import formats
from tests.village import make_sale_line

SALES = [
    make_sale_line("1", 100, 2017, "A1"),
    make_sale_line("2", 200, 2019, "A1"),
    make_sale_line("3", 300, 2022, "A1"),
    make_sale_line("NA", 4, 2023, "A1"),
]
MONTHLY_UPDATES = {
    "2025-01.csv": [
        make_sale_line("1", 111, 2017, "A1", "C"),
        make_sale_line("2", 222, 2018, "A1", "C"),
        make_sale_line("x", 1, 2020, "A1", "D"),
    ],
    "2025-02.csv": [
        make_sale_line("1", 1, 2017, "A1", "D"),
        make_sale_line("3", 0, 2022, "A1", "C"),
        make_sale_line("new", 5, 2025, "Z1", "C"),
        make_sale_line("new", 6, 2025, "Z1", "C"),
    ],
}
EXPECTED_MERGED_ROWS = [
    (None, 4, None),
    ("2", 222, "2025-01.csv"),
    ("new", 6, "2025-02.csv"),
]


@pytest.fixture
def ingest(spark, frame, tmp_path):
    def ingest_lines(lines: list[str]) -> SalesTable:
        workspace = Workspace(spark, str(tmp_path / "workspace"))
        raw_df = parse_lines(
            frame(
                [("f", line) for line in lines], "source_file string, line_text string"
            )
        )
        write_clean_sales(raw_df, workspace)
        return SalesTable(workspace)

    return ingest_lines


@pytest.fixture
def changes(spark, tmp_path):
    changes_dir = formats.write_files(
        tmp_path / "changes",
        {name: "\n".join(lines) for name, lines in MONTHLY_UPDATES.items()},
    )
    return lambda name="": delimited.read_lines(spark, f"{changes_dir}/{name}")


def state(table: SalesTable) -> list[tuple]:
    return (
        table.read()
        .select("transaction_id", "price", "updated_by")
        .orderBy("transaction_id")
        .collect()
    )


def test_late_arriving_file_does_not_overwrite_newer_changes(ingest, changes):
    table = ingest(SALES)
    for name in ("2025-02.csv", "2025-01.csv", "2025-02.csv"):
        table.merge(changes(name))
    assert (table.merges(), state(table)) == (2, EXPECTED_MERGED_ROWS)


@pytest.mark.usefixtures("no_broadcast")
def test_changes_too_large_to_broadcast_are_compacted_into_affected_year_partitions(
    ingest, changes, capsys
):
    table = ingest(SALES)
    for name in ("2025-02.csv", "2025-01.csv"):
        table.merge(changes(name))
    assert state(table) == EXPECTED_MERGED_ROWS
    table.read().explain()
    assert "Join" not in capsys.readouterr().out
    file_by_year = dict(table.read().selectExpr("year", "input_file_name()").collect())
    assert [year for year, path in file_by_year.items() if CLEAN_SALES in path] == [
        2023
    ]


@pytest.mark.usefixtures("no_broadcast")
def test_compaction_joins_only_sales_that_may_have_changed(
    ingest, changes, monkeypatch
):
    def apply_changes_spy(sales_df, changes_df):
        join_input_counts.append(sales_df.count())
        return apply_changes(sales_df, changes_df)

    join_input_counts = []
    unchanged_ids = [f"z{number:03}" for number in range(500)]
    table = ingest(
        [
            *SALES,
            make_sale_line("NA", 4, 2017, "A1"),
            *(make_sale_line(sale_id, 7, 2017, "A1") for sale_id in unchanged_ids),
        ]
    )
    monkeypatch.setattr("highground.plans.sales.apply_changes", apply_changes_spy)
    table.merge(changes())
    assert state(table) == [
        (None, 4, None),
        *EXPECTED_MERGED_ROWS,
        *((sale_id, 7, None) for sale_id in unchanged_ids),
    ]
    assert max(join_input_counts) < 50


def test_interrupted_compaction_leaves_table_unchanged(ingest, changes, monkeypatch):
    def raise_interrupted(*args):
        raise InterruptedError

    table = ingest(SALES)
    table.merge(changes())
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(files, "write_bytes", raise_interrupted)
        table.fold()
    assert state(table) == EXPECTED_MERGED_ROWS
    table.fold()
    assert state(table) == EXPECTED_MERGED_ROWS


def test_change_precedence_ignores_file_modification_time(ingest, changes, tmp_path):
    os.utime(tmp_path / "changes/2025-02.csv", (0, 0))
    table = ingest(SALES)
    table.merge(changes())
    assert state(table) == EXPECTED_MERGED_ROWS


def test_new_full_ingest_supersedes_older_changes(spark, ingest, tmp_path):
    undated_dir = formats.write_files(
        tmp_path / "latest", {"changes.csv": make_sale_line("1", 200, 2020, "A1", "C")}
    )
    table = ingest([make_sale_line("1", 100, 2020, "A1")])
    with pytest.raises(ValueError, match="changes.csv has no release date"):
        table.merge(delimited.read_lines(spark, undated_dir))
    table.merge(delimited.read_lines(spark, undated_dir, datetime(2025, 1, 1)))
    assert state(table) == [("1", 200, "changes.csv")]
    assert state(ingest([make_sale_line("1", 300, 2020, "A1")])) == [("1", 300, None)]
