"""Test streaming jobs on late, duplicate and out-of-order input, restarting after each delivery."""

from __future__ import annotations

import json
from datetime import datetime
from functools import partial

import pytest

from highground import cli
from highground.plans.sales import parse_lines
from highground.sources.batches import UpsertTable
from highground.sources.inputs import SCHEMAS, Inputs
from highground.streaming import sales, signals
from tests import formats
from tests.brute import box
from tests.village import make_sale_line


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a helper that appends an input file, restarts the job to process it, and collects the output."""

    def run(job_factory, input_name, df):
        df.coalesce(1).write.parquet(str(tmp_path / f"{input_name}.parquet"), "append")
        job = job_factory(
            Inputs(spark, str(tmp_path)).stream(input_name), str(tmp_path / "job")
        )
        job.catch_up()
        return sorted(job.read().collect(), key=str)

    return run


def test_redelivered_sales_are_deduplicated(frame, deliver):
    def ingest(*lines):
        raw_df = parse_lines(
            frame(
                [("f", line) for line in lines], "source_file string, line_text string"
            )
        )
        return [row[:2] for row in deliver(sales.ingest, "price_paid", raw_df)]

    sale = make_sale_line("1", 10, 1995, "A1")
    null_id_sale = make_sale_line("NA", 20, 2024, "A1")
    assert ingest(sale, sale, null_id_sale) == [("1", 10), (None, 20)]
    assert ingest(
        null_id_sale,
        make_sale_line("1", 10.5, 1995, " a1"),
        make_sale_line("1", 11, 1995, "A1"),
    ) == [("1", 10), ("1", 11), (None, 20)]


def test_backlog_is_processed_in_bounded_batches_and_compacted(spark, tmp_path):
    csv_files = {
        f"{n}.csv": f"{make_sale_line(str(n), 5, 2024, 'A1')}\n{make_sale_line('old', 5, 1995, 'A1')}"
        for n in range(8)
    }
    inputs = Inputs(
        spark,
        paths={"price_paid": formats.write_files(tmp_path / "in", csv_files)},
        bytes_per_batch=1,
    )
    job = sales.ingest(inputs.stream("price_paid"), str(tmp_path / "job"))
    job.catch_up()
    assert sorted(row.transaction_id for row in job.read().collect()) == [
        *"01234567",
        "old",
    ]
    assert len(list((tmp_path / "job/table").iterdir())) == 8
    assert sum("year=2024" in path for path in job.read().inputFiles()) <= 4


def test_cli_streams_csv_directory_incrementally(spark, tmp_path):
    command = [
        "stream",
        "monthly_district_sales",
        "--input",
        f"price_paid={tmp_path}/in",
    ]
    for name, year, price in (
        ("new.csv", 2024, 30),
        ("late.csv", 1995, 5),
        ("more.csv", 2024, 10),
    ):
        formats.write_files(
            tmp_path / "in", {name: make_sale_line("1", price, year, "A1 1")}
        )
        cli.main([*command, "--workspace", str(tmp_path)])
    table = UpsertTable(
        spark, f"{tmp_path}/streams/monthly_district_sales/table", ["month_start"]
    )
    assert [row[2:] for row in sorted(table.read().collect())] == [
        (1, 5, 5, 5),
        (2, 40, 10, 30),
    ]


def test_out_of_order_update_does_not_restore_deleted_sale(frame, deliver):
    def publish(month, line):
        updates_df = frame(
            [(1, "f", datetime(2025, month, 1), line)], SCHEMAS["price_paid_updates"]
        )
        (state,) = deliver(sales.transaction_states, "price_paid_updates", updates_df)
        return state.record_status, state.record_count, state.price

    assert publish(2, make_sale_line("1", 10, 2020, "A1", "D")) == ("D", 1, None)
    assert publish(1, make_sale_line("1", 10, 2020, "A1")) == ("D", 2, None)
    assert publish(3, make_sale_line("1", 12, 2020, "A1")) == ("A", 3, 12)


def test_replaying_uncommitted_batch_is_idempotent(frame, deliver, tmp_path):
    def ingest_flow(moves):
        flows_df = frame([("A", None, 30, moves)], SCHEMAS["migration_flows"])
        return deliver(signals.net_migration, "migration_flows", flows_df)[0].outflow

    assert ingest_flow(1) == 1
    for commit_file in (tmp_path / "job/progress/commits").iterdir():
        commit_file.unlink()
    assert ingest_flow(2) == 3


def test_flood_zone_is_never_downgraded(frame, deliver):
    job_factory = partial(
        signals.flood_risk,
        points=frame(
            [("in", 5, 5), ("out", 50, 5)], "postcode string, x double, y double"
        ),
    )
    square = json.dumps(formats.geojson([[box(0, 0, 10, 10)]] * 2))

    def ingest_zones(*zones):
        features_df = frame(
            [(n, zone, "sea", 27700, square) for n, zone in enumerate(zones)],
            SCHEMAS["flood_features"],
        )
        return deliver(job_factory, "flood_features", features_df)

    assert ingest_zones("zone_2", None) == [("in", "zone_2", 1), ("out", "none", 0)]
    assert ingest_zones("FZ3")[0] == ("in", "FZ3", 2)
    assert ingest_zones("FZ2", "FZ2")[0] == ("in", "FZ3", 4)


def test_late_readings_update_hot_days_and_inferred_units(frame, deliver):
    def ingest_readings(*readings):
        rows = [(cell_id, 1, 2050, 2, 30, *rest) for cell_id, *rest in readings]
        output_rows = deliver(
            signals.heat_days,
            "climate_readings",
            frame(rows, SCHEMAS["climate_readings"]),
        )
        return {row.cell_id: row.hot_days for row in output_rows}

    assert ingest_readings(
        (1, 33, "degC", "a"), (2, 150, None, "b"), (3, None, None, "a")
    ) == {1: 1, 2: 1}
    assert ingest_readings((1, 25, "degC", "a"), (4, 310, None, "b")) == {
        1: 0,
        2: 0,
        4: 1,
    }
