from __future__ import annotations

import time

import pytest

from highground import runtime
from highground.sources import files


def test_scratch_tables_are_written_to_checkpoint_dir(spark):
    (path,) = runtime.materialise(spark.range(1).coalesce(1)).inputFiles()
    assert spark.conf.get(runtime.CHECKPOINT_DIR_KEY) in path


def test_scratch_scope_deletes_only_its_own_tables(spark):
    def write_scratch_table():
        return runtime.materialise(spark.range(1).coalesce(1)).inputFiles()[0]

    unscoped_path = write_scratch_table()
    with runtime.scratch_scope(spark):
        (scoped_path,) = runtime.run_concurrently(spark, write_scratch_table)
    assert [
        files.exists(spark, path)
        for path in (unscoped_path, scoped_path, write_scratch_table())
    ] == [True, False, True]


def test_rejects_cluster_without_checkpoint_dir(spark, monkeypatch):
    monkeypatch.setattr(spark.conf, "get", lambda name, default: default)
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match=runtime.CHECKPOINT_DIR_KEY):
        runtime.scratch_path(spark, "table")


def test_rejects_checkpoint_dir_not_shared_with_executors(spark, monkeypatch, tmp_path):
    runtime.require_shared_storage(spark, str(tmp_path))
    # Simulate a cluster without a shared mount, where tasks cannot see files written by the driver.
    monkeypatch.setattr(files, "write_bytes", lambda *args: None)
    monkeypatch.setattr(spark.conf, "get", lambda name, default: f"file://{tmp_path}")
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match="local to one machine"):
        runtime.scratch_path(spark, "table")


def test_size_estimate_is_trusted_only_for_materialised_data(spark):
    decoded_df = spark.range(1).mapInArrow(lambda batches: batches, "id bigint")
    assert not runtime.fits_broadcast(runtime.estimated_bytes(decoded_df), spark)
    assert runtime.fits_broadcast(
        runtime.estimated_bytes(runtime.materialise(decoded_df)), spark
    )


def test_concurrent_tasks_compute_cached_property_once(spark):
    class SlowResource:
        @runtime.shared_property
        def value(self):
            time.sleep(0.1)
            return object()

    resource = SlowResource()
    first, second = runtime.run_concurrently(
        spark, lambda: resource.value, lambda: resource.value
    )
    assert first is second
