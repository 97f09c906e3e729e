"""Incremental Parquet tables written in numbered batches, so the cost of an update scales with the change.

Each batch has its own folder and is committed by writing its manifest. Readers therefore never see
a partial batch, and retrying a failed write is idempotent. As small folders accumulate, they are
compacted into the next batch, so a read opens only a few folders regardless of the table's history.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from highground.operators.joins import union_all
from highground.operators.ranking import top_k_per_key
from highground.runtime import series_partition_count
from highground.sources import files

_MANIFEST = "_MANIFEST"
_FOLDERS_PER_MERGE = 3


def _count_folders_to_compact(sizes: Sequence[int]) -> int:
    """Return how many of the latest folders to compact. A folder is rewritten only if that doubles its size."""
    counts = range(len(sizes), _FOLDERS_PER_MERGE - 1, -1)
    return next(
        (count for count in counts if 2 * sizes[-count] <= sum(sizes[-count:])), 0
    )


@dataclass(frozen=True)
class BatchLog:
    """An append-only table that stores each row's batch ID in a ``batch`` column.

    ``reduce`` optionally reduces the rows during compaction, e.g. by deduplicating. Within a folder, rows are
    partitioned by ``partition_by`` and sorted by ``sort_by`` to allow partition pruning and data skipping.
    """

    spark: SparkSession
    path: str
    reduce: Callable[[DataFrame], DataFrame] | None = None
    partition_by: str | None = None
    sort_by: Sequence[str] = ()

    def _folder(self, batch_id: int) -> str:
        return f"{self.path}/batch-{batch_id}"

    def _numbers(self) -> list[int]:
        names = files.list_child_names(self.spark, self.path)
        return sorted(
            int(name.removeprefix("batch-"))
            for name in names
            if name.startswith("batch-")
        )

    def has(self, batch_id: int) -> bool:
        return files.exists(self.spark, f"{self._folder(batch_id)}/{_MANIFEST}")

    def latest(self, through: int | None = None) -> int | None:
        """Return the latest committed batch ID, up to and including ``through`` if given."""
        if through is not None and self.has(through):
            return through
        candidate_ids = (
            batch_id
            for batch_id in reversed(self._numbers())
            if through is None or batch_id < through
        )
        return next(filter(self.has, candidate_ids), None)

    def _manifest(self, through: int | None) -> dict:
        """Load the manifest: the table's ``schema`` and the batch ID and byte size of each of its ``folders``."""
        if (batch_id := self.latest(through)) is None:
            return {"folders": []}
        return json.loads(
            files.read_bytes(self.spark, f"{self._folder(batch_id)}/{_MANIFEST}")
        )

    def _rows(self, manifest: dict, folders: Sequence[list[int]]) -> DataFrame:
        schema = StructType.fromJson(manifest["schema"])
        batch_dfs = (
            self.spark.read.schema(schema).parquet(self._folder(batch_id))
            for batch_id, _ in folders
        )
        return union_all(batch_dfs).select(schema.names)

    def append(self, batch_id: int, df: DataFrame) -> None:
        """Write and commit a batch. Does nothing if the batch is already committed."""
        if self.has(batch_id):
            return
        manifest = self._manifest(batch_id - 1)
        folder = self._folder(batch_id)
        df, live_folders = df.withColumn("batch", F.lit(batch_id)), manifest["folders"]
        if count := _count_folders_to_compact([size for _, size in live_folders]):
            merged_df, live_folders = (
                df.unionByName(self._rows(manifest, live_folders[-count:])),
                live_folders[:-count],
            )
            df = self.reduce(merged_df).select(df.columns) if self.reduce else merged_df
        partition_cols = [self.partition_by] if self.partition_by else []
        sort_cols = [*partition_cols, *self.sort_by]
        df = (
            df.repartitionByRange(series_partition_count(df), *sort_cols)
            if self.sort_by
            else df.hint("rebalance", *sort_cols)
        )
        df = df.sortWithinPartitions(*sort_cols, "batch")
        df.write.options(
            **files.FULL_OVERWRITE_OPTIONS | files.DATA_FILES_ONLY_OPTIONS
        ).parquet(folder, "overwrite", partition_cols)
        folders = [*live_folders, [batch_id, files.size_in_bytes(self.spark, folder)]]
        manifest_json = json.dumps(
            {"schema": df.schema.jsonValue(), "folders": folders}
        )
        files.write_bytes(self.spark, f"{folder}/{_MANIFEST}", manifest_json.encode())

    def read(self, through: int | None = None, after: int = -1) -> DataFrame | None:
        """Read the committed batches in the range ``(after, through]``, or return ``None`` if there are none."""
        manifest = self._manifest(through)
        folders = [folder for folder in manifest["folders"] if folder[0] > after]
        return (
            self._rows(manifest, folders).filter(f"batch > {after}")
            if folders
            else None
        )

    def superseded(self) -> list[str]:
        """List the folders compacted into later batches. They can be deleted once no running job reads them."""
        live_ids = [batch_id for batch_id, _ in self._manifest(None)["folders"]]
        return [
            self._folder(batch_id)
            for batch_id in self._numbers()
            if live_ids and batch_id < live_ids[-1] and batch_id not in live_ids
        ]


class UpsertTable:
    """A merge-on-read table in which each batch's rows replace earlier rows with the same keys."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        partition_by: str | None = None,
    ) -> None:
        self._keys = list(keys)
        self._versions = BatchLog(spark, path, self._current, partition_by)

    def _current(self, versions_df: DataFrame) -> DataFrame:
        return top_k_per_key(
            versions_df, self._keys, [F.desc("batch")], 1, "_age"
        ).drop("_age")

    def has(self, batch_id: int) -> bool:
        return self._versions.has(batch_id)

    def upsert(self, df: DataFrame, batch_id: int) -> None:
        """Upsert a batch that has one row per key. Can be used as a ``foreachBatch`` callback."""
        if self.has(batch_id):
            # A stateful streaming query commits its state only if the replayed batch is fully evaluated.
            df.write.save(format="noop", mode="append")
        self._versions.append(batch_id, df)

    def read(
        self,
        through: int | None = None,
        partition_filter: Column | str = "true",
        matching: DataFrame | None = None,
    ) -> DataFrame:
        """Return the latest row per key, optionally limited by ``partition_filter`` and the keys in ``matching``."""
        if (versions_df := self._versions.read(through)) is None:
            raise FileNotFoundError(f"{self._versions.path} has no complete batch yet")
        filtered_df = versions_df.filter(partition_filter)
        if matching is not None:
            filtered_df = filtered_df.join(matching, self._keys, "semi")
        return self._current(filtered_df).select(versions_df.columns).drop("batch")
