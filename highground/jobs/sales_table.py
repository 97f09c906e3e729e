"""The clean sales table, with merge-on-read support for monthly change files.

A merge stores only the change records that supersede earlier ones, and readers apply them at query time.
Once they are too large to broadcast, compaction rewrites the affected year partitions, so that reads never
shuffle the table. Changes are scoped to the preceding full ingest; a new one starts with an empty change log.
"""

from __future__ import annotations

import json
import logging
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from highground.operators.joins import union_all
from highground.operators.screening import BloomFilter
from highground.plans import sales
from highground.runtime import (
    estimated_bytes,
    fits_broadcast,
    materialise,
    materialise_with_metrics,
    scratch_scope,
)
from highground.sources import files
from highground.sources.batches import BatchLog
from highground.sources.workspace import CLEAN_SALES, SALES_CHANGES, Workspace

log = logging.getLogger(__name__)

_SCHEMA = """transaction_id string, price bigint, date_of_transfer timestamp_ntz,
    postcode string, property_type string, old_new string, duration string, paon string,
    saon string, street string, locality string, town_city string, district string, county string,
    ppd_category string, record_status string, year int, month int, updated_by string"""

_EDITION = f"{CLEAN_SALES}/_EDITION"
_FOLDED = "folded.json"


@dataclass(frozen=True)
class SalesTable:
    workspace: Workspace

    def replace(self, clean_df: DataFrame) -> DataFrame:
        """Overwrite the table, partitioned by year, and return the stored rows."""
        stored_df = self.workspace.save_table(
            CLEAN_SALES, clean_df, partition_by="year"
        )
        files.write_bytes(
            self.workspace.spark,
            self.workspace.path(_EDITION),
            uuid.uuid4().hex.encode(),
        )
        return stored_df

    def _changes(self) -> Workspace:
        """Return the workspace that holds all changes since the last full ingest."""
        spark = self.workspace.spark
        path = self.workspace.path(_EDITION)
        snapshot_id = (
            files.read_bytes(spark, path).decode()
            if files.exists(spark, path)
            else "unmarked"
        )
        return Workspace(spark, self.workspace.path(f"{SALES_CHANGES}/{snapshot_id}"))

    def _records(self) -> BatchLog:
        """Return the log of the latest change per ID. Tombstones are kept so that a late file cannot undo a delete."""
        return BatchLog(
            self.workspace.spark, self._changes().path("records"), sales.latest_changes
        )

    def _folded(self) -> tuple[int, dict[int, int]]:
        """Return the last compacted batch ID, and the batch ID at which each compacted year was last rewritten."""
        if not (changes_workspace := self._changes()).has(_FOLDED):
            return 0, {}
        compacted_batch_id, year_batches = json.loads(
            files.read_bytes(changes_workspace.spark, changes_workspace.path(_FOLDED))
        )
        return compacted_batch_id, dict(year_batches)

    def _years(self, batch_by_year: dict[int, int]) -> DataFrame:
        changes_workspace = self._changes()
        year_col = F.col("year")
        dfs = [
            self.workspace.table(CLEAN_SALES, _SCHEMA).filter(
                ~year_col.isin(*batch_by_year)
            )
        ]
        for batch_id in sorted(set(batch_by_year.values())):
            batch_years = [
                year for year in batch_by_year if batch_by_year[year] == batch_id
            ]
            dfs.append(
                changes_workspace.table(f"years-{batch_id}", _SCHEMA).filter(
                    year_col.isin(batch_years)
                )
            )
        return union_all(dfs).select(*sales.CLEAN_COLUMNS, "updated_by")

    def merges(self) -> int:
        """Return the number of merges that have changed the table."""
        return self._records().latest() or 0

    def read(self) -> DataFrame:
        """Return the clean sales with all merged changes applied. ``updated_by`` names each row's change file."""
        compacted_batch_id, batch_by_year = self._folded()
        base_df = self._years(batch_by_year)
        pending_df = self._records().read(after=compacted_batch_id)
        return (
            base_df if pending_df is None else sales.apply_changes(base_df, pending_df)
        )

    def merge(self, lines_df: DataFrame) -> None:
        """Merge the lines of monthly change files into the table.

        A merge is atomic and idempotent, and the resulting table does not depend on the order in which
        files are merged.
        """
        change_log = self._records()
        changes_df = sales.parse_change_records(lines_df)
        changes_df, metrics = materialise_with_metrics(
            sales.latest_changes(changes_df),
            records="count(*)",
            undated="min(if(published_at IS NULL, file_name, NULL))",
        )
        if metrics["undated"]:
            raise ValueError(
                f"{metrics['undated']} has no release date, in its name or given with it"
            )
        if (existing_df := change_log.read()) is not None:
            changes_df, metrics = materialise_with_metrics(
                sales.filter_newer_changes(changes_df, existing_df), records="count(*)"
            )
        if metrics["records"]:
            change_log.append(self.merges() + 1, changes_df)
        log.info("Merged new records for %d transactions", metrics["records"])
        pending_df = change_log.read(after=self._folded()[0])
        if pending_df is not None and not fits_broadcast(
            estimated_bytes(pending_df), self.workspace.spark
        ):
            self.fold()

    def fold(self) -> None:
        """Compact pending changes by rewriting the affected year partitions. Readers switch once all are written.

        Only the rows that may have changed are shuffled. The rest are copied by the tasks that read them.
        """
        (compacted_batch_id, batch_by_year), batch_id, changes_workspace = (
            self._folded(),
            self.merges(),
            self._changes(),
        )
        if (
            pending_df := self._records().read(batch_id, after=compacted_batch_id)
        ) is None:
            return
        base_df = self._years(batch_by_year)
        with scratch_scope(changes_workspace.spark):
            bloom_filter = BloomFilter.of(pending_df.select("transaction_id"))
            candidates_df = materialise(bloom_filter.candidates(base_df))
            superseded_df = candidates_df.join(pending_df, "transaction_id", "semi")
            upserts_df = pending_df.filter("active")
            years = [
                row.year
                for row in superseded_df.select("year")
                .union(upserts_df.select("year"))
                .distinct()
                .collect()
            ]
            year_filter = F.col("year").isin(years)
            updated_df = sales.apply_changes(
                candidates_df.filter(year_filter), pending_df
            ).hint("rebalance", "year")
            changes_workspace.save_table(
                f"years-{batch_id}",
                bloom_filter.others(base_df.filter(year_filter)).unionByName(
                    updated_df
                ),
                "year",
            )
        compaction_state = batch_id, sorted(
            (batch_by_year | dict.fromkeys(years, batch_id)).items()
        )
        files.write_bytes(
            changes_workspace.spark,
            changes_workspace.path(_FOLDED),
            json.dumps(compaction_state).encode(),
        )
        log.info("Folded the changes into %d years", len(years))
