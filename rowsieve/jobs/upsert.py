"""Maintain a table of the latest valid row per key by upserting incoming files in batches.

Each batch is committed as one store step, together with its ``quarantine`` and a checksum of the
line numbers in each of its ``files``. A processed file is skipped unless its line numbers change.
Merges are idempotent, so files may arrive in parts, and an interrupted job can safely be
restarted.

A large batch rewrites the ``current`` table. A small one writes only its ``changes``, which are
merged on read until enough accumulate to trigger compaction. Write cost therefore scales with
batch size rather than table size.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import takewhile

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from rowsieve.operators.joins import checkpoint_with_size, join_lookup
from rowsieve.operators.keys import get_latest_records
from rowsieve.operators.split import annotate
from rowsieve.rules import RuleSet
from rowsieve.sources.outputs import Output
from rowsieve.sources.scratch import scratch_table
from rowsieve.sources.store import StepStore, read_across_steps
from rowsieve.sources.tables import LINEAGE_COLUMNS

# Sorts after every yyyy-MM batch label.
_UNREGISTERED_BATCH = "unregistered"


@dataclass(frozen=True)
class UpsertTable:
    """A merge-on-read table of the latest valid row per key.

    Attributes:
        store: The store that backs the table.
        keys: The columns that identify a row.
        recency: The ordering columns. A stored row is replaced only by one with greater values,
            so out-of-order batches and late-arriving rows never overwrite a newer row.
        rewrite_share: The compaction threshold. The table is rewritten once the batches since the
            last rewrite reach this fraction of its row count.
    """

    store: StepStore
    keys: Sequence[str]
    recency: Sequence[str]
    rewrite_share: float = 0.25

    def read(self) -> DataFrame:
        """Read the table as of the last committed batch."""
        df = self._stored_rows()
        return (
            get_latest_records(df, self.keys, self.recency)
            if self._steps_with_changes()
            else df
        )

    def merge(
        self,
        label: str,
        batch_df: DataFrame,
        n_rows: int,
        rules: RuleSet,
        checksums: DataFrame | None = None,
    ) -> None:
        """Upsert the valid rows of a batch of ``n_rows`` rows, and quarantine the rest.

        Pass the batch's ``file_checksums`` as ``checksums`` if they are already computed.
        """
        quarantine_df = batch_df.filter(rules.not_valid()).distinct()
        valid_df = batch_df.filter(rules.all_true())
        if not self.store.steps:
            table_name, candidates_df = "current", valid_df
        else:
            quarantine_df = quarantine_df.join(
                self.store.accumulated("quarantine"), list(LINEAGE_COLUMNS), "anti"
            )
            table_name, candidates_df = "changes", valid_df
            if self._is_worth_rewriting(n_rows):
                table_name = "current"
                candidates_df = valid_df.unionByName(self._stored_rows())

        observation = Observation()
        merged_df = get_latest_records(candidates_df, self.keys, self.recency)
        tables = {
            table_name: merged_df.observe(observation, F.count("*").alias("n_rows")),
            "quarantine": annotate(quarantine_df, rules),
            "files": file_checksums(batch_df) if checksums is None else checksums,
        }
        self.store.commit(label, tables, notes=lambda: observation.get)

    def _is_worth_rewriting(self, n_new_rows: int) -> bool:
        change_steps = self._steps_with_changes()
        n_changed = n_new_rows + sum(step.notes["n_rows"] for step in change_steps)
        return (
            n_changed
            >= self.rewrite_share
            * self.store.steps[-1 - len(change_steps)].notes["n_rows"]
        )

    def _steps_with_changes(self) -> list[Output]:
        return list(
            takewhile(lambda step: "changes" in step, reversed(self.store.steps))
        )

    def _stored_rows(self) -> DataFrame:
        snapshot_df = self.store.latest("current")
        change_steps = self._steps_with_changes()
        return (
            snapshot_df.unionByName(read_across_steps(change_steps, "changes"))
            if change_steps
            else snapshot_df
        )


def file_checksums(df: DataFrame) -> DataFrame:
    """Return each file's ``n_rows`` and an order-independent ``checksum`` of its line numbers."""
    checksum = F.sum(F.xxhash64("line_no").cast("decimal(20, 0)"))
    return df.groupBy("file_id").agg(
        F.count("*").alias("n_rows"), checksum.alias("checksum")
    )


def upsert_files(
    table: UpsertTable, df: DataFrame, file_registry: DataFrame, rules: RuleSet
) -> DataFrame:
    """Upsert new and changed files by arrival month, unregistered files last; return the table."""
    files = file_checksums(df)
    if table.store.steps:
        files = files.join(table.store.accumulated("files"), files.columns, "anti")
    arrival_months = file_registry.select(
        "file_id", F.date_format("arrived_at", "yyyy-MM").alias("batch")
    )
    batched_files = files.join(arrival_months, "file_id", "left").fillna(
        {"batch": _UNREGISTERED_BATCH}
    )
    files = checkpoint_with_size(batched_files)

    # Stage the rows partitioned by batch to avoid rescanning the input for every batch.
    pending_df = join_lookup(df, files, ["file_id"], "inner").drop("n_rows", "checksum")
    staged_df = scratch_table(pending_df, "batch")
    for batch_label, n_rows in sorted(
        files.rows.groupBy("batch").sum("n_rows").collect()
    ):
        batch_df, batch_checksums = (
            source_df.filter(F.col("batch") == batch_label).drop("batch")
            for source_df in (staged_df, files.rows)
        )
        table.merge(batch_label, batch_df, n_rows, rules, batch_checksums)
    return table.read() if table.store.steps else staged_df.drop("batch")
