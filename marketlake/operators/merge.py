"""Merge-on-read upserts for a plain partitioned Parquet table, at a cost that scales with the changes.

A merge appends new and updated rows to a change log in the table directory, without rewriting data.
``KeyedTable.read`` overlays each key's latest change on the base rows. Compaction, a separate job,
applies the log to the partitions and starts a new one, after which any Parquet reader sees the
current rows. Earlier logs are retained as change history. Only one job may write to a table at a time.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from marketlake.operators.duplicates import deduplicate_by_key
from marketlake.operators.joins import filter_by_batch_keys
from marketlake.sources import storage
from marketlake.sources.scratch import materialize, scratch_scope


@dataclass(frozen=True)
class KeyedTable:
    """A stored table that keeps the row with the highest ``version`` for each ``key``.

    Changes are versioned and always supersede unversioned rows. ``partition`` is a coarse, non-null column
    such as a month. A key stays in the partition it was first written to, so no partition is ever emptied.
    """

    spark: SparkSession
    path: str
    schema: StructType
    key: str
    version: tuple[str, ...]
    partition: str

    def read(self) -> DataFrame:
        """Return the current snapshot, with the change log applied."""
        if not self._holds_files(self._log):
            return self._rows_at(self.path)
        changes = self._rows_at(self._log)
        return (
            self._rows_at(self.path)
            .join(changes, self.key, "left_anti")
            .unionByName(self._latest(changes))
        )

    def changed_keys(self) -> DataFrame:
        """Return the key of each change merged since the last compaction."""
        changes = (
            self._rows_at(self._log)
            if self._holds_files(self._log)
            else self._rows_at(self.path).limit(0)
        )
        return changes.select(self.key)

    def prepare(self) -> None:
        """Create the table if it does not exist, and complete any interrupted compaction."""
        if not storage.exists(self.spark, self.path):
            storage.mark_complete(self.spark, self.path)
        if storage.has_progress_marker(self.spark, self.path):
            self._apply_journal(max(self._journals()))

    def merge(self, changes: DataFrame) -> None:
        """Upsert changes, inserting new keys and replacing older versions.

        Merging is idempotent, and the result does not depend on how changes are batched or ordered.
        A merge that failed after a partial write to the log can be completed by rerunning it.
        """
        self.prepare()
        upserts = self._latest(changes.select(*self.schema.names))
        versioned = self._every_version().filter(F.col(self.version[0]).isNotNull())
        if not versioned.isEmpty():
            existing = (
                filter_by_batch_keys(versioned, changes, self.key)
                .select(self.key, self._version())
                .toDF("_key", "_version")
            )
            is_stale = (F.col(self.key) == F.col("_key")) & (
                self._version() <= F.col("_version")
            )
            upserts = upserts.join(existing, is_stale, "left_anti")
        upserts.write.mode("append").parquet(self._log)

    def append_new(self, df: DataFrame) -> None:
        """Append unversioned rows, unique by key, whose key is not yet in the table. No data is rewritten.

        Unversioned rows with the same key are identical, so an existing one is in the same partition unless a
        versioned row was written first. The call is idempotent, even after a partial failure.
        """
        self.prepare()
        existing = self._every_version()
        with scratch_scope(self.spark):
            new_rows = (
                df
                if existing.isEmpty()
                else self._not_stored(materialize(df, "append"), existing)
            )
            writer = new_rows.hint("rebalance", self.partition).write.partitionBy(
                self.partition
            )
            writer.mode("append").parquet(self.path)

    def compact(self) -> None:
        """Rewrite the partitions that have changes in the log, and start a new log.

        The new data is staged in a journal and then copied into place. A failure before the copy leaves
        the table unchanged; a failure during the copy is recovered by the next job that writes to it.
        """
        self.prepare()
        if not self._holds_files(self._log):
            return
        existing = self._rows_at(self.path)
        changes = self._latest(self._rows_at(self._log))
        key_partitions = existing.select(
            self.key, F.col(self.partition).alias("_held_in")
        )
        target_partition = F.coalesce("_held_in", self.partition)
        upserts = (
            changes.join(key_partitions, self.key, "left")
            .withColumn(self.partition, target_partition)
            .drop("_held_in")
        )
        attempt = f"{len(self._journals()):06}"
        journal_folder = storage.temporary_folder(
            self.spark, f"{self.path}/_journal", attempt, keep_on_failure=True
        )
        with scratch_scope(self.spark), journal_folder as journal_path:
            upserts = materialize(upserts, "changes")
            affected_partitions = existing.filter(
                F.col(self.partition).isin(self._partitions_of(upserts))
            )
            compacted = affected_partitions.join(
                upserts, self.key, "left_anti"
            ).unionByName(upserts)
            compacted.hint("rebalance", self.partition).write.parquet(
                f"{journal_path}/rows"
            )
            self._apply_journal(journal_path)

    def _apply_journal(self, journal_path: str) -> None:
        writer = self._rows_at(f"{journal_path}/rows").write.partitionBy(self.partition)
        with storage.work_in_progress(self.spark, self.path):
            writer.mode("overwrite").option(
                "partitionOverwriteMode", "dynamic"
            ).parquet(self.path)
        storage.mark_complete(self.spark, f"{self._log}/_folded")

    def _not_stored(self, incoming: DataFrame, existing: DataFrame) -> DataFrame:
        in_batch_partitions = F.col(self.partition).isin(self._partitions_of(incoming))
        other_versioned = existing.filter(
            ~in_batch_partitions & F.col(self.version[0]).isNotNull()
        )
        matched = filter_by_batch_keys(
            existing.filter(in_batch_partitions).unionByName(other_versioned),
            incoming,
            self.key,
        )
        return incoming.join(matched, self.key, "left_anti")

    def _partitions_of(self, df: DataFrame) -> list[str]:
        return [row[0] for row in df.select(self.partition).distinct().collect()]

    @property
    def _log(self) -> str:
        compacted_logs = storage.glob_paths(
            self.spark, f"{self.path}/_changes/*/_folded"
        )
        return f"{self.path}/_changes/{len(compacted_logs)}"

    def _journals(self) -> list[str]:
        return storage.glob_paths(self.spark, f"{self.path}/_journal/*")

    def _holds_files(self, path: str) -> bool:
        return bool(storage.glob_paths(self.spark, f"{path}/*.parquet"))

    def _rows_at(self, path: str) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(path)

    def _every_version(self) -> DataFrame:
        base_df = self._rows_at(self.path)
        return (
            base_df.unionByName(self._rows_at(self._log))
            if self._holds_files(self._log)
            else base_df
        )

    def _version(self) -> Column:
        return F.struct(*self.version)

    def _latest(self, df: DataFrame) -> DataFrame:
        return deduplicate_by_key(df, self.key, *self.version)
