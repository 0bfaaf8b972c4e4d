"""Parquet tables with idempotent batch writes.

Each batch has its own ID and directory, and is considered written only once it is committed. A batch
that is retried after a crash is therefore skipped or rewritten, never duplicated. Each table supports
one writer at a time.
"""

from collections import deque
from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, struct
from pyspark.sql.types import StructType

from flightlake.functions.aggregates import PARTIAL_TOTALS_SCHEMA, merge_totals
from flightlake.operators.joins import broadcast_if_small
from flightlake.operators.picks import last_per_key
from flightlake.sinks.parquet import write_parquet
from flightlake.sources.tables import create_empty_df, read_parquet
from flightlake.storage import Folder, MetadataStore

# Compaction interval: every 16th UpsertTable write merges the previous 15, every 256th the previous 255, and so on.
FOLD_EVERY = 16

# Compaction skips the oldest version if it is more than this many times the combined size of the newer ones.
BULK_FACTOR = 8

# Number of recent batch IDs an UpsertTable tracks for idempotency. A stream only ever retries its last batch.
MAX_TRACKED_BATCHES = 32

# Running queries may still read a superseded version, so retain it for this many writes (an hour of streaming).
GRACE_WRITES = 360


class AppendTable:
    """An append-only table whose directory is readable by any Parquet reader."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType | str):
        self.spark = spark
        self.path = path
        self.schema = _to_struct_type(schema)

    def has(self, batch: str) -> bool:
        return Folder(self.spark, self.path).exists(f"batch={batch}/_SUCCESS")

    def append(self, rows: DataFrame, batch: str) -> bool:
        """Write the batch, or return False if it is already committed."""
        if self.has(batch):
            return False
        write_parquet(
            rows.select(*self.schema.names),
            f"{self.path}/batch={batch}",
            mode="overwrite",
        )
        return True

    def append_any(
        self, rows: DataFrame, batch: str, row_count: int | None = None
    ) -> bool:
        """Append the batch only if it is non-empty. Intended for cached DataFrames that are usually empty.

        Pass `row_count`, if known, to avoid a scan.
        """
        is_empty = rows.isEmpty() if row_count is None else row_count == 0
        return not is_empty and self.append(rows, batch)

    def read(self) -> DataFrame:
        return read_parquet(self.spark, self.path, self.schema)


class Version(NamedTuple):
    """An UpsertTable directory covering the writes with sequence numbers `first` through `last`."""

    last: int
    first: int
    batch: str

    @property
    def folder(self) -> str:
        return f"v{self.last:010d}-{self.first:010d}-{self.batch}"


class TableSnapshot:
    """A point-in-time view of an UpsertTable, loaded from one small manifest regardless of the table's age."""

    def __init__(self, spark: SparkSession, path: str):
        self._folder = Folder(spark, path)
        self._note = MetadataStore(spark, path, "versions")
        manifest = self._note.read()
        self.current = [Version(*version) for version in manifest.get("current", [])]
        """The active versions that make up the table, newest first."""
        self.batches: list[str] = manifest.get("batches", [])

    @property
    def next_number(self) -> int:
        return self.current[0].last + 1 if self.current else 0

    def commit(self, version: Version) -> list[Version]:
        """Commit a written version to the manifest and return the versions it supersedes."""
        retained = [older for older in self.current if older.last < version.first]
        self._note.write(
            {
                "current": [version, *retained],
                "batches": [version.batch, *self.batches][:MAX_TRACKED_BATCHES],
            }
        )
        return [older for older in self.current if older not in retained]

    def superseded(self) -> list[Version]:
        """Return the stored versions that new readers no longer need, excluding any in-progress write."""
        name_parts = (
            name[1:].split("-", 2)
            for name in self._folder.children()
            if name.startswith("v")
        )
        stored = (
            Version(int(last), int(first), batch) for last, first, batch in name_parts
        )
        return [
            version
            for version in stored
            if version.last < self.next_number and version not in self.current
        ]


class UpsertTable:
    """A merge-on-read table that supports upserts on plain Parquet, which has no MERGE.

    Each batch stores only its changed rows. For each key, `read` returns the row with the greatest
    `order_by`, breaking ties by latest write. Recent batches are compacted at increasing intervals, which
    keeps both the work per batch and the number of directories to read small. Nothing is rewritten in
    place, so readers always see a consistent snapshot as of a committed batch.

    A running job expires only the superseded versions it wrote itself. Those from earlier runs are retained.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        key: Sequence[str],
        order_by: Sequence[str] = (),
    ):
        self.spark = spark
        self.path = path
        self.schema = _to_struct_type(schema)
        self.key = key
        self.order_by = order_by
        self._own: set[Version] = set()
        self._expiring: deque[list[Version]] = deque()

    def has(self, batch: str) -> bool:
        return batch in self._versions().batches

    def last_batch(self) -> str | None:
        return next(iter(self._versions().batches), None)

    def read(self) -> DataFrame:
        """Read the table. If the oldest version holds most of the data, only its changed rows are merged."""
        active_versions = self._versions().current
        if not self._oldest_is_bulk(active_versions):
            return self._merged([self._rows(version) for version in active_versions])
        *delta_dfs, base_df = map(self._rows, active_versions)
        join_key = struct(*self.key)
        changed_keys_df = broadcast_if_small(
            reduce(DataFrame.union, delta_dfs).select(join_key.alias("changed_key"))
        )
        changed_df, unchanged_df = (
            base_df.join(changed_keys_df, join_key == col("changed_key"), how)
            for how in ("left_semi", "left_anti")
        )
        return unchanged_df.union(self._merged([*delta_dfs, changed_df]))

    def upsert(self, rows: DataFrame, batch: str) -> None:
        """Upsert `rows`, which must be unique by key."""
        snapshot = self._versions()
        if batch in snapshot.batches:
            return
        write_number = snapshot.next_number
        to_compact = [
            version
            for version in snapshot.current
            if version.last > write_number - _compaction_span(write_number)
        ]
        if self._oldest_is_bulk(to_compact):
            to_compact.pop()
        merged_df = self._merged(
            [rows.select(*self.schema.names), *map(self._rows, to_compact)]
        )
        self._write(
            merged_df,
            Version(
                write_number,
                to_compact[-1].first if to_compact else write_number,
                batch,
            ),
            snapshot,
        )

    def replace(self, rows: DataFrame, batch: str) -> None:
        """Replace the table's contents with `rows`."""
        snapshot = self._versions()
        if batch not in snapshot.batches:
            self._write(rows, Version(snapshot.next_number, 0, batch), snapshot)

    def superseded(self) -> list[str]:
        """Return the paths of superseded versions, for a retention job to expire."""
        return [
            f"{self.path}/{version.folder}" for version in self._versions().superseded()
        ]

    def _versions(self) -> TableSnapshot:
        return TableSnapshot(self.spark, self.path)

    def _oldest_is_bulk(self, versions: list[Version]) -> bool:
        """Return whether the oldest version is too large, relative to the rest, to be worth sorting or rewriting."""
        if len(versions) < 2:
            return False
        *delta_sizes, base_size = (
            Folder(self.spark, f"{self.path}/{version.folder}").size()
            for version in versions
        )
        return base_size > BULK_FACTOR * sum(delta_sizes)

    def _rows(self, version: Version) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(
            f"{self.path}/{version.folder}"
        )

    def _write(
        self, rows: DataFrame, version: Version, snapshot: TableSnapshot
    ) -> None:
        sorted_df = rows.select(*self.schema.names).sortWithinPartitions(*self.key)
        write_parquet(sorted_df, f"{self.path}/{version.folder}", mode="overwrite")
        superseded = snapshot.commit(version)
        self._expiring.append(
            [
                owned_version
                for owned_version in self._own
                if owned_version in superseded
            ]
        )
        self._own = self._own.difference(superseded) | {version}
        if len(self._expiring) > GRACE_WRITES:
            for expired in self._expiring.popleft():
                Folder(self.spark, self.path).remove(expired.folder)

    def _merged(self, dfs_newest_first: list[DataFrame]) -> DataFrame:
        if len(dfs_newest_first) <= 1:
            return (
                dfs_newest_first[0]
                if dfs_newest_first
                else create_empty_df(self.spark, self.schema)
            )
        ranked_dfs = (
            df.withColumn("recency", lit(-index))
            for index, df in enumerate(dfs_newest_first)
        )
        return self._one_per_key(reduce(DataFrame.unionByName, ranked_dfs)).select(
            *self.schema.names
        )

    def _one_per_key(self, rows: DataFrame) -> DataFrame:
        return last_per_key(rows, self.key, [*self.order_by, "recency"])


class TotalsTable(UpsertTable):
    """A table of partial aggregates, where a batch adds to each key's totals instead of replacing them."""

    def __init__(self, spark: SparkSession, path: str, key_schema: str):
        super().__init__(
            spark,
            path,
            f"{key_schema}, {PARTIAL_TOTALS_SCHEMA}",
            StructType.fromDDL(key_schema).names,
        )

    def _one_per_key(self, rows: DataFrame) -> DataFrame:
        return rows.groupBy(*self.key).agg(*merge_totals())


def _to_struct_type(schema: StructType | str) -> StructType:
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema


def _compaction_span(number: int) -> int:
    """Return how many writes are compacted at this sequence number, including the current write."""
    span = 1
    while (number + 1) % (span * FOLD_EVERY) == 0:
        span *= FOLD_EVERY
    return span
