"""Parquet tables with atomic batch commits, so an interrupted job neither loses nor duplicates data.

A job's store is the directory ``<output>/<job>``. Batch ``N`` writes ``<table>/batch=N`` for each of the job's
tables and then creates the commit marker ``commits/N``. Readers see only committed batches, and a retry
overwrites any uncommitted output. Concurrent writers are not supported.

A large table is divided into logical partitions (*slices*) by an integer column, such as a day number. Each commit's
manifest maps slices to the batches that hold their live rows, so a batch reads and rewrites only the affected slices,
regardless of history length. Slices share files, sorted by slice ID, so no slice needs a separate file.
"""

import json
from collections import deque
from collections.abc import Collection, Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbline.layouts import column_types
from curbline.sources.filesystem import FileSystem, literal_path
from curbline.sources.tables import create_empty_table

# Number of recent commits whose data is retained so that in-flight readers can finish.
RETAINED_COMMITS = 10

# Table name -> slice ID -> batches that hold the slice's rows.
Manifest = dict[str, dict[str, list[int]]]


@dataclass(frozen=True)
class StoredTable:
    """A table definition in a batch store, with optional per-batch partition columns and slice column."""

    name: str
    schema: str
    partition_by: tuple[str, ...] = ()
    sliced_by: str | None = None

    @property
    def columns(self) -> list[str]:
        return list(column_types(self.schema))


class BatchStore:
    """The tables and commit markers of one job. Batches are numbered consecutively from 0."""

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        job: str,
        retained_commits: int = RETAINED_COMMITS,
    ):
        self.root = f"{output}/{job}"
        self._spark = spark
        self._filesystem = FileSystem(spark, output)
        self._next_manifest: Manifest | None = None
        self._retained: deque[Manifest] = deque(maxlen=retained_commits)
        self._own_slices: set[tuple[StoredTable, int]] = set()

    def is_committed(self, batch: int) -> bool:
        return self._filesystem.exists(f"{self.root}/commits/{batch}")

    def next_batch(self) -> int:
        """Return the first uncommitted batch number, using binary search to avoid listing all commit markers."""
        low, high = -1, 0
        while self.is_committed(high):
            low, high = high, 2 * high + 1
        while high - low > 1:
            mid = (low + high) // 2
            low, high = (mid, high) if self.is_committed(mid) else (low, mid)
        return high

    def write(self, batch: int, table: StoredTable, rows: DataFrame) -> DataFrame:
        """Write a batch's rows to a table and read them back. Other readers see them only after the commit."""
        if self.is_committed(batch):
            raise FileExistsError(f"batch {batch} of {self.root} is already committed")
        writer = (
            rows.select(*table.columns)
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "static")
        )
        writer.partitionBy(*table.partition_by).parquet(self._folder(table, batch))
        return self._read(table, [batch])

    def write_slices(
        self,
        batch: int,
        table: StoredTable,
        rows: DataFrame,
        replacing: Iterable[int] = (),
    ) -> None:
        """Append rows to a sliced table, superseding all existing rows of the slices in ``replacing``."""
        if not self._filesystem.exists(self._folder(table, batch)):
            self._own_slices.add((table, batch))
        clustered_df = rows.hint("rebalance", table.sliced_by).sortWithinPartitions(
            table.sliced_by
        )
        written_df = self.write(batch, table, clustered_df)
        self._next_manifest = self._next_manifest or self._manifest()
        slice_index = self._next_manifest[table.name] = self._manifest().get(
            table.name, {}
        )
        for slice_id in replacing:
            slice_index.pop(str(slice_id), None)
        for (slice_id,) in written_df.select(table.sliced_by).distinct().collect():
            slice_index.setdefault(str(slice_id), []).append(batch)

    def commit(self, batch: int) -> None:
        """Atomically make all of a batch's writes visible."""
        manifest, self._next_manifest = self._next_manifest or self._manifest(), None
        if manifest:
            self._filesystem.write_text(
                f"{self.root}/manifests/{batch}.json", json.dumps(manifest)
            )
        self._filesystem.create_marker(f"{self.root}/commits/{batch}")
        self._retained.append(manifest)
        self._remove_superseded()

    def latest(self, table: StoredTable) -> DataFrame:
        """Read the latest committed snapshot of a table that every batch rewrites in full."""
        return self._read(table, range(self.next_batch())[-1:])

    def appended(self, table: StoredTable) -> DataFrame:
        """Read all committed batches of an append-only table."""
        return self._read(table, range(self.next_batch()))

    def slice_numbers(self, table: StoredTable) -> list[int]:
        """Return the sorted IDs of the non-empty slices."""
        return sorted(map(int, self._manifest().get(table.name, {})))

    def slices(
        self, table: StoredTable, only: Collection[int] | None = None
    ) -> DataFrame:
        """Read the live rows of all slices, or of those in ``only``, without listing files of unrelated batches."""
        slice_index = self._manifest().get(table.name, {})
        keys = [
            key
            for key in (slice_index if only is None else map(str, only))
            if key in slice_index
        ]
        live_pairs = [(batch, int(key)) for key in keys for batch in slice_index[key]]
        packed = ", ".join(
            str(batch * 2**32 + slice_id) for batch, slice_id in live_pairs
        )
        condition = f"{table.sliced_by} IN ({', '.join(keys)}) AND batch * {2**32} + {table.sliced_by} IN ({packed})"
        return self._read(table, {batch for batch, _ in live_pairs}, condition)

    def _remove_superseded(self) -> None:
        """Delete slice directories created by this instance that no retained commit references."""
        in_use = {
            (name, batch)
            for manifest in self._retained
            for name, slice_index in manifest.items()
            for batches in slice_index.values()
            for batch in batches
        }
        for table, batch in [
            (table, batch)
            for table, batch in self._own_slices
            if (table.name, batch) not in in_use
        ]:
            self._filesystem.remove_own_folder(self._folder(table, batch))
            self._own_slices.remove((table, batch))

    def _manifest(self) -> Manifest:
        path = f"{self.root}/manifests/{self.next_batch() - 1}.json"
        return (
            json.loads(self._filesystem.read_bytes(path))
            if self._filesystem.exists(path)
            else {}
        )

    def _folder(self, table: StoredTable, batch: int) -> str:
        return f"{self.root}/{table.name}/batch={batch}"

    def _read(
        self, table: StoredTable, batches: Collection[int], condition: str = "true"
    ) -> DataFrame:
        if not batches:
            return create_empty_table(self._spark, table.schema)
        batch_dirs = [literal_path(self._folder(table, batch)) for batch in batches]
        reader = self._spark.read.schema(f"{table.schema}, batch bigint")
        df = reader.option("basePath", f"{self.root}/{table.name}").parquet(*batch_dirs)
        return df.filter(F.expr(condition)).select(*table.columns)
