"""Parquet tables with atomic commits.

Spark writes every change to a new folder. The change is then committed by replacing a small pointer
file that lists the folders of each partition. Readers never see a partial write, and a failed write
can be retried without cleanup. This module never overwrites or deletes data.
"""

import json
import uuid
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass, field, replace
from typing import NamedTuple, Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tidevault.operators.frames import create_empty_df, write_counted
from tidevault.sources.files import Folder
from tidevault.sources.views import View, build_folders_query

# Writes are partitioned by this column when it is present. Reads do not return it.
PARTITION = "table_partition"
# The default partition for rows written without the partition column.
UNPARTITIONED = ""

_POINTER_FILE = "_current.json"


class MissingTableError(LookupError):
    """The table has not been created yet."""


class SchemaMismatchError(ValueError):
    """The DataFrame's columns or types do not match the table schema."""


class ConcurrentWriteError(RuntimeError):
    """Another writer committed first. This write was not committed, so the job can be retried."""


class MicroBatch(NamedTuple):
    """Identifies a stream's micro-batch. Stable across restarts."""

    stream_id: str
    number: int


@dataclass(frozen=True)
class Snapshot:
    """The table metadata stored in the pointer file.

    Attributes:
        version: the number of commits so far.
        folders: the data folders of each partition.
        batches: the last committed micro-batch of each stream.
        key, stream_folder: see ``ChangeLog`` and ``StreamTable``.
    """

    version: int
    schema: StructType
    folders: Mapping[str, Sequence[str]] = field(default_factory=dict)
    batches: Mapping[str, int] = field(default_factory=dict)
    key: Sequence[str] = field(default_factory=list)
    stream_folder: str | None = None

    def folders_of(self, partitions: Collection[str] | None = None) -> list[str]:
        selected = self.folders if partitions is None else partitions
        return [
            name for partition in selected for name in self.folders.get(partition, ())
        ]

    def to_json(self) -> str:
        return json.dumps({**vars(self), "schema": self.schema.jsonValue()})

    @classmethod
    def from_json(cls, text: str) -> Self:
        metadata = json.loads(text)
        return cls(schema=StructType.fromJson(metadata.pop("schema")), **metadata)


class Table:
    """A named table at a storage location. Supports one writer at a time.

    A write that takes a ``batch`` records it in the same commit, so a stream can detect replayed
    batches. Every write ends by refreshing the table's ``view``, if it has one.
    """

    def __init__(
        self, spark: SparkSession, name: str, location: str, view: View | None = None
    ) -> None:
        self.spark = spark
        self.name = name
        self.folder = Folder(spark, location)
        self.view = view

    def exists(self) -> bool:
        return self.folder.exists(_POINTER_FILE)

    def includes(self, batch: MicroBatch) -> bool:
        """Return whether the batch is already committed and so must not be applied again."""
        return (
            self.exists()
            and self.snapshot().batches.get(batch.stream_id, -1) >= batch.number
        )

    def snapshot(self) -> Snapshot:
        if not self.exists():
            raise MissingTableError(
                f"{self.name} does not exist at {self.folder.location}"
            )
        return Snapshot.from_json(self.folder.read_text(_POINTER_FILE))

    def snapshot_or_empty(self, schema: StructType) -> Snapshot:
        """Return the current snapshot, or an empty one from which a write can create the table."""
        data_schema = StructType(
            [column for column in schema if column.name != PARTITION]
        )
        return (
            self.snapshot() if self.exists() else Snapshot(0, data_schema.toNullable())
        )

    def create_if_missing(self, schema: StructType) -> Snapshot:
        """Create an empty table if none exists and return the current snapshot."""
        return self._switch(self.snapshot_or_empty(schema))

    def read(
        self,
        snapshot: Snapshot | None = None,
        partitions: Collection[str] | None = None,
    ) -> DataFrame:
        """Read the given snapshot, or the current one. Later writes do not affect the result."""
        snapshot = snapshot or self.snapshot()
        return self._scan(snapshot.schema, snapshot.folders_of(partitions))

    def append(self, rows: DataFrame, batch: MicroBatch | None = None) -> int:
        """Append rows and return the row count. A batch that is already committed is skipped."""
        if batch and self.includes(batch):
            return 0
        return self.write(self.snapshot_or_empty(rows.schema), rows, batch=batch)

    def write(
        self,
        base: Snapshot,
        rows: DataFrame,
        replacing: Collection[str] = (),
        batch: MicroBatch | None = None,
        *,
        gather: bool = True,
    ) -> int:
        """Commit rows on top of ``base``, replacing the given partitions. Fails if ``base`` is stale.

        Disable ``gather`` if the rows already produce large files without a shuffle by partition.
        """
        rows = self.checked(rows, base)
        new_folders, row_count = self._write_folders(
            _rebalance_by_partition(rows) if gather else rows, base
        )
        folders = {
            name: paths for name, paths in base.folders.items() if name not in replacing
        }
        folders |= {
            name: [*folders.get(name, ()), *paths]
            for name, paths in new_folders.items()
        }
        self._switch(base, batch, folders=folders)
        return row_count

    def replace(self, rows: DataFrame, batch: MicroBatch | None = None) -> int:
        """Replace the table's contents and schema, and return the row count."""
        base = self.snapshot_or_empty(rows.schema)
        folders, row_count = self._write_folders(_rebalance_by_partition(rows), base)
        self._switch(
            base,
            batch,
            schema=rows.drop(PARTITION).schema.toNullable(),
            folders=folders,
        )
        return row_count

    def unused_folders(self) -> list[str]:
        """List folders from old snapshots and uncommitted writes, for a retention policy to expire."""
        snapshot = self.snapshot()
        referenced = {*snapshot.folders_of(), snapshot.stream_folder}
        partitioned_roots = {
            name.split("/")[0]
            for name in snapshot.folders_of()
            if f"/{PARTITION}=" in name
        }
        existing = set(self.folder.names_in(".")) - partitioned_roots
        existing |= {
            f"{name}/{subdir}"
            for name in partitioned_roots
            for subdir in self.folder.names_in(name)
        }
        return [self.folder.path(name) for name in sorted(existing - referenced)]

    def checked(self, rows: DataFrame, base: Snapshot) -> DataFrame:
        """Return the rows after validating that their columns and types match ``base`` exactly."""
        expected = {
            (column.name, column.dataType.simpleString()) for column in base.schema
        }
        if mismatched := sorted(
            {name for name, _ in set(rows.dtypes) ^ expected} - {PARTITION}
        ):
            raise SchemaMismatchError(
                f"rows differ from {self.name} in {', '.join(mismatched)}"
            )
        return rows

    def _query(self, snapshot: Snapshot) -> str:
        """Build the SQL equivalent of ``read`` for the view definition."""
        return build_folders_query(
            self.folder.uri, snapshot.folders_of(), snapshot.schema
        )

    def _scan(self, schema: StructType, folders: Collection[str]) -> DataFrame:
        if not folders:
            return create_empty_df(self.spark, schema)
        return self.spark.read.schema(schema).parquet(*map(self.folder.path, folders))

    def _write_folders(
        self, rows: DataFrame, base: Snapshot
    ) -> tuple[dict[str, list[str]], int]:
        """Write rows without committing; return their folders by partition and the row count."""
        name = f"rows-{base.version + 1}-{uuid.uuid4().hex[:16]}"
        if PARTITION not in rows.columns:
            [row_count] = write_counted(rows, self.folder.path(name))
            return {UNPARTITIONED: [name]} if row_count else {}, row_count
        [row_count] = write_counted(
            rows, self.folder.path(name), partition_by=PARTITION
        )
        subdirs = self.folder.names_in(name)
        return {
            subdir.removeprefix(f"{PARTITION}="): [f"{name}/{subdir}"]
            for subdir in subdirs
        }, row_count

    def _switch(
        self, base: Snapshot, batch: MicroBatch | None = None, **changes
    ) -> Snapshot:
        if batch:
            changes["batches"] = {**base.batches, batch.stream_id: batch.number}
        new_snapshot = replace(base, **changes)
        if new_snapshot != base or not base.version:
            new_snapshot = replace(new_snapshot, version=base.version + 1)
            with self.folder.locked():
                if self.snapshot_or_empty(base.schema).version != base.version:
                    raise ConcurrentWriteError(
                        f"{self.name} was changed by another writer"
                    )
                self.folder.publish_text(_POINTER_FILE, new_snapshot.to_json())
        # Always refresh the view, in case the last writer crashed between its commit and refresh.
        if self.view:
            with self.view.turn():
                self.view.point_at(self._query(self.snapshot()))
        return new_snapshot


def _rebalance_by_partition(rows: DataFrame) -> DataFrame:
    return rows.hint("rebalance", PARTITION) if PARTITION in rows.columns else rows
