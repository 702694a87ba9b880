"""Append-only tables, whose write cost is proportional to the data appended."""

import io
import uuid
from collections.abc import Collection, Sequence
from contextlib import suppress

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, lit
from pyspark.sql.types import LongType, StructField, StructType

from tidevault.operators.joins import filter_by_keys
from tidevault.sources.tables import (
    UNPARTITIONED,
    ConcurrentWriteError,
    Snapshot,
    Table,
)
from tidevault.sources.views import format_column_list, build_folders_query

_WRITE_SEQUENCE_COLUMN = "_write"
_RECORDS_FOLDER = "records"


class RecordLog(Table):
    """An append-only table for small batches from concurrent writers.

    All records are stored in one plain Parquet directory. Each append moves a completed file into
    it without changing the snapshot pointer, so writers cannot overwrite each other's records.
    """

    def create_if_missing(self, schema: StructType) -> Snapshot:
        with suppress(ConcurrentWriteError):
            return super().create_if_missing(schema)
        return self.snapshot()

    def add(self, records: DataFrame, *, made_here: bool = False) -> None:
        """Append records.

        Set ``made_here`` for small batches created on the driver to skip the distributed write.
        """
        base = (
            self.snapshot() if self.exists() else self.create_if_missing(records.schema)
        )
        records = self.checked(records, base).coalesce(1)
        if made_here:
            buffer = io.BytesIO()
            pq.write_table(records.toArrow(), buffer)
            self.folder.publish(
                f"{_RECORDS_FOLDER}/{uuid.uuid4().hex}.parquet", buffer.getvalue()
            )
        else:
            with self.folder.staging_for(_RECORDS_FOLDER) as staging_path:
                records.write.parquet(staging_path)
        if not base.folders:
            # A conflict is safe to ignore: the other writer committed the same folder list.
            with suppress(ConcurrentWriteError):
                self._switch(base, folders={UNPARTITIONED: [_RECORDS_FOLDER]})


class ChangeLog(Table):
    """A log of streaming output. If it has a key, reads return each key's latest written rows."""

    def create_if_missing(
        self, schema: StructType, key: Sequence[str] = ()
    ) -> Snapshot:
        return self._switch(self.snapshot_or_empty(schema), key=list(key))

    def read(
        self,
        snapshot: Snapshot | None = None,
        partitions: Collection[str] | None = None,
    ) -> DataFrame:
        state = snapshot or self.snapshot()
        return _current(
            self._scan(
                _schema_with_write_sequence(state), state.folders_of(partitions)
            ),
            state.key,
        )

    def read_keys(self, keys_df: DataFrame) -> DataFrame:
        """Return the latest rows for the keys in ``keys_df``, filtering before the shuffle."""
        snapshot = self.snapshot()
        if not snapshot.folders:
            return self.read(snapshot)
        log_df = self._scan(
            _schema_with_write_sequence(snapshot), snapshot.folders_of()
        )
        return _current(
            filter_by_keys(log_df, keys_df.select(*snapshot.key)), snapshot.key
        )

    def _query(self, snapshot: Snapshot) -> str:
        if not snapshot.key:
            return super()._query(snapshot)
        log_sql = build_folders_query(
            self.folder.uri,
            snapshot.folders_of(),
            _schema_with_write_sequence(snapshot),
        )
        window_spec = f"PARTITION BY {format_column_list(snapshot.key)} ORDER BY {_WRITE_SEQUENCE_COLUMN} DESC"
        ranked_sql = f"SELECT *, rank() OVER ({window_spec}) AS _rank FROM ({log_sql})"
        return f"SELECT {format_column_list(snapshot.schema.names)} FROM ({ranked_sql}) WHERE _rank = 1"

    def _write_folders(
        self, df: DataFrame, base: Snapshot
    ) -> tuple[dict[str, list[str]], int]:
        sequenced_df = df.withColumn(
            _WRITE_SEQUENCE_COLUMN, lit(base.version).cast("long")
        )
        return super()._write_folders(sequenced_df, base)


def _schema_with_write_sequence(snapshot: Snapshot) -> StructType:
    return StructType(
        [*snapshot.schema, StructField(_WRITE_SEQUENCE_COLUMN, LongType())]
    )


def _current(log_df: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    if key_columns:
        rank = F.rank().over(
            Window.partitionBy(*key_columns).orderBy(desc(_WRITE_SEQUENCE_COLUMN))
        )
        log_df = log_df.withColumn("_rank", rank).filter("_rank = 1")
    return log_df.drop("_rank", _WRITE_SEQUENCE_COLUMN)
