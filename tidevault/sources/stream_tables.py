"""Append-only tables that act as the sink of one stream and the source of the next."""

import uuid
from collections.abc import Collection, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tidevault.operators.frames import PARQUET_OPTIONS, conform_to_schema
from tidevault.sources.files import Folder
from tidevault.sources.tables import (
    UNPARTITIONED,
    MissingTableError,
    SchemaMismatchError,
    Snapshot,
    Table,
)
from tidevault.sources.views import View

# Spark retains only the most recent progress updates, so poll them while the query runs.
_PROGRESS_POLL_SECONDS = 1


class StreamTable(Table):
    """A table written by Spark's file sink, whose metadata log commits each batch exactly once.

    Reads also include rows added outside the stream, such as imported history. A sink folder and
    its checkpoint share a name, so they are always resumed together.
    """

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        location: str,
        view: View | None,
        checkpoint_root: str,
    ) -> None:
        super().__init__(spark, name, location, view)
        self._checkpoints = checkpoint_root

    def read(
        self,
        snapshot: Snapshot | None = None,
        partitions: Collection[str] | None = None,
    ) -> DataFrame:
        snapshot = snapshot or self.snapshot()
        if not self._has_sink(snapshot):
            return super().read(snapshot, partitions)
        # Spark uses a sink's metadata log only when the sink is the sole input path.
        sink_df = self._scan(snapshot.schema, [snapshot.stream_folder])
        return (
            sink_df.unionByName(super().read(snapshot, partitions))
            if snapshot.folders
            else sink_df
        )

    def adopt(self, path: str) -> int:
        """Register existing Parquet files with the table in place and return their row count.

        The files are not copied, so they must not be moved or modified. Missing columns are read
        as null.
        """
        base = self.snapshot()
        uri = Folder(self.spark, path).uri
        df = self.spark.read.parquet(uri)
        self._widened(base.schema, df.schema.toNullable())
        row_count = df.count()
        self._switch(base, folders={UNPARTITIONED: [*base.folders_of(), uri]})
        return row_count

    def read_stream(self, **options: str) -> DataFrame:
        """Return the rows written by the file sink as a streaming DataFrame."""
        snapshot = self.snapshot()
        if not self._has_sink(snapshot):
            raise MissingTableError(f"no stream has written to {self.name} yet")
        reader = self.spark.readStream.schema(snapshot.schema).options(**options)
        return reader.parquet(self.folder.path(snapshot.stream_folder))

    def drain(self, stream_df: DataFrame) -> int:
        """Append all rows available since the last checkpoint and return the row count.

        New columns are added to the table schema. Columns missing from the stream are null in the
        appended rows.
        """
        base = self.snapshot_or_empty(stream_df.schema)
        schema = self._widened(base.schema, stream_df.schema.toNullable())
        folder = base.stream_folder or _generate_stream_folder_name()
        snapshot = self._switch(base, schema=schema, stream_folder=folder)
        try:
            return self._run(stream_df, folder)
        finally:
            # Refresh the view to include the committed batches, even if the query later failed.
            self._switch(snapshot)

    def replay(self, stream_df: DataFrame) -> int:
        """Replace the streamed rows and the schema by reprocessing the stream from the beginning.

        The old rows stay readable until the replay completes, and ``drain`` then resumes from the
        replay's checkpoint. Imported rows are preserved and cast to the new schema.
        """
        base = self.snapshot_or_empty(stream_df.schema)
        schema = stream_df.schema.toNullable()
        folder = _generate_stream_folder_name()
        imported_folders = {}
        if base.folders:
            imported_folders, _ = self._write_folders(
                conform_to_schema(super().read(base), schema), base
            )
        row_count = self._run(stream_df, folder)
        self._switch(
            base, schema=schema, folders=imported_folders, stream_folder=folder
        )
        return row_count

    def _query(self, snapshot: Snapshot) -> str:
        folders = [
            *snapshot.folders_of(),
            *([snapshot.stream_folder] if self._has_sink(snapshot) else []),
        ]
        uris = [Folder(self.spark, self.folder.path(name)).uri for name in folders]
        subqueries = [self.view.typed_files(uri, snapshot.schema) for uri in uris]
        return " UNION ALL ".join(subqueries) or super()._query(snapshot)

    def _run(self, stream_df: DataFrame, folder: str) -> int:
        writer = (
            stream_df.observe("written", count("*").alias("rows"))
            .writeStream.format("parquet")
            .queryName(f"{self.name}/{folder}")
            .options(
                checkpointLocation=f"{self._checkpoints}/{folder}", **PARQUET_OPTIONS
            )
            .trigger(availableNow=True)
        )
        rows_per_batch, terminated = {}, False
        with stopping(writer.start(self.folder.path(folder))) as query:
            while not terminated:
                terminated = query.awaitTermination(_PROGRESS_POLL_SECONDS)
                for progress in query.recentProgress:
                    if metrics := progress.observedMetrics.get("written"):
                        rows_per_batch.setdefault(progress.batchId, metrics["rows"])
        return sum(rows_per_batch.values())

    def _has_sink(self, snapshot: Snapshot) -> bool:
        folder = snapshot.stream_folder
        return folder is not None and self.folder.exists(f"{folder}/_spark_metadata")

    def _widened(
        self, table_schema: StructType, incoming_schema: StructType
    ) -> StructType:
        # Spark resolves Parquet columns case-insensitively, so a change of case is also a conflict.
        existing_columns = {column.name.lower(): column for column in table_schema}
        new_columns = [
            column for column in incoming_schema if column not in table_schema.fields
        ]
        conflicts = [
            column.name
            for column in new_columns
            if column.name.lower() in existing_columns
        ]
        if conflicts:
            raise SchemaMismatchError(
                f"{self.name} needs a replay to change {', '.join(conflicts)}"
            )
        return StructType(table_schema.fields + new_columns)


@contextmanager
def stopping(query: StreamingQuery) -> Iterator[StreamingQuery]:
    """Stop the query on exit so that an interrupted wait does not leave it running."""
    try:
        yield query
    finally:
        if query.isActive:
            query.stop()


def _generate_stream_folder_name() -> str:
    return f"stream-{uuid.uuid4().hex}"
