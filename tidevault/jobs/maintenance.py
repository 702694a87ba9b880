"""Compact the small data folders written by merge and streaming jobs, between their runs."""

from pyspark.sql.functions import lit

from tidevault.audit.run import JobRun
from tidevault.operators.frames import union_all
from tidevault.sources.lakehouse import Layer
from tidevault.sources.tables import PARTITION, UNPARTITIONED, Table

NAME = "compact_tables"
MIN_FOLDERS = 8


def compact_tables(run: JobRun, min_folders: int = MIN_FOLDERS) -> None:
    """Compact the vault, live and quarantine tables. There must be no concurrent writers."""
    for layer in (Layer.VAULT, Layer.LIVE, Layer.QUARANTINE):
        for name, table in run.lakehouse.tables(layer).items():
            with run.step(layer, table.name, table.name, entity=name) as step:
                step.records_in = compact(table, min_folders)


def compact(table: Table, min_folders: int = MIN_FOLDERS) -> int:
    """Compact partitions with at least ``min_folders`` folders; return the rewritten row count."""
    snapshot = table.snapshot()
    fragmented_partitions = [
        name
        for name, folders in snapshot.folders.items()
        if len(folders) >= min_folders
    ]
    if not fragmented_partitions:
        return 0
    if fragmented_partitions == [UNPARTITIONED]:
        return table.write(
            snapshot,
            table.read(snapshot).hint("rebalance"),
            replacing=fragmented_partitions,
        )
    partition_dfs = (
        table.read(snapshot, [name]).withColumn(PARTITION, lit(name))
        for name in fragmented_partitions
    )
    return table.write(
        snapshot, union_all(partition_dfs), replacing=fragmented_partitions
    )
