"""Checkpoint pipeline stages so that a failed run can resume where it stopped.

Each stage attempt writes to a new folder, and a small manifest then points to the successful one.
Nothing is overwritten or deleted, and a failed attempt needs no cleanup.
"""

import hashlib
import json
import logging
import uuid
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, xxhash64
from pyspark.sql.types import StructType

from tidevault.operators.frames import write_counted
from tidevault.sources.files import Folder

log = logging.getLogger(__name__)


class StageResults:
    """Stage checkpoints for a single run, stored in a folder accessible to all executors."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark = spark
        self._folder = Folder(spark, folder)

    def get_or_compute(self, name: str, stage_fn: Callable[[], DataFrame]) -> DataFrame:
        """Read the stage's Parquet checkpoint, first running ``stage_fn`` if there is none."""
        manifest_file = f"{name}.json"
        if not self._folder.exists(manifest_file):
            df = stage_fn()
            attempt_dir = f"{name}-{uuid.uuid4().hex}"
            [row_count] = write_counted(df, self._folder.path(attempt_dir))
            manifest = {
                "folder": attempt_dir,
                "rows": row_count,
                "schema": df.schema.jsonValue(),
            }
            self._folder.publish_text(manifest_file, json.dumps(manifest))
        manifest = json.loads(self._folder.read_text(manifest_file))
        log.info("%s kept %d rows", name, manifest["rows"])
        reader = self._spark.read.schema(StructType.fromJson(manifest["schema"]))
        return reader.parquet(self._folder.path(manifest["folder"]))


def fingerprint_files(spark: SparkSession, paths: Iterable[str]) -> str:
    """Return a hash that changes when a file under ``paths`` is added, removed or rewritten.

    Uses only file paths, sizes and modification times; file contents are not read.
    """
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", True)
    file_hash = xxhash64("path", "length", "modificationTime")
    count, combined_hash = (
        reader.load(list(paths)).agg(F.count("*"), bit_xor(file_hash)).first()
    )
    return hashlib.sha256(f"{count} {combined_hash}".encode()).hexdigest()[:16]
