"""File operations not covered by the DataFrame API, for any file system Spark can access."""

import fcntl
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

from pyspark.sql import SparkSession

_FILESYSTEM_LOCK = threading.Lock()


class Folder:
    """A directory accessed through the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self.location = location.rstrip("/")
        self._spark = spark
        self._path_type = self._hadoop("Path")
        self._files = self._path_type(location).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    @property
    def uri(self) -> str:
        """The fully qualified URI, which resolves to the same location in every session."""
        return self._files.makeQualified(self._path_type(self.location)).toString()

    def path(self, name: str) -> str:
        """Return the path of an entry. Fully qualified URIs are returned unchanged."""
        return name if ":/" in name else f"{self.location}/{name}"

    def exists(self, name: str) -> bool:
        return self._files.exists(self._resolve(name))

    def names_in(self, name: str) -> list[str]:
        """List a subdirectory's entries, excluding the hidden ones that Spark also ignores."""
        names = (
            entry.getPath().getName()
            for entry in self._files.listStatus(self._resolve(name))
        )
        return sorted(entry for entry in names if not entry.startswith(("_", ".")))

    def read_text(self, name: str) -> str:
        stream = self._files.open(self._resolve(name))
        try:
            return stream.readAllBytes().decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        self.publish(name, text.encode())

    def publish(self, name: str, data: bytes) -> None:
        """Atomically create or replace a file, so readers never see a partial write."""
        temp_name = f"_draft-{uuid.uuid4().hex}"
        if local_dir := self._mounted():
            (local_dir / name).parent.mkdir(exist_ok=True)
            (local_dir / temp_name).write_bytes(data)
            (local_dir / temp_name).replace(local_dir / name)
        elif self._files.getScheme() in ("s3a", "gs"):
            # Object store writes commit atomically on close, while a rename is a copy and a delete.
            self._write(name, data)
        else:
            self._write(temp_name, data)
            self._files.mkdirs(self._resolve(name).getParent())
            rename_enum = self._hadoop("Options$Rename")
            rename_options = self._spark.sparkContext._gateway.new_array(rename_enum, 1)
            rename_options[0] = rename_enum.OVERWRITE
            file_context = self._hadoop("FileContext").getFileContext(
                self._files.getConf()
            )
            file_context.rename(
                self._resolve(temp_name), self._resolve(name), rename_options
            )

    @contextmanager
    def staging_for(self, name: str) -> Iterator[str]:
        """Yield a staging path, then move its files into subdirectory ``name`` one at a time."""
        staging = f"_staging-{uuid.uuid4().hex}"
        yield self.path(staging)
        self._files.mkdirs(self._resolve(name))
        for file in self.names_in(staging):
            source, target = (
                self._resolve(f"{folder}/{file}") for folder in (staging, name)
            )
            if not self._files.rename(source, target):
                raise OSError(f"could not move {file} to {self.path(name)}")
        self._files.delete(self._resolve(staging), True)

    @contextmanager
    def locked(self) -> Iterator[None]:
        """Hold an exclusive lock across threads and, on locally mounted paths, across processes."""
        if local_dir := self._mounted():
            with open(local_dir / "_lock", "w") as lock_file:
                fcntl.flock(lock_file, fcntl.LOCK_EX)
                yield
        else:
            with _FILESYSTEM_LOCK:
                yield

    def _mounted(self) -> Path | None:
        """Return the local directory, creating it if needed, or None if the path is not local."""
        scheme, _, path = self.uri.partition(":")
        if scheme != "file":
            return None
        Path(path).mkdir(parents=True, exist_ok=True)
        return Path(path)

    def _write(self, name: str, data: bytes) -> None:
        stream = self._files.create(self._resolve(name), True)
        try:
            stream.write(data)
        finally:
            stream.close()

    def _hadoop(self, class_name: str):
        return getattr(self._spark._jvm, f"org.apache.hadoop.fs.{class_name}")

    def _resolve(self, name: str):
        return self._path_type(self.path(name))
