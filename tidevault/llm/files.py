"""Binary files that tasks write and read directly, on any file system that Arrow supports.

Files are content-addressed and get their final name only once fully written. Spark commits the
manifest table that lists them, so a failed or retried task can leave an orphaned file behind but
can never corrupt a committed one.
"""

import hashlib
import uuid
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem


class FileWriter:
    """Writes one new file to a folder, which is given as a URI."""

    def __init__(self, folder: str) -> None:
        self._files, self._folder = _resolve(folder)
        self._files.create_dir(self._folder)
        self._draft = f"{self._folder}/_draft-{uuid.uuid4().hex}"
        self._stream = self._files.open_output_stream(
            self._draft, None, buffer_size=1 << 20
        )
        self._digest = hashlib.sha256()
        self.size = 0

    def write(self, data: bytes) -> int:
        """Append bytes and return the offset at which they start."""
        self._stream.write(data)
        self._digest.update(data)
        self.size += len(data)
        return self.size - len(data)

    def publish(self, stem: str, suffix: str) -> str:
        """Close the file, move it to its content-addressed name, and return that name."""
        self._stream.close()
        name = content_addressed_name(stem, self._digest.digest(), suffix)
        self._files.move(self._draft, f"{self._folder}/{name}")
        return name


def content_addressed_name(stem: str, sha256: bytes, suffix: str) -> str:
    return f"{stem}-{sha256[:12].hex()}{suffix}"


def open_file(folder: str, name: str) -> pa.NativeFile:
    """Open a published file for random-access reads."""
    fs, path = _resolve(folder)
    return fs.open_input_file(f"{path}/{name}")


def _resolve(folder: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(quote(folder.replace("s3a://", "s3://", 1), safe=":/@"))
