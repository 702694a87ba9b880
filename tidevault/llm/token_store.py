"""Compressed token id storage with random access to individual documents.

Each document is a separate zstandard frame. Short documents compress poorly on their own, so all
frames share a dictionary trained on a bounded sample of serialized ids. A store folder contains:

- ``dictionary-HASH.zdict``;
- ``part-N-HASH.tokens``, sorted by ``doc_id``: a header (magic, bytes per id, SHA-256 of the
  dictionary), the frames, an index entry per document, and a trailer with the index offset. All
  numbers are little-endian;
- ``manifest``, a Parquet table listing each part with its ``doc_id`` range and global token offset.
"""

import hashlib
import math
import struct
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, octet_length, substring, when, zeroifnull

from tidevault.llm.arrays import slice_batches, spans
from tidevault.llm.columns import readable, uniform
from tidevault.llm.files import FileWriter, content_addressed_name, open_file
from tidevault.llm.tokenizing import Encoder
from tidevault.sources.files import Folder

TASK_TEXT_BYTES = 64 << 20
MAX_PART_BYTES = 512 << 20
DICTIONARY_BYTES = 110 << 10
# The dictionary is meant for short documents, so only those are used to train it.
SAMPLE_DOCS, MAX_SAMPLE_DOC_BYTES = 2_000, 8 << 10

_MAGIC = b"TOKENS01"
_HEADER, _TRAILER = "<8sB32s", "<Q"
_INDEX_ENTRY = np.dtype(
    [
        ("doc_id", "<i8"),
        ("has_id", "?"),
        ("offset", "<i8"),
        ("size", "<u4"),
        ("n_tokens", "<u4"),
    ]
)
_ZSTD_LEVEL = 3
_PREFIX_BYTES = 128
_SLICE_BYTES = 4 << 20
_TOKENS_PER_BATCH = 1 << 20
_PARTS_SCHEMA = (
    "task int, number int, file string, first_id long, last_id long, n_tokens long"
)


@dataclass(frozen=True)
class TokenStore:
    """Reader for a token store written by ``write_tokens``."""

    spark: SparkSession
    folder: str

    def manifest(self) -> DataFrame:
        return self.spark.read.schema(f"{_PARTS_SCHEMA}, start long").parquet(
            f"{self.folder}/manifest"
        )

    def read(self) -> DataFrame:
        """Return each document's ``doc_id``, ``start``, ``n_tokens`` and ``ids`` (little-endian uint32).

        ``start`` is the global token offset: the total token count of all preceding documents.
        """
        parts_df = self.manifest().select("file", "start")
        read_partition = partial(
            _read_parts, folder=Folder(self.spark, self.folder).uri
        )
        schema = "doc_id long, start long, n_tokens long, ids binary"
        return parts_df.repartition(max(1, parts_df.count())).mapInArrow(
            read_partition, schema
        )

    def fetch(self, doc_id: int) -> list[int] | None:
        """Return the token ids of the first match for ``doc_id``, or None. Reads only that frame."""
        matching_parts_df = self.manifest().filter(
            lit(doc_id).between(col("first_id"), col("last_id"))
        )
        part = matching_parts_df.orderBy("start").first()
        if part is None:
            return None
        folder = Folder(self.spark, self.folder).uri
        with open_file(folder, part.file) as file:
            reader = _PartReader(folder, file)
            matches = reader.index[
                reader.index["has_id"] & (reader.index["doc_id"] == doc_id)
            ]
            return (
                next(reader.documents(matches[:1])).tolist() if len(matches) else None
            )


def write_tokens(
    docs: DataFrame,
    folder: str,
    tokenizer_file: str | Path,
    end_id: int,
    *,
    sample_docs: int = SAMPLE_DOCS,
    task_text_bytes: int = TASK_TEXT_BYTES,
) -> TokenStore:
    """Tokenize each ``text`` without truncation, append ``end_id``, and write to a new folder.

    ``tokenizer_file`` is the driver-local path of a ``tokenizers`` JSON definition. A null or empty
    text encodes to just ``end_id``. Every row is stored, sorted by ``doc_id`` (nulls first) and then
    by text. Other columns are ignored. The compression dictionary is empty if there are too few
    documents to train it.
    """
    spark = docs.sparkSession
    texts_df = docs.select(col("doc_id").cast("long"), "text")
    codec = _Codec.of(Path(tokenizer_file).read_text(encoding="utf-8"), end_id)

    doc_count = texts_df.count()
    text_size = zeroifnull(octet_length("text"))
    short_text = when(text_size <= MAX_SAMPLE_DOC_BYTES, readable("text"))
    sample_key = uniform(0, "doc_id", "text")
    sample = (
        texts_df.select(
            sample_key.alias("draw"), text_size.alias("size"), short_text.alias("text")
        )
        .filter(col("draw") * doc_count < sample_docs)
        .orderBy("draw", "text")
        .limit(sample_docs)
        .toArrow()
    )
    dictionary = codec.train(sample["text"].drop_null().combine_chunks())
    uri = Folder(spark, folder).uri
    writer = FileWriter(uri)
    writer.write(dictionary)
    writer.publish("dictionary", ".zdict")

    estimated_bytes = doc_count * (pc.mean(sample["size"]).as_py() or 0)
    # Partitioning on a text prefix preserves sort order and lets a skewed or null doc_id span tasks.
    text_prefix = substring(col("text").cast("binary"), 1, _PREFIX_BYTES)
    preceding_window = Window.orderBy("task", "number").rowsBetween(
        Window.unboundedPreceding, -1
    )
    (
        texts_df.repartitionByRange(
            max(1, math.ceil(estimated_bytes / task_text_bytes)), "doc_id", text_prefix
        )
        .sortWithinPartitions("doc_id", "text")
        .withColumn("text", readable("text"))
        .mapInArrow(
            partial(_write_parts, folder=uri, codec=codec, dictionary=dictionary),
            _PARTS_SCHEMA,
        )
        # The unpartitioned window only processes one row per file.
        .withColumn("start", zeroifnull(F.sum("n_tokens").over(preceding_window)))
        .write.parquet(f"{folder}/manifest")
    )
    return TokenStore(spark, folder)


@dataclass(frozen=True)
class _Codec:
    """Serializes texts as token id arrays, using uint16 if all ids fit and uint32 otherwise."""

    definition: str
    end_id: int
    id_bytes: int

    @classmethod
    def of(cls, definition: str, end_id: int) -> "_Codec":
        max_id = max(Encoder(definition).max_id, end_id)
        return cls(definition, end_id, 2 if max_id < 1 << 16 else 4)

    def serialize(self, encoder: Encoder, texts: pa.Array) -> list[bytes]:
        ids, offsets = encoder.encode(texts)
        data = np.insert(
            ids.astype(f"<u{self.id_bytes}"), offsets[1:], self.end_id
        ).tobytes()
        byte_offsets = (offsets + np.arange(len(offsets))) * self.id_bytes
        return [data[start:end] for start, end in pairwise(byte_offsets.tolist())]

    def train(self, texts: pa.Array) -> bytes:
        samples = self.serialize(Encoder(self.definition), texts)
        dict_size = min(DICTIONARY_BYTES, sum(map(len, samples)) // 10)
        if len(samples) < 16 or dict_size < 1024:
            return b""
        options = {"k": 256, "d": 6, "split_point": 1.0, "level": _ZSTD_LEVEL}
        return zstandard.train_dictionary(dict_size, samples, **options).as_bytes()


def _write_parts(
    batches: Iterator[pa.RecordBatch], folder: str, codec: _Codec, dictionary: bytes
) -> Iterator[pa.RecordBatch]:
    partition_id = TaskContext.get().partitionId()
    encoder = Encoder(codec.definition)
    compressor = zstandard.ZstdCompressor(
        _ZSTD_LEVEL,
        _load_dictionary(dictionary),
        write_checksum=True,
        write_dict_id=False,
    )
    header = struct.pack(
        _HEADER, _MAGIC, codec.id_bytes, hashlib.sha256(dictionary).digest()
    )
    sliced_batches = slice_batches(batches, "text", _SLICE_BYTES)
    for file_number, first_batch in enumerate(sliced_batches):
        writer, index = FileWriter(folder), []
        writer.write(header)
        for batch in chain([first_batch], sliced_batches):
            serialized_docs = codec.serialize(encoder, batch["text"])
            frames = list(map(compressor.compress, serialized_docs))
            entries = np.zeros(len(batch), _INDEX_ENTRY)
            entries["doc_id"] = batch["doc_id"].fill_null(0)
            entries["has_id"] = batch["doc_id"].is_valid()
            entries["offset"] = list(map(writer.write, frames))
            entries["size"] = list(map(len, frames))
            entries["n_tokens"] = [
                len(doc) // codec.id_bytes for doc in serialized_docs
            ]
            index.append(entries)
            if writer.size >= MAX_PART_BYTES:
                break
        index = np.concatenate(index)
        writer.write(struct.pack(_TRAILER, writer.write(index.tobytes())))
        doc_ids = index["doc_id"][index["has_id"]].tolist() or [None]
        yield pa.record_batch(
            {
                "task": pa.array([partition_id], pa.int32()),
                "number": pa.array([file_number], pa.int32()),
                "file": [
                    writer.publish(
                        f"part-{partition_id:07}-{file_number:03}", ".tokens"
                    )
                ],
                "first_id": pa.array(doc_ids[:1], pa.int64()),
                "last_id": pa.array(doc_ids[-1:], pa.int64()),
                "n_tokens": [int(index["n_tokens"].sum())],
            }
        )


class _PartReader:
    """Loads the index of an open part file and decompresses its frames on demand."""

    def __init__(self, folder: str, file: pa.NativeFile) -> None:
        magic, id_bytes, digest = struct.unpack(
            _HEADER, file.read_at(struct.calcsize(_HEADER), 0)
        )
        if magic != _MAGIC:
            raise ValueError("not a part of a token store")
        with open_file(
            folder, content_addressed_name("dictionary", digest, ".zdict")
        ) as dict_file:
            dictionary = dict_file.read()
        if hashlib.sha256(dictionary).digest() != digest:
            raise ValueError(
                "the dictionary is not the one that this part was written with"
            )
        self._file, self._id_type = file, f"<u{id_bytes}"
        self._decompressor = zstandard.ZstdDecompressor(_load_dictionary(dictionary))
        index_end = file.size() - struct.calcsize(_TRAILER)
        (index_start,) = struct.unpack(
            _TRAILER, file.read_at(struct.calcsize(_TRAILER), index_end)
        )
        self.index = np.frombuffer(
            file.read_at(index_end - index_start, index_start), _INDEX_ENTRY
        )

    def documents(self, entries: np.ndarray) -> Iterator[np.ndarray]:
        """Yield the token ids for consecutive index entries, using a single file read."""
        base_offset = int(entries["offset"][0])
        data = memoryview(self._file.read_at(int(entries["size"].sum()), base_offset))
        for start, end in pairwise(
            [*(entries["offset"] - base_offset).tolist(), len(data)]
        ):
            yield np.frombuffer(
                self._decompressor.decompress(data[start:end]), self._id_type
            )


def _read_parts(
    batches: Iterator[pa.RecordBatch], folder: str
) -> Iterator[pa.RecordBatch]:
    for part in chain.from_iterable(batch.to_pylist() for batch in batches):
        with open_file(folder, part["file"]) as file:
            reader = _PartReader(folder, file)
            token_counts = reader.index["n_tokens"].astype(np.int64)
            token_offsets = part["start"] + np.cumsum(token_counts) - token_counts
            for start, end in spans(token_counts, _TOKENS_PER_BATCH):
                entries = reader.index[start:end]
                yield pa.record_batch(
                    {
                        "doc_id": pa.array(
                            entries["doc_id"].copy(), mask=~entries["has_id"]
                        ),
                        "start": token_offsets[start:end],
                        "n_tokens": token_counts[start:end],
                        "ids": [
                            ids.astype("<u4").tobytes()
                            for ids in reader.documents(entries)
                        ],
                    }
                )


def _load_dictionary(dictionary: bytes) -> zstandard.ZstdCompressionDict | None:
    return zstandard.ZstdCompressionDict(dictionary) if dictionary else None
