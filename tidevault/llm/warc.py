"""Archive crawled pages as WARC files with deduplicated payloads and a globally sorted index.

Each task writes its pages to ``.warc.gz`` files and emits a sorted run of captures per file. The
runs are then merged (see ``capture_index``) so that all captures of a URL are contiguous and in
chronological order. A collection is a folder containing ``archives`` and the Parquet tables
``runs`` and ``index``. Only files referenced by the index are part of the collection.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import partial
from itertools import chain, groupby
from operator import itemgetter

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    floor,
    isnull,
    lit,
    make_valid_utf8,
    octet_length,
    sha2,
    struct,
    to_json,
    unix_seconds,
    zeroifnull,
)
from pyspark.sql.pandas.types import from_arrow_schema

from tidevault.llm import urls
from tidevault.llm.arrays import SLICE_BYTES, slice_batches, spans
from tidevault.llm.capture_index import CAPTURE_ORDER, merge_runs
from tidevault.llm.columns import empty_if_null
from tidevault.llm.files import FileWriter, open_file
from tidevault.llm.warc_records import (
    RESPONSE,
    REVISIT,
    build_warcinfo_record,
    build_page_record,
    parse_record,
)
from tidevault.operators.frames import materialize
from tidevault.sources.files import Folder

# Below this payload size, a revisit record saves no space over a full response record.
MIN_REVISIT_BYTES = 100
MAX_FILE_BYTES = 1 << 30
_MAX_FILE_RECORDS = 200_000
_MAX_BROADCAST_BYTES = 16 << 20
_READ_BYTES = 32 << 20

_CAPTURE_SCHEMA = pa.schema(
    {
        "url_key": pa.string(),
        "timestamp": pa.string(),
        "page_id": pa.int64(),
        "record_type": pa.string(),
        "payload_digest": pa.string(),
        "payload_bytes": pa.int64(),
        "offset": pa.int64(),
        "length": pa.int64(),
    }
)
_SORTED_RUN_SCHEMA = pa.schema(
    [*_CAPTURE_SCHEMA, ("file", pa.string()), ("rank", pa.int64())]
)
_RECORD_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "date": pa.string(),
        "record_type": pa.string(),
        "refers_to": pa.int64(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "payload": pa.binary(),
    }
)


@dataclass(frozen=True)
class WarcCollection:
    """Reader for a WARC collection written by ``write_archives``."""

    spark: SparkSession
    folder: str

    def index(self) -> DataFrame:
        """Return one row per capture with its record location. The sort key is ``part``, ``position``."""
        schema = (
            from_arrow_schema(_SORTED_RUN_SCHEMA)
            .add("position", "long")
            .add("part", "integer")
        )
        return (
            self.spark.read.schema(schema).parquet(f"{self.folder}/index").drop("rank")
        )

    def history(self, url: str) -> DataFrame:
        """Return a URL's captures, oldest first. The index is sorted, so Parquet skips most of it."""
        captures = self.index().where(col("url_key") == urls.surt_key(lit(url)))
        return captures.orderBy("part", "position")

    def records(self, captures: DataFrame | None = None) -> DataFrame:
        """Read the WARC records for the given index rows, or for the whole index by default.

        A revisit record has a null ``payload`` but reports the original payload's size and digest.
        Its ``refers_to`` is the ``page_id`` of the response record that stores the payload.
        """
        captures_df = self.index() if captures is None else captures
        read_partition = partial(
            _read_records, folder=Folder(self.spark, f"{self.folder}/archives").uri
        )
        num_partitions = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        # An explicit partition count prevents AQE coalescing: the input is small but the output is large.
        return (
            captures_df.select("file", "offset", "length", "payload_bytes")
            .repartition(num_partitions, "file", floor(col("offset") / _READ_BYTES))
            .sortWithinPartitions("file", "offset")
            .mapInArrow(read_partition, from_arrow_schema(_RECORD_SCHEMA))
        )


def write_archives(
    pages: DataFrame,
    folder: str,
    fetched_at: Column,
    *,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    max_file_bytes: int = MAX_FILE_BYTES,
) -> WarcCollection:
    """Write one WARC record per row of ``page_id``, ``url`` and ``html`` to a new folder.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the lowest id gets the
    response record and the rest get revisit records. Null ids sort last, and URL and fetch time
    break ties. Null html defaults to empty, a null URL to ``about:blank``, and a null fetch time to
    the Unix epoch. Duplicate rows produce identical records. Other columns are ignored.
    """
    spark = pages.sparkSession
    captures_df = _with_capture_metadata(pages, fetched_at)
    is_dedup_eligible = octet_length("payload") >= min_revisit_bytes
    originals_df = materialize(
        captures_df.where(is_dedup_eligible)
        .groupBy("digest")
        .agg(F.min("page").alias("original"), count("*").alias("copies"))
        .where(col("copies") > 1)
        .drop("copies")
    )
    estimated_bytes = (
        originals_df.agg(F.sum(octet_length(to_json(struct("*"))))).first()[0] or 0
    )
    if estimated_bytes <= _MAX_BROADCAST_BYTES:
        originals_df = broadcast(originals_df)

    archives_uri = Folder(spark, f"{folder}/archives").uri
    write_partition = partial(
        _write_files, folder=archives_uri, max_file_bytes=max_file_bytes
    )
    schema = from_arrow_schema(_SORTED_RUN_SCHEMA)
    runs_df = captures_df.join(originals_df, "digest", "left").mapInArrow(
        write_partition, schema
    )
    runs_df.write.parquet(f"{folder}/runs")
    merge_runs(spark.read.schema(schema).parquet(f"{folder}/runs")).write.parquet(
        f"{folder}/index"
    )
    return WarcCollection(spark, folder)


def _with_capture_metadata(pages: DataFrame, fetched_at: Column) -> DataFrame:
    """Return ``payload``, ``digest``, ``url_key`` and a ``page`` struct that sorts by dedup priority."""
    normalized_df = pages.select(
        col("page_id").cast("long"),
        make_valid_utf8("url").alias("url"),
        zeroifnull(unix_seconds(fetched_at.cast("timestamp"))).alias("second"),
        empty_if_null("html").cast("binary").alias("payload"),
    )
    page = struct(isnull("page_id").alias("unnumbered"), "page_id", "url", "second")
    return normalized_df.select(
        page.alias("page"),
        urls.surt_key("url").alias("url_key"),
        sha2("payload", 256).alias("digest"),
        "payload",
    )


def _write_files(
    batches: Iterator[pa.RecordBatch], folder: str, max_file_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Write a partition's pages to WARC files and yield each file's captures as a sorted run."""
    partition_id = TaskContext.get().partitionId()
    rows = chain.from_iterable(
        batch.to_pylist() for batch in slice_batches(batches, "payload")
    )
    for file_number, first_row in enumerate(rows):
        stem = f"pages-{partition_id:07}-{file_number:03}"
        writer = FileWriter(folder)
        captures = []
        first_page = _with_record_identity(first_row["page"], first_row["digest"])
        writer.write(
            build_warcinfo_record(
                first_page["date"], f"{stem} {first_page['identity']}"
            )
        )
        for row in chain([first_row], rows):
            captures.append(_write_page(writer, **row))
            if writer.size >= max_file_bytes or len(captures) >= _MAX_FILE_RECORDS:
                break
        file_name = writer.publish(stem, ".warc.gz")
        run = pa.RecordBatch.from_pylist(captures, _CAPTURE_SCHEMA)
        run = run.append_column("file", pa.repeat(file_name, len(run)))
        run = run.take(
            pc.sort_indices(run, [(key, "ascending") for key in CAPTURE_ORDER])
        )
        yield run.append_column("rank", pa.array(range(len(run)), pa.int64()))


def _write_page(
    writer: FileWriter,
    page: dict,
    url_key: str,
    digest: str,
    payload: bytes,
    original: dict | None,
) -> dict:
    original = (
        _with_record_identity(original, digest)
        if original not in (None, page)
        else None
    )
    page = _with_record_identity(page, digest)
    record = build_page_record(page, payload, digest, original)
    return {
        "url_key": url_key,
        "timestamp": page["date"],
        "page_id": page["page_id"],
        "record_type": REVISIT if original else RESPONSE,
        "payload_digest": digest,
        "payload_bytes": len(payload),
        "offset": writer.write(record),
        "length": len(record),
    }


def _with_record_identity(page: dict, digest: str) -> dict:
    """Add the ISO 8601 ``date`` and an ``identity`` that is deterministic across tasks."""
    date = (
        datetime.fromtimestamp(page["second"], UTC).isoformat().replace("+00:00", "Z")
    )
    return page | {
        "date": date,
        "identity": f"{page['page_id']} {date} {digest} {page['url']}",
    }


def _read_records(
    batches: Iterator[pa.RecordBatch], folder: str
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start, end in spans(batch["payload_bytes"].to_numpy(), SLICE_BYTES):
            records = []
            for file_name, captures in groupby(
                batch[start:end].to_pylist(), itemgetter("file")
            ):
                records += map(
                    parse_record, _read_gzip_members(folder, file_name, list(captures))
                )
            yield pa.RecordBatch.from_pylist(records, _RECORD_SCHEMA)


def _read_gzip_members(
    folder: str, file_name: str, captures: list[dict]
) -> Iterator[bytes]:
    """Yield the compressed records for captures sorted by offset, coalescing adjacent reads."""
    byte_ranges, prev_end = [], None
    for capture in captures:
        if capture["offset"] != prev_end:
            byte_ranges.append((capture["offset"], []))
        byte_ranges[-1][1].append(capture["length"])
        prev_end = capture["offset"] + capture["length"]
    with open_file(folder, file_name) as file:
        for offset, lengths in byte_ranges:
            yield from map(
                pa.BufferReader(file.read_at(sum(lengths), offset)).read, lengths
            )
