"""Extract a page's main text by diffing it against its nearest neighbour by URL.

Pages on the same host with similar paths share a template. Each page's lines are therefore aligned
with those of its neighbour by longest common subsequence, and the shared lines are removed.

Diffing alone cannot distinguish the article from a menu or advert that changes on every page, nor
the template from a sentence that two articles share. Markup therefore takes precedence where it is
informative: lines it marks as boilerplate are removed, and prose inside the article is kept.

Pages are parsed once. Their outlines, which hold line hashes, are range-partitioned and sorted by
URL, regardless of host boundaries. Only the positions of removed lines are joined back to the text.
"""

from collections.abc import Iterator
from functools import partial
from itertools import batched, chain, pairwise
from os.path import commonprefix

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_remove,
    broadcast,
    coalesce,
    col,
    isnotnull,
    lag,
    lead,
    md5,
    size,
    struct,
    to_json,
    unhex,
    when,
    zip_with,
)
from pyspark.sql.pandas.types import from_arrow_schema

from tidevault.llm import urls
from tidevault.llm.alignment import find_lcs_positions
from tidevault.llm.arrays import slice_batches
from tidevault.llm.columns import readable
from tidevault.llm.html_lines import Line, Zone, visible_lines
from tidevault.operators.frames import materialize
from tidevault.session import create_scratch_path

_MAX_BROADCAST_BYTES = 16 << 20
_PAGES_PER_BATCH = 256
# A line's label in an outline's ``places`` is its section (see ``Line``) or one of these sentinels:
# no section, boilerplate, or article prose.
_LOOSE, _FURNITURE, _ARTICLE_PROSE = -1, -2, -3

_PARSED_PAGE_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "texts": pa.list_(pa.string()),
        "hashes": pa.list_(pa.int64()),
        "places": pa.list_(pa.int32()),
    }
)
_OUTLINE_TYPE = pa.struct(
    [
        *pa.schema({"host": pa.string(), "path": pa.string(), "outline": pa.binary()}),
        *map(_PARSED_PAGE_SCHEMA.field, ["hashes", "places"]),
    ]
)
# Each row is either a diff result or a page at a partition boundary that still lacks a neighbour.
_DIFF_SCHEMA = pa.schema(
    {"outline": pa.binary(), "is_shared": pa.list_(pa.bool_())}
    | dict.fromkeys(["before", "page", "after"], _OUTLINE_TYPE)
)


def extract_main_text(pages: DataFrame, *, trust_markup: bool = True) -> DataFrame:
    """Extract the main text from each row of ``page_id``, ``url`` and ``html``.

    Returns ``page_id``, ``url`` and ``text``, with one block per line. ``n_lines`` counts the
    page's visible lines, and ``n_shared_lines`` those removed by diffing. If ``trust_markup`` is
    false, only diffing is used.

    A null or empty page yields empty text. A page with no host, or the only page of its host, has
    no neighbour and loses only the boilerplate identified by its markup. Duplicate pages, under any
    path of the same host, are never compared with each other and all get the same text. Ties
    between neighbours go to the path that sorts first. Other columns are ignored.
    """
    spark = pages.sparkSession
    schema = from_arrow_schema(_PARSED_PAGE_SCHEMA)
    scratch_path = create_scratch_path(spark, "lines")
    (
        pages.select(col("page_id").cast("long"), "url", readable("html").alias("html"))
        .mapInArrow(partial(_parse_pages, trust_markup=trust_markup), schema)
        .withColumns({"host": urls.host("url"), "path": urls.path_and_query("url")})
        .withColumn("outline", unhex(md5(to_json(struct("host", "hashes", "places")))))
        .write.parquet(scratch_path, compression="zstd")
    )
    parsed_pages = spark.read.parquet(scratch_path)

    shared_lines = materialize(_find_shared_lines(parsed_pages))
    if (
        shared_lines.agg(F.sum(size("is_shared") + 64)).first()[0] or 0
    ) <= _MAX_BROADCAST_BYTES:
        shared_lines = broadcast(shared_lines)
    is_shared = coalesce("is_shared", array())
    main_lines = zip_with(
        "texts", is_shared, lambda text, shared: when(~shared.eqNullSafe(True), text)
    )
    return parsed_pages.join(shared_lines, "outline", "left").select(
        "page_id",
        "url",
        array_join(main_lines, "\n").alias("text"),
        size("texts").cast("long").alias("n_lines"),
        size(array_remove(is_shared, False)).cast("long").alias("n_shared_lines"),
    )


def _find_shared_lines(parsed_pages: DataFrame) -> DataFrame:
    """Return a per-line ``is_shared`` mask for each distinct ``outline`` with lines to remove."""
    sort_cols = ("host", "path", "outline")
    schema = from_arrow_schema(_DIFF_SCHEMA)
    partition_diffs = materialize(
        parsed_pages.where((col("host") != "") & (size("hashes") > 0))
        .groupBy("host", "outline", "hashes", "places")
        .agg(F.min("path").alias("path"))
        .repartitionByRange(*sort_cols)
        .sortWithinPartitions(*sort_cols)
        .mapInArrow(_diff_partition_pages, schema)
    )
    # Only the first and last page of each partition remain. Each one's missing neighbour is the
    # adjacent page among these boundary pages.
    window = Window.orderBy(*[f"page.{name}" for name in sort_cols])
    boundary_pages = partition_diffs.where(isnotnull("page")).select(
        coalesce("before", lag("page").over(window)).alias("before"),
        "page",
        coalesce("after", lead("page").over(window)).alias("after"),
    )
    diffs = partition_diffs.union(
        boundary_pages.mapInArrow(_diff_boundary_pages, schema)
    )
    return diffs.where(isnotnull("outline")).select("outline", "is_shared")


def _parse_pages(
    batches: Iterator[pa.RecordBatch], trust_markup: bool
) -> Iterator[pa.RecordBatch]:
    """Parse pages into lines. Boilerplate text is nulled; its hash is kept to anchor alignment."""
    for batch in slice_batches(batches, "html"):
        texts, hashes, labels = [], [], []
        for lines in map(visible_lines, batch["html"].to_pylist()):
            labels.append(
                _classify_lines(lines) if trust_markup else [_LOOSE] * len(lines)
            )
            labelled_lines = zip(lines, labels[-1], strict=True)
            texts.append(
                [
                    None if label == _FURNITURE else line.text
                    for line, label in labelled_lines
                ]
            )
            hashes.append(
                [xxhash.xxh3_64_intdigest(line.text.encode()) >> 1 for line in lines]
            )
        yield pa.record_batch(
            [batch["page_id"], batch["url"], texts, hashes, labels], _PARSED_PAGE_SCHEMA
        )


def _classify_lines(lines: list[Line]) -> list[int]:
    """Label each line, treating anything outside the page's highest-ranked zone as boilerplate."""
    best_zone = max([Zone.UNMARKED, *(line.zone for line in lines)])

    def classify_line(line: Line) -> int:
        if line.zone < best_zone or (line.is_link and best_zone < Zone.ARTICLE):
            return _FURNITURE
        if line.section is None:
            return _LOOSE
        return _ARTICLE_PROSE if best_zone == Zone.ARTICLE else line.section

    return list(map(classify_line, lines))


def _diff_partition_pages(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    def diff_or_defer(
        before: dict | None, page: dict, after: dict | None
    ) -> dict | None:
        page_window = {"before": before, "page": page, "after": after}
        return _diff_page(**page_window) if before and after else page_window

    windows = pairwise(pairwise(chain([None], _rows(batches), [None])))
    return _to_record_batches(
        diff_or_defer(before, page, after) for (before, page), (_, after) in windows
    )


def _diff_boundary_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return _to_record_batches(
        _diff_page(**page_window) for page_window in _rows(batches)
    )


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for start in range(0, len(batch), _PAGES_PER_BATCH):
            yield from batch.slice(start, _PAGES_PER_BATCH).to_pylist()


def _to_record_batches(rows: Iterator[dict | None]) -> Iterator[pa.RecordBatch]:
    for chunk in batched(filter(None, rows), _PAGES_PER_BATCH):
        yield pa.RecordBatch.from_pylist(list(chunk), _DIFF_SCHEMA)


def _diff_page(before: dict | None, page: dict, after: dict | None) -> dict | None:
    template_lines = _find_template_lines(page, before, after)
    is_shared = [i in template_lines for i in range(len(page["hashes"]))]
    return (
        {"outline": page["outline"], "is_shared": is_shared} if template_lines else None
    )


def _find_template_lines(page: dict, *adjacent_pages: dict | None) -> set[int]:
    """Return the indices of lines shared with the nearest neighbour that isn't the same article."""
    labels = page["places"]
    prose_lines = {
        i for i, label in enumerate(labels) if label not in (_LOOSE, _FURNITURE)
    }
    content_lines = prose_lines or {
        i for i, label in enumerate(labels) if label == _LOOSE
    }
    neighbours = [
        other for other in adjacent_pages if other and other["host"] == page["host"]
    ]
    neighbours.sort(key=lambda other: -len(commonprefix([page["path"], other["path"]])))
    for neighbour in neighbours:
        shared_lines = set(find_lcs_positions(page["hashes"], neighbour["hashes"]))
        if unique_lines := content_lines - shared_lines:
            # A shared paragraph in a section with unique content is a quotation, not template text.
            protected_labels = {
                _ARTICLE_PROSE,
                *(labels[i] for i in unique_lines if labels[i] > 0),
            }
            return {i for i in shared_lines if labels[i] not in protected_labels}
    return set()
