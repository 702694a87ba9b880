"""Test WARC round trips, compatibility with an independent reader, and index sort order."""

import gzip
import hashlib
import random
from pathlib import Path

import pytest
from pyspark.sql.functions import col

from tests.building import day, make_df
from tests.comparing import assert_same_rows, collect_sorted_rows
from tests.llm.corpus import prose, with_conflicting_columns
from tidevault.llm import urls
from tidevault.llm.capture_index import CAPTURE_ORDER, loser_tree_merge
from tidevault.llm.warc import write_archives

PAGE_SCHEMA = "page_id long, url string, html string, fetched timestamp"
LARGE, SMALL = "é" * 50, "x" * 99
# The last page is crafted to mimic a WARC record boundary.
EDGE_CASE_PAGES = [
    (7, "http://a.example/copy", LARGE, day(1)),
    (3, "http://a.example/", LARGE, day(2)),
    (3, "http://a.example/", LARGE, day(2)),
    (None, None, LARGE, None),
    (8, "http://a.example/small", SMALL, day(1)),
    (9, "http://a.example/small", SMALL, day(1)),
    (10, "", None, day(1)),
    (11, "not a url", prose("long", 400_000), day(1)),
    (
        12,
        "http://é.example/\r\nWARC-Type: x",
        "\r\n\r\nWARC/1.1\r\nContent-Length: 0",
        day(1),
    ),
]
REPEATED_CAPTURES = [
    (100 + n, f"https://www.b.example/{n % 3}", prose(n), day(300 - n))
    for n in range(150)
]


@pytest.fixture(scope="module")
def collection(spark, tmp_path_factory):
    pages = with_conflicting_columns(
        make_df(spark, PAGE_SCHEMA, EDGE_CASE_PAGES + REPEATED_CAPTURES)
    ).repartition(3)
    output_dir = str(tmp_path_factory.mktemp("warc"))
    return write_archives(pages, output_dir, col("fetched"), max_file_bytes=15_000)


def read_raw_records(path: Path):
    with gzip.open(path) as file:
        while version := file.readline():
            assert version == b"WARC/1.1\r\n"
            lines = (
                line.decode("ascii").rstrip() for line in iter(file.readline, b"\r\n")
            )
            headers = dict(line.split(": ", 1) for line in lines)
            assert file.read(int(headers["Content-Length"]) + 4).endswith(b"\r\n\r\n")
            yield headers


def test_pages_round_trip_and_only_large_duplicates_become_revisits(collection):
    expected = []
    for page_id, _, html, _ in EDGE_CASE_PAGES + REPEATED_CAPTURES:
        payload = (html or "").encode()
        record_fields = (
            ("revisit", 3, None)
            if page_id in (7, None)
            else ("response", None, payload)
        )
        expected.append(
            (page_id, len(payload), hashlib.sha256(payload).hexdigest(), *record_fields)
        )
    columns = (
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "payload",
    )
    assert_same_rows(collection.records().select(*columns), expected)


def test_independent_reader_resolves_every_revisit(collection):
    files = [
        list(read_raw_records(path))
        for path in Path(collection.folder, "archives").iterdir()
    ]
    assert len(files) > 6
    assert {records[0]["WARC-Type"] for records in files} == {"warcinfo"}
    by_id = {
        record["WARC-Record-ID"]: record for records in files for record in records[1:]
    }
    revisits = [record for record in by_id.values() if record["WARC-Type"] == "revisit"]
    assert (len(by_id), len(revisits)) == (
        len(EDGE_CASE_PAGES + REPEATED_CAPTURES) - 1,
        2,
    )
    for revisit in revisits:
        original = by_id[revisit["WARC-Refers-To"]]
        assert original["WARC-Payload-Digest"] == revisit["WARC-Payload-Digest"]
        assert (
            original["WARC-Date"]
            == revisit["WARC-Refers-To-Date"]
            == "2024-01-03T00:00:00Z"
        )


def test_index_is_sorted_across_partitions(collection):
    rows = collect_sorted_rows(
        collection.index().select("part", "position", *CAPTURE_ORDER)
    )
    assert len({row[0] for row in rows}) > 1
    assert [row[2:] for row in rows] == sorted(row[2:] for row in rows)


def test_history_canonicalizes_url_and_sorts_captures_by_time(collection):
    history = collection.history("HTTP://B.example:80/1#top")
    assert [row.page_id for row in history.collect()] == list(range(248, 100, -3))
    assert collect_sorted_rows(
        collection.records(history).select("url").distinct()
    ) == [(REPEATED_CAPTURES[1][1],)]


@pytest.mark.parametrize("run_count", [0, 1, 2, 3, 5, 8, 37])
def test_loser_tree_merge_matches_stable_sort(run_count):
    rng = random.Random(run_count)
    dtypes = [rng.choice([int, float]) for _ in range(run_count)]
    runs = [
        sorted(dtype(rng.randrange(20)) for _ in range(rng.randrange(9)))
        for dtype in dtypes
    ]
    assert repr(list(loser_tree_merge(runs))) == repr(
        sorted(item for run in runs for item in run)
    )


def test_surt_key_canonicalizes_urls(spark):
    expected = {
        "https://user@WWW.Example.com:443/A/?b=2&a=1#top": "com,example)/a/?a=1&b=2",
        "http://m.example.com:8080": "com,example,m:8080)/",
        "no url": ")no url",
        None: ")/",
    }
    df = make_df(spark, "url string", [(url,) for url in expected])
    assert dict(collect_sorted_rows(df.select("url", urls.surt_key("url")))) == expected
