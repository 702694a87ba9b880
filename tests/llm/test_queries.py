"""Tests for the built-in LLM queries and the corpus pipeline on sample and empty tables."""

import html
import re
import zlib
from pathlib import Path

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.building import make_df
from tests.comparing import assert_matches_sql, assert_same_rows, collect_sorted_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, prose, with_conflicting_columns
from tidevault.operators.frames import materialize
from tidevault.query import discover_queries

QUERIES = discover_queries("llm") | {"pipeline": corpus_pipeline.run}
TABLES = "benchmark", "conversations", "documents", "labels", "pages"


@pytest.fixture(scope="module")
def tables(sample_dir):
    return {name: pq.read_table(Path(sample_dir, f"{name}.parquet")) for name in TABLES}


@pytest.fixture(scope="module")
def on_empty_tables(spark, tables, tmp_path_factory, run_ahead):
    folder = tmp_path_factory.mktemp("empty_corpus")
    for name, table in tables.items():
        pq.write_table(table[:0], folder / f"{name}.parquet")

    def count_rows(name):
        return len(QUERIES[name](spark, str(folder)).collect())

    return run_ahead(test_empty_tables_give_no_rows, count_rows, "name")


@pytest.mark.parametrize("name", QUERIES)
def test_empty_tables_give_no_rows(name, on_empty_tables):
    assert on_empty_tables[(name,)].result() == 0


@pytest.mark.parametrize("name", ["quality_verdicts", "archived_pages"])
def test_query_matches_sql_definition(spark, sample_dir, name):
    assert_matches_sql(QUERIES[name], QUERIES[name](spark, sample_dir), sample_dir)


def test_quality_verdicts_match_labels(spark, sample_dir, tables):
    verdicts = (
        QUERIES["quality_verdicts"](spark, sample_dir)
        .filter("NOT base_failed")
        .toArrow()
    )
    labelled = verdicts.join(tables["labels"], "doc_id", join_type="inner")
    assert set(collect_sorted_rows(labelled.select(["kept", "quality"]))) == {
        (True, 1),
        (False, 0),
    }


def test_detects_held_out_toxic_documents(spark, data_root):
    scores_df = QUERIES["toxicity_scores"](spark, str(data_root / "sf0.1")).filter(
        "held_out"
    )
    labels_df = spark.read.parquet(str(data_root / "sf0.1" / "labels.parquet"))
    pairs = collect_sorted_rows(
        scores_df.join(labels_df, "doc_id").select("predicted", "toxic")
    )
    true_positives, false_positives, false_negatives = map(
        pairs.count, [(1, 1), (1, 0), (0, 1)]
    )
    assert true_positives >= 9 * max(false_positives, false_negatives, 10)


def test_benchmark_leaks_finds_verbatim_matches(spark, sample_dir, tables):
    def normalize_texts(rows):
        return [
            (key, f" {' '.join(re.findall(r'\w+', text.lower()))} ")
            for key, text in rows
        ]

    docs = normalize_texts(
        collect_sorted_rows(tables["documents"].select(["doc_id", "text"]))
    )
    items = normalize_texts(collect_sorted_rows(tables["benchmark"]))
    expected = [
        (doc_id, item_id)
        for doc_id, doc in docs
        for item_id, item in items
        if item in doc
    ]
    assert len(expected) > 10
    leaks_df = QUERIES["benchmark_leaks"](spark, sample_dir)
    assert_same_rows(leaks_df.select("doc_id", "item_id"), expected)


def test_page_texts_extracts_article_blocks(spark, sample_dir, tables):
    expected = []
    for page_id, url, page in collect_sorted_rows(tables["pages"]):
        article = re.search("<article>(.*)</article>", page, re.DOTALL)[1].replace(
            "<b>", ""
        )
        blocks = (
            " ".join(html.unescape(block).split())
            for block in re.split("<[^>]*>", article)
        )
        text = "\n".join(filter(None, blocks))
        expected.append((page_id, url, text, len(text)))
    texts_df = QUERIES["page_texts"](spark, sample_dir)
    assert_same_rows(texts_df.select("page_id", "url", "text", "n_chars"), expected)


def test_shards_contain_every_document(spark, sample_dir, tables):
    texts = [
        (key, text.encode())
        for key, text in collect_sorted_rows(tables["documents"].select([0, 1]))
    ]
    shards_df = QUERIES["shuffled_shards"](spark, sample_dir)
    expected = [(key, len(text) + 8, zlib.crc32(text)) for key, text in texts]
    assert_same_rows(shards_df.select("doc_id", "size", "text_crc32"), expected)
    assert [
        count for _, count in collect_sorted_rows(shards_df.groupBy("shard").count())
    ] == [42] * 16 + [41] * 8


def test_each_pipeline_stage_removes_expected_documents(spark, sample_dir, tables):
    clean = [
        (doc_id, prose(doc_id), "en", f"source {doc_id % 3}") for doc_id in range(200)
    ]
    clean += [
        (200, prose(200, 20_000), None, None),
        (None, prose(201), "en", "source 0"),
    ]
    low_quality = [
        (300 + i, text, "en", "source 0") for i, text in enumerate(EDGE_CASE_TEXTS)
    ]
    duplicates = [
        clean[0],
        (400, *clean[1][1:]),
        (401, f"{clean[200][1]} more", "en", "source 1"),
    ]
    leaks = [(500, f"{prose(500)} {tables['benchmark']['text'][0]}", "en", "source 2")]

    def make_corpus(rows):
        schema = "doc_id long, text string, lang string, source string"
        return with_conflicting_columns(make_df(spark, schema, rows))

    docs_df = make_corpus(clean + low_quality + duplicates + leaks)
    stage_outputs = []
    for _, stage in corpus_pipeline.STAGES:
        docs_df = materialize(stage(spark, docs_df, sample_dir))
        stage_outputs.append(docs_df)
    for actual_df, expected in zip(
        stage_outputs, [clean + duplicates + leaks, clean + leaks, clean], strict=False
    ):
        assert_same_rows(actual_df, make_corpus(expected))
    assert set(collect_sorted_rows(stage_outputs[3])) < set(
        collect_sorted_rows(stage_outputs[2])
    )
    assert 70 < stage_outputs[3].count() < 170
    assert_same_rows(stage_outputs[4].drop("shard", "slot"), stage_outputs[3])
