"""Results must not change when tasks die after doing their work, and are run again."""

import uuid
from pathlib import Path

import pytest
from pyspark import TaskContext

import corpus_pipeline
from tests.comparing import assert_same_rows, collect_sorted_rows
from tidevault.llm import queries

QUERIES = [
    queries.shuffled_shards,
    queries.toxicity_scores,
    queries.token_files,
    queries.benchmark_leaks,
    queries.page_texts,
    queries.near_duplicates,
    queries.archived_pages,
    corpus_pipeline.run,
]


def fail_first_attempt(work, faults: Path):
    """Fail each task's first attempt at its very end, when all its rows and files are out."""

    def attempt(batches):
        yield from work(batches)
        if TaskContext.get().attemptNumber() == 0:
            (faults / uuid.uuid4().hex).touch()
            raise RuntimeError("made-up fault")

    return attempt


@pytest.mark.parametrize("query", QUERIES, ids=lambda query: query.__name__)
def test_tasks_that_run_twice_give_the_same_rows(
    spark, sample_dir, monkeypatch, tmp_path, query
):
    expected = collect_sorted_rows(query(spark, sample_dir))
    frame_type = type(spark.range(0))
    map_in_arrow = frame_type.mapInArrow

    def with_faults(rows, work, schema):
        return map_in_arrow(rows, fail_first_attempt(work, tmp_path), schema)

    monkeypatch.setattr(frame_type, "mapInArrow", with_faults)
    assert_same_rows(query(spark, sample_dir), expected)
    assert any(tmp_path.iterdir())
