"""Test that a restarted pipeline skips completed stages unless its input has changed."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import assert_true

import corpus_pipeline
from tests.comparing import collect_sorted_rows


def test_pipeline_resumes_after_last_completed_stage(spark, tmp_path, monkeypatch):
    calls, failing_ids = [], [4]

    def filter_even_ids(spark, docs, data_dir):
        calls.append("evens")
        return docs.filter("doc_id % 2 = 0")

    def inject_failure(spark, docs, data_dir):
        calls.append("fragile")
        return docs.filter(
            assert_true(~docs["doc_id"].isin(failing_ids), "made-up fault").isNull()
        )

    def write_input(name, n_rows):
        pq.write_table(
            pa.table({"doc_id": range(n_rows)}), tmp_path / f"{name}.parquet"
        )

    def run_pipeline():
        shards = corpus_pipeline.run(spark, str(tmp_path), work=str(tmp_path / "work"))
        return [doc_id for (doc_id,) in collect_sorted_rows(shards.select("doc_id"))]

    stages = [
        ("evens", filter_even_ids),
        ("fragile", inject_failure),
        corpus_pipeline.STAGES[-1],
    ]
    monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
    write_input("documents", 6)
    write_input("benchmark", 1)
    with pytest.raises(PySparkException, match="made-up fault"):
        run_pipeline()
    failing_ids.clear()
    assert run_pipeline() == [0, 2, 4]
    assert calls == ["evens", "fragile", "fragile"]

    write_input("documents", 8)
    assert run_pipeline() == [0, 2, 4, 6]
    write_input("benchmark", 2)
    run_pipeline()
    assert calls[3:] == ["evens", "fragile"] * 2
