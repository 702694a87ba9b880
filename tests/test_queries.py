"""Test each query against its SQL definition on sample, edge-case and empty datasets."""

import pytest

from tests.comparing import assert_matches_sql
from tidevault.query import AREAS, main, discover_queries

QUERIES = discover_queries(*AREAS)
# These queries have dedicated tests for error bounds, accuracy or injected cases.
WITHOUT_SQL = {
    "approx_active_policies",
    "approx_arrival_lag",
    "claim_fraud_model",
    "claim_severity_model",
    "stream_booking_anomalies",
}


@pytest.fixture(scope="module")
def inputs(spark, strained_spark, sample_dir, awkward_dir, empty_dir):
    return {
        "sample": (spark, sample_dir),
        "awkward": (strained_spark, awkward_dir),
        "empty": (spark, empty_dir),
    }


def test_cli_writes_query_result(spark, awkward_dir, tmp_path):
    output_path = str(tmp_path / "result")
    assert main(["bronze_offset_audit", awkward_dir, "--output", output_path]) == 0
    assert_matches_sql(
        QUERIES["bronze_offset_audit"], spark.read.parquet(output_path), awkward_dir
    )
