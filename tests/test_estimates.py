"""Test that sketch estimates are within their error bounds of exact values computed in Python."""

from bisect import bisect_left, bisect_right
from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from tests.comparing import collect_sorted_rows
from tidevault.analytics.queries import approx_active_policies
from tidevault.plans.insurer import TOPICS
from tidevault.quality.queries import approx_arrival_lag


@pytest.fixture(params=["large sample", "awkward"])
def folder(request, data_root, awkward_dir):
    return awkward_dir if request.param == "awkward" else str(data_root / "sf0.1")


def read_non_null_rows(folder: str, table: str, *columns: str) -> list[tuple]:
    return collect_sorted_rows(
        pq.read_table(f"{folder}/{table}.parquet", columns=list(columns)).drop_null()
    )


def test_policy_estimates_are_within_five_percent(strained_spark, folder):
    policies_by_period = defaultdict(list)
    for policy_id, transaction_date in read_non_null_rows(
        folder, "booking_events", "policy_id", "transaction_date"
    ):
        for period in (f"{transaction_date:%Y-%m}", f"{transaction_date:%Y}", "ALL"):
            policies_by_period[period].append(policy_id)
    assert collect_sorted_rows(approx_active_policies(strained_spark, folder)) == [
        (period, len(ids), pytest.approx(len(set(ids)), rel=0.05, abs=2))
        for period, ids in sorted(policies_by_period.items())
    ]


def test_lag_percentiles_are_observed_values_within_rank_tolerance(spark, folder):
    lags = {}
    for topic in TOPICS:
        timestamps = read_non_null_rows(
            folder, topic.event_table, "event_timestamp", "kafka_timestamp"
        )
        lags[topic.entity_name] = sorted(
            (kafka_ts - event_ts).total_seconds() for event_ts, kafka_ts in timestamps
        )
    estimates = collect_sorted_rows(approx_arrival_lag(spark, folder))
    assert len(estimates) == 4 * len(lags)
    for entity, percentile, count, lag in estimates:
        min_rank = bisect_left(lags[entity], lag) + 1
        max_rank = bisect_right(lags[entity], lag)
        tolerance = 0.002 * count + 1
        assert count == len(lags[entity])
        assert min_rank <= max_rank
        assert min_rank - tolerance <= count * percentile / 100 <= max_rank + tolerance
