"""Test the anomaly detector on synthetic bookings with known, injected anomalies."""

import math
import random

import pytest

from tests.building import events, make_df
from tests.comparing import assert_same_rows, collect_sorted_rows
from tidevault.plans.insurer import BOOKINGS
from tidevault.sources.datasets import Dataset
from tidevault.sources.lakehouse import Lakehouse
from tidevault.streaming.anomalies import detect_booking_anomalies

# Per transaction type: (bookings per policy, typical amount, stddev of log amount across policies).
AMOUNT_DISTRIBUTIONS = {
    "PREMIUM": (12, 200, 0.7),
    "COMMISSION": (4, -30, 0.6),
    "FEE": (2, 15, 0.4),
}


def run_anomaly_stream(spark, folder, *batches):
    dataset, lakehouse, start_offset = (
        Dataset(spark, str(folder)),
        Lakehouse.scratch(spark),
        0,
    )
    policies = make_df(spark, "policy_id string, premium_amount double", [])
    for batch in batches:
        records = [
            booking | {"kafka_offset": offset}
            for offset, booking in enumerate(batch, start_offset)
        ]
        events(spark, BOOKINGS, *records).write.parquet(
            dataset.path("booking_events"), "append"
        )
        table = detect_booking_anomalies(
            lakehouse, dataset.event_stream(BOOKINGS), policies
        )
        start_offset += len(batch)
    return table.read()


def make_fee_booking(booking_id, amount):
    return {
        "booking_id": booking_id,
        "policy_id": "P",
        "transaction_type": "FEE",
        "amount": amount,
    }


@pytest.fixture(scope="module")
def bookings():
    """Generate bookings, inflating about 2.5% of amounts by 100x after a warm-up period."""
    rng, records = random.Random(3), []
    for transaction_type, (
        count,
        typical_amount,
        sigma,
    ) in AMOUNT_DISTRIBUTIONS.items():
        for policy in range(250):
            baseline = typical_amount * rng.lognormvariate(0, sigma)
            series_key = {
                "policy_id": f"P{policy}",
                "transaction_type": transaction_type,
            }
            n_bookings = count * (1 if policy else 30)
            records += [
                series_key | {"amount": baseline * rng.uniform(0.8, 1.2)}
                for _ in range(n_bookings)
            ]
    rng.shuffle(records)
    for i, booking in enumerate(records):
        is_anomaly = i > 200 and rng.random() < 0.025
        booking["booking_id"] = f"{'planted' if is_anomaly else 'usual'} {i}"
        booking["amount"] *= 100 if is_anomaly else 1
    return records


@pytest.fixture(scope="module")
def flagged(spark, tmp_path_factory, bookings):
    return run_anomaly_stream(spark, tmp_path_factory.mktemp("bookings"), bookings)


@pytest.mark.parametrize("kind", AMOUNT_DISTRIBUTIONS)
def test_detects_injected_anomalies_with_high_precision_and_recall(
    kind, bookings, flagged
):
    booking_ids = {
        booking["booking_id"]
        for booking in bookings
        if booking["transaction_type"] == kind
    }
    injected_ids = {
        booking_id for booking_id in booking_ids if booking_id.startswith("planted")
    }
    flagged_ids = booking_ids & {
        booking_id
        for (booking_id,) in collect_sorted_rows(flagged.select("booking_id"))
    }
    assert len(injected_ids) >= 10
    assert len(flagged_ids & injected_ids) >= 0.9 * len(injected_ids)
    assert len(flagged_ids & injected_ids) >= 0.9 * len(flagged_ids)


def test_anomalies_are_independent_of_batch_boundaries(
    strained_spark, tmp_path, bookings, flagged
):
    assert_same_rows(
        run_anomaly_stream(strained_spark, tmp_path, bookings[:900], bookings[900:]),
        flagged,
    )


def test_flags_repeated_outliers_and_large_upward_corrections(spark, tmp_path):
    normal = [make_fee_booking(f"usual {i}", 100.0 + i) for i in range(10)]
    outliers = [make_fee_booking(f"outlier {i}", 10_000.0) for i in range(3)]
    invalid = [
        make_fee_booking("void", amount) for amount in (None, 0.0, math.nan, math.inf)
    ]
    corrections = [
        make_fee_booking("usual 0", 10_000.0),
        make_fee_booking("outlier 0", 100.0),
        make_fee_booking("usual 1", 120.0),
    ]
    anomalies = run_anomaly_stream(
        spark, tmp_path, normal + outliers + invalid, corrections + outliers[1:]
    )
    assert collect_sorted_rows(anomalies.select("booking_id", "anomaly")) == [
        *[(f"outlier {i}", "UNUSUAL_AMOUNT") for i in range(3)],
        ("usual 0", "RAISED_BY_CORRECTION"),
        ("usual 0", "UNUSUAL_AMOUNT"),
    ]


def test_superseded_amounts_are_excluded_from_baseline(spark, tmp_path):
    originals, corrections = (
        [make_fee_booking(booking_id, amount) for booking_id in "ABC"]
        for amount in (1.0, 9.0)
    )
    assert run_anomaly_stream(
        spark, tmp_path, [*originals, *corrections, make_fee_booking("D", 12.0)]
    ).isEmpty()
