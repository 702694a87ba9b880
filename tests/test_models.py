"""Test the claim models for accuracy on an out-of-time holdout set and for data leakage."""

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from tests.building import day, events
from tests.comparing import collect_sorted_rows
from tidevault.audit.run import JobRun
from tidevault.models.features import build_claim_features
from tidevault.models.fraud import FraudModel
from tidevault.models.queries import claim_fraud_model, claim_severity_model
from tidevault.models.severity import SeverityModel
from tidevault.models.training import QUALITY_TABLE
from tidevault.operators.frames import materialize
from tidevault.plans.insurer import CLAIMS, POLICIES, RISKS
from tidevault.sources.datasets import Dataset
from tidevault.sources.lakehouse import Layer


def test_fraud_model_meets_auc_and_calibration_targets_on_holdout(spark, data_root):
    claims_pdf = (
        claim_fraud_model(spark, str(data_root / "sf0.1")).toArrow().to_pandas()
    )
    assert claims_pdf.fraud_score.between(0, 1).all()
    holdout_pdf = claims_pdf[claims_pdf.held_out & claims_pdf.fraud_label.notna()]
    is_fraud = holdout_pdf.fraud_label.astype(bool)
    fraud_count = is_fraud.sum()
    non_fraud_count = (~is_fraud).sum()
    area_under_roc = (
        holdout_pdf.fraud_score.rank()[is_fraud].mean() - (fraud_count + 1) / 2
    ) / non_fraud_count
    assert min(fraud_count, non_fraud_count) >= 100
    assert area_under_roc >= 0.75
    assert holdout_pdf.fraud_score.mean() == pytest.approx(is_fraud.mean(), abs=0.03)


def test_severity_model_beats_constant_baseline_on_holdout(spark, data_root):
    claims_pdf = (
        claim_severity_model(spark, str(data_root / "sf0.1")).toArrow().to_pandas()
    )
    labelled_pdf = claims_pdf[
        np.isfinite(claims_pdf.claim_amount) & (claims_pdf.claim_amount > 0)
    ]
    log_amounts = np.log(labelled_pdf.claim_amount)
    is_holdout = labelled_pdf.held_out

    def compute_rmse(predicted):
        return np.sqrt(((log_amounts - predicted)[is_holdout] ** 2).mean())

    assert compute_rmse(np.log(labelled_pdf.expected_amount)) <= 0.85 * compute_rmse(
        log_amounts[~is_holdout].mean()
    )


def test_features_are_computed_as_of_claim_report_time(spark):
    def make_history(topic, initial_fields, updated_fields):
        key_fields = {topic.key: "K", "policy_id": "K"}
        versions = initial_fields | {"event_timestamp": day(10)}, updated_fields | {
            "event_timestamp": day(11)
        }
        return events(spark, topic, *[key_fields | version for version in versions])

    features_df = build_claim_features(
        make_history(CLAIMS, {"claim_amount": 1.0}, {"claim_amount": 7.0}),
        make_history(POLICIES, {"policy_type": " auto"}, {"policy_type": "HOME"}),
        make_history(RISKS, {"risk_score": 20.0}, {"risk_score": 90.0}),
    )
    actual_df = features_df.select(
        "log_amount", "policy_kind", "risk_level", "claim_amount"
    )
    assert collect_sorted_rows(actual_df) == [(0.0, "AUTO", 0.2, 7.0)]


@pytest.mark.parametrize(
    "model", [FraudModel(), SeverityModel()], ids=lambda model: model.name
)
def test_holdout_labels_do_not_affect_saved_model_predictions(
    spark, lakehouse, awkward_dir, model
):
    dataset = Dataset(spark, awkward_dir)
    features_df = materialize(
        build_claim_features(*map(dataset.events, (CLAIMS, POLICIES, RISKS)))
    )
    is_holdout = col("reported_at") >= day(0)
    relabelled_df = features_df.withColumns(
        {
            "fraud_label": when(is_holdout, True).otherwise(col("fraud_label")),
            "claim_amount": when(is_holdout, 1e9).otherwise(col("claim_amount")),
        }
    )

    def train_and_predict(training_df):
        with JobRun(lakehouse, "train") as run:
            scored_df = model.score(
                model.train(run, training_df, day(0)).location, features_df
            )
        return dict(
            collect_sorted_rows(scored_df.select("claim_id", scored_df.columns[-1]))
        )

    original_predictions = train_and_predict(features_df)
    assert 0 < features_df.where(is_holdout).count() < len(original_predictions)
    assert np.isfinite(list(original_predictions.values())).all()
    assert train_and_predict(relabelled_df) == pytest.approx(original_predictions)
    assert (
        lakehouse.read(Layer.AUDIT, QUALITY_TABLE).select("location").distinct().count()
        == 2
    )


@pytest.mark.parametrize(
    "model", [FraudModel(), SeverityModel()], ids=lambda model: model.name
)
def test_training_without_labels_saves_no_model_and_predicts_constant(
    spark, lakehouse, model
):
    claims_df = events(spark, CLAIMS, {"claim_id": "K", "event_timestamp": day(1)})
    features_df = build_claim_features(
        claims_df, events(spark, POLICIES), events(spark, RISKS)
    )
    with JobRun(lakehouse, "train") as run:
        location, metrics, scored_df = model.train(run, features_df, day(9))
    assert (location, metrics["trained"]) == (None, 0)
    assert collect_sorted_rows(scored_df.select(model.output)) == [
        (model.untrained_output,)
    ]
