"""Train the claim models on a directory of exported event tables and score every claim.

Each function saves its model and evaluation metrics to a new lakehouse in shared storage.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tidevault.audit.run import JobRun
from tidevault.functions.times import utc_midnight
from tidevault.models.features import build_claim_features
from tidevault.models.fraud import FraudModel
from tidevault.models.severity import SeverityModel
from tidevault.models.training import ClaimModel
from tidevault.plans.insurer import CLAIMS, POLICIES, RISKS
from tidevault.sources.datasets import Dataset
from tidevault.sources.lakehouse import Lakehouse

HOLDOUT_START_DATE = date(2024, 7, 1)


def claim_fraud_model(
    spark: SparkSession, data_dir: str, holdout_start: date = HOLDOUT_START_DATE
) -> DataFrame:
    """Return each claim's predicted fraud probability and its label.

    Trains on labelled claims reported before ``holdout_start`` and evaluates on the rest.
    """
    scored_df = _train_and_score(FraudModel(), Dataset(spark, data_dir), holdout_start)
    return scored_df.select("claim_id", "held_out", "fraud_label", "fraud_score")


def claim_severity_model(
    spark: SparkSession, data_dir: str, holdout_start: date = HOLDOUT_START_DATE
) -> DataFrame:
    """Return each claim's predicted typical cost and its actual amount.

    Claims far above their estimate are candidates for review.
    """
    scored_df = _train_and_score(
        SeverityModel(), Dataset(spark, data_dir), holdout_start
    )
    return scored_df.select("claim_id", "held_out", "claim_amount", "expected_amount")


def _train_and_score(
    model: ClaimModel, dataset: Dataset, holdout_start: date
) -> DataFrame:
    with JobRun(Lakehouse.scratch(dataset.spark), f"train_{model.name}") as run:
        features_df = build_claim_features(
            dataset.events(CLAIMS), dataset.events(POLICIES), dataset.events(RISKS)
        )
        return model.train(run, features_df, utc_midnight(holdout_start)).scored
