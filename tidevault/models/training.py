"""Shared claim model logic: ML pipeline, time-based split, persistence and metric logging."""

from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence
from datetime import datetime
from typing import NamedTuple

from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnotnull, lit
from pyspark.sql.types import DoubleType, StringType, TimestampType

from tidevault.audit.run import JobRun
from tidevault.models.features import CATEGORICAL_FEATURE
from tidevault.operators.frames import (
    create_local_df,
    materialize_with_count,
    schema_of,
)

QUALITY_TABLE = "model_quality"
# Policy types are hashed, so no vocabulary is needed and unseen or misspelt values cause no errors.
_CATEGORY_SLOTS = 128

_QUALITY_SCHEMA = schema_of(
    model=StringType(),
    run_id=StringType(),
    trained_at=TimestampType(),
    location=StringType(),
    metric=StringType(),
    value=DoubleType(),
)


class TrainingResult(NamedTuple):
    """The saved model's location, its holdout metrics, and all claims with their predictions.

    If there are no labelled training claims, no model is saved and the location is None.
    """

    location: str | None
    quality: Mapping[str, float | None]
    scored: DataFrame


class ClaimModel(ABC):
    """Base class for models trained on the output of ``build_claim_features``."""

    name: str
    inputs: Sequence[str]
    output: str
    # Default prediction for every claim when there is no trained model.
    untrained_output: float

    @abstractmethod
    def label(self) -> Column:
        """Return the label expression, which is null for unlabelled claims."""

    @abstractmethod
    def estimator(self) -> Estimator:
        """Return the estimator to fit on the ``features`` and ``label`` columns."""

    @abstractmethod
    def prediction(self) -> Column:
        """Return the prediction expression, derived from the fitted model's output columns."""

    @abstractmethod
    def quality(self, holdout_df: DataFrame) -> dict[str, float | None]:
        """Compute evaluation metrics on scored holdout claims that have a ``label``."""

    def train(
        self, run: JobRun, features_df: DataFrame, holdout_start: datetime
    ) -> TrainingResult:
        """Train on claims reported before ``holdout_start`` and evaluate on the rest."""
        lakehouse = run.lakehouse
        is_holdout = col("held_out")
        has_label = isnotnull("label")
        split_columns = {
            "held_out": col("reported_at") >= holdout_start,
            "label": self.label(),
        }
        claims, train_count = materialize_with_count(
            features_df.withColumns(split_columns), ~is_holdout & has_label
        )
        location = (
            lakehouse.model_location(self.name, run.run_id) if train_count else None
        )
        if location:
            self._pipeline().fit(claims.filter(~is_holdout & has_label)).save(location)

        # Evaluate the saved model, which unlike the in-memory one holds no training data.
        scored_df = self.score(location, claims)
        metrics = {"trained": float(train_count > 0), "training_claims": train_count}
        metrics |= self.quality(scored_df.filter(is_holdout & has_label))
        run_metadata = {
            "model": self.name,
            "run_id": run.run_id,
            "trained_at": run.started_at,
        }
        records = [
            {**run_metadata, "location": location, "metric": metric, "value": value}
            for metric, value in metrics.items()
        ]
        quality_table = lakehouse.audit_log(QUALITY_TABLE)
        quality_table.add(create_local_df(lakehouse.spark, records, _QUALITY_SCHEMA))
        return TrainingResult(location, metrics, scored_df)

    def score(self, location: str | None, features_df: DataFrame) -> DataFrame:
        """Add the saved model's predictions, or ``untrained_output`` if ``location`` is None."""
        if location is None:
            return features_df.withColumn(self.output, lit(self.untrained_output))
        predictions_df = PipelineModel.load(location).transform(features_df)
        return predictions_df.select(
            *features_df.columns, self.prediction().alias(self.output)
        )

    def _pipeline(self) -> Pipeline:
        hasher = FeatureHasher(
            inputCols=[CATEGORICAL_FEATURE],
            outputCol="kinds",
            numFeatures=_CATEGORY_SLOTS,
        )
        assembler = VectorAssembler(
            inputCols=[*self.inputs, "kinds"], outputCol="features"
        )
        return Pipeline(stages=[hasher, assembler, self.estimator()])
