"""Score claims for fraud at the moment they are reported."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, col, count

from tidevault.models.features import AMOUNT_FEATURES, CONTEXT_FEATURES, TIMING_FEATURES
from tidevault.models.training import ClaimModel


class FraudModel(ClaimModel):
    """Logistic regression on labelled claims. ``fraud_score`` is a calibrated probability."""

    name = "claim_fraud"
    inputs = (*CONTEXT_FEATURES, *TIMING_FEATURES, *AMOUNT_FEATURES)
    output = "fraud_score"
    untrained_output = 0.5

    def label(self) -> Column:
        return col("fraud_label").cast("double")

    def estimator(self) -> LogisticRegression:
        return LogisticRegression(
            family="binomial", regParam=0.001, maxIter=50, tol=1e-4
        )

    def prediction(self) -> Column:
        return vector_to_array(col("probability"))[1]

    def quality(self, holdout_df: DataFrame) -> dict[str, float | None]:
        metrics = holdout_df.agg(
            count("*").alias("held_out_claims"),
            avg("label").alias("fraud_share"),
            avg("fraud_score").alias("mean_score"),
        ).first()
        has_both_labels = metrics.fraud_share not in (None, 0, 1)
        evaluator = BinaryClassificationEvaluator(rawPredictionCol="fraud_score")
        auc = evaluator.evaluate(holdout_df) if has_both_labels else None
        return {**metrics.asDict(), "area_under_roc": auc}
