"""Estimate a claim's typical cost as a baseline for detecting unusual amounts."""

from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, col, count, exp, log, sqrt, stddev_pop

from tidevault.functions.money import null_if_non_finite
from tidevault.models.features import CONTEXT_FEATURES, clamp
from tidevault.models.training import ClaimModel

# Keeps the estimate positive and finite for inputs far outside the training range.
_MAX_LOG_AMOUNT = 40


class SeverityModel(ClaimModel):
    """Linear regression on the claim amount, log-transformed to compress its long tail."""

    name = "claim_severity"
    inputs = CONTEXT_FEATURES
    output = "expected_amount"
    untrained_output = 1.0

    def label(self) -> Column:
        return log(null_if_non_finite("claim_amount"))

    def estimator(self) -> LinearRegression:
        return LinearRegression(solver="normal", regParam=0.001)

    def prediction(self) -> Column:
        log_amount = clamp(col("prediction"), -_MAX_LOG_AMOUNT, _MAX_LOG_AMOUNT)
        return exp(log_amount)

    def quality(self, holdout_df: DataFrame) -> dict[str, float | None]:
        """Return the log-scale RMSE of the model and of the best constant baseline."""
        error = log("expected_amount") - col("label")
        metrics_df = holdout_df.agg(
            count("*").alias("held_out_claims"),
            sqrt(avg(error * error)).alias("log_error"),
            stddev_pop("label").alias("constant_log_error"),
        )
        return metrics_df.first().asDict()
