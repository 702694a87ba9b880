"""Measure event arrival lag at the broker, to help set schedules and late-data thresholds."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrays_zip,
    count,
    inline,
    isnotnull,
    lit,
    percentile_approx,
)

from tidevault.functions.times import seconds_between
from tidevault.operators.frames import union_all
from tidevault.plans.specs import EVENT_TIME, Topic


def arrival_lag_percentiles(
    events: Mapping[Topic, DataFrame],
    percentiles: Sequence[int] = (50, 90, 97, 99),
    relative_error: float = 0.0001,
) -> DataFrame:
    """Compute approximate arrival lag percentiles for each entity.

    Each result is an observed lag whose rank is off by at most ``relative_error`` times the row
    count. Only one small quantile summary per task and entity is shuffled, not the lag values.
    """
    lag = seconds_between(EVENT_TIME, "kafka_timestamp")
    lags_df = union_all(
        df.filter(isnotnull(EVENT_TIME)).select(
            lit(topic.entity_name).alias("entity"), lag.alias("lag")
        )
        for topic, df in events.items()
    )
    quantiles = [percentile / 100 for percentile in percentiles]
    return (
        lags_df.groupBy("entity")
        .agg(
            count("*").alias("row_count"),
            lit(list(percentiles)).alias("percent_point"),
            percentile_approx("lag", quantiles, round(1 / relative_error)).alias(
                "lag_secs"
            ),
        )
        .select("entity", "row_count", inline(arrays_zip("percent_point", "lag_secs")))
        .select("entity", "percent_point", "row_count", "lag_secs")
    )
