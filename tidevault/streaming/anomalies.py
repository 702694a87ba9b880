"""Profile each policy's bookings and flag anomalous amounts or timing as they arrive.

A *series* is a policy's bookings of one type in one currency. Its *profile* holds its most recent
amounts, a booking count, and its earliest and latest timestamps, so it stays one small row
regardless of the number of bookings.

Each amount is tested against the median and median absolute deviation (MAD) of the preceding
amounts (a Hampel filter). Both are robust to outliers, so consecutive outliers are each flagged
until they become the new baseline. A series with too little history falls back to the recent
amounts of its *peer group*: the same type and currency across all policies. A correction that
changes an amount is re-evaluated and supersedes the previous amount.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_distinct,
    array_position,
    col,
    collect_list,
    concat,
    desc,
    exp,
    flatten,
    get,
    greatest,
    inline,
    isnotnull,
    isnull,
    lit,
    log,
    posexplode,
    row_number,
    shiftright,
    size,
    sort_array,
    struct,
    transform,
    try_divide,
    unix_micros,
    when,
    xxhash64,
)

from tidevault.functions.money import null_if_non_finite
from tidevault.functions.text import normalize_code, unknown_if_null
from tidevault.functions.times import MICROS_PER_DAY
from tidevault.operators.frames import cached, materialize, union_all, with_column_once
from tidevault.operators.joins import lookup_join, filter_by_keys
from tidevault.operators.ordered import (
    OrderedGroups,
    following,
    preceding_items,
    running_max,
    running_sum,
    array_tail,
)
from tidevault.plans.specs import ARRIVAL_ORDER
from tidevault.sources.lakehouse import Lakehouse
from tidevault.sources.tables import MicroBatch, Table
from tidevault.streaming.batches import (
    for_each_batch,
    track_distinct_values,
    with_materialized_batch,
)

_PEER_GROUP_KEYS = ("transaction_type", "currency")
_SERIES_KEYS = ("policy_id", *_PEER_GROUP_KEYS)
# The earliest timestamp is stored negated so that both bounds can be computed as a running max.
_RUNNING_MAX_COLUMNS = ("latest", "negated_earliest")
_MAX_RECENT_AMOUNTS = 15
# Typical amounts vary by policy, so a baseline drawn from only a few is not representative.
_MIN_PEER_POLICIES = 8
# Converts the MAD to a standard deviation, assuming a normal distribution.
_MAD_SCALE_FACTOR = 1.4826


@dataclass(frozen=True)
class AnomalyThresholds:
    """Thresholds for flagging a booking as anomalous.

    Attributes:
        min_history: prior bookings required before a series uses its own amounts as the baseline.
        amount_factor, amount_sigmas: an outlier must differ from the median by this factor, and by
            this many standard deviations on a log scale. A correction that raises an amount by at
            least ``amount_factor`` is also flagged.
        peer_factor: replaces ``amount_factor`` when comparing against the peer group, whose amounts
            vary more. Only high outliers are flagged in that comparison.
        premium_factor: the maximum premium booking, as a multiple of the policy's premium.
        min_rhythm_history: prior bookings required before the gaps in a series are checked.
        rapid_share, silence_factor: a gap below this fraction of the series' mean gap, or above
            this multiple of it, is anomalous.
    """

    min_history: int = 3
    amount_factor: float = 10.0
    amount_sigmas: float = 3.5
    peer_factor: float = 25.0
    premium_factor: float = 3.0
    min_rhythm_history: int = 8
    rapid_share: float = 0.001
    silence_factor: float = 10.0


def detect_booking_anomalies(
    lakehouse: Lakehouse,
    events: DataFrame,
    policies: DataFrame,
    thresholds: AnomalyThresholds = AnomalyThresholds(),
    *,
    every: str | None = None,
) -> Table:
    """Append anomalies from a stream of booking events to a table, exactly once.

    Each row has an ``observed`` and a ``usual`` value: amounts, or days for timing anomalies.
    ``policies`` is the policy dimension, which is read once when the stream starts.
    """
    table_names = "booking_anomalies", "booking_profiles"
    anomalies_table, profiles_table = map(lakehouse.change_log, table_names)
    premiums = materialize(policies.select("policy_id", "premium_amount"))
    bookings = _get_changed_bookings(events)

    def process_batch(df: DataFrame, batch: MicroBatch) -> None:
        # Profiles are committed last, so a batch they include has been fully processed.
        if profiles_table.includes(batch):
            return
        profiles = profiles_table.read_keys(
            union_all([df.select(*_SERIES_KEYS), df.select(*_PEER_GROUP_KEYS)])
        )
        peer_profiles = profiles.filter(isnull("policy_id")).select(
            *_PEER_GROUP_KEYS, "recent"
        )
        with cached(profiles), cached(_with_history(df, profiles)) as enriched_df:
            # History arrays are many times larger than their bookings, so avoid shuffling them.
            anomaly_dfs = [
                _detect_history_anomalies(enriched_df, thresholds),
                _detect_peer_anomalies(enriched_df, peer_profiles, thresholds),
                _detect_premium_anomalies(df, premiums, thresholds),
            ]
            anomalies_table.append(union_all(anomaly_dfs), batch)
            profiles_table.append(
                union_all(
                    [
                        _build_series_profiles(enriched_df),
                        _build_peer_profiles(df, peer_profiles),
                    ]
                ),
                batch,
            )

    placeholder_columns = (
        lit("").alias("anomaly"),
        lit(0.0).alias("observed"),
        lit(0.0).alias("usual"),
    )
    anomalies_table.create_if_missing(
        _select_anomaly_columns(bookings, *placeholder_columns).schema
    )
    profile_template = bookings.select(
        *_SERIES_KEYS, "recent", "bookings", *_RUNNING_MAX_COLUMNS
    )
    profiles_table.create_if_missing(profile_template.schema, _SERIES_KEYS)
    for_each_batch(
        lakehouse,
        table_names[0],
        bookings,
        with_materialized_batch(process_batch),
        stateful=True,
        every=every,
    )
    return anomalies_table


def _get_changed_bookings(events: DataFrame) -> DataFrame:
    """Return events that give a booking a new amount or series, each with a one-event profile."""
    is_valid = (
        isnotnull("booking_id")
        & isnotnull("policy_id")
        & (null_if_non_finite("amount") != 0)
    )
    normalized_codes = [
        unknown_if_null(normalize_code(name)).alias(name) for name in _PEER_GROUP_KEYS
    ]
    content = struct("policy_id", *normalized_codes, "amount").alias("content")
    version = struct(*ARRIVAL_ORDER, "transaction_date", content)

    all_contents = concat("earlier.content", "new.content")
    version_index = col("rank")
    id_hashes = xxhash64("booking_id").alias("id"), F.hash("policy_id").alias("policy")
    history_entry = struct(*id_hashes, log(F.abs("amount")).alias("size"))
    transaction_micros = when(version_index == 0, unix_micros("transaction_date"))
    return (
        track_distinct_values(events.filter(is_valid), ["booking_id"], version)
        .select("booking_id", all_contents.alias("all"), "earlier", posexplode("new"))
        .select(
            "booking_id", "all", (size("earlier") + col("pos")).alias("rank"), "col.*"
        )
        .filter(array_position("all", col("content")) == version_index + 1)
        .select("*", "content.*")
        .select(
            "booking_id",
            *_SERIES_KEYS,
            "amount",
            "transaction_date",
            *ARRIVAL_ORDER,
            get("all", version_index - 1)["amount"].alias("corrected_amount"),
            array(history_entry).alias("recent"),
            (version_index == 0).cast("long").alias("bookings"),
            transaction_micros.alias("latest"),
            (-transaction_micros).alias("negated_earliest"),
        )
    )


def _with_history(bookings: DataFrame, profiles: DataFrame) -> DataFrame:
    """Add each booking's prior series history. Profiles have no arrival order, so they sort first."""

    def is_latest_version(entry: Column, index: Column) -> Column:
        later_ids = F.slice(
            concat("own_recent.id", "recent.id"), index + 2, _MAX_RECENT_AMOUNTS
        )
        return ~array_contains(later_ids, entry["id"])

    series_history = OrderedGroups.of(
        bookings, _SERIES_KEYS, (*ARRIVAL_ORDER, "booking_id")
    ).scan(
        union_all([bookings, profiles.filter(isnotnull("policy_id"))]),
        own_recent=preceding_items("recent", _MAX_RECENT_AMOUNTS),
        bookings_through=running_sum("bookings"),
        has_next=following(isnotnull("booking_id")),
        **{
            f"{name}_before": running_max(name, inclusive=False)
            for name in _RUNNING_MAX_COLUMNS
        },
    )
    log_amounts = F.filter("own_recent", is_latest_version)["size"]
    return series_history.filter(isnotnull("booking_id")).withColumn(
        "own_sizes", log_amounts
    )


def _build_series_profiles(enriched_df: DataFrame) -> DataFrame:
    """Build the profile of each series as of its last booking."""
    return enriched_df.filter(isnull("has_next")).select(
        *_SERIES_KEYS,
        array_tail(concat("own_recent", "recent"), _MAX_RECENT_AMOUNTS).alias("recent"),
        col("bookings_through").alias("bookings"),
        *[
            greatest(name, f"{name}_before").alias(name)
            for name in _RUNNING_MAX_COLUMNS
        ],
    )


def _build_peer_profiles(bookings: DataFrame, peer_profiles: DataFrame) -> DataFrame:
    """Build the profile of each peer group as of its last booking. These have no ``policy_id``."""
    recency_window = Window.partitionBy(*_PEER_GROUP_KEYS).orderBy(
        *map(desc, ARRIVAL_ORDER)
    )
    oldest_first = sort_array(collect_list(struct("age", "recent")), asc=False)
    return (
        union_all([bookings, peer_profiles])
        .withColumn("age", row_number().over(recency_window))
        .filter(col("age") <= _MAX_RECENT_AMOUNTS)
        .groupBy(*_PEER_GROUP_KEYS)
        .agg(
            array_tail(flatten(oldest_first["recent"]), _MAX_RECENT_AMOUNTS).alias(
                "recent"
            )
        )
    )


def _detect_peer_anomalies(
    enriched_df: DataFrame, peer_profiles: DataFrame, thresholds: AnomalyThresholds
) -> DataFrame:
    """Detect outlier amounts in series with little history. Others only feed the peer baseline."""
    lacks_history = size("own_sizes") < thresholds.min_history
    booking_columns = "booking_id", "policy_id", "amount", "transaction_date"
    bookings = enriched_df.select(
        *_PEER_GROUP_KEYS,
        *ARRIVAL_ORDER,
        "recent",
        when(lacks_history, struct(*booking_columns)).alias("booking"),
    )
    peer_history = OrderedGroups.of(bookings, _PEER_GROUP_KEYS, ARRIVAL_ORDER).scan(
        union_all([bookings, peer_profiles]),
        peer_recent=preceding_items("recent", _MAX_RECENT_AMOUNTS),
    )
    candidates = peer_history.filter(isnotnull("booking")).select(
        *_PEER_GROUP_KEYS, "booking.*", "peer_recent"
    )
    has_enough_peers = size(array_distinct("peer_recent.policy")) >= _MIN_PEER_POLICIES
    log_amounts = when(has_enough_peers, col("peer_recent.size"))
    anomaly = _flag_unusual_amount(
        log_amounts,
        lambda deviation: deviation > math.log(thresholds.peer_factor),
        thresholds,
    )
    return _explode_anomalies(
        with_column_once(candidates, "median", _array_median(log_amounts)), anomaly
    )


def _detect_premium_anomalies(
    bookings: DataFrame, premiums: DataFrame, thresholds: AnomalyThresholds
) -> DataFrame:
    premium_bookings = _select_anomaly_columns(bookings).filter(
        col("transaction_type") == "PREMIUM"
    )
    joined_df = lookup_join(
        premium_bookings,
        filter_by_keys(premiums, premium_bookings.select("policy_id")),
        "policy_id",
    )
    amount = F.abs("amount")
    premium = col("premium_amount")
    exceeds_threshold = (premium > 0) & (amount > thresholds.premium_factor * premium)
    return _explode_anomalies(
        joined_df,
        _build_anomaly_struct("OVER_PREMIUM", exceeds_threshold, amount, premium),
    )


def _detect_history_anomalies(
    enriched_df: DataFrame, thresholds: AnomalyThresholds
) -> DataFrame:
    amount = F.abs("amount")
    log_amounts = when(size("own_sizes") >= thresholds.min_history, col("own_sizes"))
    is_large_increase = amount >= thresholds.amount_factor * F.abs("corrected_amount")

    def exceeds_threshold(deviation: Column) -> Column:
        return F.abs(deviation) > math.log(thresholds.amount_factor)

    prior_count = col("bookings_through") - col("bookings")
    gap_days = (col("latest") - col("latest_before")) / MICROS_PER_DAY
    span_days = (col("latest_before") + col("negated_earliest_before")) / MICROS_PER_DAY
    mean_gap_days = try_divide(span_days, prior_count - 1)
    # A booking dated before the latest one is a late arrival, not a timing anomaly.
    can_check_gap = (
        (prior_count >= thresholds.min_rhythm_history)
        & (gap_days >= 0)
        & (span_days > 0)
    )
    is_short_gap = can_check_gap & (gap_days < thresholds.rapid_share * mean_gap_days)
    is_long_gap = can_check_gap & (gap_days > thresholds.silence_factor * mean_gap_days)

    return _explode_anomalies(
        with_column_once(enriched_df, "median", _array_median(log_amounts)),
        _flag_unusual_amount(log_amounts, exceeds_threshold, thresholds),
        _build_anomaly_struct(
            "RAISED_BY_CORRECTION", is_large_increase, amount, F.abs("corrected_amount")
        ),
        _build_anomaly_struct("RAPID_REPEAT", is_short_gap, gap_days, mean_gap_days),
        _build_anomaly_struct("AFTER_SILENCE", is_long_gap, gap_days, mean_gap_days),
    )


def _flag_unusual_amount(
    log_amounts: Column,
    exceeds_threshold: Callable[[Column], Column],
    thresholds: AnomalyThresholds,
) -> Column:
    """Flag an outlier amount. The ``median`` column must hold the median of ``log_amounts``."""
    amount, median = F.abs("amount"), col("median")
    deviation = log(amount) - median
    scaled_mad = _MAD_SCALE_FACTOR * _array_median(
        transform(log_amounts, lambda x: F.abs(x - median))
    )
    is_outlier = exceeds_threshold(deviation) & (
        F.abs(deviation) > thresholds.amount_sigmas * scaled_mad
    )
    return _build_anomaly_struct("UNUSUAL_AMOUNT", is_outlier, amount, exp(median))


def _explode_anomalies(bookings: DataFrame, *anomalies: Column) -> DataFrame:
    return _select_anomaly_columns(bookings, inline(array_compact(array(*anomalies))))


def _select_anomaly_columns(bookings: DataFrame, *anomaly_columns: Column) -> DataFrame:
    return bookings.select(
        "booking_id", *_SERIES_KEYS, "amount", "transaction_date", *anomaly_columns
    )


def _array_median(values: Column) -> Column:
    return get(sort_array(values), shiftright(size(values) - 1, 1))


def _build_anomaly_struct(
    name: str, condition: Column, observed: Column, baseline: Column
) -> Column:
    fields = (
        lit(name).alias("anomaly"),
        observed.alias("observed"),
        baseline.alias("usual"),
    )
    return when(condition, struct(*fields))
