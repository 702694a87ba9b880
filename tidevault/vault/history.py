"""Derive an entity's current state and history from its typed events.

Each event is a full snapshot of the entity. Among events with the same key and event time, the last
to arrive is the *version*. The *current* state is the latest version; an event with a null event
time is used only when the entity has no timestamped events.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    equal_null,
    isnotnull,
    isnull,
    lit,
    md5,
    struct,
    when,
)

from tidevault.operators.ordered import (
    OrderedGroups,
    following,
    group_sum,
    previous,
    running_count,
)
from tidevault.operators.picks import last_per_key
from tidevault.plans.specs import ARRIVAL_ORDER, EVENT_TIME, POSITION

RECENCY_ORDER = (EVENT_TIME, *ARRIVAL_ORDER)


def get_latest_events(events: DataFrame, key: str) -> DataFrame:
    """Return the latest event for each non-null key."""
    return last_per_key(events.filter(isnotnull(key)), [key], RECENCY_ORDER)


def filter_valid_events(events: DataFrame, key: str) -> DataFrame:
    """Return the events whose key and event time are both non-null."""
    return events.filter(isnotnull(key) & isnotnull(EVENT_TIME))


def versions(events: DataFrame, key: str) -> DataFrame:
    """Deduplicate valid events by key and event time, keeping the last arrival."""
    return last_per_key(
        filter_valid_events(events, key), [key, EVENT_TIME], ARRIVAL_ORDER
    )


def build_timeline(events: DataFrame, key: str) -> tuple[OrderedGroups, DataFrame]:
    """Return per-key groups ordered by event time, and the deduplicated versions to scan."""
    groups = OrderedGroups.of(filter_valid_events(events, key), [key], [EVENT_TIME])
    return groups, versions(groups.gather(filter_valid_events(events, key)), key)


def compute_validity_periods(events: DataFrame, key: str) -> DataFrame:
    """Return every version with ``version_no``, ``valid_from``, ``valid_to`` and ``is_current``.

    ``valid_to`` is exclusive, and null for the latest version.
    """
    groups, versions_df = build_timeline(events, key)
    return groups.scan(
        versions_df, version_no=running_count(), valid_to=following(EVENT_TIME)
    ).withColumns(
        {
            "version_no": col("version_no").cast("int"),
            "valid_from": col(EVENT_TIME),
            "is_current": isnull("valid_to"),
        }
    )


def compute_change_periods(
    events: DataFrame, key: str, tracked_columns: Sequence[str]
) -> DataFrame:
    """Build SCD Type 2 periods from each key's first version and every tracked column change.

    Each period has a ``period_no``, ``effective_from``, an exclusive ``effective_to``,
    ``is_current``, the number of ``versions_covered`` and ``changed_fields``, which is null for
    the first period. A value that changes from A to B and back to A produces three periods.
    """
    groups, versions_df = build_timeline(events, key)
    numbered_versions = groups.scan(
        versions_df.select(key, EVENT_TIME, *tracked_columns),
        before=previous(struct(*tracked_columns)),
        version_no=running_count(),
        all_versions=group_sum(lit(1)),
    )
    periods = groups.scan(
        numbered_versions.filter(~struct(*tracked_columns).eqNullSafe(col("before"))),
        period_no=running_count(),
        next_period=following(struct(EVENT_TIME, "version_no")),
    )
    changed_fields = [
        when(~equal_null(name, col("before")[name]), name) for name in tracked_columns
    ]
    next_version_no = coalesce("next_period.version_no", col("all_versions") + 1)
    return periods.select(
        key,
        col("period_no").cast("int"),
        *tracked_columns,
        col(EVENT_TIME).alias("effective_from"),
        col("next_period")[EVENT_TIME].alias("effective_to"),
        isnull("next_period").alias("is_current"),
        when(isnotnull("before"), concat_ws(",", *changed_fields)).alias(
            "changed_fields"
        ),
        (next_version_no - col("version_no")).alias("versions_covered"),
    )


def detect_status_changes(messages: DataFrame) -> DataFrame:
    """Return each key's first message and every message that deletes or restores the key.

    Tombstones have no payload and are never loaded into a satellite. These rows track them instead,
    by hash key and in arrival order. ``superseded_at`` is the timestamp of the next status change.
    """
    status_df = messages.filter(isnotnull("msg_key")).select(
        "msg_key", "topic", *ARRIVAL_ORDER, isnull("msg_value").alias("is_deleted")
    )
    groups = OrderedGroups.of(status_df, ["msg_key", "topic"], ARRIVAL_ORDER)
    changes = groups.scan(status_df, was_deleted=previous("is_deleted")).filter(
        ~equal_null("was_deleted", "is_deleted")
    )
    return groups.scan(changes, superseded_at=following("kafka_timestamp")).select(
        "topic",
        md5("msg_key").alias("hash_key"),
        *POSITION,
        col("kafka_timestamp").alias("changed_at"),
        "superseded_at",
        "is_deleted",
    )
