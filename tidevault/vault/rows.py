"""Build hub, satellite and link rows from a feed, dropping rows with a null business key.

Keys are not normalized: they are untrimmed and case-sensitive, and an empty string is a valid key.
Rows are deduplicated on their merge key, so deduplication and the merge share one shuffle. All
other hashes are computed after that shuffle. An ``initial`` load into an empty table needs no
merge, so it shuffles no hash columns.
"""

import math
from collections.abc import Sequence
from dataclasses import replace
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    isnotnull,
    isnull,
    lit,
    md5,
    month,
    struct,
    to_json,
    when,
    year,
)
from pyspark.sql.types import TimestampType

from tidevault.functions.hashing import (
    to_canonical_string,
    hash_delimited,
    concat_delimited,
    to_canonical_strings,
    hash_length_prefixed,
)
from tidevault.functions.times import utc_day
from tidevault.operators.picks import first_per_key, last_per_key
from tidevault.operators.skew import HotKeys
from tidevault.plans.specs import Hub, Link, Satellite, VaultTable
from tidevault.vault.feeds import ARRIVAL, Feed

LOAD_DATE = "load_date"
HASH_DIFF = "hash_diff"
RECORD_SOURCE = "record_source"
# The load date in a satellite's merge key, wrapped in a struct for null-safe equality.
VERSION = "_version"
# Satellite columns that are only needed for merges.
METADATA_COLUMNS = (VERSION, ARRIVAL)
# Initial satellite loads sort twice, to deduplicate and to write. This size avoids a spill.
VERSIONS_PER_TASK = 500_000


def hash_key(df: DataFrame, column: str) -> Column:
    """Return the MD5 hash key of a business key column, or null if the key is null."""
    return md5(to_canonical_string(df.schema[column]))


def vault_rows(
    feed: Feed,
    spec: VaultTable,
    load_time: datetime,
    *,
    initial: bool = False,
    may_collide: bool = True,
    row_count: int | None = None,
) -> DataFrame:
    """Build the rows of a hub, link or satellite from the feed."""
    match spec:
        case Hub():
            return hub_rows(feed, spec, load_time)
        case Link():
            return link_rows(
                feed, spec, load_time, initial=initial, may_collide=may_collide
            )
        case Satellite():
            return satellite_rows(feed, spec, initial=initial, row_count=row_count)


def build_merge_key(feed: Feed, spec: VaultTable) -> dict[str, Column]:
    """Map each merge key column of a vault table to its expression over the feed's columns."""
    match spec:
        case Hub():
            # Merge on the business key so the hash key is only computed for new rows.
            return {spec.business_key: col(spec.business_key)}
        case Link():
            return {spec.hash_key: _composite_hash(feed, spec.columns, spec.null_safe)}
        case Satellite():
            hub_hash_key = hash_key(feed.rows, spec.hub.business_key)
            return {spec.hub.hash_key: hub_hash_key, VERSION: struct(_event_time(spec))}


def compute_hash_diff(feed: Feed, satellite: Satellite) -> Column:
    """Compute a satellite's ``HASH_DIFF`` from the feed's columns."""
    return _composite_hash(feed, satellite.hashed, satellite.null_safe)


def hub_rows(feed: Feed, hub: Hub, load_time: datetime) -> DataFrame:
    """Build one hub row per distinct business key."""
    keys_df = _drop_null_business_keys(feed, hub).select(hub.business_key).distinct()
    return keys_df.select(
        hash_key(keys_df, hub.business_key).alias(hub.hash_key),
        hub.business_key,
        lit(load_time).alias(LOAD_DATE),
        lit(feed.record_source).alias(RECORD_SOURCE),
    )


def satellite_rows(
    feed: Feed,
    satellite: Satellite,
    *,
    initial: bool = False,
    row_count: int | None = None,
) -> DataFrame:
    """Build one satellite row per business key and event time, keeping the latest arrival.

    Null event times are treated as equal. ``load_date`` is the event time, so a late event is
    ordered correctly in history and never overwrites a newer version. The arrival column is
    retained for comparison with later corrections.

    ``initial`` rows are range-partitioned by event time, ready to be written by month. The
    partition count scales with the feed's ``row_count``, which is computed if not provided.
    """
    hub = satellite.hub
    merge_key = build_merge_key(feed, satellite)
    valid_df = _drop_null_business_keys(feed, hub)
    order_by = feed.ranking(satellite.attributes)
    if initial:
        row_count = feed.rows.count() if row_count is None else row_count
        versions_df = _deduplicate_versions(valid_df, satellite, order_by, row_count)
        versions_df = versions_df.withColumn(VERSION, merge_key[VERSION])
    else:
        versions_df = last_per_key(
            valid_df.withColumns(merge_key), list(merge_key), order_by
        )
    return versions_df.select(
        hub.hash_key,
        *satellite.attributes,
        _event_time(satellite),
        compute_hash_diff(feed, satellite).alias(HASH_DIFF),
        lit(feed.record_source).alias(RECORD_SOURCE),
        VERSION,
        feed.arrival,
    )


def link_rows(
    feed: Feed,
    link: Link,
    load_time: datetime,
    *extra_columns: str,
    initial: bool = False,
    may_collide: bool = True,
) -> DataFrame:
    """Build one row per link hash key, keeping the earliest arrival when keys collide.

    If collisions are impossible and there are no ``extra_columns``, an ``initial`` load uses the
    distinct IDs and avoids sorting or shuffling the arrival column. Collisions are impossible
    with a null-safe key, or with a single reference if no ID contains the ``|`` delimiter, which
    the caller asserts by passing ``may_collide=False``.
    """
    valid_df = _drop_null_business_keys(feed, link.hub)
    merge_key = build_merge_key(feed, link)
    order_by = feed.ranking(link.columns)
    is_collision_free = link.null_safe or (
        len(link.references) == 1 and not may_collide
    )
    if initial and is_collision_free and not extra_columns:
        key_strings = dict(
            zip(
                link.columns,
                to_canonical_strings(valid_df.schema, link.columns),
                strict=True,
            )
        )
        keys_df = valid_df.select(
            *[expr.alias(name) for name, expr in key_strings.items()]
        ).distinct()
        deduplicated_df = keys_df.withColumns(
            build_merge_key(replace(feed, rows=keys_df), link)
        )
    elif initial:
        key_strings = to_canonical_strings(valid_df.schema, link.columns)
        unhashed_keys = (
            key_strings if link.null_safe else [concat_delimited(key_strings)]
        )
        deduplicated_df = first_per_key(valid_df, unhashed_keys, order_by).withColumns(
            merge_key
        )
    else:
        deduplicated_df = first_per_key(
            valid_df.withColumns(merge_key), list(merge_key), order_by
        )
    return deduplicated_df.select(
        link.hash_key,
        hash_key(deduplicated_df, link.hub.business_key).alias(link.hub.hash_key),
        *[
            hash_key(deduplicated_df, ref.column).alias(ref.hash_key)
            for ref in link.references
        ],
        lit(load_time).alias(LOAD_DATE),
        lit(feed.record_source).alias(RECORD_SOURCE),
        *extra_columns,
    )


def build_combination_rows(
    feed: Feed, link: Link, load_time: datetime, *extra_columns: str
) -> DataFrame:
    """Build one link row per business key combination, using a collision-free hash key."""
    return link_rows(feed, replace(link, null_safe=True), load_time, *extra_columns)


def version_month(df: DataFrame) -> Column:
    """Return a satellite row's partition value: the UTC month of its event time, or "undated"."""
    event_time = col(VERSION)[LOAD_DATE]
    is_timestamp = isinstance(df.schema[LOAD_DATE].dataType, TimestampType)
    event_date = (
        utc_day(event_time)
        if is_timestamp
        else event_time.cast("string").try_cast("date")
    )
    return coalesce(
        (year(event_date) * 100 + month(event_date)).cast("string"), lit("undated")
    )


def build_rejected_record(feed: Feed) -> Column:
    """Return a rejected-record struct if the row's business key is null, otherwise null.

    The source fields are serialized to JSON so that all entities share the same schema.
    """
    fields = [name for name in feed.rows.columns if name in feed.entity.source_columns]
    json_options = {
        "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
        "timeZone": "UTC",
    }
    payload = to_json(struct(fields), json_options).alias("payload")
    rejected_record = struct(
        feed.arrival, lit(feed.record_source).alias(RECORD_SOURCE), payload
    )
    return when(isnull(feed.entity.hub.business_key), rejected_record)


def _deduplicate_versions(
    df: DataFrame, satellite: Satellite, order_by: Sequence[str], row_count: int
) -> DataFrame:
    """Return the latest row per event time and hash key.

    Hot keys are deduplicated before the range shuffle to limit skew.
    """
    hub = satellite.hub
    hub_hash_key = hash_key(df, hub.business_key)
    time_columns = [satellite.event_time] if satellite.event_time else []
    if hot_keys := HotKeys.find(df, [*time_columns, hub.business_key]):
        deduplicated_hot_df = last_per_key(
            df.filter(hot_keys.is_hot), [*time_columns, hub_hash_key], order_by
        )
        df = df.filter(~hot_keys.is_hot).unionByName(deduplicated_hot_df)
    required_partitions = math.ceil(row_count / VERSIONS_PER_TASK)
    # An explicit partition count disables AQE coalescing, so set one only if the default is too low.
    default_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    partition_args = (
        [required_partitions] if required_partitions > default_partitions else []
    )
    partitioned_df = df.repartitionByRange(
        *partition_args, *time_columns, hub_hash_key
    ).withColumn(hub.hash_key, hub_hash_key)
    return last_per_key(partitioned_df, [*time_columns, hub.hash_key], order_by)


def _event_time(satellite: Satellite) -> Column:
    time_column = satellite.event_time
    return (col(time_column) if time_column else lit(None).cast("timestamp")).alias(
        LOAD_DATE
    )


def _composite_hash(feed: Feed, columns: Sequence[str], null_safe: bool) -> Column:
    canonical_strings = to_canonical_strings(feed.rows.schema, columns)
    return (
        hash_length_prefixed(canonical_strings)
        if null_safe
        else hash_delimited(canonical_strings)
    )


def _drop_null_business_keys(feed: Feed, hub: Hub) -> DataFrame:
    return feed.rows.filter(isnotnull(hub.business_key))
