"""Build dimensions and facts from vault tables. ``tables`` maps table names to DataFrames.

Hash keys are packed as binary for joins and converted back to hex strings in every result.
"""

import math
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from itertools import chain
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    lit,
    struct,
    unhex,
    when,
)

from tidevault.functions.hashing import pack_hashes, unpack_hashes
from tidevault.functions.money import total
from tidevault.operators.joins import left_join_children, lookup_join
from tidevault.operators.picks import last_per_key
from tidevault.operators.skew import HotKeys
from tidevault.plans.specs import Dimension, DimensionKey, Fact, Grain, Link, Satellite
from tidevault.vault.rows import LOAD_DATE, hash_key

type Tables = Mapping[str, DataFrame]
# One entry per join between a fact and a link, listing the dimension keys that the join adds.
type Joins = list[list[DimensionKey]]

# Joining a link repeatedly multiplies a key's rows, so each task needs a much smaller input slice.
_FAN_OUT_SLICE_ROWS = 50


def get_latest_state(tables: Tables, satellite: Satellite) -> DataFrame:
    """Return the latest satellite row for each hub key, omitting keys that have none."""
    return unpack_hashes(_get_packed_state(tables, satellite), satellite.hub.hash_key)


def build_dimension_rows(tables: Tables, dimension: Dimension) -> DataFrame:
    """Build one row per business key with its latest attributes."""
    hub = dimension.hub
    return get_latest_state(tables, dimension.satellite).select(
        hub.hash_key, hub.business_key, *dimension.attributes, LOAD_DATE
    )


def detect_dimension_changes(
    old_df: DataFrame, new_df: DataFrame, dimension: Dimension
) -> DataFrame:
    """Label each row of a rebuilt dimension with a ``change_type``: NEW, CHANGED or SAME."""
    join_key = dimension.hub.hash_key
    attributes = struct(*dimension.attributes)
    change_type = (
        when(isnull("earlier"), "NEW")
        .when(col("earlier") != attributes, "CHANGED")
        .otherwise("SAME")
    )
    return new_df.join(
        old_df.select(join_key, attributes.alias("earlier")), join_key, "left"
    ).select(*new_df.columns, change_type.alias("change_type"))


def fact_rows(tables: Tables, fact: Fact) -> DataFrame:
    """Return the latest measures and dimension keys for each business key, at the fact's grain.

    Rows that reference a missing dimension member are kept with a null dimension key.
    """
    hub = fact.hub
    df = _get_packed_state(tables, fact.satellite)
    if fact.grain is Grain.CURRENT:
        references = [key.reference for key in fact.keys]
        df = df.withColumns(
            {ref.hash_key: hash_key(df, ref.column) for ref in references}
        )
        df = _resolve_dimension_keys(df, tables, fact.keys)
    for link, joins in _group_joins_by_link(fact).items():
        df = _join_dimension_keys(df, tables, link, joins)
    dimension_keys = [key.reference.hash_key for key in fact.keys]
    df = unpack_hashes(df, hub.hash_key, *dimension_keys)
    return df.select(
        hub.hash_key, hub.business_key, *fact.measures, *dimension_keys, LOAD_DATE
    )


def build_grain_report(tables: Tables, fact: Fact) -> DataFrame:
    """Report in one row whether a fact is empty, duplicates business keys or lacks dimension keys.

    A key's fact row count is the product of its link row counts, so the joined rows need not be
    materialized. The report can therefore flag a fact that would be too large to build.
    """
    hub_key = fact.hub.hash_key
    hub_df = pack_hashes(tables[fact.hub.table].select(hub_key), hub_key)
    count_dfs = [
        _count_joined_rows(
            hub_df,
            _resolve_dimension_keys(
                _get_packed_link_rows(tables, link), tables, chain(*joins)
            ),
            joins,
        )
        for link, joins in _group_joins_by_link(fact).items()
    ] or [
        _count_joined_rows(
            hub_df, pack_hashes(fact_rows(tables, fact), hub_key), [list(fact.keys)]
        )
    ]

    def multiply_counts(left: DataFrame, right: DataFrame) -> DataFrame:
        products = [
            (left[name] * right[name]).alias(name) for name in ("rows", "resolved")
        ]
        return left.join(right, hub_key).select(hub_key, *products)

    return reduce(multiply_counts, count_dfs).agg(
        lit(fact.table).alias("table_name"),
        total("rows").alias("fact_rows"),
        count("*").alias("business_keys"),
        count_if(col("rows") > 1).alias("repeated_keys"),
        coalesce(F.max("rows"), lit(0)).alias("max_rows_per_key"),
        (total("rows") - total("resolved")).alias("unresolved_rows"),
        (total("rows") > 0).alias("has_rows"),
        (total("rows") == count("*")).alias("grain_ok"),
    )


def _get_packed_state(tables: Tables, satellite: Satellite) -> DataFrame:
    hub = satellite.hub
    hub_key = satellite.hub.hash_key
    latest_df = last_per_key(
        pack_hashes(tables[satellite.table], hub_key), [hub_key], [LOAD_DATE]
    )
    hub_df = tables[hub.table].select(hub.business_key)
    # Shuffle only the business key, which compresses much better, and recompute the hash from it.
    packed_key = unhex(hash_key(hub_df, hub.business_key))
    hub_df = hub_df.repartition(packed_key).select(
        packed_key.alias(hub_key), hub.business_key
    )
    return hub_df.hint("merge").join(latest_df, hub_key)


def _get_packed_link_rows(tables: Tables, link: Link) -> DataFrame:
    return pack_hashes(tables[link.table], link.hub.hash_key)


def _group_joins_by_link(fact: Fact) -> dict[Link, Joins]:
    keys_by_link = {
        link: [key for key in fact.keys if key.link == link] for link in fact.links
    }
    join_per_key = fact.grain is Grain.PER_DIMENSION
    return {
        link: [[key] for key in keys] if join_per_key else [keys]
        for link, keys in keys_by_link.items()
    }


def _join_dimension_keys(
    df: DataFrame, tables: Tables, link: Link, joins: Joins
) -> DataFrame:
    """Join the dimension keys from one link. Only rows with hot keys are reshuffled."""
    hub_key = link.hub.hash_key
    link_df = _get_packed_link_rows(tables, link)
    max_slice_rows = _FAN_OUT_SLICE_ROWS if len(joins) > 1 else None
    hot_keys = HotKeys.find(link_df, [hub_key], max_slice_rows=max_slice_rows)

    def apply_joins(
        parent_df: DataFrame, child_df: DataFrame, skewed_keys: HotKeys | None
    ) -> DataFrame:
        for keys in joins:
            keys_df = child_df.select(
                link.hash_key, hub_key, *[key.reference.hash_key for key in keys]
            )
            parent_df = left_join_children(
                parent_df,
                _resolve_dimension_keys(keys_df, tables, keys),
                hub_key,
                link.hash_key,
                skewed_keys,
            )
        return parent_df

    if not hot_keys:
        return apply_joins(df, link_df, None)
    non_skewed_df = apply_joins(
        df.filter(~hot_keys.is_hot), link_df.filter(~hot_keys.is_hot), None
    )
    return non_skewed_df.unionByName(
        apply_joins(
            df.filter(hot_keys.is_hot), link_df.filter(hot_keys.is_hot), hot_keys
        )
    )


def _count_joined_rows(
    hub_df: DataFrame, link_df: DataFrame, joins: Joins
) -> DataFrame:
    """Count, per hub key, the ``rows`` the joins would produce and how many are ``resolved``.

    A key with no link rows counts as one unresolved row.
    """

    def all_keys_resolved(keys: Sequence[DimensionKey]) -> Column:
        return reduce(
            and_, [isnotnull(key.reference.hash_key) for key in keys], lit(True)
        )

    counts_df = link_df.groupBy(*hub_df.columns).agg(
        math.prod(count("*") for _ in joins).alias("rows"),
        math.prod(count_if(all_keys_resolved(keys)) for keys in joins).alias(
            "resolved"
        ),
    )
    # Join rather than union with the link rows: a union allocates tasks by compressed size, and
    # the hub rows compress so well that a single task would aggregate them all.
    return hub_df.join(counts_df, hub_df.columns, "left").fillna(
        {"rows": 1, "resolved": 0}
    )


def _resolve_dimension_keys(
    df: DataFrame, tables: Tables, keys: Iterable[DimensionKey]
) -> DataFrame:
    """Pack each dimension key and set it to null if it has no match in its dimension."""
    for key in keys:
        join_key = key.reference.hash_key
        dimension_key = col(key.dimension.hub.hash_key)
        dimension_df = tables[key.dimension.table].select(
            dimension_key.alias(join_key), lit(True).alias("_held")
        )
        df = lookup_join(
            pack_hashes(df, join_key), pack_hashes(dimension_df, join_key), join_key
        )
        df = df.withColumn(join_key, when(col("_held"), col(join_key))).drop("_held")
    return df
