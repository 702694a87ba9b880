"""Rebuild gold tables from the persisted vault tables."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tidevault.gold.star import build_dimension_rows, fact_rows
from tidevault.operators.joins import broadcast_if_small
from tidevault.plans.specs import Dimension, Fact, Grain, Link
from tidevault.sources.lakehouse import Lakehouse, Layer
from tidevault.sources.tables import Table
from tidevault.vault.loading import SHARED_LINK_KEY


def get_source_tables(lakehouse: Lakehouse, spec: Dimension | Fact) -> dict[str, Table]:
    """Return a gold table's sources: its vault tables and, for a fact, its dimensions."""
    tables = {
        source.table: lakehouse.table(Layer.VAULT, source.table)
        for source in spec.sources
    }
    if isinstance(spec, Fact):
        tables |= {
            dim.table: lakehouse.table(Layer.GOLD, dim.table) for dim in spec.dimensions
        }
    return tables


def rebuild_table(lakehouse: Lakehouse, spec: Dimension | Fact) -> int:
    """Fully refresh one gold table and return its row count."""
    tables = get_source_tables(lakehouse, spec)
    source_dfs = {source.table: tables[source.table].read() for source in spec.sources}
    if isinstance(spec, Fact):
        source_dfs |= {
            dim.table: _read_dimension_keys(tables[dim.table], dim)
            for dim in spec.dimensions
        }
        if spec.grain is Grain.PER_COMBINATION:
            source_dfs |= {
                link.table: _read_link_with_collisions(lakehouse, link)
                for link in spec.links
            }
    df = (
        fact_rows(source_dfs, spec)
        if isinstance(spec, Fact)
        else build_dimension_rows(source_dfs, spec)
    )
    return lakehouse.table(Layer.GOLD, spec.table).replace(df)


def _read_link_with_collisions(lakehouse: Lakehouse, link: Link) -> DataFrame:
    """Read a link table, including key combinations quarantined due to hash key collisions."""
    link_df = lakehouse.read(Layer.VAULT, link.table)
    if not (
        link.collisions and lakehouse.table(Layer.QUARANTINE, link.collisions).exists()
    ):
        return link_df
    collisions_df = lakehouse.read(Layer.QUARANTINE, link.collisions)
    keys_df = collisions_df.select(
        col(SHARED_LINK_KEY).alias(link.hash_key), link.hub.hash_key
    )
    return link_df.join(keys_df, keys_df.columns, "left_anti").unionByName(
        collisions_df.drop(SHARED_LINK_KEY)
    )


def _read_dimension_keys(table: Table, dimension: Dimension) -> DataFrame:
    """Read a dimension's hash key, the only column that a fact needs.

    Small key sets are broadcast to avoid shuffling the link tables.
    """
    keys_df = table.read().select(dimension.hub.hash_key)
    return broadcast_if_small(keys_df, keys_df.count())
