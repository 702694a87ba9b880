"""Validate stored layers against a rules table instead of the rules declared in the specs.

Rules refer to a topic's typed events as ``ENTITY_events`` and use the event column names. The vault
job evaluates referential integrity rules and the flatten job evaluates the rest. Each rule produces
one check result.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, col, lit, struct, when

from tidevault.audit.run import JobRun
from tidevault.plans.specs import CheckType, Topic
from tidevault.quality.rules import evaluate
from tidevault.sources.lakehouse import Layer


def check_flatten_tables(
    run: JobRun, rules: DataFrame, topics: Sequence[Topic]
) -> None:
    """Evaluate the non-referential rules against the topics' flatten tables."""
    tables = {
        topic.name: run.lakehouse.read(Layer.FLATTEN, topic.name).select(
            topic.event_schema.names
        )
        for topic in topics
    }
    physical_name = _map_names(
        {(topic.event_table,): topic.name for topic in topics}, "table_name"
    )
    _evaluate_and_record_rules(
        run,
        Layer.FLATTEN,
        rules.filter(~_is_referential()),
        {"table_name": physical_name},
        tables,
    )


def check_vault_references(
    run: JobRun, rules: DataFrame, topics: Sequence[Topic]
) -> None:
    """Evaluate each referential integrity rule against the referencing link and the target hub.

    Rules that don't map a link reference to a business key are skipped.
    """
    link_tables = {}
    link_keys = {}
    hub_tables = {}
    hub_keys = {}
    for topic in topics:
        hub = topic.entity.hub
        target = (topic.event_table, topic.key)
        hub_tables[target], hub_keys[target] = hub.table, hub.hash_key
        for link in reversed(topic.entity.links):
            for reference in link.references:
                source = topic.event_table, reference.column
                link_tables[source], link_keys[source] = link.table, reference.hash_key
    physical_names = {
        "table_name": _map_names(link_tables, "table_name", "column_name"),
        "column_name": _map_names(link_keys, "table_name", "column_name"),
        "ref_table": _map_names(hub_tables, "ref_table", "ref_column"),
        "ref_column": _map_names(hub_keys, "ref_table", "ref_column"),
    }
    table_names = {*link_tables.values(), *hub_tables.values()}
    tables = {
        name: run.lakehouse.read(Layer.VAULT, name) for name in sorted(table_names)
    }
    _evaluate_and_record_rules(
        run, Layer.VAULT, rules.filter(_is_referential()), physical_names, tables
    )


def _evaluate_and_record_rules(
    run: JobRun,
    layer: Layer,
    rules: DataFrame,
    physical_names: dict[str, Column],
    tables: Mapping[str, DataFrame],
) -> None:
    """Evaluate rules using physical names. Unresolved names are recorded as written in the rule."""
    resolved_df = rules.withColumns(
        {"_given": struct(*physical_names), **physical_names}
    )
    display_names = {
        name: coalesce(name, col("_given")[name]) for name in physical_names
    }
    results_df = evaluate(resolved_df, tables, run.measure_for(layer))
    run.conclude(layer, results_df.withColumns(display_names).drop("_given"))


def _is_referential() -> Column:
    return col("check_type").eqNullSafe(CheckType.REFERENTIAL_INTEGRITY)


def _map_names(mapping: Mapping[tuple[str, ...], str], *columns: str) -> Column:
    cases = [
        when(array(*columns) == lit(list(key)), name) for key, name in mapping.items()
    ]
    return coalesce(*cases, lit(None).cast("string"))
