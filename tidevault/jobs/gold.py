"""Rebuild the star schema from the vault."""

from tidevault.audit.run import JobRun, Step
from tidevault.concurrency import run_in_parallel
from tidevault.gold.building import rebuild_table, get_source_tables
from tidevault.plans.specs import Dimension, Fact, Model
from tidevault.quality.rules import TableRule
from tidevault.sources.lakehouse import Layer

NAME = "rdv_to_gold"


def build_gold(run: JobRun, model: Model) -> list[Step]:
    """Rebuild the dimensions, then the facts that reference them, and run data quality checks."""
    lakehouse = run.lakehouse

    def rebuild(spec: Dimension | Fact) -> Step:
        target = lakehouse.table_name(Layer.GOLD, spec.table)
        sources = ",".join(
            table.name for table in get_source_tables(lakehouse, spec).values()
        )
        with run.step(Layer.GOLD, target, sources, entity=spec.table) as step:
            step.records_inserted = rebuild_table(lakehouse, spec)
        return step

    steps = run_in_parallel(lakehouse.spark, rebuild, model.dimensions)
    steps += run_in_parallel(lakehouse.spark, rebuild, model.facts)
    rules = [
        TableRule(step.entity, rule) for step in steps for rule in model.gold_rules
    ]
    run.check(Layer.GOLD, rules)
    return steps
