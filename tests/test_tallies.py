"""Compare incremental data quality checks with full-table scans."""

from functools import partial
from pathlib import Path
from urllib.parse import unquote, urlparse

import pytest

from tests.building import make_df
from tests.comparing import assert_same_rows, collect_sorted_rows
from tidevault.jobs.maintenance import compact
from tidevault.plans.specs import CheckType, Rule
from tidevault.quality.rules import TableRule, evaluate_declared_rules
from tidevault.quality.tallies import measure_growth
from tidevault.sources.lakehouse import Lakehouse, Layer

REFERENCE = Rule(
    CheckType.REFERENTIAL_INTEGRITY, 0.3, "key", ref_table="hub", ref_column="key"
)
RULES = (
    REFERENCE,
    Rule(CheckType.NULL_RATE, 0.2, "key"),
    Rule(CheckType.ROW_COUNT_MIN, 5),
)


@pytest.fixture
def lakehouse(spark, tmp_path):
    return Lakehouse(
        spark, "acme", "test", str(tmp_path / "lake house"), in_catalog=False
    )


@pytest.fixture
def add(spark, lakehouse):
    def append_keys(**keys_by_table):
        for name, keys in keys_by_table.items():
            lakehouse.table(Layer.VAULT, name).append(
                make_df(spark, "key string", list(zip(keys)))
            )

    return append_keys


@pytest.fixture
def check(spark, lakehouse):
    def run_checks(rules, *, full_scan=False):
        tables = {
            name: table.read() for name, table in lakehouse.tables(Layer.VAULT).items()
        }
        measure = None if full_scan else partial(measure_growth, lakehouse, Layer.VAULT)
        table_rules = [TableRule("link", rule) for rule in rules]
        return evaluate_declared_rules(spark, table_rules, tables, measure)

    return run_checks


def test_incremental_counts_match_full_scan_as_tables_change(lakehouse, add, check):
    changes = [
        partial(add, link=[], hub=[]),
        partial(add, link=["a", "a", "late", "never", None], hub=["a", "a", None]),
        partial(add, link=["late", "b", "", None], hub=["b"]),
        partial(add, hub=["late"]),
        partial(compact, lakehouse.table(Layer.VAULT, "link"), min_folders=2),
    ]
    for apply_change in changes:
        apply_change()
        assert_same_rows(check(RULES), check(RULES, full_scan=True))
    other_rules = *RULES[1:], Rule(CheckType.NULL_RATE, 0, "unknown")
    for _ in range(2):
        assert_same_rows(check(other_rules), check(other_rules, full_scan=True))


def test_incremental_check_does_not_reread_processed_files(lakehouse, add, check):
    add(link=["a", "late", "never"], hub=["a"])
    check([REFERENCE])
    for uri in lakehouse.read(Layer.VAULT, "link").inputFiles():
        # Corrupt the processed files so that any read of them fails.
        Path(unquote(urlparse(uri).path)).write_bytes(b"not Parquet")
    add(link=["a", None], hub=["late"])
    counts_df = check([REFERENCE]).select("row_count", "null_count", "violations")
    assert collect_sorted_rows(counts_df) == [(5, 1, 2)]
