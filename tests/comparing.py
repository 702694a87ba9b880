"""Compare Spark results with each other and with DuckDB, ignoring row order."""

import contextlib
import io
import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from tidevault.definitions import load_sql_definition
from tidevault.query import Query


def run_sql(folder: str | Path, statement: str) -> pa.Table:
    """Run SQL in an in-process DuckDB, registering each Parquet table in ``folder`` as a view."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(folder).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).create_view(path.stem)
        return connection.sql(statement).to_arrow_table()


def collect_sorted_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows as a sorted list of tuples. Timestamps keep their time zone."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    columns = [column.to_pylist() for column in table.columns]
    return sorted(zip(*columns, strict=True), key=_sort_key)


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table | list
) -> None:
    """Assert that the rows are equal as multisets, comparing floats with a relative tolerance."""
    actual_rows = collect_sorted_rows(actual)
    expected_rows = (
        sorted(expected, key=_sort_key)
        if isinstance(expected, list)
        else collect_sorted_rows(expected)
    )
    mismatches = [
        pair
        for pair in zip(actual_rows, expected_rows, strict=False)
        if not all(map(_values_match, *pair))
    ]
    assert (
        not mismatches
    ), f"{len(mismatches)} rows differ; found and expected: {mismatches[0]}"
    assert len(actual_rows) == len(expected_rows)


def assert_matches_sql(
    query: Query, result: DataFrame | pa.Table, folder: str | Path
) -> None:
    """Assert that ``result`` matches the query's SQL run on ``folder``, on the SQL's columns only."""
    expected = run_sql(folder, load_sql_definition(query))
    assert_same_rows(result.select(expected.column_names), expected)


def get_query_plan(df: DataFrame) -> str:
    with contextlib.redirect_stdout(io.StringIO()) as stdout:
        df.explain("formatted")
    return stdout.getvalue()


def _values_match(one: object, other: object) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-9) or (
            math.isnan(one) and math.isnan(other)
        )
    return type(one) is type(other) and one == other


def _sort_key(row: tuple) -> list:
    return [
        (0, 0) if value is None else (2, 0) if value != value else (1, value)
        for value in row
    ]
