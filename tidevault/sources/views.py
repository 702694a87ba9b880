"""Persistent views in Spark's catalog that expose tables to plain SQL without this library."""

import hashlib
import threading
from collections.abc import Sequence
from contextlib import AbstractContextManager
from dataclasses import dataclass

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from tidevault.functions.text import quoted

# Hash of the query this process last set on each view. Setting it again would list all table files.
_VIEW_VERSIONS: dict[str, int] = {}
_VIEW_LOCKS: dict[str, AbstractContextManager] = {}


@dataclass(frozen=True)
class View:
    """A catalog view. Its database is created at ``home`` if it does not exist."""

    spark: SparkSession
    database: str
    name: str
    home: str

    def __str__(self) -> str:
        return f"{quoted(self.database)}.{quoted(self.name)}"

    def turn(self) -> AbstractContextManager:
        """Return the view's in-process write lock. Spark does not replace views atomically."""
        return _VIEW_LOCKS.setdefault(str(self), threading.Lock())

    def point_at(self, query: str) -> None:
        if not self.spark.catalog.tableExists(str(self)):
            self._create_database()
            self.spark.sql(f"CREATE OR REPLACE VIEW {self} AS {query}")
        elif _VIEW_VERSIONS.get(str(self)) != hash(query):
            self.spark.sql(f"ALTER VIEW {self} AS {query}")
        _VIEW_VERSIONS[str(self)] = hash(query)

    def typed_files(self, uri: str, schema: StructType) -> str:
        """Register an external table over files that may lack columns, and return a query on it."""
        digest = hashlib.sha256(f"{uri} {schema.json()}".encode()).hexdigest()[:12]
        table = f"{quoted(self.database)}.{quoted(f'{self.name}__files_{digest}')}"
        if self.spark.catalog.tableExists(table):
            self.spark.catalog.refreshTable(table)
        else:
            self._create_database()
            self.spark.catalog.createTable(table, uri, "parquet", schema)
        return f"SELECT {format_column_list(schema.names)} FROM {table}"

    def _create_database(self) -> None:
        location = self.home.replace("\\", r"\\").replace("'", r"\'")
        database = quoted(self.database)
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{location}'"
        )


def build_folders_query(root: str, folders: Sequence[str], schema: StructType) -> str:
    """Build a SQL query over Parquet folders under ``root``. All files must match ``schema``."""
    if not folders:
        null_casts = (
            f"CAST(NULL AS {column.dataType.simpleString()})" for column in schema
        )
        values_clause = f"VALUES ({', '.join(null_casts)}) AS nothing({format_column_list(schema.names)})"
        return f"SELECT * FROM {values_clause} WHERE false"
    path_glob = f"{root}/{{{','.join(folders)}}}"
    return f"SELECT {format_column_list(schema.names)} FROM parquet.{quoted(path_glob)}"


def format_column_list(names: Sequence[str]) -> str:
    return ", ".join(map(quoted, names))
