"""Table names, storage paths and streaming checkpoint locations for a catalog and environment."""

import re
import uuid
from dataclasses import dataclass
from enum import StrEnum
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit
from pyspark.sql.types import StringType

from tidevault.operators.frames import create_empty_df, schema_of, union_all
from tidevault.session import create_scratch_path
from tidevault.sources.files import Folder
from tidevault.sources.logs import ChangeLog, RecordLog
from tidevault.sources.stream_tables import StreamTable
from tidevault.sources.tables import Table
from tidevault.sources.views import View


class Layer(StrEnum):
    BRONZE = "bronze"
    FLATTEN = "flatten"
    VAULT = "rdv"
    GOLD = "gold"
    LIVE = "live"
    PUBLISHED = "published"
    QUARANTINE = "quarantine"
    AUDIT = "audit"
    TALLY = "tally"


_STREAMED_LAYERS = (Layer.BRONZE, Layer.FLATTEN)


@dataclass(frozen=True)
class Lakehouse:
    """Tables are named ``catalog.layer.table`` and stored under ``base_location/env/catalog``.

    Checkpoints use the same root, which isolates streaming progress per environment and catalog.

    Attributes:
        in_catalog: whether each table is registered as a view in Spark's catalog; see ``sql_name``.
    """

    spark: SparkSession
    catalog: str
    env: str
    base_location: str
    in_catalog: bool = True

    def __post_init__(self) -> None:
        _validate_name("catalog", self.catalog)
        _validate_name("environment", self.env)
        if not self.base_location:
            raise ValueError("a base location is required")

    @classmethod
    def scratch(cls, spark: SparkSession) -> Self:
        """Create an empty lakehouse in the session's shared directory for ad hoc runs."""
        env = f"adhoc_{uuid.uuid4().hex[:12]}"
        location = create_scratch_path(spark, "lakehouse")
        return cls(spark, "main", env, location, in_catalog=False)

    @property
    def root(self) -> str:
        return f"{self.base_location.rstrip('/')}/{self.env}/{self.catalog}"

    def table_name(self, layer: Layer, name: str) -> str:
        _validate_name("table", name)
        return f"{self.catalog}.{layer}.{name}"

    def sql_name(self, layer: Layer, name: str) -> str:
        """Return the table's Spark SQL identifier: ``CATALOG_ENV_LAYER.TABLE``."""
        return str(self._view(layer, name))

    def table(self, layer: Layer, name: str) -> Table:
        if layer in _STREAMED_LAYERS:
            return self.stream_table(layer, name)
        table_cls = {Layer.LIVE: ChangeLog, Layer.AUDIT: RecordLog}.get(layer, Table)
        return table_cls(*self._place(layer, name))

    def stream_table(self, layer: Layer, name: str) -> StreamTable:
        return StreamTable(*self._place(layer, name), self.checkpoint(layer, name))

    def change_log(self, name: str) -> ChangeLog:
        return ChangeLog(*self._place(Layer.LIVE, name))

    def audit_log(self, name: str) -> RecordLog:
        return RecordLog(*self._place(Layer.AUDIT, name))

    def read(self, layer: Layer, name: str) -> DataFrame:
        return self.table(layer, name).read()

    def tables(self, layer: Layer) -> dict[str, Table]:
        """Return the layer's existing tables, keyed by unqualified name."""
        root = Folder(self.spark, self.root)
        names = root.names_in(layer) if root.exists(layer) else []
        tables = {name: self.table(layer, name) for name in names}
        return {name: table for name, table in tables.items() if table.exists()}

    def row_counts(self, layer: Layer) -> DataFrame:
        """Return ``rows_total`` for each ``table_name`` in a layer, omitting empty tables."""
        dfs = [
            table.read().select(lit(name).alias("table_name"))
            for name, table in self.tables(layer).items()
        ]
        names_df = union_all(
            [create_empty_df(self.spark, schema_of(table_name=StringType())), *dfs]
        )
        return names_df.groupBy("table_name").agg(count("*").alias("rows_total"))

    def checkpoint(self, layer: Layer, name: str) -> str:
        return f"{self.root}/checkpoints/{layer}/{name}"

    def model_location(self, name: str, version: str) -> str:
        return f"{self.root}/models/{name}/{version}"

    def _place(
        self, layer: Layer, name: str
    ) -> tuple[SparkSession, str, str, View | None]:
        view = self._view(layer, name) if self.in_catalog else None
        return (
            self.spark,
            self.table_name(layer, name),
            f"{self.root}/{layer}/{name}",
            view,
        )

    def _view(self, layer: Layer, name: str) -> View:
        names = (
            re.sub(r"\W", "_", part)
            for part in (f"{self.catalog}_{self.env}_{layer}", name)
        )
        return View(self.spark, *names, f"{self.root}/databases/{layer}")


def _validate_name(kind: str, name: str) -> None:
    if not name or not re.fullmatch(r"[A-Za-z0-9][\w.-]*", name):
        raise ValueError(f"{name!r} is not a valid {kind} name")
