"""Declarative specs for the tables to build, keeping topic- and table-specific logic out of jobs.

Table and column names are derived from the entity name by convention and can be overridden.
"""

from collections.abc import Iterable
from dataclasses import dataclass, field, replace
from enum import Enum, StrEnum, auto
from typing import Self

from pyspark.sql.types import IntegerType, LongType, StructType, TimestampType

from tidevault.operators.frames import schema_of

EVENT_TIME = "event_timestamp"
POSITION_SCHEMA = schema_of(
    kafka_partition=IntegerType(),
    kafka_offset=LongType(),
    kafka_timestamp=TimestampType(),
)
POSITION = ("kafka_partition", "kafka_offset")
ARRIVAL_ORDER = ("kafka_timestamp", *POSITION)


class CheckType(StrEnum):
    NULL_RATE = "null_rate"
    ROW_COUNT_MIN = "row_count_min"
    ROW_COUNT_MAX = "row_count_max"
    REFERENTIAL_INTEGRITY = "referential_integrity"


class Severity(StrEnum):
    CRITICAL = "CRITICAL"
    WARNING = "WARNING"


@dataclass(frozen=True)
class Rule:
    """A data quality rule. Referential integrity checks target ``ref_table`` and ``ref_column``."""

    check_type: CheckType
    threshold: float
    column_name: str | None = None
    severity: Severity = Severity.WARNING
    ref_table: str | None = None
    ref_column: str | None = None


NOT_EMPTY = Rule(CheckType.ROW_COUNT_MIN, 1.0)


@dataclass(frozen=True)
class Hub:
    """A Data Vault hub, which stores an entity's distinct business keys."""

    name: str
    business_key: str
    table: str = ""
    hash_key: str = ""

    def __post_init__(self) -> None:
        _set_defaults(self, table=f"hub_{self.name}", hash_key=f"{self.name}_hash_key")


@dataclass(frozen=True)
class Satellite:
    """A Data Vault satellite: attribute history with one row per hub key and event time.

    Attributes:
        hashed: the attributes used for change detection, in hashing order. Defaults to all.
        event_time: the column that timestamps each version. If None, each key has one version.
        null_safe: use a hashdiff that also detects a value moving to an adjacent attribute.
    """

    hub: Hub
    attributes: tuple[str, ...]
    hashed: tuple[str, ...] = ()
    event_time: str | None = EVENT_TIME
    null_safe: bool = False
    table: str = ""

    def __post_init__(self) -> None:
        _set_defaults(self, table=f"sat_{self.hub.name}", hashed=self.attributes)
        _require_declared(self.table, self.hashed, self.attributes)


@dataclass(frozen=True)
class Reference:
    """A foreign key column that holds the business key of another hub.

    Attributes:
        max_orphan_rate: the maximum fraction of link rows with no matching hub row. Ordering is
            not guaranteed across topics, so some references always arrive before their target.
    """

    hub: Hub
    column: str = ""
    hash_key: str = ""
    max_orphan_rate: float = 0.05
    severity: Severity = Severity.WARNING

    def __post_init__(self) -> None:
        _set_defaults(self, column=self.hub.business_key, hash_key=self.hub.hash_key)


@dataclass(frozen=True)
class Link:
    """A Data Vault link: every observed combination of a hub's key and its references.

    Attributes:
        null_safe: use a hash key that avoids collisions caused by nulls or separators, instead of
            the conventional key stored in existing vaults.
    """

    hub: Hub
    references: tuple[Reference, ...]
    null_safe: bool = False
    table: str = ""
    hash_key: str = ""

    def __post_init__(self) -> None:
        name = "_".join(
            [self.hub.name, *(reference.hub.name for reference in self.references)]
        )
        _set_defaults(self, table=f"link_{name}", hash_key=f"{name}_link_hash_key")

    @property
    def columns(self) -> tuple[str, ...]:
        return (
            self.hub.business_key,
            *(reference.column for reference in self.references),
        )

    @property
    def collisions(self) -> str | None:
        """The quarantine table for key combinations whose hash keys may collide.

        With one reference, a collision requires a separator inside an id, which is rare enough
        to record every case.
        """
        tracks_collisions = len(self.references) == 1 and not self.null_safe
        return f"{self.table}_collisions" if tracks_collisions else None

    def reference_to(self, hub: Hub) -> Reference:
        matches = [reference for reference in self.references if reference.hub == hub]
        if len(matches) != 1:
            raise ValueError(f"{self.table} needs exactly one reference to {hub.table}")
        return matches[0]


type VaultTable = Hub | Satellite | Link


@dataclass(frozen=True)
class Entity:
    """The vault tables loaded from a single source."""

    hub: Hub
    satellites: tuple[Satellite, ...] = ()
    links: tuple[Link, ...] = ()

    def __post_init__(self) -> None:
        _require_same_hub(self.hub, self.satellites + self.links)

    @property
    def tables(self) -> tuple[VaultTable, ...]:
        return (self.hub, *self.satellites, *self.links)

    @property
    def references(self) -> tuple[Reference, ...]:
        return tuple(
            dict.fromkeys(ref for link in self.links for ref in link.references)
        )

    @property
    def source_columns(self) -> set[str]:
        columns = {
            self.hub.business_key,
            *(reference.column for reference in self.references),
        }
        for satellite in self.satellites:
            columns.update(satellite.attributes, filter(None, [satellite.event_time]))
        return columns


@dataclass(frozen=True)
class Topic:
    """A stream of JSON events for one entity.

    Attributes:
        name: the topic name, also used for its bronze and flatten tables.
        entity: the vault tables it feeds. If None, the topic is only ingested and flattened.
        broker_topic: the Kafka topic name, if different from ``name``.
        rules: data quality rules for its flatten table. If ``entity`` is set, the defaults
            require non-null keys and at least one row.
    """

    name: str
    schema: StructType = field(hash=False)
    entity: Entity | None = None
    broker_topic: str = ""
    rules: tuple[Rule, ...] = ()

    def __post_init__(self) -> None:
        _set_defaults(self, broker_topic=self.name)
        if self.entity:
            key_not_null_rule = Rule(
                CheckType.NULL_RATE, 0.0, self.key, Severity.CRITICAL
            )
            _set_defaults(self, rules=(key_not_null_rule, NOT_EMPTY))
            columns = [*self.schema.names, *ARRIVAL_ORDER]
            _require_declared(f"topic {self.name}", self.entity.source_columns, columns)

    @property
    def key(self) -> str | None:
        return self.entity.hub.business_key if self.entity else None

    @property
    def entity_name(self) -> str:
        return self.entity.hub.name if self.entity else self.name

    @property
    def event_table(self) -> str:
        """The table name used when exporting the topic's typed events."""
        return f"{self.entity_name}_events"

    @property
    def event_schema(self) -> StructType:
        """The typed event schema: payload fields plus Kafka partition, offset and timestamp."""
        return StructType(self.schema.fields + POSITION_SCHEMA.fields)


@dataclass(frozen=True)
class Dimension:
    """A dimension table with one row per hub key and attributes from its latest satellite row."""

    table: str
    satellite: Satellite
    attributes: tuple[str, ...]

    def __post_init__(self) -> None:
        _require_declared(self.table, self.attributes, self.satellite.attributes)

    @property
    def hub(self) -> Hub:
        return self.satellite.hub

    @property
    def sources(self) -> tuple[VaultTable, ...]:
        return (self.hub, self.satellite)


@dataclass(frozen=True)
class DimensionKey:
    """A fact's foreign key to a dimension, and the link used to resolve it."""

    link: Link
    dimension: Dimension
    reference: Reference | None = None

    def __post_init__(self) -> None:
        if self.reference is None:
            _set_defaults(self, reference=self.link.reference_to(self.dimension.hub))


class Grain(Enum):
    """The fact table grain: how many rows a key produces when its references change over time.

    Attributes:
        PER_DIMENSION: each dimension is joined independently, so two dimensions on a link with
            n rows fan out to n squared. Kept for compatibility with existing reports.
        PER_LINK: one row per link row, with the references that occurred together.
        PER_COMBINATION: like ``PER_LINK``, but combinations with colliding link keys, such as
            ``('a', 'b')`` and ``('a||b', null)``, get separate rows. Links with multiple
            references must be ``null_safe``.
        CURRENT: exactly one row, with the references from the latest satellite row. The satellite
            must store them as attributes, since a link doesn't track which is current.
    """

    PER_DIMENSION = auto()
    PER_LINK = auto()
    PER_COMBINATION = auto()
    CURRENT = auto()


@dataclass(frozen=True)
class Fact:
    """A fact table with measures from the latest satellite row and foreign keys to dimensions."""

    table: str
    satellite: Satellite
    measures: tuple[str, ...]
    keys: tuple[DimensionKey, ...] = ()
    grain: Grain = Grain.PER_LINK

    def __post_init__(self) -> None:
        _require_declared(self.table, self.measures, self.satellite.attributes)
        _require_same_hub(self.hub, [key.link for key in self.keys])
        if self.grain is Grain.CURRENT:
            reference_cols = [key.reference.column for key in self.keys]
            _require_declared(self.table, reference_cols, self.satellite.attributes)
        unsafe_links = [
            link.table for link in self.links if not (link.null_safe or link.collisions)
        ]
        if self.grain is Grain.PER_COMBINATION and unsafe_links:
            raise ValueError(
                f"{self.table} needs {', '.join(unsafe_links)} to be null_safe"
            )

    @property
    def hub(self) -> Hub:
        return self.satellite.hub

    @property
    def links(self) -> tuple[Link, ...]:
        if self.grain is Grain.CURRENT:
            return ()
        return tuple(dict.fromkeys(key.link for key in self.keys))

    @property
    def dimensions(self) -> tuple[Dimension, ...]:
        return tuple(dict.fromkeys(key.dimension for key in self.keys))

    @property
    def sources(self) -> tuple[VaultTable, ...]:
        return (self.hub, self.satellite, *self.links)


@dataclass(frozen=True)
class Model:
    """The full data model built by the jobs. ``gold_rules`` apply to every dimension and fact."""

    topics: tuple[Topic, ...] = ()
    dimensions: tuple[Dimension, ...] = ()
    facts: tuple[Fact, ...] = ()
    gold_rules: tuple[Rule, ...] = (NOT_EMPTY,)

    def __post_init__(self) -> None:
        dim_tables = [dimension.table for dimension in self.dimensions]
        for fact in self.facts:
            _require_declared(
                fact.table,
                [dimension.table for dimension in fact.dimensions],
                dim_tables,
            )
        gold_tables = dim_tables + [fact.table for fact in self.facts]
        for names in ([topic.name for topic in self.topics], gold_tables):
            if len(set(names)) < len(names):
                raise ValueError(f"a name is declared twice among {', '.join(names)}")

    @property
    def vault_topics(self) -> tuple[Topic, ...]:
        return tuple(topic for topic in self.topics if topic.entity)

    @property
    def gold_sources(self) -> tuple[VaultTable, ...]:
        """The vault tables that the dimensions and facts are built from."""
        specs = self.facts + self.dimensions
        return tuple(dict.fromkeys(source for spec in specs for source in spec.sources))

    def extended(
        self,
        *,
        topics: Iterable[Topic] = (),
        dimensions: Iterable[Dimension] = (),
        facts: Iterable[Fact] = (),
    ) -> Self:
        return replace(
            self,
            topics=(*self.topics, *topics),
            dimensions=(*self.dimensions, *dimensions),
            facts=(*self.facts, *facts),
        )


def _set_defaults(spec: object, **defaults: object) -> None:
    """Set defaults for the empty fields of a frozen spec."""
    for name, value in defaults.items():
        if not getattr(spec, name):
            object.__setattr__(spec, name, value)


def _require_same_hub(hub: Hub, specs: Iterable[Satellite | Link]) -> None:
    mismatched_tables = [spec.table for spec in specs if spec.hub != hub]
    if mismatched_tables:
        raise ValueError(f"{', '.join(mismatched_tables)} must belong to {hub.table}")


def _require_declared(
    spec_name: str, required: Iterable[str], available: Iterable[str]
) -> None:
    missing = sorted(set(required) - set(available))
    if missing:
        raise ValueError(
            f"{spec_name} uses {', '.join(missing)}, which is not declared"
        )
