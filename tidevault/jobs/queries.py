"""Run the layer jobs end to end on a directory of exported tables.

Each function creates a lakehouse under the session's shared directory and returns the job output.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit
from pyspark.sql.types import DoubleType, LongType, StringType, TimestampType

from tidevault.audit.run import STEP_COUNTS, JobRun
from tidevault.gold.star import detect_dimension_changes
from tidevault.ingestion.payloads import RESCUED_DATA
from tidevault.jobs import bronze, flatten, gold, vault
from tidevault.jobs.runner import ALL_LAYERS, JobOptions, run_job
from tidevault.operators.frames import (
    conform_to_schema,
    create_local_df,
    schema_of,
    union_all,
)
from tidevault.operators.joins import lookup_join
from tidevault.plans import wholesale
from tidevault.plans.insurer import (
    BOOKINGS,
    BOOKINGS_WITH_CHANNEL,
    CLAIMS,
    CUSTOMERS,
    DIM_POLICY,
    FACT_CLAIMS,
    FACT_RISKS,
    LINK_POLICY_AGENT,
    MODEL,
    PAYMENTS,
    POLICIES,
    POLICIES_WITH_COVER,
    SAT_CUSTOMER,
    SAT_POLICY_COVER,
    TOPICS,
    UNMODELLED_PAYMENTS,
)
from tidevault.plans.specs import POSITION, Dimension, Fact, Model, Satellite
from tidevault.sources.broker import (
    MESSAGE_ID_COLUMNS,
    KafkaBroker,
    MessageArchive,
    MessageSource,
)
from tidevault.sources.datasets import Dataset
from tidevault.sources.lakehouse import Lakehouse, Layer
from tidevault.vault.feeds import (
    Feed,
    build_event_feed,
    build_event_feeds,
    build_table_feed,
)
from tidevault.vault.loading import load_tables, merge_feeds
from tidevault.vault.rows import HASH_DIFF, LOAD_DATE, RECORD_SOURCE

MID_2024 = date(2024, 7, 1)

_GOLD_ROW_SCHEMA = schema_of(
    table_name=StringType(),
    hash_key=StringType(),
    business_key=StringType(),
    measure=DoubleType(),
    policy_hash_key=StringType(),
    customer_hash_key=StringType(),
    agent_hash_key=StringType(),
    load_date=TimestampType(),
)
_LOAD_COUNTS_SCHEMA = schema_of(
    table_name=StringType(), **dict.fromkeys(STEP_COUNTS, LongType())
)
_VAULT_TABLES = [spec for topic in TOPICS for spec in topic.entity.tables]


def kafka_to_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the configured topics and return all bronze rows.

    Nothing is parsed or deduplicated, so every downstream layer can be rebuilt from bronze after
    the broker's retention period has expired.
    """
    lakehouse = Lakehouse.scratch(spark)
    with JobRun(lakehouse, bronze.NAME) as run:
        bronze.land_topics(run, TOPICS, MessageArchive.of(Dataset(spark, data_dir)))
    return union_all(lakehouse.read(Layer.BRONZE, topic.name) for topic in TOPICS)


def secured_broker_ingest(
    spark: SparkSession, data_dir: str, source: MessageSource | None = None
) -> DataFrame:
    """Ingest the topics over an authenticated TLS connection and return per-partition offsets.

    Pass a ``KafkaBroker`` with credentials, or configure one in the environment. Otherwise, this
    falls back to the message archive in ``data_dir``. The ``source`` column shows which was used.
    """
    archive = MessageArchive.of(Dataset(spark, data_dir))
    source = source or KafkaBroker.from_environment(spark) or archive
    with JobRun(Lakehouse.scratch(spark), bronze.NAME) as run:
        steps = bronze.land_topics(run, TOPICS, source)
    bronze_df = union_all(
        run.lakehouse.read(Layer.BRONZE, step.topic).withColumn(
            "source", lit(step.source_table)
        )
        for step in steps
    )
    return bronze_df.groupBy("source", "topic", "kafka_partition").agg(
        count("*").alias("messages"),
        F.min("kafka_offset").alias("first_offset"),
        F.max("kafka_offset").alias("last_offset"),
    )


def bronze_to_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the configured topics' messages and return the union of their flatten tables.

    Every message yields a row. A field with the wrong type becomes null without affecting the
    others. For an unparseable message, all payload fields are null.
    """
    lakehouse = Lakehouse.scratch(spark)
    with JobRun(lakehouse, flatten.NAME) as run:
        flatten.flatten_topics(run, TOPICS, MessageArchive.of(Dataset(spark, data_dir)))
    df = union_all(lakehouse.read(Layer.FLATTEN, topic.name) for topic in TOPICS)
    leading_cols = [
        *MESSAGE_ID_COLUMNS,
        "kafka_timestamp",
        "msg_key",
        "raw_json",
        *(topic.key for topic in TOPICS),
    ]
    trailing_cols = ["event_id", "event_timestamp", "event_type"]
    return df.select(
        *leading_cols,
        *df.drop(*leading_cols, *trailing_cols, RESCUED_DATA).columns,
        *trailing_cols
    )


def flatten_to_rdv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load an empty vault from the typed events and return load counts per table.

    Skipped rows are those neither inserted nor updated: duplicates, additional versions of an
    existing key, and rows rejected for a missing key.
    """
    with JobRun(Lakehouse.scratch(spark), vault.NAME) as run:
        vault.load_vault(run, _read_feeds(spark, data_dir))
    return _get_load_counts(run)


def rdv_to_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the events into the vault, build the star schema and return its keys and measures."""
    lakehouse = Lakehouse.scratch(spark)
    _refresh_gold(lakehouse, _read_feeds(spark, data_dir), MODEL)

    def read_keys_and_measure(spec: Dimension | Fact) -> DataFrame:
        renames = {spec.hub.hash_key: "hash_key", spec.hub.business_key: "business_key"}
        if isinstance(spec, Fact):
            renames[spec.measures[0]] = "measure"
        df = lakehouse.read(Layer.GOLD, spec.table).withColumnsRenamed(renames)
        return conform_to_schema(
            df.withColumn("table_name", lit(spec.table)), _GOLD_ROW_SCHEMA
        )

    return union_all(map(read_keys_and_measure, MODEL.dimensions + MODEL.facts))


def kafka_to_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import the event history, then process pending messages through all four layers.

    Returns the claims fact table.
    """
    lakehouse = Lakehouse.scratch(spark)
    options = JobOptions(
        broker=MessageArchive.of(Dataset(spark, data_dir)), history=data_dir
    )
    _run(lakehouse, options, flatten.HISTORY_NAME, ALL_LAYERS)
    return lakehouse.read(Layer.GOLD, FACT_CLAIMS.table)


def rdv_load_new_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the vault from history, then merge pending messages without rereading that history.

    Returns counts per vault table: messages read and rejected, rows inserted and updated, and
    total rows after the load.
    """
    lakehouse = Lakehouse.scratch(spark)
    options = JobOptions(
        broker=MessageArchive.of(Dataset(spark, data_dir)), incremental=True
    )
    load_tables(lakehouse, _read_feeds(spark, data_dir), _VAULT_TABLES)
    *_, run = _run(lakehouse, options, bronze.NAME, flatten.NAME, vault.NAME)
    return _with_rows_total(_get_load_counts(run), lakehouse)


def rdv_incremental_load(
    spark: SparkSession, data_dir: str, since: date = MID_2024
) -> DataFrame:
    """Load the vault as of ``since``, then merge all events and return that merge's counts."""
    lakehouse = Lakehouse.scratch(spark)
    feeds = _read_feeds(spark, data_dir)
    with JobRun(lakehouse, vault.NAME) as run:
        merge_feeds(run, [feed.arrived_before(since) for feed in feeds])
    with JobRun(lakehouse, vault.NAME) as run:
        merge_feeds(run, feeds)
    return _with_rows_total(_get_load_counts(run).drop("records_rejected"), lakehouse)


def gold_refresh(
    spark: SparkSession, data_dir: str, since: date = MID_2024
) -> DataFrame:
    """Build gold as of ``since``, then rebuild it after loading all later events into the vault.

    Returns the policy dimension with each policy's change type.
    """
    lakehouse = Lakehouse.scratch(spark)
    feeds = _read_feeds(spark, data_dir)
    _refresh_gold(lakehouse, [feed.arrived_before(since) for feed in feeds], MODEL)
    previous_df = lakehouse.read(Layer.GOLD, DIM_POLICY.table)
    _refresh_gold(lakehouse, [feed.arrived_since(since) for feed in feeds], MODEL)
    return detect_dimension_changes(
        previous_df, lakehouse.read(Layer.GOLD, DIM_POLICY.table), DIM_POLICY
    )


def flatten_claims_rescued(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the claim messages, keeping malformed payloads in the rescued data column."""
    lakehouse = Lakehouse.scratch(spark)
    with JobRun(lakehouse, flatten.NAME) as run:
        flatten.flatten_topics(
            run, [CLAIMS], MessageArchive.of(Dataset(spark, data_dir))
        )
    claims_df = lakehouse.read(Layer.FLATTEN, CLAIMS.name)
    return claims_df.select(
        *POSITION, "kafka_timestamp", *CLAIMS.schema.names, RESCUED_DATA
    )


def flatten_replay_new_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the bookings, then replay them with the evolved schema to backfill ``channel``."""
    lakehouse = Lakehouse.scratch(spark)
    archive = MessageArchive.of(Dataset(spark, data_dir))
    with JobRun(lakehouse, flatten.NAME) as run:
        flatten.flatten_topics(run, [BOOKINGS], archive)
    with JobRun(lakehouse, flatten.NAME, run_type="BACKFILL") as run:
        flatten.flatten_topics(run, [BOOKINGS_WITH_CHANNEL], archive, replay=True)
    bookings_df = lakehouse.read(Layer.FLATTEN, BOOKINGS.name)
    return bookings_df.select(*POSITION, *BOOKINGS_WITH_CHANNEL.schema.names)


def onboard_payments_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the payments topic into bronze, flatten and the vault using only its spec.

    Returns each payment's versions, with the number of policies it has ever been linked to.
    """
    lakehouse = Lakehouse.scratch(spark)
    options = JobOptions(
        Model(topics=(PAYMENTS,)), MessageArchive.of(Dataset(spark, data_dir))
    )
    _run(lakehouse, options, bronze.NAME, flatten.NAME, vault.NAME)
    hub, satellite, link = PAYMENTS.entity.tables
    key_pairs_df = (
        lakehouse.read(Layer.FLATTEN, PAYMENTS.name).select(*link.columns).distinct()
    )
    link_counts_df = key_pairs_df.groupBy(hub.business_key).count()
    return lookup_join(
        _read_versions_with_keys(lakehouse, satellite), link_counts_df, hub.business_key
    ).select(
        hub.hash_key,
        hub.business_key,
        "amount",
        "currency",
        "payment_date",
        "status",
        LOAD_DATE,
        col("count").alias("link_count"),
    )


def topic_without_hub(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest and flatten payments without a vault model, loading other topics into the vault.

    Returns the payments flatten table.
    """
    lakehouse = Lakehouse.scratch(spark)
    model = MODEL.extended(topics=[UNMODELLED_PAYMENTS])
    options = JobOptions(model, MessageArchive.of(Dataset(spark, data_dir)))
    _run(lakehouse, options, bronze.NAME, flatten.NAME, vault.NAME)
    return lakehouse.read(Layer.FLATTEN, UNMODELLED_PAYMENTS.name).drop(
        "topic", RESCUED_DATA
    )


def jobs_with_rule_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the flatten and vault jobs with a quality rules table and return each rule's outcome.

    This allows checks and thresholds to be added without a code change.
    """
    dataset = Dataset(spark, data_dir)
    rules = dataset.read("quality_rules")
    options = JobOptions(
        broker=MessageArchive.of(dataset), history=data_dir, rules=rules
    )
    job_names = flatten.HISTORY_NAME, bronze.NAME, flatten.NAME, vault.NAME
    *_, flatten_run, vault_run = _run(Lakehouse.scratch(spark), options, *job_names)
    result_cols = "check_type", "threshold", "severity", "actual", "outcome"
    return union_all(
        run.check_results.select("rule_id", lit(layer).alias("layer"), *result_cols)
        for layer, run in ((Layer.FLATTEN, flatten_run), (Layer.VAULT, vault_run))
    )


def vault_extend_from_spec(
    spark: SparkSession, data_dir: str, since: date = MID_2024
) -> DataFrame:
    """Add a second satellite and a second link to the loaded policy hub using only specs.

    The next load backfills both from the full history and merges into the existing tables. Returns
    the rows of the two new tables.
    """
    lakehouse = Lakehouse.scratch(spark)
    events_df = Dataset(spark, data_dir).events(POLICIES)
    initial_feed = build_event_feed(POLICIES, events_df).arrived_before(since)
    for feed in (initial_feed, build_event_feed(POLICIES_WITH_COVER, events_df)):
        with JobRun(lakehouse, vault.NAME) as run:
            merge_feeds(run, [feed])

    def read_vault_table(table: str, *columns: Column | str) -> DataFrame:
        table_name_col = lit(table).alias("table_name")
        hub_hash_key = POLICIES.entity.hub.hash_key
        return lakehouse.read(Layer.VAULT, table).select(
            table_name_col, hub_hash_key, *columns
        )

    satellite = SAT_POLICY_COVER
    link = LINK_POLICY_AGENT
    version_time = col(LOAD_DATE).alias("version_time")
    link_hash_key = col(link.hash_key).alias("link_hash_key")
    versions_df = read_vault_table(
        satellite.table, version_time, *satellite.attributes, HASH_DIFF
    )
    return union_all(
        [
            versions_df,
            read_vault_table(link.table, link_hash_key, link.references[0].hash_key),
        ]
    )


def master_customer_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the customer extracts into the vault and return the customer satellite."""
    lakehouse = Lakehouse.scratch(spark)
    with JobRun(lakehouse, vault.EXTRACTS_NAME) as run:
        lines_df = Dataset(spark, data_dir).read("master_lines")
        vault.load_extracts(run, lines_df, [CUSTOMERS], "master_lines")
    return _read_versions_with_keys(lakehouse, SAT_CUSTOMER)


def fact_risks_from_spec(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the risk assessment fact table from its spec using the standard gold job."""
    lakehouse = Lakehouse.scratch(spark)
    model = Model(dimensions=FACT_RISKS.dimensions, facts=(FACT_RISKS,))
    _refresh_gold(lakehouse, _read_feeds(spark, data_dir), model)
    return lakehouse.read(Layer.GOLD, FACT_RISKS.table)


def star_from_batch_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the vault and gold jobs on batch order and customer tables and return the order fact."""
    dataset = Dataset(spark, data_dir)
    lakehouse = Lakehouse.scratch(spark)
    with JobRun(lakehouse, "tables_to_rdv") as run:
        feeds = [
            build_table_feed(entity, dataset.read(name), name, run.started_at)
            for name, entity in wholesale.ENTITIES_BY_SOURCE_TABLE.items()
        ]
        vault.load_vault(run, feeds)
    with JobRun(lakehouse, gold.NAME) as run:
        gold.build_gold(run, wholesale.MODEL)
    return lakehouse.read(Layer.GOLD, wholesale.FACT_ORDERS.table)


def _run(lakehouse: Lakehouse, options: JobOptions, *job_names: str) -> list[JobRun]:
    """Run the jobs in order through the scheduler entry point."""
    lakehouse_args = lakehouse.catalog, lakehouse.env, lakehouse.base_location
    return [
        run
        for name in job_names
        for run in run_job(lakehouse.spark, name, *lakehouse_args, options)
    ]


def _get_load_counts(run: JobRun) -> DataFrame:
    records = [
        {"table_name": spec.table, **run.totals[spec.table]} for spec in _VAULT_TABLES
    ]
    counts = create_local_df(run.lakehouse.spark, records, _LOAD_COUNTS_SCHEMA).fillna(
        0
    )
    skipped = col("records_in") - col("records_inserted") - col("records_updated")
    return counts.withColumn("records_skipped", skipped)


def _with_rows_total(counts: DataFrame, lakehouse: Lakehouse) -> DataFrame:
    return counts.join(lakehouse.row_counts(Layer.VAULT), "table_name", "left").fillna(
        0
    )


def _read_feeds(spark: SparkSession, data_dir: str) -> list[Feed]:
    return build_event_feeds(Dataset(spark, data_dir).events_by_topic(*TOPICS))


def _refresh_gold(
    lakehouse: Lakehouse, new_feeds: Sequence[Feed], model: Model
) -> None:
    load_tables(lakehouse, new_feeds, model.gold_sources, incremental=True)
    with JobRun(lakehouse, gold.NAME) as run:
        gold.build_gold(run, model)


def _read_versions_with_keys(lakehouse: Lakehouse, satellite: Satellite) -> DataFrame:
    hub = satellite.hub
    keys_df = lakehouse.read(Layer.VAULT, hub.table).select(
        hub.hash_key, hub.business_key
    )
    versions_df = lookup_join(
        lakehouse.read(Layer.VAULT, satellite.table), keys_df, hub.hash_key, "inner"
    )
    return versions_df.select(
        *keys_df.columns, *satellite.attributes, LOAD_DATE, HASH_DIFF, RECORD_SOURCE
    )
