"""Test the jobs as a scheduler runs them: output tables, audit records, failures and restarts."""

import hashlib
import os
from dataclasses import replace

import pytest
from pyspark.sql.types import StringType, StructField, StructType

from tests.building import day, events, make_df
from tests.comparing import collect_sorted_rows
from tidevault import cli
from tidevault.audit.records import CHECKS_TABLE, RUNS_TABLE, SCHEMA_CHANGES_TABLE
from tidevault.audit.run import CriticalCheckError
from tidevault.jobs import bronze, flatten, gold, vault
from tidevault.jobs.runner import JobOptions, run_job
from tidevault.plans.insurer import (
    BOOKINGS,
    CLAIMS,
    DIM_POLICY,
    FACT_CLAIMS,
    MODEL,
    POLICIES,
    POLICIES_WITH_COVER,
    UNMODELLED_PAYMENTS,
)
from tidevault.plans.specs import Model
from tidevault.sources.lakehouse import Layer
from tidevault.sources.tables import MissingTableError, SchemaMismatchError

SMALL_MODEL = Model((CLAIMS, POLICIES), (DIM_POLICY,), (FACT_CLAIMS,))
CLAIMS_ONLY_MODEL = Model((CLAIMS,))
BRONZE = bronze.NAME
FLATTEN = flatten.NAME
VAULT = vault.NAME
GOLD = gold.NAME


def claim(claim_id="C", **fields):
    return {"claim_id": claim_id, "event_timestamp": "2024-01-02T00:00:00Z", **fields}


@pytest.fixture
def run(lakehouse, producer):
    def run_jobs(*jobs, model=CLAIMS_ONLY_MODEL, **options):
        lakehouse_args = lakehouse.catalog, lakehouse.env, lakehouse.base_location
        options = JobOptions(model, producer.archive, **options)
        return [
            run_job(lakehouse.spark, job, *lakehouse_args, options) for job in jobs
        ][-1][-1]

    return run_jobs


@pytest.fixture
def command(lakehouse):
    def run_cli(job, *options):
        return cli.main(
            [job, lakehouse.catalog, lakehouse.env, lakehouse.base_location, *options]
        )

    return run_cli


@pytest.fixture
def stored(lakehouse):
    return lambda layer, table, *columns: collect_sorted_rows(
        lakehouse.read(layer, table).select(*columns)
    )


def test_kafka_to_gold_loads_claim_into_star_schema(spark, command, producer, stored):
    producer.send(CLAIMS, claim(policy_id="P", claim_amount=5000.0))
    producer.send(POLICIES, {"policy_id": "P", "customer_id": "unknown"})
    options = ["--archive", producer.archive.path, "--model", f"{__name__}:SMALL_MODEL"]
    assert command("kafka_to_gold", *options, "--job-id", "7") == 0

    hash_keys = [hashlib.md5(key).hexdigest() for key in (b"C", b"P")]
    fact_df = spark.table("acme_test_gold.fact_claims")
    assert collect_sorted_rows(fact_df) == [
        (hash_keys[0], "C", 5000.0, hash_keys[1], day(1))
    ]
    assert len(set(stored(Layer.AUDIT, RUNS_TABLE, "job_name", "run_id"))) == 4
    assert set(stored(Layer.AUDIT, RUNS_TABLE, "status", "job_id", "env")) == {
        ("SUCCESS", "7", "test")
    }
    assert set(stored(Layer.AUDIT, RUNS_TABLE, "source_table", "target_table")) > {
        ("archive:claims", "acme.bronze.claims"),
        ("acme.bronze.claims", "acme.flatten.claims"),
        ("acme.flatten.claims", "acme.rdv.sat_claim"),
        ("acme.rdv.hub_policy,acme.rdv.sat_policy", "acme.gold.dim_policy"),
    }
    assert set(
        stored(
            Layer.AUDIT, CHECKS_TABLE, "table_name", "check_type", "actual", "passed"
        )
    ) > {
        ("acme.flatten.claims", "null_rate", "0.0", True),
        ("acme.rdv.link_claim_policy", "referential_integrity", "0.0", True),
        # This model has no customer hub, so the check cannot run and `passed` is null.
        ("acme.rdv.link_policy_customer_agent", "referential_integrity", "0.0", None),
        ("acme.gold.fact_claims", "row_count_min", "1.0", True),
    }


def test_empty_input_creates_empty_tables_and_fails_row_count_checks(
    spark, run, stored
):
    run("kafka_to_gold", model=SMALL_MODEL)
    assert (
        spark.table("acme_test_gold.dim_policy").select("policy_id", "status").isEmpty()
    )
    checks = stored(Layer.AUDIT, CHECKS_TABLE, "check_type", "passed")
    assert checks.count(("row_count_min", False)) == 4


@pytest.mark.parametrize(
    "arguments",
    [
        ["no_such_job", "acme", "test", "somewhere"],
        [GOLD, "acme", "test"],
        [GOLD, "acme", "test", "somewhere", "--topics", "no_such_topic"],
        [GOLD, "acme", "test", "somewhere", "--model", "math:pi"],
    ],
)
def test_cli_rejects_invalid_arguments(arguments):
    with pytest.raises(SystemExit, match="2"):
        cli.main(arguments)


def test_failed_job_is_audited_and_exits_nonzero(command, stored):
    assert command("history_to_flatten") == 1
    assert command(GOLD, "--model", f"{__name__}:SMALL_MODEL") == 1
    [(entity, status, error)] = stored(
        Layer.AUDIT, RUNS_TABLE, "entity", "status", "error_message"
    )
    assert (entity, status) == ("dim_policy", "FAILED")
    assert "acme.rdv.hub_policy does not exist" in error


def test_restart_reads_only_new_messages_and_counts_all_batches(run, producer, stored):
    producer.send(CLAIMS, claim(), None)
    producer.send(CLAIMS, b"made-up damage")
    run(BRONZE)
    producer.send(CLAIMS, claim())
    run(BRONZE, BRONZE)
    assert [
        row[1] for row in stored(Layer.AUDIT, RUNS_TABLE, "start_time", "records_in")
    ] == [3, 1, 0]
    assert stored(Layer.BRONZE, "claims", "kafka_offset") == [(0,), (1,), (2,), (3,)]


def test_file_with_old_modification_time_is_ingested(run, producer, stored):
    producer.send(CLAIMS, claim())
    run(BRONZE)
    producer.send(CLAIMS, claim())
    os.utime(f"{producer.archive.path}/1.parquet", (day(0).timestamp(),) * 2)
    run(BRONZE)
    assert stored(Layer.BRONZE, "claims", "kafka_offset") == [(0,), (1,)]


def test_failed_topic_does_not_block_other_topics(run, producer, stored):
    producer.send(CLAIMS, claim())
    run(BRONZE)
    with pytest.raises(MissingTableError, match="bronze.policies"):
        run(FLATTEN, model=Model((POLICIES, CLAIMS)))
    assert stored(Layer.FLATTEN, "claims", "claim_id") == [("C",)]
    assert stored(Layer.AUDIT, RUNS_TABLE, "layer", "topic", "status")[1:] == [
        ("flatten", "claims", "SUCCESS"),
        ("flatten", "policies", "FAILED"),
    ]


def test_critical_check_stops_downstream_layers_only_with_stop_on_critical(
    lakehouse, run, producer, stored
):
    producer.send(CLAIMS, claim(), None)
    run(BRONZE, FLATTEN)
    with pytest.raises(CriticalCheckError, match="null_rate on claims"):
        run("kafka_to_gold", stop_on_critical=True)
    assert not lakehouse.tables(Layer.VAULT)
    assert (
        stored(Layer.AUDIT, CHECKS_TABLE, "severity", "actual").count(
            ("CRITICAL", "0.5")
        )
        == 2
    )
    assert (FLATTEN, "FAILED") in stored(Layer.AUDIT, RUNS_TABLE, "job_name", "status")


def test_audit_write_failure_warns_without_failing_job(
    spark, lakehouse, run, producer, stored
):
    lakehouse.audit_log(RUNS_TABLE).add(spark.range(1))
    producer.send(CLAIMS, claim())
    [warning] = run(BRONZE).audit.warnings
    assert warning.startswith(RUNS_TABLE)
    assert stored(Layer.BRONZE, "claims", "kafka_offset") == [(0,)]


def test_added_field_is_logged_and_backfilled_by_replay(run, producer, stored):
    schema = StructType([*CLAIMS.schema, StructField("channel", StringType())])
    evolved_model = Model((replace(CLAIMS, schema=schema),))
    producer.send(CLAIMS, claim("A", channel="web"))
    run(BRONZE, FLATTEN)
    producer.send(CLAIMS, claim("B", channel="app"))
    run(BRONZE, FLATTEN, model=evolved_model)
    assert stored(Layer.FLATTEN, "claims", "claim_id", "channel") == [
        ("A", None),
        ("B", "app"),
    ]
    changes = stored(
        Layer.AUDIT, SCHEMA_CHANGES_TABLE, "topic", "field_name", "change_type"
    )
    assert changes == [("claims", "channel", "FIELD_ADDED")]

    run(FLATTEN, model=evolved_model, replay=True)
    producer.send(CLAIMS, claim("C", channel="post"))
    run(BRONZE, FLATTEN, model=evolved_model)
    assert stored(Layer.FLATTEN, "claims", "channel") == [("app",), ("post",), ("web",)]


def test_column_type_change_requires_replay(run, producer, stored):
    string_field = StructField("claim_amount", StringType())
    schema = StructType(
        [
            string_field if field.name == string_field.name else field
            for field in CLAIMS.schema
        ]
    )
    evolved_model = Model((replace(CLAIMS, schema=schema),))
    producer.send(CLAIMS, claim(claim_amount="a lot"))
    run(BRONZE, FLATTEN)
    with pytest.raises(
        SchemaMismatchError, match="needs a replay to change claim_amount"
    ):
        run(FLATTEN, model=evolved_model)
    assert stored(Layer.AUDIT, SCHEMA_CHANGES_TABLE, "old_type", "new_type") == [
        ("double", "string")
    ]
    run(FLATTEN, model=evolved_model, replay=True)
    assert stored(Layer.FLATTEN, "claims", "claim_amount") == [("a lot",)]


def test_incremental_load_reads_only_new_messages_and_rereads_all_after_replay(
    run, producer, stored
):
    def run_incremental_load():
        runs_df = run(BRONZE, FLATTEN, VAULT, incremental=True).run_records()
        count_columns = "records_in", "records_inserted", "records_updated"
        return collect_sorted_rows(
            runs_df.filter("entity = 'sat_claim'").groupBy().sum(*count_columns)
        )

    producer.send(CLAIMS, claim("A", claim_amount=1), claim("B", claim_amount=1))
    assert run_incremental_load() == [(2, 2, 0)]
    producer.send(CLAIMS, claim("A", claim_amount=2))
    assert run_incremental_load() == [(1, 0, 1)]
    run(FLATTEN, replay=True)
    producer.send(CLAIMS, claim("C", claim_amount=3))
    assert run_incremental_load() == [(4, 1, 0)]
    assert stored(Layer.VAULT, "sat_claim", "claim_amount") == [(1.0,), (2.0,), (3.0,)]


def test_incremental_checks_match_full_table_checks(run, producer, lakehouse):
    producer.send(
        CLAIMS, claim("A", policy_id="P"), claim("B", policy_id="Q"), claim(None)
    )
    producer.send(POLICIES, {"policy_id": "P"})
    run(BRONZE, FLATTEN, VAULT, model=SMALL_MODEL, incremental=True)
    producer.send(CLAIMS, claim("C", policy_id="R"))
    producer.send(POLICIES, {"policy_id": "Q"})
    run(BRONZE, model=SMALL_MODEL)
    for job in (FLATTEN, VAULT):
        incremental_checks_df = run(
            job, model=SMALL_MODEL, incremental=True
        ).check_results
        assert collect_sorted_rows(incremental_checks_df) == collect_sorted_rows(
            run(job, model=SMALL_MODEL).check_results
        )
    tally_prefixes = {name.rpartition("_")[0] for name in lakehouse.tables(Layer.TALLY)}
    assert tally_prefixes == {
        "flatten_claims",
        "flatten_policies",
        "rdv_link_claim_policy",
    }


def test_history_import_is_idempotent_and_messages_take_precedence(
    spark, run, producer, stored, tmp_path
):
    historical_event = {"claim_id": "C", "event_timestamp": day(1), "claim_amount": 9.0}
    events(spark, CLAIMS, historical_event).write.parquet(
        str(tmp_path / "claim_events.parquet")
    )
    producer.send(CLAIMS, claim(claim_amount=1))
    run(
        "history_to_flatten",
        "history_to_flatten",
        BRONZE,
        FLATTEN,
        VAULT,
        history=str(tmp_path),
    )
    assert stored(Layer.FLATTEN, "claims", "kafka_offset", "claim_amount") == [
        (0, 1.0),
        (0, 9.0),
    ]
    assert stored(Layer.VAULT, "sat_claim", "claim_amount") == [(1.0,)]


def test_loading_extracts_into_vault_is_idempotent(command, stored, tmp_path):
    # Synthetic extract with a deliberately malformed last line.
    lines = [
        "header",
        'A,"Doe, Ann",NORTH,many,e,2024-01-02T00:00:00,NEW',
        'B,"cut off',
    ]
    extracts_dir = tmp_path / "extracts"
    (extracts_dir / "agents").mkdir(parents=True)
    (extracts_dir / "agents" / "first.csv").write_text("\n".join(lines))
    for _ in range(2):
        assert (
            command(
                "extracts_to_rdv", "--extracts", str(extracts_dir), "--topics", "agents"
            )
            == 0
        )
    versions = stored(
        Layer.VAULT, "sat_agent", "name", "experience_years", "record_source"
    )
    assert versions == [("Doe, Ann", None, "MASTER_FILE")]
    quarantined_lines = stored(
        Layer.QUARANTINE, "extract_lines", "file_name", "line_no", "reason"
    )
    assert quarantined_lines == [("agents/first.csv", 3, "MALFORMED")]


def test_vault_and_live_tables_load_directly_from_bronze(run, producer, stored):
    booking = {
        "booking_id": "B",
        "amount": 2.5,
        "transaction_date": "2024-01-02T00:00:00",
    }
    producer.send(POLICIES, {"policy_id": "P", "premium_amount": 10})
    producer.send(
        CLAIMS, claim(policy_id="P", claim_amount=51, event_type="CLAIM_CREATED")
    )
    producer.send(BOOKINGS, booking)
    last_run = run(BRONZE, "bronze_to_rdv", GOLD, "bronze_to_live", model=MODEL)
    assert collect_sorted_rows(last_run.run_records().groupBy("status").count()) == [
        ("SUCCESS", 8)
    ]
    assert stored(Layer.LIVE, "claim_alerts", "claim_id", "alert") == [("C", "LARGE")]
    assert stored(Layer.LIVE, "bookings_daily", "inflow_cents") == [(250,)]
    assert stored(Layer.LIVE, "message_quality", "passed") == [(True,)] * 3


def test_publishing_quarantines_only_the_day_with_a_malformed_message(
    run, producer, stored
):
    producer.send(CLAIMS, claim("A"), b"made-up damage", claim("B"))
    run(BRONZE, FLATTEN, "bronze_to_quarantine", "flatten_to_published")
    assert stored(Layer.QUARANTINE, "messages", "kafka_offset", "reason") == [
        (1, "MALFORMED")
    ]
    assert stored(Layer.QUARANTINE, "claim_events", "kafka_offset") == [(1,)]
    assert stored(Layer.PUBLISHED, "claim_events", "claim_id") == [("A",), ("B",)]
    checks = stored(Layer.AUDIT, CHECKS_TABLE, "layer", "passed")
    assert [passed for layer, passed in checks if layer == Layer.PUBLISHED] == [
        False,
        True,
        True,
    ]


def test_sql_queries_reflect_second_run_in_every_layer(spark, run, producer):
    def query_scalar(table, expression):
        return spark.sql(f"SELECT {expression} FROM acme_test_{table}").first()[0]

    for run_count in (1, 2):
        producer.send(CLAIMS, claim(claim_amount=run_count))
        run("kafka_to_gold", "compact_tables", model=SMALL_MODEL)
        assert (
            query_scalar("bronze.claims", "count(*)")
            == query_scalar("flatten.claims", "count(*)")
            == run_count
        )
        assert query_scalar("rdv.sat_claim", "sum(claim_amount)") == run_count
        assert query_scalar("gold.fact_claims", "sum(claim_amount)") == run_count
        assert (
            query_scalar("audit.pipeline_runs", "count_if(entity = 'fact_claims')")
            == run_count
        )
        assert query_scalar("audit.schema_changes", "count(topic)") == 0


def test_rules_table_overrides_default_rules(
    spark, command, producer, stored, tmp_path
):
    columns = (
        "table_name string, check_type string, column_name string, ref_table string"
    )
    policy_ref = "policy_events", "policy_id"
    rules = [
        ("claim_events", "null_rate", "claim_amount", None, None, 0.4, "CRITICAL"),
        ("claim_events", "referential_integrity", "policy_id", *policy_ref, 0.5, None),
        ("claim_events", "referential_integrity", "claim_id", *policy_ref, 1.0, None),
        ("no_such_table", "row_count_min", None, None, None, None, None),
    ]
    path = str(tmp_path / "rules")
    extra_columns = "ref_column string, threshold double, severity string"
    make_df(spark, f"{columns}, {extra_columns}", rules).write.parquet(path)
    producer.send(
        CLAIMS, claim("A", policy_id="P", claim_amount=1), claim("B", policy_id="Q")
    )
    producer.send(POLICIES, {"policy_id": "P"})
    options = ["--archive", producer.archive.path, "--model", f"{__name__}:SMALL_MODEL"]
    assert command("kafka_to_gold", *options, "--rules", path) == 0
    checks = stored(
        Layer.AUDIT, CHECKS_TABLE, "job_name", "table_name", "actual", "passed"
    )
    assert [check for check in checks if check[0] != GOLD] == [
        (FLATTEN, "acme.flatten.claims", "0.5", False),
        (FLATTEN, "acme.flatten.no_such_table", "0.0", None),
        (VAULT, "acme.rdv.claim_events", "0.0", None),
        (VAULT, "acme.rdv.link_claim_policy", "0.5", True),
    ]


def test_topic_without_hub_stops_at_flatten_layer(lakehouse, run, producer, stored):
    producer.send(UNMODELLED_PAYMENTS, {"amount": 2.5}, {"amount": "2.5"})
    producer.send(CLAIMS, claim())
    run(
        BRONZE,
        FLATTEN,
        VAULT,
        "bronze_to_quarantine",
        model=Model((UNMODELLED_PAYMENTS, CLAIMS)),
    )
    assert stored(Layer.FLATTEN, "payments", "amount") == [(None,), (2.5,)]
    assert stored(Layer.QUARANTINE, "messages", "reason") == [("MISTYPED",)]
    assert list(lakehouse.tables(Layer.VAULT)) == [
        "hub_claim",
        "link_claim_policy",
        "sat_claim",
    ]
    steps = stored(Layer.AUDIT, RUNS_TABLE, "topic", "layer")
    assert [layer for topic, layer in steps if topic == "payments"] == [
        "bronze",
        "flatten",
    ]
    assert set(stored(Layer.AUDIT, CHECKS_TABLE, "topic")) == {("claims",)}


def test_incremental_load_backfills_new_satellite(run, producer, stored):
    for topic, status in ((POLICIES, "old"), (POLICIES_WITH_COVER, "new")):
        producer.send(POLICIES, {"policy_id": status, "status": status})
        run(BRONZE, FLATTEN, VAULT, model=Model((topic,)), incremental=True)
    assert stored(Layer.VAULT, "sat_policy_cover", "status") == [("new",), ("old",)]
