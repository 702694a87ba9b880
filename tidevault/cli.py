"""Command line: ``tidevault JOB CATALOG ENV BASE_LOCATION``. Exits with 1 if the job fails."""

import argparse
import logging
import pkgutil
from collections.abc import Sequence
from dataclasses import fields, replace

from pyspark.sql import SparkSession

from tidevault.concurrency import DEFAULT_WORKERS
from tidevault.jobs.runner import JOB_DESCRIPTIONS, JobOptions, run_job
from tidevault.plans import insurer
from tidevault.plans.specs import Model
from tidevault.session import build_session
from tidevault.sources import broker

log = logging.getLogger(__name__)


def main(argv: Sequence[str] | None = None) -> int:
    args = _parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("tidevault").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session(f"tidevault {args.job}")
    try:
        rules_df = spark.read.parquet(args.rules) if args.rules else None
        config = vars(args) | {
            "broker": _create_message_source(spark, args),
            "rules": rules_df,
        }
        options = JobOptions(
            **{option.name: config[option.name] for option in fields(JobOptions)}
        )
        run_job(spark, args.job, args.catalog, args.env, args.base_location, options)
    except Exception:
        log.exception("%s failed", args.job)
        return 1
    return 0


def _parse_args(argv: Sequence[str] | None) -> argparse.Namespace:
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.topics:
        selected_topics = tuple(
            topic for topic in args.model.topics if topic.name in args.topics
        )
        if unknown_topics := set(args.topics) - {
            topic.name for topic in selected_topics
        }:
            parser.error(f"the model has no topic {', '.join(sorted(unknown_topics))}")
        args.model = replace(args.model, topics=selected_topics)
    return args


def _build_parser() -> argparse.ArgumentParser:
    jobs_help = "\n".join(
        f"  {name:21} {summary}" for name, summary in JOB_DESCRIPTIONS.items()
    )
    parser = argparse.ArgumentParser(
        prog="tidevault",
        description=f"Run one of these jobs:\n{jobs_help}",
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument("job", choices=JOB_DESCRIPTIONS, metavar="job")
    parser.add_argument("catalog", help="first part of every table name")
    parser.add_argument("env", help="environment, such as dev or prod")
    parser.add_argument(
        "base_location", help="folder or URI for tables and stream progress"
    )

    input_group = parser.add_argument_group("where to read")
    source_group = input_group.add_mutually_exclusive_group()
    source_group.add_argument(
        "--bootstrap-servers",
        help=f"a live broker (default: ${broker.SERVERS_ENV_VAR}); the login comes from"
        f" ${broker.USERNAME_ENV_VAR} and ${broker.PASSWORD_ENV_VAR}",
    )
    source_group.add_argument(
        "--archive", help="Parquet files of messages, in place of a broker"
    )
    input_group.add_argument(
        "--source-option",
        nargs=2,
        action="append",
        default=[],
        metavar=("NAME", "VALUE"),
        help="a reader option for the broker or archive; may be repeated",
    )
    input_group.add_argument(
        "--history", metavar="FOLDER", help="holds ENTITY_events.parquet"
    )
    input_group.add_argument("--extracts", metavar="FOLDER", help="holds TOPIC/*.csv")
    input_group.add_argument(
        "--rules", help="a Parquet table of quality rules, in place of the model's"
    )

    job_group = parser.add_argument_group("what to do")
    job_group.add_argument(
        "--model",
        type=_load_model,
        default=insurer.MODEL,
        metavar="MODULE:NAME",
        help="the model to build (default: the insurer's)",
    )
    job_group.add_argument(
        "--topics", nargs="+", metavar="TOPIC", help="only these of its topics"
    )
    job_group.add_argument(
        "--replay", action="store_true", help="rebuild flatten tables from bronze"
    )
    job_group.add_argument(
        "--incremental", action="store_true", help="load and check new messages only"
    )
    job_group.add_argument(
        "--stop-on-critical",
        action="store_true",
        help="fail when a critical rule doesn't pass",
    )
    job_group.add_argument(
        "--workers",
        type=int,
        default=DEFAULT_WORKERS,
        help="vault tables to merge at once",
    )

    audit_group = parser.add_argument_group("for the run records")
    audit_group.add_argument(
        "--run-type", default="SCHEDULED", choices=("SCHEDULED", "MANUAL", "BACKFILL")
    )
    audit_group.add_argument("--job-id", help="the scheduler's id of the job")
    audit_group.add_argument("--job-run-id", help="the scheduler's id of this run")
    return parser


def _load_model(name: str) -> Model:
    try:
        model = pkgutil.resolve_name(name)
    except (ImportError, AttributeError) as error:
        raise argparse.ArgumentTypeError(str(error)) from error
    if not isinstance(model, Model):
        raise argparse.ArgumentTypeError(f"{name} is not a Model")
    return model


def _create_message_source(
    spark: SparkSession, args: argparse.Namespace
) -> broker.MessageSource | None:
    options = dict(args.source_option)
    if args.archive:
        return broker.MessageArchive(spark, args.archive, options)
    return broker.KafkaBroker.from_environment(spark, args.bootstrap_servers, options)
