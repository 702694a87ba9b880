"""Discovery and CLI for the built-in queries: ``tidevault-query NAME DATA_DIR``."""

import argparse
import importlib
import inspect
import sys
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from tidevault.session import build_session

type Query = Callable[[SparkSession, str], DataFrame]

# Each of these packages has a ``queries`` module, whose public functions are the queries.
AREAS = (
    "jobs",
    "ingestion",
    "vault",
    "gold",
    "quality",
    "audit",
    "analytics",
    "streaming",
    "models",
)


def discover_queries(*areas: str) -> dict[str, Query]:
    modules = [importlib.import_module(f"tidevault.{area}.queries") for area in areas]
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.getmodule(member) is module and not name.startswith("_")
    }


def main(argv: Sequence[str] | None = None, areas: Sequence[str] = AREAS) -> int:
    queries = discover_queries(*areas)
    parser = argparse.ArgumentParser(
        prog="tidevault-query",
        description="Run a query on a folder of exported tables.",
        epilog="\n\n".join(map(_format_query_list, areas)),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "name", choices=queries, metavar="name", help="one of the queries below"
    )
    parser.add_argument(
        "data_dir", help="folder or URI that holds the tables as NAME.parquet"
    )
    parser.add_argument("--output", help="write the result to this new Parquet folder")
    args = parser.parse_args(argv)

    spark = SparkSession.getActiveSession() or build_session(f"tidevault {args.name}")
    result = queries[args.name](spark, args.data_dir)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show()
    return 0


def _format_query_list(area: str) -> str:
    summaries = {
        name: query.__doc__.splitlines()[0]
        for name, query in discover_queries(area).items()
    }
    return "\n".join(
        [f"{area}:", *(f"  {name:27} {text}" for name, text in summaries.items())]
    )


if __name__ == "__main__":
    sys.exit(main())
