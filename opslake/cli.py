"""Command-line interface: one subcommand per job, with job parameters exposed as options."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from datetime import datetime, timezone
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from opslake.catalog import jobs
from opslake.plans import live_views
from opslake.plans.views import register_views
from opslake.session import build_session
from opslake.sources import kafka
from opslake.sources.store import Store
from opslake.streaming.forwarding import forward_to_kafka

# argparse settings for each job parameter.
_JOB_OPTIONS = {
    "as_of": {
        "type": datetime.fromisoformat,
        "help": "the moment to report on (default: now)",
    },
    "only": {"nargs": "+", "help": "run only these parts"},
    "days": {"type": int, "help": "how many days to look back"},
    "limit": {"type": int, "help": "how many of the newest to take; 0 takes all"},
    "k": {"type": int, "help": "how many rows to rank"},
    "allowance": {"type": int, "help": "how many roles a user may hold"},
    "base_dn": {"help": "the directory's base DN"},
    "by": {"nargs": "+", "help": "columns to group the measures by"},
    "measures": {"nargs": "+", "help": "the measures to compute"},
    "groups": {"nargs": "+", "help": "the names of the groups to resolve"},
    "connections": {
        "type": int,
        "help": "how many tasks may talk to the database at once",
    },
    "accounts": {"nargs": "+", "help": "the account names to look up"},
    "sites": {"nargs": "+", "help": "the sites that get a column"},
    "match": {
        "choices": ["name", "email"],
        "help": "how laptops are matched to people",
    },
    "filters": {
        "type": json.loads,
        "help": 'such as {"employees": {"department": "Sales"}}',
    },
    "url": {"help": "the JDBC address of the SQL database"},
    "dry_run": {"action": "store_true", "help": "write nothing"},
    "follow": {"action": "store_true", "help": "keep running until stopped"},
    "fill_days": {
        "action": "store_true",
        "help": "give days without tickets their own rows",
    },
    "require_cloud_account": {
        "action": "store_true",
        "help": "list enabled cloud users only",
    },
    "raise_on_failure": {
        "action": "store_true",
        "help": "end with an error if a load failed",
    },
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run the requested subcommand and show or write its result."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("opslake").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session()

    if args.command == "forward_to_kafka":
        forward_to_kafka(Store(spark, args.store), args.kafka, args.follow)
        return 0
    if args.command == "create_live_views":
        live_views.create(Store(spark, args.store), args.database, args.as_of)
        return 0
    result_df = (
        _run_query(spark, args) if args.command == "sql" else _run_job(spark, args)
    )
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show(args.show, truncate=40)
    return 0


def _run_query(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    store = Store(spark, args.store)
    register_views(spark, store, as_of=args.as_of or datetime.now(timezone.utc))
    return spark.sql(args.statement)


def _run_job(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    job = jobs()[args.command]
    parameters = inspect.signature(job).parameters
    options = {"as_of": datetime.now(timezone.utc)}
    if "days" in parameters and "None" in parameters["days"].annotation:
        options["days"] = None
    options.update(
        (name, value) for name, value in vars(args).items() if value is not None
    )
    if "kafka" in options:
        source = partial(kafka.read_stream, spark, args.kafka)
    else:
        source = options.pop("landing", None) or Store(spark, args.store)
    return job(
        spark, source, **{name: options[name] for name in parameters if name in options}
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="opslake", description="IT operations analytics on Spark"
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, job in jobs().items():
        doc = inspect.getdoc(job)
        job_parser = subparsers.add_parser(
            name, help=doc.splitlines()[0], description=doc
        )
        _add_job_options(job_parser, job)
        _add_output_options(job_parser)

    sql_parser = subparsers.add_parser(
        "sql", help="Query a store's tables and reporting views."
    )
    sql_parser.add_argument("statement")
    sql_parser.add_argument("--store", required=True)
    sql_parser.add_argument("--as-of", **_JOB_OPTIONS["as_of"])
    _add_output_options(sql_parser)

    views_parser = subparsers.add_parser(
        "create_live_views", help="Keep views of a store in the catalog."
    )
    views_parser.add_argument("--store", required=True)
    views_parser.add_argument("--database", default=live_views.DEFAULT_DATABASE)
    views_parser.add_argument("--as-of", **_JOB_OPTIONS["as_of"])

    forward_parser = subparsers.add_parser(
        "forward_to_kafka", help=inspect.getdoc(forward_to_kafka)
    )
    forward_parser.add_argument("--store", required=True)
    forward_parser.add_argument("--kafka", required=True, metavar="SERVERS")
    forward_parser.add_argument("--follow", **_JOB_OPTIONS["follow"])
    return parser


def _add_job_options(
    parser: argparse.ArgumentParser, job: Callable[..., DataFrame]
) -> None:
    parameters = inspect.signature(job).parameters
    input_group = parser.add_mutually_exclusive_group(required=True)
    input_group.add_argument("--landing", help="read the raw feeds in this folder")
    if "messages" in parameters:
        input_group.add_argument(
            "--kafka", metavar="SERVERS", help="read messages from this cluster"
        )
    if "source" in parameters:
        input_group.add_argument("--store", help="read the tables in this store")
    elif "store" in parameters:
        parser.add_argument(
            "--store", required=True, help="write to the store in this folder"
        )
    for name in parameters:
        if name in _JOB_OPTIONS:
            parser.add_argument(f"--{name.replace('_', '-')}", **_JOB_OPTIONS[name])


def _add_output_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--output", help="write the whole result to this new Parquet folder"
    )
    parser.add_argument(
        "--show", type=int, default=20, help="otherwise print this many rows"
    )
