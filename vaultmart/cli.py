"""Command-line interface with one subcommand per schedulable job."""

import json
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from importlib import import_module
from inspect import getmembers, isfunction
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from vaultmart.functions.periods import wall_clock
from vaultmart.lake.late import reload_affected_years
from vaultmart.lake.run import run_lake
from vaultmart.marts.star import run_star
from vaultmart.metadata.run import run_warehouse
from vaultmart.metadata.specs import LAYERS, read_specs
from vaultmart.metadata.stored_sql import run_stored_statements
from vaultmart.operators.rewrites import compact
from vaultmart.plans.journal import SCHEDULED_RUN
from vaultmart.session import build_session
from vaultmart.sources.database import Database
from vaultmart.sources.delimited import read_delivered_feeds, read_feed_files
from vaultmart.sources.feeds import (
    FEEDS,
    PAYMENT,
    TRAFFIC,
    Feed,
    Staging,
    input_path,
    read_staging,
)
from vaultmart.sources.folders import Folder
from vaultmart.sources.warehouse import Warehouse
from vaultmart.streaming.arrivals import read_file_stream, run_available_now
from vaultmart.streaming.jobs import JOB_TABLES
from vaultmart.vault.exchange import run_vault_in_database
from vaultmart.vault.feeds import run_traffic_vault
from vaultmart.vault.run import run_vault

QUERY_PACKAGES = (
    "lake",
    "vault",
    "marts",
    "metadata",
    "quality",
    "reports",
    "streaming",
    "models",
)
STREAM_JOBS = {job.__name__: job for job in JOB_TABLES}


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions of every package's `queries` module, keyed by name."""
    modules = (
        import_module(f"vaultmart.{package}.queries") for package in QUERY_PACKAGES
    )
    return {
        name: function
        for module in modules
        for name, function in getmembers(module, isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def lake(spark: SparkSession, args: Namespace) -> None:
    """Overwrite year partitions of the four typed tables and the traffic mart."""
    staging = _read_staging_from_args(spark, args, *FEEDS)
    run_lake(_open_warehouse(spark, args), staging, *args.dates, run_id=args.run_id)


def late_files(spark: SparkSession, args: Namespace) -> None:
    """Ingest late-arriving text files and reload the affected years in the lake."""
    late_feeds = read_delivered_feeds(Folder(spark, args.late))
    staging = _read_staging_from_args(spark, args, *late_feeds)
    reload_affected_years(
        _open_warehouse(spark, args),
        staging,
        late_feeds,
        args.run_id,
        _get_year_range(args),
    )


def vault(spark: SparkSession, args: Namespace) -> None:
    """Load payments for the given years into the vault's hubs, link and satellites."""
    warehouse = _open_warehouse(spark, args)
    staged_df = _read_staging_from_args(spark, args, PAYMENT)[PAYMENT]
    run_vault(
        warehouse, staged_df, *args.dates, run_id=args.run_id, set_aside=not args.strict
    )


def traffic_vault(spark: SparkSession, args: Namespace) -> None:
    """Load usage records for the given years into the device and address vault."""
    staged_df = _read_staging_from_args(spark, args, TRAFFIC)[TRAFFIC]
    run_traffic_vault(
        _open_warehouse(spark, args), staged_df, *args.dates, run_id=args.run_id
    )


def star(spark: SparkSession, args: Namespace) -> None:
    """Load payment dimensions and facts from the vault for the given years."""
    run_star(_open_warehouse(spark, args), *args.dates, run_id=args.run_id)


def by_metadata(spark: SparkSession, args: Namespace) -> None:
    """Load the tables listed in the load specifications, in order, for the given years."""
    specs = read_specs(spark, args.feeds)
    staged_df = _read_staging_from_args(spark, args, PAYMENT)[PAYMENT]
    run_warehouse(
        _open_warehouse(spark, args), specs, staged_df, *args.dates, run_id=args.run_id
    )


def stored_sql(spark: SparkSession, args: Namespace) -> None:
    """Execute the SQL statements stored in the load specifications, layer by layer."""
    warehouse = _open_warehouse(spark, args)
    specs = read_specs(spark, args.feeds)
    layers = args.layer or LAYERS
    run_stored_statements(
        warehouse, specs, *args.dates, layers=layers, run_id=args.run_id
    )


def database_vault(spark: SparkSession, args: Namespace) -> None:
    """Load the given years into a JDBC vault from staging data in the same database."""
    properties = json.loads(args.properties.read_text()) if args.properties else {}
    database = Database(spark, args.url, properties, text_type=args.text_type)
    for load_date in sorted(args.dates):
        run_vault_in_database(database, load_date, args.run_id)


def stream(spark: SparkSession, args: Namespace) -> None:
    """Run a streaming job on files arriving in its input table directories."""
    job = STREAM_JOBS[args.job]
    warehouse = _open_warehouse(spark, args)
    input_streams = [
        read_file_stream(Folder(spark, input_path(args.feeds, table)), table)
        for table in JOB_TABLES[job].inputs
    ]
    writer = job(warehouse, *input_streams, years=_get_year_range(args))
    run_available_now(writer)
    if args.compact:
        for table in JOB_TABLES[job].appended:
            compact(warehouse, table)
    if args.every:
        writer.trigger(processingTime=args.every).start().awaitTermination()


def query(spark: SparkSession, args: Namespace) -> None:
    """Run a predefined query and write its result to Parquet, or show the first rows."""
    result_df = discover_queries()[args.name](spark, args.feeds)
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show()


def build_parser() -> ArgumentParser:
    """Build the argument parser for all subcommands."""
    argument_specs = {
        "--feeds": {
            "required": True,
            "help": "folder with one <table>.parquet per input table",
        },
        "--text": {
            "action": "store_true",
            "help": "the feeds are text, in feed=<name> folders",
        },
        "--schema": {"required": True, "help": "catalog schema of the target tables"},
        "--location": {"required": True, "help": "folder of the target tables"},
        "--run-id": {
            "default": SCHEDULED_RUN,
            "help": "a new name loads finished years again",
        },
        "--years": {
            "nargs": 2,
            "type": int,
            "metavar": ("FIRST", "LAST"),
            "help": "leave out the rows of other years; by default every year is kept",
        },
        "--late": {
            "required": True,
            "help": "folder with a feed=<name> folder of text per feed",
        },
        "--strict": {"action": "store_true", "help": "fail on malformed payment dates"},
        "--layer": {"action": "append", "help": "run only this layer; may be repeated"},
        "--url": {"required": True, "help": "JDBC URL of the database"},
        "--properties": {
            "type": Path,
            "help": "JSON file of JDBC properties, such as the login",
        },
        "--text-type": {
            "help": "SQL type for text; by default the dialect's unbounded one"
        },
        "--compact": {
            "action": "store_true",
            "help": "once caught up, merge the small batches",
        },
        "--every": {
            "help": "once caught up, keep running at an interval such as '5 minutes'"
        },
        "--output": {"help": "a new folder for the result as Parquet"},
        "dates": {
            "nargs": "+",
            "type": wall_clock,
            "help": "load dates; each stands for its year",
        },
        "run_id": {"help": "a name for this delivery; repeat it only to resume"},
        "job": {"choices": STREAM_JOBS},
        "name": {
            "choices": discover_queries(),
            "metavar": "name",
            "help": "%(choices)s",
        },
    }
    source_args = ["--feeds", "--text"]
    target_args = ["--schema", "--location"]
    args_by_command = {
        lake: [*source_args, *target_args, "--run-id", "dates"],
        late_files: [*source_args, "--late", *target_args, "--years", "run_id"],
        vault: [*source_args, *target_args, "--run-id", "--strict", "dates"],
        traffic_vault: [*source_args, *target_args, "--run-id", "dates"],
        star: [*target_args, "--run-id", "dates"],
        by_metadata: [*source_args, *target_args, "--run-id", "dates"],
        stored_sql: ["--feeds", *target_args, "--layer", "--run-id", "dates"],
        database_vault: ["--url", "--properties", "--text-type", "--run-id", "dates"],
        stream: ["--feeds", *target_args, "--years", "--compact", "--every", "job"],
        query: ["--feeds", "--output", "name"],
    }
    parser = ArgumentParser(
        prog="vaultmart", description="Load and query the warehouse."
    )
    subparsers = parser.add_subparsers(metavar="command", required=True)
    for command, arg_names in args_by_command.items():
        subparser = subparsers.add_parser(
            command.__name__.replace("_", "-"),
            help=command.__doc__,
            description=command.__doc__,
        )
        subparser.set_defaults(command=command)
        for name in arg_names:
            subparser.add_argument(name, **argument_specs[name])
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse `argv` (the command line by default) and run the selected subcommand."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("vaultmart").setLevel(logging.INFO)
    args.command(SparkSession.getActiveSession() or build_session(), args)


def _read_staging_from_args(
    spark: SparkSession, args: Namespace, *feeds: Feed
) -> Staging:
    if args.text:
        return {
            feed: read_feed_files(Folder(spark, args.feeds), feed) for feed in feeds
        }
    return read_staging(spark, args.feeds, feeds)


def _open_warehouse(spark: SparkSession, args: Namespace) -> Warehouse:
    return Warehouse(spark, args.schema, args.location)


def _get_year_range(args: Namespace) -> range | None:
    return range(args.years[0], args.years[1] + 1) if args.years else None
