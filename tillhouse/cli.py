"""Command-line interface, with one subcommand per scheduled or ad hoc operation."""

import argparse
import inspect
import logging
from collections import defaultdict
from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame

from tillhouse.bronze.ingest import get_completed_files, load_files, build_load_report
from tillhouse.clock import utc_now
from tillhouse.gold.backup import export_gold, restore_gold
from tillhouse.measures.api import evaluate
from tillhouse.measures.periods import NAMED_PERIODS
from tillhouse.ml.registry import read_clv_versions
from tillhouse.plans.catalog import DERIVED_TABLES
from tillhouse.plans.full_run import run_warehouse
from tillhouse.plans.incremental_run import run_increment
from tillhouse.plans.jobs import JOBS
from tillhouse.plans.warehouse import Warehouse
from tillhouse.reports.adhoc import run_query
from tillhouse.session import build_session
from tillhouse.silver.history import snapshot_customers
from tillhouse.silver.incremental import merge_new_loads
from tillhouse.sources.feeds import FEEDS
from tillhouse.sources.landing import read_landing_folder
from tillhouse.sources.store import Store
from tillhouse.streaming.bronze import ingest_folder

MAX_DISPLAY_ROWS = 50
_LINEAGE_DISPLAY_COLUMNS = (
    "source_file",
    "status",
    "rows_loaded",
    "rows_total",
    "error_message",
)
_CONTEXT_OPTIONS = ("--by", "--where", "--period", "--growth-over")

_ARGUMENTS = {
    "--data": {"required": True, "help": "the folder of the input tables"},
    "--store": {"required": True, "help": "the folder of the warehouse's own tables"},
    "--landing": {"required": True, "help": "the folder in which CSV files land"},
    "--backup": {"required": True, "help": "the folder of one backup"},
    "--as-of": {
        "type": datetime.fromisoformat,
        "help": "the time taken as now, in UTC",
    },
    "--output": {
        "help": "write all rows to this new Parquet folder instead of showing the first"
    },
    "--feed": {"nargs": "+", "choices": list(FEEDS), "default": list(FEEDS)},
    "--records-per-file": {
        "type": int,
        "help": "leave the rest of each file for later loads",
    },
    "--every": {
        "help": "keep running, with a batch at this interval, such as '5 minutes'"
    },
    "--by": {"nargs": "+", "default": [], "metavar": "ATTRIBUTE"},
    "--where": {"nargs": "+", "default": [], "metavar": "ATTRIBUTE=VALUE"},
    "--period": {"choices": list(NAMED_PERIODS)},
    "--growth-over": {
        "choices": list(NAMED_PERIODS),
        "help": "show the change since this period",
    },
    "tables": {"nargs": "+"},
    "name": {"choices": list(JOBS), "metavar": "name"},
    "measures": {"nargs": "+"},
    "query": {},
}

Command = Callable[[argparse.Namespace], int | None]
_COMMANDS: dict[Command, Sequence[str]] = {}


def _command(*arg_names: str) -> Callable[[Command], Command]:
    def register(handler: Command) -> Command:
        _COMMANDS[handler] = arg_names
        return handler

    return register


@_command("--data", "--store", "--as-of")
def run(args: argparse.Namespace) -> int:
    """Run the full pipeline from ingestion to health checks. Exits with 1 if a check fails."""
    result = run_warehouse(_store(args), args.data, args.as_of)
    _write_or_show(result.tables)
    return 1 if result.failed_checks else 0


@_command("--landing", "--data", "--store", "--as-of")
def update(args: argparse.Namespace) -> None:
    """Load the newly landed files, merge them into Silver and refresh Gold."""
    _write_or_show(run_increment(_store(args), args.data, args.landing, args.as_of))


@_command("--landing", "--store", "--feed", "--records-per-file", "--as-of")
def load(args: argparse.Namespace) -> None:
    """Load pending files into Bronze for the selected feeds (all by default)."""
    store = _store(args)
    lines = read_landing_folder(
        store.spark, args.landing, skip=get_completed_files(store)
    )
    lineage = load_files(lines, store, args.as_of, args.feed, args.records_per_file)
    _write_or_show(
        lineage.select(*_LINEAGE_DISPLAY_COLUMNS).orderBy("status", "source_file")
    )


@_command("--landing", "--store", "--every")
def watch(args: argparse.Namespace) -> None:
    """Stream files into Bronze as they arrive."""
    ingest_folder(_store(args), args.landing, every=args.every).awaitTermination()


@_command("--store", "--output")
def files(args: argparse.Namespace) -> None:
    """Show the load progress of each landed file, failures first."""
    _write_or_show(
        build_load_report(_store(args)).orderBy("status", "source_file"), args.output
    )


@_command("--store", "--output")
def versions(args: argparse.Namespace) -> None:
    """Show the registered versions of the customer lifetime value model."""
    _write_or_show(read_clv_versions(_store(args)).orderBy("created_at"), args.output)


@_command("tables", "--store")
def compact(args: argparse.Namespace) -> None:
    """Compact the given tables if fragmented by upserts. Safe while their streams are running."""
    store = _store(args)
    for name in args.tables:
        cluster_by = DERIVED_TABLES[name].cluster_by if name in DERIVED_TABLES else ()
        print(name, "compacted" if store.compact(name, cluster_by) else "left as it is")


@_command("--data", "--store")
def merge(args: argparse.Namespace) -> None:
    """Merge the records loaded since the last merge into Silver."""
    warehouse = _open_warehouse(args)
    _write_or_show(merge_new_loads(warehouse.store, warehouse.raw_tables()))


@_command("--data", "--store", "--as-of")
def snapshot(args: argparse.Namespace) -> None:
    """Update the customer address history."""
    warehouse = _open_warehouse(args)
    snapshot_customers(warehouse.store, warehouse.table("raw_customers"), args.as_of)


@_command("--store", "--backup")
def backup(args: argparse.Namespace) -> None:
    """Export the Gold tables to CSV in a new directory."""
    print("Backed up:", *export_gold(_store(args), args.backup))


@_command("--store", "--backup")
def restore(args: argparse.Namespace) -> None:
    """Overwrite the Gold tables from a backup."""
    print("Restored:", *restore_gold(_store(args), args.backup))


@_command("query", "--data", "--store", "--as-of", "--output")
def sql(args: argparse.Namespace) -> None:
    """Run a read-only SQL query against the Gold and model tables."""
    _write_or_show(run_query(_open_warehouse(args), args.query), args.output)


@_command("measures", *_CONTEXT_OPTIONS, "--data", "--store", "--as-of", "--output")
def measure(args: argparse.Namespace) -> None:
    """Evaluate named measures with optional grouping, filters and time period."""
    filters = defaultdict(list)
    for condition in args.where:
        attribute, _, value = condition.partition("=")
        filters[attribute].append(value)
    periods = NAMED_PERIODS.get(args.period), NAMED_PERIODS.get(args.growth_over)
    result = evaluate(_open_warehouse(args), args.measures, args.by, filters, *periods)
    _write_or_show(result.orderBy(*args.by) if args.by else result, args.output)


@_command("name", "--data", "--store", "--as-of", "--output")
def job(args: argparse.Namespace) -> None:
    """Run a predefined job or report."""
    store = _store(args)
    _write_or_show(
        JOBS[args.name](store.spark, args.data, store=store, as_of=args.as_of),
        args.output,
    )


@_command()
def jobs(_: argparse.Namespace) -> None:
    """List the predefined jobs and reports."""
    width = max(map(len, JOBS))
    for name, job_fn in JOBS.items():
        print(f"{name:{width}}  {inspect.getdoc(job_fn).splitlines()[0]}")


def main(argv: Sequence[str] | None = None) -> int:
    """Run the requested subcommand and return its exit code."""
    parser = argparse.ArgumentParser(prog="tillhouse")
    subparsers = parser.add_subparsers(title="commands", required=True)
    for handler, arg_names in _COMMANDS.items():
        help_text = handler.__doc__
        subparser = subparsers.add_parser(
            handler.__name__, help=help_text, description=help_text
        )
        for name in arg_names:
            subparser.add_argument(name, **_ARGUMENTS[name])
        subparser.set_defaults(command=handler, as_of=utc_now())
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tillhouse").setLevel(logging.INFO)
    return args.command(args) or 0


def _store(args: argparse.Namespace) -> Store:
    return Store(build_session(), args.store)


def _open_warehouse(args: argparse.Namespace) -> Warehouse:
    store = _store(args)
    return Warehouse(store.spark, args.data, store, args.as_of)


def _write_or_show(df: DataFrame, output_path: str | None = None) -> None:
    if output_path:
        df.write.parquet(output_path)
    else:
        df.show(MAX_DISPLAY_ROWS, truncate=False)
