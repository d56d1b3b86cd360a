"""Build and maintain a dimensional warehouse from flat exports."""

import inspect
import sys
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import datetime
from importlib import import_module
from pkgutil import walk_packages

from pyspark.sql import DataFrame, SparkSession

from starloom import plans, streaming
from starloom.model.operational import CHANGE_FEED
from starloom.model.staging import EXPORT_ROWS
from starloom.operators.frames import Tables
from starloom.operators.verification import ConstraintError
from starloom.plans.ingest.job import build_from_csv
from starloom.plans.normalise.job import load_report, normalise, normalise_strictly
from starloom.plans.tracking.job import (
    REJECTED_CHANGES_TABLE,
    apply_feed,
    apply_valid_changes,
    change_report,
)
from starloom.plans.warehouse.load import create_empty_warehouse, load, warehouse_totals
from starloom.plans.warehouse.sync import catch_up, sync, sync_incremental
from starloom.runtime.scratch import outputs_in, scratch_scope
from starloom.runtime.session import build_session
from starloom.sources.inputs import read_snapshot
from starloom.sources.store import Store, Version

Query = Callable[[SparkSession, str], DataFrame]


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command. Return 1 if a constraint violation or missing input prevents publishing."""
    args = _build_parser().parse_args(argv)
    if args.command is None:
        for name, query in discover_queries().items():
            print(f"{name:32}{_summary(query)}")
        return 0
    spark = SparkSession.getActiveSession() or build_session()
    try:
        with scratch_scope(spark):
            args.command(spark, args)
    except (ConstraintError, FileNotFoundError) as error:
        print(f"nothing was published: {error}", file=sys.stderr)
        return 1
    return 0


def discover_queries() -> dict[str, Query]:
    """Return the public functions of the warehouse's ``queries`` modules, keyed by name."""
    module_names = [
        module_info.name
        for package in (plans, streaming)
        for module_info in walk_packages(package.__path__, f"{package.__name__}.")
    ]
    return {
        name: function
        for module_name in module_names
        if module_name.endswith(".queries")
        for name, function in inspect.getmembers(
            import_module(module_name), inspect.isfunction
        )
        if function.__module__ == module_name and not name.startswith("_")
    }


def _build(spark: SparkSession, args: Namespace) -> None:
    """Build a warehouse from a directory of CSV files, via staging and normalised tables."""
    paths = args.csv_folder, args.output
    _show_report(
        warehouse_totals(build_from_csv(spark, *paths, args.run_time, args.date_format))
    )


def _normalise(spark: SparkSession, args: Namespace) -> None:
    """Split a flat Parquet export into the eight normalised tables."""
    export_df = spark.read.schema(EXPORT_ROWS.schema).parquet(args.export)
    store = Store(spark, args.output)
    if not args.strict:
        _show_report(
            load_report(normalise(export_df, store, args.run_time, args.caseless))
        )
        return
    report_df = normalise_strictly(
        export_df, store, Store(spark, args.strict), args.run_time
    )
    _show_report(report_df)
    if not report_df.first().published:
        raise SystemExit(
            f"nothing was published: some rows were refused; see {args.strict}"
        )


def _track(spark: SparkSession, args: Namespace) -> None:
    """Apply a Parquet change feed to the normalised tables and timestamp the changed rows."""
    before = _read_operational_tables(spark, args.source)
    feed_df = _read_change_feed(spark, args.feed)
    apply_changes = apply_valid_changes if args.strict else apply_feed
    after = apply_changes(before, feed_df, Store(spark, args.output))
    if args.strict:
        _show_report(
            after[REJECTED_CHANGES_TABLE].groupBy("table_name", "reason").count()
        )
        feed_df = feed_df.join(after[REJECTED_CHANGES_TABLE], "change_id", "left_anti")
    _show_report(change_report(before, feed_df, after))


def _create(spark: SparkSession, args: Namespace) -> None:
    """Create an empty warehouse to be populated by a sync."""
    create_empty_warehouse(Store(spark, args.warehouse))


def _load(spark: SparkSession, args: Namespace) -> None:
    """Rebuild a warehouse from the normalised tables."""
    source = _read_operational_tables(spark, args.source)
    _show_report(warehouse_totals(load(source, Store(spark, args.warehouse))))


def _sync(spark: SparkSession, args: Namespace) -> None:
    """Merge the normalised tables into a warehouse."""
    source = _read_operational_tables(spark, args.source)
    store = Store(spark, args.warehouse)
    if args.feed:
        sync_run = sync_incremental(source, _read_change_feed(spark, args.feed), store)
    elif args.catch_up and isinstance(source, Version):
        sync_run = catch_up(source, store)
    else:
        sync_run = sync(source, store, args.restate)
    _show_report(sync_run.report())
    sync_run.require_published()


def _status(spark: SparkSession, args: Namespace) -> None:
    """Show a store's version, state, table row counts and unused directories."""
    store = Store(spark, args.store)
    version = store.current()
    print(f"version {version.number}, state {version.state}")
    for name in version:
        print(f"{name}: {version.row_count(name)} rows")
    for path in store.unused_folders():
        print(f"unused {path}")


def _run(spark: SparkSession, args: Namespace) -> None:
    """Run a built-in query on a data directory and write the result to a new Parquet directory."""
    queries = discover_queries()
    if args.query not in queries:
        raise SystemExit(f"there is no query {args.query}; see 'starloom list'")
    with outputs_in(args.stores or f"{args.output.rstrip('/')}_stores"):
        queries[args.query](spark, args.data_dir).write.parquet(args.output)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="starloom", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(name: str, handler: Callable, *positionals: str) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=_summary(handler), description=_summary(handler)
        )
        subparser.set_defaults(command=handler)
        for positional in positionals:
            subparser.add_argument(positional)
        return subparser

    build_parser = add_command("build", _build, "csv_folder", "output")
    build_parser.add_argument(
        "--date-format",
        action="append",
        default=[],
        help="find columns by header, and accept dates like dd/MM/yyyy; may be repeated",
    )
    normalise_parser = add_command("normalise", _normalise, "export", "output")
    normalise_mode = normalise_parser.add_mutually_exclusive_group()
    normalise_mode.add_argument(
        "--caseless", action="store_true", help="ignore case and trailing spaces"
    )
    normalise_mode.add_argument(
        "--strict",
        metavar="FINDINGS",
        help="load all rows or none, and write those that break a key to this store",
    )
    for command_parser in (build_parser, normalise_parser):
        command_parser.add_argument(
            "--run-time",
            type=datetime.fromisoformat,
            default=datetime.now(),
            help="the stamp of all loaded rows; give a stopped build the same one to resume it",
        )
    add_command("track", _track, "source", "feed", "output").add_argument(
        "--strict",
        action="store_true",
        help="set aside changes that break a key or a text length",
    )
    add_command("create", _create, "warehouse")
    add_command("load", _load, "source", "warehouse")
    sync_mode = add_command(
        "sync", _sync, "source", "warehouse"
    ).add_mutually_exclusive_group()
    sync_mode.add_argument(
        "--feed", help="compare only what these changes since the last sync affect"
    )
    sync_mode.add_argument(
        "--catch-up", action="store_true", help="compare only newly tracked rows"
    )
    sync_mode.add_argument(
        "--restate", action="store_true", help="also correct loaded facts"
    )
    add_command("status", _status, "store")
    add_command("run", _run, "query", "data_dir", "output").add_argument(
        "--stores",
        help="the folder for tables that the query publishes (default: OUTPUT_stores)",
    )
    subparsers.add_parser("list", help="List the ready-made queries.").set_defaults(
        command=None
    )
    return parser


def _read_operational_tables(spark: SparkSession, path: str) -> Tables:
    """Read the normalised tables from a store, falling back to a plain data directory."""
    version = Store(spark, path).current()
    return version if version.number else read_snapshot(spark, path)


def _read_change_feed(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(CHANGE_FEED.schema).parquet(path)


def _summary(function: Callable) -> str:
    return inspect.getdoc(function).splitlines()[0]


def _show_report(report_df: DataFrame) -> None:
    report_df.orderBy("table_name").show(truncate=False)
