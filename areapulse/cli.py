"""Command-line interface with one subcommand per scheduled or manually run job."""

import argparse
import inspect
import logging
import pkgutil
from collections.abc import Callable, Sequence
from datetime import date
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

from areapulse import plans, streaming
from areapulse.feeds import FEEDS
from areapulse.plans.dedup import deduplicate
from areapulse.plans.ingest import load_documents
from areapulse.plans.legacy import import_legacy
from areapulse.plans.maintenance import compact, describe, expire
from areapulse.plans.refresh import hourly_refresh
from areapulse.plans.reload import reload_quarantined
from areapulse.plans.silver import MODELS, PER_AREA_MODELS, refresh_silver
from areapulse.session import build_session
from areapulse.sources.folders import Folder
from areapulse.sources.inputs import (
    AREA_LIST,
    register_bronze_history,
    list_batches,
    read_area_edits,
    read_areas,
    read_bronze_tables,
    read_payloads,
)
from areapulse.sources.warehouse import Warehouse
from areapulse.streaming.landing import start_refresh_stream

Query = Callable[[SparkSession, str], DataFrame]


def discover_queries() -> dict[str, Query]:
    """Return the ``run_`` functions of all batch and streaming modules, keyed by name without the prefix."""
    modules = [
        import_module(f"{package.__name__}.{module.name}")
        for package in (plans, streaming)
        for module in pkgutil.iter_modules(package.__path__)
    ]
    return {
        name.removeprefix("run_"): function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if name.startswith("run_") and function.__module__ == module.__name__
    }


def _open_warehouse(options: argparse.Namespace) -> Warehouse:
    return Warehouse(build_session(options.master), options.warehouse, options.database)


def _prepare_warehouse(options: argparse.Namespace) -> tuple[Warehouse, DataFrame]:
    """Register any bronze history, store the area list for reports, and return the warehouse and areas."""
    warehouse = _open_warehouse(options)
    if options.history:
        register_bronze_history(warehouse, options.history)
    areas_df = warehouse.store(AREA_LIST, read_areas(warehouse.spark, options.input))
    return warehouse, (
        read_area_edits(warehouse.spark, options.input)
        if options.list_in_force
        else areas_df
    )


def _write_or_show(df: DataFrame, options: argparse.Namespace) -> None:
    if options.output:
        df.write.parquet(options.output)
    else:
        df.show(options.show)


def _refresh(options: argparse.Namespace) -> None:
    """Run the hourly job: load new documents, deduplicate bronze and rebuild silver."""
    warehouse, areas_df = _prepare_warehouse(options)
    listings = list_batches(warehouse.spark, options.input)
    payloads_df = read_payloads(warehouse.spark, options.input)
    hourly_refresh(
        warehouse,
        payloads_df,
        areas_df,
        FEEDS,
        options.models,
        options.keep_late_columns,
        listings,
    )


def _follow(options: argparse.Namespace) -> None:
    """Run the hourly job as a streaming query that processes documents as they arrive."""
    warehouse, _ = _prepare_warehouse(options)
    query = start_refresh_stream(
        warehouse,
        options.input,
        FEEDS,
        options.models,
        options.keep_late_columns,
        options.interval,
    )
    query.awaitTermination()


def _load(options: argparse.Namespace) -> None:
    """Run only the load step: append new documents to the bronze tables."""
    warehouse, areas_df = _prepare_warehouse(options)
    listings = list_batches(warehouse.spark, options.input)
    payloads_df = read_payloads(warehouse.spark, options.input)
    load_documents(warehouse, payloads_df, areas_df, listings=listings)


def _reload(options: argparse.Namespace) -> None:
    """Reload quarantined documents whose areas have since been added to the area list."""
    reload_quarantined(*_prepare_warehouse(options))


def _import(options: argparse.Namespace) -> None:
    """Append legacy bronze tables that store nulls and lists as Python repr strings."""
    warehouse = _open_warehouse(options)
    legacy_tables = read_bronze_tables(
        warehouse.spark, options.input, late_columns=True
    )
    _write_or_show(
        import_legacy(
            warehouse, legacy_tables, Folder(warehouse.spark, options.input).uri
        ),
        options,
    )


def _dedup(options: argparse.Namespace) -> None:
    """Run only the bronze deduplication step."""
    deduplicate(_open_warehouse(options), keep_late_columns=options.keep_late_columns)


def _silver(options: argparse.Namespace) -> None:
    """Run only the silver rebuild step."""
    refresh_silver(_open_warehouse(options), options.models)


def _compact(options: argparse.Namespace) -> None:
    """Compact the small files from incremental appends into a few files per day."""
    compact(_open_warehouse(options))


def _expire(options: argparse.Namespace) -> None:
    """Remove bronze rows older than the cutoff date."""
    expire(_open_warehouse(options), options.before)


def _unused(options: argparse.Namespace) -> None:
    """Print the paths that a retention job may remove."""
    for path in _open_warehouse(options).unused_paths(options.keep_versions):
        print(path)


def _describe(options: argparse.Namespace) -> None:
    """Print the tables and columns with their descriptions, as Markdown."""
    print(describe(_open_warehouse(options).snapshot()))


def _sql(options: argparse.Namespace) -> None:
    """Run a Spark SQL statement against the warehouse tables."""
    warehouse = _open_warehouse(options)
    warehouse.register_views()
    _write_or_show(warehouse.spark.sql(options.statement), options)


def _query(options: argparse.Namespace) -> None:
    """Run a named report or job against a data directory or warehouse without modifying it."""
    _write_or_show(
        discover_queries()[options.name](build_session(options.master), options.input),
        options,
    )


def _list(_: argparse.Namespace) -> None:
    """Print the name and description of each available query."""
    for name, query in sorted(discover_queries().items()):
        print(f"{name:36}{query.__doc__}")


def _build_parser() -> argparse.ArgumentParser:
    argument_specs = {
        "name": {
            "choices": sorted(discover_queries()),
            "metavar": "name",
            "help": "see the list command",
        },
        "statement": {"help": "a SELECT statement"},
        "--input": {"required": True, "help": "folder with the input tables"},
        "--warehouse": {
            "required": True,
            "help": "folder with the bronze and silver tables",
        },
        "--history": {
            "help": "folder with existing bronze tables that a new warehouse starts from"
        },
        "--database": {
            "help": "keep the tables readable by name in this database of Spark's catalog"
        },
        "--list-in-force": {
            "action": "store_true",
            "help": "take each batch's area list from area_list_changes",
        },
        "--keep-late-columns": {
            "action": "store_true",
            "help": "keep undeclared columns when deduplicating",
        },
        "--per-area": {
            "dest": "models",
            "action": "store_const",
            "const": (*MODELS, *PER_AREA_MODELS),
            "default": MODELS,
            "help": "also build the silver tables from each area's own newest batches",
        },
        "--interval": {
            "help": "such as '5 minutes'; without it, take what has landed and stop"
        },
        "--before": {
            "required": True,
            "type": date.fromisoformat,
            "help": "the first day to keep, as 2025-01-31",
        },
        "--keep-versions": {
            "type": int,
            "default": 1,
            "help": "how many versions stay readable",
        },
        "--output": {"help": "write the whole result as Parquet to this new folder"},
        "--show": {
            "type": int,
            "default": 20,
            "help": "without --output, how many rows to print",
        },
    }
    commands = {
        _refresh: "--input --warehouse --database --history --list-in-force --keep-late-columns --per-area",
        _follow: "--input --warehouse --database --history --keep-late-columns --per-area --interval",
        _load: "--input --warehouse --database --history --list-in-force",
        _reload: "--input --warehouse --database",
        _import: "--input --warehouse --database --output --show",
        _dedup: "--warehouse --database --keep-late-columns",
        _silver: "--warehouse --database --per-area",
        _compact: "--warehouse --database",
        _expire: "--warehouse --database --before",
        _unused: "--warehouse --keep-versions",
        _describe: "--warehouse",
        _sql: "statement --warehouse --output --show",
        _query: "name --input --output --show",
        _list: "",
    }
    parser = argparse.ArgumentParser(
        prog="areapulse", description="Hourly city-area snapshots on Spark."
    )
    parser.add_argument(
        "--master", help="Spark master; by default, that of spark-submit"
    )
    parser.set_defaults(database=None, history=None, list_in_force=False)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for handler, argument_names in commands.items():
        subparser = subparsers.add_parser(
            handler.__name__.lstrip("_"),
            help=handler.__doc__,
            description=handler.__doc__,
        )
        subparser.set_defaults(action=handler)
        for name in argument_names.split():
            subparser.add_argument(name, **argument_specs[name])
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("areapulse").setLevel(logging.INFO)
    options.action(options)
