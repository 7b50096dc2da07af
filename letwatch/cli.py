"""Short lets, tourist licences and residential rents, analysed with Apache Spark."""

from __future__ import annotations

import inspect
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from contextlib import nullcontext
from datetime import date, datetime
from pathlib import Path

from letwatch.plans.archive import restore_archive
from letwatch.plans.build import build
from letwatch.plans.ingest import LANDED_TABLE_BY_RAW_TABLE
from letwatch.plans.refresh import refresh
from letwatch.plans.run_lock import RunActiveError, exclusive_run
from letwatch.plans.warehouse import Warehouse
from letwatch.quality.results import DataQualityError
from letwatch.queries.catalog import all_queries
from letwatch.session import build_session
from letwatch.settings import DEFAULTS, Settings
from letwatch.sinks.store import TableStore
from letwatch.sources.landing import read_landed_lookups, landed_tables
from letwatch.streaming.jobs import JOBS

log = logging.getLogger(__name__)

# Options of `run` that are passed to the query as keyword arguments.
_QUERY_OPTIONS = ("target", "settings", "only", "snapshot", "now", "strict")


class UsageError(Exception):
    """Raised when the options are not valid for the command."""


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("letwatch").setLevel(logging.INFO)
    args = _build_parser().parse_args(argv)
    try:
        args.command(args)
    except (DataQualityError, RunActiveError, UsageError) as error:
        log.error("%s", error)
        return 1
    return 0


def _list_queries(_: Namespace) -> None:
    """List all queries with a short description of each."""
    for name, query in all_queries().items():
        print(f"{name:30}{inspect.getdoc(query).splitlines()[0]}")


def _run_query(args: Namespace) -> None:
    """Run one query on a folder of tables, and show or save its result."""
    query = all_queries()[args.query]
    options = {name: value for name in _QUERY_OPTIONS if (value := getattr(args, name))}
    if unsupported := sorted(
        options.keys() - inspect.signature(query).parameters.keys()
    ):
        raise UsageError(f"{args.query} takes no --{unsupported[0]}")
    spark = build_session(args.master)
    with (
        exclusive_run(TableStore(spark, args.target)) if args.target else nullcontext()
    ):
        result = query(spark, args.data_dir, **options)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(args.rows, truncate=60)


def _load(args: Namespace) -> None:
    """Load the files of a landing folder into the raw tables of a store."""
    store = _open_store(args)
    with exclusive_run(store):
        restore_archive(args.landing, store, args.settings.city, args.only)


def _refresh(args: Namespace) -> None:
    """Load a landing folder, rebuild and validate every table, and check freshness."""
    store = _open_store(args)
    lookups = read_landed_lookups(store.spark, args.landing)
    refresh(store, landed_tables(store.spark, args.landing), lookups, args.settings)


def _advance(args: Namespace) -> None:
    """Add a store's new snapshots to its listing fact and history, and update the other tables."""
    store = _open_store(args)
    with exclusive_run(store):
        build(Warehouse(store, args.settings), store, incremental=not args.full_refresh)


def _stream(args: Namespace) -> None:
    """Apply the Parquet files that have arrived in a feed folder to one live table."""
    store = _open_store(args)
    warehouse = Warehouse(store, args.settings, built=store)
    job = JOBS[args.job](TableStore(store.spark, f"{store.root}/live"), warehouse)
    job.catch_up(args.feed, args.files_per_batch)
    if args.output:
        job.read().write.parquet(args.output)


def _open_store(args: Namespace) -> TableStore:
    return TableStore(build_session(args.master), args.store)


def _load_settings(path: str) -> Settings:
    return Settings.from_toml(Path(path).read_text(encoding="utf-8"))


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="letwatch", description=__doc__)
    parser.add_argument("--master", help="Spark master, unless spark-submit sets it")
    subparsers = parser.add_subparsers(required=True)

    def add_command(
        name: str, handler: Callable[[Namespace], None], *folders: str
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(command=handler)
        for folder in folders:
            subparser.add_argument(folder, help=f"the {folder} folder")
        return subparser

    add_command("list", _list_queries)
    load_parser = add_command("load", _load, "landing", "store")
    load_parser.add_argument(
        "--only", choices=LANDED_TABLE_BY_RAW_TABLE, help="load just this raw table"
    )
    refresh_parser = add_command("refresh", _refresh, "landing", "store")
    advance_parser = add_command("advance", _advance, "store")
    advance_parser.add_argument(
        "--full-refresh", action="store_true", help="take in late rows too"
    )

    stream_parser = add_command("stream", _stream, "feed", "store")
    stream_parser.add_argument(
        "job", choices=JOBS, help="the table to keep, beneath <store>/live"
    )
    stream_parser.add_argument(
        "--files-per-batch", type=int, help="by default, all that have arrived"
    )
    stream_parser.add_argument(
        "--output", help="a new folder for the current table as plain Parquet"
    )

    run_parser = add_command("run", _run_query)
    run_parser.add_argument(
        "query", choices=all_queries(), metavar="query", help="a name from `list`"
    )
    run_parser.add_argument("data_dir", help="the folder of input tables")
    run_parser.add_argument(
        "--target", help="where a query that stores tables puts them"
    )
    run_parser.add_argument("--only", help="the one table to load or build")
    run_parser.add_argument(
        "--snapshot", type=date.fromisoformat, help="instead of the newest"
    )
    run_parser.add_argument(
        "--now", type=datetime.fromisoformat, help="when freshness is judged, in UTC"
    )
    run_parser.add_argument(
        "--strict", action="store_true", help="fail if a check ends in an error"
    )
    run_parser.add_argument("--output", help="a new folder for the result as Parquet")
    run_parser.add_argument(
        "--rows", type=int, default=40, help="how many rows to show"
    )

    for command_parser in (
        load_parser,
        refresh_parser,
        advance_parser,
        stream_parser,
        run_parser,
    ):
        default = None if command_parser is run_parser else DEFAULTS
        command_parser.add_argument(
            "--settings", type=_load_settings, default=default, help="a TOML file"
        )
    return parser
