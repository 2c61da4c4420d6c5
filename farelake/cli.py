"""Run the lakehouse pipeline, publish its datasets and query its tables."""

import argparse
import inspect
from collections.abc import Sequence
from dataclasses import replace
from datetime import date
from pathlib import Path

from pyspark.sql import DataFrame

from farelake.analytics.dashboard import publish
from farelake.functions.time import Period
from farelake.plans.bronze import INITIAL_BACKFILL
from farelake.plans.catalog import register_tables
from farelake.plans.lakehouse import Lakehouse, Sources
from farelake.queries.listing import get_all_queries
from farelake.session import build_session
from farelake.sources.feed import (
    SETTING_PREFIX,
    BrokerFeed,
    TableFeed,
    as_broker_records,
)
from farelake.storage.compaction import TARGET_FILE_BYTES, list_superseded_folders

_MAX_DISPLAY_ROWS = 40


def main(argv: Sequence[str] | None = None) -> None:
    options = _build_parser().parse_args(argv)
    options.command(options)


def _run(options: argparse.Namespace) -> None:
    """Process all new input through the bronze, silver and gold layers, then exit."""
    lakehouse = replace(
        _build_lakehouse(options), keep_dead_letters=options.keep_dead_letters
    )
    table_feed = options.messages and TableFeed(options.messages)
    feed = table_feed or BrokerFeed.from_session(lakehouse.spark)
    if not feed:
        raise SystemExit(
            f"give --messages, or name a broker in the settings {SETTING_PREFIX}*"
        )
    sources = Sources(options.maps, options.history, feed, options.backfill)
    lakehouse.run(sources, options.full_refresh)
    if options.register is not None:
        register_tables(lakehouse, options.register)
    _write_or_show(lakehouse.inventory())


def _status(options: argparse.Namespace) -> None:
    """Show the latest flow runs and data quality rule results."""
    lakehouse = _build_lakehouse(options)
    runs = lakehouse.progress().filter("entry = 'run'").drop("entry", "batch_id")
    _write_or_show(runs.orderBy("started_at", ascending=False))
    _write_or_show(lakehouse.silver.rule_outcomes())
    _write_or_show(lakehouse.ledger.read().orderBy("run_no", ascending=False))


def _compact(options: argparse.Namespace) -> None:
    """Compact small files in the growing tables and list the superseded folders."""
    lakehouse = _build_lakehouse(options)
    _write_or_show(lakehouse.compact(options.file_megabytes << 20))
    for table in lakehouse.growing_tables():
        for folder in list_superseded_folders(table):
            print(folder)


def _erase(options: argparse.Namespace) -> None:
    """Erase the requested passengers' PII from every stored table, now and in future runs."""
    lakehouse = _build_lakehouse(options)
    lakehouse.erasure().erase(lakehouse.spark.read.parquet(options.requests))


def _replay(options: argparse.Namespace) -> None:
    """Stage repaired dead letters, propagate them to gold, and count the outcomes."""
    lakehouse = _build_lakehouse(options)
    lakehouse.replay.replay(
        as_broker_records(lakehouse.spark.read.parquet(options.repairs))
    )
    _write_or_show(
        lakehouse.replay.outcomes.read().groupBy("outcome", "fact_change").count()
    )


def _publish(options: argparse.Namespace) -> None:
    """Rebuild the five dashboard datasets from the gold tables."""
    lakehouse = _build_lakehouse(options)
    period = Period(options.start_date, options.end_date)
    folder = options.output or lakehouse.datasets
    _write_or_show(publish(lakehouse.spark, lakehouse.gold.folder, period, folder))


def _sql(options: argparse.Namespace) -> None:
    """Run a Spark SQL file against the gold tables. It may use :start_date and :end_date."""
    statement = options.file.read_text(encoding="utf-8")
    date_params = _get_provided_options(options, "start_date", "end_date")
    _write_or_show(
        _build_lakehouse(options).gold.sql(statement, **date_params), options.output
    )


def _query(options: argparse.Namespace) -> None:
    """Run a built-in query against a folder of input tables."""
    query = get_all_queries()[options.name]
    kwargs = _get_provided_options(options, "start_date", "end_date", "folder")
    if unsupported := sorted(kwargs.keys() - inspect.signature(query).parameters):
        raise SystemExit(f"{options.name} takes no {' or '.join(unsupported)}")
    _write_or_show(
        query(build_session(options.cores), options.data, **kwargs), options.output
    )


def _list(options: argparse.Namespace) -> None:
    """List the built-in queries."""
    for name, query in sorted(get_all_queries().items()):
        print(f"{name:32}{inspect.getdoc(query).splitlines()[0]}")


def _build_lakehouse(options: argparse.Namespace) -> Lakehouse:
    return Lakehouse(build_session(options.cores), options.root)


def _get_provided_options(options: argparse.Namespace, *names: str) -> dict:
    return {name: getattr(options, name) for name in names if getattr(options, name)}


def _write_or_show(df: DataFrame, output: str | None = None) -> None:
    if output:
        df.write.parquet(output)
    else:
        df.show(_MAX_DISPLAY_ROWS, truncate=40)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="farelake", description=__doc__)
    parser.add_argument(
        "--cores", type=int, help="run on this many cores of this machine"
    )
    subparsers = parser.add_subparsers(required=True)

    def add(name: str, handler) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(command=handler)
        return subparser

    run = add("run", _run)
    status = add("status", _status)
    datasets = add("publish", _publish)
    sql = add("sql", _sql)
    query = add("query", _query)
    compact = add("compact", _compact)
    erase = add("erase", _erase)
    replay = add("replay", _replay)
    add("list", _list)

    for command in (run, status, datasets, sql, compact, erase, replay):
        command.add_argument(
            "--root", required=True, help="the folder of the lakehouse"
        )
    for command in (datasets, sql, query):
        for date_flag in ("--start-date", "--end-date"):
            command.add_argument(
                date_flag, type=date.fromisoformat, required=command is datasets
            )
    for command in (sql, query):
        command.add_argument(
            "--output", help="a new Parquet folder for the whole result"
        )

    run.add_argument(
        "--maps", required=True, help="the landing folder of reference files"
    )
    run.add_argument(
        "--history", required=True, help="the landing folder of history files"
    )
    run.add_argument(
        "--backfill", default=INITIAL_BACKFILL, help="history is staged once per name"
    )
    run.add_argument(
        "--messages", help="a Parquet table of messages, in place of a broker"
    )
    run.add_argument(
        "--full-refresh", action="store_true", help="rebuild silver and gold"
    )
    run.add_argument(
        "--register",
        nargs="?",
        const="",
        metavar="PREFIX",
        help="name the tables in the catalog",
    )
    run.add_argument(
        "--keep-dead-letters", action="store_true", help="store unusable messages"
    )
    compact.add_argument("--file-megabytes", type=int, default=TARGET_FILE_BYTES >> 20)
    erase.add_argument(
        "--requests", required=True, help="a Parquet table of erasure requests"
    )
    replay.add_argument(
        "--repairs", required=True, help="a Parquet table of repaired messages"
    )
    datasets.add_argument(
        "--output", help="the folder of the datasets; by default under --root"
    )
    sql.add_argument("file", type=Path)
    query.add_argument("name", choices=sorted(get_all_queries()), metavar="name")
    query.add_argument("--data", required=True, help="the folder of input tables")
    query.add_argument("--folder", help="where a job keeps its tables between runs")
    return parser
