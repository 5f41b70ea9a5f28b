"""Command-line interface: `python -m exportlake <command> ...`, or `__main__.py` under `spark-submit`."""

from __future__ import annotations

import inspect
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession

from exportlake import queries, sizing
from exportlake.operators import export_windows
from exportlake.operators.results import json_record, disambiguate_names
from exportlake.plans import change_export, full_export, reporting, scans
from exportlake.plans.roll_forward import roll_forward
from exportlake.queries.workspace import feed
from exportlake.sources.catalog import ExportCatalog
from exportlake.sources.datasets import load
from exportlake.sources.export_root import ExportRoot
from exportlake.staging import job_scope
from exportlake.streaming import refresh
from exportlake.tables import FULL_EXPORT, TABLES

_REFRESH_JOBS = {"full": refresh.SnapshotRefresh, "changes": refresh.ChangeRefresh}
_TABLES = {table.name: table for table in TABLES}
_QUERY_OPTIONS = ("day", "instant", "location")


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command, and show or save its result."""
    arguments = _build_parser().parse_args(argv)
    if arguments.command == "list":
        for name, query in queries.get_named_queries().items():
            print(f"{name:30}{inspect.getdoc(query).splitlines()[0]}")
        return

    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    spark = (
        SparkSession.builder.appName("exportlake")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )
    with job_scope(spark):
        result = arguments.run(spark, arguments)
        if arguments.json or arguments.output:
            result = result.toDF(*disambiguate_names(result.columns))
        if arguments.json:
            result = result.select(json_record(result.schema.fields).alias("record"))
        if arguments.output:
            result.write.save(arguments.output, "text" if arguments.json else "parquet")
        else:
            result.show(truncate=300 if arguments.json else 60)


def _full_run(spark: SparkSession, arguments: Namespace) -> DataFrame:
    """Run a full export of both tables and build the daily report."""
    tables = (
        load(spark, arguments.data, name) for name in ("customer_order", "item_catalog")
    )
    options = (arguments.day, arguments.database, arguments.as_of, arguments.run_id)
    return full_export.run_full_export(
        ExportRoot(spark, arguments.root), *tables, *options
    )


def _change_run(spark: SparkSession, arguments: Namespace) -> DataFrame:
    """Run the incremental exports and build the daily report for each run."""

    def build_feed(name: str) -> change_export.TableFeed:
        table_feed = feed(spark, arguments.data, _TABLES[name])
        runs = (
            export_windows.without_gaps(table_feed.runs)
            if arguments.without_gaps
            else table_feed.runs
        )
        return replace(
            table_feed,
            runs=[
                run
                for run in runs
                if arguments.until is None or run.day <= arguments.until
            ],
        )

    feeds = [build_feed(name) for name in _TABLES if arguments.table in (None, name)]
    return change_export.run_change_export(
        ExportRoot(spark, arguments.root), feeds, arguments.database
    )


def _roll_forward(spark: SparkSession, arguments: Namespace) -> DataFrame:
    """Create a new snapshot by applying change files to an earlier one."""
    root = _require_existing_root(spark, arguments.root)
    table = _TABLES[arguments.table]
    base_id = arguments.base or full_export.get_latest_snapshot_id(root, table)
    if base_id is None:
        raise SystemExit(f"{table.name} has no finished snapshot in {root.path}")
    export_id = roll_forward(
        root,
        table,
        base_id,
        arguments.until,
        arguments.allow_gaps,
        arguments.quarantine,
    )
    return sizing.create_control_df(
        spark, [(table.name, export_id)], "table_name string, export_id string"
    )


def _refresh(spark: SparkSession, arguments: Namespace) -> DataFrame:
    """Report on the exports completed since the last refresh."""
    root = _require_existing_root(spark, arguments.root)
    job = _REFRESH_JOBS[arguments.mode](
        root, f"{root.path}/refresh", arguments.database
    )
    notifications = root.notice_stream(job.export_type)
    if arguments.every:
        job.start(notifications, processingTime=arguments.every).awaitTermination()
    return job.run(notifications)


def _sql(spark: SparkSession, arguments: Namespace) -> DataFrame:
    """Query the exported tables customer_order and item."""
    catalog = ExportCatalog(
        _require_existing_root(spark, arguments.root), arguments.database
    )
    if arguments.mode == "full":
        scans.register_current_snapshots(catalog, catalog.root.notices(FULL_EXPORT))
    else:
        for table in TABLES:
            catalog.ensure_change_log(table)
    history_path = arguments.history or f"{catalog.root.path}/results/queries"
    return reporting.run_sql(
        catalog.sql_session(), arguments.text, arguments.parameters, history_path
    )


def _query(spark: SparkSession, arguments: Namespace) -> DataFrame:
    """Run a named query."""
    query = queries.get_named_queries()[arguments.name]
    options = {
        name: value for name in _QUERY_OPTIONS if (value := getattr(arguments, name))
    }
    for name in options:
        if name not in inspect.signature(query).parameters:
            raise SystemExit(f"{arguments.name} takes no --{name}")
    return query(spark, arguments.data, **options)


def _require_existing_root(spark: SparkSession, path: str) -> ExportRoot:
    """Return the export root, or exit if it is missing so a mistyped path is not treated as an empty root."""
    root = ExportRoot(spark, path)
    if not root.files.exists(root.path):
        raise SystemExit(f"There is no export root at {root.path}")
    return root


def _parse_timestamp(text: str) -> datetime:
    parsed = datetime.fromisoformat(text)
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=UTC)


def _build_parser() -> ArgumentParser:
    data, root, database, mode = (ArgumentParser(add_help=False) for _ in range(4))
    data.add_argument("--data", required=True, help="folder with the Parquet datasets")
    root.add_argument("--root", required=True, help="export root")
    database.add_argument("--database", help="database for the registered tables")
    mode.add_argument(
        "--mode",
        required=True,
        choices=_REFRESH_JOBS,
        help="what the root's exports hold",
    )

    parser = ArgumentParser(
        prog="exportlake", description="Analytics on exports of key-value tables."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="List the named queries.")

    def add_command(
        name: str, handler: Callable, *parents: ArgumentParser
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__, parents=parents
        )
        subparser.add_argument(
            "--output", help="new folder for the whole result (default: show some rows)"
        )
        subparser.add_argument(
            "--json",
            action="store_true",
            help="give JSON records instead of Parquet rows",
        )
        subparser.set_defaults(run=handler)
        return subparser

    full_run_parser = add_command("full-run", _full_run, data, root, database)
    full_run_parser.add_argument(
        "--day", type=date.fromisoformat, help="report day (default: today in UTC)"
    )
    full_run_parser.add_argument(
        "--as-of",
        type=_parse_timestamp,
        help="the instant that the tables show (default: now)",
    )
    full_run_parser.add_argument(
        "--run-id",
        help="a name for this run; with the same name, its exports are reused",
    )

    change_run_parser = add_command("change-run", _change_run, data, root, database)
    change_run_parser.add_argument(
        "--table", choices=_TABLES, help="the one table to export (default: both)"
    )
    change_run_parser.add_argument(
        "--until", type=date.fromisoformat, help="last day whose runs are done"
    )
    change_run_parser.add_argument(
        "--without-gaps", action="store_true", help="start windows at the previous run"
    )

    roll_forward_parser = add_command("roll-forward", _roll_forward, root)
    roll_forward_parser.add_argument("--table", required=True, choices=_TABLES)
    roll_forward_parser.add_argument(
        "--base", help="id of the snapshot to start from (default: the newest)"
    )
    roll_forward_parser.add_argument(
        "--until",
        type=_parse_timestamp,
        help="the new snapshot's instant (default: the last window's end)",
    )
    roll_forward_parser.add_argument(
        "--allow-gaps",
        action="store_true",
        help="go on although some writes were never exported",
    )
    roll_forward_parser.add_argument(
        "--quarantine", help="where to set bad lines aside (default: fail on them)"
    )

    refresh_parser = add_command("refresh", _refresh, root, database, mode)
    refresh_parser.add_argument(
        "--every", help="keep watching, at an interval such as '1 minute'"
    )

    sql_parser = add_command("sql", _sql, root, database, mode)
    sql_parser.add_argument(
        "--history",
        help="where statement and result are kept (default: in the root's results)",
    )
    sql_parser.add_argument("text")
    sql_parser.add_argument("parameters", nargs="*", help="values for the ? marks")

    query_parser = add_command("query", _query, data)
    query_parser.add_argument(
        "name",
        choices=queries.get_named_queries(),
        metavar="name",
        help="see the list command",
    )
    query_parser.add_argument("--day", type=date.fromisoformat, help="report day")
    query_parser.add_argument(
        "--instant",
        type=_parse_timestamp,
        help="point in time, in UTC unless it has an offset",
    )
    query_parser.add_argument(
        "--location",
        help="where the query keeps its tables (default: a new working folder)",
    )
    return parser
