"""Command-line interface with one subcommand per job, for scheduled or manual runs."""

import argparse
import inspect
import json
import logging
import typing
from collections.abc import Callable, Sequence
from datetime import date
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from duebook import schemas
from duebook.catalog import Query, discover_queries
from duebook.plans import (
    backfill,
    change_log,
    daily_sync,
    export,
    extract,
    live_extract,
    loads,
    maintenance,
    merge,
    strict_load,
)
from duebook.plans.owners import OwnerDimension
from duebook.plans.versions import TaskVersions
from duebook.reports import dashboard
from duebook.session import build_session
from duebook.sketches.distinct import overdue_summaries, overdue_summary_table
from duebook.sources.client import Credentials
from duebook.sources.rest import Api
from duebook.sources.transports import HttpTransport
from duebook.storage.database import Database, TableDefinition
from duebook.storage.landing import TASKS
from duebook.storage.scratch import scratch_scope
from duebook.storage.warehouse import CURRENT_STATE, Warehouse
from duebook.streaming import activity, alerts, completions, ingest, sessions, state

Options = argparse.Namespace

STREAMS = {
    "page_ingest": ingest.PageIngest,
    "daily_snapshot": ingest.SnapshotHistory,
    "current_state": state.CurrentState,
    "project_status_counts": state.ProjectStatusCounts,
    "hourly_activity": activity.HourlyActivity,
    "activity_with_cutoff": activity.ActivityWithCutoff,
    "owner_sessions": sessions.OwnerSessions,
    "overdue_alerts": alerts.OverdueAlerts,
    "completion_times": completions.CompletionTimes,
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run a subcommand. DataFrames are shown or written to `--output`; any other result is printed as JSON."""
    options = _build_parser().parse_args(argv)
    if options.run is None:
        for name, query in discover_queries().items():
            print(f"{name}: {_get_docstring_summary(query)}")
        return

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("duebook").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session()
    with scratch_scope(spark):
        result = options.run(spark, options)
        if not isinstance(result, DataFrame):
            print(json.dumps(result, default=str))
        elif options.output:
            result.write.parquet(options.output)
        else:
            result.show(truncate=40)
    if getattr(options, "register", None):
        _get_warehouse(spark, options).register(options.register)


def _sync(spark: SparkSession, options: Options):
    """Run or resume the daily load of the current-state and history tables."""
    return daily_sync.sync_day(
        _get_warehouse(spark, options),
        options.run_date,
        lambda *_: _extract(spark, options),
        options.stop_before,
    )


def _extract(spark: SparkSession, options: Options):
    """Extract one resource to the landing zone, from saved responses or the live API."""
    warehouse = _get_warehouse(spark, options)
    run_date = options.run_date
    resource = getattr(options, "resource", TASKS)
    if options.pages:
        responses = spark.read.schema(schemas.API_RESPONSES).parquet(options.pages)
        return extract.land_saved(
            responses,
            warehouse,
            run_date,
            resource,
            require_complete=not options.allow_gaps,
        )
    api = Api(
        HttpTransport(options.api, options.connections), Credentials.from_environment()
    )
    if resource != TASKS or not options.sweeps:
        return extract.scan_and_land(api, warehouse, run_date, resource)
    start_urls = api.whole_listing(spark, TASKS)
    return live_extract.land_live(
        api, start_urls, warehouse, run_date, options.sweeps, not options.allow_gaps
    )


def _backfill(spark: SparkSession, options: Options):
    """Backfill the history table from landings, resuming any earlier attempt."""
    return backfill.backfill(
        _get_warehouse(spark, options),
        _read_landings(spark, options),
        options.first,
        options.last,
    )


def _catch_up(spark: SparkSession, options: Options):
    """Load the landed run dates that are missing from the history table."""
    return backfill.catch_up(
        _get_warehouse(spark, options), _read_landings(spark, options)
    )


def _strict_load(spark: SparkSession, options: Options):
    """Load each run date atomically, rejecting its load if any document is invalid."""
    results = strict_load.load_strictly(
        _get_warehouse(spark, options), _read_landings(spark, options, options.days)
    )
    return [result._asdict() for result in results]


def _derive(spark: SparkSession, options: Options):
    """Update the task versions, owner dimension, change log and overdue summaries from landings."""
    warehouse = _get_warehouse(spark, options)
    all_landings = _read_landings(spark, options)
    selected_landings = _read_landings(spark, options, options.days)
    OwnerDimension(warehouse).upsert(selected_landings)
    overdue_summary_table(warehouse).replace_days(overdue_summaries(selected_landings))
    change_log.write_change_log(warehouse, all_landings, options.days)
    versions = TaskVersions(warehouse)
    days_to_skip = (
        set(versions.merged_days()) - set(options.days) if options.days else set()
    )
    return versions.merge(
        all_landings.filter(~col("run_date").isin(list(days_to_skip)))
    )


def _upsert(spark: SparkSession, options: Options):
    """Upsert landed documents into the current-state table."""
    return merge.upsert_landings(
        _get_warehouse(spark, options), _read_landings(spark, options)
    )


def _merge(spark: SparkSession, options: Options):
    """Merge a change feed into the current-state table."""
    changes = spark.read.schema(schemas.TASK_CHANGES).parquet(options.path)
    return merge.merge_changes(_get_warehouse(spark, options), changes)


def _load_staged(spark: SparkSession, options: Options):
    """Overwrite the current-state table with flat rows staged by another tool."""
    return loads.load_staged(
        _get_warehouse(spark, options),
        spark.read.schema(schemas.STAGED_TASKS).parquet(options.path),
    )


def _drop_days(spark: SparkSession, options: Options):
    """Drop snapshot dates from the history table."""
    maintenance.drop_days(_get_warehouse(spark, options), options.days)
    return options.days


def _retain(spark: SparkSession, options: Options):
    """Downsample old history to one snapshot per week."""
    return maintenance.apply_retention(
        _get_warehouse(spark, options), options.recent_days
    )


def _repair(spark: SparkSession, options: Options):
    """Remove duplicate rows from the history table."""
    return maintenance.repair_repeats(_get_warehouse(spark, options))


def _export(spark: SparkSession, options: Options):
    """Export the current-state and history tables to the database at DUEBOOK_DB_URL."""
    warehouse = _get_warehouse(spark, options)
    database = _get_database(spark, options)
    if not warehouse.current_state.exists():
        raise SystemExit(f"There is no warehouse at {warehouse.root}")
    return export.export_tables(
        database, warehouse.current_state.read(), warehouse.history.read(options.days)
    )


def _load_database(spark: SparkSession, options: Options):
    """Run or resume a direct load of one day's landing into the database at DUEBOOK_DB_URL."""
    landings = _read_landings(spark, options, [options.run_date])
    return export.load_day(
        _get_database(spark, options),
        _get_warehouse(spark, options),
        landings,
        options.run_date,
    )


def _dashboard(spark: SparkSession, options: Options):
    """Query the dashboard datasets, or one project's status matrix, from the warehouse."""
    warehouse = _get_warehouse(spark, options)
    if options.project is not None:
        return dashboard.status_matrix(warehouse.current_state.read(), options.project)
    return dashboard.dashboard_datasets(
        warehouse.history.read(), warehouse.current_state.read()
    )


def _database_dashboard(spark: SparkSession, options: Options):
    """Query the dashboard datasets, or one project's status matrix, from the database at DUEBOOK_DB_URL."""
    database = _get_database(spark, options)
    if options.project is not None:
        return dashboard.status_matrix(
            database.read(CURRENT_STATE.name, "id"), options.project
        )
    return dashboard.database_datasets(database)


def _stream(spark: SparkSession, options: Options):
    """Run a streaming job on the files in a directory, once or at a trigger interval."""
    warehouse = _get_warehouse(spark, options)
    job = STREAMS[options.job](spark, f"{warehouse.root}/streams/{options.job}")
    if isinstance(job, state.ProjectStatusCounts):
        job.start_from(warehouse.current_state.read())
    job.watch(
        options.inbox, **({"processingTime": options.every} if options.every else {})
    ).awaitTermination()
    return job.read()


def _query(spark: SparkSession, options: Options):
    """Run a named query against a data directory."""
    query = discover_queries()[options.name]
    return query(
        spark,
        options.data,
        **dict(_parse_query_argument(query, setting) for setting in options.set),
    )


def _parse_query_argument(query: Query, setting: str) -> tuple[str, object]:
    """Parse `name=value` using the query's type hints; list values are comma-separated."""
    name, _, raw_value = setting.partition("=")
    param_names = list(inspect.signature(query).parameters)[2:]
    if name not in param_names:
        raise SystemExit(
            f"{query.__name__} has no parameter {name!r}; it takes: {', '.join(param_names) or 'none'}"
        )
    type_hint = typing.get_type_hints(query)[name]
    value_type = (typing.get_args(type_hint) or [type_hint])[0]
    parse = date.fromisoformat if value_type is date else value_type
    return name, (
        [parse(part) for part in raw_value.split(",")]
        if typing.get_origin(type_hint) is Sequence
        else parse(raw_value)
    )


def _get_warehouse(spark: SparkSession, options: Options) -> Warehouse:
    return Warehouse(spark, options.warehouse)


def _get_database(spark: SparkSession, options: Options) -> Database:
    raw_definitions = (
        json.loads(Path(options.definitions).read_text(encoding="utf-8"))
        if options.definitions
        else {}
    )
    definitions = {
        table: TableDefinition(**statements)
        for table, statements in raw_definitions.items()
    }
    return Database.from_environment(spark, options.connections, definitions)


def _read_landings(
    spark: SparkSession, options: Options, run_dates: Sequence[date] | None = None
) -> DataFrame:
    if not options.landings:
        return _get_warehouse(spark, options).landing.task_landings(run_dates)
    landings = spark.read.schema(schemas.TASK_LANDINGS).parquet(options.landings)
    return loads.landed_on(landings, run_dates) if run_dates else landings


def _get_docstring_summary(function: Callable) -> str:
    return inspect.getdoc(function).splitlines()[0]


def _build_parser() -> argparse.ArgumentParser:
    date_kwargs = {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"}
    warehouse_args, source_args, landing_args, database_args, output_args = (
        argparse.ArgumentParser(add_help=False) for _ in range(5)
    )
    warehouse_args.add_argument(
        "--warehouse", required=True, help="the warehouse's root folder"
    )
    warehouse_args.add_argument(
        "--register",
        metavar="DATABASE",
        help="a catalog database that follows the tables",
    )
    source_group = source_args.add_mutually_exclusive_group(required=True)
    source_group.add_argument("--pages", help="saved API responses in Parquet")
    source_group.add_argument(
        "--api",
        metavar="URL",
        help="the service; set DUEBOOK_API_EMAIL and DUEBOOK_API_PASSWORD",
    )
    source_args.add_argument("--run-date", required=True, **date_kwargs)
    source_args.add_argument(
        "--connections",
        type=int,
        default=16,
        help="the most requests that are open at once",
    )
    source_args.add_argument(
        "--sweeps",
        type=int,
        help="read task pages in parallel up to so often; land each task once",
    )
    database_args.add_argument("--connections", type=int, default=8)
    database_args.add_argument(
        "--definitions",
        help="a JSON file with each table's create and clearing statements",
    )
    source_args.add_argument(
        "--allow-gaps",
        action="store_true",
        help="land the rest when some pages never answered",
    )
    landing_args.add_argument(
        "--landings", help="landings in Parquet, in place of the warehouse's own"
    )
    output_args.add_argument(
        "--output",
        help="a new folder to write all rows to, in place of showing the first",
    )

    parser = argparse.ArgumentParser(prog="duebook", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Callable, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name,
            help=_get_docstring_summary(handler),
            description=_get_docstring_summary(handler),
            parents=parents,
        )
        subparser.set_defaults(run=handler)
        return subparser

    add_command("sync", _sync, warehouse_args, source_args).add_argument(
        "--stop-before", choices=daily_sync.STAGES
    )
    add_command("extract", _extract, warehouse_args, source_args).add_argument(
        "--resource", default=TASKS
    )
    backfill_parser = add_command("backfill", _backfill, warehouse_args, landing_args)
    backfill_parser.add_argument("--first", **date_kwargs)
    backfill_parser.add_argument("--last", **date_kwargs)
    add_command("catch-up", _catch_up, warehouse_args, landing_args)
    for name, handler in (("strict-load", _strict_load), ("derive", _derive)):
        add_command(name, handler, warehouse_args, landing_args).add_argument(
            "--days", nargs="+", help="by default all", **date_kwargs
        )
    add_command("upsert", _upsert, warehouse_args, landing_args)
    add_command("merge", _merge, warehouse_args).add_argument(
        "path", help="the feed in Parquet"
    )
    add_command("load-staged", _load_staged, warehouse_args).add_argument(
        "path", help="the rows in Parquet"
    )
    add_command("drop-days", _drop_days, warehouse_args).add_argument(
        "days", nargs="+", **date_kwargs
    )
    add_command("retain", _retain, warehouse_args, output_args).add_argument(
        "--recent-days", type=int, default=28
    )
    add_command("repair", _repair, warehouse_args, output_args)
    export_parser = add_command("export", _export, warehouse_args, database_args)
    export_parser.add_argument(
        "--days",
        nargs="+",
        help="the history days to export; by default all",
        **date_kwargs,
    )
    load_database_parser = add_command(
        "load-database", _load_database, warehouse_args, landing_args, database_args
    )
    load_database_parser.add_argument("--run-date", required=True, **date_kwargs)
    dashboard_commands = ("dashboard", _dashboard, warehouse_args), (
        "database-dashboard",
        _database_dashboard,
        database_args,
    )
    for name, handler, storage_args in dashboard_commands:
        add_command(name, handler, storage_args, output_args).add_argument(
            "--project", help="a value of the project filter"
        )
    stream_parser = add_command("stream", _stream, warehouse_args, output_args)
    stream_parser.add_argument("job", choices=STREAMS)
    stream_parser.add_argument(
        "--inbox", required=True, help="the folder in which Parquet files arrive"
    )
    stream_parser.add_argument(
        "--every",
        metavar="INTERVAL",
        help="keep running, with a batch every '5 minutes', say",
    )
    query_parser = add_command("query", _query, output_args)
    query_parser.add_argument("name", choices=discover_queries(), metavar="NAME")
    query_parser.add_argument(
        "--data", required=True, help="a folder of <table>.parquet"
    )
    query_parser.add_argument(
        "--set",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a parameter of the query",
    )
    subparsers.add_parser("list", help="List the named queries.").set_defaults(run=None)
    return parser
