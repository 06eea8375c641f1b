"""Expose the write jobs as named queries over a data directory.

Each query runs its job in a new warehouse in the shared scratch directory, on copies of the tables it
modifies, and reads back the result. The data directory itself is never written to.
"""

import secrets
from collections.abc import Sequence
from contextlib import suppress
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, lit, regexp_replace

from duebook import defaults, schemas
from duebook.frames import as_schema, create_df_from_tuples
from duebook.operators.documents import (
    flag_overdue,
    owner_columns,
    project_columns,
    aggregate_snapshot_counts,
)
from duebook.plans import backfill, change_log, extract, maintenance, merge, strict_load
from duebook.plans.copies import create_scratch_warehouse
from duebook.plans.live_extract import INCOMPLETE_LISTINGS, land_live
from duebook.plans.owners import OwnerDimension
from duebook.plans.versions import TaskVersions
from duebook.session import build_small_split_session
from duebook.sources import folder, pages
from duebook.sources.client import Credentials
from duebook.sources.rest import Api
from duebook.sources.transports import ReplayTransport, SweepReplayTransport
from duebook.storage.landing import PROJECTS, TASKS
from duebook.storage.sql_catalog import quote_literal
from duebook.storage.warehouse import CURRENT_STATE, HISTORY, Warehouse

_PROJECT_FIELDS = "id bigint, name string, is_active boolean, owner_id bigint, created_at string, archived_at string"


def extract_tasks(
    spark: SparkSession, data_dir: str, run_date: date = defaults.RUN_DATE
) -> DataFrame:
    """Land the saved task pages as nested documents, and return the flattened landing."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    extract.land_saved(folder.api_responses(spark, data_dir), warehouse, run_date)
    return _read_flat_landing(warehouse, run_date)


def extract_projects(
    spark: SparkSession, data_dir: str, run_date: date = defaults.RUN_DATE
) -> DataFrame:
    """Land the saved project pages with an inferred schema, and return the well-known fields."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    extract.land_saved(
        folder.api_responses(spark, data_dir), warehouse, run_date, PROJECTS
    )
    projects = warehouse.landing.read(PROJECTS, run_date)
    fields = [
        (col(field.name) if field.name in projects.columns else lit(None))
        .cast(field.dataType)
        .alias(field.name)
        for field in as_schema(_PROJECT_FIELDS)
    ]
    return projects.select(lit(run_date).alias("run_date"), *fields)


def rest_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read every task listing through the API client, replaying the saved responses."""
    api, start_urls = _build_replay_api(spark, data_dir, replay_failures=False)
    scan = api.scan(start_urls)
    aborted_count = create_scratch_warehouse(spark, data_dir).set_aside(
        extract.ABORTED_LISTINGS, TASKS, scan.aborted()
    )
    extract.report_gaps(aborted_count, "listings of tasks were aborted")
    return scan.records.select(
        "listing_id",
        "record_no",
        "page_no",
        "record.id",
        "record.status",
        "record.updated_at",
        col("record.owner.id").alias("owner_id"),
        col("record.project.id").alias("project_id"),
    )


def live_parallel_extract(
    spark: SparkSession, data_dir: str, run_date: date = defaults.RUN_DATE
) -> DataFrame:
    """Extract deduplicated tasks by fetching page ranges in parallel from a replay that includes the saved failures."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    land_live(
        *_build_replay_api(spark, data_dir, replay_failures=True),
        warehouse,
        run_date,
        sweeps=2,
    )
    return _read_flat_landing(warehouse, run_date)


def swept_extract(
    spark: SparkSession, data_dir: str, run_date: date = defaults.SWEEP_DATE
) -> DataFrame:
    """Extract from a recording of listings that change during pagination, rereading each until confirmed complete."""
    return _read_flat_landing(_run_sweep_extract(spark, data_dir, run_date), run_date)


def swept_extract_doubts(
    spark: SparkSession, data_dir: str, run_date: date = defaults.SWEEP_DATE
) -> DataFrame:
    """Return the listings that the sweeps could not confirm as complete, with the reason for each."""
    warehouse = _run_sweep_extract(spark, data_dir, run_date)
    return warehouse.quarantined(
        INCOMPLETE_LISTINGS, extract.extract_name(TASKS, run_date)
    )


def overdue_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every landed task with a flag for whether it was overdue on its run date."""
    return flag_overdue(folder.landings(spark, data_dir))


def daily_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the unvalidated snapshot of every landed day without modifying any table."""
    snapshot = aggregate_snapshot_counts(folder.landings(spark, data_dir))
    return create_scratch_warehouse(spark, data_dir).stage(
        HISTORY.name, "all-days", snapshot, by_day="snapshot_date"
    )


def strict_load_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run an all-or-nothing load for each landed day, and return the result per day and table."""
    warehouse = create_scratch_warehouse(spark, data_dir, HISTORY, CURRENT_STATE)
    results = strict_load.load_strictly(warehouse, folder.landings(spark, data_dir))
    return create_df_from_tuples(spark, results, strict_load.LOAD_RESULT_SCHEMA)


def history_backfill(
    spark: SparkSession,
    data_dir: str,
    first: date | None = None,
    last: date | None = None,
    stop_after: int = 7,
) -> DataFrame:
    """Backfill the history from the landings, stopping once and resuming, and return the history."""
    warehouse = create_scratch_warehouse(spark, data_dir, HISTORY)
    landings = folder.landings(spark, data_dir)
    if backfill.backfill(
        warehouse, landings, first, last, stop_after=stop_after
    ).pending:
        backfill.backfill(warehouse, landings, first, last)
    return warehouse.history.read()


def catch_up_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the landed days missing from the history, and return its daily totals."""
    warehouse = create_scratch_warehouse(spark, data_dir, HISTORY)
    new_days = backfill.catch_up(warehouse, folder.landings(spark, data_dir))
    totals = [
        F.sum("task_count").alias("total_tasks"),
        F.sum("overdue_count").alias("total_overdue"),
    ]
    trend = warehouse.history.read().groupBy("snapshot_date").agg(*totals)
    return trend.withColumn("newly_loaded", col("snapshot_date").isin(new_days))


def lost_day_rebuild(
    spark: SparkSession, data_dir: str, lost_day: date = defaults.MISSING_LANDING
) -> DataFrame:
    """Rebuild and stage the snapshot for a missing landing, using the previous landing and the change feed."""
    snapshot = backfill.rebuild_missing_snapshot(
        folder.landings(spark, data_dir), folder.changes(spark, data_dir), lost_day
    )
    return create_scratch_warehouse(spark, data_dir).stage(
        HISTORY.name, f"rebuilt-{lost_day}", snapshot
    )


def drop_history_days(
    spark: SparkSession, data_dir: str, days: Sequence[date] = defaults.DAYS_TO_DROP
) -> DataFrame:
    """Drop the history partitions for the given days, and return the remaining rows."""
    warehouse = create_scratch_warehouse(spark, data_dir, HISTORY)
    maintenance.drop_days(warehouse, days)
    return warehouse.history.read()


def history_retention(
    spark: SparkSession, data_dir: str, recent_days: int = 28
) -> DataFrame:
    """Downsample old history to one snapshot per week, and return each day's retention action and row counts."""
    return maintenance.apply_retention(
        create_scratch_warehouse(spark, data_dir, HISTORY), recent_days
    )


def history_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the history partitions that contain duplicates, and return each day's totals before and after."""
    return maintenance.repair_repeats(
        create_scratch_warehouse(spark, data_dir, HISTORY)
    )


def incremental_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest landed documents into the current-state table, and return it."""
    warehouse = create_scratch_warehouse(spark, data_dir, CURRENT_STATE)
    merge.upsert_landings(warehouse, folder.landings(spark, data_dir))
    return warehouse.current_state.read()


def change_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the change feed into the current-state table, and return it."""
    warehouse = create_scratch_warehouse(spark, data_dir, CURRENT_STATE)
    merge.merge_changes(warehouse, folder.changes(spark, data_dir))
    return warehouse.current_state.read()


def task_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the version table from the earlier landings, merge the latest landing, and return the table."""
    versions = TaskVersions(create_scratch_warehouse(spark, data_dir))
    for landings in _split_latest_landing(folder.landings(spark, data_dir)):
        versions.merge(landings)
    return versions.read()


def owner_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the owner dimension from the earlier landings, upsert the latest landing, and return the table."""
    owners = OwnerDimension(create_scratch_warehouse(spark, data_dir))
    for landings in _split_latest_landing(folder.landings(spark, data_dir)):
        owners.upsert(landings)
    return owners.read()


def landing_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the log of tasks added, removed and changed between landings, and return it."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    change_log.write_change_log(warehouse, folder.landings(spark, data_dir))
    return change_log.change_log_table(warehouse).read()


def _collect_catalog_stats(spark: SparkSession, database: str) -> list[tuple]:
    """Return each table's task count (latest day only for the history) and its partition count in the catalog."""
    tasks_table = f"{database}.{CURRENT_STATE.name}"
    history_table = f"{database}.{HISTORY.name}"
    daily_totals = spark.sql(
        f"SELECT sum(task_count) FROM {history_table} GROUP BY snapshot_date ORDER BY snapshot_date DESC"
    )
    return [
        (
            CURRENT_STATE.name,
            spark.sql(f"SELECT count(*) FROM {tasks_table}").first()[0],
            None,
        ),
        (
            HISTORY.name,
            (daily_totals.first() or [0])[0],
            len(spark.sql(f"SHOW PARTITIONS {history_table}").collect()),
        ),
    ]


def _replay_credentials() -> Credentials:
    """Return dummy credentials, since a replay accepts any login."""
    return Credentials("reader@replay.invalid", secrets.token_urlsafe())


def _build_replay_api(
    spark: SparkSession, data_dir: str, replay_failures: bool
) -> tuple[Api, DataFrame]:
    """Return an API client that replays the saved task responses, and each listing's start URL."""
    responses = pages.filter_by_resource(folder.api_responses(spark, data_dir), TASKS)
    api = Api(ReplayTransport(responses, replay_failures), _replay_credentials())
    return api, pages.get_start_urls(responses, ["listing_id"])


def _run_sweep_extract(spark: SparkSession, data_dir: str, run_date: date) -> Warehouse:
    warehouse = create_scratch_warehouse(spark, data_dir)
    recording = folder.api_sweeps(spark, data_dir)
    first_pages = recording.withColumn("url", regexp_replace("url", r"&page=\d+\z", ""))
    api = Api(SweepReplayTransport(recording), _replay_credentials())
    land_live(
        api, pages.get_start_urls(first_pages, ["listing_id"]), warehouse, run_date
    )
    return warehouse


def _read_flat_landing(warehouse: Warehouse, run_date: date) -> DataFrame:
    return warehouse.landing.read(TASKS, run_date, schemas.TASK_DOCUMENT).select(
        lit(run_date).alias("run_date"),
        "id",
        "title",
        "description",
        "status",
        "due_date",
        *owner_columns(),
        col("owner.full_name").alias("owner_full_name"),
        isnotnull("project").alias("has_project"),
        *project_columns(),
        "created_at",
        "updated_at",
    )


def _split_latest_landing(landings: DataFrame) -> tuple[DataFrame, DataFrame]:
    latest_day = lit(landings.agg(F.max("run_date")).first()[0])
    return landings.filter(col("run_date") < latest_day), landings.filter(
        col("run_date") == latest_day
    )
