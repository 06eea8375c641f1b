"""Test streaming jobs for out-of-order input, crash recovery and behaviour across micro-batches."""

from concurrent.futures import ThreadPoolExecutor
from datetime import datetime, timedelta

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col, expr

from duebook.defaults import RUN_DATE
from duebook.sources import folder
from duebook.sql import load_statement
from duebook.storage.warehouse import HISTORY
from duebook.streaming.activity import ActivityWithCutoff, HourlyActivity
from duebook.streaming.alerts import OverdueAlerts
from duebook.streaming.completions import CompletionTimes
from duebook.streaming.ingest import UNUSABLE_RESPONSES, PageIngest, SnapshotHistory
from duebook.streaming.sessions import OwnerSessions
from duebook.streaming.state import CurrentState, ProjectStatusCounts
from tests.builders import (
    timestamp_at,
    change,
    make_df,
    july,
    page,
    make_response,
    task,
)
from tests.comparison import assert_same_table, run_sql, to_sorted_tuples

JOBS = {
    "stream_page_ingest": (PageIngest, folder.api_responses),
    "stream_daily_snapshot": (SnapshotHistory, folder.landings),
    "stream_current_state": (CurrentState, folder.changes),
    "stream_project_status_counts": (ProjectStatusCounts, folder.changes),
    "stream_hourly_activity": (HourlyActivity, folder.changes),
    "stream_owner_sessions": (OwnerSessions, folder.changes),
    "stream_overdue_alerts": (
        lambda spark, root: OverdueAlerts(spark, root, RUN_DATE),
        folder.changes,
    ),
    "stream_completion_times": (CompletionTimes, folder.changes),
}


def process_batch(job, *rows):
    make_df(job.spark, list(rows), job.input_schema).write.mode("append").parquet(
        f"{job.root}/inbox"
    )
    job.watch(f"{job.root}/inbox").awaitTermination()


def run_shuffled_with_a_crash(job, input_df):
    """Run three out-of-order micro-batches, with duplicates spread across them.

    The second batch fails after it is applied but before Spark commits it, so it is replayed on restart.
    """
    input_df.repartition(3).write.parquet(f"{job.root}/inbox")
    original_apply, applied_batch_ids = job.apply, []

    def apply_and_crash_once(batch_df, batch_id):
        original_apply(batch_df, batch_id)
        applied_batch_ids.append(batch_id)
        if applied_batch_ids == [0, 1]:
            raise RuntimeError("crashed")

    job.apply = apply_and_crash_once
    with pytest.raises(StreamingQueryException, match="crashed"):
        job.watch(f"{job.root}/inbox", max_files_per_batch=1).awaitTermination()
    job.watch(f"{job.root}/inbox", max_files_per_batch=1).awaitTermination()
    assert applied_batch_ids == [0, 1, 1, 2]


@pytest.fixture(scope="module")
def shuffled_results(spark, odd_folder, tmp_path_factory):
    root = tmp_path_factory.mktemp("streams")

    def run_job(name: str):
        job_factory, read_source = JOBS[name]
        job = job_factory(spark, str(root / name))
        if isinstance(job, ProjectStatusCounts):
            job.start_from(folder.current_state(spark, odd_folder))
        run_shuffled_with_a_crash(job, read_source(spark, odd_folder))
        if isinstance(job, OverdueAlerts):
            job.advance_to(RUN_DATE)
        if isinstance(job, PageIngest):
            return job.read().withColumns(
                {"owner_id": col("owner.id"), "project_id": col("project.id")}
            )
        return job.read()

    with ThreadPoolExecutor(max_workers=len(JOBS)) as pool:
        return {name: pool.submit(run_job, name) for name in JOBS}


def test_activity_with_cutoff_counts_or_diverts_every_change(
    spark, odd_folder, tmp_path
):
    job = ActivityWithCutoff(spark, str(tmp_path), timedelta(days=3))
    run_shuffled_with_a_crash(job, folder.changes(spark, odd_folder))
    totals_df = job.read().select(
        "hour_start",
        "project_id",
        expr("change_count + diverted_count AS change_count"),
    )
    expected = run_sql(
        odd_folder, load_statement("duebook.streaming", "stream_hourly_activity")
    )
    assert_same_table(totals_df, expected.select(totals_df.columns))
    assert to_sorted_tuples(
        job.read().filter("diverted_count > 0").select("is_closed").distinct()
    ) == [(True,)]


def test_late_changes_to_closed_window_are_diverted(spark, tmp_path):
    job = ActivityWithCutoff(spark, str(tmp_path), timedelta(hours=2))
    first_change = change(1, "create", timestamp_at(minutes=5))
    future_dated_change = change(
        3, "update", timestamp_at(days=400), published_at=timestamp_at()
    )
    process_batch(
        job,
        first_change,
        change(2, "update", timestamp_at(hours=3)),
        future_dated_change,
    )
    process_batch(
        job,
        first_change,
        change(4, "update", timestamp_at(minutes=59)),
        change(5, "update", timestamp_at(hours=1)),
    )
    assert to_sorted_tuples(
        job.read().select("hour_start", "change_count", "diverted_count", "is_closed")
    )[:3] == [
        (datetime(2026, 7, 1, 0), 1, 1, True),
        (datetime(2026, 7, 1, 1), 1, 0, False),
        (datetime(2026, 7, 1, 3), 1, 0, False),
    ]
    assert to_sorted_tuples(job.diverted().select("change_id")) == [(4,)]


def test_handles_batches_that_close_no_window_or_contain_only_duplicates(
    spark, tmp_path
):
    job = ActivityWithCutoff(spark, str(tmp_path))
    first_change = change(1, "create", timestamp_at())
    for batch in (
        [],
        [first_change],
        [change(2, "update", timestamp_at(days=1))],
        [first_change],
    ):
        process_batch(job, *batch)
    assert to_sorted_tuples(
        job.read().select("is_closed", "change_count", "diverted_count")
    ) == [(False, 1, 0), (True, 1, 0)]


def test_alert_fires_as_time_advances_and_is_retracted_by_late_change(spark, tmp_path):
    job = OverdueAlerts(spark, str(tmp_path))
    process_batch(job, change(1, "create", timestamp_at(), 1, due_date="2026-07-02"))
    assert job.read().isEmpty()
    process_batch(job, change(2, "create", timestamp_at(days=2), 2))
    assert to_sorted_tuples(job.read()) == [(1, datetime(2026, 7, 3), None, july(2), 1)]
    process_batch(
        job,
        change(
            3, "update", timestamp_at(days=1), 1, due_date="2026-07-02", status="done"
        ),
    )
    assert job.read().isEmpty()


def test_late_change_merges_sessions_across_midnight(spark, tmp_path):
    job = OwnerSessions(spark, str(tmp_path))
    process_batch(
        job,
        change(1, "update", timestamp_at(minutes=-30), 1),
        change(2, "update", timestamp_at(minutes=30), 2),
    )
    assert job.read().count() == 2
    process_batch(job, change(3, "update", timestamp_at(), 1))
    assert to_sorted_tuples(job.read()) == [
        (1, datetime(2026, 6, 30, 23, 30), datetime(2026, 7, 1, 0, 30), 3, 2)
    ]


def test_empty_page_supersedes_older_page_and_failures_are_quarantined(spark, tmp_path):
    job = PageIngest(spark, str(tmp_path))
    process_batch(
        job,
        make_response(2, "a", page()),
        make_response(3, "a", "cut off"),
        make_response(4, "b", page(task(4))),
    )
    process_batch(job, make_response(1, "a", page(task(1))))
    assert to_sorted_tuples(job.read().select("url", "id")) == [("b", 4)]
    quarantined_df = job.warehouse.quarantined(UNUSABLE_RESPONSES, "batch=0")
    assert to_sorted_tuples(quarantined_df.select("body", "failure")) == [
        ("cut off", "bad_json")
    ]


def test_partial_landing_rewrites_only_its_date_partition(spark, tmp_path):
    job = SnapshotHistory(spark, str(tmp_path))
    process_batch(
        job, *[{"read_no": day, "run_date": july(day), **task()} for day in (1, 2)]
    )
    other_partition_files = job.warehouse.history.read([july(2)]).inputFiles()
    process_batch(
        job,
        *[
            {"read_no": 3, "run_date": july(1), **task(status=status)}
            for status in ("todo", None)
        ],
    )
    assert to_sorted_tuples(job.read().select("snapshot_date", "task_count")) == [
        (july(1), 2),
        (july(2), 1),
    ]
    assert job.warehouse.history.read([july(2)]).inputFiles() == other_partition_files
    assert (
        job.warehouse.quarantined(HISTORY.name, "batch=1").first().violations
        == "missing_status"
    )
