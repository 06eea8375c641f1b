"""The streaming jobs as named queries over a data folder.

Each query replays an entire stored table through its job in several batches, stopping and restarting
the stream between them, and returns the job's final table.
"""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, unix_micros

from duebook.defaults import RUN_DATE
from duebook.sources import folder
from duebook.storage.scratch import scratch_path
from duebook.streaming.activity import ActivityWithCutoff, HourlyActivity
from duebook.streaming.alerts import OverdueAlerts
from duebook.streaming.completions import CompletionTimes
from duebook.streaming.ingest import PageIngest, SnapshotHistory
from duebook.streaming.job import StreamJob
from duebook.streaming.sessions import OwnerSessions
from duebook.streaming.state import CurrentState, ProjectStatusCounts


def stream_page_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest task documents from API responses, overwriting any page that is fetched again."""
    job = PageIngest(spark, scratch_path(spark, "stream"))
    job.replay(folder.api_responses(spark, data_dir), unix_micros("fetched_at"))
    id_cols = [col("owner.id").alias("owner_id"), col("project.id").alias("project_id")]
    return job.read().select(
        "url",
        "record_no",
        "response_id",
        "id",
        "title",
        "status",
        "due_date",
        "updated_at",
        *id_cols
    )


def stream_daily_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the snapshot history as landing data arrives."""
    job = SnapshotHistory(spark, scratch_path(spark, "stream"))
    job.replay(
        folder.landings(spark, data_dir).select(*SnapshotHistory.columns_used),
        col("read_no"),
    )
    return job.read()


def stream_current_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain each task's latest state from the change feed."""
    return _replay_change_feed(
        CurrentState(spark, scratch_path(spark, "stream")), data_dir
    ).read()


def stream_project_status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the dashboard counts, bootstrapping from the stored current-state table."""
    job = ProjectStatusCounts(spark, scratch_path(spark, "stream"))
    job.start_from(folder.current_state(spark, data_dir))
    return _replay_change_feed(job, data_dir).read()


def stream_hourly_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count deduplicated changes per hour and project, with no limit on lateness."""
    return _replay_change_feed(
        HourlyActivity(spark, scratch_path(spark, "stream")), data_dir
    ).read()


def stream_activity_with_cutoff(
    spark: SparkSession, data_dir: str, lateness_hours: int = 6
) -> DataFrame:
    """Count changes per hour and project, closing windows after the allowed lateness and diverting late events."""
    job = ActivityWithCutoff(
        spark, scratch_path(spark, "stream"), timedelta(hours=lateness_hours)
    )
    return _replay_change_feed(job, data_dir).read()


def stream_owner_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the changes to each owner's tasks into work sessions."""
    return _replay_change_feed(
        OwnerSessions(spark, scratch_path(spark, "stream")), data_dir
    ).read()


def stream_overdue_alerts(
    spark: SparkSession, data_dir: str, horizon: date = RUN_DATE
) -> DataFrame:
    """Raise and clear overdue alerts up to the start of the horizon day."""
    job = OverdueAlerts(spark, scratch_path(spark, "stream"), horizon)
    _replay_change_feed(job, data_dir)
    job.advance_to(horizon)
    return job.read()


def stream_completion_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each new task with its first completion within 14 days, retaining unmatched tasks."""
    return _replay_change_feed(
        CompletionTimes(spark, scratch_path(spark, "stream")), data_dir
    ).read()


def _replay_change_feed(job: StreamJob, data_dir: str) -> StreamJob:
    """Replay the change feed in `published_at` order, dropping `description` because no job reads it."""
    job.replay(
        folder.changes(job.spark, data_dir).drop("description"),
        unix_micros("published_at"),
    )
    return job
