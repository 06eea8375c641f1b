"""Hourly change counts per project, either updated indefinitely or finalized after an allowed lateness."""

from collections.abc import Iterable
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    least,
    lit,
    unix_micros,
    when,
)

from duebook import schemas
from duebook.functions.dates import HOUR_US, utc_date, utc_hour
from duebook.functions.tasks import project_key
from duebook.operators.changes import CREATE, DELETE, UPDATE
from duebook.operators.joins import lookup_join
from duebook.session import run_concurrently
from duebook.storage.incremental import DailyBatchLog, UpsertTable
from duebook.storage.tables import FullRefreshTable
from duebook.streaming.job import StreamJob

_GROUP = ["hour_start", "project_id"]
_MEASURES = (
    "change_count",
    "create_count",
    "update_count",
    "delete_count",
    "task_count",
)

_CHANGES_SCHEMA = (
    "hour_start timestamp, project_id bigint, id bigint, change_id bigint, op string"
)
_TIMED_CHANGES_SCHEMA = (
    f"{_CHANGES_SCHEMA}, changed_at timestamp, published_at timestamp"
)
_COUNTS_SCHEMA = "hour_start timestamp, project_id bigint, " + ", ".join(
    f"{name} bigint" for name in _MEASURES
)


def bucket_changes_by_hour(changes_df: DataFrame) -> DataFrame:
    """Add `hour_start` and `project_id` to each change event and drop the document payload."""
    hour_start = utc_hour("changed_at").alias("hour_start")
    return changes_df.select(
        hour_start,
        project_key("project.id"),
        "id",
        "change_id",
        "op",
        "changed_at",
        "published_at",
    )


def aggregate_hourly_counts(changes_df: DataFrame) -> DataFrame:
    """Deduplicate changes, then count changes by operation and distinct tasks per `hour_start` and `project_id`."""
    op_counts = [
        count_if(col("op") == op).alias(f"{op}_count")
        for op in (CREATE, UPDATE, DELETE)
    ]
    grouped = changes_df.distinct().groupBy(*_GROUP)
    return grouped.agg(
        count("*").alias("change_count"),
        *op_counts,
        count_distinct("id").alias("task_count"),
    )


class HourlyActivity(StreamJob):
    """Maintains exact hourly counts, applying late changes to their window regardless of its age.

    Duplicate events share the same hour and project, so recomputing only the groups affected by
    a batch also deduplicates them without holding every change ID in memory.
    """

    input_schema = schemas.TASK_CHANGES

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        self._changes = DailyBatchLog(
            spark, f"{root}/changes", _CHANGES_SCHEMA, utc_date("hour_start")
        )
        self._counts = UpsertTable(spark, f"{root}/counts", _COUNTS_SCHEMA, _GROUP)

    def prepare(self, stream: DataFrame) -> DataFrame:
        return bucket_changes_by_hour(stream)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        days = self._changes.append(batch, batch_id)
        affected_keys_df = self._changes.read(days, batch_id).select(*_GROUP).distinct()
        self._counts.upsert(
            aggregate_hourly_counts(
                lookup_join(
                    self._changes.read(days), affected_keys_df, _GROUP, "left_semi"
                )
            )
        )

    def read(self) -> DataFrame:
        """Return the counts for every hour and project with at least one change."""
        return self._counts.read()


class ActivityWithCutoff(StreamJob):
    """Maintains hourly counts that are finalized once event time is `lateness` past the end of the window.

    State holds only the changes in open windows, so it stays bounded however long the job runs.
    Each window is aggregated once when it closes, and changes arriving after that are routed to a
    separate late-events table. The job tracks its own watermark because Spark's would drop late
    events without identifying them.
    """

    input_schema = schemas.TASK_CHANGES

    def __init__(
        self, spark: SparkSession, root: str, lateness: timedelta = timedelta(hours=6)
    ):
        super().__init__(spark, root)
        self.lateness_us = lateness // timedelta(microseconds=1)
        partition_date = utc_date("hour_start")
        self._open = FullRefreshTable(spark, f"{root}/open", _TIMED_CHANGES_SCHEMA)
        self._closed = DailyBatchLog(
            spark, f"{root}/closed", _COUNTS_SCHEMA, partition_date
        )
        self._counted_ids = DailyBatchLog(
            spark, f"{root}/counted_ids", "change_id bigint", partition_date
        )
        self._diverted = DailyBatchLog(
            spark, f"{root}/diverted", _TIMED_CHANGES_SCHEMA, partition_date
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return bucket_changes_by_hour(stream)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        last_batch_id, cutoff_us = self._progress()
        if last_batch_id == batch_id:
            return
        changes_df = self.keep(batch)
        is_late = _is_closed(cutoff_us)
        # Cap event time at `published_at` so a future-dated change cannot close windows prematurely.
        max_event_time_us, late_days = changes_df.agg(
            F.max(unix_micros(least("changed_at", "published_at"))),
            collect_set(when(is_late, utc_date("hour_start"))),
        ).first()
        if max_event_time_us is not None:
            batch_cutoff_us = (
                (max_event_time_us - self.lateness_us) // HOUR_US * HOUR_US
            )
            cutoff_us = (
                batch_cutoff_us
                if cutoff_us is None
                else max(cutoff_us, batch_cutoff_us)
            )

        pending_df = self._open.read().unionByName(changes_df.filter(~is_late))
        newly_closed_df = pending_df.filter(_is_closed(cutoff_us))
        run_concurrently(
            self.spark,
            lambda: self._closed.append(
                aggregate_hourly_counts(newly_closed_df), batch_id
            ),
            lambda: self._counted_ids.append(newly_closed_df, batch_id),
        )
        if late_days:
            self._divert(changes_df.filter(is_late), late_days, batch_id)
        self._open.replace(
            pending_df.filter(~_is_closed(cutoff_us)),
            batch_id=batch_id,
            cutoff_us=cutoff_us,
        )

    def diverted(self) -> DataFrame:
        """Return the deduplicated changes that arrived after their window closed."""
        return self._diverted.read(self._diverted.days()).distinct()

    def read(self) -> DataFrame:
        """Return the hourly counts, final where `is_closed` is true. Late changes count only in `diverted_count`."""
        is_closed = _is_closed(self._progress()[1])
        counts_df = (
            self._closed.read(self._closed.days())
            .filter(is_closed)
            .unionByName(aggregate_hourly_counts(self._open.read()))
        )
        late_df = self.diverted().select(*_GROUP, lit(1).alias("diverted_count"))
        sum_exprs = [
            coalesce(F.sum(name), lit(0)).alias(name)
            for name in (*_MEASURES, "diverted_count")
        ]
        grouped = counts_df.unionByName(late_df, allowMissingColumns=True).groupBy(
            *_GROUP
        )
        return grouped.agg(*sum_exprs).withColumn("is_closed", is_closed)

    def _divert(self, late_df: DataFrame, days: Iterable[date], batch_id: int) -> None:
        """Append changes to the late-events table, excluding redeliveries of changes that were already counted."""
        counted_ids_df = self._counted_ids.read(
            set(days) & set(self._counted_ids.days())
        )
        self._diverted.append(
            late_df.distinct().join(
                counted_ids_df.distinct(), "change_id", "left_anti"
            ),
            batch_id,
        )

    def _progress(self) -> tuple[int | None, int | None]:
        """Return the last committed batch ID and the cutoff before which all windows are closed."""
        commit = self._open.commit()
        return (
            (commit["details"]["batch_id"], commit["details"]["cutoff_us"])
            if commit
            else (None, None)
        )


def _is_closed(cutoff_us: int | None) -> Column:
    return lit(False) if cutoff_us is None else unix_micros("hour_start") < cutoff_us
