"""Sessionization: group the changes to each owner's tasks into sessions separated by an inactivity gap."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    isnotnull,
    lag,
    lit,
    timestamp_micros,
    unix_micros,
    when,
)

from duebook import schemas
from duebook.functions.dates import midnight_us, time_bucket, utc_date
from duebook.operators.joins import lookup_join
from duebook.storage.incremental import DailyBatchLog, UpsertTable
from duebook.storage.scratch import materialize
from duebook.streaming.job import StreamJob

_CHANGES_SCHEMA = "owner_id bigint, changed_at timestamp, change_id bigint, id bigint"
_SESSIONS_SCHEMA = "owner_id bigint, session_start timestamp, session_end timestamp, change_count bigint, task_count bigint"


def sessionize(changes_df: DataFrame, gap_us: int) -> DataFrame:
    """Return one row per owner and session, starting a new session after a gap longer than `gap_us`.

    Changes are grouped into time buckets as wide as the gap, so a bucket never spans two sessions.
    The window then sorts one aggregate row per bucket instead of every change, which limits skew
    when a single owner accounts for most of the changes.
    """
    bucket_keys = ["owner_id", "slot"]
    bucketed_df = changes_df.withColumn("slot", time_bucket("changed_at", gap_us))
    bounds_df = bucketed_df.groupBy(*bucket_keys).agg(
        F.min("changed_at").alias("first"), F.max("changed_at").alias("last")
    )

    owner_window = Window.partitionBy("owner_id").orderBy("slot")
    is_same_session = (
        unix_micros("first") - unix_micros(lag("last").over(owner_window)) <= gap_us
    )
    starts_df = bounds_df.withColumn(
        "start", when(is_same_session, None).otherwise(col("first"))
    )
    starts_df = starts_df.select(
        *bucket_keys, F.max("start").over(owner_window).alias("session_start")
    )

    return (
        lookup_join(bucketed_df.distinct(), starts_df, bucket_keys)
        .groupBy("owner_id", "session_start")
        .agg(
            F.max("changed_at").alias("session_end"),
            count("*").alias("change_count"),
            count_distinct("id").alias("task_count"),
        )
    )


class OwnerSessions(StreamJob):
    """Maintains each owner's sessions, replacing any that a late change extends or merges."""

    input_schema = schemas.TASK_CHANGES

    def __init__(
        self, spark: SparkSession, root: str, gap: timedelta = timedelta(minutes=30)
    ):
        super().__init__(spark, root)
        self.gap_us = gap // timedelta(microseconds=1)
        self._changes = DailyBatchLog(
            spark, f"{root}/changes", _CHANGES_SCHEMA, utc_date("changed_at")
        )
        keys = ["owner_id", "session_start"]
        self._sessions = UpsertTable(
            spark, f"{root}/sessions", _SESSIONS_SCHEMA, keys, sort_key=["session_end"]
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        with_owner_df = stream_df.filter(isnotnull("owner.id"))
        return with_owner_df.select(
            col("owner.id").alias("owner_id"), "changed_at", "change_id", "id"
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        batch_days = self._changes.append(batch_df, batch_id)
        if not batch_days:
            return
        batch_ranges_df = _get_time_range_per_owner(
            self._changes.read(batch_days, batch_id), "changed_at", "changed_at"
        )

        # Only sessions within one gap of the new changes can be affected by them.
        is_recent = col("session_end") >= timestamp_micros(
            lit(midnight_us(batch_days[0]) - self.gap_us)
        )
        recent_sessions_df = self._sessions.read(where=is_recent)
        within_gap_df = lookup_join(
            recent_sessions_df, batch_ranges_df, ["owner_id"]
        ).filter(
            (unix_micros("first") - unix_micros("session_end") <= self.gap_us)
            & (unix_micros("session_start") - unix_micros("last") <= self.gap_us)
        )
        affected_df = materialize(within_gap_df.drop("first", "last"))
        intervals_df = batch_ranges_df.union(
            affected_df.select("owner_id", "session_start", "session_end")
        )
        ranges_df = _get_time_range_per_owner(intervals_df, "first", "last")

        first_day, last_day = ranges_df.agg(
            utc_date(F.min("first")), utc_date(F.max("last"))
        ).first()
        changes_df = self._changes.read(
            day for day in self._changes.days() if first_day <= day <= last_day
        )
        in_range_df = lookup_join(changes_df, ranges_df, ["owner_id"]).filter(
            col("changed_at").between(col("first"), col("last"))
        )
        self._sessions.upsert(
            sessionize(materialize(in_range_df.drop("first", "last")), self.gap_us),
            replacing=affected_df,
        )

    def read(self) -> DataFrame:
        """Return all sessions, including those that are still open."""
        return self._sessions.read()


def _get_time_range_per_owner(df: DataFrame, start_col: str, end_col: str) -> DataFrame:
    return df.groupBy("owner_id").agg(
        F.min(start_col).alias("first"), F.max(end_col).alias("last")
    )
