"""Track the time from each task's creation to its first completion."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, unix_micros, when

from duebook import schemas
from duebook.functions.dates import DAY_US, SECOND_US, utc_date
from duebook.functions.numbers import floor_divide
from duebook.functions.tasks import is_done, project_key
from duebook.operators.changes import CREATE, UPDATE
from duebook.operators.joins import lookup_join
from duebook.operators.ordering import Timeline
from duebook.storage.incremental import DailyBatchLog, UpsertTable
from duebook.streaming.job import StreamJob

_CHANGE_SCHEMA = "change_id bigint, id bigint, project_id bigint"
_EVENTS_SCHEMA = f"{_CHANGE_SCHEMA}, changed_at timestamp, completes boolean"
_MATCHES_SCHEMA = (
    f"{_CHANGE_SCHEMA}, opened_at timestamp, done_at timestamp, seconds_to_done bigint"
)


def match_completions(events_df: DataFrame, within_days: int) -> DataFrame:
    """Match each creation event to the task's next completion within `within_days`, with nulls if there is none.

    Uses a lookahead over each task's ordered events to avoid a many-to-many join of creations and completions.
    """
    timeline = Timeline.of(
        events_df.distinct(), "id", ["changed_at", "completes", "change_id"]
    )
    with_next_done = timeline.look_around(
        later_min={"next_done": when(col("completes"), col("changed_at"))}
    )
    duration_us = unix_micros("next_done") - unix_micros("changed_at")
    is_within_limit = duration_us <= within_days * DAY_US
    return with_next_done.rows.filter(~col("completes")).select(
        "change_id",
        "id",
        "project_id",
        col("changed_at").alias("opened_at"),
        when(is_within_limit, col("next_done")).alias("done_at"),
        when(is_within_limit, floor_divide(duration_us, SECOND_US)).alias(
            "seconds_to_done"
        ),
    )


class CompletionTimes(StreamJob):
    """Maintains one row per creation event, inserted immediately and updated when a matching completion arrives."""

    input_schema = schemas.TASK_CHANGES

    def __init__(self, spark: SparkSession, root: str, within_days: int = 14):
        super().__init__(spark, root)
        self.within_days = within_days
        self._events = DailyBatchLog(
            spark, f"{root}/events", _EVENTS_SCHEMA, utc_date("changed_at")
        )
        self._matches = UpsertTable(
            spark, f"{root}/matches", _MATCHES_SCHEMA, ["change_id"]
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        is_completion = (col("op") == UPDATE) & is_done()
        events_df = stream.filter((col("op") == CREATE) | is_completion)
        return events_df.select(
            "change_id",
            "id",
            project_key("project.id"),
            "changed_at",
            is_completion.alias("completes"),
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        days = self._events.append(batch, batch_id)
        if not days:
            return
        # Scan `within_days` in both directions: new completions match earlier creations, new creations later completions.
        max_gap = timedelta(days=self.within_days)
        days_to_scan = [
            day
            for day in self._events.days()
            if days[0] - day <= max_gap and day - days[-1] <= max_gap
        ]
        affected_ids_df = self._events.read(days, batch_id).select("id").distinct()
        matches_df = match_completions(
            lookup_join(
                self._events.read(days_to_scan), affected_ids_df, ["id"], "left_semi"
            ),
            self.within_days,
        )
        self._matches.upsert(matches_df.filter(utc_date("opened_at") <= days[-1]))

    def read(self) -> DataFrame:
        """Return all creation events processed so far, including unmatched ones."""
        return self._matches.read()
