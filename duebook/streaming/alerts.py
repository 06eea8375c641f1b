"""Alerts for the periods in which tasks are overdue."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    date_add,
    greatest,
    isnotnull,
    isnull,
    lit,
    struct,
    unix_micros,
    when,
)

from duebook import schemas
from duebook.functions.dates import midnight_us, parse_date, utc_midnight
from duebook.functions.tasks import is_open
from duebook.operators.changes import is_delete
from duebook.operators.ordering import Timeline
from duebook.operators.ranking import latest_per_key
from duebook.storage.incremental import UpsertTable
from duebook.storage.scratch import materialize, scratch_scope
from duebook.streaming.job import StreamJob

_STATE_KEY = ["id", "changed_at"]
_STATES_SCHEMA = "id bigint, changed_at timestamp, change_id bigint, overdue_from timestamp, due_date date, owner_id bigint"
_TIMERS_SCHEMA = "due_us bigint, id bigint"
_ALERTS_SCHEMA = "id bigint, raised_at timestamp, cleared_at timestamp, due_date date, owner_id bigint"


def compute_overdue_periods(states_df: DataFrame) -> DataFrame:
    """Compute each task's contiguous overdue periods from its full state history. The last may be in the future.

    A state is valid from its `changed_at` until the next change, and is overdue starting at `overdue_from`.
    """
    changed_at = col("changed_at")
    overdue_from = col("overdue_from")
    starts_overdue = overdue_from.eqNullSafe(changed_at)
    timeline = Timeline.of(states_df, "id", ["changed_at"]).look_around(
        earlier_max={"previous": struct(changed_at, overdue_from)},
        later_min={
            "until": changed_at,
            "cleared_at": when(~starts_overdue, changed_at),
        },
    )
    becomes_overdue = overdue_from.isNotNull() & (
        isnull("until") | (overdue_from < col("until"))
    )
    is_continuation = starts_overdue & coalesce(
        col("previous.overdue_from") < changed_at, lit(False)
    )
    period_starts_df = timeline.rows.filter(becomes_overdue & ~is_continuation)
    return period_starts_df.select(
        "id", overdue_from.alias("raised_at"), "cleared_at", "due_date", "owner_id"
    )


class OverdueAlerts(StreamJob):
    """Raises and clears alerts as overdue periods start and end, and corrects them when late changes arrive.

    The job's clock is the maximum event time seen. Each batch recomputes alerts for changed tasks and tasks whose
    due-date timer just expired, so an alert can fire without a change to its task. Timers are sorted by time
    and the other tables by task ID, so a batch reads only the relevant Parquet pages. Changes on or after
    the `horizon` date are ignored.
    """

    input_schema = schemas.TASK_CHANGES

    def __init__(self, spark: SparkSession, root: str, horizon: date | None = None):
        super().__init__(spark, root)
        self.horizon = horizon
        self._states = UpsertTable(
            spark,
            f"{root}/states",
            _STATES_SCHEMA,
            _STATE_KEY,
            ["change_id"],
            sort_key=["id"],
        )
        self._alerts = UpsertTable(
            spark,
            f"{root}/alerts",
            _ALERTS_SCHEMA,
            ["id", "raised_at"],
            sort_key=["id"],
        )
        self._timers = UpsertTable(
            spark,
            f"{root}/timers",
            _TIMERS_SCHEMA,
            ["due_us", "id"],
            sort_key=["due_us"],
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        if self.horizon:
            stream = stream.filter(col("changed_at") < utc_midnight(lit(self.horizon)))
        can_be_overdue = ~is_delete() & is_open() & isnotnull("due_date")
        overdue_from = when(
            can_be_overdue,
            greatest("changed_at", utc_midnight(date_add("due_date", 1))),
        )
        states_df = stream.withColumns(
            {"due_date": parse_date("due_date"), "owner_id": col("owner.id")}
        )
        return states_df.select(
            *_STATE_KEY,
            "change_id",
            overdue_from.alias("overdue_from"),
            "due_date",
            "owner_id",
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        states_df = self.keep(latest_per_key(batch, _STATE_KEY, ["change_id"]))
        max_event_time_us = states_df.agg(F.max(unix_micros("changed_at"))).first()[0]
        if max_event_time_us is not None:
            self._states.upsert(states_df)
            timers_df = states_df.select(
                unix_micros("overdue_from").alias("due_us"), "id"
            )
            self._timers.upsert(
                timers_df.filter(col("due_us") > max_event_time_us).distinct()
            )
            self._revise(states_df.select("id"), max_event_time_us)

    def advance_to(self, day: date) -> None:
        """Advance the clock to just before `day` starts, e.g. when the source is idle. The stream must be stopped."""
        with scratch_scope(self.spark):
            self._revise(self.spark.range(0), midnight_us(day) - 1)

    def read(self) -> DataFrame:
        """Return the alerts raised so far; `cleared_at` is null while the task is still overdue."""
        return self._alerts.read()

    def _revise(self, task_ids_df: DataFrame, clock_us: int) -> None:
        if progress := self._alerts.details():
            clock_us = max(clock_us, progress["clock_us"])
            is_newly_expired = col("due_us").between(progress["clock_us"] + 1, clock_us)
            task_ids_df = task_ids_df.union(
                self._timers.written().filter(is_newly_expired).select("id")
            )
        task_ids_df = materialize(task_ids_df.distinct())
        alerts_df = compute_overdue_periods(
            self._states.read(among=task_ids_df)
        ).filter(unix_micros("raised_at") <= clock_us)
        self._alerts.upsert(
            alerts_df, replacing=self._alerts.read(among=task_ids_df), clock_us=clock_us
        )
