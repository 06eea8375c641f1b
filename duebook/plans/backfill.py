"""Backfill past days into the history table.

The source service only exposes current state, so a past day must be rebuilt from the data landed that day.
"""

from datetime import date, timedelta
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from duebook.functions.dates import utc_midnight
from duebook.operators.changes import CHANGE_ORDER, is_delete
from duebook.operators.days import distinct_days
from duebook.operators.documents import aggregate_snapshot_counts
from duebook.operators.ranking import latest_per_key
from duebook.plans.loads import landed_on, load_name, refresh_history
from duebook.storage.warehouse import Warehouse


class BackfillProgress(NamedTuple):
    """The days replayed by one backfill call and the days still pending."""

    replayed: list[date]
    pending: list[date]


def backfill(
    warehouse: Warehouse,
    landings: DataFrame,
    first: date | None = None,
    last: date | None = None,
    days_per_batch: int = 7,
    stop_after: int | None = None,
) -> BackfillProgress:
    """Replay each landed day from `first` to `last` (all days by default) from its own landing.

    Each batch replays several days in one pass and then records them in the journal. If a call fails or
    stops after `stop_after` days, the next call for the same range resumes where it left off.
    """
    in_range = col("run_date").between(
        first or col("run_date"), last or col("run_date")
    )
    journal = warehouse.journal(f"backfill/{first or 'earliest'}_{last or 'latest'}")
    completed = set(journal.entries())
    pending = [
        day
        for day in distinct_days(landings.filter(in_range), "run_date")
        if str(day) not in completed
    ]

    warehouse.history.ensure()
    to_replay = pending[:stop_after]
    for start in range(0, len(to_replay), days_per_batch):
        batch_days = to_replay[start : start + days_per_batch]
        counts = refresh_history(warehouse, landings, batch_days)
        for day in batch_days:
            journal.record(
                str(day), {"load": load_name(batch_days), "load_counts": counts}
            )
    if to_replay == pending:
        journal.finish()
    return BackfillProgress(to_replay, pending[len(to_replay) :])


def catch_up(warehouse: Warehouse, landings: DataFrame) -> list[date]:
    """Load only the landed days missing from the history table, and return the days attempted."""
    loaded_days = set(distinct_days(warehouse.history.read(), "snapshot_date"))
    missing_days = [
        day for day in distinct_days(landings, "run_date") if day not in loaded_days
    ]
    refresh_history(warehouse, landings, missing_days)
    return missing_days


def rebuild_missing_snapshot(
    landings: DataFrame, changes: DataFrame, missing_day: date
) -> DataFrame:
    """Rebuild the snapshot for a day with no landing from the previous day's landing and changes."""
    previous_day = missing_day - timedelta(days=1)
    columns = [
        "id",
        "status",
        "due_date",
        col("owner").dropFields("full_name").alias("owner"),
        "project",
    ]
    landed = landed_on(landings, [previous_day]).select(*columns, "read_no")
    start = utc_midnight(lit(previous_day))
    end = utc_midnight(lit(missing_day))
    deltas = changes.filter((col("changed_at") >= start) & (col("changed_at") < end))
    deltas = deltas.select(*columns, "op", *CHANGE_ORDER)

    # Landed rows have a null `changed_at`, so any change takes precedence over them.
    latest = latest_per_key(
        landed.unionByName(deltas, allowMissingColumns=True),
        ["id"],
        [*CHANGE_ORDER, "read_no"],
    )
    return aggregate_snapshot_counts(
        latest.filter(~is_delete()).withColumn("run_date", lit(missing_day))
    )
