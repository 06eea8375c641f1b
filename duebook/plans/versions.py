"""Per-task history, which the current-state table lacks, as a type 2 slowly changing dimension (SCD2)."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    first,
    isnull,
    lag,
    last,
    lead,
    lit,
    row_number,
    struct,
    when,
)

from duebook.functions.dates import parse_date
from duebook.operators.days import LoadedDays, distinct_days
from duebook.operators.documents import get_daily_observations
from duebook.storage.scratch import materialize_with_metrics
from duebook.storage.tables import DayPartitionedTable, FullRefreshTable
from duebook.storage.warehouse import Warehouse

TRACKED_COLUMNS = ("status", "due_date", "owner_id", "project_id")

_OBSERVATIONS_SCHEMA = "id bigint, run_date date, status string, due_date date, owner_id bigint, project_id bigint"
_SCHEMA = (
    "id bigint, version_no int, status string, due_date date, owner_id bigint, project_id bigint, "
    "valid_from date, valid_to date"
)


class TaskVersions:
    """SCD2 table with one row per period in which a task's tracked columns were unchanged.

    Later days never change a superseded version, so those versions are partitioned by `valid_to`.
    An incremental merge reads and rewrites only each task's latest version, regardless of history size.
    Daily observations are also stored, so a late-arriving or reprocessed day needs no other landings.
    """

    def __init__(self, warehouse: Warehouse):
        path = warehouse.table_path("task_versions")
        self._sightings = DayPartitionedTable(
            warehouse.spark,
            f"{path}/sightings",
            _OBSERVATIONS_SCHEMA,
            "run_date",
            ["id"],
        )
        self._superseded = DayPartitionedTable(
            warehouse.spark, f"{path}/superseded", _SCHEMA, "valid_to", ["id"]
        )
        self._last = FullRefreshTable(warehouse.spark, f"{path}/last", _SCHEMA)

    def merged_days(self) -> list[date]:
        """Return the run dates merged into the table, oldest first."""
        commit = self._last.commit()
        return (
            [date.fromisoformat(day) for day in commit["details"]["days"]]
            if commit
            else []
        )

    def merge(self, landings: DataFrame) -> list[date]:
        """Merge complete landings and return their run dates. A previously merged day is overwritten."""
        batch_days = distinct_days(landings, "run_date")
        existing_days = self.merged_days()
        if not batch_days:
            return batch_days
        self._sightings.replace_days(_select_tracked_values(landings), shuffle=False)
        all_days = sorted({*existing_days, *batch_days})
        is_incremental = not existing_days or batch_days[0] > existing_days[-1]
        base_versions, days_to_process = (
            (self._last.read(), batch_days)
            if is_incremental
            else (self._last.read().limit(0), all_days)
        )

        versions, metrics = materialize_with_metrics(
            extend_versions(
                base_versions,
                self._sightings.read(days_to_process),
                LoadedDays(days_to_process),
            ),
            ends=collect_set(when(col("is_superseded"), col("valid_to"))),
        )
        self._superseded.replace_days(versions.filter(col("is_superseded")))
        self._superseded.drop_days(set(days_to_process) - set(metrics["ends"]))
        self._last.replace(
            versions.filter(~col("is_superseded")), days=list(map(str, all_days))
        )
        return batch_days

    def read(self) -> DataFrame:
        """Return all versions. `valid_to` is exclusive, and null for versions in the latest landing."""
        return (
            self._superseded.read()
            .unionByName(self._last.read())
            .withColumn("is_current", isnull("valid_to"))
        )


def _select_tracked_values(landings: DataFrame) -> DataFrame:
    id_columns = col("owner.id").alias("owner_id"), col("project.id").alias(
        "project_id"
    )
    return get_daily_observations(
        landings, "status", parse_date("due_date").alias("due_date"), *id_columns
    )


def extend_versions(
    latest_versions: DataFrame, new_observations: DataFrame, loaded_days: LoadedDays
) -> DataFrame:
    """Apply observations from later days on top of each task's latest version.

    Each observation is valid until the next loaded day, and consecutive periods with equal values
    are merged. A task that pagination missed for a day therefore keeps its version.
    """
    observed_periods = new_observations.select(
        "id",
        *TRACKED_COLUMNS,
        col("run_date").alias("valid_from"),
        loaded_days.after("run_date").alias("valid_to"),
    )
    stored_periods = latest_versions.withColumn(
        "valid_to", coalesce("valid_to", lit(loaded_days.days[0]))
    )

    task_window = Window.partitionBy("id").orderBy("valid_from")
    unbounded_window = task_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    periods = stored_periods.unionByName(
        observed_periods, allowMissingColumns=True
    ).withColumns(
        {
            "is_start": ~struct(*TRACKED_COLUMNS).eqNullSafe(
                lag(struct(*TRACKED_COLUMNS)).over(task_window)
            ),
            "earlier_versions": coalesce(
                first("version_no").over(unbounded_window) - 1, lit(0)
            ),
            "last_valid_to": last("valid_to").over(unbounded_window),
        }
    )
    next_valid_from = lead("valid_from").over(task_window)
    return periods.filter("is_start").select(
        "id",
        (col("earlier_versions") + row_number().over(task_window)).alias("version_no"),
        *TRACKED_COLUMNS,
        "valid_from",
        coalesce(next_valid_from, "last_valid_to").alias("valid_to"),
        next_valid_from.isNotNull().alias("is_superseded"),
    )
