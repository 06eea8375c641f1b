"""Derive a change log by diffing consecutive full extracts, for a source without change data capture."""

from collections.abc import Sequence
from datetime import date
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    inline,
    isnotnull,
    isnull,
    lag,
    lead,
    lit,
    struct,
    when,
)

from duebook.functions.text import comparison_key
from duebook.operators.days import LoadedDays, distinct_days
from duebook.operators.documents import (
    owner_columns,
    project_columns,
    get_daily_observations,
)
from duebook.operators.ranking import latest_per_key
from duebook.plans.loads import landed_on
from duebook.storage.scratch import materialize
from duebook.storage.tables import DayPartitionedTable
from duebook.storage.warehouse import Warehouse

COMPARED_FIELDS = (
    "title",
    "description",
    "status",
    "due_date",
    "owner_id",
    "owner_email",
    "project_id",
    "project_name",
    "created_at",
    "updated_at",
)

_SCHEMA = (
    "run_date date, id bigint, previous_date date, kind string, changed_fields string"
)

# A task id is a hot key if its reads would take up more than a few megabytes of one partition.
_HOT_KEY_READ_THRESHOLD = 10_000
_MAX_HOT_KEYS = 1_000


def change_log_table(warehouse: Warehouse) -> DayPartitionedTable:
    """Return the change log table, partitioned by run date."""
    return DayPartitionedTable(
        warehouse.spark,
        warehouse.table_path("task_change_log"),
        _SCHEMA,
        "run_date",
        ["id"],
    )


def write_change_log(
    warehouse: Warehouse, landings: DataFrame, run_dates: Sequence[date] | None = None
) -> None:
    """Overwrite the log for `run_dates` (all by default), comparing only those dates and their predecessors."""
    loaded_days = LoadedDays.of(landings, "run_date")
    previous_by_day = {
        day: prev
        for prev, day in pairwise(loaded_days.days)
        if run_dates is None or day in run_dates
    }
    differences = diff_landings(
        landed_on(landings, [*previous_by_day, *previous_by_day.values()]), loaded_days
    )
    entries = materialize(landed_on(differences, list(previous_by_day)))

    table = change_log_table(warehouse)
    table.replace_days(entries)
    table.drop_days(previous_by_day.keys() - distinct_days(entries, "run_date"))


def diff_landings(landings: DataFrame, loaded_days: LoadedDays) -> DataFrame:
    """Return the tasks `added`, `removed` or `changed` in each landing compared with the previous one."""
    text_columns = [
        comparison_key(name).alias(name) for name in ("title", "description")
    ]
    raw_columns = [
        "status",
        "due_date",
        *owner_columns(),
        *project_columns(),
        "created_at",
        "updated_at",
    ]
    task_window = Window.partitionBy("id").orderBy("run_date")
    field_diffs = [
        when(~col(name).eqNullSafe(lag(name).over(task_window)), name)
        for name in COMPARED_FIELDS
    ]
    prev_day = loaded_days.before("run_date")
    next_day = loaded_days.after("run_date")

    reads = landings.select("id", "run_date", "read_no", *text_columns, *raw_columns)
    compared = get_daily_observations(
        _repartition_by_task(reads), *COMPARED_FIELDS
    ).select(
        "id",
        "run_date",
        lag("run_date").over(task_window).eqNullSafe(prev_day).alias("was_there"),
        lead("run_date").over(task_window).eqNullSafe(next_day).alias("stays"),
        concat_ws(",", *field_diffs).alias("fields"),
    )
    run_date = col("run_date")
    entries = array(
        _build_log_entry(~col("was_there"), run_date, prev_day, "added"),
        _build_log_entry(
            col("was_there") & (col("fields") != ""),
            run_date,
            prev_day,
            "changed",
            col("fields"),
        ),
        _build_log_entry(~col("stays"), next_day, run_date, "removed"),
    )
    change_log = compared.select("id", inline(entries)).filter(
        isnotnull("previous_date")
    )
    return change_log.select(
        "run_date", "id", "previous_date", "kind", "changed_fields"
    )


def _repartition_by_task(reads: DataFrame) -> DataFrame:
    """Repartition reads by `id` so that daily deduplication and the day-over-day diff share one shuffle."""
    # A task's rows are mostly identical across days. Sorting improves compression when a split holds several.
    return (
        _deduplicate_hot_keys(reads)
        .sortWithinPartitions("id", "run_date")
        .repartition("id")
    )


def _deduplicate_hot_keys(reads: DataFrame) -> DataFrame:
    """Keep only the latest read per day for hot keys, or for all keys if there are too many hot keys to collect."""
    hot_keys = (
        reads.groupBy("id")
        .count()
        .filter(col("count") > _HOT_KEY_READ_THRESHOLD)
        .take(_MAX_HOT_KEYS + 1)
    )
    if not hot_keys:
        return reads
    latest_reads = latest_per_key(reads, ["id", "run_date"], ["read_no"])
    if len(hot_keys) > _MAX_HOT_KEYS:
        return latest_reads
    is_hot_key = isnull("id") | col("id").isin(
        [row.id for row in hot_keys if row.id is not None]
    )
    return reads.filter(~is_hot_key).unionByName(latest_reads.filter(is_hot_key))


def _build_log_entry(
    condition: Column,
    day: Column,
    prev_day: Column,
    kind: str,
    fields: Column | None = None,
) -> Column:
    fields = lit(fields).cast("string").alias("changed_fields")
    return when(
        condition,
        struct(
            day.alias("run_date"),
            prev_day.alias("previous_date"),
            lit(kind).alias("kind"),
            fields,
        ),
    )
