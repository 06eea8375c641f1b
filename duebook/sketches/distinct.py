"""Distinct counts over several days, from one HyperLogLog sketch per day and project."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    sequence,
)

from duebook.functions.dates import utc_date, week_start
from duebook.functions.tasks import project_key
from duebook.operators.documents import get_overdue_ages
from duebook.storage.tables import DayPartitionedTable
from duebook.storage.warehouse import Warehouse

# 2^14 registers give a standard error of 0.8%. Sketch size grows with cardinality, up to 16 KB.
_REGISTER_BITS = 14


def overdue_summary_table(warehouse: Warehouse) -> DayPartitionedTable:
    """Return the daily summary table. A new landing writes only its own date partition."""
    schema = "run_date date, project_id bigint, overdue_rows bigint, task_sketch binary"
    return DayPartitionedTable(
        warehouse.spark,
        warehouse.table_path("overdue_summaries"),
        schema,
        "run_date",
        ["project_id"],
    )


def overdue_summaries(landings: DataFrame) -> DataFrame:
    """Count overdue rows and build a sketch of their task ids, per run date and project."""
    grouped = get_overdue_ages(landings).groupBy("run_date", "project_id")
    return grouped.agg(
        count("*").alias("overdue_rows"), _build_sketch("id").alias("task_sketch")
    )


def distinct_overdue_tasks(summaries: DataFrame) -> DataFrame:
    """Estimate distinct overdue tasks per week and project. A null key marks the total over all weeks or projects."""
    weekly_cube = summaries.withColumn("week_start", week_start("run_date")).cube(
        "week_start", "project_id"
    )
    return weekly_cube.agg(
        F.sum("overdue_rows").alias("overdue_rows"),
        _estimate_distinct("task_sketch").alias("distinct_tasks"),
    )


def rolling_active(changes: DataFrame, window_days: int = 7) -> DataFrame:
    """Estimate distinct changed tasks and their owners over a trailing window, for each day a project had a change."""
    daily = changes.groupBy(
        project_key("project.id"), utc_date("changed_at").alias("day")
    )
    daily = daily.agg(
        _build_sketch("id").alias("tasks"), _build_sketch("owner.id").alias("owners")
    )
    exploded = daily.withColumn(
        "days_later", explode(sequence(lit(0), lit(window_days - 1)))
    )
    windows = exploded.groupBy(
        "project_id", date_add("day", "days_later").alias("activity_date")
    ).agg(
        F.min("days_later").alias("days_idle"),
        count("*").cast("int").alias("active_days"),
        _estimate_distinct("tasks").alias("active_tasks"),
        _estimate_distinct("owners").alias("active_owners"),
    )
    return windows.filter(col("days_idle") == 0).drop("days_idle")


def _build_sketch(column: str) -> Column:
    return hll_sketch_agg(column, _REGISTER_BITS)


def _estimate_distinct(sketch_column: str) -> Column:
    return hll_sketch_estimate(hll_union_agg(sketch_column))
