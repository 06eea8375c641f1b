"""Data quality checks for the current-state and history tables."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    percentile,
    struct,
    unix_date,
)

from duebook.functions.tasks import is_done, is_overdue, project_key, project_label
from duebook.functions.text import comparison_key
from duebook.operators.documents import SNAPSHOT_GROUP_KEYS
from duebook.operators.joins import lookup_join
from duebook.reports.dashboard import selects_everything
from duebook.storage.scratch import materialize


def reconcile_tasks_with_history(
    tasks: DataFrame, history: DataFrame, snapshot_date: date
) -> DataFrame:
    """Find groups whose counts differ between the current-state table and the given date's snapshot.

    Both sides are unioned and aggregated, which takes a single shuffle and avoids an outer join.
    """
    group_keys = ["project_id", "owner_id", "status"]
    current = tasks.select(
        project_key(),
        "owner_id",
        "status",
        lit(1).alias("current_tasks"),
        is_overdue(snapshot_date).cast("int").alias("current_overdue"),
    )
    snapshot = history.filter(col("snapshot_date") == snapshot_date).select(
        *group_keys,
        col("task_count").alias("snapshot_tasks"),
        col("overdue_count").alias("snapshot_overdue")
    )
    measures = (
        "current_tasks",
        "snapshot_tasks",
        "current_overdue",
        "snapshot_overdue",
    )
    sum_exprs = [coalesce(F.sum(name), lit(0)).alias(name) for name in measures]
    totals = (
        current.unionByName(snapshot, allowMissingColumns=True)
        .groupBy(*group_keys)
        .agg(*sum_exprs)
    )
    return totals.filter(
        (col("current_tasks") != col("snapshot_tasks"))
        | (col("current_overdue") != col("snapshot_overdue"))
    )


def audit_history_loads(
    history: DataFrame, tolerance: float = 0.1, half_window_days: int = 3
) -> DataFrame:
    """Compute load quality metrics per snapshot date to identify which dates to repair or reload.

    `repeated_rows` counts exact duplicates, and `conflicting_rows` extra rows for a key with different measures.
    `impossible_rows` have an overdue count that is negative, exceeds the task count, or is positive for done tasks.
    A date is `off_level` if its task total, excluding exact duplicates, deviates from the centered rolling
    median by more than the relative `tolerance`, for example after a partial load.
    """
    task_count = col("task_count")
    overdue_count = col("overdue_count")
    distinct_rows = history.groupBy(*history.columns).agg(count("*").alias("copies"))
    daily_stats = distinct_rows.groupBy("snapshot_date").agg(
        F.sum("copies").alias("row_count"),
        (F.sum("copies") - count("*")).alias("repeated_rows"),
        (count("*") - count_distinct(*SNAPSHOT_GROUP_KEYS[1:])).alias(
            "conflicting_rows"
        ),
        count_if(
            ~overdue_count.between(0, task_count) | (is_done() & (overdue_count > 0))
        ).alias("impossible_rows"),
        F.sum(task_count).alias("total_tasks"),
    )
    # An unpartitioned window is safe here because there is only one row per day.
    rolling_window = Window.orderBy(unix_date("snapshot_date")).rangeBetween(
        -half_window_days, half_window_days
    )
    daily_stats = daily_stats.withColumn(
        "usual_tasks", percentile("total_tasks", 0.5).over(rolling_window)
    )
    baseline = col("usual_tasks")
    return daily_stats.withColumn(
        "off_level", F.abs(col("total_tasks") - baseline) > tolerance * baseline
    )


def find_duplicate_tasks(tasks: DataFrame) -> DataFrame:
    """Find duplicate ids in the current-state table, which inflate the counts in every report."""
    comparison_cols = [
        comparison_key(name) if name in ("title", "description") else col(name)
        for name in tasks.columns
    ]
    id_stats = tasks.groupBy("id").agg(
        count("*").alias("row_count"),
        count_distinct(struct(*comparison_cols)).alias("variant_count"),
        F.max("updated_at").alias("last_updated_at"),
    )
    return id_stats.filter(col("row_count") > 1)


def find_label_collisions(tasks: DataFrame) -> DataFrame:
    """Find projects whose dashboard label is shared with another project or cannot be selected in the filter."""
    projects = tasks.groupBy(project_label(), "project_id").agg(
        count("*").alias("task_count")
    )
    projects = materialize(projects.withColumnRenamed("project_name", "label"))
    labels = projects.groupBy("label").agg(count("*").alias("member_count"))
    labels = labels.withColumn("selectable", ~selects_everything(col("label")))
    return lookup_join(
        projects,
        labels.filter((col("member_count") > 1) | ~col("selectable")),
        ["label"],
    )
