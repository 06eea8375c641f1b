"""Time series over the snapshot history.

Every report first aggregates the history by day, using map-side partial aggregation. Its window
partitions then hold one row per day, regardless of how many rows a project has.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    count_distinct,
    date_add,
    date_sub,
    datediff,
    explode,
    greatest,
    grouping,
    lag,
    lead,
    lit,
    map_from_entries,
    max_by,
    min_by,
    size,
    struct,
    transform,
    try_divide,
    try_element_at,
    unix_date,
    when,
)

from duebook.functions.dates import date_range, week_start
from duebook.functions.numbers import array_median, sum_where
from duebook.functions.tasks import is_open
from duebook.operators.days import LoadedDays

# Maps each drill-down level to its grouping columns within a day.
SUBTOTAL_LEVELS = {
    "day": (),
    "project": ("project_id",),
    "owner": ("owner_id",),
    "status": ("status",),
    "project_status": ("project_id", "status"),
}


def daily_project_totals(history: DataFrame) -> DataFrame:
    """Return each project's `task_count`, `open_count` and `overdue_count` for the days on which it has rows."""
    return history.groupBy("project_id", "snapshot_date").agg(*_total_aggregates())


def project_overdue_trend(history: DataFrame) -> DataFrame:
    """Return each project's daily overdue count and rate, and the change since its previous snapshot."""
    # Pre-aggregate by name so the large aggregation stays hash-based; max over a string column requires a sort.
    totals_by_name = history.groupBy("project_id", "snapshot_date", "project_name").agg(
        *_total_aggregates()
    )
    sums = [
        F.sum(name).alias(name)
        for name in ("task_count", "open_count", "overdue_count")
    ]
    daily_groups = totals_by_name.repartition("project_id").groupBy(
        "project_id", "snapshot_date"
    )
    project_window = Window.partitionBy("project_id").orderBy("snapshot_date")
    return daily_groups.agg(
        F.max("project_name").alias("project_name"), *sums
    ).withColumns(
        {
            "overdue_rate": try_divide("overdue_count", "open_count"),
            "previous_date": lag("snapshot_date").over(project_window),
            "overdue_change": col("overdue_count")
            - lag("overdue_count").over(project_window),
        }
    )


def trend_calendar(history: DataFrame) -> DataFrame:
    """Return the overdue total for every calendar day. Missed runs have a null total and a forward-filled value."""
    totals = history.groupBy("snapshot_date").agg(
        F.sum("overdue_count").alias("carried_overdue")
    )
    # These two unpartitioned windows are safe because they process only one row per day.
    next_snapshot_date = lead("snapshot_date").over(Window.orderBy("snapshot_date"))
    rolling_7d_window = Window.orderBy(unix_date("calendar_date")).rangeBetween(-6, 0)

    calendar = totals.withColumn(
        "last_covered", coalesce(date_sub(next_snapshot_date, 1), "snapshot_date")
    )
    calendar = calendar.withColumn(
        "calendar_date", explode(date_range("snapshot_date", "last_covered"))
    )
    is_loaded = col("calendar_date") == col("snapshot_date")
    total = when(is_loaded, col("carried_overdue"))
    return calendar.select(
        "calendar_date",
        is_loaded.alias("loaded"),
        total.alias("total_overdue"),
        "carried_overdue",
        datediff("calendar_date", "snapshot_date").alias("days_stale"),
        avg(total).over(rolling_7d_window).alias("average_7d"),
    )


def cumulative_flow(history: DataFrame) -> DataFrame:
    """Return stacked, zero-filled task counts by status for every loaded day in each project's date range."""
    counts = history.groupBy("project_id", "status", col("snapshot_date").alias("day"))
    counts = counts.agg(F.sum("task_count").alias("tasks")).repartition("project_id")

    # For zero-filling, each row's span covers the gap after it; a status's first row also covers the gap before it.
    project_window = Window.partitionBy("project_id")
    status_window = Window.partitionBy("project_id", "status").orderBy("day")
    spans = counts.withColumns(
        {
            "first": when(
                lag("day").over(status_window).isNull(),
                F.min("day").over(project_window),
            ).otherwise(col("day")),
            "last": coalesce(
                date_sub(lead("day").over(status_window), 1),
                F.max("day").over(project_window),
            ),
        }
    )
    loaded_days = LoadedDays.of(history, "snapshot_date")
    filled = spans.withColumn(
        "snapshot_date", explode(loaded_days.between("first", "last"))
    )
    task_count = when(col("snapshot_date") == col("day"), col("tasks")).otherwise(0)
    stacked_count = F.sum(task_count).over(
        Window.partitionBy("project_id", "snapshot_date").orderBy("status")
    )
    return filled.select(
        "project_id",
        "snapshot_date",
        "status",
        task_count.alias("task_count"),
        stacked_count.alias("stacked_count"),
    )


def snapshot_subtotals(history: DataFrame) -> DataFrame:
    """Compute daily totals at every level of `SUBTOTAL_LEVELS` in one pass. Columns outside a level are null."""
    dimensions = ("project_id", "owner_id", "status")
    grouping_sets = [
        ("snapshot_date", *columns) for columns in SUBTOTAL_LEVELS.values()
    ]
    totals = history.groupingSets(grouping_sets, "snapshot_date", *dimensions).agg(
        concat_ws(",", *[when(grouping(name) == 0, name) for name in dimensions]).alias(
            "grouped_by"
        ),
        F.sum("task_count").alias("task_count"),
        F.sum("overdue_count").alias("overdue_count"),
        count_distinct("owner_id").alias("owner_count"),
    )
    level = coalesce(
        *[
            when(col("grouped_by") == ",".join(columns), name)
            for name, columns in SUBTOTAL_LEVELS.items()
        ]
    )
    return totals.select(
        "snapshot_date",
        level.alias("level"),
        *dimensions,
        "task_count",
        "overdue_count",
        "owner_count"
    )


def weekly_closing_counts(history: DataFrame) -> DataFrame:
    """Return closing, mean and peak counts per week and project, since daily counts are not additive across days."""
    weeks = daily_project_totals(history).groupBy(
        week_start("snapshot_date").alias("week_start"), "project_id"
    )
    day_and_totals = struct("snapshot_date", struct("task_count", "overdue_count"))
    weeks = weeks.agg(map_from_entries(collect_list(day_and_totals)).alias("totals"))

    loaded_days = LoadedDays.of(history, "snapshot_date").between(
        "week_start", date_add("week_start", 6)
    )
    project_days = weeks.withColumn("day", explode(loaded_days))
    totals = try_element_at("totals", "day")
    task_count = coalesce(totals["task_count"], lit(0))
    overdue_count = coalesce(totals["overdue_count"], lit(0))
    return project_days.groupBy("week_start", "project_id").agg(
        count("*").cast("int").alias("days_loaded"),
        F.max("day").alias("closing_date"),
        max_by(task_count, "day").alias("closing_tasks"),
        max_by(overdue_count, "day").alias("closing_overdue"),
        avg(overdue_count).alias("average_overdue"),
        F.max(overdue_count).alias("peak_overdue"),
        min_by("day", struct(-overdue_count, "day")).alias("peak_date"),
    )


def overdue_spikes(
    history: DataFrame,
    baseline_days: int = 14,
    min_days: int = 7,
    threshold: float = 3.0,
) -> DataFrame:
    """Find days on which a project's overdue total is more than `threshold` deviations from its rolling median.

    The median and median absolute deviation (MAD) are used so that one bad load in the baseline does not mask the next.
    """
    baseline_window = (
        Window.partitionBy("project_id")
        .orderBy(unix_date("snapshot_date"))
        .rangeBetween(-baseline_days, -1)
    )
    daily_totals = daily_project_totals(history).withColumn(
        "baseline", collect_list("overdue_count").over(baseline_window)
    )
    median = col("baseline_median")
    baseline_stats = (
        daily_totals.filter(size("baseline") >= min_days)
        .withColumn("baseline_median", array_median("baseline"))
        .withColumn(
            "distances", transform("baseline", lambda total: F.abs(total - median))
        )
        .withColumn("baseline_deviation", array_median("distances"))
    )
    deviation = col("overdue_count") - median
    return baseline_stats.filter(
        F.abs(deviation) > threshold * greatest("baseline_deviation", lit(1.0))
    ).select(
        "project_id",
        "snapshot_date",
        col("overdue_count").alias("total_overdue"),
        "baseline_median",
        "baseline_deviation",
        when(deviation > 0, "up").otherwise("down").alias("direction"),
    )


def _total_aggregates() -> list[Column]:
    return [
        F.sum("task_count").alias("task_count"),
        sum_where(is_open(), "task_count").alias("open_count"),
        F.sum("overdue_count").alias("overdue_count"),
    ]
