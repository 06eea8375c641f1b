"""Reports that break down the overdue count: aging, projections and changes between landings."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    date_add,
    datediff,
    desc,
    explode,
    greatest,
    isnotnull,
    lag,
    lead,
    lit,
    map_from_entries,
    max_by,
    min_by,
    sequence,
    stack,
    struct,
    try_element_at,
    when,
)

from duebook.functions.dates import parse_date
from duebook.functions.tasks import (
    is_done,
    is_open,
    is_overdue,
    project_key,
    project_label,
)
from duebook.operators.days import LoadedDays
from duebook.operators.documents import get_daily_observations
from duebook.operators.ranking import top_per_group

_INFLOWS = ("became_overdue", "moved_in")
_OUTFLOWS = ("moved_out", "completed", "cleared", "vanished")


def overdue_aging(landings: DataFrame) -> DataFrame:
    """Count overdue tasks by aging bucket, per run date and project."""
    days_past_due = when(is_open(), datediff("run_date", parse_date("due_date"))).alias(
        "days"
    )
    task_ages = landings.select("run_date", project_key("project.id"), days_past_due)
    age = when(col("days") > 0, col("days"))
    return task_ages.groupBy("run_date", "project_id").agg(
        count_if(age.between(1, 7)).alias("days_1_7"),
        count_if(age.between(8, 30)).alias("days_8_30"),
        count_if(age.between(31, 90)).alias("days_31_90"),
        count_if(age > 90).alias("days_over_90"),
        count(age).alias("overdue_count"),
        avg(age).alias("mean_age"),
        F.max(age).alias("max_age"),
    )


def most_overdue_tasks(tasks: DataFrame, as_of: date, top_n: int = 10) -> DataFrame:
    """Return the `top_n` most overdue tasks per project label, deduplicated by task ID within each label."""
    overdue = tasks.filter(is_open() & (col("due_date") < as_of))
    overdue = overdue.select(
        project_label(), "id", "title", "owner_id", "due_date", "updated_at"
    )
    dedup_order = [desc("updated_at"), "due_date", "owner_id", "title"]
    deduplicated = top_per_group(
        overdue, ["project_name", "id"], dedup_order, 1, "copy"
    )
    return top_per_group(
        deduplicated, ["project_name"], ["due_date", "id"], top_n
    ).select(
        "project_name",
        "place",
        "id",
        "title",
        "owner_id",
        "due_date",
        datediff(lit(as_of), "due_date").alias("days_overdue"),
    )


def overdue_outlook(tasks: DataFrame, as_of: date, horizon_days: int = 30) -> DataFrame:
    """Forecast each project's daily overdue count after `as_of`, assuming no task is completed or rescheduled."""
    days_until_due = datediff("due_date", lit(as_of))
    # Bucket tasks that are already due as day 0 and irrelevant tasks as null, to keep few rows per project.
    due_day = when(
        is_open() & (days_until_due <= horizon_days), greatest(days_until_due, lit(0))
    ).alias("due_day")
    counts = tasks.groupBy(project_key(), due_day).agg(count("*").alias("tasks"))
    entry = when(isnotnull("due_day"), struct("due_day", "tasks"))
    schedules = counts.groupBy("project_id").agg(
        map_from_entries(collect_list(entry)).alias("schedule")
    )

    due_count = coalesce(try_element_at("schedule", "day"), lit(0))
    preceding_window = (
        Window.partitionBy("project_id")
        .orderBy("day")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    outlook = schedules.withColumn(
        "day", explode(sequence(lit(0), lit(horizon_days)))
    ).select(
        "project_id",
        date_add(lit(as_of), "day").alias("outlook_date"),
        due_count.alias("falling_due"),
        F.sum(due_count).over(preceding_window).alias("overdue_count"),
    )
    return outlook.filter(col("outlook_date") > as_of)


def overdue_bridge(landings: DataFrame) -> DataFrame:
    """Reconcile each project's overdue count between consecutive landings: opening + inflows - outflows = closing.

    Each overdue observation is classified as an inflow or a carryover. It also yields an outflow
    if the task has left the project's overdue count by the next landing.
    """
    loaded_days = LoadedDays.of(landings, "run_date")
    overdue = is_overdue("run_date", parse_date("due_date")).alias("overdue")
    states = get_daily_observations(
        landings, project_key("project.id"), overdue, is_done().alias("done")
    )

    task_window = Window.partitionBy("id").orderBy("run_date")
    run_date = col("run_date")
    prev_run_date = loaded_days.before("run_date")
    next_run_date = loaded_days.after("run_date")
    was_overdue = lag("run_date").over(task_window).eqNullSafe(prev_run_date) & lag(
        "overdue"
    ).over(task_window)
    inflow_kind = (
        when(prev_run_date.isNull(), None)
        .when(~was_overdue, "became_overdue")
        .when(lag("project_id").over(task_window) != col("project_id"), "moved_in")
        .otherwise("stayed")
    )
    outflow_kind = (
        when(next_run_date.isNull(), None)
        .when(~lead("run_date").over(task_window).eqNullSafe(next_run_date), "vanished")
        .when(lead("done").over(task_window), "completed")
        .when(~lead("overdue").over(task_window), "cleared")
        .when(lead("project_id").over(task_window) != col("project_id"), "moved_out")
    )
    classified = states.withColumns(
        {"arrival": inflow_kind, "departure": outflow_kind}
    ).filter(col("overdue"))
    unpivoted_movements = stack(
        lit(2), run_date, "arrival", next_run_date, "departure"
    ).alias("run_date", "move")

    def count_movements(*kinds: str) -> Column:
        return count_if(col("move").isin(*kinds))

    return (
        classified.select("project_id", unpivoted_movements)
        .filter(isnotnull("move"))
        .groupBy("run_date", "project_id")
        .agg(
            count_movements("stayed", *_OUTFLOWS).alias("opening"),
            *[count_movements(kind).alias(kind) for kind in _INFLOWS + _OUTFLOWS],
            count_movements("stayed", *_INFLOWS).alias("closing"),
        )
    )


def due_date_slippage(landings: DataFrame) -> DataFrame:
    """Summarize due date changes per rescheduled task, including postponements that took it off the overdue count."""
    observations = get_daily_observations(
        landings, parse_date("due_date").alias("due"), is_open().alias("open")
    ).filter(isnotnull("due"))
    with_old_due = observations.withColumn(
        "old_due", lag("due").over(Window.partitionBy("id").orderBy("run_date"))
    )
    due = col("due")
    old_due = col("old_due")
    run_date = col("run_date")
    task_stats = with_old_due.groupBy("id").agg(
        count_if(due > old_due).alias("postponed_count"),
        count_if(due < old_due).alias("advanced_count"),
        count_if(col("open") & (old_due < run_date) & (due >= run_date)).alias(
            "rescued_count"
        ),
        min_by(due, run_date).alias("first_due_date"),
        max_by(due, run_date).alias("last_due_date"),
    )
    rescheduled = task_stats.filter(col("postponed_count") + col("advanced_count") > 0)
    return rescheduled.withColumn(
        "net_slip_days", datediff("last_due_date", "first_due_date")
    )
