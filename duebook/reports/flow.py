"""Reports on task status transitions and time to completion."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    datediff,
    desc,
    isnotnull,
    isnull,
    lag,
    lit,
    product,
    struct,
    try_divide,
    unix_micros,
    when,
)

from duebook.functions.dates import (
    HOUR_US,
    parse_date,
    parse_timestamp,
    utc_date,
    week_start,
)
from duebook.functions.tasks import DONE, is_done, is_open, project_key
from duebook.operators.changes import CHANGE_ORDER, deduplicate_changes, is_delete
from duebook.operators.documents import get_daily_observations
from duebook.operators.markov import compute_hitting_probabilities
from duebook.operators.ordering import Timeline
from duebook.operators.quantiles import exact_percentiles
from duebook.storage.scratch import materialize


def get_status_steps(landings: DataFrame, *columns: str) -> DataFrame:
    """Return observations with a non-null status, with `from_status`, `from_date` and `from_project` lagged by task."""
    observations = get_daily_observations(
        landings, "status", project_key("project.id"), *columns
    ).filter(isnotnull("status"))
    task_window = Window.partitionBy("id").orderBy("run_date")
    lag_columns = {
        "from_status": "status",
        "from_date": "run_date",
        "from_project": "project_id",
    }
    return observations.withColumns(
        {name: lag(column).over(task_window) for name, column in lag_columns.items()}
    )


def status_transitions(landings: DataFrame) -> DataFrame:
    """Count status changes between consecutive observations of a task, per day and project."""
    status_changes = get_status_steps(landings).filter(
        col("from_status") != col("status")
    )
    transitions = status_changes.groupBy(
        "run_date", "project_id", "from_status", col("status").alias("to_status")
    )
    kind = (
        when(is_done("to_status"), "completed")
        .when(is_done("from_status"), "reopened")
        .otherwise("moved")
    )
    return transitions.agg(count("*").alias("task_count")).withColumn("kind", kind)


def weekly_throughput(landings: DataFrame) -> DataFrame:
    """Return completion counts, on-time counts and exact lead time percentiles per week and project."""
    # Keep the dates as strings through the shuffle, because only the few completion rows need them parsed.
    steps = get_status_steps(landings, "due_date", "created_at", "updated_at")
    completion_date = utc_date(parse_timestamp("updated_at"))
    completions = materialize(
        steps.filter(is_done() & is_open("from_status")).select(
            week_start("run_date").alias("week_start"),
            "project_id",
            (completion_date <= parse_date("due_date")).alias("on_time"),
            datediff(completion_date, utc_date(parse_timestamp("created_at"))).alias(
                "lead_days"
            ),
        )
    )
    group_keys = ["week_start", "project_id"]
    counts = completions.groupBy(*group_keys).agg(
        count("*").alias("completed_count"), count_if("on_time").alias("on_time_count")
    )
    percentiles = {"median_lead_days": 50, "p85_lead_days": 85}
    return counts.join(
        exact_percentiles(completions, group_keys, "lead_days", percentiles),
        group_keys,
        "left",
    )


def time_in_status(changes: DataFrame) -> DataFrame:
    """Summarize time spent in each status per project. Open-ended intervals are counted but have no duration."""
    state = struct(is_delete().alias("deleted"), "status").alias("state")
    states = deduplicate_changes(
        changes, "id", "changed_at", project_key("project.id"), state
    )
    intervals = (
        Timeline.of(states, "id", CHANGE_ORDER)
        .look_around(earlier_max={"previous": struct(*CHANGE_ORDER, "state")})
        .filter(~col("state").eqNullSafe(col("previous.state")))
        .look_around(later_min={"ended_at": col("changed_at")})
        .rows.filter(~col("state.deleted"))
    )
    # Sum as a decimal to avoid overflow and keep the result independent of row order.
    duration_us = (unix_micros("ended_at") - unix_micros("changed_at")).cast(
        "decimal(28, 0)"
    )
    total_hours = F.sum(duration_us).cast("double") / HOUR_US
    return intervals.groupBy("project_id", col("state.status").alias("status")).agg(
        count("ended_at").alias("finished_stays"),
        count_if(isnull("ended_at")).alias("unfinished_stays"),
        total_hours.alias("total_hours"),
        try_divide(total_hours, count("ended_at")).alias("mean_hours"),
        (F.max(duration_us).cast("double") / HOUR_US).alias("max_hours"),
    )


def completion_survival(tasks: DataFrame, as_of: date) -> DataFrame:
    """Return the Kaplan-Meier probability that a task is still open at each age, per project.

    Unfinished tasks are right-censored at `as_of`.
    """
    end_date = when(is_done(), utc_date("updated_at")).otherwise(lit(as_of))
    ages = tasks.select(
        project_key(),
        "status",
        datediff(end_date, utc_date("created_at")).alias("age_days"),
    )
    ages = ages.filter(col("age_days") >= 0).groupBy("project_id", "age_days")
    ages = ages.agg(
        count("*").alias("ending"), count_if(is_done()).alias("completed_count")
    )

    project_window = Window.partitionBy("project_id")
    risk_table = ages.withColumn(
        "at_risk", F.sum("ending").over(project_window.orderBy(desc("age_days")))
    )
    survival = product(1 - col("completed_count") / col("at_risk")).over(
        project_window.orderBy("age_days")
    )
    return risk_table.filter(col("completed_count") > 0).select(
        "project_id",
        "age_days",
        "at_risk",
        "completed_count",
        survival.alias("still_open"),
    )


def completion_probability(
    landings: DataFrame, horizons: Sequence[int] = (7, 30)
) -> DataFrame:
    """Estimate the probability of reaching done within each horizon, given in days.

    Each project's observed daily status transitions are modeled as a Markov chain.
    """
    steps = get_status_steps(landings).filter(
        is_open("from_status") & (datediff("run_date", "from_date") == 1)
    )
    transition_counts = steps.groupBy(
        col("from_project").alias("project_id"),
        col("from_status").alias("source"),
        col("status").alias("target"),
    ).agg(count("*").alias("steps"))
    probabilities = compute_hitting_probabilities(
        materialize(transition_counts),
        "project_id",
        DONE,
        {f"chance_{days}d": days for days in horizons},
    )
    return probabilities.withColumnRenamed("source", "status")
