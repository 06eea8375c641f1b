"""Forecast when each project will complete its open tasks."""

from datetime import date
from statistics import NormalDist

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count_if,
    date_add,
    date_sub,
    datediff,
    exp,
    greatest,
    inline,
    isnotnull,
    isnull,
    lag,
    least,
    lit,
    sqrt,
    struct,
    try_divide,
    when,
)

from duebook import schemas
from duebook.frames import create_empty_df
from duebook.functions.numbers import sum_where
from duebook.functions.tasks import is_done, is_open, project_key
from duebook.operators.documents import get_daily_observations

TARGETS = ("finish", "backlog_empty")


def forecast_finish(
    landings: DataFrame,
    history: DataFrame,
    as_of: date,
    half_life_days: int = 7,
    coverage: float = 0.8,
    drift_stddev: float = 0.3,
) -> DataFrame:
    """Estimate rates and finish dates for each project with open tasks in the latest landing up to `as_of`.

    Rates come from all landings and, for the days before the first landing, from the history. Recent
    days are weighted more heavily, because a project's throughput drifts. Arrivals and completions are
    modelled as Poisson processes, so the time to complete n tasks is approximately log-normal. Its
    variance has three components: process noise, rate estimation error, and future drift in the log
    rate, whose standard deviation is `drift_stddev`.

    Each target has an `_earliest`, a `_likely` and a `_latest` date. `finish` is when completions reach the
    current number of open tasks. `backlog_empty` also accounts for new tasks, and is null unless the arrival
    rate is below the completion rate. Dates are capped at 9999-12-31.
    """
    landings = landings.filter(col("run_date") <= as_of)
    first_run_date, last_run_date = (
        day or as_of
        for day in landings.agg(F.min("run_date"), F.max("run_date")).first()
    )
    history = history.filter(col("snapshot_date") < first_run_date)
    flows = _compute_flow_from_landings(landings, first_run_date).unionByName(
        _compute_flow_from_history(history), allowMissingColumns=True
    )

    open_tasks, arrival_rate, completion_rate = map(
        col, ("open_tasks", "arrivals_per_day", "completions_per_day")
    )
    outlook = (
        when(completion_rate == 0, "stalled")
        .when(completion_rate > arrival_rate, "shrinking")
        .otherwise("not_shrinking")
    )
    z_score = NormalDist().inv_cdf((1 + coverage) / 2)

    def build_date_columns(
        target: str, net_rate: Column, event_rate: Column, rate_variance: Column
    ) -> list[Column]:
        variance = (
            try_divide(event_rate, net_rate * open_tasks)
            + try_divide(rate_variance, net_rate**2)
            + drift_stddev**2
        )
        z_scores = {"earliest": -z_score, "likely": 0.0, "latest": z_score}
        durations = {
            suffix: try_divide(open_tasks, net_rate) * exp(z * sqrt(variance))
            for suffix, z in z_scores.items()
        }
        return [
            when(net_rate > 0, _add_days(last_run_date, days)).alias(
                f"{target}_{suffix}"
            )
            for suffix, days in durations.items()
        ]

    arrival_variance = col("arrivals_variance")
    completion_variance = col("completions_variance")
    return _compute_daily_rates(flows, last_run_date, half_life_days).select(
        "project_id",
        lit(last_run_date).alias("as_of"),
        open_tasks,
        "observed_days",
        arrival_rate,
        completion_rate,
        when(completion_rate.isNull(), "unknown").otherwise(outlook).alias("outlook"),
        *build_date_columns(
            "finish", completion_rate, completion_rate, completion_variance
        ),
        *build_date_columns(
            "backlog_empty",
            completion_rate - arrival_rate,
            completion_rate + arrival_rate,
            completion_variance + arrival_variance,
        ),
    )


def backtest_finish(
    landings: DataFrame, as_of: date, half_life_days: int = 14
) -> DataFrame:
    """Forecast from the landings up to `as_of`, and evaluate the prediction intervals against later landings.

    Returns one row per project and `target` that has an interval. The target was reached after `not_before`
    and by `reached_by`, which is null if it was never reached. `outcome` classifies the midpoint of those dates
    as `early`, `within` or `late`. It is `undecided` if the landings end before the interval does.
    """
    forecast = forecast_finish(
        landings,
        create_empty_df(landings.sparkSession, schemas.SNAPSHOT),
        as_of,
        half_life_days,
    )
    suffixes = ("earliest", "likely", "latest")
    intervals = [
        struct(
            lit(target).alias("target"),
            *[col(f"{target}_{suffix}").alias(suffix) for suffix in suffixes],
        )
        for target in TARGETS
    ]
    targets = forecast.select(
        "project_id",
        "as_of",
        col("open_tasks").alias("backlog"),
        inline(array(*intervals)),
    )

    cumulative_done = F.sum("completions").over(
        Window.partitionBy("project_id").orderBy("day")
    )
    actuals = (
        _compute_flow_from_landings(landings, as_of)
        .filter(col("day") > as_of)
        .withColumn("done", cumulative_done)
    )
    is_reached = (col("open_tasks") == 0) | (
        (col("target") == "finish") & (col("done") >= col("backlog"))
    )
    compared = (
        targets.filter(isnotnull("likely"))
        .join(actuals, "project_id", "left")
        .groupBy(*targets.columns)
    )
    last_unreached_date = F.min(when(is_reached, date_sub("day", "days")))
    compared = compared.agg(
        coalesce(last_unreached_date, F.max("day"), "as_of").alias("not_before"),
        F.min(when(is_reached, col("day"))).alias("reached_by"),
    )
    midpoint = date_add(
        "not_before", ceil(datediff("reached_by", "not_before") / 2).cast("int")
    )
    outcome = (
        when(coalesce(midpoint, "not_before") > col("latest"), "late")
        .when(midpoint < col("earliest"), "early")
        .when(midpoint.isNotNull(), "within")
    )
    return compared.withColumn("outcome", outcome.otherwise("undecided"))


def _add_days(start_date: date, days: Column) -> Column:
    """Add `days`, clamped and rounded up. Casting to float stops rounding error from adding a day to a whole number."""
    clamped_days = least(greatest(days, lit(1.0)), lit((date.max - start_date).days))
    return date_add(lit(start_date), ceil(clamped_days.cast("float")).cast("int"))


def _compute_daily_rates(
    flows: DataFrame, as_of: date, half_life_days: int
) -> DataFrame:
    """Compute exponentially weighted daily rates. Each flow row covers the `days` since the project's previous row, if any."""
    weight = when(
        isnotnull("days"), F.pow(0.5, datediff(lit(as_of), "day") / half_life_days)
    )

    def weighted_sum(col_name: str, power: int = 1) -> Column:
        return greatest(F.sum(weight**power * col(col_name)), lit(0.0))

    project_rates = flows.groupBy("project_id").agg(
        sum_where(col("day") == as_of, "open_tasks").alias("open_tasks"),
        sum_where(isnotnull("days"), "days").cast("int").alias("observed_days"),
        try_divide(weighted_sum("arrivals"), weighted_sum("days")).alias(
            "arrivals_per_day"
        ),
        try_divide(weighted_sum("completions"), weighted_sum("days")).alias(
            "completions_per_day"
        ),
        try_divide(weighted_sum("arrivals", 2), weighted_sum("days") ** 2).alias(
            "arrivals_variance"
        ),
        try_divide(weighted_sum("completions", 2), weighted_sum("days") ** 2).alias(
            "completions_variance"
        ),
    )
    return project_rates.filter(col("open_tasks") > 0)


def _compute_flow_from_landings(landings: DataFrame, first_run_date: date) -> DataFrame:
    """Derive daily flow from task statuses: new or reopened tasks are arrivals, and newly done tasks are completions."""
    states = get_daily_observations(
        landings, project_key("project.id"), "status"
    ).filter(isnotnull("status"))
    states = states.withColumn(
        "before", lag("status").over(Window.partitionBy("id").orderBy("run_date"))
    )
    daily_counts = states.groupBy("project_id", col("run_date").alias("day")).agg(
        count_if(is_open()).alias("open_tasks"),
        count_if(isnull("before") | (is_done("before") & is_open())).alias("arrivals"),
        count_if(is_done() & ~is_done("before")).alias("completions"),
    )
    is_new_project = col("day") > first_run_date
    return daily_counts.withColumn(
        "days",
        coalesce(datediff("day", _lag_by_project("day")), when(is_new_project, 1)),
    )


def _compute_flow_from_history(history: DataFrame) -> DataFrame:
    """Derive daily flow from the changes in total and done task counts. Rows loaded twice are deduplicated."""
    daily_counts = history.distinct().groupBy(
        "project_id", col("snapshot_date").alias("day")
    )
    daily_counts = daily_counts.agg(
        F.sum("task_count").alias("tasks"),
        sum_where(is_done(), "task_count").alias("done"),
    )
    return daily_counts.select(
        "project_id",
        "day",
        datediff("day", _lag_by_project("day")).alias("days"),
        (col("tasks") - _lag_by_project("tasks")).alias("arrivals"),
        (col("done") - _lag_by_project("done")).alias("completions"),
    )


def _lag_by_project(col_name: str) -> Column:
    return lag(col_name).over(Window.partitionBy("project_id").orderBy("day"))
