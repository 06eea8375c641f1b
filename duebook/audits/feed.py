"""Data quality checks that assess whether the change feed is reliable enough for incremental loads."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    date_sub,
    explode,
    isnotnull,
    isnull,
    lead,
    struct,
    unix_micros,
    when,
)

from duebook.functions.dates import HOUR_US, utc_date
from duebook.operators.changes import CHANGE_ORDER, is_delete
from duebook.operators.days import LoadedDays
from duebook.operators.documents import get_daily_observations
from duebook.operators.ordering import Timeline
from duebook.operators.quantiles import exact_percentiles
from duebook.operators.ranking import latest_per_key


def compute_feed_lateness(
    deliveries: DataFrame, late_after_us: int = HOUR_US
) -> DataFrame:
    """Compute redelivery, late and out-of-order metrics and exact delay percentiles per change date."""
    changes = deliveries.groupBy("change_id", "id", "changed_at", "published_at").agg(
        count("*").alias("deliveries")
    )
    # Break event-time ties by publish time so that simultaneous changes never count as out of order.
    timeline = Timeline.of(changes, "id", ["changed_at", "published_at", "change_id"])
    change_date = utc_date("changed_at").alias("change_date")
    delay_us = unix_micros("published_at") - unix_micros("changed_at")

    with_lookahead = timeline.look_around(
        later_min={"overtaken_at": col("published_at")}
    ).rows
    counts = with_lookahead.groupBy(change_date).agg(
        F.sum("deliveries").alias("delivery_count"),
        count("*").alias("change_count"),
        count_if(delay_us > late_after_us).alias("late_count"),
        count_if(col("overtaken_at") < col("published_at")).alias("out_of_order_count"),
        F.max(delay_us).alias("max_delay_us"),
    )
    percents = {"median_delay_us": 50, "p99_delay_us": 99}
    percentiles = exact_percentiles(
        timeline.rows.select(change_date, delay_us.alias("delay")),
        ["change_date"],
        "delay",
        percents,
    )
    return counts.join(percentiles, "change_date").select(
        *counts.columns[:-1], *percents, "max_delay_us"
    )


def find_feed_landing_mismatches(changes: DataFrame, landings: DataFrame) -> DataFrame:
    """Find tasks whose landed state differs from the change feed's state as of the start of the run date."""
    loaded_days = LoadedDays.of(landings, "run_date")
    state = struct(
        "status",
        "due_date",
        col("owner.id").alias("owner_id"),
        col("project.id").alias("project_id"),
    )

    # Only a task's latest change before each landing matters, leaving at most one row per task and landing.
    first_landing = loaded_days.after(utc_date("changed_at")).alias("first")
    events = changes.select(
        "id",
        *CHANGE_ORDER,
        is_delete().alias("deleted"),
        state.alias("expected"),
        first_landing
    )
    events = latest_per_key(
        events.filter(isnotnull("first")), ["id", "first"], CHANGE_ORDER
    )
    superseded_on = lead("first").over(Window.partitionBy("id").orderBy("first"))
    intervals = events.withColumn(
        "last", coalesce(date_sub(superseded_on, 1), loaded_days.last())
    )
    expected_states = intervals.withColumn(
        "run_date", explode(loaded_days.between("first", "last"))
    )

    joined = expected_states.join(
        get_daily_observations(landings, state.alias("landed")),
        ["id", "run_date"],
        "left",
    )
    issue = (
        when(col("deleted"), when(isnotnull("landed"), "not_deleted"))
        .when(isnull("landed"), "not_landed")
        .when(col("landed") != col("expected"), "differs")
    )
    return joined.select("run_date", "id", issue.alias("issue"), "change_id").filter(
        isnotnull("issue")
    )
