"""Named queries that run the reports against a data directory."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from duebook.defaults import AS_OF
from duebook.reports import flow, overdue, owners, projects, trends
from duebook.sources import folder


def project_overdue_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each project's overdue count, rate and change per snapshot date."""
    return trends.project_overdue_trend(folder.history(spark, data_dir))


def trend_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the overdue trend for every calendar day, with missed runs flagged and a seven-day moving average."""
    return trends.trend_calendar(folder.history(spark, data_dir))


def cumulative_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stacked, zero-filled task counts by status over time for each project."""
    return trends.cumulative_flow(folder.history(spark, data_dir))


def snapshot_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily subtotals by project, owner and status."""
    return trends.snapshot_subtotals(folder.history(spark, data_dir))


def weekly_closing_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return closing, mean and peak counts per week and project."""
    return trends.weekly_closing_counts(folder.history(spark, data_dir))


def overdue_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days on which a project's overdue count deviates sharply from its recent baseline."""
    return trends.overdue_spikes(folder.history(spark, data_dir))


def owner_workload(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Count each owner's open, overdue, due-soon and stale tasks."""
    return owners.owner_workload(folder.current_state(spark, data_dir), as_of)


def top_overdue_owners(
    spark: SparkSession, data_dir: str, places: int = 3
) -> DataFrame:
    """Return the owners with the most overdue tasks per day and project."""
    return owners.top_overdue_owners(folder.history(spark, data_dir), places)


def owner_overdue_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find streaks of consecutive loaded days on which an owner had overdue tasks in a project."""
    return owners.owner_overdue_streaks(folder.history(spark, data_dir))


def owner_handoffs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count task reassignments by previous and new owner."""
    return owners.owner_handoffs(folder.landings(spark, data_dir))


def owner_project_clusters(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Cluster owners connected by shared projects."""
    return owners.owner_project_clusters(folder.current_state(spark, data_dir), as_of)


def project_portfolio(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return all projects with their workload, including those without tasks and those the API does not list."""
    responses = folder.api_responses(spark, data_dir)
    return projects.project_portfolio(
        responses, folder.current_state(spark, data_dir), as_of
    )


def project_name_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each project's past and current names with their date ranges."""
    return projects.project_name_history(
        folder.history(spark, data_dir), folder.landings(spark, data_dir)
    )


def creation_cohorts(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Summarize task outcomes by creation week and project."""
    return projects.creation_cohorts(folder.current_state(spark, data_dir), as_of)


def overdue_aging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count overdue tasks by aging bucket, per run date and project."""
    return overdue.overdue_aging(folder.landings(spark, data_dir))


def most_overdue_tasks(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF, places: int = 10
) -> DataFrame:
    """Return the most overdue tasks per project label."""
    return overdue.most_overdue_tasks(
        folder.current_state(spark, data_dir), as_of, places
    )


def overdue_outlook(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF, days: int = 30
) -> DataFrame:
    """Forecast each project's overdue count, assuming no task is completed or rescheduled."""
    return overdue.overdue_outlook(folder.current_state(spark, data_dir), as_of, days)


def overdue_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down the change in each project's overdue count between landings into inflows and outflows."""
    return overdue.overdue_bridge(folder.landings(spark, data_dir))


def due_date_slippage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize due date changes per rescheduled task."""
    return overdue.due_date_slippage(folder.landings(spark, data_dir))


def status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count status changes between landings per day and project."""
    return flow.status_transitions(folder.landings(spark, data_dir))


def weekly_throughput(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return completion counts and lead times per week and project."""
    return flow.weekly_throughput(folder.landings(spark, data_dir))


def time_in_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize time spent in each status per project."""
    return flow.time_in_status(folder.changes(spark, data_dir))


def completion_survival(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Estimate the probability that a task is still open at a given age, per project."""
    return flow.completion_survival(folder.current_state(spark, data_dir), as_of)


def completion_chance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the probability of reaching done within 7 and 30 days, per project and status."""
    return flow.completion_probability(folder.landings(spark, data_dir))
