"""Named approximate queries over a data folder."""

from pyspark.sql import DataFrame, SparkSession

from duebook.plans.copies import create_scratch_warehouse
from duebook.sketches import distinct, distributions
from duebook.sources import folder


def approx_overdue_tasks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store a summary per day and project, then estimate distinct overdue tasks from the summaries."""
    table = distinct.overdue_summary_table(create_scratch_warehouse(spark, data_dir))
    table.replace_days(distinct.overdue_summaries(folder.landings(spark, data_dir)))
    return distinct.distinct_overdue_tasks(table.read())


def approx_rolling_active_owners(
    spark: SparkSession, data_dir: str, window_days: int = 7
) -> DataFrame:
    """Estimate distinct owners and tasks with changes over a rolling window, per project."""
    return distinct.rolling_active(folder.changes(spark, data_dir), window_days)


def approx_overdue_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of days overdue for each run date, per project and overall."""
    return distributions.overdue_percentiles(folder.landings(spark, data_dir))


def approx_recurring_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's frequent task titles with their estimated counts."""
    return distributions.recurring_titles(folder.landings(spark, data_dir))
