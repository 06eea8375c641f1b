"""Named queries that run each model on a data folder."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from duebook import defaults
from duebook.models.finish_forecast import backtest_finish, forecast_finish
from duebook.models.lead_time import predict_lead_times
from duebook.models.overdue_forecast import forecast_overdue
from duebook.models.risk import score_overdue_risk
from duebook.models.segments import segment_owners
from duebook.models.suggestion import suggest_projects
from duebook.sources import folder


def overdue_risk_model(
    spark: SparkSession, data_dir: str, scoring_day: date = defaults.RISK_SCORING_DAY
) -> DataFrame:
    """Predict the probability that each open task due this week becomes overdue."""
    return score_overdue_risk(folder.landings(spark, data_dir), scoring_day)


def overdue_forecast(
    spark: SparkSession, data_dir: str, origin: date = defaults.FORECAST_ORIGIN
) -> DataFrame:
    """Forecast each project's overdue count for the next seven days, with an 80% prediction interval."""
    return forecast_overdue(folder.history(spark, data_dir), origin)


def lead_time_model(
    spark: SparkSession, data_dir: str, cutoff: date = defaults.TRAINING_CUTOFF
) -> DataFrame:
    """Predict the days from creation to completion for tasks that were not done by the cutoff."""
    return predict_lead_times(folder.current_state(spark, data_dir), cutoff)


def project_suggestion(
    spark: SparkSession, data_dir: str, cutoff: date = defaults.TRAINING_CUTOFF
) -> DataFrame:
    """Suggest a project for new tasks and tasks without one."""
    return suggest_projects(folder.current_state(spark, data_dir), cutoff)


def owner_segments(
    spark: SparkSession, data_dir: str, as_of: date = defaults.AS_OF
) -> DataFrame:
    """Cluster owners into four segments by workload, completion rate and overdue rate."""
    return segment_owners(folder.current_state(spark, data_dir), as_of)


def project_finish_forecast(
    spark: SparkSession, data_dir: str, as_of: date = defaults.LATEST_LANDING
) -> DataFrame:
    """Forecast a completion date range for each project's open tasks."""
    return forecast_finish(
        folder.landings(spark, data_dir), folder.history(spark, data_dir), as_of
    )


def finish_forecast_backtest(
    spark: SparkSession, data_dir: str, as_of: date = defaults.BACKTEST_DAY
) -> DataFrame:
    """Backtest the forecast date ranges against weekly landings that track projects to completion."""
    return backtest_finish(folder.weekly_landings(spark, data_dir), as_of)
