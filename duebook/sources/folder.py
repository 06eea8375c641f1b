"""Read the input tables of a data folder, each a Parquet file or folder named `<table>.parquet`."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from duebook import schemas


def _table_path(data_dir: str, table: str) -> str:
    return f"{data_dir}/{table}.parquet"


def _read_table(
    spark: SparkSession, data_dir: str, table: str, schema: StructType
) -> DataFrame:
    return (
        spark.read.schema(schema)
        .parquet(_table_path(data_dir, table))
        .select(*schema.names)
    )


def api_responses_path(data_dir: str) -> str:
    """Return the path to the saved API responses."""
    return _table_path(data_dir, "api_pages")


def api_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the task service's saved responses."""
    return _read_table(spark, data_dir, "api_pages", schemas.API_RESPONSES)


def api_sweeps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the responses recorded over repeated scans of the task listings while tasks were changing."""
    return _read_table(spark, data_dir, "api_sweeps", schemas.API_SWEEPS)


def weekly_landings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the weekly full extracts, which track projects until they end."""
    return _read_table(spark, data_dir, "weekly_landings", schemas.TASK_LANDINGS)


def landings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the daily full extracts of task documents."""
    return _read_table(spark, data_dir, "task_landings", schemas.TASK_LANDINGS)


def changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the task change feed."""
    return _read_table(spark, data_dir, "task_changes", schemas.TASK_CHANGES)


def staged_tasks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the flat task rows staged by an external tool."""
    return _read_table(spark, data_dir, "staged_tasks", schemas.STAGED_TASKS)


def current_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the current-state table."""
    return _read_table(spark, data_dir, "raw_tasks", schemas.CURRENT_STATE)


def history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the snapshot history."""
    return _read_table(spark, data_dir, "daily_task_snapshot", schemas.SNAPSHOT)


def project_filters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the dashboard's project filter selections."""
    return _read_table(spark, data_dir, "project_filters", schemas.PROJECT_FILTERS)
