"""Transform nested task documents into warehouse table rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, count_if, datediff, when

from duebook.functions import ColumnOrName
from duebook.functions.dates import parse_date, parse_timestamp, whole_seconds
from duebook.functions.numbers import exact_integer, nan_to_null
from duebook.functions.tasks import (
    is_open,
    is_overdue,
    project_key,
    project_or_placeholder,
)
from duebook.operators.ranking import latest_per_key
from duebook.operators.validation import with_violations

SNAPSHOT_GROUP_KEYS = (
    "snapshot_date",
    "project_id",
    "project_name",
    "owner_id",
    "owner_email",
    "status",
)


def owner_columns() -> list[Column]:
    """Extract `owner_id` and `owner_email` from the nested `owner` struct."""
    return [col("owner.id").alias("owner_id"), col("owner.email").alias("owner_email")]


def project_columns(project: Column | None = None) -> list[Column]:
    """Extract `project_id` and `project_name` from a project struct, by default the `project` column."""
    project = col("project") if project is None else project
    return [project["id"].alias("project_id"), project["name"].alias("project_name")]


def flatten_documents(documents: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Flatten each document into one typed row, passing through the columns in `keep`. Does not shuffle.

    Both project columns are null for tasks without a project. Unparseable dates and timestamps become null.
    """
    return documents.select(
        "id",
        "title",
        "description",
        "status",
        parse_date("due_date").alias("due_date"),
        *owner_columns(),
        *project_columns(),
        whole_seconds(parse_timestamp("created_at")).alias("created_at"),
        whole_seconds(parse_timestamp("updated_at")).alias("updated_at"),
        *keep,
    )


def normalize_staged(staged: DataFrame) -> DataFrame:
    """Cast flat rows staged by another tool to the types of the current-state table.

    A NaN project id becomes null. An id that is not an exact integer is flagged as a violation,
    because rounding it would assign the task to a different project.
    """
    is_inexact = (
        nan_to_null("project_id").isNotNull() & exact_integer("project_id").isNull()
    )
    return with_violations(staged, {"inexact_project_id": is_inexact}).withColumns(
        {
            "staged_project_id": col("project_id"),
            "project_id": exact_integer("project_id"),
            "created_at": whole_seconds("created_at"),
            "updated_at": whole_seconds("updated_at"),
        }
    )


def flag_overdue(landings: DataFrame) -> DataFrame:
    """Flatten landed tasks and add `is_overdue` and `days_overdue` as of each run date."""
    tasks = landings.withColumn("due_date", parse_date("due_date")).withColumn(
        "is_overdue", is_overdue("run_date")
    )
    return tasks.select(
        "read_no",
        col("run_date").alias("snapshot_date"),
        "id",
        "status",
        *owner_columns(),
        *project_columns(project_or_placeholder()),
        "due_date",
        "is_overdue",
        when(col("is_overdue"), datediff("run_date", "due_date"))
        .otherwise(0)
        .alias("days_overdue"),
        parse_timestamp("updated_at").alias("updated_at"),
    )


def aggregate_snapshot_counts(landings: DataFrame) -> DataFrame:
    """Count total and overdue tasks by run date, project, owner and status.

    Duplicate documents are all counted and null keys form their own groups; validation is left to the load.
    """
    tasks = landings.select(
        col("run_date").alias("snapshot_date"),
        *project_columns(project_or_placeholder()),
        *owner_columns(),
        "status",
        "id",
        is_overdue("run_date", parse_date("due_date")).alias("is_overdue"),
    )
    counts = [
        count("id").alias("task_count"),
        count_if("is_overdue").alias("overdue_count"),
    ]
    return tasks.groupBy(*SNAPSHOT_GROUP_KEYS).agg(*counts)


def get_overdue_ages(landings: DataFrame) -> DataFrame:
    """Return the `run_date`, `project_id`, `id` and `age` (days past due) of each overdue landed task."""
    age = datediff("run_date", parse_date("due_date")).alias("age")
    return (
        landings.filter(is_open())
        .select("run_date", project_key("project.id"), "id", age)
        .filter(col("age") > 0)
    )


def get_daily_observations(landings: DataFrame, *columns: ColumnOrName) -> DataFrame:
    """Deduplicate to the latest read per `id` and `run_date`, selecting those keys and the given columns.

    With at most one row per task per day, per-task window partitions stay small however often a task was read.
    """
    reads = landings.select("id", "run_date", "read_no", *columns)
    return latest_per_key(reads, ["id", "run_date"], ["read_no"]).drop("read_no")
