"""Task business rules shared by all jobs."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, struct

from duebook.functions import ColumnOrName, as_column

# The only status with special handling, and the placeholder for tasks without a project.
DONE = "done"
NO_PROJECT_ID = 0
NO_PROJECT_NAME = "(no project)"


def is_done(status: ColumnOrName = "status") -> Column:
    """Return whether the status is exactly `done`; never null."""
    return as_column(status).eqNullSafe(DONE)


def is_open(status: ColumnOrName = "status") -> Column:
    """Return whether the status is non-null and not `done`; never null."""
    status = as_column(status)
    return status.isNotNull() & (status != DONE)


def is_overdue(
    as_of: ColumnOrName | date,
    due_date: ColumnOrName = "due_date",
    status: ColumnOrName = "status",
) -> Column:
    """Return whether the task is open and due strictly before `as_of`; never null."""
    as_of = lit(as_of) if isinstance(as_of, date) else as_column(as_of)
    return is_open(status) & coalesce(as_column(due_date) < as_of, lit(False))


def project_or_placeholder(project: ColumnOrName = "project") -> Column:
    """Return the project struct, or the placeholder if it is null. Null fields in a non-null struct stay null."""
    placeholder = struct(
        lit(NO_PROJECT_ID).cast("long").alias("id"), lit(NO_PROJECT_NAME).alias("name")
    )
    return coalesce(project, placeholder)


def project_key(project_id: ColumnOrName = "project_id") -> Column:
    """Return the project grouping key used by reports, aliased as `project_id`."""
    return coalesce(project_id, lit(NO_PROJECT_ID)).alias("project_id")


def project_label(project_name: ColumnOrName = "project_name") -> Column:
    """Return the project's dashboard label, aliased as `project_name`."""
    return coalesce(project_name, lit(NO_PROJECT_NAME)).alias("project_name")
