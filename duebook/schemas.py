"""Explicit schemas for all external inputs and warehouse tables.

Schemas are declared because inference depends on the data: a day on which no task has a project
would lose the type of that column, and an empty day would have no columns at all.
"""

from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _required(name: str, data_type: DataType) -> StructField:
    return StructField(name, data_type, nullable=False)


def _optional(name: str, data_type: DataType) -> StructField:
    return StructField(name, data_type, nullable=True)


OWNER = StructType(
    [
        _optional("id", LongType()),
        _optional("email", StringType()),
        _optional("full_name", StringType()),
    ]
)

PROJECT = StructType([_optional("id", LongType()), _optional("name", StringType())])

# A task as returned by the API. Dates and timestamps remain strings until a transform parses them.
TASK_DOCUMENT = StructType(
    [
        _optional("id", LongType()),
        _optional("title", StringType()),
        _optional("description", StringType()),
        _optional("status", StringType()),
        _optional("due_date", StringType()),
        _optional("owner", OWNER),
        _optional("project", PROJECT),
        _optional("created_at", StringType()),
        _optional("updated_at", StringType()),
    ]
)

# One row per recorded API request. Status and body are both null after a timeout.
API_RESPONSES = StructType(
    [
        _required("response_id", LongType()),
        _required("listing_id", LongType()),
        _required("resource", StringType()),
        _required("url", StringType()),
        _required("fetched_at", TimestampType()),
        _optional("http_status", IntegerType()),
        _optional("body", StringType()),
    ]
)

# One row per recorded request from repeated scans of the task listings. sweep_no starts at 1.
API_SWEEPS = StructType(
    [
        *(field for field in API_RESPONSES if field.name != "resource"),
        _required("sweep_no", IntegerType()),
    ]
)

# The daily full extracts. Within a run, read_no increases in read order.
TASK_LANDINGS = StructType(
    [
        _required("read_no", LongType()),
        _required("run_date", DateType()),
        *TASK_DOCUMENT,
    ]
)

# The change data capture (CDC) feed, one row per delivery. Rows that share a change_id are duplicates.
TASK_CHANGES = StructType(
    [
        _required("change_id", LongType()),
        _required("op", StringType()),
        _required("changed_at", TimestampType()),
        _required("published_at", TimestampType()),
        *TASK_DOCUMENT,
    ]
)

# The current-state table. A load quarantines rows with a null in a required column.
CURRENT_STATE = StructType(
    [
        _required("id", LongType()),
        _required("title", StringType()),
        _required("description", StringType()),
        _required("status", StringType()),
        _optional("due_date", DateType()),
        _required("owner_id", LongType()),
        _required("owner_email", StringType()),
        _optional("project_id", LongType()),
        _optional("project_name", StringType()),
        _required("created_at", TimestampType()),
        _required("updated_at", TimestampType()),
    ]
)

# Current-state rows staged by a tool that widens nullable integers to doubles.
STAGED_TASKS = StructType(
    [
        _optional(
            field.name, DoubleType() if field.name == "project_id" else field.dataType
        )
        for field in CURRENT_STATE
    ]
)

# The snapshot history. Every task is counted again each day, so counts are additive only within a day.
SNAPSHOT = StructType(
    [
        _required("snapshot_date", DateType()),
        _required("project_id", LongType()),
        _required("project_name", StringType()),
        _required("owner_id", LongType()),
        _required("owner_email", StringType()),
        _required("status", StringType()),
        _required("task_count", LongType()),
        _required("overdue_count", LongType()),
    ]
)

PROJECT_FILTERS = StructType(
    [_required("filter_id", LongType()), _optional("selected_project", StringType())]
)
