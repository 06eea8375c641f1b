"""Builders for test input rows. All names and email addresses are fictional."""

import json
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import date, datetime, timedelta, timezone

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import raise_error, spark_partition_id, when
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from duebook import schemas
from duebook.frames import create_empty_df

DAY = date(2026, 7, 15)


def july(day: int) -> date:
    return date(2026, 7, day)


def timestamp_at(**offset_from_july_first) -> datetime:
    return datetime(2026, 7, 1, tzinfo=timezone.utc) + timedelta(
        **offset_from_july_first
    )


def task(task_id: int = 1, **overrides) -> dict:
    return {
        "id": task_id,
        "title": f"Chore number {task_id}",
        "description": "",
        "status": "todo",
        "due_date": None,
        "owner": {"id": 1, "email": "ada@team.example", "full_name": "Ada"},
        "project": None,
        "created_at": "2026-05-27T08:15:00Z",
        "updated_at": "2026-06-03T16:40:00Z",
        **overrides,
    }


def stored_task(task_id: int = 1, **overrides) -> dict:
    flat_fields = {
        "owner_id": 1,
        "owner_email": "ada@team.example",
        "created_at": timestamp_at(days=-30),
        "updated_at": timestamp_at(days=-30),
    }
    return {**task(task_id), **flat_fields, **overrides}


def group(day: date = DAY, **overrides) -> dict:
    owner = {"owner_id": 1, "owner_email": "ada@team.example"}
    counts = {"status": "todo", "task_count": 1, "overdue_count": 0}
    return {
        "snapshot_date": day,
        "project_id": 0,
        "project_name": "(no project)",
        **owner,
        **counts,
        **overrides,
    }


def change(
    change_id: int, op: str, changed_at: datetime, task_id: int = 1, **overrides
) -> dict:
    timestamps = {"changed_at": changed_at, "published_at": changed_at}
    return {
        "change_id": change_id,
        "op": op,
        **timestamps,
        **task(task_id),
        **overrides,
    }


def page(*records: dict, next_url: str | None = None, **envelope) -> str:
    return json.dumps({"next": next_url, "results": records, **envelope})


def make_response(
    response_id: int,
    url: str,
    body: str | None,
    http_status: int | None = 200,
    **overrides,
) -> dict:
    request = {
        "response_id": response_id,
        "listing_id": 1,
        "resource": "tasks",
        "url": url,
    }
    response = {
        "fetched_at": timestamp_at(seconds=response_id % 86_400),
        "http_status": http_status,
        "body": body,
    }
    return {**request, **response, **overrides}


def make_arrow_table(rows: list[dict], schema: StructType) -> pa.Table:
    return pa.Table.from_pylist(rows, to_arrow_schema(schema.toNullable()))


def make_df(spark: SparkSession, rows: list[dict], schema: StructType) -> DataFrame:
    return (
        spark.createDataFrame(make_arrow_table(rows, schema))
        if rows
        else create_empty_df(spark, schema)
    )


def landings(spark: SparkSession, tasks_by_day: dict[date, list[dict]]) -> DataFrame:
    rows = [
        {"run_date": day, **document}
        for day, documents in tasks_by_day.items()
        for document in documents
    ]
    return make_df(
        spark,
        [{"read_no": read_no, **row} for read_no, row in enumerate(rows)],
        schemas.TASK_LANDINGS,
    )


def with_failing_column(df: DataFrame, column: str) -> DataFrame:
    """Set `column` to a string expression that fails any Spark task that evaluates it."""
    return df.withColumn(
        column, when(spark_partition_id() >= 0, raise_error("lost")).cast("string")
    )


@contextmanager
def session_settings(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Temporarily override Spark session settings, restoring the original values on exit."""
    original_settings = spark.conf.getAll
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key in settings:
            if key in original_settings:
                spark.conf.set(key, original_settings[key])
            else:
                spark.conf.unset(key)
