"""Tests for transforming task documents into snapshot and current-state rows."""

from datetime import datetime

from duebook import schemas
from duebook.operators.documents import flatten_documents, aggregate_snapshot_counts
from tests.builders import DAY, july, landings, task
from tests.comparison import to_sorted_tuples

OWNER = (1, "ada@team.example")


def test_snapshot_counts_total_and_overdue_tasks_per_group(spark):
    web_project = {"id": 5, "name": "Web"}
    documents = [
        task(1, project=web_project, due_date="2026-7-1"),
        task(1, project=web_project, due_date="2026-7-1"),
        task(2, project=web_project, due_date="2026-07-15"),
        task(3, project=web_project, due_date="2026-07-01", status="done"),
        task(4, project={"id": 6, "name": "Web"}, due_date="soon"),
    ]
    assert to_sorted_tuples(
        aggregate_snapshot_counts(landings(spark, {DAY: documents}))
    ) == [
        (DAY, 5, "Web", *OWNER, "done", 1, 0),
        (DAY, 5, "Web", *OWNER, "todo", 3, 2),
        (DAY, 6, "Web", *OWNER, "todo", 1, 0),
    ]


def test_placeholder_is_used_only_when_project_is_null(spark):
    documents_df = landings(
        spark, {DAY: [task(1), task(2, project={"id": 5, "name": None})]}
    )
    assert to_sorted_tuples(
        aggregate_snapshot_counts(documents_df).select("project_id", "project_name")
    ) == [(0, "(no project)"), (5, None)]


def test_flatten_documents_casts_types_and_preserves_null_project(spark):
    large_id = 2**53 + 1
    web_project = {"id": large_id, "name": "Web"}
    task_with_project = task(
        2,
        project=web_project,
        due_date="2026-07-01",
        updated_at="2026-06-02T13:00:00.9+03:00",
    )
    created_at = datetime(2026, 5, 27, 8, 15)
    updated_at = datetime(2026, 6, 3, 16, 40)
    assert to_sorted_tuples(
        flatten_documents(landings(spark, {DAY: [task(1), task_with_project]}))
    ) == [
        (
            1,
            "Chore number 1",
            "",
            "todo",
            None,
            *OWNER,
            None,
            None,
            created_at,
            updated_at,
        ),
        (
            2,
            "Chore number 2",
            "",
            "todo",
            july(1),
            *OWNER,
            large_id,
            "Web",
            created_at,
            datetime(2026, 6, 2, 10),
        ),
    ]


def test_empty_input_produces_expected_schemas(spark):
    empty_df = landings(spark, {})
    assert (
        aggregate_snapshot_counts(empty_df).schema.toNullable()
        == schemas.SNAPSHOT.toNullable()
    )
    assert (
        flatten_documents(empty_df).schema.toNullable()
        == schemas.CURRENT_STATE.toNullable()
    )
