"""Test the physical plan properties that determine performance on large tables."""

import re
from datetime import date

import pytest
from pyspark.sql.functions import col

from duebook import schemas
from duebook.operators.documents import flatten_documents, get_daily_observations
from duebook.plans.backfill import rebuild_missing_snapshot
from duebook.plans.merge import merge_rows
from duebook.sources import folder, pages


def get_physical_plan(df) -> str:
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )


def get_plan_operators(df) -> list[str]:
    return re.findall(r"^\(\d+\) (\w+)", get_physical_plan(df), re.MULTILINE)


@pytest.fixture
def landed(spark, odd_folder):
    return folder.landings(spark, odd_folder)


def test_flattening_is_projection_only(landed):
    assert set(get_plan_operators(flatten_documents(landed))) <= {
        "Scan",
        "ColumnarToRow",
        "Project",
    }


def test_observations_are_deduplicated_before_shuffle(landed):
    operators = get_plan_operators(get_daily_observations(landed, "status"))
    assert operators.index("WindowGroupLimit") < operators.index("Exchange")


def test_response_body_is_parsed_once_and_status_filter_is_pushed_down(
    spark, odd_folder
):
    plan = get_physical_plan(
        pages.get_latest_usable_pages(
            folder.api_responses(spark, odd_folder), schemas.TASK_DOCUMENT
        )
    )
    assert plan.count("from_json") == 1
    assert "EqualTo(http_status,200)" in plan


def test_snapshot_backfill_pushes_down_date_filters_to_both_inputs(
    spark, landed, odd_folder
):
    plan = get_physical_plan(
        rebuild_missing_snapshot(
            landed, folder.changes(spark, odd_folder), date(2026, 7, 9)
        )
    )
    assert "EqualTo(run_date,2026-07-08)" in plan
    assert "GreaterThanOrEqual(changed_at" in plan and "LessThan(changed_at" in plan


def test_merge_shuffles_only_incoming_rows(spark, odd_folder):
    target_df = folder.current_state(spark, odd_folder)
    updates_df = folder.current_state(spark, odd_folder).withColumn(
        "effect", col("status")
    )
    operators = get_plan_operators(
        merge_rows(target_df, updates_df, displaced_count=10)
    )
    assert [
        operator for operator in operators if re.search("Exchange|Join|Union", operator)
    ] == [
        "BroadcastExchange",
        "BroadcastHashJoin",
        "Exchange",
        "Union",
    ]
