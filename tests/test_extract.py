"""Tests for extracting saved pages and API responses to the landing zone. The API and its credentials are fake."""

import json
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from duebook import schemas
from duebook.plans.extract import (
    ABORTED_LISTINGS,
    UNANSWERED_URLS,
    IncompleteExtractError,
    land_saved,
    scan_and_land,
)
from duebook.plans.live_extract import INCOMPLETE_LISTINGS, land_live
from duebook.plans.queries import extract_tasks, live_parallel_extract
from duebook.plans.versions import TaskVersions
from duebook.sources import folder, pages
from duebook.sources.client import Credentials, Response
from duebook.sources.rest import Api, build_initial_requests, linked_requests
from duebook.sources.transports import (
    HttpTransport,
    ReplayTransport,
    SweepReplayTransport,
)
from duebook.storage.landing import PROJECTS, TASKS
from tests.builders import DAY, make_df, july, page, make_response, task
from tests.comparison import run_sql, to_sorted_tuples

LISTING_URL = "https://tasks.example/api/tasks/"
CREDENTIALS = Credentials("ada@team.example", "made-up-password")
PAGE_SIZE = 5


def saved(spark, *responses):
    return make_df(spark, list(responses), schemas.API_RESPONSES)


def make_fake_api(counter_dir: Path, get_tasks, pages_in_a_row: int = 1000) -> Api:
    """Build a fake paginated API that serves `get_tasks(page_no, request_no)`, or HTTP 503 when that returns None."""
    counter_dir.mkdir()

    def send(request):
        if request.method == "POST":
            return Response(200, '{"access": "token"}')
        page_no = int(request.url.partition("page=")[2] or 1)
        with open(counter_dir / str(page_no), "a") as counter_file:
            counter_file.write("|")
            tasks = get_tasks(page_no, counter_file.tell())
        if tasks is None:
            return Response(503, None)
        results = tasks[(page_no - 1) * PAGE_SIZE : page_no * PAGE_SIZE]
        next_url = (
            f"{LISTING_URL}?page={page_no + 1}"
            if page_no * PAGE_SIZE < len(tasks)
            else None
        )
        body = json.dumps({"count": len(tasks), "next": next_url, "results": results})
        return Response(200, body) if results or page_no == 1 else Response(404, None)

    transport = HttpTransport(
        "https://tasks.example",
        connections=3,
        backoff_seconds=0,
        pages_in_a_row=pages_in_a_row,
    )
    transport.send = send
    return Api(transport, CREDENTIALS)


def read_landed_ids(warehouse, run_date=DAY) -> list[int]:
    return [
        row.id
        for row in warehouse.landing.task_landings([run_date])
        .orderBy("read_no")
        .collect()
    ]


def test_urls_without_valid_response_are_reported_not_treated_as_empty(
    spark, warehouse
):
    responses_df = saved(
        spark,
        make_response(1, "a", page(task(1))),
        make_response(2, "a", page(task(2), task(2))),
        make_response(3, "a", None, http_status=None),
        make_response(4, "b", '{"detail": "rebuilding"}'),
        make_response(5, "c", page()),
    )
    with pytest.raises(IncompleteExtractError):
        land_saved(responses_df, warehouse, DAY, require_complete=True)
    assert warehouse.landing.run_dates(TASKS) == []

    assert land_saved(responses_df, warehouse, DAY) == {
        "records": 2,
        UNANSWERED_URLS: 1,
    }
    assert read_landed_ids(warehouse) == [2, 2]
    unanswered_df = warehouse.quarantined(UNANSWERED_URLS, f"tasks-{DAY}")
    assert to_sorted_tuples(unanswered_df.select("url", "failure")) == [
        ("b", "no_results")
    ]


def test_rerun_overwrites_only_its_run_date_and_preserves_schema_when_empty(
    spark, warehouse
):
    for run_date in (july(14), DAY):
        land_saved(
            saved(spark, make_response(1, "a", page(task(1)))), warehouse, run_date
        )
    land_saved(saved(spark, make_response(1, "a", page())), warehouse, DAY)
    assert (read_landed_ids(warehouse, july(14)), read_landed_ids(warehouse)) == (
        [1],
        [],
    )
    assert warehouse.landing.read(TASKS, DAY).schema == schemas.TASK_DOCUMENT


@pytest.mark.parametrize("response_ids", [(9, 10), (-(2**63), 2**63 - 1)])
def test_read_order_follows_response_id(spark, warehouse, response_ids):
    earlier_response = make_response(response_ids[0], "page=9", page(task(2), task(1)))
    later_response = make_response(
        response_ids[1], "page=10", page(task(1, status="done"))
    )
    land_saved(saved(spark, later_response, earlier_response), warehouse, DAY)
    assert read_landed_ids(warehouse) == [2, 1, 1]
    versions = TaskVersions(warehouse)
    versions.merge(warehouse.landing.task_landings())
    assert to_sorted_tuples(versions.read().select("id", "status")) == [
        (1, "done"),
        (2, "todo"),
    ]


def test_inferred_schema_includes_every_field_with_its_json_type(spark, warehouse):
    common_records = [
        {"id": project_id, "owner_id": None, "created_at": "2026-05-27T08:15:00Z"}
        for project_id in range(2000)
    ]
    rare_record = {
        "id": -1,
        "owner_id": 2**53 + 1,
        "budget": 1.5,
        "is_active": True,
        "ID": "other",
    }
    responses = [
        make_response(1, "a", page(*common_records), resource=PROJECTS),
        make_response(2, "b", page(rare_record), resource=PROJECTS),
    ]
    land_saved(saved(spark, *responses), warehouse, DAY, PROJECTS)
    landed_df = warehouse.landing.read(PROJECTS, DAY)
    numeric_dtypes = {"id": "bigint", "owner_id": "bigint", "budget": "double"}
    assert dict(landed_df.dtypes) == {
        **numeric_dtypes,
        "is_active": "boolean",
        "created_at": "string",
        "ID_": "string",
    }
    assert landed_df.agg(F.max("owner_id")).first()[0] == 2**53 + 1


def test_scan_lands_every_record_in_order_across_waves(warehouse, tmp_path):
    tasks = [task(task_id) for task_id in range(23, 0, -1)]
    api = make_fake_api(tmp_path / "visits", lambda *_: tasks, pages_in_a_row=3)
    assert scan_and_land(api, warehouse, DAY) == {"records": 23}
    assert read_landed_ids(warehouse) == list(range(23, 0, -1))
    assert {
        counter_file.read_text() for counter_file in (tmp_path / "visits").iterdir()
    } == {"|"}


def test_crawl_plan_reads_all_waves_in_single_scan(spark, tmp_path):
    tasks = [task(task_id) for task_id in range(14)]
    api = make_fake_api(tmp_path / "visits", lambda *_: tasks, pages_in_a_row=1)
    fetched_df = api.crawl(
        build_initial_requests(api.whole_listing(spark, TASKS), True),
        schemas.TASK_DOCUMENT,
        linked_requests,
    )
    assert to_sorted_tuples(fetched_df.select("wave", "size")) == [
        (0, 5),
        (1, 5),
        (2, 4),
    ]
    assert fetched_df._jdf.queryExecution().optimizedPlan().collectLeaves().size() == 1


def test_failed_spark_task_is_retried_without_duplicating_records(warehouse, tmp_path):
    tasks = [task(task_id) for task_id in range(12)]

    def get_tasks(page_no, request_no):
        if (page_no, request_no) == (3, 1):
            raise RuntimeError("executor lost")
        return tasks

    scan_and_land(make_fake_api(tmp_path / "visits", get_tasks), warehouse, DAY)
    assert read_landed_ids(warehouse) == list(range(12))


def test_aborted_scan_lands_no_records(warehouse, tmp_path):
    tasks = [task(task_id) for task_id in range(23)]
    with pytest.raises(IncompleteExtractError):
        scan_and_land(
            make_fake_api(
                tmp_path / "visits", lambda page_no, _: None if page_no == 3 else tasks
            ),
            warehouse,
            DAY,
        )
    assert warehouse.landing.run_dates(TASKS) == []
    aborted_df = warehouse.quarantined(ABORTED_LISTINGS, f"tasks-{DAY}")
    assert to_sorted_tuples(aborted_df.select("outcome", "stop_url")) == [
        ("broken", f"{LISTING_URL}?page=3")
    ]


def test_parallel_extract_recovers_task_skipped_by_pagination_drift(
    spark, warehouse, tmp_path
):
    tasks_before = [task(task_id) for task_id in range(21)]
    tasks_after = [
        *tasks_before[1:3],
        task(3, status="done", updated_at="2026-07-15T06:00:00Z"),
        *tasks_before[4:],
    ]

    def get_tasks(page_no, request_no):
        return {(1, 1): tasks_before, (2, 1): None}.get(
            (page_no, request_no), tasks_after
        )

    api = make_fake_api(tmp_path / "visits", get_tasks)
    report = land_live(
        api, api.whole_listing(spark, TASKS), warehouse, DAY, require_complete=True
    )
    assert report == {
        "sweeps": 3,
        UNANSWERED_URLS: 0,
        INCOMPLETE_LISTINGS: 0,
        "records": 20,
    }
    assert sorted(read_landed_ids(warehouse)) == list(range(1, 21))
    assert to_sorted_tuples(
        warehouse.landing.read(TASKS, DAY).filter("status = 'done'").select("id")
    ) == [(3,)]

    unavailable_api = make_fake_api(tmp_path / "later", lambda *_: None)
    assert (
        land_live(unavailable_api, api.whole_listing(spark, TASKS), warehouse, DAY)
        == report
    )
    assert not any((tmp_path / "later").iterdir())


def test_no_task_is_missed_when_delete_and_insert_leave_count_unchanged(
    spark, warehouse, tmp_path
):
    tasks_before = [task(task_id) for task_id in range(20)]
    tasks_after = [*tasks_before[1:], task(20, created_at="2026-07-15T06:00:00Z")]

    def run_extract(sweeps: int) -> dict:
        api = make_fake_api(
            tmp_path / f"visits-{sweeps}",
            lambda *request_key: tasks_before if request_key == (1, 1) else tasks_after,
        )
        return land_live(
            api,
            api.whole_listing(spark, TASKS),
            warehouse,
            DAY,
            sweeps,
            require_complete=True,
        )

    with pytest.raises(IncompleteExtractError):
        run_extract(sweeps=2)
    assert to_sorted_tuples(
        warehouse.quarantined(INCOMPLETE_LISTINGS, f"tasks-{DAY}").select("doubt")
    ) == [("unconfirmed",)]
    assert run_extract(sweeps=4)["sweeps"] == 3
    assert sorted(read_landed_ids(warehouse)) == list(range(1, 21))


def test_sweep_replay_lands_surviving_tasks_of_every_complete_listing(
    spark, warehouse, sample_data
):
    data_dir = str(sample_data / "sf0.01")
    sweeps_df = folder.api_sweeps(spark, data_dir)
    start_urls_df = (
        sweeps_df.filter(~col("url").contains("&page="))
        .select("listing_id", "url")
        .distinct()
    )
    land_live(
        Api(SweepReplayTransport(sweeps_df), CREDENTIALS), start_urls_df, warehouse, DAY
    )
    incomplete_listing_ids = {
        row.listing_id
        for row in warehouse.quarantined(INCOMPLETE_LISTINGS, f"tasks-{DAY}").collect()
    }
    surviving_tasks_sql = """WITH records AS (
            SELECT listing_id, sweep_no, unnest(json_extract(body, '$.results[*]')) AS record
            FROM api_sweeps WHERE http_status = 200 AND json_valid(body))
        SELECT listing_id, (record->>'id')::BIGINT AS id FROM records
        WHERE sweep_no = (SELECT max(sweep_no) FROM api_sweeps)
            AND (record->>'created_at') BETWEEN '2' AND '2026-07-16'"""
    expected_ids = {
        task_id
        for listing_id, task_id in to_sorted_tuples(
            run_sql(data_dir, surviving_tasks_sql)
        )
        if listing_id not in incomplete_listing_ids
    }
    landed_ids = read_landed_ids(warehouse)
    assert (
        expected_ids
        and expected_ids <= set(landed_ids)
        and len(landed_ids) == len(set(landed_ids))
    )


def test_parallel_extract_follows_growing_listing_and_reports_failed_page(
    spark, warehouse, tmp_path
):
    tasks = [task(task_id) for task_id in range(28)]
    api = make_fake_api(
        tmp_path / "visits",
        lambda page_no, _: {1: tasks[:15], 2: None}.get(page_no, tasks),
    )
    report = land_live(api, api.whole_listing(spark, TASKS), warehouse, DAY, sweeps=1)
    assert report == {
        "sweeps": 1,
        UNANSWERED_URLS: 1,
        INCOMPLETE_LISTINGS: 1,
        "records": 23,
    }
    assert sorted(read_landed_ids(warehouse)) == [*range(5), *range(10, 28)]


def test_parallel_extract_handles_incorrect_count_and_cursor_pagination(
    spark, warehouse
):
    responses_df = saved(
        spark,
        make_response(1, "a", page(task(1), next_url="a?page=2", count=2**62)),
        make_response(2, "a?page=2", page(task(2), task(None), task(None))),
        make_response(
            3, "b", page(task(3), next_url="b?cursor=x", count=2), listing_id=2
        ),
        make_response(4, "b?cursor=x", page(task(4)), listing_id=2),
    )
    api = Api(ReplayTransport(responses_df), CREDENTIALS)
    report = land_live(
        api,
        pages.get_start_urls(responses_df, ["listing_id"]),
        warehouse,
        DAY,
        sweeps=2,
    )
    assert report == {
        "sweeps": 2,
        UNANSWERED_URLS: 0,
        INCOMPLETE_LISTINGS: 1,
        "records": 6,
    }


def test_broken_next_link_fails_extract_unless_count_confirms_completeness(
    spark, warehouse
):
    responses_df = saved(
        spark, make_response(1, "a", page(task(1), next_url="nowhere"))
    )
    api = Api(ReplayTransport(responses_df), CREDENTIALS)
    start_urls_df = pages.get_start_urls(responses_df, ["listing_id"])
    with pytest.raises(IncompleteExtractError):
        land_live(api, start_urls_df, warehouse, DAY, sweeps=2, require_complete=True)


def test_parallel_replay_lands_each_saved_task_once(spark, sample_data):
    data_dir = str(sample_data / "sf0.01")
    landed_rows = to_sorted_tuples(live_parallel_extract(spark, data_dir))
    all_rows = to_sorted_tuples(extract_tasks(spark, data_dir))
    assert set(landed_rows) <= set(all_rows)
    assert [row[1] for row in landed_rows] == sorted({row[1] for row in all_rows})
