"""Test every report and audit against hand-computed results on small synthetic datasets."""

from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime

import pytest

from duebook.audits import queries as audits
from duebook.catalog import discover_queries
from duebook.reports import queries as reports
from tests import odd_data
from tests.builders import (
    timestamp_at,
    change,
    group,
    july,
    page,
    make_response,
    stored_task,
    task,
)
from tests.comparison import to_sorted_tuples

HOUR_US = 3_600_000_000
EXAMPLES = {}


def example(query):
    """Register a function that returns the query's input tables and its expected rows in ascending order."""

    def register(build_example):
        EXAMPLES[query.__name__] = build_example()

    return register


def june_date(day: int) -> date:
    return date(2026, 6, day)


def landed(tasks_by_day: dict[int, list[dict]]) -> dict:
    rows = [
        {"run_date": july(day), **document}
        for day, documents in tasks_by_day.items()
        for document in documents
    ]
    return {
        "task_landings": [
            {"read_no": read_no, **row} for read_no, row in enumerate(rows)
        ]
    }


def history(*groups: dict) -> dict:
    return {"daily_task_snapshot": list(groups)}


def make_raw_tasks_input(*tasks: dict) -> dict:
    return {"raw_tasks": list(tasks)}


def late(task_id: int, **fields) -> dict:
    return task(task_id, **{"due_date": "2026-06-01", **fields})


def owner(owner_id: int) -> dict:
    return {"id": owner_id, "email": f"{owner_id}@team.example"}


def make_three_task_input() -> dict:
    return make_raw_tasks_input(
        stored_task(1),
        stored_task(2, project_name="Web", status="done"),
        stored_task(2, project_name="Web"),
    )


@example(reports.project_overdue_trend)
def a_renamed_project_stays_one_series():
    done_groups = [
        group(july(day), project_name=name, status="done")
        for day, name in {1: "B", 3: "C"}.items()
    ]
    return history(
        group(july(1), project_name="A", task_count=4, overdue_count=1), *done_groups
    ), [
        (0, july(1), "B", 5, 4, 1, 0.25, None, None),
        (0, july(3), "C", 1, 0, 0, None, july(1), -1),
    ]


@example(reports.trend_calendar)
def a_missed_run_is_carried_over():
    return history(group(july(1), overdue_count=2), group(july(3), overdue_count=5)), [
        (july(1), True, 2, 2, 0, 2.0),
        (july(2), False, None, 2, 1, 2.0),
        (july(3), True, 5, 5, 0, 3.5),
    ]


@example(reports.cumulative_flow)
def statuses_are_filled_and_stacked():
    rows = (
        group(july(1), task_count=2),
        group(july(2), project_id=7),
        group(july(4), status="done", task_count=3),
    )
    return history(*rows), [
        (0, july(1), "done", 0, 0),
        (0, july(1), "todo", 2, 2),
        (0, july(2), "done", 0, 0),
        (0, july(2), "todo", 0, 0),
        (0, july(4), "done", 3, 3),
        (0, july(4), "todo", 0, 3),
        (7, july(2), "todo", 1, 1),
    ]


@example(reports.snapshot_subtotals)
def every_level_adds_up_to_the_day():
    return history(
        group(july(1), task_count=2, overdue_count=1),
        group(july(1), owner_id=2, status="done"),
    ), [
        (july(1), "day", None, None, None, 3, 1, 2),
        (july(1), "owner", None, 1, None, 2, 1, 1),
        (july(1), "owner", None, 2, None, 1, 0, 1),
        (july(1), "project", 0, None, None, 3, 1, 2),
        (july(1), "project_status", 0, None, "done", 1, 0, 1),
        (july(1), "project_status", 0, None, "todo", 2, 1, 1),
        (july(1), "status", None, None, "done", 1, 0, 1),
        (july(1), "status", None, None, "todo", 2, 1, 1),
    ]


@example(reports.weekly_closing_counts)
def a_project_without_rows_on_the_closing_day_closes_at_zero():
    return history(
        group(july(1), task_count=5, overdue_count=3),
        group(july(5), project_id=7),
        group(july(6)),
    ), [
        (june_date(29), 0, 2, july(5), 0, 0, 1.5, 3, july(1)),
        (june_date(29), 7, 2, july(5), 1, 0, 0.0, 0, july(1)),
        (july(6), 0, 1, july(6), 1, 0, 0.0, 0, july(6)),
    ]


@example(reports.overdue_spikes)
def a_spike_needs_seven_days_and_more_than_three_deviations():
    totals = [10, 10, 10, 10, 10, 10, 50, 13, 14, 6]
    rows = [
        group(july(day), overdue_count=total)
        for day, total in enumerate(totals, start=1)
    ]
    return history(*rows), [
        (0, july(9), 14, 10.0, 0.0, "up"),
        (0, july(10), 6, 10.0, 0.0, "down"),
    ]


@example(reports.owner_workload)
def the_edges_of_overdue_soon_and_stale():
    tables = make_raw_tasks_input(
        stored_task(
            due_date=june_date(29), project_id=5, updated_at=timestamp_at(days=-32)
        ),
        stored_task(
            due_date=june_date(30), project_id=5, updated_at=timestamp_at(days=-31)
        ),
        stored_task(due_date=july(6), project_id=6),
        stored_task(due_date=july(7)),
        stored_task(
            due_date=june_date(1),
            project_id=7,
            status="done",
            owner_email="new@team.example",
            updated_at=timestamp_at(),
        ),
    )
    return tables, [(1, "new@team.example", 5, 4, 1, 2, 1, 2, june_date(29))]


@example(reports.top_overdue_owners)
def shares_count_the_owners_below_the_top_too():
    overdue_by_owner = {4: 4, 3: 2, 2: 2, 1: 2, 5: 0}
    rows = [
        group(july(1), owner_id=owner_id, owner_email="e", overdue_count=count)
        for owner_id, count in overdue_by_owner.items()
    ]
    expected = [
        (july(1), 0, *top_owner)
        for top_owner in [(1, 4, "e", 4, 0.4), (2, 1, "e", 2, 0.2), (3, 2, "e", 2, 0.2)]
    ]
    return history(*rows), expected


@example(reports.owner_overdue_streaks)
def a_missed_run_does_not_end_a_streak():
    rows = [
        group(july(day), overdue_count=count)
        for day, count in {1: 1, 3: 4, 4: 0, 5: 2}.items()
    ]
    return history(*rows), [
        (1, 0, july(1), july(3), 2, 4, False),
        (1, 0, july(5), july(5), 1, 2, True),
    ]


@example(reports.owner_handoffs)
def handoffs_skip_unknown_owners():
    tasks_by_day = {
        1: [late(1)],
        2: [task(1, owner=owner(-1))],
        3: [task(1, owner=owner(2))],
        4: [task(1)],
    }
    return landed(tasks_by_day | {5: [task(1), task(1, owner=owner(2))]}), [
        (1, 2, 2, 1, 1, july(5)),
        (2, 1, 1, 1, 0, july(4)),
    ]


@example(reports.owner_project_clusters)
def only_open_tasks_connect_owners():
    assignments = [
        (1, 9, "todo"),
        (2, 9, "todo"),
        (2, 3, "todo"),
        (3, 3, "done"),
        (3, 1, "todo"),
        (4, None, "todo"),
    ]
    tasks = [
        stored_task(
            owner_id=owner_id,
            project_id=project_id,
            status=status,
            due_date=june_date(28 + owner_id % 3),
        )
        for owner_id, project_id, status in assignments
    ]
    return make_raw_tasks_input(*tasks), [
        (1, 1, 2, 2, 3, 1),
        (2, 1, 2, 2, 3, 1),
        (3, 3, 1, 1, 1, 1),
    ]


@example(reports.project_portfolio)
def listed_and_unlisted_projects():
    projects_page = page(
        {"id": 1, "name": "Old"},
        {"id": 1, "name": "New", "is_active": True},
        {"id": None},
    )
    tables = make_raw_tasks_input(
        stored_task(project_id=2, due_date=june_date(1), updated_at=timestamp_at()),
        stored_task(),
    )
    return tables | {
        "api_pages": [make_response(1, "a", projects_page, resource="projects")]
    }, [
        (1, True, "New", True, 0, 0, 0, 0, None),
        (2, False, None, None, 1, 1, 1, 1, datetime(2026, 7, 1)),
    ]


@example(reports.project_name_history)
def a_name_that_comes_back_starts_a_period():
    tasks_by_day = {
        day: [task(project={"id": 1, "name": name})]
        for day, name in {1: "B", 3: "B", 4: "A"}.items()
    }
    rows = [
        group(day, project_id=1, project_name="A") for day in (june_date(30), july(1))
    ]
    return history(*rows, group()) | landed(tasks_by_day), [
        (1, june_date(30), june_date(30), "A", None, False),
        (1, july(1), july(3), "B", "A", False),
        (1, july(4), july(4), "A", "B", True),
    ]


@example(reports.creation_cohorts)
def weeks_begin_on_monday_in_utc():
    sunday = timestamp_at(days=-2, seconds=-1)
    monday = timestamp_at(days=-2)
    tasks = [
        stored_task(created_at=sunday, status=status, due_date=june_date(29))
        for status in ("todo", "done")
    ]
    expected = [
        (june_date(22), 0, 2, 1, 1, 0.5, 2),
        (june_date(29), 0, 1, 0, 0, 0.0, 3),
    ]
    return make_raw_tasks_input(*tasks, stored_task(created_at=monday)), expected


@example(reports.overdue_aging)
def the_edges_of_the_age_bands():
    due_dates_aged_7_8_90_91_0 = [
        "2026-06-24",
        "2026-6-23",
        "2026-04-02",
        "2026-04-01",
        "2026-07-01",
    ]
    tasks_by_day = {
        1: [task(due_date=due_date) for due_date in due_dates_aged_7_8_90_91_0],
        2: [late(1, status="done")],
    }
    return landed(tasks_by_day), [
        (july(1), 0, 1, 1, 1, 1, 4, 49.0, 91),
        (july(2), 0, 0, 0, 0, 0, 0, None, None),
    ]


@example(reports.most_overdue_tasks)
def a_repeated_task_counts_by_its_latest_row():
    rows = [
        stored_task(2, due_date=june_date(1)),
        stored_task(2, due_date=june_date(20), updated_at=timestamp_at(), title="B"),
    ]
    rows += [
        stored_task(1, due_date=june_date(20), title="A"),
        stored_task(3, due_date=june_date(30)),
    ]
    return make_raw_tasks_input(*rows), [
        ("(no project)", 1, 1, "A", 1, june_date(20), 10),
        ("(no project)", 2, 2, "B", 1, june_date(20), 10),
    ]


@example(reports.overdue_outlook)
def a_task_is_overdue_from_the_day_after_it_falls_due():
    open_tasks = [
        stored_task(due_date=due_date) for due_date in (june_date(1), july(2), None)
    ]
    tables = make_raw_tasks_input(
        *open_tasks, stored_task(status="done", due_date=july(2))
    )
    return tables, [
        (0, july(1), 0, 1),
        (0, july(2), 1, 1),
        *[(0, july(day), 0, 2) for day in range(3, 31)],
    ]


@example(reports.overdue_bridge)
def every_way_on_and_off_the_overdue_count():
    before = [
        *[late(task_id) for task_id in range(1, 6)],
        task(6, due_date="2026-07-02"),
    ]
    unchanged = late(1)
    moved = late(2, project={"id": 7})
    completed = late(3, status="done")
    after = [
        unchanged,
        moved,
        late(3),
        completed,
        late(4, due_date="2026-08-01"),
        before[5],
        late(7),
    ]
    return landed({1: before, 3: after}), [
        (july(3), 0, 5, 2, 0, 1, 1, 1, 1, 3),
        (july(3), 7, 0, 0, 1, 0, 0, 0, 0, 1),
    ]


@example(reports.due_date_slippage)
def a_postponement_rescues_an_overdue_task():
    due_date_by_day = {
        1: "2026-07-01",
        2: "soon",
        3: "2026-07-09",
        4: "2026-7-9",
        5: "2026-07-06",
    }
    expected = [(1, 1, 1, 1, july(1), july(6), 5)]
    return (
        landed(
            {
                day: [task(1, due_date=due_date), late(2)]
                for day, due_date in due_date_by_day.items()
            }
        ),
        expected,
    )


@example(reports.status_transitions)
def moved_completed_and_reopened():
    status_by_day = {1: "todo", 2: None, 3: "Done", 4: "done", 5: "done", 6: "todo"}
    return landed(
        {day: [task(status=status)] for day, status in status_by_day.items()}
    ), [
        (july(3), 0, "todo", "Done", 1, "moved"),
        (july(4), 0, "Done", "done", 1, "completed"),
        (july(6), 0, "done", "todo", 1, "reopened"),
    ]


@example(reports.weekly_throughput)
def lead_times_are_counted_in_utc_days():
    def make_done_task(task_id: int, updated_at: str) -> dict:
        timestamps = {"created_at": "2026-06-21T09:00:00Z", "updated_at": updated_at}
        return task(task_id, status="done", due_date="2026-07-01", **timestamps)

    done_tasks = [
        make_done_task(1, "2026-07-02T01:00:00+02:00"),
        make_done_task(2, "2026-07-02T00:00:00Z"),
        make_done_task(3, "?"),
        make_done_task(4, "?"),
    ]
    return landed({1: [task(1), task(2), task(3)], 3: done_tasks}), [
        (june_date(29), 0, 3, 1, 10, 11)
    ]


@example(reports.time_in_status)
def a_stay_ends_at_the_next_status_or_a_delete():
    changes = [
        change(9, "create", timestamp_at()),
        *[change(2, "update", timestamp_at(hours=1))] * 2,
        change(3, "update", timestamp_at(hours=3), status="blocked"),
        change(4, "update", timestamp_at(hours=3)),
        change(5, "delete", timestamp_at(hours=4)),
        change(6, "create", timestamp_at(), 2, status="done"),
    ]
    return {"task_changes": changes}, [
        (0, "blocked", 1, 0, 0.0, 0.0, 0.0),
        (0, "done", 0, 1, None, None, None),
        (0, "todo", 2, 0, 4.0, 2.0, 3.0),
    ]


@example(reports.completion_survival)
def an_unfinished_task_is_at_risk_only_up_to_its_age():
    done_tasks = [
        stored_task(
            status="done",
            created_at=timestamp_at(days=-20),
            updated_at=timestamp_at(days=age - 20),
        )
        for age in (2, 6, -1)
    ]
    open_tasks = [stored_task(created_at=timestamp_at(days=-1 - age)) for age in (4, 9)]
    return make_raw_tasks_input(*done_tasks, *open_tasks), [
        (0, 2, 4, 1, 0.75),
        (0, 6, 2, 1, 0.375),
    ]


@example(reports.completion_chance)
def half_of_the_open_tasks_are_done_each_day():
    tasks_by_day = {
        1: [task(1), task(2), task(3, status="blocked")],
        2: [task(1), task(2, status="done"), task(3, status="x")],
    }
    expected = [(0, "blocked", 1, 0.0, 0.0), (0, "todo", 2, 1 - 0.5**7, 1 - 0.5**30)]
    return landed(tasks_by_day | {4: [task(1, status="done")]}), expected


@example(audits.page_audit)
def every_outcome_and_bodies_that_try_to_pass_for_whole():
    bodies = [
        page(task()),
        page(),
        '{"results":[',
        "{}",
        '{"results":[]}],"x":[1',
        '{"results":[]},{"results":[]}',
    ]
    rows = [
        make_response(response_id, "a", body) for response_id, body in enumerate(bodies)
    ]
    rows += [make_response(6, "a", None, None), make_response(7, "a", page(), 503)]
    outcomes = [
        ("superseded", 1),
        ("used", 0),
        ("bad_json", None),
        ("no_results", None),
        *[("bad_json", None)] * 2,
    ]
    outcomes += [("no_response", None), ("http_error", None)]
    return {"api_pages": rows}, [
        (response_id, "tasks", "a", *outcome)
        for response_id, outcome in enumerate(outcomes)
    ]


@example(audits.page_chain_audit)
def complete_broken_and_looping_listings():
    links = [
        (1, "a", "b"),
        (1, "b", ""),
        (1, "c", None),
        (2, "a", "gone"),
        (3, "a", "b"),
        (3, "b", "a"),
    ]
    rows = [
        make_response(
            response_id,
            url,
            page(task(), next_url=next_url, count=9),
            listing_id=listing_id,
        )
        for response_id, (listing_id, url, next_url) in enumerate(links)
    ]
    return {"api_pages": rows}, [
        (1, "tasks", "complete", None, 2, 2, 1, 9),
        (2, "tasks", "broken", "gone", 1, 1, 0, 9),
        (3, "tasks", "loop", "a", 2, 2, 0, 9),
    ]


@example(audits.schema_drift)
def absent_null_and_unknown_fields():
    drifted_task = {
        name: value for name, value in task(ID=[1]).items() if name != "due_date"
    }
    string_fields = [
        (name, "string", True, 2, 1)
        for name in ("created_at", "description", "status", "title", "updated_at")
    ]
    non_string_fields = [
        ("id", "number", True, 2, 1),
        ("owner", "object", True, 2, 1),
        ("project", "null", True, 2, 1),
    ]
    drifted_fields = [
        ("ID", "array", False, 1, 2),
        ("due_date", "absent", True, 1, 2),
        ("due_date", "null", True, 1, 1),
    ]
    expected = sorted(string_fields + non_string_fields + drifted_fields)
    return {
        "api_pages": [
            make_response(1, "a", page(task())),
            make_response(2, "b", page(drifted_task)),
        ]
    }, expected


@example(audits.landing_profile)
def nulls_empty_invalid_and_distinct_values():
    invalid_task = task(
        -1,
        title=None,
        due_date="2026-02-30",
        project={"id": 3, "name": ""},
        updated_at="noon",
    )
    counts = {
        **dict.fromkeys(
            ["created_at", "owner_email", "owner_full_name", "owner_id", "status"],
            (0, 0, 0, 1),
        ),
        **{
            "description": (0, 2, 0, 1),
            "due_date": (1, 0, 1, 1),
            "id": (0, 0, 1, 2),
            "project_id": (1, 0, 0, 1),
        },
        **{
            "project_name": (1, 1, 0, 1),
            "title": (1, 0, 0, 1),
            "updated_at": (0, 0, 1, 2),
        },
    }
    return landed({1: [task(), invalid_task]}), [
        (july(1), field, 2, *counts[field]) for field in sorted(counts)
    ]


@example(audits.paging_drift_audit)
def repeated_conflicting_and_skipped():
    tasks_by_day = {
        1: [task(1), task(1), task(2), task(2, project={})],
        2: [task(2)],
        5: [task(1)],
    }
    expected = [
        (july(1), 1, "repeated", 2, 1),
        (july(1), 2, "conflicting", 2, 2),
        (july(2), 1, "skipped", 0, 0),
    ]
    return landed(tasks_by_day), expected


@example(audits.quarantine_preview)
def each_table_has_its_own_rules():
    return landed(
        {1: [task(1), task(-2, title=None), task(3, status=None), task(4, status=None)]}
    ), [
        (july(1), "daily_task_snapshot", "missing_status", 2),
        (july(1), "raw_tasks", "missing_status", 2),
        (july(1), "raw_tasks", "missing_title,negative_id", 1),
    ]


@example(audits.feed_lateness)
def a_late_change_is_overtaken_by_one_of_the_next_day():
    changes = [
        *[change(1, "create", timestamp_at(), published_at=timestamp_at(hours=1))] * 2,
        change(
            2, "update", timestamp_at(hours=23), published_at=timestamp_at(hours=26)
        ),
        change(3, "update", timestamp_at(hours=25)),
    ]
    expected = [
        (july(1), 3, 2, 1, 1, HOUR_US, 3 * HOUR_US, 3 * HOUR_US),
        (july(2), 1, 1, 0, 0, 0, 0, 0),
    ]
    return {"task_changes": changes}, expected


@example(audits.feed_landing_reconciliation)
def only_changes_before_midnight_are_expected():
    ops = ["create", "create", "delete", "update"]
    changes = [change(i, op, timestamp_at(), i) for i, op in enumerate(ops, start=1)]
    changes.append(change(5, "delete", timestamp_at(days=1), 1))
    tables = landed({2: [task(1), task(3), task(4, status="done")]}) | {
        "task_changes": changes
    }
    return tables, [
        (july(2), 2, "not_landed", 2),
        (july(2), 3, "not_deleted", 3),
        (july(2), 4, "differs", 4),
    ]


@example(audits.branch_reconciliation)
def groups_that_differ_from_either_side():
    raw_tasks_input = make_raw_tasks_input(
        stored_task(), stored_task(owner_id=2, due_date=june_date(1))
    )
    snapshot_input = history(
        *[group(june_date(30), owner_id=owner_id) for owner_id in (1, 2, 3)],
        group(july(1), owner_id=4),
    )
    return raw_tasks_input | snapshot_input, [
        (0, 2, "todo", 1, 1, 1, 0),
        (0, 3, "todo", 0, 1, 0, 0),
    ]


@example(audits.history_load_audit)
def a_doubled_a_conflicting_and_a_partial_day():
    duplicate_rows = [group(july(1), task_count=10)] * 2
    conflicting_rows = [group(july(2), task_count=4), group(july(2), task_count=6)]
    return history(
        *duplicate_rows,
        *conflicting_rows,
        group(july(3), task_count=2, overdue_count=3),
    ), [
        (july(1), 2, 1, 0, 0, 10, 10.0, False),
        (july(2), 2, 0, 1, 0, 10, 10.0, False),
        (july(3), 1, 0, 0, 1, 2, 10.0, True),
    ]


@example(audits.repeated_task_audit)
def equal_and_differing_repeats():
    rows = [
        stored_task(1),
        *[stored_task(2, updated_at=timestamp_at())] * 2,
        stored_task(2, description="x" * 100),
    ]
    return make_raw_tasks_input(*rows), [(2, 3, 2, datetime(2026, 7, 1))]


@example(audits.label_collisions)
def merged_and_unselectable_labels():
    projects = [
        (None, None),
        (1, "(no project)"),
        (1, "(no project)"),
        (2, "__all__"),
        (3, "Web"),
        (4, "web"),
    ]
    return make_raw_tasks_input(
        *[
            stored_task(project_id=project_id, project_name=name)
            for project_id, name in projects
        ]
    ), [
        ("(no project)", None, 1, 2, True),
        ("(no project)", 1, 2, 2, True),
        ("__all__", 2, 1, 1, False),
    ]


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    def run_query(name: str, data_dir: str) -> list[tuple]:
        return to_sorted_tuples(discover_queries()[name](spark, data_dir))

    with ThreadPoolExecutor(max_workers=6) as pool:
        return {
            name: pool.submit(
                run_query,
                name,
                odd_data.write_tables(tmp_path_factory.mktemp(name), tables),
            )
            for name, (tables, _) in EXAMPLES.items()
        }


@pytest.mark.parametrize("name", EXAMPLES)
def test_query_returns_expected_rows(results, name):
    assert results[name].result() == EXAMPLES[name][1]


def test_every_report_and_audit_has_an_example():
    modules = (reports.__name__, audits.__name__)
    assert set(EXAMPLES) == {
        name
        for name, query in discover_queries().items()
        if query.__module__ in modules
    }
