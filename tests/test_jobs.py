"""Tests for batch job guarantees: quarantining, resumability, idempotent reruns and leaving unrelated data unchanged."""

from functools import partial
from pathlib import Path

import pytest

from duebook import schemas
from duebook.plans import backfill, change_log, maintenance, merge
from duebook.plans.copies import create_scratch_warehouse
from duebook.plans.dry_run import dry_run
from duebook.plans.extract import land_saved
from duebook.plans.owners import OwnerDimension
from duebook.plans.strict_load import REJECTED_DOCUMENTS, load_strictly
from duebook.plans.versions import TaskVersions
from duebook.sources import folder
from duebook.sql import load_statement
from duebook.storage.warehouse import CURRENT_STATE, HISTORY
from tests.builders import (
    DAY,
    timestamp_at,
    change,
    make_df,
    group,
    july,
    landings,
    page,
    make_response,
    stored_task,
    task,
)
from tests.comparison import assert_same_table, run_sql, to_sorted_tuples


@pytest.fixture
def loaded(spark, warehouse):
    """Return a warehouse seeded with task 9 and two daily snapshots for owner 9."""
    warehouse.current_state.replace(
        make_df(spark, [stored_task(9)], schemas.CURRENT_STATE)
    )
    snapshot_rows = [group(july(14), owner_id=9), group(DAY, owner_id=9)]
    warehouse.history.replace_days(make_df(spark, snapshot_rows, schemas.SNAPSHOT))
    return warehouse


def make_extractor(spark, *documents):
    return partial(
        land_saved,
        make_df(
            spark, [make_response(1, "a", page(*documents))], schemas.API_RESPONSES
        ),
    )


def fail_on_source_read(*_):
    raise AssertionError("The source was read again")


def read_task_ids(warehouse) -> list[int]:
    return sorted(row.id for row in warehouse.current_state.read().collect())


def read_task_counts(warehouse) -> list[tuple]:
    return to_sorted_tuples(
        warehouse.history.read().select("snapshot_date", "owner_id", "task_count")
    )


def list_history_files(warehouse) -> set[Path]:
    return set(Path(warehouse.history.path).rglob("*.parquet"))


def test_dry_run_reports_row_counts_before_and_after_extract(spark, odd_folder):
    responses_df = make_df(
        spark, [make_response(1, "a", page(task(1), task(2)))], schemas.API_RESPONSES
    )
    task_count = folder.current_state(spark, odd_folder).count()
    history_count = folder.history(spark, odd_folder).count()
    assert to_sorted_tuples(
        dry_run(responses_df, odd_folder, DAY).drop("column_names")
    ) == [
        ("existing", HISTORY.name, history_count, history_count + 1),
        ("existing", "landing", 0, 2),
        ("existing", CURRENT_STATE.name, task_count, 2),
        ("fresh", HISTORY.name, 0, 1),
        ("fresh", "landing", 0, 2),
        ("fresh", CURRENT_STATE.name, 0, 2),
    ]


def test_strict_load_validates_per_table_and_reports_violations(spark, loaded):
    load_results = load_strictly(
        loaded, landings(spark, {DAY: [task(1), task(2, title=None)]})
    )
    assert load_results == [
        (DAY, HISTORY.name, 2, 0, True, 2),
        (DAY, CURRENT_STATE.name, 2, 1, False, 1),
    ]
    assert read_task_ids(loaded) == [9]
    [rejected_row] = loaded.quarantined(REJECTED_DOCUMENTS, "strict").collect()
    assert rejected_row.violations.asDict() == {
        HISTORY.name: "",
        CURRENT_STATE.name: "missing_title",
    }


def test_resumed_backfill_skips_completed_dates(spark, warehouse):
    landed_df = landings(spark, {july(day): [task(1)] for day in (1, 2, 4, 5)})
    assert backfill.backfill(warehouse, landed_df, last=july(4), stop_after=2) == (
        [july(1), july(2)],
        [july(4)],
    )
    first_run_files = list_history_files(warehouse)
    assert backfill.backfill(warehouse, landed_df, last=july(4)) == ([july(4)], [])
    assert first_run_files < list_history_files(warehouse)
    assert read_task_counts(warehouse) == [(july(day), 1, 1) for day in (1, 2, 4)]


def test_repair_and_retention_modify_only_affected_partitions_and_are_idempotent(
    spark, odd_folder
):
    warehouse = create_scratch_warehouse(spark, odd_folder, HISTORY)
    for job, affected_filter in (
        (maintenance.repair_repeats, "rewritten"),
        (maintenance.apply_retention, "action = 'dropped'"),
    ):
        files_before = list_history_files(warehouse)
        affected_partitions = {
            f"snapshot_date={row.snapshot_date}"
            for row in job(warehouse).filter(affected_filter).collect()
        }
        files_after = list_history_files(warehouse)
        assert (
            affected_partitions
            and {file.parent.name for file in files_before - files_after}
            == affected_partitions
        )
        assert job(warehouse).filter(affected_filter).isEmpty()
        assert list_history_files(warehouse) == files_after


def test_late_arriving_update_does_not_restore_deleted_task(spark, loaded):
    def apply_changes(*changes):
        counts = merge.merge_changes(
            loaded, make_df(spark, list(changes), schemas.TASK_CHANGES)
        )
        return {
            effect: count for effect, count in counts.items() if count
        }, read_task_ids(loaded)

    invalid_delete = change(1, "delete", timestamp_at(hours=2), 9, title=None)
    first_batch = [
        invalid_delete,
        change(2, "create", timestamp_at(), 1),
        change(3, "create", timestamp_at(), -1),
    ]
    assert apply_changes(*first_batch) == (
        {"deleted": 1, "inserted": 1, "quarantined": 1},
        [1],
    )
    assert apply_changes(change(4, "update", timestamp_at(hours=1), 9)) == (
        {"ignored": 1},
        [1],
    )
    assert apply_changes(change(5, "update", timestamp_at(hours=1), 1)) == (
        {"updated": 1},
        [1],
    )
    assert apply_changes(change(6, "update", timestamp_at(hours=3), 9)) == (
        {"inserted": 1},
        [1, 9],
    )


def test_incremental_version_merges_match_full_rebuild(spark, warehouse, odd_folder):
    versions = TaskVersions(warehouse)
    landed_df = folder.landings(spark, odd_folder)
    for start_day, end_day in ((1, 1), (2, 7), (8, 8), (9, 15)):
        versions.merge(
            landed_df.filter(f"day(run_date) BETWEEN {start_day} AND {end_day}")
        )
    assert_same_table(
        versions.read(),
        run_sql(odd_folder, load_statement("duebook.plans", "task_versions")),
    )


def test_out_of_order_owner_upserts_match_full_rebuild(spark, warehouse, odd_folder):
    owners = OwnerDimension(warehouse)
    landed_df = folder.landings(spark, odd_folder)
    for date_filter in ("run_date >= '2026-07-07'", "run_date <= '2026-07-08'"):
        owners.upsert(landed_df.filter(date_filter))
    assert_same_table(
        owners.read(),
        run_sql(odd_folder, load_statement("duebook.plans", "owner_dimension")),
    )


def test_rerun_overwrites_change_log_partition_even_with_empty_result(spark, warehouse):
    earlier_landings = {july(1): [task(1)], july(3): [task(1, status="done")]}
    change_log.write_change_log(
        warehouse, landings(spark, earlier_landings | {july(4): [task(2)]})
    )
    assert change_log.change_log_table(warehouse).read([july(4)]).count() == 2
    change_log.write_change_log(
        warehouse,
        landings(spark, earlier_landings | {july(4): earlier_landings[july(3)]}),
        [july(4)],
    )
    assert to_sorted_tuples(change_log.change_log_table(warehouse).read()) == [
        (july(3), 1, july(1), "changed", "status")
    ]
