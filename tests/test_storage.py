"""Test tables, journals and scratch storage by inspecting the files they write."""

import threading
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import Observation
from pyspark.sql.functions import col, xxhash64

from duebook import schemas
from duebook.frames import create_df_from_tuples
from duebook.session import clone_session
from duebook.storage import measured, scratch
from duebook.storage.incremental import DailyBatchLog, UpsertTable
from duebook.storage.landing import TASKS, MissingLandingError
from duebook.storage.warehouse import Warehouse
from tests.builders import (
    DAY,
    with_failing_column,
    make_df,
    group,
    july,
    landings,
    stored_task,
    task,
)
from tests.comparison import to_sorted_tuples


def list_data_files(path: str) -> list[Path]:
    return sorted(Path(path).rglob("*.parquet"))


def make_snapshot_df(spark, *rows):
    return make_df(spark, list(rows), schemas.SNAPSHOT)


def tasks(spark, *ids):
    return make_df(
        spark, [stored_task(task_id) for task_id in ids], schemas.CURRENT_STATE
    )


def test_reloading_a_day_overwrites_only_its_partition(spark, warehouse):
    history = warehouse.history
    history.replace_days(
        make_snapshot_df(spark, group(july(14)), group(DAY), group(DAY, owner_id=2))
    )
    other_partition_files = list_data_files(f"{history.path}/snapshot_date={july(14)}")

    history.replace_days(make_snapshot_df(spark, group(DAY, status="done")))
    history.replace_days(make_snapshot_df(spark))
    with pytest.raises(Exception, match="lost"):
        history.replace_days(
            with_failing_column(make_snapshot_df(spark, group(DAY)), "owner_email")
        )

    assert to_sorted_tuples(history.read().select("snapshot_date", "status")) == [
        (july(14), "todo"),
        (DAY, "done"),
    ]
    assert (
        list_data_files(f"{history.path}/snapshot_date={july(14)}")
        == other_partition_files
    )


def test_publish_history_rejects_rows_outside_target_dates(spark, warehouse):
    with pytest.raises(ValueError, match="2026-07-14"):
        warehouse.publish_history(
            make_snapshot_df(spark, group(DAY), group(july(14))), [DAY]
        )
    assert warehouse.history.read().isEmpty()


def test_dropped_partition_is_not_visible_to_direct_parquet_readers(spark, warehouse):
    history = warehouse.history
    history.replace_days(make_snapshot_df(spark, group(july(14)), group(DAY)))
    for day in (DAY, DAY, july(1)):
        history.drop_days([day])
    assert history.days() == [july(14)]
    assert not any(Path(f"{history.path}/snapshot_date={DAY}").iterdir())
    assert history.read().count() == spark.read.parquet(history.path).count() == 1
    assert pq.read_table(history.path).num_rows == 1


def test_failed_landing_write_preserves_existing_data_and_is_not_read_as_empty(
    spark, warehouse
):
    documents_df = landings(spark, {DAY: [task(1)]}).drop("run_date")
    warehouse.landing.write(TASKS, DAY, documents_df)
    for day in (DAY, july(16)):
        with pytest.raises(Exception, match="lost"):
            warehouse.landing.write(
                TASKS, day, with_failing_column(documents_df, "title")
            )
    assert to_sorted_tuples(
        warehouse.landing.task_landings().select("run_date", "id")
    ) == [(DAY, 1)]
    with pytest.raises(MissingLandingError):
        warehouse.landing.task_landings([july(16)])


def test_tables_are_sorted_by_key_and_split_skewed_key_across_files(
    spark, warehouse, many_partitions
):
    ids = [*range(200, 0, -1), *[50] * 400]
    warehouse.current_state.replace(tasks(spark, *ids).repartition(16))
    warehouse.history.replace_days(
        make_snapshot_df(
            spark, *[group(project_id=project_id) for project_id in ids]
        ).repartition(16)
    )
    for path, key in (
        (warehouse.current_state.location(), "id"),
        (warehouse.history.path, "project_id"),
    ):
        keys_per_file = [
            pq.ParquetFile(file).read()[key].to_pylist()
            for file in list_data_files(path)
        ]
        assert sum(keys_per_file, []) == sorted(ids)
        assert max(map(len, keys_per_file)) < 200


def test_full_table_overwrite_is_atomic(spark, warehouse):
    table = warehouse.current_state
    table.replace(tasks(spark, 1, 2))
    table.ensure()
    with pytest.raises(Exception, match="lost"):
        table.replace(with_failing_column(tasks(spark, 3), "title"))
    assert to_sorted_tuples(table.read().select("id")) == [(1,), (2,)]

    table.replace(table.read().filter("id = 2"))
    assert to_sorted_tuples(table.read().select("id")) == [(2,)]
    table.replace(tasks(spark))
    assert table.read().isEmpty()


def test_catalog_tables_reflect_loads_and_drops_after_registration(spark, warehouse):
    def get_catalog_counts() -> tuple:
        row_counts = [
            spark.table(f"work.{table}").count()
            for table in ("raw_tasks", "daily_task_snapshot")
        ]
        return (
            *row_counts,
            spark.sql("SHOW PARTITIONS work.daily_task_snapshot").count(),
        )

    warehouse.register("work")
    assert get_catalog_counts() == (0, 0, 0)
    other_warehouse = Warehouse(spark, warehouse.root)
    for size in (1, 2, 3):
        other_warehouse.current_state.replace(tasks(spark, *range(size)))
        other_warehouse.history.replace_days(
            make_snapshot_df(spark, group(july(size)), group(july(size), owner_id=2))
        )
        assert get_catalog_counts() == (size, 2 * size, size)
    other_warehouse.history.drop_days([july(2)])
    assert get_catalog_counts() == (3, 4, 2)


def test_journal_resumes_unfinished_run_and_restarts_finished_run(warehouse):
    assert warehouse.journal("job").once("stage", lambda: {"try": 1}) == {"try": 1}
    resumed_journal = warehouse.journal("job")
    assert resumed_journal.once("stage", lambda: {"try": 2}) == {"try": 1}
    resumed_journal.finish()
    assert warehouse.journal("job").once("stage", lambda: {"try": 3}) == {"try": 3}


def test_upserts_and_deletes_survive_compaction_and_failed_writes(spark, tmp_path):
    table = UpsertTable(
        spark, str(tmp_path), "key int, value string", ["key"], max_deltas=2
    )
    expected = {}
    for step, (key, deleted) in enumerate(
        [(1, False), (2, False), (1, True), (None, False), (1, False), (2, True)]
    ):
        updates_df = create_df_from_tuples(
            spark, [(key, str(step), deleted)], "key int, value string, deleted boolean"
        )
        table.upsert(updates_df, step=step)
        expected[key] = None if deleted else str(step)
        assert dict(table.read().collect()) == {
            key: value for key, value in expected.items() if value
        }

    with pytest.raises(Exception, match="lost"):
        table.upsert(
            with_failing_column(updates_df, "value"), replacing=table.read(), step=9
        )
    assert table.details() == {"step": 5}
    table.upsert(
        create_df_from_tuples(spark, [(1, "kept")], table.schema),
        replacing=table.read(),
    )
    assert to_sorted_tuples(table.read()) == [(1, "kept")]


def count_scanned_rows(df) -> int:
    """Execute the query and return the total number of rows output by its scan nodes."""
    df.collect()
    stack = [df._jdf.queryExecution().executedPlan()]
    total = 0
    while stack:
        node = stack.pop()
        name, children = node.nodeName(), node.children()
        stack += [children.apply(i) for i in range(children.size())]
        if name == "AdaptiveSparkPlan" or name.endswith("QueryStage"):
            stack.append(
                node.plan() if name.endswith("QueryStage") else node.executedPlan()
            )
        total += (
            node.metrics().apply("numOutputRows").value()
            if name.startswith("Scan")
            else 0
        )
    return total


def test_small_batches_avoid_full_table_scan_and_rewrite(spark, tmp_path):
    table = UpsertTable(
        spark,
        str(tmp_path),
        "id bigint, value bigint",
        ["id"],
        sort_key=["id"],
        max_deltas=2,
    )
    table.upsert(
        spark.range(400_000, numPartitions=2).withColumn("value", xxhash64("id"))
    )
    base_files = list_data_files(str(tmp_path))
    for row in [(7, 1, False), (300_000, 2, True), (7, 3, False), (8, 4, False)]:
        table.upsert(
            create_df_from_tuples(
                spark, [row], "id bigint, value bigint, deleted boolean"
            )
        )
    assert [
        file for file in list_data_files(str(tmp_path)) if "_deltas" not in file.parts
    ] == base_files

    matched_df = table.read(
        among=create_df_from_tuples(spark, [(7,), (8,), (300_000,)], "id bigint")
    )
    assert 0 < count_scanned_rows(matched_df) < 50_000
    assert (to_sorted_tuples(matched_df), table.read().count()) == (
        [(7, 3), (8, 4)],
        399_999,
    )


def test_row_count_is_recomputed_when_observation_times_out(spark, monkeypatch):
    monkeypatch.setattr(measured, "_PATIENCE_SECONDS", 0.1)
    monkeypatch.setattr(
        Observation, "get", property(lambda _: threading.Event().wait())
    )
    assert scratch.materialize_with_count(spark.range(3))[1] == 3


def test_cloned_session_inherits_config_without_modifying_parent(
    spark, many_partitions
):
    parent_conf = spark.conf.getAll
    clone = clone_session(spark, {"spark.sql.shuffle.partitions": "3"})
    assert (spark.conf.getAll, clone.conf.getAll) == (
        parent_conf,
        parent_conf | {"spark.sql.shuffle.partitions": "3"},
    )


def test_batch_log_append_is_idempotent(spark, tmp_path):
    log = DailyBatchLog(spark, str(tmp_path), "day date", col("day"))
    batch_df = create_df_from_tuples(spark, [(july(1),), (july(2),)], log.schema)
    assert [log.append(batch_df, batch_id) for batch_id in (0, 1, 1)] == [
        [july(1), july(2)]
    ] * 3
    assert log.read([july(2)]).count() == 2


def test_scratch_scope_cleans_up_only_its_own_files(spark):
    unscoped_df = scratch.materialize(spark.range(3))
    with scratch.scratch_scope(spark):
        scoped_file = Path(
            scratch.materialize(spark.range(3)).inputFiles()[0].removeprefix("file://")
        )
        assert scoped_file.is_relative_to(spark.conf.get("spark.checkpoint.dir"))
    assert not scoped_file.exists()
    assert unscoped_df.count() == 3


def test_cluster_requires_shared_checkpoint_directory(spark, monkeypatch):
    monkeypatch.setattr(scratch, "CHECKPOINT_SETTING", "spark.unset.dir")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match="every executor"):
        scratch.shared_folder(spark)
