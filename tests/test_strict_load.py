"""Test the all-or-nothing load: input scans, quarantining of invalid documents and the final table state."""

from itertools import pairwise

from pyspark.sql import functions as F
from pyspark.sql.functions import col, input_file_name, lit, sha2, spark_partition_id

from duebook import schemas
from duebook.plans import strict_load
from duebook.plans.strict_load import REJECTED_DOCUMENTS, load_strictly
from duebook.storage.warehouse import CURRENT_STATE, HISTORY
from tests.builders import make_df, july, landings, session_settings, stored_task, task
from tests.comparison import assert_same_table, to_sorted_tuples


def test_landings_are_scanned_once_per_table(spark, warehouse, tmp_path):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    landings(spark, {july(day): [task(1), task(2)] for day in (1, 2, 3)}).write.parquet(
        str(tmp_path / "landed")
    )
    landings_df = spark.read.parquet(str(tmp_path / "landed"))
    results = load_strictly(
        warehouse, landings_df.mapInArrow(count_rows, landings_df.schema)
    )

    assert [result.tasks_after for result in results] == [2] * 6
    assert rows_read.value == 2 * landings_df.count()


def test_staged_data_uses_count_pushdown_and_small_input_splits(spark, warehouse):
    partition_cols = [lit(july(1)).alias("run_date"), lit("good").alias("verdict")]
    input_df = spark.range(200_000, numPartitions=1).select(
        sha2(col("id").cast("string"), 256).alias("title"), *partition_cols
    )
    with session_settings(spark, {"spark.sql.files.minPartitionNum": "1"}):
        staged_df = strict_load._stage(warehouse, input_df)

    counts_df = staged_df.groupBy("run_date", "verdict").count()
    assert "PushedAggregation: [COUNT(*)]" in counts_df._jdf.queryExecution().toString()
    assert to_sorted_tuples(counts_df) == [(july(1), "good", 200_000)]
    assert (
        max(
            size
            for _, size in staged_df.groupBy(spark_partition_id()).count().collect()
        )
        < 100_000
    )


def test_duplicates_are_counted_and_invalid_documents_are_quarantined_unchanged(
    spark, warehouse
):
    warehouse.current_state.replace(
        make_df(spark, [stored_task(9)], schemas.CURRENT_STATE)
    )
    # The malformed dates and timestamps are synthetic test values.
    landings_df = landings(
        spark,
        {
            july(1): [task(1), task(None), task(2, title=None, updated_at="yesterday")],
            july(2): [
                task(1, due_date=""),
                task(1, project={"id": None, "name": None}),
            ],
            july(3): [task(3, owner=None, due_date="2026-02-30")],
        },
    )
    duplicated_df = landings_df.union(landings_df)

    assert load_strictly(warehouse, duplicated_df) == [
        (july(1), HISTORY.name, 6, 0, True, 4),
        (july(1), CURRENT_STATE.name, 6, 4, False, 1),
        (july(2), HISTORY.name, 4, 2, False, 0),
        (july(2), CURRENT_STATE.name, 4, 0, True, 4),
        (july(3), HISTORY.name, 2, 2, False, 0),
        (july(3), CURRENT_STATE.name, 2, 2, False, 4),
    ]
    rejected_df = warehouse.quarantined(REJECTED_DOCUMENTS, "strict")
    assert_same_table(
        rejected_df.drop("violations"), duplicated_df.filter("read_no IN (1, 2, 4, 5)")
    )
    assert to_sorted_tuples(
        rejected_df.select("read_no", "violations.*").distinct()
    ) == [
        (1, "", "missing_id"),
        (2, "", "missing_title,unreadable_updated_at"),
        (4, "incomplete_project", ""),
        (5, *["missing_owner_id,missing_owner_email,unreadable_due_date"] * 2),
    ]

    assert load_strictly(warehouse, landings(spark, {})) == []
    assert warehouse.quarantined(REJECTED_DOCUMENTS, "strict").isEmpty()
    assert warehouse.current_state.read().count() == 4


def test_accepted_days_are_published_and_final_table_is_sorted_across_files(
    spark, warehouse, many_partitions
):
    unsorted_tasks = [task(i * 37 % 200) for i in range(200)]
    landings_df = landings(
        spark,
        {july(1): unsorted_tasks[:50], july(2): unsorted_tasks, july(3): [task(-1)]},
    )
    table, row_counts = warehouse.current_state, []
    table.on_change = lambda: row_counts.append(table.read().count())
    load_strictly(warehouse, landings_df.repartition(4))

    assert row_counts == [0, 50, 200]
    id_ranges = sorted(
        row[1:]
        for row in table.read()
        .groupBy(input_file_name())
        .agg(F.min("id"), F.max("id"))
        .collect()
    )
    assert len(id_ranges) > 1 and all(
        previous[1] < current[0] for previous, current in pairwise(id_ranges)
    )
