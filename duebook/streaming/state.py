"""Incrementally maintained views of each task's latest state."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, lit, struct

from duebook import schemas
from duebook.functions.dates import parse_date
from duebook.functions.tasks import project_label
from duebook.operators.changes import CHANGE_ORDER, is_delete, get_latest_changes
from duebook.operators.documents import owner_columns, project_columns
from duebook.operators.joins import lookup_join
from duebook.storage.incremental import DELETED, UpsertTable
from duebook.storage.scratch import is_local, materialize
from duebook.streaming.job import StreamJob

# State grows with the number of tasks, so store it on disk rather than on the executor heap.
_ROCKSDB_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


class CurrentState(StreamJob):
    """Maintains a table of each task's latest state.

    Spark's state store holds each task's latest change, including deletes, so a late-arriving older
    change cannot overwrite it. Each micro-batch emits only the tasks that it received changes for.
    """

    input_schema = schemas.TASK_CHANGES
    output_mode = "update"

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        schema = (
            "id bigint, change_id bigint, changed_at timestamp, title string, status string, due_date date, "
            "owner_id bigint, owner_email string, project_id bigint, project_name string"
        )
        self._tasks = UpsertTable(spark, f"{root}/tasks", schema, ["id"])

    def state_settings(self) -> dict[str, str]:
        if not is_local(self.spark):
            return _ROCKSDB_SETTINGS
        # Stateful shuffles are never coalesced and each partition opens a state store, so use one per core locally.
        return {
            **_ROCKSDB_SETTINGS,
            "spark.sql.shuffle.partitions": str(
                self.spark.sparkContext.defaultParallelism
            ),
        }

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        due_date = parse_date("due_date").alias("due_date")
        state = struct(
            *CHANGE_ORDER,
            is_delete().alias(DELETED),
            "title",
            "status",
            due_date,
            *owner_columns(),
            *project_columns(),
        )
        latest_df = (
            stream_df.select("id", state.alias("state"))
            .groupBy("id")
            .agg(F.max("state").alias("state"))
        )
        return latest_df.select("id", "state.*")

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self._tasks.upsert(batch_df)

    def read(self) -> DataFrame:
        """Return one row per task, excluding deleted tasks."""
        return self._tasks.read()


class ProjectStatusCounts(StreamJob):
    """Maintains the dashboard counts by decrementing each changed task's old group and incrementing its new one.

    The placements table records the group that each task is counted in and the last change applied to it.
    A deleted task keeps a tombstone row with a count of 0, so that an older change cannot restore it.
    """

    input_schema = schemas.TASK_CHANGES

    _GROUP = ("project_name", "status")

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        counts_schema = "project_name string, status string, task_count bigint"
        placements_schema = (
            f"id bigint, changed_at timestamp, change_id bigint, {counts_schema}"
        )
        self._counts = UpsertTable(spark, f"{root}/counts", counts_schema, self._GROUP)
        self._placements = UpsertTable(
            spark,
            f"{root}/placements",
            placements_schema,
            ["id", *self._GROUP],
            sort_key=["id"],
        )

    def start_from(self, tasks_df: DataFrame) -> None:
        """Bootstrap from the stored current-state table, unless the job is already initialized."""
        if self._placements.details() is None:
            initial_state = tasks_df.groupBy("id", project_label(), "status")
            initial_state = initial_state.agg(
                F.max("updated_at").alias("changed_at"), count("*").alias("task_count")
            )
            # A null change_id sorts first, so a change with the same timestamp supersedes the stored row.
            self._placements.upsert(
                initial_state.withColumn("change_id", lit(None).cast("long"))
            )
        if self._counts.details() is None:
            self._counts.upsert(self._summed(self._placements.read()))

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        task_count = (~is_delete()).cast("long").alias("task_count")
        return stream_df.select(
            "id", *CHANGE_ORDER, project_label("project.name"), "status", task_count
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        incoming_df = self.keep(get_latest_changes(batch_df))
        existing_df = materialize(self._placements.read(among=incoming_df.select("id")))
        version = struct(*CHANGE_ORDER)
        versions_df = existing_df.groupBy("id").agg(F.max(version).alias("known"))
        newer_df = incoming_df.join(versions_df, "id", "left").filter(
            isnull("known") | (version > col("known"))
        )
        updates_df = materialize(newer_df.drop("known"))
        superseded_df = lookup_join(
            existing_df, updates_df.select("id"), ["id"], "left_semi"
        )

        # Applying deltas is not idempotent, so write the counts first and record the batch ID to detect a retry.
        if (self._counts.details() or {}).get("batch_id") != batch_id:
            deltas_df = self._summed(
                updates_df.unionByName(
                    superseded_df.withColumn("task_count", -col("task_count"))
                )
            )
            totals_df = self._summed(
                self._counts.read(among=deltas_df.select(*self._GROUP)).unionByName(
                    deltas_df
                )
            )
            self._counts.upsert(
                totals_df.withColumn(DELETED, col("task_count") == 0), batch_id=batch_id
            )
        self._placements.upsert(updates_df, replacing=superseded_df)

    def read(self) -> DataFrame:
        """Return the task count per project label and status."""
        return self._counts.read()

    def _summed(self, df: DataFrame) -> DataFrame:
        return df.groupBy(*self._GROUP).agg(F.sum("task_count").alias("task_count"))
