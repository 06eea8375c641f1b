"""The warehouse: landing zone, staging area, and the current-state and history tables."""

from collections.abc import Collection
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if
from pyspark.sql.types import StructType

from duebook import schemas
from duebook.operators.validation import (
    VIOLATIONS,
    Rules,
    is_valid,
    build_schema_rules,
    with_violations,
)
from duebook.storage.journal import RunJournal
from duebook.storage.landing import LandingZone
from duebook.storage.measured import write_with_metrics
from duebook.storage.sql_catalog import CatalogRegistrations
from duebook.storage.tables import DayPartitionedTable, FullRefreshTable


@dataclass(frozen=True)
class TableSpec:
    """The name, schema, unsigned columns and sort key of a warehouse table."""

    name: str
    schema: StructType
    unsigned: tuple[str, ...]
    sort_key: tuple[str, ...]

    def rules(self) -> Rules:
        """Return the validation rules that every loaded row must pass."""
        return build_schema_rules(self.schema, self.unsigned)


CURRENT_STATE = TableSpec(
    name="raw_tasks",
    schema=schemas.CURRENT_STATE,
    unsigned=("id", "owner_id", "project_id"),
    sort_key=("id",),
)
HISTORY = TableSpec(
    name="daily_task_snapshot",
    schema=schemas.SNAPSHOT,
    unsigned=("project_id", "owner_id", "task_count", "overdue_count"),
    sort_key=("project_id", "owner_id", "status"),
)


class StagedLoad:
    """A load that is validated and written to staging before the target table is modified."""

    def __init__(self, warehouse: "Warehouse", table: TableSpec, name: str):
        self.warehouse = warehouse
        self.table = table
        self.name = name
        self.path = warehouse.staging_path(table.name, name)
        self._schema: StructType | None = None

    def stage(self, rows: DataFrame) -> dict[str, int]:
        """Stage rows with their violations, quarantine invalid rows, and return accepted and quarantined counts.

        Reruns are idempotent because both the staging and quarantine outputs are overwritten.
        """
        validated_df = with_violations(rows, self.table.rules())
        count_exprs = {
            "accepted": count_if(is_valid()),
            "quarantined": count_if(~is_valid()),
        }
        counts = write_with_metrics(
            validated_df, partial(_overwrite, self.path), **count_exprs
        )
        self._schema = validated_df.schema
        self.warehouse.set_aside(
            self.table.name, self.name, self._staged().filter(~is_valid())
        )
        return counts

    def accepted(self) -> DataFrame:
        """Return the staged rows that passed validation."""
        return self._staged().filter(is_valid()).drop(VIOLATIONS)

    def _staged(self) -> DataFrame:
        reader = self.warehouse.spark.read
        return (reader.schema(self._schema) if self._schema else reader).parquet(
            self.path
        )


class Warehouse:
    """Provides access to all job data and metadata stored under one root directory."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.landing = LandingZone(spark, f"{self.root}/landing")
        self.current_state = FullRefreshTable(
            spark,
            self.table_path(CURRENT_STATE.name),
            CURRENT_STATE.schema,
            CURRENT_STATE.sort_key,
        )
        self.history = DayPartitionedTable(
            spark,
            self.table_path(HISTORY.name),
            HISTORY.schema,
            "snapshot_date",
            HISTORY.sort_key,
        )
        self._registrations = CatalogRegistrations(spark, f"{self.root}/catalog")
        self.current_state.on_change = partial(
            self._registrations.follow_whole, CURRENT_STATE.name, self.current_state
        )
        self.history.on_change = partial(
            self._registrations.follow_days, HISTORY.name, self.history
        )

    def table_path(self, table_name: str) -> str:
        """Return the storage path of a table."""
        return f"{self.root}/tables/{table_name}"

    def staging_path(self, table_name: str, load_name: str) -> str:
        """Return the staging path for a table load."""
        return f"{self.root}/staging/{table_name}/{load_name}"

    def journal(self, job_name: str) -> RunJournal:
        """Return the journal for the job's unfinished run, or for a new run if there is none."""
        return RunJournal(self.spark, f"{self.root}/journal/{job_name}")

    def stage(
        self,
        table_name: str,
        load_name: str,
        rows: DataFrame,
        by_day: str | list[str] | None = None,
    ) -> DataFrame:
        """Write `rows` to the load's staging path, optionally partitioned by date, and read them back.

        Additional columns in `by_day` become subpartitions of each date.
        """
        path = self.staging_path(table_name, load_name)
        rows.write.option("partitionOverwriteMode", "static").parquet(
            path, mode="overwrite", partitionBy=by_day
        )
        return self.spark.read.schema(rows.schema).parquet(path).select(*rows.columns)

    def set_aside(self, source: str, load_name: str, rows: DataFrame) -> int:
        """Overwrite the load's quarantine output with `rows` and return the row count."""
        write_fn = partial(_overwrite, self._quarantine_path(source, load_name))
        return write_with_metrics(rows, write_fn, count=count("*"))["count"]

    def quarantined(self, source: str, load_name: str) -> DataFrame:
        """Read a load's quarantined rows with their rejection reasons."""
        return self.spark.read.parquet(self._quarantine_path(source, load_name))

    def publish_history(self, snapshot_df: DataFrame, days: Collection[date]) -> None:
        """Overwrite the history partitions in `days` that have rows in `snapshot_df`.

        Raises ValueError if any row falls outside `days`, to avoid overwriting an unrelated partition.
        """
        unexpected_row = (
            snapshot_df.filter(~col("snapshot_date").isin(list(days)))
            .select("snapshot_date")
            .first()
        )
        if unexpected_row:
            raise ValueError(
                f"The load has rows of {unexpected_row.snapshot_date}, which is not one of its days"
            )
        self.history.ensure()
        self.history.replace_days(snapshot_df)

    def register(self, database: str) -> None:
        """Create both tables if needed and register them in the catalog's `database`. Later writes keep it in sync."""
        self.current_state.ensure()
        self.history.ensure()
        self._registrations.add(database)
        self.current_state.on_change()
        self.history.on_change()

    def _quarantine_path(self, source: str, load_name: str) -> str:
        return f"{self.root}/quarantine/{source}/{load_name}"


def _overwrite(path: str, rows: DataFrame) -> None:
    rows.write.mode("overwrite").parquet(path)
