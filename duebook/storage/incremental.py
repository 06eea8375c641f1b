"""Tables for streaming jobs, where write cost must scale with batch size rather than table size."""

from collections.abc import Iterable, Sequence
from datetime import date
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, collect_set, expr, lit
from pyspark.sql.types import BooleanType, LongType, StructType

from duebook.frames import as_schema, create_empty_df
from duebook.operators.joins import lookup_join
from duebook.operators.ranking import latest_per_key
from duebook.storage import files
from duebook.storage.journal import Details, Journal
from duebook.storage.measured import write_with_metrics
from duebook.storage.tables import FullRefreshTable, sort_for_storage

DELETED = "deleted"

# Deltas are compacted into the base table once they reach this fraction of its size in bytes.
_COMPACTION_RATIO = 0.2

# Limits on the keys per batch and the ranges used for pruning. A larger batch touches most Parquet pages anyway.
_MAX_PRUNING_KEYS = 10_000
_PRUNING_RANGES = 32


class UpsertTable:
    """A merge-on-read table with one row per key, which stores each batch as a small delta on a base table.

    Reads return the last row written for a key, or the one ranked highest by `precedence`. Once there are
    `max_deltas` deltas, they are compacted into one, or into the base table if they are large relative to it.
    A write is committed only once it is journaled, together with the caller's `details`, so a job's recorded
    progress can never get ahead of its data.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        keys: Sequence[str],
        precedence: Sequence[str] = (),
        sort_key: Sequence[str] = (),
        max_deltas: int = 16,
    ):
        self.spark = spark
        self.schema = as_schema(schema)
        self.keys = keys
        self.precedence = precedence
        self.max_deltas = max_deltas
        self._base = FullRefreshTable(spark, path, self.schema, sort_key)

    def details(self) -> Details | None:
        """Return the details of the last write, or None if the table has never been written."""
        return self._state()["details"]

    def read(
        self, among: DataFrame | None = None, where: Column | None = None
    ) -> DataFrame:
        """Read the table, filtering before the deltas are merged so that excluded rows are never shuffled.

        `among` holds the keys to read, using a subset of the key columns. If it includes the table's leading
        bigint sort column, only the Parquet pages around those keys are read. `where` is a predicate that,
        once true for a key, must stay true for its later rows.
        """
        df, has_deltas = self._stored()
        if where is not None:
            df = df.filter(where)
        if among is not None:
            for column in set(self._base.sort_key[:1]).intersection(among.columns):
                df = df.filter(_build_key_range_filter(among, column))
            df = lookup_join(df, among, among.columns, "left_semi")
        return self._resolved(df) if has_deltas else df.select(*self.schema.names)

    def written(self) -> DataFrame:
        """Return all rows, possibly including superseded versions. Useful for finding candidates without a shuffle."""
        return self._stored()[0].filter(~col(DELETED)).select(*self.schema.names)

    def upsert(
        self, updates: DataFrame, replacing: DataFrame | None = None, **details
    ) -> None:
        """Upsert a batch of rows, which must have unique keys.

        A row whose optional `deleted` column is true deletes its key. The existing rows in `replacing`
        are also deleted, unless a row in `updates` has the same key.
        """
        is_deleted = col(DELETED) if DELETED in updates.columns else lit(False)
        delta = updates.select(*self.schema.names, is_deleted.alias(DELETED))
        if not self._base.exists():
            self._base.replace(delta.filter(~col(DELETED)), shuffle=False, **details)
            return
        if replacing is not None:
            delta = delta.unionByName(
                replacing.select(*self.schema.names, lit(True).alias(DELETED))
            )

        if self._add_delta(delta, self._state()["deltas"], details) < self.max_deltas:
            return
        delta_bytes = sum(
            files.total_bytes(self.spark, folder) for folder in self._delta_folders()
        )
        folder_bytes = files.total_bytes(self.spark, self._base.location())
        if delta_bytes >= _COMPACTION_RATIO * (
            folder_bytes - files.total_bytes(self.spark, self._journal().path)
        ):
            self._base.replace(self.read(), **details)
        else:
            self._add_delta(
                self._latest(self._deltas(self._delta_folders())).drop("delta"),
                [],
                details,
            )

    def _add_delta(
        self, df: DataFrame, retained_delta_ids: list[int], details: Details
    ) -> int:
        """Write and commit a delta, keeping `retained_delta_ids` active, and return the number of active deltas."""
        journal = self._journal()
        delta_id = len(journal.entries()) + 1
        sorted_df = sort_for_storage(df, self._base.sort_key, shuffle=False)
        sorted_df.write.mode("overwrite").parquet(f"{journal.path}/delta={delta_id}")
        journal.record(
            str(delta_id),
            {"deltas": [*retained_delta_ids, delta_id], "details": details},
        )
        return len(retained_delta_ids) + 1

    def _journal(self) -> Journal:
        return Journal(self.spark, f"{self._base.location()}/_deltas")

    def _state(self) -> Details:
        """Return the ids of the active `deltas` and the `details` of the last write."""
        commit = self._base.commit()
        if commit is None:
            return {"deltas": [], "details": None}
        journal = self._journal()
        return journal.get(str(len(journal.entries()))) or {
            "deltas": [],
            "details": commit["details"],
        }

    def _delta_folders(self) -> list[str]:
        path = self._journal().path
        return [f"{path}/delta={delta_id}" for delta_id in self._state()["deltas"]]

    def _deltas(self, folders: list[str]) -> DataFrame:
        schema = (
            StructType(list(self.schema))
            .add(DELETED, BooleanType())
            .add("delta", LongType())
        )
        return (
            self.spark.read.schema(schema)
            .option("basePath", folders[0].rpartition("/")[0])
            .parquet(*folders)
        )

    def _stored(self) -> tuple[DataFrame, bool]:
        base_df = self._base.read().withColumns({DELETED: lit(False), "delta": lit(0)})
        folders = self._delta_folders()
        return (
            (base_df.unionByName(self._deltas(folders)), True)
            if folders
            else (base_df, False)
        )

    def _latest(self, df: DataFrame) -> DataFrame:
        return latest_per_key(df, self.keys, [*self.precedence, "delta", ~col(DELETED)])

    def _resolved(self, df: DataFrame) -> DataFrame:
        return self._latest(df).filter(~col(DELETED)).select(*self.schema.names)


def _build_key_range_filter(among: DataFrame, column: str) -> Column:
    """Build a predicate of a few literal ranges covering all of a small batch's keys, split at the widest gaps."""
    if among.schema[column].dataType != LongType():
        return lit(True)
    keys = (
        among.select(column).limit(_MAX_PRUNING_KEYS + 1).toArrow()[column].to_pylist()
    )
    if not keys or None in keys or len(keys) > _MAX_PRUNING_KEYS:
        return lit(bool(keys))
    gaps = sorted(pairwise(sorted(set(keys))), key=lambda gap: gap[0] - gap[1])[
        : _PRUNING_RANGES - 1
    ]
    bounds = sorted([min(keys), max(keys), *(bound for gap in gaps for bound in gap)])
    return expr(
        " OR ".join(
            f"{column} >= {low} AND {column} <= {high}"
            for low, high in zip(bounds[::2], bounds[1::2])
        )
    )


class DailyBatchLog:
    """A log partitioned by day and batch. Rewriting a batch overwrites it, and reads list only the requested days."""

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType | str, day: Column
    ):
        self.spark = spark
        self.path = path
        self.schema = as_schema(schema)
        self.day = day

    def append(self, df: DataFrame, batch_id: int) -> list[date]:
        """Write a batch and return the dates of the partitions written."""

        def write_partitions(output_df: DataFrame) -> None:
            writer = output_df.write.mode("overwrite").option(
                "partitionOverwriteMode", "dynamic"
            )
            writer.partitionBy("log_day", "batch").parquet(self.path)

        batch_df = df.select(
            *self.schema.names, self.day.alias("log_day"), lit(batch_id).alias("batch")
        )
        return sorted(
            write_with_metrics(batch_df, write_partitions, days=collect_set("log_day"))[
                "days"
            ]
        )

    def days(self) -> list[date]:
        """Return the dates of the existing partitions."""
        names = files.list_names(self.spark, self.path)
        return [
            date.fromisoformat(name.removeprefix("log_day="))
            for name in names
            if name.startswith("log_day=")
        ]

    def read(self, days: Iterable[date], batch_id: int | None = None) -> DataFrame:
        """Read the given days, optionally for a single batch. The partitions must exist."""
        batch_suffix = "" if batch_id is None else f"/batch={batch_id}"
        partition_paths = [f"{self.path}/log_day={day}{batch_suffix}" for day in days]
        if not partition_paths:
            return create_empty_df(self.spark, self.schema)
        df = (
            self.spark.read.schema(self.schema)
            .option("basePath", self.path)
            .parquet(*partition_paths)
        )
        return df.select(*self.schema.names)
