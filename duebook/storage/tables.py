"""Parquet tables with two load strategies: date partition overwrite and full refresh.

Each table expects one writer at a time.
"""

from collections.abc import Callable, Iterable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import spark_partition_id
from pyspark.sql.types import StructType

from duebook.frames import as_schema, create_empty_df
from duebook.storage import files
from duebook.storage.journal import Details, Journal

_NO_MARKER_FILE_OPTIONS = {
    "partitionOverwriteMode": "static",
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "false",
}


def sort_for_storage(
    df: DataFrame, sort_key: Sequence[str], shuffle: bool = True
) -> DataFrame:
    """Range-partition and sort rows to enable data skipping on the leading sort key columns.

    The source partition ID acts as a tiebreaker, which spreads skewed keys across multiple tasks.
    For input from sorted storage, pass `shuffle=False` to sort only within partitions.
    """
    if not sort_key:
        return df
    if shuffle:
        df = df.withColumn("_source", spark_partition_id()).repartitionByRange(
            *sort_key, "_source"
        )
    return df.drop("_source").sortWithinPartitions(*sort_key)


class DayPartitionedTable:
    """A date-partitioned table where each load overwrites only the partitions present in its input."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        day_column: str,
        sort_key: Sequence[str],
    ):
        self.spark = spark
        self.path = path
        self.schema = as_schema(schema)
        self.day_column = day_column
        self.sort_key = sort_key
        self.on_change: Callable[[], None] = lambda: None

    def exists(self) -> bool:
        """Return whether the table has been created."""
        return files.exists(self.spark, self.path)

    def ensure(self) -> None:
        """Create the table if it does not exist, preserving any existing rows."""
        files.make_folder(self.spark, self.path)

    def days(self) -> list[date]:
        """Return the dates of non-empty partitions in ascending order."""
        prefix = f"{self.day_column}="
        partition_names = [
            name
            for name in files.list_names(self.spark, self.path)
            if name.startswith(prefix)
        ]
        non_empty_names = [
            name
            for name in partition_names
            if files.total_bytes(self.spark, f"{self.path}/{name}")
        ]
        return [
            date.fromisoformat(name.removeprefix(prefix)) for name in non_empty_names
        ]

    def read(self, days: Iterable[date] | None = None) -> DataFrame:
        """Read the given date partitions, or the whole table by default."""
        paths = [self.path] if days is None else [self._folder(day) for day in days]
        paths = [path for path in paths if files.exists(self.spark, path)]
        if not paths:
            return create_empty_df(self.spark, self.schema)
        df = (
            self.spark.read.schema(self.schema)
            .option("basePath", self.path)
            .parquet(*paths)
        )
        return df.select(*self.schema.names)

    def replace_days(self, df: DataFrame, shuffle: bool = True) -> None:
        """Overwrite the date partitions present in `df`. A failed or empty write leaves the table unchanged."""
        sorted_df = sort_for_storage(
            df.select(*self.schema.names), [self.day_column, *self.sort_key], shuffle
        )
        writer = sorted_df.write.mode("overwrite").option(
            "partitionOverwriteMode", "dynamic"
        )
        writer.partitionBy(self.day_column).parquet(self.path)
        self.on_change()

    def drop_days(self, days: Iterable[date]) -> None:
        """Truncate the given date partitions, leaving their directories empty. Missing partitions are skipped."""
        empty_writer = (
            create_empty_df(self.spark, self.schema)
            .write.mode("overwrite")
            .partitionBy(self.day_column)
        )
        empty_writer = empty_writer.options(**_NO_MARKER_FILE_OPTIONS)
        paths = [
            self._folder(day)
            for day in set(days)
            if files.exists(self.spark, self._folder(day))
        ]
        for path in paths:
            empty_writer.parquet(path)
        self.on_change()

    def _folder(self, day: date) -> str:
        return f"{self.path}/{self.day_column}={day.isoformat()}"


class DoubleBufferedFolder:
    """A folder whose contents are replaced atomically.

    An in-place overwrite deletes the old data before the new data is written. Instead, writes alternate
    between blue and green slots and commit by recording a version in the target slot. Readers use the
    highest version, so they never see a partial write, and a load can read from the data it replaces.
    """

    _SLOTS = ("blue", "green")
    _COMMIT = "_commit"

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self.on_change: Callable[[], None] = lambda: None

    def commit(self) -> Details | None:
        """Return the `version` and `details` of the latest commit, or None before the first load."""
        commits = [
            Journal(self.spark, f"{self.path}/{slot}").get(self._COMMIT)
            for slot in self._SLOTS
        ]
        return max(
            filter(None, commits), key=lambda commit: commit["version"], default=None
        )

    def location(self) -> str | None:
        """Return the path of the current version, or None before the first load."""
        commit = self.commit()
        return self._folder(commit["version"]) if commit else None

    def exists(self) -> bool:
        """Return whether any load has been committed."""
        return self.commit() is not None

    def publish(self, df: DataFrame, **details) -> None:
        """Write `df` to the inactive slot, then atomically commit the new version along with `details`."""
        commit = self.commit()
        version = commit["version"] + 1 if commit else 0
        df.write.mode("overwrite").parquet(self._folder(version))
        Journal(self.spark, self._folder(version)).record(
            self._COMMIT, {"version": version, "details": details}
        )
        self.on_change()

    def _folder(self, version: int) -> str:
        return f"{self.path}/{self._SLOTS[version % 2]}"


class FullRefreshTable(DoubleBufferedFolder):
    """A table that is fully overwritten on every load."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        sort_key: Sequence[str] = (),
    ):
        super().__init__(spark, path)
        self.schema = as_schema(schema)
        self.sort_key = sort_key

    def ensure(self) -> None:
        """Create the table if it does not exist, preserving any existing rows."""
        if not self.exists():
            self.replace(create_empty_df(self.spark, self.schema))

    def read(self) -> DataFrame:
        """Read the latest committed version of the table."""
        location = self.location()
        return (
            self.spark.read.schema(self.schema).parquet(location)
            if location
            else create_empty_df(self.spark, self.schema)
        )

    def replace(self, df: DataFrame, shuffle: bool = True, **details) -> None:
        """Overwrite the table with `df`, recording `details` in the same commit. Empty input truncates the table."""
        self.publish(
            sort_for_storage(df.select(*self.schema.names), self.sort_key, shuffle),
            **details,
        )
