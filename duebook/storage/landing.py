"""The landing zone: raw extracts partitioned by resource and run date."""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count
from pyspark.sql.types import StructType

from duebook import schemas
from duebook.frames import create_empty_df
from duebook.storage import files
from duebook.storage.measured import write_with_metrics
from duebook.storage.tables import DoubleBufferedFolder

TASKS = "tasks"
PROJECTS = "projects"


class MissingLandingError(LookupError):
    """A run date has no committed extract. Treating it as empty would truncate the current-state table."""


class LandingZone:
    """Parquet folders named `<resource>/run_date=<day>`. Tasks include a `read_no` column for ordering."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def write(self, resource: str, run_date: date, df: DataFrame) -> int:
        """Overwrite the extract for a run date and return its record count.

        The previous extract stays readable until the write commits. An empty extract is still written with its schema.
        """
        return write_with_metrics(
            df, self._folder(resource, run_date).publish, count=count("*")
        )["count"]

    def read(
        self, resource: str, run_date: date, schema: StructType | None = None
    ) -> DataFrame:
        """Read one extract, using `schema` if given and the stored schema otherwise."""
        reader = self.spark.read.schema(schema) if schema else self.spark.read
        df = reader.parquet(self._location(resource, run_date))
        return df.drop("read_no") if resource == TASKS else df

    def run_dates(self, resource: str) -> list[date]:
        """Return the run dates with a committed extract, in ascending order."""
        names = files.list_names(self.spark, f"{self.path}/{resource}")
        days = [
            date.fromisoformat(name.removeprefix("run_date="))
            for name in names
            if name.startswith("run_date=")
        ]
        return [day for day in days if self._folder(resource, day).exists()]

    def task_landings(self, run_dates: Iterable[date] | None = None) -> DataFrame:
        """Read task extracts for the given run dates (all by default), including `run_date` and `read_no`."""
        paths = [
            self._location(TASKS, day)
            for day in (self.run_dates(TASKS) if run_dates is None else run_dates)
        ]
        if not paths:
            return create_empty_df(self.spark, schemas.TASK_LANDINGS)
        reader = self.spark.read.schema(schemas.TASK_LANDINGS).option(
            "basePath", f"{self.path}/{TASKS}"
        )
        return reader.parquet(*paths).select(*schemas.TASK_LANDINGS.names)

    def _folder(self, resource: str, run_date: date) -> DoubleBufferedFolder:
        return DoubleBufferedFolder(
            self.spark, f"{self.path}/{resource}/run_date={run_date.isoformat()}"
        )

    def _location(self, resource: str, run_date: date) -> str:
        if location := self._folder(resource, run_date).location():
            return location
        raise MissingLandingError(
            f"There is no finished landing of {resource} for {run_date}"
        )
