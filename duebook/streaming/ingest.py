"""Streaming versions of the daily run's first two steps: page ingestion and snapshot history aggregation."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, isnull, posexplode, when
from pyspark.sql.types import ArrayType, LongType, StringType, StructType

from duebook import schemas
from duebook.operators.documents import SNAPSHOT_GROUP_KEYS, aggregate_snapshot_counts
from duebook.operators.ranking import latest_per_key
from duebook.operators.validation import VIOLATIONS, is_valid, with_violations
from duebook.sources import pages
from duebook.storage.incremental import DailyBatchLog, UpsertTable
from duebook.storage.landing import TASKS
from duebook.storage.warehouse import HISTORY, Warehouse
from duebook.streaming.job import StreamJob

UNUSABLE_RESPONSES = "unusable_responses"


class PageIngest(StreamJob):
    """Ingests task documents from API responses, keeping the valid response with the highest ID for each URL.

    Each page is stored as one row, so a newer page fully replaces an older one even if it is shorter or empty.
    """

    input_schema = schemas.API_RESPONSES

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        self.warehouse = Warehouse(spark, root)
        schema = StructType().add("url", StringType()).add("response_id", LongType())
        schema = schema.add("documents", ArrayType(schemas.TASK_DOCUMENT))
        self._landing = UpsertTable(
            spark, f"{root}/pages", schema, ["url"], precedence=["response_id"]
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        parsed_df = pages.with_page(
            pages.filter_by_resource(stream, TASKS), schemas.TASK_DOCUMENT
        )
        is_failure = isnull("page")
        return parsed_df.withColumns(
            {
                "documents": col("page.results"),
                "failure": when(is_failure, pages.failure_reason()),
                "body": when(is_failure, col("body")),
            }
        ).drop("page")

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        responses_df = self.keep(batch)
        failed_df = responses_df.filter(isnotnull("failure")).drop("documents")
        self.warehouse.set_aside(UNUSABLE_RESPONSES, f"batch={batch_id}", failed_df)
        self._landing.upsert(
            latest_per_key(
                responses_df.filter(isnull("failure")), ["url"], ["response_id"]
            )
        )

    def read(self) -> DataFrame:
        """Return one row per document with all its fields, `url`, `record_no` within the page, and `response_id`."""
        exploded_df = self._landing.read().select(
            "*", posexplode("documents").alias("index", "document")
        )
        return exploded_df.select(
            "url", (col("index") + 1).alias("record_no"), "response_id", "document.*"
        )


class SnapshotHistory(StreamJob):
    """Updates the history table as landing files arrive, even when a date spans multiple batches.

    Each batch stores its own partial counts. Affected dates are re-aggregated from all their partial counts,
    so batch retries are idempotent and late data can update any date.
    """

    input_schema = schemas.TASK_LANDINGS
    columns_used = (
        "read_no",
        "run_date",
        "id",
        "status",
        "due_date",
        "owner",
        "project",
    )

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        self.warehouse = Warehouse(spark, root)
        schema_with_violations = StructType(list(HISTORY.schema)).add(
            VIOLATIONS, StringType()
        )
        self._pieces = DailyBatchLog(
            spark, f"{root}/pieces", schema_with_violations, col("snapshot_date")
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.select(*self.columns_used)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        days = self._pieces.append(
            with_violations(aggregate_snapshot_counts(batch), HISTORY.rules()), batch_id
        )
        invalid_df = self._pieces.read(days, batch_id).filter(~is_valid())
        self.warehouse.set_aside(HISTORY.name, f"batch={batch_id}", invalid_df)

        grouped = (
            self._pieces.read(days).filter(is_valid()).groupBy(*SNAPSHOT_GROUP_KEYS)
        )
        sum_exprs = [
            F.sum(name).alias(name) for name in ("task_count", "overdue_count")
        ]
        self.warehouse.history.replace_days(grouped.agg(*sum_exprs))

    def read(self) -> DataFrame:
        """Read the snapshot history table."""
        return self.warehouse.history.read()
