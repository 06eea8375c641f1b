"""Data quality checks for the daily full extracts."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    date_sub,
    explode,
    isnull,
    lead,
    lit,
    struct,
    when,
    xxhash64,
)

from duebook.functions.dates import parse_date, parse_timestamp
from duebook.functions.numbers import sum_where
from duebook.functions.text import comparison_key
from duebook.operators.days import LoadedDays
from duebook.operators.documents import flatten_documents, aggregate_snapshot_counts
from duebook.operators.validation import VIOLATIONS, is_valid, with_violations
from duebook.storage.warehouse import CURRENT_STATE, HISTORY, TableSpec

_ID_FIELDS = ("id", "owner.id", "project.id")
_TEXT_FIELDS = (
    "title",
    "description",
    "status",
    "due_date",
    "owner.email",
    "owner.full_name",
    "project.name",
    "created_at",
    "updated_at",
)


def profile_landings(landings: DataFrame) -> DataFrame:
    """Compute null, empty-string, invalid and exact distinct counts per run date and field.

    Values are aggregated before validation, so each distinct date or timestamp is parsed only once.
    """
    string_cols = [
        col(path).cast("string").alias(_flatten_field_path(path)) for path in _ID_FIELDS
    ]
    string_cols += [
        comparison_key(path).alias(_flatten_field_path(path)) for path in _TEXT_FIELDS
    ]
    values = landings.select("run_date", *string_cols).unpivot(
        "run_date", None, "field", "value"
    )
    values = values.groupBy("run_date", "field", "value").agg(count("*").alias("rows"))

    field, value = col("field"), col("value")
    is_invalid = (value != "") & (
        when(
            field.isin([_flatten_field_path(path) for path in _ID_FIELDS]),
            value.startswith("-"),
        )
        .when(field == "due_date", parse_date(value).isNull())
        .when(field.isin("created_at", "updated_at"), parse_timestamp(value).isNull())
    )
    return values.groupBy("run_date", "field").agg(
        F.sum("rows").alias("row_count"),
        sum_where(value.isNull(), "rows").alias("null_count"),
        sum_where(value == "", "rows").alias("empty_count"),
        sum_where(is_invalid, "rows").alias("invalid_count"),
        count("value").alias("distinct_count"),
    )


def detect_pagination_drift(landings: DataFrame) -> DataFrame:
    """Find tasks that a run read more than once, or skipped although they appear in earlier and later runs."""
    reads = landings.select(
        "id", "run_date", _document_digest().alias("digest")
    ).groupBy("id", "run_date")
    reads = reads.agg(
        count("*").alias("reads"), count_distinct("digest").alias("variants")
    )

    # Forward-fill each observation over the run dates before the task's next observation.
    next_seen = lead("run_date").over(Window.partitionBy("id").orderBy("run_date"))
    intervals = reads.withColumn("until", coalesce(date_sub(next_seen, 1), "run_date"))
    task_days = intervals.withColumn(
        "day", explode(LoadedDays.of(landings, "run_date").between("run_date", "until"))
    )

    is_skipped = col("day") != col("run_date")
    return task_days.filter(is_skipped | (col("reads") > 1)).select(
        col("day").alias("run_date"),
        "id",
        when(is_skipped, "skipped")
        .when(col("variants") > 1, "conflicting")
        .otherwise("repeated")
        .alias("issue"),
        when(is_skipped, 0).otherwise(col("reads")).alias("read_count"),
        when(is_skipped, 0).otherwise(col("variants")).alias("variant_count"),
    )


def preview_quarantine(landings: DataFrame) -> DataFrame:
    """Count the documents that each table's load would quarantine, by run date and violated rules."""

    def count_quarantined(
        table: TableSpec, df: DataFrame, count_expr: Column
    ) -> DataFrame:
        invalid_rows = with_violations(df, table.rules()).filter(~is_valid())
        grouped = invalid_rows.groupBy(
            "run_date", lit(table.name).alias("table_name"), VIOLATIONS
        )
        return grouped.agg(count_expr.alias("document_count"))

    snapshot_counts = aggregate_snapshot_counts(landings).withColumn(
        "run_date", col("snapshot_date")
    )
    tasks = flatten_documents(landings, keep=["run_date"])
    return count_quarantined(HISTORY, snapshot_counts, F.sum("task_count")).unionByName(
        count_quarantined(CURRENT_STATE, tasks, count("*"))
    )


def _document_digest() -> Column:
    """Return a 128-bit hash of the whole document, so that only 16 bytes are shuffled in its place.

    Spark's hash functions skip nulls, so a null flag for each field is hashed as well.
    """
    fields = [*_ID_FIELDS, *_TEXT_FIELDS]
    null_flags = [isnull(path) for path in (*fields, "owner", "project")]
    return struct(*[xxhash64(lit(seed), *null_flags, *fields) for seed in (1, 2)])


def _flatten_field_path(path: str) -> str:
    return path.replace(".", "_")
