"""All-or-nothing loads: one invalid document rejects that day's load and leaves the existing data unchanged."""

import logging
from datetime import date
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, isnotnull, isnull, struct, when

from duebook.operators.documents import flatten_documents
from duebook.operators.validation import VIOLATIONS, Rules, violated_rule_names
from duebook.plans.loads import landed_on, refresh_history
from duebook.session import bind_to_cloned_session, clone_session, run_concurrently
from duebook.storage.warehouse import CURRENT_STATE, HISTORY, Warehouse

log = logging.getLogger(__name__)

REJECTED_DOCUMENTS = "rejected_documents"

_STAGING_PARTITION_COLUMNS = ["run_date", "verdict"]
_STAGING_SETTINGS = {
    # A Spark task writes few partitions, so it can keep a writer open for each. Above this limit, Spark sorts instead.
    "spark.sql.maxConcurrentOutputFileWriters": "32",
    # Each open writer buffers a row group, and publishing sorts an input split, so both are kept small.
    "parquet.block.size": str(4 << 20),
    "spark.sql.files.maxPartitionBytes": str(4 << 20),
    # Only the DataSource V2 Parquet reader can push counts down to the file footers.
    "spark.sql.sources.useV1SourceList": "",
    "spark.sql.parquet.aggregatePushdown": "true",
}


class LoadResult(NamedTuple):
    """The result of loading one day into one table. `tasks_after` is read back from the table."""

    run_date: date
    table_name: str
    document_count: int
    bad_count: int
    accepted: bool
    tasks_after: int


LOAD_RESULT_SCHEMA = "run_date date, table_name string, document_count bigint, bad_count bigint, accepted boolean, tasks_after bigint"


def _shared_rules() -> Rules:
    """Return the rules common to both tables. All rules expect a flattened, typed row with its source `document`."""
    return {
        "missing_status": isnull("status"),
        "missing_owner_id": isnull("owner_id"),
        "missing_owner_email": isnull("owner_email"),
        "negative_owner_id": col("owner_id") < 0,
        "negative_project_id": col("project_id") < 0,
        "unreadable_due_date": (col("document.due_date") != "") & isnull("due_date"),
    }


def _history_rules() -> Rules:
    is_incomplete = isnotnull("document.project") & (
        isnull("project_id") | isnull("project_name")
    )
    return {**_shared_rules(), "incomplete_project": is_incomplete}


def _current_state_rules() -> Rules:
    return {
        **_shared_rules(),
        "missing_id": isnull("id"),
        "negative_id": col("id") < 0,
        "missing_title": isnull("title"),
        "missing_description": isnull("description"),
        "unreadable_created_at": isnull("created_at"),
        "unreadable_updated_at": isnull("updated_at"),
    }


def load_strictly(
    warehouse: Warehouse, landings: DataFrame, name: str = "strict"
) -> list[LoadResult]:
    """Load each landed day, oldest first, accepting or rejecting it independently for each of the two tables.

    All days are validated and staged in one pass. Invalid documents are quarantined under `name`, with
    their rule violations for each table. Days without violations are then published.
    """
    rules = {HISTORY.name: _history_rules(), CURRENT_STATE.name: _current_state_rules()}
    staged = _stage(warehouse, _validate_documents(landings, rules))
    warehouse.set_aside(
        REJECTED_DOCUMENTS,
        name,
        staged.filter(col("verdict") == "bad").select("rejected.*"),
    )

    violations = warehouse.quarantined(REJECTED_DOCUMENTS, name).select(
        "run_date", VIOLATIONS
    )
    by_day = (
        staged.groupBy(_STAGING_PARTITION_COLUMNS)
        .count()
        .unionByName(violations, allowMissingColumns=True)
        .groupBy("run_date")
    )
    invalid_counts = [
        count_if(col(VIOLATIONS)[table] != "").alias(table) for table in rules
    ]
    days = sorted(
        by_day.agg(F.sum("count").alias("documents"), *invalid_counts).collect()
    )

    load_jobs = partial(_load_history, warehouse, landings, days), partial(
        _load_current_state, warehouse, staged, days
    )
    return sorted(
        result
        for results in run_concurrently(warehouse.spark, *load_jobs)
        for result in results
    )


def _validate_documents(landings: DataFrame, rules: dict[str, Rules]) -> DataFrame:
    """Return each document's current-state row and `verdict`. Invalid documents are also kept raw in `rejected`."""
    flattened = flatten_documents(
        landings.withColumn("document", struct("*")), keep=["run_date", "document"]
    )
    violations = struct(
        *[
            violated_rule_names(table_rules).alias(table)
            for table, table_rules in rules.items()
        ]
    )
    is_invalid = violated_rule_names(_history_rules() | _current_state_rules()) != ""
    validation_status = when(is_invalid, "bad").otherwise("good")
    rejected = when(is_invalid, col("document").withField(VIOLATIONS, violations))
    return flattened.withColumns(
        {"verdict": validation_status, "rejected": rejected}
    ).drop("document")


def _stage(warehouse: Warehouse, validated: DataFrame) -> DataFrame:
    """Stage the rows partitioned by `run_date` and `verdict`, so that later steps can prune partitions."""
    staging = Warehouse(
        clone_session(warehouse.spark, _STAGING_SETTINGS), warehouse.root
    )
    return staging.stage(
        CURRENT_STATE.name,
        "strict",
        bind_to_cloned_session(validated, _STAGING_SETTINGS),
        by_day=_STAGING_PARTITION_COLUMNS,
    )


def _load_history(
    warehouse: Warehouse, landings: DataFrame, days: list[Row]
) -> list[LoadResult]:
    """Load all accepted days in one batch, since history partitions are independent."""
    refresh_history(
        warehouse, landings, [day.run_date for day in days if not day[HISTORY.name]]
    )
    history = warehouse.history.read(day.run_date for day in days)
    task_counts = dict(
        history.groupBy("snapshot_date").agg(F.sum("task_count")).collect()
    )
    return [
        _build_load_result(day, HISTORY.name, task_counts.get(day.run_date, 0))
        for day in days
    ]


def _load_current_state(
    warehouse: Warehouse, staged: DataFrame, days: list[Row]
) -> list[LoadResult]:
    """Overwrite the table with each accepted day. Only the last write is retained, so only it is sorted across files."""
    table = warehouse.current_state
    accepted_days = [day.run_date for day in days if not day[CURRENT_STATE.name]]

    table.ensure()
    task_count = None
    results = []
    for day in days:
        if day.run_date in accepted_days:
            table.replace(
                landed_on(staged, [day.run_date]),
                shuffle=day.run_date == accepted_days[-1],
            )
        if day.run_date in accepted_days or task_count is None:
            task_count = table.read().count()
        results.append(_build_load_result(day, CURRENT_STATE.name, task_count))
    return results


def _build_load_result(day: Row, table: str, tasks_after: int) -> LoadResult:
    result = LoadResult(
        day.run_date, table, day.documents, day[table], day[table] == 0, tasks_after
    )
    log.info("%s", result)
    return result
