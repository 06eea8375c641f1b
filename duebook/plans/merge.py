"""Incrementally update the current-state table from landings or from the change feed.

The input is read once, and only each task's latest valid row is joined to the table. A target row with
a later timestamp is always kept, which makes both jobs idempotent.
"""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count_if, isnull, lit, struct, when

from duebook.operators.changes import CHANGE_ORDER, is_delete, get_latest_changes
from duebook.operators.documents import flatten_documents
from duebook.operators.ranking import latest_per_key
from duebook.operators.validation import is_valid, with_violations
from duebook.storage.journal import Details
from duebook.storage.scratch import materialize_with_metrics
from duebook.storage.tables import FullRefreshTable, sort_for_storage
from duebook.storage.warehouse import CURRENT_STATE, Warehouse

log = logging.getLogger(__name__)

INSERTED = "inserted"
UPDATED = "updated"
DELETED = "deleted"
IGNORED = "ignored"

_DELETE_SCHEMA = "id bigint, changed_at timestamp, change_id bigint"

# About 80 MB of ids. If more tasks are updated or deleted, fall back to a shuffle join.
_MAX_BROADCAST_IDS = 10_000_000


def upsert_landings(
    warehouse: Warehouse, landings: DataFrame, name: str = "upsert"
) -> Details:
    """Upsert the latest valid document for each task. Nothing is deleted."""
    validated = with_violations(
        flatten_documents(landings, keep=["run_date", "read_no"]), CURRENT_STATE.rules()
    )
    latest, quarantined_count = _stage_latest_valid(
        warehouse, name, validated, ["updated_at", "run_date", "read_no"]
    )
    edits = latest.withColumns(
        {"edited_at": col("updated_at"), "deletes": lit(False), "is_stale": lit(False)}
    )
    return _apply_edits(warehouse, name, edits, quarantined_count)


def merge_changes(
    warehouse: Warehouse, changes: DataFrame, name: str = "merge"
) -> Details:
    """Apply the latest valid change for each task. Deletes skip document validation.

    Deletes are persisted as tombstones, so that a late-arriving older edit in a subsequent merge cannot
    reinsert the task.
    """
    rules = {
        rule: is_violated & ~is_delete()
        for rule, is_violated in CURRENT_STATE.rules().items()
    }
    validated = with_violations(
        flatten_documents(changes, keep=["op", *CHANGE_ORDER]), rules
    )
    latest, quarantined_count = _stage_latest_valid(
        warehouse, name, validated, CHANGE_ORDER
    )

    tombstones = FullRefreshTable(
        warehouse.spark, warehouse.table_path("deleted_tasks"), _DELETE_SCHEMA
    )
    previous_deletes = tombstones.read()
    version = struct(*CHANGE_ORDER)
    edits = latest.join(
        previous_deletes.select("id", version.alias("deleted_as_of")), "id", "left"
    ).withColumns(
        {
            "edited_at": col("changed_at"),
            "deletes": is_delete(),
            "is_stale": col("deleted_as_of") > version,
        }
    )
    counts = _apply_edits(warehouse, name, edits, quarantined_count)
    tombstones.replace(
        get_latest_changes(
            previous_deletes.union(
                latest.filter(is_delete()).select(*tombstones.schema.names)
            )
        )
    )
    return counts


def _stage_latest_valid(
    warehouse: Warehouse, name: str, validated: DataFrame, order_by: Sequence[str]
) -> tuple[DataFrame, int]:
    """Stage each task's latest valid row and quarantine invalid rows, which are keyed separately for deduplication."""
    keyed = validated.withColumn("bad_row", when(~is_valid(), struct(*order_by)))
    staged = warehouse.stage(
        CURRENT_STATE.name,
        name,
        latest_per_key(keyed, ["id", "bad_row"], order_by).drop("bad_row"),
    )
    return staged.filter(is_valid()), warehouse.set_aside(
        CURRENT_STATE.name, name, staged.filter(~is_valid())
    )


def _apply_edits(
    warehouse: Warehouse, name: str, edits: DataFrame, quarantined_count: int
) -> Details:
    """Rewrite the table with one edit per task, ignoring edits marked `is_stale` or older than the target row."""
    table = warehouse.current_state
    target = table.read()
    action = (
        when(col("is_stale") | (col("stored_at") > col("edited_at")), IGNORED)
        .when(isnull("stored_at"), when(col("deletes"), IGNORED).otherwise(INSERTED))
        .otherwise(when(col("deletes"), DELETED).otherwise(UPDATED))
    )
    joined = edits.join(
        target.groupBy("id").agg(F.max("updated_at").alias("stored_at")), "id", "left"
    )
    metrics = {
        kind: count_if(col("effect") == kind)
        for kind in (INSERTED, UPDATED, DELETED, IGNORED)
    }
    actions, counts = materialize_with_metrics(
        joined.select(*target.columns, action.alias("effect")), **metrics
    )
    table.replace(
        merge_rows(target, actions, counts[UPDATED] + counts[DELETED]), shuffle=False
    )

    counts["quarantined"] = quarantined_count
    log.info("Applied %s to %s: %s", name, CURRENT_STATE.name, counts)
    return counts


def merge_rows(
    target: DataFrame, actions: DataFrame, displaced_count: int
) -> DataFrame:
    """Union the unchanged target rows, as read from their files, with the upserted rows sorted by key."""
    ids_to_remove = actions.filter(col("effect").isin(UPDATED, DELETED)).select("id")
    if displaced_count <= _MAX_BROADCAST_IDS:
        ids_to_remove = broadcast(ids_to_remove)
    upserts = actions.filter(col("effect").isin(INSERTED, UPDATED)).drop("effect")
    return target.join(ids_to_remove, "id", "left_anti").unionByName(
        sort_for_storage(upserts, CURRENT_STATE.sort_key)
    )
