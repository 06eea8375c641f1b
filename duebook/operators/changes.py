"""Constants and helpers shared by all change feed consumers."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from duebook.functions import ColumnOrName
from duebook.operators.ranking import latest_per_key

CREATE = "create"
UPDATE = "update"
DELETE = "delete"

# Sort order for a task's changes. The change id is only a tiebreaker, since it reflects publish order.
CHANGE_ORDER = ("changed_at", "change_id")


def is_delete() -> Column:
    """Return whether the change is a delete. The result is never null."""
    return col("op").eqNullSafe(DELETE)


def deduplicate_changes(changes: DataFrame, *columns: ColumnOrName) -> DataFrame:
    """Return distinct changes with their `change_id` and the given columns. Deduplication starts map-side."""
    return changes.select("change_id", *columns).distinct()


def get_latest_changes(changes: DataFrame) -> DataFrame:
    """Return the latest change for each task."""
    return latest_per_key(changes, ["id"], CHANGE_ORDER)
