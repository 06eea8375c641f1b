"""Joins whose hot keys can be split."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col


def lookup_join(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join rows, in which one key may be very frequent, to a table with one row per key. Null matches null.

    Adaptive execution splits an oversized join partition only if both sides come straight from a
    shuffle and no later step relies on the join's partitioning. Neither holds when the table was just
    grouped by the same keys, which is the usual case. A null-safe join is partitioned by other
    expressions than a grouping, so it gets shuffles of its own. A hot key is then always split,
    unless the table measures small enough to be broadcast.
    """
    renamed = {key: f"_lookup_{key}" for key in keys}
    same_keys = [col(key).eqNullSafe(col(other)) for key, other in renamed.items()]
    return rows.join(table.withColumnsRenamed(renamed), same_keys, how).drop(
        *renamed.values()
    )
