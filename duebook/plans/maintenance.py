"""Maintenance jobs for the snapshot history. Each is idempotent and rewrites only the affected partitions."""

import logging
from collections.abc import Iterable, Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_distinct, lit, xxhash64

from duebook.frames import create_df_from_tuples
from duebook.storage.warehouse import HISTORY, Warehouse

log = logging.getLogger(__name__)

RECENT = "recent"
WEEKLY = "weekly"
DROPPED = "dropped"


def drop_days(warehouse: Warehouse, days: Iterable[date]) -> None:
    """Drop the history partitions for the given days, ignoring any that do not exist."""
    days = sorted(set(days))
    warehouse.history.drop_days(days)
    log.info("Dropped from %s: %s", HISTORY.name, ", ".join(map(str, days)))


def plan_retention(days: Sequence[date], recent_days: int) -> dict[date, str]:
    """Map days to actions: keep `recent_days` calendar days up to the latest, and each week's last day before that."""
    latest = max(days, default=None)
    older_days = sorted(
        day for day in days if latest - day >= timedelta(days=recent_days)
    )
    last_per_week = set({day.isocalendar()[:2]: day for day in older_days}.values())
    return dict.fromkeys(days, RECENT) | {
        day: WEEKLY if day in last_per_week else DROPPED for day in older_days
    }


def apply_retention(warehouse: Warehouse, recent_days: int = 28) -> DataFrame:
    """Downsample old history to one snapshot per week, and return each day's row counts before and after."""
    rows_before = dict(
        warehouse.history.read().groupBy("snapshot_date").count().collect()
    )
    actions = plan_retention(list(rows_before), recent_days)
    drop_days(warehouse, [day for day, action in actions.items() if action == DROPPED])

    plan_rows = [(day, action, rows_before[day]) for day, action in actions.items()]
    before = create_df_from_tuples(
        warehouse.spark,
        plan_rows,
        "snapshot_date date, action string, rows_before bigint",
    )
    after = (
        warehouse.history.read()
        .groupBy("snapshot_date")
        .agg(F.count("*").alias("rows_after"))
    )
    return before.join(after, "snapshot_date", "left").withColumn(
        "rows_after", coalesce("rows_after", lit(0))
    )


def repair_repeats(warehouse: Warehouse) -> DataFrame:
    """Remove exact duplicate rows, such as those left by a retried load, and return each day's totals."""
    history = warehouse.history.read()
    # Identical rows have identical hashes, so shuffling only the hashes finds every day that may contain duplicates.
    daily_stats = history.groupBy("snapshot_date").agg(
        *_total_aggregates("before"), count_distinct(xxhash64("*")).alias("hashes")
    )
    stats_rows = daily_stats.collect()
    candidates = {
        row.snapshot_date: row.rows_before
        for row in stats_rows
        if row.hashes < row.rows_before
    }

    affected_days = []
    if candidates:
        staged = warehouse.stage(
            HISTORY.name, "repair", warehouse.history.read(candidates).distinct()
        )
        affected_days = [
            day
            for day, count in staged.groupBy("snapshot_date").count().collect()
            if count < candidates[day]
        ]
        warehouse.history.replace_days(
            staged.filter(col("snapshot_date").isin(affected_days))
        )
        log.info("Repaired %d days of %s", len(affected_days), HISTORY.name)

    after = (
        warehouse.history.read()
        .groupBy("snapshot_date")
        .agg(*_total_aggregates("after"))
    )
    report = create_df_from_tuples(
        warehouse.spark, stats_rows, daily_stats.schema
    ).join(after, "snapshot_date")
    rewritten = col("snapshot_date").isin(affected_days).alias("rewritten")
    return report.select(
        "snapshot_date",
        "rows_before",
        "rows_after",
        "overdue_before",
        "overdue_after",
        rewritten,
    )


def _total_aggregates(suffix: str) -> list[Column]:
    return [
        F.count("*").alias(f"rows_{suffix}"),
        F.sum("overdue_count").alias(f"overdue_{suffix}"),
    ]
