"""Maintain the owner dimension from the owner records embedded in tasks."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count_distinct,
    isnotnull,
    lit,
    max_by,
    struct,
    when,
)

from duebook.operators.days import distinct_days
from duebook.storage.scratch import materialize_with_metrics
from duebook.storage.tables import DayPartitionedTable, FullRefreshTable
from duebook.storage.warehouse import Warehouse

_IDENTITY_COLUMNS = ("owner_id", "email", "full_name")
_DAILY_SCHEMA = (
    "owner_id bigint, email string, full_name string, last_seen date, last_read bigint"
)
_IDENTITIES_SCHEMA = "owner_id bigint, email string, full_name string, first_seen date, last_seen date, last_read bigint"
_OWNERS_SCHEMA = (
    "owner_id bigint, email string, full_name string, email_count bigint, first_seen date, last_seen date, "
    "current_tasks bigint"
)


class OwnerDimension:
    """Dimension table with each owner's latest known email and name, and first and last seen dates.

    A separate identities table holds every email and name seen for an owner, because a distinct email count
    cannot be updated from the count alone. That table only uses min and max aggregates, so landings may be
    upserted in any order. Reprocessing a day may retract a value, so in that case the table is rebuilt
    from small daily aggregates.
    """

    def __init__(self, warehouse: Warehouse):
        self._daily = DayPartitionedTable(
            warehouse.spark,
            warehouse.table_path("owner_days"),
            _DAILY_SCHEMA,
            "last_seen",
            [],
        )
        self._identities = FullRefreshTable(
            warehouse.spark,
            warehouse.table_path("owner_identities"),
            _IDENTITIES_SCHEMA,
        )
        self._owners = FullRefreshTable(
            warehouse.spark, warehouse.table_path("owners"), _OWNERS_SCHEMA
        )

    def read(self) -> DataFrame:
        """Return one row per owner ever seen."""
        return self._owners.read()

    def upsert(self, landings: DataFrame) -> None:
        """Upsert one or more complete landings, replacing any previously loaded data for those days."""
        days = distinct_days(landings, "run_date")
        if not days:
            return
        owner_records = landings.filter(isnotnull("owner.id")).select(
            col("owner.id").alias("owner_id"),
            "owner.email",
            "owner.full_name",
            "run_date",
            "read_no",
            "id",
        )
        latest_day = max(self._record_identities(owner_records, days))
        if latest_day in days:
            current_records = owner_records.filter(col("run_date") == latest_day)
            task_counts = current_records.groupBy("owner_id").agg(
                count_distinct("id").alias("tasks")
            )
        else:
            task_counts = self._owners.read().select(
                "owner_id", col("current_tasks").alias("tasks")
            )
        owners = _owners(self._identities.read()).join(task_counts, "owner_id", "left")
        self._owners.replace(
            owners.withColumn("current_tasks", coalesce("tasks", lit(0)))
        )

    def _record_identities(
        self, owner_records: DataFrame, days: list[date]
    ) -> set[date]:
        """Update the daily and identities tables for `days`, and return all days upserted so far."""
        daily = owner_records.groupBy(
            *_IDENTITY_COLUMNS, col("run_date").alias("last_seen")
        ).agg(F.max("read_no").alias("last_read"))
        daily, metrics = materialize_with_metrics(daily, days=collect_set("last_seen"))
        self._daily.replace_days(daily, shuffle=False)
        self._daily.drop_days(set(days) - set(metrics["days"]))

        commit = self._identities.commit()
        loaded_days = (
            set(map(date.fromisoformat, commit["details"]["days"])) if commit else set()
        )
        existing = self._identities.read()
        merge_inputs = (
            (existing, daily)
            if loaded_days.isdisjoint(days)
            else (existing.limit(0), self._daily.read())
        )
        self._identities.replace(
            _merge_identities(*merge_inputs),
            days=sorted(map(str, loaded_days.union(days))),
        )
        return loaded_days.union(days)


def _merge_identities(existing: DataFrame, daily: DataFrame) -> DataFrame:
    combined = existing.unionByName(daily.withColumn("first_seen", col("last_seen")))
    merged = combined.groupBy(*_IDENTITY_COLUMNS).agg(
        F.min("first_seen").alias("first_seen"),
        F.max(struct("last_seen", "last_read")).alias("last"),
    )
    return merged.select(*_IDENTITY_COLUMNS, "first_seen", "last.*")


def _owners(identities: DataFrame) -> DataFrame:
    def latest_non_null(column: str) -> Column:
        return max_by(
            column, when(isnotnull(column), struct("last_seen", "last_read"))
        ).alias(column)

    return identities.groupBy("owner_id").agg(
        latest_non_null("email"),
        latest_non_null("full_name"),
        count_distinct("email").alias("email_count"),
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
    )
