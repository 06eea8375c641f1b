"""Sync catalog tables with the latest warehouse loads so consumers can query them by name."""

from datetime import date

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from duebook.storage.journal import Journal
from duebook.storage.tables import DayPartitionedTable, FullRefreshTable


def quote_literal(text: str) -> str:
    """Escape and quote a SQL string literal for clauses that do not support parameter markers."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


class CatalogRegistrations:
    """Tracks a warehouse's catalog databases. Registrations are stored in the warehouse so every job syncs them."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._journal = Journal(spark, path)

    def add(self, database: str) -> None:
        """Register a database, first creating it if needed to verify that the catalog accepts its name."""
        self._create_database(database)
        if database not in self._journal.entries():
            self._journal.record(database, {})

    def follow_whole(self, table_name: str, table: FullRefreshTable) -> None:
        """Set the table's location to its latest load in every registered database."""
        for database in self._journal.entries():
            self.spark.catalog.refreshTable(
                self._point(database, table_name, table.schema, table.location())
            )

    def follow_days(self, table_name: str, table: DayPartitionedTable) -> None:
        """Sync the table's catalog partitions with its non-empty date partitions in every registered database."""
        for database in self._journal.entries():
            qualified_name = self._point(
                database,
                table_name,
                table.schema,
                table.path,
                f"PARTITIONED BY ({table.day_column})",
            )
            partitions = self.spark.sql(
                "SHOW PARTITIONS IDENTIFIER(:name)", {"name": qualified_name}
            ).collect()
            catalog_days = {
                date.fromisoformat(row[0].partition("=")[2]) for row in partitions
            }
            stored_days = set(table.days())
            changes = ("ADD IF NOT EXISTS", " ", stored_days - catalog_days), (
                "DROP IF EXISTS",
                ", ",
                catalog_days - stored_days,
            )
            for action, separator, days in changes:
                if specs := separator.join(
                    f"PARTITION ({table.day_column} = '{day}')" for day in sorted(days)
                ):
                    self.spark.sql(
                        f"ALTER TABLE IDENTIFIER(:name) {action} {specs}",
                        {"name": qualified_name},
                    )
            self.spark.catalog.refreshTable(qualified_name)

    def _create_database(self, database: str) -> None:
        self.spark.sql(
            "CREATE DATABASE IF NOT EXISTS IDENTIFIER(:name)", {"name": database}
        )

    def _point(
        self,
        database: str,
        table_name: str,
        schema: StructType,
        location: str,
        partition_clause: str = "",
    ) -> str:
        qualified_name = f"{database}.{table_name}"
        if self.spark.catalog.tableExists(qualified_name):
            self.spark.sql(
                f"ALTER TABLE IDENTIFIER(:name) SET LOCATION {quote_literal(location)}",
                {"name": qualified_name},
            )
        else:
            self._create_database(database)
            create_sql = f"CREATE TABLE IDENTIFIER(:name) ({schema.toNullable().toDDL()}) USING parquet {partition_clause}"
            self.spark.sql(
                f"{create_sql} LOCATION {quote_literal(location)}",
                {"name": qualified_name},
            )
        return qualified_name
