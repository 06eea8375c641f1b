"""Named queries that run the audits against a data directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from duebook.audits import feed, landings, responses, tables
from duebook.defaults import AS_OF
from duebook.sources import folder


def page_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the outcome of every saved API response."""
    return responses.audit_pages(folder.api_responses(spark, data_dir))


def page_chain_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each saved listing is complete, or where its pagination breaks or loops."""
    return responses.audit_pagination_links(folder.api_responses(spark, data_dir))


def schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the fields and JSON types returned by the task API with the declared schema."""
    return responses.detect_schema_drift(folder.api_responses(spark, data_dir))


def landing_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the fields of each daily landing."""
    return landings.profile_landings(folder.landings(spark, data_dir))


def paging_drift_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find tasks that a paginated extract duplicated or skipped."""
    return landings.detect_pagination_drift(folder.landings(spark, data_dir))


def quarantine_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the documents that each table's load would quarantine, by run date and reason."""
    return landings.preview_quarantine(folder.landings(spark, data_dir))


def feed_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate, late and out-of-order events in the change feed per day."""
    return feed.compute_feed_lateness(folder.changes(spark, data_dir))


def feed_landing_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find tasks that differ between the change feed and a full extract."""
    return feed.find_feed_landing_mismatches(
        folder.changes(spark, data_dir), folder.landings(spark, data_dir)
    )


def branch_reconciliation(
    spark: SparkSession, data_dir: str, day: date = AS_OF
) -> DataFrame:
    """Find groups whose counts differ between the independently loaded current-state and history tables."""
    return tables.reconcile_tasks_with_history(
        folder.current_state(spark, data_dir), folder.history(spark, data_dir), day
    )


def history_load_audit(
    spark: SparkSession, data_dir: str, tolerance: float = 0.1
) -> DataFrame:
    """Check each history snapshot for signs of a duplicate, conflicting or partial load."""
    return tables.audit_history_loads(folder.history(spark, data_dir), tolerance)


def repeated_task_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate task ids in the current-state table."""
    return tables.find_duplicate_tasks(folder.current_state(spark, data_dir))


def label_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find dashboard labels that are shared by multiple projects or cannot be selected."""
    return tables.find_label_collisions(folder.current_state(spark, data_dir))
