"""A temporary warehouse for running jobs on copies of tables."""

from pyspark.sql import SparkSession

from duebook.session import run_concurrently
from duebook.sources import folder
from duebook.storage.scratch import scratch_path
from duebook.storage.warehouse import CURRENT_STATE, HISTORY, TableSpec, Warehouse


def create_scratch_warehouse(
    spark: SparkSession, data_dir: str, *tables_to_copy: TableSpec
) -> Warehouse:
    """Create a temporary warehouse seeded with copies of the given tables from the data folder."""
    warehouse = Warehouse(spark, scratch_path(spark, "warehouse"))
    tasks = warehouse.current_state
    history = warehouse.history
    copy_jobs = {
        CURRENT_STATE.name: lambda: tasks.replace(
            folder.current_state(spark, data_dir), shuffle=False
        ),
        HISTORY.name: lambda: history.replace_days(
            folder.history(spark, data_dir), shuffle=False
        ),
    }
    run_concurrently(spark, *[copy_jobs[table.name] for table in tables_to_copy])
    return warehouse
