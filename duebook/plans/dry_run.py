"""Dry-run the daily sync on an extract without modifying the real tables."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame

from duebook.frames import create_df_from_tuples
from duebook.plans.copies import create_scratch_warehouse
from duebook.plans.daily_sync import sync_day
from duebook.plans.extract import land_saved
from duebook.session import run_concurrently
from duebook.storage.landing import TASKS
from duebook.storage.warehouse import CURRENT_STATE, HISTORY, TableSpec

LANDING = "landing"

_REPORT_SCHEMA = "setting string, target string, rows_before bigint, rows_after bigint, column_names string"


def dry_run(responses: DataFrame, data_dir: str, run_date: date) -> DataFrame:
    """Report the row counts and columns that loading `responses` would produce in the landing and both tables.

    Runs two scenarios: `existing`, on copies of the data folder's tables, and `fresh`, on an empty
    warehouse. This reveals problems in advance, such as an empty extract truncating the current-state table.
    """
    spark = responses.sparkSession

    def run_scenario(scenario: str, *tables_to_copy: TableSpec) -> list[tuple]:
        warehouse = create_scratch_warehouse(spark, data_dir, *tables_to_copy)
        readers = {
            CURRENT_STATE.name: warehouse.current_state.read,
            HISTORY.name: warehouse.history.read,
        }
        counts_before = {target: read().count() for target, read in readers.items()}
        counts_before[LANDING] = warehouse.landing.task_landings().count()

        sync_day(warehouse, run_date, partial(land_saved, responses))
        outputs = {target: read() for target, read in readers.items()}
        outputs[LANDING] = warehouse.landing.read(TASKS, run_date)
        return [
            (scenario, name, counts_before[name], df.count(), ",".join(df.columns))
            for name, df in outputs.items()
        ]

    existing, fresh = run_concurrently(
        spark,
        partial(run_scenario, "existing", CURRENT_STATE, HISTORY),
        partial(run_scenario, "fresh"),
    )
    return create_df_from_tuples(spark, existing + fresh, _REPORT_SCHEMA)
