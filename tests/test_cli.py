"""End-to-end CLI tests, from saved API pages to the dashboard."""

import json
from pathlib import Path

import pytest

from duebook.catalog import discover_queries
from duebook.cli import main
from duebook.plans.change_log import change_log_table


@pytest.fixture
def run(spark, capsys):
    def run_command(command: str) -> str:
        main(command.split())
        return capsys.readouterr().out

    return run_command


def test_daily_pipeline_runs_from_saved_pages_to_dashboard(
    spark, run, warehouse, odd_folder, tmp_path
):
    warehouse_arg = f"--warehouse {warehouse.root}"
    report = json.loads(
        run(
            f"sync {warehouse_arg} --run-date 2026-07-16 --pages {odd_folder}/api_pages.parquet --allow-gaps"
        )
    )
    assert sum(report["stage_current_state"].values()) == report["land"]["records"]

    run(f"drop-days {warehouse_arg} 2026-07-16")
    assert json.loads(run(f"catch-up {warehouse_arg}")) == ["2026-07-16"]
    assert warehouse.history.read().count() == report["publish_history"]["rows"]

    run(f"dashboard {warehouse_arg} --output {tmp_path}/dashboard")
    totals_by_dataset = dict(
        spark.read.parquet(f"{tmp_path}/dashboard")
        .groupBy("dataset")
        .sum("amount")
        .collect()
    )
    assert totals_by_dataset["matrix"] == report["publish_current_state"]["rows"]


def test_extract_leaves_no_checkpoint_files(spark, run, warehouse, odd_folder):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    files_before = set(checkpoint_dir.glob("*/*"))
    source_args = (
        f"--run-date 2026-07-16 --pages {odd_folder}/api_pages.parquet --allow-gaps"
    )
    assert (
        json.loads(
            run(
                f"extract --warehouse {warehouse.root} {source_args} --resource projects"
            )
        )["records"]
        > 0
    )
    assert set(checkpoint_dir.glob("*/*")) == files_before


def test_list_command_describes_every_query(run):
    assert [line.partition(": ")[0] for line in run("list").splitlines()] == list(
        discover_queries()
    )
