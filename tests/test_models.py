"""Evaluate the models on held-out data and check for data leakage."""

from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, when

from duebook import defaults, schemas
from duebook.models import queries
from duebook.models.finish_forecast import forecast_finish
from duebook.models.lead_time import predict_lead_times
from duebook.models.overdue_forecast import forecast_overdue
from duebook.models.risk import score_overdue_risk
from duebook.models.segments import segment_owners
from duebook.models.suggestion import suggest_projects
from duebook.sources import folder
from duebook.sql import with_shared_ctes
from tests.builders import (
    timestamp_at,
    make_df,
    group,
    july,
    landings,
    stored_task,
    task,
)
from tests.comparison import assert_same_table, run_sql, to_sorted_tuples

CUTOFF = "TIMESTAMPTZ '2026-06-16 00:00:00+00'"


@pytest.fixture(scope="module")
def data(sample_data) -> str:
    return str(sample_data / "sf0.1")


def query_shared_tables(data_dir: str, query: str) -> pd.DataFrame:
    return run_sql(data_dir, with_shared_ctes(query)).to_pandas()


def table(df) -> pd.DataFrame:
    return df.toArrow().to_pandas()


def test_risk_model_ranks_overdue_tasks_higher_without_leakage(spark, data):
    scores = queries.overdue_risk_model(spark, data)
    as_of_df = folder.landings(spark, data).where(
        col("run_date") <= defaults.RISK_SCORING_DAY
    )
    assert_same_table(score_overdue_risk(as_of_df, defaults.RISK_SCORING_DAY), scores)

    scores = table(scores)
    due_soon_sql = """SELECT id FROM sighted
        WHERE run_date = '2026-07-08' AND status <> 'done' AND due_date - run_date BETWEEN 0 AND 6"""
    assert sorted(scores.id) == sorted(query_shared_tables(data, due_soon_sql).id)
    overdue = scores.id.isin(
        query_shared_tables(
            data, "SELECT id FROM sighted WHERE run_date = '2026-07-15' AND overdue"
        ).id
    )
    roc_auc = (scores.risk.rank()[overdue].mean() - (overdue.sum() + 1) / 2) / (
        ~overdue
    ).sum()
    assert roc_auc >= 0.63
    assert abs(scores.risk.mean() - overdue.mean()) < 0.1


def test_lead_time_model_beats_median_baseline_without_leakage(spark, data):
    predictions_df = queries.lead_time_model(spark, data)
    masked_status = when(
        col("updated_at") < timestamp_at(days=-15), col("status")
    ).otherwise("todo")
    masked_df = folder.current_state(spark, data).withColumn("status", masked_status)
    assert_same_table(
        predict_lead_times(masked_df, defaults.TRAINING_CUTOFF), predictions_df
    )

    completed = query_shared_tables(
        data,
        f"""SELECT id, (epoch(updated_at) - epoch(created_at)) / 86400 AS lead_days, updated_at < {CUTOFF} AS known
        FROM raw_tasks WHERE status = 'done'""",
    )
    held_out = completed.merge(table(predictions_df), on="id")
    assert len(held_out) >= 500 and not held_out.known.any()
    baseline_mae = (
        (held_out.lead_days - completed.lead_days[completed.known].median())
        .abs()
        .mean()
    )
    assert (
        held_out.lead_days - held_out.predicted_days
    ).abs().mean() <= 0.9 * baseline_mae


def test_project_suggestions_are_accurate_without_leakage(spark, data):
    suggestions_df = queries.project_suggestion(spark, data)
    is_training = col("created_at") < timestamp_at(days=-15)
    masked_df = folder.current_state(spark, data).withColumn(
        "project_id", when(is_training, col("project_id"))
    )
    assert_same_table(
        suggest_projects(masked_df.drop("project_name"), defaults.TRAINING_CUTOFF),
        suggestions_df,
    )

    held_out = query_shared_tables(
        data, "SELECT id, project_id FROM raw_tasks WHERE project_id IS NOT NULL"
    ).merge(table(suggestions_df))
    assert len(held_out) >= 500
    assert (held_out.project_id == held_out.suggested_project_id).mean() >= 0.7


def test_segments_are_compact_and_assign_owners_to_nearest_centroid(spark, data):
    owners = table(queries.owner_segments(spark, data))
    features = np.column_stack(
        [np.log(owners.task_count), owners.done_share, owners.overdue_share]
    )
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    centroids = np.array(
        [features[owners.segment == segment].mean(axis=0) for segment in range(4)]
    )
    squared_distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == owners.segment).mean() >= 0.95
    assert ((features - centroids[owners.segment]) ** 2).sum() <= 0.45 * (
        features**2
    ).sum()


@pytest.mark.parametrize("light_owners", [[1], [1, 2]])
def test_segmentation_handles_fewer_distinct_profiles_than_segments(
    spark, light_owners
):
    rows = [
        stored_task(owner_id=owner_id, due_date=date(2026, 1, 1))
        for owner_id in light_owners
    ]
    rows += [stored_task(owner_id=3, status="done")] * 2
    segments_df = segment_owners(
        make_df(spark, rows, schemas.CURRENT_STATE), defaults.AS_OF
    )
    assert dict(segments_df.select("owner_id", "segment").collect()) == {
        **dict.fromkeys(light_owners, 0),
        3: 1,
    }


def test_overdue_forecast_intervals_cover_actuals_without_leakage(spark, data):
    forecast_df = queries.overdue_forecast(spark, data)
    as_of_df = folder.history(spark, data).where(
        col("snapshot_date") <= defaults.FORECAST_ORIGIN
    )
    assert_same_table(forecast_overdue(as_of_df, defaults.FORECAST_ORIGIN), forecast_df)

    actuals = query_shared_tables(
        data,
        """SELECT project_id, snapshot_date AS forecast_date, sum(overdue_count)::BIGINT AS total
        FROM daily_task_snapshot GROUP BY 1, 2""",
    )
    backtest = table(forecast_df).merge(actuals, how="left").fillna({"total": 0})
    baseline_mae = (backtest.total - backtest.last_overdue).abs().mean()
    assert (
        backtest.total - backtest.forecast_overdue
    ).abs().mean() <= 1.4 * baseline_mae
    assert backtest.total.between(backtest.range_low, backtest.range_high).mean() >= 0.7
    assert (backtest.range_high - backtest.range_low).mean() <= 6 * baseline_mae


def test_finish_forecast_extrapolates_constant_rates(spark):
    def make_daily_tasks(done: int) -> list[dict]:
        tasks = [
            task(n, project={"id": 1}, status="done" if n < done else "todo")
            for n in range(30 + done // 2)
        ]
        return [*tasks, task(99, project={"id": 2})]

    landings_df = landings(
        spark, {july(day): make_daily_tasks(done=2 * (day - 1)) for day in (1, 2, 4, 6)}
    )
    steady, stalled = sorted(
        forecast_finish(
            landings_df, make_df(spark, [], schemas.SNAPSHOT), july(9)
        ).collect()
    )
    assert (
        steady.as_of,
        steady.open_tasks,
        steady.arrivals_per_day,
        steady.completions_per_day,
    ) == (july(6), 25, 1, 2)
    assert (
        steady.finish_earliest < steady.finish_likely == july(19) < steady.finish_latest
    )
    assert (
        steady.backlog_empty_earliest
        < steady.backlog_empty_likely
        == july(31)
        < steady.backlog_empty_latest
    )
    assert steady.outlook == "shrinking"
    assert (stalled.outlook, stalled.finish_likely) == ("stalled", None)


def test_finish_forecast_intervals_are_calibrated_in_backtest(spark, data):
    backtest = table(queries.finish_forecast_backtest(spark, data)).query(
        "outcome != 'undecided'"
    )
    coverage_by_target = (backtest.outcome == "within").groupby(backtest.target)
    assert len(coverage_by_target) == 2 and coverage_by_target.size().min() >= 30
    assert coverage_by_target.mean().between(0.7, 0.95).all()


def test_old_history_affects_forecasts_and_risk_scores(spark):
    old_dates = [date(2025, 1, day) for day in (1, 2, 9)]

    def make_history_df(count: int, **fields):
        counts = zip(old_dates, (0, count, 2 * count))
        rows = [
            group(day, task_count=1 + total, overdue_count=total, **fields)
            for day, total in counts
        ]
        return make_df(
            spark,
            [*rows, group(july(1), task_count=9, overdue_count=2)],
            schemas.SNAPSHOT,
        )

    def compute_risk_scores(finished: int):
        due_tasks = [task(task_id, due_date="2025-01-03") for task_id in range(10)]
        tasks_by_date = {
            old_dates[1]: due_tasks,
            old_dates[2]: due_tasks[finished:],
            july(1): [task(20, due_date="2026-07-02")],
        }
        return to_sorted_tuples(
            score_overdue_risk(
                landings(
                    spark, tasks_by_date | {july(8): [task(due_date="2026-07-09")]}
                ),
                july(8),
            )
        )

    assert to_sorted_tuples(
        forecast_overdue(make_history_df(0), july(1))
    ) != to_sorted_tuples(forecast_overdue(make_history_df(2), july(1)))
    open_task_df = landings(spark, {july(1): [task()]})
    slow, fast = (
        forecast_finish(
            open_task_df, make_history_df(count, status="done"), july(1)
        ).first()
        for count in (1, 50)
    )
    assert fast.finish_likely < slow.finish_likely
    assert compute_risk_scores(finished=8) < compute_risk_scores(finished=2)


def test_forecast_completion_rates_match_the_following_week(spark, data):
    as_of = date(2026, 7, 8)
    actuals = query_shared_tables(
        data,
        f"""SELECT a.project_key AS project_id, count(*) AS completed
        FROM sighted AS a LEFT JOIN sighted AS b ON b.id = a.id AND b.run_date = '{as_of}'
        WHERE a.run_date = '{as_of + timedelta(days=7)}' AND a.status = 'done' AND b.status IS DISTINCT FROM 'done'
        GROUP BY 1""",
    )
    forecast = table(queries.project_finish_forecast(spark, data, as_of))
    projects = forecast.merge(actuals, how="left").fillna({"completed": 0})
    predicted_completions = 7 * projects.completions_per_day
    assert predicted_completions.sum() == pytest.approx(
        projects.completed.sum(), rel=0.2
    )
    assert predicted_completions.corr(projects.completed) > 0.8


@pytest.mark.parametrize(
    ("query", "is_sound"),
    [
        (queries.overdue_risk_model, "risk BETWEEN 0 AND 1"),
        (queries.lead_time_model, "predicted_days BETWEEN 0 AND 1000"),
        (
            queries.project_suggestion,
            "suggested_project_id IS NOT NULL AND confidence BETWEEN 0 AND 1",
        ),
        (queries.owner_segments, "segment BETWEEN 0 AND 3"),
        (
            queries.overdue_forecast,
            "range_low >= 0 AND forecast_overdue BETWEEN range_low AND range_high",
        ),
        (
            queries.project_finish_forecast,
            "coalesce(finish_earliest BETWEEN as_of + 1 AND finish_latest, true)",
        ),
    ],
)
def test_models_handle_edge_case_tiny_and_empty_tables(
    spark, sample_data, odd_folder, empty_folder, query, is_sound
):
    assert all(
        is_valid
        for (is_valid,) in query(spark, str(sample_data / "sf0.001"))
        .selectExpr(is_sound)
        .collect()
    )
    assert {
        is_valid
        for (is_valid,) in query(spark, odd_folder).selectExpr(is_sound).collect()
    } == {True}
    assert query(spark, empty_folder).isEmpty()


def test_models_return_defaults_without_training_data(spark):
    new_task_df = make_df(
        spark, [stored_task(created_at=timestamp_at())], schemas.CURRENT_STATE
    )
    assert predict_lead_times(new_task_df, july(1)).collect() == [(1, 0.0)]
    assert suggest_projects(new_task_df, july(1)).collect() == [(1, None, None)]
    first_landing_df = landings(spark, {july(1): [task(due_date="2026-07-02")]})
    assert score_overdue_risk(first_landing_df, july(1)).collect() == [
        (1, july(2), 0.5)
    ]
