"""Compare sketch estimates with exact results."""

import math

import pytest
from pyspark.sql.functions import col, lit, struct, when

from duebook.sketches import distinct, distributions, queries
from duebook.sql import with_shared_ctes
from tests.builders import DAY
from tests.comparison import run_sql, to_sorted_tuples


@pytest.fixture(params=["sample", "odd", "empty"])
def data(request, sample_data, odd_folder, empty_folder) -> str:
    return {
        "sample": str(sample_data / "sf0.1"),
        "odd": odd_folder,
        "empty": empty_folder,
    }[request.param]


def index_by_key(result) -> dict:
    return {row[:2]: row[2:] for row in to_sorted_tuples(result)}


def compute_exact_results(data_dir: str, query: str) -> dict:
    return index_by_key(run_sql(data_dir, with_shared_ctes(query)))


def is_close(estimate: int, truth: int) -> bool:
    return abs(estimate - truth) <= max(2, 0.05 * truth)


def test_distinct_overdue_tasks(spark, data):
    exact = compute_exact_results(
        data,
        """SELECT date_trunc('week', run_date)::DATE AS week_start, project_key, count(*), count(DISTINCT id)
        FROM landed WHERE overdue GROUP BY CUBE (week_start, project_key) HAVING count(*) > 0""",
    )
    estimates = index_by_key(queries.approx_overdue_tasks(spark, data))
    assert estimates.keys() == exact.keys()
    for key, (row_count, task_count) in estimates.items():
        assert row_count == exact[key][0] and is_close(task_count, exact[key][1])


def test_rolling_active_owners(spark, data):
    exact = compute_exact_results(
        data,
        """SELECT project_key, day, count(DISTINCT changed_at::DATE), count(DISTINCT id), count(DISTINCT owner_id)
        FROM (SELECT DISTINCT project_key, changed_at::DATE AS day FROM changed) JOIN changed USING (project_key)
        WHERE day - changed_at::DATE BETWEEN 0 AND 6 GROUP BY project_key, day""",
    )
    estimates = index_by_key(queries.approx_rolling_active_owners(spark, data))
    assert estimates.keys() == exact.keys()
    for key, (active_days, *counts) in estimates.items():
        assert active_days == exact[key][0] and all(
            map(is_close, counts, exact[key][1:])
        )


def test_overdue_percentiles(spark, data):
    exact = compute_exact_results(
        data,
        """SELECT run_date, project_key, list_sort(list(run_date - due_date))
        FROM landed WHERE overdue GROUP BY run_date, ROLLUP (project_key)""",
    )
    estimates = index_by_key(queries.approx_overdue_percentiles(spark, data))
    assert estimates.keys() == exact.keys()
    for key, (count, *percentiles) in estimates.items():
        (ages,) = exact[key]
        assert count == len(ages)
        for quantile, age in zip((0.5, 0.9, 0.99), percentiles):
            assert (
                age
                in ages[
                    max(math.floor((quantile - 0.01) * count) - 1, 0) : math.ceil(
                        (quantile + 0.01) * count
                    )
                ]
            )


def test_recurring_titles(spark, data):
    exact = compute_exact_results(
        data,
        """SELECT run_date, title, (sum(count(*)) OVER (PARTITION BY run_date))::BIGINT, count(*)
        FROM task_landings WHERE title IS NOT NULL GROUP BY run_date, title""",
    )
    estimates = index_by_key(queries.approx_recurring_titles(spark, data))
    assert estimates.keys() >= {
        key for key, (total, count) in exact.items() if count >= 0.005 * total
    }
    for key, (total, estimate) in estimates.items():
        assert (
            total == exact[key][0]
            and exact[key][1] >= 0.004 * total
            and abs(estimate - exact[key][1]) <= 0.001 * total
        )


def test_error_bounds_hold_when_input_exceeds_sketch_capacity(spark):
    bucket = col("id") % 1000
    title = (
        when(bucket < 5, "just frequent")
        .when(bucket < 8, "too rare")
        .otherwise(col("id").cast("string"))
    )
    constants = {
        "run_date": lit(DAY),
        "status": lit("todo"),
        "due_date": lit("2026-07-01"),
    }
    landings_df = spark.range(400_000).withColumns(
        {**constants, "title": title, "project": struct(lit(1).alias("id"))}
    )

    [(_, frequent_title, _, count)] = distributions.recurring_titles(
        landings_df
    ).collect()
    assert frequent_title == "just frequent" and abs(count - 2000) <= 400
    estimates = distinct.distinct_overdue_tasks(
        distinct.overdue_summaries(landings_df)
    ).collect()
    assert all(is_close(row.distinct_tasks, 400_000) for row in estimates)
