"""Forecast each project's overdue count, with a prediction interval."""

from datetime import date

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    date_add,
    datediff,
    explode,
    get,
    greatest,
    least,
    lit,
    percentile_approx,
    sequence,
    sqrt,
)

from duebook.operators.days import LoadedDays
from duebook.reports.trends import daily_project_totals
from duebook.storage.scratch import materialize


def forecast_overdue(
    history: DataFrame,
    origin: date,
    horizon_days: int = 7,
    coverage: float = 0.8,
    max_delta: float = 3.0,
) -> DataFrame:
    """Return the forecast and interval for the `horizon_days` after `origin`, for each project with rows on that day.

    Over any horizon, a fraction of a project's other open tasks becomes overdue and a fraction of its
    overdue tasks is cleared. A single project's series is too short to estimate these two rates, so they
    are pooled across projects, with deltas scaled by the square root of the level to stabilize the variance
    of the counts. Residual quantiles give the prediction interval. Every day up to the origin is used. When
    fitting, scaled deltas are clamped to +/- `max_delta` so that a bad load cannot distort the rates.
    """
    totals = materialize(
        daily_project_totals(history.filter(col("snapshot_date") <= origin))
    )
    deltas = materialize(
        _compute_scaled_deltas(
            totals, LoadedDays.of(totals, "snapshot_date"), horizon_days
        )
    )

    rates = _lookup_by_horizon(_fit_rates(deltas, max_delta), horizon_days, width=2)
    expected_delta = sum(
        rates[index] * predictor for index, predictor in enumerate(_stock_columns())
    )
    probabilities = [(1 - coverage) / 2, 0.5, (1 + coverage) / 2]
    residual_quantiles = deltas.groupBy("ahead").agg(
        percentile_approx(col("move") - expected_delta, probabilities)
    )
    quantiles = _lookup_by_horizon(
        dict(residual_quantiles.collect()), horizon_days, width=3
    )

    def forecast_quantile(index: int) -> Column:
        return greatest(
            col("overdue_count")
            + (expected_delta + quantiles[index]) * _scale_factor(),
            lit(0.0),
        )

    origin_totals = totals.filter(col("snapshot_date") == origin)
    return origin_totals.withColumn(
        "ahead", explode(sequence(lit(1), lit(horizon_days)))
    ).select(
        "project_id",
        date_add("snapshot_date", "ahead").alias("forecast_date"),
        col("overdue_count").alias("last_overdue"),
        forecast_quantile(1).alias("forecast_overdue"),
        forecast_quantile(0).alias("range_low"),
        forecast_quantile(2).alias("range_high"),
    )


def _scale_factor() -> Column:
    return sqrt(F.abs("overdue_count") + 1)


def _stock_columns() -> list[Column]:
    """Return the two scaled predictors: the counts of open tasks not yet overdue and of overdue tasks."""
    return [
        (col("open_count") - col("overdue_count")) / _scale_factor(),
        col("overdue_count") / _scale_factor(),
    ]


def _compute_scaled_deltas(
    totals: DataFrame, loaded_days: LoadedDays, horizon_days: int
) -> DataFrame:
    """Compute the scaled overdue change (`move`) to each loaded day within `horizon_days`. Missing rows count as 0."""
    future_dates = loaded_days.between(
        date_add("snapshot_date", 1), date_add("snapshot_date", horizon_days)
    )
    future_totals = totals.selectExpr(
        "project_id", "snapshot_date AS later_date", "overdue_count AS later_count"
    )
    pairs = totals.withColumn("later_date", explode(future_dates)).join(
        future_totals, ["project_id", "later_date"], "left"
    )
    return pairs.select(
        datediff("later_date", "snapshot_date").alias("ahead"),
        "open_count",
        "overdue_count",
        (
            (coalesce("later_count", lit(0)) - col("overdue_count")) / _scale_factor()
        ).alias("move"),
    )


def _fit_rates(deltas: DataFrame, max_delta: float) -> dict[int, list[float]]:
    """Fit least-squares rates for each horizon by solving the normal equations, built from six sums."""
    delta = least(greatest("move", lit(-max_delta)), lit(max_delta))
    equations = [
        array(*[F.sum(predictor * term) for term in (*_stock_columns(), delta)])
        for predictor in _stock_columns()
    ]
    sums = {
        horizon: np.array(rows)
        for horizon, *rows in deltas.groupBy("ahead").agg(*equations).collect()
    }
    return {
        horizon: np.linalg.lstsq(rows[:, :-1], rows[:, -1], rcond=1e-9)[0].tolist()
        for horizon, rows in sums.items()
    }


def _lookup_by_horizon(
    values_by_horizon: dict[int, list[float]], horizon_days: int, width: int
) -> Column:
    """Look up the values for each row's horizon (`ahead`), forward-filling horizons missing from the history."""
    table = [[0.0] * width]
    for horizon in range(1, horizon_days + 1):
        table.append(values_by_horizon.get(horizon, table[-1]))
    return get(lit(table), "ahead")
