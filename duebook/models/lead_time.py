"""Predict how many days a task takes from creation to completion."""

from datetime import date

from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    datediff,
    expm1,
    greatest,
    least,
    lit,
    log1p,
    percentile_approx,
    unix_micros,
)

from duebook.functions.dates import DAY_US, utc_date, utc_midnight
from duebook.functions.tasks import is_done
from duebook.models.features import log_scale_days, tokens, build_vectorizer
from duebook.operators.joins import lookup_join
from duebook.operators.ranking import latest_per_key
from duebook.storage.scratch import materialize

# The only task columns that the model uses as inputs.
INPUT_COLUMNS = ("title", "owner_id", "created_at", "due_date")

_WORD_BUCKETS = 512

# Shrinkage strength: a word or an owner with this many examples gets half of its observed effect.
_PRIOR_EXAMPLES = 20.0


def predict_lead_times(tasks: DataFrame, cutoff: date) -> DataFrame:
    """Train on the tasks completed before `cutoff` and return `predicted_days` for all other tasks."""
    is_done_before_cutoff = is_done() & (col("updated_at") < utc_midnight(lit(cutoff)))
    finished = tasks.filter(is_done_before_cutoff)
    candidates = latest_per_key(
        tasks.filter(~is_done_before_cutoff).select("id", *INPUT_COLUMNS),
        ["id"],
        INPUT_COLUMNS,
    )
    unfinished = candidates.join(finished.select("id").distinct(), "id", "left_anti")
    return LeadTimeModel(finished).predict(unfinished).select("id", "predicted_days")


class LeadTimeModel:
    """A lead time model trained on finished tasks, with lead time measured from `created_at` to `updated_at`.

    A ridge regression on the log lead time estimates multiplicative effects for title words and planned
    duration. Per-owner effects are then estimated from the residuals, which scales to any number of
    owners. Lead times are long-tailed, so the model predicts the median rather than the mean.
    Planned durations are capped at `max_planned_days`.
    """

    def __init__(self, finished: DataFrame, max_planned_days: int = 365):
        self._longest_days = max_planned_days
        lead_days = (unix_micros("updated_at") - unix_micros("created_at")) / DAY_US
        label = log1p(greatest(lead_days, lit(0))).alias("label")
        examples = finished.filter(lead_days.isNotNull()).select(*INPUT_COLUMNS, label)
        examples = materialize(_with_features(examples, max_planned_days))
        num_examples, self._lowest, self._highest = examples.agg(
            count("*"), F.min("label"), F.max("label")
        ).first()

        self._regression = None
        if self._lowest != self._highest:
            ridge = LinearRegression(
                regParam=_PRIOR_EXAMPLES / num_examples,
                standardization=False,
                solver="normal",
            )
            self._regression = ridge.fit(examples)
            fitted = self._regression.transform(examples)
            residual = col("label") - col("prediction")
            self._to_median = fitted.agg(percentile_approx(residual, 0.5)).first()[0]
            owner_effect = F.sum(residual) / (count("*") + _PRIOR_EXAMPLES)
            self._paces = materialize(
                fitted.groupBy("owner_id").agg(owner_effect.alias("pace"))
            )

    def predict(self, tasks: DataFrame) -> DataFrame:
        """Add `predicted_days`, clamped to the range of lead times in the training data."""
        if self._regression is None:
            return tasks.withColumn("predicted_days", expm1(lit(self._lowest or 0.0)))
        featurized = _with_features(tasks, self._longest_days)
        scored = self._regression.transform(featurized).select(
            *tasks.columns, "prediction"
        )
        prediction = col("prediction") + coalesce("pace", lit(0.0)) + self._to_median
        days = expm1(least(greatest(prediction, lit(self._lowest)), lit(self._highest)))
        return lookup_join(scored, self._paces, ["owner_id"], "left").select(
            *tasks.columns, days.alias("predicted_days")
        )


def _with_features(tasks: DataFrame, max_planned_days: int) -> DataFrame:
    planned_days = datediff("due_date", utc_date("created_at"))
    numeric_cols = {
        "planned_days": log_scale_days(planned_days, max_planned_days),
        "has_plan": planned_days.isNotNull().cast("double"),
    }
    raw_features = tasks.withColumns({"tokens": tokens("title"), **numeric_cols})
    return (
        build_vectorizer(list(numeric_cols), _WORD_BUCKETS)
        .transform(raw_features)
        .select(*tasks.columns, "features")
    )
