"""Score open tasks due this week by their risk of becoming overdue."""

from datetime import date

from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    collect_set,
    count,
    date_add,
    datediff,
    isnotnull,
    lit,
    when,
)

from duebook.functions.dates import utc_date
from duebook.functions.tasks import is_done, is_open, is_overdue
from duebook.models.features import log_scale_days, build_vectorizer
from duebook.models.lead_time import INPUT_COLUMNS, LeadTimeModel
from duebook.operators.days import LoadedDays
from duebook.operators.documents import flatten_documents, get_daily_observations
from duebook.operators.ranking import top_per_group
from duebook.storage.scratch import materialize, materialize_with_metrics

_STATUS_BUCKETS = 128

# Precision of the prior on each weight (L2 regularization). Shrinks the weights of rare statuses toward zero.
_PRIOR_PRECISION = 3.0


def score_overdue_risk(
    landings: DataFrame, scoring_day: date, days: int = 7, max_days: int = 365
) -> DataFrame:
    """Predict the `risk` that each task open on `scoring_day` and due within `days` is overdue after that period.

    Trains a logistic regression on all earlier landings; later ones are never read. Each label comes from
    the landing `days` later, or from the scoring day's landing if that is earlier, and this horizon is a
    feature. The other features are the task's status, age, idle time and predicted lead time, with all
    durations capped at `max_days`. Tasks due after the horizon are additional training examples, labelled
    by whether they stayed open. If the training set is empty or has only one class, every risk is 0.5.
    """
    flattened = flatten_documents(
        landings.filter(col("run_date") <= scoring_day), keep=["run_date", "read_no"]
    )
    tasks, metrics = materialize_with_metrics(
        get_daily_observations(flattened, *INPUT_COLUMNS, "status", "updated_at"),
        days=collect_set("run_date"),
    )
    loaded_days = LoadedDays(metrics["days"])
    is_scoring_day = col("run_date") == scoring_day
    label_date = coalesce(
        loaded_days.after(date_add("run_date", days - 1)), loaded_days.last()
    )
    label_date = when(is_scoring_day, date_add("run_date", days)).otherwise(label_date)

    lead_time_model = LeadTimeModel(
        top_per_group(tasks.filter(is_done()), ["id"], ["run_date"], 1), max_days
    )
    not_yet_due = tasks.filter(
        is_open() & (col("due_date") >= col("run_date"))
    ).withColumn("judged_on", label_date)
    not_yet_due = not_yet_due.filter(col("judged_on") > col("run_date"))
    features = materialize(
        _with_features(lead_time_model.predict(not_yet_due), max_days)
    )
    to_score = features.filter(is_scoring_day & col("due_soon"))

    outcome = (
        "id",
        col("run_date").alias("judged_on"),
        is_overdue("run_date").alias("overdue_then"),
    )
    label = isnotnull("overdue_then") & (col("overdue_then") | ~col("due_soon"))
    training = features.filter(~is_scoring_day).join(
        tasks.filter(is_open()).select(*outcome), ["id", "judged_on"], "left"
    )
    training, label_stats = materialize_with_metrics(
        training.select("features", label.cast("double").alias("label")),
        count=count("*"),
        mean=avg("label"),
    )
    if label_stats["mean"] in (None, 0, 1):
        return to_score.select("id", "due_date", lit(0.5).alias("risk"))

    glm = GeneralizedLinearRegression(
        family="binomial", regParam=_PRIOR_PRECISION / label_stats["count"], tol=0.01
    )
    return (
        glm.fit(training)
        .transform(to_score)
        .select("id", "due_date", col("prediction").alias("risk"))
    )


def _with_features(tasks: DataFrame, max_days: int) -> DataFrame:
    durations = {
        "age_days": datediff("run_date", utc_date("created_at")),
        "idle_days": datediff("run_date", utc_date("updated_at")),
        "usual_days": col("predicted_days"),
        "span_days": datediff("judged_on", "run_date"),
    }
    numeric_features = {
        name: log_scale_days(duration, max_days) for name, duration in durations.items()
    }
    numeric_features["due_soon"] = col("due_date") < col("judged_on")
    features = tasks.withColumns({"tokens": array("status"), **numeric_features})
    vectors = build_vectorizer(list(numeric_features), _STATUS_BUCKETS).transform(
        features
    )
    return vectors.select(
        "id", "run_date", "judged_on", "due_date", "due_soon", "features"
    )
