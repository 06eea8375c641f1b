"""Suggest a project for new tasks and for tasks without one."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    explode_outer,
    greatest,
    isnotnull,
    lit,
    struct,
)

from duebook.functions.dates import utc_midnight
from duebook.models.features import tokens
from duebook.operators.joins import lookup_join
from duebook.operators.ranking import latest_per_key
from duebook.storage.scratch import materialize

# Smoothing pseudocount of misclassifications added to each feature, so rare features get lower confidence.
_PRIOR_MISSES = 1.0


def suggest_projects(tasks: DataFrame, cutoff: date) -> DataFrame:
    """Return a `suggested_project_id` and `confidence` for tasks with no project or created on or after `cutoff`.

    The model is a decision list (Yarowsky, ACL 1994). Each feature (the owner, or a token from the title
    or description) predicts the project it co-occurs with most often, and each task uses its
    highest-confidence rule. A classifier would need a weight per feature and project; this needs one row
    per feature, so training and inference run as joins for any number of projects. The largest project
    is the fallback.
    """
    is_training = isnotnull("project_id") & (
        col("created_at") < utc_midnight(lit(cutoff))
    )
    training = tasks.filter(is_training)
    frequency = count("*").alias("times")
    confidence = (F.max("times") / (F.sum("times") + _PRIOR_MISSES)).alias("confidence")
    rule = struct(
        confidence,
        F.max(struct("times", "project_id"))["project_id"].alias("project_id"),
    ).alias("rule")
    cooccurrences = (
        training.select("project_id", _explode_features())
        .filter(isnotnull("clue"))
        .groupBy("clue", "project_id")
        .agg(frequency)
    )
    rules = materialize(cooccurrences.groupBy("clue").agg(rule))
    majority_rule = training.groupBy("project_id").agg(frequency).agg(rule).first().rule
    fallback_rule = struct(*map(lit, majority_rule)).cast(rules.schema["rule"].dataType)

    input_columns = ["owner_id", "title", "description"]
    candidates = latest_per_key(
        tasks.filter(~is_training).select("id", *input_columns), ["id"], input_columns
    )
    to_score = candidates.join(training.select("id").distinct(), "id", "left_anti")
    matched_rules = lookup_join(
        to_score.select("id", _explode_features()), rules, ["clue"], "left"
    )
    best_rules = matched_rules.groupBy("id").agg(
        greatest(F.max("rule"), fallback_rule).alias("best")
    )
    return best_rules.select(
        "id", col("best.project_id").alias("suggested_project_id"), "best.confidence"
    )


def _explode_features() -> Column:
    """Explode a task's features into one row each, or a single null if it has none."""
    return explode_outer(
        tokens(concat_ws(" ", "title", "description"), owner="owner_id")
    ).alias("clue")
