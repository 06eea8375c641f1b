"""Reports about task owners."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    isnotnull,
    lag,
    lit,
    row_number,
    struct,
    when,
)

from duebook.functions.dates import parse_date, utc_date
from duebook.functions.tasks import is_open, is_overdue
from duebook.operators.components import connected_components
from duebook.operators.days import LoadedDays
from duebook.operators.documents import get_daily_observations
from duebook.operators.joins import lookup_join
from duebook.operators.ranking import top_per_group
from duebook.storage.scratch import materialize


def owner_workload(
    tasks: DataFrame, as_of: date, due_soon_days: int = 7, stale_days: int = 30
) -> DataFrame:
    """Count each owner's open, overdue, due-soon and stale tasks."""
    count_conditions = {
        "task_count": lit(True),
        "open_count": is_open(),
        "overdue_count": is_overdue(as_of),
        "due_soon_count": is_open()
        & col("due_date").between(as_of, as_of + timedelta(days=due_soon_days - 1)),
        "stale_count": is_open()
        & (utc_date("updated_at") < as_of - timedelta(days=stale_days)),
    }
    # Pre-aggregate by email so the large aggregation stays hash-based; selecting the latest email requires a sort.
    partial_counts = tasks.groupBy(
        "owner_id",
        "owner_email",
        when(is_open(), col("project_id")).alias("open_project"),
    ).agg(
        *[
            count_if(condition).alias(name)
            for name, condition in count_conditions.items()
        ],
        F.max("updated_at").alias("updated_at"),
        F.min(when(is_overdue(as_of), col("due_date"))).alias("oldest_due_date"),
    )
    return partial_counts.groupBy("owner_id").agg(
        F.max(struct("updated_at", "owner_email"))["owner_email"].alias("owner_email"),
        *[F.sum(name).alias(name) for name in count_conditions],
        count_distinct("open_project").alias("project_count"),
        F.min("oldest_due_date").alias("oldest_due_date"),
    )


def top_overdue_owners(history: DataFrame, top_n: int = 3) -> DataFrame:
    """Return the `top_n` owners by overdue count per day and project, with each owner's share of the total."""
    group_keys = ["snapshot_date", "project_id"]
    owners = history.groupBy(*group_keys, "owner_id").agg(
        F.max("owner_email").alias("owner_email"),
        F.sum("overdue_count").alias("overdue_count"),
    )
    owners = materialize(owners.filter(col("overdue_count") > 0))
    top_owners = top_per_group(
        owners, group_keys, [desc("overdue_count"), "owner_id"], top_n
    )
    totals = owners.groupBy(*group_keys).agg(F.sum("overdue_count").alias("total"))
    share = (col("overdue_count") / col("total")).alias("overdue_share")
    return top_owners.join(totals, group_keys).select(
        *group_keys, "place", "owner_id", "owner_email", "overdue_count", share
    )


def owner_overdue_streaks(history: DataFrame) -> DataFrame:
    """Find streaks of consecutive loaded days on which an owner had overdue tasks in a project.

    A missed pipeline run does not break a streak.
    """
    loaded_days = LoadedDays.of(history, "snapshot_date")
    group_keys = ["owner_id", "project_id"]
    daily_totals = history.filter(col("overdue_count") != 0).groupBy(
        *group_keys, "snapshot_date"
    )
    daily_totals = daily_totals.agg(F.sum("overdue_count").alias("overdue")).filter(
        col("overdue") > 0
    )

    # Gaps and islands: the day index and row number both increment within a streak, so their difference identifies it.
    owner_project_window = Window.partitionBy(*group_keys).orderBy("snapshot_date")
    streak_id = loaded_days.count_through("snapshot_date") - row_number().over(
        owner_project_window
    )
    streaks = daily_totals.withColumn("streak", streak_id).groupBy(
        *group_keys, "streak"
    )
    return streaks.agg(
        F.min("snapshot_date").alias("start_date"),
        F.max("snapshot_date").alias("end_date"),
        count("*").cast("int").alias("snapshot_days"),
        F.max("overdue").alias("peak_overdue"),
        (F.max("snapshot_date") == loaded_days.last()).alias("ongoing"),
    ).drop("streak")


def owner_handoffs(landings: DataFrame) -> DataFrame:
    """Count task reassignments between landings per owner pair, including how many were already overdue."""
    observations = get_daily_observations(
        landings,
        col("owner.id").alias("to_owner_id"),
        is_overdue("run_date", parse_date("due_date")).alias("overdue"),
    ).filter(col("to_owner_id") >= 0)
    task_window = Window.partitionBy("id").orderBy("run_date")
    owner_pairs = observations.withColumns(
        {
            "from_owner_id": lag("to_owner_id").over(task_window),
            "was_overdue": lag("overdue").over(task_window),
        }
    )
    handoffs = owner_pairs.filter(col("from_owner_id") != col("to_owner_id"))
    return handoffs.groupBy("from_owner_id", "to_owner_id").agg(
        count("*").alias("handoff_count"),
        count_distinct("id").alias("task_count"),
        count_if("was_overdue").alias("overdue_count"),
        F.max("run_date").alias("last_handoff"),
    )


def owner_project_clusters(tasks: DataFrame, as_of: date) -> DataFrame:
    """Cluster owners connected by open tasks in shared projects, and report each cluster's size and workload.

    Each owner adds an edge from their lowest project ID to each of their projects. The graph therefore
    has only project nodes, with one edge per owner-project pair rather than one per pair of owners.
    """
    open_tasks = tasks.filter(is_open() & isnotnull("project_id"))
    workload_aggs = [
        count("*").alias("open_count"),
        count_if(is_overdue(as_of)).alias("overdue_count"),
    ]
    workload_sums = [
        F.sum(name).alias(name) for name in ("open_count", "overdue_count")
    ]
    owner_projects = materialize(
        open_tasks.groupBy("owner_id", "project_id").agg(*workload_aggs)
    )
    owners = owner_projects.groupBy("owner_id").agg(
        F.min("project_id").alias("node"), *workload_sums
    )

    edges = lookup_join(
        owner_projects.select("owner_id", "project_id"),
        owners.select("owner_id", "node"),
        ["owner_id"],
    )
    components = materialize(
        connected_components(
            edges.select(col("node").alias("a"), col("project_id").alias("b"))
        )
    )

    members = lookup_join(owners, components, ["node"], "left").withColumn(
        "component", coalesce("component", "node")
    )
    clusters = members.groupBy("component").agg(
        F.min("owner_id").alias("cluster_id"),
        count("*").alias("owner_count"),
        *workload_sums,
    )
    clusters = clusters.join(
        components.groupBy("component").agg(count("*").alias("projects")),
        "component",
        "left",
    )
    return lookup_join(
        members.select("owner_id", "component"), clusters, ["component"]
    ).select(
        "owner_id",
        "cluster_id",
        "owner_count",
        coalesce("projects", lit(1)).alias("project_count"),
        "open_count",
        "overdue_count",
    )
