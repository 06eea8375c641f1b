"""Reports about projects."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    count_if,
    isnotnull,
    lag,
    lead,
    lit,
    posexplode,
)
from pyspark.sql.types import BooleanType, StructType

from duebook import schemas
from duebook.functions.dates import utc_date, week_start
from duebook.functions.tasks import (
    NO_PROJECT_ID,
    is_done,
    is_open,
    is_overdue,
    project_key,
)
from duebook.operators.documents import project_columns
from duebook.operators.ranking import latest_per_key
from duebook.sources import pages
from duebook.storage.landing import PROJECTS

_PROJECT_RECORD_SCHEMA = StructType(list(schemas.PROJECT)).add(
    "is_active", BooleanType()
)


def project_portfolio(responses: DataFrame, tasks: DataFrame, as_of: date) -> DataFrame:
    """Full outer join the projects listed by the API with each project's task workload."""
    usable_pages = pages.get_latest_usable_pages(
        pages.filter_by_resource(responses, PROJECTS), _PROJECT_RECORD_SCHEMA
    )
    records = usable_pages.select(
        "response_id", posexplode("page.results").alias("index", "record")
    )
    records = records.select(
        "response_id", "index", *project_columns(col("record")), "record.is_active"
    )
    listed_projects = latest_per_key(
        records.filter(isnotnull("project_id")),
        ["project_id"],
        ["response_id", "index"],
    )

    count_aggs = {
        "task_count": F.count("*"),
        "open_count": count_if(is_open()),
        "overdue_count": count_if(is_overdue(as_of)),
        "owner_count": count_distinct("owner_id"),
    }
    workload = tasks.filter(isnotnull("project_id")).groupBy("project_id")
    workload = workload.agg(
        *[count.alias(name) for name, count in count_aggs.items()],
        F.max("updated_at").alias("last_activity"),
    )
    return listed_projects.join(workload, "project_id", "full").select(
        "project_id",
        isnotnull("response_id").alias("listed"),
        "project_name",
        "is_active",
        *[coalesce(name, lit(0)).alias(name) for name in count_aggs],
        "last_activity",
    )


def project_name_history(history: DataFrame, landings: DataFrame) -> DataFrame:
    """Return the periods in which each project's name was unchanged, to trace renames in reports grouped by name."""
    observations = history.select(
        col("snapshot_date").alias("day"), "project_id", "project_name"
    ).unionByName(landings.select(col("run_date").alias("day"), *project_columns()))
    valid_names = observations.filter(
        (col("project_id") > NO_PROJECT_ID) & isnotnull("project_name")
    ).distinct()
    daily_names = valid_names.groupBy("project_id", "day").agg(
        F.max("project_name").alias("project_name")
    )

    project_window = Window.partitionBy("project_id").orderBy("day")
    renames = daily_names.withColumns(
        {
            "previous_name": lag("project_name").over(project_window),
            "previous_day": lag("day").over(project_window),
            "final_day": F.max("day").over(Window.partitionBy("project_id")),
        }
    ).filter(~col("project_name").eqNullSafe(col("previous_name")))
    period_end = lead("previous_day").over(project_window)
    return renames.select(
        "project_id",
        col("day").alias("first_seen"),
        coalesce(period_end, "final_day").alias("last_seen"),
        "project_name",
        "previous_name",
        period_end.isNull().alias("is_latest"),
    )


def creation_cohorts(tasks: DataFrame, as_of: date) -> DataFrame:
    """Summarize task outcomes by creation week and project."""
    cohorts = tasks.groupBy(
        week_start(utc_date("created_at")).alias("cohort_week"), project_key()
    ).agg(
        F.count("*").alias("created_count"),
        count_if(is_done()).alias("done_count"),
        count_if(is_overdue(as_of)).alias("overdue_count"),
    )
    return cohorts.withColumns(
        {
            "done_share": col("done_count") / col("created_count"),
            "created_to_date": F.sum("created_count").over(
                Window.partitionBy("project_id").orderBy("cohort_week")
            ),
        }
    )
