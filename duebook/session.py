"""Build Spark sessions and run independent jobs concurrently."""

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import suppress
from contextvars import copy_context
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

# These settings only affect performance and display. Results are the same on any session.
RECOMMENDED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

_MAX_CONCURRENT_BRANCHES = 8
_SPLITS_PER_CORE = 12


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a session with the recommended settings. `master` defaults to the one set by spark-submit."""
    builder = SparkSession.builder.appName("duebook").config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def clone_session(spark: SparkSession, settings: Mapping[str, str]) -> SparkSession:
    """Clone the session and apply `settings`, so that one job's overrides never affect other jobs.

    Return the original session if `settings` is empty.
    """
    if not settings:
        return spark
    session = spark.newSession()
    for key, value in spark.conf.getAll.items() - session.conf.getAll.items():
        # A builder can leave application-level settings in a running session, where they have no effect.
        with suppress(AnalysisException):
            session.conf.set(key, value)
    for key, value in settings.items():
        session.conf.set(key, value)
    return session


def bind_to_cloned_session(df: DataFrame, settings: Mapping[str, str]) -> DataFrame:
    """Bind `df` to a session from `clone_session`, so that `settings` apply to all downstream operations."""
    session = clone_session(df.sparkSession, settings)
    dataset_class = session._jvm.org.apache.spark.sql.classic.Dataset
    return DataFrame(
        dataset_class.ofRows(session._jsparkSession, df._jdf.logicalPlan()), session
    )


def build_small_split_session(spark: SparkSession) -> SparkSession:
    """Return a session that splits scans into many more tasks than cores, for reading a few days of a table.

    If the table is not partitioned by day, Spark sizes splits from the whole table, so the requested days end
    up in one or two tasks. Large tables are not affected, since their splits are at the maximum size either way.
    """
    min_partitions = _SPLITS_PER_CORE * spark.sparkContext.defaultParallelism
    return clone_session(
        spark, {"spark.sql.files.minPartitionNum": str(min_partitions)}
    )


def run_concurrently(spark: SparkSession, *branches: Callable[[], Any]) -> list[Any]:
    """Run independent branches concurrently and return their results in argument order.

    Every branch runs to completion even if another fails; the first failure in argument order is then raised.
    """
    with ThreadPoolExecutor(max_workers=_MAX_CONCURRENT_BRANCHES) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(branch))
            for branch in branches
        ]
    return [future.result() for future in futures]
