"""Materialize intermediate results on shared storage so they survive executor loss."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import count, count_if

from duebook.storage import files
from duebook.storage.measured import write_with_metrics

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_scope_folder: ContextVar[str | None] = ContextVar("scope_folder", default=None)


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in single-process local mode."""
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")


def shared_folder(spark: SparkSession) -> str:
    """The folder that the cluster names in `spark.checkpoint.dir`. Only a local session may do without."""
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not is_local(spark):
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that every executor can reach"
        )
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="duebook-"))
    return spark.sparkContext.getCheckpointDir()


def application_folder(spark: SparkSession) -> str:
    """Return this application's scratch directory, which is safe to delete after the application ends."""
    return f"{shared_folder(spark)}/duebook-{spark.sparkContext.applicationId}"


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path in the active scratch scope, falling back to the application's scratch directory."""
    base_dir = _scope_folder.get() or application_folder(spark)
    return f"{base_dir}/{purpose}-{uuid.uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete data materialized inside the block on exit. Final results must be written elsewhere before then."""
    with files.temporary_folder(spark, shared_folder(spark)) as temp_dir:
        token = _scope_folder.set(temp_dir)
        try:
            yield
        finally:
            _scope_folder.reset(token)


def materialize(rows: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Write `rows` to shared storage and read them back, using `spark` or the DataFrame's own session.

    This truncates the lineage, freezes non-deterministic values, and gives the optimizer
    accurate size statistics, so it only broadcasts data that is actually small.
    """
    spark = spark or rows.sparkSession
    path = scratch_path(spark, "step")
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_result(
    spark: SparkSession, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of a multi-step computation and clean up its intermediate data."""
    path = scratch_path(spark, "result")
    with scratch_scope(spark):
        result_df = compute()
        result_df.write.parquet(path)
    return spark.read.schema(result_df.schema).parquet(path)


def materialize_with_metrics(
    rows: DataFrame, **aggregates: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize `rows` and collect aggregate metrics in the same pass."""
    path = scratch_path(rows.sparkSession, "step")
    metrics = write_with_metrics(rows, lambda df: df.write.parquet(path), **aggregates)
    return rows.sparkSession.read.schema(rows.schema).parquet(path), metrics


def materialize_with_count(
    rows: DataFrame, condition: Column | None = None
) -> tuple[DataFrame, int]:
    """Materialize `rows` and count those matching `condition` (all by default) in the same pass."""
    materialized_df, metrics = materialize_with_metrics(
        rows, count=count("*") if condition is None else count_if(condition)
    )
    return materialized_df, metrics["count"]
