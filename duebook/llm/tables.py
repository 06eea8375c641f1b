"""Read the corpus tables from a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from duebook.llm.selection import filter_by_ids


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the corpus: `doc_id`, `text`, `lang` and any other metadata columns."""
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the labels for a subset of documents: `doc_id`, `quality` (0 or 1) and `toxic` (0 or 1)."""
    return spark.read.parquet(f"{data_dir}/labels.parquet")


def benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the evaluation items that must not appear in training data: `item_id` and `text`."""
    return spark.read.parquet(f"{data_dir}/benchmark.parquet")


def trusted_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the documents labeled as good quality."""
    return filter_by_ids(
        documents(spark, data_dir), labels(spark, data_dir).filter(col("quality") == 1)
    )
