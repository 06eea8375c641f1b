"""Pipeline that turns raw documents into packed training sequences.

Each stage takes the session, the previous stage's output and the data directory. Its result is materialized
as Parquet on shared storage, so losing an executor never triggers recomputation of an earlier stage.
Executors retain much of the memory allocated by earlier stages, so all stages use small batches.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from duebook.llm import tables
from duebook.llm.batches import with_small_batches
from duebook.llm.decontamination import drop_contaminated
from duebook.llm.encoding import get_tokenizer_path
from duebook.llm.exact_duplicates import drop_exact_duplicates
from duebook.llm.near_duplicates import drop_near_duplicates
from duebook.llm.packing import PackingConfig, pack_pieces
from duebook.llm.quality import drop_low_quality
from duebook.llm.queries import PACKING_END_ID, WORD_TOKENIZER
from duebook.storage.scratch import materialize_result


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with high perplexity for their language, using a model trained on trusted documents."""
    return drop_low_quality(
        with_small_batches(docs),
        with_small_batches(tables.trusted_documents(spark, sf_dir)),
    )


def remove_exact_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents by exact text match."""
    return drop_exact_duplicates(with_small_batches(docs))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document per cluster of near-duplicates."""
    return drop_near_duplicates(with_small_batches(docs))


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return drop_contaminated(with_small_batches(docs), tables.benchmark(spark, sf_dir))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and pack their chunks into 2048-token sequences."""
    return pack_pieces(
        with_small_batches(docs),
        PackingConfig(get_tokenizer_path(WORD_TOKENIZER), PACKING_END_ID),
    )


STAGES = [
    ("quality", filter_quality),
    ("exact_dedup", remove_exact_duplicates),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", decontaminate),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`. Intermediate results are cleaned up at the end."""

    def run_stages() -> DataFrame:
        docs = tables.documents(spark, sf_dir)
        *filter_stages, final_stage = (stage for _, stage in STAGES)
        for stage in filter_stages:
            docs = materialize_result(spark, partial(stage, spark, docs, sf_dir))
        return final_stage(spark, docs, sf_dir)

    return materialize_result(spark, run_stages)
