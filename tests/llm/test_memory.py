"""Test that the pipeline's per-task memory stays bounded for long documents and high-frequency words."""

import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit

import corpus_pipeline
from duebook.llm.batches import with_small_batches, map_batches
from duebook.llm.latent_space import NUM_TERMS, Passages
from tests.builders import session_settings

MAX_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
OPERATORS = {
    "quality": "drop_low_quality",
    "exact_dedup": "drop_exact_duplicates",
    "near_dedup": "drop_near_duplicates",
    "decontamination": "drop_contaminated",
    "packing": "pack_pieces",
}


@pytest.fixture
def long_documents(spark):
    """Return 20 MB of documents in a single partition."""
    return spark.range(2000, numPartitions=1).select(
        col("id").alias("doc_id"), lit("word " * 2000).alias("text")
    )


def batch_sizes(docs, *_):
    return map_batches(
        docs,
        lambda batches: (([len(b)], [b.nbytes]) for b in batches),
        "rows long, bytes long",
    )


@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES))
def test_stage_sends_all_documents_to_python_in_small_batches(
    spark, empty_folder, long_documents, monkeypatch, name
):
    monkeypatch.setattr(corpus_pipeline, OPERATORS[name], batch_sizes)
    for table in ("trusted_documents", "benchmark"):
        monkeypatch.setattr(corpus_pipeline.tables, table, lambda *_: long_documents)
    original_settings = spark.conf.getAll
    sizes = dict(corpus_pipeline.STAGES)[name](
        spark, long_documents, empty_folder
    ).collect()
    assert sum(size.rows for size in sizes) == 2000
    assert max(size.bytes for size in sizes) < 5_000_000
    assert spark.conf.getAll == original_settings


def test_respects_user_configured_batch_size(spark, long_documents):
    with session_settings(spark, {MAX_BATCH_BYTES_KEY: "100000"}):
        assert (
            max(
                size.bytes
                for size in batch_sizes(with_small_batches(long_documents)).collect()
            )
            < 120_000
        )


def test_gram_product_does_not_allocate_vector_per_word_occurrence():
    passages = Passages.of(pa.array(["again " * 320_000]), passage_words=32)
    vectors = np.ones((NUM_TERMS + 1, 128), np.float32)
    totals = np.zeros((NUM_TERMS + 1, 128), np.float32)
    tracemalloc.start()
    try:
        passages.add_gram_product(vectors, np.ones(len(passages.rows)), totals)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert totals[totals.any(axis=1)].tolist() == [[32 * 32 * len(passages.rows)] * 128]
    assert peak_bytes < 30_000_000
