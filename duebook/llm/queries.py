"""Run the corpus operators with production settings on the tables in a data directory."""

import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    lower,
    sha2,
    size,
    transform,
)

from duebook.llm import tables
from duebook.llm.decontamination import flag_contaminated
from duebook.llm.encoding import get_tokenizer_path
from duebook.llm.exact_duplicates import find_exact_duplicates
from duebook.llm.language import identify_languages, train_profiles
from duebook.llm.near_duplicates import find_near_duplicates
from duebook.llm.packing import PackingConfig, pack_pieces
from duebook.llm.personal_data import find_personal_data, train_tagger
from duebook.llm.personal_patterns import PATTERN_KINDS
from duebook.llm.quality import assess_quality
from duebook.llm.token_counts import count_tokens
from duebook.llm.token_store import TokenStore
from duebook.llm.toxicity import score_toxicity, train_toxicity
from duebook.storage.scratch import scratch_path

WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_TOKENIZER = "byte_bpe_50k.json"
PACKING_END_ID = 1
STORE_END_ID = 2
TOKEN_LIMIT = 512


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding a third of the documents out of training for evaluation."""
    docs = tables.documents(spark, data_dir)
    is_held_out = _fold_id(3) == 1
    predictions_df = identify_languages(docs, train_profiles(docs.filter(~is_held_out)))
    return predictions_df.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's pattern match counts by kind, a hash of the matches, and all spans as `kind:start:end`."""
    docs = tables.documents(spark, data_dir)
    pattern_matches = F.filter("spans", lambda span: span["by_pattern"])

    def count_matches(kind: str) -> Column:
        return (
            size(F.filter(pattern_matches, lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    return find_personal_data(docs, train_tagger(docs)).select(
        "doc_id",
        *map(count_matches, PATTERN_KINDS),
        sha2(_format_spans(pattern_matches), 256).alias("base_sha256"),
        _format_spans(col("spans")).alias("spans"),
    )


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the one retained from its group of exact duplicates."""
    groups_df = find_exact_duplicates(tables.documents(spark, data_dir))
    return groups_df.select(
        "doc_id",
        "keep_id",
        "group_size",
        "kept",
        lower(F.hex("digest")).alias("text_sha256"),
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2048-token training sequences and return each piece's position and token id checksum."""
    pieces_df = pack_pieces(
        tables.documents(spark, data_dir),
        PackingConfig(get_tokenizer_path(WORD_TOKENIZER), PACKING_END_ID),
    )
    checksum = crc32("ids").alias("ids_crc32")
    return pieces_df.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each document contains a benchmark item."""
    return flag_contaminated(
        tables.documents(spark, data_dir), tables.benchmark(spark, data_dir)
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the minimum id in its connected component of near duplicates."""
    return find_near_duplicates(tables.documents(spark, data_dir))


def stored_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the tokenized corpus to a token store and read back each document's offset, length and checksum."""
    store = TokenStore(spark, scratch_path(spark, "tokens"))
    store.write(
        tables.documents(spark, data_dir),
        get_tokenizer_path(WORD_TOKENIZER),
        STORE_END_ID,
    )
    output_schema = "doc_id long, start long, n_tokens long, ids_crc32 long"
    return store.documents().mapInArrow(
        lambda batches: map(_with_checksums, batches), output_schema
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the 512-token limit."""
    counts_df = count_tokens(
        tables.documents(spark, data_dir), get_tokenizer_path(BYTE_TOKENIZER)
    )
    return counts_df.withColumn("over_limit", col("n_tokens") > TOKEN_LIMIT)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's toxicity probability, holding a fifth of the documents out of training for evaluation."""
    docs = tables.documents(spark, data_dir)
    is_held_out = _fold_id(5) == 0
    scores_df = score_toxicity(
        docs, train_toxicity(docs, tables.labels(spark, data_dir).filter(~is_held_out))
    )
    predicted_label = (col("score") >= 0.5).cast("int")
    return scores_df.select(
        "doc_id",
        is_held_out.alias("held_out"),
        "score",
        predicted_label.alias("predicted"),
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's perplexity with a model trained on trusted documents and check it against the limit."""
    return assess_quality(
        tables.documents(spark, data_dir), tables.trusted_documents(spark, data_dir)
    )


def _fold_id(num_folds: int) -> Column:
    return crc32(col("doc_id").cast("string")) % num_folds


def _format_spans(spans: Column) -> Column:
    return array_join(
        transform(spans, lambda span: concat_ws(":", span.kind, span.start, span.end)),
        ",",
    )


def _with_checksums(documents: pa.RecordBatch) -> pa.RecordBatch:
    token_ids = documents["ids"].values.to_numpy().astype("<u4")
    offsets = documents["ids"].offsets.to_numpy()
    checksums = np.array(
        [
            zlib.crc32(token_ids[start:stop])
            for start, stop in zip(offsets, offsets[1:])
        ],
        np.int64,
    )
    return documents.drop_columns("ids").append_column("ids_crc32", pa.array(checksums))
