"""Exact deduplication using a two-pass counting Bloom filter.

The first pass adds each text's digest to a Bloom filter whose counters saturate at two. In the second,
a row with any counter below two is guaranteed unique and skips the shuffle. Only the remaining candidates
are shuffled and compared by their full SHA-256, so false positives never change the result.

Texts are compared after ASCII lowercasing. Null is treated as an empty string.
"""

import hashlib

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, count, isnotnull, isnull, lit, struct

from duebook.llm.batches import ship_library, select_texts, text_or_empty
from duebook.llm.bloom import MAX_FILTER_BYTES, flag_possible_duplicates
from duebook.llm.selection import split_by_ids
from duebook.operators.joins import lookup_join
from duebook.operators.ranking import latest_per_key
from duebook.storage.scratch import materialize_with_count


def find_exact_duplicates(
    docs: DataFrame, max_filter_bytes: int = MAX_FILTER_BYTES
) -> DataFrame:
    """Return `doc_id`, `keep_id`, `group_size`, `kept` and the binary text `digest` for each input row.

    The largest `doc_id` in each duplicate group is kept, with nulls ranked lowest. Repeated rows each count
    towards the group size, and are all marked as kept if their id matches `keep_id`.
    """
    digests = _flag_candidate_digests(docs, max_filter_bytes)
    is_candidate = col("may_repeat")
    unique = digests.filter(~is_candidate).withColumns(
        {"keep_id": col("doc_id"), "group_size": lit(1).cast("long")}
    )
    candidates = digests.filter(is_candidate)
    groups = candidates.groupBy("digest").agg(
        F.max("doc_id").alias("keep_id"), count("*").alias("group_size")
    )
    grouped = unique.unionByName(lookup_join(candidates, groups, ["digest"]))
    is_kept = col("doc_id").eqNullSafe(col("keep_id"))
    return grouped.select(
        "doc_id", "keep_id", "group_size", is_kept.alias("kept"), "digest"
    )


def drop_exact_duplicates(
    docs: DataFrame, max_filter_bytes: int = MAX_FILTER_BYTES
) -> DataFrame:
    """Deduplicate by text, keeping the full row with the largest `doc_id`. Ties are broken arbitrarily.

    Each task shuffles at most one row per text, regardless of how many duplicates it holds.
    """
    candidate_ids = _flag_candidate_digests(docs, max_filter_bytes).filter("may_repeat")
    candidates, unique = split_by_ids(docs.filter(isnotnull("doc_id")), candidate_ids)
    candidates = candidates.union(docs.filter(isnull("doc_id")))
    hashed_rows = candidates.select(
        struct("*").alias("row"), "doc_id", _digest(docs).alias("digest")
    )
    return unique.union(
        latest_per_key(hashed_rows, ["digest"], ["doc_id"]).select("row.*")
    )


def _flag_candidate_digests(docs: DataFrame, max_filter_bytes: int) -> DataFrame:
    """Return each row's `doc_id` and `digest`, with a `may_repeat` flag marking candidate duplicates."""
    digests, row_count = materialize_with_count(
        select_texts(docs).select("doc_id", _digest(docs).alias("digest"))
    )
    return flag_possible_duplicates(digests, "digest", row_count, max_filter_bytes)


def _digest(docs: DataFrame) -> Column:
    ship_library(docs.sparkSession)
    return arrow_udf(_sha256_ascii_lower, "binary")(text_or_empty())


def _sha256_ascii_lower(texts: pa.Array) -> pa.Array:
    """Hash ASCII-lowercased texts. Spark's `lower` also changes non-ASCII letters, and `translate` is much slower."""
    return pa.array(
        [hashlib.sha256(text.as_buffer()).digest() for text in pc.ascii_lower(texts)],
        pa.binary(),
    )
