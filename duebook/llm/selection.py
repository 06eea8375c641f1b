"""Filter documents against a table of ids while shuffling as little text as possible."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col

from duebook.llm.bloom import might_occur
from duebook.storage.scratch import materialize_with_count

# About 16 MB of ids. Larger sets use a shuffle join, with rows prefiltered by a Bloom filter.
MAX_BROADCAST_IDS = 2_000_000


def split_by_ids(
    docs: DataFrame, ids_df: DataFrame, max_broadcast_ids: int = MAX_BROADCAST_IDS
) -> tuple[DataFrame, DataFrame]:
    """Split documents into (matched, unmatched) by whether `doc_id` is in `ids_df`. Null ids never match."""
    ids_df, num_ids = materialize_with_count(
        ids_df.select(_doc_id_as_long().alias("doc_id"))
    )
    if num_ids <= max_broadcast_ids:
        ids_df = broadcast(ids_df)
        return _join_on_doc_id(docs, ids_df, "left_semi"), _join_on_doc_id(
            docs, ids_df, "left_anti"
        )
    is_candidate = might_occur(ids_df, _doc_id_as_long(), num_ids)
    candidates_df = docs.filter(is_candidate)
    return _join_on_doc_id(candidates_df, ids_df, "left_semi"), docs.filter(
        ~is_candidate
    ).union(_join_on_doc_id(candidates_df, ids_df, "left_anti"))


def filter_by_ids(docs: DataFrame, ids_df: DataFrame) -> DataFrame:
    """Return the documents whose `doc_id` is in `ids_df`."""
    return split_by_ids(docs, ids_df)[0]


def exclude_by_ids(docs: DataFrame, ids_df: DataFrame) -> DataFrame:
    """Return the documents whose `doc_id` is not in `ids_df`."""
    return split_by_ids(docs, ids_df)[1]


def _doc_id_as_long() -> Column:
    return col("doc_id").cast("long")


def _join_on_doc_id(docs: DataFrame, ids_df: DataFrame, how: str) -> DataFrame:
    return docs.join(ids_df, docs["doc_id"] == ids_df["doc_id"], how)
