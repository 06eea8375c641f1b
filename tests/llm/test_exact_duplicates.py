"""Test exact deduplication against a plain Python reference implementation."""

import hashlib
from functools import cache

import pytest

from duebook.llm.bloom import MAX_FILTER_BYTES
from duebook.llm.exact_duplicates import drop_exact_duplicates, find_exact_duplicates
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, collect_sorted_ids

LONG_TEXT = "long " * 200_000
TEXTS = [
    *EDGE_CASE_TEXTS,
    "É",
    "é",
    LONG_TEXT + "a",
    LONG_TEXT + "b",
    LONG_TEXT + "A",
    *["Hot"] * 60,
]
TEXTS += [*map(str, range(100)), "twice", "twice"]
IDS = [*range(len(TEXTS) - 3), None, -7, -7]


@cache
def lowered(text: str | None) -> bytes:
    return (text or "").encode().lower()


def copies_of(text: str | None) -> list:
    return [
        doc_id
        for doc_id, other_text in zip(IDS, TEXTS)
        if lowered(other_text) == lowered(text)
    ]


@pytest.mark.parametrize("filter_bytes", [MAX_FILTER_BYTES, 1])
def test_duplicate_groups_are_exact_regardless_of_bloom_filter_size(
    spark, filter_bytes
):
    expected = [
        (
            doc_id,
            max(duplicate_ids),
            len(duplicate_ids),
            doc_id == max(duplicate_ids),
            hashlib.sha256(lowered(text)).digest(),
        )
        for doc_id, text, duplicate_ids in zip(IDS, TEXTS, map(copies_of, TEXTS))
    ]
    actual = find_exact_duplicates(documents(spark, TEXTS, IDS), filter_bytes).collect()
    assert sorted(map(tuple, actual), key=repr) == sorted(expected, key=repr)


def test_deduplication_keeps_one_row_per_text_and_all_columns(spark):
    docs = documents(spark, TEXTS, IDS)
    deduplicated_df = drop_exact_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert collect_sorted_ids(deduplicated_df) == [
        None,
        *sorted({max(copies_of(text)) for text in TEXTS} - {None}),
    ]
