"""Test the array helpers against plain Python equivalents, and verify the Bloom filter's guarantees."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from duebook.llm.arrays import KeyIndex, KeyTable, lexicographic_argsort
from duebook.llm.batches import slice_text_batches
from duebook.llm.bloom import flag_possible_duplicates, might_occur
from duebook.llm.selection import split_by_ids
from duebook.llm.tallies import (
    pack,
    compute_partial_counts,
    merge_partial_counts,
    unpack,
)
from duebook.llm.text import Words, code_points
from duebook.llm.worker_memory import release_unused_memory, get_or_build_cached
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, collect_sorted_ids

deterministic_settings = settings(deadline=None, database=None, derandomize=True)
unsigned = st.one_of(st.integers(0, 300), st.integers(0, 2**64 - 1))


@deterministic_settings
@given(st.lists(unsigned))
def test_pack_unpack_round_trip(values):
    assert unpack(pack(np.array(values, np.uint64))).tolist() == values


@deterministic_settings
@given(st.lists(unsigned))
def test_merged_partial_counts_match_total_counts(values):
    _, keys, counts = compute_partial_counts(
        np.array(values, np.uint64), lambda keys: keys % 3
    )
    keys, counts = merge_partial_counts(
        pa.table({"keys": keys * 2, "counts": counts * 2})
    )
    assert list(zip(keys.tolist(), counts.tolist())) == sorted(
        Counter(values * 2).items()
    )


@deterministic_settings
@given(st.lists(unsigned, unique=True), st.lists(unsigned))
def test_key_table_behaves_like_dict(keys, probe_keys):
    table = KeyTable()
    for indices in np.array_split(np.arange(len(keys)), 3):
        table.add(np.array(keys, np.uint64)[indices], indices)
    expected = [
        keys.index(key) if key in keys else KeyTable.MISSING
        for key in keys + probe_keys
    ]
    assert table.get(np.array(keys + probe_keys, np.uint64)).tolist() == expected


@deterministic_settings
@given(st.lists(unsigned, unique=True), st.lists(unsigned))
def test_key_index_returns_key_positions(keys, probe_keys):
    expected = [
        keys.index(key) if key in keys else KeyIndex.MISSING
        for key in keys + probe_keys
    ]
    assert (
        KeyIndex(np.array(keys, np.uint64))
        .get(np.array(keys + probe_keys, np.uint64))
        .tolist()
        == expected
    )


@deterministic_settings
@given(
    st.lists(
        st.tuples(
            *[unsigned | st.sampled_from([0, 2**31 - 1, 2**31, 2**32, 2**64 - 1])] * 3
        )
    )
)
def test_lexicographic_argsort_matches_tuple_order(rows):
    for width in (1, 2, 3):
        order = lexicographic_argsort(
            list(np.array(rows, np.uint64).reshape(-1, 3).T[:width])
        )
        assert [rows[index][:width] for index in order] == sorted(
            row[:width] for row in rows
        )


def test_word_hashes_cover_full_words_and_respect_text_boundaries():
    texts = [text or "" for text in EDGE_CASE_TEXTS] + [
        "x" * 70 + "a",
        "x" * 70 + "b",
        "a" + "x" * 70,
        "a a\x00 one",
    ]
    column = pa.array(["skipped", *texts])[1:]
    words = Words.of(column)
    expected = [text.encode().split() for text in texts]
    assert words.counts.tolist() == list(map(len, expected))
    pairs = set(zip(sum(expected, []), words.hashes().tolist()))
    assert (
        len(pairs)
        == len({word for word, _ in pairs})
        == len({word_hash for _, word_hash in pairs})
    )
    assert code_points(column)[0].tolist() == list(map(ord, "".join(texts)))


def test_batch_slices_respect_limits_and_keep_all_rows():
    batch = pa.record_batch({"text": ["aaa", "b" * 20, "", "", "", "cc", "dddd"]})
    slices = [
        batch_slice["text"].to_pylist()
        for batch_slice in slice_text_batches([batch], max_bytes=5, max_rows=3)
    ]
    assert slices == [["aaa"], ["b" * 20], ["", "", ""], ["cc"], ["dddd"]]


def test_invalid_utf8_bytes_become_replacement_characters():
    # The malformed text is synthetic.
    [batch_slice] = slice_text_batches(
        [pa.record_batch({"text": pa.array([b"a\xffb", b"fine"]).view(pa.string())})]
    )
    assert batch_slice["text"].to_pylist() == ["a\ufffdb", "fine"]


def test_bloom_filter_matches_all_duplicate_keys_with_few_false_positives(spark):
    df = spark.range(20_000, numPartitions=3).union(spark.range(500, numPartitions=1))
    candidates = (
        spark.range(20_000, numPartitions=1)
        .filter(might_occur(df, col("id"), 20_500, times=2))
        .collect()
    )
    assert {row.id for row in candidates} >= set(range(500))
    assert len(candidates) < 500 + 0.02 * 20_000


def test_false_positive_rate_stays_low_when_keys_exceed_filter_capacity(spark):
    df = spark.range(20_000, numPartitions=3).union(spark.range(500, numPartitions=1))
    flagged_rows = flag_possible_duplicates(
        df, "id", 20_500, max_bytes=12_000
    ).collect()
    candidate_ids = {row.id for row in flagged_rows if row.may_repeat}
    assert sorted(row.id for row in flagged_rows) == sorted(
        [*range(20_000), *range(500)]
    )
    assert candidate_ids >= set(range(500))
    assert len(candidate_ids) < 500 + 0.02 * 20_000


@pytest.mark.parametrize("max_broadcast", [0, 10])
def test_split_by_ids_gives_same_result_with_and_without_broadcast(
    spark, max_broadcast
):
    docs = documents(spark, ["x"] * 5, [1, 2, 2, 3, None])
    ids_df = documents(spark, ["x"] * 4, [2, 2, 9, None])
    matched_df, unmatched_df = split_by_ids(docs, ids_df, max_broadcast)
    assert (collect_sorted_ids(matched_df), collect_sorted_ids(unmatched_df)) == (
        [2, 2],
        [None, 1, 3],
    )
    assert matched_df.columns == unmatched_df.columns == docs.columns


def test_worker_cache_evicts_entries_unused_by_last_task():
    cached = get_or_build_cached(list, "ab")
    release_unused_memory()
    assert get_or_build_cached(list, "ab") is cached
    release_unused_memory()
    release_unused_memory()
    assert get_or_build_cached(list, "ab") is not cached
