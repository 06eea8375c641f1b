"""Detect documents that contain a benchmark item, either verbatim or paraphrased.

Every corpus passage is compared with the benchmark passages by cosine similarity in a latent semantic
space. Word n-grams shared with an item also produce candidates, so no verbatim copy is missed.
Each candidate is verified by the longest common subsequence (LCS) of the item and the surrounding words:
a high overlap counts as a copy, and a lower one counts as a paraphrase if the item's answer is also present.

The corpus is never shuffled. The benchmark is processed in blocks of bounded size, each with its own latent space.
"""

import math
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    lit,
    make_valid_utf8,
    octet_length,
    pmod,
    struct,
    xxhash64,
)

from duebook.llm.arrays import (
    GOLDEN_RATIO_64,
    KeyTable,
    segment_offsets,
    segment_ids,
    concat_ranges,
    run_starts,
)
from duebook.llm.batches import Columns, map_texts, select_texts, text_or_empty
from duebook.llm.latent_space import (
    Passages,
    compute_idf,
    pack_terms,
    singular_vectors,
    hash_words,
)
from duebook.llm.selection import exclude_by_ids
from duebook.storage.scratch import materialize, materialize_result

_LEAK_SCHEMA = (
    "doc_id long, item_id long, overlap double, cosine double, has_answer boolean"
)
_SUFFIX_WORDS = 4
_MIN_TASK_BYTES = 1 << 21
_MAX_TASK_BYTES = 1 << 28
_COSINE_BATCH_SIZE = 1 << 18
_HIT_BATCH_SIZE = 1 << 16
_UNSPACED_LETTER = (
    r"[\p{Han}\p{Hiragana}\p{Katakana}ー\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}\p{Tibetan}]"
)


@dataclass(frozen=True)
class SearchConfig:
    """Settings for the contamination search.

    Each latent space is fitted on a benchmark block of about `block_bytes` and on all corpus passages, with equal
    total weight for both. Term weights and the search also cover the whole corpus. Overlaps are fractions of an
    item's word count. A shared n-gram of `least_item_words` words is a candidate regardless of cosine similarity.
    Shorter items must match exactly, with the answer nearby if they have one.
    """

    passage_words: int = 32
    dimensions: int = 128
    least_cosine: float = 0.45
    least_shared_weight: float = 0.25
    copy_overlap: float = 0.7
    paraphrase_overlap: float = 0.5
    least_item_words: int = 8
    block_bytes: int = 1 << 18


class Leak(NamedTuple):
    """Evidence that a document contains a benchmark item."""

    overlap: float
    cosine: float
    has_answer: bool


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, search: SearchConfig = SearchConfig()
) -> DataFrame:
    """Return `doc_id`, `item_id`, `overlap`, `cosine` and `has_answer` for each matching (input row, item) pair.

    The benchmark has an integer `item_id`, a `text` and an optional `answer`. If an item has no answer, its last
    words are used instead. If it matches a document more than once, the highest overlap is reported. Null and
    empty texts never match, and null or duplicate IDs on either side are passed through unchanged.
    """
    return materialize_result(
        docs.sparkSession, partial(_search_benchmark_blocks, docs, benchmark, search)
    )


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, search: SearchConfig = SearchConfig()
) -> DataFrame:
    """Return `doc_id`, `contaminated`, `n_items` and the best match's `item_id` and `overlap` for each input row.

    `overlap` is 0 if nothing matches, and ties are broken by the lowest `item_id`. Rows with the same `doc_id`
    get the same result, and rows with a null `doc_id` are never flagged.
    """
    best_item_id = F.min(struct(-col("overlap"), "item_id"))["item_id"].alias("item_id")
    leaks_df = (
        find_leaks(docs, benchmark, search)
        .groupBy("doc_id", "item_id")
        .agg(F.max("overlap").alias("overlap"))
    )
    summary_df = leaks_df.groupBy("doc_id").agg(
        count("*").alias("n_items"), best_item_id, F.max("overlap").alias("overlap")
    )
    joined_df = (
        docs.select("doc_id")
        .join(summary_df, "doc_id", "left")
        .fillna(0, ["n_items", "overlap"])
    )
    return joined_df.select(
        "doc_id",
        (col("n_items") > 0).alias("contaminated"),
        "n_items",
        "item_id",
        "overlap",
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, search: SearchConfig = SearchConfig()
) -> DataFrame:
    """Drop the documents that `flag_contaminated` would flag, preserving all columns."""
    return exclude_by_ids(docs, find_leaks(docs, benchmark, search))


def lcs_length(first: Sequence[int], second: Sequence[int]) -> int:
    """Return the longest common subsequence length, using the bit-vector algorithm of Crochemore et al. (2001)."""
    position_masks = defaultdict(int)
    for position, word in enumerate(first):
        position_masks[word] |= 1 << position
    unmatched = full_mask = (1 << len(first)) - 1
    for word_mask in filter(None, map(position_masks.get, second)):
        matched = unmatched & word_mask
        unmatched = (unmatched + matched | unmatched - matched) & full_mask
    return len(first) - unmatched.bit_count()


def _search_benchmark_blocks(
    docs: DataFrame, benchmark: DataFrame, search: SearchConfig
) -> DataFrame:
    texts_df = select_texts(docs)
    answer = (
        col("answer").cast("string") if "answer" in benchmark.columns else lit(None)
    )
    text, answer = (
        make_valid_utf8(column)
        for column in (text_or_empty(), coalesce(answer, lit("")))
    )
    items_df = benchmark.select(
        col("item_id").cast("long"), text.alias("text"), answer.alias("answer")
    )
    items_df = materialize(items_df.distinct())
    corpus_df = materialize(pack_terms(texts_df, search.passage_words))
    idf = compute_idf(corpus_df, search.passage_words)

    corpus_bytes = _count_text_bytes(docs)
    item_bytes = _count_text_bytes(items_df)
    num_blocks = math.ceil(item_bytes / search.block_bytes)
    # Each task emits a matrix product as large as the basis regardless of its input size, so use a few large tasks.
    parallelism = min(
        docs.sparkSession.sparkContext.defaultParallelism,
        math.ceil(corpus_bytes / _MIN_TASK_BYTES),
    )
    corpus_df = corpus_df.coalesce(
        max(parallelism, math.ceil(corpus_bytes / _MAX_TASK_BYTES))
    )

    leak_dfs = []
    for block_id in range(num_blocks):
        block_df = items_df.filter(
            pmod(xxhash64("item_id", "text"), lit(num_blocks)) == block_id
        )
        weighted_df = block_df.select(
            "text", lit(corpus_bytes * num_blocks / item_bytes).alias("weight")
        ).coalesce(1)
        combined_df = corpus_df.union(
            materialize(pack_terms(weighted_df, search.passage_words))
        )
        basis = singular_vectors(
            combined_df, idf, search.passage_words, search.dimensions
        )
        index = docs.sparkSession.sparkContext.broadcast(
            _BenchmarkIndex(block_df.toArrow(), basis, idf, search)
        )
        leak_dfs.append(
            materialize(
                map_texts(
                    texts_df,
                    lambda batch, index=index: index.value.leaks_in(batch),
                    _LEAK_SCHEMA,
                )
            )
        )
        index.destroy()
    return reduce(DataFrame.union, leak_dfs)


def _count_text_bytes(df: DataFrame) -> int:
    """Return the total size of `text` in bytes, counting at least 1 per row, or 1 for an empty DataFrame."""
    return df.agg(F.sum(greatest(octet_length("text"), lit(1)))).first()[0] or 1


def _hash_segmented_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return word hashes and per-text offsets, treating each character of a script without spaces as a word."""
    words, counts = hash_words(
        pc.replace_substring_regex(texts, _UNSPACED_LETTER, r" \0 ")
    )
    return words, segment_offsets(counts)


class _NgramIndex:
    """An exact-match index of the first `counts[i]` word n-grams of each item `i`."""

    def __init__(
        self,
        words: np.ndarray,
        offsets: np.ndarray,
        counts: np.ndarray,
        ngram_size: int,
    ) -> None:
        self._length = ngram_size
        keys = self._keys(words)[concat_ranges(offsets[:-1], counts)]
        order = np.argsort(keys, kind="stable")
        self._items = segment_ids(counts)[order]
        self._offsets = concat_ranges(0, counts)[order]
        self._starts = run_starts(keys[order])
        self._sizes = np.diff(self._starts, append=len(keys))
        self._table = KeyTable.of_positions(keys[order[self._starts]])

    def hits(
        self, words: np.ndarray, offsets: np.ndarray
    ) -> Iterator[tuple[int, int, int]]:
        """Yield (row, item, start) for n-gram matches, where `start` is the item's implied word offset in the text."""
        ngram_ids = self._table.get(self._keys(words))
        positions = np.flatnonzero(ngram_ids != KeyTable.MISSING)
        rows = np.searchsorted(offsets, positions, "right") - 1
        valid_hits = np.flatnonzero(positions + self._length <= offsets[rows + 1])
        batch_size = _HIT_BATCH_SIZE // self._sizes.max(initial=1) + 1
        for batch_start in range(0, len(valid_hits), batch_size):
            batch_hits = valid_hits[batch_start : batch_start + batch_size]
            matched_ids = ngram_ids[positions[batch_hits]]
            postings = concat_ranges(
                self._starts[matched_ids], self._sizes[matched_ids]
            )
            batch_hits = np.repeat(batch_hits, self._sizes[matched_ids])
            starts = (
                positions[batch_hits]
                - offsets[rows[batch_hits]]
                - self._offsets[postings]
            )
            yield from set(
                zip(
                    rows[batch_hits].tolist(),
                    self._items[postings].tolist(),
                    starts.tolist(),
                )
            )

    def _keys(self, words: np.ndarray) -> np.ndarray:
        keys = words
        for shift in range(1, self._length):
            keys = keys[:-1] * GOLDEN_RATIO_64 + words[shift:]
        return keys


class _ShortItemIndex:
    """An exact-match index of items too short to align. Each character of a script without spaces counts as a word."""

    def __init__(
        self, items: pa.Table, is_short: np.ndarray, search: SearchConfig
    ) -> None:
        self._slack = search.passage_words
        words, offsets = _hash_segmented_words(items["text"].combine_chunks())
        answer_words, answer_offsets = _hash_segmented_words(
            items["answer"].combine_chunks()
        )
        self._items = np.split(words, offsets[1:-1])
        self._answers = np.split(answer_words, answer_offsets[1:-1])
        prefix_sizes = np.minimum(np.diff(offsets), search.least_item_words) * is_short
        ngram_sizes = set(prefix_sizes.tolist()) - {0}
        self._openings = [
            _NgramIndex(words, offsets, (prefix_sizes == size).astype(np.int64), size)
            for size in ngram_sizes
        ]

    def leaks_in(self, texts: pa.Array) -> Iterator[tuple[tuple[int, int], Leak]]:
        """Yield ((row, item), leak) for each match. Matches are exact, so the cosine similarity is always 1."""
        if not self._openings:
            return
        words, offsets = _hash_segmented_words(texts)
        for prefix_index in self._openings:
            for row, item, start in prefix_index.hits(words, offsets):
                if self._holds(words[offsets[row] : offsets[row + 1]], start, item):
                    yield (row, item), Leak(1.0, 1.0, True)

    def _holds(self, words: np.ndarray, start: int, item: int) -> bool:
        item_words = self._items[item]
        answer = self._answers[item]
        end = start + len(item_words)
        margin = self._slack + len(answer)
        window = words[max(start - margin, 0) : end + margin]
        return (
            np.array_equal(words[start:end], item_words)
            and answer.tobytes() in window.tobytes()
        )


class _BenchmarkIndex:
    """A search index over one benchmark block, combining latent-space similarity with n-gram matching."""

    def __init__(
        self, items: pa.Table, basis: np.ndarray, idf: np.ndarray, search: SearchConfig
    ) -> None:
        self._search = search
        self._idf = idf
        self._term_vectors = basis * idf[:, None]
        self._item_ids = items["item_id"].to_pylist()
        self._items = Passages.of(items["text"].combine_chunks(), search.passage_words)
        has_min_words = np.diff(self._items.word_bounds) >= search.least_item_words
        self._queries = np.flatnonzero(has_min_words[self._items.rows])
        self._directions = self._items.directions(self._term_vectors)[self._queries]
        self._columns = np.ascontiguousarray(self._directions.T)
        self._item_weights = idf[self._items.terms()]
        self._least_shared = search.least_shared_weight * self._item_weights.sum(axis=1)
        ngram_counts = np.maximum(
            np.diff(self._items.word_bounds) - search.least_item_words + 1, 0
        )
        self._runs = _NgramIndex(
            self._items.words,
            self._items.word_bounds,
            ngram_counts,
            search.least_item_words,
        )
        self._short_items = _ShortItemIndex(items, ~has_min_words, search)
        answer_words, answer_sizes = hash_words(items["answer"].combine_chunks())
        self._answers = np.split(answer_words, segment_offsets(answer_sizes)[1:-1])

    def leaks_in(self, batch: pa.RecordBatch) -> Columns:
        passages = Passages.of(batch["text"], self._search.passage_words)
        best_matches = dict(self._short_items.leaks_in(batch["text"]))
        for row, item, start, cosine in self._candidates(passages):
            if leak := self._verify(passages.words_of(row), start, item, cosine):
                best_matches[row, item] = max(leak, best_matches.get((row, item), leak))
        doc_ids = batch["doc_id"].take(
            np.array([row for row, _ in best_matches], np.int64)
        )
        leak_columns = (
            [getattr(leak, field) for leak in best_matches.values()]
            for field in Leak._fields
        )
        return (
            doc_ids,
            [self._item_ids[item] for _, item in best_matches],
            *leak_columns,
        )

    def _candidates(self, passages: Passages) -> Iterator[tuple[int, int, int, float]]:
        """Yield (row, item, start, cosine) candidates, where `start` is the item's implied word offset in the text."""
        embeddings = passages.directions(self._term_vectors)
        for passage, query, cosine in self._close_pairs(passages, embeddings):
            start = passages.offsets[passage] - self._items.offsets[query]
            yield int(passages.rows[passage]), int(
                self._items.rows[query]
            ), start, cosine
        query_items = self._items.rows[self._queries]
        stride = self._search.passage_words // 2
        for row, item, start in self._runs.hits(passages.words, passages.word_bounds):
            doc_embeddings = embeddings[
                slice(*np.searchsorted(passages.rows, [row, row + 1]))
            ]
            window_embeddings = doc_embeddings[
                max(start // stride - 1, 0) : (start + len(self._items.words_of(item)))
                // stride
                + 1
            ]
            item_embeddings = self._directions[
                slice(*np.searchsorted(query_items, [item, item + 1]))
            ]
            yield row, item, start, float((window_embeddings @ item_embeddings.T).max())

    def _close_pairs(
        self, passages: Passages, embeddings: np.ndarray
    ) -> Iterator[tuple[int, int, float]]:
        """Yield (passage, query, cosine) for similar pairs, skipping those that share too few terms to be worth aligning."""
        batch_size = _COSINE_BATCH_SIZE // (len(self._queries) + 1) + 1
        for batch_start in range(
            0, len(embeddings) if len(self._queries) else 0, batch_size
        ):
            cosines = (
                embeddings[batch_start : batch_start + batch_size] @ self._columns
            ).ravel()
            similar_pairs = np.flatnonzero(cosines >= self._search.least_cosine)
            passage_ids = batch_start + similar_pairs // len(self._queries)
            query_ids = self._queries[similar_pairs % len(self._queries)]
            query_terms = np.ascontiguousarray(self._items.terms(query_ids).T)
            is_shared = False
            for terms in np.ascontiguousarray(passages.terms(passage_ids).T):
                is_shared |= query_terms == terms
            weights = self._item_weights.take(query_ids, axis=0)
            is_candidate = (weights * is_shared.T).sum(axis=1) >= self._least_shared[
                query_ids
            ]
            yield from zip(
                passage_ids[is_candidate].tolist(),
                query_ids[is_candidate].tolist(),
                cosines[similar_pairs[is_candidate]].tolist(),
            )

    def _verify(
        self, words: np.ndarray, start: int, item: int, cosine: float
    ) -> Leak | None:
        """Align an item with the words around its expected `start`, returning a leak if the overlap meets the threshold."""
        item_words = self._items.words_of(item)
        answer = (
            self._answers[item]
            if len(self._answers[item])
            else item_words[-_SUFFIX_WORDS:]
        )
        margin = self._search.passage_words + len(item_words) // 4
        window = words[
            max(start - margin, 0) : start + len(item_words) + len(answer) + margin
        ]
        overlap = lcs_length(item_words.tolist(), window.tolist()) / len(item_words)
        has_answer = answer.tobytes() in window.tobytes()
        min_overlap = (
            self._search.paraphrase_overlap if has_answer else self._search.copy_overlap
        )
        return (
            Leak(overlap, min(cosine, 1.0), has_answer)
            if overlap >= min_overlap
            else None
        )
