"""Language identification by rank-order profiles.

The method follows Cavnar and Trenkle, "N-gram-based text categorization" (1994). A profile lists the
most frequent n-grams of one to three characters, taken from lowercased words padded with a space on each
side. Frequency ties are broken by code point order.
"""

import sys
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, desc, isnotnull, sort_array, struct

from duebook.llm.arrays import (
    KeyTable,
    segment_offsets,
    distinct,
    concat_ranges,
    run_starts,
    tally,
)
from duebook.llm.batches import (
    Batches,
    Columns,
    map_batches,
    map_texts,
    slice_text_batches,
    select_texts,
)
from duebook.llm.text import SPACE, code_points
from duebook.operators.ranking import top_per_group

UNDETERMINED = "und"
MAX_LANGUAGES = 500

# Every letter's code point fits in 18 bits, so a 64-bit key holds three of them plus the row index within the slice.
_LETTER_BITS = 18
_NGRAM_BITS = 3 * _LETTER_BITS
# Bit masks that select the first one, two or three characters of a key.
_PREFIX_MASKS = np.array(
    [(1 << _NGRAM_BITS) - (1 << dropped * _LETTER_BITS) for dropped in (2, 1, 0)],
    np.uint64,
)


@dataclass(frozen=True)
class LanguageProfiles:
    """Each language's n-grams by descending frequency. A missing n-gram has an out-of-place distance of `size`."""

    grams: dict[str, np.ndarray]
    size: int


def train_profiles(docs: DataFrame, size: int = 1000) -> LanguageProfiles:
    """Count the n-grams of all documents that have a `lang`, and keep the `size` most frequent per language.

    Duplicate rows each count. To bound the result size, raises ValueError for more than MAX_LANGUAGES languages.
    """
    labelled = select_texts(docs, col("lang").cast("string")).filter(isnotnull("lang"))
    counts = map_batches(
        labelled, _count_ngrams_by_language, "lang string, gram long, count long"
    )
    totals = counts.groupBy("lang", "gram").agg(F.sum("count").alias("count"))
    ranked = top_per_group(totals, ["lang"], [desc("count"), "gram"], size)
    ngrams_by_rank = sort_array(collect_list(struct("place", "gram")))["gram"]
    profiles = (
        ranked.groupBy("lang")
        .agg(ngrams_by_rank)
        .orderBy("lang")
        .take(MAX_LANGUAGES + 1)
    )
    if len(profiles) > MAX_LANGUAGES:
        raise ValueError(f"The column lang holds more than {MAX_LANGUAGES} languages")
    return LanguageProfiles(
        {lang: np.array(ngrams, np.uint64) for lang, ngrams in profiles}, size
    )


def identify_languages(
    docs: DataFrame, profiles: LanguageProfiles, document_grams: int = 300
) -> DataFrame:
    """Return `doc_id`, the nearest language as `lang_pred`, and a `score` from 0 to 1 for each input row.

    The distance is the sum of the out-of-place distances of the document's most frequent n-grams, and the
    score is one minus its ratio to the maximum possible distance. Ties go to the first language in
    code point order. The result is `und` with score 0 if the text has no letters or there are no profiles.
    """
    profiles_bc = docs.sparkSession.sparkContext.broadcast(profiles)

    def identify(batch: pa.RecordBatch) -> Columns:
        return batch["doc_id"], *_find_nearest_language(
            batch["text"],
            profiles_bc.value,
            min(document_grams, profiles_bc.value.size),
        )

    return map_texts(
        select_texts(docs), identify, "doc_id long, lang_pred string, score double"
    )


def _count_ngrams_by_language(batches: Batches) -> Iterator[Columns]:
    for batch in batches:
        for lang in batch["lang"].unique():
            for batch_slice in slice_text_batches(
                [batch.filter(pc.equal(batch["lang"], lang))]
            ):
                ngrams, counts = _count_total_ngrams(batch_slice["text"])
                yield pa.repeat(lang, len(ngrams)), ngrams.view(np.int64), counts


def _count_total_ngrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct n-grams and their total counts across all texts."""
    windows, ngram_ids, counts = _count_ngrams(_ngram_keys(texts)[0])
    return _lookup_ngrams(windows, ngram_ids), counts


def _find_nearest_language(
    texts: pa.Array, profiles: LanguageProfiles, document_grams: int
) -> tuple[pa.Array, np.ndarray]:
    if not profiles.grams:
        return pa.repeat(UNDETERMINED, len(texts)), np.zeros(len(texts))
    ngrams, sizes = _build_document_profiles(texts, document_grams)
    ranks = concat_ranges(0, sizes)
    starts = segment_offsets(sizes[sizes > 0])[:-1]
    ngram_index = KeyTable.of_positions(distinct(ngrams))
    positions = ngram_index.get(ngrams)

    distances = np.zeros((len(profiles.grams), len(texts)))
    for distance, profile in zip(distances, profiles.grams.values()):
        # The extra slot is a sentinel for profile n-grams that appear in no document of this slice.
        language_ranks = np.full(len(ngram_index) + 1, -profiles.size)
        language_ranks[ngram_index.get(profile)] = np.arange(len(profile))
        out_of_place = np.minimum(
            np.abs(language_ranks[positions] - ranks), profiles.size
        )
        distance[sizes > 0] = np.add.reduceat(out_of_place, starts)

    max_distances = sizes * profiles.size
    has_letter = pc.match_substring_regex(texts, r"\pL").to_numpy(
        zero_copy_only=False
    ) & (max_distances > 0)
    languages = pa.array([UNDETERMINED, *profiles.grams]).take(
        np.where(has_letter, distances.argmin(axis=0) + 1, 0)
    )
    return languages, np.where(
        has_letter, 1 - distances.min(axis=0) / np.maximum(max_distances, 1), 0
    )


def _build_document_profiles(
    texts: pa.Array, size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's top `size` n-grams in rank order, concatenated, and the number of n-grams per text."""
    keys, lengths = _ngram_keys(texts)
    keys |= np.repeat(np.arange(len(texts), dtype=np.uint64) << _NGRAM_BITS, lengths)[
        : len(keys)
    ]
    windows, ngram_ids, counts = _count_ngrams(keys)
    text_offsets = segment_offsets(lengths)
    text_ends = text_offsets[1:][(windows >> _NGRAM_BITS).view(np.int64)]
    # Counts are less than the text length, so end offset minus count sorts by text, then by descending frequency.
    # Packing the n-gram id into the low bits and sorting the values is much faster than argsort.
    sorted_keys = np.sort((text_ends[ngram_ids // 3] - counts) << 32 | ngram_ids)
    offsets = np.searchsorted(sorted_keys, text_offsets << 32)
    sizes = np.minimum(np.diff(offsets), size)
    return (
        _lookup_ngrams(
            windows, sorted_keys[concat_ranges(offsets[:-1], sizes)] & ((1 << 32) - 1)
        ),
        sizes,
    )


def _ngram_keys(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the packed key of each three-character window in the padded texts, and the padded text lengths."""
    codepoints, lengths = code_points(texts, padding="  ")
    # The table covers every code point, so clipping is only used to skip the slower bounds check.
    normalized = _build_normalization_table().take(codepoints, mode="clip")
    keys = normalized[:-2] << _LETTER_BITS
    keys |= normalized[1:-1]
    keys <<= _LETTER_BITS
    keys |= normalized[2:]
    return keys, lengths


def _count_ngrams(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct windows in ascending order, and the id and count of each distinct n-gram.

    Every occurrence of an n-gram is the prefix of one window, so its count is the sum over a run of sorted windows.
    An n-gram whose run starts at `i` has the id `3 * i + n - 1`, so ids increase in code point order.
    """
    windows, window_counts = tally(keys)
    first_is_letter, second_is_letter = (
        (windows >> shift * _LETTER_BITS) & ((1 << _LETTER_BITS) - 1) != SPACE
        for shift in (2, 1)
    )
    trigram_indices = np.flatnonzero(second_is_letter)
    ngram_ids = [3 * trigram_indices + 2]
    counts = [window_counts[trigram_indices]]
    for n, is_ngram in ((1, first_is_letter), (2, first_is_letter | second_is_letter)):
        starts = run_starts(windows >> (3 - n) * _LETTER_BITS)
        valid_runs = np.flatnonzero(is_ngram[starts])
        ngram_ids.append(3 * starts[valid_runs] + (n - 1))
        counts.append(np.add.reduceat(window_counts, starts)[valid_runs])
    return windows, np.concatenate(ngram_ids), np.concatenate(counts)


def _lookup_ngrams(windows: np.ndarray, ngram_ids: np.ndarray) -> np.ndarray:
    """Return the packed characters of the n-grams with the given ids."""
    starts = ngram_ids // 3
    return windows[starts] & _PREFIX_MASKS[ngram_ids - 3 * starts]


@cache
def _build_normalization_table() -> np.ndarray:
    """Build a lookup table that lowercases letters and combining marks, and maps other code points to a space."""
    table = np.full(sys.maxunicode + 1, SPACE, np.uint64)
    letters = [
        codepoint
        for codepoint in range(1 << _LETTER_BITS)
        if unicodedata.category(chr(codepoint))[0] in "LM"
    ]
    table[letters] = [ord(chr(codepoint).lower()[0]) for codepoint in letters]
    return table
