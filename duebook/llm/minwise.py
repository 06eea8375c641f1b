"""Word shingling, MinHash signatures, and all-pairs comparison for a bounded number of shingle sets."""

import math
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa

from duebook.llm.arrays import (
    GOLDEN_RATIO_64,
    segment_offsets,
    distinct,
    mix64,
    segment_ids,
    concat_ranges,
    run_starts,
)
from duebook.llm.text import WHITESPACE_TABLE, Words

NUM_HASHES = 128

# Number of bits a sketch keeps per MinHash value, stored as bit planes of two 64-bit words each.
_SKETCH_BITS = 4
_LOWERCASE_TABLE = WHITESPACE_TABLE.lower()
_MULTIPLIERS = (mix64(np.arange(NUM_HASHES)) >> 32).astype(np.uint32) | 1
_BLOCK_CELLS = 1 << 21


def build_shingle_sets(texts: pa.Array, shingle_words: int) -> list[np.ndarray]:
    """Return each text's sorted, distinct 64-bit shingle hashes. A short text with at least one word is one shingle."""
    words = Words.of(texts, _LOWERCASE_TABLE)
    # Zero-pad after each text, which also completes the single shingle of a short text.
    starts = segment_offsets(words.counts + shingle_words)
    padded = np.zeros(starts[-1] + shingle_words, np.uint64)
    padded[concat_ranges(starts[:-1], words.counts)] = words.hashes()
    rolling_hashes = padded[: starts[-1]].copy()
    for offset in range(1, shingle_words):
        rolling_hashes *= GOLDEN_RATIO_64
        rolling_hashes += padded[offset : offset + starts[-1]]
    hashes = mix64(rolling_hashes)
    sizes = np.maximum(words.counts - shingle_words + 1, np.minimum(words.counts, 1))
    return [
        distinct(hashes[start : start + size])
        for start, size in zip(starts.tolist(), sizes.tolist())
    ]


def compute_minhash_signatures(shingle_sets: list[np.ndarray]) -> np.ndarray:
    """Return one row per set with its minimum under each of NUM_HASHES permutations, or zeros for an empty set."""
    sizes = np.array([len(shingles) for shingles in shingle_sets])
    low, high = np.concatenate(shingle_sets).view(np.uint32).reshape(-1, 2).T.copy()
    starts = segment_offsets(sizes)[:-1][sizes > 0]
    permuted = np.empty_like(low)
    minhashes = np.empty((NUM_HASHES, len(starts)), np.uint32)
    for row, multiplier in zip(minhashes, _MULTIPLIERS):
        np.multiply(low, multiplier, out=permuted)
        permuted += high
        np.minimum.reduceat(permuted, starts, out=row)
    signatures = np.zeros((len(shingle_sets), NUM_HASHES), np.uint32)
    signatures[sizes > 0] = minhashes.T
    return signatures


def build_sketches(signatures: np.ndarray) -> np.ndarray:
    """Build b-bit MinHash sketches by packing the low bits of the hashes into one row of bytes per set."""
    return np.hstack(
        [
            np.packbits((signatures >> bit & 1).astype(bool), axis=1)
            for bit in range(_SKETCH_BITS)
        ]
    )


def min_matching_hashes(similarity: float, false_negative_rate: float) -> int:
    """Return the matching-hash threshold that misses pairs at `similarity` with at most `false_negative_rate`."""
    p_match = similarity + (1 - similarity) / (1 << _SKETCH_BITS)
    pmf = (
        math.comb(NUM_HASHES, k) * p_match**k * (1 - p_match) ** (NUM_HASHES - k)
        for k in range(NUM_HASHES)
    )
    return sum(cdf <= false_negative_rate for cdf in accumulate(pmf))


def compare_sketches(sketches: np.ndarray, min_matches: int) -> np.ndarray:
    """Return a boolean matrix of the sketch pairs that match on at least `min_matches` hashes."""
    planes = np.ascontiguousarray(
        sketches.view(np.uint64)
        .reshape(len(sketches), _SKETCH_BITS, -1)
        .transpose(1, 2, 0)
    )
    is_match = np.empty((len(sketches), len(sketches)), bool)
    for start in range(0, len(sketches), 16):
        diff_bits = np.bitwise_or.reduce(
            planes[:, :, start : start + 16, None] ^ planes[:, :, None, :]
        )
        is_match[start : start + 16] = (
            np.bitwise_count(diff_bits).sum(axis=0, dtype=np.uint8)
            <= NUM_HASHES - min_matches
        )
    return is_match


def meets_jaccard_threshold(shingle_sets: list[np.ndarray], percent: int) -> np.ndarray:
    """Return a boolean matrix of the set pairs whose Jaccard similarity, as a percentage, is at least `percent`."""
    sizes = np.array([len(shingles) for shingles in shingle_sets])
    shingles = np.concatenate(shingle_sets)
    order = np.argsort(shingles, kind="stable")
    doc_freqs = np.diff(run_starts(shingles[order]), append=len(shingles))
    rows = segment_ids(sizes)[order][np.repeat(doc_freqs > 1, doc_freqs)]
    columns = segment_ids(doc_freqs[doc_freqs > 1])

    # Count intersections by multiplying the set-by-shared-shingle incidence matrix by its transpose, in column blocks.
    overlaps, column_count = np.zeros(
        (len(shingle_sets), len(shingle_sets)), np.int32
    ), np.count_nonzero(doc_freqs > 1)
    block_width = max(_BLOCK_CELLS // len(shingle_sets), 1)
    for start in range(0, column_count, block_width):
        entries = slice(*np.searchsorted(columns, [start, start + block_width]))
        block = np.zeros(
            (len(shingle_sets), min(block_width, column_count - start)), np.float32
        )
        block[rows[entries], columns[entries] - start] = 1
        overlaps += (block @ block.T).astype(np.int32)
    np.fill_diagonal(overlaps, sizes)
    return np.array(
        [
            100 * row >= percent * (size + sizes - row)
            for size, row in zip(sizes, map(np.int64, overlaps))
        ]
    )


def find_connected_components(adjacency: np.ndarray) -> Iterator[np.ndarray]:
    """Yield the connected components of a symmetric adjacency matrix, excluding singletons."""
    unvisited = np.count_nonzero(adjacency, axis=1) > adjacency.diagonal()
    while unvisited.any():
        frontiers = [np.array([unvisited.argmax()])]
        while len(frontiers[-1]):
            unvisited[frontiers[-1]] = False
            frontiers.append(
                np.flatnonzero(adjacency[frontiers[-1]].any(axis=0) & unvisited)
            )
        yield np.sort(np.concatenate(frontiers))
