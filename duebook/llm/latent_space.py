"""Latent semantic analysis (LSA): the top singular vectors of a TF-IDF matrix with one row per passage.

Uses the randomized SVD of Halko, Martinsson and Tropp, "Finding structure with randomness" (2011).
The matrix is never collected. Each task multiplies its own passages by the current basis, Spark sums
the partial products, and only the fixed-size basis is collected to the driver.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame

from duebook.llm.arrays import (
    to_binary_array,
    segment_offsets,
    from_binary_array,
    group_indices_by_label,
    segment_ids,
    concat_ranges,
    run_starts,
)
from duebook.llm.batches import Batches, Columns, map_batches, map_groups, map_texts
from duebook.llm.text import Words, build_translation_table

# Number of hash buckets for words. One extra term with zero weight is used to pad short passages.
NUM_TERMS = 1 << 15

_ALPHANUMERIC = build_translation_table(
    lambda byte: byte if byte.isalnum() or not byte.isascii() else b" "
)
_OTHER_PUNCTUATION = r"[^\x00-\x7F\pL\pM\pN]"
_OVERSAMPLING = 8
_POWER_ITERATIONS = 2
_ROW_BLOCKS = 64
_INITIAL_QUANTIZATION_LEVELS = 3
_ITERATION_QUANTIZATION_LEVELS = 1023
_PASSAGE_BATCH_SIZE = 1 << 15
_PRODUCTS_AT_ONCE = 128

# A batch of a few hundred vectors fits in the CPU cache.
_VECTOR_BATCH_SIZE = 384


@dataclass(frozen=True)
class TermMatrix:
    """Term counts for a batch of passages. Each is two consecutive `blocks`, starting at its `first_blocks` index."""

    blocks: np.ndarray
    first_blocks: np.ndarray

    def terms(self, indices: np.ndarray | slice = slice(None)) -> np.ndarray:
        """Return one row of term ids per selected passage."""
        block_pairs = self.first_blocks[indices, None] + np.arange(2)
        return self.blocks.take(block_pairs, axis=0).reshape(
            -1, 2 * self.blocks.shape[1]
        )

    def squared_lengths(self, idf: np.ndarray) -> np.ndarray:
        """Return the squared L2 norm of each passage's TF-IDF vector."""
        terms = np.sort(self.terms(), axis=1)
        idf_sq = idf**2
        repeats = np.flatnonzero(terms.ravel()[1:] == terms.ravel()[:-1]) + 1
        repeats = repeats[repeats % terms.shape[1] > 0]
        # A term's nth repeat adds 2n + 1 to its squared count. The block sums cover the +1 for all terms at once.
        ranks = concat_ranges(
            1,
            np.diff(run_starts(repeats - np.arange(len(repeats))), append=len(repeats)),
        )
        correction = np.bincount(
            repeats // terms.shape[1],
            2 * ranks * idf_sq[terms.ravel()[repeats]],
            len(terms),
        )
        block_sums = idf_sq.take(self.blocks).sum(axis=1)
        return (
            block_sums[self.first_blocks]
            + block_sums[self.first_blocks + 1]
            + correction
        )

    def summed(self, term_vectors: np.ndarray) -> np.ndarray:
        """Return the sum of each passage's term vectors."""
        return self._pair_sums(term_vectors).take(self.first_blocks + 1, axis=0)

    def add_gram_product(
        self, term_vectors: np.ndarray, scales: np.ndarray, totals: np.ndarray
    ) -> None:
        """Add each passage's scaled vector sum to its terms' rows of `totals` in place, skipping the padding term."""
        pair_scales = np.zeros((len(self.blocks) + 1, 1), np.float32)
        pair_scales[self.first_blocks + 1, 0] = scales
        block_sums = self._pair_sums(term_vectors).astype(np.float32, copy=False)
        block_sums *= pair_scales
        _add_next_rows(block_sums)

        block_ids = (
            np.argsort(self.blocks.ravel(), kind="stable") // self.blocks.shape[1]
        )
        counts = np.bincount(self.blocks.ravel(), minlength=NUM_TERMS)[:NUM_TERMS]
        present_terms = np.flatnonzero(counts)
        bounds = segment_offsets(counts)
        ones = np.ones(_VECTOR_BATCH_SIZE, np.float32)
        # Terms with the same frequency form a rectangular array, which NumPy sums faster than ragged segments.
        for count, indices in group_indices_by_label(counts[present_terms]):
            terms = present_terms[indices]
            step = _VECTOR_BATCH_SIZE // count + 1
            postings = block_ids[bounds[terms][:, None] + np.arange(count)]
            for start in range(0, len(terms), step):
                batch_terms = terms[start : start + step]
                sums = totals.take(batch_terms, axis=0)
                for col in range(0, count, _VECTOR_BATCH_SIZE):
                    vectors = block_sums.take(
                        postings[
                            start : start + step, col : col + _VECTOR_BATCH_SIZE
                        ].T,
                        axis=0,
                    )
                    sums += np.dot(
                        ones[: len(vectors)], vectors.reshape(len(vectors), -1)
                    ).reshape(sums.shape)
                totals[batch_terms] = sums

    def _pair_sums(self, term_vectors: np.ndarray) -> np.ndarray:
        """Sum the term vectors of each block and its predecessor. An extra final row sums only the last block."""
        sums = np.empty(
            (len(self.blocks) + 1, term_vectors.shape[1]), term_vectors.dtype
        )
        sums[0], step = (
            0,
            _VECTOR_BATCH_SIZE * 4 // term_vectors.itemsize // self.blocks.shape[1] + 1,
        )
        for start in range(0, len(self.blocks), step):
            vectors = term_vectors.take(self.blocks[start : start + step].T, axis=0)
            np.add.reduce(
                vectors, dtype=sums.dtype, out=sums[start + 1 : start + 1 + step]
            )
        _add_next_rows(sums)
        return sums


@dataclass(frozen=True)
class Passages(TermMatrix):
    """Overlapping passages for a batch of texts. Texts are split into blocks; a passage is two consecutive blocks.

    Words are lowercased runs of letters and digits. For each passage, `rows` holds the row index of its
    text and `offsets` holds the index of its first word.
    """

    block_bounds: np.ndarray
    words: np.ndarray
    word_bounds: np.ndarray
    rows: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, passage_words: int) -> "Passages":
        """Split texts into passages. A text without words produces no passages."""
        hashes, word_counts = hash_words(texts)
        stride = passage_words // 2
        block_counts = np.where(
            word_counts > 0, np.maximum(-(-word_counts // stride), 2), 0
        )
        block_bounds = segment_offsets(block_counts)
        passage_counts = np.maximum(block_counts - 1, 0)
        terms = np.full(block_bounds[-1] * stride, NUM_TERMS, np.uint16)
        terms[concat_ranges(block_bounds[:-1] * stride, word_counts)] = hashes & (
            NUM_TERMS - 1
        )
        first_blocks = concat_ranges(block_bounds[:-1], passage_counts)
        offsets = stride * concat_ranges(0, passage_counts)
        blocks = terms.reshape(-1, stride)
        return cls(
            blocks,
            first_blocks,
            block_bounds,
            hashes,
            segment_offsets(word_counts),
            segment_ids(passage_counts),
            offsets,
        )

    def words_of(self, row: int) -> np.ndarray:
        """Return the word hashes of the text at `row`."""
        return self.words[self.word_bounds[row] : self.word_bounds[row + 1]]

    def directions(self, term_vectors: np.ndarray) -> np.ndarray:
        """Return L2-normalized passage vectors, whose dot products are cosine similarities."""
        vectors = self.summed(term_vectors)
        vectors /= np.sqrt(np.einsum("ij,ij->i", vectors, vectors))[
            :, None
        ] + np.float32(1e-9)
        return vectors


def hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated word hashes of all texts and the word count of each text."""
    words = Words.of(
        pc.utf8_lower(pc.replace_substring_regex(texts, _OTHER_PUNCTUATION, " ")),
        _ALPHANUMERIC,
    )
    return words.hashes(), words.counts


def pack_terms(texts_df: DataFrame, passage_words: int) -> DataFrame:
    """Pack each text's blocks into two-byte `terms`, with its `weight` (default 1). Packed input is returned as is.

    When texts are read several times, materialize the result and use it instead to avoid tokenizing again.
    """

    def pack_batch(batch: pa.RecordBatch) -> Columns:
        passages = Passages.of(batch["text"], passage_words)
        terms = to_binary_array(
            passages.blocks.ravel(), passages.block_bounds * passages.blocks.shape[1]
        )
        return terms, (
            batch["weight"] if "weight" in batch.schema.names else np.ones(len(batch))
        )

    return (
        map_texts(texts_df, pack_batch, "terms binary, weight double")
        if "text" in texts_df.columns
        else texts_df
    )


def compute_idf(texts_df: DataFrame, passage_words: int) -> np.ndarray:
    """Compute each term's smoothed inverse document frequency, treating passages as documents."""

    def count_doc_freqs(batches: Batches) -> Iterator[Columns]:
        doc_freqs = np.zeros(NUM_TERMS + 1, np.int64)
        for matrix, _ in _iter_term_matrices(batches, passage_words):
            terms = np.sort(matrix.terms(), axis=1)
            terms[:, 1:][terms[:, 1:] == terms[:, :-1]] = NUM_TERMS
            # The padding term's slot holds the total passage count.
            doc_freqs += np.append(
                np.bincount(terms.ravel(), minlength=NUM_TERMS)[:NUM_TERMS], len(terms)
            )
        yield np.flatnonzero(doc_freqs), doc_freqs[doc_freqs > 0]

    counts_df = map_batches(
        pack_terms(texts_df, passage_words), count_doc_freqs, "term long, holders long"
    )
    totals = counts_df.groupBy("term").sum("holders").toArrow()
    doc_freqs = np.zeros(NUM_TERMS + 1)
    doc_freqs[totals.column(0).to_numpy()] = totals.column(1).to_numpy()
    return np.append(
        np.log((doc_freqs[NUM_TERMS] + 2) / (doc_freqs[:NUM_TERMS] + 1)), 0
    ).astype(np.float32)


def singular_vectors(
    texts_df: DataFrame, idf: np.ndarray, passage_words: int, dimensions: int
) -> np.ndarray:
    """Return the top right singular vectors as columns. Each passage row's squared norm is its text's `weight`."""
    packed_df = pack_terms(texts_df, passage_words)
    term_vectors = _init_term_vectors(idf, passage_words, dimensions + _OVERSAMPLING)
    basis = _orthonormalize(_gram_product(packed_df, idf, passage_words, term_vectors))
    for _ in range(_POWER_ITERATIONS - 1):
        term_vectors, scales = _quantize(basis * idf[:, None], passage_words)
        basis = _orthonormalize(
            _gram_product(packed_df, idf, passage_words, term_vectors) * scales
        )
    return np.ascontiguousarray(basis[:, :dimensions])


def _init_term_vectors(
    idf: np.ndarray, passage_words: int, num_columns: int
) -> np.ndarray:
    """Initialize term vectors with random signs scaled by quantized IDF. Small integers sum faster than floats."""
    signs = (
        2
        * np.random.default_rng(0).integers(
            2, size=(len(idf), num_columns), dtype=np.int8
        )
        - 1
    )
    dtype = np.min_scalar_type(-_INITIAL_QUANTIZATION_LEVELS * passage_words - 1)
    return (
        signs
        * np.ceil(idf / idf.max() * _INITIAL_QUANTIZATION_LEVELS).astype(dtype)[:, None]
    )


def _quantize(
    term_vectors: np.ndarray, passage_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return integer term vectors and per-column scales. The next power iteration damps the rounding error."""
    scales = np.abs(term_vectors).max(axis=0) / _ITERATION_QUANTIZATION_LEVELS
    return (
        np.rint(term_vectors / scales).astype(
            np.min_scalar_type(-_ITERATION_QUANTIZATION_LEVELS * passage_words - 1)
        ),
        scales,
    )


def _add_next_rows(rows: np.ndarray) -> None:
    """Add the next row to each row, in place."""
    for start in range(0, len(rows) - 1, _VECTOR_BATCH_SIZE):
        next_rows = rows[start + 1 : start + 1 + _VECTOR_BATCH_SIZE].copy()
        rows[start : start + len(next_rows)] += next_rows


def _orthonormalize(matrix: np.ndarray) -> np.ndarray:
    """Return a tall matrix's left singular vectors by descending singular value, dropping numerical noise."""
    blocks = np.array_split(matrix, _ROW_BLOCKS)
    eigenvalues, rotation = np.linalg.eigh(
        sum(block.T @ block.astype(float) for block in blocks)
    )
    significant = np.flatnonzero(eigenvalues > 1e-10 * eigenvalues.max(initial=0))[::-1]
    rotation = rotation[:, significant] / np.sqrt(eigenvalues[significant])
    return np.concatenate([(block @ rotation).astype(np.float32) for block in blocks])


def _iter_term_matrices(
    batches: Batches, passage_words: int
) -> Iterator[tuple[TermMatrix, np.ndarray]]:
    """Yield term matrices of bounded size and their passage weights from batches of packed terms."""
    stride = passage_words // 2
    for batch in batches:
        terms, bounds = from_binary_array(batch["terms"], np.uint16)
        blocks = terms.reshape(-1, stride)
        counts = np.maximum(np.diff(bounds) // stride - 1, 0)
        first_blocks = concat_ranges(bounds[:-1] // stride, counts)
        weights = np.repeat(batch["weight"].to_numpy(), counts)
        for start in range(0, len(weights), _PASSAGE_BATCH_SIZE):
            chunk = slice(start, start + _PASSAGE_BATCH_SIZE)
            min_block, max_block = first_blocks[chunk][[0, -1]]
            yield TermMatrix(
                blocks[min_block : max_block + 2], first_blocks[chunk] - min_block
            ), weights[chunk]


def _gram_product(
    packed_df: DataFrame, idf: np.ndarray, passage_words: int, term_vectors: np.ndarray
) -> np.ndarray:
    """Compute `A.T @ A @ basis` for the TF-IDF matrix A. `term_vectors` is the basis with rows scaled by `idf`.

    Partial products are summed by tree aggregation, so group size does not grow with the number of tasks.
    """
    broadcast_vectors = packed_df.sparkSession.sparkContext.broadcast(term_vectors)
    shape = term_vectors.shape
    fan_in = _PRODUCTS_AT_ONCE
    bounds = shape[1] * np.linspace(0, shape[0], _ROW_BLOCKS + 1).astype(np.int64)

    def multiply_partition(batches: Batches) -> Iterator[Columns]:
        product = np.zeros(shape, np.float32)
        for matrix, weights in _iter_term_matrices(batches, passage_words):
            matrix.add_gram_product(
                broadcast_vectors.value, weights / matrix.squared_lengths(idf), product
            )
        if product.any():
            product *= idf[:, None]
            node = TaskContext.get().partitionId() // fan_in
            blocks = to_binary_array(product.ravel(), bounds)
            for block in range(_ROW_BLOCKS):
                yield [node * _ROW_BLOCKS + block], blocks[block : block + 1]

    def sum_partials(partials: pa.Table) -> Columns:
        values, _ = from_binary_array(partials["values"].combine_chunks(), np.float32)
        total = values.reshape(len(partials), -1).sum(axis=0, dtype=float)
        node, block = divmod(partials["cell"][0].as_py(), _ROW_BLOCKS)
        return [node // fan_in * _ROW_BLOCKS + block], [
            total.astype(np.float32).tobytes()
        ]

    schema = "cell int, values binary"
    sums_df = map_batches(packed_df, multiply_partition, schema)
    num_nodes = packed_df.rdd.getNumPartitions()
    while num_nodes > 1:
        sums_df = map_groups(sums_df, "cell", sum_partials, schema)
        num_nodes = -(-num_nodes // fan_in)
    product = np.zeros(term_vectors.size, np.float32)
    for block, values in sums_df.collect():
        product[bounds[block] : bounds[block + 1]] += np.frombuffer(values, np.float32)
    broadcast_vectors.destroy()
    return product.reshape(shape)
