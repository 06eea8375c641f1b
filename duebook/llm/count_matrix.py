"""A sparse count matrix optimized for hundreds of matrix-vector products within one task."""

from collections.abc import Callable, Iterable
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from duebook.llm.arrays import (
    to_binary_array,
    segment_offsets,
    from_binary_array,
    concat_ranges,
    run_starts,
)

CountWeighting = Callable[[np.ndarray], np.ndarray]

_PANEL_ENTRIES = 1 << 20


class CountMatrix:
    """A sparse matrix built from each row's ascending column indices and counts. Each entry is `weighting(count)`.

    Vectors cover only the non-empty columns, listed in `columns`. These are split into blocks with roughly equal
    numbers of entries, so that a block's lookups stay in the CPU cache regardless of the total column count.
    """

    def __init__(
        self,
        indices: Iterable[np.ndarray],
        counts: Iterable[np.ndarray],
        weighting: CountWeighting,
    ) -> None:
        (indices, offsets), (counts, _) = _concat_rows(indices), _concat_rows(counts)
        rows = np.split(indices, offsets[1:-1])
        column_nnz = np.zeros(int(indices.max(initial=0)) + 1, np.int64)
        for row in rows:
            column_nnz[row] += 1
        self.columns = np.flatnonzero(column_nnz)
        column_positions = np.cumsum(column_nnz > 0) - 1
        block_bounds = np.append(
            self.columns[
                run_starts(np.cumsum(column_nnz[self.columns]) // _PANEL_ENTRIES)
            ],
            len(column_nnz),
        )
        self._rows = np.arange(len(rows))
        self._panels = []
        for starts, stops in pairwise(
            offsets[:-1]
            + np.transpose([np.searchsorted(row, block_bounds) for row in rows])
        ):
            entries = concat_ranges(starts, stops - starts)
            self._panels.append(
                _ColumnBlock(
                    stops - starts,
                    column_positions[indices[entries]],
                    counts[entries],
                    weighting,
                )
            )

    def row_norms(self, column_weights: np.ndarray) -> np.ndarray:
        """Return the L2 norm of each row after scaling its entries by `column_weights`."""
        squared_norms = np.zeros(len(self._rows))
        for block in self._panels:
            block.add_to_rows(
                self._rows, block.scaled(column_weights) ** 2, squared_norms
            )
        return np.sqrt(squared_norms)

    def row_sums(self, rows: np.ndarray, column_weights: np.ndarray) -> np.ndarray:
        """Return the dot product of each selected row with `column_weights`."""
        sums = np.zeros(len(rows))
        for block in self._panels:
            block.add_to_rows(rows, block.scaled(column_weights), sums)
        return sums

    def column_sums(self, rows: np.ndarray, row_weights: np.ndarray) -> np.ndarray:
        """Return the sum of each non-empty column over the selected rows, weighted by `row_weights`."""
        sums = np.zeros(len(self.columns))
        for block in self._panels:
            block.add_to_columns(rows, row_weights, sums)
        return sums


class _ColumnBlock:
    """A dictionary-encoded block of columns. Each distinct (column, count) pair is one term, multiplied only once."""

    def __init__(
        self,
        sizes: np.ndarray,
        columns: np.ndarray,
        counts: np.ndarray,
        weighting: CountWeighting,
    ) -> None:
        encoded = pc.dictionary_encode(columns << 32 | counts)
        pairs = encoded.dictionary.to_numpy()
        term_ids = _downcast(encoded.indices.to_numpy())
        self._columns = pairs >> 32
        self._strengths = weighting(pairs & 0xFFFFFFFF).astype(float)
        self._terms = to_binary_array(term_ids, segment_offsets(sizes))
        self._kind = term_ids.dtype

    def scaled(self, column_weights: np.ndarray) -> np.ndarray:
        return column_weights.take(self._columns) * self._strengths

    def add_to_rows(
        self, rows: np.ndarray, term_values: np.ndarray, sums: np.ndarray
    ) -> None:
        term_ids, offsets = from_binary_array(self._terms.take(rows), self._kind)
        # Use Arrow's take because NumPy would upcast and bounds-check the indices on every call.
        entries = pc.take(term_values, term_ids, boundscheck=False).to_numpy()
        is_nonempty = offsets[:-1] < offsets[1:]
        sums[is_nonempty] += np.add.reduceat(entries, offsets[:-1][is_nonempty])

    def add_to_columns(
        self, rows: np.ndarray, row_weights: np.ndarray, sums: np.ndarray
    ) -> None:
        term_ids, offsets = from_binary_array(self._terms.take(rows), self._kind)
        term_sums = np.bincount(
            term_ids, np.repeat(row_weights, np.diff(offsets)), len(self._columns)
        )
        np.add.at(sums, self._columns, term_sums * self._strengths)


def _concat_rows(rows: Iterable[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    rows = list(map(_downcast, rows))
    return np.concatenate(rows), segment_offsets(list(map(len, rows)))


def _downcast(values: np.ndarray) -> np.ndarray:
    return values.astype(np.min_scalar_type(values.max(initial=0)))
