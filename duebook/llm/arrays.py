"""Shared NumPy utilities for ragged arrays, hashing and hash tables."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_FIRST_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)
_SECOND_MULTIPLIER = np.uint64(0x94D049BB133111EB)

_INSERT_BATCH_SIZE = 1 << 16


def mix64(values: np.ndarray) -> np.ndarray:
    """Return a well-distributed 64-bit hash of each integer. Distinct integers never collide."""
    hashes = values.astype(np.uint64)
    hashes += GOLDEN_RATIO_64
    hashes ^= hashes >> 30
    hashes *= _FIRST_MULTIPLIER
    hashes ^= hashes >> 27
    hashes *= _SECOND_MULTIPLIER
    hashes ^= hashes >> 31
    return hashes


def segment_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offsets of consecutive segments of the given sizes, followed by the final end offset."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, dtype=np.int64, out=offsets[1:])
    return offsets


def segment_ids(sizes: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(sizes)), sizes)


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the ranges `[start, start + size)` into one array."""
    offsets = segment_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_run_start[1:])
    return np.flatnonzero(is_run_start)


def tally(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct values in ascending order and their counts."""
    sorted_values = np.sort(values)
    starts = run_starts(sorted_values)
    return sorted_values[starts], np.diff(starts, append=len(sorted_values))


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the distinct values in ascending order. Sorting is much faster than the hash-based `np.unique`."""
    sorted_values = np.sort(values)
    return sorted_values[run_starts(sorted_values)]


def lexicographic_argsort(columns: Sequence[np.ndarray]) -> np.ndarray:
    """Return the indices that sort rows by unsigned integer columns, from first to last. The sort is not stable.

    The columns are packed into a single sort key, which is several times faster than `np.lexsort`.
    """
    sort_key, *remaining_columns = columns
    for column in remaining_columns:
        sort_key = _compress_to_32_bits(sort_key) << 32 | _compress_to_32_bits(column)
    return np.argsort(sort_key)


def group_indices_by_label(labels: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Return (label, indices) pairs with the indices in ascending order. Labels must be non-negative."""
    order = np.argsort(
        labels.astype(np.min_scalar_type(labels.max(initial=0))), kind="stable"
    )
    starts = run_starts(labels[order])
    return zip(labels[order[starts]].tolist(), np.split(order, starts[1:]))


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack a ragged array into an Arrow binary array with one value per segment."""
    byte_offsets = (offsets * values.itemsize).astype(np.int32)
    return pa.Array.from_buffers(
        pa.binary(),
        len(offsets) - 1,
        [None, pa.py_buffer(byte_offsets), pa.py_buffer(values)],
    )


def from_binary_array(
    column: pa.Array, dtype: np.dtype | type
) -> tuple[np.ndarray, np.ndarray]:
    """Unpack a binary or string column into flat values and segment offsets. The column must not contain nulls."""
    column = column.cast(pa.binary())
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(
        offsets, np.int32, len(column) + 1, 4 * column.offset
    ).astype(np.int64)
    values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(dtype)
    return values, (offsets - offsets[0]) // values.itemsize


class KeyTable:
    """A hash table mapping uint64 keys to non-negative integers, with vectorized lookups and inserts."""

    MISSING = -1

    def __init__(self) -> None:
        self._reset(bits=4)

    @classmethod
    def of_positions(cls, keys: np.ndarray) -> "KeyTable":
        """Build a table that maps each key to its position. Keys must be distinct."""
        table = cls()
        table.add(keys, np.arange(len(keys)))
        return table

    def __len__(self) -> int:
        return self._size

    def get(self, keys: np.ndarray) -> np.ndarray:
        """Return the value for each key, or MISSING if the key is absent."""
        slots = self._first_slots(keys)
        values = self._values[slots]
        pending = np.flatnonzero((self._keys[slots] != keys) & (values != self.MISSING))
        slots = slots[pending]
        while len(pending):
            slots = (slots + 1) & (len(self._keys) - 1)
            values[pending] = slot_values = self._values[slots]
            is_collision = (self._keys[slots] != keys[pending]) & (
                slot_values != self.MISSING
            )
            pending = pending[is_collision]
            slots = slots[is_collision]
        return values

    def add(self, keys: np.ndarray, values: np.ndarray) -> None:
        """Insert key-value pairs. Keys must be distinct and not already in the table."""
        if 2 * (self._size + len(keys)) > len(self._keys):
            is_occupied = self._values != self.MISSING
            keys = np.concatenate([self._keys[is_occupied], keys])
            values = np.concatenate([self._values[is_occupied], values])
            self._reset(bits=(2 * len(keys)).bit_length())
        self._size += len(keys)
        slots = self._first_slots(keys)
        while len(keys):
            is_empty = self._values[slots] == self.MISSING
            self._keys[slots[is_empty]] = keys[is_empty]
            inserted = is_empty & (self._keys[slots] == keys)
            self._values[slots[inserted]] = values[inserted]
            keys = keys[~inserted]
            values = values[~inserted]
            slots = (slots[~inserted] + 1) & (len(self._keys) - 1)

    def _reset(self, bits: int) -> None:
        self._bits, self._size = bits, 0
        self._keys = np.zeros(1 << bits, np.uint64)
        self._values = np.full(1 << bits, self.MISSING, np.int64)

    def _first_slots(self, keys: np.ndarray) -> np.ndarray:
        return _hash_to_slots(keys, self._bits)


class KeyIndex:
    """A read-only hash index over a fixed array of distinct uint64 keys.

    Keys are not copied. A slot stores only a position in the key array, so it is a quarter the size of a `KeyTable` slot.
    """

    MISSING = -1

    def __init__(self, keys: np.ndarray) -> None:
        self._keys = keys
        self._bits = (2 * len(keys) + 1).bit_length()
        self._positions = np.full(1 << self._bits, self.MISSING, np.int32)
        for batch_start in range(0, len(keys), _INSERT_BATCH_SIZE):
            slots = _hash_to_slots(
                keys[batch_start : batch_start + _INSERT_BATCH_SIZE], self._bits
            )
            positions = np.arange(batch_start, batch_start + len(slots), dtype=np.int32)
            while len(slots):
                is_empty = self._positions[slots] == self.MISSING
                self._positions[slots[is_empty]] = positions[is_empty]
                pending = self._positions[slots] != positions
                positions = positions[pending]
                slots = (slots[pending] + 1) & (len(self._positions) - 1)

    def get(self, keys: np.ndarray) -> np.ndarray:
        """Return the position of each key, or MISSING if the key is absent."""
        slots = _hash_to_slots(keys, self._bits)
        positions = self._positions[slots].astype(np.int64)
        if not len(self._keys):
            return positions
        pending = np.flatnonzero(
            (self._keys[positions] != keys) & (positions != self.MISSING)
        )
        slots = slots[pending]
        while len(pending):
            slots = (slots + 1) & (len(self._positions) - 1)
            positions[pending] = slot_positions = self._positions[slots].astype(
                np.int64
            )
            is_collision = (self._keys[slot_positions] != keys[pending]) & (
                slot_positions != self.MISSING
            )
            pending = pending[is_collision]
            slots = slots[is_collision]
        return positions


def _compress_to_32_bits(values: np.ndarray) -> np.ndarray:
    """Map values to order-preserving 32-bit codes by ranking the large ones. Requires fewer than 2**31 values."""
    codes = values.astype(np.uint64)
    large_indices = np.flatnonzero(values >= 1 << 31)
    codes[large_indices] = (1 << 31) + np.unique(
        values[large_indices], return_inverse=True
    )[1]
    return codes


def _hash_to_slots(keys: np.ndarray, bits: int) -> np.ndarray:
    return (((keys ^ (keys >> 23)) * _FIRST_MULTIPLIER) >> (64 - bits)).view(np.int64)
