"""Represent a batch of texts as flat arrays of code points or words."""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from duebook.llm.arrays import (
    GOLDEN_RATIO_64,
    segment_offsets,
    from_binary_array,
    mix64,
    concat_ranges,
)

SPACE = ord(" ")

_LOW_BYTE_MASKS = np.array(
    [(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)


def code_points(texts: pa.Array, padding: str = "") -> tuple[np.ndarray, np.ndarray]:
    """Add `padding` to both sides of each text and return the concatenated code points and per-text lengths."""
    padded = pc.binary_join_element_wise(padding, texts.cast(pa.string()), padding, "")
    utf8_bytes, _ = from_binary_array(padded, np.uint8)
    codepoints = np.frombuffer(str(utf8_bytes, "utf-8").encode("utf-32-le"), "<u4")
    return codepoints, pc.utf8_length(padded).to_numpy().astype(np.int64)


def build_translation_table(convert: Callable[[bytes], bytes]) -> bytes:
    """Build a `bytes.translate` table that applies `convert` to each byte."""
    return b"".join(convert(bytes([byte])) for byte in range(256))


WHITESPACE_TABLE = build_translation_table(
    lambda byte: b" " if byte.isspace() else byte
)


@dataclass(frozen=True)
class Words:
    """The words in a batch of texts, as byte ranges of `content`. `counts` holds the number of words per text."""

    content: bytes
    starts: np.ndarray
    lengths: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(
        cls, texts: pa.Array, translation_table: bytes = WHITESPACE_TABLE
    ) -> "Words":
        """Apply `translation_table` to the UTF-8 bytes and split the result into words on spaces."""
        # Append eight spaces to separate the texts and let `hashes` read eight bytes from any offset in a word.
        raw, offsets = from_binary_array(
            pc.binary_join_element_wise(texts.cast(pa.string()), " " * 8, ""), np.uint8
        )
        content = raw.tobytes().translate(translation_table)
        word_boundaries = np.flatnonzero(
            np.diff(np.frombuffer(content, np.uint8) != SPACE, prepend=False)
        )
        starts = word_boundaries[::2].copy()
        return cls(
            content,
            starts,
            word_boundaries[1::2] - starts,
            np.diff(np.searchsorted(starts, offsets)),
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, covering all of its bytes."""
        hashes = self._hash_octets(self.starts, self.lengths)
        long_word_indices = np.flatnonzero(self.lengths > 8)
        num_tail_blocks = (self.lengths[long_word_indices] - 1) // 8
        word_indices = np.repeat(long_word_indices, num_tail_blocks)
        offsets = 8 * concat_ranges(1, num_tail_blocks)
        tail_hashes = self._hash_octets(
            self.starts[word_indices] + offsets, self.lengths[word_indices] - offsets
        )
        hashes[long_word_indices] += np.add.reduceat(
            tail_hashes, segment_offsets(num_tail_blocks)[:-1]
        )
        return hashes

    def _hash_octets(self, starts: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        """Hash each block of up to eight bytes together with its distance from the end of the word."""
        blocks = np.ndarray(
            max(len(self.content) - 7, 0), "<u8", self.content, strides=(1,)
        )
        return mix64(
            (blocks[starts] & _LOW_BYTE_MASKS[np.minimum(remaining, 8)])
            + remaining.view(np.uint64) * GOLDEN_RATIO_64
        )
