"""The language model's vocabulary. Every word has its own token: short for frequent words, long for the rest.

A long token is computed from the word's hash and shape, so it needs no lookup table of all words.
Short tokens are only a space optimization; which words get them does not affect results.
"""

import struct
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

from duebook.llm.arrays import KeyIndex, segment_offsets, mix64
from duebook.llm.batches import Columns, map_groups, map_texts
from duebook.llm.tallies import (
    PARTIAL_COUNTS_SCHEMA,
    compute_partial_counts,
    merge_partial_counts,
)
from duebook.llm.text import Words, build_translation_table

# Marks the start and end of a text.
BOUNDARY = 0

# Replaces the third and later consecutive occurrences of a word. Otherwise "the the the ..." would score as likely text.
REPEAT_TOKEN = 1

# A word's shape is FIRST_SHAPE_ID plus a bitmask of the byte classes it contains.
FIRST_SHAPE_ID = 2
FIRST_WORD_ID = FIRST_SHAPE_ID + 64

SHORT_TOKEN_LIMIT = 1 << 19
COUNTING_SLICE_BYTES = 1 << 22

_KEY_BITS = 48
_SHAPE_BITS = 8
_LONG_TOKEN_FLAG = np.uint64(1 << _KEY_BITS + _SHAPE_BITS)

# The header of packed tokens holds the total token count and the long token count.
_HEADER = struct.Struct("<II")
_SHORT_BYTES = 4
_KEY_BYTES = _KEY_BITS // 8


def _class_bit(byte: bytes) -> bytes:
    classes = (
        byte.islower(),
        byte.isupper(),
        byte.isdigit(),
        byte in b".,;:?'\"()-",
        not byte.isascii(),
        True,
    )
    return bytes([0 if byte.isspace() else 1 << classes.index(True)])


_CLASS_BITS = build_translation_table(_class_bit)


@dataclass(frozen=True)
class Vocabulary:
    """Maps words to tokens. Words are split on ASCII whitespace and keep their case and punctuation.

    `frequent` holds the long tokens that are replaced by short ones, and `shapes` the shape of each short token.
    """

    frequent: np.ndarray
    shapes: np.ndarray

    @classmethod
    def learn(cls, texts: DataFrame, vocab_size: int, num_shards: int) -> "Vocabulary":
        """Count all words and assign token ids below `vocab_size` to the most frequent. Ties are broken by hash."""
        if vocab_size <= FIRST_WORD_ID:
            raise ValueError(f"There must be more than {FIRST_WORD_ID} short tokens")

        def count_words(batch: pa.RecordBatch) -> Columns:
            return compute_partial_counts(
                _encode_long_tokens(Words.of(batch["text"])),
                lambda keys: hash_to_buckets(keys, num_shards),
            )

        def select_top_words(partial_counts: pa.Table) -> Columns:
            keys, counts = merge_partial_counts(partial_counts)
            top_indices = np.argsort(-counts, kind="stable")[:vocab_size]
            return keys[top_indices].view(np.int64), counts[top_indices]

        counts = map_texts(
            texts, count_words, PARTIAL_COUNTS_SCHEMA, COUNTING_SLICE_BYTES
        )
        top_per_shard = map_groups(
            counts, "shard", select_top_words, "key long, count long"
        )
        top_words = (
            top_per_shard.orderBy(desc("count"), "key")
            .limit(vocab_size - FIRST_WORD_ID)
            .toArrow()
        )
        frequent = top_words["key"].to_numpy().astype(np.uint64)
        return cls(
            frequent,
            np.append(
                np.arange(FIRST_WORD_ID, dtype=np.uint8), _extract_shapes(frequent)
            ),
        )

    def trigrams(self, texts: pa.Array) -> "Trigrams":
        """Return each token with the two before it. Texts are padded with two leading and one trailing BOUNDARY."""
        words = Words.of(texts)
        sizes = words.counts + 1
        stream = np.insert(self._tokens(words), segment_offsets(words.counts), BOUNDARY)
        is_repeat = (stream[1:] == stream[:-1]) & (stream[1:] != BOUNDARY)
        stream[2:][is_repeat[1:] & is_repeat[:-1]] = REPEAT_TOKEN
        first = np.roll(stream[:-1], 1)
        first[segment_offsets(sizes)[:-1]] = BOUNDARY
        return Trigrams(first, stream[:-1], stream[1:], sizes)

    @cached_property
    def _ranks(self) -> KeyIndex:
        return KeyIndex(self.frequent)

    def _tokens(self, words: Words) -> np.ndarray:
        keys = _encode_long_tokens(words)
        ranks = self._ranks.get(keys)
        return np.where(
            ranks == KeyIndex.MISSING, keys, (FIRST_WORD_ID + ranks).view(np.uint64)
        )


@dataclass(frozen=True)
class Trigrams:
    """Token trigrams as parallel arrays, with the number of trigrams in each text."""

    first: np.ndarray
    middle: np.ndarray
    last: np.ndarray
    sizes: np.ndarray

    def __iter__(self) -> Iterator[np.ndarray]:
        return iter((self.first, self.middle, self.last))


def hash_to_buckets(tokens: np.ndarray, num_buckets: np.ndarray | int) -> np.ndarray:
    """Hash each token to a uniformly distributed bucket index below `num_buckets`."""
    return (mix64(tokens) >> 32).view(np.int64) * num_buckets >> 32


def to_short_tokens(tokens: np.ndarray) -> np.ndarray:
    """Replace long tokens with their shapes, leaving short tokens unchanged."""
    return np.where(tokens >= _LONG_TOKEN_FLAG, _extract_shapes(tokens), tokens).view(
        np.int64
    )


def pack_tokens(tokens: np.ndarray) -> bytes:
    """Compress tokens as the byte planes of their short forms, followed by the hashes of the long tokens."""
    long_indices = np.flatnonzero(tokens >= _LONG_TOKEN_FLAG)
    short_tokens = tokens.astype(np.uint32)
    long_tokens = tokens[long_indices].astype("<u8")
    short_tokens[long_indices] = _extract_shapes(long_tokens)
    planes = [
        (short_tokens >> 8 * byte).astype(np.uint8) for byte in range(_SHORT_BYTES)
    ]
    keys = long_tokens.view(np.uint8).reshape(-1, 8)[:, :_KEY_BYTES].ravel()
    # Each part is a separate frame with its own entropy coding. Zstandard reads and writes these several times faster than deflate.
    return b"".join(
        [
            _HEADER.pack(len(short_tokens), len(long_tokens)),
            *map(pa.Codec("zstd", 1).compress, [*planes, keys]),
        ]
    )


def unpack_tokens(packed: bytes) -> np.ndarray:
    """Decompress the output of `pack_tokens`."""
    num_tokens, num_long = _HEADER.unpack_from(packed)
    keys_offset = num_tokens * _SHORT_BYTES
    payload = np.frombuffer(
        pa.decompress(
            packed[_HEADER.size :], keys_offset + num_long * _KEY_BYTES, "zstd"
        ),
        np.uint8,
    )
    short_tokens = (
        np.stack(payload[:keys_offset].reshape(_SHORT_BYTES, num_tokens), axis=1)
        .ravel()
        .view("<u4")
    )
    keys = np.zeros((num_long, 8), np.uint8)
    keys[:, :_KEY_BYTES] = payload[keys_offset:].reshape(num_long, _KEY_BYTES)
    tokens = short_tokens.astype(np.uint64)
    long_indices = np.flatnonzero(
        (FIRST_SHAPE_ID <= short_tokens) & (short_tokens < FIRST_WORD_ID)
    )
    tokens[long_indices] = (
        _LONG_TOKEN_FLAG | tokens[long_indices] << _KEY_BITS | keys.view("<u8").ravel()
    )
    return tokens


def _encode_long_tokens(words: Words) -> np.ndarray:
    class_masks = np.bitwise_or.reduceat(
        np.frombuffer(words.content.translate(_CLASS_BITS), np.uint8), words.starts
    )
    return (
        _LONG_TOKEN_FLAG
        | (FIRST_SHAPE_ID + class_masks).astype(np.uint64) << _KEY_BITS
        | words.hashes() >> (64 - _KEY_BITS)
    )


def _extract_shapes(long_tokens: np.ndarray) -> np.ndarray:
    return (long_tokens >> _KEY_BITS).astype(np.uint8)
