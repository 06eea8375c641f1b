"""Tokenization with the `tokenizers` library, cached so that each distinct word is encoded only once."""

import os
import re
from collections.abc import Callable
from dataclasses import dataclass
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from duebook.llm.arrays import to_binary_array, segment_offsets, from_binary_array
from duebook.llm.worker_memory import get_or_build_cached

# Each slice scans the entire word cache, so large slices amortize that cost.
ENCODING_SLICE_BYTES = 1 << 22

_MAX_REMEMBERED_BYTES = 1 << 26
_MAX_CACHED_CHUNKS = 256
_WORDS_PER_CALL = 256

# Trailing punctuation is cached separately from its word, which reduces the distinct word count by a third.
_TRAILING_PUNCTUATION = r"([A-Za-zÀ-ÖØ-öø-ÿ])([!#$%&*,.:;?]+)$"
_PROBE_TEXT = " One  two\tthree,\nit's\r\n4\x0b5\x0c(é) là?! A#$% a&*: b.; !\n\n"


def get_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file. `directory` defaults to the TOKENIZER_DIR environment variable."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


@dataclass(frozen=True)
class Encoding:
    """A broadcast tokenizer definition and its end-of-document token id."""

    definition: Broadcast
    end_id: int
    dtype: np.dtype

    @classmethod
    def load(cls, spark: SparkSession, path: str, end_id: int) -> "Encoding":
        """Load and broadcast a tokenizer JSON file. The file only needs to exist on the driver."""
        definition = Path(path).read_text(encoding="utf-8")
        max_id = max(end_id, *Tokenizer.from_str(definition).get_vocab().values())
        return cls(
            spark.sparkContext.broadcast(definition), end_id, np.min_scalar_type(max_id)
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids, with `end_id` appended to each text, and the text offsets."""
        ids, offsets = get_or_build_cached(
            _Encoder, self.definition.value, self.dtype
        ).encode(texts.cast(pa.string()))
        return np.insert(ids, offsets[1:], self.end_id), offsets + np.arange(
            len(offsets)
        )


class _Encoder:
    """Encodes per word if the tokenizer treats words independently, otherwise falls back to whole texts."""

    def __init__(self, definition: str, dtype: np.dtype) -> None:
        # Spark already runs a task on every core.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self._tokenizer = Tokenizer.from_str(definition)
        self._dtype = dtype
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._remembered = pa.table(
            {"word": pa.array([], pa.string()), "ids": pa.array([], pa.binary())}
        )

        words = [
            part
            for word in _PROBE_TEXT.split()
            for part in re.sub(_TRAILING_PUNCTUATION, r"\1 \2", word).split()
        ]
        added_tokens = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        splits_added_token = any(
            re.search(rf"\s|{_TRAILING_PUNCTUATION}", token) for token in added_tokens
        )
        full_text_ids, per_word_ids = (
            self._encode_each(texts)[0] for texts in ([_PROBE_TEXT], words)
        )
        self._goes_by_words = (
            np.array_equal(full_text_ids, per_word_ids) and not splits_added_token
        )

        suffix = getattr(self._tokenizer.model, "end_of_word_suffix", None)
        vocab = self._tokenizer.get_vocab()
        self._ends_word = np.zeros(max(vocab.values()) + 1, bool)
        self._ends_word[
            [
                token_id
                for token, token_id in vocab.items()
                if suffix and token.endswith(suffix)
            ]
        ] = True

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        if not self._goes_by_words:
            return self._encode_each(texts.to_pylist())

        def encode_words(words: pa.Array) -> pa.Array:
            separated_words = pc.replace_substring_regex(
                words, _TRAILING_PUNCTUATION, r"\1 \2"
            )
            return to_binary_array(
                *self._encode_by_parts(separated_words, self._recall)
            )

        return self._encode_by_parts(texts, encode_words)

    def _encode_by_parts(
        self, texts: pa.Array, encode_distinct: Callable[[pa.Array], pa.Array]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Split texts on whitespace, encode each distinct part to binary token ids, and reassemble them per text."""
        parts = pc.ascii_split_whitespace(texts)
        indexed = parts.flatten().dictionary_encode()
        ids, part_offsets = from_binary_array(
            encode_distinct(indexed.dictionary).take(indexed.indices), self._dtype
        )
        return ids, part_offsets[segment_offsets(parts.value_lengths().to_numpy())]

    def _recall(self, words: pa.Array) -> pa.Array:
        """Look up the token ids of distinct words, encoding and caching any cache misses."""
        indices = pc.index_in(self._remembered["word"], value_set=words)
        hits = indices.drop_null().to_numpy()
        cached_ids = self._remembered["ids"].filter(indices.is_valid())
        misses = np.delete(np.arange(len(words)), hits)
        is_alpha = pc.utf8_is_alpha(words.take(misses)).to_numpy(zero_copy_only=False)
        alpha = misses[is_alpha]
        non_alpha = misses[~is_alpha]

        batches = (
            alpha[start : start + _WORDS_PER_CALL]
            for start in range(0, len(alpha), _WORDS_PER_CALL)
        )
        encoded = [
            self._encode_plain(words.take(batch).to_pylist()) for batch in batches
        ]
        encoded.append(self._encode_each(words.take(non_alpha).to_pylist()))
        new_ids = pa.concat_arrays(
            [to_binary_array(*ids_and_offsets) for ids_and_offsets in encoded]
        )
        self._remember(
            pa.table({"word": words.take(np.append(alpha, non_alpha)), "ids": new_ids})
        )
        return pa.concat_arrays([*cached_ids.chunks, new_ids]).take(
            np.argsort(np.concatenate([hits, alpha, non_alpha]))
        )

    def _remember(self, new: pa.Table) -> None:
        cache = pa.concat_tables([self._remembered, new])
        if cache.nbytes > _MAX_REMEMBERED_BYTES:
            # Frequent words tend to be cached first, so evict the newer half.
            cache = cache[: len(cache) // 2]
        is_fragmented = cache["word"].num_chunks > _MAX_CACHED_CHUNKS
        self._remembered = cache.combine_chunks() if is_fragmented else cache

    def _encode_plain(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Encode alphabetic words as one text for speed, or individually if the ids do not mark word boundaries."""
        ids, _ = self._encode_each([" ".join(words)])
        word_ends = np.flatnonzero(self._ends_word[ids]) + 1
        return (
            (ids, np.append(0, word_ends))
            if len(word_ends) == len(words)
            else self._encode_each(words)
        )

    def _encode_each(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        ids = [
            self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids
            for text in texts
        ]
        return np.fromiter(chain.from_iterable(ids), self._dtype), segment_offsets(
            np.fromiter(map(len, ids), np.int64)
        )
