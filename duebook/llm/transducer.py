"""A byte-level BPE tokenizer compiled into a deterministic transducer that counts tokens.

A state holds the input whose tokenization is still unresolved, and each transition is annotated with
the number of tokens that its character finalizes. The transducer is the composition of three stages:

1. The matcher buffers a possible prefix of a special token.
2. The splitter splits the remaining text into pre-tokens. It buffers the last whitespace character of
   a run, and a possible prefix of a contraction.
3. The merger buffers the bytes of the current pre-token whose tokenization can still change.

A corpus visits only a small part of the state space, so transitions are compiled lazily.
"""

import json
import sys
from collections.abc import Sequence

import numpy as np
from tokenizers import Tokenizer

from duebook.llm.arrays import KeyTable, distinct

START_STATE = 0

# End-of-text sentinel. It flushes all buffered input and transitions back to START_STATE.
END_SYMBOL = sys.maxunicode + 1

_SYMBOL_BITS = END_SYMBOL.bit_length()
_COUNT_BITS = 24

# The contractions that the byte-level pre-tokenizer does not split.
_CONTRACTIONS = ("'s", "'t", "'re", "'ve", "'m", "'ll", "'d")

# Each character class is identified by a representative character.
_LETTER = "a"
_NUMBER = "1"
_OTHER = "!"
_SPACE = " "

# Boundary marker, also used as its own character class. Ends non-special text in splitter input, a pre-token in output.
_CUT = ""


def _byte_alphabet() -> list[str]:
    """Return the vocabulary character for each byte. Visible bytes map to themselves, the rest to U+0100 onwards."""
    invisible = [
        byte for byte in range(256) if not chr(byte).isprintable() or chr(byte) == " "
    ]
    return [
        chr(256 + invisible.index(byte) if byte in invisible else byte)
        for byte in range(256)
    ]


def check_supported(tokenizer_json: str) -> None:
    """Raise ValueError if the tokenizer uses a feature that the transducer does not support."""
    config = json.loads(tokenizer_json)
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    added_tokens = config["added_tokens"]
    special_tokens = [token["content"] for token in added_tokens]
    unsupported = (
        config["normalizer"]
        or (
            model["type"],
            pre_tokenizer.get("type"),
            pre_tokenizer.get("use_regex", True),
        )
        != ("BPE", "ByteLevel", True)
        or pre_tokenizer["add_prefix_space"]
        or any(
            map(
                model.get,
                (
                    "dropout",
                    "continuing_subword_prefix",
                    "end_of_word_suffix",
                    "ignore_merges",
                ),
            )
        )
        or not all(byte in model["vocab"] for byte in _byte_alphabet())
        or any(
            token[option]
            for token in added_tokens
            for option in ("single_word", "lstrip", "rstrip")
        )
        or any(
            inner != outer and inner in outer
            for inner in special_tokens
            for outer in special_tokens
        )
    )
    if unsupported:
        raise ValueError("Only a plain byte-level BPE tokenizer can be compiled")


class CountingTransducer:
    """A lazily compiled transition table with vectorized lookups."""

    def __init__(self, tokenizer_json: str) -> None:
        tokenizer = Tokenizer.from_str(tokenizer_json)
        self._model = tokenizer.model
        self._pre_tokenizer = tokenizer.pre_tokenizer
        self._specials = {
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        }
        self._special_starts = {
            special[:size]
            for special in self._specials
            for size in range(1, len(special) + 1)
        }
        self._token_starts = {
            token[:size]
            for token in tokenizer.get_vocab(False)
            for size in range(len(token))
        }
        self._alphabet = _byte_alphabet()
        self._classes = {_CUT: _CUT}
        self.forget()

    def __len__(self) -> int:
        return len(self._transitions)

    def forget(self) -> None:
        """Clear all compiled transitions, and all states except START_STATE."""
        self._transitions = KeyTable()
        self._numbers: dict[tuple, int] = {}
        self._states: list[tuple] = []
        self._last_tokens: list[str] = []
        self._front_steps: dict[tuple, tuple] = {}
        self._number(("", _CUT, ""), "", "")

    def step(
        self, states: np.ndarray, symbols: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the next state and the number of tokens emitted for each (state, symbol) pair."""
        keys = (states << _SYMBOL_BITS | symbols).view(np.uint64)
        transitions = self._transitions.get(keys)
        missing = np.flatnonzero(transitions == KeyTable.MISSING)
        if len(missing):
            new_keys = distinct(keys[missing])
            compiled = np.array(
                [
                    self._compile(*divmod(key, 1 << _SYMBOL_BITS))
                    for key in new_keys.tolist()
                ]
            )
            self._transitions.add(new_keys, compiled)
            transitions[missing] = compiled[np.searchsorted(new_keys, keys[missing])]
        return transitions >> _COUNT_BITS, transitions & ((1 << _COUNT_BITS) - 1)

    def _compile(self, state_id: int, symbol: int) -> int:
        (front_state, pending), last_token_lengths = (
            self._states[state_id],
            self._last_tokens[state_id],
        )
        if (front_state, symbol) not in self._front_steps:
            self._front_steps[front_state, symbol] = self._step_front(
                *front_state, symbol
            )
        front_state, output, token_count = self._front_steps[front_state, symbol]
        for byte in output:
            pending, last_token_lengths, num_finalized = self._merge(
                pending, last_token_lengths, byte
            )
            token_count += num_finalized
        return (
            self._number(front_state, pending, last_token_lengths) << _COUNT_BITS
            | token_count
        )

    def _number(self, front_state: tuple, pending: str, last_token_lengths: str) -> int:
        state = (front_state, pending)
        state_id = self._numbers.setdefault(state, len(self._states))
        if state_id == len(self._states):
            self._states.append(state)
            self._last_tokens.append(last_token_lengths)
        return state_id

    def _step_front(
        self, prefix: str, char_class: str, buffer: str, symbol: int
    ) -> tuple[tuple, list[str], int]:
        """Advance the matcher and splitter. Return their next state, output bytes and boundaries, and special token count."""
        plain_chars, prefix = (
            ([*prefix, _CUT], "")
            if symbol == END_SYMBOL
            else ([], prefix + chr(symbol))
        )
        while prefix and prefix not in self._special_starts:
            plain_chars.append(prefix[0])
            prefix = prefix[1:]
        is_special = prefix in self._specials
        if is_special:
            plain_chars, prefix = [*plain_chars, _CUT], ""
        char_class, buffer, chars = self._split_all(char_class, buffer, plain_chars)
        encoded_chars = (
            [self._alphabet[byte] for byte in char.encode()] or [_CUT] for char in chars
        )
        return (
            (prefix, char_class, buffer),
            [byte for encoded in encoded_chars for byte in encoded],
            int(is_special),
        )

    def _split_all(
        self, char_class: str, buffer: str, chars: Sequence[str]
    ) -> tuple[str, str, list[str]]:
        output = []
        for char in chars:
            char_class, buffer, emitted = self._split(char_class, buffer, char)
            output += emitted
        return char_class, buffer, output

    def _split(
        self, char_class: str, buffer: str, char: str
    ) -> tuple[str, str, list[str]]:
        """Advance the splitter, whose state is the current pre-token's character class and the buffered characters."""
        next_class = self._class_of(char)
        if buffer.startswith("'"):
            if buffer + char in _CONTRACTIONS:
                return _CUT, "", [*buffer, char, _CUT]
            if char and any(
                contraction.startswith(buffer + char) for contraction in _CONTRACTIONS
            ):
                return _CUT, buffer + char, []
            char_class, buffer, output = self._split_all(
                _OTHER, "", [*buffer[1:], char]
            )
            return char_class, buffer, ["'", *output]
        if next_class == _SPACE:
            return _SPACE, char, [buffer or _CUT]
        if buffer and char == _CUT:
            return _CUT, "", [buffer, _CUT]
        if buffer == " ":
            return next_class, "", [_CUT, buffer, char]
        if next_class == char_class:
            return char_class, "", [char]
        output = [_CUT, buffer, _CUT] if buffer else [_CUT]
        return (
            (_CUT, char, output) if char == "'" else (next_class, "", [*output, char])
        )

    def _class_of(self, char: str) -> str:
        """Classify a character by probing the pre-tokenizer, whose Unicode version may differ from Python's."""
        if char not in self._classes:
            pre_tokenize = self._pre_tokenizer.pre_tokenize_str
            matches = (
                char_class
                for char_class in (_LETTER, _NUMBER, _OTHER)
                if len(pre_tokenize(char_class + char)) == 1
            )
            self._classes[char] = next(matches, _SPACE)
        return self._classes[char]

    def _merge(
        self, pending: str, last_token_lengths: str, byte: str
    ) -> tuple[str, str, int]:
        """Advance the merger. Return the pending bytes, their `last_token_lengths`, and the finalized token count.

        Each code point of `last_token_lengths` encodes the length of the last token of one prefix of `pending`.
        For any further input, some token will start at a position where the rest of `pending` is a token
        prefix, and BPE tokenizes the text before a token boundary as it would in isolation. The leading tokens
        common to the tokenizations up to all such positions are therefore final.
        """
        if byte == _CUT:
            ends = {len(pending)}
        else:
            pending += byte
            last_token_lengths += chr(len(self._model.tokenize(pending)[-1].value))
            ends = {
                end
                for end in range(len(pending) + 1)
                if pending[end:] in self._token_starts
            }
        while len(ends) > 1 and 0 not in ends:
            end = max(ends)
            ends.remove(end)
            ends.add(end - ord(last_token_lengths[end - 1]))
        common_end = end = min(ends)
        num_finalized = 0
        while end:
            end -= ord(last_token_lengths[end - 1])
            num_finalized += 1
        return pending[common_end:], last_token_lengths[common_end:], num_finalized
