"""Compute exact token counts with a finite-state transducer, without materializing the tokens.

Texts are split into fixed-width chunks that are processed in parallel. Each chunk produces a state
map from each candidate start state to its end state and emitted token count. Map composition is
associative, so a parallel prefix scan computes each text's total in a logarithmic number of
steps. See Mytkowicz, Musuvathi and Schulte, "Data-parallel finite-state machines" (ASPLOS 2014).
"""

from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from duebook.llm.arrays import KeyTable, segment_offsets, distinct, concat_ranges
from duebook.llm.batches import Columns, map_texts, select_texts
from duebook.llm.text import code_points
from duebook.llm.transducer import (
    END_SYMBOL,
    START_STATE,
    CountingTransducer,
    check_supported,
)
from duebook.llm.worker_memory import get_or_build_cached

CHUNK_WIDTH = 128

_LOOK_BEHIND = 16
_STATE_BITS = 32
_SLICE_BYTES = 1 << 21

# Maximum number of compiled transitions (about 200 MB) that a Python worker caches between batches.
_MAX_TRANSITIONS = 1_000_000


def count_tokens(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Return `doc_id`, `n_bytes` (UTF-8) and `n_tokens` for each input row. Both counts are 0 for null or empty text.

    `tokenizer_path` must point to a byte-level BPE tokenizer from the `tokenizers` library. Counts match that
    library without added tokens, truncation or padding; a special token literal in the text counts as one token.
    """
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    check_supported(tokenizer_json)
    tokenizer_broadcast = docs.sparkSession.sparkContext.broadcast(tokenizer_json)

    def count_batch(batch: pa.RecordBatch) -> Columns:
        transducer = get_or_build_cached(CountingTransducer, tokenizer_broadcast.value)
        if len(transducer) > _MAX_TRANSITIONS:
            transducer.forget()
        return (
            batch["doc_id"],
            pc.binary_length(batch["text"]),
            scan_texts(transducer, batch["text"]),
        )

    return map_texts(
        select_texts(docs),
        count_batch,
        "doc_id long, n_bytes long, n_tokens long",
        _SLICE_BYTES,
    )


def scan_texts(
    transducer: CountingTransducer, texts: pa.Array, chunk_width: int = CHUNK_WIDTH
) -> np.ndarray:
    """Return the number of tokens in each text."""
    codepoints, lengths = code_points(texts)
    chunk_offsets = segment_offsets(lengths // chunk_width + 1)
    symbols = np.full(chunk_offsets[-1] * chunk_width, END_SYMBOL, np.uint32)
    symbols[concat_ranges(chunk_offsets[:-1] * chunk_width, lengths)] = codepoints
    remaining_chunks = np.repeat(chunk_offsets[1:], np.diff(chunk_offsets)) - np.arange(
        chunk_offsets[-1]
    )
    successors, counts = _build_state_maps(
        transducer, symbols.reshape(-1, chunk_width), remaining_chunks
    )

    # Pointer jumping: each step composes every map with its successor, doubling the number of chunks it covers.
    while len(active := np.flatnonzero(successors != KeyTable.MISSING)):
        next_entries = successors[active]
        counts[active] += counts[next_entries]
        successors[active] = successors[next_entries]
    return counts[chunk_offsets[:-1]]


def _build_state_maps(
    transducer: CountingTransducer, chunks: np.ndarray, remaining_chunks: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each state map entry's successor in the next chunk and its emitted token count.

    The transducer has too many states to enumerate, but its state depends mostly on recent input. Each
    chunk's first entry, stored at the chunk's index, therefore uses a start state predicted from the
    preceding symbols. Entries are then added until every end state of a chunk has an entry in the next chunk.
    """
    predicted_states = np.full(len(chunks), START_STATE)
    predicted_states[1:], _ = _run_transducer(
        transducer, predicted_states[1:], chunks[:-1, -_LOOK_BEHIND:]
    )
    pending_keys = np.arange(len(chunks)) << _STATE_BITS | predicted_states
    entries = KeyTable()
    successor_keys = []
    counts = []
    lookahead = 1

    def find_missing_keys(keys: np.ndarray) -> np.ndarray:
        return distinct(keys[entries.get(keys.view(np.uint64)) == KeyTable.MISSING])

    while len(pending_keys):
        entries.add(
            pending_keys.view(np.uint64), len(entries) + np.arange(len(pending_keys))
        )
        chunk_ids, states = np.divmod(pending_keys, 1 << _STATE_BITS)
        end_states, emitted = _run_transducer(transducer, states, chunks[chunk_ids])
        has_next = remaining_chunks[chunk_ids] > 1
        successor_keys.append(
            np.where(has_next, (chunk_ids + 1) << _STATE_BITS | end_states, -1)
        )
        counts.append(emitted)

        # Mispredictions persist through long runs of one character, so try new states on more chunks each round.
        chunk_ids, states = np.divmod(
            find_missing_keys(successor_keys[-1][has_next]), 1 << _STATE_BITS
        )
        window_sizes = np.minimum(
            remaining_chunks[chunk_ids],
            min(lookahead, max(len(chunks) // max(len(chunk_ids), 1), 1)),
        )
        pending_keys = find_missing_keys(
            concat_ranges(chunk_ids, window_sizes) << _STATE_BITS
            | np.repeat(states, window_sizes)
        )
        lookahead *= 2
    return entries.get(np.concatenate(successor_keys).view(np.uint64)), np.concatenate(
        counts
    )


def _run_transducer(
    transducer: CountingTransducer, states: np.ndarray, chunks: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    counts = np.zeros(len(states), np.int64)
    for symbols in np.ascontiguousarray(chunks.T):
        states, emitted = transducer.step(states, symbols)
        counts += emitted
    return states, counts
