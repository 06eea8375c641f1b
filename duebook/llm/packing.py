"""Pack documents into training sequences using first-fit decreasing bin packing in random groups of bounded size.

Documents are split only when necessary, into full-length pieces and one shorter remainder. The pieces
are hash-partitioned into groups, which is the only shuffle, and each group is packed independently.

A null or empty text is encoded as just the end token. Every row is packed, including duplicates and
rows with a null id. Ties between pieces of equal length are broken by `doc_id` and `start`.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, octet_length, pmod, xxhash64

from duebook.llm.arrays import (
    to_binary_array,
    from_binary_array,
    segment_ids,
    concat_ranges,
    run_starts,
)
from duebook.llm.batches import Columns, map_groups, map_texts, select_texts
from duebook.llm.encoding import ENCODING_SLICE_BYTES, Encoding

_PIECE_SCHEMA = "doc_id long, start long, length long, doc_tokens long"
_SEQUENCE_SCHEMA = "sequence_id long, input_ids array<int>, pieces array<struct<doc_id: long, start: long, length: long>>"

# Per-row overhead excluding token ids, so that groups of empty documents are also bounded in size.
_ROW_BYTES = 64


@dataclass(frozen=True)
class PackingConfig:
    """Sequence packing settings. A group holds about `group_bytes` of text; larger groups need less padding."""

    tokenizer_path: str
    end_id: int
    sequence_length: int = 2048
    group_bytes: int = 1 << 23
    seed: int = 0


def pack_pieces(docs_df: DataFrame, config: PackingConfig) -> DataFrame:
    """Return one row per piece, with its position in its document and in its sequence.

    The columns are `doc_id`, `start`, `length`, `doc_tokens`, `sequence_id`, `offset` and `ids`, which
    holds little-endian unsigned 32-bit integers. Sequence ids are unique but not consecutive.
    """
    return _pack_documents(
        docs_df,
        config,
        _build_piece_rows,
        f"{_PIECE_SCHEMA}, sequence_id long, offset long, ids binary",
    )


def pack_sequences(
    docs_df: DataFrame, config: PackingConfig, pad_id: int = 0
) -> DataFrame:
    """Return one row per sequence: `sequence_id`, `input_ids` padded to full length, and the `pieces` it contains."""
    return _pack_documents(
        docs_df,
        config,
        partial(_build_sequence_rows, config.sequence_length, pad_id),
        _SEQUENCE_SCHEMA,
    )


def first_fit(sizes: Sequence[int], capacity: int) -> tuple[list[int], list[int]]:
    """Assign each item to the first bin with enough free space; return each item's bin and offset within it.

    The bins are the leaves of a tournament tree in which each node stores the maximum free space in its
    subtree, so both finding and updating a bin take O(log n) time.
    """
    num_leaves = 1 << max(len(sizes) - 1, 0).bit_length()
    free_space = [capacity] * (2 * num_leaves)
    bins, offsets = [], []
    for size in sizes:
        node = 1
        while node < num_leaves:
            node = 2 * node if free_space[2 * node] >= size else 2 * node + 1
        bins.append(node - num_leaves)
        offsets.append(capacity - free_space[node])
        free_space[node] -= size
        while node := node // 2:
            free_space[node] = max(free_space[2 * node], free_space[2 * node + 1])
    return bins, offsets


def _pack_documents(
    docs_df: DataFrame,
    config: PackingConfig,
    build_rows: Callable[[pa.Table, np.dtype], Columns],
    schema: str,
) -> DataFrame:
    encoding = Encoding.load(docs_df.sparkSession, config.tokenizer_path, config.end_id)
    total_bytes = docs_df.agg(
        F.sum(coalesce(octet_length("text"), lit(0)) + _ROW_BYTES)
    ).first()[0]
    num_groups = math.ceil((total_bytes or 1) / config.group_bytes)
    dtype = encoding.dtype

    def pack_group(pieces: pa.Table) -> Columns:
        return build_rows(
            _assign_to_sequences(pieces, config.sequence_length, num_groups), dtype
        )

    split_batch = partial(_split_into_pieces, encoding, config.sequence_length)
    pieces_df = map_texts(
        select_texts(docs_df),
        split_batch,
        f"{_PIECE_SCHEMA}, ids binary",
        ENCODING_SLICE_BYTES,
    )
    group_id = pmod(xxhash64(lit(config.seed), "doc_id", "start"), lit(num_groups))
    return map_groups(
        pieces_df.withColumn("group", group_id), "group", pack_group, schema
    )


def _split_into_pieces(
    encoding: Encoding, sequence_length: int, batch: pa.RecordBatch
) -> Columns:
    token_ids, bounds = encoding.encode(batch["text"])
    doc_tokens = np.diff(bounds)
    piece_counts = -(-doc_tokens // sequence_length)
    rows = segment_ids(piece_counts)
    starts = sequence_length * concat_ranges(0, piece_counts)
    piece_bounds = np.append(bounds[rows] + starts, len(token_ids))
    return (
        batch["doc_id"].take(rows),
        starts,
        np.diff(piece_bounds),
        doc_tokens[rows],
        to_binary_array(token_ids, piece_bounds),
    )


def _assign_to_sequences(
    pieces: pa.Table, sequence_length: int, num_groups: int
) -> pa.Table:
    """Assign a `sequence_id` and `offset` to each piece in a group, and sort by those columns."""
    pieces = pieces.sort_by(
        [
            ("length", "descending"),
            *((name, "ascending") for name in ("doc_id", "start", "ids")),
        ]
    )
    bins, offsets = first_fit(pieces["length"].to_pylist(), sequence_length)
    sequence_ids = np.array(bins) * num_groups + pieces["group"].to_numpy()
    pieces = pieces.append_column("sequence_id", pa.array(sequence_ids)).append_column(
        "offset", pa.array(offsets)
    )
    return pieces.sort_by([("sequence_id", "ascending"), ("offset", "ascending")])


def _build_piece_rows(pieces: pa.Table, dtype: np.dtype) -> Columns:
    token_ids, bounds = from_binary_array(pieces["ids"].combine_chunks(), dtype)
    metadata = pieces.select(
        ["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset"]
    )
    return *metadata.columns, to_binary_array(token_ids.astype("<u4"), bounds)


def _build_sequence_rows(
    sequence_length: int, pad_id: int, pieces: pa.Table, dtype: np.dtype
) -> Columns:
    token_ids, bounds = from_binary_array(pieces["ids"].combine_chunks(), dtype)
    row_bounds = np.append(run_starts(pieces["sequence_id"].to_numpy()), len(pieces))
    sequence_bounds = sequence_length * np.arange(len(row_bounds))
    padded = np.full(sequence_bounds[-1], pad_id, np.int32)
    padded[concat_ranges(sequence_bounds[:-1], np.diff(bounds[row_bounds]))] = token_ids
    metadata = (
        pieces.select(["doc_id", "start", "length"]).to_struct_array().combine_chunks()
    )
    sequence_ids = pieces["sequence_id"].take(row_bounds[:-1])
    return (
        sequence_ids,
        pa.ListArray.from_arrays(sequence_bounds, padded),
        pa.ListArray.from_arrays(row_bounds, metadata),
    )
