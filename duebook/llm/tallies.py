"""Frequency tables with billions of keys, stored as one row of compressed arrays per shard.

Each count takes about three bytes in this format, compared with about fifteen when shuffled as its own row.
"""

import zlib
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from duebook.llm.arrays import group_indices_by_label, run_starts, tally
from duebook.llm.batches import Columns, map_groups

PARTIAL_COUNTS_SCHEMA = "shard int, keys binary, counts binary"

_ESCAPE = 255
_HEADER_BYTES = 5


def pack(values: np.ndarray) -> bytes:
    """Compress mostly small unsigned integers as one byte per value, followed by the large values in byte planes."""
    large_values = values[values >= _ESCAPE].astype("<u8")
    byte_width = (int(large_values.max(initial=0)).bit_length() + 7) // 8
    planes = [
        np.minimum(values, _ESCAPE).astype(np.uint8),
        *large_values.view(np.uint8).reshape(-1, 8).T[:byte_width],
    ]
    # Write each plane as a separate DEFLATE block so it gets its own Huffman code.
    compressor = zlib.compressobj(1, strategy=zlib.Z_RLE)
    blocks = [
        compressor.compress(plane.tobytes()) + compressor.flush(zlib.Z_BLOCK)
        for plane in planes
    ]
    return b"".join(
        [
            len(values).to_bytes(4, "little"),
            bytes([byte_width]),
            *blocks,
            compressor.flush(),
        ]
    )


def pack_deltas(values: np.ndarray) -> bytes:
    """Delta-encode and compress mostly ascending uint64 values. Decode with `unpack` and a cumulative sum."""
    return pack(np.diff(values, prepend=np.uint64(0)))


def unpack(packed: bytes) -> np.ndarray:
    """Decompress integers encoded by `pack`."""
    num_values = int.from_bytes(packed[:4], "little")
    byte_width = packed[4]
    payload = np.frombuffer(zlib.decompress(packed[_HEADER_BYTES:]), np.uint8)
    values = payload[:num_values].astype(np.uint64)
    escape_indices = np.flatnonzero(payload[:num_values] == _ESCAPE)
    large_value_bytes = np.zeros((len(escape_indices), 8), np.uint8)
    large_value_bytes[:, :byte_width] = (
        payload[num_values:].reshape(byte_width, len(escape_indices)).T
    )
    values[escape_indices] = large_value_bytes.view("<u8").ravel()
    return values


def compute_partial_counts(
    occurrences: np.ndarray, shard_fn: Callable[[np.ndarray], np.ndarray]
) -> Columns:
    """Count occurrences of uint64 keys and return one `PARTIAL_COUNTS_SCHEMA` row per non-empty shard."""
    keys, counts = tally(occurrences)
    shards = dict(group_indices_by_label(shard_fn(keys)))
    return (
        list(shards),
        [pack_deltas(keys[idx]) for idx in shards.values()],
        [pack(counts[idx]) for idx in shards.values()],
    )


def summed(partial_counts_df: DataFrame) -> DataFrame:
    """Sum partial counts into one row per shard."""

    def merge_shard(rows: pa.Table) -> Columns:
        keys, counts = merge_partial_counts(rows)
        return rows["shard"][:1], [pack_deltas(keys)], [pack(counts)]

    return map_groups(partial_counts_df, "shard", merge_shard, PARTIAL_COUNTS_SCHEMA)


def merge_partial_counts(
    rows: pa.Table | pa.RecordBatch,
) -> tuple[np.ndarray, np.ndarray]:
    """Merge `PARTIAL_COUNTS_SCHEMA` rows into distinct keys in ascending order and their total counts."""
    empty = np.zeros(0, np.uint64)
    keys = np.concatenate(
        [empty, *(np.cumsum(unpack(packed)) for packed in rows["keys"].to_pylist())]
    )
    counts = np.concatenate([empty, *map(unpack, rows["counts"].to_pylist())]).view(
        np.int64
    )
    order = np.argsort(keys, kind="stable")
    group_starts = run_starts(keys[order])
    return keys[order[group_starts]], np.add.reduceat(counts[order], group_starts)
