"""Bloom filters that are built in shards and applied without shuffling the input rows."""

import math
from collections import defaultdict
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, lit, pmod, xxhash64

from duebook.llm.arrays import to_binary_array, mix64, run_starts, tally
from duebook.llm.batches import Batches, Columns, map_batches
from duebook.storage.scratch import materialize, scratch_path

MAX_FILTER_BYTES = 1 << 28

# 3 probes and 16 cells per key give a 0.5% false positive rate. Below 2 cells per key, most keys would pass.
_NUM_PROBES = 3
_CELLS_PER_KEY = 16
_MIN_CELLS_PER_KEY = 2
_NUM_SHARDS = 128


def flag_possible_duplicates(
    df: DataFrame, key: str, row_count: int, max_bytes: int = MAX_FILTER_BYTES
) -> DataFrame:
    """Add a `may_repeat` column that is true for every row with a duplicate `key`, with about 0.5% false positives.

    The false positive rate is independent of the row count. Keys are hashed into enough buckets for each
    bucket's filter to fit in `max_bytes`, and the buckets are processed sequentially. Rows are not shuffled:
    each file is sorted by bucket, so Parquet page indexes skip the rows of other buckets.
    """
    num_buckets = max(
        math.ceil(row_count * _CELLS_PER_KEY / 8 / max(max_bytes, _NUM_SHARDS)), 1
    )
    bucketed_df = df.withColumn("part", pmod(F.hash(key), lit(num_buckets)))
    if num_buckets > 1:
        bucketed_df = materialize(bucketed_df.sortWithinPartitions("part"))
    output_dir = scratch_path(df.sparkSession, "marked")
    for bucket_id in range(num_buckets):
        bucket_df = bucketed_df.filter(col("part") == bucket_id).drop("part")
        may_repeat = might_occur(
            bucket_df,
            col(key),
            math.ceil(row_count / num_buckets),
            times=2,
            max_bytes=max_bytes,
        )
        flagged_df = bucket_df.withColumn("may_repeat", may_repeat)
        flagged_df.write.parquet(f"{output_dir}/part={bucket_id}")
    return (
        df.sparkSession.read.schema(flagged_df.schema).parquet(output_dir).drop("part")
    )


def might_occur(
    df: DataFrame,
    key: Column,
    row_count: int,
    times: int = 1,
    max_bytes: int = MAX_FILTER_BYTES,
) -> Column:
    """Return a predicate that matches every `key` occurring at least `times` times in `df`, with few false positives.

    Each key hashes to a few cells of a counting Bloom filter. Cell hits are shuffled by shard and counted,
    saturating at `times`, and a bitmap of the saturated cells is broadcast. The filter never exceeds
    `max_bytes`; if that is too small to be selective, the predicate is always true.
    """
    cells_per_shard = 8 * max(
        1, min(row_count * _CELLS_PER_KEY // 8, max_bytes) // _NUM_SHARDS
    )
    if cells_per_shard * _NUM_SHARDS < row_count * _MIN_CELLS_PER_KEY:
        return lit(True)

    hashes_df = df.select(xxhash64(key).alias("hash"))
    hits_df = map_batches(
        hashes_df,
        partial(_emit_cell_hits, cells_per_shard, times),
        "shard int, cells binary",
    )
    build_bitmaps = partial(_build_shard_bitmaps, cells_per_shard, times)
    bitmaps_df = map_batches(
        hits_df.repartition("shard"), build_bitmaps, "shard int, bits binary"
    )
    bitmap = np.zeros((_NUM_SHARDS, cells_per_shard // 8), np.uint8)
    for shard, shard_bitmap in bitmaps_df.collect():
        bitmap[shard] = np.frombuffer(shard_bitmap, np.uint8)
    broadcast_bitmap = df.sparkSession.sparkContext.broadcast(bitmap.ravel())

    @arrow_udf("boolean")
    def might_contain(key_hashes: pa.Array) -> pa.Array:
        cells = _hash_to_cells(key_hashes, cells_per_shard)
        return pa.array(
            (broadcast_bitmap.value[cells >> 3] >> (cells & 7) & 1).all(axis=0)
        )

    return might_contain(xxhash64(key))


def _hash_to_cells(hashes: pa.Array, cells_per_shard: int) -> np.ndarray:
    probes = mix64(hashes.to_numpy()) ^ mix64(np.arange(_NUM_PROBES))[:, None]
    return (mix64(probes) % (cells_per_shard * _NUM_SHARDS)).view(np.int64)


def _emit_cell_hits(
    cells_per_shard: int, times: int, batches: Batches
) -> Iterator[Columns]:
    for batch in batches:
        cells, hit_counts = tally(
            _hash_to_cells(batch["hash"], cells_per_shard).ravel()
        )
        shards, cells = np.divmod(
            np.repeat(cells, np.minimum(hit_counts, times)), cells_per_shard
        )
        starts = run_starts(shards)
        yield shards[starts], to_binary_array(
            cells.astype(np.uint32), np.append(starts, len(cells))
        )


def _build_shard_bitmaps(
    cells_per_shard: int, times: int, batches: Batches
) -> Iterator[Columns]:
    counters = defaultdict(lambda: np.zeros(cells_per_shard, np.uint8))
    for batch in batches:
        for shard, packed_cells in zip(
            batch["shard"].to_pylist(), batch["cells"].to_pylist()
        ):
            cells, hit_counts = tally(np.frombuffer(packed_cells, np.uint32))
            counters[shard][cells] = np.minimum(
                counters[shard][cells] + hit_counts, times
            )
    for shard, counts in counters.items():
        yield [shard], [np.packbits(counts == times, bitorder="little").tobytes()]
