"""Store a tokenized corpus as Parquet list columns, with selective reads of metadata and token ranges.

    <path>/tokens   one row per document, sorted by doc_id; one file per shard
    <path>/shards   one row per shard, with its global token offset; written last

Document offsets are relative to their shard, so tokenization takes one pass and tasks run independently.
Row-group statistics and page indexes on the sorted columns let readers skip to the pages they need.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import Literal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, least, lit, spark_partition_id, struct

from duebook.llm.batches import (
    Batches,
    Columns,
    map_batches,
    slice_text_batches,
    select_texts,
)
from duebook.llm.encoding import ENCODING_SLICE_BYTES, Encoding

_DOCUMENT_SCHEMA = "doc_id long, start_in_shard long, end_in_shard long, ids array<int>"
_SHARD_SCHEMA = "shard int, shard_start long, shard_end long"
_SLICE_ROWS = 8192


@dataclass(frozen=True)
class StorageLayout:
    """Parquet layout for token ids. A page is the smallest unit decoded, and a row group the smallest a task reads."""

    encoding: Literal["dictionary", "delta"] = "dictionary"
    row_group_bytes: int = 1 << 25
    page_bytes: int = 1 << 18
    page_documents: int = 256
    compression: str = "zstd"

    def writer_options(self) -> dict[str, str | int]:
        """Return the Parquet writer options. The v2 writer uses delta encoding when there is no dictionary."""
        return {
            "compression": self.compression,
            "parquet.writer.version": "v2",
            "parquet.enable.dictionary": {"dictionary": "true", "delta": "false"}[
                self.encoding
            ],
            "parquet.block.size": self.row_group_bytes,
            "parquet.page.size": self.page_bytes,
            "parquet.page.row.count.limit": self.page_documents,
            "parquet.page.size.row.check.min": 1,
            "parquet.page.size.row.check.max": 16,
        }


@dataclass(frozen=True)
class TokenStore:
    """A token store backed by a directory on any file system accessible to Spark."""

    spark: SparkSession
    path: str

    def write(
        self,
        docs: DataFrame,
        tokenizer_path: str,
        end_id: int,
        layout: StorageLayout = StorageLayout(),
    ) -> None:
        """Tokenize each document, append `end_id` and write a new store. An existing store is never overwritten.

        Null or empty text is encoded as just `end_id`. Null document ids sort first, and rows with duplicate
        ids are all written, ordered by text.
        """
        encoding = Encoding.load(self.spark, tokenizer_path, end_id)
        sorted_df = (
            select_texts(docs)
            .repartitionByRange("doc_id")
            .sortWithinPartitions("doc_id", "text")
        )
        encoded_df = map_batches(
            sorted_df, partial(_encode_shard, encoding), _DOCUMENT_SCHEMA
        )
        writer = encoded_df.withColumn("shard", spark_partition_id()).write
        writer.options(**layout.writer_options()).parquet(f"{self.path}/tokens")

        sizes_df = (
            self._tokens().groupBy("shard").agg(F.max("end_in_shard").alias("size"))
        )
        # An unpartitioned window is safe here because there is only one row per file.
        end = F.sum("size").over(Window.orderBy("shard"))
        shards_df = sizes_df.select(
            "shard", (end - col("size")).alias("shard_start"), end.alias("shard_end")
        )
        shards_df.write.parquet(f"{self.path}/shards")

    def documents(self) -> DataFrame:
        """Return `doc_id`, `start` (global token offset), `n_tokens` and `ids` for each document.

        Filters on `doc_id` are pushed down to skip pages, and `ids` is pruned from queries that do not use it.
        """
        return _with_global_offsets(self._tokens(), self._shards())

    def token_range(self, start: int, stop: int) -> DataFrame:
        """Return the tokens in the global range [start, stop) as `doc_id`, `start` and `ids` per document."""
        shards_df = self._shards().filter(
            (col("shard_end") > start) & (col("shard_start") < stop)
        )
        shard_info = struct("shard", "shard_start")
        first, last = shards_df.agg(F.min(shard_info), F.max(shard_info)).first()
        if first is None or start >= stop:
            return self.documents().drop("n_tokens").limit(0)

        # Compare stored columns with literals so the predicates are pushed down to the page indexes.
        shard = col("shard")
        tokens_df = self._tokens().filter(
            shard.between(first.shard, last.shard)
            & (
                (shard > first.shard)
                | (col("end_in_shard") > start - first.shard_start)
            )
            & ((shard < last.shard) | (col("start_in_shard") < stop - last.shard_start))
        )
        slice_start = greatest(lit(start) - col("start"), lit(0))
        slice_end = least(lit(stop) - col("start"), col("n_tokens"))
        token_ids = F.slice(
            "ids", (slice_start + 1).cast("int"), (slice_end - slice_start).cast("int")
        )
        return _with_global_offsets(tokens_df, shards_df).select(
            "doc_id",
            (col("start") + slice_start).alias("start"),
            token_ids.alias("ids"),
        )

    def _tokens(self) -> DataFrame:
        return self.spark.read.schema(f"{_DOCUMENT_SCHEMA}, shard int").parquet(
            f"{self.path}/tokens"
        )

    def _shards(self) -> DataFrame:
        return self.spark.read.schema(_SHARD_SCHEMA).parquet(f"{self.path}/shards")


def _encode_shard(encoding: Encoding, batches: Batches) -> Iterator[Columns]:
    batch_start = 0
    for batch in slice_text_batches(batches, ENCODING_SLICE_BYTES, _SLICE_ROWS):
        token_ids, offsets = encoding.encode(batch["text"])
        token_lists = pa.ListArray.from_arrays(offsets, token_ids.astype(np.int32))
        yield batch["doc_id"], batch_start + offsets[:-1], batch_start + offsets[
            1:
        ], token_lists
        batch_start += len(token_ids)


def _with_global_offsets(tokens_df: DataFrame, shards_df: DataFrame) -> DataFrame:
    return tokens_df.join(shards_df, "shard").select(
        "doc_id",
        (col("shard_start") + col("start_in_shard")).alias("start"),
        (col("end_in_shard") - col("start_in_shard")).alias("n_tokens"),
        "ids",
    )
