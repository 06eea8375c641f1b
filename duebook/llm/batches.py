"""Run vectorized functions inside Spark tasks on Arrow batches of bounded size."""

import io
import threading
import zipfile
import zlib
from collections.abc import Callable, Iterable, Iterator, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit
from pyspark.sql.pandas.types import to_arrow_schema

import duebook
from duebook.frames import as_schema
from duebook.functions import ColumnOrName
from duebook.llm.arrays import segment_offsets
from duebook.llm.worker_memory import release_unused_memory
from duebook.session import bind_to_cloned_session
from duebook.storage import files
from duebook.storage.scratch import application_folder

Batches = Iterable[pa.RecordBatch]

# The columns of an output batch, in schema order. Each is an Arrow array, a NumPy array or a list.
Columns = Sequence

SLICE_ROWS = 1024
SLICE_BYTES = 1 << 19

_SMALL_BATCH_CONF = {
    "spark.sql.execution.arrow.maxBytesPerBatch": str(1 << 22),
    "spark.sql.parquet.columnarReaderBatchSize": "256",
}

_SHIP_LIBRARY_LOCK = threading.Lock()


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by empty strings."""
    return coalesce("text", lit(""))


def select_texts(docs: DataFrame, *extra_cols: ColumnOrName) -> DataFrame:
    """Select `doc_id` as a long, `text` with nulls replaced by empty strings, and any extra columns."""
    return docs.select(
        col("doc_id").cast("long").alias("doc_id"),
        text_or_empty().alias("text"),
        *extra_cols,
    )


def with_small_batches(docs: DataFrame) -> DataFrame:
    """Configure `docs` to use Parquet and Arrow batches of a few megabytes, preserving sizes set by the caller.

    Spark's default batches of thousands of rows suit short rows. With documents they reach tens of megabytes,
    and each task holds several copies, mostly off-heap where Spark does not account for them.
    """
    overrides = {
        key: value
        for key, value in _SMALL_BATCH_CONF.items()
        if docs.sparkSession.conf.get(key, None) is None
    }
    return bind_to_cloned_session(docs, overrides)


def slice_text_batches(
    batches: Batches, max_bytes: int = SLICE_BYTES, max_rows: int = SLICE_ROWS
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices limited by row count and `text` bytes. An oversized text gets its own slice."""
    for batch in map(_replace_invalid_utf8, batches):
        offsets = segment_offsets(pc.binary_length(batch["text"]).to_numpy())
        start = 0
        while start < len(batch):
            rows_within_limit = (
                np.searchsorted(offsets, offsets[start] + max_bytes, "right")
                - 1
                - start
            )
            num_rows = min(max(rows_within_limit, 1), max_rows)
            yield batch.slice(start, num_rows)
            start += num_rows


def map_batches(
    df: DataFrame, func: Callable[[Batches], Iterable[Columns]], schema: str
) -> DataFrame:
    """Apply `func` to the Arrow batches of each partition."""
    ship_library(df.sparkSession)
    arrow_schema = to_arrow_schema(as_schema(schema))

    def process_partition(batches):
        has_output = False
        for columns in func(batches):
            yield _to_record_batch(columns, arrow_schema)
            has_output = True
        # Skip empty partitions so that they do not release memory the worker reuses across tasks.
        if has_output:
            release_unused_memory()

    return df.mapInArrow(process_partition, schema)


def map_texts(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    schema: str,
    max_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Apply `func` to each size-limited slice of a DataFrame with a `text` column."""
    max_rows = SLICE_ROWS * max_bytes // SLICE_BYTES
    return map_batches(
        df,
        lambda batches: map(func, slice_text_batches(batches, max_bytes, max_rows)),
        schema,
    )


def map_groups(
    df: DataFrame, key: str, func: Callable[[pa.Table], Columns], schema: str
) -> DataFrame:
    """Group by `key` and apply `func` to each group. The caller must choose a key that bounds the group size."""
    ship_library(df.sparkSession)
    arrow_schema = to_arrow_schema(as_schema(schema))

    def process_group(group):
        return pa.Table.from_batches([_to_record_batch(func(group), arrow_schema)])

    return df.groupBy(key).applyInArrow(process_group, schema)


def map_cogroups(
    left: DataFrame,
    right: DataFrame,
    key: str,
    func: Callable[[pa.Table, pa.Table], Columns],
    schema: str,
) -> DataFrame:
    """Cogroup two DataFrames by `key` and apply `func` to each pair of groups."""
    ship_library(left.sparkSession)
    arrow_schema = to_arrow_schema(as_schema(schema))

    def process_cogroup(left_group, right_group):
        return pa.Table.from_batches(
            [_to_record_batch(func(left_group, right_group), arrow_schema)]
        )

    return (
        left.groupBy(key)
        .cogroup(right.groupBy(key))
        .applyInArrow(process_cogroup, schema)
    )


def ship_library(spark: SparkSession) -> None:
    """Zip this package and distribute it to the executors, unless it was already submitted as an archive."""
    package_dir = Path(duebook.__file__).parent
    app_dir = application_folder(spark)
    # Spark rejects duplicate file names, so hash the shared folder's path into the name in case the folder changes.
    zip_path = f"{app_dir}/duebook-{zlib.crc32(app_dir.encode()):08x}.zip"
    with _SHIP_LIBRARY_LOCK:
        if not package_dir.is_dir() or files.exists(spark, zip_path):
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
            for module_path in package_dir.rglob("*.py"):
                archive.writestr(
                    module_path.relative_to(package_dir.parent).as_posix(),
                    module_path.read_bytes(),
                )
        files.write_new_bytes(spark, zip_path, buffer.getvalue())
        spark.sparkContext.addPyFile(zip_path)


def _replace_invalid_utf8(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Replace invalid UTF-8 bytes in the `text` column. Arrow detects them much faster than Spark does."""
    try:
        batch["text"].validate(full=True)
    except pa.ArrowInvalid:
        repaired = [
            text.decode(errors="replace")
            for text in batch["text"].cast(pa.binary()).to_pylist()
        ]
        return batch.set_column(
            batch.schema.get_field_index("text"), "text", pa.array(repaired)
        )
    return batch


def _to_record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    arrays = [
        _to_arrow_array(column, field.type)
        for column, field in zip(columns, schema, strict=True)
    ]
    return pa.RecordBatch.from_arrays(arrays, schema=schema)


def _to_arrow_array(column, data_type: pa.DataType) -> pa.Array:
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return (
        column.cast(data_type)
        if isinstance(column, pa.Array)
        else pa.array(column, data_type)
    )
