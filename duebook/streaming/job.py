"""Base class for streaming jobs, covering startup, checkpointing and replay from a stored table."""

import uuid
from abc import ABC, abstractmethod
from functools import cached_property, partial
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import percentile_approx
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from duebook.session import clone_session, run_concurrently
from duebook.storage import files
from duebook.storage.scratch import materialize, scratch_scope


class StreamJob(ABC):
    """A streaming job that stores its tables and checkpoint under `root` and resumes from them on restart."""

    input_schema: StructType
    output_mode = "append"

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    @abstractmethod
    def prepare(self, stream: DataFrame) -> DataFrame:
        """Apply the streaming transformations. Unused columns are pruned from the source scan."""

    @abstractmethod
    def apply(self, batch: DataFrame, batch_id: int) -> None:
        """Update the job's tables with one prepared micro-batch. The same batch is retried after a failure."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the job's current output."""

    def state_settings(self) -> dict[str, str]:
        """Return the Spark state store settings, which apply only to this stream."""
        return {}

    @cached_property
    def stream_session(self) -> SparkSession:
        """The session for reading the job's stream, configured with its state store settings."""
        return clone_session(self.spark, self.state_settings())

    def start(self, stream: DataFrame, **trigger) -> StreamingQuery:
        """Start the query on a stream matching `input_schema`, using Spark's `trigger` options (default `availableNow`)."""
        writer = (
            self.prepare(stream)
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(self._apply_in_scope)
        )
        writer = writer.option("checkpointLocation", f"{self.root}/checkpoint")
        return writer.trigger(**(trigger or {"availableNow": True})).start()

    def watch(
        self, inbox: str, max_files_per_batch: int = 10_000, **trigger
    ) -> StreamingQuery:
        """Start the query on Parquet files arriving in `inbox` or its subdirectories."""
        reader = self.stream_session.readStream.option(
            "maxFilesPerTrigger", max_files_per_batch
        )
        return self.start(
            reader.schema(self.input_schema).parquet(inbox, recursiveFileLookup=True),
            **trigger,
        )

    def replay(self, df: DataFrame, arrival_order: Column, num_chunks: int = 3) -> None:
        """Replay a stored table through the job in similarly sized chunks, ordered by the numeric `arrival_order`.

        The stream stops after each chunk and resumes from its checkpoint for the next.
        """
        percentiles = [i / num_chunks for i in range(1, num_chunks + 1)]
        boundaries = (
            df.agg(percentile_approx(arrival_order, percentiles)).first()[0] or []
        )
        chunks = {}
        for lower_bound, upper_bound in pairwise([None, *boundaries[:-1], None]):
            chunk_df = (
                df if lower_bound is None else df.filter(arrival_order > lower_bound)
            )
            chunks[uuid.uuid4().hex] = (
                chunk_df
                if upper_bound is None
                else chunk_df.filter(arrival_order <= upper_bound)
            )

        outbox = f"{self.root}/outbox"
        inbox = f"{self.root}/inbox"
        run_concurrently(
            self.spark,
            *[
                partial(chunk_df.write.parquet, f"{outbox}/{name}")
                for name, chunk_df in chunks.items()
            ],
        )
        files.make_folder(self.spark, inbox)
        for name in chunks:
            files.publish(self.spark, f"{outbox}/{name}", f"{inbox}/{name}")
            self.watch(inbox).awaitTermination()

    def keep(self, batch: DataFrame) -> DataFrame:
        """Materialize a batch for reuse, which also gives the optimizer accurate size statistics."""
        return materialize(batch, self.spark)

    def _apply_in_scope(self, batch: DataFrame, batch_id: int) -> None:
        with scratch_scope(self.spark):
            self.apply(batch, batch_id)
