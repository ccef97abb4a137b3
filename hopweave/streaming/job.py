"""File source and base class for streaming jobs that apply micro-batches to stored tables.

Arbitrarily late data is accepted, so a watermark cannot bound the state store. State is kept in the
target tables instead. Every job is idempotent: on restart, Spark replays the uncommitted batch from
its checkpoint, and reapplying it does not change anything the first attempt completed.
"""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from hopweave.sources.scratch import scratch_scope
from hopweave.sources.tables import table_schema

FILES_PER_BATCH = 1000


def read_parquet_stream(
    spark: SparkSession, path: str, table: str, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Stream Parquet files from a directory using the declared schema of ``table``."""
    return (
        spark.readStream.schema(table_schema(table))
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(path)
    )


class StreamJob(ABC):
    """Base class for streaming jobs that store their tables and checkpoint in ``output_dir``."""

    def __init__(self, spark: SparkSession, output_dir: str) -> None:
        self.spark = spark
        self.output_dir = output_dir

    @abstractmethod
    def apply(self, batch: DataFrame) -> None:
        """Apply one micro-batch to the target tables."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current result from the target tables."""

    def start(self, stream: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start the query or resume it from its checkpoint.

        The query processes all available data and stops, unless a trigger ``interval`` such as ``"1 minute"`` is given.
        """

        def process_batch(batch: DataFrame, _batch_id: int) -> None:
            with scratch_scope(self.spark):
                self.apply(batch)

        writer = stream.writeStream.foreachBatch(process_batch).option(
            "checkpointLocation", f"{self.output_dir}/checkpoint"
        )
        return (
            writer.trigger(processingTime=interval)
            if interval
            else writer.trigger(availableNow=True)
        ).start()
