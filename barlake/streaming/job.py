"""Shared streaming job logic: query startup, backlog processing and checkpoint recovery."""

from abc import ABC, abstractmethod
from collections.abc import Callable
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from barlake.session import STREAM_SETTINGS, default_settings
from barlake.sources.keyed_table import KeyedTable
from barlake.sources.schemas import TABLES
from barlake.sources.tables import FILES_PER_BATCH, stream_parquet


class StreamJob(ABC):
    """Base class for streaming jobs that store their tables and checkpoints under ``output``.

    Restarting with the same directory resumes from the checkpoint without losing or duplicating
    rows. No job uses a watermark, so late data is never dropped.
    """

    # Name of the raw table that defines the job's input schema.
    INPUT: ClassVar[str]

    def __init__(self, spark: SparkSession, output: str):
        self.spark = spark
        self.output = output

    def follow(self, source: str, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
        """Read the Parquet files at ``source`` as a stream, using the job's input schema."""
        return stream_parquet(self.spark, source, TABLES[self.INPUT], files_per_batch)

    @abstractmethod
    def writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        """Return the job's stream writers, keyed by checkpoint name."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the output that the job has written so far."""

    def start(
        self, stream: DataFrame, interval: str | None = None
    ) -> list[StreamingQuery]:
        """Start the queries with a trigger ``interval`` such as "1 minute".

        Without an interval, the queries process the backlog and stop. State is stored in RocksDB
        unless the session already configures a state store provider.
        """
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        checkpoint_dir = f"{self.output}/checkpoints"
        with default_settings(self.spark, STREAM_SETTINGS):
            return [
                writer.trigger(**trigger).start(
                    checkpointLocation=f"{checkpoint_dir}/{name}"
                )
                for name, writer in self.writers(stream).items()
            ]

    def catch_up(self, stream: DataFrame) -> DataFrame:
        """Process all available data, then stop and return the stored result."""
        queries = self.start(stream)
        try:
            for query in queries:
                query.awaitTermination()
        finally:
            for query in queries:
                query.stop()
        return self.read()


def upsert_changed_groups(
    aggregated_df: DataFrame,
    table: KeyedTable,
    transform: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataStreamWriter:
    """Return a writer that upserts a streaming aggregation's updated groups into ``table``."""

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        if table.has_applied(str(batch_id)):
            # The aggregation only commits its state when its rows are consumed, even on a replay.
            batch_df.write.format("noop").mode("append").save()
        else:
            table.upsert(str(batch_id), transform(batch_df))

    return aggregated_df.writeStream.outputMode("update").foreachBatch(upsert_batch)
