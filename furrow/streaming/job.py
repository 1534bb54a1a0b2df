"""Base classes and shared helpers for streaming jobs."""

from abc import ABC, abstractmethod
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from furrow.session import session_settings
from furrow.sinks.keyed import KeyedTable

# Rows can arrive arbitrarily late, so state never expires. RocksDB keeps it on disk, and changelog
# checkpointing uploads only what changed.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class StreamJob(ABC):
    """A streaming job that stores its output and checkpoints under `folder`."""

    folder: str

    @abstractmethod
    def writers(self, readings: DataFrame) -> dict[str, DataStreamWriter]:
        """Return the job's stream writers, keyed by checkpoint name."""

    @abstractmethod
    def read(self, spark: SparkSession) -> DataFrame:
        """Read the job's current output."""

    def start(
        self, readings: DataFrame, interval: str | None = None
    ) -> list[StreamingQuery]:
        """Start the queries with a trigger `interval`, e.g. "5 minutes". If omitted, process available data and stop."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writers = self.writers(readings)
        with session_settings(readings.sparkSession, _STATE_SETTINGS):
            return [
                writer.option("checkpointLocation", f"{self.folder}/checkpoints/{name}")
                .trigger(**trigger)
                .start()
                for name, writer in writers.items()
            ]

    def catch_up(self, readings: DataFrame) -> None:
        """Process all data that has arrived since the last checkpoint, blocking until done."""
        queries = self.start(readings)
        try:
            for query in queries:
                query.awaitTermination()
        finally:
            for query in queries:
                query.stop()


@dataclass(frozen=True)
class TableJob(StreamJob, ABC):
    """A streaming job that upserts its results into a keyed table."""

    @property
    @abstractmethod
    def table(self) -> KeyedTable:
        """The target table for the job's upserts."""

    def read(self, spark: SparkSession) -> DataFrame:
        return self.table.read(spark)

    def upsert_writer(self, aggregated: DataFrame) -> DataStreamWriter:
        """Create a writer that upserts a streaming aggregation's updated groups. Micro-batch replays are idempotent."""
        return aggregated.writeStream.outputMode("update").foreachBatch(
            lambda updates, _: self.table.merge(updates)
        )


def create_append_writer(df: DataFrame, path: str) -> DataStreamWriter:
    """Create a Parquet stream writer. The sink's metadata log makes each micro-batch visible exactly once."""
    return (
        df.writeStream.format("parquet")
        .option("path", path)
        .option("compression", "snappy")
    )
