"""Streaming versions of the ingest and transform stages."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from furrow.operators.enrichment import (
    DEFAULT_ENRICHMENT,
    TRANSFORMED_SCHEMA_DDL,
    Enrichment,
)
from furrow.operators.selection import drop_incomplete, is_complete
from furrow.plans.ingest import ACCEPTED, EMPTY
from furrow.plans.transform import transform_rows
from furrow.plans.warehouse import Warehouse
from furrow.schema import BATCH
from furrow.sinks.stages import replace_partitions, write_batches
from furrow.sources.stores import read_stored_batches
from furrow.storage import read_dataset
from furrow.streaming.job import StreamJob


def _record_epoch(outcomes: DataFrame, path: str, epoch_id: int) -> None:
    """Write a micro-batch's outcomes to its own epoch partition, so that a replay overwrites them."""
    replace_partitions(outcomes.withColumn("epoch", F.lit(epoch_id)), path, "epoch")


@dataclass(frozen=True)
class IngestStream(StreamJob):
    """Ingest the complete rows of each incoming file. A batch may span several micro-batches."""

    def writers(self, readings: DataFrame) -> dict[str, DataStreamWriter]:
        return {"ingest": readings.writeStream.foreachBatch(self._store)}

    def _store(self, readings: DataFrame, epoch_id: int) -> None:
        complete_readings = drop_incomplete(readings).withColumn(
            "epoch", F.lit(epoch_id)
        )
        write_batches(
            complete_readings, f"{self.folder}/ingested", subfolders=["epoch"]
        )
        batch_counts = readings.groupBy(BATCH).agg(
            F.count("*").alias("raw_rows"),
            F.count_if(is_complete(readings)).alias("total_records"),
        )
        status = F.when(F.col("total_records") > 0, ACCEPTED).otherwise(EMPTY)
        _record_epoch(
            batch_counts.withColumn("status", status),
            f"{self.folder}/outcomes",
            epoch_id,
        )

    def read(self, spark: SparkSession) -> DataFrame:
        """Return each batch's status, received and stored row counts, and number of distinct sensors stored."""
        schema = "batch_id string, status string, raw_rows long, total_records long"
        totals = (
            read_dataset(spark, f"{self.folder}/outcomes", schema)
            .groupBy(BATCH)
            .agg(
                F.max_by("status", "total_records").alias("status"),
                F.sum("raw_rows").alias("raw_rows"),
                F.sum("total_records").alias("total_records"),
            )
        )
        ingested = read_stored_batches(
            spark, f"{self.folder}/ingested", "sensor_id string"
        )
        sensor_counts = ingested.groupBy(BATCH).agg(
            F.count_distinct("sensor_id").alias("unique_sensors")
        )
        return totals.join(sensor_counts, BATCH, "left").fillna({"unique_sensors": 0})


@dataclass(frozen=True)
class TransformStream(StreamJob):
    """Clean and enrich each batch on arrival, using the same code as the batch job.

    Statistics are computed per batch, so a batch must arrive atomically: as one file, or as a folder that is moved
    into place and read without `max_files_per_trigger`.
    """

    options: Enrichment = DEFAULT_ENRICHMENT

    def writers(self, readings: DataFrame) -> dict[str, DataStreamWriter]:
        return {"transform": readings.writeStream.foreachBatch(self._transform)}

    def _transform(self, readings: DataFrame, epoch_id: int) -> None:
        _record_epoch(
            transform_rows(readings, Warehouse(self.folder), self.options),
            f"{self.folder}/outcomes",
            epoch_id,
        )

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the output of the transform stage."""
        return read_stored_batches(
            spark, Warehouse(self.folder).transformed, TRANSFORMED_SCHEMA_DDL
        )

    def outcomes(self, spark: SparkSession) -> DataFrame:
        """Return each batch's status and its row counts before and after cleaning."""
        schema = "batch_id string, status string, raw_rows long, cleaned_rows long, epoch long"
        return read_dataset(spark, f"{self.folder}/outcomes", schema)
