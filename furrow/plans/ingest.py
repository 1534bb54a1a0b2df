"""Incremental ingest: read a folder's new files, reject invalid files entirely and store the complete rows of the rest.

Progress is tracked by a *high-water mark*: the highest batch id accepted so far. Files at or below it are never
opened, even if they arrive late, and a rejected file above it is retried on every run. Batches are written before
they are recorded in the ledger, and writes overwrite, so a run that fails in between can safely be rerun.
"""

import logging
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from furrow.operators.selection import drop_incomplete
from furrow.plans.warehouse import Warehouse
from furrow.scaling.scratch import truncate_lineage
from furrow.schema import BATCH, READING_COLUMNS
from furrow.sinks.stages import write_batches
from furrow.sources.batches import read_batches
from furrow.sources.delivery import Reader
from furrow.sources.listing import list_batches

ACCEPTED = "accepted"
EMPTY = "empty"
IMPORTED = "imported"

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class IngestResult:
    """A run's totals and resulting high-water mark. `outcomes` holds the status and summary of each attempted file."""

    outcomes: DataFrame
    files_processed: int
    records_processed: int
    files_skipped: int
    mark: str | None


def ingest(
    spark: SparkSession,
    folder: str,
    warehouse: Warehouse,
    reader: Reader = read_batches,
    through: str | None = None,
    run: int | None = None,
) -> IngestResult:
    """Ingest the files above the high-water mark and advance it. Batch ids above `through` are left for later runs."""
    result = store_new_files(spark, folder, warehouse, reader, through)
    warehouse.ingest_ledger.record_run(
        result.outcomes.withColumn("mark", F.lit(result.mark).cast("string")), run
    )
    logger.info(
        "Ingest processed %d file(s) with %d records and skipped %d; the mark is %s",
        result.files_processed,
        result.records_processed,
        result.files_skipped,
        result.mark,
    )
    return result


def store_new_files(
    spark: SparkSession,
    folder: str,
    warehouse: Warehouse,
    reader: Reader = read_batches,
    through: str | None = None,
) -> IngestResult:
    """Write the files above the high-water mark without updating the ledger. This is the first step of `ingest`."""
    high_water_mark = get_high_water_mark(spark, warehouse)
    batches_df = list_batches(spark, folder, above=high_water_mark)
    delivery = reader(
        batches_df if through is None else batches_df.filter(F.col(BATCH) <= through),
        READING_COLUMNS,
    )
    complete_df = drop_incomplete(delivery.rows)
    write_batches(
        complete_df,
        warehouse.ingested,
        sizes=delivery.files.withColumnRenamed("row_count", "raw_rows"),
    )

    status = (
        F.when(F.col("missing_columns").isNotNull(), "missing_columns")
        .when(~F.col("is_intact"), "unreadable")
        .when(F.col("total_records") == 0, EMPTY)
        .otherwise(ACCEPTED)
    )
    files_df = delivery.files.select(BATCH, "is_intact", "missing_columns")
    outcomes_df = truncate_lineage(
        with_file_summaries(files_df, complete_df)
        .withColumn("status", status)
        .drop("is_intact")
    )
    return _add_up(outcomes_df, high_water_mark)


def _add_up(outcomes_df: DataFrame, previous_mark: str | None) -> IngestResult:
    totals = (
        outcomes_df.groupBy("status")
        .agg(F.count("*"), F.sum("total_records"), F.max(BATCH))
        .collect()
    )
    by_status = {status: metrics for status, *metrics in totals}
    accepted_count, record_count, new_mark = by_status.pop(
        ACCEPTED, (0, 0, previous_mark)
    )
    for status, (file_count, _, last_batch_id) in by_status.items():
        logger.warning(
            "Ingest skipped %d file(s) as %s, the last being %s",
            file_count,
            status,
            last_batch_id,
        )
    return IngestResult(
        outcomes_df,
        accepted_count,
        record_count,
        sum(n for n, *_ in by_status.values()),
        new_mark,
    )


def with_file_summaries(files_df: DataFrame, readings_df: DataFrame) -> DataFrame:
    """Add each file's row count, distinct sensor count, and minimum and maximum timestamp strings."""
    per_sensor_df = readings_df.groupBy(BATCH, "sensor_id").count()
    counts_df = per_sensor_df.groupBy(BATCH).agg(
        F.sum("count").alias("total_records"), F.count("*").alias("unique_sensors")
    )
    # Spark sorts all of a task's rows to find each group's minimum string, so pre-aggregate per Arrow batch.
    bounds_df = readings_df.select(BATCH, "timestamp").mapInArrow(
        _compute_time_bounds, f"{BATCH} string, least string, greatest string"
    )
    times_df = bounds_df.groupBy(BATCH).agg(
        F.min("least").alias("min_time"), F.max("greatest").alias("max_time")
    )
    return (
        files_df.join(counts_df, BATCH, "left")
        .join(times_df, BATCH, "left")
        .fillna(0, ["total_records", "unique_sensors"])
    )


def _compute_time_bounds(chunks: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in chunks:
        grouped = pa.table(chunk).group_by(BATCH, use_threads=False)
        bounds = grouped.aggregate([("timestamp", "min"), ("timestamp", "max")])
        yield from bounds.rename_columns(
            {"timestamp_min": "least", "timestamp_max": "greatest"}
        ).to_batches()


def get_high_water_mark(spark: SparkSession, warehouse: Warehouse) -> str | None:
    """Return the highest batch id that the ledger records as accepted or imported, if any."""
    ledger_df = warehouse.ingest_ledger.read(spark)
    return (
        ledger_df.filter(F.col("status").isin(ACCEPTED, IMPORTED))
        .agg(F.max(BATCH))
        .first()[0]
    )


def import_mark(
    spark: SparkSession, warehouse: Warehouse, high_water_mark: str | None
) -> None:
    """Import a previous system's high-water mark so that ingest resumes above it. An empty mark is ignored."""
    if high_water_mark:
        entry = {
            BATCH: F.lit(high_water_mark),
            "status": F.lit(IMPORTED),
            "mark": F.lit(high_water_mark),
        }
        warehouse.ingest_ledger.record_run(spark.range(1).withColumns(entry), run=0)
