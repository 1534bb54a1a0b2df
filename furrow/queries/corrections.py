"""Queries for reprocessing resent batches and backfilling from logger memory cards."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from furrow.operators.repeats import get_latest_versions
from furrow.operators.selection import filter_usable_readings
from furrow.plans import corrections
from furrow.plans.publish import write_partitioned_copy
from furrow.plans.transform import TRANSFORMED, transform_rows
from furrow.queries.shared_sql import WITH_RAW, WITH_RAW_AND_RESENT
from furrow.queries.workspace import create_warehouse
from furrow.scaling.scratch import (
    materialize_as_parquet,
    truncate_lineage,
    new_scratch_path,
)
from furrow.schema import BATCH
from furrow.sources.small_files import read_every_leaf
from furrow.sources.stores import read_stored_batches
from furrow.sources.tables import read_readings


def reprocess_repaired_batches(spark: SparkSession, archive: str) -> DataFrame:
    """Transform the raw batches, then the resent batches.

    Returns statistics for the stored output per batch and reading type, with each batch's source.
    """
    warehouse = create_warehouse(spark)
    transform_rows(read_readings(spark, archive), warehouse)
    resent_outcomes = transform_rows(
        read_readings(spark, archive, "resent_readings"), warehouse
    )

    source = F.when(F.col("status") == TRANSFORMED, "resent").otherwise("raw")
    return (
        read_stored_batches(
            spark,
            warehouse.transformed,
            "reading_type string, value double, is_outlier boolean",
        )
        .groupBy(BATCH, "reading_type")
        .agg(
            F.count("*").alias("row_count"),
            F.count_if("is_outlier").alias("outlier_count"),
            F.avg("value").alias("avg_value"),
        )
        .join(resent_outcomes, BATCH, "left")
        .select(
            BATCH,
            "reading_type",
            source.alias("source"),
            "row_count",
            "outlier_count",
            "avg_value",
        )
    )


_WITH_REVISED = f"""{WITH_RAW_AND_RESENT},
revised AS (
    SELECT 'raw' AS source, * FROM valid WHERE batch_id NOT IN (SELECT batch_id FROM resent_valid)
    UNION ALL
    SELECT 'resent', * FROM resent_valid
)"""

REPROCESS_REPAIRED_BATCHES_SQL = f"""{_WITH_REVISED}
SELECT batch_id, reading_type, source, count(*) AS row_count, count(*) FILTER (is_outlier) AS outlier_count,
    avg(value) AS avg_value
FROM revised GROUP BY ALL
"""


def republish_after_repairs(spark: SparkSession, archive: str) -> DataFrame:
    """Publish the raw batches, then republish with repairs applied.

    Returns each partition's row count before and after, and whether the partition is now stale.
    """
    warehouse = create_warehouse(spark)
    partition_cols = ["date", "sensor_id"]

    def count_rows_per_partition(count_col: str) -> DataFrame:
        published = read_every_leaf(spark, warehouse.partitioned, "value double")
        return published.groupBy(*partition_cols).agg(F.count("*").alias(count_col))

    history = materialize_as_parquet(
        corrections.get_publishable_rows(read_readings(spark, archive))
    )
    write_partitioned_copy(history, warehouse)
    counts_before = truncate_lineage(count_rows_per_partition("rows_before"))

    repairs = materialize_as_parquet(
        corrections.get_publishable_rows(
            read_readings(spark, archive, "resent_readings")
        )
    )
    revised = corrections.replace_batches(history, repairs)
    write_partitioned_copy(revised, warehouse)

    current_partitions = (
        revised.select(*partition_cols).distinct().withColumn("is_stale", F.lit(False))
    )
    partition_stats = counts_before.join(
        count_rows_per_partition("rows_after"), partition_cols, "right"
    ).join(current_partitions, partition_cols, "left")
    return partition_stats.fillna({"rows_before": 0, "is_stale": True})


REPUBLISH_AFTER_REPAIRS_SQL = f"""{_WITH_REVISED}
SELECT date, sensor_id, coalesce(first_load, 0) AS rows_before, coalesce(second_load, first_load) AS rows_after,
    second_load IS NULL AS is_stale
FROM (SELECT date, sensor_id, count(*) AS first_load FROM valid GROUP BY ALL)
    FULL JOIN (SELECT date, sensor_id, count(*) AS second_load FROM revised GROUP BY ALL) USING (date, sensor_id)
"""


def upsert_corrected_readings(spark: SparkSession, archive: str) -> DataFrame:
    """Upsert resent readings into a table keyed by series and timestamp, and return all rows with their action."""
    table = corrections.get_readings_table(new_scratch_path(spark, "readings"))
    table.merge(get_latest_versions(read_readings(spark, archive)))
    actions = corrections.upsert_readings(
        table, read_readings(spark, archive, "resent_readings")
    )
    return (
        table.read(spark)
        .join(actions, list(table.keys), "left")
        .fillna({"action": "kept"})
    )


UPSERT_CORRECTED_READINGS_SQL = f"""{WITH_RAW_AND_RESENT},
versions AS (SELECT false AS is_resent, * FROM usable UNION ALL SELECT true, * FROM resent_usable)
SELECT sensor_id, reading_type, instant AS timestamp, batch_id, value, battery_level,
    CASE WHEN NOT is_resent THEN 'kept' WHEN bool_and(is_resent) OVER same_key THEN 'inserted' ELSE 'updated' END
        AS action
FROM versions WINDOW same_key AS (PARTITION BY sensor_id, reading_type, instant)
QUALIFY 1 = row_number() OVER (
    same_key ORDER BY is_resent DESC, batch_id DESC, value DESC, battery_level DESC NULLS LAST
)
"""


def backfill_from_loggers(spark: SparkSession, archive: str) -> DataFrame:
    """Backfill hours missing from the radio feed with logger readings, and return the inserted rows."""
    path = new_scratch_path(spark, "history")
    corrections.append_history(read_readings(spark, archive), path)
    return corrections.backfill(
        path, read_readings(spark, archive, "logger_readings")
    ).drop("battery_level")


BACKFILL_FROM_LOGGERS_SQL = f"""{WITH_RAW},
cards AS (
    SELECT *, date_trunc('hour', timestamp) AS "hour" FROM logger_readings
    WHERE timestamp IS NOT NULL AND isfinite(value)
)
SELECT sensor_id, reading_type, "hour" AS hour_start, timestamp, value::DOUBLE AS value, batch_id
FROM cards SEMI JOIN usable AS known USING (sensor_id, reading_type)
    ANTI JOIN usable AS covered USING (sensor_id, reading_type, "hour")
QUALIFY row_number() OVER (PARTITION BY sensor_id, reading_type, "hour" ORDER BY timestamp, value, batch_id) = 1
"""


def refresh_daily_averages(spark: SparkSession, archive: str) -> DataFrame:
    """Incrementally refresh the daily averages table from resent batches, and return the affected days."""
    history = read_readings(spark, archive)
    table = corrections.get_daily_table(new_scratch_path(spark, "daily"))
    table.merge(corrections.compute_daily_means(filter_usable_readings(history)))
    return corrections.refresh_affected_days(
        table, history, read_readings(spark, archive, "resent_readings")
    )


REFRESH_DAILY_AVERAGES_SQL = f"""{WITH_RAW_AND_RESENT},
versions AS (
    SELECT true AS is_old, batch_id NOT IN (SELECT batch_id FROM resent_readings) AS is_new, * FROM usable
    UNION ALL
    SELECT false, true, * FROM resent_usable
)
SELECT date, sensor_id, reading_type, count(*) FILTER (is_old) AS old_count, avg(value) FILTER (is_old) AS old_avg,
    count(*) FILTER (is_new) AS new_count, avg(value) FILTER (is_new) AS new_avg
FROM versions GROUP BY date, sensor_id, reading_type HAVING NOT bool_and(is_old AND is_new)
"""
