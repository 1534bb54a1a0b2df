"""Queries for additional published datasets: consolidated feeds and date-partitioned history."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from furrow.operators.schemas import combine_feeds
from furrow.plans.corrections import HISTORY_COLUMNS, append_history
from furrow.queries.shared_sql import WITH_RAW
from furrow.scaling.scratch import new_scratch_path
from furrow.schema import BATCH, READING_COLUMNS, SERIES_KEYS
from furrow.sinks.stages import create_snappy_writer
from furrow.sources.stores import read_latest_dates
from furrow.sources.tables import read_readings, read_table
from furrow.storage import read_dataset


def consolidate_drifting_schemas(spark: SparkSession, archive: str) -> DataFrame:
    """Union the radio and logger feeds by column name and write them as one dataset."""
    logger_readings = read_table(spark, archive, "logger_readings")
    combined = combine_feeds(
        {
            "raw_readings": read_readings(spark, archive),
            "logger_readings": logger_readings.select(
                BATCH, *READING_COLUMNS, "radio.rssi", "radio.hops", "note"
            ),
        }
    )
    path = new_scratch_path(spark, "consolidated")
    create_snappy_writer(combined).save(path)
    return read_dataset(spark, path, combined.schema)


CONSOLIDATE_DRIFTING_SCHEMAS_SQL = f"""{WITH_RAW}
SELECT 'raw_readings' AS feed, batch_id, sensor_id, instant AS timestamp, reading_type, value, battery_level,
    NULL::INT AS rssi, NULL::INT AS hops, NULL::VARCHAR AS note
FROM parsed
UNION ALL
SELECT 'logger_readings', batch_id, sensor_id, timestamp, reading_type, if(isnan(value), NULL, value::DOUBLE),
    battery_level::DOUBLE, radio.rssi, radio.hops, note
FROM logger_readings
"""


def latest_week_from_published(spark: SparkSession, archive: str) -> DataFrame:
    """Summarize the latest week of history per series, reading only that week's date partitions."""
    path = new_scratch_path(spark, "history")
    append_history(read_readings(spark, archive), path)
    week_end, week_readings = read_latest_dates(spark, path, HISTORY_COLUMNS, days=7)
    return week_readings.groupBy(*SERIES_KEYS).agg(
        F.lit(week_end).cast("date").alias("week_end"),
        F.count("*").alias("reading_count"),
        F.count_distinct("date").alias("day_count"),
        F.avg("value").alias("avg_value"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
    )


LATEST_WEEK_FROM_PUBLISHED_SQL = f"""{WITH_RAW}
SELECT sensor_id, reading_type, week_end, count(*) AS reading_count, count(DISTINCT date) AS day_count,
    avg(value) AS avg_value, min(value) AS min_value, max(value) AS max_value
FROM (SELECT *, max(date) OVER () AS week_end FROM usable) WHERE date > week_end - 7 GROUP BY ALL
"""
