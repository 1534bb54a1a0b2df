"""Queries that replay the archive through the streaming jobs.

Files arrive out of order in two deliveries, and the job is stopped and restarted in between. Every query therefore
exercises checkpoint recovery and handles rows that arrive days late.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from furrow.operators.rolling import get_last_n_readings
from furrow.queries.shared_sql import VALUE_OUT_OF_RANGE, WITH_RAW
from furrow.scaling.scratch import new_scratch_path
from furrow.schema import BATCH, SERIES_KEYS
from furrow.sources.replay import restore_batches, split_batches_in_two
from furrow.sources.tables import read_readings, get_table_path
from furrow.streaming.aggregates import (
    DailyAverages,
    OnTimeHourlyMeans,
    QualityCounters,
    SlidingAverages,
)
from furrow.streaming.filters import DistinctReadings, RangeAlerts
from furrow.streaming.job import StreamJob
from furrow.streaming.series import LatestReadings, ReportingSessions
from furrow.streaming.source import read_reading_stream
from furrow.streaming.stages import IngestStream, TransformStream


def _replay_stream(
    spark: SparkSession, archive: str, job_type: type[StreamJob], **settings
) -> DataFrame:
    job = job_type(new_scratch_path(spark, "stream"), **settings)
    input_path = new_scratch_path(spark, "inbox")
    for delivery_df in split_batches_in_two(read_readings(spark, archive)):
        restore_batches(delivery_df, input_path)
        job.catch_up(read_reading_stream(spark, input_path))
    return job.read(spark)


def stream_ingest_batches(spark: SparkSession, archive: str) -> DataFrame:
    """Return each file's status and counts after streaming ingestion, including files a high-water mark would skip."""
    return _replay_stream(spark, archive, IngestStream)


STREAM_INGEST_BATCHES_SQL = f"""{WITH_RAW}
SELECT batch_id, if(bool_or(is_complete), 'accepted', 'empty') AS status, count(*) AS raw_rows,
    count(*) FILTER (is_complete) AS total_records, count(DISTINCT sensor_id) FILTER (is_complete) AS unique_sensors
FROM parsed GROUP BY batch_id
"""


def stream_clean_and_transform(spark: SparkSession, archive: str) -> DataFrame:
    """Summarise the output of the streaming cleaning and enrichment job per batch and series."""
    keys = [BATCH, *SERIES_KEYS]
    stage_df = _replay_stream(spark, archive, TransformStream)
    totals_df = stage_df.groupBy(*keys).agg(
        F.count("*").alias("row_count"),
        F.count_if("is_outlier").alias("outlier_count"),
        F.avg("normalized_value").alias("avg_normalized"),
    )
    return totals_df.join(
        get_last_n_readings(stage_df, keys)
        .groupBy(*keys)
        .agg(F.avg("value").alias("last_rolling_avg")),
        keys,
    )


STREAM_CLEAN_AND_TRANSFORM_SQL = f"""{WITH_RAW}
SELECT batch_id, sensor_id, reading_type, count(*) AS row_count, count(*) FILTER (is_outlier) AS outlier_count,
    avg(normalized_value) AS avg_normalized,
    list_avg(list(value ORDER BY instant DESC, value DESC)[1:7]) AS last_rolling_avg
FROM transformed GROUP BY batch_id, sensor_id, reading_type
"""


def stream_deduplicate(spark: SparkSession, archive: str) -> DataFrame:
    """Deduplicate readings, regardless of source file or timestamp format."""
    return _replay_stream(spark, archive, DistinctReadings)


STREAM_DEDUPLICATE_SQL = f"""{WITH_RAW}
SELECT DISTINCT sensor_id, reading_type, instant AS timestamp, value, battery_level FROM usable
"""


def stream_daily_averages(spark: SparkSession, archive: str) -> DataFrame:
    """Compute the daily average per series, updating past days when late rows arrive."""
    return _replay_stream(spark, archive, DailyAverages)


STREAM_DAILY_AVERAGES_SQL = f"""{WITH_RAW}
SELECT date, sensor_id, reading_type, count(*) AS reading_count, avg(value) AS daily_avg_value,
    min(value) AS min_value, max(value) AS max_value
FROM usable GROUP BY ALL
"""


def stream_sliding_week_average(spark: SparkSession, archive: str) -> DataFrame:
    """Compute the average per series over seven-day windows that slide by one day."""
    return _replay_stream(spark, archive, SlidingAverages)


STREAM_SLIDING_WEEK_AVERAGE_SQL = f"""{WITH_RAW},
windows AS (SELECT *, (instant::DATE - unnest(range(7))::INT)::TIMESTAMP AS window_start FROM usable)
SELECT sensor_id, reading_type, window_start, window_start + INTERVAL 7 DAY AS window_end,
    count(*) AS reading_count, avg(value) AS avg_value
FROM windows GROUP BY ALL
"""


def stream_on_time_hourly_means(spark: SparkSession, archive: str) -> DataFrame:
    """Compute fleet-wide hourly means of readings that arrived within two days, and count the late arrivals."""
    return _replay_stream(
        spark,
        archive,
        OnTimeHourlyMeans,
        arrivals=get_table_path(archive, "batch_arrivals"),
    )


STREAM_ON_TIME_HOURLY_MEANS_SQL = f"""{WITH_RAW},
judged AS (
    SELECT *, coalesce(arrived_at > instant + INTERVAL 48 HOUR, false) AS is_late
    FROM usable LEFT JOIN batch_arrivals USING (batch_id)
)
SELECT reading_type, "hour" AS hour_start, count(*) FILTER (NOT is_late) AS on_time_count,
    count(*) FILTER (is_late) AS late_count, avg(value) FILTER (NOT is_late) AS avg_value
FROM judged GROUP BY ALL
"""


def stream_range_alerts(spark: SparkSession, archive: str) -> DataFrame:
    """Return an alert for every temperature or humidity reading outside its expected range."""
    return _replay_stream(spark, archive, RangeAlerts)


STREAM_RANGE_ALERTS_SQL = f"""{WITH_RAW},
ranges (reading_type, low, high) AS (VALUES ('temperature', 15e0, 40e0), ('humidity', 10e0, 90e0))
SELECT batch_id, sensor_id, reading_type, instant AS timestamp, value,
    if(value < low, 'low', 'high') AS direction, if(value < low, low, high) AS bound
FROM reported JOIN ranges USING (reading_type) WHERE value NOT BETWEEN low AND high
"""


def stream_reporting_sessions(spark: SparkSession, archive: str) -> DataFrame:
    """Group each series into sessions of continuous reporting, merging sessions when late rows fill a gap."""
    return _replay_stream(spark, archive, ReportingSessions)


STREAM_REPORTING_SESSIONS_SQL = f"""{WITH_RAW},
marked AS (
    SELECT *, instant > lag(instant) OVER (PARTITION BY sensor_id, reading_type ORDER BY instant) + INTERVAL 90 MINUTE
        AS is_break
    FROM usable
),
numbered AS (
    SELECT *, sum(if(is_break, 1, 0)) OVER (PARTITION BY sensor_id, reading_type ORDER BY instant) AS stretch
    FROM marked
)
SELECT sensor_id, reading_type, min(instant) AS session_start, max(instant) AS session_end, count(*) AS reading_count
FROM numbered GROUP BY sensor_id, reading_type, stretch
"""


def stream_latest_series_state(spark: SparkSession, archive: str) -> DataFrame:
    """Return the latest value and seven-reading rolling average per series, tolerating late or duplicate rows."""
    return _replay_stream(spark, archive, LatestReadings)


STREAM_LATEST_SERIES_STATE_SQL = f"""{WITH_RAW},
recent AS (
    SELECT sensor_id, reading_type, max(instant) AS last_time,
        list(value ORDER BY instant DESC, value DESC)[1:7] AS frame
    FROM (SELECT DISTINCT sensor_id, reading_type, instant, value FROM usable) GROUP BY sensor_id, reading_type
)
SELECT * EXCLUDE (frame), frame[1] AS last_value, list_avg(frame) AS rolling_avg, len(frame) AS frame_rows FROM recent
"""


def stream_quality_counters(spark: SparkSession, archive: str) -> DataFrame:
    """Return running counts of rows with data quality issues per reading type."""
    return _replay_stream(spark, archive, QualityCounters)


STREAM_QUALITY_COUNTERS_SQL = f"""{WITH_RAW}
SELECT reading_type, count(*) AS row_count, count(*) FILTER (NOT is_complete) AS incomplete_count,
    count(timestamp) - count(instant) AS invalid_time_count, count(*) - count(battery_level) AS missing_battery_count,
    count(*) FILTER ({VALUE_OUT_OF_RANGE}) AS out_of_range_count
FROM parsed GROUP BY reading_type
"""
