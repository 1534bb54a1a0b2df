"""Queries for timestamp normalization, calibration, averages and resampling."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from furrow.functions.columns import is_finite
from furrow.functions.times import format_iso_timestamp
from furrow.operators.calibration import calibrate, compare_profiles
from furrow.operators.cleaning import clean, clean_valid_batches
from furrow.operators.enrichment import (
    Enrichment,
    compute_daily_averages,
    enrich,
    with_date,
    with_utc_timestamp,
    with_cross_batch_daily_average,
)
from furrow.operators.resampling import fill_gaps, pivot_hourly, smooth_hourly
from furrow.operators.rolling import rolling_average
from furrow.operators.selection import drop_incomplete
from furrow.profiles import EXTENDED_PROFILE
from furrow.queries.shared_sql import CALIBRATED_VALUE, WITH_ONE_BATCH, WITH_RAW
from furrow.schema import BATCH, SERIES_KEYS
from furrow.sources.tables import read_readings, read_table

# The UTC offset of the sites' local time.
LOCAL_OFFSET = timedelta(hours=5, minutes=30)


def normalize_timestamps(spark: SparkSession, archive: str) -> DataFrame:
    """Derive each row's UTC timestamp, date as recorded, and UTC and local ISO 8601 strings (null if invalid)."""
    readings = read_readings(spark, archive).withColumn(
        "timestamp_text", F.col("timestamp")
    )
    return with_utc_timestamp(with_date(readings)).select(
        BATCH,
        *SERIES_KEYS,
        "timestamp_text",
        "timestamp",
        "date",
        format_iso_timestamp(F.col("timestamp")).alias("timestamp_iso"),
        format_iso_timestamp(F.col("timestamp"), LOCAL_OFFSET).alias("local_iso"),
    )


NORMALIZE_TIMESTAMPS_SQL = f"""{WITH_RAW}
SELECT batch_id, sensor_id, reading_type, timestamp AS timestamp_text, instant AS timestamp, date,
    strftime(instant, '%Y-%m-%dT%H:%M:%S+0000') AS timestamp_iso,
    strftime(instant + INTERVAL 330 MINUTE, '%Y-%m-%dT%H:%M:%S+0530') AS local_iso
FROM parsed
"""


def calibrate_by_profile(spark: SparkSession, archive: str) -> DataFrame:
    """Calibrate readings using the site-specific multipliers and offsets."""
    readings = (
        drop_incomplete(read_readings(spark, archive))
        .filter(is_finite("value"))
        .drop("battery_level")
    )
    return calibrate(readings, read_table(spark, archive, "type_profiles"))


CALIBRATE_BY_PROFILE_SQL = f"""{WITH_RAW}
SELECT batch_id, sensor_id, timestamp, reading_type, value,
    value * if(isfinite(multiplier), multiplier, 1) + if(isfinite(value_offset), value_offset, 0) AS normalized_value
FROM parsed LEFT JOIN type_profiles USING (reading_type) WHERE is_complete AND isfinite(value)
"""


def compare_calibration_profiles(spark: SparkSession, archive: str) -> DataFrame:
    """Compare calibrated means and range violations per reading type under the default and extended profiles."""
    return compare_profiles(clean(read_readings(spark, archive)))


COMPARE_CALIBRATION_PROFILES_SQL = f"""{WITH_RAW},
settings (profile, reading_type, multiplier, value_offset, low, high) AS (
    VALUES ('default', 'temperature', 1.02, -0.5, 15, 40), ('default', 'humidity', 0.98, 0.3, 10, 90),
        ('extended', 'temperature', 1.02, 0.5, 10, 50), ('extended', 'humidity', 0.98, 1.0, 20, 90),
        ('extended', 'soil_moisture', 1, 0, 0, 100), ('extended', 'light_intensity', 1.1, 0, 100, 2000)
)
SELECT profile, reading_type, count(*) AS reading_count,
    avg(value * coalesce(multiplier, 1) + coalesce(value_offset, 0)) AS avg_normalized,
    sum((value NOT BETWEEN low AND high)::INT)::BIGINT AS out_of_range_count
FROM (SELECT *, unnest(['default', 'extended']) AS profile FROM cleaned)
    LEFT JOIN settings USING (profile, reading_type)
GROUP BY profile, reading_type
"""


def daily_averages(spark: SparkSession, archive: str) -> DataFrame:
    """Compute daily averages per batch and series, after dropping invalid rows and correcting outliers."""
    return compute_daily_averages(clean_valid_batches(read_readings(spark, archive)))


DAILY_AVERAGES_SQL = f"""{WITH_RAW}
SELECT batch_id, date, sensor_id, reading_type, count(*) AS reading_count,
    count(*) FILTER (is_outlier) AS outlier_count, avg(value) AS daily_avg_value
FROM valid GROUP BY ALL
"""


def daily_average_across_batches(spark: SparkSession, archive: str) -> DataFrame:
    """Add the series' daily average across all batches to each cleaned reading.

    Readings from the same day share one average, even if they span batches or arrive late.
    """
    readings = read_readings(spark, archive)
    cleaned = clean_valid_batches(readings).select(
        BATCH, *SERIES_KEYS, "timestamp", "date", "value"
    )
    return with_cross_batch_daily_average(cleaned, sized_by=readings)


DAILY_AVERAGE_ACROSS_BATCHES_SQL = f"""{WITH_RAW}
SELECT batch_id, sensor_id, reading_type, instant AS timestamp, date, value,
    avg(value) OVER whole_day AS daily_avg_value, count(*) OVER whole_day AS daily_count
FROM valid WINDOW whole_day AS (PARTITION BY date, sensor_id, reading_type)
"""

_WITH_POINTS = f"{WITH_RAW}, points AS (SELECT DISTINCT sensor_id, reading_type, instant, value FROM usable)"
_LAST_WEEK = "PARTITION BY sensor_id, reading_type ORDER BY epoch_us(instant) RANGE 168 * 3600000000 - 1 PRECEDING"


def rolling_seven_readings(spark: SparkSession, archive: str) -> DataFrame:
    """Compute a seven-reading rolling average per series, across batch boundaries."""
    return rolling_average(read_readings(spark, archive), frame=7)


ROLLING_SEVEN_READINGS_SQL = f"""{_WITH_POINTS}
SELECT sensor_id, reading_type, instant AS timestamp, value,
    avg(value) OVER frame AS rolling_avg, count(*) OVER frame AS frame_rows
FROM points WINDOW frame AS (PARTITION BY sensor_id, reading_type ORDER BY instant, value ROWS 6 PRECEDING)
"""


def rolling_seven_days(spark: SparkSession, archive: str) -> DataFrame:
    """Compute a seven-day rolling average for each reading, using a time-based window frame."""
    return rolling_average(read_readings(spark, archive), frame=timedelta(days=7))


ROLLING_SEVEN_DAYS_SQL = f"""{_WITH_POINTS}
SELECT sensor_id, reading_type, instant AS timestamp, value,
    avg(value) OVER frame AS rolling_avg, count(*) OVER frame AS frame_rows
FROM points WINDOW frame AS ({_LAST_WEEK})
"""


def transform_whole_history(spark: SparkSession, archive: str) -> DataFrame:
    """Clean and enrich all batches together, using a seven-day rolling average, the extended profile and local time.

    A row with an invalid timestamp is dropped without failing the rest of its batch.
    """
    readings = read_readings(spark, archive).drop(BATCH)
    options = Enrichment(
        EXTENDED_PROFILE, rolling_frame=timedelta(days=7), iso_offset=LOCAL_OFFSET
    )
    return enrich(clean(readings), options, sized_by=readings)


TRANSFORM_WHOLE_HISTORY_SQL = f"""{WITH_ONE_BATCH}
SELECT sensor_id, instant AS timestamp, reading_type, value, battery_level, is_outlier, date,
    avg(value) OVER (PARTITION BY sensor_id, reading_type, date) AS daily_avg_value,
    avg(value) OVER ({_LAST_WEEK}) AS "7d_rolling_avg",
    CASE reading_type WHEN 'temperature' THEN value * 1.02 + 0.5 WHEN 'humidity' THEN value * 0.98 + 1
        WHEN 'light_intensity' THEN value * 1.1 ELSE value END AS normalized_value,
    strftime(instant + INTERVAL 330 MINUTE, '%Y-%m-%dT%H:%M:%S+0530') AS timestamp_iso
FROM cleaned WHERE instant IS NOT NULL
"""

_WITH_HOURS = f"""{WITH_RAW},
hours AS (
    SELECT sensor_id, reading_type, "hour", avg(value) AS value, count(*) AS reading_count FROM usable GROUP BY ALL
)"""


def fill_short_gaps(spark: SparkSession, archive: str) -> DataFrame:
    """Resample each series hourly, linearly interpolating and flagging gaps of up to six hours."""
    return fill_gaps(read_readings(spark, archive))


FILL_SHORT_GAPS_SQL = f"""{_WITH_HOURS},
gaps AS (
    SELECT *, date_diff('hour', "hour", lead("hour") OVER series) AS distance, lead(value) OVER series AS next_value
    FROM hours WINDOW series AS (PARTITION BY sensor_id, reading_type ORDER BY "hour")
)
SELECT sensor_id, reading_type, "hour" AS hour_start, value, reading_count, false AS is_filled FROM hours
UNION ALL
SELECT sensor_id, reading_type, "hour" + to_hours(step), value + (next_value - value) * step / distance, 0, true
FROM (SELECT *, unnest(range(1, distance)) AS step FROM gaps WHERE distance <= 7)
"""


def smoothed_hourly_levels(spark: SparkSession, archive: str) -> DataFrame:
    """Compute hourly means and their exponentially weighted moving average (EWMA) per series."""
    return smooth_hourly(read_readings(spark, archive))


SMOOTHED_HOURLY_LEVELS_SQL = f"""{_WITH_HOURS}
SELECT sensor_id, reading_type, "hour" AS hour_start, value AS hourly_avg,
    list_reduce(so_far, lambda level, mean: 0.75 * level + 0.25 * mean) AS smoothed
FROM (SELECT *, list(value) OVER (PARTITION BY sensor_id, reading_type ORDER BY "hour") AS so_far FROM hours)
"""


def hourly_wide_readings(spark: SparkSession, archive: str) -> DataFrame:
    """Pivot calibrated readings to one row per sensor and hour, with a column for each main reading type."""
    return pivot_hourly(read_readings(spark, archive))


HOURLY_WIDE_READINGS_SQL = f"""{WITH_RAW}
SELECT sensor_id, "hour" AS hour_start,
    avg(calibrated) FILTER (reading_type = 'temperature') AS temperature,
    avg(calibrated) FILTER (reading_type = 'humidity') AS humidity,
    avg(calibrated) FILTER (reading_type = 'soil_moisture') AS soil_moisture,
    avg(calibrated) FILTER (reading_type = 'light_intensity') AS light_intensity,
    count(*) AS reading_count,
    count(*) FILTER (reading_type NOT IN ('temperature', 'humidity', 'soil_moisture', 'light_intensity')) AS other_count
FROM (SELECT *, {CALIBRATED_VALUE} AS calibrated FROM usable) GROUP BY sensor_id, "hour"
"""
