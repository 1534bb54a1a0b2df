"""Queries for data quality and sensor health."""

from pyspark.sql import DataFrame, SparkSession

from furrow.operators import health, quality, runs, sketches
from furrow.operators.calibration import series_range_violations
from furrow.operators.cleaning import clean_valid_batches
from furrow.queries.shared_sql import VALUE_OUT_OF_RANGE, WITH_RAW
from furrow.sources.tables import read_readings, read_table


def range_violations_by_profile(spark: SparkSession, archive: str) -> DataFrame:
    """Find series with raw values outside the site-specific ranges, with counts below and above the range."""
    return series_range_violations(
        read_readings(spark, archive), read_table(spark, archive, "type_profiles")
    )


RANGE_VIOLATIONS_BY_PROFILE_SQL = f"""{WITH_RAW},
judged AS (
    SELECT sensor_id, reading_type, NOT isnan(expected_range.low) AND value < expected_range.low AS is_below,
        NOT isnan(expected_range.high) AND value > expected_range.high AS is_above
    FROM parsed JOIN type_profiles USING (reading_type) WHERE is_complete
)
SELECT sensor_id, reading_type, count(*) AS reading_count, count(*) FILTER (is_below) AS below_count,
    count(*) FILTER (is_above) AS above_count,
    100 * count(*) FILTER (is_below OR is_above) / count(*) AS pct_out_of_range
FROM judged GROUP BY ALL HAVING below_count + above_count > 0
"""


def raw_missing_rates(spark: SparkSession, archive: str) -> DataFrame:
    """The share of missing fields per type, before cleaning removes them."""
    return quality.missing_field_rates(read_readings(spark, archive))


RAW_MISSING_RATES_SQL = f"""{WITH_RAW}
SELECT reading_type, count(*) AS row_count,
    100 - 100 * count(value) / count(*) AS pct_missing_value,
    100 - 100 * count(battery_level) / count(*) AS pct_missing_battery,
    100 - 100 * count(sensor_id) / count(*) AS pct_missing_sensor,
    100 - 100 * count(timestamp) / count(*) AS pct_missing_timestamp
FROM parsed GROUP BY reading_type
"""


def quality_rollup(spark: SparkSession, archive: str) -> DataFrame:
    """Aggregate the quality report's metrics by date and reading type, with subtotals and a grand total."""
    return quality.quality_by_day_and_type(
        clean_valid_batches(read_readings(spark, archive))
    )


QUALITY_ROLLUP_SQL = f"""{WITH_RAW}
SELECT ['date_type', 'date', 'type', 'total'][grouping(date, reading_type) + 1] AS level, date, reading_type,
    count(*) AS reading_count, count(DISTINCT sensor_id) AS sensor_count,
    count(*) FILTER (is_outlier) AS outlier_count, count(*) FILTER (is_out_of_range) AS out_of_range_count,
    count(*) - count(battery_level) AS missing_battery_count
FROM (SELECT *, {VALUE_OUT_OF_RANGE} AS is_out_of_range FROM valid) GROUP BY CUBE (date, reading_type)
"""


def late_reading_profile(spark: SparkSession, archive: str) -> DataFrame:
    """Compute each batch's distribution of arrival delays in days, to size the lookback window for reloads."""
    return health.compute_delivery_delays(
        read_readings(spark, archive), read_table(spark, archive, "batch_arrivals")
    )


LATE_READING_PROFILE_SQL = f"""{WITH_RAW}
SELECT batch_id, (arrived_at::DATE - instant::DATE)::INT AS delay_days, count(*) AS reading_count,
    count(DISTINCT sensor_id) AS sensor_count,
    100 * count(*) / sum(count(*)) OVER (PARTITION BY batch_id) AS pct_of_batch
FROM reported LEFT JOIN batch_arrivals USING (batch_id) GROUP BY batch_id, delay_days
"""


def sensor_clock_faults(spark: SparkSession, archive: str) -> DataFrame:
    """Find sensors whose clock was reset or runs ahead, and the batches containing the affected readings."""
    return health.find_clock_faults(
        read_readings(spark, archive), read_table(spark, archive, "batch_arrivals")
    )


SENSOR_CLOCK_FAULTS_SQL = f"""{WITH_RAW}
SELECT sensor_id, batch_id, if(instant < arrived_at, 'behind', 'ahead') AS direction, count(*) AS reading_count,
    min(instant) AS first_time, max(instant) AS last_time
FROM reported JOIN batch_arrivals USING (batch_id)
WHERE instant NOT BETWEEN arrived_at - INTERVAL 30 DAY AND arrived_at + INTERVAL 1 HOUR GROUP BY ALL
"""


def silent_sensors(spark: SparkSession, archive: str) -> DataFrame:
    """Find sensors that stopped reporting more than a day before the latest reading in the dataset."""
    return health.find_silent_sensors(read_readings(spark, archive))


SILENT_SENSORS_SQL = f"""{WITH_RAW}
SELECT sensor_id, min("second") AS first_record, max("second") AS last_record,
    date_diff('second', first_record, last_record) AS coverage_seconds,
    date_diff('second', last_record, max(last_record) OVER ()) AS silent_seconds
FROM reported GROUP BY sensor_id QUALIFY silent_seconds > 24 * 3600
"""


def sensor_health_scorecard(spark: SparkSession, archive: str) -> DataFrame:
    """Summarize duplicates, unusable rows, range violations, gaps and battery level in one row per sensor."""
    return health.build_sensor_scorecard(read_readings(spark, archive))


SENSOR_HEALTH_SCORECARD_SQL = f"""{WITH_RAW},
once AS (SELECT DISTINCT * EXCLUDE (batch_id) FROM parsed),
good AS (
    SELECT sensor_id, count(*) AS usable_rows, count(*) FILTER ({VALUE_OUT_OF_RANGE}) AS out_of_range_rows,
        date_diff('hour', min("hour"), max("hour")) + 1 - count(DISTINCT "hour") AS missing_hours,
        max(instant) AS last_seen,
        first(battery_level ORDER BY instant DESC, battery_level) FILTER (battery_level IS NOT NULL) AS last_battery
    FROM once WHERE is_complete AND instant IS NOT NULL AND isfinite(value) GROUP BY sensor_id
)
SELECT sensor_id, raw_rows, distinct_rows, coalesce(usable_rows, 0) AS usable_rows,
    coalesce(out_of_range_rows, 0) AS out_of_range_rows, coalesce(missing_hours, 0) AS missing_hours,
    last_seen, last_battery
FROM (SELECT sensor_id, count(*) AS raw_rows FROM parsed GROUP BY sensor_id)
    JOIN (SELECT sensor_id, count(*) AS distinct_rows FROM once GROUP BY sensor_id) USING (sensor_id)
    LEFT JOIN good USING (sensor_id)
"""


def worst_sensors_by_type(spark: SparkSession, archive: str) -> DataFrame:
    """Return the top ten sensors by outlier rate for each reading type, to plan maintenance."""
    return health.rank_by_outlier_share(
        clean_valid_batches(read_readings(spark, archive))
    )


WORST_SENSORS_BY_TYPE_SQL = f"""{WITH_RAW},
shares AS (
    SELECT reading_type, sensor_id, count(*) AS reading_count, count(*) FILTER (is_outlier) AS outlier_count,
        100 * outlier_count / reading_count AS pct_anomalous
    FROM valid GROUP BY reading_type, sensor_id HAVING reading_count >= 24 AND outlier_count > 0
)
SELECT reading_type, (row_number() OVER worst_first)::INT AS "position", * EXCLUDE (reading_type) FROM shares
WINDOW worst_first AS (PARTITION BY reading_type ORDER BY pct_anomalous DESC, outlier_count DESC, sensor_id)
QUALIFY "position" <= 10
"""


def chatty_sensors(spark: SparkSession, archive: str) -> DataFrame:
    """Find sensors that account for at least 1% of all rows and cause data skew when grouping by sensor."""
    return health.find_high_volume_sensors(read_readings(spark, archive))


CHATTY_SENSORS_SQL = """
SELECT sensor_id, count(*) AS estimated_rows, (sum(count(*)) OVER ())::BIGINT AS total_rows
FROM raw_readings WHERE sensor_id IS NOT NULL GROUP BY sensor_id QUALIFY 100 * estimated_rows >= total_rows
"""


def stuck_value_runs(spark: SparkSession, archive: str) -> DataFrame:
    """Find runs in which a series stays constant for at least seven points and six hours."""
    return runs.stuck_runs(read_readings(spark, archive))


STUCK_VALUE_RUNS_SQL = f"""{WITH_RAW},
points AS (SELECT sensor_id, reading_type, instant, min(value) AS value FROM usable GROUP BY ALL),
islands AS (
    SELECT *, row_number() OVER (PARTITION BY sensor_id, reading_type ORDER BY instant)
        - row_number() OVER (PARTITION BY sensor_id, reading_type, value ORDER BY instant) AS island
    FROM points
)
SELECT sensor_id, reading_type, min(instant) AS run_start, max(instant) AS run_end, value, count(*) AS point_count
FROM islands GROUP BY sensor_id, reading_type, value, island
HAVING point_count >= 7 AND run_end >= run_start + INTERVAL 6 HOUR
"""


def battery_discharge_cycles(spark: SparkSession, archive: str) -> DataFrame:
    """Split each sensor's history into cycles at battery replacements and compute each cycle's discharge rate."""
    return runs.battery_cycles(read_readings(spark, archive))


BATTERY_DISCHARGE_CYCLES_SQL = f"""{WITH_RAW},
points AS (
    SELECT sensor_id, instant, min(battery_level) AS level FROM parsed
    WHERE sensor_id IS NOT NULL AND instant IS NOT NULL AND isfinite(battery_level) GROUP BY ALL
),
rises AS (SELECT *, level - lag(level) OVER (PARTITION BY sensor_id ORDER BY instant) AS rise FROM points),
numbered AS (
    SELECT *, 1 + sum(if(rise > 20, 1, 0)) OVER (PARTITION BY sensor_id ORDER BY instant) AS battery FROM rises
)
SELECT sensor_id, battery::INT AS cycle_number, min(instant) AS started_at, max(instant) AS ended_at,
    arg_min(level, instant) AS start_level, arg_max(level, instant) AS end_level,
    (start_level - end_level) * 86400e6 / nullif(epoch_us(ended_at) - epoch_us(started_at), 0) AS drain_per_day
FROM numbered GROUP BY sensor_id, battery
"""


def battery_days_left(spark: SparkSession, archive: str) -> DataFrame:
    """Estimate the days until each sensor's battery reaches 10%, so it can be replaced before readings are lost."""
    return runs.estimate_battery_life(
        runs.battery_cycles(read_readings(spark, archive))
    )


BATTERY_DAYS_LEFT_SQL = f"""
SELECT *, CASE WHEN drain_per_day > 0 THEN greatest(last_level - 10, 0) / drain_per_day END AS days_left
FROM (
    SELECT sensor_id, max(ended_at) AS last_seen, arg_max(end_level, ended_at) AS last_level,
        sum(start_level - end_level) * 86400 / nullif(sum(epoch(ended_at - started_at)), 0) AS drain_per_day
    FROM ({BATTERY_DISCHARGE_CYCLES_SQL}) GROUP BY sensor_id
)
"""


def approx_value_quantiles(spark: SparkSession, archive: str) -> DataFrame:
    """Estimate daily value percentiles per reading type, to review the expected ranges."""
    return sketches.estimate_daily_percentiles(read_readings(spark, archive))


def approx_active_sensors(spark: SparkSession, archive: str) -> DataFrame:
    """Estimate daily, trailing seven-day and cumulative distinct sensor counts."""
    return sketches.estimate_active_sensors(read_readings(spark, archive))
