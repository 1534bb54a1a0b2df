"""Shared CTEs for the SQL queries. They implement the rules independently of the Spark code."""

_TIMESTAMP_PATTERN = (
    r"\d{4}-\d\d-\d\d[ T]\d\d:\d\d:\d\d(\.\d{1,9})?(Z|[+-]\d\d:?[0-5]\d)?"
)

OUT_OF_RANGE_TEMPLATE = """coalesce(reading_type = 'temperature' AND {value} NOT BETWEEN 15 AND 40
    OR reading_type = 'humidity' AND {value} NOT BETWEEN 10 AND 90, false)"""
VALUE_OUT_OF_RANGE = OUT_OF_RANGE_TEMPLATE.format(value="value")

CALIBRATED_VALUE = """CASE reading_type WHEN 'temperature' THEN value * 1.02 - 0.5
    WHEN 'humidity' THEN value * 0.98 + 0.3 ELSE value END"""


def build_stage_ctes(table: str, prefix: str = "") -> str:
    """Build the following CTEs for a readings table, prepending `prefix` to each name.

    * `parsed`: all rows, with NaN replaced by null and `instant`, `second`, `hour`, `date` and `is_complete` added
    * `reported` and `usable`: complete rows with a valid timestamp, and the subset with a finite value
    * `scored` and `cleaned`: deduplicated complete rows with their statistics, before and after outlier correction
    * `valid` and `transformed`: cleaned batches with no invalid timestamps, before and after adding the averages
    """
    return rf"""
{prefix}timed AS (
    SELECT *,
        try_cast(timestamp[1:10] AS DATE) AS written,
        regexp_extract(timestamp[20:], '[+-].*') AS zone,
        coalesce(try_cast(zone[1:3] AS INT) * 60 + try_cast(zone[1] || zone[-2:] AS INT), 0) AS zone_minutes,
        coalesce(regexp_full_match(timestamp, '{_TIMESTAMP_PATTERN}') AND year(written) BETWEEN 1678 AND 2261
            AND timestamp[12:13] < '24' AND timestamp[15:16] < '60' AND timestamp[18:19] < '60'
            AND abs(zone_minutes) <= 18 * 60, false) AS is_valid
    FROM {table}
),
{prefix}parsed AS (
    SELECT batch_id, sensor_id, timestamp, reading_type,
        CASE WHEN NOT isnan(value) THEN value END AS value,
        CASE WHEN NOT isnan(battery_level) THEN battery_level END AS battery_level,
        CASE WHEN is_valid THEN try_cast(timestamp[1:19] AS TIMESTAMP) - to_minutes(zone_minutes)
            + to_microseconds(rpad(regexp_extract(timestamp, '\.(\d+)', 1), 6, '0')::BIGINT) END AS instant,
        date_trunc('second', instant) AS "second",
        date_trunc('hour', instant) AS "hour",
        CASE WHEN is_valid THEN written END AS date,
        sensor_id IS NOT NULL AND timestamp IS NOT NULL AND reading_type IS NOT NULL
            AND coalesce(NOT isnan(value), false) AS is_complete
    FROM {prefix}timed
),
{prefix}reported AS (SELECT * FROM {prefix}parsed WHERE is_complete AND instant IS NOT NULL),
{prefix}usable AS (SELECT * FROM {prefix}reported WHERE isfinite(value)),
{prefix}kept AS (SELECT DISTINCT * FROM {prefix}parsed WHERE is_complete),
{prefix}figures AS (
    SELECT batch_id, reading_type, count(*) AS n, bool_and(isfinite(value)) AS all_finite, avg(value) AS mean,
        if(count(DISTINCT value) = 1, 0, stddev_pop(value) FILTER (isfinite(value))) AS sigma, median(value) AS middle
    FROM {prefix}kept GROUP BY batch_id, reading_type
),
{prefix}scored AS (
    SELECT *, CASE WHEN all_finite AND sigma > 0 THEN abs(value - mean) / sigma ELSE 0 END AS zscore,
        n >= 11 AND zscore > 3 AS is_outlier, CASE WHEN is_outlier THEN middle ELSE value END AS corrected
    FROM {prefix}kept JOIN {prefix}figures USING (batch_id, reading_type)
),
{prefix}cleaned AS (SELECT * REPLACE (corrected AS value) FROM {prefix}scored),
{prefix}valid AS (
    SELECT * FROM {prefix}cleaned WHERE batch_id NOT IN (SELECT batch_id FROM {prefix}kept WHERE instant IS NULL)
),
{prefix}transformed AS (
    SELECT *, {CALIBRATED_VALUE} AS normalized_value,
        avg(value) OVER (PARTITION BY batch_id, sensor_id, reading_type, date) AS daily_avg_value,
        avg(value) OVER (
            PARTITION BY batch_id, sensor_id, reading_type
            ORDER BY instant, value, battery_level NULLS FIRST, is_outlier, date ROWS 6 PRECEDING
        ) AS rolling_avg
    FROM {prefix}valid
)"""


WITH_RAW = f"WITH RECURSIVE {build_stage_ctes('raw_readings')}"
WITH_RAW_AND_RESENT = f"{WITH_RAW}, {build_stage_ctes('resent_readings', 'resent_')}"
WITH_ONE_BATCH = f"WITH history AS (SELECT * REPLACE ('' AS batch_id) FROM raw_readings), {build_stage_ctes('history')}"
