"""Queries for detecting missing hours and outages."""

from pyspark.sql import DataFrame, SparkSession

from furrow.operators.gaps import expected_slots, missing_hours, series_completeness
from furrow.operators.outages import find_outage_groups, find_series_outages
from furrow.queries.shared_sql import WITH_RAW
from furrow.sources.tables import read_readings

_WITH_GRIDS = f"""{WITH_RAW},
hours AS (SELECT sensor_id, reading_type, "hour", count(*) AS reading_count FROM reported GROUP BY ALL),
bounds AS (
    SELECT sensor_id, reading_type, min("second") AS first_time, max("second") AS last_time FROM reported GROUP BY ALL
),
from_first AS (
    SELECT * FROM (SELECT *, unnest(generate_series(first_time, last_time, INTERVAL 1 HOUR)) AS "hour" FROM bounds)
        LEFT JOIN hours USING (sensor_id, reading_type, "hour")
),
by_clock AS (
    SELECT * FROM (
        SELECT *, unnest(generate_series(date_trunc('hour', first_time), last_time, INTERVAL 1 HOUR)) AS "hour"
        FROM bounds
    ) LEFT JOIN hours USING (sensor_id, reading_type, "hour")
)"""


def expected_hourly_slots(spark: SparkSession, archive: str) -> DataFrame:
    """Generate the hourly slots the quality report expects per series, flagging those with no matching reading."""
    return expected_slots(read_readings(spark, archive))


EXPECTED_HOURLY_SLOTS_SQL = f"""{_WITH_GRIDS}
SELECT sensor_id, reading_type, "hour" AS slot_time, coalesce(reading_count, 0) AS reading_count,
    from_first.reading_count IS NULL AS is_missing
FROM from_first
"""


def missing_hourly_slots(spark: SparkSession, archive: str) -> DataFrame:
    """List the clock hours missing from each series, for use in backfills."""
    return missing_hours(read_readings(spark, archive))


MISSING_HOURLY_SLOTS_SQL = f"""{_WITH_GRIDS}
SELECT sensor_id, reading_type, "hour" AS hour_start FROM by_clock WHERE reading_count IS NULL
"""


def hourly_gap_counts(spark: SparkSession, archive: str) -> DataFrame:
    """Compute each series' time bounds and completeness against both clock hours and the quality report's slots."""
    return series_completeness(read_readings(spark, archive))


HOURLY_GAP_COUNTS_SQL = f"""{_WITH_GRIDS}
SELECT * FROM (
    SELECT sensor_id, reading_type, first_time, last_time, count(reading_count) AS observed_hours,
        count(*) - count(reading_count) AS missing_hours, 100 * count(reading_count) / count(*) AS pct_complete
    FROM by_clock GROUP BY ALL
) JOIN (
    SELECT sensor_id, reading_type, count(*) - count(reading_count) AS missing_from_first FROM from_first GROUP BY ALL
) USING (sensor_id, reading_type)
"""


def outage_intervals(spark: SparkSession, archive: str) -> DataFrame:
    """Merge consecutive missing hours into outages per series, distinguishing sensor-wide from single-probe outages."""
    return find_series_outages(read_readings(spark, archive))


OUTAGE_INTERVALS_SQL = f"""{_WITH_GRIDS},
outages AS (
    SELECT sensor_id, reading_type, "hour" + INTERVAL 1 HOUR AS outage_start,
        lead("hour") OVER (PARTITION BY sensor_id, reading_type ORDER BY "hour") AS outage_end
    FROM hours
)
SELECT *, date_diff('hour', outage_start, outage_end) AS missing_hours,
    NOT EXISTS (
        FROM hours WHERE hours.sensor_id = outages.sensor_id AND "hour" >= outage_start AND "hour" < outage_end
    ) AS sensor_silent
FROM outages WHERE outage_end > outage_start
"""


def shared_outage_groups(spark: SparkSession, archive: str) -> DataFrame:
    """Group sensors that have repeated simultaneous outages."""
    return find_outage_groups(read_readings(spark, archive))


SHARED_OUTAGE_GROUPS_SQL = f"""{WITH_RAW},
outages AS (
    SELECT sensor_id, "hour" AS last_seen, lead("hour") OVER (PARTITION BY sensor_id ORDER BY "hour") AS next_seen
    FROM (SELECT DISTINCT sensor_id, "hour" FROM usable) QUALIFY date_diff('hour', last_seen, next_seen) > 3
),
links AS (
    SELECT one.sensor_id AS member, other.sensor_id AS partner
    FROM outages AS one JOIN outages AS other USING (last_seen, next_seen) GROUP BY ALL HAVING count(*) >= 2
),
reachable AS (
    SELECT DISTINCT sensor_id, sensor_id AS member FROM usable
    UNION
    SELECT sensor_id, partner FROM reachable JOIN links USING (member)
)
SELECT sensor_id, (SELECT count(*) FROM outages WHERE outages.sensor_id = reachable.sensor_id) AS outage_count,
    min(member) AS group_id, count(*) AS group_size
FROM reachable GROUP BY sensor_id
"""
