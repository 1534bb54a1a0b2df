"""Model-based queries: calibration, fault scoring, peer clustering, forecasting and imputation."""

from pyspark.sql import DataFrame, SparkSession

from furrow.models.calibration import estimate_biases, fit_calibration
from furrow.models.context import score_in_context
from furrow.models.faults import score_days
from furrow.models.forecast import forecast_latest_day
from furrow.models.imputation import impute_values
from furrow.models.level_shifts import find_level_shifts
from furrow.models.peers import cluster_profiles, build_daily_profiles
from furrow.queries.shared_sql import WITH_RAW
from furrow.sources.tables import read_readings, read_table


def fit_sensor_calibration(spark: SparkSession, archive: str) -> DataFrame:
    """Fit a multiplier and offset for each series against reference instrument checks."""
    return fit_calibration(
        read_readings(spark, archive), read_table(spark, archive, "reference_checks")
    )


FIT_SENSOR_CALIBRATION_SQL = f"""{WITH_RAW},
pairs AS (
    SELECT sensor_id, reading_type, reference_value, value, abs(epoch_us(instant) - epoch_us(checked_at)) AS apart
    FROM reference_checks JOIN usable USING (sensor_id, reading_type)
    WHERE isfinite(reference_value) AND apart <= 30 * 60e6
    QUALIFY row_number() OVER (PARTITION BY check_id ORDER BY apart, instant, value) = 1
)
SELECT sensor_id, reading_type, count(*) AS pair_count, regr_slope(reference_value, value) AS multiplier,
    regr_intercept(reference_value, value) AS value_offset
FROM pairs GROUP BY sensor_id, reading_type HAVING pair_count >= 3 AND count(DISTINCT value) >= 2
"""


def sensor_bias_estimates(spark: SparkSession, archive: str) -> DataFrame:
    """Estimate each sensor's bias relative to the fleet, controlling for the weather in the hours it reported."""
    return estimate_biases(read_readings(spark, archive))


SENSOR_BIAS_ESTIMATES_SQL = f"""{WITH_RAW},
sweeps AS (
    SELECT 0 AS sweep, sensor_id, reading_type, "hour", avg(value) AS cell, 0e0 AS bias FROM usable GROUP BY ALL
    UNION ALL
    SELECT sweep + 1, sensor_id, reading_type, "hour", cell,
        median(cell - level) OVER (PARTITION BY sensor_id, reading_type)
    FROM (SELECT *, median(cell - bias) OVER (PARTITION BY reading_type, "hour") AS level FROM sweeps WHERE sweep < 5)
)
SELECT sensor_id, reading_type, count(*) AS hour_count, max(bias) AS bias FROM sweeps WHERE sweep = 5 GROUP BY ALL
"""


def level_shift_detection(spark: SparkSession, archive: str) -> DataFrame:
    """Detect the change points at which a series has a sustained level shift."""
    return find_level_shifts(read_readings(spark, archive))


def contextual_anomaly_scores(spark: SparkSession, archive: str) -> DataFrame:
    """Score each reading against its hour of day and its sensor's other reading types."""
    return score_in_context(read_readings(spark, archive))


def classify_faulty_days(spark: SparkSession, archive: str) -> DataFrame:
    """Predict a fault probability for every series and day, including those without an inspection."""
    return score_days(
        read_readings(spark, archive), read_table(spark, archive, "sensor_inspections")
    )


def cluster_temperature_profiles(spark: SparkSession, archive: str) -> DataFrame:
    """Cluster sensors into three groups by their typical daily temperature profile."""
    return cluster_profiles(
        build_daily_profiles(read_readings(spark, archive), "temperature")
    )


def forecast_last_day(spark: SparkSession, archive: str) -> DataFrame:
    """Return the latest day's hourly values alongside a forecast based on the preceding days."""
    return forecast_latest_day(read_readings(spark, archive))


def impute_missing_values(spark: SparkSession, archive: str) -> DataFrame:
    """Impute missing values. Every 23rd hour is held out for validation, so the holdout covers all hours of the day."""
    return impute_values(read_readings(spark, archive), hold_back_every=23)
