"""Queries for cleaning raw readings and auditing the results."""

from pyspark.sql import DataFrame, SparkSession

from furrow.operators import cleaning, repeats
from furrow.operators.calibration import outliers_against_ranges
from furrow.operators.clipping import sigma_clip
from furrow.plans.corrections import quarantine_invalid_rows
from furrow.queries.shared_sql import (
    OUT_OF_RANGE_TEMPLATE,
    VALUE_OUT_OF_RANGE,
    WITH_ONE_BATCH,
    WITH_RAW,
)
from furrow.scaling.scratch import new_scratch_path
from furrow.schema import BATCH
from furrow.sources.tables import read_readings


def clean_readings(spark: SparkSession, archive: str) -> DataFrame:
    """Clean each batch: deduplicate, drop incomplete rows, and replace outliers with the median."""
    return cleaning.clean(read_readings(spark, archive))


CLEAN_READINGS_SQL = f"""{WITH_RAW}
SELECT batch_id, sensor_id, timestamp, reading_type, value, battery_level, is_outlier FROM cleaned
"""


def clean_whole_history(spark: SparkSession, archive: str) -> DataFrame:
    """Clean the full history, deduplicating and detecting outliers per reading type across all batches."""
    return cleaning.clean(read_readings(spark, archive).drop(BATCH))


CLEAN_WHOLE_HISTORY_SQL = f"""{WITH_ONE_BATCH}
SELECT sensor_id, timestamp, reading_type, value, battery_level, is_outlier FROM cleaned
"""


def approx_median_cleaning(spark: SparkSession, archive: str) -> DataFrame:
    """Clean the full history, replacing outliers with an approximate median. Outlier flags remain exact."""
    return cleaning.clean_with_approximate_median(
        read_readings(spark, archive).drop(BATCH)
    )


def reading_zscores(spark: SparkSession, archive: str) -> DataFrame:
    """Return each reading's z-score within its batch and reading type, as used for outlier detection."""
    return cleaning.score_readings(read_readings(spark, archive))


READING_ZSCORES_SQL = f"""{WITH_RAW}
SELECT batch_id, sensor_id, timestamp, reading_type, value, battery_level, zscore FROM scored
"""


def batch_type_statistics(spark: SparkSession, archive: str) -> DataFrame:
    """Compute the mean, standard deviation and exact median used to correct outliers per batch and reading type."""
    return cleaning.compute_cleaning_statistics(read_readings(spark, archive))


BATCH_TYPE_STATISTICS_SQL = f"""{WITH_RAW}
SELECT batch_id, reading_type, count(*) AS reading_count,
    max(mean) FILTER (all_finite) AS mean_value,
    max(sigma) FILTER (all_finite) AS stddev_value,
    max(middle) FILTER (all_finite) AS median_value,
    count(*) FILTER (is_outlier) AS outlier_count
FROM scored GROUP BY batch_id, reading_type
"""


def stage_row_counts(spark: SparkSession, archive: str) -> DataFrame:
    """Count the rows that cleaning removes from each batch, by reason."""
    return repeats.count_removed_rows(read_readings(spark, archive))


STAGE_ROW_COUNTS_SQL = f"""{WITH_RAW},
once AS (
    SELECT batch_id, count(*) AS distinct_rows, count(*) FILTER (is_complete) AS cleaned_rows
    FROM (SELECT DISTINCT * FROM parsed) GROUP BY batch_id
)
SELECT batch_id, raw_rows, raw_rows - distinct_rows AS repeated_rows,
    distinct_rows - cleaned_rows AS incomplete_rows, cleaned_rows
FROM once JOIN (SELECT batch_id, count(*) AS raw_rows FROM parsed GROUP BY batch_id) USING (batch_id)
"""


def quarantine_unusable_readings(spark: SparkSession, archive: str) -> DataFrame:
    """Quarantine rows that would be dropped or fail their batch, recording a reason so they can be repaired."""
    return quarantine_invalid_rows(
        read_readings(spark, archive), new_scratch_path(spark, "quarantine")
    )


QUARANTINE_UNUSABLE_READINGS_SQL = f"""{WITH_RAW}
SELECT batch_id, sensor_id, timestamp, reading_type, value, battery_level,
    CASE WHEN sensor_id IS NULL THEN 'missing_sensor_id' WHEN timestamp IS NULL THEN 'missing_timestamp'
        WHEN reading_type IS NULL THEN 'missing_reading_type' WHEN value IS NULL THEN 'missing_value'
        ELSE 'invalid_timestamp' END AS reason
FROM parsed WHERE NOT is_complete OR instant IS NULL
"""


def deduplicate_across_batches(spark: SparkSession, archive: str) -> DataFrame:
    """Deduplicate rows across batches, returning each row's first batch ID and occurrence count."""
    return repeats.collapse_repeats(read_readings(spark, archive))


DEDUPLICATE_ACROSS_BATCHES_SQL = f"""{WITH_RAW}
SELECT sensor_id, timestamp, reading_type, value, battery_level,
    min(batch_id) AS first_batch_id, count(*) AS copies, count(DISTINCT batch_id) AS batch_count
FROM parsed GROUP BY ALL
"""


def conflicting_readings(spark: SparkSession, archive: str) -> DataFrame:
    """Find timestamps at which a series has conflicting values."""
    return repeats.find_conflicts(read_readings(spark, archive))


CONFLICTING_READINGS_SQL = f"""{WITH_RAW}
SELECT sensor_id, reading_type, instant AS timestamp, count(*) AS row_count, count(DISTINCT value) AS value_count,
    count(DISTINCT batch_id) AS batch_count, min(value) AS min_value, max(value) AS max_value
FROM usable GROUP BY sensor_id, reading_type, instant HAVING value_count > 1
"""


def outlier_range_agreement(spark: SparkSession, archive: str) -> DataFrame:
    """Cross-tabulate statistical outliers against range violations before and after correction."""
    return outliers_against_ranges(read_readings(spark, archive))


OUTLIER_RANGE_AGREEMENT_SQL = f"""{WITH_RAW}
SELECT reading_type, is_outlier, {VALUE_OUT_OF_RANGE} AS violates_before,
    {OUT_OF_RANGE_TEMPLATE.format(value="corrected")} AS violates_after,
    count(*) AS reading_count, count(DISTINCT sensor_id) AS sensor_count
FROM scored WHERE reading_type IN ('temperature', 'humidity') GROUP BY ALL
"""


def batch_mean_drift(spark: SparkSession, archive: str) -> DataFrame:
    """Compute the drift in the mean between consecutive batches, per reading type."""
    return cleaning.compute_mean_drift(read_readings(spark, archive))


BATCH_MEAN_DRIFT_SQL = f"""{WITH_RAW},
means AS (
    SELECT batch_id, reading_type, avg(value) AS mean_value,
        if(count(DISTINCT value) = 1, 0, stddev_pop(value)) AS sigma
    FROM kept WHERE isfinite(value) GROUP BY ALL
)
SELECT batch_id, reading_type, mean_value, lag(batch_id) OVER earlier AS previous_batch_id,
    (mean_value - lag(mean_value) OVER earlier) / nullif(lag(sigma) OVER earlier, 0) AS shift
FROM means WINDOW earlier AS (PARTITION BY reading_type ORDER BY batch_id)
"""


def iterative_sigma_clipping(spark: SparkSession, archive: str) -> DataFrame:
    """Apply iterative sigma clipping per batch and reading type to catch outliers masked by large error codes."""
    return sigma_clip(read_readings(spark, archive))


ITERATIVE_SIGMA_CLIPPING_SQL = f"""{WITH_RAW},
passes AS (
    SELECT batch_id, reading_type, 0 AS rounds, list(value) AS remaining FROM kept WHERE isfinite(value) GROUP BY ALL
    UNION ALL
    SELECT batch_id, reading_type, rounds + 1, list_filter(remaining, lambda v: abs(v - mean) <= 3 * sigma) AS fewer
    FROM (SELECT *, list_avg(remaining) AS mean, list_stddev_pop(remaining) AS sigma FROM passes)
    WHERE len(remaining) >= 11 AND sigma > 0 AND len(fewer) < len(remaining)
)
SELECT batch_id, reading_type, max(rounds) AS rounds,
    max(len(remaining)) - min(len(remaining)) FILTER (rounds <= 1) AS first_round_count,
    max(len(remaining)) - min(len(remaining)) AS clipped_count, min(len(remaining)) AS kept_count,
    arg_max(list_avg(remaining), rounds) AS mean_value, arg_max(list_stddev_pop(remaining), rounds) AS stddev_value
FROM passes GROUP BY batch_id, reading_type
"""
