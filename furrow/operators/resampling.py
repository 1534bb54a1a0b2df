"""Resample series to UTC hours. Windows run over hourly means, so their size is bounded by the time range."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from furrow.functions.calibration import calibrate_value
from furrow.functions.columns import sum_columns
from furrow.functions.times import epoch_hour, from_epoch
from furrow.operators.selection import filter_usable_readings
from furrow.profiles import DEFAULT_PROFILE, Profile
from furrow.schema import MAIN_TYPES, SERIES_KEYS

_TERMS_PER_PASS = 4


def compute_hourly_means(df: DataFrame) -> DataFrame:
    """Compute the mean `value` and `reading_count` of usable readings per series and `hour` (since the Unix epoch)."""
    return (
        filter_usable_readings(df)
        .groupBy(*SERIES_KEYS, epoch_hour(F.col("timestamp")).alias("hour"))
        .agg(F.avg("value").alias("value"), F.count("*").alias("reading_count"))
    )


def fill_gaps(df: DataFrame, max_gap_hours: int = 6) -> DataFrame:
    """Return hourly means with gaps of up to `max_gap_hours` linearly interpolated and flagged in `is_filled`."""
    window = Window.partitionBy(*SERIES_KEYS).orderBy("hour")
    hourly_df = compute_hourly_means(df).withColumns(
        {
            "distance": F.lead("hour").over(window) - F.col("hour"),
            "next_value": F.lead("value").over(window),
        }
    )
    step = F.col("step")
    distance = F.col("distance")
    value = F.col("value")
    last_step = F.when(distance - 1 <= max_gap_hours, distance - 1).otherwise(0)
    is_filled = step > 0
    return hourly_df.withColumn(
        "step", F.explode(F.sequence(F.lit(0), last_step))
    ).select(
        *SERIES_KEYS,
        from_epoch("HOUR", F.col("hour") + step).alias("hour_start"),
        F.when(is_filled, value + (F.col("next_value") - value) * step / distance)
        .otherwise(value)
        .alias("value"),
        F.when(is_filled, 0).otherwise(F.col("reading_count")).alias("reading_count"),
        is_filled.alias("is_filled"),
    )


def pivot_hourly(
    df: DataFrame, types: Sequence[str] = MAIN_TYPES, profile: Profile = DEFAULT_PROFILE
) -> DataFrame:
    """Pivot to one row per sensor and hour, with a column of mean calibrated values for each of `types`."""
    reading_type = F.col("reading_type")
    return (
        filter_usable_readings(df)
        .withColumn("value", calibrate_value(profile))
        .groupBy("sensor_id", epoch_hour(F.col("timestamp")).alias("hour_start"))
        .agg(
            *(
                F.avg(F.when(reading_type == name, F.col("value"))).alias(name)
                for name in types
            ),
            F.count("*").alias("reading_count"),
            F.count_if(~reading_type.isin(*types)).alias("other_count"),
        )
        .withColumn("hour_start", from_epoch("HOUR", "hour_start"))
    )


def smooth_hourly(df: DataFrame, weight: float = 0.25) -> DataFrame:
    """Return hourly means and their exponentially weighted moving average (EWMA) with smoothing factor `weight`.

    The recurrence is evaluated as a prefix scan. Each window pass quadruples the history included in each row,
    until the weight of older rows underflows to exactly zero. All passes share one shuffle and sort.
    """
    if not 0 <= 1 - weight < 1:
        raise ValueError(f"weight must be above 0 and at most 1, not {weight}")
    window = Window.partitionBy(*SERIES_KEYS).orderBy("hour")
    row_weight = F.when(F.row_number().over(window) == 1, 1.0).otherwise(weight)
    hourly_df = compute_hourly_means(df).withColumn(
        "smoothed", row_weight * F.col("value")
    )

    decay, stride = 1 - weight, 1
    while decay**stride > 0:
        lags = range(stride, stride * _TERMS_PER_PASS, stride)
        lagged_sum = sum_columns(
            decay**lag * F.lag("smoothed", lag, 0.0).over(window) for lag in lags
        )
        hourly_df = hourly_df.withColumn("smoothed", F.col("smoothed") + lagged_sum)
        stride *= _TERMS_PER_PASS
    return hourly_df.select(
        *SERIES_KEYS,
        from_epoch("HOUR", "hour").alias("hour_start"),
        F.col("value").alias("hourly_avg"),
        "smoothed",
    )
