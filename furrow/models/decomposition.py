"""Decompose each series' hourly values into daily seasonality, a fleet-wide weather component and a residual.

All components use medians, so spikes and error codes do not need to be removed first. After `compute_hourly_medians`,
a series has one row per clock hour, so its window partition size is bounded by the time range of the data.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from furrow.functions.times import HOURS_PER_DAY, epoch_hour, floor_div
from furrow.operators.selection import filter_usable_readings
from furrow.scaling.groups import Groups, split_groups_by_size
from furrow.schema import SERIES_KEYS

# Scale factor from median absolute deviation (MAD) to standard deviation for normally distributed noise.
MAD_TO_SIGMA = 1.4826

# With fewer sensors than this, a single faulty sensor would skew the fleet median.
_MIN_FLEET_SIZE = 3

_MIN_SPREAD = 1e-6


def series_median(column: Column | str, *extra_keys: Column | str) -> Column:
    """Return the median of `column` over a series' hourly rows, optionally partitioned further by `extra_keys`."""
    return F.median(column).over(Window.partitionBy(*SERIES_KEYS, *extra_keys))


def robust_sigma(median_absolute_deviation: Column) -> Column:
    """Estimate the standard deviation from the MAD. The result is never zero or null, so it is safe to divide by."""
    return F.greatest(median_absolute_deviation * MAD_TO_SIGMA, F.lit(_MIN_SPREAD))


def aggregate_medians_by_hour(series: Groups) -> DataFrame:
    """Compute the exact median `value` and reading `count` per series and epoch `hour`, and add the epoch `day`."""
    hourly_groups = series.subdivide(
        "hour", lambda df: df.withColumn("hour", epoch_hour(F.col("timestamp")))
    )
    return hourly_groups.medians("value", F.col("value")).withColumn(
        "day", floor_div(F.col("hour"), HOURS_PER_DAY)
    )


def compute_hourly_medians(df: DataFrame) -> DataFrame:
    """Apply `aggregate_medians_by_hour` to the usable readings in `df`."""
    readings = filter_usable_readings(df).select(*SERIES_KEYS, "timestamp", "value")
    return aggregate_medians_by_hour(
        split_groups_by_size(readings, SERIES_KEYS, sized_by=df)
    )


def with_daily_seasonality(hourly: DataFrame) -> DataFrame:
    """Add `usual`, the series' seasonal baseline for that hour of day, and the `deviation` from it.

    Seasonality is measured relative to each day's median, so slow weather trends and level shifts do not distort it.
    """
    value = F.col("value")
    hour_of_day = F.pmod("hour", F.lit(HOURS_PER_DAY))
    return (
        hourly.repartition(*SERIES_KEYS)
        .withColumn("curve", value - series_median(value, "day"))
        .withColumn(
            "curve", F.coalesce(series_median("curve", hour_of_day), F.lit(0.0))
        )
        .withColumn("usual", series_median(value - F.col("curve")) + F.col("curve"))
        .withColumn("deviation", value - F.col("usual"))
        .drop("curve")
    )


def with_residual(hourly: DataFrame) -> DataFrame:
    """Add `residual`, the part of the deviation not shared by other sensors of the same reading type in that hour."""
    with_fleet_stats = (
        split_groups_by_size(
            with_daily_seasonality(hourly), ["reading_type", "hour"], sized_by=hourly
        )
        .with_aggregates({"fleet_size": F.count("*")})
        .with_median("weather", F.col("deviation"))
        .rows()
    )
    weather_effect = F.when(
        F.col("fleet_size") >= _MIN_FLEET_SIZE, F.col("weather")
    ).otherwise(0.0)
    return (
        with_fleet_stats.withColumn("residual", F.col("deviation") - weather_effect)
        .withColumn("residual", F.col("residual") - series_median("residual"))
        .drop("fleet_size", "weather")
    )
