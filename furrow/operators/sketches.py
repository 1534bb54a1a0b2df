"""Approximate aggregates across all sensors using mergeable sketches. Each scans once and shuffles only sketches."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from furrow.operators.selection import filter_usable_readings


def estimate_daily_percentiles(
    df: DataFrame,
    percentiles: Sequence[int] = (1, 25, 50, 75, 99),
    accuracy: int = 5_000,
) -> DataFrame:
    """Estimate value percentiles (`p01`, `p25`, ...) per date and type, with a rank error of about 1 / `accuracy`."""
    estimates = F.percentile_approx(
        "value", [percentile / 100 for percentile in percentiles], accuracy
    )
    return (
        filter_usable_readings(df)
        .groupBy("date", "reading_type")
        .agg(F.count("*").alias("reading_count"), estimates.alias("estimates"))
        .withColumns(
            {
                f"p{percentile:02d}": F.get("estimates", i)
                for i, percentile in enumerate(percentiles)
            }
        )
        .drop("estimates")
    )


def estimate_active_sensors(df: DataFrame, precision: int = 14) -> DataFrame:
    """Estimate daily, trailing 7-day and cumulative distinct sensor counts from one theta sketch per date.

    A sketch keeps the smallest `2 ** precision` hashes, regardless of row order. Counts up to that number are
    exact, and at the default precision larger counts have a standard error below one percent.
    """
    # Hash the ids first because the sketch ignores empty strings, which are valid sensor ids.
    sketch = F.theta_sketch_agg(F.xxhash64("sensor_id"), precision)
    daily_df = (
        filter_usable_readings(df)
        .groupBy("date")
        .agg(F.count("*").alias("reading_count"), sketch.alias("sketch"))
    )

    def estimate_sensors_since(start_offset_days: int) -> Column:
        frame = Window.orderBy(F.unix_date("date")).rangeBetween(start_offset_days, 0)
        return F.theta_sketch_estimate(
            F.theta_union_agg("sketch", precision).over(frame)
        )

    return daily_df.select(
        "date",
        "reading_count",
        F.theta_sketch_estimate("sketch").alias("sensors_day"),
        estimate_sensors_since(-6).alias("sensors_week"),
        estimate_sensors_since(Window.unboundedPreceding).alias("sensors_to_date"),
    )
