"""Level shift detection: find sustained step changes in a series, such as when a sensor loses its calibration.

Daily seasonality and fleet-wide weather effects are removed first. For each hour, the median residual of the preceding
window is compared with that of the window starting at that hour. Spikes affect neither median, a stuck probe has no
stable offset from the daily curve, and a drifting series (e.g. soil between irrigations) needs a larger shift to qualify.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from furrow.functions.columns import clamp
from furrow.functions.times import from_epoch
from furrow.models.decomposition import (
    compute_hourly_medians,
    robust_sigma,
    series_median,
    with_residual,
)
from furrow.scaling.scratch import truncate_lineage
from furrow.schema import SERIES_KEYS


def find_level_shifts(
    df: DataFrame, min_hours: int = 18, min_score: float = 4.0
) -> DataFrame:
    """Return one row per shift between two levels that each last roughly `min_hours` reported hours or more.

    `shift_time` is the first hour at the new level. `offset_before` and `offset_after` are offsets from the series'
    baseline, so a return to normal ends near zero. `score` is the shift magnitude divided by the series' baseline
    variation. `held_hours` is the duration until the next shift, or until the end of the series if `is_current` is true.
    """
    series_window = Window.partitionBy(*SERIES_KEYS).orderBy("hour")
    residual = F.col("residual")
    shift = F.col("shift")
    trailing_residuals = F.sort_array(
        F.collect_list(residual).over(series_window.rowsBetween(1 - min_hours, 0))
    )
    candidates = (
        with_residual(truncate_lineage(compute_hourly_medians(df)))
        .withColumn("trailing", trailing_residuals)
        .select(
            *SERIES_KEYS,
            "hour",
            F.max("hour").over(Window.partitionBy(*SERIES_KEYS)).alias("last_hour"),
            F.row_number().over(series_window).alias("position"),
            (residual - F.lag(residual).over(series_window)).alias("step"),
            F.lag("trailing").over(series_window).alias("before"),
            F.lead("trailing", min_hours - 1).over(series_window).alias("after"),
        )
        .filter((F.col("position") > min_hours) & F.col("after").isNotNull())
        .withColumns(
            {
                "offset_before": _quantile("before", 0.5),
                "offset_after": _quantile("after", 0.5),
            }
        )
        .withColumn("shift", F.col("offset_after") - F.col("offset_before"))
        .withColumn(
            "sharpness",
            F.when(
                _is_steady("before") & _is_steady("after"),
                _level_vote("after") - _level_vote("before"),
            ),
        )
        .drop("before", "after")
        .withColumn("score", F.abs(shift) / _baseline_variation(min_hours))
        .filter((F.col("score") >= min_score) & F.col("sharpness").isNotNull())
    )

    # The medians differ for several hours around a shift, so keep only the hour that best separates the two levels.
    rank_key = F.struct("sharpness", "position")
    peak_window = (
        Window.partitionBy(*SERIES_KEYS)
        .orderBy("position")
        .rangeBetween(-(min_hours // 2), min_hours // 2)
    )
    next_shift = F.lead("hour").over(series_window)
    return (
        candidates.withColumn("is_peak", rank_key == F.max(rank_key).over(peak_window))
        .filter("is_peak")
        .select(
            *SERIES_KEYS,
            from_epoch("HOUR", "hour").alias("shift_time"),
            "offset_before",
            "offset_after",
            "shift",
            "score",
            (F.coalesce(next_shift, F.col("last_hour") + 1) - F.col("hour")).alias(
                "held_hours"
            ),
            next_shift.isNull().alias("is_current"),
        )
    )


def _baseline_variation(min_hours: int) -> Column:
    """Return the larger of the series' noise and drift. Drift is scaled so the two are about equal for pure noise."""
    drift = series_median(F.abs("shift")) * math.sqrt(min_hours / 2)
    return robust_sigma(F.greatest(series_median(F.abs("step")), drift))


def _quantile(sorted_col: str, probability: float) -> Column:
    return F.get(sorted_col, (F.size(sorted_col) * probability).cast("int"))


def _is_steady(sorted_col: str) -> Column:
    """Check whether the interquartile range of the residuals is less than half the shift magnitude."""
    return (
        _quantile(sorted_col, 0.75) - _quantile(sorted_col, 0.25) < F.abs("shift") / 2
    )


def _level_vote(residuals_col: str) -> Column:
    """Sum one vote per residual, ranging from -1/2 at the old level to +1/2 at the new level."""
    midpoint = (F.col("offset_before") + F.col("offset_after")) / 2
    return F.aggregate(
        residuals_col,
        F.lit(0.0),
        lambda acc, residual: acc + clamp((residual - midpoint) / F.col("shift"), 0.5),
    )
