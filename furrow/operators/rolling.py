"""Row-based and time-based rolling averages over a series."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from furrow.functions.times import epoch_microsecond, floor_div
from furrow.operators.selection import filter_usable_readings
from furrow.scaling.groups import (
    GroupSizeStats,
    Groups,
    RunningAggregate,
    running_min,
    running_sum,
    split_groups_by_size,
)
from furrow.schema import SERIES_KEYS

ROLLING_READINGS = 7


def with_rolling_average_by_rows(
    groups: Groups, order_by: Sequence[str], window_size: int = ROLLING_READINGS
) -> DataFrame:
    """Add `rolling_avg` and `frame_rows` over each row and up to `window_size - 1` preceding rows in its group."""

    def build_rolling_columns(window: WindowSpec) -> dict[str, Column]:
        frame = window.rowsBetween(1 - window_size, 0)
        return {
            "rolling_avg": F.avg("value").over(frame),
            "frame_rows": F.count("value").over(frame),
        }

    return (
        groups.ordered_by(*order_by)
        .with_trailing(window_size - 1, build_rolling_columns)
        .rows()
    )


def with_rolling_average_by_time(groups: Groups, period: timedelta) -> DataFrame:
    """Add `rolling_avg` and `frame_rows` over the readings of each row's group in `(timestamp - period, timestamp]`.

    A range frame would recompute the sum for every row, which is quadratic for a high-frequency series. Instead,
    time is split into buckets of one period, so a frame is the tail of the previous bucket plus the head of the
    current one. Each reading is duplicated one period later, and two running sums then cover every frame. Nothing
    is subtracted, so a very large value cannot cause precision loss in frames that no longer contain it.
    """
    is_original = F.col("_is_own")
    head = _build_running_totals("_head", is_original)
    tail = _build_running_totals("_tail", ~is_original)
    buckets = groups.subdivide(
        "_span", lambda rows: _add_window_boundary_rows(rows, period)
    )
    if _has_timestamp_skew(groups):
        # Also order by value so rows sharing a timestamp can be sliced. They all use the last such row's head totals.
        last_at_timestamp = running_min(
            F.struct("_micros", -F.col("_head_rows"), *head)
        )
        ordered = buckets.ordered_by("_micros", "_is_own", "value").with_running(head)
        totals_df = ordered.with_running(
            {**tail, "_last": last_at_timestamp}, backward=True
        ).rows()
        totals_df = totals_df.withColumns(
            {name: F.col("_last")[name] for name in head}
        ).drop("_last")
    else:
        totals_df = (
            buckets.ordered_by("_micros", "_is_own")
            .with_running(head)
            .with_running(tail, backward=True)
            .rows()
        )

    frame_sum = F.col("_head_sum") + F.col("_tail_sum")
    frame_rows = F.col("_head_rows") + F.col("_tail_rows")
    avg_df = totals_df.filter(is_original).withColumns(
        {"rolling_avg": frame_sum / frame_rows, "frame_rows": frame_rows}
    )
    return avg_df.drop("_micros", "_is_own", "_span", *head, *tail)


def _add_window_boundary_rows(rows: DataFrame, period: timedelta) -> DataFrame:
    period_micros = period // timedelta(microseconds=1)
    shifted_micros = F.col("_micros") + F.when(F.col("_is_own"), 0).otherwise(
        period_micros
    )
    return (
        rows.withColumn("_micros", epoch_microsecond(F.col("timestamp")))
        .withColumn("_is_own", F.explode(F.lit([True, False])))
        .withColumns(
            {
                "_micros": shifted_micros,
                "_span": floor_div(shifted_micros, period_micros),
            }
        )
    )


def _build_running_totals(
    prefix: str, condition: Column
) -> dict[str, RunningAggregate]:
    return {
        f"{prefix}_sum": running_sum(F.when(condition, F.col("value")).otherwise(0.0)),
        f"{prefix}_rows": running_sum(condition.cast("long")),
    }


def _has_timestamp_skew(groups: Groups) -> bool:
    """Check whether any series has more readings at a single timestamp than one task should process."""
    return (
        groups.large is not None
        and GroupSizeStats.take(
            groups.large, [*groups.keys, "timestamp"]
        ).has_large_groups
    )


def get_last_n_readings(
    readings_df: DataFrame, keys: Sequence[str], n: int = ROLLING_READINGS
) -> DataFrame:
    """Return each group's last `n` readings by timestamp, then value. Each task shuffles only its local last `n`."""
    # The hash speeds up the sort when many groups share their first key.
    window = Window.partitionBy(F.xxhash64(*keys), *keys).orderBy(
        F.desc("timestamp"), F.desc("value")
    )
    return (
        readings_df.withColumn("_age", F.row_number().over(window))
        .filter(F.col("_age") <= n)
        .drop("_age")
    )


def rolling_average(
    rows: DataFrame, frame: int | timedelta = ROLLING_READINGS
) -> DataFrame:
    """Compute the rolling average at each distinct reading, using its series' full history across all batches.

    `frame` is either a number of readings (ordered by timestamp, then value) or a duration.
    """
    readings_df = filter_usable_readings(rows).select(
        *SERIES_KEYS, "timestamp", "value"
    )
    groups = split_groups_by_size(readings_df, SERIES_KEYS, sized_by=rows).distinct()
    if isinstance(frame, timedelta):
        return with_rolling_average_by_time(groups, frame)
    return with_rolling_average_by_rows(groups, ["timestamp", "value"], frame)
