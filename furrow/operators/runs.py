"""Runs of consecutive readings (gaps and islands): stuck sensors, battery cycles and reporting sessions."""

from collections.abc import Callable, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from furrow.functions.columns import is_finite
from furrow.functions.times import epoch_microsecond, epoch_second, floor_div
from furrow.operators.selection import (
    filter_usable_readings,
    parse_and_filter_timestamps,
)
from furrow.scaling.groups import OrderedGroups, running_sum, split_groups_by_size
from furrow.schema import SERIES_KEYS

SESSION_GAP = timedelta(minutes=90)

_MICROSECONDS_PER_DAY = timedelta(days=1) // timedelta(microseconds=1)


def _assign_run_ids(
    points_df: DataFrame,
    keys: Sequence[str],
    is_boundary: Callable[[Column, Column], Column],
    sized_by: DataFrame,
) -> OrderedGroups:
    """Keep the minimum `level` per key and timestamp, and increment `run` when `is_boundary(previous, current)`."""
    is_run_start = F.coalesce(
        is_boundary(F.col("previous"), F.col("level")), F.lit(True)
    )
    return (
        split_groups_by_size(points_df, keys, sized_by)
        .shrink(
            lambda df: df.groupBy(*keys, "timestamp").agg(F.min("level").alias("level"))
        )
        .ordered_by("timestamp")
        .with_trailing(1, lambda window: {"previous": F.lag("level").over(window)})
        .with_running({"run": running_sum(is_run_start.cast("long"))})
    )


def stuck_runs(
    rows: DataFrame, min_points: int = 7, min_span: timedelta = timedelta(hours=6)
) -> DataFrame:
    """Find runs in which a sensor reports a constant value, a fault that outlier scores and range checks miss."""
    points_df = filter_usable_readings(rows).select(
        *SERIES_KEYS, "timestamp", F.col("value").alias("level")
    )
    return (
        _assign_run_ids(
            points_df,
            SERIES_KEYS,
            lambda previous, current: current != previous,
            sized_by=rows,
        )
        .aggregated(
            "run",
            F.min("timestamp").alias("run_start"),
            F.max("timestamp").alias("run_end"),
            F.min("level").alias("value"),
            F.count("*").alias("point_count"),
        )
        .filter(
            (F.col("point_count") >= min_points)
            & (F.col("run_end") - F.col("run_start") >= F.lit(min_span))
        )
        .drop("run")
    )


def battery_cycles(rows: DataFrame, change_jump: float = 20.0) -> DataFrame:
    """Compute each battery's lifetime and daily drain. A rise of more than `change_jump` points means a new battery."""
    battery_df = parse_and_filter_timestamps(
        rows.filter(F.col("sensor_id").isNotNull() & is_finite("battery_level"))
    )
    points_df = battery_df.select(
        "sensor_id", "timestamp", F.col("battery_level").alias("level")
    )
    return (
        _assign_run_ids(
            points_df,
            ["sensor_id"],
            lambda previous, current: current - previous > change_jump,
            sized_by=rows,
        )
        .aggregated(
            "run",
            F.min("timestamp").alias("started_at"),
            F.max("timestamp").alias("ended_at"),
            F.min_by("level", "timestamp").alias("start_level"),
            F.max_by("level", "timestamp").alias("end_level"),
        )
        .withColumn("run", F.col("run").cast("int"))
        .withColumnRenamed("run", "cycle_number")
        .withColumn(
            "drain_per_day",
            F.try_divide(
                F.col("start_level") - F.col("end_level"), _cycle_duration_days()
            ),
        )
    )


def estimate_battery_life(cycles_df: DataFrame, empty_level: float = 10.0) -> DataFrame:
    """Estimate the days until each sensor's current battery reaches `empty_level`, from `battery_cycles` output.

    The drain rate is pooled over all of the sensor's cycles, so a recently replaced battery gets a stable estimate.
    `days_left` is null for a sensor that shows no drain.
    """
    drain_rate = F.try_divide(
        F.sum(F.col("start_level") - F.col("end_level")), F.sum(_cycle_duration_days())
    )
    remaining_charge = F.greatest(F.col("last_level") - empty_level, F.lit(0.0))
    return (
        cycles_df.groupBy("sensor_id")
        .agg(
            F.max("ended_at").alias("last_seen"),
            F.max_by("end_level", "cycle_number").alias("last_level"),
            drain_rate.alias("drain_per_day"),
        )
        .withColumn(
            "days_left",
            F.when(
                F.col("drain_per_day") > 0, remaining_charge / F.col("drain_per_day")
            ),
        )
    )


def _cycle_duration_days() -> Column:
    return (
        epoch_microsecond(F.col("ended_at")) - epoch_microsecond(F.col("started_at"))
    ) / _MICROSECONDS_PER_DAY


def build_partial_sessions(
    rows: DataFrame, max_gap: timedelta = SESSION_GAP
) -> DataFrame:
    """Pre-aggregate readings per series and time bucket of length `max_gap`. A bucket never spans two sessions."""
    bucket = floor_div(
        epoch_second(F.col("timestamp")), max_gap // timedelta(seconds=1)
    )
    return (
        filter_usable_readings(rows)
        .groupBy(*SERIES_KEYS, bucket.alias("slot"))
        .agg(
            F.min("timestamp").alias("session_start"),
            F.max("timestamp").alias("session_end"),
            F.count("*").alias("reading_count"),
        )
        .drop("slot")
    )


def join_sessions(pieces: DataFrame, max_gap: timedelta = SESSION_GAP) -> DataFrame:
    """Merge partial or existing sessions that overlap or are at most `max_gap` apart."""
    window = Window.partitionBy(*SERIES_KEYS).orderBy("session_start", "session_end")
    max_previous_end = F.max("session_end").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        pieces.withColumn(
            "is_break", F.col("session_start") - max_previous_end > F.lit(max_gap)
        )
        .withColumn("session", F.count_if("is_break").over(window))
        .groupBy(*SERIES_KEYS, "session")
        .agg(
            F.min("session_start").alias("session_start"),
            F.max("session_end").alias("session_end"),
            F.sum("reading_count").alias("reading_count"),
        )
        .drop("session")
    )
