"""Per-series calibration, fitted against a reference instrument or estimated from the fleet when none is available."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from furrow.functions.columns import is_finite
from furrow.functions.times import epoch_hour
from furrow.models.decomposition import series_median
from furrow.operators.resampling import compute_hourly_means
from furrow.operators.selection import (
    drop_incomplete,
    filter_usable_readings,
    parse_and_filter_timestamps,
)
from furrow.scaling.groups import (
    GroupSizeStats,
    running_max,
    running_min,
    split_groups_by_size,
)
from furrow.scaling.joins import join_lookup
from furrow.scaling.scratch import materialize_as_parquet, truncate_lineage
from furrow.schema import SERIES_KEYS


def match_checks_to_readings(
    df: DataFrame, checks: DataFrame, tolerance: timedelta = timedelta(minutes=30)
) -> DataFrame:
    """Pair each check's `reference_value` with the `value` of the nearest reading in its series within `tolerance`.

    Ties are broken by earliest timestamp, then lowest value. Checks and readings are unioned into one timeline and
    each check is compared with only the previous and next reading, avoiding a many-to-many range join on dense series.
    """
    timestamp = F.col("timestamp")
    max_gap = F.lit(tolerance)
    checks = parse_and_filter_timestamps(
        drop_incomplete(checks, SERIES_KEYS).filter(is_finite("reference_value")),
        "checked_at",
    )
    checks = checks.select(
        "check_id", *SERIES_KEYS, "timestamp", "reference_value"
    ).distinct()

    nearby_hour = F.explode(
        F.sequence(epoch_hour(timestamp - max_gap), epoch_hour(timestamp + max_gap))
    )
    candidate_hours = checks.select(*SERIES_KEYS, nearby_hour.alias("hour")).distinct()
    readings = filter_usable_readings(df).withColumn("hour", epoch_hour(timestamp))
    candidates = join_lookup(
        readings, candidate_hours, [*SERIES_KEYS, "hour"], "left_semi"
    )
    points = candidates.groupBy(*SERIES_KEYS, "timestamp").agg(
        F.min("value").alias("value")
    )

    point = F.when(F.col("value").isNotNull(), F.struct("timestamp", "value"))
    timeline = (
        split_groups_by_size(
            truncate_lineage(points.unionByName(checks, allowMissingColumns=True)),
            SERIES_KEYS,
        )
        .ordered_by("timestamp", "check_id")
        .with_running({"before": running_max(point)})
        .with_running({"after": running_min(point)}, backward=True)
        .rows()
    )
    gap_before = timestamp - F.col("before.timestamp")
    gap_after = F.col("after.timestamp") - timestamp
    nearest_gap = F.least(gap_before, gap_after)
    nearest_value = F.when(nearest_gap == gap_before, F.col("before.value")).otherwise(
        F.col("after.value")
    )
    matched = timeline.filter(
        F.col("reference_value").isNotNull() & (nearest_gap <= max_gap)
    )
    return matched.select(
        "check_id", *SERIES_KEYS, "reference_value", nearest_value.alias("value")
    )


def fit_calibration(df: DataFrame, checks: DataFrame, min_pairs: int = 3) -> DataFrame:
    """Fit a least-squares `multiplier` and `value_offset` for each series.

    Series with fewer than `min_pairs` matched checks or fewer than two distinct values are omitted.
    """
    return (
        match_checks_to_readings(df, checks)
        .groupBy(*SERIES_KEYS)
        .agg(
            F.count("*").alias("pair_count"),
            F.regr_slope("reference_value", "value").alias("multiplier"),
            F.regr_intercept("reference_value", "value").alias("value_offset"),
            (F.min("value") < F.max("value")).alias("values_differ"),
        )
        .filter((F.col("pair_count") >= min_pairs) & F.col("values_differ"))
        .drop("values_differ")
    )


def estimate_biases(df: DataFrame, num_iterations: int = 5) -> DataFrame:
    """Estimate each sensor's constant bias relative to the fleet using median polish on its hourly means.

    Each iteration sets every hour's level to the median across sensors, then every sensor's bias to the median across
    its hours. This separates sensor bias from the weather during the hours in which the sensor happened to report.
    """
    hourly = truncate_lineage(
        compute_hourly_means(df).drop("reading_count")
    ).withColumn("bias", F.lit(0.0))
    size_stats = GroupSizeStats.take(hourly, ["reading_type", "hour"])
    for _ in range(num_iterations):
        with_levels = (
            size_stats.split(hourly)
            .with_median("level", F.col("value") - F.col("bias"))
            .rows()
        )
        hourly = with_levels.withColumn(
            "bias", series_median(F.col("value") - F.col("level"))
        ).drop("level")
        if size_stats.has_large_groups:
            hourly = materialize_as_parquet(hourly)
    return hourly.groupBy(*SERIES_KEYS).agg(
        F.count("*").alias("hour_count"), F.max("bias").alias("bias")
    )
