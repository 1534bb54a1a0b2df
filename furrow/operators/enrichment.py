"""Enrichment: add UTC timestamps, daily and rolling averages and calibrated values to cleaned readings."""

import hashlib
from collections.abc import Sequence
from dataclasses import dataclass, field
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType

from furrow.functions.calibration import calibrate_value
from furrow.functions.times import format_iso_timestamp, parse_time
from furrow.operators.cleaning import get_batch_keys
from furrow.operators.extras import apply_preserving_extra_columns
from furrow.operators.rolling import (
    ROLLING_READINGS,
    with_rolling_average_by_time,
    with_rolling_average_by_rows,
)
from furrow.operators.selection import (
    with_parsed_timestamp,
    parse_and_filter_timestamps,
)
from furrow.profiles import DEFAULT_PROFILE, Profile
from furrow.scaling.groups import GroupSizeStats, Groups, split_groups_by_size
from furrow.scaling.partitions import compute_partition_count
from furrow.scaling.scratch import materialize_as_parquet
from furrow.schema import NATIVE_TIME, SERIES_KEYS

# Downstream consumers depend on this column name, although the default frame is seven readings, not seven days.
ROLLING_AVERAGE = "7d_rolling_avg"

TRANSFORMED_SCHEMA_DDL = (
    "sensor_id string, timestamp timestamp_ntz, reading_type string, value double, battery_level double, "
    f"is_outlier boolean, date date, daily_avg_value double, `{ROLLING_AVERAGE}` double, normalized_value double, "
    "timestamp_iso string"
)

_SORT_COLUMNS = ("timestamp", "value", "battery_level", "is_outlier", "date")


@dataclass(frozen=True)
class Enrichment:
    """Options for enriching readings.

    `rolling_frame` is a row count or a duration. `source_zone` is the time zone assumed for timestamps without an
    offset, and `iso_offset` is the UTC offset used to format `timestamp_iso`.
    """

    profile: Profile = field(default_factory=lambda: DEFAULT_PROFILE)
    rolling_frame: int | timedelta = ROLLING_READINGS
    source_zone: str = "UTC"
    iso_offset: timedelta = timedelta(0)

    @property
    def digest(self) -> str:
        """A short hash of the options that affect enrichment output."""
        factors = sorted(
            (name, float(entry.multiplier), float(entry.offset))
            for name, entry in self.profile.items()
        )
        settings = (factors, self.rolling_frame, self.source_zone, self.iso_offset)
        return hashlib.blake2b(repr(settings).encode(), digest_size=8).hexdigest()


DEFAULT_ENRICHMENT = Enrichment()


def with_utc_timestamp(df: DataFrame, zone: str = "UTC") -> DataFrame:
    """Convert `timestamp` to UTC, setting invalid timestamps to null. No rows are dropped."""
    parsed_time = parse_time(df, zone=zone)
    return df.withColumn(
        "timestamp", F.when(parsed_time.is_valid, parsed_time.instant)
    ).drop(NATIVE_TIME)


def with_date(df: DataFrame) -> DataFrame:
    """Set `date` to the date part of `timestamp` without time zone conversion, or to null if the timestamp is invalid."""
    parsed_time = parse_time(df)
    return df.withColumn("date", F.when(parsed_time.is_valid, parsed_time.written_date))


def enrich(
    cleaned: DataFrame,
    options: Enrichment = DEFAULT_ENRICHMENT,
    sized_by: DataFrame | None = None,
) -> DataFrame:
    """Parse `timestamp` and add `date`, `daily_avg_value`, `7d_rolling_avg`, `normalized_value` and `timestamp_iso`.

    Both averages use the uncalibrated values of one series within one batch, and share one shuffle. Rows with an
    invalid time are left out. Extra columns are kept as `carrying_extras` describes. See `split_groups` for `sized_by`.
    """
    group_stats = _collect_sensor_group_stats(cleaned if sized_by is None else sized_by)

    def transform(df: DataFrame) -> DataFrame:
        return _with_output_columns(
            _with_averages(
                group_stats.split(
                    parse_and_filter_timestamps(df, zone=options.source_zone)
                ),
                options,
            ),
            options,
        )

    return apply_preserving_extra_columns(cleaned, transform, uses=["is_outlier"])


def enrich_range_partitioned(cleaned: DataFrame, options: Enrichment) -> DataFrame:
    """Enrich readings like `enrich`, range-partitioned by batch, sensor and time. All timestamps must be valid.

    The range partitioning and the window functions share one shuffle. Sensors too large for one task are averaged
    first and then included in that shuffle.
    """
    group_stats = _collect_sensor_group_stats(cleaned)

    def transform(df: DataFrame) -> DataFrame:
        readings = with_parsed_timestamp(df, options.source_zone)
        return _with_output_columns(
            _with_averages_range_partitioned(readings, group_stats, options), options
        )

    return apply_preserving_extra_columns(cleaned, transform, uses=["is_outlier"])


def _collect_sensor_group_stats(cleaned: DataFrame) -> GroupSizeStats:
    return GroupSizeStats.take(cleaned, [*get_batch_keys(cleaned), "sensor_id"])


def _with_averages(sensor_groups: Groups, options: Enrichment) -> DataFrame:
    series = sensor_groups.subdivide("reading_type").led_by_hash("_series")
    series = series.with_aggregates({"daily_avg_value": F.avg("value")}, per=["date"])
    if isinstance(options.rolling_frame, timedelta):
        averaged_df = with_rolling_average_by_time(series, options.rolling_frame)
    else:
        averaged_df = with_rolling_average_by_rows(
            series,
            _get_sort_columns(sensor_groups.small, series.keys),
            options.rolling_frame,
        )
    return averaged_df.withColumn(ROLLING_AVERAGE, F.col("rolling_avg")).drop(
        "rolling_avg", "frame_rows", "_series"
    )


def _with_averages_range_partitioned(
    readings: DataFrame, group_stats: GroupSizeStats, options: Enrichment
) -> DataFrame:
    def partition_by_range(df: DataFrame, *keys: str) -> Groups:
        return Groups(
            keys,
            df.repartitionByRange(
                compute_partition_count(df.sparkSession, group_stats.row_count), *keys
            ),
        )

    small_df, large_df = group_stats.divide(readings)
    if large_df is None:
        return _with_averages(partition_by_range(small_df, *group_stats.keys), options)

    # `_place` spreads a large sensor's rows across range partitions, and `_known` preserves their precomputed averages.
    avg_columns = ("daily_avg_value", ROLLING_AVERAGE)
    averaged_df = materialize_as_parquet(
        _with_averages(
            Groups(
                group_stats.keys, small_df.limit(0), large_df, group_stats.large_rows
            ),
            options,
        )
    )
    keyed_df = averaged_df.withColumns(
        {
            "_place": F.struct("timestamp", F.hash("value")),
            "_known": F.struct(*avg_columns),
        }
    )
    all_groups = partition_by_range(
        small_df.unionByName(keyed_df.drop(*avg_columns), allowMissingColumns=True),
        *group_stats.keys,
        "_place",
    )
    averages = {
        name: F.when(F.isnull("_known"), F.col(name)).otherwise(F.col("_known")[name])
        for name in avg_columns
    }
    return (
        _with_averages(all_groups, options)
        .withColumns(averages)
        .drop("_place", "_known")
    )


def _with_output_columns(averaged_df: DataFrame, options: Enrichment) -> DataFrame:
    iso_timestamp = format_iso_timestamp(F.col("timestamp"), options.iso_offset)
    return averaged_df.withColumns(
        {
            "normalized_value": calibrate_value(options.profile),
            "timestamp_iso": iso_timestamp,
        }
    )


def _get_sort_columns(readings: DataFrame, keys: Sequence[str]) -> list[str]:
    """Return `timestamp`, then the other atomic non-key columns, so that tie-breaking is independent of partitioning."""
    atomic_columns = [
        column.name
        for column in readings.schema
        if isinstance(column.dataType, AtomicType)
    ]
    leading_columns = [name for name in _SORT_COLUMNS if name in atomic_columns]
    return leading_columns + [
        name for name in atomic_columns if name not in (*leading_columns, *keys)
    ]


def compute_daily_averages(readings: DataFrame) -> DataFrame:
    """Compute counts and the mean value per batch, date and series. Expects cleaned readings with a `date` column."""
    return readings.groupBy(*get_batch_keys(readings), "date", *SERIES_KEYS).agg(
        F.count("*").alias("reading_count"),
        F.count_if("is_outlier").alias("outlier_count"),
        F.avg("value").alias("daily_avg_value"),
    )


def with_cross_batch_daily_average(
    readings: DataFrame, sized_by: DataFrame | None = None
) -> DataFrame:
    """Add `daily_avg_value` and `daily_count` per series and date, computed across all batches."""
    aggregates = {"daily_avg_value": F.avg("value"), "daily_count": F.count("*")}
    return (
        split_groups_by_size(readings, SERIES_KEYS, sized_by)
        .with_aggregates(aggregates, per=["date"])
        .rows()
    )
