"""Fleet health checks: detect silent, faulty and high-volume sensors, and measure delivery delays."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from furrow.functions.calibration import is_out_of_range
from furrow.functions.columns import is_finite, percent
from furrow.functions.times import epoch_hour, epoch_second, from_epoch, parse_time
from furrow.operators.enrichment import with_utc_timestamp
from furrow.operators.selection import filter_reported_readings, replace_nan_with_null
from furrow.profiles import DEFAULT_PROFILE, Profile
from furrow.scaling.joins import join_lookup
from furrow.scaling.scratch import truncate_lineage
from furrow.schema import BATCH, READING_COLUMNS, SERIES_KEYS


def find_silent_sensors(
    df: DataFrame, max_inactivity: timedelta = timedelta(hours=24)
) -> DataFrame:
    """Return sensors whose last reading is more than `max_inactivity` older than the latest reading in the fleet.

    Gap checks miss these sensors because they stop at each series' last reading.
    """
    time_ranges = truncate_lineage(
        filter_reported_readings(df)
        .groupBy("sensor_id")
        .agg(
            epoch_second(F.min("timestamp")).alias("first"),
            epoch_second(F.max("timestamp")).alias("last"),
        )
    )
    latest_time = time_ranges.agg(F.max("last")).scalar()
    return time_ranges.select(
        "sensor_id",
        from_epoch("SECOND", "first").alias("first_record"),
        from_epoch("SECOND", "last").alias("last_record"),
        (F.col("last") - F.col("first")).alias("coverage_seconds"),
        (latest_time - F.col("last")).alias("silent_seconds"),
    ).filter(F.col("silent_seconds") > max_inactivity.total_seconds())


def find_high_volume_sensors(df: DataFrame, min_percent: float = 1.0) -> DataFrame:
    """Return sensors that send at least `min_percent` of all rows. Counts are exact and use map-side aggregation."""
    counts = truncate_lineage(
        df.filter(F.col("sensor_id").isNotNull()).groupBy("sensor_id").count()
    )
    return counts.select(
        "sensor_id",
        F.col("count").alias("estimated_rows"),
        counts.agg(F.sum("count")).scalar().alias("total_rows"),
    ).filter(percent(F.col("estimated_rows"), F.col("total_rows")) >= min_percent)


def rank_by_outlier_share(
    cleaned: DataFrame, top_n: int = 10, min_readings: int = 24
) -> DataFrame:
    """Return the `top_n` sensors by outlier rate for each reading type. Each task shuffles only its local `top_n`."""
    rank_window = Window.partitionBy("reading_type").orderBy(
        F.desc("pct_anomalous"), F.desc("outlier_count"), "sensor_id"
    )
    return (
        cleaned.groupBy(*SERIES_KEYS)
        .agg(
            F.count("*").alias("reading_count"),
            F.count_if("is_outlier").alias("outlier_count"),
        )
        .filter((F.col("reading_count") >= min_readings) & (F.col("outlier_count") > 0))
        .withColumn(
            "pct_anomalous", percent(F.col("outlier_count"), F.col("reading_count"))
        )
        .withColumn("position", F.row_number().over(rank_window))
        .filter(F.col("position") <= top_n)
        .select(
            "reading_type",
            "position",
            "sensor_id",
            "reading_count",
            "outlier_count",
            "pct_anomalous",
        )
    )


def build_sensor_scorecard(
    df: DataFrame, profile: Profile = DEFAULT_PROFILE
) -> DataFrame:
    """Summarize duplicates, unusable rows, range violations, missing hours and the latest battery level per sensor."""
    distinct_df = (
        replace_nan_with_null(df)
        .filter(F.col("sensor_id").isNotNull())
        .groupBy(*READING_COLUMNS)
        .count()
    )
    has_measurement = F.col("reading_type").isNotNull() & is_finite("value")
    distinct_df = with_utc_timestamp(distinct_df).withColumn(
        "timestamp", F.when(has_measurement, F.col("timestamp"))
    )

    is_usable = F.col("timestamp").isNotNull()
    # Negate the battery level so that the max struct holds the lowest level at the latest timestamp.
    battery_struct = F.struct("timestamp", (-F.col("battery_level")).alias("negated"))
    hourly_stats = distinct_df.groupBy(
        "sensor_id", epoch_hour(F.col("timestamp")).alias("hour")
    ).agg(
        F.sum("count").alias("raw_rows"),
        F.count("*").alias("distinct_rows"),
        F.count_if(is_usable).alias("usable_rows"),
        F.count_if(is_usable & is_out_of_range(profile)).alias("out_of_range_rows"),
        F.max("timestamp").alias("last_seen"),
        F.max(
            F.when(is_usable & F.col("battery_level").isNotNull(), battery_struct)
        ).alias("battery"),
    )
    return hourly_stats.groupBy("sensor_id").agg(
        *(
            F.sum(name).alias(name)
            for name in (
                "raw_rows",
                "distinct_rows",
                "usable_rows",
                "out_of_range_rows",
            )
        ),
        F.coalesce(F.max("hour") - F.min("hour") + 1 - F.count("hour"), F.lit(0)).alias(
            "missing_hours"
        ),
        F.max("last_seen").alias("last_seen"),
        (-F.max("battery")["negated"]).alias("last_battery"),
    )


def get_arrival_times(arrivals: DataFrame) -> DataFrame:
    """Return `batch_id` and the parsed `arrived_at` timestamp from a directory listing."""
    return arrivals.select(
        BATCH, parse_time(arrivals, "arrived_at").instant.alias("arrived_at")
    )


def compute_delivery_delays(df: DataFrame, arrivals: DataFrame) -> DataFrame:
    """Count each batch's readings by delivery delay in UTC days. The delay is null for batches missing from `arrivals`."""
    delay = F.datediff(
        F.col("arrived_at").cast("date"), F.col("timestamp").cast("date")
    )
    batch_total = F.sum("reading_count").over(Window.partitionBy(BATCH))
    return (
        join_lookup(filter_reported_readings(df), get_arrival_times(arrivals), [BATCH])
        .groupBy(BATCH, delay.alias("delay_days"))
        .agg(
            F.count("*").alias("reading_count"),
            F.count_distinct("sensor_id").alias("sensor_count"),
        )
        .withColumn("pct_of_batch", percent(F.col("reading_count"), batch_total))
    )


def find_clock_faults(
    df: DataFrame,
    arrivals: DataFrame,
    max_delay: timedelta = timedelta(days=30),
    max_lead: timedelta = timedelta(hours=1),
) -> DataFrame:
    """Summarize readings whose timestamps are implausible given their file's arrival time, per sensor and batch.

    A clock is `behind` if a reading is more than `max_delay` old on arrival (e.g. after a reset), and `ahead` if its
    timestamp is more than `max_lead` after arrival. One such reading extends a series' time range and fills the gap
    reports with false gaps.
    """
    age = F.col("arrived_at") - F.col("timestamp")
    direction = F.when(age > F.lit(max_delay), "behind").when(
        age < F.lit(-max_lead), "ahead"
    )
    return (
        join_lookup(
            filter_reported_readings(df), get_arrival_times(arrivals), [BATCH], "inner"
        )
        .withColumn("direction", direction)
        .filter("direction IS NOT NULL")
        .groupBy("sensor_id", BATCH, "direction")
        .agg(
            F.count("*").alias("reading_count"),
            F.min("timestamp").alias("first_time"),
            F.max("timestamp").alias("last_time"),
        )
    )
