"""Streaming aggregations that incrementally update a stored table.

Rows are pre-aggregated map-side, so even a high-volume sensor sends only one partial aggregate per task to the state
store. Each micro-batch writes only the groups that it changed.
"""

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from furrow.functions.times import epoch_hour, from_epoch
from furrow.operators.health import get_arrival_times
from furrow.operators.quality import fault_counts
from furrow.operators.selection import filter_usable_readings
from furrow.scaling.joins import join_lookup
from furrow.schema import BATCH, SERIES_KEYS
from furrow.sinks.deltas import DeltaTable
from furrow.sinks.keyed import KeyedTable
from furrow.sinks.stages import replace_partitions
from furrow.storage import literal_path, read_dataset
from furrow.streaming.job import StreamJob, TableJob


@dataclass(frozen=True)
class DailyAverages(TableJob):
    """Maintain the count, mean, min and max per series and reported date. A late row updates its own date."""

    @property
    def table(self) -> KeyedTable:
        schema = (
            "date date, sensor_id string, reading_type string, reading_count long, daily_avg_value double, "
            "min_value double, max_value double"
        )
        return KeyedTable(
            f"{self.folder}/days", schema, keys=("date", *SERIES_KEYS), shard_by="date"
        )

    def writers(self, readings: DataFrame) -> dict[str, DataStreamWriter]:
        daily_stats = (
            filter_usable_readings(readings)
            .groupBy("date", *SERIES_KEYS)
            .agg(
                F.count("*").alias("reading_count"),
                F.avg("value").alias("daily_avg_value"),
                F.min("value").alias("min_value"),
                F.max("value").alias("max_value"),
            )
        )
        return {"days": self.upsert_writer(daily_stats)}


@dataclass(frozen=True)
class SlidingAverages(TableJob):
    """Maintain the mean per series over sliding windows of `days` days, starting at each UTC midnight."""

    days: int = 7

    @property
    def table(self) -> KeyedTable:
        schema = (
            "sensor_id string, reading_type string, window_start timestamp_ntz, window_end timestamp_ntz, "
            "reading_count long, avg_value double"
        )
        return KeyedTable(
            f"{self.folder}/windows",
            schema,
            (*SERIES_KEYS, "window_start"),
            shard_by="date(window_start)",
        )

    def writers(self, readings: DataFrame) -> dict[str, DataStreamWriter]:
        window_stats = (
            filter_usable_readings(readings)
            .groupBy(*SERIES_KEYS, F.window("timestamp", f"{self.days} days", "1 day"))
            .agg(F.count("*").alias("reading_count"), F.avg("value").alias("avg_value"))
            .withColumns(
                {
                    "window_start": F.col("window.start"),
                    "window_end": F.col("window.end"),
                }
            )
        )
        return {"windows": self.upsert_writer(window_stats)}


@dataclass(frozen=True)
class OnTimeHourlyMeans(StreamJob):
    """Compute fleet-wide hourly means of readings that arrive within `allowed_delay`. Late rows are stored separately.

    Lateness is based on the batch's arrival time in the Parquet table at `arrivals`, not on a watermark, so the result
    does not depend on the order in which files are read. Each micro-batch reloads that table, and a batch that is not
    listed yet is treated as on time.
    """

    arrivals: str
    allowed_delay: timedelta = timedelta(hours=48)

    @property
    def table(self) -> DeltaTable:
        """The table of each micro-batch's partial counts and sums per reading type and hour."""
        schema = "reading_type string, hour_start timestamp_ntz, on_time_count long, late_count long, value_sum double"
        return DeltaTable(f"{self.folder}/hours", schema, self._add_up)

    @staticmethod
    def _add_up(partial_totals: DataFrame) -> DataFrame:
        sums = (
            F.sum(name).alias(name)
            for name in ("on_time_count", "late_count", "value_sum")
        )
        return partial_totals.groupBy("reading_type", "hour_start").agg(*sums)

    def writers(self, readings: DataFrame) -> dict[str, DataStreamWriter]:
        return {
            "hours": filter_usable_readings(readings).writeStream.foreachBatch(
                self._judge
            )
        }

    def _judge(self, readings: DataFrame, epoch_id: int) -> None:
        arrival_times = get_arrival_times(
            readings.sparkSession.read.parquet(literal_path(self.arrivals))
        )
        joined = join_lookup(readings, arrival_times, [BATCH])
        is_late = F.coalesce(
            F.col("arrived_at") - F.col("timestamp") > F.lit(self.allowed_delay),
            F.lit(False),
        )
        replace_partitions(
            joined.filter(is_late).withColumn("epoch", F.lit(epoch_id)),
            f"{self.folder}/late",
            "epoch",
        )
        row_metrics = joined.select(
            "reading_type",
            from_epoch("HOUR", epoch_hour(F.col("timestamp"))).alias("hour_start"),
            (~is_late).cast("long").alias("on_time_count"),
            is_late.cast("long").alias("late_count"),
            F.when(~is_late, F.col("value")).alias("value_sum"),
        )
        self.table.append(self._add_up(row_metrics), epoch_id)

    def read(self, spark: SparkSession) -> DataFrame:
        hourly_totals = self.table.read(spark)
        return hourly_totals.withColumn(
            "avg_value", F.try_divide("value_sum", "on_time_count")
        ).drop("value_sum")

    def late_readings(self, spark: SparkSession) -> DataFrame:
        """Return the late readings stored for reprocessing."""
        schema = (
            "batch_id string, sensor_id string, timestamp timestamp_ntz, reading_type string, value double, "
            "battery_level double, arrived_at timestamp_ntz"
        )
        return read_dataset(spark, f"{self.folder}/late", schema)


@dataclass(frozen=True)
class QualityCounters(TableJob):
    """Maintain running counts of each data quality issue per reading type, without rescanning historical data."""

    @property
    def table(self) -> KeyedTable:
        schema = (
            "reading_type string, row_count long, incomplete_count long, invalid_time_count long, "
            "missing_battery_count long, out_of_range_count long"
        )
        return KeyedTable(
            f"{self.folder}/counters",
            schema,
            ("reading_type",),
            shard_by="pmod(hash(reading_type), 4)",
        )

    def writers(self, readings: DataFrame) -> dict[str, DataStreamWriter]:
        return {"counters": self.upsert_writer(fault_counts(readings))}
