"""Streaming jobs that filter readings."""

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from furrow.functions.calibration import is_out_of_range, get_profile_setting
from furrow.operators.cleaning import deduplicate
from furrow.operators.selection import filter_reported_readings, filter_usable_readings
from furrow.profiles import DEFAULT_PROFILE, Profile
from furrow.scaling.joins import join_on_keys
from furrow.scaling.scratch import cached
from furrow.schema import BATCH, MEASURE_COLUMNS, SERIES_KEYS
from furrow.sinks.stages import rebalance_by_key, replace_partitions
from furrow.storage import read_dataset
from furrow.streaming.job import StreamJob, create_append_writer

_READING_KEY = (*SERIES_KEYS, "timestamp", *MEASURE_COLUMNS)


@dataclass(frozen=True)
class DistinctReadings(StreamJob):
    """Deduplicate readings across the whole stream, regardless of lateness, source file or timestamp format.

    Spark's `dropDuplicates` would keep every reading in state indefinitely and shuffle all its duplicates to a single
    task. This job uses its output as the state: each micro-batch is deduplicated first, and then anti-joined against
    the stored partitions for the dates it contains.
    """

    def writers(self, readings: DataFrame) -> dict[str, DataStreamWriter]:
        usable_readings = filter_usable_readings(readings).select(*_READING_KEY)
        return {"distinct": usable_readings.writeStream.foreachBatch(self._append_new)}

    def _append_new(self, readings: DataFrame, epoch_id: int) -> None:
        with cached(
            deduplicate(readings).withColumn("date", F.col("timestamp").cast("date"))
        ) as incoming:
            dates = [
                row["date"] for row in incoming.select("date").distinct().collect()
            ]
            # Keep replays idempotent: a micro-batch ignores its own earlier output and overwrites it.
            existing = self._stored(readings.sparkSession).filter(
                F.col("date").isin(dates) & (F.col("epoch") < epoch_id)
            )
            new_readings = join_on_keys(
                incoming, existing.select(*_READING_KEY), _READING_KEY, "left_anti"
            )
            rebalanced = rebalance_by_key(
                new_readings.withColumn("epoch", F.lit(epoch_id)), "date"
            )
            replace_partitions(rebalanced, f"{self.folder}/readings", "date", "epoch")

    def _stored(self, spark: SparkSession) -> DataFrame:
        schema = (
            "sensor_id string, reading_type string, timestamp timestamp_ntz, value double, battery_level double, "
            "date date, epoch long"
        )
        return read_dataset(spark, f"{self.folder}/readings", schema)

    def read(self, spark: SparkSession) -> DataFrame:
        return self._stored(spark).select(*_READING_KEY)


@dataclass(frozen=True)
class RangeAlerts(StreamJob):
    """Emit an alert for each reading outside its type's expected range, including the bound that it violated."""

    profile: Profile = field(default_factory=lambda: DEFAULT_PROFILE)

    def writers(self, readings: DataFrame) -> dict[str, DataStreamWriter]:
        low = get_profile_setting(self.profile, "low")
        high = get_profile_setting(self.profile, "high")
        is_low = F.col("value") < low
        alerts = filter_reported_readings(
            readings.filter(is_out_of_range(self.profile))
        ).select(
            BATCH,
            *SERIES_KEYS,
            "timestamp",
            "value",
            F.when(is_low, "low").otherwise("high").alias("direction"),
            F.when(is_low, low).otherwise(high).alias("bound"),
        )
        return {"alerts": create_append_writer(alerts, f"{self.folder}/alerts")}

    def read(self, spark: SparkSession) -> DataFrame:
        schema = (
            "batch_id string, sensor_id string, reading_type string, timestamp timestamp_ntz, value double, "
            "direction string, bound double"
        )
        return read_dataset(spark, f"{self.folder}/alerts", schema)
