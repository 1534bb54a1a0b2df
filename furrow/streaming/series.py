"""Streaming jobs whose state depends on the order of a series' readings.

Keyed state would route every row of a high-volume series through one task, and full table rewrites would get more
expensive as history grows. These jobs reduce each micro-batch to a few rows per series and append them to a `DeltaTable`.
"""

from dataclasses import dataclass
from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from furrow.operators.rolling import ROLLING_READINGS, get_last_n_readings
from furrow.operators.runs import SESSION_GAP, join_sessions, build_partial_sessions
from furrow.operators.selection import filter_usable_readings
from furrow.schema import SERIES_KEYS
from furrow.sinks.deltas import DeltaTable
from furrow.streaming.job import StreamJob


@dataclass(frozen=True)
class ReportingSessions(StreamJob):
    """Sessionize each series into periods of continuous reporting. A late row can extend a session or merge two."""

    max_gap: timedelta = SESSION_GAP

    @property
    def table(self) -> DeltaTable:
        """The table of each micro-batch's partial sessions, which are merged on read."""
        schema = (
            "sensor_id string, reading_type string, session_start timestamp_ntz, session_end timestamp_ntz, "
            "reading_count long"
        )
        return DeltaTable(
            f"{self.folder}/sessions",
            schema,
            partial(join_sessions, max_gap=self.max_gap),
        )

    def writers(self, readings: DataFrame) -> dict[str, DataStreamWriter]:
        return {"sessions": readings.writeStream.foreachBatch(self._extend)}

    def _extend(self, readings: DataFrame, epoch_id: int) -> None:
        self.table.append(
            join_sessions(build_partial_sessions(readings, self.max_gap), self.max_gap),
            epoch_id,
        )

    def read(self, spark: SparkSession) -> DataFrame:
        return self.table.read(spark)


@dataclass(frozen=True)
class LatestReadings(StreamJob):
    """Track each series' latest value and the mean of its last `frame` distinct readings, regardless of arrival order."""

    frame: int = ROLLING_READINGS

    @property
    def table(self) -> DeltaTable:
        """The table of each micro-batch's latest readings per series, reduced to the overall latest on read."""
        schema = "sensor_id string, reading_type string, timestamp timestamp_ntz, value double"
        return DeltaTable(f"{self.folder}/latest", schema, self._newest)

    def writers(self, readings: DataFrame) -> dict[str, DataStreamWriter]:
        usable_readings = filter_usable_readings(readings).select(
            *SERIES_KEYS, "timestamp", "value"
        )
        return {"latest": usable_readings.writeStream.foreachBatch(self._advance)}

    def _newest(self, readings: DataFrame) -> DataFrame:
        return get_last_n_readings(readings.distinct(), SERIES_KEYS, self.frame)

    def _advance(self, readings: DataFrame, epoch_id: int) -> None:
        self.table.append(self._newest(readings), epoch_id)

    def read(self, spark: SparkSession) -> DataFrame:
        return (
            self.table.read(spark)
            .groupBy(*SERIES_KEYS)
            .agg(
                F.max("timestamp").alias("last_time"),
                F.max(F.struct("timestamp", "value"))["value"].alias("last_value"),
                F.avg("value").alias("rolling_avg"),
                F.count("*").alias("frame_rows"),
            )
        )
