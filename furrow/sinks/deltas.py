"""A streaming sink that stores one delta per micro-batch and merges the deltas on read."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from furrow.sinks.stages import replace_dataset
from furrow.storage import base_name, exists, list_folder, make_folder, scan_parquet


@dataclass(frozen=True)
class DeltaTable:
    """A merge-on-read table that applies `combine` to its deltas. `columns` is the DDL schema of the table and deltas.

    `combine` must give the same result however its input is grouped. Each micro-batch writes its own delta without
    modifying existing files. Every `fan_in` deltas are also compacted into one, and compacted deltas are compacted in
    turn, so a reader opens only a logarithmic number of folders.
    """

    path: str
    columns: str
    combine: Callable[[DataFrame], DataFrame]
    fan_in: int = 8

    def read(self, spark: SparkSession) -> DataFrame:
        """Return the table's current rows."""
        return self._combined(spark, self._spans(spark))

    def append(self, delta_df: DataFrame, epoch_id: int) -> None:
        """Append a micro-batch's delta. Epoch IDs must increase; a replayed epoch is skipped."""
        spark, end = delta_df.sparkSession, epoch_id + 1
        self._store(delta_df, (epoch_id, end))
        span_size = 1
        while end % (span_size * self.fan_in) == 0:
            span_size *= self.fan_in
        if span_size > 1:
            spans_to_compact = [
                span for span in self._spans(spark) if span[0] >= end - span_size
            ]
            self._store(self._combined(spark, spans_to_compact), (end - span_size, end))

    def _folder(self, subfolder: str, span: tuple[int, int]) -> str:
        return f"{self.path}/{subfolder}/{span[0]}-{span[1]}"

    def _store(self, df: DataFrame, span: tuple[int, int]) -> None:
        if not exists(df.sparkSession, self._folder("commits", span)):
            replace_dataset(
                df.to(StructType.fromDDL(self.columns)), self._folder("epochs", span)
            )
            make_folder(df.sparkSession, self._folder("commits", span))

    def _spans(self, spark: SparkSession) -> list[tuple[int, int]]:
        """Return the fewest committed epoch spans that cover every delta exactly once."""
        commits_path = f"{self.path}/commits"
        commit_names = (
            map(base_name, list_folder(spark, commits_path))
            if exists(spark, commits_path)
            else []
        )
        max_end_by_start = dict(
            sorted(tuple(map(int, name.split("-"))) for name in commit_names)
        )
        spans = []
        for start, end in max_end_by_start.items():
            if not spans or start >= spans[-1][1]:
                spans.append((start, end))
        return spans

    def _combined(
        self, spark: SparkSession, spans: Sequence[tuple[int, int]]
    ) -> DataFrame:
        return self.combine(
            scan_parquet(
                spark, [self._folder("epochs", span) for span in spans], self.columns
            )
        )
