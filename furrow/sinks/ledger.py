"""An audit log of the outcome of each batch in each run."""

from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from furrow.sinks.stages import create_snappy_writer
from furrow.storage import read_dataset


@dataclass(frozen=True)
class Ledger:
    """An append-only table with one row per run and batch. `columns` is the DDL for the extra columns after `status`."""

    path: str
    columns: str

    @property
    def schema(self) -> StructType:
        """The full ledger schema."""
        return StructType.fromDDL(
            f"run int, run_date date, batch_id string, status string, {self.columns}"
        )

    def read(self, spark: SparkSession) -> DataFrame:
        """Return all ledger entries."""
        return read_dataset(spark, self.path, self.schema)

    def append(self, entries_df: DataFrame) -> None:
        """Append entries that already include `run` and `run_date`. Missing columns are filled with nulls."""
        create_snappy_writer(entries_df.to(self.schema).hint("rebalance")).mode(
            "append"
        ).save(self.path)

    def record_run(self, outcomes_df: DataFrame, run: int | None = None) -> None:
        """Record a run under today's UTC date. Unless a scheduler supplies `run`, increment the latest run number."""
        if run is None:
            run = (
                self.read(outcomes_df.sparkSession).agg(F.max("run")).first()[0] or 0
            ) + 1
        self.append(
            outcomes_df.withColumns(
                {"run": F.lit(run), "run_date": F.lit(datetime.now(UTC).date())}
            )
        )
