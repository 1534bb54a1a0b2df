"""Scratch folders for queries that run a job."""

from pyspark.sql import DataFrame, SparkSession

from furrow.plans.warehouse import Warehouse
from furrow.scaling.scratch import new_scratch_path
from furrow.sources.replay import restore_batches, restore_files
from furrow.sources.tables import read_readings, read_table


def create_warehouse(spark: SparkSession) -> Warehouse:
    """Create an empty warehouse at a new scratch path."""
    return Warehouse(new_scratch_path(spark, "warehouse"))


def prepare_raw_folder(
    spark: SparkSession, archive: str, listing: DataFrame | None = None
) -> str:
    """Restore the daily files from `raw_readings` to a scratch folder and return its path."""
    return restore_batches(
        read_readings(spark, archive), new_scratch_path(spark, "raw"), listing
    )


def prepare_landing_folder(spark: SparkSession, archive: str) -> str:
    """Restore the gateway uploads from `landing_files` to a scratch folder and return its path."""
    return restore_files(
        read_table(spark, archive, "landing_files"), new_scratch_path(spark, "landing")
    )
