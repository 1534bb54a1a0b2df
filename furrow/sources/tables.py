"""The archive: a folder with one Parquet table per feed, such as `raw_readings.parquet`."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from furrow.schema import BATCH, READING_COLUMNS
from furrow.session import get_task_slots
from furrow.storage import get_file_size

_MIN_BYTES_PER_TASK = 512 * 1024
_ROW_GROUP_BYTES = 128 * 1024 * 1024


def get_table_path(archive_path: str, table_name: str) -> str:
    """Return the path of an archived table."""
    return f"{archive_path}/{table_name}.parquet"


def read_table(spark: SparkSession, archive_path: str, table_name: str) -> DataFrame:
    """Read a table from the archive."""
    return spark.read.parquet(get_table_path(archive_path, table_name))


def read_table_repartitioned(
    spark: SparkSession, archive_path: str, table_name: str
) -> DataFrame:
    """Read a table for expensive per-row processing, repartitioning it if it is a single file too small to split."""
    df = read_table(spark, archive_path, table_name)
    files = df.inputFiles()
    file_size = get_file_size(spark, files[0]) if len(files) == 1 else 0
    partition_count = min(get_task_slots(spark), file_size // _MIN_BYTES_PER_TASK)
    return (
        df.repartition(partition_count)
        if partition_count > 1 and file_size < _ROW_GROUP_BYTES
        else df
    )


def read_readings(
    spark: SparkSession, archive_path: str, table_name: str = "raw_readings"
) -> DataFrame:
    """Read `batch_id` and the five reading columns from a table of delivered rows."""
    return read_table(spark, archive_path, table_name).select(BATCH, *READING_COLUMNS)


def read_high_water_mark(
    spark: SparkSession, archive_path: str, feed: str
) -> str | None:
    """Return the highest batch ID that previous runs accepted from `feed`, or None if there is none."""
    marks_df = read_table(spark, archive_path, "ingest_marks")
    return marks_df.filter(F.col("feed") == feed).agg(F.max("last_batch_id")).first()[0]
