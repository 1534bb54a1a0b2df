"""Helpers that size shuffles by row count, so that per-task memory does not grow with the table."""

import math
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from furrow.functions.columns import named, make_unique_name
from furrow.session import session_settings, get_task_slots

TASK_ROWS_SETTING = "spark.furrow.taskRows"
DEFAULT_TASK_ROWS = 500_000

_BUCKETS_PER_PARTITION = 32


def get_rows_per_task(spark: SparkSession) -> int:
    """Return the target number of rows per task after a shuffle."""
    return int(spark.conf.get(TASK_ROWS_SETTING, str(DEFAULT_TASK_ROWS)))


def compute_partition_count(spark: SparkSession, row_count: int) -> int:
    """Return the smallest multiple of the task slot count that keeps the average task within `get_rows_per_task`."""
    task_slots = get_task_slots(spark)
    return task_slots * max(
        1, math.ceil(row_count / get_rows_per_task(spark) / task_slots)
    )


@contextmanager
def sized_shuffles(spark: SparkSession, row_count: int) -> Iterator[None]:
    """Size shuffle partitions for `row_count` rows in the joins and aggregations that run inside the block."""
    partitions_key = "spark.sql.shuffle.partitions"
    advisory_size_key = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    settings = {
        partitions_key: str(
            max(
                int(spark.conf.get(partitions_key)),
                compute_partition_count(spark, row_count),
            )
        ),
        # Readings compress so well that AQE would otherwise coalesce these partitions again.
        advisory_size_key: spark.conf.get(advisory_size_key, None) or "16m",
    }
    with session_settings(
        spark, settings if row_count > get_rows_per_task(spark) else {}
    ):
        yield


def repartition_by_keys(df: DataFrame, row_count: int, *keys: str) -> DataFrame:
    """Hash-partition up to `row_count` rows by `keys`. If they fit in one task, AQE picks the partition count."""
    if row_count <= get_rows_per_task(df.sparkSession):
        return df.repartition(*keys)
    return df.repartition(compute_partition_count(df.sparkSession, row_count), *keys)


def deduplicate_rows(
    df: DataFrame, row_count: int, clustered_by: Sequence[str] = ()
) -> DataFrame:
    """Deduplicate up to `row_count` mostly unique rows, range-partitioning by `clustered_by` if given.

    A plain `distinct()` first aggregates each input split in memory, which would hold nearly all of its rows.
    """
    if row_count <= get_rows_per_task(df.sparkSession):
        return df.distinct()
    partition_count = compute_partition_count(df.sparkSession, row_count)
    bucket_col = make_unique_name("_lot", df.columns)
    bucketed_df = df.withColumn(
        bucket_col,
        F.pmod(
            F.xxhash64(*map(named, df.columns)),
            F.lit(_BUCKETS_PER_PARTITION * partition_count),
        ),
    )
    partitioned_df = (
        bucketed_df.repartitionByRange(partition_count, *clustered_by, bucket_col)
        if clustered_by
        else bucketed_df.repartition(partition_count, bucket_col)
    )
    return partitioned_df.distinct().drop(bucket_col)
