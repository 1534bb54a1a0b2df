"""Writers for Parquet datasets, either unpartitioned or partitioned by batch or date."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from furrow.functions.folder_names import to_folder_value
from furrow.scaling.joins import broadcast_if_small, join_on_keys
from furrow.schema import BATCH
from furrow.session import SMALL_BATCH_ROWS, get_max_small_batches, session_settings
from furrow.sinks.single_files import write_single_files
from furrow.storage import base_name, exists, list_folder

# A completed output may include a marker identifying its inputs. Spark's readers ignore names with this prefix.
DONE_MARKER_PREFIX = "_made-from-"

# Spark sorts a task's rows by partition before writing, unless the task can keep one writer open per partition.
_CONCURRENT_WRITER_SETTINGS = {"spark.sql.maxConcurrentOutputFileWriters": "64"}


def create_snappy_writer(df: DataFrame) -> DataFrameWriter:
    """Create a Parquet writer that uses Snappy compression regardless of the session's default codec."""
    return df.write.format("parquet").option("compression", "snappy")


def require_replaceable(spark: SparkSession, path: str) -> None:
    """Raise if `path` contains anything other than a previous write's output, since overwriting would delete it."""
    for child in list_folder(spark, path) if exists(spark, path) else []:
        if (
            not base_name(child)
            .lstrip(".")
            .startswith(("part-", "_SUCCESS", "_temporary", DONE_MARKER_PREFIX))
        ):
            raise FileExistsError(
                f"Will not replace {path}: {base_name(child)} is not part of an earlier output"
            )


def replace_dataset(df: DataFrame, path: str) -> None:
    """Overwrite an unpartitioned dataset."""
    require_replaceable(df.sparkSession, path)
    create_snappy_writer(df).mode("overwrite").save(path)


def append_dataset(df: DataFrame, path: str) -> None:
    """Append rows to an unpartitioned dataset."""
    create_snappy_writer(df).mode("append").save(path)


def rebalance_by_key(df: DataFrame, key: str) -> DataFrame:
    """Rebalance `df` for a write partitioned by `key`, coalescing small partitions and splitting large ones."""
    return df.hint("rebalance", key)


def replace_partitions(df: DataFrame, path: str, *keys: str) -> None:
    """Overwrite only the partitions present in `df`, using dynamic partition overwrite."""
    create_snappy_writer(df).mode("overwrite").option(
        "partitionOverwriteMode", "dynamic"
    ).partitionBy(*keys).save(path)


def _with_batch_partition_value(df: DataFrame) -> DataFrame:
    return df.withColumn(BATCH, to_folder_value(F.col(BATCH)))


def write_batches(
    df: DataFrame,
    path: str,
    sort_columns: Sequence[str] = (),
    subfolders: Sequence[str] = (),
    sizes: DataFrame | None = None,
) -> None:
    """Write each batch to its own partition, overwriting any previous output for that batch.

    Each task writes one part file per batch it holds, sorted by `sort_columns`. `sizes` gives an upper bound on the row
    count (`raw_rows`) of each `batch_id`. If it shows many small batches, those are shuffled into one file each.
    """
    partition_keys = [BATCH, *subfolders]
    df = _with_batch_partition_value(df)
    if sizes is not None:
        df = _write_small_batches(
            df, path, partition_keys, sort_columns, _with_batch_partition_value(sizes)
        )
    if sort_columns:
        replace_partitions(
            df.sortWithinPartitions(*partition_keys, *sort_columns),
            path,
            *partition_keys,
        )
        return
    with session_settings(df.sparkSession, _CONCURRENT_WRITER_SETTINGS):
        replace_partitions(df, path, *partition_keys)


def _write_small_batches(
    df: DataFrame,
    path: str,
    partition_keys: Sequence[str],
    sort_columns: Sequence[str],
    sizes: DataFrame,
) -> DataFrame:
    """Write the small batches if their count exceeds the threshold, and return the remaining unwritten rows."""
    is_small = F.col("raw_rows") <= SMALL_BATCH_ROWS
    aggregates = (
        F.count_if(is_small),
        F.count_if(~is_small),
        F.sum(F.when(is_small, F.col("raw_rows"))),
    )
    small_batch_count, large_batch_count, small_row_count = sizes.agg(
        *aggregates
    ).first()
    if small_batch_count <= get_max_small_batches(df.sparkSession):
        return df
    if not large_batch_count:
        return write_single_files(
            df, path, partition_keys, small_row_count, sort_columns
        )
    large_ids_df = broadcast_if_small(sizes.filter(~is_small).select(BATCH))
    small_df, large_df = (
        join_on_keys(df, large_ids_df, [BATCH], how)
        for how in ("left_anti", "left_semi")
    )
    return large_df.unionByName(
        write_single_files(
            small_df, path, partition_keys, small_row_count, sort_columns
        )
    )


def append_batches(df: DataFrame, path: str) -> None:
    """Append rows to a dataset partitioned by batch, leaving existing files unchanged."""
    with session_settings(df.sparkSession, _CONCURRENT_WRITER_SETTINGS):
        create_snappy_writer(_with_batch_partition_value(df)).mode(
            "append"
        ).partitionBy(BATCH).save(path)


def append_by_date(df: DataFrame, path: str) -> None:
    """Append rows to a dataset partitioned by `date`."""
    create_snappy_writer(rebalance_by_key(df, "date")).mode("append").partitionBy(
        "date"
    ).save(path)
