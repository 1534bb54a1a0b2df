"""Restore archived deliveries to folders so they can be replayed through the folder and streaming jobs."""

from collections.abc import Iterator
from functools import partial

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from furrow.functions.folder_names import to_folder_value
from furrow.schema import BATCH
from furrow.sinks.stages import append_batches
from furrow.sources.listing import PARTITION_PREFIX
from furrow.storage import resolve_arrow_path, make_folder


def restore_batches(
    df: DataFrame, folder: str, listing_df: DataFrame | None = None
) -> str:
    """Append each batch in `df` to `folder`. Batches found only in `listing_df` are written as empty Parquet files."""
    append_batches(df, folder)
    if listing_df is not None:
        empty_file = pa.BufferOutputStream()
        pq.write_table(to_arrow_schema(df.drop(BATCH).schema).empty_table(), empty_file)
        partition_value = F.replace(
            F.url_encode(to_folder_value(F.col(BATCH))), F.lit("+"), F.lit("%20")
        )
        empty_files_df = listing_df.join(
            df.select(BATCH).distinct(), BATCH, "left_anti"
        ).select(
            F.concat(
                F.lit(PARTITION_PREFIX), partition_value, F.lit("/empty.parquet")
            ).alias("file_name"),
            F.lit(empty_file.getvalue().to_pybytes()).alias("content"),
        )
        restore_files(empty_files_df, folder)
    return folder


def split_batches_in_two(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split `df` in two by batch ID hash, so each split contains whole batches from across the history."""
    in_first_split = F.xxhash64(BATCH) < 0
    return df.where(in_first_split), df.where(~in_first_split)


def restore_files(files_df: DataFrame, folder: str) -> str:
    """Write each row's `content` to `file_name` in `folder` from the executors. Task retries are idempotent."""
    write = partial(_write_files, folder=make_folder(files_df.sparkSession, folder))
    files_df.select("file_name", "content").mapInArrow(
        write, "file_name string"
    ).count()
    return folder


def _write_files(
    chunks: Iterator[pa.RecordBatch], folder: str
) -> Iterator[pa.RecordBatch]:
    filesystem, root = resolve_arrow_path(folder)
    for chunk in chunks:
        for row in chunk.to_pylist():
            name = row["file_name"]
            if ".." in name.split("/"):
                raise ValueError(f"File name leads out of its folder: {name!r}")
            if "/" in name:
                filesystem.create_dir(f"{root}/{name.rpartition('/')[0]}")
            with filesystem.open_output_stream(
                f"{root}/{name}", compression=None
            ) as output:
                output.write(row["content"])
        yield chunk.select(["file_name"])
