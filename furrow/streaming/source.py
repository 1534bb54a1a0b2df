"""Streaming file source for incoming readings."""

import hashlib
import json
from collections.abc import Iterator, Mapping
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StringType, StructField, StructType

from furrow.schema import BATCH, MEASURE_COLUMNS, READING_COLUMNS, READING_SCHEMA
from furrow.sources.files import (
    DECODING_ERRORS,
    coalesce_record_batches,
    decode,
    read_into_memory,
    align_to_schema,
)
from furrow.sources.layout import NUMERIC_FAMILIES, StoredColumn
from furrow.sources.listing import FILE_SUFFIX, extract_batch_id
from furrow.storage import resolve_arrow_path, literal_path, make_folder, qualify_path

_STREAM_SCHEMA = StructType([StructField(BATCH, StringType()), *READING_SCHEMA])


def read_reading_stream(
    spark: SparkSession,
    folder: str,
    max_files_per_trigger: int | None = None,
    rejects_folder: str | None = None,
) -> DataFrame:
    """Stream readings from a folder of `<batch_id>.parquet` files or `batch_id=<batch_id>` partitions.

    The stream tracks file paths rather than a high-water mark, so it also picks up late files. By default, a file that
    is corrupt or does not match `READING_SCHEMA` fails the stream. With `rejects_folder` set, tasks validate each file
    by decoding it first, accept measures of any numeric type, and skip invalid files entirely, writing a JSON record
    with the rejection reason to that folder.
    """
    root = qualify_path(spark, folder)
    reader = spark.readStream.options(
        pathGlobFilter=f"*{FILE_SUFFIX}",
        # By default, Spark ignores files last modified more than a week before the newest one.
        maxFileAge="36500d",
        # Without this, Spark 4.1 rereads the whole micro-batch for each path in it that looks like a glob pattern.
        recursiveFileLookup=True,
    )
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    batch_id = extract_batch_id(F.col("_metadata.file_path"), root).alias(BATCH)
    if rejects_folder is None:
        readings = reader.schema(READING_SCHEMA).parquet(literal_path(root))
        return readings.select(batch_id, *READING_COLUMNS).dropna(subset=[BATCH])

    file_reader = reader.format("binaryFile").schema(
        "path string, modificationTime timestamp, length long, content binary"
    )
    paths = file_reader.load(literal_path(root)).select(batch_id, "path").dropna()
    return paths.mapInArrow(
        partial(_read_valid_files, rejects=make_folder(spark, rejects_folder)),
        _STREAM_SCHEMA,
    )


def _read_valid_files(
    listings: Iterator[pa.RecordBatch], rejects: str
) -> Iterator[pa.RecordBatch]:
    files = (file for listing in listings for file in listing.to_pylist())
    return coalesce_record_batches(
        batch for file in files for batch in _read_file_if_valid(file, rejects)
    )


def _read_file_if_valid(file: dict, rejects: str) -> Iterator[pa.RecordBatch]:
    content = read_into_memory(file["path"])
    schema = to_arrow_schema(_STREAM_SCHEMA)
    try:
        for _, columns in decode(content):
            _cast_reading_columns(columns)
    except DECODING_ERRORS as error:
        filesystem, error_path = resolve_arrow_path(
            f"{rejects}/{hashlib.sha256(file['path'].encode()).hexdigest()}.json"
        )
        with filesystem.open_output_stream(error_path) as output_stream:
            output_stream.write(json.dumps(file | {"reason": str(error)}).encode())
        return
    for num_rows, columns in decode(content):
        yield align_to_schema(
            num_rows,
            _cast_reading_columns(columns) | {BATCH: pa.repeat(file[BATCH], num_rows)},
            schema,
        )


def _cast_reading_columns(
    columns: Mapping[StoredColumn, pa.Array],
) -> dict[str, pa.Array]:
    typed_columns = {}
    for column, values in columns.items():
        is_measure = column.name in MEASURE_COLUMNS
        if column.name in READING_COLUMNS and values.null_count < len(values):
            if column.family not in (NUMERIC_FAMILIES if is_measure else ["text"]):
                raise ValueError(f"The type of {column.name} is {column.family}")
            typed_columns[column.name] = (
                values.cast(pa.float64(), safe=False) if is_measure else values
            )
    return typed_columns
