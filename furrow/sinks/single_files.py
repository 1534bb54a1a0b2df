"""Write Parquet datasets with a very large number of partitions and one file per partition.

Spark's writer takes tens of milliseconds per partition folder and then commits the folders sequentially. Here, Spark
shuffles and sorts the rows, and each task writes and commits its own partitions with Arrow. A file is renamed to a
fixed final name only once it is complete, so task retries are idempotent.
"""

import re
import uuid
from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyarrow.fs import FileSelector, FileSystem
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from furrow.functions.columns import named, make_unique_name
from furrow.scaling.joins import join_lookup
from furrow.scaling.partitions import compute_partition_count
from furrow.scaling.scratch import truncate_lineage
from furrow.sources.files import coalesce_record_batches
from furrow.storage import resolve_arrow_path, is_visible, make_folder

FILE_NAME = "part-00000.snappy.parquet"

# Conventions that Spark's readers expect for partition folder names and for the metadata holding exact column types.
_ESCAPED_CHARACTER = re.compile(r"""[\x00-\x1f\x7f"#%'*/:=?\\{\[\]^]""")
_NULL_PARTITION_VALUE = "__HIVE_DEFAULT_PARTITION__"
_SCHEMA_KEY = "org.apache.spark.sql.parquet.row.metadata"

_BUFFER_BYTES = 64 * 1024


def write_single_files(
    df: DataFrame,
    path: str,
    keys: Sequence[str],
    row_count: int,
    sort_columns: Sequence[str] = (),
) -> DataFrame:
    """Overwrite each partition present in `df` with a single file. `df` must not read from `path`.

    Partitions containing files from another writer are skipped. Their rows are returned so that Spark's writer can
    overwrite them instead.
    """
    spark = df.sparkSession
    hash_column = make_unique_name("_digest", df.columns)
    partition_values = {
        key: F.coalesce(
            F.nullif(F.col(key).cast("string"), F.lit("")), F.lit(_NULL_PARTITION_VALUE)
        )
        for key in keys
    }
    df, data_schema = (
        df.withColumns(partition_values),
        df.drop(*keys).schema.toNullable(),
    )
    arrow_schema = to_arrow_schema(data_schema).with_metadata(
        {_SCHEMA_KEY: data_schema.json()}
    )
    write = partial(
        _write_partitions,
        root=make_folder(spark, path),
        keys=list(keys),
        schema=arrow_schema,
    )
    # The key hash speeds up the sort. Columns are aliased by position because `mapInArrow` mishandles dots in names.
    skipped_keys_df = truncate_lineage(
        df.repartition(compute_partition_count(spark, row_count), *keys)
        .withColumn(hash_column, F.xxhash64(*keys))
        .sortWithinPartitions(hash_column, *keys, *sort_columns)
        .select(
            *keys,
            *(
                named(name).alias(f"_{position}")
                for position, name in enumerate(data_schema.names)
            ),
        )
        .mapInArrow(write, df.select(*keys).schema.toNullable())
    )
    return (
        df.limit(0)
        if skipped_keys_df.isEmpty()
        else join_lookup(df, skipped_keys_df, keys, "left_semi")
    )


def _write_partitions(
    chunks: Iterator[pa.RecordBatch], root: str, keys: list[str], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    filesystem, location = resolve_arrow_path(root)
    keyed_slices = (
        keyed_slice
        for chunk in chunks
        for keyed_slice in _split_by_keys(chunk, keys, schema)
    )
    for partition_values, partition_slices in groupby(keyed_slices, key=itemgetter(0)):
        folder = "/".join(
            [location, *map(_format_partition_folder, keys, partition_values)]
        )
        existing_files = filesystem.get_file_info(
            FileSelector(folder, allow_not_found=True)
        )
        if any(_is_foreign_file(entry.base_name) for entry in existing_files):
            yield pa.record_batch([[value] for value in partition_values], names=keys)
        else:
            _write_file(
                filesystem, folder, map(itemgetter(1), partition_slices), schema
            )


def _split_by_keys(
    chunk: pa.RecordBatch, keys: list[str], schema: pa.Schema
) -> Iterator[tuple[tuple, pa.RecordBatch]]:
    """Yield the key values and data columns for each run of consecutive rows with equal keys."""
    data = chunk.drop_columns(keys).rename_columns(schema.names).cast(schema)
    key_columns = [chunk[key] for key in keys]
    run_ends = sorted(
        {
            end
            for column in key_columns
            for end in pc.run_end_encode(column).run_ends.to_pylist()
        }
    )
    for start, end in zip([0, *run_ends], run_ends):
        yield tuple(column[start].as_py() for column in key_columns), data.slice(
            start, end - start
        )


def _format_partition_folder(key: str, value: str) -> str:
    escaped = _ESCAPED_CHARACTER.sub(lambda match: f"%{ord(match[0]):02X}", value)
    return f"{key}={escaped}"


def _is_foreign_file(name: str) -> bool:
    """Check for another writer's data file, or a checksum left by a Hadoop copy that a rewrite would invalidate."""
    return name != FILE_NAME if is_visible(name) else name == f".{FILE_NAME}.crc"


def _write_file(
    filesystem: FileSystem,
    folder: str,
    chunks: Iterable[pa.RecordBatch],
    schema: pa.Schema,
) -> None:
    temp_path = f"{folder}/.{uuid.uuid4().hex}"
    filesystem.create_dir(folder)
    with (
        filesystem.open_output_stream(
            temp_path, compression=None, buffer_size=_BUFFER_BYTES
        ) as output,
        pq.ParquetWriter(
            output,
            schema,
            compression="snappy",
            store_schema=False,
            write_page_checksum=True,
        ) as writer,
    ):
        writer.add_key_value_metadata(schema.metadata)
        for row_group in coalesce_record_batches(chunks):
            writer.write_batch(row_group)
    filesystem.move(temp_path, f"{folder}/{FILE_NAME}")
