"""List the batches in a folder. Listing does not open any files, so batches can be filtered before they are read.

A batch is a file or folder named `<batch_id>.parquet`, or a partition folder named `batch_id=<batch_id>`.
"""

from collections.abc import Iterator
from urllib.parse import unquote

import pyarrow as pa
from pyarrow.fs import FileSelector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from furrow.functions.folder_names import from_folder_value, decode_folder_value
from furrow.schema import BATCH
from furrow.storage import resolve_arrow_path, exists, qualify_path

FILE_SUFFIX = ".parquet"
PARTITION_PREFIX = f"{BATCH}="

_LISTING_SCHEMA = pa.schema({BATCH: pa.string(), "path": pa.string()})
_NAMES_PER_RECORD_BATCH = 10_000


def list_batches(
    spark: SparkSession, folder: str, above: str | None = None
) -> DataFrame:
    """Return the `batch_id` and `path` of each batch directly in `folder`, optionally only IDs greater than `above`.

    The folder is listed in a task each time the DataFrame is evaluated, so the names are never collected to the driver.
    """
    if not exists(spark, folder):
        raise FileNotFoundError(f"No such folder: {folder}")
    root = qualify_path(spark, folder)

    def list_entries(_: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, location = resolve_arrow_path(root)
        entries = filesystem.get_file_info(FileSelector(location))
        for start in range(0, len(entries), _NAMES_PER_RECORD_BATCH):
            names = [
                entry.base_name
                for entry in entries[start : start + _NAMES_PER_RECORD_BATCH]
            ]
            yield pa.record_batch(
                [
                    list(map(_parse_batch_id, names)),
                    [f"{root}/{name}" for name in names],
                ],
                schema=_LISTING_SCHEMA,
            )

    batches_df = spark.range(1, numPartitions=1).mapInArrow(
        list_entries, from_arrow_schema(_LISTING_SCHEMA)
    )
    return batches_df.where(
        F.col(BATCH).isNotNull() if above is None else F.col(BATCH) > above
    )


def _parse_batch_id(name: str) -> str | None:
    if name.startswith(PARTITION_PREFIX):
        return decode_folder_value(unquote(name.removeprefix(PARTITION_PREFIX)))
    return name.removesuffix(FILE_SUFFIX) if name.endswith(FILE_SUFFIX) else None


def extract_batch_id(file_path: Column, qualified_folder: str) -> Column:
    """Extract the batch ID of a file under a folder from its URL-encoded Spark metadata path, or null if it has none."""

    def url_decode(text: Column) -> Column:
        return F.coalesce(
            F.try_url_decode(F.replace(text, F.lit("+"), F.lit("%2B"))), text
        )

    depth = qualified_folder.rstrip("/").count("/") + 2
    name = F.substring_index(F.substring_index(file_path, "/", depth), "/", -1)
    partition_value = F.substr(name, F.lit(len(PARTITION_PREFIX) + 1))
    stem = F.left(name, F.length(name) - len(FILE_SUFFIX))
    is_partition = name.startswith(PARTITION_PREFIX)
    has_no_escapes = ~file_path.contains("%") & ~file_path.contains("~")
    return (
        F.when(is_partition & has_no_escapes, partition_value)
        .when(is_partition, from_folder_value(url_decode(url_decode(partition_value))))
        .when(
            name.endswith(FILE_SUFFIX),
            F.when(has_no_escapes, stem).otherwise(url_decode(stem)),
        )
    )
