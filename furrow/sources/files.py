"""Executor-side helpers for listing Parquet files, reading their footers and decoding them with Arrow."""

from collections.abc import Iterable, Iterator, Mapping
from functools import lru_cache

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileInfo, FileSelector, FileType
from pyspark.sql.pandas.types import to_arrow_type

from furrow.sources.layout import StoredColumn, get_stored_columns
from furrow.storage import resolve_arrow_path, is_visible

DECODING_ERRORS = (pa.ArrowException, OSError, ValueError)

_ROWS_PER_RECORD_BATCH = 20_000


def list_part_files(path: str) -> dict[str, FileInfo]:
    """Return a folder's visible files keyed by path, or the entry for `path` itself if it is a file or has none."""
    filesystem, location = resolve_arrow_path(path)
    entry = filesystem.get_file_info(location)
    children = [] if entry.is_file else filesystem.get_file_info(FileSelector(location))
    return {
        f"{path}/{child.base_name}": child
        for child in children
        if is_visible(child.base_name)
    } or {path: entry}


def read_footer(path: str) -> dict:
    """Return a file's `columns` and `row_count`, or an empty dict if its schema is unreadable.

    The bytes are fetched before parsing so that a storage outage fails the task instead of marking the file corrupt.
    """
    filesystem, location = resolve_arrow_path(path)
    if filesystem.get_file_info(location).type == FileType.Directory:
        return {}
    with filesystem.open_input_file(location) as file:
        file_size = file.size()
        # A Parquet file ends with its footer, a 4-byte footer length and a 4-byte magic number.
        trailer = file.read_at(min(file_size, 8), max(file_size - 8, 0))
        footer_size = int.from_bytes(trailer[:4], "little") + 8
        if trailer[4:] != b"PAR1" or footer_size > file_size:
            return {}
        footer_bytes = file.read_at(footer_size, file_size - footer_size)
    try:
        footer = _open_parquet_file(pa.BufferReader(footer_bytes))
        return {
            "columns": get_stored_columns(footer.schema_arrow),
            "row_count": footer.metadata.num_rows,
        }
    except DECODING_ERRORS:
        return {}


def read_into_memory(path: str) -> pa.NativeFile:
    """Read an entire file into memory so that storage outages cannot be mistaken for decoding errors."""
    filesystem, location = resolve_arrow_path(path)
    with filesystem.open_input_file(location) as file:
        return pa.BufferReader(file.read())


def read_stored_columns(file: pa.NativeFile) -> list[StoredColumn] | None:
    """Return a file's stored columns, or None if its schema is unreadable."""
    try:
        return get_stored_columns(_open_parquet_file(file).schema_arrow)
    except DECODING_ERRORS:
        return None


def decode(file: pa.NativeFile) -> Iterator[tuple[int, dict[StoredColumn, pa.Array]]]:
    """Yield the row count and columns of each chunk of a file, with columns cast to the types Spark reads them as.

    Raises one of `DECODING_ERRORS` on corrupt data, or after the last chunk if the row count does not match the footer.
    """
    parquet_file = _open_parquet_file(file)
    columns = get_stored_columns(parquet_file.schema_arrow)
    decoded_count = 0
    for chunk in parquet_file.iter_batches(_ROWS_PER_RECORD_BATCH, use_threads=False):
        decoded_count += len(chunk)
        yield len(chunk), {
            column: _cast_to_column_type(values, column)
            for column, values in zip(columns, chunk.columns)
        }
    if columns and decoded_count != parquet_file.metadata.num_rows:
        raise ValueError(
            f"Only {decoded_count} of {parquet_file.metadata.num_rows} rows can be read"
        )


def read_columns(
    path: str, column_names: list[str]
) -> Iterator[tuple[int, dict[str, pa.Array]]]:
    """Yield the row count and requested columns of each chunk of a valid file, omitting any missing columns."""
    filesystem, location = resolve_arrow_path(path)
    with filesystem.open_input_file(location) as file:
        for chunk in _open_parquet_file(file).iter_batches(
            _ROWS_PER_RECORD_BATCH, columns=column_names, use_threads=False
        ):
            yield len(chunk), dict(zip(chunk.schema.names, chunk.columns))


def count_readable_rows(file: pa.NativeFile) -> int | None:
    """Return a file's row count, or None if it cannot be fully decoded."""
    try:
        return sum(row_count for row_count, _ in decode(file))
    except DECODING_ERRORS:
        return None


def align_to_schema(
    row_count: int, columns: Mapping[str, pa.Array], schema: pa.Schema
) -> pa.RecordBatch:
    """Build a record batch in the column order of `schema`, filling missing columns with nulls."""
    arrays = [
        (
            columns[field.name]
            if field.name in columns
            else pa.nulls(row_count, field.type)
        )
        for field in schema
    ]
    return pa.record_batch(arrays, schema=schema)


def coalesce_record_batches(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Concatenate small record batches, since passing a batch to Spark costs more than decoding a small file."""
    buffer, row_count = [], 0
    for batch in batches:
        buffer.append(batch)
        row_count += len(batch)
        if row_count >= _ROWS_PER_RECORD_BATCH:
            yield pa.concat_batches(buffer)
            buffer, row_count = [], 0
    if buffer:
        yield pa.concat_batches(buffer)


def _open_parquet_file(file: pa.NativeFile) -> pq.ParquetFile:
    return pq.ParquetFile(
        file, coerce_int96_timestamp_unit="us", page_checksum_verification=True
    )


@lru_cache(maxsize=4096)
def _get_arrow_type(column: StoredColumn) -> pa.DataType:
    return to_arrow_type(column.field.dataType)


def _cast_to_column_type(values: pa.Array, column: StoredColumn) -> pa.Array:
    target_type = _get_arrow_type(column)
    if values.type == target_type:
        return values
    try:
        return values.cast(target_type)
    except pa.ArrowException:
        if target_type != pa.string():
            raise
        return pa.array(
            [None if value is None else str(value) for value in values.to_pylist()],
            target_type,
        )
