"""Builders for small synthetic test datasets and files."""

import os
from collections.abc import Iterable
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

START = datetime(2025, 6, 5, 10)

FILE_SCHEMA = pa.schema(
    {
        "sensor_id": pa.string(),
        "timestamp": pa.string(),
        "reading_type": pa.string(),
        "value": pa.float64(),
        "battery_level": pa.float64(),
    }
)
TABLE_SCHEMA = FILE_SCHEMA.insert(0, pa.field("batch_id", pa.string()))


def timestamp_at(hours: float) -> datetime:
    """Return the timestamp `hours` hours after `START`."""
    return START + timedelta(hours=hours)


def make_reading(hours: float = 0, value: float | None = 20.0, **overrides) -> dict:
    """Build a reading from valid defaults and the given field overrides."""
    defaults = {
        "batch_id": "b1",
        "sensor_id": "s1",
        "reading_type": "temperature",
        "battery_level": 90.0,
    }
    return {
        **defaults,
        "timestamp": str(timestamp_at(hours)),
        "value": value,
        **overrides,
    }


def make_hourly_readings(values: Iterable[float | None], **overrides) -> list[dict]:
    """Build one reading per hour, starting at `START`."""
    return [make_reading(hour, value, **overrides) for hour, value in enumerate(values)]


def frame(spark: SparkSession, rows: list[dict]) -> DataFrame:
    """Create a DataFrame of readings with the raw table schema."""
    return spark.createDataFrame(pa.Table.from_pylist(rows, TABLE_SCHEMA))


def make_parquet_bytes(rows: list[dict], **columns: pa.Array | None) -> bytes:
    """Serialize readings to Parquet. Each entry in `columns` replaces or adds a column, or drops it if None."""
    table = pa.Table.from_pylist(rows, FILE_SCHEMA)
    arrays = {**dict(zip(table.column_names, table.columns, strict=True)), **columns}
    output = pa.BufferOutputStream()
    pq.write_table(
        pa.table({name: array for name, array in arrays.items() if array is not None}),
        output,
    )
    return output.getvalue().to_pybytes()


def corrupt_first_data_page(content: bytes) -> bytes:
    """Return the Parquet bytes with the first data page overwritten and the footer intact."""
    return content[:4] + b"\xff" * 40 + content[44:]


def make_parquet_with_corrupt_row_group(rows: list[dict]) -> bytes:
    """Build Parquet bytes in which the first row group is readable and the second is corrupt."""
    output = pa.BufferOutputStream()
    pq.write_table(
        pa.Table.from_pylist(rows, FILE_SCHEMA), output, row_group_size=len(rows) // 2
    )
    content = output.getvalue().to_pybytes()
    page_offset = (
        pq.read_metadata(pa.BufferReader(content))
        .row_group(1)
        .column(0)
        .dictionary_page_offset
    )
    return content[:page_offset] + b"\xff" * 20 + content[page_offset + 20 :]


def corrupt_preserving_metadata(path: Path) -> None:
    """Corrupt all data in a Parquet file, preserving its footer, size and modification time."""
    content, stat = path.read_bytes(), path.stat()
    footer_offset = len(content) - 8 - int.from_bytes(content[-8:-4], "little")
    path.write_bytes(
        content[:4] + b"\xff" * (footer_offset - 4) + content[footer_offset:]
    )
    os.utime(path, ns=(stat.st_atime_ns, stat.st_mtime_ns))


def write_batch_file(
    folder: Path, batch_id: str, rows: list[dict], **columns: pa.Array | None
) -> None:
    """Write readings to `<batch_id>.parquet` in `folder`."""
    (folder / f"{batch_id}.parquet").write_bytes(make_parquet_bytes(rows, **columns))


def collect_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples, with nulls first."""
    rows = (tuple(row) for row in df.select(*columns or "*").collect())
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def collect_column(df: DataFrame, column: str, *order_by: str) -> list:
    """Collect one column's values, sorted by the `order_by` columns and then by value."""
    return [row[-1] for row in collect_rows(df, *order_by, column)]


def get_data_file_mtimes(folder: str | Path) -> dict[str, int]:
    """Map the relative path of each Parquet file under `folder` to its modification time."""
    return {
        str(path.relative_to(folder)): path.stat().st_mtime_ns
        for path in Path(folder).rglob("*.parquet")
    }
