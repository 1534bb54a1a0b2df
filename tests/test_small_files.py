"""Tests for heavily partitioned tables whose files are written and read directly by tasks."""

from datetime import UTC
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from furrow.session import session_settings
from furrow.sinks.single_files import FILE_NAME, write_single_files
from furrow.sources.layout import get_stored_columns
from tests.builders import START, get_data_file_mtimes, frame


def list_data_file_names(folder):
    return {Path(path).name for path in get_data_file_mtimes(folder)}


def test_single_file_writer_matches_native_partitions_rows_and_schema(spark, tmp_path):
    partition_values = [
        "".join(map(chr, range(1, 64))),
        "".join(map(chr, range(64, 128))),
        "",
        None,
    ]
    extra_columns = {
        "a.b": Decimal("1.50"),
        "at": START,
        "utc": START.replace(tzinfo=UTC),
        "radio": {"hops": [1, None]},
    }
    table = pa.Table.from_pylist(
        [
            {"key": key, "n": n, **(extra_columns if n < 2 else {})}
            for n, key in enumerate(partition_values * 3)
        ]
    )
    df = spark.createDataFrame(table)
    custom_path = str(tmp_path / "own")
    native_path = str(tmp_path / "native")
    df.write.partitionBy("key").parquet(native_path)
    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "2"}):
        assert write_single_files(df, custom_path, ["key"], len(table)).isEmpty()
    assert set(get_data_file_mtimes(custom_path)) == {
        str(Path(path).with_name(FILE_NAME))
        for path in get_data_file_mtimes(native_path)
    }
    actual_df, expected_df = (
        spark.read.parquet(path).orderBy("n") for path in (custom_path, native_path)
    )
    assert (actual_df.schema, actual_df.collect()) == (
        expected_df.schema,
        expected_df.collect(),
    )


def test_identical_schemas_share_column_metadata():
    first, second = (
        get_stored_columns(pa.schema({"value": pa.float64()})) for _ in range(2)
    )
    assert first[0] is second[0]
