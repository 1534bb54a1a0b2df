import math

import pyarrow as pa
import pytest
from furrow.sources.folders import read_folder
from furrow.sources.listing import list_batches
from furrow.sources.replay import restore_files
from tests.builders import (
    collect_column,
    make_parquet_bytes,
    frame,
    make_reading,
    collect_rows,
    corrupt_first_data_page,
)


def test_lists_only_parquet_files_above_high_water_mark(spark, raw):
    for name in (
        "10.parquet",
        "9.parquet",
        "90.parquet",
        "99.PARQUET",
        "99.parquet.tmp",
        "99.txt",
    ):
        (raw / name).touch()
    assert collect_column(list_batches(spark, str(raw), above="10"), "batch_id") == [
        "9",
        "90",
    ]


def test_missing_folder_raises_file_not_found(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="nowhere"):
        list_batches(spark, str(tmp_path / "nowhere"))


def test_multipart_batch_is_skipped_if_any_part_is_corrupt(spark, raw):
    valid_bytes = make_parquet_bytes([make_reading()])
    for name, second_part in {
        "good": valid_bytes,
        "bad": corrupt_first_data_page(valid_bytes),
    }.items():
        (raw / f"{name}.parquet").mkdir()
        (raw / f"{name}.parquet" / "_SUCCESS").touch()
        (raw / f"{name}.parquet" / "part-0.parquet").write_bytes(valid_bytes)
        (raw / f"{name}.parquet" / "part-1.parquet").write_bytes(second_part)
    readings_df, skipped_df = read_folder(spark, str(raw))
    assert collect_column(readings_df, "batch_id") == ["good", "good"]
    assert collect_rows(skipped_df) == [("bad", "unreadable")]


def test_restore_files_rejects_path_traversal(spark, raw):
    # The malicious file name is synthetic test data.
    files_df = spark.createDataFrame(
        [("../escaped", b"")], "file_name string, content binary"
    )
    with pytest.raises(Exception, match="leads out of its folder"):
        restore_files(files_df, str(raw))
    assert not (raw.parent / "escaped").exists()
