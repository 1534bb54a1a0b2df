import json
import math
import os
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.errors import StreamingQueryException
from furrow.sinks.deltas import DeltaTable
from furrow.sinks.stages import append_batches
from furrow.streaming.aggregates import (
    DailyAverages,
    OnTimeHourlyMeans,
    QualityCounters,
    SlidingAverages,
)
from furrow.streaming.filters import DistinctReadings, RangeAlerts
from furrow.streaming.series import LatestReadings, ReportingSessions
from furrow.streaming.source import read_reading_stream
from furrow.streaming.stages import IngestStream
from tests.builders import (
    timestamp_at,
    collect_column,
    get_data_file_mtimes,
    write_batch_file,
    frame,
    make_hourly_readings,
    make_reading,
    collect_rows,
    make_parquet_with_corrupt_row_group,
)
from tests.comparison import assert_tables_equal


@pytest.fixture
def catch_up(spark, raw):
    return lambda job: job.catch_up(read_reading_stream(spark, str(raw)))


def remove_last_checkpoint_commit(job):
    """Delete the last checkpoint commit to simulate a crash after writing output, so the micro-batch is replayed."""
    for commits_dir in Path(job.folder).glob("checkpoints/*/commits"):
        last_epoch = max(int(file.name) for file in commits_dir.glob("[0-9]*"))
        (commits_dir / str(last_epoch)).unlink()
        (commits_dir / f".{last_epoch}.crc").unlink(missing_ok=True)


@pytest.mark.parametrize(
    "job_type",
    [
        IngestStream,
        DistinctReadings,
        RangeAlerts,
        DailyAverages,
        SlidingAverages,
        QualityCounters,
        ReportingSessions,
        LatestReadings,
    ],
)
def test_late_files_and_crash_recovery_do_not_change_output(
    spark, raw, tmp_path, catch_up, job_type
):
    interrupted_job = job_type(str(tmp_path / "interrupted"))
    baseline_job = job_type(str(tmp_path / "unbroken"))
    write_batch_file(
        raw,
        "3",
        [make_reading(hour, 30 + hour) for hour in range(8, 20)]
        + [make_reading(sensor_id="s2")],
    )
    catch_up(interrupted_job)
    write_batch_file(
        raw,
        "1 late",
        make_hourly_readings([5, 20, None, 22])
        + [make_reading(8, 38), make_reading(reading_type=None)],
    )
    catch_up(interrupted_job)
    remove_last_checkpoint_commit(interrupted_job)
    write_batch_file(raw, "2", [make_reading(hour) for hour in (4.5, 6, 7)])
    catch_up(interrupted_job)

    catch_up(baseline_job)
    assert not baseline_job.read(spark).isEmpty()
    assert_tables_equal(interrupted_job.read(spark), baseline_job.read(spark))


def test_batch_can_be_ingested_incrementally(spark, raw, tmp_path, catch_up):
    job = IngestStream(str(tmp_path / "job"))
    for part in (
        [make_reading(), make_reading(sensor_id="s2")],
        [make_reading()],
        [make_reading(value=None)],
    ):
        append_batches(frame(spark, part), str(raw))
        catch_up(job)
    assert collect_rows(job.read(spark)) == [("b1", "accepted", 4, 3, 2)]


def test_corrupt_file_fails_stream_unless_rejects_folder_is_set(
    spark, raw, tmp_path, catch_up
):
    job = RangeAlerts(str(tmp_path / "job"))
    write_batch_file(raw, "1", [make_reading(value=99)])
    # This file is intentionally corrupt.
    (raw / "2.parquet").write_bytes(b"junk")
    with pytest.raises(StreamingQueryException, match="2.parquet"):
        catch_up(job)
    (raw / "half.parquet").write_bytes(
        make_parquet_with_corrupt_row_group(make_hourly_readings([77] * 100))
    )
    write_batch_file(raw, "text", [make_reading()], value=pa.array(["77"]))
    write_batch_file(raw, "whole numbers [1]", [make_reading()], value=pa.array([88]))

    job.catch_up(
        read_reading_stream(spark, str(raw), rejects_folder=str(tmp_path / "rejects"))
    )
    assert collect_rows(job.read(spark), "batch_id", "value") == [
        ("1", 99),
        ("whole numbers [1]", 88),
    ]
    rejections = [
        json.loads(path.read_text()) for path in (tmp_path / "rejects").iterdir()
    ]
    assert sorted(
        rejection["batch_id"] for rejection in rejections if rejection["reason"]
    ) == ["2", "half", "text"]


def test_batch_ids_with_special_characters_are_streamed_exactly_once(
    spark, raw, tmp_path, catch_up
):
    partition_batch_ids = ["", "a}b", "50% + é/=~"]
    file_batch_ids = ["copy[1]", "plain", "{x} %41+*?"]
    append_batches(
        frame(
            spark,
            [
                make_reading(value=99, batch_id=batch_id)
                for batch_id in partition_batch_ids
            ],
        ),
        str(raw),
    )
    for batch_id in file_batch_ids:
        write_batch_file(raw, batch_id, [make_reading(value=99)])
    job = RangeAlerts(str(tmp_path / "job"))
    catch_up(job)
    assert collect_column(job.read(spark), "batch_id") == sorted(
        partition_batch_ids + file_batch_ids
    )


def test_delta_compaction_preserves_existing_files_without_double_counting(
    spark, tmp_path
):
    table = DeltaTable(
        str(tmp_path), "n long", lambda df: df.selectExpr("sum(n) AS n"), fan_in=2
    )
    for epoch in (0, 1, 1, 2, 3, 3, 4, 5, 6):
        mtimes_before = get_data_file_mtimes(tmp_path)
        table.append(
            spark.range(2**epoch, 2**epoch + 1, numPartitions=1).toDF("n"), epoch
        )
        assert mtimes_before.items() <= get_data_file_mtimes(tmp_path).items()
    assert collect_rows(table.read(spark)) == [(127,)]
    assert len(table.read(spark).inputFiles()) == 3


def test_late_row_merges_two_sessions(spark, raw, tmp_path, catch_up):
    job = ReportingSessions(str(tmp_path / "job"))
    write_batch_file(raw, "2", [make_reading(0), make_reading(3)])
    catch_up(job)
    assert job.read(spark).count() == 2
    write_batch_file(raw, "1", [make_reading(1.5), make_reading(1.5)])
    os.utime(raw / "1.parquet", (1, 1))
    mtimes_before = get_data_file_mtimes(job.table.path)
    catch_up(job)
    assert mtimes_before.items() < get_data_file_mtimes(job.table.path).items()
    assert collect_rows(job.read(spark)) == [
        ("s1", "temperature", timestamp_at(0), timestamp_at(3), 4)
    ]


def test_duplicate_with_different_representation_is_dropped(
    spark, raw, tmp_path, catch_up
):
    job = DistinctReadings(str(tmp_path / "job"))
    write_batch_file(raw, "1", [make_reading(value=0.0, battery_level=None)])
    catch_up(job)
    write_batch_file(
        raw,
        "2",
        [
            make_reading(
                value=-0.0,
                battery_level=math.nan,
                timestamp="2025-06-05T07:00:00-03:00",
            )
        ],
    )
    catch_up(job)
    assert job.read(spark).count() == 1


def test_rows_more_than_two_days_late_are_quarantined(spark, raw, tmp_path, catch_up):
    def record_arrival(batch_id):
        arrival_df = spark.createDataFrame(
            [(batch_id, timestamp_at(48.5))],
            "batch_id string, arrived_at timestamp_ntz",
        )
        arrival_df.write.mode("append").parquet(job.arrivals)

    job = OnTimeHourlyMeans(str(tmp_path / "job"), str(tmp_path / "arrivals"))
    record_arrival("earlier")
    (query,) = job.start(
        read_reading_stream(spark, str(raw)), interval="100 milliseconds"
    )
    try:
        record_arrival("listed")
        for batch_id, rows in {
            "listed": [make_reading(0.25, 100), make_reading(0.5, 10)],
            "unlisted": [make_reading(0, 20)],
        }.items():
            write_batch_file(tmp_path, batch_id, rows)
            (tmp_path / f"{batch_id}.parquet").rename(raw / f"{batch_id}.parquet")
        query.processAllAvailable()
    finally:
        query.stop()
    remove_last_checkpoint_commit(job)
    catch_up(job)
    assert collect_rows(job.read(spark)) == [("temperature", timestamp_at(0), 2, 1, 15)]
    assert collect_column(job.late_readings(spark), "value") == [100]
