import pyarrow as pa
import pytest

from furrow.plans.ingest import (
    get_high_water_mark,
    import_mark,
    ingest,
    store_new_files,
)
from furrow.plans.schedule import catch_up, compute_daily_totals
from furrow.plans.warehouse import Warehouse
from furrow.queries import ingest as drills
from furrow.schema import TEXT_MEASURES
from tests.builders import (
    timestamp_at,
    collect_column,
    write_batch_file,
    frame,
    make_hourly_readings,
    make_reading,
    collect_rows,
)


def totals(result):
    return (
        result.files_processed,
        result.records_processed,
        result.files_skipped,
        result.mark,
    )


def test_uncommitted_batch_is_overwritten_on_retry(spark, raw, warehouse):
    write_batch_file(raw, "1", make_hourly_readings([1, 2]))
    store_new_files(spark, str(raw), warehouse)
    assert get_high_water_mark(spark, warehouse) is None
    assert totals(ingest(spark, str(raw), warehouse)) == (1, 2, 0, "1")
    assert collect_column(spark.read.parquet(warehouse.ingested), "value") == [1, 2]


def test_rejected_file_does_not_block_later_files(spark, raw, warehouse):
    # This file is intentionally corrupt.
    (raw / "1.parquet").write_bytes(b"junk")
    for batch_id in "23":
        write_batch_file(raw, batch_id, [make_reading()])
    assert totals(ingest(spark, str(raw), warehouse, through="2")) == (1, 1, 1, "2")


def test_restart_scenario_writes_next_file_after_empty_batch(
    spark, tmp_path, monkeypatch
):
    rows = [
        make_reading(value=None if batch_id == "2" else 1, batch_id=batch_id)
        for batch_id in "1234"
    ]
    frame(spark, rows).write.parquet(str(tmp_path / "raw_readings.parquet"))

    def store_files_and_fail(*args, **kwargs):
        raise InterruptedError(f"wrote {store_new_files(*args, **kwargs).mark}")

    monkeypatch.setattr(drills, "store_new_files", store_files_and_fail)
    with pytest.raises(InterruptedError, match="wrote 3"):
        drills.ingest_resume_after_stop(spark, str(tmp_path))


def test_ingest_preserves_raw_string_values(spark, raw, warehouse):
    write_batch_file(
        raw, "1", make_hourly_readings([1, 2]), value=pa.array(["warm", None])
    )
    assert totals(ingest(spark, str(raw), warehouse)) == (1, 1, 0, "1")
    assert collect_rows(
        spark.read.parquet(warehouse.ingested), "value", TEXT_MEASURES["value"]
    ) == [(None, "warm")]


def test_catch_up_matches_daily_incremental_runs(spark, raw, warehouse, tmp_path):
    files_by_day = [
        {"3": 1.0, "5": None},
        {"2": 1.0, "4": 1.0},
        {"6": 1.0},
        {"1": None},
    ]
    incremental_totals = []
    for files in files_by_day:
        for batch_id, value in files.items():
            write_batch_file(raw, batch_id, [make_reading(value=value)])
        incremental_totals.append(totals(ingest(spark, str(raw), warehouse)))

    readings_df = frame(
        spark,
        [
            make_reading(value=value, batch_id=name)
            for files in files_by_day
            for name, value in files.items()
        ],
    )
    arrival_rows = [
        (name, timestamp_at(48 * day))
        for day, files in enumerate(files_by_day)
        for name in files
    ]
    arrivals_df = spark.createDataFrame(
        arrival_rows, "batch_id string, arrived_at timestamp_ntz"
    )
    catch_up_warehouse = Warehouse(str(tmp_path / "at once"))
    for _ in range(2):
        catch_up(readings_df, arrivals_df, catch_up_warehouse)
    runs_df = compute_daily_totals(catch_up_warehouse.ingest_ledger.read(spark))
    assert [
        run[1:] for run in collect_rows(runs_df.drop("files_passed_over"))
    ] == incremental_totals
    assert collect_column(runs_df, "files_passed_over", "run_date") == [0, 1, 0, 1]
    assert collect_rows(
        spark.read.parquet(catch_up_warehouse.ingested)
    ) == collect_rows(spark.read.parquet(warehouse.ingested))
