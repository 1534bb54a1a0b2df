from pathlib import Path

import pytest

from furrow.operators.selection import filter_usable_readings
from furrow.plans import corrections
from furrow.sinks import keyed
from furrow.sources.tables import read_readings
from tests.builders import (
    timestamp_at,
    collect_column,
    get_data_file_mtimes,
    frame,
    make_reading,
    collect_rows,
)
from tests.comparison import assert_tables_equal


@pytest.fixture
def table(tmp_path):
    return keyed.KeyedTable(
        str(tmp_path / "table"),
        "name string, amount int",
        ("name",),
        shard_by="left(name, 1)",
    )


def create_amounts_df(spark, amounts_by_name):
    return spark.createDataFrame(
        list(amounts_by_name.items()), "name string, amount int"
    )


def test_merge_rewrites_only_affected_partitions(spark, table):
    table.merge(create_amounts_df(spark, {"a1": 1, "a2": 1, "b1": 1, "c1": 1, None: 1}))
    mtimes_before = get_data_file_mtimes(f"{table.path}/shard=c")
    table.merge(
        create_amounts_df(spark, {"a1": 2, "d1": 2, None: 2}),
        deletes=create_amounts_df(spark, {"b1": 0}),
    )
    assert collect_rows(table.read(spark)) == [
        (None, 2),
        ("a1", 2),
        ("a2", 1),
        ("c1", 1),
        ("d1", 2),
    ]
    assert get_data_file_mtimes(f"{table.path}/shard=c") == mtimes_before
    assert not get_data_file_mtimes(f"{table.path}.staging")


def test_next_merge_recovers_interrupted_partition_overwrite(spark, table, monkeypatch):
    table.merge(create_amounts_df(spark, {"a1": 1, "a2": 1}))

    def clear_partition_and_fail(df, path, *keys):
        for file in Path(path).glob("shard=a/*.parquet"):
            file.unlink()
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(keyed, "replace_partitions", clear_partition_and_fail)
        table.merge(create_amounts_df(spark, {"a1": 2}))
    table.merge(create_amounts_df(spark, {"a3": 3}))
    table.merge(create_amounts_df(spark, {"a4": 4}))
    assert collect_rows(table.read(spark)) == [
        ("a1", 2),
        ("a2", 1),
        ("a3", 3),
        ("a4", 4),
    ]


def test_upsert_readings_is_idempotent(spark, tmp_path):
    readings_table = corrections.get_readings_table(str(tmp_path / "readings"))
    corrections.upsert_readings(
        readings_table,
        frame(spark, [make_reading(0, 9, batch_id="z"), make_reading(1, 9)]),
    )
    resent_df = frame(
        spark,
        [
            make_reading(value=1, timestamp="2025-06-05T15:30:00+0530"),
            make_reading(48, 1),
        ],
    )
    assert collect_column(
        corrections.upsert_readings(readings_table, resent_df), "action", "timestamp"
    ) == ["updated", "inserted"]
    corrections.upsert_readings(readings_table, resent_df)
    assert collect_rows(readings_table.read(spark), "timestamp", "value") == [
        (timestamp_at(0), 1),
        (timestamp_at(1), 9),
        (timestamp_at(48), 1),
    ]


def test_backfill_fills_each_missing_hour_of_existing_series_once(spark, tmp_path):
    path = str(tmp_path / "history")
    corrections.append_history(frame(spark, [make_reading(0, 1)]), path)
    recovered_df = frame(
        spark,
        [
            make_reading(0.5, 2),
            make_reading(1.25, 3),
            make_reading(1.5, 4),
            make_reading(1, 5, sensor_id="other"),
        ],
    )
    assert collect_rows(
        corrections.backfill(path, recovered_df), "hour_start", "value"
    ) == [(timestamp_at(1), 3)]
    assert corrections.backfill(path, recovered_df).isEmpty()
    assert collect_column(spark.read.parquet(path), "value") == [1, 3]


def test_incremental_daily_refresh_matches_full_rebuild(
    spark, awkward_archive, tmp_path
):
    history_df, resent_df = (
        read_readings(spark, awkward_archive, name)
        for name in ("raw_readings", "resent_readings")
    )
    daily_table = corrections.get_daily_table(str(tmp_path / "days"))
    daily_table.merge(
        corrections.compute_daily_means(filter_usable_readings(history_df))
    )
    affected_df = corrections.refresh_affected_days(daily_table, history_df, resent_df)
    assert not affected_df.filter("new_count = 0").isEmpty()
    rebuilt_df = corrections.compute_daily_means(
        filter_usable_readings(corrections.replace_batches(history_df, resent_df))
    )
    assert_tables_equal(daily_table.read(spark), rebuilt_df)


def test_union_of_quarantined_and_passed_rows_equals_input(spark, tmp_path):
    df = frame(
        spark,
        [
            make_reading(),
            make_reading(),
            make_reading(timestamp=""),
            make_reading(value=None, sensor_id=None),
        ],
    )
    quarantined_df = corrections.quarantine_invalid_rows(df, str(tmp_path))
    assert collect_column(quarantined_df, "reason") == [
        "invalid_timestamp",
        "missing_sensor_id",
    ]
    assert_tables_equal(
        quarantined_df.drop("reason").union(
            spark.read.parquet(str(tmp_path / "passed"))
        ),
        df,
    )
