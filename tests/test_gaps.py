import pytest
from pyspark.sql import functions as F
from furrow.operators.outages import find_outage_groups, find_series_outages
from furrow.operators.runs import battery_cycles, stuck_runs
from tests.builders import (
    timestamp_at,
    collect_column,
    frame,
    make_hourly_readings,
    make_reading,
    collect_rows,
)


def test_outage_is_flagged_silent_only_when_sensor_has_no_readings_of_any_type(spark):
    rows = [
        make_reading(0),
        make_reading(3),
        make_reading(6),
        make_reading(4.5, reading_type="humidity"),
    ]
    outages = collect_rows(
        find_series_outages(frame(spark, rows)),
        "outage_start",
        "outage_end",
        "sensor_silent",
    )
    assert outages == [
        (timestamp_at(1), timestamp_at(3), True),
        (timestamp_at(4), timestamp_at(6), False),
    ]


def test_fleet_wide_outages_are_grouped_without_enumerating_sensor_pairs(spark):
    """A pairwise join of 40,000 sensors would produce 800 million rows. Half share two outages; the rest share only one."""
    hour = F.explode(
        F.when(F.col("id") < 20_000, F.lit([0, 5, 10])).otherwise(F.lit([0, 5]))
    )
    df = spark.range(40_000).select(
        F.format_string("%05d", "id").alias("sensor_id"), hour.alias("hour")
    )
    df = df.selectExpr(
        "sensor_id",
        "timestamp_seconds(hour * 3600) AS timestamp",
        "'t' reading_type",
        "1d value",
    )
    groups_df = (
        find_outage_groups(df)
        .groupBy("group_size")
        .agg(F.count("*"), F.min("group_id"))
    )
    assert collect_rows(groups_df) == [(1, 20_000, "20000"), (20_000, 20_000, "00000")]


def create_readings_with_outages(spark, outages_by_sensor):
    """Create readings every two hours for each sensor, omitting hour 4 * n for each of its outage IDs n."""
    return frame(
        spark,
        [
            make_reading(hour, sensor_id=f"{sensor:04d}")
            for sensor, outage_ids in enumerate(outages_by_sensor)
            for hour in range(0, 162, 2)
            if hour % 4 == 0 or hour // 4 not in outage_ids
        ],
    )


def test_highly_correlated_sensors_are_grouped_without_enumerating_outage_pairs(
    spark, monkeypatch
):
    monkeypatch.delattr("furrow.operators.outages._all_links")
    df = create_readings_with_outages(
        spark, [set(range(40)) - {sensor % 50} for sensor in range(1_000)]
    )
    assert set(collect_rows(find_outage_groups(df), "group_id", "group_size")) == {
        ("0000", 1_000)
    }


def test_linking_requires_two_outages_shared_with_the_same_sensor(spark):
    outages_by_sensor = [
        {1, 2, 3},
        {1, 3},
        {1, 3},
        {2, 9},
        {10, 11, 12},
        {10, 11, 13},
        {12, 13},
    ]
    group_ids = collect_column(
        find_outage_groups(create_readings_with_outages(spark, outages_by_sensor)),
        "group_id",
        "sensor_id",
    )
    assert group_ids == ["0000", "0000", "0000", "0003", "0004", "0004", "0006"]


def test_stuck_run_requires_minimum_point_count_and_duration(spark, either_route):
    short_run_rows = [make_reading(step / 2, sensor_id="s2") for step in range(9)]
    runs_df = stuck_runs(
        frame(spark, make_hourly_readings([1] * 6 + [2] * 7 + [1] * 6) + short_run_rows)
    )
    assert collect_rows(runs_df, "run_start", "run_end", "value", "point_count") == [
        (timestamp_at(6), timestamp_at(12), 2, 7)
    ]


def test_new_battery_cycle_starts_when_level_rises_by_more_than_twenty(
    spark, either_route
):
    rows = [
        make_reading(12 * step, battery_level=level)
        for step, level in enumerate([70, 30, 50, 70.5])
    ]
    assert collect_rows(
        battery_cycles(frame(spark, rows)), "cycle_number", "drain_per_day"
    ) == [(1, 20), (2, None)]
