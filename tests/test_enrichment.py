from datetime import date, timedelta
from itertools import accumulate

import pytest
from furrow.operators.enrichment import ROLLING_AVERAGE, Enrichment, enrich
from furrow.operators.resampling import fill_gaps, smooth_hourly
from furrow.operators.rolling import rolling_average
from tests.builders import (
    collect_column,
    frame,
    make_hourly_readings,
    make_reading,
    collect_rows,
)


def test_date_uses_source_offset_and_iso_timestamp_defaults_to_utc(spark):
    df = frame(spark, [make_reading(timestamp="2025-06-05T02:00:00+0530")])
    assert collect_rows(enrich(df), "date", "timestamp_iso") == [
        (date(2025, 6, 5), "2025-06-04T20:30:00+0000")
    ]
    local_time_config = Enrichment(iso_offset=timedelta(hours=5, minutes=30))
    assert collect_column(enrich(df, local_time_config), "timestamp_iso") == [
        "2025-06-05T02:00:00+0530"
    ]


def test_daily_average_is_computed_per_batch(spark):
    df = frame(spark, [make_reading(0, 10), make_reading(1, 30, batch_id="b2")])
    assert collect_column(enrich(df), "daily_avg_value") == [10, 30]
    assert collect_column(enrich(df.drop("batch_id")), "daily_avg_value") == [20, 20]


@pytest.mark.parametrize(("rolling_frame", "last"), [(7, 5), (timedelta(days=7), 4.5)])
def test_rolling_frame_accepts_row_count_or_duration(
    spark, either_route, rolling_frame, last
):
    enriched_df = enrich(
        frame(spark, make_hourly_readings(range(1, 9))),
        Enrichment(rolling_frame=rolling_frame),
    )
    assert collect_column(enriched_df, ROLLING_AVERAGE, "timestamp") == [
        1,
        1.5,
        2,
        2.5,
        3,
        3.5,
        4,
        last,
    ]


@pytest.mark.parametrize("values", [(1, 3), (3, 1)])
def test_timestamp_ties_are_broken_by_value(spark, values):
    enriched_df = enrich(frame(spark, [make_reading(0, value) for value in values]))
    assert collect_rows(enriched_df, "value", ROLLING_AVERAGE) == [(1, 1), (3, 2)]


def test_rolling_average_keeps_precision_after_extreme_value_leaves_window(
    spark, either_route
):
    df = frame(
        spark,
        [
            make_reading(0, 1e300),
            make_reading(100, 1),
            make_reading(168, 2),
            make_reading(168, 6),
            make_reading(400, 5),
        ],
    )
    rolling_df = rolling_average(df, timedelta(days=7))
    assert collect_column(rolling_df, "rolling_avg", "timestamp") == [
        1e300,
        5e299,
        3,
        3,
        5,
    ]


def test_readings_with_identical_timestamps_share_window_frame(spark, either_route):
    rolling_df = rolling_average(
        frame(spark, [make_reading(0, value) for value in range(101)]),
        timedelta(days=7),
    )
    assert collect_rows(rolling_df, "rolling_avg", "frame_rows") == [(50, 101)] * 101


def test_fill_gaps_interpolates_only_short_gaps(spark):
    filled_df = fill_gaps(
        frame(spark, [make_reading(0, 0), make_reading(7, 70), make_reading(15, 0)])
    )
    assert collect_column(
        filled_df.filter("is_filled"), "value", "hour_start"
    ) == pytest.approx([10, 20, 30, 40, 50, 60])


@pytest.mark.parametrize("weight", [0.25, 0.01, 1.0])
def test_smoothing_matches_ewma_recurrence_on_long_series(spark, weight):
    values = [1e250, *(float(hour * 37 % 11) for hour in range(5000))]
    expected = list(
        accumulate(values, lambda level, value: (1 - weight) * level + weight * value)
    )
    smoothed_df = smooth_hourly(frame(spark, make_hourly_readings(values)), weight)
    assert collect_column(smoothed_df, "smoothed", "hour_start") == pytest.approx(
        expected, rel=1e-9
    )
