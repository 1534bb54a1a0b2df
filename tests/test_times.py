from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from furrow.functions.times import (
    epoch_hour,
    epoch_microsecond,
    epoch_second,
    format_iso_timestamp,
)
from furrow.operators.selection import parse_and_filter_timestamps
from tests.builders import frame, make_reading, collect_rows

VALID_TIMESTAMPS = {
    "2026-03-08 02:30:00": datetime(2026, 3, 8, 2, 30),
    "2026-11-01T05:30:00Z": datetime(2026, 11, 1, 5, 30),
    "2026-11-01T06:30:00Z": datetime(2026, 11, 1, 6, 30),
    "2026-03-02T01:00:00.7+0200": datetime(2026, 3, 1, 23, 0, 0, 700000),
    "2026-03-01 23:45:00-00:30": datetime(2026, 3, 2, 0, 15),
    "2024-02-29 00:00:00.123456999": datetime(2024, 2, 29, 0, 0, 0, 123456),
    "1678-01-01T00:00:00+18:00": datetime(1677, 12, 31, 6),
    "1969-12-31 23:59:59.9": datetime(1969, 12, 31, 23, 59, 59, 900000),
    "2261-12-31T23:59:59-1800": datetime(2262, 1, 1, 17, 59, 59),
}
INVALID_TIMESTAMPS = [
    None,
    "",
    "now",
    "2026-03-01",
    "2026-03-01 10:00",
    "2026-3-1 10:00:00",
    " 2026-03-01 10:00:00",
    "2026-03-01 10:00:00\n",
    "2026-03-01t10:00:00",
    "2026-03-01 10:00:00z",
    "2026-03-01 10:00:00.",
    "2026-03-01 10:00:00.1234567890",
    "2026-03-01 24:00:00",
    "2026-03-01 23:59:60",
    "2026-02-29 10:00:00",
    "1900-02-29 10:00:00",
    "2026-13-01 10:00:00",
    "1677-12-31 23:59:59",
    "2262-01-01 00:00:00",
    "2026-03-01 10:00:00+05",
    "2026-03-01 10:00:00+18:01",
    "2026-03-01 10:00:00 UTC",
    "２０２６-03-01 10:00:00",
]


def parse_timestamps(spark, timestamps, zone="UTC"):
    return parse_and_filter_timestamps(
        frame(
            spark,
            [
                make_reading(sensor_id=timestamp, timestamp=timestamp)
                for timestamp in timestamps
            ],
        ),
        zone=zone,
    )


def test_keeps_only_valid_timestamps_with_utc_instant_and_local_date(spark):
    expected = sorted(
        (text, instant, date.fromisoformat(text[:10]))
        for text, instant in VALID_TIMESTAMPS.items()
    )
    assert (
        collect_rows(
            parse_timestamps(spark, [*VALID_TIMESTAMPS, *INVALID_TIMESTAMPS]),
            "sensor_id",
            "timestamp",
            "date",
        )
        == expected
    )


def test_source_time_zone_applies_only_to_timestamps_without_offset(spark):
    parsed_df = parse_timestamps(
        spark, ["2026-03-01 12:00:00", "2026-03-01 12:00:00Z"], zone="Asia/Kolkata"
    )
    assert collect_rows(parsed_df, "timestamp") == [
        (datetime(2026, 3, 1, 6, 30),),
        (datetime(2026, 3, 1, 12),),
    ]


@pytest.mark.parametrize(
    "literal",
    ["TIMESTAMP_NTZ '2026-03-08 02:30:00'", "TIMESTAMP_LTZ '2026-03-08 04:30:00+02'"],
)
def test_native_timestamps_are_interpreted_as_utc(spark, literal):
    parsed_df = parse_and_filter_timestamps(spark.sql(f"SELECT {literal} AS timestamp"))
    assert collect_rows(parsed_df) == [(datetime(2026, 3, 8, 2, 30), date(2026, 3, 8))]


def test_epoch_conversions_round_down_before_and_after_1970(spark):
    timestamp_col = F.col("timestamp")
    epoch_df = parse_timestamps(spark, VALID_TIMESTAMPS).select(
        timestamp_col,
        epoch_hour(timestamp_col),
        epoch_second(timestamp_col),
        epoch_microsecond(timestamp_col),
    )
    units = (timedelta(hours=1), timedelta(seconds=1), timedelta(microseconds=1))
    for instant, *actual in epoch_df.collect():
        assert actual == [(instant - datetime(1970, 1, 1)) // unit for unit in units]


def test_iso_format_truncates_fractional_seconds_and_includes_offset(spark):
    offsets = (
        timedelta(0),
        timedelta(hours=5, minutes=30),
        -timedelta(hours=3, minutes=30),
    )
    formatted_df = parse_timestamps(spark, ["2026-03-08 02:30:00.999"]).select(
        *(format_iso_timestamp(F.col("timestamp"), offset) for offset in offsets)
    )
    assert collect_rows(formatted_df) == [
        (
            "2026-03-08T02:30:00+0000",
            "2026-03-08T08:00:00+0530",
            "2026-03-07T23:00:00-0330",
        )
    ]
