"""Parsing, formatting and bucketing of reading timestamps.

An *instant* is a `timestamp_ntz` interpreted as UTC. Spark's `date_trunc` and `date_format` convert such values through
the session time zone, which shifts those that fall in a daylight saving gap, so these functions use epoch arithmetic
instead.
"""

from datetime import timedelta
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampNTZType, TimestampType

from furrow.schema import NATIVE_TIME

SECONDS_PER_HOUR = 3600
HOURS_PER_DAY = 24

# A date in the years 1678 to 2261, a time of day, optional fractional seconds and an optional offset of up to 18 hours.
TIME_PATTERN = (
    r"\A(?:2[01]\d\d|1[7-9]\d\d|16[89]\d|167[89]|22[0-5]\d|226[01])-\d\d-\d\d"
    r"[ T](?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d(?:\.\d{1,9})?"
    r"(?:Z|[+-](?:(?:0\d|1[0-7]):?[0-5]\d|18:?00))?\z"
)

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
_YEAR_ONE = "TIMESTAMP_NTZ '0001-01-01 00:00:00'"
_SECONDS_FROM_YEAR_ONE_TO_EPOCH = 62_135_596_800


class ParsedTime(NamedTuple):
    """A parsed timestamp column. `instant` and `written_date` are only meaningful where `is_valid` is true."""

    is_valid: Column
    instant: Column
    written_date: Column


def parse_time(
    df: DataFrame, column: str = "timestamp", zone: str = "UTC"
) -> ParsedTime:
    """Parse a string or native timestamp column. Values without an offset are interpreted as local time in `zone`.

    `written_date` is the date recorded by the device, before any conversion to UTC. Null timestamps are invalid.
    """
    timestamp = F.col(column)
    data_type = df.schema[column].dataType
    if isinstance(data_type, TimestampType):
        instant = zoned_to_instant(timestamp)
        return ParsedTime(timestamp.isNotNull(), instant, instant.cast("date"))
    if isinstance(data_type, TimestampNTZType):
        return ParsedTime(
            timestamp.isNotNull(),
            _local_to_utc(timestamp, zone),
            timestamp.cast("date"),
        )

    parsed = _parse_text(timestamp.cast("string"), zone)
    if column == "timestamp" and NATIVE_TIME in df.columns:
        native = F.col(NATIVE_TIME)
        instant = F.coalesce(
            F.when(timestamp.endswith("Z"), native),
            _local_to_utc(native, zone),
            parsed.instant,
        )
        return ParsedTime(
            native.isNotNull() | parsed.is_valid, instant, parsed.written_date
        )
    return parsed


def _parse_text(text: Column, zone: str) -> ParsedTime:
    written_date = F.substring(text, 1, 10).try_cast("date")
    suffix = F.substring(text, 20, 16)
    has_zone = suffix.endswith("Z") | suffix.contains("+") | suffix.contains("-")
    instant = F.when(
        has_zone, zoned_to_instant(text.try_cast("timestamp_ltz"))
    ).otherwise(_local_to_utc(text.try_cast("timestamp_ntz"), zone))
    return ParsedTime(
        text.rlike(TIME_PATTERN) & written_date.isNotNull(), instant, written_date
    )


def _local_to_utc(local_time: Column, zone: str) -> Column:
    return (
        local_time
        if zone == "UTC"
        else F.convert_timezone(F.lit(zone), F.lit("UTC"), local_time)
    )


def zoned_to_instant(timestamp: Column) -> Column:
    """Convert a timezone-aware timestamp to an instant."""
    return from_epoch("MICROSECOND", F.unix_micros(timestamp))


def from_epoch(unit: str, count: Column | str) -> Column:
    """Return the instant `count` units (HOUR, SECOND, MICROSECOND, ...) after the Unix epoch."""
    return F.timestamp_add(unit, count, F.expr(_EPOCH))


def floor_div(dividend: Column, divisor: int) -> Column:
    """Perform exact integer division, rounding towards negative infinity."""
    return F.call_function(
        "div", dividend - F.pmod(dividend, F.lit(divisor)), F.lit(divisor)
    )


def epoch_second(instant: Column) -> Column:
    """Return epoch seconds, rounded down. Counting from year 1 makes the cast round down before 1970 too."""
    return (instant - F.expr(_YEAR_ONE)).cast("long") - _SECONDS_FROM_YEAR_ONE_TO_EPOCH


def epoch_hour(instant: Column) -> Column:
    """Return an instant's UTC hour bucket, as whole hours since the Unix epoch."""
    hours = (instant - F.expr(_YEAR_ONE)).cast("interval hour").cast("long")
    return hours - _SECONDS_FROM_YEAR_ONE_TO_EPOCH // SECONDS_PER_HOUR


def epoch_microsecond(instant: Column) -> Column:
    """Return microseconds since the Unix epoch."""
    return ((instant - F.expr(_EPOCH)).cast("decimal(18, 6)") * 1_000_000).cast("long")


def format_iso_timestamp(
    instant: Column, utc_offset: timedelta = timedelta(0)
) -> Column:
    """Format an instant as a string like `2026-03-01T15:30:00+0530`, truncating fractional seconds."""
    offset_minutes = utc_offset // timedelta(minutes=1)
    hours, minutes = divmod(abs(offset_minutes), 60)
    suffix = f"{'-' if offset_minutes < 0 else '+'}{hours:02d}{minutes:02d}"
    local_time = instant + F.lit(utc_offset) if utc_offset else instant
    return F.concat(
        F.replace(
            F.substring(local_time.cast("string"), 1, 19), F.lit(" "), F.lit("T")
        ),
        F.lit(suffix),
    )
