"""Row-level validation and filtering of readings."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from furrow.functions.columns import all_of, is_finite, named, nan_to_null
from furrow.functions.times import ParsedTime, parse_time
from furrow.scaling.joins import join_lookup
from furrow.schema import (
    BATCH,
    CRITICAL_COLUMNS,
    NATIVE_TIME,
    SERIES_KEYS,
    TEXT_MEASURES,
)


def _get_float_columns(df: DataFrame) -> list[str]:
    return [name for name, dtype in df.dtypes if dtype in ("float", "double")]


def replace_nan_with_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null in every floating-point column."""
    return df.withColumns(
        {name: nan_to_null(named(name)) for name in _get_float_columns(df)}
    )


def is_present(df: DataFrame, column: str) -> Column:
    """Check whether a field is neither null nor NaN. A measurement delivered as a string counts as present."""
    present = F.col(column).isNotNull()
    if column in _get_float_columns(df):
        present &= ~F.isnan(column)
    if TEXT_MEASURES.get(column) in df.columns:
        present |= F.col(TEXT_MEASURES[column]).isNotNull()
    return present


def is_complete(df: DataFrame, columns: Sequence[str] = CRITICAL_COLUMNS) -> Column:
    """Check whether a row has a value in all `columns`. Empty strings and invalid timestamps count as present."""
    return all_of(is_present(df, column) for column in columns)


def drop_incomplete(
    df: DataFrame, columns: Sequence[str] = CRITICAL_COLUMNS
) -> DataFrame:
    """Drop rows with a missing value in any of `columns`."""
    return df.filter(is_complete(df, columns))


def _with_time_columns(df: DataFrame, parsed_time: ParsedTime) -> DataFrame:
    return df.withColumns(
        {"date": parsed_time.written_date, "timestamp": parsed_time.instant}
    ).drop(NATIVE_TIME)


def parse_and_filter_timestamps(
    df: DataFrame, column: str = "timestamp", zone: str = "UTC"
) -> DataFrame:
    """Parse `column` into `timestamp` and `date` (as written in the source), dropping rows where it is invalid."""
    parsed_time = parse_time(df, column, zone)
    return _with_time_columns(df.filter(parsed_time.is_valid), parsed_time)


def with_parsed_timestamp(df: DataFrame, zone: str = "UTC") -> DataFrame:
    """Parse timestamps known to be valid, avoiding the validation cost of `parse_and_filter_timestamps`."""
    return _with_time_columns(df, parse_time(df, zone=zone))


def filter_reported_readings(df: DataFrame) -> DataFrame:
    """Keep rows that show a series is reporting: those with a sensor, a type, a valid timestamp and any value."""
    return parse_and_filter_timestamps(drop_incomplete(df))


def filter_usable_readings(df: DataFrame) -> DataFrame:
    """Keep rows usable for statistics: those with a sensor, a type, a valid timestamp and a finite value."""
    return parse_and_filter_timestamps(
        drop_incomplete(df, SERIES_KEYS).filter(is_finite("value"))
    )


def drop_batches_with_invalid_times(df: DataFrame) -> DataFrame:
    """Drop every batch in which a complete row has an invalid timestamp. One such row fails the entire file."""
    failed_batches_df = (
        drop_incomplete(df).filter(~parse_time(df).is_valid).select(BATCH).distinct()
    )
    return join_lookup(df, failed_batches_df, [BATCH], "left_anti")


def with_rejection_reason(df: DataFrame) -> DataFrame:
    """Add `reason`: the first validation check that the row fails, or null if it passes them all."""
    missing_reasons = [
        F.when(~is_present(df, column), f"missing_{column}")
        for column in CRITICAL_COLUMNS
    ]
    invalid_time_reason = F.when(~parse_time(df).is_valid, "invalid_timestamp")
    return replace_nan_with_null(df).withColumn(
        "reason", F.coalesce(*missing_reasons, invalid_time_reason)
    )
