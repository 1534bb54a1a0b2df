"""Duplicate and conflicting readings."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from furrow.functions.columns import named
from furrow.operators.selection import (
    is_complete,
    filter_usable_readings,
    replace_nan_with_null,
)
from furrow.scaling.groups import split_groups_by_size
from furrow.scaling.joins import join_lookup
from furrow.scaling.partitions import sized_shuffles
from furrow.schema import BATCH, READING_COLUMNS, SERIES_KEYS


def count_removed_rows(df: DataFrame) -> DataFrame:
    """Count, per batch, the duplicate and incomplete rows that cleaning removes and the rows it keeps."""
    distinct_df = (
        replace_nan_with_null(df)
        .groupBy(*map(named, df.columns))
        .agg(F.count("*").alias("_copies"))
    )
    has_required_fields = is_complete(df)
    return distinct_df.groupBy(BATCH).agg(
        F.sum("_copies").alias("raw_rows"),
        F.sum(F.col("_copies") - 1).alias("repeated_rows"),
        F.count_if(~has_required_fields).alias("incomplete_rows"),
        F.count_if(has_required_fields).alias("cleaned_rows"),
    )


def collapse_repeats(df: DataFrame) -> DataFrame:
    """Deduplicate rows across all batches, adding each row's first batch id, occurrence count and batch count."""
    batch_counts_df = replace_nan_with_null(df).groupBy(*READING_COLUMNS, BATCH).count()
    return batch_counts_df.groupBy(*READING_COLUMNS).agg(
        F.min(BATCH).alias("first_batch_id"),
        F.sum("count").alias("copies"),
        F.count("*").alias("batch_count"),
    )


def find_conflicts(df: DataFrame) -> DataFrame:
    """Find timestamps at which a series reported different values. Exact deduplication does not remove these."""
    keys = [*SERIES_KEYS, "timestamp"]
    groups = split_groups_by_size(
        filter_usable_readings(df).select(*keys, BATCH, "value"),
        SERIES_KEYS,
        sized_by=df,
    )
    window = Window.partitionBy(*keys)
    has_conflict = F.min("value").over(window) < F.max("value").over(window)
    conflicts_df = (
        groups.small.withColumn("_differs", has_conflict)
        .filter("_differs")
        .drop("_differs")
    )
    if groups.large is not None:
        flags_df = groups.large.groupBy(*keys).agg(
            (F.min("value") < F.max("value")).alias("_differs")
        )
        with sized_shuffles(df.sparkSession, groups.large_rows):
            large_conflicts_df = join_lookup(
                groups.large,
                flags_df.filter("_differs").select(*keys),
                keys,
                "left_semi",
            )
        conflicts_df = conflicts_df.unionByName(large_conflicts_df)
    # Distinct counts multiply the rows shuffled, so compute them only for the few conflicting timestamps.
    return conflicts_df.groupBy(*keys).agg(
        F.count("*").alias("row_count"),
        F.count_distinct("value").alias("value_count"),
        F.count_distinct(BATCH).alias("batch_count"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
    )


def get_latest_versions(df: DataFrame) -> DataFrame:
    """Return one reading per series and timestamp, chosen by highest batch id, then value, then battery level."""
    latest = F.max(F.struct(BATCH, "value", "battery_level"))
    # This is a sort-based aggregate, which is fastest with the highest-cardinality key first.
    latest_df = (
        replace_nan_with_null(filter_usable_readings(df))
        .groupBy("timestamp", *SERIES_KEYS)
        .agg(latest.alias("winner"))
    )
    return latest_df.select(*SERIES_KEYS, "timestamp", "winner.*")
