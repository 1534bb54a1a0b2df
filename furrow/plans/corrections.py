"""Jobs that update stored tables when readings are resent, corrected or recovered."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from furrow.functions.times import epoch_hour, from_epoch
from furrow.operators.cleaning import deduplicate
from furrow.operators.repeats import get_latest_versions
from furrow.operators.selection import (
    drop_batches_with_invalid_times,
    drop_incomplete,
    filter_usable_readings,
    with_rejection_reason,
    with_parsed_timestamp,
    replace_nan_with_null,
)
from furrow.scaling.joins import join_lookup
from furrow.scaling.scratch import truncate_lineage
from furrow.schema import BATCH, SERIES_KEYS
from furrow.sinks.keyed import KeyedTable
from furrow.sinks.stages import append_by_date, replace_dataset
from furrow.storage import read_dataset

HISTORY_COLUMNS = (
    "batch_id string, sensor_id string, timestamp timestamp_ntz, reading_type string, value double, "
    "battery_level double, date date"
)

_DAILY_KEYS = ("date", *SERIES_KEYS)


def get_publishable_rows(df: DataFrame) -> DataFrame:
    """Return the distinct, complete rows of batches whose timestamps are all valid, parsed but not corrected."""
    return with_parsed_timestamp(
        deduplicate(drop_incomplete(drop_batches_with_invalid_times(df)), sized_by=df)
    )


def replace_batches(history_df: DataFrame, resent_df: DataFrame) -> DataFrame:
    """Return `history_df` with the batches of `resent_df` upserted. A batch with a matching id is replaced in full."""
    return join_lookup(
        history_df, resent_df.select(BATCH).distinct(), [BATCH], "left_anti"
    ).unionByName(resent_df)


def quarantine_invalid_rows(df: DataFrame, folder: str) -> DataFrame:
    """Write invalid rows with their `reason` to `<folder>/quarantined` and valid rows to `<folder>/passed`.

    Returns the quarantined rows as stored.
    """
    validated_df = with_rejection_reason(df)
    replace_dataset(validated_df.filter("reason IS NOT NULL"), f"{folder}/quarantined")
    replace_dataset(
        validated_df.filter("reason IS NULL").drop("reason"), f"{folder}/passed"
    )
    return read_dataset(df.sparkSession, f"{folder}/quarantined", validated_df.schema)


def get_readings_table(path: str) -> KeyedTable:
    """Return a table of readings keyed by series and timestamp."""
    schema = (
        "sensor_id string, reading_type string, timestamp timestamp_ntz, batch_id string, value double, "
        "battery_level double"
    )
    return KeyedTable(
        path, schema, keys=(*SERIES_KEYS, "timestamp"), shard_by="date(timestamp)"
    )


def upsert_readings(table: KeyedTable, df: DataFrame) -> DataFrame:
    """Upsert the latest version of each reading in `df`. Returns their keys and `action`: updated or inserted."""
    latest_df = truncate_lineage(get_latest_versions(df))
    existing_df = table.read_matching(latest_df).select(
        *table.keys, F.lit("updated").alias("action")
    )
    actions_df = latest_df.select(*table.keys).join(
        existing_df, list(table.keys), "left"
    )
    actions_df = truncate_lineage(actions_df.fillna({"action": "inserted"}))
    table.merge(latest_df)
    return actions_df


def append_history(df: DataFrame, path: str) -> None:
    """Append the usable readings in `df` to a dataset with schema `HISTORY_COLUMNS`, partitioned by source date."""
    append_by_date(
        replace_nan_with_null(filter_usable_readings(df)).to(
            StructType.fromDDL(HISTORY_COLUMNS)
        ),
        path,
    )


def backfill(path: str, recovered_df: DataFrame) -> DataFrame:
    """Append the earliest recovered reading for each clock hour missing from a series already in the history.

    Returns the inserted readings with their `hour_start`. Stored readings never change, so reruns are idempotent.
    """
    hour = epoch_hour(F.col("timestamp"))
    history_df = read_dataset(recovered_df.sparkSession, path, HISTORY_COLUMNS)
    existing_hours_df = truncate_lineage(
        history_df.select(*SERIES_KEYS, hour.alias("hour")).distinct()
    )
    earliest = F.min(
        F.struct(
            "timestamp",
            F.col("value").cast("double").alias("value"),
            BATCH,
            "battery_level",
        )
    )
    inserted_df = truncate_lineage(
        filter_usable_readings(recovered_df)
        .groupBy(*SERIES_KEYS, hour.alias("hour"))
        .agg(earliest.alias("reading"))
        .join(existing_hours_df, [*SERIES_KEYS, "hour"], "left_anti")
        .join(
            existing_hours_df.select(*SERIES_KEYS).distinct(),
            list(SERIES_KEYS),
            "left_semi",
        )
        .select(
            *SERIES_KEYS, from_epoch("HOUR", "hour").alias("hour_start"), "reading.*"
        )
    )
    append_history(inserted_df, path)
    return inserted_df


def get_daily_table(path: str) -> KeyedTable:
    """Return a table of reading counts and mean values keyed by source date and series."""
    schema = "date date, sensor_id string, reading_type string, reading_count long, avg_value double"
    return KeyedTable(path, schema, keys=_DAILY_KEYS, shard_by="date")


def compute_daily_means(readings_df: DataFrame) -> DataFrame:
    """Aggregate usable readings into rows for the daily table (see `get_daily_table`)."""
    return readings_df.groupBy(*_DAILY_KEYS).agg(
        F.count("*").alias("reading_count"), F.avg("value").alias("avg_value")
    )


def refresh_affected_days(
    table: KeyedTable, history_df: DataFrame, resent_df: DataFrame
) -> DataFrame:
    """Apply resent batches to the daily table of `history_df`. Returns each affected day's old and new aggregates.

    Affected days are fully recomputed, because subtracting the old batch would accumulate rounding errors.
    """
    replaced_df = join_lookup(
        history_df, resent_df.select(BATCH).distinct(), [BATCH], "left_semi"
    )
    affected_df = truncate_lineage(
        filter_usable_readings(replaced_df.unionByName(resent_df))
        .select(*_DAILY_KEYS)
        .distinct()
    )
    revised_df = join_lookup(
        filter_usable_readings(replace_batches(history_df, resent_df)),
        affected_df,
        _DAILY_KEYS,
        "left_semi",
    )

    old_df = table.read_matching(affected_df).toDF(*_DAILY_KEYS, "old_count", "old_avg")
    new_df = compute_daily_means(revised_df).toDF(*_DAILY_KEYS, "new_count", "new_avg")
    changes_df = truncate_lineage(
        old_df.join(new_df, list(_DAILY_KEYS), "full").fillna(
            0, ["old_count", "new_count"]
        )
    )
    updates_df = changes_df.withColumnsRenamed(
        {"new_count": "reading_count", "new_avg": "avg_value"}
    )
    table.merge(
        updates_df.filter("reading_count > 0"),
        deletes=updates_df.filter("reading_count = 0"),
    )
    return changes_df
