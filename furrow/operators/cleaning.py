"""Cleaning: drop duplicate and incomplete rows, then replace outliers with the median.

Statistics are computed per batch and reading type, across all sensors. A table without a `batch_id` column is treated
as one batch, so dropping that column cleans the full history at once. Extra columns are preserved as described in
`apply_preserving_extra_columns`.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from furrow.functions.columns import is_finite
from furrow.operators.extras import apply_preserving_extra_columns
from furrow.operators.selection import (
    drop_batches_with_invalid_times,
    drop_incomplete,
    with_parsed_timestamp,
    replace_nan_with_null,
)
from furrow.scaling.groups import (
    GroupSizeStats,
    compute_exact_medians,
    approx_median_bounds,
    split_groups_by_size,
)
from furrow.scaling.joins import join_lookup
from furrow.scaling.partitions import deduplicate_rows
from furrow.scaling.scratch import materialize_as_parquet, truncate_lineage
from furrow.schema import BATCH

OUTLIER_THRESHOLD = 3.0


def get_batch_keys(rows: DataFrame) -> list[str]:
    """Return the batch key columns, or an empty list if the table has no batch column."""
    return [BATCH] if BATCH in rows.columns else []


def deduplicate(rows: DataFrame, sized_by: DataFrame | None = None) -> DataFrame:
    """Drop duplicate rows, comparing all columns and treating null and NaN as equal.

    `sized_by` is the table that `rows` was filtered from. It is counted eagerly to set the number of shuffle partitions.
    """
    return deduplicate_rows(
        replace_nan_with_null(rows), 0 if sized_by is None else sized_by.count()
    )


def _moment_aggregates() -> dict[str, Column]:
    agg_funcs = {
        "_count": F.count,
        "_mean": F.avg,
        "_stddev": F.stddev_pop,
        "_least": F.min,
        "_greatest": F.max,
    }
    return {name: agg_func("value") for name, agg_func in agg_funcs.items()}


def _correct_constant_moments(moments: DataFrame) -> DataFrame:
    """Set the exact mean and a stddev of 0 for constant groups, since merging partial aggregates adds rounding error."""
    is_constant = F.col("_least") == F.col("_greatest")
    mean = F.when(is_constant, F.col("_least")).otherwise(F.col("_mean"))
    return moments.withColumns(
        {"_mean": mean, "_stddev": F.when(is_constant, 0.0).otherwise(F.col("_stddev"))}
    )


def _zscore(value_col: str = "value") -> Column:
    stddev = F.col("_stddev")
    return F.when(
        (stddev > 0) & is_finite(stddev),
        F.abs(F.col(value_col) - F.col("_mean")) / stddev,
    ).otherwise(0.0)


def can_contain_outliers(count: Column | float, threshold: float) -> Column | bool:
    """Check whether a group is large enough for a z-score to exceed `threshold`.

    The z-scores of n values are bounded by sqrt(n - 1). Checking n avoids false positives from rounding at that bound.
    """
    return count - 1 > threshold**2


def _is_outlier(threshold: float, value_col: str = "value") -> Column:
    return can_contain_outliers(F.col("_count"), threshold) & (
        _zscore(value_col) > threshold
    )


def _get_group_keys(rows: DataFrame) -> list[str]:
    return [*get_batch_keys(rows), "reading_type"]


def count_cleaning_groups(rows: DataFrame) -> GroupSizeStats:
    """Collect size statistics for the batch and reading type groups used in cleaning."""
    return GroupSizeStats.take(rows, _get_group_keys(rows))


def _with_statistics(
    rows: DataFrame,
    needs_median: Column | None = None,
    census: GroupSizeStats | None = None,
) -> DataFrame:
    """Return distinct, complete rows with their group's `_moment_aggregates`, plus `_median` where `needs_median` holds.

    The input is scanned twice: the keys for group sizes, then the full rows. If every group fits in one task, all windows
    share one shuffle. Otherwise the rows are materialized once, and the statistics use partial aggregation over `value`.
    """
    keys = _get_group_keys(rows)
    readings = replace_nan_with_null(drop_incomplete(rows))
    census = census or count_cleaning_groups(rows)
    if not census.has_large_groups:
        groups = census.split(readings).distinct().with_aggregates(_moment_aggregates())
        return _correct_constant_moments(
            (
                groups
                if needs_median is None
                else groups.with_median("_median", F.col("value"))
            ).rows()
        )

    # Cluster by group so that each task reading the materialized data holds quantile sketches for only a few groups.
    readings = materialize_as_parquet(
        deduplicate_rows(readings, census.row_count, clustered_by=[*keys, "sensor_id"])
    )
    aggregates = _moment_aggregates() | (
        {}
        if needs_median is None
        else {"_bracket": approx_median_bounds(F.col("value"))}
    )
    stats_df = _correct_constant_moments(
        readings.groupBy(*keys).agg(
            *(column.alias(name) for name, column in aggregates.items())
        )
    )
    if needs_median is not None:
        stats_df = truncate_lineage(stats_df)
        medians = compute_exact_medians(
            readings, stats_df.filter(needs_median), keys, "_median", F.col("value")
        )
        stats_df = stats_df.drop("_bracket").join(medians.drop("count"), keys, "left")
    return join_lookup(readings, stats_df, keys)


def score_readings(rows: DataFrame) -> DataFrame:
    """Return distinct, complete rows with `zscore`, the absolute distance from the mean in population standard deviations.

    The score is 0 where the standard deviation is zero or not finite.
    """

    def add_zscore(df: DataFrame) -> DataFrame:
        return (
            _with_statistics(df)
            .withColumn("zscore", _zscore())
            .drop(*_moment_aggregates())
        )

    return apply_preserving_extra_columns(rows, add_zscore)


def flag_outliers(rows: DataFrame, threshold: float = OUTLIER_THRESHOLD) -> DataFrame:
    """Return distinct, complete rows with `is_outlier` and `corrected_value`.

    An outlier has a z-score strictly above `threshold`. It is corrected to the exact median, computed including outliers.
    """
    return apply_preserving_extra_columns(
        rows, lambda df: _with_outlier_flags(df, threshold)
    )


def _with_outlier_flags(
    rows: DataFrame, threshold: float, census: GroupSizeStats | None = None
) -> DataFrame:
    has_outliers = _is_outlier(threshold, "_least") | _is_outlier(
        threshold, "_greatest"
    )
    return (
        _with_statistics(rows, needs_median=has_outliers, census=census)
        .withColumn("is_outlier", _is_outlier(threshold))
        .withColumn(
            "corrected_value",
            F.when(F.col("is_outlier"), F.col("_median")).otherwise(F.col("value")),
        )
        .drop("_median", *_moment_aggregates())
    )


def clean(
    rows: DataFrame,
    threshold: float = OUTLIER_THRESHOLD,
    census: GroupSizeStats | None = None,
) -> DataFrame:
    """Return distinct, complete rows with outliers replaced in `value` and flagged in `is_outlier`.

    Runs a single pass with no rescoring. Timestamps are not parsed, so the same instant in two formats is not a duplicate.
    `census` is an optional precomputed `count_cleaning_groups(rows)`. With large groups, the result reads from a
    materialized copy.
    """

    def replace_outliers(df: DataFrame) -> DataFrame:
        flagged_df = _with_outlier_flags(df, threshold, census)
        return flagged_df.withColumn("value", F.col("corrected_value")).drop(
            "corrected_value"
        )

    return apply_preserving_extra_columns(rows, replace_outliers)


def clean_valid_batches(
    rows: DataFrame, threshold: float = OUTLIER_THRESHOLD
) -> DataFrame:
    """Apply `clean` to the batches whose timestamps are all valid, then parse `timestamp` and add `date`."""
    return with_parsed_timestamp(
        clean(drop_batches_with_invalid_times(rows), threshold)
    )


def clean_with_approximate_median(
    rows: DataFrame, threshold: float = OUTLIER_THRESHOLD, accuracy: int = 10_000
) -> DataFrame:
    """Clean finite values like `clean`, but use an approximate median computed in the same aggregation as the mean.

    Outlier flags are exact, and the median's relative rank error is at most about 1 / `accuracy`. Adds `original_value`.
    """
    keys = _get_group_keys(rows)
    aggregates = {
        **_moment_aggregates(),
        "_median": F.percentile_approx("value", 0.5, accuracy),
    }

    def replace_outliers(df: DataFrame) -> DataFrame:
        readings = materialize_as_parquet(
            deduplicate(drop_incomplete(df).filter(is_finite("value")), sized_by=df)
        )
        stats_df = readings.groupBy(*keys).agg(
            *(column.alias(name) for name, column in aggregates.items())
        )
        return (
            join_lookup(readings, _correct_constant_moments(stats_df), keys)
            .withColumns(
                {"original_value": F.col("value"), "is_outlier": _is_outlier(threshold)}
            )
            .drop("value")
            .withColumn(
                "value",
                F.when(F.col("is_outlier"), F.col("_median")).otherwise(
                    F.col("original_value")
                ),
            )
            .drop(*aggregates)
        )

    return apply_preserving_extra_columns(rows, replace_outliers)


def compute_cleaning_statistics(
    rows: DataFrame, threshold: float = OUTLIER_THRESHOLD
) -> DataFrame:
    """Compute the statistics that `clean` uses, per batch and reading type.

    The mean, standard deviation and median are null for groups that contain an infinite value.
    """
    all_finite = F.bool_and(is_finite("value"))
    stat_columns = {
        "mean_value": "_mean",
        "stddev_value": "_stddev",
        "median_value": "_median",
    }
    return (
        apply_preserving_extra_columns(
            rows, lambda df: _with_statistics(df, needs_median=F.lit(True))
        )
        .groupBy(*_get_group_keys(rows))
        .agg(
            F.count("*").alias("reading_count"),
            *(
                F.when(all_finite, F.max(column)).alias(name)
                for name, column in stat_columns.items()
            ),
            F.count_if(_is_outlier(threshold)).alias("outlier_count"),
        )
    )


def compute_mean_drift(rows: DataFrame) -> DataFrame:
    """Compute the change in mean between consecutive batches, in units of the earlier batch's standard deviation.

    Outlier scores are computed within each file, so they cannot detect a shift that affects the whole file.
    """
    readings = deduplicate(
        drop_incomplete(rows).filter(is_finite("value")), sized_by=rows
    )
    groups = readings.groupBy(BATCH, "reading_type")
    moments = _correct_constant_moments(
        groups.agg(
            *(column.alias(name) for name, column in _moment_aggregates().items())
        )
    )
    batch_stats = moments.withColumnsRenamed(
        {"_mean": "mean_value", "_stddev": "stddev_value"}
    )
    stats_struct = F.struct(BATCH, "mean_value", "stddev_value")
    lagged_df = (
        split_groups_by_size(truncate_lineage(batch_stats), ["reading_type"])
        .ordered_by(BATCH)
        .with_trailing(1, lambda window: {"previous": F.lag(stats_struct).over(window)})
        .rows()
    )
    return lagged_df.select(
        BATCH,
        "reading_type",
        "mean_value",
        F.col("previous.batch_id").alias("previous_batch_id"),
        F.try_divide(
            F.col("mean_value") - F.col("previous.mean_value"), "previous.stddev_value"
        ).alias("shift"),
    )
