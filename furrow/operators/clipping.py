"""Sigma clipping: remove outliers iteratively until convergence.

One extreme error code can inflate the standard deviation enough to mask all other outliers in a single pass. Clipping
operates on value counts. Groups that fit in one task are clipped in memory; larger ones need one aggregation per pass.
"""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from furrow.functions.columns import is_finite
from furrow.operators.cleaning import (
    OUTLIER_THRESHOLD,
    get_batch_keys,
    can_contain_outliers,
    deduplicate,
)
from furrow.operators.selection import drop_incomplete
from furrow.scaling.groups import split_groups_by_size
from furrow.scaling.joins import join_lookup
from furrow.scaling.partitions import sized_shuffles
from furrow.scaling.scratch import materialize_as_parquet, truncate_lineage

_RESULT_SCHEMA = "rounds int, first_round_count long, clipped_count long, kept_count long, mean_value double, stddev_value double"


def sigma_clip(df: DataFrame, threshold: float = OUTLIER_THRESHOLD) -> DataFrame:
    """Return the number of rounds, the clipped counts and the retained values' mean and stddev per batch and type."""
    keys = [*get_batch_keys(df), "reading_type"]
    readings = deduplicate(drop_incomplete(df).where(is_finite("value")), sized_by=df)
    with sized_shuffles(df.sparkSession, df.count()):
        value_counts = truncate_lineage(
            readings.groupBy(*keys, "value").agg(F.count("*").alias("copies"))
        )
    groups = split_groups_by_size(value_counts, keys)

    def clip_group(key: tuple, pdf: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame(
            [
                (
                    *key,
                    *_clip_in_memory(
                        pdf["value"].to_numpy(), pdf["copies"].to_numpy(), threshold
                    ),
                )
            ]
        )

    schema = f"{df.select(*keys).schema.toDDL()}, {_RESULT_SCHEMA}"
    clipped_df = groups.small.groupBy(*keys).applyInPandas(clip_group, schema)
    return (
        clipped_df
        if groups.large is None
        else clipped_df.unionByName(_clip_distributed(groups.large, keys, threshold))
    )


def _clip_in_memory(
    values: np.ndarray, frequencies: np.ndarray, threshold: float
) -> tuple:
    clipped_counts = []
    while True:
        count = int(frequencies.sum())
        mean = (
            values[0] if len(values) == 1 else np.average(values, weights=frequencies)
        )
        stddev = np.sqrt(np.average((values - mean) ** 2, weights=frequencies))
        outlier_mask = np.abs(values - mean) > threshold * stddev
        if not (
            can_contain_outliers(count, threshold) and stddev > 0 and outlier_mask.any()
        ):
            return (
                len(clipped_counts),
                sum(clipped_counts[:1]),
                sum(clipped_counts),
                count,
                mean,
                stddev,
            )
        clipped_counts.append(int(frequencies[outlier_mask].sum()))
        values = values[~outlier_mask]
        frequencies = frequencies[~outlier_mask]


def _clip_distributed(
    value_counts: DataFrame, keys: list[str], threshold: float
) -> DataFrame:
    """Sigma-clip large groups using distributed aggregations.

    The retained values always form an interval, so each group's state is one row and `value_counts` is never rewritten.
    """
    value = F.col("value")
    mean = F.col("mean_value")
    stddev = F.col("stddev_value")
    cutoff = threshold * stddev
    max_deviation = F.greatest(mean - F.col("low"), F.col("high") - mean)
    has_outliers = (
        can_contain_outliers(F.col("kept_count"), threshold)
        & (stddev > 0)
        & (max_deviation > cutoff)
    )

    current_stats = stats_history = _compute_weighted_statistics(
        value_counts, keys, rounds=0
    )
    rounds = 0
    while not current_stats.where(has_outliers).isEmpty():
        rounds += 1
        inliers = join_lookup(
            value_counts, current_stats.where(has_outliers), keys, "inner"
        ).where(
            value.between(F.col("low"), F.col("high")) & (F.abs(value - mean) <= cutoff)
        )
        current_stats = _compute_weighted_statistics(
            inliers.select(*value_counts.columns), keys, rounds
        )
        stats_history = stats_history.unionByName(current_stats)

    initial_count = F.max("kept_count")
    return stats_history.groupBy(*keys).agg(
        F.max("rounds").alias("rounds"),
        (
            initial_count - F.min(F.when(F.col("rounds") <= 1, F.col("kept_count")))
        ).alias("first_round_count"),
        (initial_count - F.min("kept_count")).alias("clipped_count"),
        *(
            F.max_by(name, "rounds").alias(name)
            for name in ("kept_count", "mean_value", "stddev_value")
        ),
    )


def _compute_weighted_statistics(
    value_counts: DataFrame, keys: list[str], rounds: int
) -> DataFrame:
    """Compute bounds and weighted moments. Values are centred before squaring to keep small variances accurate."""
    value, frequency = F.col("value"), F.col("copies")
    mean = F.when(F.count("*") == 1, F.min(value)).otherwise(
        F.sum(value * frequency) / F.sum(frequency)
    )
    counts_with_mean = join_lookup(
        value_counts, value_counts.groupBy(*keys).agg(mean.alias("mean_value")), keys
    )
    stats_df = counts_with_mean.groupBy(*keys, "mean_value").agg(
        F.sum(frequency).alias("kept_count"),
        F.sqrt(
            F.sum(frequency * (value - F.col("mean_value")) ** 2) / F.sum(frequency)
        ).alias("stddev_value"),
        F.min(value).alias("low"),
        F.max(value).alias("high"),
    )
    return materialize_as_parquet(stats_df.withColumn("rounds", F.lit(rounds)))
