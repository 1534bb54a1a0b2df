"""Impute missing reading values.

If the series has other readings in the same clock hour, the estimate is their median. Otherwise it is the series'
seasonal baseline for that hour, adjusted by the deviations of the previous and next observed hours. The weights for
these two deviations are learned per reading type by predicting each observed hour from its neighbours.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from furrow.functions.columns import clamp, finite_or
from furrow.functions.times import epoch_hour
from furrow.models.decomposition import (
    aggregate_medians_by_hour,
    robust_sigma,
    series_median,
    with_daily_seasonality,
)
from furrow.models.ridge import fit_ridge, predict_ridge
from furrow.operators.selection import drop_incomplete, parse_and_filter_timestamps
from furrow.scaling.groups import split_groups_by_size
from furrow.scaling.joins import join_lookup
from furrow.scaling.partitions import sized_shuffles
from furrow.scaling.scratch import materialize_as_parquet, truncate_lineage
from furrow.schema import SERIES_KEYS

_FEATURES = ("score_before", "score_after")

# Clamp scores to this many robust standard deviations so a spike in a neighbouring hour cannot dominate the estimate.
_SPIKE_THRESHOLD = 4.0


def impute_values(df: DataFrame, hold_back_every: int | None = None) -> DataFrame:
    """Return an `estimate` for each series and timestamp with no finite value, with the series median as `baseline`.

    If `hold_back_every` is N, every Nth clock hour is held out from the model and imputed as well, so the estimates
    can be evaluated against their `actual` values.
    """
    with sized_shuffles(df.sparkSession, df.count()):
        return _compute_imputations(df, hold_back_every)


def _compute_imputations(df: DataFrame, hold_back_every: int | None) -> DataFrame:
    hour = epoch_hour(F.col("timestamp"))
    is_holdout = (
        F.pmod(hour, F.lit(hold_back_every)) == 0 if hold_back_every else F.lit(False)
    )
    actual = F.avg(finite_or(F.col("value"), None)).alias("actual")
    readings = parse_and_filter_timestamps(drop_incomplete(df, SERIES_KEYS)).select(
        *SERIES_KEYS, "timestamp", "value"
    )
    points = materialize_as_parquet(
        split_groups_by_size(readings, SERIES_KEYS, sized_by=df)
        .shrink(lambda part: part.groupBy(*SERIES_KEYS, "timestamp").agg(actual))
        .rows()
        .withColumn("value", F.when(~is_holdout, F.col("actual")))
    )
    observed = split_groups_by_size(
        points.filter("value IS NOT NULL").drop("actual"), SERIES_KEYS
    )
    missing = points.filter("value IS NULL").withColumn("hour", hour)

    estimates = _estimate_hours(
        aggregate_medians_by_hour(observed),
        missing.select(*SERIES_KEYS, "hour").distinct(),
    )
    estimates = estimates.join(
        observed.medians("baseline", F.col("value")), list(SERIES_KEYS)
    )
    return join_lookup(missing, estimates, [*SERIES_KEYS, "hour"], "inner").select(
        *SERIES_KEYS,
        "timestamp",
        "actual",
        "baseline",
        finite_or(F.col("estimate"), F.col("baseline")).alias("estimate")
    )


def _estimate_hours(observed_hours: DataFrame, target_hours: DataFrame) -> DataFrame:
    def nearest_score(order: Column) -> Column:
        preceding_window = (
            Window.partitionBy(*SERIES_KEYS)
            .orderBy(order)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return F.coalesce(
            F.last("score", ignorenulls=True).over(preceding_window), F.lit(0.0)
        )

    hourly = observed_hours.join(
        target_hours.withColumn("is_wanted", F.lit(True)),
        [*SERIES_KEYS, "hour"],
        "full",
    )
    hourly = truncate_lineage(
        with_daily_seasonality(hourly)
        .withColumn("spread", robust_sigma(series_median(F.abs("deviation"))))
        .withColumn(
            "score", clamp(F.col("deviation") / F.col("spread"), _SPIKE_THRESHOLD)
        )
        .withColumns(
            {
                "score_before": nearest_score(F.asc("hour")),
                "score_after": nearest_score(F.desc("hour")),
            }
        )
    )
    weights = fit_ridge(hourly, ["reading_type"], _FEATURES, target="score")
    estimate = F.coalesce(
        "value", F.col("usual") + F.col("spread") * predict_ridge(_FEATURES)
    )
    return join_lookup(hourly.filter("is_wanted"), weights, ["reading_type"]).select(
        *SERIES_KEYS, "hour", estimate.alias("estimate")
    )
