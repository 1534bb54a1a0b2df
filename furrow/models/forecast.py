"""Day-ahead forecasts of hourly values.

A forecast is the series' seasonal baseline for that hour plus a predicted daily deviation. One regression per reading
type predicts this from lagged deviations: the series' own on the previous day and the fleet's on the previous two days.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from furrow.functions.columns import clamp, finite_or
from furrow.functions.times import from_epoch
from furrow.models.decomposition import (
    compute_hourly_medians,
    robust_sigma,
    series_median,
    with_daily_seasonality,
)
from furrow.models.ridge import fit_ridge, predict_ridge
from furrow.scaling.groups import split_groups_by_size
from furrow.scaling.joins import join_lookup
from furrow.scaling.scratch import truncate_lineage
from furrow.schema import SERIES_KEYS

_FEATURES = ("own_yesterday", "fleet_yesterday", "fleet_day_before")

# Clamp daily deviations to this many robust standard deviations; larger ones are more likely faults than weather.
_FAULT_THRESHOLD = 3.0


def forecast_latest_day(df: DataFrame) -> DataFrame:
    """Forecast the latest UTC day using only earlier readings, and include its `actual` hourly medians.

    `baseline` is the median of the series' earlier hours and serves as the benchmark for the forecast.
    """
    hourly = truncate_lineage(compute_hourly_medians(df))
    is_test_day = F.col("day") == F.lit(hourly.agg(F.max("day")).first()[0])
    masked = hourly.withColumns(
        {"actual": F.col("value"), "value": F.when(~is_test_day, F.col("value"))}
    )
    hourly = truncate_lineage(
        with_daily_seasonality(masked).withColumn("baseline", series_median("value"))
    )

    daily_features = truncate_lineage(_build_daily_features(hourly))
    weights = fit_ridge(daily_features, ["reading_type"], _FEATURES, target="deviation")
    predictions = join_lookup(
        daily_features.filter(is_test_day), weights, ["reading_type"]
    )
    predictions = predictions.select(
        *SERIES_KEYS, predict_ridge(_FEATURES).alias("expected_deviation")
    )
    return (
        hourly.filter(is_test_day & F.col("baseline").isNotNull())
        .join(predictions, list(SERIES_KEYS))
        .select(
            *SERIES_KEYS,
            from_epoch("HOUR", "hour").alias("hour_start"),
            "actual",
            "baseline",
            finite_or(
                F.col("usual") + F.col("expected_deviation"), F.col("baseline")
            ).alias("predicted"),
        )
    )


def _build_daily_features(hourly: DataFrame) -> DataFrame:
    def lag_days(column: str, days: int) -> Column:
        lag_window = (
            Window.partitionBy(*SERIES_KEYS).orderBy("day").rangeBetween(-days, -days)
        )
        return F.max(column).over(lag_window)

    deviation = F.col("deviation")
    spread = F.col("spread")
    daily = truncate_lineage(
        hourly.groupBy(*SERIES_KEYS, "day")
        .agg(F.median(deviation).alias("deviation"))
        .withColumn("spread", robust_sigma(series_median(F.abs(deviation))))
        .withColumn("deviation", spread * clamp(deviation / spread, _FAULT_THRESHOLD))
    )
    daily = (
        split_groups_by_size(daily, ["reading_type", "day"])
        .with_median("fleet", deviation)
        .rows()
    )
    features = (
        lag_days("deviation", 1),
        lag_days("fleet", 1),
        F.coalesce(lag_days("fleet", 2), lag_days("fleet", 1)),
    )
    return daily.withColumns(dict(zip(_FEATURES, features, strict=True))).fillna(
        0.0, list(_FEATURES)
    )
