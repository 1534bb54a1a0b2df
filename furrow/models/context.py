"""Detect contextual anomalies: readings that are normal for their series but abnormal for the conditions at the time.

For example, 25 degrees is not an outlier, unless it occurs at 3 a.m. while the same sensor's humidity indicates a cold
night. Each series' hourly deviation is regressed on the deviations of its sensor's other reading types. A series with
insufficient history falls back to a level, spread and weights pooled across its reading type.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from furrow.functions.times import HOURS_PER_DAY, epoch_hour
from furrow.models.decomposition import (
    aggregate_medians_by_hour,
    robust_sigma,
    series_median,
    with_daily_seasonality,
)
from furrow.models.ridge import fit_ridge, predict_ridge
from furrow.operators.cleaning import OUTLIER_THRESHOLD
from furrow.operators.selection import filter_usable_readings
from furrow.scaling.groups import GroupSizeStats, Groups, split_groups_by_size
from furrow.scaling.joins import join_lookup
from furrow.scaling.partitions import sized_shuffles
from furrow.scaling.scratch import materialize_as_parquet
from furrow.schema import SERIES_KEYS

# Hours more than this many robust standard deviations from the seasonal baseline are spikes, which carry no
# information about the other probes.
_SPIKE_THRESHOLD = 4.0


def score_in_context(
    df: DataFrame, threshold: float = 5.0, min_hours: int = 72, num_features: int = 8
) -> DataFrame:
    """Return each distinct reading with its `expected_value` and two anomaly scores in robust standard deviations.

    `solo_score` is the distance from the series median and `context_score` is the distance from the expected value. A
    reading is a contextual anomaly if `context_score` exceeds `threshold` but it is not a univariate outlier. Series
    with fewer than `min_hours` hours use the pooled model for their reading type. All reading types serve as context:
    the most frequent each get one of the `num_features` regression features, and if there are more types than
    features, the least frequent share the remaining one.
    """
    size_stats = GroupSizeStats.take(df, SERIES_KEYS)
    with sized_shuffles(df.sparkSession, size_stats.row_count):
        series = size_stats.split(
            filter_usable_readings(df).select(*SERIES_KEYS, "timestamp", "value")
        ).distinct()
        readings = materialize_as_parquet(series.rows())
        predictions = _predict_hourly_values(
            _with_baselines(
                aggregate_medians_by_hour(size_stats.split(readings)), min_hours
            ),
            num_features,
        )
        return _compute_anomaly_scores(
            _with_expected_values(readings, predictions, size_stats), threshold
        )


def _with_expected_values(
    readings: DataFrame, predictions: DataFrame, size_stats: GroupSizeStats
) -> Groups:
    """Add hourly predictions and statistics to each reading, reusing the shuffle by series that scoring requires."""
    aliases = {
        name: f"_{name}"
        for name in predictions.columns
        if name not in (*SERIES_KEYS, "hour")
    }
    predictions = materialize_as_parquet(predictions.withColumnsRenamed(aliases))
    readings_with_hour = readings.withColumn("hour", epoch_hour(F.col("timestamp")))
    combined = size_stats.split(
        readings_with_hour.unionByName(predictions, allowMissingColumns=True)
    )
    enriched = combined.with_aggregates(
        {name: F.max(alias) for name, alias in aliases.items()}, per=["hour"]
    )
    return enriched.shrink(lambda part: part.filter("value IS NOT NULL"))


def _compute_anomaly_scores(series: Groups, threshold: float) -> DataFrame:
    value = F.col("value")
    context_score = F.col("context_score")
    abs_residual = F.abs(value - F.col("expected_value"))
    scores = {
        "solo_score": F.abs(value - F.col("centre")) / F.col("solo_spread"),
        "context_score": abs_residual
        / robust_sigma(F.coalesce("pooled_typical", "typical")),
    }
    return (
        series.with_median("typical", abs_residual)
        .rows()
        .withColumns(scores)
        .select(*SERIES_KEYS, "timestamp", "value", "expected_value", *scores)
        .withColumn(
            "is_contextual_anomaly",
            (context_score > threshold) & (F.col("solo_score") <= OUTLIER_THRESHOLD),
        )
    )


def _despiked_score() -> Column:
    """Return each hour's robust z-score, forward-filling spikes with the last non-spike score."""
    score = F.col("deviation") / F.col("spread")
    inlier_score = F.when(F.abs(score) <= _SPIKE_THRESHOLD, score)
    return F.coalesce(
        F.last(inlier_score, ignorenulls=True).over(
            Window.partitionBy(*SERIES_KEYS).orderBy("hour")
        ),
        F.lit(0.0),
    )


def _with_baselines(hourly: DataFrame, min_hours: int) -> DataFrame:
    """Add `is_short`, `usual`, `centre`, both spreads and `score`, pooling by reading type for short series."""
    value = F.col("value")
    seasonal_keys = ["reading_type", "hour_of_day"]
    series_baselines = materialize_as_parquet(
        with_daily_seasonality(hourly)
        .withColumns(
            {
                "centre": series_median("value"),
                "spread": robust_sigma(series_median(F.abs("deviation"))),
                "is_short": F.count("*").over(Window.partitionBy(*SERIES_KEYS))
                < min_hours,
                "hour_of_day": F.pmod("hour", F.lit(HOURS_PER_DAY)),
            }
        )
        .withColumn(
            "solo_spread", robust_sigma(series_median(F.abs(value - F.col("centre"))))
        )
    )

    pool = _filter_types_with_short_series(series_baselines)
    curves = split_groups_by_size(pool.filter("NOT is_short"), seasonal_keys).medians(
        "curve", F.col("usual") - F.col("centre")
    )
    pooled_baseline = F.col("type_centre") + F.col("curve")
    with_type_stats = (
        split_groups_by_size(
            join_lookup(pool, curves.drop("count"), seasonal_keys).fillna(
                {"curve": 0.0}
            ),
            ["reading_type"],
            pool,
        )
        .with_median("type_centre", value - F.col("curve"))
        .with_median("type_spread", F.abs(value - pooled_baseline))
        .with_median("type_solo_spread", F.abs(value - F.col("type_centre")))
        .rows()
    )
    pooled_columns = {
        "usual": pooled_baseline,
        "deviation": value - pooled_baseline,
        "centre": F.col("type_centre"),
    }
    pooled_columns |= {
        name: robust_sigma(F.col(f"type_{name}")) for name in ("spread", "solo_spread")
    }
    short_series = (
        with_type_stats.filter("is_short")
        .withColumns(pooled_columns)
        .select(*series_baselines.columns)
    )
    # Repartition by sensor so the same shuffle also co-locates each series with its context series.
    baselines = (
        series_baselines.filter("NOT is_short")
        .unionByName(materialize_as_parquet(short_series))
        .repartition("sensor_id")
    )
    return baselines.withColumn("score", _despiked_score())


def _filter_types_with_short_series(hourly: DataFrame) -> DataFrame:
    return join_lookup(
        hourly,
        hourly.filter("is_short").select("reading_type").distinct(),
        ["reading_type"],
        "left_semi",
    )


def _with_context_features(
    hourly: DataFrame, num_features: int
) -> tuple[DataFrame, list[str]]:
    """Add same-hour scores of the sensor's other reading types, returning the DataFrame and feature column names."""
    top_types = (
        hourly.groupBy("reading_type")
        .count()
        .orderBy(F.desc("count"), "reading_type")
        .limit(num_features - 1)
    )
    type_array = F.lit([reading_type for reading_type, _ in top_types.collect()]).cast(
        "array<string>"
    )
    feature_index = F.array_position(type_array, F.col("reading_type"))
    own_scores = {
        f"context_{i}": F.when(feature_index == i, F.col("score")).otherwise(0.0)
        for i in range(num_features)
    }
    sensor_hour_window = Window.partitionBy("hour", "sensor_id")
    context_features = {
        name: F.sum(score).over(sensor_hour_window) - score
        for name, score in own_scores.items()
    }
    output_columns = [
        *SERIES_KEYS,
        "hour",
        "is_short",
        "usual",
        "centre",
        "spread",
        "solo_spread",
        "score",
        *own_scores,
    ]
    return materialize_as_parquet(
        hourly.withColumns(context_features).select(*output_columns)
    ), list(own_scores)


def _predict_hourly_values(hourly: DataFrame, num_features: int) -> DataFrame:
    hourly, feature_names = _with_context_features(hourly, num_features)

    def fit_predict(df: DataFrame, keys: list[str]) -> DataFrame:
        with_weights = join_lookup(
            df, fit_ridge(df, keys, feature_names, target="score"), keys
        )
        return with_weights.withColumn("prediction", predict_ridge(feature_names))

    pool = _filter_types_with_short_series(hourly)
    short_series = (
        split_groups_by_size(
            fit_predict(pool, ["reading_type"]), ["reading_type"], sized_by=pool
        )
        .with_median("residual", F.abs(F.col("score") - F.col("prediction")))
        .rows()
        .filter("is_short")
        .withColumn("pooled_typical", F.col("spread") * F.col("residual"))
    )
    predictions = fit_predict(
        hourly.filter("NOT is_short"), list(SERIES_KEYS)
    ).unionByName(short_series, allowMissingColumns=True)
    predictions = predictions.withColumn(
        "expected_value", F.col("usual") + F.col("spread") * F.col("prediction")
    )
    return predictions.select(
        *SERIES_KEYS,
        "hour",
        "centre",
        "solo_spread",
        "pooled_typical",
        "expected_value",
    )
