"""Test model accuracy on held-out field data and model behaviour on a synthetic fleet with injected faults."""

import math
import random
from datetime import timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from furrow.models.context import score_in_context
from furrow.models.faults import score_days
from furrow.models.forecast import forecast_latest_day
from furrow.models.imputation import impute_values
from furrow.models.level_shifts import find_level_shifts
from furrow.models.peers import cluster_profiles
from furrow.models.ridge import fit_ridge
from furrow.queries import models
from furrow.queries.shared_sql import WITH_RAW
from furrow.sources.tables import read_readings, read_table
from tests.builders import (
    timestamp_at,
    collect_column,
    frame,
    make_reading,
    collect_rows,
)
from tests.comparison import assert_tables_equal, run_sql

SERIES_KEYS = ["sensor_id", "reading_type"]
FLEET_HOURS = 24 * 12

HOURS_TO_FORECAST_SQL = f"""{WITH_RAW},
hours AS (SELECT sensor_id, reading_type, "hour" AS hour_start, median(value) AS actual FROM usable GROUP BY ALL),
marked AS (SELECT *, hour_start::DATE = max(hour_start::DATE) OVER () AS is_test FROM hours)
SELECT * EXCLUDE (is_test), median(actual) FILTER (NOT is_test) OVER (PARTITION BY sensor_id, reading_type) AS baseline
FROM marked QUALIFY is_test AND baseline IS NOT NULL
"""

POINTS_TO_IMPUTE_SQL = f"""{WITH_RAW},
points AS (
    SELECT sensor_id, reading_type, instant AS timestamp, avg(value) FILTER (isfinite(value)) AS actual,
        actual IS NOT NULL AND epoch(min("hour")) / 3600 % 23 <> 0 AS is_known
    FROM parsed WHERE sensor_id IS NOT NULL AND reading_type IS NOT NULL AND instant IS NOT NULL
    GROUP BY sensor_id, reading_type, instant
)
SELECT * EXCLUDE (is_known), median(actual) FILTER (is_known) OVER (PARTITION BY sensor_id, reading_type) AS baseline
FROM points QUALIFY NOT is_known AND baseline IS NOT NULL
"""


def create_fleet_readings(
    spark, fault=lambda hour: 0.0, weather=lambda hour: 3 * math.sin(hour / 17)
):
    """Simulate five sensors with shared weather and humidity inversely related to temperature. `fault` offsets s0's temperature."""
    rng = random.Random(5)
    rows = []
    for sensor in range(5):
        for hour in range(FLEET_HOURS):
            shared_signal = 6 * math.sin(hour * math.tau / 24) + weather(hour)
            temperature = (
                22
                + sensor
                + shared_signal
                + rng.gauss(0, 0.2)
                + (fault(hour) if sensor == 0 else 0)
            )
            humidity = 60 - 2 * shared_signal + rng.gauss(0, 0.4)
            rows.append(make_reading(hour, temperature, sensor_id=f"s{sensor}"))
            rows.append(
                make_reading(
                    hour, humidity, sensor_id=f"s{sensor}", reading_type="humidity"
                )
            )
    return frame(spark, rows)


def compute_error_ratios(table, prediction_col, agg_func):
    """Return the ratio of model to baseline absolute error for temperature and for humidity."""
    pdf = table.to_pandas().query("reading_type in ('temperature', 'humidity')")
    errors = (
        pdf[[prediction_col, "baseline"]]
        .sub(pdf.actual, axis=0)
        .abs()
        .groupby(pdf.reading_type)
        .agg(agg_func)
    )
    return errors[prediction_col] / errors.baseline


def test_ridge_recovers_weights_per_group_and_ignores_all_zero_features(spark):
    df = spark.range(1000).selectExpr(
        "id % 2 AS key", "sin(id) AS x", "1000 * cos(id * 3) AS y", "0d AS idle"
    )
    weights_df = fit_ridge(
        df.selectExpr("*", "(key + 1) * x - y AS target"),
        ["key"],
        ["x", "y", "idle"],
        "target",
        1e-9,
    )
    np.testing.assert_allclose(
        collect_column(weights_df, "weights", "key"),
        [[1, -1, 0], [2, -1, 0]],
        atol=1e-5,
    )


def test_forecast_outperforms_baseline(spark, archive):
    forecasts = models.forecast_last_day(spark, archive).toArrow()
    assert_tables_equal(
        forecasts.drop_columns("predicted"), run_sql(HOURS_TO_FORECAST_SQL, archive)
    )
    assert list(compute_error_ratios(forecasts, "predicted", "mean") < 0.5) == [
        True,
        True,
    ]


def test_forecast_has_no_leakage_from_target_day(spark):
    last_day = timestamp_at(FLEET_HOURS - 1).date()
    original_df = create_fleet_readings(spark)
    perturbed_df = create_fleet_readings(
        spark, lambda hour: 50.0 * (timestamp_at(hour).date() == last_day)
    )
    assert_tables_equal(
        forecast_latest_day(original_df).drop("actual"),
        forecast_latest_day(perturbed_df).drop("actual"),
    )


def test_imputation_outperforms_baseline(spark, archive):
    estimates = models.impute_missing_values(spark, archive).toArrow()
    assert_tables_equal(
        estimates.drop_columns("estimate"), run_sql(POINTS_TO_IMPUTE_SQL, archive)
    )
    assert list(compute_error_ratios(estimates, "estimate", "median") < 0.3) == [
        True,
        True,
    ]


def test_imputation_has_no_leakage_from_holdout_values(spark):
    original_estimates = (
        impute_values(create_fleet_readings(spark), hold_back_every=23)
        .drop("actual")
        .toArrow()
    )
    holdout_timestamps = set(original_estimates["timestamp"].to_pylist())
    perturbed_estimates_df = impute_values(
        create_fleet_readings(
            spark, lambda hour: 50.0 * (timestamp_at(hour) in holdout_timestamps)
        ),
        hold_back_every=23,
    )
    assert_tables_equal(perturbed_estimates_df.drop("actual"), original_estimates)


@pytest.mark.parametrize(
    ("query", "sql", "estimate"),
    [
        (models.forecast_last_day, HOURS_TO_FORECAST_SQL, "predicted"),
        (models.impute_missing_values, POINTS_TO_IMPUTE_SQL, "estimate"),
    ],
    ids=["forecast", "imputation"],
)
def test_estimates_are_finite_for_sparse_and_edge_case_series(
    spark, awkward_archive, query, sql, estimate
):
    result = query(spark, awkward_archive).toArrow()
    assert_tables_equal(result.drop_columns(estimate), run_sql(sql, awkward_archive))
    assert np.isfinite(result[estimate]).all()


def test_fault_classifier_meets_holdout_auc_without_label_leakage(spark, archive):
    scores = models.classify_faulty_days(spark, archive).toArrow()
    days_sql = f"{WITH_RAW} SELECT sensor_id, reading_type, instant::DATE date, count(*) reading_count FROM usable"
    assert_tables_equal(
        scores.select(range(4)), run_sql(f"{days_sql} GROUP BY ALL", archive)
    )

    scores_pdf = scores.to_pandas()
    labels_pdf = pd.read_parquet(f"{archive}/sensor_inspections.parquet").dropna(
        subset="faulty"
    )
    labelled_pdf = scores_pdf.merge(
        labels_pdf,
        left_on=[*SERIES_KEYS, "date"],
        right_on=[*SERIES_KEYS, "inspected_on"],
    )
    holdout_start = labelled_pdf.date.max() - timedelta(4)
    assert (scores_pdf.is_holdout == (scores_pdf.date >= holdout_start)).all()
    assert scores_pdf.fault_probability.between(0, 1).all()
    healthy_scores, faulty_scores = (
        group.to_numpy()
        for _, group in labelled_pdf[labelled_pdf.is_holdout]
        .groupby("faulty")
        .fault_probability
    )
    assert (faulty_scores[:, None] > healthy_scores).mean() > 0.85

    flipped_label = F.col("faulty") != (F.col("inspected_on") >= holdout_start)
    inspections_df = read_table(spark, archive, "sensor_inspections").withColumn(
        "faulty", flipped_label
    )
    assert_tables_equal(
        score_days(read_readings(spark, archive), inspections_df), scores
    )


def test_fault_probability_defaults_to_half_without_labels(spark, archive):
    empty_labels_df = read_table(spark, archive, "sensor_inspections").where("false")
    scores_df = score_days(frame(spark, [make_reading()]), empty_labels_df)
    assert collect_rows(scores_df, "is_holdout", "fault_probability") == [(False, 0.5)]


def test_cluster_inertia_is_close_to_best_kmeans_restart(spark, archive):
    medians_sql = f"""{WITH_RAW}
        SELECT sensor_id, hour(instant) AS of_day, median(value) AS value FROM usable
        WHERE reading_type = 'temperature' GROUP BY ALL"""
    medians_pdf = run_sql(medians_sql, archive).to_pandas()
    profiles_pdf = medians_pdf.pivot(
        index="sensor_id", columns="of_day", values="value"
    ).dropna()
    clusters_pdf = (
        models.cluster_temperature_profiles(spark, archive).toArrow().to_pandas()
    )
    clusters_pdf = clusters_pdf.set_index("sensor_id").sort_index()
    assert list(clusters_pdf.index) == list(profiles_pdf.index)
    assert set(clusters_pdf.cluster) == {0, 1, 2}
    np.testing.assert_allclose(clusters_pdf.profile_mean, profiles_pdf.mean(axis=1))
    centroids = profiles_pdf.groupby(clusters_pdf.cluster).transform("mean")
    np.testing.assert_allclose(
        clusters_pdf.distance,
        np.linalg.norm(profiles_pdf - centroids, axis=1),
        atol=1e-9,
    )

    def compute_kmeans_inertia(seed):
        centroids = profiles_pdf.sample(3, random_state=seed).to_numpy()
        for _ in range(20):
            squared_distances = (
                (profiles_pdf.to_numpy()[:, None] - centroids) ** 2
            ).sum(axis=2)
            centroids = (
                profiles_pdf.groupby(squared_distances.argmin(axis=1)).mean().to_numpy()
            )
        return squared_distances.min(axis=1).sum()

    assert (clusters_pdf.distance**2).sum() <= 1.1 * min(
        map(compute_kmeans_inertia, range(50))
    )


@pytest.mark.parametrize(
    ("levels", "clusters"),
    [([], 0), ([1.0, 1.0, 2.0], 2), ([1.0] * 30 + [1.1, 900.0], 3)],
)
def test_no_cluster_is_empty_given_enough_distinct_profiles(spark, levels, clusters):
    rows = [(str(sensor), [level] * 24) for sensor, level in enumerate(levels)]
    clusters_df = cluster_profiles(
        spark.createDataFrame(rows, "sensor_id string, profile array<double>")
    )
    assert set(collect_column(clusters_df, "cluster")) == set(range(clusters))


def test_level_shift_detection_finds_exact_hour_and_ignores_spikes_and_weather(spark):
    def compute_fault_offset(hour):
        return (
            4.0 * (60 <= hour < 110)
            - 3.0 * (hour >= 230)
            + 500.0 * (hour in (30, 150, 151))
        )

    shifts_df = find_level_shifts(
        create_fleet_readings(
            spark, compute_fault_offset, weather=lambda hour: 8.0 * (hour >= 182)
        )
    )
    assert collect_rows(
        shifts_df, *SERIES_KEYS, "shift_time", "held_hours", "is_current"
    ) == [
        ("s0", "temperature", timestamp_at(60), 50, False),
        ("s0", "temperature", timestamp_at(110), 120, False),
        ("s0", "temperature", timestamp_at(230), 58, True),
    ]
    assert collect_column(shifts_df, "shift", "shift_time") == pytest.approx(
        [4, -4, -3], abs=0.4
    )


def test_contextual_anomalies_include_weather_mismatch_but_not_global_outlier(spark):
    """At hour 80 it is three degrees colder than usual, and s0 reads as if it were two degrees warmer."""
    df = create_fleet_readings(
        spark, lambda hour: 5.0 * (hour == 80) + 500.0 * (hour == 200)
    )
    scores_pdf = score_in_context(df).toArrow().to_pandas()
    assert len(scores_pdf) == 10 * FLEET_HOURS
    anomalies_pdf = scores_pdf[
        scores_pdf.is_contextual_anomaly & (scores_pdf.reading_type == "temperature")
    ]
    assert list(zip(anomalies_pdf.sensor_id, anomalies_pdf.timestamp, strict=True)) == [
        ("s0", timestamp_at(80))
    ]
    assert not scores_pdf.is_contextual_anomaly[
        scores_pdf.timestamp == timestamp_at(200)
    ].any()


def test_short_series_falls_back_to_type_statistics_for_any_type_name(spark):
    df = create_fleet_readings(spark, lambda hour: 0.0).replace(
        {"temperature": "leaf_heat", "humidity": "leaf_wetness"}
    )
    in_short_series = (F.col("sensor_id") == "s0") & F.col("timestamp").between(
        str(timestamp_at(80)), str(timestamp_at(83))
    )
    fault_offset = F.when(
        (F.col("timestamp") == str(timestamp_at(81)))
        & (F.col("reading_type") == "leaf_heat"),
        30,
    ).otherwise(0)
    new_sensor_df = df.where(in_short_series).withColumns(
        {"sensor_id": F.lit("new"), "value": F.col("value") + fault_offset}
    )
    scores_df = score_in_context(df.union(new_sensor_df)).where(
        "sensor_id = 'new' AND reading_type = 'leaf_heat'"
    )
    first_score, faulty_score, *later_scores = collect_column(
        scores_df, "context_score", "timestamp"
    )
    assert 0 < min(first_score, *later_scores) and faulty_score > 5 * max(
        first_score, *later_scores
    )


def test_unsupervised_detections_correlate_with_labelled_faults(spark, archive):
    labels_pdf = pd.read_parquet(f"{archive}/sensor_inspections.parquet").dropna(
        subset="faulty"
    )
    anomalies_df = models.contextual_anomaly_scores(spark, archive).where(
        "is_contextual_anomaly"
    )
    onsets_df = models.level_shift_detection(spark, archive).where(
        "abs(offset_after) > abs(offset_before)"
    )
    for detections_df, time_col in (
        (anomalies_df, "timestamp"),
        (onsets_df, "shift_time"),
    ):
        flagged_days_pdf = (
            detections_df.select(
                *SERIES_KEYS, F.col(time_col).cast("date").alias("inspected_on")
            )
            .toArrow()
            .to_pandas()
        )
        assert (
            flagged_days_pdf.merge(labels_pdf).faulty.mean()
            > 3 * labels_pdf.faulty.mean()
        )
