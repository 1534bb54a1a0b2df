import math

import pytest
from pyspark.sql import functions as F

from furrow.operators.cleaning import (
    clean,
    clean_valid_batches,
    clean_with_approximate_median,
    compute_cleaning_statistics,
    deduplicate,
    compute_mean_drift,
    score_readings,
)
from furrow.operators.clipping import sigma_clip
from furrow.operators.selection import drop_incomplete
from furrow.scaling.groups import GROUP_ROWS_SETTING
from furrow.session import session_settings
from tests.builders import (
    collect_column,
    frame,
    make_hourly_readings,
    make_reading,
    collect_rows,
)


def test_drop_incomplete_requires_all_fields_except_battery_level(spark):
    incomplete = [
        make_reading(**{column: None})
        for column in ("sensor_id", "timestamp", "reading_type", "value")
    ]
    complete = [
        make_reading(value=1, battery_level=None),
        make_reading(value=2, sensor_id="", timestamp="", reading_type=""),
    ]
    df = frame(spark, [*incomplete, make_reading(value=math.nan), *complete])
    assert collect_column(drop_incomplete(df), "value") == [1, 2]


def test_deduplicate_treats_nan_as_null(spark):
    df = frame(
        spark, [make_reading(battery_level=None), make_reading(battery_level=math.nan)]
    )
    assert collect_column(deduplicate(df), "battery_level") == [None]


def test_clean_deduplicates_per_batch_or_globally_without_batch_id(spark, either_route):
    df = frame(spark, [make_reading()] * 5 + [make_reading(batch_id="b2")])
    assert collect_column(clean(df), "batch_id") == ["b1", "b2"]
    assert clean(df.drop("batch_id")).count() == 1


def test_zscore_is_zero_when_stddev_is_zero_or_non_finite(spark, either_route):
    groups = {
        "single": [5.0],
        "constant": [0.1] * 12,
        "infinite": [*range(12), math.inf],
    }
    rows = [
        row
        for name, values in groups.items()
        for row in make_hourly_readings(values, reading_type=name)
    ]
    assert set(collect_column(score_readings(frame(spark, rows)), "zscore")) == {0.0}


def test_constant_values_have_zero_stddev_across_partitions(spark):
    group_id = F.floor(F.col("id") / 1_000)
    df = spark.range(80_000, numPartitions=7).select(
        (group_id % 2).cast("string").alias("batch_id"),
        F.col("id").cast("string").alias("sensor_id"),
        F.lit("2025-06-05 10:00:00").alias("timestamp"),
        F.floor(group_id / 2).cast("string").alias("reading_type"),
        F.round(20.1 + 0.3 * F.floor(group_id / 2), 1).alias("value"),
    )
    with session_settings(
        spark,
        {
            GROUP_ROWS_SETTING: "500",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        },
    ):
        assert (
            collect_rows(
                compute_cleaning_statistics(df), "stddev_value", "outlier_count"
            )
            == [(0, 0)] * 80
        )
        assert score_readings(df).filter("zscore <> 0").isEmpty()
        assert clean(df).filter("is_outlier").isEmpty()
        assert clean_with_approximate_median(df).filter("is_outlier").isEmpty()
        assert collect_column(compute_mean_drift(df), "shift") == [None] * 80


def test_clean_scans_input_twice_regardless_of_group_size(spark, either_route):
    df = frame(
        spark,
        make_hourly_readings([*range(1, 12), 1000])
        + [make_reading(reading_type="rare")],
    )
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    assert len(clean(df.mapInArrow(count_rows, df.schema)).collect()) == 13
    assert rows_read.value == 2 * 13


def test_outlier_replacement_uses_population_stddev_and_median_of_all_values(
    spark, either_route
):
    groups = {
        "only the population deviation catches it": [*range(1, 12), 35],
        "the outlier counts towards the median": [*range(1, 12), 1000],
        "ten rows reach exactly three": [0.1] * 9 + [77.7],
    }
    cleaned_df = clean(
        frame(
            spark,
            [
                row
                for name, values in groups.items()
                for row in make_hourly_readings(values, batch_id=name)
            ],
        )
    )
    assert cleaned_df.count() == 34
    assert collect_rows(cleaned_df.filter("is_outlier"), "batch_id", "value") == [
        (name, 6.5) for name in list(groups)[:2]
    ]


def test_invalid_timestamp_rejects_batch_only_when_row_is_complete(spark):
    rows = [
        make_reading(),
        make_reading(timestamp="soon"),
        make_reading(batch_id="b2"),
        make_reading(0, None, batch_id="b2", timestamp=""),
    ]
    assert collect_column(clean_valid_batches(frame(spark, rows)), "batch_id") == ["b2"]


def test_sigma_clip_detects_outlier_masked_by_error_code(spark, either_route):
    df = frame(spark, make_hourly_readings([19.0, 21.0] * 20 + [60.0, 6553.5]))
    assert clean(df).filter("is_outlier").count() == 1
    assert sigma_clip(df).first()[2:] == pytest.approx((2, 1, 2, 40, 20.0, 1.0))
