"""Test that sketch-based queries match exact results within their error bounds."""

from datetime import timedelta

import pytest

from furrow.operators.sketches import estimate_active_sensors
from furrow.queries.cleaning import approx_median_cleaning
from furrow.queries.health import approx_active_sensors, approx_value_quantiles
from furrow.queries.shared_sql import WITH_RAW
from tests.comparison import assert_tables_equal, run_sql


@pytest.fixture(params=["archive", "awkward_archive"])
def folder(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def usable(folder):
    return run_sql(f"{WITH_RAW} FROM usable", folder).to_pandas()


def test_approx_percentiles_are_within_rank_error_bound(spark, folder, usable):
    groups = dict(list(usable.groupby(["date", "reading_type"]).value))
    estimates = approx_value_quantiles(spark, folder).collect()
    assert len(estimates) == len(groups)
    for day, reading_type, count, *percentiles in estimates:
        values = groups[day, reading_type]
        assert count == len(values)
        assert [values.min(), *percentiles, values.max()] == sorted(
            [values.min(), *percentiles, values.max()]
        )
        for quantile, estimate in zip(
            (0.01, 0.25, 0.5, 0.75, 0.99), percentiles, strict=True
        ):
            assert (values < estimate).sum() <= (quantile + 0.001) * count + 1
            assert (values > estimate).sum() <= (1.001 - quantile) * count + 1


def test_active_sensor_estimates_are_exact_at_low_cardinality(spark, folder, usable):
    def count_distinct_sensors(start_date, end_date):
        return usable.sensor_id[usable.date.between(start_date, end_date)].nunique()

    expected = [
        (
            day,
            len(rows),
            count_distinct_sensors(day, day),
            count_distinct_sensors(day - timedelta(6), day),
            count_distinct_sensors(usable.date.min(), day),
        )
        for day, rows in usable.groupby("date")
    ]
    assert sorted(approx_active_sensors(spark, folder).collect()) == expected


def test_high_cardinality_sensor_estimates_are_within_tolerance_and_ignore_duplicates(
    spark,
):
    day_expr = "timestamp_seconds(id DIV 20000 * 86400)"
    df = spark.range(200_000).selectExpr(
        "string(id) sensor_id", f"{day_expr} timestamp", "'t' reading_type", "1d value"
    )
    estimates = sorted(estimate_active_sensors(df).collect())
    assert estimates[-1][2:] == pytest.approx((20_000, 140_000, 200_000), rel=0.03)
    estimates_with_duplicates = sorted(
        estimate_active_sensors(df.union(df).repartition(5)).collect()
    )
    assert [row[2:] for row in estimates_with_duplicates] == [
        row[2:] for row in estimates
    ]


def test_approx_cleaning_flags_exact_outliers_and_uses_one_approx_median_per_type(
    spark, folder
):
    cleaned_table = approx_median_cleaning(spark, folder).toArrow()
    expected_flags_sql = f"""{WITH_RAW},
        once AS (SELECT DISTINCT sensor_id, timestamp, reading_type, battery_level, value FROM kept)
        SELECT * RENAME (value AS original_value),
            count(*) OVER peers > 10 AND abs(value - avg(value) OVER peers) > 3 * stddev_pop(value) OVER peers
                AS is_outlier
        FROM once WHERE isfinite(value) WINDOW peers AS (PARTITION BY reading_type)"""
    assert_tables_equal(
        cleaned_table.drop_columns("value"), run_sql(expected_flags_sql, folder)
    )

    pdf = cleaned_table.to_pandas()
    assert pdf.is_outlier.any()
    assert (pdf.is_outlier | (pdf.value == pdf.original_value)).all()
    for reading_type, replacement_values in (
        pdf[pdf.is_outlier].groupby("reading_type").value
    ):
        (median,) = replacement_values.unique()
        values = pdf.original_value[pdf.reading_type == reading_type]
        assert max((values < median).mean(), (values > median).mean()) <= 0.501
