"""Query tests on small synthetic datasets with hand-computed expected results. Each includes a boundary case."""

import math
from datetime import date

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pytest import approx

from furrow.queries.catalog import get_all_queries
from tests.builders import (
    START,
    TABLE_SCHEMA,
    timestamp_at,
    make_hourly_readings,
    make_reading,
    collect_rows,
)

TODAY, TOMORROW = START.date(), date(2025, 6, 6)
SECOND_IN_HOURS = 1 / 3600
NAN = math.nan

# Ten equal values and one outlier, which has a z-score of sqrt(10), just above 3, and is corrected to 20.
VALUES_WITH_OUTLIER = [20] * 10 + [50]

PROFILES = [
    {
        "reading_type": "temperature",
        "multiplier": 2,
        "value_offset": None,
        "expected_range": {"low": 0, "high": 9.0},
    },
    {
        "reading_type": "wind",
        "multiplier": math.inf,
        "value_offset": 1.0,
        "expected_range": {"low": NAN, "high": 5},
    },
]


@pytest.fixture
def answer(spark, tmp_path):
    """Return a function that runs a query on the given readings and tables and collects the named columns (default: all)."""

    def run_query(query_name, readings, *columns, **tables):
        pq.write_table(
            pa.Table.from_pylist(readings, TABLE_SCHEMA),
            tmp_path / "raw_readings.parquet",
        )
        for name, rows in tables.items():
            pq.write_table(pa.Table.from_pylist(rows), tmp_path / f"{name}.parquet")
        return collect_rows(
            get_all_queries()[query_name].run(spark, str(tmp_path)), *columns
        )

    return run_query


def test_full_history_rolling_average_excludes_readings_exactly_seven_days_old(answer):
    rows = [
        make_reading(0, 10),
        make_reading(0, 10, batch_id="b2"),
        make_reading(167, 20),
        make_reading(168, 60),
        make_reading(timestamp=""),
    ]
    assert answer(
        "transform_whole_history",
        rows,
        "timestamp_iso",
        "7d_rolling_avg",
        "normalized_value",
    ) == [
        ("2025-06-05T15:30:00+0530", 10, approx(10.7)),
        ("2025-06-12T14:30:00+0530", 15, approx(20.9)),
        ("2025-06-12T15:30:00+0530", 40, approx(61.7)),
    ]


def test_flags_clocks_more_than_thirty_days_behind_or_one_hour_ahead(answer):
    rows = [
        make_reading(hour)
        for hour in (-900, -720 - SECOND_IN_HOURS, -720, 1, 1 + SECOND_IN_HOURS)
    ] + [make_reading(99, batch_id="unlisted")]
    assert answer(
        "sensor_clock_faults",
        rows,
        batch_arrivals=[{"batch_id": "b1", "arrived_at": START}],
    ) == [
        (
            "s1",
            "b1",
            "ahead",
            1,
            timestamp_at(1 + SECOND_IN_HOURS),
            timestamp_at(1 + SECOND_IN_HOURS),
        ),
        (
            "s1",
            "b1",
            "behind",
            2,
            timestamp_at(-900),
            timestamp_at(-720 - SECOND_IN_HOURS),
        ),
    ]


def test_battery_days_left_uses_drain_rate_across_all_cycles(answer):
    battery_levels = {"changed": [50, 44, 100, 98], "low": [12, 9], "steady": [80, 80]}
    rows = [
        make_reading(24 * day, sensor_id=sensor_id, battery_level=level)
        for sensor_id, history in battery_levels.items()
        for day, level in enumerate(history)
    ]
    expected = [("changed", 98, 4, 22), ("low", 9, 3, 0), ("steady", 80, 0, None)]
    assert (
        answer(
            "battery_days_left",
            rows,
            "sensor_id",
            "last_level",
            "drain_per_day",
            "days_left",
        )
        == expected
    )


def test_reference_check_matches_within_thirty_minutes_and_prefers_earlier_reading_on_tie(
    answer,
):
    reference_values = {0: 21.0, 1.5: 41.0, 2.5: 61.0, 2.5 + SECOND_IN_HOURS: 999.0}
    series_key = {"sensor_id": "s1", "reading_type": "temperature"}
    checks = [
        {
            "check_id": check_id,
            **series_key,
            "checked_at": timestamp_at(hour),
            "reference_value": value,
        }
        for check_id, (hour, value) in enumerate(reference_values.items())
    ]
    calibrations = answer(
        "fit_sensor_calibration",
        make_hourly_readings([10, 20, 30]),
        reference_checks=checks + checks[:1],
    )
    assert calibrations == [("s1", "temperature", 3, approx(2), approx(1))]


def test_sensor_bias_is_offset_from_hourly_median(answer):
    baselines = [10, 30, 20]
    offsets = {"high": 3, "low": -1, "middle": 0}
    rows = [
        row
        for sensor_id, offset in offsets.items()
        for row in make_hourly_readings(
            [baseline + offset for baseline in baselines], sensor_id=sensor_id
        )
    ]
    rows.append(make_reading(9, 99, sensor_id="alone"))
    biases = answer("sensor_bias_estimates", rows, "sensor_id", "hour_count", "bias")
    assert biases == [("alone", 1, 0), ("high", 3, 3), ("low", 3, -1), ("middle", 3, 0)]


def test_scorecard_uses_latest_non_null_battery_level_and_lowest_on_tie(answer):
    rows = [make_reading(0, 40), make_reading(0, 40, batch_id="b2")]
    rows += [make_reading(2, 41, battery_level=70), make_reading(2, battery_level=60)]
    rows += [
        make_reading(4, battery_level=None),
        make_reading(9, math.inf),
        make_reading(sensor_id="s2", timestamp="soon"),
    ]
    expected = [
        ("s1", 6, 5, 4, 1, 2, timestamp_at(4), 60),
        ("s2", 1, 1, 0, 0, 0, None, None),
    ]
    assert answer("sensor_health_scorecard", rows) == expected


def test_quality_rollup_uses_corrected_values_and_counts_distinct_sensors(answer):
    rows = [
        *make_hourly_readings(VALUES_WITH_OUTLIER),
        make_reading(24, 91, reading_type="humidity", battery_level=None),
    ]
    temperature_counts = (11, 1, 1, 0, 0)
    humidity_counts = (1, 1, 0, 1, 1)
    assert answer("quality_rollup", rows) == [
        ("date", TODAY, None, *temperature_counts),
        ("date", TOMORROW, None, *humidity_counts),
        ("date_type", TODAY, "temperature", *temperature_counts),
        ("date_type", TOMORROW, "humidity", *humidity_counts),
        ("total", None, None, 12, 1, 1, 1, 1),
        ("type", None, "humidity", *humidity_counts),
        ("type", None, "temperature", *temperature_counts),
    ]


def test_drift_is_measured_in_standard_deviations_of_previous_batch(answer):
    rows = (
        make_hourly_readings([10, 14], batch_id="10")
        + make_hourly_readings([18, 18, math.inf], batch_id="2")
        + make_hourly_readings([5], batch_id="3")
    )
    drift = answer(
        "batch_mean_drift", rows, "batch_id", "mean_value", "previous_batch_id", "shift"
    )
    assert drift == [("10", 12, None, None), ("2", 18, "10", 3), ("3", 5, "2", None)]


def test_delays_count_calendar_days_in_utc(answer):
    rows = [
        make_reading(-10),
        make_reading(-10, sensor_id="s2"),
        make_reading(-10 - SECOND_IN_HOURS),
        make_reading(14),
    ]
    rows.append(make_reading(batch_id="unlisted"))
    delays = answer(
        "late_reading_profile",
        rows,
        batch_arrivals=[{"batch_id": "b1", "arrived_at": START}],
    )
    assert delays == [
        ("b1", -1, 1, 1, 25),
        ("b1", 0, 2, 2, 50),
        ("b1", 1, 1, 1, 25),
        ("unlisted", None, 1, 1, 100),
    ]


def test_flags_sensors_inactive_for_more_than_one_day(answer):
    rows = [
        make_reading(-1),
        make_reading(-SECOND_IN_HOURS),
        make_reading(0, sensor_id="just heard"),
        make_reading(24, sensor_id="newest"),
    ]
    assert answer("silent_sensors", rows) == [
        ("s1", timestamp_at(-1), timestamp_at(-SECOND_IN_HOURS), 3_599, 86_401)
    ]


def test_ranks_only_sensors_with_at_least_24_readings(answer):
    reading_counts = {"b": 24, "a": 24, "large": 50, "too few": 23}
    rows = [
        row
        for sensor_id, count in reading_counts.items()
        for row in make_hourly_readings([20] * (count - 1) + [900], sensor_id=sensor_id)
    ]
    ranking = answer(
        "worst_sensors_by_type", rows, "position", "sensor_id", "pct_anomalous"
    )
    assert ranking == [
        (1, "a", approx(100 / 24)),
        (2, "b", approx(100 / 24)),
        (3, "large", 2),
    ]


def test_flags_sensors_with_at_least_one_percent_of_rows(answer):
    rows = [make_reading()] * 296 + [make_reading(value=None, sensor_id="")] * 3
    rows += [make_reading(sensor_id=sensor_id) for sensor_id in ("q", None)]
    assert answer("chatty_sensors", rows) == [("", 3, 300), ("s1", 296, 300)]


def test_outlier_correction_clears_range_violation_and_bounds_are_inclusive(answer):
    rows = (
        make_hourly_readings(VALUES_WITH_OUTLIER)
        + make_hourly_readings([10, 90, 90.5], reading_type="humidity")
        + make_hourly_readings([1], reading_type="wind")
    )
    assert answer("outlier_range_agreement", rows) == [
        ("humidity", False, False, False, 2, 1),
        ("humidity", False, True, True, 1, 1),
        ("temperature", False, False, False, 10, 1),
        ("temperature", True, True, False, 1, 1),
    ]


def test_default_and_extended_profiles_differ_in_offsets_and_ranges(answer):
    rows = make_hourly_readings([10, 50]) + make_hourly_readings(
        [100], reading_type="light_intensity"
    )
    assert answer("compare_calibration_profiles", rows) == [
        ("default", "light_intensity", 1, 100, None),
        ("default", "temperature", 2, approx(30.1), 2),
        ("extended", "light_intensity", 1, approx(110), 0),
        ("extended", "temperature", 2, approx(31.1), 0),
    ]


def test_conflicts_require_different_values_at_same_timestamp(answer):
    rows = [
        make_reading(0, 1),
        make_reading(0, 1),
        make_reading(0, 3, batch_id="b2", timestamp="2025-06-05T11:00:00+01:00"),
    ]
    rows += [make_reading(1), make_reading(1, battery_level=5)]
    assert answer("conflicting_readings", rows) == [
        ("s1", "temperature", START, 3, 2, 2, 1, 3)
    ]


def test_cross_batch_deduplication_keeps_first_batch_and_compares_raw_timestamps(
    answer,
):
    rows = [
        make_reading(value=None, batch_id="9"),
        *[make_reading(value=NAN, batch_id="10")] * 2,
    ]
    rows.append(make_reading(value=None, timestamp="2025-06-05T10:00:00"))
    assert answer(
        "deduplicate_across_batches", rows, "first_batch_id", "copies", "batch_count"
    ) == [
        ("10", 3, 2),
        ("b1", 1, 1),
    ]


def test_duplicated_incomplete_row_counts_once_as_duplicate_and_once_as_incomplete(
    answer,
):
    rows = [
        make_reading(value=None),
        make_reading(value=NAN),
        make_reading(timestamp=""),
        make_reading(battery_level=None),
    ]
    assert answer("stage_row_counts", rows) == [("b1", 4, 1, 1, 2)]


def test_missing_rates_count_null_and_nan_but_not_empty_strings(answer):
    rows = [
        make_reading(value=NAN),
        make_reading(value=None, sensor_id=None),
        make_reading(value=math.inf, sensor_id=""),
    ]
    rows += [
        make_reading(timestamp=None),
        make_reading(reading_type=None, battery_level=None),
    ]
    assert answer("raw_missing_rates", rows) == [
        (None, 1, 0, 100, 0, 0),
        ("temperature", 4, 50, 0, 25, 25),
    ]


def test_site_profile_ignores_null_and_non_finite_bounds_and_coefficients(answer):
    rows = (
        make_hourly_readings([-1, 0, 9, 10])
        + make_hourly_readings([-7, 6], reading_type="wind")
        + make_hourly_readings([99], reading_type="Temperature")
    )
    violations = answer("range_violations_by_profile", rows, type_profiles=PROFILES)
    assert violations == [
        ("s1", "temperature", 4, 1, 1, 50),
        ("s1", "wind", 2, 0, 1, 50),
    ]
    calibrated = answer(
        "calibrate_by_profile",
        rows,
        "value",
        "normalized_value",
        type_profiles=PROFILES,
    )
    assert calibrated == [
        (-7, -6),
        (-1, -2),
        (0, 0),
        (6, 7),
        (9, 18),
        (10, 20),
        (99, 99),
    ]


def test_hourly_pivot_excludes_window_end_and_counts_other_types_separately(answer):
    rows = [
        make_reading(0, 10),
        make_reading(1 - SECOND_IN_HOURS, 40),
        make_reading(0, reading_type="Temperature"),
    ]
    rows.append(make_reading(1, 50, reading_type="humidity"))
    assert answer("hourly_wide_readings", rows) == [
        ("s1", timestamp_at(0), approx(25), None, None, None, 3, 1),
        ("s1", timestamp_at(1), None, approx(49.3), None, None, 1, 0),
    ]


def test_cross_batch_daily_average_groups_by_local_date(answer):
    rows = [
        make_reading(0, 10),
        make_reading(0, 30, batch_id="b2", timestamp="2025-06-05T23:00:00-05:00"),
        make_reading(14, 70),
    ]
    averages = answer(
        "daily_average_across_batches",
        rows,
        "value",
        "date",
        "daily_avg_value",
        "daily_count",
    )
    assert averages == [(10, TODAY, 20, 2), (30, TODAY, 20, 2), (70, TOMORROW, 70, 1)]
