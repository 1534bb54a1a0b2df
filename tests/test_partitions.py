"""Larger tables are processed with more tasks rather than larger tasks, without changing the result."""

import math
import uuid

import pytest
from furrow.operators.cleaning import (
    clean,
    clean_with_approximate_median,
    compute_mean_drift,
)
from furrow.operators.enrichment import Enrichment, enrich, enrich_range_partitioned
from furrow.operators.health import rank_by_outlier_share
from furrow.operators.repeats import find_conflicts
from furrow.operators.rolling import get_last_n_readings
from furrow.operators.runs import stuck_runs
from furrow.plans.corrections import get_publishable_rows
from furrow.plans.ingest import with_file_summaries
from furrow.scaling.groups import GROUP_ROWS_SETTING
from furrow.scaling.partitions import TASK_ROWS_SETTING, deduplicate_rows
from furrow.session import session_settings
from tests.builders import timestamp_at, frame, make_reading, collect_rows
from tests.comparison import assert_tables_equal, get_physical_plan

ROWS, TASK_ROWS = 2_000, 50


@pytest.fixture(scope="module")
def readings(spark):
    """Return skewed readings (half from one sensor) with duplicates, conflicts, stuck runs, outliers and nulls."""

    def make_row(index):
        value = None if index % 97 == 0 else 999 if index % 101 == 0 else index // 180
        return make_reading(
            index // 8, value, sensor_id="busy" if index % 2 else f"s{index % 16}"
        )

    return frame(spark, [make_row(index) for index in range(ROWS)]).coalesce(2)


def run_and_count_tasks(spark, build_df):
    """Return the result of `build_df` as an Arrow table, along with the maximum task count across its stages."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        table = build_df().toArrow()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    tracker = sc.statusTracker()
    stage_ids = (
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    )
    return table, max(
        info.numTasks for info in map(tracker.getStageInfo, stage_ids) if info
    )


@pytest.mark.parametrize("clustered_by", [[], ["key"]])
def test_deduplication_shuffles_once_without_map_side_aggregation(spark, clustered_by):
    values = [0.0, -0.0, math.nan, -math.nan, None, None, 1.0]
    df = spark.createDataFrame(
        [("a", value, [value]) for value in values],
        "key string, v double, vs array<double>",
    )
    with session_settings(spark, {TASK_ROWS_SETTING: "1"}):
        deduplicated_df = deduplicate_rows(df, len(values), clustered_by)
        _, pre_shuffle_plan = get_physical_plan(deduplicated_df).split("Exchange")
    assert "Aggregate" not in pre_shuffle_plan
    assert deduplicated_df.count() == df.distinct().count() == 4


def test_series_sorts_do_not_lead_with_low_cardinality_batch_id(readings):
    for df in (
        enrich(readings),
        get_last_n_readings(readings, ["batch_id", "sensor_id", "reading_type"]),
    ):
        plan = get_physical_plan(df)
        assert "Sort [" in plan and "Sort [batch_id" not in plan


def test_skewed_sensor_adds_no_shuffle_after_range_partitioning(spark, readings):
    with session_settings(spark, {GROUP_ROWS_SETTING: "500"}):
        ordered_df = enrich_range_partitioned(readings, Enrichment())
    post_shuffle_plan, _ = get_physical_plan(ordered_df).split(
        "Exchange rangepartitioning"
    )
    assert "Window" in post_shuffle_plan and "Exchange" not in post_shuffle_plan
    assert_tables_equal(ordered_df, enrich(readings))


def test_file_summaries_do_not_sort_readings(spark, readings):
    files_df = spark.createDataFrame([("b1",), ("no rows",)], "batch_id string")
    with session_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "100"}
    ):
        summaries_df = with_file_summaries(files_df, readings)
        assert "min(timestamp" not in get_physical_plan(summaries_df)
        assert collect_rows(summaries_df) == [
            ("b1", ROWS, 9, str(timestamp_at(0)), str(timestamp_at(249))),
            ("no rows", 0, 0, None, None),
        ]
