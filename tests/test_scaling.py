import math
import random
import statistics
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from furrow.scaling import joins
from furrow.scaling.components import connected_components
from furrow.scaling.groups import (
    GROUP_ROWS_SETTING,
    running_max,
    running_sum,
    split_groups_by_size,
)
from furrow.scaling.joins import (
    BROADCAST_BYTES_SETTING,
    join_lookup,
    join_sparse_lookup,
)
from furrow.scaling.scratch import get_checkpoint_folder
from furrow.session import session_settings
from tests.builders import collect_rows
from tests.comparison import get_physical_plan


def create_grouped_values_df(spark, groups):
    rows = [
        (key, position, value)
        for key, values in groups.items()
        for position, value in enumerate(values)
    ]
    return spark.createDataFrame(rows, "key string, position long, value double")


def test_medians_are_exact(spark, either_route):
    rng = random.Random(1)
    groups = {
        "odd": [rng.random() for _ in range(20_001)],
        "even": [rng.expovariate(1) for _ in range(20_000)],
        "two levels": [0.0] * 500 + [1e12] * 500,
        "copies": [7.0] * 999 + [8.0],
        "infinite": [-math.inf, 1.0, 2.0, 4.0, math.inf, math.inf],
        "single": [3.0],
        None: [1.0, None, 2.0, 5.0, 9.0],
    }
    non_null_values = {
        key: [value for value in values if value is not None]
        for key, values in groups.items()
    }
    expected = {
        key: (statistics.median(values), len(values))
        for key, values in non_null_values.items()
    }
    split_groups = split_groups_by_size(
        create_grouped_values_df(spark, groups), ["key"]
    )
    assert {
        key: (median, count)
        for key, median, count in split_groups.medians("m", F.col("value")).collect()
    } == expected
    with_median_df = (
        split_groups.with_median("m", F.col("value"))
        .rows()
        .groupBy("key", "m")
        .agg(F.count("value"))
    )
    assert {
        key: (median, count) for key, median, count in with_median_df.collect()
    } == expected


def test_window_aggregates_span_slice_boundaries(spark, either_route):
    rng = random.Random(2)
    group_sizes = {"a": 50, "b": 2, "c": 9}
    groups = {
        key: [float(rng.randrange(100)) for _ in range(size)]
        for key, size in group_sizes.items()
    }
    value_col = F.col("value")
    result_df = (
        split_groups_by_size(create_grouped_values_df(spark, groups), ["key"])
        .ordered_by("position")
        .with_trailing(
            4,
            lambda window: {"recent": F.sum(value_col).over(window.rowsBetween(-4, 0))},
        )
        .with_running({"so_far": running_sum(value_col)})
        .with_running({"to_come": running_max(value_col)}, backward=True)
        .rows()
    )
    assert collect_rows(
        result_df, "key", "position", "recent", "so_far", "to_come"
    ) == [
        (
            key,
            i,
            sum(values[max(0, i - 4) : i + 1]),
            sum(values[: i + 1]),
            max(values[i:]),
        )
        for key, values in groups.items()
        for i in range(len(values))
    ]


def test_skewed_group_is_split_across_tasks(spark):
    skewed_df = spark.range(30_000).select(
        F.when(F.col("id") < 15_000, -1).otherwise(F.col("id")).alias("key"), "id"
    )
    settings = {
        GROUP_ROWS_SETTING: "1000",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with session_settings(spark, settings):
        running_sum_df = (
            split_groups_by_size(skewed_df, ["key"])
            .ordered_by("id")
            .with_running({"sum": running_sum(F.col("id"))})
            .rows()
        )
        task_sizes_df = (
            running_sum_df.withColumn("task", F.spark_partition_id())
            .groupBy("task")
            .agg(F.count("sum").alias("rows"))
        )
        assert task_sizes_df.agg(F.max("rows")).first()[0] < 15_000 / 3


@pytest.mark.parametrize(
    ("limit", "join"), [("1000", "BroadcastHashJoin"), ("10", "SortMergeJoin")]
)
def test_lookup_table_is_broadcast_only_within_size_threshold(spark, limit, join):
    df = create_grouped_values_df(spark, {"a": [1.0], None: [2.0], "c": [3.0]})
    lookup_df = spark.createDataFrame(
        [("a", "first"), (None, "unknown")], "key string, label string"
    )
    with session_settings(spark, {BROADCAST_BYTES_SETTING: limit}):
        joined_df = join_lookup(df, lookup_df, ["key"])
    assert join in get_physical_plan(joined_df)
    assert collect_rows(joined_df, "value", "label") == [
        (1.0, "first"),
        (2.0, "unknown"),
        (3.0, None),
    ]


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
@pytest.mark.parametrize(
    ("limit", "has_bitmap"), [("1000000", False), ("8192", True), ("0", False)]
)
def test_sparse_lookup_matches_regular_join(spark, how, limit, has_bitmap):
    join_key = F.nullif(F.col("id") % 5_000, F.lit(7)).alias("key")
    df = spark.range(6_000).select(F.col("id").alias("_page"), join_key.cast("int"))
    lookup_df = spark.range(0, 5_100, 7).select(join_key, F.col("id").alias("label"))
    with session_settings(spark, {BROADCAST_BYTES_SETTING: limit}):
        joined_df = join_sparse_lookup(df, lookup_df, ["key"], how)
    assert ("bitmap_construct_agg" in get_physical_plan(joined_df)) == has_bitmap
    assert joined_df.dtypes[:2] == df.dtypes
    assert sorted(joined_df.collect()) == sorted(
        df.join(lookup_df, "key", how).select(joined_df.columns).collect()
    )


def test_sparse_lookup_avoids_shuffling_most_unmatched_rows(spark, monkeypatch):
    shuffled_row_counts = []
    original_join = joins.join_on_keys

    def join_spy(df, *args, **kwargs):
        shuffled_row_counts.append(df.count())
        return original_join(df, *args, **kwargs)

    monkeypatch.setattr(joins, "join_on_keys", join_spy)
    with session_settings(spark, {BROADCAST_BYTES_SETTING: "16384"}):
        unmatched_df = join_sparse_lookup(
            spark.range(100_000), spark.range(0, 100_000, 50), ["id"], "left_anti"
        )
    assert unmatched_df.count() == 98_000
    assert 2_000 <= sum(shuffled_row_counts) < 4_000


def test_sparse_lookup_does_not_shuffle_bucketed_table(spark, tmp_path):
    spark.range(1_000).write.bucketBy(8, "id").option(
        "path", str(tmp_path / "rows")
    ).saveAsTable("bucketed_rows")
    with session_settings(spark, {BROADCAST_BYTES_SETTING: "0"}):
        unmatched_df = join_sparse_lookup(
            spark.table("bucketed_rows"), spark.range(0, 1_000, 2), ["id"], "left_anti"
        )
    assert "hashpartitioning(_joined_id#" in get_physical_plan(
        unmatched_df
    ) and "hashpartitioning(id#" not in get_physical_plan(unmatched_df)
    assert unmatched_df.count() == 500


def test_connected_components_handles_long_chains(spark):
    nodes = list(range(120))
    random.Random(3).shuffle(nodes)
    chains = [nodes[:80], nodes[80:118], nodes[118:]]
    edges = [
        edge for chain in chains for edge in zip(chain, chain[1:], strict=False)
    ] + [(500, 500)]
    components_df = connected_components(
        spark.createDataFrame(edges, "one long, other long")
    )
    assert collect_rows(components_df) == sorted(
        (node, min(chain)) for chain in chains for node in chain if node != min(chain)
    )


def test_cluster_requires_shared_checkpoint_folder():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_folder(cluster_session)
