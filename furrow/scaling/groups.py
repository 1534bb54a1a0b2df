"""Exact window computations over skewed groups.

A window function processes each group in a single task. That is the cheapest plan for typical groups, but it does not
scale when one sensor or file holds a third of all rows. Group sizes are therefore counted first from the key columns:

* Small groups are shuffled once, into partitions sized by the row count, and every later step is a plain window.
* Large groups are spread across tasks. Their statistics use partial aggregation and are joined back. For
  order-dependent steps they are range-partitioned into slices, and each slice gets boundary data from its neighbours.

Both paths produce the same rows. If there are no large groups, the plan contains only the plain windows.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from furrow.functions.columns import named
from furrow.scaling.joins import broadcast_if_small, join_on_keys, join_lookup
from furrow.scaling.partitions import (
    deduplicate_rows,
    compute_partition_count,
    repartition_by_keys,
    sized_shuffles,
)
from furrow.scaling.scratch import truncate_lineage
from furrow.session import get_cpu_bound_partition_count

GROUP_ROWS_SETTING = "spark.furrow.maxGroupRows"
DEFAULT_GROUP_ROWS = 500_000

_SLICE = "_slice"
_SLICES_PER_PARTITION = 4

# A quantile sketch has a relative rank error of at most 1 / accuracy, so these two quantiles always bound the median.
_MEDIAN_BOUND_PERCENTILES = [0.495, 0.505]
_MEDIAN_BOUND_ACCURACY = 1_000


@dataclass(frozen=True)
class GroupSizeStats:
    """A table's row count, plus the keys and total row count of the groups that are too large for one task."""

    keys: tuple[str, ...]
    row_count: int
    large_keys: DataFrame | None = None
    large_rows: int = 0

    @classmethod
    def take(cls, df: DataFrame, keys: Sequence[str]) -> GroupSizeStats:
        """Eagerly compute group size statistics for `df`."""
        max_group_rows = int(
            df.sparkSession.conf.get(GROUP_ROWS_SETTING, str(DEFAULT_GROUP_ROWS))
        )
        large_key = F.when(F.col("count") > max_group_rows, F.struct(*keys)).alias(
            "key"
        )
        sizes_df = truncate_lineage(
            df.groupBy(*keys)
            .count()
            .groupBy(large_key)
            .agg(F.sum("count").alias("count"))
        )
        is_large = F.col("key").isNotNull()
        row_count, large_row_count = sizes_df.agg(
            F.sum("count"), F.sum(F.when(is_large, F.col("count")))
        ).first()
        if not large_row_count:
            return cls(tuple(keys), row_count or 0)
        return cls(
            tuple(keys),
            row_count,
            broadcast_if_small(sizes_df.filter(is_large).select("key.*")),
            large_row_count,
        )

    @property
    def has_large_groups(self) -> bool:
        """Whether any group needs the large-group path, which reads its input more than once."""
        return self.large_keys is not None

    def divide(self, df: DataFrame) -> tuple[DataFrame, DataFrame | None]:
        """Return the small-group rows and the large-group rows (None if there are no large groups)."""
        if not self.has_large_groups:
            return df, None
        small_df, large_df = (
            join_on_keys(df, self.large_keys, self.keys, how)
            for how in ("left_anti", "left_semi")
        )
        return small_df, large_df

    def split(self, df: DataFrame) -> Groups:
        """Split `df` by group size. Its groups must not be much larger than those that were counted."""
        small_df, large_df = self.divide(df)
        return Groups(
            self.keys,
            repartition_by_keys(small_df, self.row_count, *self.keys),
            large_df,
            self.large_rows,
        )


def split_groups_by_size(
    df: DataFrame, keys: Sequence[str], sized_by: DataFrame | None = None
) -> Groups:
    """Split `df` into small and large groups. If it is costly to compute, pass its unfiltered source as `sized_by`."""
    return GroupSizeStats.take(df if sized_by is None else sized_by, keys).split(df)


@dataclass(frozen=True)
class Groups:
    """A table split into small-group rows and, if there are any, large-group rows."""

    keys: tuple[str, ...]
    small: DataFrame
    large: DataFrame | None = None
    large_rows: int = 0

    def rows(self) -> DataFrame:
        """Return the union of the small and large groups."""
        return self.small if self.large is None else self.small.unionByName(self.large)

    def shrink(self, transform: Callable[[DataFrame], DataFrame]) -> Groups:
        """Apply a filter or aggregation that preserves the keys. Small groups need no additional shuffle."""
        with sized_shuffles(self.small.sparkSession, self.large_rows):
            large_df = (
                None if self.large is None else truncate_lineage(transform(self.large))
            )
        return replace(self, small=transform(self.small), large=large_df)

    def distinct(self) -> Groups:
        """Deduplicate rows. Small groups reuse the sort that their windows already require."""
        non_key_cols = [
            (dtype == "string", name)
            for name, dtype in self.small.dtypes
            if name not in self.keys
        ]
        sort_cols = [
            named(name)
            for _, name in sorted(non_key_cols, key=lambda column: column[0])
        ]
        window = Window.partitionBy(*self.keys).orderBy(*sort_cols)
        is_first = F.rank().over(window) == F.row_number().over(window)
        small_df = (
            self.small.withColumn("_is_first", is_first)
            .filter("_is_first")
            .drop("_is_first")
        )
        large_df = (
            None
            if self.large is None
            else truncate_lineage(deduplicate_rows(self.large, self.large_rows))
        )
        return replace(self, small=small_df, large=large_df)

    def subdivide(
        self, key: str, transform: Callable[[DataFrame], DataFrame] = lambda df: df
    ) -> Groups:
        """Add `key` to the grouping keys, after an optional row-wise `transform` that derives the column."""
        large_df = None if self.large is None else transform(self.large)
        return replace(
            self, keys=(*self.keys, key), small=transform(self.small), large=large_df
        )

    def led_by_hash(self, name: str) -> Groups:
        """Add a hash of the keys as the first key. Sorting is fastest when the first column distinguishes groups."""
        hashed_groups = self.subdivide(
            name, lambda df: df.withColumn(name, F.xxhash64(*self.keys))
        )
        return replace(hashed_groups, keys=(name, *self.keys))

    def with_aggregates(
        self, aggregates: Mapping[str, Column], per: Sequence[str] = ()
    ) -> Groups:
        """Add aggregates over each row's group, optionally subdivided by the `per` columns."""
        keys = [*self.keys, *per]
        window = Window.partitionBy(*keys)
        small_df = self.small.withColumns(
            {name: aggregate.over(window) for name, aggregate in aggregates.items()}
        )
        if self.large is None:
            return replace(self, small=small_df)
        totals_df = self.large.groupBy(*keys).agg(
            *(aggregate.alias(name) for name, aggregate in aggregates.items())
        )
        return replace(
            self, small=small_df, large=join_lookup(self.large, totals_df, keys)
        )

    def with_median(self, name: str, value_col: Column) -> Groups:
        """Add a column with the exact median of each row's group."""
        small_df = self.small.withColumn(
            name, F.median(value_col).over(Window.partitionBy(*self.keys))
        )
        if self.large is None:
            return replace(self, small=small_df)
        medians_df = self._large_medians(name, value_col).drop("count")
        return replace(
            self, small=small_df, large=join_lookup(self.large, medians_df, self.keys)
        )

    def medians(self, name: str, value_col: Column) -> DataFrame:
        """Return the keys, exact median and non-null `count` of each group, omitting all-null groups."""
        sorted_values = F.sort_array(F.collect_list(value_col))
        last_index = F.size("_ordered") - 1
        lower, upper = (
            F.get("_ordered", F.shiftright(index, 1))
            for index in (last_index, last_index + 1)
        )
        medians_df = (
            self.small.filter(value_col.isNotNull())
            .groupBy(*self.keys)
            .agg(sorted_values.alias("_ordered"))
            .select(
                *self.keys,
                _midpoint(lower, upper).alias(name),
                F.size("_ordered").cast("long").alias("count"),
            )
        )
        return (
            medians_df
            if self.large is None
            else medians_df.unionByName(self._large_medians(name, value_col))
        )

    def _large_medians(self, name: str, value_col: Column) -> DataFrame:
        bounds_df = self.large.groupBy(*self.keys).agg(
            approx_median_bounds(value_col).alias("_bracket")
        )
        return compute_exact_medians(self.large, bounds_df, self.keys, name, value_col)

    def ordered_by(self, *sort_cols: str) -> OrderedGroups:
        """Order each group, nulls first. Rows that tie on all `sort_cols` stay in the same slice."""
        if self.large is None:
            return OrderedGroups(self.keys, sort_cols, self.small)
        spark = self.large.sparkSession
        slice_count = _SLICES_PER_PARTITION * max(
            get_cpu_bound_partition_count(spark),
            compute_partition_count(spark, self.large_rows),
        )
        partitioned_df = self.large.repartitionByRange(
            slice_count, *self.keys, *map(named, sort_cols)
        )
        # Range bounds are sampled, so checkpoint to keep the slice ids stable across reads.
        sliced_df = truncate_lineage(
            partitioned_df.withColumn(_SLICE, F.spark_partition_id())
        )
        return OrderedGroups(
            self.keys, sort_cols, self.small, sliced_df, self.large_rows
        )


def approx_median_bounds(value_col: Column) -> Column:
    """Return an aggregate expression for tight lower and upper bounds on the median."""
    return F.percentile_approx(
        value_col, _MEDIAN_BOUND_PERCENTILES, _MEDIAN_BOUND_ACCURACY
    )


def compute_exact_medians(
    df: DataFrame,
    bounds_df: DataFrame,
    keys: Sequence[str],
    name: str,
    value_col: Column,
) -> DataFrame:
    """Compute the exact median and non-null `count` of each group with `approx_median_bounds` in `_bracket`.

    Counts the occurrences of each value and finds the one or two values where the cumulative count crosses half the
    total. Moving values towards the median does not change it, so values outside the bounds are clamped to them. That
    leaves about one percent of the values to shuffle and rank.
    """
    values_df = df.select(*keys, value_col.alias("_number")).filter(
        "_number IS NOT NULL"
    )
    clamped_value = F.expr("least(greatest(_number, _bracket[0]), _bracket[1])")
    values_df = join_lookup(
        values_df, bounds_df.select(*keys, "_bracket"), keys, "inner"
    )
    value_counts_df = values_df.groupBy(*keys, clamped_value.alias("_number")).count()
    cumulative_df = (
        split_groups_by_size(truncate_lineage(value_counts_df), keys)
        .with_aggregates({"_total": F.sum("count")})
        .ordered_by("_number")
        .with_running({"_through": running_sum(F.col("count"))})
        .rows()
    )
    middle_values_df = cumulative_df.filter(
        "2 * _through >= _total AND 2 * (_through - count) <= _total"
    )
    median = _midpoint(F.min("_number"), F.max("_number"))
    return middle_values_df.groupBy(*keys).agg(
        median.alias(name), F.max("_total").alias("count")
    )


def _midpoint(lower: Column, upper: Column) -> Column:
    return lower / 2 + upper / 2


class RunningAggregate(NamedTuple):
    """A running aggregate and the function that merges two of its partial results."""

    column: Column
    aggregate: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]


def running_sum(column: Column) -> RunningAggregate:
    """Return a running sum that ignores nulls."""
    return RunningAggregate(
        column, F.sum, lambda left, right: F.coalesce(left + right, left, right)
    )


def running_max(column: Column) -> RunningAggregate:
    """Return a running maximum that ignores nulls."""
    return RunningAggregate(column, F.max, F.greatest)


def running_min(column: Column) -> RunningAggregate:
    """Return a running minimum that ignores nulls."""
    return RunningAggregate(column, F.min, F.least)


@dataclass(frozen=True)
class OrderedGroups:
    """Groups with a sort order. Large groups are range-partitioned into numbered slices."""

    keys: tuple[str, ...]
    order: tuple[str, ...]
    small: DataFrame
    sliced: DataFrame | None = None
    sliced_rows: int = 0

    def rows(self) -> DataFrame:
        """Return the union of the small and large groups."""
        return (
            self.small
            if self.sliced is None
            else self.small.unionByName(self.sliced.drop(_SLICE))
        )

    def aggregated(self, per: str, *aggregates: Column) -> DataFrame:
        """Aggregate by the grouping keys and the `per` column. Small groups need no additional shuffle."""
        small_df = self.small.groupBy(*self.keys, per).agg(*aggregates)
        return (
            small_df
            if self.sliced is None
            else small_df.unionByName(
                self.sliced.groupBy(*self.keys, per).agg(*aggregates)
            )
        )

    def with_trailing(
        self, lookback: int, build_columns: Callable[[WindowSpec], dict[str, Column]]
    ) -> OrderedGroups:
        """Add window columns that use at most `lookback` preceding rows, such as a lag or a moving average."""
        small_df = self.small.withColumns(build_columns(self._window()))
        if self.sliced is None:
            return replace(self, small=small_df)
        # A slice may hold only one row of a group, so copy its last rows to each of the next `lookback` slices.
        target_slices = F.sequence(F.col(_SLICE) + 1, F.col(_SLICE) + lookback)
        overlap_df = (
            self.sliced.withColumn(
                "_from_end", F.row_number().over(self._window(_SLICE, backward=True))
            )
            .filter(F.col("_from_end") <= lookback)
            .withColumn(_SLICE, F.explode(target_slices))
        )
        sliced_df = (
            self._by_slice(
                self.sliced.unionByName(overlap_df, allowMissingColumns=True)
            )
            .withColumns(build_columns(self._window(_SLICE)))
            .filter(F.col("_from_end").isNull())
            .drop("_from_end")
        )
        return replace(self, small=small_df, sliced=sliced_df)

    def with_running(
        self, aggregates: Mapping[str, RunningAggregate], backward: bool = False
    ) -> OrderedGroups:
        """Add running aggregates from a group's first row (last if `backward`) through the current row and its ties."""

        def build_columns(window: WindowSpec) -> dict[str, Column]:
            return {
                name: spec.aggregate(spec.column).over(window)
                for name, spec in aggregates.items()
            }

        small_df = self.small.withColumns(
            build_columns(self._window(backward=backward))
        )
        if self.sliced is None:
            return replace(self, small=small_df)
        slice_aggregates = build_columns(self._window(_SLICE, backward=backward))
        sliced_df = (
            self._by_slice(
                join_lookup(
                    self.sliced,
                    self._carried(aggregates, backward),
                    [*self.keys, _SLICE],
                )
            )
            .withColumns(
                {
                    name: spec.combine(F.col("_carried")[name], slice_aggregates[name])
                    for name, spec in aggregates.items()
                }
            )
            .drop("_carried")
        )
        return replace(self, small=small_df, sliced=sliced_df)

    def _carried(
        self, aggregates: Mapping[str, RunningAggregate], backward: bool
    ) -> DataFrame:
        """Compute the aggregates over all preceding slices for each slice of each group."""
        slice_totals_df = self.sliced.groupBy(*self.keys, _SLICE).agg(
            *(
                spec.aggregate(spec.column).alias(name)
                for name, spec in aggregates.items()
            )
        )
        preceding_window = (
            Window.partitionBy(*self.keys)
            .orderBy(F.desc(_SLICE) if backward else F.asc(_SLICE))
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        prefix_aggregates = F.struct(
            *(
                spec.aggregate(F.col(name)).over(preceding_window).alias(name)
                for name, spec in aggregates.items()
            )
        )
        return slice_totals_df.select(
            *self.keys, _SLICE, prefix_aggregates.alias("_carried")
        )

    def _by_slice(self, df: DataFrame) -> DataFrame:
        return repartition_by_keys(df, self.sliced_rows, *self.keys, _SLICE)

    def _window(self, *extra_keys: str, backward: bool = False) -> WindowSpec:
        sort_cols = [
            named(name).desc() if backward else named(name) for name in self.order
        ]
        return Window.partitionBy(*self.keys, *extra_keys).orderBy(*sort_cols)
