"""Join and union helpers. Lookup tables are broadcast only after their size has been measured."""

import math
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from furrow.functions.columns import all_of, make_unique_name
from furrow.scaling.scratch import materialize_as_parquet, truncate_lineage

BROADCAST_BYTES_SETTING = "spark.furrow.maxBroadcastBytes"
DEFAULT_BROADCAST_BYTES = 64 * 1024 * 1024

# The size of the bitmap that `bitmap_construct_agg` builds for each group.
_PAGE_BITS = 32_768
_BITS_PER_KEY = 128


def broadcast_if_small(table: DataFrame) -> DataFrame:
    """Materialize `table` and add a broadcast hint if its size as JSON is within the broadcast threshold.

    A larger table gets a sort-merge join hint, which lets AQE split skewed partitions.
    """
    table = truncate_lineage(table)
    _, size_bytes = _measure_table_size(table)
    return table.hint(
        "broadcast" if size_bytes <= _get_broadcast_threshold(table) else "merge"
    )


def join_on_keys(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    match_nulls: bool = True,
) -> DataFrame:
    """Equi-join on `keys`, preserving the column order of `rows`. The join is null-safe by default."""
    aliases = {key: make_unique_name(f"_joined_{key}", rows.columns) for key in keys}
    key_pairs = [(F.col(key), F.col(alias)) for key, alias in aliases.items()]
    join_condition = all_of(
        left.eqNullSafe(right) if match_nulls else left == right
        for left, right in key_pairs
    )
    return rows.join(table.withColumnsRenamed(aliases), join_condition, how).drop(
        *aliases.values()
    )


def join_lookup(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join a lookup table to `rows`. A small table is broadcast to avoid a shuffle."""
    return join_on_keys(rows, broadcast_if_small(table), keys, how)


def join_sparse_lookup(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join like `join_lookup`, for cases where many `rows` have no match and a second scan is cheaper than a shuffle.

    If the table is too large to broadcast, a Bloom filter of its join keys is broadcast instead, within the same
    threshold, and only rows that pass it are shuffled. With more keys than bits, all rows are shuffled. Null keys never
    match, which lets Spark skip the shuffle for rows that are already bucketed by the join keys.
    """
    table = materialize_as_parquet(table)
    row_count, size_bytes = _measure_table_size(table)
    threshold = _get_broadcast_threshold(table)
    page_count = min(
        math.ceil(row_count * _BITS_PER_KEY / _PAGE_BITS), 8 * threshold // _PAGE_BITS
    )

    def join_table(df: DataFrame) -> DataFrame:
        return join_on_keys(
            df,
            table.hint("broadcast" if size_bytes <= threshold else "merge"),
            keys,
            how,
            match_nulls=False,
        )

    if size_bytes <= threshold or row_count > page_count * _PAGE_BITS:
        return join_table(rows)
    candidates_df, unmatched_df = _split_by_bloom_filter(rows, table, keys, page_count)
    return (
        union_by_name([join_table(candidates_df), unmatched_df])
        if how in ("left", "left_anti")
        else join_table(candidates_df)
    )


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def _get_broadcast_threshold(table: DataFrame) -> int:
    return int(
        table.sparkSession.conf.get(
            BROADCAST_BYTES_SETTING, str(DEFAULT_BROADCAST_BYTES)
        )
    )


def _measure_table_size(table: DataFrame) -> tuple[int, int]:
    """Return the table's row count and its size in bytes when serialized as JSON."""
    row_count, size_bytes = table.agg(
        F.count("*"), F.sum(F.octet_length(F.to_json(F.struct("*"))))
    ).first()
    return row_count, size_bytes or 0


def _split_by_bloom_filter(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], page_count: int
) -> tuple[DataFrame, DataFrame]:
    """Split `rows` into those whose keys may be in `table` and those whose keys are definitely not."""
    key_hash = F.xxhash64(
        *(F.col(key).try_cast(table.schema[key].dataType) for key in keys)
    )
    page = F.shiftrightunsigned(key_hash, 32) % page_count
    bit = F.pmod(key_hash, F.lit(_PAGE_BITS))
    page_col, bitmap_col = (
        make_unique_name(name, rows.columns) for name in ("_page", "_bitmap")
    )

    # Repartition first: a partial bitmap per task and page would be far larger than the keys themselves.
    bits_df = table.select(page.alias(page_col), bit.alias("bit")).repartition(page_col)
    bitmaps_df = bits_df.groupBy(page_col).agg(
        F.bitmap_construct_agg("bit").alias(bitmap_col)
    )
    joined_df = rows.join(F.broadcast(bitmaps_df), page == F.col(page_col), "left")
    is_set = F.coalesce(_is_bit_set(F.col(bitmap_col), bit.cast("int")), F.lit(False))
    return joined_df.filter(is_set).drop(page_col, bitmap_col), joined_df.filter(
        ~is_set
    ).drop(page_col, bitmap_col)


def _is_bit_set(bitmap: Column, bit: Column) -> Column:
    byte = F.conv(F.hex(F.substring(bitmap, F.shiftright(bit, 3) + 1, 1)), 16, 10).cast(
        "int"
    )
    return F.getbit(byte, bit % 8) == 1
