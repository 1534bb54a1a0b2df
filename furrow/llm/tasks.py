"""Helpers for processing Arrow batches in Python workers."""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from typing import Any, TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from furrow.session import get_cpu_bound_partition_count

Batches = Iterator[pa.RecordBatch]
Built = TypeVar("Built")

PACKED_SCHEMA = "bucket long, records binary"

_ENTRY_OVERHEAD_CHARACTERS = 30
_SLOT_COUNT_DTYPE = np.dtype([("slot", "<u4"), ("count", "<u4")])


def broadcast_factory(
    spark: SparkSession, factory: Callable[..., Built], *args: Any
) -> Callable[[], Built]:
    """Broadcast `args` and return a getter that lazily builds `factory(*args)` in each Python worker.

    A worker builds the object once and reuses it, caches included, across tasks. The caller must ensure that `args`
    are small enough to broadcast.
    """
    broadcast = spark.sparkContext.broadcast({"arguments": args})

    def get_or_create() -> Built:
        worker_state = broadcast.value
        if "built" not in worker_state:
            worker_state["built"] = factory(*worker_state["arguments"])
        return worker_state["built"]

    return get_or_create


class MemoCache(dict):
    """Memoizes a function of a string. The cache is cleared when full, which is cheaper than LRU tracking.

    `capacity` is measured in key characters plus a fixed overhead per entry, so long keys fill it sooner.
    """

    __slots__ = ("_function", "_capacity", "_used")

    def __init__(self, function: Callable[[str], Any], capacity: int = 12_000_000):
        super().__init__()
        self._function = function
        self._capacity = capacity
        self._used = 0

    def __missing__(self, text: str) -> Any:
        if self._used >= self._capacity:
            self.clear()
            self._used = 0
        self._used += len(text) + _ENTRY_OVERHEAD_CHARACTERS
        result = self[text] = self._function(text)
        return result


def make_row_udf(function: Callable, return_type: str) -> Callable[..., Column]:
    """Create an Arrow UDF that converts rows to Python one at a time, to avoid copying a whole batch of long texts."""
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    def apply(*columns: pa.Array) -> pa.Array:
        return pa.array(
            [function(*(value.as_py() for value in row)) for row in zip(*columns)],
            arrow_type,
        )

    apply.__name__ = function.__name__
    return F.arrow_udf(apply, spark_type)


def slice_batches(
    batches: Batches, column: str, target_bytes: int = 2 * 1024 * 1024
) -> Batches:
    """Slice batches to about `target_bytes` of `column`, which must hold binary data or lists of 32-bit numbers."""
    for batch in batches:
        values = batch[column]
        is_list = pa.types.is_list(values.type)
        row_bytes = (
            pc.multiply(pc.list_value_length(values), 4)
            if is_list
            else pc.binary_length(values)
        )
        slice_ids = np.cumsum(row_bytes.fill_null(0).to_numpy()) // target_bytes
        for start, stop in pairwise(
            [*np.flatnonzero(np.diff(slice_ids, prepend=-1)), len(batch)]
        ):
            yield batch.slice(start, stop - start)


def to_blobs(records: np.ndarray, starts: np.ndarray) -> pa.BinaryArray:
    """Serialize records into blobs, split at `starts`. Spark transfers blobs much faster than rows or arrays."""
    offsets = (np.append(starts, len(records)) * records.itemsize).astype(np.int32)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(records.view(np.uint8))]
    return pa.Array.from_buffers(pa.binary(), len(starts), buffers)


def from_blobs(blobs: pa.Array, dtype: np.dtype) -> np.ndarray:
    """Deserialize all blobs into a single array of records."""
    blob_list = pa.ListArray.from_arrays([0, len(blobs)], blobs.cast(pa.binary()))
    return np.frombuffer(pc.binary_join(blob_list, b"")[0].as_buffer(), dtype)


def pack_by_bucket(records: np.ndarray, buckets: np.ndarray) -> pa.RecordBatch:
    """Pack records into one `PACKED_SCHEMA` row per bucket."""
    order = np.argsort(buckets, kind="stable")
    sorted_buckets = buckets[order].astype(np.int64)
    starts = np.flatnonzero(np.diff(sorted_buckets, prepend=-1))
    return pa.record_batch(
        {
            "bucket": sorted_buckets[starts],
            "records": to_blobs(records.take(order), starts),
        }
    )


def count_slots(
    df: DataFrame,
    extract_slots: Callable[[Batches], Iterable[np.ndarray]],
    n_slots: int,
) -> np.ndarray:
    """Count how often `extract_slots` yields each of `n_slots` slot indices across all rows.

    Counts are pre-aggregated per task, then partitioned by slot and merged, so the driver collects one total per slot.
    """
    n_buckets = get_cpu_bound_partition_count(df.sparkSession)

    def pack_counts(counts: np.ndarray) -> pa.RecordBatch:
        slots = np.flatnonzero(counts)
        records = np.empty(len(slots), _SLOT_COUNT_DTYPE)
        records["slot"], records["count"] = slots, counts[slots]
        return pack_by_bucket(records, slots % n_buckets)

    def count_partition(batches: Batches) -> Batches:
        counts = np.zeros(n_slots, np.int64)
        for slots in extract_slots(batches):
            np.add.at(counts, slots, 1)
        yield pack_counts(counts)

    def merge_counts(batches: Batches) -> Batches:
        counts = np.zeros(n_slots, np.int64)
        for batch in batches:
            records = from_blobs(batch["records"], _SLOT_COUNT_DTYPE)
            np.add.at(counts, records["slot"], records["count"].astype(np.int64))
        slots = np.flatnonzero(counts)
        yield pa.record_batch(
            {
                "slots": [slots.astype(np.uint32).tobytes()],
                "counts": [counts[slots].tobytes()],
            }
        )

    partial_counts = df.mapInArrow(count_partition, PACKED_SCHEMA).repartition("bucket")
    totals = np.zeros(n_slots, np.int64)
    for slots, counts in partial_counts.mapInArrow(
        merge_counts, "slots binary, counts binary"
    ).collect():
        totals[np.frombuffer(slots, np.uint32)] += np.frombuffer(counts, np.int64)
    return totals


def uniform_hash(*columns: Column | str) -> Column:
    """Hash `columns` to a deterministic, uniformly distributed value in [0, 1)."""
    return F.shiftrightunsigned(F.xxhash64(*columns), 11) / float(2**53)


def bounded_sample(df: DataFrame, key: str, limit: int, row_count: int) -> DataFrame:
    """Sample up to `limit` rows with the lowest key hashes. Rows are pre-filtered to keep each task's output small."""
    key_hash = uniform_hash(key)
    return (
        df.where(key_hash < (2 * limit + 32) / max(row_count, 1))
        .orderBy(key_hash)
        .limit(limit)
    )
