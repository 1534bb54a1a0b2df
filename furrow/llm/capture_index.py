"""Build a globally sorted index of web captures with an external merge sort.

Each task sorts its partition into a run of CDXJ lines, `url_key timestamp {json}`. Sampled splitters range-partition
the key space, and every run is split by range and then into small blocks. One task per range does a k-way merge with a
loser tree. It buffers only one block per run, because blocks arrive in the order in which the merge exhausts their
predecessors (forecasting; Knuth, "The Art of Computer Programming", sections 5.4.1 and 5.4.6).
"""

import math
from bisect import bisect_right
from collections.abc import Iterable, Iterator, Sequence
from itertools import groupby, islice
from string import ascii_lowercase, ascii_uppercase

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from furrow.llm.tasks import Batches, bounded_sample
from furrow.llm.warc import escape_url
from furrow.scaling.scratch import materialize_as_parquet
from furrow.session import get_cpu_bound_partition_count

# Bounds the data collected to the driver and broadcast: a few sampled lines and one summary per range.
MAX_RANGES = 20_000

_SAMPLES_PER_RANGE = 16
_SPLITTER_CHARACTERS = 2_048
_BLOCK_LINES = 128
_BATCH_ROWS = 64
_MERGED_SCHEMA = "range int, rank long, rank_in_key long, line string"
_URL_PATTERN = r"(?s)^(?:[a-z][a-z0-9+.-]*://)?(?:[^/?#@]*@)?(?:www[0-9]*\.)?([^/?#:]*?)\.?(?::(?:80|443)|(:[^/?#]*))?"
_URL_PATTERN += r"(?=[/?#]|\z)([^?#]*)\??([^#]*)"


def url_key(url: Column) -> Column:
    """The sortable form of a URL: `https://www.Example.org/a/?y=2&x=1#top` becomes `org,example)/a?x=1&y=2`."""
    lowercase_url = F.translate(
        escape_url(F.coalesce(url, F.lit(""))), ascii_uppercase, ascii_lowercase
    )
    host, port, path, query = (
        F.regexp_extract(lowercase_url, _URL_PATTERN, group) for group in (1, 2, 3, 4)
    )
    sorted_query = F.nullif(
        F.array_join(F.sort_array(F.split(query, "&")), "&"), F.lit("")
    )
    authority = F.concat(F.array_join(F.reverse(F.split(host, r"\.")), ","), port)
    return F.concat_ws(
        "?",
        F.concat(authority, F.lit(")/"), F.regexp_replace(path, r"^/|/\z", "")),
        sorted_query,
    )


def build_capture_histories(
    records: DataFrame, rows_per_range: int = 500_000
) -> DataFrame:
    """Sort `records` globally by URL key and timestamp, and number the rows.

    `records` has `url`, `fetched_at` as an ISO string, and any other string or numeric columns, as returned by
    `read_records`. The result adds `url_key`, a 14-digit `timestamp`, the global `position`, the `capture_number`
    within the key (both 1-based) and the index `line`, replacing any columns with these names. It is backed by files
    in this sort order. Ties are broken by the other columns as JSON, and duplicate rows are kept. A null URL or
    timestamp sorts like an empty one. Skewed keys are split across merge tasks of roughly `rows_per_range` rows each.
    """
    spark = records.sparkSession
    records = records.drop("url_key", "timestamp", "position", "capture_number", "line")
    timestamp = F.rpad(
        F.regexp_replace(F.coalesce("fetched_at", F.lit("")), "[^0-9]", ""), 14, "0"
    )
    line = F.concat_ws(" ", url_key(F.col("url")), timestamp, F.to_json(F.struct("*")))
    lines = materialize_as_parquet(records.select(line.alias("line")))
    splitters = _compute_splitters(lines, rows_per_range)

    def split_run(batches: Batches) -> Batches:
        run = (line for batch in batches for line in batch["line"].to_pylist())
        schema = pa.schema(
            {
                "range": pa.int32(),
                "follows": pa.string(),
                "lines": pa.list_(pa.string()),
            }
        )
        for blocks in _batched(_split_run_into_blocks(run, splitters), _BATCH_ROWS):
            yield pa.RecordBatch.from_pylist(blocks, schema)

    blocks = lines.sortWithinPartitions("line").mapInArrow(
        split_run, "range int, follows string, lines array<string>"
    )
    blocks = blocks.repartitionById(len(splitters) + 1, "range")
    sorted_blocks = blocks.sortWithinPartitions("follows", F.element_at("lines", -1))
    merged = materialize_as_parquet(
        sorted_blocks.mapInArrow(_merge_range, _MERGED_SCHEMA)
    )

    fields = F.split("line", " ", 3)
    merged = merged.withColumn("url_key", fields[0])
    range_offsets = spark.createDataFrame(_compute_range_offsets(merged))
    key_offset = F.when(
        F.col("url_key") == F.col("open_key"), F.col("open_captures")
    ).otherwise(0)
    return (
        merged.join(F.broadcast(range_offsets), "range")
        .withColumn("record", F.from_json(fields[2], records.schema))
        .select(
            "url_key",
            fields[1].alias("timestamp"),
            (F.col("captures_before") + F.col("rank")).alias("position"),
            (key_offset + F.col("rank_in_key")).alias("capture_number"),
            "record.*",
            "line",
        )
    )


def merge_runs(runs: Sequence[Iterator[str]]) -> Iterator[str]:
    """Merge sorted runs with a loser tree, using one comparison per tree level for each output line."""
    num_runs = len(runs)
    heads = [next(run, None) for run in runs]

    def order_by_head(first: int, second: int) -> tuple[int, int]:
        first_wins = heads[second] is None or (
            heads[first] is not None and heads[first] <= heads[second]
        )
        return (first, second) if first_wins else (second, first)

    losers = [0] * num_runs
    winners = [0] * num_runs + list(range(num_runs))
    for node in range(num_runs - 1, 0, -1):
        winners[node], losers[node] = order_by_head(
            winners[2 * node], winners[2 * node + 1]
        )
    winner = winners[1] if runs else None
    while runs and heads[winner] is not None:
        yield heads[winner]
        heads[winner] = next(runs[winner], None)
        node = winner + num_runs
        while node := node // 2:
            winner, losers[node] = order_by_head(winner, losers[node])


def _batched(items: Iterable, size: int) -> Iterator[list]:
    items = iter(items)
    return iter(lambda: list(islice(items, size)), [])


def _compute_splitters(lines: DataFrame, rows_per_range: int) -> list[str]:
    num_rows = lines.count()
    num_ranges = min(
        MAX_RANGES,
        max(
            get_cpu_bound_partition_count(lines.sparkSession),
            math.ceil(num_rows / rows_per_range),
        ),
    )
    sample = bounded_sample(lines, "line", num_ranges * _SAMPLES_PER_RANGE, num_rows)
    prefixes = sorted(
        prefix
        for (prefix,) in sample.select(
            F.substring("line", 1, _SPLITTER_CHARACTERS)
        ).collect()
    )
    return (
        sorted(
            {prefixes[len(prefixes) * i // num_ranges] for i in range(1, num_ranges)}
        )
        if prefixes
        else []
    )


def _split_run_into_blocks(run: Iterator[str], splitters: list[str]) -> Iterator[dict]:
    """Split a sorted run into blocks. `follows` is the previous block's last line, or empty at the start of a range."""
    for range_id, range_lines in groupby(
        run, lambda line: bisect_right(splitters, line)
    ):
        previous_line = ""
        for lines in _batched(range_lines, _BLOCK_LINES):
            yield {"range": range_id, "follows": previous_line, "lines": lines}
            previous_line = lines[-1]


def _merge_range(batches: Batches) -> Batches:
    """Merge one range's blocks and number the lines. The blocks must be sorted by `follows`."""
    blocks = (
        batch.slice(row, 1).to_pylist()[0]
        for batch in batches
        for row in range(len(batch))
    )
    if (next_block := next(blocks, None)) is None:
        return
    range_id = next_block["range"]

    def take_block_after(line: str) -> list[str]:
        nonlocal next_block
        if next_block is None or next_block["follows"] != line:
            return []
        lines, next_block = next_block["lines"], next(blocks, None)
        return lines

    def iter_run(lines: list[str]) -> Iterator[str]:
        while lines:
            yield from lines
            lines = take_block_after(lines[-1])

    merged = merge_runs(
        [iter_run(lines) for lines in iter(lambda: take_block_after(""), [])]
    )
    histories = groupby(merged, lambda line: line[: line.index(" ")])
    numbered = enumerate(
        (capture for _, history in histories for capture in enumerate(history, 1)), 1
    )
    schema = pa.schema(
        {
            "range": pa.int32(),
            "rank": pa.int64(),
            "rank_in_key": pa.int64(),
            "line": pa.string(),
        }
    )
    for rows in _batched(
        ((range_id, rank, *capture) for rank, capture in numbered),
        _BATCH_ROWS * _BLOCK_LINES,
    ):
        yield pa.record_batch(list(map(list, zip(*rows))), schema=schema)


def _compute_range_offsets(merged: DataFrame) -> pa.Table:
    """For each range, compute the number of preceding captures, the last preceding key and that key's running count."""
    last_rows = (
        merged.groupBy("range")
        .agg(F.max(F.struct("rank", "url_key", "rank_in_key")))
        .collect()
    )
    rows = []
    total = 0
    open_key = None
    open_captures = 0
    for range_id, (num_captures, last_key, last_key_captures) in sorted(last_rows):
        rows.append(
            {
                "range": range_id,
                "captures_before": total,
                "open_key": open_key,
                "open_captures": open_captures,
            }
        )
        total += num_captures
        open_key, open_captures = last_key, last_key_captures + (
            open_captures if last_key == open_key else 0
        )
    types = {
        "range": pa.int32(),
        "captures_before": pa.int64(),
        "open_key": pa.string(),
        "open_captures": pa.int64(),
    }
    return pa.Table.from_pylist(rows, pa.schema(types))
