"""Exact top-k inner-product search over integer vectors, using a pivot-distance index.

Each vector is keyed by its nearest pivot and its distance to that pivot (Jagadish et al., "iDistance", 2005). Vectors
are range-partitioned by key into shards, one per task, and each shard is split into thin annuli around the pivots. The
triangle inequality gives a lower bound on a query's distance to any vector in an annulus, and therefore an upper bound
on its score.

A query first searches its home shard, which contains its own key. The k-th score found there becomes its pruning
threshold (`floor_score`), and the query is then routed only to shards whose upper bound meets that threshold. Within a
shard, annuli are scanned in descending order of upper bound until the bound falls below the current k-th score.
Queries are shuffled in blocks and are never broadcast.
"""

import math
from collections.abc import Callable
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from furrow.functions.columns import is_finite
from furrow.llm.tasks import Batches, bounded_sample
from furrow.scaling.scratch import materialize_as_parquet
from furrow.session import get_cpu_bound_partition_count
from furrow.storage import create_empty_dataframe

# The directory has at most one row per shard plus one per pivot, so this limits the data sent to every task.
MAX_SHARDS = 200_000

_ANNULUS_ROWS = 256
_QUERY_BLOCK_ROWS = 1_024
_MAX_MATRIX_CELLS = 2_000_000
_KMEANS_ITERATIONS = 8
_ROUNDING_MARGIN = 1e-6
_LOWEST, _HIGHEST = -(2**63), 2**63 - 1
_RING_COLUMNS = ("pivot", "inner", "outer", "max_norm")
_ANNULI_SCHEMA = (
    "shard int, pivot int, inner double, outer double, max_norm double, block binary"
)
_HITS_SCHEMA = "query_id long, vec_id long, score long"


class PivotIndex(NamedTuple):
    """The `pivots`, the materialized `annuli`, and a `directory` with one ring (distance range) per shard and pivot."""

    pivots: np.ndarray
    annuli: DataFrame
    directory: np.ndarray


def quantise(vector: Column | str, scale: int) -> Column:
    """Multiply each component by `scale` and round down. Return null if any component is null, NaN or infinite."""
    is_valid = F.forall(
        vector, lambda component: F.coalesce(is_finite(component), F.lit(False))
    )
    return F.when(
        is_valid,
        F.transform(
            vector, lambda component: F.floor(component.cast("double") * scale)
        ),
    )


def build_index(
    vectors: DataFrame,
    max_pivots: int = 256,
    sample_rows: int = 16_384,
    shard_components: int = 4_000_000,
) -> PivotIndex:
    """Build an index over `vec_id` and `vector`. Pivots are k-means centroids fitted on at most `sample_rows` rows.

    Rows with a null id, vector or component are dropped. Rows are deduplicated by id, keeping the lexicographically
    smallest vector. Shorter vectors are zero-padded. Identical vectors are distributed across shards like any others.
    Other columns are ignored, and empty input produces an empty index.
    """
    spark = vectors.sparkSession
    valid_vectors = materialize_as_parquet(_clean_vectors(vectors))
    num_vectors, dim = valid_vectors.agg(
        F.count("*"), F.greatest(F.max(F.size("vector")), F.lit(1))
    ).first()
    if not num_vectors:
        return PivotIndex(
            np.zeros((0, 1)),
            create_empty_dataframe(spark, _ANNULI_SCHEMA),
            np.zeros((0, 1 + len(_RING_COLUMNS))),
        )
    valid_vectors = _resize_vectors(valid_vectors, dim)
    sample = _to_matrix(
        bounded_sample(valid_vectors, "vec_id", sample_rows, num_vectors)
        .toArrow()["vector"]
        .combine_chunks()
    )
    pivots = _fit_kmeans(
        sample.astype(float),
        min(max_pivots, len(sample), math.ceil(num_vectors / (4 * _ANNULUS_ROWS))),
    )

    def assign_pivots(batches: Batches) -> Batches:
        for batch in batches:
            distances = _compute_distances(
                _to_matrix(batch["vector"]).astype(float), pivots
            )
            batch = batch.append_column(
                "pivot", pa.array(distances.argmin(axis=1), pa.int32())
            )
            yield batch.append_column("distance", pa.array(distances.min(axis=1)))

    keyed_vectors = materialize_as_parquet(
        valid_vectors.mapInArrow(
            assign_pivots, "vec_id long, vector array<long>, pivot int, distance double"
        )
    )
    num_shards = min(
        MAX_SHARDS,
        max(
            get_cpu_bound_partition_count(spark),
            math.ceil(num_vectors * dim / shard_components),
        ),
    )
    sort_keys = ("pivot", "distance", "vec_id")
    sorted_vectors = keyed_vectors.repartitionByRange(
        num_shards, *sort_keys
    ).sortWithinPartitions(*sort_keys)
    annuli = materialize_as_parquet(
        sorted_vectors.withColumn("shard", F.spark_partition_id()).mapInArrow(
            _split_into_annuli, _ANNULI_SCHEMA
        )
    )
    rings = annuli.groupBy("shard", "pivot").agg(
        F.min("inner"), F.max("outer"), F.max("max_norm")
    )
    return PivotIndex(pivots, annuli, np.array(sorted(rings.collect()), float))


def search_top_k(
    index: PivotIndex, queries: DataFrame, k: int = 10, skip_own_id: bool = True
) -> DataFrame:
    """Return up to `k` highest inner products per query: `query_id`, one-based `rank`, `vec_id` and `score`.

    `queries` must have `vec_id` and `vector` and is cleaned like the indexed rows. Ties go to the smaller id.
    `skip_own_id` excludes the row with the query's own id. Scores that overflow 64 bits are clamped.
    """
    if k < 1:
        raise ValueError("k must be at least 1.")
    if not len(index.pivots):
        return _rank_top_k(
            create_empty_dataframe(queries.sparkSession, _HITS_SCHEMA), k
        )
    queries = materialize_as_parquet(
        _resize_vectors(_clean_vectors(queries), index.pivots.shape[1])
    )
    default_threshold = {"floor_score": _LOWEST, "floor_id": _HIGHEST}

    def search_shards(shard_queries: DataFrame, home_shard_only: bool) -> DataFrame:
        probes = shard_queries.mapInArrow(
            _make_query_router(index.pivots, index.directory, home_shard_only),
            "shard int, block binary",
        )
        combined = index.annuli.unionByName(probes, allowMissingColumns=True)
        combined = combined.repartitionById(int(index.directory[-1, 0]) + 1, "shard")
        annuli_first = combined.sortWithinPartitions(F.isnull("pivot"))
        return annuli_first.mapInArrow(
            _make_shard_searcher(index.pivots, k, skip_own_id), _HITS_SCHEMA
        )

    initial_queries = queries.withColumns(
        {name: F.lit(value) for name, value in default_threshold.items()}
    )
    kth_hits = materialize_as_parquet(
        _rank_top_k(search_shards(initial_queries, home_shard_only=True), k)
        .filter(F.col("rank") == k)
        .drop("rank")
    )
    thresholds = kth_hits.select("query_id", "score", "vec_id").toDF(
        "vec_id", *default_threshold
    )
    bounded_queries = queries.join(thresholds, "vec_id", "left")
    bounded_queries = bounded_queries.withColumns(
        {
            name: F.coalesce(name, F.lit(value))
            for name, value in default_threshold.items()
        }
    )
    # The second pass finds every hit that outranks the threshold, so only the k-th hits are kept from the first pass.
    return _rank_top_k(
        kth_hits.unionByName(search_shards(bounded_queries, home_shard_only=False)), k
    )


def _clean_vectors(vectors: DataFrame) -> DataFrame:
    df = vectors.select(
        F.col("vec_id").cast("long"), F.col("vector").cast("array<long>")
    ).dropna()
    return (
        df.filter(~F.exists("vector", F.isnull))
        .groupBy("vec_id")
        .agg(F.min("vector").alias("vector"))
    )


def _resize_vectors(vectors: DataFrame, dim: int) -> DataFrame:
    padding = F.array_repeat(
        F.lit(0).cast("long"), F.greatest(dim - F.size("vector"), F.lit(0))
    )
    return vectors.withColumn("vector", F.slice(F.concat("vector", padding), 1, dim))


def _rank_top_k(hits: DataFrame, k: int) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return hits.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )


def _to_matrix(vectors: pa.ListArray) -> np.ndarray:
    return vectors.flatten().to_numpy().reshape(len(vectors), -1)


def _compute_distances(points: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    squared_distances = (
        (points**2).sum(axis=1)[:, None]
        - 2 * points @ pivots.T
        + (pivots**2).sum(axis=1)
    )
    return np.sqrt(np.maximum(squared_distances, 0))


def _fit_kmeans(sample: np.ndarray, num_clusters: int) -> np.ndarray:
    centroids = sample[:num_clusters].copy()
    for _ in range(_KMEANS_ITERATIONS):
        assignments = _compute_distances(sample, centroids).argmin(axis=1)
        for cluster in np.unique(assignments):
            centroids[cluster] = sample[assignments == cluster].mean(axis=0)
    return centroids


def _split_into_annuli(batches: Batches) -> Batches:
    """Emit one row per annulus. `block` packs one int64 row per vector: its id followed by its components."""
    for batch in batches:
        pivots = batch["pivot"].to_numpy()
        distances = batch["distance"].to_numpy()
        vectors = _to_matrix(batch["vector"])
        rows = np.column_stack([batch["vec_id"].to_numpy(), vectors])
        starts = np.flatnonzero(
            (np.arange(len(pivots)) - np.searchsorted(pivots, pivots)) % _ANNULUS_ROWS
            == 0
        )
        annuli = {
            "shard": batch["shard"].take(starts),
            "pivot": pivots[starts],
            "inner": distances[starts],
            "outer": np.maximum.reduceat(distances, starts),
            "max_norm": np.maximum.reduceat(np.linalg.norm(vectors, axis=1), starts),
            "block": [
                rows[start:stop].tobytes()
                for start, stop in pairwise([*starts, len(rows)])
            ],
        }
        yield pa.record_batch(annuli)


def _compute_upper_bounds(
    queries: np.ndarray, pivots: np.ndarray, rings: np.ndarray
) -> np.ndarray:
    """Compute an upper bound on each query's score in each ring, with a margin for rounding error.

    For x in a ring around p, |q - x| is at least the gap between |q - p| and the ring, and q.x equals
    (|q|^2 + |x|^2 - |q - x|^2) / 2. Also q.x is at most q.p + |q| |x - p|, and at most |q| |x|.
    """
    queries = queries.astype(float)
    pivot_ids, (inner, outer, max_norm) = rings[:, 0].astype(int), rings[:, 1:].T
    norm = np.linalg.norm(queries, axis=1)[:, None]
    pivot_distances = _compute_distances(queries, pivots)[:, pivot_ids]
    gap = np.maximum(np.maximum(inner - pivot_distances, pivot_distances - outer), 0)
    bound = np.minimum(
        (norm**2 + max_norm**2 - gap**2) / 2,
        (queries @ pivots.T)[:, pivot_ids] + norm * outer,
    )
    return (
        np.clip(bound, _LOWEST, norm * max_norm)
        + _ROUNDING_MARGIN * (norm + max_norm + outer) ** 2
    )


def _make_query_router(
    pivots: np.ndarray, directory: np.ndarray, home_shard_only: bool
) -> Callable[[Batches], Batches]:
    """Return a function that routes each query to its home shard, or to every shard whose bound meets its threshold.

    Each query is packed into a block as an int64 row: its id, `floor_score`, `floor_id`, then its components.
    """
    ring_shards = directory[:, 0].astype(np.int32)
    rings = directory[:, 1:]
    shards, shard_offsets = np.unique(ring_shards, return_index=True)
    block_rows = max(1, min(_QUERY_BLOCK_ROWS, _MAX_MATRIX_CELLS // len(directory)))

    def compute_routing_mask(block: np.ndarray) -> np.ndarray:
        if not home_shard_only:
            meets_threshold = (
                _compute_upper_bounds(block[:, 3:], pivots, rings) >= block[:, 1:2]
            )
            return np.logical_or.reduceat(meets_threshold, shard_offsets, axis=1)
        distances = _compute_distances(block[:, 3:].astype(float), pivots)
        midpoint_distances = np.abs(
            distances.min(axis=1)[:, None] - rings[:, 1:3].mean(axis=1)
        )
        home_ring = np.where(
            distances.argmin(axis=1)[:, None] == rings[:, 0], midpoint_distances, np.inf
        ).argmin(axis=1)
        return ring_shards[home_ring][:, None] == shards

    def route(batches: Batches) -> Batches:
        for batch in batches:
            header_columns = (
                batch[name].to_numpy() for name in ("vec_id", "floor_score", "floor_id")
            )
            rows = np.column_stack([*header_columns, _to_matrix(batch["vector"])])
            for block in np.split(rows, range(block_rows, len(rows), block_rows)):
                for shard, is_routed in zip(shards, compute_routing_mask(block).T):
                    if is_routed.any():
                        yield pa.record_batch(
                            {"shard": [shard], "block": [block[is_routed].tobytes()]}
                        )

    return route


def _make_shard_searcher(
    pivots: np.ndarray, k: int, skip_own_id: bool
) -> Callable[[Batches], Batches]:
    """Return a function that buffers a shard's annuli, which must arrive first, and searches them per query block."""
    dim = pivots.shape[1]

    def search(batches: Batches) -> Batches:
        rings, annuli = [], []
        for batch in batches:
            for ring, block in zip(
                batch.select(_RING_COLUMNS).to_pylist(), batch["block"]
            ):
                values = np.frombuffer(block.as_py(), np.int64)
                if ring["pivot"] is not None:
                    rings.append(list(ring.values()))
                    annuli.append(values.reshape(-1, 1 + dim))
                else:
                    queries = values.reshape(-1, 3 + dim)
                    upper_bounds = _compute_upper_bounds(
                        queries[:, 3:], pivots, np.array(rings)
                    )
                    yield _search_annuli(queries, annuli, upper_bounds, k, skip_own_id)

    return search


def _search_annuli(
    queries: np.ndarray,
    annuli: list[np.ndarray],
    upper_bounds: np.ndarray,
    k: int,
    skip_own_id: bool,
) -> pa.RecordBatch:
    """Return each query's top `k` hits that outrank its threshold.

    Annuli are scanned in descending order of upper bound, doubling the number scanned in each round.
    """
    scores = np.repeat(queries[:, 1:2], k, axis=1)
    ids = np.repeat(queries[:, 2:3], k, axis=1)
    scan_rounds = np.log2(
        1 + np.argsort(np.argsort(-upper_bounds, axis=1), axis=1)
    ).astype(int)
    for scan_round in range(scan_rounds.max() + 1):
        should_scan = (scan_rounds == scan_round) & (upper_bounds >= scores[:, -1:])
        if not should_scan.any():
            break
        for annulus_index in np.flatnonzero(should_scan.any(axis=0)):
            rows = np.flatnonzero(
                should_scan[:, annulus_index]
                & (upper_bounds[:, annulus_index] >= scores[:, -1])
            )
            candidate_ids = annuli[annulus_index][:, 0]
            candidate_scores = _inner_products(
                queries[rows, 3:], annuli[annulus_index][:, 1:]
            )
            is_better = (candidate_scores > scores[rows, -1:]) | (
                (candidate_scores == scores[rows, -1:])
                & (candidate_ids < ids[rows, -1:])
            )
            if skip_own_id:
                is_better &= candidate_ids != queries[rows, :1]
            needs_update = is_better.any(axis=1)
            rows = rows[needs_update]
            is_better = is_better[needs_update]
            all_scores = np.hstack(
                [
                    scores[rows],
                    np.where(is_better, candidate_scores[needs_update], _LOWEST),
                ]
            )
            all_ids = np.hstack(
                [ids[rows], np.where(is_better, candidate_ids, _HIGHEST)]
            )
            top_indices = np.lexsort((all_ids, ~all_scores), axis=1)[:, :k]
            scores[rows], ids[rows] = np.take_along_axis(
                all_scores, top_indices, 1
            ), np.take_along_axis(all_ids, top_indices, 1)
    rows, cols = np.nonzero((scores != queries[:, 1:2]) | (ids != queries[:, 2:3]))
    return pa.record_batch(
        {
            "query_id": queries[rows, 0],
            "vec_id": ids[rows, cols],
            "score": scores[rows, cols],
        }
    )


def _inner_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute exact inner products: in float64 if every sum fits in 53 bits, else as Python ints clamped to int64."""
    left_float = left.astype(float)
    right_float = right.astype(float)
    if (
        np.abs(left_float).sum(axis=1).max(initial=0) * np.abs(right_float).max()
        < 2**53
    ):
        return (left_float @ right_float.T).astype(np.int64)
    return np.clip(
        left.astype(object) @ right.astype(object).T, _LOWEST + 1, _HIGHEST
    ).astype(np.int64)
