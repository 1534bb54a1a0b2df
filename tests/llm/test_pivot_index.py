import math

import numpy as np
import pyarrow as pa
import pytest

from furrow.llm import pivot_index
from furrow.llm.pivot_index import build_index, quantise, search_top_k
from furrow.llm.queries import NEAREST_EMBEDDINGS_SQL, nearest_embeddings
from tests.builders import collect_rows
from tests.comparison import assert_tables_equal, run_sql
from tests.llm.corpus import with_clashing_columns


def make_vectors_df(spark, rows):
    schema = pa.schema({"vec_id": pa.int64(), "vector": pa.list_(pa.int64())})
    return spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    )


def brute_force_knn(points, query_ids, k):
    neighbours = []
    for query_id in query_ids:
        ranked = sorted(
            (-int(score), vec_id)
            for vec_id, score in enumerate(points @ points[query_id])
            if vec_id != query_id
        )
        neighbours += [
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(ranked[:k], 1)
        ]
    return neighbours


def clustered(chance):
    return chance.integers(-1000, 1000, (8, 6))[
        chance.integers(0, 8, 9_000)
    ] + chance.integers(-30, 30, (9_000, 6))


def mostly_equal(chance):
    return np.where(
        chance.random((3_000, 1)) < 0.4, 2, chance.integers(-2, 3, (3_000, 4))
    )


def of_all_lengths(chance):
    return (
        chance.normal(size=(3_000, 24)) * chance.lognormal(3, 2, (3_000, 1))
    ).astype(np.int64)


def test_query_matches_reference_sql(spark, archive):
    assert_tables_equal(
        nearest_embeddings(spark, archive), run_sql(NEAREST_EMBEDDINGS_SQL, archive)
    )


@pytest.mark.parametrize("make_points", [clustered, mostly_equal, of_all_lengths])
def test_top_k_matches_brute_force(spark, make_points):
    points = make_points(np.random.default_rng(1))
    vectors_df = make_vectors_df(spark, enumerate(points.tolist()))
    top_k_df = search_top_k(
        build_index(vectors_df), vectors_df.filter("vec_id % 50 = 0"), k=7
    )
    assert collect_rows(top_k_df) == brute_force_knn(
        points, range(0, len(points), 50), k=7
    )


def test_upper_bounds_hold_and_prune_most_annuli_for_clustered_vectors(spark):
    points = clustered(np.random.default_rng(2))
    index = build_index(make_vectors_df(spark, enumerate(points.tolist())))
    annuli = index.annuli.collect()
    queries = points[:100]
    upper_bounds = pivot_index._compute_upper_bounds(
        queries, index.pivots, np.array([annulus[1:5] for annulus in annuli])
    )
    vectors_by_annulus = [
        np.frombuffer(annulus.block, np.int64).reshape(-1, 7)[:, 1:]
        for annulus in annuli
    ]
    assert sum(map(len, vectors_by_annulus)) == len(points)
    assert (
        upper_bounds
        >= np.column_stack(
            [(queries @ vectors.T).max(axis=1) for vectors in vectors_by_annulus]
        )
    ).all()
    assert (upper_bounds >= np.sort(queries @ points.T)[:, -10:-9]).mean() < 0.35


def test_handles_edge_case_rows(spark):
    vectors = [
        (1, [2, 3]),
        (1, [2, 3]),
        (2, [5]),
        (3, []),
        (4, None),
        (5, [1, None]),
        (None, [9, 9]),
        (6, [2**40 + 1, 1]),
    ]
    vectors = with_clashing_columns(make_vectors_df(spark, vectors))
    index = build_index(vectors)
    assert collect_rows(search_top_k(index, vectors.filter("vec_id = 1"))) == [
        (1, 1, 6, 2**41 + 5),
        (1, 2, 2, 10),
        (1, 3, 3, 0),
    ]
    large_magnitude_df = make_vectors_df(
        spark, [(6, [2**20 + 1, 0, 7]), (7, [2**40, 0])]
    )
    assert collect_rows(
        search_top_k(index, large_magnitude_df, 1, skip_own_id=False)
    ) == [
        (6, 1, 6, (2**40 + 1) * (2**20 + 1)),
        (7, 1, 6, 2**63 - 1),
    ]
    assert search_top_k(index, make_vectors_df(spark, [])).isEmpty()
    assert search_top_k(build_index(make_vectors_df(spark, [])), vectors).isEmpty()


def test_only_finite_vectors_are_quantised(spark):
    rows = [([0.5, -0.0001],), ([math.nan],), ([1.0, -math.inf],), ([None],), (None,)]
    results = (
        spark.createDataFrame(rows, "embedding array<float>")
        .select(quantise("embedding", 1024))
        .collect()
    )
    assert [vector for (vector,) in results] == [[512, -1], None, None, None, None]
