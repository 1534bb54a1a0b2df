import random
import re
import string
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from xxhash import xxh64_intdigest

from furrow.llm.queries import simhash_groups
from furrow.llm.simhash import (
    drop_near_duplicates,
    fingerprint_documents,
    link_fingerprints,
    find_near_duplicate_groups,
)
from tests.builders import collect_column, collect_rows
from tests.llm.corpus import documents, read_table_rows, with_clashing_columns


def plain_simhash(text):
    lowered = (text or "").translate(
        str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    )
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = (
        [" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    bit_columns = zip(
        *(f"{xxh64_intdigest(shingle.encode(), 42):064b}" for shingle in shingles)
    )
    return int(
        "0"
        + "".join("01"[2 * bits.count("1") > len(shingles)] for bits in bit_columns),
        2,
    )


def find_component_roots(nodes, edges):
    parent = {node: node for node in nodes}

    def find_root(node):
        while parent[node] != node:
            node = parent[node]
        return node

    for edge in edges:
        min_root, max_root = sorted(map(find_root, edge))
        parent[max_root] = min_root
    return {node: find_root(node) for node in nodes}


def to_signed_int64(fingerprints):
    return np.array(list(fingerprints), np.uint64).view(np.int64).tolist()


def collect_fingerprint_links(spark, fingerprints, *args, **kwargs):
    fingerprints_df = spark.createDataFrame(pa.table({"fingerprint": fingerprints}))
    return link_fingerprints(fingerprints_df, *args, **kwargs).collect()


def test_query_matches_brute_force(spark, archive):
    fingerprints = {
        row["doc_id"]: plain_simhash(row["text"])
        for row in read_table_rows(archive, "documents")
    }
    edges = [
        pair
        for pair in combinations(fingerprints, 2)
        if (fingerprints[pair[0]] ^ fingerprints[pair[1]]).bit_count() <= 3
    ]
    expected = [
        (doc_id, f"{fingerprints[doc_id]:016x}", component_id)
        for doc_id, component_id in find_component_roots(fingerprints, edges).items()
    ]
    assert collect_rows(simhash_groups(spark, archive)) == sorted(expected)


def test_fingerprints_match_reference_for_edge_case_texts(spark):
    texts = [None, "", " \t\n", "One", "one TWO", "a b c d", "É\xa0é\x0bx\x1cy\x0c z"]
    texts.append("a b c " * 5_000 + "x y " * 9_000)
    fingerprints = collect_column(
        fingerprint_documents(documents(spark, texts)), "fingerprint", "doc_id"
    )
    assert fingerprints == to_signed_int64(map(plain_simhash, texts))


@pytest.mark.parametrize(
    ("max_distance", "segments", "bucket_rows"),
    [(3, 2, 512), (3, 2, 2), (3, 4, 3), (5, 2, 512)],
)
def test_connected_components_match_brute_force(
    spark, max_distance, segments, bucket_rows
):
    rng = random.Random(bucket_rows)
    fingerprints = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(10))]
    for _ in range(600):
        fingerprints.append(
            rng.choice(fingerprints)
            ^ sum(1 << bit for bit in rng.sample(range(64), rng.randrange(1, 8)))
        )
    fingerprints = to_signed_int64(set(fingerprints))
    reference_edges = [
        pair
        for pair in combinations(fingerprints, 2)
        if ((pair[0] ^ pair[1]) % 2**64).bit_count() <= max_distance
    ]
    edges = collect_fingerprint_links(
        spark, fingerprints, max_distance, segments, bucket_rows
    )
    assert find_component_roots(fingerprints, edges) == find_component_roots(
        fingerprints, reference_edges
    )


def test_dense_cluster_produces_few_edges(spark):
    fingerprints = [
        sum(1 << bit for bit in bits)
        for n_bits in (1, 2, 3)
        for bits in combinations(range(24), n_bits)
    ]
    edges = collect_fingerprint_links(spark, fingerprints)
    assert set(find_component_roots(fingerprints, edges).values()) == {1}
    assert len(edges) < 10 * len(fingerprints)


def test_handles_edge_case_rows(spark):
    docs = [
        (7, "the same three words"),
        (3, "THE same  three\nwords"),
        (None, "the same three words"),
    ]
    docs += [(5, None), (4, ""), (9, "alone"), (9, "alone")]
    docs = with_clashing_columns(documents(spark, docs))
    expected_groups = [(None, 3), (3, 3), (4, 4), (5, 4), (7, 3), (9, 9), (9, 9)]
    assert (
        collect_rows(find_near_duplicate_groups(docs), "doc_id", "component_id")
        == expected_groups
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert (deduplicated_df.columns, collect_column(deduplicated_df, "doc_id")) == (
        docs.columns,
        [None, 3, 4, 9, 9],
    )
    assert drop_near_duplicates(documents(spark, [])).isEmpty()
