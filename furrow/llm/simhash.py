"""Near-duplicate document detection using SimHash fingerprints and multi-index hashing.

If two fingerprints differ in at most d bits and are split into m segments, some segment differs in at most d // m bits.
Each segment is therefore indexed in a hash table, each fingerprint probes the Hamming ball of that radius around its
segments, and every candidate is verified against the full Hamming distance. See Norouzi, Punjani and Fleet, "Fast
Search in Hamming Space with Multi-Index Hashing" (2012).
"""

from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from furrow.llm.expressions import utf8_bytes
from furrow.llm.tasks import Batches, slice_batches, make_row_udf
from furrow.scaling.components import connected_components
from furrow.scaling.joins import broadcast_if_small, join_lookup, join_sparse_lookup
from furrow.scaling.scratch import materialize_as_parquet

SHINGLE_WORDS = 3
MAX_DISTANCE = 3

_HASH_SEED = 42
_BUCKET_KEYS = ["segment", "key"]


def fingerprint_documents(
    documents: DataFrame, shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Return each row's `doc_id` and 64-bit `fingerprint`, the strict bitwise majority of its shingle hashes.

    Text is split on ASCII whitespace, and only A-Z are lowercased. Repeated shingles count each time. Text shorter
    than a shingle is treated as one shingle. Null text and text with no words have a fingerprint of zero.
    """

    def compute_simhash(text: bytes) -> int:
        words = text.lower().split()
        shingles = map(
            b" ".join,
            zip(*(words[offset:] for offset in range(min(shingle_words, len(words))))),
        )
        hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(_HASH_SEED)), "<u8")
        bit_counts = (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint32)
        )
        return int(np.packbits(bit_counts > len(hashes) // 2).view("<i8")[0])

    return documents.select(
        "doc_id",
        make_row_udf(compute_simhash, "long")(utf8_bytes()).alias("fingerprint"),
    )


def link_fingerprints(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    n_segments: int = 2,
    rows_per_chunk: int = 512,
) -> DataFrame:
    """Return edges between distinct fingerprints with the same connectivity as all pairs within `max_distance` bits.

    Skewed hash buckets are salted into chunks of about `rows_per_chunk` rows, which go to different tasks. Each task
    reduces its verified edges to a spanning forest, so a dense group yields about as many edges as it has members.
    """
    if n_segments not in (2, 4, 8):
        raise ValueError("A fingerprint is cut into 2, 4 or 8 segments.")
    width = 64 // n_segments
    keys = [
        F.shiftrightunsigned("fingerprint", start).bitwiseAND(2**width - 1)
        for start in range(0, 64, width)
    ]
    entries = fingerprints.select(
        "fingerprint", F.posexplode(F.array(*keys)).alias(*_BUCKET_KEYS)
    )

    chunk_counts = entries.groupBy(*_BUCKET_KEYS).agg(
        F.ceil(F.count("*") / rows_per_chunk).alias("chunks")
    )
    skewed_buckets = broadcast_if_small(chunk_counts.filter("chunks > 1"))
    n_chunks = F.coalesce("chunks", F.lit(1))
    index = materialize_as_parquet(
        entries.join(skewed_buckets, _BUCKET_KEYS, "left")
        .groupBy(
            *_BUCKET_KEYS, F.pmod(F.xxhash64("fingerprint"), n_chunks).alias("chunk")
        )
        .agg(F.collect_list("fingerprint").alias("members"))
    )

    # Hamming distance is symmetric, so only the larger key of each pair needs to probe the smaller.
    probes = (
        entries.withColumn(
            "flip", F.explode(F.lit(_hamming_ball(width, max_distance // n_segments)))
        )
        .filter("key ^ flip <= key")
        .selectExpr("fingerprint", "segment", "key ^ flip AS key")
        .join(skewed_buckets, _BUCKET_KEYS, "left")
        .select(
            "fingerprint",
            *_BUCKET_KEYS,
            F.explode(F.sequence(F.lit(0), n_chunks - 1)).alias("chunk")
        )
    )
    query = F.col("fingerprint")
    neighbors = F.filter(
        "members",
        lambda member: F.bit_count(member.bitwiseXOR(query)).between(1, max_distance),
    )
    matches = (
        probes.join(index, [*_BUCKET_KEYS, "chunk"])
        .select(query, neighbors.alias("near"))
        .filter(F.size("near") > 0)
    )
    return matches.mapInArrow(
        _reduce_to_spanning_links, "fingerprint long, linked long"
    )


def find_near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each row's `doc_id`, `fingerprint` and `component_id`, the minimum id in its near-duplicate component.

    Text is never truncated. Null and empty texts have a fingerprint of zero and are matched like any other. There is
    one output row per input row, so empty input gives empty output. Rows with a null id are matched too, but nulls are
    ignored when choosing the minimum id. Tied fingerprint bits are zero. Other columns are ignored.
    """
    fingerprinted = materialize_as_parquet(
        fingerprint_documents(documents, shingle_words)
    )
    distinct_fingerprints = materialize_as_parquet(
        fingerprinted.groupBy("fingerprint").agg(
            F.min("doc_id").alias("least_id"), F.count("*").alias("copies")
        )
    )
    root_edges = connected_components(
        link_fingerprints(distinct_fingerprints, max_distance)
    )
    roots = root_edges.union(root_edges.select("root", "root").distinct()).toDF(
        "fingerprint", "root"
    )
    group_members = materialize_as_parquet(
        distinct_fingerprints.join(roots, "fingerprint", "left")
        .filter("copies > 1 OR root IS NOT NULL")
        .select(
            "fingerprint", "least_id", F.coalesce("root", "fingerprint").alias("root")
        )
    )
    component_ids = group_members.groupBy("root").agg(
        F.min("least_id").alias("component_id")
    )
    components = join_lookup(group_members, component_ids, ["root"]).select(
        "fingerprint", "component_id"
    )
    return join_lookup(fingerprinted, components, ["fingerprint"]).withColumn(
        "component_id", F.coalesce("component_id", "doc_id")
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep the document with the minimum id in each near-duplicate group, with all columns unchanged.

    Rows that share an id count as one document and are all kept if that id is the minimum of any of their groups.
    Rows with a null id are always kept.
    """
    groups = find_near_duplicate_groups(documents, shingle_words, max_distance)
    is_duplicate = F.bool_and(F.col("doc_id") != F.col("component_id"))
    duplicate_ids = (
        groups.groupBy("doc_id")
        .agg(is_duplicate.alias("is_copy"))
        .filter("is_copy")
        .select("doc_id")
    )
    return join_sparse_lookup(documents, duplicate_ids, ["doc_id"], "left_anti")


def _hamming_ball(width: int, radius: int) -> np.ndarray:
    """Return all `width`-bit masks with at most `radius` bits set."""
    bit_combinations = (
        bits
        for n_bits in range(radius + 1)
        for bits in combinations(range(width), n_bits)
    )
    return np.array(
        [sum(1 << bit for bit in bits) for bits in bit_combinations], np.int64
    )


def _reduce_to_spanning_links(batches: Batches) -> Batches:
    """Reduce each batch's edges to a spanning forest that links every fingerprint to the minimum of its component."""
    for batch in slice_batches(batches, "near"):
        neighbors = batch["near"]
        sources = np.repeat(
            batch["fingerprint"].to_numpy(), neighbors.value_lengths().to_numpy()
        )
        nodes, edges = np.unique(
            np.concatenate([sources, neighbors.flatten().to_numpy()]),
            return_inverse=True,
        )
        edges = edges.reshape(2, -1)
        root = np.arange(len(nodes))
        while edges.size:
            np.minimum.at(root, edges.max(axis=0), edges.min(axis=0))
            while (root[root] != root).any():
                root = root[root]
            edges = root[edges]
            edges = edges[:, edges[0] != edges[1]]
        is_non_root = nodes[root] != nodes
        yield pa.record_batch(
            {"fingerprint": nodes[is_non_root], "linked": nodes[root[is_non_root]]}
        )
