"""Candidate generation for a Jaccard self-join of word sets, using prefix, length, positional and bitmap filters.

When every set is sorted by ascending word frequency, two similar sets must share a word within short prefixes, and
the position of the first shared word bounds their overlap (Xiao et al., "Efficient Similarity Joins for Near Duplicate
Detection", 2008). Only prefix words therefore need to be shuffled, each as a fixed-size posting with a parity bitmap of
the rest of its set. The symmetric difference of two sets includes all words before their first shared word, plus at
least as many later words as the Hamming distance between these bitmaps.

A DataFrame of sets has `doc_id` and `line`, which identify and order them, plus the `compute_set_signatures` columns.
"""

from collections.abc import Callable, Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from furrow.llm.tasks import (
    PACKED_SCHEMA,
    Batches,
    to_blobs,
    from_blobs,
    slice_batches,
    pack_by_bucket,
    uniform_hash,
)
from furrow.llm.words import mix_bits
from furrow.session import get_cpu_bound_partition_count
from furrow.sources.files import coalesce_record_batches, align_to_schema

# Word frequencies are counted in a fixed number of hash slots. Any consistent word order gives exact results;
# sorting by frequency is only an optimization.
WORD_SLOTS = 2**22
SET_SIGNATURE_SCHEMA = "size int, bitmap_low long, bitmap_high long, prefix binary"

_WORD_BITS, _RARITY_BITS = 36, 8
_SETS_PER_SORT = 2 ** (64 - _WORD_BITS - _RARITY_BITS)

_POSTINGS_PER_BUCKET = 250_000
_MAX_SKEWED_WORDS = 1_000_000
_SAMPLES_PER_CELL = 100
_INITIAL_QUOTA = 4
_NAME = ("doc_id", "line")
_BITMAP = ("bitmap_low", "bitmap_high")
_CANDIDATES_SCHEMA = pa.schema(
    {"word": pa.int32()}
    | dict.fromkeys([*_NAME, "match_doc_id", "match_line", "distance"], pa.int64())
)
_POSTING_DTYPE = np.dtype(
    [
        ("word", "<i4"),
        ("bitmap_low", "<i8"),
        ("bitmap_high", "<i8"),
        ("line", "<i8"),
        ("size", "<i4"),
        ("position", "<i4"),
        ("doc_id", "<i8"),
        ("chunk", "<u2"),
        ("asker_chunk", "<u2"),
        ("asks", "?"),
    ]
)


def hashes_to_slots(hashes: np.ndarray) -> np.ndarray:
    """Map word hashes to their frequency counter slots."""
    return hashes.view(np.int64) & (WORD_SLOTS - 1)


def compute_rarity_ranks(counts: np.ndarray) -> np.ndarray:
    """Return a one-byte, log-scaled frequency rank for each word slot. Rarer words rank lower."""
    return np.minimum(
        5 * np.log2(counts + 1, dtype=np.float32), 2**_RARITY_BITS - 1
    ).astype(np.uint8)


def compute_set_signatures(
    hashes: np.ndarray, lengths: np.ndarray, ranks: np.ndarray, threshold: Fraction
) -> dict:
    """Compute the `SET_SIGNATURE_SCHEMA` columns for non-empty sets, given as concatenated 64-bit word hashes."""
    set_ids = np.repeat(np.arange(len(lengths), dtype=np.uint64), lengths)
    keys = (
        set_ids << _RARITY_BITS | ranks[hashes_to_slots(hashes)]
    ) << _WORD_BITS | hashes & (2**_WORD_BITS - 1)
    set_offsets = np.cumsum(lengths) - lengths
    for key_block in np.split(keys, set_offsets[_SETS_PER_SORT::_SETS_PER_SORT]):
        key_block.sort()
    is_first_occurrence = np.append(True, keys[1:] != keys[:-1])
    keys, sizes = keys[is_first_occurrence], np.add.reduceat(
        is_first_occurrence, set_offsets
    )
    starts = np.cumsum(sizes) - sizes

    prefix_lengths = (
        sizes * (threshold.denominator - threshold.numerator) // threshold.denominator
        + 1
    )
    prefix_set_ids, positions = _expand_counts(prefix_lengths)
    return {
        "size": sizes.astype(np.int32),
        **{
            field: np.bitwise_xor.reduceat(bits, starts)
            for field, bits in _bitmap_bits(keys).items()
        },
        "prefix": to_blobs(
            keys[starts[prefix_set_ids] + positions].astype(np.int32),
            np.flatnonzero(positions == 0),
        ),
    }


class CandidateSearch:
    """Finds candidate matches among earlier sets, a few at a time, to keep work linear for near-duplicate groups.

    Each candidate has the shared `word` and a `distance`, the estimated size of the symmetric difference.
    To handle skew, a word with more than `cell_postings` postings is split into chunks that go to different tasks.
    A cell is the group of postings with the same `(word, chunk, asker_chunk)` key.
    """

    def __init__(self, sets: DataFrame, threshold: Fraction, cell_postings: int):
        self._sets = sets
        self._threshold = threshold
        self._cell_postings = cell_postings
        n_postings = (
            sets.agg(F.sum(F.col("size") * float(1 - threshold) + 1)).first()[0] or 0
        )
        self._buckets = max(
            16 * get_cpu_bound_partition_count(sets.sparkSession),
            int(n_postings / _POSTINGS_PER_BUCKET),
        )
        self._chunks_of = _estimate_chunk_counts(sets, cell_postings)

    def closest(self) -> DataFrame:
        """Return the best earlier candidate that each task finds for a set within a chunk.

        A row with only `word` populated means that some pairs of that word's postings were not compared.
        """
        threshold = self._threshold
        get_chunk_counts = self._chunks_of

        def assign_cells(batch: pa.RecordBatch) -> np.ndarray:
            postings = _build_postings(batch)
            postings["chunk"] = _assign_chunks(postings, get_chunk_counts)
            return postings

        def search(postings: np.ndarray, keys: np.ndarray) -> Batches:
            stops = np.searchsorted(
                keys,
                keys - postings["size"] + _max_match_size(postings, threshold),
                "right",
            )
            pairs = _filter_pairs(
                postings,
                postings,
                np.arange(1, len(keys) + 1),
                stops,
                threshold,
                _INITIAL_QUOTA,
            )
            left_idx, right_idx, distance = np.concatenate(
                [np.empty((3, 0), np.int64), *pairs], axis=1
            )
            is_reversed = _precedes(postings[right_idx], postings[left_idx])
            later_idx, earlier_idx = np.where(
                is_reversed, [left_idx, right_idx], [right_idx, left_idx]
            )
            order = np.lexsort((postings["doc_id"][earlier_idx], distance, later_idx))
            best = order[np.flatnonzero(np.diff(later_idx[order], prepend=-1))]
            yield _build_candidate_batch(
                postings[later_idx[best]], postings[earlier_idx[best]], distance[best]
            )

            is_incomplete = (
                np.bincount(left_idx, minlength=len(keys)) >= _INITIAL_QUOTA
            ) | (postings["chunk"] > 0)
            words = np.unique(postings["word"][is_incomplete])
            yield align_to_schema(len(words), {"word": words}, _CANDIDATES_SCHEMA)

        return self._search_cells(self._sets, assign_cells, search)

    def remaining(
        self, flagged_sets: DataFrame, words: DataFrame, quota: int
    ) -> DataFrame:
        """Return earlier candidates that share one of `words`, for the `flagged_sets` where `is_open` is true.

        Open sets form the probe side and all sets form the indexed side, with one cell per pair of their chunks. A set
        gets up to `quota` candidates per cell, plus a row with null match columns if there may be more.
        """
        threshold = self._threshold
        open_sets = flagged_sets.where("is_open")
        chunk_fns = {
            "chunk": self._chunks_of,
            "asker_chunk": _estimate_chunk_counts(open_sets, self._cell_postings),
        }
        slot_mask = np.zeros(WORD_SLOTS, bool)
        slot_mask[
            words.select(F.pmod("word", F.lit(WORD_SLOTS)))
            .distinct()
            .toArrow()[0]
            .to_numpy()
        ] = True

        def replicate_postings(
            sets: pa.RecordBatch, salt_field: str, replica_field: str
        ) -> np.ndarray:
            """Salt the selected words' postings on `salt_field` and copy them to every chunk of `replica_field`."""
            postings = _build_postings(sets)
            postings = postings[slot_mask[postings["word"] % WORD_SLOTS]]
            postings[salt_field] = _assign_chunks(postings, chunk_fns[salt_field])
            source_idx, chunk_ids = _expand_counts(
                chunk_fns[replica_field](postings["word"])
            )
            postings = postings.take(source_idx)
            postings[replica_field] = chunk_ids
            return postings

        def assign_cells(sets: pa.RecordBatch) -> np.ndarray:
            row_idx, _, prefix_words = _explode_prefixes(sets)
            sets = sets.take(np.unique(row_idx[slot_mask[prefix_words % WORD_SLOTS]]))
            probes = replicate_postings(
                sets.filter(sets["is_open"]), "asker_chunk", "chunk"
            )
            probes["asks"] = True
            return np.concatenate(
                [replicate_postings(sets, "chunk", "asker_chunk"), probes]
            )

        def search(postings: np.ndarray, keys: np.ndarray) -> Batches:
            is_probe = postings["asks"]
            probes = postings[is_probe]
            indexed = postings[~is_probe]
            cell_keys = keys[is_probe] - probes["size"]
            sizes = probes["size"].astype(np.int64)
            starts = np.searchsorted(
                keys[~is_probe],
                cell_keys + sizes * threshold.numerator // threshold.denominator,
            )
            stops = np.searchsorted(
                keys[~is_probe], cell_keys + _max_match_size(probes, threshold), "right"
            )
            match_counts = np.zeros(len(probes), np.int64)
            pairs = _filter_pairs(
                probes, indexed, starts, stops, threshold, quota, only_earlier=True
            )
            for left_idx, right_idx, distance in pairs:
                match_counts[left_idx] += 1
                yield _build_candidate_batch(
                    probes[left_idx], indexed[right_idx], distance
                )
            yield _build_candidate_batch(probes[match_counts == quota])

        return self._search_cells(flagged_sets, assign_cells, search)

    def _search_cells(
        self, sets: DataFrame, assign_cells: Callable, search: Callable
    ) -> DataFrame:
        """Shuffle postings into buckets by cell, then run `search` on each bucket sorted by cell, size and `doc_id`."""
        n_buckets = self._buckets

        def pack_postings(batches: Batches) -> Batches:
            for batch in slice_batches(batches, "prefix"):
                postings = assign_cells(batch)
                yield pack_by_bucket(
                    postings, mix_bits(_compute_cell_keys(postings)) % n_buckets
                )

        def search_bucket(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            postings = np.concatenate(
                [from_blobs(batch["records"], _POSTING_DTYPE) for batch in batches]
            )
            keys = (
                np.unique(_compute_cell_keys(postings), return_inverse=True)[1] << 32
                | postings["size"]
            )
            order = np.lexsort((postings["doc_id"], keys))
            yield from coalesce_record_batches(
                search(postings.take(order), keys[order])
            )

        return (
            sets.mapInArrow(pack_postings, PACKED_SCHEMA)
            .groupBy("bucket")
            .applyInArrow(search_bucket, from_arrow_schema(_CANDIDATES_SCHEMA))
        )


def _estimate_chunk_counts(
    sets: DataFrame, cell_postings: int
) -> Callable[[np.ndarray], np.ndarray]:
    """Return a function mapping words to estimated chunk counts. The estimates affect performance, not correctness."""
    fraction = min(1.0, _SAMPLES_PER_CELL / cell_postings)
    sampled = (
        sets.where(uniform_hash("doc_id", "line") < fraction)
        .select("prefix")
        .mapInArrow(_extract_prefix_words, "word int")
    )
    n_chunks = F.least(
        F.ceil(F.count("*") / (fraction * cell_postings)), F.lit(2**16 - 1)
    )
    skewed = sampled.groupBy("word").agg(n_chunks.alias("chunks")).where("chunks > 1")
    skewed = (
        skewed.orderBy(F.desc("chunks"))
        .limit(_MAX_SKEWED_WORDS)
        .toArrow()
        .sort_by("word")
    )
    skewed_words = np.append(skewed["word"].to_numpy(), 2**31)
    counts = np.append(skewed["chunks"].to_numpy(), 1)

    def get_chunk_counts(words: np.ndarray) -> np.ndarray:
        indices = np.searchsorted(skewed_words, words)
        return np.where(skewed_words[indices] == words, counts[indices], 1)

    return get_chunk_counts


def _expand_counts(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each index `i` repeated `counts[i]` times, and each repeat's zero-based position within its group."""
    group_idx = np.repeat(np.arange(len(counts)), counts)
    return (
        group_idx,
        np.arange(len(group_idx)) - (np.cumsum(counts) - counts)[group_idx],
    )


def _explode_prefixes(
    sets: pa.RecordBatch,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row index, position within the set and 32-bit hash of every prefix word."""
    row_idx, positions = _expand_counts(
        pc.binary_length(sets["prefix"]).to_numpy() // 4
    )
    return row_idx, positions, from_blobs(sets["prefix"], np.int32)


def _extract_prefix_words(batches: Batches) -> Batches:
    return (
        pa.record_batch({"word": from_blobs(batch["prefix"], np.int32)})
        for batch in batches
    )


def _compute_cell_keys(postings: np.ndarray) -> np.ndarray:
    return (
        postings["word"].astype(np.int64) << 16 | postings["chunk"]
    ) << 16 | postings["asker_chunk"]


def _assign_chunks(
    postings: np.ndarray, get_chunk_counts: Callable[[np.ndarray], np.ndarray]
) -> np.ndarray:
    return mix_bits(postings["doc_id"] ^ postings["line"]).view(
        np.int64
    ) % get_chunk_counts(postings["word"])


def _bitmap_bits(words: np.ndarray) -> dict[str, np.ndarray]:
    """Return the single-bit mask of each word in the 128-bit parity bitmap, split into low and high halves."""
    words = words.astype(np.int64)
    bits = 1 << (words & 63)
    high_bits = bits * (words >> 6 & 1)
    return dict(zip(_BITMAP, (bits ^ high_bits, high_bits)))


def _build_postings(sets: pa.RecordBatch) -> np.ndarray:
    """Build one posting per prefix word, with a bitmap that excludes the preceding words."""
    row_idx, positions, words = _explode_prefixes(sets)
    set_records = np.zeros(len(sets), _POSTING_DTYPE)
    for name in (*_NAME, *_BITMAP, "size"):
        set_records[name] = sets[name].to_numpy()
    postings = set_records.take(row_idx)
    postings["word"], postings["position"] = words, positions
    for field, bits in _bitmap_bits(words).items():
        prefix_xor = np.bitwise_xor.accumulate(bits) ^ bits
        postings[field] ^= prefix_xor ^ prefix_xor[np.arange(len(words)) - positions]
    return postings


def _max_match_size(postings: np.ndarray, threshold: Fraction) -> np.ndarray:
    """Return the positional filter's upper bound on match size, assuming the posting's word is the first one shared."""
    positions = postings["position"].astype(np.int64)
    return (
        postings["size"] - positions
    ) * threshold.denominator // threshold.numerator - positions


def _filter_pairs(
    left: np.ndarray,
    right: np.ndarray,
    starts: np.ndarray,
    stops: np.ndarray,
    threshold: Fraction,
    quota: int,
    only_earlier: bool = False,
) -> Iterator[np.ndarray]:
    """Yield the indices of pairs that pass the filters, with a lower bound on the size of their symmetric difference.

    All `left` postings scan their ranges of `right` in lockstep, each stopping after `quota` matches.
    """
    slack = threshold.denominator - threshold.numerator
    scale = threshold.denominator + threshold.numerator
    match_counts = np.zeros(len(left), np.int64)
    max_size = _max_match_size(right, threshold)
    left_idx = np.flatnonzero(starts < stops)
    right_idx = starts[left_idx]
    while len(left_idx):
        size = left["size"][left_idx].astype(np.int64)
        distance = (
            left["position"][left_idx].astype(np.int64) + right["position"][right_idx]
        )
        for field in _BITMAP:
            distance += np.bitwise_count(
                (left[field][left_idx] ^ right[field][right_idx]).view(np.uint64)
            )
        matches = np.flatnonzero(
            (size <= max_size[right_idx])
            & (distance * scale <= (size + right["size"][right_idx]) * slack)
        )
        if only_earlier:
            matches = matches[
                _precedes(right[right_idx[matches]], left[left_idx[matches]])
            ]
        if len(matches):
            yield np.stack([left_idx[matches], right_idx[matches], distance[matches]])
            match_counts[left_idx[matches]] += 1
        is_active = (right_idx + 1 < stops[left_idx]) & (match_counts[left_idx] < quota)
        left_idx = left_idx[is_active]
        right_idx = right_idx[is_active] + 1


def _precedes(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    is_same_document = first["doc_id"] == second["doc_id"]
    return np.where(
        is_same_document,
        first["line"] < second["line"],
        first["doc_id"] < second["doc_id"],
    )


def _build_candidate_batch(
    postings: np.ndarray,
    matches: np.ndarray | None = None,
    distance: np.ndarray | None = None,
) -> pa.RecordBatch:
    columns = {name: postings[name].copy() for name in ("word", *_NAME)}
    if matches is not None:
        columns |= {f"match_{name}": matches[name].copy() for name in _NAME} | {
            "distance": distance
        }
    return align_to_schema(len(postings), columns, _CANDIDATES_SCHEMA)
