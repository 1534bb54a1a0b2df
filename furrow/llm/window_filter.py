"""A Bloom filter over the word n-grams (windows) of a set of passages, used to discard texts that contain none of them.

It uses a few bytes per window, compared with thousands for an automaton. There are no false negatives; a saturated
filter only raises the false positive rate. Texts and passages are bytes, with words delimited by ASCII whitespace.
"""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from furrow.llm.tasks import Batches, slice_batches
from furrow.llm.words import hash_words, mix_bits, find_word_bounds

# Cap the filter size because it is collected and broadcast. This is enough for about ten million windows.
MAX_FILTER_BYTES = 32 * 1024 * 1024

_NUM_PROBES = 8
_CHUNK_BYTES = 256 * 1024


def filter_candidate_texts(
    texts: DataFrame,
    passages: DataFrame,
    normalise: Callable[[bytes], bytes],
    window_words: int,
    filter_bytes: int,
) -> DataFrame:
    """Return the texts that may contain `window_words` consecutive words of a passage, or all of a shorter passage.

    Both DataFrames must have a non-null binary `text` column, which is compared after applying `normalise`. The Bloom
    filter size is `filter_bytes`, capped at `MAX_FILTER_BYTES`.
    """
    num_cells = max(1, min(filter_bytes, MAX_FILTER_BYTES) // 8)

    def iter_hashed_batches(
        batches: Batches,
    ) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
        for batch in slice_batches(batches, "text", _CHUNK_BYTES):
            yield batch, *_hash_text_words(
                list(map(normalise, batch["text"].to_pylist()))
            )

    def emit_filter_bits(batches: Batches) -> Batches:
        for _, word_hashes, text_indices in iter_hashed_batches(batches):
            lengths = np.minimum(np.bincount(text_indices), window_words)[text_indices]
            for length in np.unique(lengths).tolist():
                hashes, _ = _hash_windows(
                    word_hashes[lengths == length],
                    text_indices[lengths == length],
                    length,
                )
                for _ in range(_NUM_PROBES):
                    cells, masks = _locate_filter_bits(
                        hashes := mix_bits(hashes), num_cells
                    )
                    yield pa.record_batch(
                        {
                            "cell": cells,
                            "bit": masks,
                            "length": np.full(len(cells), length),
                        }
                    )

    passage_bits = passages.select("text").mapInArrow(
        emit_filter_bits, "cell long, bit long, length long"
    )
    window_lengths = [
        length for (length,) in passage_bits.select("length").distinct().collect()
    ]
    cell_masks = (
        passage_bits.groupBy("cell").agg(F.bit_or("bit").alias("bits")).toArrow()
    )
    bloom_filter = np.zeros(num_cells, np.int64)
    bloom_filter[cell_masks["cell"].to_numpy()] = cell_masks["bits"].to_numpy()
    broadcast_filter = texts.sparkSession.sparkContext.broadcast(bloom_filter)

    def filter_partition(batches: Batches) -> Batches:
        for batch, word_hashes, text_indices in iter_hashed_batches(batches):
            is_candidate = np.zeros(len(batch), bool)
            for length in window_lengths:
                hashes, candidate_indices = _hash_windows(
                    word_hashes, text_indices, length
                )
                for _ in range(_NUM_PROBES):
                    cells, masks = _locate_filter_bits(
                        hashes := mix_bits(hashes), num_cells
                    )
                    hits = np.flatnonzero(broadcast_filter.value[cells] & masks)
                    hashes = hashes[hits]
                    candidate_indices = candidate_indices[hits]
                is_candidate[candidate_indices] = True
            yield batch.filter(is_candidate)

    return texts.mapInArrow(filter_partition, texts.schema)


def _hash_text_words(texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of word hashes and the index of the text that each word belongs to."""
    content = b" ".join([*texts, b""])
    starts, ends = find_word_bounds(content)
    text_ends = np.cumsum([len(text) + 1 for text in texts])
    return hash_words(content, starts, ends), np.searchsorted(
        text_ends, starts, "right"
    )


def _hash_windows(
    word_hashes: np.ndarray, text_indices: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash and text index of each window of `length` consecutive words within a single text."""
    num_windows = max(len(word_hashes) - length + 1, 0)
    hashes = word_hashes[:num_windows]
    for offset in range(1, length):
        hashes = (
            hashes * np.uint64(0x9E3779B97F4A7C15)
            + word_hashes[offset : offset + num_windows]
        )
    is_same_text = text_indices[:num_windows] == text_indices[length - 1 :]
    return hashes[is_same_text], text_indices[:num_windows][is_same_text]


def _locate_filter_bits(
    hashes: np.ndarray, num_cells: int
) -> tuple[np.ndarray, np.ndarray]:
    """Map each hash to the index of a 64-bit filter cell and a bitmask within that cell."""
    return ((hashes >> 32) * np.uint64(num_cells) >> 32).view(np.int64), 1 << (
        hashes.view(np.int64) & 63
    )
