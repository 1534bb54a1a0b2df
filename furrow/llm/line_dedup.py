"""Remove exact and near-duplicate lines across a corpus, keeping the first occurrence.

Each line is treated as a set of lowercased words, split on ASCII whitespace. A line is a duplicate if its Jaccard
similarity with any earlier line (ordered by document id, then line number) is at least the threshold. The earlier line
may itself be a duplicate, so the result does not depend on processing order.

1. Count word frequencies and compute a digest and a set signature for each line (see `set_join`).
2. Deduplicate by digest with an aggregation, which scales to any number of copies. Only the first occurrence proceeds.
3. Verify each line's best earlier candidate against the actual words, which resolves almost all near duplicates.
4. For unresolved lines, verify the candidates skipped in step 3 in increasingly large batches, until one matches or
   none remain.
"""

from collections.abc import Iterator
from fractions import Fraction
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from furrow.llm.expressions import evaluate_once, utf8_bytes
from furrow.llm.set_join import (
    SET_SIGNATURE_SCHEMA,
    WORD_SLOTS,
    CandidateSearch,
    compute_set_signatures,
    compute_rarity_ranks,
    hashes_to_slots,
)
from furrow.llm.tasks import Batches, count_slots, slice_batches, make_row_udf
from furrow.llm.words import hash_words, lower_case, find_word_bounds
from furrow.scaling.joins import join_sparse_lookup, union_by_name
from furrow.scaling.scratch import materialize_as_parquet, new_scratch_path
from furrow.storage import staged

THRESHOLD = 0.8

# `line` packs the line number (low 32 bits) with a text checksum (high bits) to distinguish documents that share an id.
_LINE = ["doc_id", "line"]
_MATCH = ["match_doc_id", "match_line"]
_NUMBER_BITS = 32
_QUOTA_GROWTH = 16
_LOT_BYTES = 256 * 1024


def find_repeated_lines(
    documents: DataFrame, threshold: float = THRESHOLD, cell_postings: int = 10_000
) -> DataFrame:
    """Return one row per duplicate line: `doc_id`, `text_checksum`, zero-based `line_number`, and an earlier match.

    The match is reported as `match_doc_id`, `match_line_number` and `similarity`; if several lines match, only one is
    reported. Lines without words are never duplicates, and rows with a null id or text are skipped. Identical rows
    count as one document, and different texts with the same id are ordered by checksum. Lines are never truncated,
    other columns are ignored, and empty input returns no rows. `cell_postings` is the approximate maximum number of
    lines a task receives for a single word.
    """
    if not 0.01 <= threshold <= 1:
        raise ValueError("The threshold must lie between 0.01 and 1.")
    min_similarity = Fraction(threshold).limit_denominator(10_000)
    texts = documents.select(
        F.col("doc_id").cast("long"), F.col("text").cast("string")
    ).dropna()
    signatures, exact_duplicates = _split_exact_duplicates(
        _compute_line_signatures(texts, min_similarity)
    )
    matches = [
        exact_duplicates,
        *_find_near_duplicates(signatures, texts, min_similarity, cell_postings),
    ]
    earliest_matches = (
        union_by_name(matches)
        .groupBy(*_LINE)
        .agg(F.min(F.struct(*_MATCH, "similarity")).alias("match"))
    )
    return earliest_matches.select(
        "doc_id",
        F.shiftright("line", _NUMBER_BITS).alias("text_checksum"),
        _extract_line_number(F.col("line")).alias("line_number"),
        "match.match_doc_id",
        _extract_line_number(F.col("match.match_line")).alias("match_line_number"),
        "match.similarity",
    )


def remove_lines(
    documents: DataFrame, repeats: DataFrame, numbers_column: str | None = None
) -> DataFrame:
    """Remove the lines listed in `repeats` from `text`, storing their sorted line numbers in `numbers_column` if given.

    Every row is kept, even if all its lines are removed. Null text stays null, and all other columns are unchanged.
    """
    join_keys = ["doc_id", "text_checksum"]
    lines_to_remove = repeats.groupBy(*join_keys).agg(
        F.sort_array(F.collect_list("line_number")).alias("numbers")
    )
    rows = documents.select(
        "doc_id", _checksum().alias("text_checksum"), F.struct("*").alias("row")
    )

    def join_remaining_lines(lines: Column) -> Column:
        remaining_numbers = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), "numbers"
        )
        return F.array_join(
            F.transform(remaining_numbers, lambda line_number: lines[line_number]), "\n"
        )

    text = F.col("row.text").cast("string")
    row = F.col("row").withField(
        "text",
        F.when(F.isnull("numbers"), text).otherwise(
            evaluate_once(F.split(text, "\n"), join_remaining_lines)
        ),
    )
    if numbers_column:
        row = row.withField(numbers_column, F.coalesce("numbers", F.array()))
    return (
        join_sparse_lookup(rows, lines_to_remove, join_keys)
        .select(row.alias("row"))
        .select("row.*")
    )


def drop_repeated_lines(
    documents: DataFrame, threshold: float = THRESHOLD
) -> DataFrame:
    """Remove duplicate lines from `documents`. See `find_repeated_lines` and `remove_lines` for edge cases."""
    return remove_lines(documents, find_repeated_lines(documents, threshold))


def _checksum() -> Column:
    return F.shiftrightunsigned(F.xxhash64(utf8_bytes()), _NUMBER_BITS + 1)


def _extract_line_number(line: Column) -> Column:
    return line.bitwiseAND(2**_NUMBER_BITS - 1).cast("int")


class _TextChunk(NamedTuple):
    """A batch of lowercased texts joined by newlines, with text start offsets, word boundaries and word hashes."""

    documents: pa.RecordBatch
    content: bytes
    text_starts: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray


def _iter_text_chunks(batches: Batches) -> Iterator[_TextChunk]:
    for batch in slice_batches(batches, "text", _LOT_BYTES):
        texts = list(map(lower_case, batch["text"].to_pylist()))
        content = b"\n".join(texts)
        text_starts = np.cumsum([0, *(len(text) + 1 for text in texts[:-1])])
        starts, ends = find_word_bounds(content)
        if len(starts):
            yield _TextChunk(
                batch,
                content,
                text_starts,
                starts,
                ends,
                hash_words(content, starts, ends),
            )


def _compute_line_signatures(texts: DataFrame, threshold: Fraction) -> DataFrame:
    """Return the key, content digest and set signature of each line that contains words."""
    texts = texts.select(
        "doc_id",
        F.shiftleft(_checksum(), _NUMBER_BITS).alias("first_line"),
        utf8_bytes().alias("text"),
    )

    def iter_word_slots(batches: Batches) -> Iterator[np.ndarray]:
        return (hashes_to_slots(chunk.hashes) for chunk in _iter_text_chunks(batches))

    ranks = compute_rarity_ranks(
        count_slots(texts.select("text"), iter_word_slots, WORD_SLOTS)
    )

    def compute_batch_signatures(batches: Batches) -> Batches:
        for chunk in _iter_text_chunks(batches):
            newline_offsets = np.flatnonzero(
                np.frombuffer(chunk.content, np.uint8) == ord("\n")
            )
            word_offsets = np.concatenate(
                [
                    [0],
                    np.searchsorted(chunk.starts, newline_offsets),
                    [len(chunk.starts)],
                ]
            )
            line_indices = np.flatnonzero(np.diff(word_offsets))
            first_words = word_offsets[line_indices]
            end_words = word_offsets[line_indices + 1]
            first_lines = np.searchsorted(newline_offsets, chunk.text_starts)
            doc_indices = np.searchsorted(first_lines, line_indices, "right") - 1

            bounds = zip(
                chunk.starts[first_words].tolist(), chunk.ends[end_words - 1].tolist()
            )
            contents = (chunk.content[start:end] for start, end in bounds)
            digests = np.frombuffer(b"".join(map(xxh3_128_digest, contents)), np.int64)
            key_columns = {
                "doc_id": chunk.documents["doc_id"].take(doc_indices),
                "line": chunk.documents["first_line"].to_numpy()[doc_indices]
                + line_indices
                - first_lines[doc_indices],
                "digest_low": digests[::2],
                "digest_high": digests[1::2],
            }
            yield pa.record_batch(
                key_columns
                | compute_set_signatures(
                    chunk.hashes, end_words - first_words, ranks, threshold
                )
            )

    return texts.mapInArrow(
        compute_batch_signatures,
        f"doc_id long, line long, digest_low long, digest_high long, {SET_SIGNATURE_SCHEMA}",
    )


def _split_exact_duplicates(signatures: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the signatures deduplicated by digest, and each exact duplicate paired with its first occurrence."""
    digest_columns = ["digest_low", "digest_high"]
    is_first = F.col("first") == F.struct(*_LINE)
    with staged(
        signatures, new_scratch_path(signatures.sparkSession, "lines")
    ) as lines:
        digest_groups = lines.groupBy(*digest_columns).agg(
            F.min(F.struct(*_LINE)).alias("first"), F.count("*").alias("copies")
        )
        lines = join_sparse_lookup(
            lines, digest_groups.filter("copies > 1").drop("copies"), digest_columns
        ).drop(*digest_columns)
        annotated = materialize_as_parquet(
            lines.withColumn(
                "prefix", F.when(~is_first, None).otherwise(F.col("prefix"))
            )
        )
    deduplicated = (
        annotated.filter("first IS NULL")
        .union(materialize_as_parquet(annotated.filter(is_first).distinct()))
        .drop("first")
    )
    return deduplicated, annotated.filter(~is_first).select(
        *_LINE, "first.*", F.lit(1.0)
    ).toDF(*_LINE, *_MATCH, "similarity")


def _find_near_duplicates(
    signatures: DataFrame, texts: DataFrame, threshold: Fraction, cell_postings: int
) -> Iterator[DataFrame]:
    """Yield DataFrames of verified pairs. Every line that has an earlier match appears in at least one pair."""
    search = CandidateSearch(signatures, threshold, cell_postings)

    def with_open_flag(lines: DataFrame, is_open: bool) -> DataFrame:
        flags = lines.select(*_LINE, F.lit(is_open).alias("is_open")).distinct()
        return join_sparse_lookup(signatures, flags, _LINE).fillna(
            {"is_open": not is_open}
        )

    unresolved = materialize_as_parquet(search.closest())
    yield (
        verified := _verify(
            materialize_as_parquet(_select_top_candidates(unresolved, 1)),
            texts,
            threshold,
        )
    )
    for quota in (_QUOTA_GROWTH**step for step in count(1)):
        unresolved = materialize_as_parquet(
            unresolved.join(verified, _LINE, "left_anti")
        )
        if unresolved.isEmpty():
            return
        flagged_signatures = (
            with_open_flag(verified, is_open=False)
            if quota == _QUOTA_GROWTH
            else with_open_flag(unresolved, is_open=True)
        )
        candidates = materialize_as_parquet(
            search.remaining(flagged_signatures, unresolved, quota)
        )
        top_candidates = materialize_as_parquet(
            _select_top_candidates(candidates, quota + 1)
        )
        yield (
            verified := _verify(
                top_candidates.filter(F.col("rank") <= quota), texts, threshold
            )
        )
        over_quota = candidates.join(
            top_candidates.filter(F.col("rank") > quota), _LINE, "left_semi"
        )
        unresolved = candidates.filter("match_line IS NULL").unionByName(over_quota)


def _select_top_candidates(candidates: DataFrame, limit: int) -> DataFrame:
    """Return each line's top `limit` candidates with their `rank`, deduplicating pairs generated by several shared words."""
    pairs = candidates.filter("doc_id <> match_doc_id OR line <> match_line").drop(
        "word"
    )
    if limit > 1:
        pairs = pairs.groupBy(*_LINE, *_MATCH).agg(F.min("distance").alias("distance"))
    rank = F.row_number().over(Window.partitionBy(*_LINE).orderBy("distance", *_MATCH))
    return pairs.withColumn("rank", rank).filter(F.col("rank") <= limit)


def _verify(candidates: DataFrame, texts: DataFrame, threshold: Fraction) -> DataFrame:
    """Return the materialized candidate pairs whose exact Jaccard similarity meets the threshold.

    Only the lines referenced by a pair are extracted from their documents.
    """
    pairs = candidates.select(*_LINE, *_MATCH)
    referenced_lines = pairs.select(*_LINE).union(pairs.select(*_MATCH))
    join_keys = ["doc_id", "text_checksum"]
    lines_by_doc = referenced_lines.withColumn(
        "text_checksum", F.shiftright("line", _NUMBER_BITS)
    ).groupBy(*join_keys)
    lines_by_doc = lines_by_doc.agg(F.collect_set("line").alias("wanted"))

    def extract_referenced_lines(lines: Column) -> Column:
        return F.transform(
            "wanted",
            lambda line: F.struct(
                line, lines[_extract_line_number(line)].cast("binary")
            ),
        )

    referenced_docs = join_sparse_lookup(
        texts.withColumn("text_checksum", _checksum()), lines_by_doc, join_keys, "inner"
    )
    contents = referenced_docs.select(
        "doc_id",
        F.inline(evaluate_once(F.split("text", "\n"), extract_referenced_lines)),
    ).toDF(*_LINE, "content")

    def compute_similarity(content: bytes, match_content: bytes) -> float | None:
        words = set(lower_case(content).split())
        match_words = set(lower_case(match_content).split())
        intersection_size = len(words & match_words)
        union_size = len(words) + len(match_words) - intersection_size
        return (
            intersection_size / union_size
            if intersection_size * threshold.denominator
            >= union_size * threshold.numerator
            else None
        )

    with staged(
        contents.distinct(), new_scratch_path(texts.sparkSession, "contents")
    ) as staged_contents:
        joined = pairs.join(staged_contents, _LINE).join(
            staged_contents.toDF(*_MATCH, "match_content"), _MATCH
        )
        scored = joined.withColumn(
            "similarity",
            make_row_udf(compute_similarity, "double")("content", "match_content"),
        )
        return materialize_as_parquet(
            scored.select(*_LINE, *_MATCH, "similarity")
        ).dropna()
