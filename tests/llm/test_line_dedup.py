import random
from fractions import Fraction

import numpy as np
import pytest

from furrow.llm import line_dedup
from furrow.llm.line_dedup import drop_repeated_lines, find_repeated_lines
from furrow.llm.queries import deduplicated_lines
from furrow.scaling.joins import BROADCAST_BYTES_SETTING
from furrow.session import session_settings
from tests.builders import collect_column, collect_rows
from tests.llm.corpus import (
    collect_by_id,
    documents,
    read_table_rows,
    with_clashing_columns,
)


def build_word_sets(texts):
    lines = (
        ((doc_id, line_number), line)
        for doc_id, text in texts.items()
        for line_number, line in enumerate(text.split("\n"))
    )
    return {
        line_key: words
        for line_key, line in sorted(lines)
        if (words := frozenset(line.lower().encode().split()))
    }


def brute_force_line_dedup(texts, threshold):
    """Find duplicate lines by checking Jaccard similarity against all earlier lines that pass the size filter."""
    word_sets, (numerator, denominator) = (
        list(build_word_sets(texts).items()),
        Fraction(str(threshold)).as_integer_ratio(),
    )

    def is_similar(left, right):
        passes_size_filter = (
            min(len(left), len(right)) * denominator
            >= max(len(left), len(right)) * numerator
        )
        return (
            passes_size_filter
            and len(left & right) * (numerator + denominator)
            >= (len(left) + len(right)) * numerator
        )

    return [
        line_key
        for i, (line_key, words) in enumerate(word_sets)
        if any(is_similar(words, other) for _, other in word_sets[:i])
    ]


def generate_near_duplicate_lines(seed):
    """Generate lines through successive small edits over a small vocabulary, so many pairs are near the threshold."""
    rng = random.Random(seed)
    vocabulary = [f"w{i}" for i in range(400)]
    lines = [
        rng.sample(vocabulary[: 3 * size + 8], size)
        for size in (1, 2, 4, 5, 9, 10, 20, 40, 130, 300) * 2
    ]
    for _ in range(700):
        line = [word for word in rng.choice(lines) if rng.random() > 0.09]
        lines.append(
            line + rng.choices(vocabulary, k=rng.randrange(2 + len(line) // 5))
        )
    rng.shuffle(lines)
    return {
        doc_id - 50: "\n".join(map(" ".join, lines[doc_id::120]))
        for doc_id in range(120)
    }


@pytest.mark.parametrize(
    ("threshold", "cell_postings"), [(0.8, 10_000), (0.8, 5), (0.5, 20), (1, 10_000)]
)
def test_duplicate_lines_match_brute_force(spark, threshold, cell_postings):
    texts = generate_near_duplicate_lines(cell_postings)
    duplicates = find_repeated_lines(
        documents(spark, texts.items()), threshold, cell_postings
    ).collect()
    assert sorted(
        (row.doc_id, row.line_number) for row in duplicates
    ) == brute_force_line_dedup(texts, threshold)
    word_sets = build_word_sets(texts)
    for row in duplicates:
        line_key = (row.doc_id, row.line_number)
        match_key = (row.match_doc_id, row.match_line_number)
        assert match_key < line_key and row.similarity == len(
            word_sets[line_key] & word_sets[match_key]
        ) / len(word_sets[line_key] | word_sets[match_key])


def test_query_removes_same_lines_as_brute_force(spark, small_archive):
    texts = {
        row["doc_id"]: row["text"]
        for row in read_table_rows(small_archive, "documents")
    }
    duplicates = set(brute_force_line_dedup(texts, 0.8))
    results = collect_by_id(deduplicated_lines(spark, small_archive))
    assert {
        (doc_id, line_number)
        for doc_id, row in results.items()
        for line_number in row["removed_lines"]
    } == duplicates
    for doc_id, text in texts.items():
        expected_lines = [
            line
            for line_number, line in enumerate(text.split("\n"))
            if (doc_id, line_number) not in duplicates
        ]
        assert results[doc_id]["text"] == "\n".join(expected_lines)


@pytest.fixture
def verified(monkeypatch):
    """Record the number of distinct candidate pairs passed to each `_verify` call."""
    pair_counts = []
    original_verify = line_dedup._verify

    def verify_spy(candidates_df, *args):
        pair_counts.append(candidates_df.drop("word").distinct().count())
        return original_verify(candidates_df, *args)

    monkeypatch.setattr(line_dedup, "_verify", verify_spy)
    return pair_counts


def test_large_near_duplicate_cluster_avoids_pair_explosion(spark, verified):
    shared_prefix = " ".join(f"w{i}" for i in range(20))
    cluster_df = documents(spark, [f"{shared_prefix} own{i}" for i in range(6_000)])
    assert collect_rows(
        find_repeated_lines(cluster_df, cell_postings=500), "doc_id"
    ) == [(n,) for n in range(1, 6_000)]
    assert sum(verified) < 5 * 6_000


def test_cluster_near_threshold_gives_exact_results_without_pair_explosion(
    spark, verified
):
    rng = np.random.default_rng(4)
    n_lines = 4_000
    n_words = 250
    is_edited = (
        rng.random((n_lines, n_words)) < np.linspace(0.02, 0.13, n_lines)[:, None]
    )
    words = np.where(
        is_edited, rng.integers(n_words, 3_000, is_edited.shape), np.arange(n_words)
    )
    term_matrix = np.zeros((n_lines, 3_000), np.float32)
    np.put_along_axis(term_matrix, words, 1, axis=1)
    set_sizes = term_matrix.sum(axis=1)
    is_match = np.tril(
        9 * term_matrix @ term_matrix.T >= 4 * (set_sizes[:, None] + set_sizes), -1
    )

    cluster_df = documents(spark, [" ".join(map(str, line)) for line in words])
    duplicate_ids = collect_column(
        find_repeated_lines(cluster_df, cell_postings=1_000), "doc_id"
    )
    assert duplicate_ids == np.flatnonzero(is_match.any(axis=1)).tolist()
    assert len(verified) > 2 and sum(verified) < is_match.sum() / 10


@pytest.mark.parametrize("broadcast_bytes", ["0", "1000000"])
def test_handles_edge_case_rows(spark, broadcast_bytes):
    long_line = " ".join(map(str, range(150_000)))
    cases = [
        (None, "one two", "one two"),
        (1, None, None),
        (2, "", ""),
        (3, "One Two\n\n \nTWO\tone\r\n\nÉté", "One Two\n\n \n\nÉté"),
        (3, "One Two\n\n \nTWO\tone\r\n\nÉté", "One Two\n\n \n\nÉté"),
        (4, "été", ""),
        (4, "another text under the same id", "another text under the same id"),
        (5, long_line, long_line),
        (6, f"{long_line} more\nend", "end"),
    ]
    input_df = with_clashing_columns(documents(spark, [row[:2] for row in cases]))
    with session_settings(spark, {BROADCAST_BYTES_SETTING: broadcast_bytes}):
        deduplicated_df = drop_repeated_lines(input_df)
    assert deduplicated_df.columns == input_df.columns
    assert collect_rows(deduplicated_df, "doc_id", "text", "line") == [
        (doc_id, expected, "line") for doc_id, _, expected in cases
    ]


def test_handles_empty_input(spark):
    assert drop_repeated_lines(documents(spark, [])).isEmpty()
