"""The benchmark items in this file are synthetic test data."""

import hashlib
import random
import re
import string
from collections import defaultdict

import pytest

from furrow.llm.decontamination import (
    MAX_BENCHMARK_BYTES,
    drop_contaminated,
    find_benchmark_leaks,
)
from furrow.llm.queries import benchmark_contamination
from tests.builders import collect_rows
from tests.comparison import get_physical_plan
from tests.llm.corpus import (
    collect_by_id,
    documents,
    read_table_rows,
    with_clashing_columns,
)


def words_of(text):
    lowered = (text or "").translate(
        str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    )
    return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered))


def brute_force_contamination(texts, items, ngram_size=10):
    """Yield the word count, contaminated word count and sorted matching item IDs for each text."""
    ngram_index = defaultdict(set)
    for item_id, item_text in items:
        words = words_of(item_text)
        for start in range(max(len(words) - ngram_size + 1, 1) if words else 0):
            ngram_index[words[start : start + ngram_size]].add(str(item_id))
    lengths = set(map(len, ngram_index))
    for words in map(words_of, texts):
        matches = [
            (i, n)
            for n in lengths
            for i in range(len(words) - n + 1)
            if words[i : i + n] in ngram_index
        ]
        item_ids = set().union(*(ngram_index[words[i : i + n]] for i, n in matches))
        yield len(words), len(
            {position for i, n in matches for position in range(i, i + n)}
        ), sorted(item_ids)


def make_benchmark_df(spark, items):
    return spark.createDataFrame(items, "item_id long, text string")


def test_query_matches_brute_force(spark, archive):
    corpus = read_table_rows(archive, "documents")
    items = [tuple(row.values()) for row in read_table_rows(archive, "benchmark")]
    expected = [
        (
            row["doc_id"],
            n_words,
            n_hit,
            len(ids),
            hashlib.sha256(",".join(ids).encode()).hexdigest(),
            n_hit > 0,
        )
        for row, (n_words, n_hit, ids) in zip(
            corpus, brute_force_contamination([row["text"] for row in corpus], items)
        )
    ]
    assert collect_rows(
        benchmark_contamination(spark, archive).drop("spans")
    ) == sorted(expected)
    assert any(row[-1] for row in expected)


@pytest.mark.parametrize("limit", [MAX_BENCHMARK_BYTES, 150])
def test_single_and_sharded_automata_match_brute_force(spark, limit):
    rng = random.Random(1)

    def generate_text(n_words):
        return "".join(
            rng.choice([*"aAbéÉ7", "ab"]) + rng.choice(" _,\n") for _ in range(n_words)
        )

    items = [
        (item_id, generate_text(rng.randrange(2, 12))) for item_id in range(25)
    ] + [(30, None), (31, "?!"), (3, generate_text(6))]
    texts = [generate_text(rng.randrange(60)) for _ in range(200)] * 2
    results = collect_by_id(
        find_benchmark_leaks(
            documents(spark, texts),
            make_benchmark_df(spark, items),
            ("text",),
            4,
            limit,
        )
    )
    leaks = [results[doc_id]["leaks"] for doc_id in range(len(texts))]
    assert [(row["n_words"], row["n_hit"], row["item_ids"]) for row in leaks] == list(
        brute_force_contamination(texts, items, 4)
    )


def test_matches_all_full_ngrams_of_long_item_but_not_partial_ngrams(spark):
    words = [f"w{i}" for i in range(1_005)]
    texts = [" ".join(words[start : start + 10]) for start in range(len(words))]
    benchmark_df = make_benchmark_df(spark, [(1, " ".join(words))])
    clean_df = drop_contaminated(
        documents(spark, texts), benchmark_df, max_benchmark_bytes=2_000
    )
    assert collect_rows(clean_df, "doc_id") == [(start,) for start in range(996, 1_005)]


def test_question_and_answer_spans_use_original_text_offsets(spark):
    text = (
        "😀é " * 100_000
        + "So: WHAT is -- the café's name? Blue\nMoon! Not a blue moonbeam."
    )
    benchmark_df = spark.createDataFrame(
        [("q1", "What is the café's", "blue moon")], ["item_id", "question", "answer"]
    )
    leaks_df = find_benchmark_leaks(
        documents(spark, [text]), benchmark_df, ["question", "answer"]
    )
    passages = [text[span.start : span.end] for span in leaks_df.first().leaks.spans]
    assert passages == ["WHAT is -- the café's", "Blue\nMoon"]
    assert "Exchange" not in get_physical_plan(leaks_df)


@pytest.mark.parametrize("limit", [MAX_BENCHMARK_BYTES, 20])
def test_handles_edge_case_rows(spark, limit):
    docs = [(1, None), (2, ""), (3, "clean"), (3, "clean")]
    docs += [(None, "a secret answer"), (4, "nameless item"), (None, "ok")]
    docs = with_clashing_columns(documents(spark, docs))
    benchmark_df = make_benchmark_df(
        spark, [(1, "secret answer"), (1, "secret answer"), (None, "nameless item")]
    )
    clean_df = drop_contaminated(docs, benchmark_df, max_benchmark_bytes=limit)
    assert clean_df.columns == docs.columns
    assert collect_rows(clean_df, "doc_id", "leaks") == [
        (doc_id, "leaks") for doc_id in (None, 1, 2, 3, 3)
    ]


def test_handles_empty_inputs(spark):
    assert (
        drop_contaminated(
            documents(spark, ["anything"]), make_benchmark_df(spark, [])
        ).count()
        == 1
    )
    assert drop_contaminated(
        documents(spark, []), make_benchmark_df(spark, [(1, "item")])
    ).isEmpty()
