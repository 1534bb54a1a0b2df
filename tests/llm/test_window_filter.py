import random

import pytest

from furrow.llm.window_filter import filter_candidate_texts


def get_candidate_ids(spark, texts, passages, window_words=4, filter_bytes=100_000):
    def create_texts_df(strings):
        return spark.createDataFrame(
            list(enumerate(text.encode() for text in strings)),
            "number long, text binary",
        )

    candidates_df = filter_candidate_texts(
        create_texts_df(texts),
        create_texts_df(passages),
        bytes.lower,
        window_words,
        filter_bytes,
    )
    return sorted(row.number for row in candidates_df.collect())


def contains_passage_window(text, passage, window_words=4):
    words = passage.lower().split()
    length = min(window_words, len(words))
    windows = (
        " ".join(words[start : start + length])
        for start in range(len(words) - length + 1)
    )
    return any(f" {window} " in f" {text.lower()} " for window in windows)


@pytest.fixture(scope="module")
def corpus():
    """Return synthetic texts, passages and matching text IDs. The small vocabulary makes shared windows common."""
    rng = random.Random(1)
    vocabulary = ["a", "B", "b", "été", "eight888", "nine99999", "x" * 40, *"cdefg"]
    texts = [" ".join(rng.choices(vocabulary, k=rng.randrange(60))) for _ in range(500)]
    passages = [
        " ".join(rng.choices(vocabulary, k=length)) for length in (3, 3, 4, 5, 30, 100)
    ]
    matching_ids = [
        i
        for i, text in enumerate(texts)
        if any(contains_passage_window(text, passage) for passage in passages)
    ]
    assert 50 < len(matching_ids) < 450
    return texts, passages, matching_ids


def test_large_filter_returns_exactly_the_matching_texts(spark, corpus):
    texts, passages, matching_ids = corpus
    assert get_candidate_ids(spark, texts, passages) == matching_ids


def test_undersized_filter_has_no_false_negatives(spark, corpus):
    texts, passages, matching_ids = corpus
    assert set(get_candidate_ids(spark, texts, passages, filter_bytes=100)) > set(
        matching_ids
    )


def test_windows_do_not_cross_text_boundaries(spark):
    assert get_candidate_ids(
        spark, ["a b", "c d"] * 40 + ["", " ", "z A\nb  c d"], ["a b c d e", ""]
    ) == [82]


@pytest.mark.parametrize(
    ("texts", "passages"), [([], ["a"]), (["a", ""], []), (["a", ""], [" "])]
)
def test_empty_or_blank_input_returns_no_candidates(spark, texts, passages):
    assert get_candidate_ids(spark, texts, passages) == []
