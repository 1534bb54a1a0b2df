import random
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from furrow.llm.language_id import (
    MAX_LANGUAGES,
    FtrlConfig,
    fit_language_model,
    identify_language,
    filter_by_language_score,
)
from furrow.llm.queries import language_predictions
from furrow.sources.tables import read_table
from tests.builders import collect_column, collect_rows
from tests.llm.corpus import (
    collect_by_id,
    documents,
    read_table_rows,
    with_clashing_columns,
)


def is_held_out(document):
    return zlib.crc32(str(document["doc_id"]).encode()) % 4 == 2


@pytest.fixture(scope="module")
def corpus(archive):
    return read_table_rows(archive, "documents")


@pytest.fixture(scope="module")
def predictions(spark, archive):
    return collect_by_id(language_predictions(spark, archive))


@pytest.fixture(scope="module")
def model(spark, archive):
    return fit_language_model(
        with_clashing_columns(
            read_table(spark, archive, "documents").filter("doc_id < 700")
        )
    )


def test_identifies_language_of_held_out_documents(corpus, predictions):
    assert [predictions[row["doc_id"]]["held_out"] for row in corpus] == list(
        map(is_held_out, corpus)
    )
    assert all(0 <= row["score"] <= 1 for row in predictions.values())
    is_correct = [
        predictions[row["doc_id"]]["lang_pred"] == row["lang"]
        for row in filter(is_held_out, corpus)
    ]
    assert np.mean(is_correct) > 0.98


def test_excludes_held_out_documents_from_training(
    spark, tmp_path, corpus, predictions
):
    poisoned_fields = {"lang": "xx", "text": "the zzz " * 9}
    modified_rows = [
        row | (poisoned_fields if is_held_out(row) else {"source": ""})
        for row in corpus
    ]
    pq.write_table(
        pa.Table.from_pylist(modified_rows[::-1]), tmp_path / "documents.parquet"
    )
    for doc_id, row in collect_by_id(
        language_predictions(spark, str(tmp_path))
    ).items():
        assert row["lang_pred"] != "xx"
        assert row["held_out"] or row == pytest.approx(predictions[doc_id], abs=1e-4)


def test_scores_of_short_unseen_texts_are_calibrated(spark, corpus, model):
    rng, excerpts = random.Random(1), []
    for row in corpus[700:] * 8:
        words = row["text"].split()
        start = rng.randrange(len(words))
        excerpts.append(
            (
                len(excerpts),
                " ".join(words[start : start + rng.choice([1, 2, 5])]),
                row["lang"],
            )
        )
    results = collect_by_id(identify_language(documents(spark, excerpts), model))
    scored_outcomes = [
        (results[doc_id]["score"], results[doc_id]["lang_pred"] == lang)
        for doc_id, _, lang in excerpts
    ]
    confidence, accuracy = np.mean(scored_outcomes, axis=0)
    assert accuracy > 0.9 and abs(confidence - accuracy) < 0.025


def test_l1_penalty_produces_sparse_model(spark, archive, model):
    train_df = read_table(spark, archive, "documents").filter("doc_id < 700")
    sparse_model = fit_language_model(train_df, ftrl=FtrlConfig(l1=0.3, epochs=1))
    assert (
        0 < np.count_nonzero(sparse_model.weights) < np.count_nonzero(model.weights) / 5
    )


def test_learns_non_latin_scripts_from_single_examples(spark):
    examples = [(1, "это русский текст", "ru"), (2, "これは日本語です", "ja")]
    examples += [(3, "12", "xx"), (4, "unlabelled"), (5, None, "yy")]
    small_model = fit_language_model(documents(spark, examples * 3))
    assert small_model.languages == ("ja", "ru")
    predictions_df = identify_language(
        documents(spark, ["日本語", "ТЕКСТ"]), small_model
    )
    assert collect_column(predictions_df, "lang_pred", "doc_id") == ["ja", "ru"]


def test_handles_edge_case_rows(spark, corpus, model):
    german_text = next(row["text"] for row in corpus if row["lang"] == "de")
    docs = [
        (None, german_text),
        (1, None),
        (2, ""),
        (3, "12 + ½ = 😀"),
        (4, "0 " * 500_000 + german_text),
    ]
    docs = with_clashing_columns(
        documents(spark, [*docs, (5, german_text), (5, german_text), (6, "ใช่")])
    )
    results = collect_rows(identify_language(docs, model))
    assert [language for _, language, _ in results[:-1]] == [
        "de",
        "und",
        "und",
        "und",
        "de",
        "de",
        "de",
    ]
    assert [score for _, _, score in results[1:4]] == [0, 0, 0]
    filtered_df = filter_by_language_score(docs, model)
    assert (filtered_df.columns, collect_column(filtered_df, "doc_id")) == (
        docs.columns,
        [None, 4, 5, 5],
    )
    assert identify_language(documents(spark, []), model).isEmpty()


def test_model_fit_without_labels_only_drops_texts_without_letters(spark):
    unlabelled_df = documents(spark, ["words", "123"])
    untrained_model = fit_language_model(unlabelled_df)
    assert collect_rows(identify_language(unlabelled_df, untrained_model)) == [
        (0, "und", 0),
        (1, "und", 0),
    ]
    assert collect_column(
        filter_by_language_score(unlabelled_df, untrained_model), "text"
    ) == ["words"]


def test_rejects_too_many_distinct_labels(spark):
    with pytest.raises(ValueError, match="more than"):
        fit_language_model(
            documents(spark, [(n, "text", str(n)) for n in range(MAX_LANGUAGES + 1)])
        )
