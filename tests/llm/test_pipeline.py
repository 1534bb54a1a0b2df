import random

import pytest

from corpus_pipeline import STAGES, run
from furrow.scaling.scratch import materialize_as_parquet
from tests.llm.corpus import (
    collect_by_id,
    documents,
    read_table_rows,
    with_clashing_columns,
)


def iter_stage_outputs(spark, df, archive):
    for _, stage in STAGES:
        df = materialize_as_parquet(stage(spark, df, archive))
        yield df


@pytest.fixture(scope="module")
def prose(small_archive):
    """Return a function that generates a random line in a given language from the sample corpus's words."""
    rng = random.Random(1)
    corpus = read_table_rows(small_archive, "documents")
    words_by_lang = {
        lang: " ".join(row["text"] for row in corpus if row["lang"] == lang).split()
        for lang in ("en", "de")
    }
    return lambda n_words, lang="en": " ".join(
        rng.choices(words_by_lang[lang], k=n_words)
    )


def test_each_stage_removes_its_target_quality_issue(spark, small_archive, prose):
    clean_rows = [
        (doc_id, f"{prose(40, lang)}\n{prose(40, lang)}", lang)
        for doc_id, lang in enumerate(["en", "de"] * 10)
    ]
    long_line, unique_line = prose(30_000), prose(30)
    words = long_line.split()
    dirty_rows = {
        "no letters": (100, "12345 ?!", "en"),
        "null": (101, None, None),
        "very long": (102, long_line, None),
        "rewrapped copy": (
            103,
            "\n".join(" ".join(words[i : i + 50]) for i in range(0, len(words), 50)),
            "en",
        ),
        "shared line": (
            104,
            clean_rows[0][1].split("\n")[0] + f" extra\n{unique_line}",
            "en",
        ),
        "leak": (
            105,
            f"{prose(60)} {read_table_rows(small_archive, 'benchmark')[2]['text'].upper()}",
            "en",
        ),
    }
    input_df = with_clashing_columns(
        documents(
            spark,
            [*clean_rows, clean_rows[1], (None, prose(50), "en"), *dirty_rows.values()],
        )
    )
    *filtered_dfs, encoded_df = iter_stage_outputs(spark, input_df, small_archive)

    assert all(stage_df.dtypes == input_df.dtypes for stage_df in filtered_dfs)
    stage_rows = [collect_by_id(stage_df) for stage_df in filtered_dfs]
    dropped_by_stage = [
        sorted(name for name, row in dirty_rows.items() if row[0] not in rows)
        for rows in stage_rows
    ]
    no_language = ["no letters", "null"]
    assert dropped_by_stage == [
        no_language,
        no_language,
        [*no_language, "rewrapped copy"],
        ["leak", *no_language, "rewrapped copy"],
    ]
    assert (stage_rows[-1][104]["text"], stage_rows[-1][104]["n_chars"]) == (
        unique_line,
        len(unique_line),
    )
    assert [stage_rows[-1][doc_id]["text"] for doc_id, _, _ in clean_rows] == [
        text for _, text, _ in clean_rows
    ]
    assert (
        collect_by_id(encoded_df.filter("round_trip")).keys() == stage_rows[-1].keys()
    )


def test_all_stages_handle_empty_input(spark, small_archive):
    assert all(
        stage_df.isEmpty()
        for stage_df in iter_stage_outputs(spark, documents(spark, []), small_archive)
    )


def test_end_to_end_run_retains_most_documents_and_removes_duplicates(
    spark, small_archive
):
    encoded_rows = run(spark, small_archive).collect()
    assert (
        0.8 < len(encoded_rows) / len(read_table_rows(small_archive, "documents")) < 1
    )
    assert len({tuple(row.piece_ids) for row in encoded_rows if row.round_trip}) == len(
        encoded_rows
    )
