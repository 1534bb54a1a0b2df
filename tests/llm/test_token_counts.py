import base64
import random
from collections import Counter

import pytest
import tiktoken

from furrow.llm import token_counts
from furrow.llm.token_counts import SPLIT_PATTERN, TokenRollup, count_tokens
from furrow.llm.tokenizer_files import read_tokenizer_file
from tests.builders import collect_rows
from tests.llm.corpus import documents, read_table_rows, with_clashing_columns

BPE_RANKS_FILE = "byte_bpe_50k.tiktoken"
TOKEN_COUNTS_SCHEMA = "doc_id long, source string, lang string, tokenizer_version string, n_tokens long, n_bytes long"


@pytest.fixture
def rollup(spark, tmp_path):
    return TokenRollup(spark, str(tmp_path / "rollup"))


def create_token_counts_df(spark, *rows):
    return spark.createDataFrame(list(rows), TOKEN_COUNTS_SCHEMA)


def create_doc_ids_df(spark, *doc_ids):
    return spark.createDataFrame([(doc_id,) for doc_id in doc_ids], "doc_id long")


def test_token_counts_match_tiktoken_on_full_text(spark, small_archive):
    ranks = (line.split() for line in read_tokenizer_file(BPE_RANKS_FILE).splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in ranks}
    reference_encoding = tiktoken.Encoding(
        "whole", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    rng = random.Random(1)
    fragments = [*"   \n\t\x1c\xa0　'.,7é😀", "'s", "'ll", "the", "<|endoftext|>"]
    texts = ["".join(rng.choices(fragments, k=50)) for _ in range(500)] + [
        "",
        None,
        "long text " * 100_000,
    ]
    texts += [row["text"] for row in read_table_rows(small_archive, "documents")] + [
        "xy" * 100_000,
        " " * 50_000 + "x",
    ]
    texts += [" " * length + "x" for length in (127, 128, 129, 130, 256, 257)]
    counts_df = count_tokens(
        with_clashing_columns(documents(spark, texts)), BPE_RANKS_FILE
    )
    assert collect_rows(
        counts_df, "doc_id", "tokenizer_version", "n_tokens", "n_bytes"
    ) == [
        (
            doc_id,
            "byte_bpe_50k",
            len(reference_encoding.encode_ordinary(text or "")),
            len((text or "").encode()),
        )
        for doc_id, text in enumerate(texts)
    ]


def test_count_tokens_handles_long_whitespace_runs(spark):
    assert (
        count_tokens(documents(spark, [" " * 2_000_000 + "x"]), BPE_RANKS_FILE)
        .first()
        .n_tokens
        == 2_000_000
    )


def test_incremental_totals_match_full_recompute_after_each_batch(spark, rollup):
    rng, expected_state = random.Random(2), {}
    for batch in range(4):
        keys = rng.sample(
            [(doc_id, version) for doc_id in range(30) for version in ("v1", "v2")], 25
        )
        upserts = {
            key: tuple(map(rng.choice, (["web", None], ["en", None], range(99))))
            for key in keys
        }
        deleted_ids = rng.choices(range(35), k=6)
        rows = [
            (doc_id, source, lang, version, n, 4 * n)
            for (doc_id, version), (source, lang, n) in upserts.items()
        ]
        assert rollup.commit(
            f"batch/{batch}",
            create_token_counts_df(spark, *rows),
            create_doc_ids_df(spark, *deleted_ids),
        )

        expected_state = {
            key: entry
            for key, entry in (expected_state | upserts).items()
            if key[0] not in deleted_ids
        }
        doc_counts, token_totals = Counter(), Counter()
        for (_, version), (source, lang, n) in expected_state.items():
            doc_counts[source, lang, version] += 1
            token_totals[source, lang, version] += n
        expected = {
            (*group, count, token_totals[group], 4 * token_totals[group])
            for group, count in doc_counts.items()
        }
        assert set(collect_rows(rollup.totals())) == expected


def test_commit_is_atomic_and_idempotent(spark, rollup, monkeypatch):
    def simulate_cluster_failure(*args):
        raise InterruptedError

    rollup.commit(
        "first", create_token_counts_df(spark, (1, "web", "en", "v1", 10, 40))
    )
    second_batch_df = create_token_counts_df(
        spark, (1, "web", "en", "v1", 3, 12), (None, "web", "en", "v1", 1, 4)
    )
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(token_counts, "union_by_name", simulate_cluster_failure)
        rollup.commit("second", second_batch_df)
    assert collect_rows(rollup.totals()) == [("web", "en", "v1", 1, 10, 40)]
    assert [rollup.commit("second", second_batch_df) for _ in range(2)] == [True, False]
    assert collect_rows(rollup.totals()) == [("web", "en", "v1", 2, 4, 16)]
    assert collect_rows(
        rollup.deltas().filter("doc_id = 1"), "n_documents", "n_tokens"
    ) == [(-1, -10), (1, 3), (1, 10)]


def test_rollup_handles_empty_batches_duplicates_and_nulls(spark, rollup):
    assert rollup.totals().isEmpty()
    assert rollup.commit("empty", count_tokens(documents(spark, []), BPE_RANKS_FILE))
    duplicate_rows = [
        (1, "a", None, "v1", 5, 9),
        (1, "a", None, "v1", 5, 9),
        (1, "b", None, "v1", 2, 9),
    ]
    rollup.commit(
        "odd",
        create_token_counts_df(
            spark, *duplicate_rows, *[(None, "c", None, "v1", 1, None)] * 2
        ),
    )
    assert collect_rows(rollup.totals()) == [
        ("a", None, "v1", 1, 5, 9),
        ("c", None, "v1", 2, 2, 0),
    ]
    rollup.commit("gone", deletes=create_doc_ids_df(spark, 1, 1, 99, None))
    assert collect_rows(rollup.totals()) == [("c", None, "v1", 2, 2, 0)]
