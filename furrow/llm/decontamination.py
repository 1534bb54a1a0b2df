"""Detect benchmark contamination by matching question and answer n-grams against a corpus.

Texts are tokenised into words: runs of digits, ASCII letters and non-ASCII characters, with A to Z lower-cased. Each
word n-gram (sliding window) of a benchmark item is added to an Aho-Corasick automaton, which finds all matches in a
single pass over a document. Matches are then mapped back to offsets in the original text.
"""

import math
import re
from collections.abc import Sequence

import ahocorasick
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from furrow.llm.expressions import evaluate_once, text_or_empty, utf8_bytes
from furrow.llm.tasks import broadcast_factory, make_row_udf
from furrow.llm.window_filter import filter_candidate_texts
from furrow.scaling.joins import join_lookup, join_sparse_lookup
from furrow.scaling.scratch import materialize_as_parquet
from furrow.storage import create_empty_dataframe

WINDOW_WORDS = 10

# An automaton uses about 450 bytes of memory in each Python worker per byte of benchmark text.
MAX_BENCHMARK_BYTES = 512 * 1024

_WINDOWS_PER_PASSAGE = 200
_FILTER_BYTES_PER_BYTE = 2
_WORD_PATTERN = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
_NORMALISATION_TABLE = bytes(
    byte if _WORD_PATTERN.match(chr(byte)) else ord(" ") for byte in range(256)
).lower()
_LEAKS_SCHEMA = (
    "struct<n_words: long, n_hit: long, item_ids: array<string>,"
    " spans: array<struct<first_word: long, end_word: long, start: long, end: long>>>"
)


def find_benchmark_leaks(
    documents: DataFrame,
    benchmark: DataFrame,
    text_columns: Sequence[str] = ("text",),
    window_words: int = WINDOW_WORDS,
    max_benchmark_bytes: int = MAX_BENCHMARK_BYTES,
) -> DataFrame:
    """Add a `leaks` struct column to `documents`, replacing any existing column of that name.

    The struct contains `n_words`; `n_hit`, the number of words covered by a matching window; the matching `item_ids`,
    sorted as strings; and `spans`, the merged match intervals as word and code point offsets, with exclusive ends.

    `benchmark` must have `item_id` and `text_columns`, such as a question and an answer, which are windowed separately.
    A text shorter than `window_words` forms one window. Null text has no words, and an item with a null id still
    matches but is omitted from `item_ids`. Each row is scanned in full and independently, so duplicate rows and null
    ids do not affect matching. An empty corpus returns no rows, and an empty benchmark produces no matches.

    The benchmark size is checked before broadcasting. Above `max_benchmark_bytes`, it is sharded across several
    automata, with the same result. A Bloom filter of all windows then preselects the candidate texts to scan, so
    additional shards do not add passes over the corpus.
    """
    passages = F.concat(
        *(
            _split_into_passages(text_or_empty(name), window_words)
            for name in text_columns
        )
    )
    items = benchmark.select(
        F.col("item_id").cast("string"), F.explode(passages).alias("text")
    )
    total_bytes = (
        items.agg(
            F.sum(F.length("text") + F.coalesce(F.length("item_id"), F.lit(1)))
        ).first()[0]
        or 1
    )
    num_shards = math.ceil(total_bytes / max_benchmark_bytes)

    def scan_with_shard(shard_id: int, text: Column, previous_leaks: Column) -> Column:
        shard_items = items.filter(
            F.pmod(F.xxhash64("item_id", "text"), F.lit(num_shards)) == shard_id
        ).collect()
        shard_items = [(item_id, bytes(text)) for item_id, text in shard_items]
        get_automaton = broadcast_factory(
            documents.sparkSession, _build_automaton, shard_items, window_words
        )

        def benchmark_leaks(text: bytes, previous_leaks: dict | None) -> dict:
            return _scan_for_leaks(get_automaton(), text, previous_leaks)

        return make_row_udf(benchmark_leaks, _LEAKS_SCHEMA)(text, previous_leaks)

    null_leaks = F.lit(None).cast(_LEAKS_SCHEMA)
    if num_shards == 1:
        return documents.withColumn(
            "leaks", scan_with_shard(0, utf8_bytes(), null_leaks)
        )

    digest = F.sha2(utf8_bytes(), 256).alias("digest")
    texts = documents.select(utf8_bytes().alias("text"))
    candidates = filter_candidate_texts(
        texts, items, _normalise, window_words, _FILTER_BYTES_PER_BYTE * total_bytes
    )
    candidates = materialize_as_parquet(candidates.distinct().select(digest, "text"))
    matches = create_empty_dataframe(
        documents.sparkSession, f"digest string, leaks {_LEAKS_SCHEMA}"
    )
    for shard_id in range(num_shards):
        leaks = scan_with_shard(shard_id, F.col("text"), F.col("leaks")).alias("leaks")
        scanned_df = join_lookup(candidates, matches, ["digest"]).select(
            "digest", leaks
        )
        matches = materialize_as_parquet(scanned_df).filter("leaks.n_hit > 0")

    joined_df = join_sparse_lookup(
        documents.select(F.struct("*").alias("row"), digest), matches, ["digest"]
    )
    n_words = F.regexp_count(text_or_empty("row.text"), F.lit(_WORD_PATTERN.pattern))
    leaks = F.coalesce(
        "leaks", F.struct(n_words, F.lit(0), F.array(), F.array()).cast(_LEAKS_SCHEMA)
    )
    return joined_df.select(F.col("row").withField("leaks", leaks).alias("row")).select(
        "row.*"
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, **options
) -> DataFrame:
    """Drop rows that match any benchmark window, preserving all columns. See `find_benchmark_leaks` for options."""
    wrapped_df = documents.select(F.struct("*").alias("row"), "text")
    return (
        find_benchmark_leaks(wrapped_df, benchmark, **options)
        .filter("leaks.n_hit = 0")
        .select("row.*")
    )


def _split_into_passages(text: Column, window_words: int) -> Column:
    """Split text into overlapping passages, preserving every window, so no item is too large for one automaton."""

    def chunk_words(words: Column) -> Column:
        starts = F.sequence(
            F.lit(1),
            F.greatest(F.size(words) - window_words + 1, F.lit(1)),
            F.lit(_WINDOWS_PER_PASSAGE),
        )
        length = _WINDOWS_PER_PASSAGE + window_words - 1
        return F.transform(
            starts,
            lambda start: F.array_join(F.slice(words, start, length), " ").cast(
                "binary"
            ),
        )

    return evaluate_once(
        F.regexp_extract_all(text, F.lit(_WORD_PATTERN.pattern), 0), chunk_words
    )


def _normalise(text: bytes) -> bytes:
    """Lower-case ASCII letters and replace each non-word byte with a space."""
    return text.translate(_NORMALISATION_TABLE)


def _join_with_spaces(words: Sequence[bytes]) -> str:
    """Join and pad words with single spaces so windows match only whole words. Each byte decodes to one character."""
    return b" ".join([b"", *words, b""]).decode("latin-1")


def _build_automaton(
    items: Sequence[tuple[str | None, bytes]], window_words: int
) -> ahocorasick.Automaton:
    """Build an automaton that maps each window to its word count and the ids of the items containing it."""
    automaton = ahocorasick.Automaton()
    for item_id, text in items:
        words = _normalise(text).split()
        length = min(window_words, len(words))
        for start in range(len(words) - length + 1 if words else 0):
            window = _join_with_spaces(words[start : start + length])
            if window not in automaton:
                automaton.add_word(window, (length, set()))
            automaton.get(window)[1].add(item_id)
    automaton.make_automaton()
    return automaton


def _scan_for_leaks(
    automaton: ahocorasick.Automaton, text: bytes, previous_leaks: dict | None
) -> dict:
    """Scan one text for benchmark matches and merge them with `previous_leaks` from earlier shards."""
    words = _normalise(text).split()
    padded_text = _join_with_spaces(words)
    spans = (
        [(span["first_word"], span["end_word"]) for span in previous_leaks["spans"]]
        if previous_leaks
        else []
    )
    id_sets, end_word, position = {}, 0, 0
    for match_end, (length, item_ids) in (
        automaton.iter(padded_text) if len(automaton) else ()
    ):
        end_word += padded_text.count(" ", position, match_end)
        position = match_end
        spans.append((end_word - length, end_word))
        id_sets[id(item_ids)] = item_ids

    merged_spans: list[list[int]] = []
    for start, end in sorted(spans):
        if merged_spans and start <= merged_spans[-1][1]:
            merged_spans[-1][1] = max(merged_spans[-1][1], end)
        else:
            merged_spans.append([start, end])
    offsets = (
        [word.span() for word in _WORD_PATTERN.finditer(text.decode(errors="replace"))]
        if merged_spans
        else []
    )
    return {
        "n_words": len(words),
        "n_hit": sum(end - start for start, end in merged_spans),
        "item_ids": sorted(
            set(previous_leaks["item_ids"] if previous_leaks else ()).union(
                *id_sets.values()
            )
            - {None}
        ),
        "spans": [
            (start, end, offsets[start][0], offsets[end - 1][1])
            for start, end in merged_spans
        ],
    }
