"""Token totals by source, language and tokenizer version, maintained incrementally with signed deltas.

A batch inserts, updates or deletes documents. New counts are recorded as positive deltas and the counts they replace
as negative deltas (retractions), and both are added to the previous totals. Stored text is never re-tokenized.
"""

import base64
import re
import uuid
from dataclasses import dataclass
from pathlib import PurePath

import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from furrow.llm.expressions import utf8_bytes
from furrow.llm.tasks import MemoCache, broadcast_factory, make_row_udf
from furrow.llm.tokenizer_files import read_tokenizer_file
from furrow.scaling.joins import union_by_name
from furrow.storage import create_empty_dataframe, read_dataset, scan_parquet

# Pre-tokenization pattern that byte-level BPE tokenizers apply before merging bytes.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Equivalent pattern that consumes whitespace in blocks, so runs of millions of spaces don't overflow the regex stack.
_STACK_SAFE_PATTERN = SPLIT_PATTERN.replace(r"\s+(?!\S)", r"(?:\s{128})*\s+(?!\S)")

GROUP = ("source", "lang", "tokenizer_version")
MEASURES = ("n_documents", "n_tokens", "n_bytes")

_TOTALS = "source string, lang string, tokenizer_version string, n_documents long, n_tokens long, n_bytes long"
_DELTAS = f"doc_id long, {_TOTALS}"
_COMMITS = "batch_id string, sequence long, folder string"

# No SPLIT_PATTERN match spans a non-whitespace character and a following space, so it is safe to split text there.
_WORD_START = re.compile(r" (?<=\S )")


def count_tokens(
    documents: DataFrame, ranks_file: str, tokenizer_version: str | None = None
) -> DataFrame:
    """Return each row's `doc_id`, `source`, `lang`, `tokenizer_version`, `n_tokens` and `n_bytes`.

    `ranks_file` is a byte-level BPE vocabulary in tiktoken format, and its stem is the default `tokenizer_version`.
    Text is never truncated, and special tokens are treated as ordinary text. Null and empty texts count as zero.
    Other columns are ignored.
    """
    get_counters = broadcast_factory(
        documents.sparkSession,
        _make_word_token_counters,
        read_tokenizer_file(ranks_file),
    )

    def count_text_tokens(text: bytes) -> int:
        count_first_word, count_subsequent_word = get_counters()
        first_word, *subsequent_words = _WORD_START.split(text.decode(errors="replace"))
        return count_first_word(first_word) + sum(
            map(count_subsequent_word, subsequent_words)
        )

    return documents.select(
        "doc_id",
        "source",
        "lang",
        F.lit(tokenizer_version or PurePath(ranks_file).stem).alias(
            "tokenizer_version"
        ),
        make_row_udf(count_text_tokens, "long")(utf8_bytes()).alias("n_tokens"),
        F.length(utf8_bytes()).cast("long").alias("n_bytes"),
    )


def _make_word_token_counters(ranks_text: bytes) -> tuple:
    """Return two token counters: one for the first word of a text, and a memoized one for words after a space."""
    ranks = {
        base64.b64decode(token): int(rank)
        for token, rank in map(bytes.split, ranks_text.splitlines())
    }
    encoding = tiktoken.Encoding(
        "ranks", pat_str=_STACK_SAFE_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )

    def count_word_tokens(word: str) -> int:
        return len(encoding.encode_ordinary(word))

    return (
        count_word_tokens,
        MemoCache(lambda word: count_word_tokens(" " + word)).__getitem__,
    )


@dataclass(frozen=True)
class TokenRollup:
    """Incrementally maintained token totals stored under `path`. Concurrent writers are not supported.

    Commits are atomic and idempotent. A batch writes its deltas and totals to a new directory and takes effect when a
    row pointing to it is appended to the commit log. Interrupted batches have no effect, and replayed ones are skipped.
    """

    spark: SparkSession
    path: str

    def totals(self) -> DataFrame:
        """Return `n_documents`, `n_tokens` and `n_bytes` per non-empty group. Null is a valid source or language."""
        return scan_parquet(
            self.spark,
            [f"{folder}/totals" for folder in self._commits().values()][-1:],
            _TOTALS,
        )

    def deltas(self) -> DataFrame:
        """Return all committed per-document deltas with their group keys and measures. Retractions are negative."""
        paths = [
            f"{folder}/{dataset}"
            for folder in self._commits().values()
            for dataset in ("added", "withdrawn")
        ]
        return scan_parquet(self.spark, paths, _DELTAS)

    def commit(
        self,
        batch_id: str,
        upserts: DataFrame | None = None,
        deletes: DataFrame | None = None,
    ) -> bool:
        """Apply a batch and return True, or return False if `batch_id` is already committed.

        `upserts` is the output of `count_tokens`. Each row replaces the document's count for that tokenizer version,
        even if its source or language changed. Rows for the same document and version are deduplicated to the highest
        count. Rows with a null id are all counted and can never be updated.

        `deletes` lists `doc_id`s to remove across all versions and takes precedence over upserts in the same batch.
        Unknown ids are ignored. An empty batch is still committed and leaves the totals unchanged.
        """
        commits = self._commits()
        if batch_id in commits:
            return False
        folder_name = uuid.uuid4().hex
        upserts = (
            create_empty_dataframe(self.spark, _DELTAS) if upserts is None else upserts
        )
        deleted_ids = (
            create_empty_dataframe(self.spark, "doc_id long")
            if deletes is None
            else deletes.select("doc_id")
        )

        def materialize(dataset: str, df: DataFrame) -> DataFrame:
            path = f"{self.path}/batches/{folder_name}/{dataset}"
            df.write.parquet(path)
            return scan_parquet(self.spark, [path], df.schema)

        added = materialize(
            "added",
            _deduplicate_counts(upserts).join(deleted_ids, "doc_id", "left_anti"),
        )
        # The range filter is pushed down, so a batch of new, higher ids reads only the history's Parquet footers.
        min_id, max_id = (
            added.select("doc_id")
            .union(deleted_ids)
            .agg(F.min("doc_id"), F.max("doc_id"))
            .first()
        )
        history = self.deltas().filter(F.col("doc_id").between(min_id, max_id))
        superseded = history.join(added, ["doc_id", "tokenizer_version"], "left_semi")
        old_counts = _sum_deltas(
            superseded.unionByName(history.join(deleted_ids, "doc_id", "left_semi")),
            "doc_id",
            *GROUP,
        )
        retracted = materialize(
            "withdrawn",
            old_counts.withColumns({measure: -F.col(measure) for measure in MEASURES}),
        )
        materialize(
            "totals",
            _sum_deltas(union_by_name([self.totals(), added, retracted]), *GROUP),
        )

        log_entry = self.spark.range(1, numPartitions=1).select(
            F.lit(batch_id).alias("batch_id")
        )
        # Write each entry to its own directory, so a later write cannot commit files left by an interrupted one.
        log_entry.write.parquet(
            f"{self.path}/commits/sequence={len(commits)}/folder={folder_name}"
        )
        return True

    def _commits(self) -> dict[str, str]:
        """Map each committed batch id to its directory, oldest first."""
        log = read_dataset(self.spark, f"{self.path}/commits", _COMMITS).select(
            "sequence", "batch_id", "folder"
        )
        return {
            entry.batch_id: f"{self.path}/batches/{entry.folder}"
            for entry in sorted(log.collect())
        }


def _deduplicate_counts(counts: DataFrame) -> DataFrame:
    """Convert counts to deltas, keeping the highest per document and version. Null-id rows are summed per group."""
    column_types = {
        "doc_id": "long",
        "n_tokens": "long",
        "n_bytes": "long",
    } | dict.fromkeys(GROUP, "string")
    counts = counts.select(
        *(F.col(name).cast(data_type) for name, data_type in column_types.items())
    )
    counts = counts.fillna(0, ["n_tokens", "n_bytes"])
    has_null_id = F.col("doc_id").isNull()
    grouped = counts.groupBy(
        "doc_id", "tokenizer_version", F.when(has_null_id, F.struct("source", "lang"))
    ).agg(
        F.max(
            F.struct(
                "n_tokens", "n_bytes", "source", "lang", F.lit(1).alias("n_documents")
            )
        ).alias("greatest"),
        F.count("*").alias("n_documents"),
        F.sum("n_tokens").alias("n_tokens"),
        F.sum("n_bytes").alias("n_bytes"),
    )
    measures = (
        F.when(has_null_id, F.col(name)).otherwise(F.col("greatest")[name]).alias(name)
        for name in MEASURES
    )
    return grouped.select(
        "doc_id", "greatest.source", "greatest.lang", "tokenizer_version", *measures
    )


def _sum_deltas(deltas: DataFrame, *keys: str) -> DataFrame:
    sums = deltas.groupBy(*keys).agg(
        *(F.sum(measure).alias(measure) for measure in MEASURES)
    )
    return sums.filter("n_documents <> 0")
