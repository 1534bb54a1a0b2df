"""Corpus preprocessing pipeline: language filtering, deduplication, benchmark decontamination and tokenization.

Each stage takes `(spark, docs, sf_dir)`, where `sf_dir` contains the `documents` and `benchmark` Parquet tables. All
stages except the last preserve their input columns, including arbitrary extra ones. Texts are never truncated,
identical rows are treated identically, ties are broken by the lowest id, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from furrow.llm.decontamination import drop_contaminated
from furrow.llm.language_id import fit_language_model, filter_by_language_score
from furrow.llm.line_dedup import drop_repeated_lines
from furrow.llm.pieces import encode_pieces
from furrow.llm.queries import PIECE_MODEL
from furrow.llm.simhash import drop_near_duplicates
from furrow.scaling.scratch import materialize_as_parquet
from furrow.sources.tables import read_table, read_table_repartitioned

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def _limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the Arrow batch size unless already configured, since several copies of each batch are held in memory."""
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, "4m")


def filter_by_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a language classifier on `lang` and drop documents with no letters or no confident prediction.

    Unlabelled documents are scored like any other. Null and empty texts have no letters, so they are dropped.
    """
    _limit_arrow_batch_size(spark)
    return filter_by_language_score(docs, fit_language_model(docs))


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate lines, keeping the first occurrence, and update `n_chars`. Keeps all rows and preserves nulls."""
    _limit_arrow_batch_size(spark)
    cleaned = drop_repeated_lines(docs)
    return (
        cleaned.withColumn("n_chars", F.length("text").cast("long"))
        if "n_chars" in docs.columns
        else cleaned
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each SimHash cluster. Documents with no words form one cluster."""
    _limit_arrow_batch_size(spark)
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item. Null and empty texts are kept."""
    _limit_arrow_batch_size(spark)
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's `doc_id` with its SentencePiece ids and a round-trip check, both null for a null text."""
    _limit_arrow_batch_size(spark)
    return encode_pieces(docs, PIECE_MODEL, verify=True)


STAGES = [
    ("language_id", filter_by_language),
    ("line_dedup", remove_repeated_lines),
    ("simhash_near_dedup", remove_near_duplicates),
    ("benchmark_decontamination", remove_benchmark_leaks),
    ("sentencepiece", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each result in the shared checkpoint directory."""
    docs = read_table_repartitioned(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_as_parquet(stage(spark, docs, sf_dir))
    return docs
