"""Predefined corpus jobs. Each takes `(spark, data_dir)`, where `data_dir` is a directory of Parquet tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from furrow.llm.capture_index import build_capture_histories
from furrow.llm.decontamination import find_benchmark_leaks
from furrow.llm.labelers import BASE_KINDS
from furrow.llm.language_id import fit_language_model, identify_language
from furrow.llm.line_dedup import find_repeated_lines, remove_lines
from furrow.llm.personal_data import find_personal_data, fit_span_classifier
from furrow.llm.pieces import encode_pieces
from furrow.llm.pivot_index import build_index, quantise, search_top_k
from furrow.llm.simhash import find_near_duplicate_groups
from furrow.llm.warc import read_records, write_archives
from furrow.scaling.scratch import new_scratch_path
from furrow.sources.tables import read_table, read_table_repartitioned

PIECE_MODEL = "piece_bpe_32k.model"


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect PII per document, returning counts and a digest of the base spans, plus all spans as `kind:start:end`."""

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def count_spans(kind: str) -> Column:
        return (
            F.size(F.filter("spans", lambda span: span.kind == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    documents = read_table_repartitioned(spark, data_dir, "documents")
    return find_personal_data(documents, fit_span_classifier(documents)).select(
        "doc_id",
        *(count_spans(kind.name) for kind in BASE_KINDS),
        F.sha2(format_spans(F.filter("spans", lambda span: span.is_base)), 256).alias(
            "base_sha256"
        ),
        format_spans(F.col("spans")).alias("spans"),
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 10 neighbors of every 100th embedding by inner product, with vectors quantized to 1/1024."""
    vectors = read_table(spark, data_dir, "embeddings").select(
        "vec_id", quantise("embedding", 1024).alias("vector")
    )
    return search_top_k(build_index(vectors), vectors.filter("vec_id % 100 = 0"), k=10)


NEAREST_EMBEDDINGS_SQL = """
WITH vectors AS (
    SELECT vec_id, [floor(1024 * x::DOUBLE) FOR x IN embedding] AS vector FROM embeddings
    WHERE len([x FOR x IN embedding IF x IS NULL OR NOT isfinite(x)]) = 0
), scored AS (
    SELECT query.vec_id AS query_id, other.vec_id, list_dot_product(query.vector, other.vector)::BIGINT AS score
    FROM vectors query JOIN vectors other ON query.vec_id <> other.vec_id WHERE query.vec_id % 100 = 0
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank, vec_id, score
FROM scored QUALIFY rank <= 10
"""


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that duplicate an earlier line, returning each document's cleaned text and removed line numbers."""
    documents = read_table_repartitioned(spark, data_dir, "documents").select(
        "doc_id", "text"
    )
    cleaned = remove_lines(
        documents, find_repeated_lines(documents), numbers_column="removed_lines"
    )
    return cleaned.withColumn("n_removed", F.size("removed_lines").cast("long"))


def piece_encodings(
    spark: SparkSession, data_dir: str, model_file: str = PIECE_MODEL
) -> DataFrame:
    """Return each document's SentencePiece ids, piece count, and whether the ids decode to the original text."""
    encoded = encode_pieces(
        read_table_repartitioned(spark, data_dir, "documents"), model_file, verify=True
    )
    return encoded.withColumn("n_pieces", F.array_size("piece_ids").cast("long"))


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal SimHash fingerprint and the minimum id in its near-duplicate group."""
    groups = find_near_duplicate_groups(
        read_table_repartitioned(spark, data_dir, "documents")
    )
    return groups.withColumn("fingerprint", F.format_string("%016x", "fingerprint"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report benchmark contamination per document: overlapping word count, matched items and span offsets."""
    documents = read_table_repartitioned(spark, data_dir, "documents").select(
        "doc_id", "text"
    )
    spans = F.transform(
        "leaks.spans", lambda span: F.concat_ws(":", span.start, span.end)
    )
    return find_benchmark_leaks(
        documents, read_table(spark, data_dir, "benchmark")
    ).select(
        "doc_id",
        "leaks.n_words",
        "leaks.n_hit",
        F.size("leaks.item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("leaks.item_ids", ","), 256).alias("items_sha256"),
        (F.col("leaks.n_hit") > 0).alias("contaminated"),
        F.array_join(spans, ",").alias("spans"),
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip all pages through WARC files and return each record with its position in the capture index."""
    files = write_archives(
        read_table_repartitioned(spark, data_dir, "pages"),
        new_scratch_path(spark, "warc"),
    )
    record_columns = (
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
    )
    return build_capture_histories(read_records(files)).select(
        *record_columns, "url_key", "capture_number", "position"
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. About 25% of documents are excluded from training and marked `held_out`."""
    documents = read_table_repartitioned(spark, data_dir, "documents")
    is_held_out = (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)
    predictions = identify_language(
        documents, fit_language_model(documents.filter(~is_held_out))
    )
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )
