"""Helpers for building small test corpora. All texts are synthetic."""

import os
from collections.abc import Iterable

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)

# Column names used by the operators themselves, which could collide with input columns.
CLASHING_NAMES = """
    bucket calls candidates component_id copies count digest distance fingerprint first json label leaks line n_tokens
    numbers original part payload piece_ids pivot position prediction rank record row score shard size spans step
    text_checksum wanted _joined_doc_id
""".split()


def documents(spark: SparkSession, rows: Iterable[str | None | tuple]) -> DataFrame:
    """Build a documents DataFrame from texts (assigned IDs from 0) or tuples of the leading schema columns."""
    records = (
        row if isinstance(row, tuple) else (doc_id, row)
        for doc_id, row in enumerate(rows)
    )
    return spark.createDataFrame(
        pa.Table.from_pylist(
            [dict(zip(DOCUMENT_SCHEMA.names, row)) for row in records], DOCUMENT_SCHEMA
        )
    )


def with_clashing_columns(df: DataFrame) -> DataFrame:
    """Add columns that test for name collisions, each containing its own name as a literal."""
    return df.withColumns(
        {name: F.lit(name) for name in [*CLASHING_NAMES, "dotted.name"]}
    )


def read_table_rows(archive: str, table_name: str) -> list[dict]:
    """Read a Parquet table from the archive as a list of dicts, without using Spark."""
    return pq.read_table(os.path.join(archive, f"{table_name}.parquet")).to_pylist()


def collect_by_id(df: DataFrame, key: str = "doc_id") -> dict:
    """Collect rows as dicts, indexed by the `key` column."""
    return {row[key]: row for row in df.toArrow().to_pylist()}
