"""Read a folder of delivered files into a single DataFrame of readings, for analysis without running ingestion."""

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from furrow.functions.columns import all_of
from furrow.operators.enrichment import with_utc_timestamp
from furrow.scaling.joins import join_lookup
from furrow.schema import BATCH, MEASURE_COLUMNS, READING_COLUMNS, TEXT_MEASURES
from furrow.sources.batches import read_batches
from furrow.sources.delivery import Reader, stored_family
from furrow.sources.layout import NUMERIC_FAMILIES
from furrow.sources.listing import list_batches

logger = logging.getLogger(__name__)


class FolderContents(NamedTuple):
    """The readings loaded from a folder, plus the `batch_id` and `reason` for each skipped file."""

    readings: DataFrame
    skipped: DataFrame


def read_folder(
    spark: SparkSession, folder: str, reader: Reader = read_batches
) -> FolderContents:
    """Read a folder, skipping files that are corrupt, lack a required column or have non-numeric measures.

    `timestamp` is parsed to UTC, or null if invalid. Extra columns follow the five reading columns.
    """
    delivery = reader(list_batches(spark, folder), READING_COLUMNS)
    is_numeric = all_of(
        stored_family(name).isin(*NUMERIC_FAMILIES) for name in MEASURE_COLUMNS
    )
    skip_reason = (
        F.when(~F.col("is_intact"), "unreadable")
        .when(F.col("missing_columns").isNotNull(), "missing_columns")
        .when(~is_numeric, "not_numeric")
    )
    skipped_df = delivery.files.select(BATCH, skip_reason.alias("reason")).filter(
        "reason IS NOT NULL"
    )
    for row in skipped_df.groupBy("reason").count().collect():
        logger.warning(
            "Skipped %d files in %s: %s", row["count"], folder, row["reason"]
        )

    readings_df = join_lookup(
        delivery.rows, skipped_df.select(BATCH), [BATCH], "left_anti"
    )
    return FolderContents(
        with_utc_timestamp(readings_df.drop(*TEXT_MEASURES.values())), skipped_df
    )
