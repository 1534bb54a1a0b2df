"""Backfill a full history of daily ingest runs in a single job.

After any run, the high-water mark is the highest id among the arrived files with complete rows, whether or not that
run ingested them. Each run's mark is therefore a running maximum by arrival date, so runs need not be sequential.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from furrow.operators.health import get_arrival_times
from furrow.operators.selection import drop_incomplete
from furrow.plans.ingest import ACCEPTED, EMPTY, IMPORTED, with_file_summaries
from furrow.plans.warehouse import Warehouse
from furrow.scaling.joins import join_lookup
from furrow.scaling.scratch import truncate_lineage
from furrow.schema import BATCH
from furrow.sinks.stages import write_batches

PASSED_OVER = "passed_over"


def catch_up(df: DataFrame, arrivals_df: DataFrame, warehouse: Warehouse) -> None:
    """Populate a warehouse as if ingest had run on every UTC date with an arrival, starting with no high-water mark.

    Batches not listed in `arrivals_df` are ignored. A rerun appends only new ledger entries.
    """
    complete_df = drop_incomplete(df)
    files_df = get_arrival_times(arrivals_df).select(
        BATCH, F.col("arrived_at").cast("date").alias("arrival_date")
    )
    entries_df = truncate_lineage(
        _build_ledger_entries(
            truncate_lineage(with_file_summaries(files_df, complete_df))
        )
    )
    ledger_df = warehouse.ingest_ledger.read(df.sparkSession)
    entries_df = entries_df.join(ledger_df, ["run_date", BATCH], "left_anti")

    accepted_df = entries_df.filter(F.col("status") == ACCEPTED).select(BATCH)
    write_batches(
        join_lookup(complete_df, accepted_df, [BATCH], "left_semi"), warehouse.ingested
    )
    warehouse.ingest_ledger.append(entries_df)


def _build_ledger_entries(files_df: DataFrame) -> DataFrame:
    has_rows = F.col("total_records") > 0
    # One row per calendar day, so a single window partition is enough.
    window = Window.orderBy("run_date")
    runs_df = (
        files_df.groupBy(F.col("arrival_date").alias("run_date"))
        .agg(F.max(F.when(has_rows, F.col(BATCH))).alias("mark"))
        .withColumn("mark", F.max("mark").over(window))
        .withColumns(
            {
                "run": F.row_number().over(window),
                "previous_mark": F.lag("mark").over(window),
            }
        )
    )
    # A file with rows gets its final status on arrival. An empty file is retried until the high-water mark passes it.
    last_run_date = files_df.agg(F.max("arrival_date")).scalar()
    attempts_df = files_df.withColumn(
        "until", F.when(has_rows, F.col("arrival_date")).otherwise(last_run_date)
    )
    is_above_mark = F.col("previous_mark").isNull() | (
        F.col(BATCH) > F.col("previous_mark")
    )
    return (
        attempts_df.withColumn(
            "run_date", F.explode(F.sequence("arrival_date", "until"))
        )
        .join(runs_df, "run_date")
        .filter(is_above_mark | (F.col("run_date") == F.col("arrival_date")))
        .withColumn(
            "status",
            F.when(~is_above_mark, PASSED_OVER)
            .when(has_rows, ACCEPTED)
            .otherwise(EMPTY),
        )
    )


def compute_daily_totals(ledger_df: DataFrame) -> DataFrame:
    """Summarize the ingest ledger by run date: file counts by outcome, records processed and the high-water mark."""
    status = F.col("status")
    return (
        ledger_df.filter(status != IMPORTED)
        .groupBy("run_date")
        .agg(
            F.count_if(status == ACCEPTED).alias("files_processed"),
            F.sum(
                F.when(status == ACCEPTED, F.col("total_records")).otherwise(0)
            ).alias("records_processed"),
            F.count_if(~status.isin(ACCEPTED, PASSED_OVER)).alias("files_skipped"),
            F.count_if(status == PASSED_OVER).alias("files_passed_over"),
            F.max("mark").alias("mark"),
        )
    )
