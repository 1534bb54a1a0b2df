"""Queries for checkpointed ingestion of the daily files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from furrow.plans.ingest import ACCEPTED, import_mark, ingest, store_new_files
from furrow.plans.schedule import catch_up, compute_daily_totals
from furrow.queries.shared_sql import WITH_RAW
from furrow.queries.workspace import create_warehouse, prepare_raw_folder
from furrow.schema import BATCH
from furrow.sources.listing import list_batches
from furrow.sources.stores import read_stored_batches
from furrow.sources.tables import read_high_water_mark, read_readings, read_table


def ingest_new_batches(spark: SparkSession, archive: str) -> DataFrame:
    """Ingest the batches above the archive's high-water mark.

    Returns each batch's status and summary statistics, along with the new high-water mark.
    """
    raw_dir = prepare_raw_folder(
        spark, archive, listing=read_table(spark, archive, "batch_arrivals")
    )
    warehouse = create_warehouse(spark)
    old_high_water_mark = read_high_water_mark(spark, archive, "raw_readings")
    import_mark(spark, warehouse, old_high_water_mark)
    result = ingest(spark, raw_dir, warehouse)
    new_high_water_mark = F.lit(
        old_high_water_mark if result.mark is None else result.mark
    ).cast("string")
    return result.outcomes.select(
        BATCH,
        "status",
        "total_records",
        "unique_sensors",
        "min_time",
        "max_time",
        new_high_water_mark.alias("new_mark"),
    )


INGEST_NEW_BATCHES_SQL = f"""{WITH_RAW},
old AS (SELECT max(last_batch_id) AS mark FROM ingest_marks WHERE feed = 'raw_readings'),
files AS (
    SELECT * FROM (SELECT batch_id FROM raw_readings UNION SELECT batch_id FROM batch_arrivals)
    WHERE coalesce(batch_id > (SELECT nullif(mark, '') FROM old), true)
),
summaries AS (
    SELECT batch_id, if(count(value) > 0, 'accepted', 'empty') AS status, count(value) AS total_records,
        count(DISTINCT sensor_id) AS unique_sensors, min(timestamp) AS min_time, max(timestamp) AS max_time
    FROM files LEFT JOIN (SELECT * FROM parsed WHERE is_complete) USING (batch_id) GROUP BY batch_id
)
SELECT *, coalesce(max(batch_id) FILTER (status = 'accepted') OVER (), (SELECT mark FROM old)) AS new_mark
FROM summaries
"""


def ingest_resume_after_stop(spark: SparkSession, archive: str) -> DataFrame:
    """Simulate a crash halfway through ingestion, between writing a batch and recording it, then rerun twice.

    Returns, per batch, the run that accepted it, its skip count and its stored row count.
    """
    raw_dir = prepare_raw_folder(spark, archive)
    warehouse = create_warehouse(spark)
    batch_ids = list_batches(spark, raw_dir).select(BATCH).orderBy(BATCH)
    midpoint = batch_ids.count() // 2
    boundary_batch_ids = [
        row[BATCH] for row in batch_ids.offset(max(midpoint - 1, 0)).limit(2).collect()
    ]
    if midpoint:
        ingest(spark, raw_dir, warehouse, through=boundary_batch_ids[0], run=1)
    if boundary_batch_ids:
        store_new_files(spark, raw_dir, warehouse, through=boundary_batch_ids[-1])
    ingest(spark, raw_dir, warehouse, run=2)
    ingest(spark, raw_dir, warehouse, run=3)

    is_accepted = F.col("status") == ACCEPTED
    ingested = read_stored_batches(spark, warehouse.ingested, "value double")
    return (
        warehouse.ingest_ledger.read(spark)
        .groupBy(BATCH)
        .agg(
            F.max(F.when(is_accepted, F.col("run"))).alias("accepted_in_run"),
            F.count_if(~is_accepted).cast("int").alias("times_skipped"),
        )
        .join(
            ingested.groupBy(BATCH).agg(F.count("*").alias("stored_rows")),
            BATCH,
            "left",
        )
        .fillna({"stored_rows": 0})
    )


INGEST_RESUME_AFTER_STOP_SQL = f"""{WITH_RAW},
files AS (
    SELECT batch_id, count(*) FILTER (is_complete) AS stored_rows,
        row_number() OVER (ORDER BY batch_id) <= count(*) OVER () // 2 AS in_first_run
    FROM parsed GROUP BY batch_id
)
SELECT batch_id, CASE WHEN stored_rows > 0 THEN if(in_first_run, 1, 2) END AS accepted_in_run,
    CASE WHEN stored_rows > 0 THEN 0 ELSE in_first_run::INT
        + coalesce(batch_id > max(batch_id) FILTER (stored_rows > 0 AND in_first_run) OVER (), true)::INT
        + coalesce(batch_id > max(batch_id) FILTER (stored_rows > 0) OVER (), true)::INT END AS times_skipped,
    stored_rows
FROM files
"""


def ingest_scheduled_runs(spark: SparkSession, archive: str) -> DataFrame:
    """Replay daily ingestion over the arrival history.

    Returns each run's totals, including the number of late files missed because they were below the high-water mark.
    """
    warehouse = create_warehouse(spark)
    catch_up(
        read_readings(spark, archive),
        read_table(spark, archive, "batch_arrivals"),
        warehouse,
    )
    return compute_daily_totals(warehouse.ingest_ledger.read(spark))


INGEST_SCHEDULED_RUNS_SQL = f"""{WITH_RAW},
files AS (
    SELECT batch_id, arrived_at::DATE AS arrival, count(*) FILTER (is_complete) AS records
    FROM batch_arrivals LEFT JOIN parsed USING (batch_id) GROUP BY ALL
),
runs AS (
    SELECT run_date, (SELECT max(batch_id) FROM files WHERE records > 0 AND arrival < run_date) AS previous_mark
    FROM (SELECT DISTINCT arrival AS run_date FROM files)
),
seen AS (SELECT *, coalesce(batch_id > previous_mark, true) AS is_taken FROM runs JOIN files ON arrival <= run_date)
SELECT run_date, count(*) FILTER (is_taken AND records > 0) AS files_processed,
    sum(if(is_taken, records, 0))::BIGINT AS records_processed,
    count(*) FILTER (is_taken AND records = 0) AS files_skipped,
    count(*) FILTER (NOT is_taken AND arrival = run_date) AS files_passed_over,
    max(batch_id) FILTER (records > 0) AS mark
FROM seen GROUP BY run_date
"""
