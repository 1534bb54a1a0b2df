"""Spark session helpers. These settings only tune performance; job results are the same in any session."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Creating a folder has a fixed cost regardless of row count, so even small writes benefit from parallelism.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "16k",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "1000",
}

SMALL_BATCHES_SETTING = "spark.furrow.maxSmallBatches"
DEFAULT_SMALL_BATCHES = 200

# For batches up to this size, Spark's overhead of opening or creating the file exceeds the cost of processing its rows.
SMALL_BATCH_ROWS = 20_000


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings. `master` defaults to the one set by spark-submit."""
    builder = SparkSession.builder.appName("furrow").config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    # By default, Spark starts one listing task per folder, which for small folders costs far more than the listing.
    parallelism_key = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    spark.conf.set(
        parallelism_key,
        spark.conf.get(parallelism_key, None)
        or str(get_cpu_bound_partition_count(spark)),
    )
    return spark


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply SQL settings, restoring the previous values on exit."""
    previous_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in previous_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def get_task_slots(spark: SparkSession) -> int:
    """Return the number of tasks the cluster can run concurrently."""
    return spark.sparkContext.defaultParallelism


def get_cpu_bound_partition_count(spark: SparkSession) -> int:
    """Return a partition count for CPU-bound stages, which AQE would otherwise coalesce based on input size."""
    return max(
        get_task_slots(spark), int(spark.conf.get("spark.sql.shuffle.partitions"))
    )


def get_max_small_batches(spark: SparkSession) -> int:
    """Return the number of small batches above which tasks read and write their files with Arrow."""
    return int(spark.conf.get(SMALL_BATCHES_SETTING, str(DEFAULT_SMALL_BATCHES)))
