"""Storage for intermediate results in the cluster's shared checkpoint folder, where they survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from furrow.storage import make_temporary_folder

_scratch_folders: dict[str, str] = {}


def get_checkpoint_folder(spark: SparkSession) -> str:
    """This application's folder under `spark.checkpoint.dir`. Only a local session may leave that unset."""
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        configured_folder = spark.conf.get("spark.checkpoint.dir", None)
        if not configured_folder and sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that every executor can reach."
            )
        sc.setCheckpointDir(configured_folder or tempfile.mkdtemp(prefix="furrow-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the checkpoint folder, valid for the lifetime of this application."""
    checkpoint_folder = get_checkpoint_folder(spark)
    if checkpoint_folder not in _scratch_folders:
        _scratch_folders[checkpoint_folder] = make_temporary_folder(
            spark, checkpoint_folder
        )
    return f"{_scratch_folders[checkpoint_folder]}/{prefix}-{uuid.uuid4().hex}"


def truncate_lineage(rows: DataFrame) -> DataFrame:
    """Eagerly write `rows` to a reliable checkpoint and return the checkpointed DataFrame."""
    get_checkpoint_folder(rows.sparkSession)
    return rows.checkpoint()


def materialize_as_parquet(rows: DataFrame) -> DataFrame:
    """Write `rows` to a scratch path as Parquet and read them back.

    This costs more to write than a checkpoint, but it allows column pruning and gives the optimizer the actual size
    instead of an estimate that grows with every loop iteration.
    """
    path = new_scratch_path(rows.sparkSession, "table")
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache `rows` for reuse across the actions inside the block. Lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
