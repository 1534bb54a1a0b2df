"""Upserts and deletes on plain Parquet that rewrite only the partitions containing a changed key."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from furrow.scaling.joins import join_on_keys
from furrow.scaling.scratch import cached
from furrow.sinks.stages import rebalance_by_key, replace_partitions
from furrow.storage import exists, recover_staged_writes, read_dataset, staged

_SHARD = "shard"
_DELETED = "is_deleted"


@dataclass(frozen=True)
class KeyedTable:
    """A Parquet table that supports upserts and deletes by key. Key comparison is null-safe.

    `columns` is the table's DDL schema. `shard_by` is a SQL expression over the keys that determines a row's partition.
    It must have low cardinality, such as a date or a hash bucket.
    """

    path: str
    columns: str
    keys: tuple[str, ...]
    shard_by: str

    def read(self, spark: SparkSession) -> DataFrame:
        """Return the table's current rows."""
        return self._live(self._stored(spark))

    def read_matching(self, lookup_df: DataFrame) -> DataFrame:
        """Return the current rows for the keys in `lookup_df`, scanning only the partitions of those keys."""
        keys_df = lookup_df.select(*self.keys).distinct()
        return join_on_keys(
            self._read_shards_of(lookup_df), keys_df, self.keys, "left_semi"
        )

    def merge(self, upserts: DataFrame, deletes: DataFrame | None = None) -> None:
        """Upsert the rows in `upserts` by key and delete the keys in `deletes`.

        Overwriting a folder is not atomic, so the new partitions are staged first. If a merge is interrupted, the next
        merge completes it before reading any data.
        """
        changes_df = upserts.select(*self._names).withColumn(_DELETED, F.lit(False))
        if deletes is not None:
            # Keep tombstones until the next rewrite so that a partition is overwritten even if all its rows are deleted.
            tombstones_df = deletes.select(*self.keys).withColumn(_DELETED, F.lit(True))
            changes_df = changes_df.unionByName(tombstones_df, allowMissingColumns=True)
        if not exists(changes_df.sparkSession, self.path):
            self._replace_shards(changes_df)
            return
        with cached(changes_df):
            unchanged_df = join_on_keys(
                self._read_shards_of(changes_df),
                changes_df.select(*self.keys),
                self.keys,
                "left_anti",
            )
            with staged(
                unchanged_df.withColumn(_DELETED, F.lit(False)).unionByName(changes_df),
                self._staging,
            ) as merged_df:
                self._replace_shards(merged_df)

    @property
    def _names(self) -> list[str]:
        return StructType.fromDDL(self.columns).names

    @property
    def _staging(self) -> str:
        return f"{self.path}.staging"

    def _stored(self, spark: SparkSession) -> DataFrame:
        return read_dataset(
            spark, self.path, f"{self.columns}, {_DELETED} boolean, {_SHARD} string"
        )

    def _live(self, stored_df: DataFrame) -> DataFrame:
        return stored_df.filter(~F.col(_DELETED)).select(*self._names)

    def _with_shard(self, df: DataFrame) -> DataFrame:
        return df.withColumn(
            _SHARD, F.expr(f"coalesce(string({self.shard_by}), 'none')")
        )

    def _read_shards_of(self, df: DataFrame) -> DataFrame:
        recover_staged_writes(df.sparkSession, self._staging, self._replace_shards)
        shards = [
            row[_SHARD]
            for row in self._with_shard(df).select(_SHARD).distinct().collect()
        ]
        return self._live(
            self._stored(df.sparkSession).filter(F.col(_SHARD).isin(shards))
        )

    def _replace_shards(self, df: DataFrame) -> None:
        replace_partitions(
            rebalance_by_key(self._with_shard(df), _SHARD), self.path, _SHARD
        )
