"""A Parquet table that supports upserts."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, lit, max_by, pmod
from pyspark.sql.types import IntegerType, StructField, StructType

from tideline.functions.columns import Keys, column, normalize_keys
from tideline.operators.lookups import filter_by_keys
from tideline.sinks.base import BatchSink
from tideline.sinks.batch_log import BatchLog
from tideline.sources.tables import Schema, to_struct_type

# An aggregate function that reduces all values written for a key to its current value.
MergeFunction = Callable[[Column], Column]

# The initial load is version 0. Versions between two batches are reserved for corrections.
VERSIONS_PER_BATCH = 1000
_VERSION_COL = "table_version"

MIN_COMPACTION_RATIO = 0.1

# Snapshots are partitioned by a hash bucket of the first key column.
KEY_BUCKETS = 256
_BUCKET_COL = "key_bucket"


def latest(value: Column) -> Column:
    """Return the value from the latest table version (last-write-wins merge)."""
    return max_by(value, _VERSION_COL)


class KeyedTable(BatchSink):
    """A merge-on-read table with one row per key. Keys must be unique within each batch.

    Each batch writes only its own rows, to a directory that is overwritten on replay. Write cost
    is therefore proportional to the change, and writes are idempotent even for additive merges.
    Reads combine the changes per key using ``merge``: ``latest``, ``F.sum``, ``F.max`` or any
    associative aggregate, given for all columns or per column name. Merged rows that do not
    satisfy ``keep`` are deleted.

    Every ``fold_every`` batches, the table is compacted into a snapshot (``folds``) that later
    reads start from. To bound write amplification, full compaction is deferred while the changes
    are small relative to the table. Until then, only the changes are compacted, into a delta
    (``digests``), which limits the number of directories a read opens.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: Schema,
        keys: Keys,
        merge: MergeFunction | Mapping[str, MergeFunction] = latest,
        keep: Column | None = None,
        fold_every: int = 32,
    ):
        self.schema = to_struct_type(schema)
        self.keys = normalize_keys(keys)
        value_cols = [name for name in self.schema.names if name not in self.keys]
        self.merge = {
            name: merge if callable(merge) else merge[name] for name in value_cols
        }
        self.keep = keep
        self.fold_every = fold_every
        self.changes = BatchLog(spark, f"{path}/changes", schema, _VERSION_COL)
        self.digests = BatchLog(spark, f"{path}/digests", schema, _VERSION_COL)
        bucketed_schema = StructType(
            [*self.schema, StructField(_BUCKET_COL, IntegerType())]
        )
        self.folds = BatchLog(spark, f"{path}/folds", bucketed_schema, _VERSION_COL)

    @classmethod
    def of(
        cls,
        df: DataFrame,
        path: str,
        keys: Keys,
        merge: MergeFunction | Mapping[str, MergeFunction] = latest,
    ) -> KeyedTable:
        """Create a table with the schema of ``df``."""
        return cls(df.sparkSession, path, df.schema, keys, merge)

    def load(self, df: DataFrame) -> None:
        """Write the initial load. Does nothing if the table has already been written to."""
        if self.is_unused():
            self.changes.store(self._own_columns(df), 0)

    def write(self, batch_df: DataFrame, batch_id: int) -> None:
        self.changes.require_none_from(_version(batch_id + 1))
        if batch_id and batch_id % self.fold_every == 0:
            self._fold(batch_id)
        self.changes.store(self._own_columns(batch_df), _version(batch_id))

    def correct(self, df: DataFrame) -> None:
        """Upsert corrections from outside the stream. Call only while the stream is stopped."""
        self.changes.store(
            self._own_columns(df), max(self.changes.batch_ids(), default=0) + 1
        )

    def read(
        self, before_batch: int | None = None, only: DataFrame | None = None
    ) -> DataFrame:
        """Return the current table, or its state just before batch ``before_batch``.

        ``only`` contains a subset of the key columns and restricts the merge to matching keys. If
        it includes the first key column, only the buckets for those keys are read.
        """
        snapshot_versions, delta_versions, change_versions = self._parts(before_batch)
        merged_df = self._merged(
            snapshot_versions, delta_versions, change_versions, only
        )
        return merged_df if self.keep is None else merged_df.where(self.keep)

    def is_unused(self, before_batch: int | None = None) -> bool:
        """Return whether the table has no writes, or none before ``before_batch`` if given."""
        return not any(self._parts(before_batch))

    def _parts(
        self, before_batch: int | None
    ) -> tuple[list[int], list[int], list[int]]:
        """Return the versions to read: latest snapshot, latest delta after it, and later changes."""
        end = float("inf") if before_batch is None else _version(before_batch)

        def get_versions_after(log: BatchLog, earlier_versions: list[int]) -> list[int]:
            start = max(earlier_versions, default=-1)
            return [version for version in log.batch_ids() if start < version < end]

        snapshot_versions = get_versions_after(self.folds, [])[-1:]
        delta_versions = (
            get_versions_after(self.digests, snapshot_versions)[-1:]
            if snapshot_versions
            else []
        )
        return (
            snapshot_versions,
            delta_versions,
            get_versions_after(self.changes, snapshot_versions + delta_versions),
        )

    def _merged(
        self,
        snapshots: list[int],
        deltas: list[int],
        changes: list[int],
        only: DataFrame | None = None,
    ) -> DataFrame:
        dfs = [self.changes.read(changes)]
        if deltas:
            dfs.append(self.digests.read(deltas))
        if snapshots:
            dfs.append(
                self.folds.read(snapshots)
                .where(self._in_buckets_of(only))
                .drop(_BUCKET_COL)
            )
        df = reduce(DataFrame.unionByName, dfs)
        if only is not None and snapshots + deltas + changes:
            filter_cols = [column(key) for key in self.keys if key in only.columns]
            df = filter_by_keys(df, only.select(*filter_cols))
        if len(snapshots + deltas + changes) > 1:
            agg_exprs = [
                merge_fn(column(name)).alias(name)
                for name, merge_fn in self.merge.items()
            ]
            df = df.groupBy(*map(column, self.keys)).agg(*agg_exprs)
        return self._own_columns(df)

    def _bucket(self) -> Column:
        key_field = self.schema[self.keys[0]]
        return pmod(
            F.hash(column(key_field.name).cast(key_field.dataType)), KEY_BUCKETS
        )

    def _in_buckets_of(self, keys: DataFrame | None) -> Column:
        if keys is None or self.keys[0] not in keys.columns:
            return lit(True)
        return col(_BUCKET_COL).isin(keys.agg(collect_set(self._bucket())).first()[0])

    def _fold(self, batch_id: int) -> None:
        """Compact the batches before ``batch_id``, which the stream will never replay."""
        snapshot_versions, delta_versions, change_versions = self._parts(batch_id)
        if not change_versions:
            return
        changed_bytes = self.changes.size(change_versions) + self.digests.size(
            delta_versions
        )
        if changed_bytes <= MIN_COMPACTION_RATIO * self.folds.size(snapshot_versions):
            self.digests.store(
                self._merged([], delta_versions, change_versions), change_versions[-1]
            )
        else:
            df = self.read(batch_id).withColumn(_BUCKET_COL, self._bucket())
            self.folds.store(
                df.hint("rebalance", _BUCKET_COL),
                change_versions[-1],
                partition_by=[_BUCKET_COL],
            )
        # Concurrent readers may still be using the versions just compacted, so delete only older ones.
        if snapshot_versions:
            self.folds.discard_own(before=snapshot_versions[0])
            self.digests.discard_own(before=max(snapshot_versions + delta_versions))
            self.changes.discard_own(before=max(snapshot_versions + delta_versions) + 1)

    def _own_columns(self, df: DataFrame) -> DataFrame:
        return df.select(*map(column, self.schema.names))


def _version(batch_id: int) -> int:
    return (batch_id + 1) * VERSIONS_PER_BATCH
