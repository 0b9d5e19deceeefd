"""A sink that logs the output of each micro-batch."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, get, lit
from pyspark.sql.types import LongType, StructField, StructType

from tideline.sinks.base import BatchSink
from tideline.sources.tables import Schema, to_struct_type, empty_table
from tideline.storage import Location, escape_glob

_SUCCESS_MARKER_OPTION = "mapreduce.fileoutputcommitter.marksuccessfuljobs"

# Each group of consecutive batches is compacted into one directory if its average batch size is
# below SMALL_BATCH_BYTES.
BATCHES_PER_GROUP = 256
SMALL_BATCH_BYTES = 128 * 2**20


class CheckpointMismatch(RuntimeError):
    """Raised when an output directory contains batches missing from the query's checkpoint."""


class BatchLog(BatchSink):
    """A Parquet table partitioned by batch ID. Replaying a batch overwrites its partition.

    ``read`` returns the rows of all committed batches, with the batch ID in ``id_column``.
    Older batches are compacted in groups to limit the directory count of a long-lived log.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: Schema,
        id_column: str = "batch_id",
    ):
        self.spark = spark
        self.path = path
        self.schema = to_struct_type(schema)
        self.id_column = id_column
        self._written: set[int] = set()

    @classmethod
    def of(cls, df: DataFrame, path: str) -> BatchLog:
        """Create a log using the session and schema of ``df``."""
        return cls(df.sparkSession, path, df.schema)

    def write(self, batch_df: DataFrame, batch_id: int) -> None:
        self.require_none_from(batch_id + 1)
        self.store(batch_df, batch_id)
        if batch_id and batch_id % BATCHES_PER_GROUP == 0:
            self._merge_group(batch_id // BATCHES_PER_GROUP - 1)

    def require_none_from(self, batch_id: int) -> None:
        """Raise if the log has batches at or after ``batch_id``, to avoid overwriting them."""
        # Only the first write needs a directory listing.
        if any(
            stored_id >= batch_id for stored_id in self._written or self.batch_ids()
        ):
            raise CheckpointMismatch(
                f"{self.path} was written under another checkpoint"
            )

    def store(
        self, batch_df: DataFrame, batch_id: int, partition_by: Sequence[str] = ()
    ) -> None:
        """Write a batch without checkpoint validation or compaction."""
        _write_parquet(batch_df, self.folder(batch_id), partition_by)
        self._written.add(batch_id)

    def batch_ids(self) -> list[int]:
        """Return the sorted IDs of committed batches that have their own partition directory."""
        return self._finished(self.id_column)

    def read(self, batch_ids: Iterable[int] | None = None) -> DataFrame:
        """Read all batches, or the given subset of ``batch_ids()``."""
        schema = StructType([*self.schema, StructField(self.id_column, LongType())])
        group_ids = set(self._finished("_merged/group") if batch_ids is None else ())
        if batch_ids is None:
            batch_ids = [
                n for n in self.batch_ids() if n // BATCHES_PER_GROUP not in group_ids
            ]
        batch_paths = [escape_glob(self.folder(batch_id)) for batch_id in batch_ids]
        reader = self.spark.read.schema(schema).option("basePath", self.path)
        df = (
            reader.parquet(*batch_paths)
            if batch_paths
            else empty_table(self.spark, schema)
        )
        if group_ids:
            compacted_paths = [
                escape_glob(self._group_folder(group_id)) for group_id in group_ids
            ]
            df = df.union(self.spark.read.schema(schema).parquet(*compacted_paths))
        return df

    def size(self, batch_ids: Iterable[int]) -> int:
        """Return the total size of the given batches in bytes."""
        return sum(
            Location(self.spark, self.folder(batch_id)).size() for batch_id in batch_ids
        )

    def discard_own(self, before: int) -> None:
        """Delete batches with IDs below ``before``, but only those written by this instance."""
        self._discard([batch_id for batch_id in self._written if batch_id < before])

    def folder(self, batch_id: int) -> str:
        """Return the path of a batch's partition directory."""
        return f"{self.path}/{self.id_column}={batch_id}"

    def _group_folder(self, group_id: int) -> str:
        return f"{self.path}/_merged/group={group_id}"

    def _finished(self, name: str) -> list[int]:
        markers = Location(self.spark, self.path).find(f"{name}=*/_SUCCESS")
        return sorted(int(marker.split("/")[-2].split("=")[1]) for marker in markers)

    def _merge_group(self, group_id: int) -> None:
        compacted_groups = set(self._finished("_merged/group"))
        batch_ids = [n for n in self.batch_ids() if n // BATCHES_PER_GROUP == group_id]
        if (
            group_id not in compacted_groups
            and self.size(batch_ids) < len(batch_ids) * SMALL_BATCH_BYTES
        ):
            _write_parquet(
                self.read(batch_ids).hint("rebalance"), self._group_folder(group_id)
            )
        # Defer deleting this group's batch directories until the next group, as readers may still
        # be using them.
        self._discard(
            [
                n
                for n in self._written
                if n // BATCHES_PER_GROUP in compacted_groups - {group_id}
            ]
        )

    def _discard(self, batch_ids: list[int]) -> None:
        for batch_id in batch_ids:
            Location(self.spark, self.folder(batch_id)).remove()
            self._written.remove(batch_id)


def _write_parquet(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    df.write.option(_SUCCESS_MARKER_OPTION, True).parquet(
        path, "overwrite", list(partition_by) or None
    )


def label_batches(
    log_df: DataFrame, name: str, labels: Sequence[int | None]
) -> DataFrame:
    """Add a column ``name`` containing ``labels[batch_id]`` for each log row."""
    label_array = lit(list(labels)).cast("array<int>")
    return log_df.withColumn(name, get(label_array, col("batch_id").cast("int")))
