"""Utilities for directories, small files and intermediate results on Hadoop-compatible storage."""

from __future__ import annotations

import json
import re
import tempfile
import uuid
from collections.abc import Iterator, Sequence
from contextlib import closing, contextmanager
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from tideline.functions.columns import quoted

SHARED_FOLDER_CONFIG_KEY = "spark.checkpoint.dir"


class Location:
    """A file or directory path, with file system operations that the DataFrame API lacks."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.path}/{name}")

    @property
    def scheme(self) -> str:
        return self._files.getUri().getScheme()

    @property
    def uri(self) -> str:
        return self._files.makeQualified(self._path).toUri().toString()

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def is_file(self) -> bool:
        return self._files.isFile(self._path)

    def size(self) -> int:
        """Return the size in bytes of the file, or of all files under the directory."""
        return self._files.getContentSummary(self._path).getLength()

    def find(self, pattern: str) -> list[str]:
        """Return the paths under the directory that match a glob pattern."""
        glob = Location(self.spark, f"{escape_glob(self.path)}/{pattern}")
        return [
            status.getPath().toString()
            for status in self._files.globStatus(glob._path) or []
        ]

    def make_folder(self) -> None:
        self._files.mkdirs(self._path)

    def move_to(self, target: Location) -> None:
        if not self._files.rename(self._path, target._path):
            raise OSError(f"could not move {self.path} to {target.path}")

    def remove(self) -> None:
        self._files.delete(self._path, True)

    def set_modified(self, epoch_millis: int) -> None:
        self._files.setTimes(self._path, epoch_millis, -1)

    def read_text(self) -> str:
        with closing(self._files.open(self._path)) as stream:
            return bytes(stream.readAllBytes()).decode()

    def write_text(self, text: str) -> None:
        with closing(self._files.create(self._path, True)) as stream:
            stream.write(text.encode())

    def read_json(self) -> Any:
        return json.loads(self.read_text())

    def write_json(self, content: Any) -> None:
        self.write_text(json.dumps(content))


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that ``path`` is matched literally."""
    return re.sub(r"([\\*?\[\]{},])", r"\\\1", path)


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master) is not None


def new_scratch_dir(spark: SparkSession) -> str:
    """Return a unique directory path under ``spark.checkpoint.dir``, accessible to all executors.

    The setting is optional only in local mode, which falls back to a temporary directory.
    """
    shared_dir = (
        spark.conf.get(SHARED_FOLDER_CONFIG_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not shared_dir:
        if not is_local_mode(spark):
            raise ValueError(
                f"set {SHARED_FOLDER_CONFIG_KEY} to a folder that all executors share"
            )
        shared_dir = tempfile.mkdtemp(prefix="tideline-")
        spark.sparkContext.setCheckpointDir(shared_dir)
    return f"{shared_dir.rstrip('/')}/tideline-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Compute ``rows`` once and write it to shared storage, so the result survives executor loss."""
    spark = rows.sparkSession
    scratch_dir = new_scratch_dir(rows.sparkSession)
    rows.write.parquet(scratch_dir)
    return spark.read.schema(rows.schema).parquet(scratch_dir)


def materialize_bucketed(
    rows: DataFrame, keys: Sequence[str], sort: bool = False, **options: str
) -> DataFrame:
    """Materialize ``rows`` as a bucketed table, so joins on ``keys`` do not need to shuffle it.

    With ``sort``, each bucket is a single file sorted by the keys.
    """
    spark = rows.sparkSession
    table_name = f"bucketed_{uuid.uuid4().hex}"
    config_keys = (
        "spark.sql.shuffle.partitions",
        "spark.sql.sources.bucketing.maxBuckets",
    )
    num_buckets = min(int(spark.conf.get(config_key)) for config_key in config_keys)
    if sort:
        rows = rows.repartition(num_buckets, *map(quoted, keys))
    writer = rows.write.bucketBy(num_buckets, *keys).options(
        path=new_scratch_dir(spark), **options
    )
    (writer.sortBy(*keys) if sort else writer).saveAsTable(table_name, "parquet")
    bucketed_df = spark.table(table_name)
    # Spark reads bucketing metadata only from the catalog. Once the table is resolved, the entry
    # is no longer needed, and dropping an external table leaves its files in place.
    spark.sql(f"DROP TABLE {table_name}")
    return bucketed_df


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` within a ``with`` block. Partitions on a lost executor are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
