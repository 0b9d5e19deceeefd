"""Spark configuration applied when starting a streaming query."""

from __future__ import annotations

import re
import threading
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from tideline.storage import Location, is_local_mode

Settings = Mapping[str, str]

SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
JOIN_STATE_FORMAT = "spark.sql.streaming.join.stateFormatVersion"

_STREAMING = "org.apache.spark.sql.execution.streaming"
ROCKSDB_STATE_STORE_PROVIDER = f"{_STREAMING}.state.RocksDBStateStoreProvider"

_ROCKSDB = "spark.sql.streaming.stateStore.rocksdb"

_STATEFUL_OPERATOR_PATTERN = re.compile("Aggregate|Distinct|Deduplicate|WithState")

_session_settings_lock = threading.RLock()


def default_settings(spark: SparkSession, checkpoint: str, live: bool) -> Settings:
    """Return defaults for streams of any size, omitting those already set on the session."""
    settings = {
        STATE_STORE: ROCKSDB_STATE_STORE_PROVIDER,
        # Changelogs speed up commits but slow down restarts, which suits long-running queries.
        f"{_ROCKSDB}.changelogCheckpointing.enabled": str(live),
        "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
        # Avoid re-sorting a sorted, bucketed lookup table in every batch.
        "spark.sql.legacy.bucketedTableScan.outputOrdering": "true",
    }
    if spark.conf.get(STATE_STORE, None) in (None, ROCKSDB_STATE_STORE_PROVIDER):
        # Joins open and commit one state store per partition instead of four. Requires RocksDB.
        settings[JOIN_STATE_FORMAT] = "3"
    if is_local_mode(spark):
        settings[SHUFFLE_PARTITIONS] = str(spark.sparkContext.defaultParallelism)
    if Location(spark, checkpoint).scheme == "file":
        # Renames are atomic on a mounted file system, and Hadoop already writes checksums there.
        manager_class = (
            f"{_STREAMING}.checkpointing.FileSystemBasedCheckpointFileManager"
        )
        settings["spark.sql.streaming.checkpointFileManagerClass"] = manager_class
        settings["spark.sql.streaming.checkpoint.fileChecksum.enabled"] = "false"
    return _filter_unset_settings(spark, settings)


def watermark_settings(stream: DataFrame, flush: bool) -> Settings:
    """Return settings that make a new watermark drop late rows starting with the next batch.

    By default Spark waits one extra batch, which chained stateful operators require. Such streams
    always flush, so the no-data batch absorbs that delay whenever input pauses. Tideline's
    built-in jobs have at most one stateful operator.
    """
    is_chained = _stateful_depth(stream._jdf.queryExecution().analyzed()) > 1
    return {
        "spark.sql.streaming.statefulOperator.allowMultiple": str(is_chained),
        "spark.sql.streaming.noDataMicroBatches.enabled": str(is_chained or flush),
    }


@contextmanager
def applied(spark: SparkSession, settings: Settings) -> Iterator[None]:
    """Temporarily override session settings. Queries started in the block keep the overrides."""
    with _session_settings_lock:
        original_settings = {name: spark.conf.get(name, None) for name in settings}
        try:
            for name, value in settings.items():
                spark.conf.set(name, value)
            yield
        finally:
            for name, value in original_settings.items():
                if value is None:
                    spark.conf.unset(name)
                else:
                    spark.conf.set(name, value)


def _stateful_depth(plan: Any) -> int:
    """Return the maximum number of stateful operators on any path through a logical plan."""
    children = plan.children()
    child_plans = map(children.apply, range(children.size()))
    streams = [child for child in child_plans if child.isStreaming()]
    name = plan.nodeName()
    is_stateful = (
        len(streams) == 2
        if name == "Join"
        else bool(_STATEFUL_OPERATOR_PATTERN.search(name))
    )
    return is_stateful + max(map(_stateful_depth, streams), default=0)


def _filter_unset_settings(spark: SparkSession, settings: Settings) -> Settings:
    with _session_settings_lock:
        return {k: v for k, v in settings.items() if spark.conf.get(k, None) is None}
