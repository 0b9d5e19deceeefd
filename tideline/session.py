"""SparkSession configuration for Tideline jobs."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

from tideline.storage import is_local_mode
from tideline.streaming.settings import SHUFFLE_PARTITIONS


def build_session(
    name: str = "tideline",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a UTC session. Unspecified master and settings come from ``spark-submit``.

    A streaming query has one state store per shuffle partition, and the partition count cannot
    change once checkpointed. Local mode defaults to one partition per core. On a cluster, set the
    count before the first run.
    """
    builder = SparkSession.builder.appName(name).config(
        map={
            "spark.sql.session.timeZone": "UTC",
            # Capturing each column's call site more than doubles the time to build a plan.
            "spark.python.sql.dataFrameDebugging.enabled": "false",
            **(settings or {}),
        }
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    if is_local_mode(spark) and spark.conf.get(SHUFFLE_PARTITIONS, None) is None:
        spark.conf.set(SHUFFLE_PARTITIONS, spark.sparkContext.defaultParallelism)
    return spark
