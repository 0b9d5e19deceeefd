"""Keep the watermark of a multi-input stream exact across restarts.

A checkpoint stores the global watermark, but not each input's maximum event time. After a restart,
an input that was ahead would hold the watermark back until it reached that time again. To avoid
this, the job saves each input's maximum event time as it runs. On the next start, that time is
injected as a seed row, which advances the input's watermark and is then filtered out.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, timestamp_micros, unix_micros

from tideline.operators.counts import cast_ntz_to_timestamp
from tideline.storage import Location

MAX_EVENT_TIME_METRIC = "reached"


def with_persistent_event_time(
    stream_df: DataFrame, time_col: str, delay: str, checkpoint: str
) -> DataFrame:
    """Like ``with_event_time``, but preserve the input's maximum event time across restarts.

    Each of a job's inputs must use a different name for ``time_col``.
    """
    spark = stream_df.sparkSession
    seed_dir = _event_time_seed_dir(checkpoint)
    Location(spark, seed_dir).make_folder()
    seed_df = spark.readStream.schema(f"{time_col} BIGINT").json(seed_dir).dropna()
    seed_df = seed_df.select(
        timestamp_micros(time_col).alias(time_col), lit(True).alias("_reminder")
    )
    return (
        cast_ntz_to_timestamp(stream_df, time_col)
        .unionByName(seed_df, allowMissingColumns=True)
        .withWatermark(time_col, delay)
        # Observing here also prevents Spark from pushing later filters below the watermark.
        .observe(time_col, unix_micros(F.max(time_col)).alias(MAX_EVENT_TIME_METRIC))
        .where(F.col("_reminder").isNull())
        .drop("_reminder")
    )


def save_max_event_times(
    spark: SparkSession, checkpoint: str, batch_max_times: Mapping[str, int]
) -> None:
    """Merge a completed batch's maximum event times (microseconds, by column) into the saved ones."""
    if batch_max_times:
        saved_times = _read_max_event_times(spark, checkpoint)
        max_times = {
            col: max(time, saved_times.get(col, time))
            for col, time in batch_max_times.items()
        }
        _max_event_times_file(spark, checkpoint).write_json(saved_times | max_times)


def publish_saved_event_times(spark: SparkSession, checkpoint: str) -> None:
    """Write any saved maximum event times to the seed directory before the stream starts."""
    if saved_times := _read_max_event_times(spark, checkpoint):
        seed_path = f"{_event_time_seed_dir(checkpoint)}/{uuid.uuid4().hex}.json"
        Location(spark, seed_path).write_json(saved_times)


def _read_max_event_times(spark: SparkSession, checkpoint: str) -> dict[str, int]:
    times_file = _max_event_times_file(spark, checkpoint)
    try:
        return times_file.read_json() if times_file.exists() else {}
    except json.JSONDecodeError:
        # A crash left the file partially written. Without it, the stream temporarily drops fewer
        # late rows, but never more.
        return {}


def _max_event_times_file(spark: SparkSession, checkpoint: str) -> Location:
    return Location(spark, f"{checkpoint}/reached.json")


def _event_time_seed_dir(checkpoint: str) -> str:
    return f"{checkpoint}/reminders"
