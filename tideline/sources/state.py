"""Read a streaming checkpoint's state store as a DataFrame.

Stopping a stream does not flush its state, so open windows and buffered rows are not emitted.
These readers return them as of the last committed batch without modifying the checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tideline.storage import Location


def has_state(spark: SparkSession, checkpoint: str) -> bool:
    """Return whether the stream has committed a batch. There is no state to read until it has."""
    if not Location(spark, checkpoint).exists():
        raise FileNotFoundError(checkpoint)
    return bool(Location(spark, checkpoint).find("commits/[0-9]*"))


def read_aggregate_state(
    spark: SparkSession, checkpoint: str, batch_id: int | None = None
) -> DataFrame:
    """Read the grouping keys and running values of a stream's only aggregation.

    Returns the latest state, or the state after a recent ``batch_id`` if given.
    """
    options = {} if batch_id is None else {"batchId": batch_id}
    return spark.read.load(checkpoint, "statestore", **options).select(
        "key.*", "value.*"
    )


def read_join_state(spark: SparkSession, checkpoint: str, side: str) -> DataFrame:
    """Read the rows buffered on one ``side`` of a stream's only join, with their ``partition_id``."""
    state_df = spark.read.load(checkpoint, "statestore", joinSide=side)
    return state_df.select("value.*", "partition_id")
