"""Batch analysis of how much late data a watermark drops from a windowed count."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    count,
    inline,
    lit,
    struct,
    try_divide,
)

from tideline.functions.times import add_duration
from tideline.functions.windows import Windows
from tideline.storage import materialize


def max_over_previous_batches(
    df: DataFrame, batch_col: str, col: str, into: str
) -> DataFrame:
    """Return ``(batch_col, into)``: for each batch, the maximum ``col`` over all earlier batches."""
    per_batch = df.groupBy(batch_col).agg(F.max(col).alias(into))
    # This unpartitioned window processes only one row per batch.
    previous_batches = Window.orderBy(batch_col).rowsBetween(
        Window.unboundedPreceding, -1
    )
    return per_batch.withColumn(into, F.max(into).over(previous_batches))


def loss_by_delay(
    records: DataFrame,
    batch_col: str,
    time_col: str,
    delays_in_minutes: Sequence[int],
    windows: Windows = Windows(),
) -> DataFrame:
    """Return ``(delay_minutes, late_records, dropped_records, lost_share)`` per watermark delay.

    A late record misses at least one of its windows; a dropped record misses all of them.
    ``lost_share`` is the fraction of all (record, window) pairs that are missed.
    """
    # Records in the same batch and pane miss the same windows, so pre-aggregate them in one pass.
    panes = materialize(
        records.groupBy(batch_col, windows.pane(time_col))
        .agg(count("*").alias("records"), F.max(time_col).alias("time"))
        .drop("window")
    )
    panes = panes.join(
        max_over_previous_batches(panes, batch_col, "time", into="reached"), batch_col
    )
    num_windows = windows.holding("time")

    def sum_over_records(per_record: Column) -> Column:
        return coalesce(F.sum(F.col("records") * per_record.cast("int")), lit(0))

    def compute_loss(minutes: int) -> Column:
        num_missed = windows.missed(
            "time", add_duration("reached", f"-{minutes} minutes")
        )
        return struct(
            lit(minutes).alias("delay_minutes"),
            sum_over_records(num_missed > 0).alias("late_records"),
            sum_over_records(num_missed == num_windows).alias("dropped_records"),
            try_divide(
                sum_over_records(num_missed), sum_over_records(num_windows)
            ).alias("lost_share"),
        )

    losses = panes.agg(array(*map(compute_loss, delays_in_minutes)).alias("losses"))
    return losses.select(inline("losses"))
