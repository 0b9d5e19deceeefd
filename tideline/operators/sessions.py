"""Batch sessionization and inactivity gap detection.

A span ``(key, first_time, last_time, records)`` summarizes records known to be in one session.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lead, lit, unix_micros, when

from tideline.functions.times import duration_to_micros, period_index


def activity_spans(df: DataFrame, key: str, time_col: str, gap: str) -> DataFrame:
    """Aggregate rows into one span per key and period of length ``gap``.

    Even for a hot key, the number of spans is bounded by the number of periods.
    """
    spans = df.groupBy(key, period_index(time_col, gap).alias("_period")).agg(
        F.min(time_col).alias("first_time"),
        F.max(time_col).alias("last_time"),
        count("*").alias("records"),
    )
    return spans.drop("_period")


def merge_spans(spans: DataFrame, key: str, gap: str) -> DataFrame:
    """Merge spans that overlap or are at most ``gap`` apart into sessions."""
    key_window = Window.partitionBy(key).orderBy("first_time")
    previous_end = F.max("last_time").over(
        key_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_session = coalesce(
        _exceeds_gap(previous_end, col("first_time"), gap), lit(True)
    )
    return (
        spans.withColumn("_opening", when(is_new_session, col("first_time")))
        .withColumn("first_time", F.max("_opening").over(key_window))
        .groupBy(key, "first_time")
        .agg(F.max("last_time").alias("last_time"), F.sum("records").alias("records"))
    )


def find_inactivity_gaps(
    sessions: DataFrame, key: str, gap: str, now: Column
) -> DataFrame:
    """Return ``(key, silent_from, resumed_at)`` for the inactive period after each session.

    A key's last session produces a row, with a null ``resumed_at``, only if it ended more than
    ``gap`` before ``now``.
    """
    resumed_at = lead("first_time").over(Window.partitionBy(key).orderBy("first_time"))
    inactive_periods = sessions.select(
        key, col("last_time").alias("silent_from"), resumed_at.alias("resumed_at")
    )
    return inactive_periods.where(
        _exceeds_gap(col("silent_from"), coalesce("resumed_at", now), gap)
    )


def _exceeds_gap(start: Column, end: Column, gap: str) -> Column:
    return unix_micros(end) - unix_micros(start) > duration_to_micros(gap)
