"""Running and windowed counts, and the watermarks that bound their state."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, current_timestamp
from pyspark.sql.types import StringType, TimestampNTZType

from tideline.functions.columns import Keys, column, normalize_keys
from tideline.functions.times import parse_time, period_start, to_instant
from tideline.functions.windows import ALLOWED_DELAY, WINDOW_SIZE, WINDOW_SLIDE, Windows


def count_by(df: DataFrame, *keys: str) -> DataFrame:
    """Return ``(*keys, count)``. On a stream, one state row per key is kept indefinitely."""
    return df.groupBy(*map(column, keys)).count()


def with_event_time(df: DataFrame, col: str, delay: str = ALLOWED_DELAY) -> DataFrame:
    """Set ``col`` as the event time, with a watermark ``delay`` behind its maximum value.

    Strings and ``timestamp_ntz`` are interpreted as UTC. A watermark drops nothing by itself; it
    lets downstream aggregations and joins ignore late rows and evict state.
    """
    return cast_ntz_to_timestamp(df, col).withWatermark(col, delay)


def cast_ntz_to_timestamp(df: DataFrame, col: str) -> DataFrame:
    """Convert ``col`` to ``timestamp`` if it is a string or ``timestamp_ntz``, assuming UTC."""
    converters = {TimestampNTZType(): to_instant, StringType(): parse_time}
    to_timestamp = converters.get(df.schema[col].dataType)
    return df.withColumn(col, to_timestamp(col)) if to_timestamp else df


def window_aggregate(
    df: DataFrame, time_col: str, keys: Keys, windows: Windows, *aggregates: Column
) -> DataFrame:
    """Return ``(window_start, window_end, *keys, *aggregates)`` for each non-empty window.

    With a watermark, lateness is evaluated per window: a late row still counts toward any of its
    windows that end after the watermark.
    """
    grouped = df.groupBy(windows.of(time_col), *map(column, normalize_keys(keys))).agg(
        *aggregates
    )
    bounds = F.col("window.start").alias("window_start"), F.col("window.end").alias(
        "window_end"
    )
    return grouped.select(*bounds, "*").drop("window")


def window_count(
    df: DataFrame,
    time_col: str,
    keys: Keys = (),
    size: str = WINDOW_SIZE,
    slide: str = WINDOW_SLIDE,
) -> DataFrame:
    """Return ``(window_start, window_end, *keys, count)``; see ``window_aggregate``."""
    return window_aggregate(
        df, time_col, keys, Windows(size, slide), count("*").alias("count")
    )


def window_count_by_pane(
    df: DataFrame, time_col: str, keys: Keys, windows: Windows
) -> DataFrame:
    """Compute ``window_count`` for a static table with frequently repeated keys, such as words.

    Rows are pre-aggregated per pane, so only the counts are expanded into overlapping windows.
    """
    keys = normalize_keys(keys)
    if windows.size == windows.slide:
        return window_count(df, time_col, keys, windows.size, windows.slide)
    panes = df.groupBy(windows.pane(time_col), *keys).count()
    panes = panes.select(F.col("window.start").alias(time_col), *keys, "count")
    return window_aggregate(
        panes, time_col, keys, windows, F.sum("count").alias("count")
    )


def roll_up_windows(counts: DataFrame, keys: Keys, period: str) -> DataFrame:
    """Roll up a static table of tumbling ``window_count`` results by ``period``.

    Returns ``(period_start, *keys, count, peak_count, active_windows)``.
    """
    start = period_start("window_start", period).alias("period_start")
    return counts.groupBy(start, *normalize_keys(keys)).agg(
        F.sum("count").alias("count"),
        F.max("count").alias("peak_count"),
        count("*").alias("active_windows"),
    )


def deduplicate_stream(df: DataFrame, keys: Keys, *aggregates: Column) -> DataFrame:
    """Emit each distinct key once, in the first micro-batch that contains it. Use update mode.

    If the keys include the event time, late rows are dropped and old keys are evicted from state.
    ``dropDuplicates`` would shuffle all duplicates of a row to one task; this pre-aggregates them.
    """
    timestamped = df.withColumn("_batch_time", current_timestamp())
    is_new = (F.min("_batch_time") == F.max("_batch_time")).alias("_is_new")
    aggregated = timestamped.groupBy(*normalize_keys(keys)).agg(is_new, *aggregates)
    return aggregated.where("_is_new").drop("_is_new")
