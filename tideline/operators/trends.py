"""Trend detection over a static table of windowed counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, lag, when

from tideline.operators.ordered import top_per_group


def top_trending_keys(counts: DataFrame, key: str, limit: int) -> DataFrame:
    """Return the top keys in each tumbling window by count increase over the previous window.

    Takes ``(window_start, window_end, key, count)`` and returns
    ``(window_start, rank, key, count, previous_count)``. Ties are broken by ascending key.
    """
    key_window = Window.partitionBy(key).orderBy("window_start")
    is_adjacent = lag("window_end").over(key_window) == col("window_start")
    previous_count = when(is_adjacent, lag("count").over(key_window)).otherwise(0)
    increase = col("count") - col("previous_count")
    trending = counts.withColumn("previous_count", previous_count).where(increase > 0)
    ranked = top_per_group(trending, "window_start", [increase.desc(), col(key)], limit)
    return ranked.select("window_start", "rank", key, "count", "previous_count")
