"""Jobs that count records in event-time windows.

With a watermark, a window closes and is evicted from state once the watermark reaches its end.
Records that arrive later are not counted in that window.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc, coalesce, col, count_if, desc, lit

from tideline.functions.columns import Keys
from tideline.functions.times import duration_to_micros, to_utc_ntz
from tideline.functions.windows import ALLOWED_DELAY, WINDOW_SIZE, Windows
from tideline.jobs.feeds import (
    LEFT_DELAY,
    RIGHT_DELAY,
    left_records,
    right_records,
    parse_timed_records,
    watermarked_records,
)
from tideline.operators.counts import (
    roll_up_windows,
    window_aggregate,
    window_count,
    with_event_time,
)
from tideline.operators.messages import to_messages
from tideline.operators.ordered import top_per_group
from tideline.sinks.base import PerBatch
from tideline.sinks.batch_log import BatchLog
from tideline.sinks.files import FileSink, FileSnapshot
from tideline.sinks.keyed_table import KeyedTable
from tideline.sinks.topics import ProducerConfig, open_topic
from tideline.sources.state import has_state, read_aggregate_state
from tideline.sources.tables import empty_table
from tideline.storage import materialize
from tideline.streaming.event_times import with_persistent_event_time
from tideline.streaming.runner import TWO_SECOND_TRIGGER, StreamJob
from tideline.streaming.watermarks import PeriodSummaries

NAME_WINDOW_KEYS = ["window_start", "window_end", "name"]
NAME_WINDOWS_SCHEMA = (
    "window_start TIMESTAMP_LTZ, window_end TIMESTAMP_LTZ, name STRING, count BIGINT"
)
WINDOW_RANKING_SCHEMA = (
    "window_start TIMESTAMP_LTZ, rank INT, name STRING, count BIGINT"
)


def count_event_windows(
    events: DataFrame,
    output: str,
    checkpoint: str,
    time_col: str = "ts",
    keys: Keys = "event_type",
    windows: Windows = Windows(),
    delay: str = ALLOWED_DELAY,
    format: str = "parquet",
) -> StreamJob:
    """Count typed events per key in sliding windows, and append each closed window to files."""
    watermarked = with_event_time(events, time_col, delay)
    counts = window_count(watermarked, time_col, keys, windows.size, windows.slide)
    return StreamJob(counts, FileSink.of(counts, output, format), checkpoint)


def count_name_windows(
    lines: DataFrame,
    output: str,
    checkpoint: str,
    mode: str = "append",
    windows: Windows = Windows(),
    delay: str = ALLOWED_DELAY,
) -> StreamJob:
    """Count records per name in sliding windows.

    Append mode logs each window once, when it closes. Update mode logs it whenever it changes.
    Complete mode never closes windows and overwrites the full result after every batch.
    """
    counts = _name_window_counts(watermarked_records(lines, delay), windows)
    sink = (
        FileSnapshot.of(counts, output)
        if mode == "complete"
        else BatchLog.of(counts, output)
    )
    return StreamJob(counts, sink, checkpoint, mode, TWO_SECOND_TRIGGER)


def list_open_windows(spark: SparkSession, checkpoint: str) -> DataFrame:
    """Read the partial name counts of open windows from the checkpoint's state store."""
    if not has_state(spark, checkpoint):
        return empty_table(spark, NAME_WINDOWS_SCHEMA)
    state = read_aggregate_state(spark, checkpoint)
    return state.select("window.*", "name", "count").toDF(*NAME_WINDOW_KEYS, "count")


def upsert_name_windows(
    lines: DataFrame,
    output: str,
    checkpoint: str,
    windows: Windows = Windows(),
    delay: str = ALLOWED_DELAY,
) -> StreamJob:
    """Upsert the current count per window and name into a table, including open windows."""
    counts = _name_window_counts(watermarked_records(lines, delay), windows)
    return StreamJob(
        counts, KeyedTable.of(counts, output, NAME_WINDOW_KEYS), checkpoint, "update"
    )


def repair_name_windows(
    lines: DataFrame, table: str, windows: Windows = Windows()
) -> DataFrame:
    """Recount stored lines to correct window counts for late records dropped by the watermark.

    ``table`` is the output of ``upsert_name_windows``, which should be stopped during the repair.
    Returns the corrections with their ``streamed`` and ``corrected`` counts.
    """
    recomputed = _name_window_counts(parse_timed_records(lines), windows)
    counts_table = KeyedTable.of(recomputed, table, NAME_WINDOW_KEYS)
    corrections = materialize(
        recomputed.withColumnRenamed("count", "corrected")
        .join(counts_table.read(), NAME_WINDOW_KEYS, "left")
        .select(
            *NAME_WINDOW_KEYS, coalesce("count", lit(0)).alias("streamed"), "corrected"
        )
        .where(col("streamed") < col("corrected"))
    )
    counts_table.correct(corrections.withColumnRenamed("corrected", "count"))
    return corrections


def count_merged_feeds(
    left: DataFrame,
    right: DataFrame,
    output: str,
    checkpoint: str,
    windows: Windows = Windows(),
    left_delay: str = LEFT_DELAY,
    right_delay: str = RIGHT_DELAY,
) -> StreamJob:
    """Count each feed's records per name and window. Windows close on the minimum watermark."""

    def prepare_feed(
        records: DataFrame, time_col: str, delay: str, is_left: bool
    ) -> DataFrame:
        df = records.select("name", time_col)
        df = with_persistent_event_time(df, time_col, delay, checkpoint)
        return df.toDF("name", "time").withColumn("is_left", lit(is_left))

    merged = prepare_feed(left_records(left), "timestamp1", left_delay, True).union(
        prepare_feed(right_records(right), "timestamp2", right_delay, False)
    )
    left_count = count_if("is_left").alias("left_count")
    right_count = count_if(~col("is_left")).alias("right_count")
    counts = window_aggregate(merged, "time", "name", windows, left_count, right_count)
    return StreamJob(counts, FileSink.of(counts, output), checkpoint)


def roll_up_name_windows(
    lines: DataFrame,
    output: str,
    checkpoint: str,
    size: str = WINDOW_SIZE,
    period: str = "1 hour",
    delay: str = ALLOWED_DELAY,
) -> StreamJob:
    """Count names in tumbling windows, and append each closed period's total and peak window."""
    if duration_to_micros(period) % duration_to_micros(size):
        raise ValueError(f"windows of {size} do not fit into a period of {period}")
    counts = _name_window_counts(watermarked_records(lines, delay), Windows(size, size))
    roll_up = partial(roll_up_windows, keys="name", period=period)
    summaries = PeriodSummaries(
        counts, "window_start", period, roll_up, output, checkpoint
    )
    return StreamJob(counts, summaries, checkpoint)


def rank_names_per_window(
    lines: DataFrame,
    output: str,
    checkpoint: str,
    limit: int = 10,
    windows: Windows = Windows(),
    delay: str = ALLOWED_DELAY,
) -> StreamJob:
    """Log each window's most frequent names when it closes, breaking ties by ascending name."""

    def rank_batch(closed_windows: DataFrame) -> DataFrame:
        # All rows of a window are emitted in the same batch, so its ranking is final.
        ranked = top_per_group(
            closed_windows, "window_start", [desc("count"), asc("name")], limit
        )
        return ranked.select("window_start", "rank", "name", "count")

    counts = _name_window_counts(watermarked_records(lines, delay), windows)
    rankings = BatchLog(lines.sparkSession, output, WINDOW_RANKING_SCHEMA)
    return StreamJob(counts, PerBatch(rank_batch, rankings), checkpoint)


def publish_burst_alerts(
    lines: DataFrame,
    output: str,
    checkpoint: str,
    brokers: str | None = None,
    topic: str = "burst_alerts",
    producer: ProducerConfig = None,
    threshold: int = 10,
    windows: Windows = Windows(),
    delay: str = ALLOWED_DELAY,
) -> StreamJob:
    """Publish start,name,count for each name whose count reaches ``threshold`` in a closed window."""
    counts = _name_window_counts(watermarked_records(lines, delay), windows)
    bursts = counts.where(col("count") >= threshold)
    alerts = to_messages(bursts, [to_utc_ntz("window_start"), "name", "count"])
    sink = open_topic(lines.sparkSession, brokers, topic, output, producer)
    return StreamJob(alerts, sink, checkpoint)


def _name_window_counts(records: DataFrame, windows: Windows) -> DataFrame:
    return window_count(records, "timestamp", "name", windows.size, windows.slide)
