"""Jobs that publish and consume counts as key,count messages.

If ``brokers`` is not set, publishers write to the ``<output>/<topic>`` directory instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tideline.operators.counts import count_by
from tideline.operators.messages import audit_order, from_messages, to_messages
from tideline.operators.words import word_count
from tideline.sinks.base import PerBatch
from tideline.sinks.keyed_table import KeyedTable
from tideline.sinks.topics import ProducerConfig, Topic, open_topic
from tideline.streaming.runner import StreamJob


def publish_word_counts(
    lines: DataFrame,
    output: str,
    checkpoint: str,
    brokers: str | None = None,
    topic: str = "word_counts",
    producer: ProducerConfig = None,
) -> StreamJob:
    """Publish each batch's updated running counts as word,count with at-least-once delivery."""
    sink = open_topic(lines.sparkSession, brokers, topic, output, producer)
    return StreamJob(to_messages(word_count(lines)), sink, checkpoint, "update")


def publish_line_counts(
    lines: DataFrame,
    output: str,
    brokers: str | None = None,
    topic: str = "line_counts",
    producer: ProducerConfig = None,
) -> Topic:
    """Publish a line,count message for each distinct line in a table."""
    sink = open_topic(lines.sparkSession, brokers, topic, output, producer)
    sink.publish(to_messages(count_by(lines, "value")))
    return sink


def collect_topic_totals(
    messages: DataFrame, output: str, checkpoint: str
) -> StreamJob:
    """Maintain the current total per key, tolerating duplicate and out-of-order messages.

    Published totals increase monotonically, so the maximum is the current value. Malformed
    messages are skipped, and their count is reported with each batch.
    """

    def get_max_counts(counts: DataFrame) -> DataFrame:
        return counts.groupBy("word").agg(F.max("count").alias("count"))

    counts = from_messages(messages.select("value"), report_as="messages")
    totals = KeyedTable.of(counts, output, "word", merge=F.max)
    return StreamJob(counts, PerBatch(get_max_counts, totals), checkpoint)


def audit_topic(messages: DataFrame) -> DataFrame:
    """Count the duplicate and stale messages that a consumer read for each key."""
    return audit_order(messages)
