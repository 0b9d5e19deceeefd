"""Serialization, parsing and auditing of ``key,count`` messages."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    count_distinct,
    count_if,
    left,
    length,
    lit,
    max_by,
    substring_index,
)

from tideline.functions.columns import column
from tideline.functions.times import floor_div
from tideline.operators.ordered import running_max
from tideline.operators.records import filter_and_observe

# Matches the count after the last comma. Up to 18 digits always fit in a bigint.
COUNT_SUFFIX = r",[0-9]{1,18}\z"

IDS_PER_BUCKET = 16_384


def to_messages(
    df: DataFrame, cols: Sequence[Column | str] | None = None, sep: str = ","
) -> DataFrame:
    """Concatenate ``cols`` (default: all columns) into a ``value`` column, without escaping.

    Nulls are written as ``null`` to preserve field positions.
    """
    fields = [
        coalesce(column(c).cast("string"), lit("null")) for c in cols or df.columns
    ]
    return df.select(concat_ws(sep, *fields).alias("value"))


def from_messages(messages: DataFrame, report_as: str | None = None) -> DataFrame:
    """Replace ``value`` with ``word`` and ``count``, splitting on the last comma.

    Malformed messages are skipped and counted in the observed metric ``report_as``.
    """
    valid = filter_and_observe(messages, col("value").rlike(COUNT_SUFFIX), report_as)
    digits = substring_index("value", ",", -1)
    word = left("value", length("value") - length(digits) - 1)
    return valid.withColumns({"word": word, "count": digits.try_cast("bigint")}).drop(
        "value"
    )


def audit_order(messages: DataFrame) -> DataFrame:
    """Report, per word, how many messages repeat or fall below an earlier count.

    ``messages`` is a static table in which ``message_id`` defines the read order. Rows with the
    same ID are duplicates of one message.
    """
    parsed = from_messages(messages.select("message_id", "value")).distinct()
    message_id = col("message_id")
    parsed = running_max(
        parsed,
        "word",
        message_id,
        floor_div(message_id, IDS_PER_BUCKET),
        "count",
        into="highest",
    )
    return parsed.groupBy("word").agg(
        count("*").alias("messages"),
        (count("*") - count_distinct("count")).alias("repeats"),
        count_if(col("count") < col("highest")).alias("stale"),
        max_by("count", message_id).alias("last_count"),
        F.max("count").alias("max_count"),
    )
