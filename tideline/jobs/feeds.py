"""Parsing and enrichment helpers for the four standard feeds."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col

from tideline.functions.windows import ALLOWED_DELAY
from tideline.operators.counts import with_event_time
from tideline.operators.lookups import enrich, fits_broadcast
from tideline.operators.records import parse_records
from tideline.sources.schemas import RECORD_SCHEMAS
from tideline.streaming.balance import AdaptiveSaltedJoin

# Watermark delays for the left and right feeds.
LEFT_DELAY = "2 minutes"
RIGHT_DELAY = "1 minute"


def parse_person_records(lines: DataFrame) -> DataFrame:
    """Parse person records without a timestamp: ``name, sex``."""
    return _records(lines, "person_lines")


def parse_timed_records(lines: DataFrame) -> DataFrame:
    """Parse timestamped person records: ``timestamp, name, sex``."""
    return _records(lines, "timed_lines")


def watermarked_records(lines: DataFrame, delay: str = ALLOWED_DELAY) -> DataFrame:
    """Apply ``parse_timed_records`` and set an event-time watermark on ``timestamp``."""
    return with_event_time(parse_timed_records(lines), "timestamp", delay)


def left_records(lines: DataFrame, report: bool = True) -> DataFrame:
    """Parse the left feed of events awaiting a response: ``name, sex, timestamp1``."""
    return _records(lines, "left_lines", report)


def right_records(lines: DataFrame, report: bool = True) -> DataFrame:
    """Answers that report an age: ``name, age, timestamp2``."""
    return _records(lines, "right_lines", report)


def enrich_with_ages(
    records: DataFrame,
    people: DataFrame,
    how: str,
    checkpoint: str,
    then: Callable[[DataFrame], DataFrame] | None = None,
) -> tuple[DataFrame, AdaptiveSaltedJoin | None]:
    """Join a stream with ``people`` on ``name`` and apply the optional ``then`` transform.

    Returns the result and the balancer that the job needs if ``people`` is too large to
    broadcast. The balancer is ``None`` for a broadcast join.
    """

    def post_process(joined: DataFrame) -> DataFrame:
        return then(joined) if then else joined.select(*records.columns, "age")

    def build_shuffle_join(balancer: AdaptiveSaltedJoin) -> DataFrame:
        return post_process(enrich(records, people, "name", how, balancer.hot_keys()))

    if fits_broadcast(people):
        return post_process(records.join(broadcast(people), "name", how)), None
    join = AdaptiveSaltedJoin([records], "name", checkpoint, build_shuffle_join)
    return join.stream, join


def in_latest_delivery(lines: DataFrame) -> Column:
    """Return a filter for a stored feed's latest delivery that supports predicate pushdown."""
    return col("delivery") == lines.agg(F.max("delivery")).first()[0]


def _records(lines: DataFrame, feed: str, report: bool = True) -> DataFrame:
    """Parse a feed, dropping malformed lines. A stream can ``report`` them only once per feed."""
    report_as = feed if report and lines.isStreaming else None
    return parse_records(
        lines, RECORD_SCHEMAS[feed], on_error="drop", report_as=report_as
    )
