"""Event-time helpers. Naive timestamps are always UTC, regardless of the session time zone."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    concat,
    date_format,
    expr,
    lit,
    pmod,
    timestamp_micros,
    timestamp_seconds,
    unix_micros,
    when,
)

from tideline.functions.columns import column

# yyyy-MM-dd HH:mm:ss with an optional fraction of one to nine digits.
TIME_FORMAT = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,9})?\z"

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
_MAX_INTERVAL_MICROS = 86_399 * 10**6


def duration_to_micros(duration: str) -> int:
    """Convert a duration such as ``"2 minutes"`` to microseconds."""
    return pd.Timedelta(duration) // pd.Timedelta(microseconds=1)


def add_duration(timestamp: Column | str, duration: str) -> Column:
    """Add ``duration`` to ``timestamp`` using interval literals, so Spark can bound join state.

    Spark adds whole days as calendar days in the session time zone, so long durations are added
    in steps of less than a day.
    """
    timestamp = column(timestamp)
    remaining_micros = duration_to_micros(duration)
    while remaining_micros:
        step = max(-_MAX_INTERVAL_MICROS, min(_MAX_INTERVAL_MICROS, remaining_micros))
        timestamp = timestamp + _interval(step)
        remaining_micros = remaining_micros - step
    return timestamp


def parse_time(text: Column | str) -> Column:
    """Parse ``TIME_FORMAT`` text as a UTC timestamp, truncated to microseconds; null if invalid."""
    text = column(text)
    # Parsing a zone suffix doubles the cost of the cast, so only append one in non-UTC sessions.
    session_zone = date_format(timestamp_seconds(lit(0)), "VV")
    utc_text = when(session_zone.isin("UTC", "Etc/UTC"), text).otherwise(
        concat(text, lit("Z"))
    )
    return when(text.rlike(TIME_FORMAT), utc_text.try_cast("timestamp_ltz"))


def to_instant(clock: Column | str) -> Column:
    """Convert a UTC ``timestamp_ntz`` to ``timestamp``, the only type that supports watermarks."""
    return timestamp_seconds((column(clock) - expr(_EPOCH)).cast("decimal(18, 6)"))


def timestamp_literal(epoch_micros: int | None) -> Column:
    """Return a ``timestamp`` literal for ``epoch_micros``, or a typed null for ``None``."""
    return timestamp_micros(lit(epoch_micros).cast("bigint"))


def ntz_to_micros(clock: Column | str) -> Column:
    """Convert a UTC ``timestamp_ntz`` to microseconds since the epoch."""
    return unix_micros(to_instant(clock))


def to_utc_ntz(timestamp: Column | str) -> Column:
    """Convert a ``timestamp`` to a UTC ``timestamp_ntz``."""
    return expr(_EPOCH) + _interval(1) * unix_micros(column(timestamp))


def floor_div(dividend: Column, divisor: int) -> Column:
    """Perform exact integer division, rounding towards negative infinity."""
    return call_function("div", dividend - pmod(dividend, lit(divisor)), lit(divisor))


def period_index(timestamp: Column | str, length: str) -> Column:
    """Return the index of the epoch-aligned period of ``length`` that contains ``timestamp``."""
    return floor_div(unix_micros(column(timestamp)), duration_to_micros(length))


def period_start(timestamp: Column | str, length: str) -> Column:
    """Return the start of the epoch-aligned period of ``length`` that contains ``timestamp``."""
    return timestamp_micros(
        period_index(timestamp, length) * duration_to_micros(length)
    )


def _interval(microseconds: int) -> Column:
    return expr(f"INTERVAL '{microseconds / 1e6:f}' SECOND")
