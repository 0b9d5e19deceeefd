"""Tests for event-time conversions and window arithmetic."""

from datetime import datetime, timedelta

import pytest
from pyspark.sql.functions import col, timestamp_seconds, unix_micros

from tests.support import at, to_multiset
from tideline.functions.times import parse_time, to_utc_ntz, to_instant
from tideline.functions.windows import Windows
from tideline.operators.counts import (
    window_count,
    window_count_by_pane,
    with_event_time,
)
from tideline.streaming.settings import applied

EPOCH = datetime(1970, 1, 1)

# Includes local times that are nonexistent or ambiguous in New York due to DST transitions.
SAMPLE_TIMESTAMPS = [
    datetime(2024, 3, 10, 2, 30, 0, 1),
    datetime(2024, 11, 3, 1, 30),
    datetime(2024, 11, 3, 6, 30),
    datetime(1969, 12, 31, 23, 59, 59, 999_999),
    datetime(9999, 12, 30, 23, 59, 59, 999_999),
]


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Asia/Kathmandu"])
def test_naive_timestamps_are_utc_in_any_session_time_zone(spark, zone):
    with applied(spark, {"spark.sql.session.timeZone": zone}):
        df = spark.createDataFrame(
            [(str(time),) for time in SAMPLE_TIMESTAMPS], "text STRING"
        )
        instant = to_instant(col("text").cast("timestamp_ntz"))
        actual = df.select(
            unix_micros(parse_time("text")), unix_micros(instant), to_utc_ntz(instant)
        ).collect()
    epoch_micros = [
        (time - EPOCH) // timedelta(microseconds=1) for time in SAMPLE_TIMESTAMPS
    ]
    assert [tuple(row) for row in actual] == list(
        zip(epoch_micros, epoch_micros, SAMPLE_TIMESTAMPS)
    )


@pytest.mark.parametrize(("size", "slide"), [(10, 2), (10, 10), (10, 4), (7, 3)])
def test_missed_window_counts_match_brute_force(spark, size, slide):
    cases = [
        (time, watermark)
        for time in range(-6, 7)
        for watermark in [None, *range(-8, 20)]
    ]
    df = spark.createDataFrame(cases, "time INT, mark INT")
    time, watermark = (timestamp_seconds(col(name) * 60) for name in df.columns)
    windows = Windows(f"{size} minutes", f"{slide} minutes")

    def build_expected_row(time, watermark):
        ends = [
            s + size
            for s in range(-10 * slide, 10 * slide, slide)
            if s <= time < s + size
        ]
        return (
            time,
            watermark,
            len(ends),
            sum(watermark is not None and end <= watermark for end in ends),
        )

    actual = df.select("*", windows.holding(time), windows.missed(time, watermark))
    assert to_multiset(actual) == to_multiset(
        build_expected_row(*case) for case in cases
    )


@pytest.mark.parametrize("slide", ["2 minutes", "4 minutes", "10 minutes"])
def test_window_count_by_pane_matches_window_count(spark, slide):
    events = [(at(n * 0.7), "ab"[n % 2]) for n in range(-20, 40)] + [
        (None, "a"),
        (at(0), None),
    ]
    df = spark.createDataFrame(events, "time TIMESTAMP_NTZ, key STRING")
    by_pane = window_count_by_pane(df, "time", "key", Windows("10 minutes", slide))
    assert to_multiset(by_pane) == to_multiset(
        window_count(df, "time", "key", "10 minutes", slide)
    )


def test_with_event_time_accepts_string_column(spark):
    df = spark.createDataFrame([(str(at(1)),)], "time STRING")
    assert to_multiset(with_event_time(df, "time")) == to_multiset([(at(1),)])


def test_rejects_slide_longer_than_window():
    with pytest.raises(ValueError, match="slide"):
        Windows("1 minute", "2 minutes")
