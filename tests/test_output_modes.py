"""Tests for per-batch results in each output mode and rejection of unsupported modes."""

from collections import Counter
from datetime import datetime
from itertools import pairwise

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F
from pyspark.sql.functions import window

from tests.support import at, to_multiset, emitted
from tideline.jobs.feeds import watermarked_records
from tideline.jobs.ingest import log_person_records, log_timed_records
from tideline.jobs.names import count_names
from tideline.jobs.windows import count_name_windows, roll_up_name_windows
from tideline.sinks.files import FileSink
from tideline.streaming.progress import get_batch_reports
from tideline.streaming.runner import StreamJob, write_stream

PEOPLE = ["ana,f", "bo,m", "ana,f"]

# The third record advances the watermark to minute 68, so the remaining records are late.
MINUTES = [60, 60, 70, 60, 60, 0]


def collect_output_per_batch(job, inbox, lines, *columns):
    batch_outputs = []
    for line in lines:
        inbox.send(line)
        batch_outputs.append(emitted(job, *columns))
    return batch_outputs


def timed(minutes):
    return [f"{at(minute)},ana,f" for minute in minutes]


def expected_window_counts(first_end, last_end, count):
    return to_multiset((at(end), count) for end in range(first_end, last_end + 1, 2))


@pytest.mark.parametrize("mode", ["append", "update"])
def test_records_are_emitted_once_in_their_input_batch(inbox, output, checkpoint, mode):
    job = log_person_records(inbox.stream, output, checkpoint, mode)
    assert collect_output_per_batch(job, inbox, PEOPLE, "name") == [
        to_multiset([(name,)]) for name in ("ana", "bo", "ana")
    ]


@pytest.mark.parametrize("mode", ["append", "update"])
def test_watermark_drops_no_records_in_stateless_query(inbox, output, checkpoint, mode):
    job = log_timed_records(inbox.stream, output, checkpoint, mode)
    batch_outputs = collect_output_per_batch(
        job, inbox, timed([70, 60, 0]), "timestamp"
    )
    assert batch_outputs == [to_multiset([(at(minute),)]) for minute in (70, 60, 0)]


@pytest.mark.parametrize(
    ("mode", "expected"),
    [
        ("update", [{"ana": 1}, {"bo": 1}, {"ana": 2}]),
        ("complete", [{"ana": 1}, {"ana": 1, "bo": 1}, {"ana": 2, "bo": 1}]),
    ],
)
def test_running_counts(inbox, output, checkpoint, mode, expected):
    job = count_names(inbox.stream, output, checkpoint, mode)
    assert collect_output_per_batch(job, inbox, PEOPLE) == [
        to_multiset(counts.items()) for counts in expected
    ]


def test_update_mode_counts_late_records_in_open_windows(inbox, output, checkpoint):
    job = count_name_windows(inbox.stream, output, checkpoint, "update")
    assert collect_output_per_batch(
        job, inbox, timed(MINUTES), "window_end", "count"
    ) == [
        expected_window_counts(62, 70, count=1),
        expected_window_counts(62, 70, count=2),
        expected_window_counts(72, 80, count=1),
        expected_window_counts(70, 70, count=3),
        expected_window_counts(70, 70, count=4),
        Counter(),
    ]


def test_append_mode_emits_window_once_when_it_closes(inbox, output, checkpoint):
    job = count_name_windows(inbox.stream, output, checkpoint, "append")
    batch_outputs = collect_output_per_batch(
        job, inbox, timed(MINUTES), "window_end", "count"
    )
    assert (
        batch_outputs
        == [Counter()] * 2 + [expected_window_counts(62, 68, count=2)] + [Counter()] * 3
    )
    inbox.send(*timed([70]))
    assert job.run()[-1].state_rows == 6


def test_complete_mode_keeps_every_window(inbox, output, checkpoint):
    job = count_name_windows(inbox.stream, output, checkpoint, "complete")
    for delivery in (MINUTES[:3], MINUTES[3:]):
        inbox.send(*timed(delivery))
        job.run()
    expected = (
        expected_window_counts(2, 10, count=1)
        + expected_window_counts(62, 70, count=4)
        + expected_window_counts(72, 80, count=1)
    )
    assert to_multiset(job.result(), "window_end", "count") == expected


def test_updated_watermark_does_not_require_no_data_batch(inbox, output, checkpoint):
    job = count_name_windows(inbox.stream, output, checkpoint, "update")
    inbox.send(*timed([70]))
    assert len(job.run(flush=False)) == 1
    inbox.send(*timed([60]))
    assert emitted(job, "window_end", "count") == expected_window_counts(
        70, 70, count=1
    )


def test_chained_stateful_operators_do_not_lose_rows(inbox, output, checkpoint):
    ten_minute_df = (
        watermarked_records(inbox.stream)
        .groupBy(window("timestamp", "10 minutes"))
        .count()
    )
    hourly_df = ten_minute_df.groupBy(window("window", "1 hour")).agg(
        F.sum("count").alias("count")
    )
    job = StreamJob(hourly_df, FileSink.of(hourly_df, output), checkpoint)
    for minutes in [(0, 1, 15, 35), (5, 31, 70)]:
        inbox.send(*timed(minutes))
        reports = job.run(flush=False)
    assert to_multiset(job.result(), "count") == to_multiset([(5,)])
    assert reports[-1].state_rows == 1


def test_hourly_rollup_retains_closed_windows_across_restarts(
    inbox, output, checkpoint
):
    for minutes in [(0, 1, 15, 35), (5, 31, 70)]:
        inbox.send(*timed(minutes))
        job = roll_up_name_windows(inbox.stream, output, checkpoint)
        reports = job.run()
    assert to_multiset(job.result()) == to_multiset([(at(0), "ana", 5, 2, 3)])
    assert reports[-1].state_rows == 1


@pytest.mark.parametrize(
    ("job", "mode"),
    [
        (log_person_records, "complete"),
        (log_timed_records, "complete"),
        (count_names, "append"),
    ],
)
def test_unsupported_output_mode_is_rejected_at_start(
    inbox, output, checkpoint, job, mode
):
    with pytest.raises(AnalysisException) as exc_info:
        job(inbox.stream, output, checkpoint, mode).start()
    assert (
        exc_info.value.getCondition() == "STREAMING_OUTPUT_MODE.UNSUPPORTED_OPERATION"
    )


def test_file_sink_rejects_update_mode(inbox, output, checkpoint):
    with pytest.raises(AnalysisException):
        write_stream(
            inbox.stream, FileSink.of(inbox.stream, output), checkpoint, "update"
        )


def test_live_job_respects_trigger_interval(inbox, output, checkpoint):
    query = count_names(inbox.stream, output, checkpoint).start(live=True)
    try:
        query.processAllAvailable()
        for line in PEOPLE:
            inbox.send(line)
            query.processAllAvailable()
    finally:
        query.stop()
    start_times = [
        datetime.fromisoformat(batch.started_at) for batch in get_batch_reports(query)
    ]
    intervals = [
        (later - earlier).total_seconds() for earlier, later in pairwise(start_times)
    ]
    assert len(intervals) == 2 and min(intervals) >= 2
