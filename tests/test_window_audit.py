"""Tests for the output and scan cost of the windowed count audit and its ledger.

All input lines are synthetic, including the corrupted ones.
"""

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, unix_micros

from tests.support import START, at, to_multiset, get_physical_plan, write_table
from tests.test_file_sinks import FailingSink
from tideline.functions.times import parse_time
from tideline.jobs.lateness import audit_name_windows, balance_window_ledger
from tideline.sinks.batch_log import BatchLog
from tideline.sources.schemas import FEED_SCHEMA
from tideline.sources.streams import read_feed
from tideline.streaming.replay import ReplayRun

# (line_id, value) pairs per delivery. The third has no valid records, and the fourth is empty.
DELIVERIES = [
    [(1, f"{at(1)},a,f"), (1, f"{at(1)},a,f"), (2, f"{at(30)},b,f")],
    [
        (3, f"{at(2)},a,f"),
        (3, f"{at(2)},a,f"),
        (None, f"{at(21)},,f"),
        (4, f"{at(31)},b,f"),
    ],
    [(5, None), (6, ""), (7, f"{at(900)},c"), (8, "noon,c,f")],
    [],
    [(9, f"{at(200)},c,f")],
]
EXPECTED_LEDGER = [
    (1, 3, 0, 0, 5, 10, 5, 5),
    (2, 7, 0, 14, 5, 10, 6, 11),
    (3, 11, 4, 14, 5, 10, 6, 11),
    (5, 12, 4, 14, 11, 21, 5, 5),
]


@pytest.fixture(scope="module")
def feed(tmp_path_factory):
    return tmp_path_factory.mktemp("feed")


@pytest.fixture(scope="module")
def trial(spark, feed):
    return ReplayRun(read_feed(spark, str(feed)))


@pytest.fixture(scope="module")
def audit(trial, feed):
    """The audit job after one run per delivery, with a no-data batch per watermark advance."""
    job = trial.declare(audit_name_windows)
    for delivery, lines in enumerate(DELIVERIES, start=1):
        rows = [(line_id, delivery, START, None, value) for line_id, value in lines]
        write_table(feed / f"{delivery}.parquet", FEED_SCHEMA, rows)
        job.run()
    return job


def count_state_scans_in_next_batch(job) -> int:
    """Run one batch and count the Spark jobs that had a task for every state partition."""
    spark = job.stream.sparkSession
    query = job.start(flush=False)
    query.awaitTermination()
    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = spark.sparkContext.statusTracker()
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return sum(
        any(
            tracker.getStageInfo(stage_id).numTasks >= num_partitions
            for stage_id in job_info.stageIds
        )
        for job_info in map(tracker.getJobInfo, tracker.getJobIdsForGroup(query.runId))
    )


def test_malformed_and_late_lines_are_stored_and_counted(audit):
    _, malformed, late, progress = audit.sink.sinks
    assert to_multiset(malformed.read(), "line_id", "fault") == to_multiset(
        [(5, "null_line"), (6, "missing_field"), (7, "missing_field"), (8, "bad_time")]
    )
    assert to_multiset(late.read()) == to_multiset(
        [(3, 2, at(2), "a", 5)] * 2 + [(None, 2, at(21), "", 4)]
    )
    assert to_multiset(
        progress.read().drop("emitted_rows", "emitted_count")
    ) == to_multiset(
        [
            (1, 3, 0, 3, at(30), None, 0, 0, 0),
            (None, 0, 0, 0, None, at(28), 0, 0, 0),
            (2, 4, 0, 4, at(31), at(28), 14, 3, 2),
            (3, 4, 4, 0, None, at(29), 0, 0, 0),
            (5, 1, 0, 1, at(200), at(29), 0, 0, 0),
            (None, 0, 0, 0, None, at(198), 0, 0, 0),
        ]
    )


def test_ledger_accounts_for_every_line(spark, trial, audit):
    assert to_multiset(
        balance_window_ledger(spark, trial.output, audit.checkpoint)
    ) == to_multiset(EXPECTED_LEDGER)


def test_ledger_does_not_scan_window_output_or_no_data_batch_state(spark, trial, audit):
    plan = get_physical_plan(
        balance_window_ledger(spark, trial.output, audit.checkpoint)
    )
    assert plan.count(") Scan parquet") == 1
    assert plan.count(") BatchScan") == len(EXPECTED_LEDGER)
    assert "Join" not in plan


def test_ledger_falls_back_to_window_output_for_batches_without_totals(
    spark, audit, output
):
    counts, _, _, progress = audit.sink.sinks
    for name, df in (("windows", counts.read()), ("progress", progress.read())):
        for (batch_id,) in sorted(to_multiset(progress.read(), "batch_id")):
            columns_to_drop = ["emitted_rows", "emitted_count"] if batch_id < 3 else []
            batch = df.where(df.batch_id == batch_id).drop("batch_id", *columns_to_drop)
            BatchLog.of(batch, f"{output}/{name}").write(batch, batch_id)
    assert to_multiset(
        balance_window_ledger(spark, output, audit.checkpoint)
    ) == to_multiset(EXPECTED_LEDGER)


def test_ledger_stays_consistent_after_failure_between_writes(
    spark, inbox, output, checkpoint, monkeypatch
):
    job = audit_name_windows(inbox.stream, output, checkpoint)
    _, _, late, _ = job.sink.sinks
    inbox.send(*(value for _, value in DELIVERIES[0]))
    job.run(flush=False)
    inbox.send(*(value for _, value in DELIVERIES[1]))
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(late, "write", FailingSink().write)
        job.run()
    assert to_multiset(balance_window_ledger(spark, output, checkpoint)) == to_multiset(
        EXPECTED_LEDGER[:1]
    )
    job.run()
    assert to_multiset(balance_window_ledger(spark, output, checkpoint)) == to_multiset(
        EXPECTED_LEDGER[:2]
    )


def test_progress_metrics_require_no_extra_scan(inbox, output, checkpoint):
    job = audit_name_windows(inbox.stream, output, checkpoint)
    inbox.send(f"{at(1)},a,f", f"{at(30)},b,f")
    job.run(flush=False)
    inbox.send(f"{at(2)},a,f", None)
    # One scan each for the counts, the malformed lines and the late records.
    assert count_state_scans_in_next_batch(job) == 3


@pytest.mark.parametrize(
    ("line", "faults", "late_times"),
    [
        # Behind the watermark, but all its windows are still open.
        (f"{at(28)},a,f", [], []),
        (f"{at(27)},a,f", [], [at(27)]),
        (None, ["null_line"], []),
        (f"{at(2)},a", ["missing_field"], []),
    ],
)
def test_side_output_scans_only_batches_with_matching_rows(
    inbox, output, checkpoint, line, faults, late_times
):
    job = audit_name_windows(inbox.stream, output, checkpoint)
    _, malformed, late, _ = job.sink.sinks
    inbox.send(f"{at(31)},b,f")
    job.run(flush=False)
    inbox.send(line)
    num_scans = count_state_scans_in_next_batch(job)
    assert to_multiset(malformed.read(), "fault") == to_multiset(zip(faults))
    assert to_multiset(late.read(), "timestamp") == to_multiset(zip(late_times))
    assert malformed.log.batch_ids() == late.log.batch_ids() == [0, 1]
    assert num_scans == 1 + len(faults) + len(late_times)


@pytest.mark.parametrize(("mode", "counted"), [("update", 10), ("complete", 15)])
def test_progress_metrics_in_update_and_complete_modes(
    inbox, output, checkpoint, mode, counted
):
    job = audit_name_windows(inbox.stream, output, checkpoint, mode)
    for lines in ([], [f"{at(1)},a,f", f"{at(30)},b,f"], [f"{at(2)},a,f", None]):
        inbox.send(*lines)
        job.run(flush=False)
    counts, _, _, progress = job.sink.sinks
    assert to_multiset(counts.read().agg(F.sum("count"))) == to_multiset([(counted,)])
    assert to_multiset(
        progress.read(), "delivery", "line_count", "records", "max_time"
    ) == to_multiset([(2, 2, 2, at(30)), (3, 2, 1, at(2))])


def test_progress_metrics_preserve_edge_case_timestamps(
    spark, inbox, output, checkpoint
):
    # A year outside Python's datetime range, a date missing from Java's legacy calendar,
    # and the end of DST.
    times = ["0000-01-01 00:00:00", "1582-10-10 12:00:00", "2024-11-03 04:45:00.000001"]
    job = audit_name_windows(inbox.stream, output, checkpoint)
    for time in times:
        inbox.send(f"{time},a,f")
        job.run(flush=False)
    actual = job.result().orderBy("batch_id").select(unix_micros("max_time")).collect()
    expected = spark.range(1).select(
        *(unix_micros(parse_time(lit(time))) for time in times)
    )
    assert [micros for (micros,) in actual] == list(expected.first())
