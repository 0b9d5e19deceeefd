"""Tests for batch logs, file exports, snapshots and live tables."""

from dataclasses import replace
from datetime import datetime
from pathlib import Path

import pytest
from pyspark.errors import PySparkException, StreamingQueryException
from pyspark.sql.functions import assert_true, col, lit

from tests.support import to_multiset
from tideline.functions.times import to_instant
from tideline.jobs.exports import (
    archive_timed_records,
    compact_export,
    export_person_records,
    export_reversed_words,
)
from tideline.jobs.words import serve_word_counts, snapshot_word_counts
from tideline.sinks.base import BatchSink, FanOut
from tideline.sinks.batch_log import BatchLog
from tideline.sinks.files import FileSink, FileSnapshot
from tideline.sinks.live_table import LiveTable
from tideline.streaming.runner import StreamJob

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " a\t",
    "null",
    "\\N",
    '"',
    '""',
    'a"b',
    "a\\",
    '\\"',
    "a,b",
]
EDGE_CASE_TEXTS += [
    "#a",
    "a\nb",
    "a\r\nb",
    "\r",
    "\n",
    "﻿a",
    "é\U0001f600",
    "x" * 9999,
]
EDGE_CASE_TEXTS += ['"\0"', "\0", 'a\0"', '"\0\0"', '"""', '",\0']


class FailingSink(BatchSink):
    def write(self, batch_df, batch_id):
        raise ConnectionError("out of service")


def test_batch_log_overwrites_replayed_batch(spark, output):
    log = BatchLog(spark, output, "id BIGINT")
    assert log.read().count() == 0
    for batch_id, batch_df in [
        (0, spark.range(1)),
        (1, spark.range(5, 9)),
        (1, spark.range(7, 8)),
    ]:
        log.write(batch_df, batch_id)
    assert to_multiset(log.read(), "batch_id", "id") == to_multiset([(0, 0), (1, 7)])


def test_batch_log_compacts_old_batches(spark, output, monkeypatch):
    monkeypatch.setattr("tideline.sinks.batch_log.BATCHES_PER_GROUP", 4)
    log = BatchLog(spark, output, "id BIGINT")
    for batch_id in [*range(9), 8, 9]:
        log.write(spark.range(batch_id, batch_id + 1, numPartitions=1), batch_id)
    assert to_multiset(log.read(), "batch_id", "id") == to_multiset(
        (n, n) for n in range(10)
    )
    assert len(log.read().inputFiles()) == 4
    assert log.batch_ids() == [4, 5, 6, 7, 8, 9]


def test_batch_log_does_not_commit_failed_write(spark, output):
    log = BatchLog(spark, output, "id BIGINT")
    with pytest.raises(PySparkException):
        log.write(spark.range(100).where(assert_true(col("id") < 99).isNull()), 0)
    assert log.batch_ids() == []


@pytest.mark.parametrize("format", ["json", "csv", "orc", "parquet"])
def test_file_sink_round_trip_is_lossless(inbox, output, checkpoint, format):
    timestamp = datetime(2024, 3, 10, 2, 30, 0, 123456)
    inbox.send(*EDGE_CASE_TEXTS, when=timestamp)
    null_age = lit(None).cast("int").alias("age")
    instant = to_instant("received_at").alias("instant")
    stream_df = inbox.stream.select(
        "line_id", "value", "received_at", instant, null_age
    )
    job = StreamJob(stream_df, FileSink.of(stream_df, output, format), checkpoint)
    job.run()
    assert job.run() == []
    expected = [
        (n, text, timestamp, timestamp, None)
        for n, text in enumerate(EDGE_CASE_TEXTS, start=1)
    ]
    assert to_multiset(job.result()) == to_multiset(expected)


def test_orc_archive_preserves_pre_epoch_timestamps(inbox, output, checkpoint):
    timestamps = [datetime(1969, 12, 31, 23, 59, 59, 500_000), datetime(1582, 10, 10)]
    inbox.send(*(f"{timestamp},ana,f" for timestamp in timestamps))
    job = archive_timed_records(inbox.stream, output, checkpoint)
    job.run()
    assert to_multiset(job.result(), "timestamp", "event_date") == to_multiset(
        (t, t.date()) for t in timestamps
    )


def test_json_export_does_not_escape_non_ascii_field_names(inbox, output, checkpoint):
    inbox.send("tide")
    export_reversed_words(inbox.stream, output, checkpoint).run()
    [file] = Path(output).glob("*.json")
    assert file.read_text(encoding="utf-8") == '{"原单词":"tide","反转单词":"edit"}\n'


def test_compaction_processes_each_committed_file_once(
    spark, inbox, output, checkpoint, tmp_path
):
    export_job = export_person_records(inbox.stream, output, checkpoint)
    compaction_job = compact_export(
        spark, output, str(tmp_path / "table"), str(tmp_path / "progress")
    )
    for name in ("ana", "bo", ""):
        inbox.send(f"{name},f")
        export_job.run()
    # Simulate an uncommitted file left behind by a task in a failed batch.
    (Path(output) / "part-stray.json").write_text(
        '{"line_id":99,"name":"stray","sex":"m"}\n'
    )
    compaction_job.run()
    assert len(compaction_job.result().inputFiles()) == 1

    inbox.send("cy,m")
    export_job.run()
    compaction_job.run()
    assert compaction_job.run() == []
    assert to_multiset(compaction_job.result(), "name") == to_multiset(
        [("ana",), ("bo",), ("",), ("cy",)]
    )


def test_snapshot_overwrites_only_its_own_directory(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep me")
    snapshot = FileSnapshot(spark, str(tmp_path), "id BIGINT")
    snapshot.write(spark.range(3), 0)
    snapshot.write(spark.range(7, 8), 1)
    assert to_multiset(snapshot.read()) == to_multiset([(7,)])
    assert (tmp_path / "notes.txt").exists()


def test_fan_out_skips_empty_batches(spark, output):
    snapshot = FileSnapshot(spark, output, "id BIGINT")
    for batch_id, batch_df in enumerate([spark.range(1), spark.range(0)]):
        FanOut(snapshot).write(batch_df, batch_id)
        assert not batch_df.is_cached
    assert to_multiset(snapshot.read()) == to_multiset([(0,)])


def test_fan_out_computes_batch_once_and_recovers_from_partial_failure(
    inbox, output, checkpoint
):
    job = snapshot_word_counts(inbox.stream, output, checkpoint)
    file_sink, table_sink = job.sink.sinks
    inbox.send("ebb flow")
    assert job.run()[0].input_rows == 1

    inbox.send("ebb")
    with pytest.raises(StreamingQueryException, match="out of service"):
        replace(job, sink=FanOut(file_sink, FailingSink())).run()
    assert to_multiset(file_sink.read()) != to_multiset(table_sink.read())
    job.run()
    assert (
        to_multiset(file_sink.read())
        == to_multiset(table_sink.read())
        == to_multiset([("ebb", 2), ("flow", 1)])
    )


@pytest.mark.parametrize("shared", [False, True])
def test_live_table_is_queryable_while_stream_runs(
    spark, inbox, output, checkpoint, shared
):
    table_name = f"live_{shared}"
    reader_session = spark.newSession() if shared else spark
    query = serve_word_counts(
        inbox.stream, output, checkpoint, table_name, shared
    ).start(live=True)
    try:
        assert reader_session.sql(f"SELECT * FROM {table_name}").count() == 0
        for total in (1, 2):
            inbox.send("ebb")
            query.processAllAvailable()
            assert to_multiset(
                reader_session.sql(f"SELECT * FROM {table_name}").collect()
            ) == to_multiset([("ebb", total)])
    finally:
        query.stop()


def test_live_table_expires_only_its_own_old_results(spark, output):
    LiveTable(spark, output, "id BIGINT", "numbers").write(spark.range(1), 0)
    restarted_table = LiveTable(spark, output, "id BIGINT", "numbers", kept=1)
    assert restarted_table.read().count() == 1
    for batch_id in (1, 2, 3, 4):
        previous_df = restarted_table.read()
        restarted_table.write(spark.range(batch_id + 1), batch_id)
        assert previous_df.count() == batch_id
    assert restarted_table.results.batch_ids() == [0, 3, 4]
