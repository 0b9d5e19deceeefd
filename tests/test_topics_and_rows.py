"""Tests for message topic sinks and foreach row writers."""

from collections import Counter
from pathlib import Path
from unittest.mock import MagicMock

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import Row

from tests.support import at, to_multiset
from tideline.jobs.exports import deliver_rows
from tideline.jobs.messages import publish_word_counts
from tideline.sinks.slice_writer import ParquetPartitionWriter
from tideline.sinks.topics import KafkaTopic
from tideline.sources.tables import to_struct_type


def test_published_counts_resume_after_restart(inbox, output, checkpoint):
    for line in ("ebb ebb flow", "flow, ebb"):
        inbox.send(line)
        job = publish_word_counts(inbox.stream, output, checkpoint)
        job.run()
    assert to_multiset(job.result()) == to_multiset(
        [("ebb,2",), ("flow,1",), ("ebb,3",), ("flow,2",)]
    )


def test_job_sends_keyless_messages_to_kafka_when_brokers_are_set(
    inbox, output, checkpoint
):
    job = publish_word_counts(
        inbox.stream, output, checkpoint, "broker.example:9092", "counts"
    )
    assert job.stream.dtypes == [("value", "string")]
    assert job.sink.options == {
        "kafka.bootstrap.servers": "broker.example:9092",
        "topic": "counts",
    }


def test_kafka_writers_receive_producer_config():
    topic = KafkaTopic("broker.example:9092", "counts", {"acks": "all"})
    df = MagicMock()
    topic.attach(df)
    topic.publish(df)
    for writer in (df.select().writeStream, df.select().write):
        writer.format.assert_called_once_with("kafka")
        assert writer.format().options.call_args.kwargs["kafka.acks"] == "all"
    df.select().write.format().options().save.assert_called_once_with()


def make_recording_writer(directory):
    """Return a writer that skips batch 0, fails on the name "bad", and logs each call to a file."""

    class RecordingWriter:
        def open(self, partition_id, batch_id):
            self.file, self.calls = Path(
                directory, f"diary-{batch_id}-{partition_id}"
            ), ["open"]
            return batch_id > 0

        def process(self, row):
            if row.name == "bad":
                raise ValueError("cannot take it")
            self.calls.append(f"{row.name} {row.age} {row.timestamp2}")

        def close(self, error):
            self.file.write_text("\n".join([*self.calls, f"close {error}"]))

    return RecordingWriter()


def test_row_writer_follows_open_process_close_lifecycle(
    spark, inbox, output, checkpoint, tmp_path
):
    def count_calls():
        return Counter(
            c for file in tmp_path.glob("diary-*") for c in file.read_text().split("\n")
        )

    job = deliver_rows(
        inbox.stream, output, checkpoint, make_recording_writer(str(tmp_path))
    )
    for name in ("declined", "ana"):
        inbox.send(f"{name},30,{at(0)}.000001")
        job.run()
    total_partitions = 2 * spark.sparkContext.defaultParallelism
    assert count_calls() == {
        "open": total_partitions,
        "close None": total_partitions,
        f"ana 30 {at(0)}.000001": 1,
    }

    inbox.send(f"bad,30,{at(0)}")
    with pytest.raises(StreamingQueryException, match="cannot take it"):
        job.run()
    assert count_calls()["close cannot take it"] == 1


def test_rows_are_written_to_output_path_by_default(spark, inbox, tmp_path, checkpoint):
    output = str(tmp_path / "with a space")
    inbox.send(f"ana,30,{at(0)}")
    deliver_rows(inbox.stream, output, checkpoint).run()
    assert to_multiset(spark.read.parquet(output)) == to_multiset(
        [(1, "ana", 30, at(0))]
    )


def test_partition_writer_skips_only_committed_partitions(spark, tmp_path):
    writer = ParquetPartitionWriter(
        str(tmp_path), to_struct_type("n BIGINT"), rows_per_group=2
    )
    for error in (OSError("executor lost"), None):
        assert writer.open(0, 0)
        for n in range(5):
            writer.process(Row(n=n))
        writer.close(error)
    assert not writer.open(0, 0)
    writer.close(None)
    [file] = tmp_path.iterdir()
    assert pq.read_table(file).to_pydict() == {"n": [0, 1, 2, 3, 4]}
