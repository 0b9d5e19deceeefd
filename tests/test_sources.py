"""Tests for streaming file sources and static tables."""

import os

import pytest

from tests.support import to_multiset, write_table
from tideline.jobs.ingest import store_lines
from tideline.sinks.batch_log import BatchLog
from tideline.sources.schemas import FEED_SCHEMA, PEOPLE_SCHEMA
from tideline.sources.streams import as_feed, read_feed, read_lines, read_stream
from tideline.sources.tables import SchemaMismatch, empty_table, static_table
from tideline.streaming.runner import StreamJob


def test_restart_ingests_only_new_text_files(spark, tmp_path, output, checkpoint):
    def write_and_ingest(name, text, mtime):
        file = tmp_path / "watched" / name
        file.parent.mkdir(parents=True, exist_ok=True)
        file.write_text(text, encoding="utf-8")
        os.utime(file, (mtime, mtime))
        job = store_lines(
            read_feed(spark, str(tmp_path / "watched"), "text"), output, checkpoint
        )
        return job, job.run()

    write_and_ingest("delivery=7/a.txt", " né \n\nsame\nsame\n", mtime=1.7e9)
    job, [report] = write_and_ingest("loose.txt", "no line end", mtime=1.6e9)
    assert report.input_rows == 1
    assert to_multiset(job.result()) == to_multiset(
        [(7, " né "), (7, ""), (7, "same"), (7, "same"), (None, "no line end")]
    )


def test_reader_options_limit_batch_size(spark, tmp_path, output, checkpoint):
    (tmp_path / "watched").mkdir()
    for name in "abc":
        (tmp_path / "watched" / name).write_text(name)
    lines = read_lines(spark, str(tmp_path / "watched"), maxFilesPerTrigger="2")
    reports = StreamJob(lines, BatchLog.of(lines, output), checkpoint).run()
    assert [report.input_rows for report in reports] == [2, 1]


def test_single_file_stream_ignores_sibling_files(spark, tmp_path, output, checkpoint):
    write_table(tmp_path / "people.parquet", PEOPLE_SCHEMA, [("ana", 1)])
    write_table(tmp_path / "others.parquet", PEOPLE_SCHEMA, [("bo", 2)])
    df = read_stream(spark, str(tmp_path / "people.parquet"), PEOPLE_SCHEMA)
    job = StreamJob(df, BatchLog.of(df, output), checkpoint)
    job.run()
    assert to_multiset(job.result()) == to_multiset([("ana", 1)])


def test_as_feed_conforms_input_to_feed_schema(spark):
    lines = as_feed(
        spark.createDataFrame([(b"ana,f", 3)], "value BINARY, partition INT")
    )
    assert lines.dtypes == empty_table(spark, FEED_SCHEMA).dtypes
    assert to_multiset(lines) == to_multiset([(None, None, None, None, "ana,f")])


def test_static_table_selects_declared_columns(spark, tmp_path):
    write_table(
        tmp_path / "people", "note STRING, age INT, name STRING", [("x", 1, "ana")]
    )
    assert to_multiset(
        static_table(spark, str(tmp_path / "people"), PEOPLE_SCHEMA)
    ) == to_multiset([("ana", 1)])


@pytest.mark.parametrize(
    ("stored", "complaint"),
    [
        ("name STRING", "age should be int but is missing"),
        ("name STRING, age BIGINT", "is bigint"),
    ],
)
def test_static_table_rejects_schema_mismatch(spark, tmp_path, stored, complaint):
    write_table(tmp_path / "people", stored, [])
    with pytest.raises(SchemaMismatch, match=complaint):
        static_table(spark, str(tmp_path / "people"), PEOPLE_SCHEMA)
