"""Jobs that export records to files or row writers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tideline.functions.times import to_utc_ntz
from tideline.jobs.feeds import (
    parse_person_records,
    right_records,
    parse_timed_records,
    enrich_with_ages,
)
from tideline.operators.words import reverse_words
from tideline.sinks.base import PerBatch
from tideline.sinks.batch_log import BatchLog
from tideline.sinks.files import FileSink
from tideline.sinks.rows import RowSink, RowWriter
from tideline.sinks.slice_writer import ParquetPartitionWriter
from tideline.storage import Location
from tideline.streaming.choices import load_or_create_choice
from tideline.streaming.runner import StreamJob

# The JSON field names that consumers expect: "original word" and "reversed word".
REVERSED_WORD_FIELDS = ("原单词", "反转单词")

PERSON_EXPORT_SCHEMA = "line_id BIGINT, name STRING, sex STRING"


def export_reversed_words(
    lines: DataFrame, output: str, checkpoint: str, format: str = "json"
) -> StreamJob:
    """Append each word and its reversed spelling to files, exactly once."""
    words = reverse_words(lines, names=REVERSED_WORD_FIELDS)
    return StreamJob(words, FileSink.of(words, output, format), checkpoint)


def archive_timed_records(
    lines: DataFrame, output: str, checkpoint: str, format: str = "orc"
) -> StreamJob:
    """Archive time,name,sex records exactly once, partitioned by UTC event date."""
    event_date = to_utc_ntz("timestamp").cast("date").alias("event_date")
    records = parse_timed_records(lines).select(
        "line_id", event_date, "timestamp", "name", "sex"
    )
    return StreamJob(
        records, FileSink.of(records, output, format, ["event_date"]), checkpoint
    )


def export_records_with_ages(
    lines: DataFrame,
    people: DataFrame,
    output: str,
    checkpoint: str,
    format: str = "csv",
) -> StreamJob:
    """Enrich time,name,sex records with ages and append them to files that round-trip exactly."""
    records = parse_timed_records(lines).select("line_id", "timestamp", "name", "sex")
    enriched, balancer = enrich_with_ages(records, people, "left", checkpoint)
    return StreamJob(
        enriched, FileSink.of(enriched, output, format), checkpoint, balancer=balancer
    )


def export_person_records(lines: DataFrame, output: str, checkpoint: str) -> StreamJob:
    """Append name,sex records to a directory of JSON Lines files, exactly once."""
    sink = FileSink(lines.sparkSession, output, PERSON_EXPORT_SCHEMA, "json")
    return StreamJob(
        parse_person_records(lines).select(*sink.schema.names), sink, checkpoint
    )


def compact_export(
    spark: SparkSession,
    export: str,
    output: str,
    checkpoint: str,
    schema: str = PERSON_EXPORT_SCHEMA,
    format: str = "json",
    file_size: str = "256m",
) -> StreamJob:
    """Compact the small files of a running export into a table with fewer, larger files.

    The job reads the export's commit log, so it processes each committed file once and never
    reads a partially written file. The source export is not modified.
    """
    records = FileSink(spark, export, schema, format).read_stream()
    sink = PerBatch(lambda batch: batch.hint("rebalance"), BatchLog.of(records, output))
    settings = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": file_size,
        "spark.sql.adaptive.coalescePartitions.parallelismFirst": "false",
    }
    return StreamJob(records, sink, checkpoint, settings=settings)


def deliver_rows(
    lines: DataFrame, output: str, checkpoint: str, writer: RowWriter | None = None
) -> StreamJob:
    """Hand every name,age,time record to a row writer, which may decline slices it has finished.

    Without a writer of the caller's own, the rows are stored in ``output`` as Parquet files.
    """
    spark = lines.sparkSession
    utc_time = to_utc_ntz("timestamp2").alias("timestamp2")
    records = right_records(lines).select("line_id", "name", "age", utc_time)
    num_partitions = load_or_create_choice(
        spark, checkpoint, "slices", lambda: spark.sparkContext.defaultParallelism
    )
    writer = writer or ParquetPartitionWriter(
        Location(spark, output).uri, records.schema
    )
    return StreamJob(records, RowSink(writer, num_partitions), checkpoint)
