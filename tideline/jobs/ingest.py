"""Ingestion jobs that parse, validate and deduplicate raw lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, current_timestamp

from tideline.functions.windows import ALLOWED_DELAY
from tideline.jobs.feeds import parse_person_records, watermarked_records
from tideline.operators.counts import deduplicate_stream
from tideline.operators.records import FAULT_COL, check_lines, parse_records
from tideline.sinks.base import FanOut, PerBatch
from tideline.sinks.batch_log import BatchLog
from tideline.sinks.files import FileSink
from tideline.sources.schemas import RECORD_SCHEMAS
from tideline.streaming.runner import TWO_SECOND_TRIGGER, StreamJob


def store_lines(lines: DataFrame, output: str, checkpoint: str) -> StreamJob:
    """Append raw lines to a table, exactly once."""
    raw_lines = lines.select("delivery", "value")
    return StreamJob(raw_lines, FileSink.of(raw_lines, output), checkpoint)


def log_person_records(
    lines: DataFrame, output: str, checkpoint: str, mode: str = "append"
) -> StreamJob:
    """Parse name,sex lines and log each record in the batch it arrives in.

    There is no aggregation, so update mode behaves like append and complete mode is unsupported.
    """
    records = parse_person_records(lines).select("line_id", "name", "sex")
    return StreamJob(records, BatchLog.of(records, output), checkpoint, mode)


def log_timed_records(
    lines: DataFrame,
    output: str,
    checkpoint: str,
    mode: str = "append",
    delay: str = ALLOWED_DELAY,
) -> StreamJob:
    """Parse time,name,sex lines and log them as event-time records, including late ones.

    The watermark is tracked, but without an aggregation it neither delays nor drops rows.
    """
    records = watermarked_records(lines, delay).select(
        "line_id", "timestamp", "name", "sex"
    )
    return StreamJob(
        records, BatchLog.of(records, output), checkpoint, mode, TWO_SECOND_TRIGGER
    )


def ingest_strictly(
    lines: DataFrame, output: str, checkpoint: str, feed: str = "right_lines"
) -> StreamJob:
    """Append typed records to a table, failing on the first malformed line.

    The error identifies the line and why it is invalid. The failed batch commits nothing, and
    earlier batches remain readable.
    """
    lines = lines.select("delivery", "line_id", "value")
    records = parse_records(lines, RECORD_SCHEMAS[feed], on_error="fail")
    return StreamJob(records, FileSink.of(records, output), checkpoint)


def validate_feed(
    lines: DataFrame, output: str, checkpoint: str, feed: str = "timed_lines"
) -> StreamJob:
    """Write a feed's valid records and quarantine malformed lines with a rejection reason.

    Valid records go to ``<output>/<feed>``. Malformed lines go to the feed's partition of the
    ``<output>/quarantine`` table, which jobs for different feeds can share.
    """
    validated = check_lines(lines.select("line_id", "value"), RECORD_SCHEMAS[feed])

    def select_valid(df: DataFrame) -> DataFrame:
        return df.where(col(FAULT_COL).isNull()).drop("value", FAULT_COL)

    def select_malformed(df: DataFrame) -> DataFrame:
        reason = col(FAULT_COL).alias("reason")
        return df.where(col(FAULT_COL).isNotNull()).select("line_id", "value", reason)

    records_log = BatchLog.of(select_valid(validated), f"{output}/{feed}")
    quarantine_log = BatchLog.of(
        select_malformed(validated), f"{output}/quarantine/feed={feed}"
    )
    sink = FanOut(
        PerBatch(select_valid, records_log),
        PerBatch(select_malformed, quarantine_log),
        skip_empty=False,
    )
    return StreamJob(validated, sink, checkpoint)


def log_batch_volumes(
    lines: DataFrame, output: str, checkpoint: str, feed: str = "person_lines"
) -> StreamJob:
    """Log a feed's records along with each batch's start time and input and output counts.

    Records go to ``<output>/records`` and metrics to ``<output>/batches``.
    """
    validated = check_lines(
        lines.select("delivery", "line_id", "value"), RECORD_SCHEMAS[feed]
    )
    validated = validated.drop("value").withColumn("started_at", current_timestamp())

    def select_valid(df: DataFrame) -> DataFrame:
        return df.where(col(FAULT_COL).isNull()).drop(FAULT_COL, "started_at")

    def compute_metrics(df: DataFrame) -> DataFrame:
        return df.agg(
            F.max("started_at").alias("started_at"),
            F.min("delivery").alias("first_delivery"),
            F.max("delivery").alias("last_delivery"),
            count("*").alias("input_lines"),
            count(FAULT_COL).alias("malformed_lines"),
            count_if(col(FAULT_COL).isNull()).alias("emitted_records"),
        )

    records_log = BatchLog.of(select_valid(validated), f"{output}/records")
    metrics_log = BatchLog.of(compute_metrics(validated), f"{output}/batches")
    sink = FanOut(
        PerBatch(select_valid, records_log),
        PerBatch(compute_metrics, metrics_log),
        skip_empty=False,
    )
    return StreamJob(validated, sink, checkpoint, every=TWO_SECOND_TRIGGER)


def drop_resent_records(
    lines: DataFrame, output: str, checkpoint: str, delay: str = ALLOWED_DELAY
) -> StreamJob:
    """Deduplicate time,name,sex records and write each one with its earliest delivery.

    A record stays in state only until the watermark passes it. Older records are dropped.
    """
    deduplicated = deduplicate_stream(
        watermarked_records(lines, delay),
        ["timestamp", "name", "sex"],
        F.min("delivery").alias("delivery"),
    )
    return StreamJob(
        deduplicated, BatchLog.of(deduplicated, output), checkpoint, "update"
    )
