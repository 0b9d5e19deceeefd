"""Jobs that maintain running aggregates per name."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, struct

from tideline.jobs.feeds import parse_person_records, parse_timed_records
from tideline.jobs.targets import json_and_table_sink
from tideline.operators.counts import count_by
from tideline.sinks.base import PerBatch
from tideline.sinks.batch_log import BatchLog
from tideline.sinks.jdbc import Database
from tideline.sinks.keyed_table import KeyedTable
from tideline.sinks.session_table import SessionTable
from tideline.streaming.runner import TWO_SECOND_TRIGGER, StreamJob

NAME_TOTALS_SCHEMA = "name STRING, backfilled BIGINT, count BIGINT"


def count_names(
    lines: DataFrame, output: str, checkpoint: str, mode: str = "update"
) -> StreamJob:
    """Count records per name, logging changed totals (update mode) or all (complete) per batch.

    Append mode is rejected because running totals are never final.
    """
    counts = count_by(parse_person_records(lines), "name")
    return StreamJob(
        counts, BatchLog.of(counts, output), checkpoint, mode, TWO_SECOND_TRIGGER
    )


def snapshot_name_counts(
    lines: DataFrame,
    output: str,
    checkpoint: str,
    database: Database | None = None,
    table: str = "name_count",
) -> StreamJob:
    """Overwrite a JSON directory and then a table with all name counts after every batch.

    If the job fails between the writes, the next run replays the batch and restores consistency.
    """
    counts = count_by(parse_person_records(lines), "name")
    sink = json_and_table_sink(counts, output, database, table)
    return StreamJob(counts, sink, checkpoint, "complete")


def continue_name_counts(
    lines: DataFrame, history: DataFrame, output: str, checkpoint: str
) -> StreamJob:
    """Backfill name counts from historical lines, then increment them from the stream.

    ``history`` is read only for a new output. ``backfilled`` is its contribution to each ``count``.
    """
    totals = KeyedTable(
        lines.sparkSession, output, NAME_TOTALS_SCHEMA, "name", merge=F.sum
    )
    totals.load(
        count_by(parse_person_records(history), "name").withColumn(
            "backfilled", col("count")
        )
    )

    def aggregate_batch(records: DataFrame) -> DataFrame:
        return count_by(records, "name").withColumn("backfilled", lit(0).cast("bigint"))

    return StreamJob(
        parse_person_records(lines).select("name"),
        PerBatch(aggregate_batch, totals),
        checkpoint,
    )


def track_latest_sightings(lines: DataFrame, output: str, checkpoint: str) -> StreamJob:
    """Maintain one row per name with its first and last event time, latest sex and record count.

    Records are ordered by event time, then line id, so a late record never overwrites a newer one.
    Text lines have no id, so their ties are broken by the maximum ``sex`` value.
    """
    name_stats = (
        parse_timed_records(lines)
        .groupBy("name")
        .agg(
            F.min("timestamp").alias("first_seen"),
            F.max("timestamp").alias("last_seen"),
            F.max(struct("timestamp", "line_id", "sex"))["sex"].alias("sex"),
            count("*").alias("records"),
        )
    )
    return StreamJob(
        name_stats, KeyedTable.of(name_stats, output, "name"), checkpoint, "update"
    )


def track_sessions(
    lines: DataFrame, output: str, checkpoint: str, gap: str = "10 minutes"
) -> StreamJob:
    """Sessionize records by name, grouping consecutive records at most ``gap`` apart.

    Late data is never dropped, so a record can extend an old session or merge two sessions.
    """
    records = parse_timed_records(lines).select("name", "timestamp")
    return StreamJob(
        records, SessionTable(records, output, "name", "timestamp", gap), checkpoint
    )
