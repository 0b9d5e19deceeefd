"""Queries that parse, validate and deduplicate recorded feeds."""

from __future__ import annotations

import logging

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession

from tideline.jobs import ingest
from tideline.operators.records import extract_malformed_line_error
from tideline.plans.recording import Recording, select_with_utc_timestamps
from tideline.plans.sql_parts import (
    CHECKED_LINES_CTE,
    PERSONS_CTE,
    RIGHT_RECORDS_CTE,
    TIMED_CTE,
    WINDOWED_CTES,
)
from tideline.sources.schemas import RECORD_SCHEMAS
from tideline.storage import new_scratch_dir
from tideline.streaming.runner import StreamJob, run_concurrently

logger = logging.getLogger(__name__)


def person_records_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ``name,sex`` records written in append mode."""
    job = (
        Recording(spark, data_dir)
        .backlog("person_lines")
        .run(ingest.log_person_records)
    )
    return select_with_utc_timestamps(job.result(), "line_id", "name", "sex")


PERSON_RECORDS_APPEND_SQL = f"WITH {PERSONS_CTE} SELECT line_id, name, sex FROM persons"


def person_records_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ``name,sex`` records written in update mode, tagged with their delivery."""
    with Recording(spark, data_dir).replay("person_lines") as replay:
        output_df = replay.run(ingest.log_person_records, mode="update").result()
        return select_with_utc_timestamps(
            replay.with_delivery(output_df), "delivery", "line_id", "name", "sex"
        )


PERSON_RECORDS_UPDATE_SQL = (
    f"WITH {PERSONS_CTE} SELECT delivery, line_id, name, sex FROM persons"
)


def timed_records_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ``time,name,sex`` records written in append mode, including late records."""
    job = (
        Recording(spark, data_dir).backlog("timed_lines").run(ingest.log_timed_records)
    )
    return select_with_utc_timestamps(
        job.result(), "line_id", "timestamp", "name", "sex"
    )


TIMED_RECORDS_APPEND_SQL = (
    f"WITH {TIMED_CTE} SELECT line_id, t AS timestamp, name, sex FROM timed"
)


def timed_records_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ``time,name,sex`` records written in update mode, tagged with their delivery."""
    with Recording(spark, data_dir).replay("timed_lines") as replay:
        output_df = replay.run(ingest.log_timed_records, mode="update").result()
        return select_with_utc_timestamps(
            replay.with_delivery(output_df),
            "delivery",
            "line_id",
            "timestamp",
            "name",
            "sex",
        )


TIMED_RECORDS_UPDATE_SQL = f"""
WITH {TIMED_CTE} SELECT delivery, line_id, t AS timestamp, name, sex FROM timed
"""


def strict_record_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the right-feed records committed before strict ingestion fails on a malformed line."""
    with Recording(spark, data_dir).replay("right_lines") as replay:
        job = replay.declare(ingest.ingest_strictly, feed="right_lines")
        try:
            replay.play(job)
        except StreamingQueryException as error:
            parse_error = extract_malformed_line_error(error)
            if parse_error is None:
                raise
            logger.warning("strict ingest stopped: %s", parse_error)
        return select_with_utc_timestamps(job.result())


STRICT_RECORD_INGEST_SQL = f"""
WITH {RIGHT_RECORDS_CTE}
SELECT delivery, line_id, name, age, t AS timestamp2 FROM rights
WHERE delivery < ALL (
    SELECT DISTINCT delivery FROM right_lines WHERE line_id NOT IN (SELECT line_id FROM rights))
"""


def malformed_line_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quarantined lines from all record feeds with their rejection reasons."""
    recording = Recording(spark, data_dir)
    output_dir = new_scratch_dir(spark)

    def build_validation_job(feed: str) -> StreamJob:
        backlog = recording.backlog(feed)
        return ingest.validate_feed(
            *backlog.streams, output_dir, backlog.checkpoint, feed
        )

    run_concurrently(*map(build_validation_job, RECORD_SCHEMAS))
    quarantine_df = spark.read.parquet(f"{output_dir}/quarantine")
    return quarantine_df.select("feed", "line_id", "value", "reason")


MALFORMED_LINE_QUARANTINE_SQL = f"""
WITH {CHECKED_LINES_CTE} SELECT feed, line_id, value, reason FROM checked WHERE reason IS NOT NULL
"""


def timed_trigger_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each batch's start time and volume metrics for a live run with a two-second trigger."""
    with Recording(spark, data_dir).replay("person_lines") as replay:
        job = replay.play_live(
            replay.declare(ingest.log_batch_volumes, feed="person_lines")
        )
        metric_columns = "input_lines", "malformed_lines", "emitted_records"
        delivery_columns = "first_delivery", "last_delivery"
        return select_with_utc_timestamps(
            job.result(), "batch_id", "started_at", *delivery_columns, *metric_columns
        )


# Omits ``started_at``, which varies between runs.
TIMED_TRIGGER_BATCHES_SQL = f"""
WITH {CHECKED_LINES_CTE}
SELECT row_number() OVER (ORDER BY delivery) - 1 AS batch_id, delivery AS first_delivery,
       delivery AS last_delivery, count(*) AS input_lines, count(reason) AS malformed_lines,
       count(*) - count(reason) AS emitted_records
FROM checked WHERE feed = 'person_lines' GROUP BY delivery
"""


def resent_record_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate timed records, keeping the first delivery of each and dropping late records."""
    with Recording(spark, data_dir).replay("timed_lines") as replay:
        job = replay.run(ingest.drop_resent_records)
        return select_with_utc_timestamps(
            job.result(), "timestamp", "name", "sex", "delivery"
        )


RESENT_RECORD_DEDUP_SQL = f"""
WITH {WINDOWED_CTES}
SELECT t AS timestamp, name, sex, min(delivery) AS delivery FROM marked
WHERE coalesce(t > date_trunc('millisecond', watermark), true) GROUP BY ALL
"""
