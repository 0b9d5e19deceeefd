"""Queries that monitor feeder health in the recorded feeds."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from tideline.jobs import monitoring
from tideline.plans.recording import Recording, select_with_utc_timestamps
from tideline.plans.sql_parts import CHECKED_LINES_CTE
from tideline.sources.schemas import RECORD_SCHEMAS


def feed_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total, malformed and duplicate lines per record feed, delivery and feeder."""
    recording = Recording(spark, data_dir)
    reports = [
        monitoring.report_feed_quality(recording.table(feed), feed)
        for feed in RECORD_SCHEMAS
    ]
    return reduce(DataFrame.union, reports)


FEED_QUALITY_REPORT_SQL = f"""
WITH {CHECKED_LINES_CTE}
SELECT feed, delivery, feeder, count(*) AS line_count, count(reason) AS malformed,
       count(value) - count(DISTINCT value) AS repeated
FROM checked GROUP BY ALL
"""


def silent_feeder_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return feeder inactivity gaps over ten minutes in the timed feed, with the resume time if any."""
    job = (
        Recording(spark, data_dir)
        .backlog("timed_lines")
        .run(monitoring.alert_on_silent_feeders)
    )
    return select_with_utc_timestamps(job.result())


SILENT_FEEDER_ALERTS_SQL = """
SELECT feeder, received_at AS silent_from,
       lead(received_at) OVER (PARTITION BY feeder ORDER BY received_at) AS resumed_at
FROM timed_lines WHERE feeder IS NOT NULL
QUALIFY coalesce(resumed_at, (SELECT max(received_at) FROM timed_lines))
        > received_at + INTERVAL 10 MINUTE
"""
