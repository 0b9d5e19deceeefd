"""Queries on late-arriving records in the recorded feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tideline.jobs import joins, lateness
from tideline.plans.recording import Recording, select_with_utc_timestamps
from tideline.plans.sql_parts import JOINED_CTES, WINDOWED_CTES


def watermark_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the watermark and the total, late and dropped record counts per delivery."""
    with Recording(spark, data_dir).replay("timed_lines") as replay:
        audit_df = (
            replay.run(lateness.audit_name_windows).result().where("line_count > 0")
        )
        lateness_columns = "late_records", "dropped_records"
        return select_with_utc_timestamps(
            audit_df, "delivery", "records", "max_time", "watermark", *lateness_columns
        )


WATERMARK_PROGRESS_SQL = f"""
WITH {WINDOWED_CTES},
misses AS (SELECT delivery, line_id, t, count(*) FILTER (missed) AS n FROM windowed GROUP BY ALL)
SELECT delivery, count(t) AS records, max(t) AS max_time,
       date_trunc('millisecond', reached - INTERVAL 2 MINUTE) AS watermark,
       count(*) FILTER (n > 0) AS late_records, count(*) FILTER (n = 5) AS dropped_records
FROM batches LEFT JOIN misses USING (delivery) GROUP BY delivery, reached
"""


def late_records_side_output(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return timed records that missed at least one window, with the number of windows missed."""
    with Recording(spark, data_dir).replay("timed_lines") as replay:
        _, _, late_records_sink, _ = replay.run(lateness.audit_name_windows).sink.sinks
        return select_with_utc_timestamps(late_records_sink.read().drop("batch_id"))


LATE_RECORDS_SIDE_OUTPUT_SQL = f"""
WITH {WINDOWED_CTES}
SELECT line_id, delivery, t AS timestamp, name, count(*)::INT AS missed_windows
FROM windowed WHERE missed GROUP BY ALL
"""


def join_late_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the left and right records that arrive at or behind the join watermark."""
    with Recording(spark, data_dir).replay("left_lines", "right_lines") as replay:
        return select_with_utc_timestamps(
            replay.run(joins.audit_answers).result().drop("batch_id")
        )


JOIN_LATE_RECORDS_SQL = f"""
WITH {JOINED_CTES}
SELECT side, line_id, delivery::INT AS delivery, name, t AS event_time, watermark
FROM (SELECT 'left' AS side, * FROM lefts UNION ALL BY NAME SELECT 'right' AS side, * FROM rights)
JOIN batches USING (delivery) WHERE t <= watermark
"""


def watermark_delay_tradeoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare data loss in the windowed count for watermark delays from one minute to one hour."""
    return lateness.compare_delays(Recording(spark, data_dir).table("timed_lines"))


WATERMARK_DELAY_TRADEOFF_SQL = f"""
WITH {WINDOWED_CTES},
delays AS (SELECT unnest([1, 2, 5, 10, 30, 60]) AS delay_minutes),
misses AS (
    SELECT delay_minutes, line_id, count(*) AS n
    FROM windowed JOIN delays ON window_end <= reached - delay_minutes * INTERVAL 1 MINUTE
    GROUP BY ALL)
SELECT delay_minutes, count(n) AS late_records, count(*) FILTER (n = 5) AS dropped_records,
       coalesce(sum(n), 0) / (SELECT nullif(count(*), 0) FROM windowed) AS lost_share
FROM delays LEFT JOIN misses USING (delay_minutes) GROUP BY delay_minutes
"""


def arrival_lag_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate p50, p95 and p99 arrival lag per feeder."""
    return lateness.estimate_arrival_lags(
        Recording(spark, data_dir).table("timed_lines")
    )
