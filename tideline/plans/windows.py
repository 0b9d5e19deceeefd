"""Windowed count queries over recorded streams.

Sliding windows have a 10-minute duration and a 2-minute slide. The watermark delay is 2 minutes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tideline.jobs import windows
from tideline.plans.recording import Recording, select_with_utc_timestamps
from tideline.plans.sql_parts import JOINED_CTES, WINDOWED_CTES, sliding_windows_sql
from tideline.storage import materialize

WINDOW_COUNT_COLUMNS = "window_start", "window_end", "name", "count"


def event_type_window_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events by type in each closed window."""
    job = (
        Recording(spark, data_dir).one_batch("events").run(windows.count_event_windows)
    )
    return select_with_utc_timestamps(job.result())


EVENT_TYPE_WINDOW_COUNTS_SQL = f"""
SELECT window_start, window_end, event_type, count(*) AS count FROM {sliding_windows_sql("events", "ts")}
WHERE window_end <= (SELECT max(ts) - INTERVAL 2 MINUTE FROM events) GROUP BY ALL
"""


def window_counts_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count records by name in each closed window, using append mode."""
    with Recording(spark, data_dir).replay("timed_lines") as replay:
        log_df = replay.run(windows.count_name_windows, mode="append").result()
        return select_with_utc_timestamps(log_df, *WINDOW_COUNT_COLUMNS)


WINDOW_COUNTS_APPEND_SQL = f"WITH {WINDOWED_CTES} FROM closed"


def open_window_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the open window counts that append mode has not emitted by the end of the replay."""
    with Recording(spark, data_dir).replay("timed_lines") as replay:
        replay.run(windows.count_name_windows, mode="append")
        return materialize(
            select_with_utc_timestamps(
                windows.list_open_windows(spark, replay.checkpoint)
            )
        )


OPEN_WINDOW_COUNTS_SQL = f"""
WITH {WINDOWED_CTES}
SELECT window_start, window_end, name, count(*) AS count FROM windowed
WHERE window_end > (FROM final_watermark) GROUP BY ALL
"""


def window_counts_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the open window counts updated by each delivery."""
    with Recording(spark, data_dir).replay("timed_lines") as replay:
        log_df = replay.run(windows.count_name_windows, mode="update").result()
        return select_with_utc_timestamps(
            replay.with_delivery(log_df), "delivery", *WINDOW_COUNT_COLUMNS
        )


WINDOW_COUNTS_UPDATE_SQL = f"""
WITH {WINDOWED_CTES}
SELECT delivery, window_start, window_end, name,
       (sum(count(*)) OVER (PARTITION BY window_start, name ORDER BY delivery))::BIGINT AS count
FROM windowed WHERE NOT missed GROUP BY delivery, window_start, window_end, name
"""


def window_counts_complete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count records by name and window in complete mode, including late records."""
    backlog = Recording(spark, data_dir).backlog("timed_lines")
    return select_with_utc_timestamps(
        backlog.run(windows.count_name_windows, mode="complete").result()
    )


WINDOW_COUNTS_COMPLETE_SQL = f"""
WITH {WINDOWED_CTES} SELECT window_start, window_end, name, count(*) AS count FROM windowed GROUP BY ALL
"""


def window_counts_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the job once per delivery and return each closed window with the run that closed it."""
    with Recording(spark, data_dir).replay(
        "timed_lines", flush_each_run=True
    ) as replay:
        job = replay.run(windows.count_name_windows, mode="append")
        log_df = replay.with_delivery(job.result()).withColumnRenamed(
            "delivery", "closed_by"
        )
        return select_with_utc_timestamps(
            log_df, "window_start", "name", "count", "closed_by"
        )


WINDOW_COUNTS_RESTART_SQL = f"""
WITH {WINDOWED_CTES},
advances AS (SELECT delivery, max(t) - INTERVAL 2 MINUTE AS watermark FROM timed GROUP BY ALL)
SELECT window_start, name, count, min(delivery) AS closed_by
FROM closed JOIN advances ON window_end <= watermark GROUP BY ALL
"""


def window_counts_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return upserted counts for open and closed windows after replaying the last batch."""
    with Recording(spark, data_dir).replay("timed_lines") as replay:
        job = replay.run(windows.upsert_name_windows)
        replay.repeat_last_batch(job)
        return select_with_utc_timestamps(job.result())


WINDOW_COUNTS_UPSERT_SQL = f"""
WITH {WINDOWED_CTES}
SELECT window_start, window_end, name, count(*) AS count FROM windowed WHERE NOT missed GROUP BY ALL
"""


def window_counts_late_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile streamed window counts with a full recount and return the merged corrections."""
    recording = Recording(spark, data_dir)
    with recording.replay("timed_lines") as replay:
        replay.run(windows.upsert_name_windows)
        corrections_df = windows.repair_name_windows(
            recording.table("timed_lines"), replay.output
        )
        return select_with_utc_timestamps(
            corrections_df, "window_start", "name", "streamed", "corrected"
        )


WINDOW_COUNTS_LATE_REPAIR_SQL = f"""
WITH {WINDOWED_CTES}
SELECT window_start, name, count(*) FILTER (NOT missed) AS streamed, count(*) AS corrected
FROM windowed GROUP BY ALL HAVING bool_or(missed)
"""


def merged_feed_window_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count left and right records by name in each window closed by both streams."""
    with Recording(spark, data_dir).replay("left_lines", "right_lines") as replay:
        counts_df = replay.run(windows.count_merged_feeds).result()
        return select_with_utc_timestamps(
            counts_df, "window_start", "name", "left_count", "right_count"
        )


MERGED_FEED_WINDOW_COUNTS_SQL = f"""
WITH {JOINED_CTES},
merged AS (
    FROM (SELECT delivery, name, t, true AS is_left FROM lefts
          UNION ALL SELECT delivery, name, t, false FROM rights)
    JOIN batches USING (delivery))
SELECT window_start, name, count(*) FILTER (is_left) AS left_count,
       count(*) FILTER (NOT is_left) AS right_count
FROM {sliding_windows_sql("merged", "t")}
WHERE coalesce(window_end > watermark, true) AND window_end <= (FROM final_watermark) GROUP BY ALL
"""


def hourly_name_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up 10-minute counts into total, peak and active windows per name and closed hour."""
    with Recording(spark, data_dir).replay("timed_lines") as replay:
        job = replay.run(windows.roll_up_name_windows)
        return select_with_utc_timestamps(
            job.result().withColumnRenamed("period_start", "hour_start")
        )


HOURLY_NAME_ROLLUP_SQL = f"""
WITH {WINDOWED_CTES},
tens AS (
    SELECT time_bucket(INTERVAL 10 MINUTE, t) AS start, name, count(*) AS n FROM marked
    WHERE coalesce(start + INTERVAL 10 MINUTE > watermark, true) GROUP BY ALL)
SELECT date_trunc('hour', start) AS hour_start, name, sum(n)::BIGINT AS count,
       max(n) AS peak_count, count(*) AS active_windows
FROM tens WHERE hour_start + INTERVAL 1 HOUR <= (FROM final_watermark) GROUP BY ALL
"""


def window_top_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 10 most frequent names in each closed window."""
    with Recording(spark, data_dir).replay("timed_lines") as replay:
        job = replay.run(windows.rank_names_per_window)
        return select_with_utc_timestamps(
            job.result(), "window_start", "rank", "name", "count"
        )


WINDOW_TOP_NAMES_SQL = f"""
WITH {WINDOWED_CTES}
SELECT window_start,
       (row_number() OVER (PARTITION BY window_start ORDER BY count DESC, name))::INT AS rank,
       name, count
FROM closed QUALIFY rank <= 10
"""


def burst_alert_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct alerts published for names seen at least 10 times in a closed window."""
    with Recording(spark, data_dir).replay("timed_lines") as replay:
        job = replay.run(windows.publish_burst_alerts)
        return job.result().distinct()


BURST_ALERT_MESSAGES_SQL = f"""
WITH {WINDOWED_CTES}
SELECT concat_ws(',', strftime(window_start, '%Y-%m-%d %H:%M:%S'), name, count) AS value
FROM closed WHERE count >= 10
"""
