"""Running aggregates per name over recorded feeds."""

from __future__ import annotations

from dataclasses import replace

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession

from tideline.jobs import names
from tideline.jobs.feeds import in_latest_delivery
from tideline.plans.recording import Recording, select_with_utc_timestamps
from tideline.plans.sql_parts import PERSONS_CTE, TIMED_CTE
from tideline.sinks.base import BatchSink, FanOut


def name_counts_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the running counts of the names updated by each delivery (update mode)."""
    with Recording(spark, data_dir).replay("person_lines") as replay:
        output_df = replay.run(names.count_names, mode="update").result()
        return select_with_utc_timestamps(
            replay.with_delivery(output_df), "delivery", "name", "count"
        )


NAME_COUNTS_UPDATE_SQL = f"""
WITH {PERSONS_CTE}
SELECT delivery, name, (sum(count(*)) OVER (PARTITION BY name ORDER BY delivery))::BIGINT AS count
FROM persons GROUP BY delivery, name
"""


def name_counts_complete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the running counts of all names after each delivery (complete mode)."""
    with Recording(spark, data_dir).replay("person_lines") as replay:
        output_df = replay.run(names.count_names, mode="complete").result()
        return select_with_utc_timestamps(
            replay.with_delivery(output_df), "delivery", "name", "count"
        )


NAME_COUNTS_COMPLETE_SQL = f"""
WITH {PERSONS_CTE}
SELECT d.delivery, name, count(*) AS count
FROM (SELECT DISTINCT delivery FROM person_lines) d JOIN persons p ON p.delivery <= d.delivery
GROUP BY ALL
"""


def name_counts_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill name counts from earlier deliveries in a batch job, then stream the latest one."""
    recording = Recording(spark, data_dir)
    lines_df = recording.table("person_lines")
    is_latest_delivery = in_latest_delivery(lines_df)
    with recording.replay("person_lines", where=is_latest_delivery) as replay:
        return replay.run(
            names.continue_name_counts, lines_df.where(~is_latest_delivery)
        ).result()


NAME_COUNTS_BACKFILL_SQL = f"""
WITH {PERSONS_CTE}
SELECT name, count(*) FILTER (delivery < (SELECT max(delivery) FROM person_lines)) AS backfilled,
       count(*) AS count
FROM persons GROUP BY name
"""


def fan_out_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the name counts from both sinks after recovering from a failure between their writes.

    The failure is injected in the last batch, after the file sink is overwritten and before the
    table sink is written.
    """
    with Recording(spark, data_dir).replay("person_lines") as replay:
        job = replay.declare(names.snapshot_name_counts)
        file_sink, table_sink = job.sink.sinks
        failure_injector = _BatchFailureInjector(batch_id=len(replay.waiting))
        try:
            replay.play(
                replace(job, sink=FanOut(file_sink, failure_injector, table_sink))
            )
        except StreamingQueryException:
            if not failure_injector.has_struck:
                raise
            job.run()
    file_counts_df = file_sink.read().withColumnRenamed("count", "file_count")
    return file_counts_df.join(
        table_sink.read().withColumnRenamed("count", "table_count"), "name", "full"
    )


FAN_OUT_RECOVERY_SQL = f"""
WITH {PERSONS_CTE}
SELECT name, count(*) AS file_count, count(*) AS table_count FROM persons GROUP BY name
"""


def name_latest_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first and last event times, latest sex and record count per name."""
    job = (
        Recording(spark, data_dir)
        .backlog("timed_lines")
        .run(names.track_latest_sightings)
    )
    return select_with_utc_timestamps(job.result())


NAME_LATEST_STATE_SQL = f"""
WITH {TIMED_CTE}
SELECT name, min(t) AS first_seen, max(t) AS last_seen, last(sex ORDER BY t, line_id) AS sex,
       count(*) AS records
FROM timed GROUP BY name
"""


def name_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize records by name, splitting on inactivity gaps longer than ten minutes."""
    job = Recording(spark, data_dir).backlog("timed_lines").run(names.track_sessions)
    return select_with_utc_timestamps(job.result())


NAME_SESSIONS_SQL = f"""
WITH {TIMED_CTE},
gaps AS (
    SELECT name, t, t - lag(t) OVER (PARTITION BY name ORDER BY t) > INTERVAL 10 MINUTE AS opens
    FROM timed),
numbered AS (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY name ORDER BY t) AS n FROM gaps)
SELECT name, min(t) AS first_time, max(t) AS last_time, count(*) AS records
FROM numbered GROUP BY name, n
"""


class _BatchFailureInjector(BatchSink):
    """A sink that simulates an outage by raising ``ConnectionError`` for a given batch ID."""

    def __init__(self, batch_id: int):
        self.batch_id = batch_id
        self.has_struck = False

    def write(self, batch_df: DataFrame, batch_id: int) -> None:
        if batch_id == self.batch_id:
            self.has_struck = True
            raise ConnectionError("planned outage for a recovery drill")
