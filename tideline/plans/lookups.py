"""Queries that join recorded feeds with their lookup tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tideline.jobs import lookups
from tideline.plans.recording import Recording, select_with_utc_timestamps
from tideline.plans.sql_parts import PERSONS_CTE, RIGHT_RECORDS_CTE, WINDOWED_CTES

ENRICHED_RECORD_COLUMNS = "line_id", "name", "sex", "age"


def lookup_table_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return lookup table names that are null, duplicated or missing an age."""
    return lookups.audit_people(Recording(spark, data_dir).table("people"))


LOOKUP_TABLE_AUDIT_SQL = """
SELECT name, count(*) AS row_count, count(DISTINCT age) AS distinct_ages,
       count(*) - count(age) AS null_ages
FROM people GROUP BY name HAVING name IS NULL OR row_count > 1 OR null_ages > 0
"""


def lookup_join_inner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join person records to every lookup age for their name, dropping unmatched records."""
    return _records_with_ages(Recording(spark, data_dir), "inner")


LOOKUP_JOIN_INNER_SQL = f"""
WITH {PERSONS_CTE} SELECT line_id, name, sex, age FROM persons JOIN people USING (name)
"""


def lookup_join_left(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join person records to every lookup age for their name, with a null age if unmatched."""
    return _records_with_ages(Recording(spark, data_dir), "left")


LOOKUP_JOIN_LEFT_SQL = f"""
WITH {PERSONS_CTE} SELECT line_id, name, sex, age FROM persons LEFT JOIN people USING (name)
"""


def enriched_running_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count person records by sex and lookup age."""
    recording = Recording(spark, data_dir)
    job = recording.backlog("person_lines").run(
        lookups.count_by_sex_and_age, recording.table("people")
    )
    return job.result()


ENRICHED_RUNNING_COUNTS_SQL = f"""
WITH {PERSONS_CTE}
SELECT sex, age, count(*) AS count FROM persons LEFT JOIN people USING (name) GROUP BY ALL
"""


def enriched_window_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count timed records by lookup age in each finalized window."""
    recording = Recording(spark, data_dir)
    with recording.replay("timed_lines") as replay:
        job = replay.run(lookups.count_age_windows, recording.table("people"))
        return select_with_utc_timestamps(job.result())


ENRICHED_WINDOW_COUNTS_SQL = f"""
WITH {WINDOWED_CTES}
SELECT window_start, window_end, age, sum(count)::BIGINT AS count
FROM closed LEFT JOIN people USING (name) GROUP BY ALL
"""


def unknown_name_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the record count and first arrival time per name missing from the lookup table."""
    recording = Recording(spark, data_dir)
    job = recording.backlog("person_lines").run(
        lookups.count_unknown_names, recording.table("people")
    )
    return job.result()


UNKNOWN_NAME_COUNTS_SQL = f"""
WITH {PERSONS_CTE}
SELECT name, count(*) AS count, min(received_at) AS first_received
FROM persons ANTI JOIN people USING (name) GROUP BY name
"""


def event_segment_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events by type and the user's market segment."""
    recording = Recording(spark, data_dir)
    job = recording.backlog("events").run(
        lookups.count_events_by_segment, recording.table("customer")
    )
    return job.result()


EVENT_SEGMENT_COUNTS_SQL = """
SELECT c_mktsegment AS segment, event_type, count(*) AS count
FROM events LEFT JOIN customer ON user_id = c_custkey GROUP BY ALL
"""


def people_age_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the right feed's latest ages into the lookup table, then reprocess the last batch."""
    recording = Recording(spark, data_dir)
    with recording.replay("right_lines") as replay:
        job = replay.run(lookups.update_ages, recording.table("people"))
        replay.repeat_last_batch(job)
        return select_with_utc_timestamps(job.result(), "name", "age", "as_of")


PEOPLE_AGE_UPSERT_SQL = f"""
WITH {RIGHT_RECORDS_CTE}
SELECT name, last(age ORDER BY t, line_id) AS age, max(t) AS as_of FROM rights GROUP BY name
UNION ALL
SELECT name, age, NULL FROM people ANTI JOIN rights USING (name)
"""


def age_history_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the SCD Type 2 age history per name after reprocessing the last batch."""
    with Recording(spark, data_dir).replay("right_lines") as replay:
        job = replay.run(lookups.track_age_history)
        replay.repeat_last_batch(job)
        return select_with_utc_timestamps(job.result())


AGE_HISTORY_VERSIONS_SQL = f"""
WITH {RIGHT_RECORDS_CTE},
moments AS (SELECT name, t, last(age ORDER BY line_id) AS age FROM rights GROUP BY ALL),
changes AS (FROM moments QUALIFY age IS DISTINCT FROM lag(age) OVER (PARTITION BY name ORDER BY t))
SELECT name, age, t AS valid_from, lead(t) OVER (PARTITION BY name ORDER BY t) AS valid_to
FROM changes
"""


def current_age_changelog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the per-delivery changelog of name counts by age after reprocessing the last batch."""
    with Recording(spark, data_dir).replay("right_lines") as replay:
        job = replay.run(lookups.count_current_ages)
        replay.repeat_last_batch(job)
        return job.result().drop("batch_id")


CURRENT_AGE_CHANGELOG_SQL = f"""
WITH {RIGHT_RECORDS_CTE},
ages AS (
    SELECT d.delivery, name, last(age ORDER BY t, line_id) AS age_after,
           last(age ORDER BY t, line_id) FILTER (r.delivery < d.delivery) AS age_before
    FROM (SELECT DISTINCT delivery FROM rights) d JOIN rights r ON r.delivery <= d.delivery
    GROUP BY ALL)
SELECT delivery, age, count(*) FILTER (moment = 'age_before') AS previous_count,
       count(*) FILTER (moment = 'age_after') AS count
FROM (UNPIVOT ages ON age_before, age_after INTO NAME moment VALUE age)
GROUP BY ALL HAVING previous_count <> count
"""


def lookup_join_refreshed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich person records with the latest ages known before their delivery."""
    recording = Recording(spark, data_dir)
    with recording.replay("person_lines", "right_lines") as replay:
        job = replay.run(lookups.enrich_from_updated_ages, recording.table("people"))
        return select_with_utc_timestamps(job.result(), *ENRICHED_RECORD_COLUMNS)


LOOKUP_JOIN_REFRESHED_SQL = f"""
WITH {PERSONS_CTE}, {RIGHT_RECORDS_CTE},
reported AS (
    SELECT p.line_id, p.name, sex, last(age ORDER BY t, r.line_id) AS age
    FROM persons p JOIN rights r ON p.name = r.name AND r.delivery < p.delivery GROUP BY ALL)
FROM reported
UNION ALL
SELECT line_id, name, sex, age FROM persons LEFT JOIN people USING (name)
WHERE line_id NOT IN (SELECT line_id FROM reported)
"""


def _records_with_ages(recording: Recording, how: str) -> DataFrame:
    backlog = recording.backlog("person_lines")
    job = backlog.run(lookups.log_records_with_ages, recording.table("people"), how=how)
    return select_with_utc_timestamps(job.result(), *ENRICHED_RECORD_COLUMNS)
