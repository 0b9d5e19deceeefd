"""Queries that join recorded feeds with one another.

The watermark delay is two minutes for the left feed and one minute for the right. Interval joins
match a left record to right records with the same name up to one minute later.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tideline.jobs import joins
from tideline.plans.recording import Recording, select_with_utc_timestamps
from tideline.plans.sql_parts import JOINED_CTES, LEFT_RECORDS_CTE, RIGHT_RECORDS_CTE
from tideline.storage import materialize

JOIN_FEEDS = "left_lines", "right_lines"
PAIR_COLUMNS = "left_id", "right_id", "name", "sex", "timestamp1", "age", "timestamp2"


def stream_join_inner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inner join the left and right feeds on name."""
    job = Recording(spark, data_dir).backlog(*JOIN_FEEDS).run(joins.join_feeds)
    return select_with_utc_timestamps(job.result(), *PAIR_COLUMNS)


STREAM_JOIN_INNER_SQL = f"""
WITH {LEFT_RECORDS_CTE}, {RIGHT_RECORDS_CTE}
SELECT l.line_id AS left_id, r.line_id AS right_id, name, sex, l.t AS timestamp1, age,
       r.t AS timestamp2
FROM lefts l JOIN rights r USING (name)
"""


def stream_join_watermarked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inner join the feeds on name, dropping records at or behind the watermark."""
    with Recording(spark, data_dir).replay(*JOIN_FEEDS) as replay:
        job = replay.run(joins.join_timely_feeds)
        return select_with_utc_timestamps(job.result(), *PAIR_COLUMNS)


STREAM_JOIN_WATERMARKED_SQL = f"""
WITH {JOINED_CTES}
SELECT l.line_id AS left_id, r.line_id AS right_id, name, sex, l.t AS timestamp1, age,
       r.t AS timestamp2
FROM kept_lefts l JOIN kept_rights r USING (name)
"""


def interval_join_inner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inner join each left record to its matching right records within the join interval."""
    with Recording(spark, data_dir).replay(*JOIN_FEEDS) as replay:
        job = replay.run(joins.log_answers, how="inner")
        return select_with_utc_timestamps(job.result(), *PAIR_COLUMNS)


INTERVAL_JOIN_INNER_SQL = f"WITH {JOINED_CTES} SELECT * EXCLUDE (delivery) FROM pairs"


def interval_join_left(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a left interval join, emitting unmatched records once the watermark rules out a match."""
    with Recording(spark, data_dir).replay(*JOIN_FEEDS) as replay:
        job = replay.run(joins.log_answers, how="left")
        return select_with_utc_timestamps(job.result(), *PAIR_COLUMNS)


INTERVAL_JOIN_LEFT_SQL = f"""
WITH {JOINED_CTES}
SELECT * EXCLUDE (delivery) FROM pairs
UNION ALL BY NAME
FROM unanswered WHERE timestamp1 + INTERVAL 60001 MILLISECOND <= (FROM final_watermark)
"""


def interval_join_pending(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the left records still in the left join's state store when the replay ends."""
    with Recording(spark, data_dir).replay(*JOIN_FEEDS) as replay:
        replay.run(joins.log_answers, how="left")
        return materialize(
            select_with_utc_timestamps(
                joins.list_waiting_records(spark, replay.checkpoint)
            )
        )


INTERVAL_JOIN_PENDING_SQL = f"""
WITH {JOINED_CTES}
SELECT line_id AS left_id, name, sex, t AS timestamp1 FROM kept_lefts
WHERE coalesce(t + INTERVAL 60001 MILLISECOND > (FROM final_watermark), true)
"""


def interval_join_full(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the IDs of matched pairs and expired unmatched records from a full interval join."""
    with Recording(spark, data_dir).replay(*JOIN_FEEDS) as replay:
        job = replay.run(joins.log_answers, how="full")
        return select_with_utc_timestamps(job.result(), "left_id", "right_id", "name")


INTERVAL_JOIN_FULL_SQL = f"""
WITH {JOINED_CTES}
SELECT left_id, right_id, name FROM pairs
UNION ALL
SELECT left_id, NULL, name FROM unanswered
WHERE timestamp1 + INTERVAL 60001 MILLISECOND <= (FROM final_watermark)
UNION ALL
SELECT NULL, line_id, name FROM kept_rights
WHERE line_id NOT IN (SELECT right_id FROM pairs)
  AND t + INTERVAL 1 MILLISECOND <= (FROM final_watermark)
"""


def interval_join_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restart the join after every delivery and tag each pair with the delivery that emitted it."""
    with Recording(spark, data_dir).replay(*JOIN_FEEDS) as replay:
        output_df = replay.run(joins.log_answers, how="inner").result()
        return select_with_utc_timestamps(
            replay.with_delivery(output_df), "left_id", "right_id", "name", "delivery"
        )


INTERVAL_JOIN_RESTART_SQL = (
    f"WITH {JOINED_CTES} SELECT left_id, right_id, name, delivery FROM pairs"
)


def interval_join_age_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return matched pairs whose age conflicts with the lookup table, once per conflicting age."""
    recording = Recording(spark, data_dir)
    with recording.replay(*JOIN_FEEDS) as replay:
        return replay.run(joins.find_age_conflicts, recording.table("people")).result()


INTERVAL_JOIN_AGE_CONFLICTS_SQL = f"""
WITH {JOINED_CTES}
SELECT DISTINCT left_id, right_id, name, sex, pairs.age AS reported_age, people.age AS listed_age
FROM pairs JOIN people USING (name) WHERE pairs.age <> people.age
"""


def interval_join_window_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pair count, unmatched count and mean wait per finalized ten-minute window."""
    with Recording(spark, data_dir).replay(*JOIN_FEEDS) as replay:
        job = replay.run(joins.summarise_answers)
        return select_with_utc_timestamps(
            job.result(), "window_start", "pairs", "unanswered", "mean_wait_seconds"
        )


INTERVAL_JOIN_WINDOW_STATS_SQL = f"""
WITH {JOINED_CTES}
SELECT time_bucket(INTERVAL 10 MINUTE, timestamp1) AS window_start, count(right_id) AS pairs,
       count(*) - count(right_id) AS unanswered,
       avg(epoch_us(timestamp2) - epoch_us(timestamp1)) / 1e6 AS mean_wait_seconds
FROM (FROM pairs UNION ALL BY NAME FROM unanswered)
WHERE window_start + INTERVAL 11 MINUTE < (FROM final_watermark) GROUP BY ALL
"""


def click_purchase_interval_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join each click to the same user's purchases in the following six hours."""
    recording = Recording(spark, data_dir)
    purchases_df = recording.stream("events")
    job = recording.one_batch("events").run(
        joins.match_clicks_to_purchases, purchases=purchases_df
    )
    return select_with_utc_timestamps(job.result().drop("batch_id"))


CLICK_PURCHASE_INTERVAL_JOIN_SQL = """
WITH clicks AS (FROM events WHERE event_type = 'click' AND ts IS NOT NULL),
purchases AS (FROM events WHERE event_type = 'purchase' AND ts IS NOT NULL),
final_watermark AS (
    SELECT date_trunc('millisecond', CASE WHEN c < p THEN c WHEN p <= c THEN p END)
    FROM (SELECT (SELECT max(ts) FROM clicks) - INTERVAL 2 MINUTE AS c,
                 (SELECT max(ts) FROM purchases) - INTERVAL 1 MINUTE AS p))
SELECT c.user_id, c.event_id AS click_id, c.ts AS click_ts, p.event_id AS purchase_id,
       p.ts AS purchase_ts
FROM clicks c
LEFT JOIN purchases p ON c.user_id = p.user_id AND p.ts BETWEEN c.ts AND c.ts + INTERVAL 6 HOUR
WHERE p.ts IS NOT NULL
   OR c.ts + INTERVAL 6 HOUR + INTERVAL 1 MILLISECOND <= (FROM final_watermark)
"""


def join_key_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each feed's record count and the resulting pair count per join key (name)."""
    return joins.measure_join(*map(Recording(spark, data_dir).table, JOIN_FEEDS))


JOIN_KEY_FANOUT_SQL = f"""
WITH {LEFT_RECORDS_CTE}, {RIGHT_RECORDS_CTE}
SELECT name, count(sex) AS left_records, count(age) AS right_records,
       count(sex) * count(age) AS pairs
FROM (FROM lefts UNION ALL BY NAME FROM rights) GROUP BY name
"""


def answer_range_tradeoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count matched and unmatched left records for join intervals of up to ten minutes."""
    return joins.compare_answer_times(
        *map(Recording(spark, data_dir).table, JOIN_FEEDS)
    )


ANSWER_RANGE_TRADEOFF_SQL = f"""
WITH {LEFT_RECORDS_CTE}, {RIGHT_RECORDS_CTE},
ranges AS (SELECT unnest([0, 10, 30, 60, 120, 300, 600]) AS within_seconds),
waits AS (
    SELECT min(epoch_us(r.t) - epoch_us(l.t)) AS wait
    FROM lefts l JOIN rights r ON l.name = r.name AND r.t >= l.t GROUP BY l.line_id)
SELECT within_seconds, count(wait) AS answered,
       (SELECT count(*) FROM lefts) - count(wait) AS unanswered
FROM ranges LEFT JOIN waits ON wait <= within_seconds * 1000000 GROUP BY within_seconds
"""


def latest_age_asof_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each left record to the latest age reported for its name as of its event time."""
    return select_with_utc_timestamps(
        joins.attach_latest_ages(*map(Recording(spark, data_dir).table, JOIN_FEEDS))
    )


LATEST_AGE_ASOF_JOIN_SQL = f"""
WITH {LEFT_RECORDS_CTE}, {RIGHT_RECORDS_CTE}
SELECT l.line_id AS left_id, l.name, l.t AS timestamp1, r.line_id AS right_id, age,
       r.t AS timestamp2
FROM lefts l LEFT JOIN rights r ON l.name = r.name AND r.t <= l.t
QUALIFY row_number() OVER (PARTITION BY l.line_id ORDER BY r.t DESC, r.line_id DESC) = 1
"""
