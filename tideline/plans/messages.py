"""Queries that publish and consume count messages using recorded tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tideline.jobs import messages
from tideline.plans.recording import Recording
from tideline.plans.sql_parts import WORDS_CTE
from tideline.storage import new_scratch_dir

_PARSED_MESSAGES_CTE = """readable AS (
    SELECT DISTINCT message_id, regexp_replace(value, ',[0-9]+$', '') AS word,
           try_cast(regexp_extract(value, '[0-9]+$') AS BIGINT) AS n
    FROM topic_messages WHERE regexp_matches(value, ',[0-9]{1,18}$'))"""


def word_count_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ``word,count`` messages published for the counts updated by each delivery."""
    with Recording(spark, data_dir).replay("text_lines") as replay:
        job = replay.run(messages.publish_word_counts)
        return job.result().distinct()


WORD_COUNT_MESSAGES_SQL = f"""
WITH {WORDS_CTE}
SELECT word || ',' || sum(count(*)) OVER (PARTITION BY word ORDER BY delivery) AS value
FROM words GROUP BY delivery, word
"""


def line_count_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ``line,count`` message published for each distinct text line."""
    lines_df = Recording(spark, data_dir).table("text_lines")
    return messages.publish_line_counts(lines_df, new_scratch_dir(spark)).read()


LINE_COUNT_MESSAGES_SQL = """
SELECT coalesce(line, 'null') || ',' || count(*) AS value
FROM (SELECT value AS line FROM text_lines) GROUP BY line
"""


def message_topic_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current total per key from a dump of a count topic."""
    backlog = Recording(spark, data_dir).backlog("topic_messages")
    return backlog.run(messages.collect_topic_totals).result()


MESSAGE_TOPIC_TOTALS_SQL = f"""
WITH {_PARSED_MESSAGES_CTE} SELECT word, max(n) AS count FROM readable GROUP BY word
"""


def message_order_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate and stale messages per key in a dump of a count topic."""
    return messages.audit_topic(Recording(spark, data_dir).table("topic_messages"))


MESSAGE_ORDER_AUDIT_SQL = f"""
WITH {_PARSED_MESSAGES_CTE}
SELECT word, count(*) AS messages, count(*) - count(DISTINCT n) AS repeats,
       count(*) FILTER (n < highest) AS stale, arg_max(n, message_id) AS last_count,
       max(n) AS max_count
FROM (SELECT *, max(n) OVER (PARTITION BY word ORDER BY message_id) AS highest FROM readable)
GROUP BY word
"""
