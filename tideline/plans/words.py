"""Tokenization, word count and ranking queries over recorded text."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tideline.functions.text import ASCII_WORD, SPACE, UNICODE_WORD
from tideline.functions.windows import Windows
from tideline.jobs import words
from tideline.plans.recording import Recording, select_with_utc_timestamps
from tideline.plans.sql_parts import (
    ASCII_WORDS_CTE,
    TOKENS_CTE,
    WORDS_CTE,
    sliding_windows_sql,
    split_words_cte,
)
from tideline.sinks.batch_log import label_batches
from tideline.storage import materialize


def space_tokens_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select all space-separated tokens from the token stream using SQL."""
    job = Recording(spark, data_dir).backlog("text_lines").run(words.query_tokens)
    return select_with_utc_timestamps(job.result(), "value")


SPACE_TOKENS_SQL = f"WITH {TOKENS_CTE} FROM tokens"


def space_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count occurrences of each space-separated token, preserving punctuation."""
    backlog = Recording(spark, data_dir).backlog("text_lines")
    return backlog.run(words.count_words, pattern=SPACE).result()


SPACE_TOKEN_COUNTS_SQL = (
    f"WITH {TOKENS_CTE} SELECT value, count(*) AS count FROM tokens GROUP BY ALL"
)


def unicode_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count occurrences of each word without splitting accented or non-Latin words."""
    backlog = Recording(spark, data_dir).backlog("text_lines")
    return backlog.run(words.count_words, pattern=UNICODE_WORD, gaps=False).result()


UNICODE_WORD_COUNTS_SQL = r"""
SELECT value, count(*) AS count
FROM (SELECT unnest(regexp_extract_all(value, '[\p{L}\p{M}\p{Nd}_]+')) AS value FROM text_lines)
GROUP BY ALL
"""


def document_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count occurrences of each word across all documents."""
    return (
        Recording(spark, data_dir)
        .backlog("documents")
        .run(words.count_document_words)
        .result()
    )


DOCUMENT_WORD_COUNTS_SQL = f"""
WITH {split_words_cte("documents", "text")}
SELECT word AS value, count(*) AS count FROM words GROUP BY word
"""


def word_counts_live_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Query the ``word_count`` table once the running stream has processed all available input."""
    job = (
        Recording(spark, data_dir)
        .backlog("text_lines")
        .declare(words.serve_word_counts)
    )
    query = job.start(live=True)
    try:
        query.processAllAvailable()
        return materialize(spark.sql("SELECT value, count FROM word_count"))
    finally:
        query.stop()


WORD_COUNTS_LIVE_TABLE_SQL = f"""
WITH {WORDS_CTE} SELECT word AS value, count(*) AS count FROM words GROUP BY word
"""


def top_words_live(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 words by cumulative count after each delivery."""
    with Recording(spark, data_dir).replay("text_lines") as replay:
        rankings_df = replay.run(words.rank_live_words).result()
        return select_with_utc_timestamps(
            replay.with_delivery(rankings_df), "delivery", "rank", "value", "count"
        )


TOP_WORDS_LIVE_SQL = f"""
WITH {ASCII_WORDS_CTE}
SELECT d.delivery,
       (row_number() OVER (PARTITION BY d.delivery ORDER BY count(*) DESC, word))::INT AS rank,
       word AS value, count(*) AS count
FROM (SELECT DISTINCT delivery FROM text_lines) d JOIN words w ON w.delivery <= d.delivery
GROUP BY d.delivery, word QUALIFY rank <= 100
"""


def word_counts_fan_out(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the final word counts from the JSON and table sinks, labeled by target."""
    with Recording(spark, data_dir).replay("text_lines") as replay:
        job = replay.run(words.snapshot_word_counts)
        json_sink, table_sink = job.sink.sinks
        json_df = json_sink.read().select(lit("json").alias("target"), "*")
        return json_df.union(table_sink.read().select(lit("table"), "*"))


WORD_COUNTS_FAN_OUT_SQL = f"""
WITH {WORDS_CTE}
SELECT unnest(['json', 'table']) AS target, word AS value, count(*) AS count
FROM words GROUP BY word
"""


def word_counts_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stored word counts with streamed totals upserted, after replaying the last batch."""
    recording = Recording(spark, data_dir)
    with recording.replay("text_lines") as replay:
        job = replay.run(
            words.upsert_word_counts, stored_words=recording.table("stored_words")
        )
        replay.repeat_last_batch(job)
        return job.result()


WORD_COUNTS_UPSERT_SQL = f"""
WITH {WORDS_CTE}
SELECT word, count(*) AS count FROM words GROUP BY word
UNION ALL
SELECT word, count FROM stored_words ANTI JOIN words USING (word)
"""


def word_counts_additive_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sum of stored and streamed counts per word, after replaying the last batch."""
    recording = Recording(spark, data_dir)
    with recording.replay("text_lines") as replay:
        job = replay.run(
            words.add_word_counts, stored_words=recording.table("stored_words")
        )
        replay.repeat_last_batch(job)
        return job.result()


WORD_COUNTS_ADDITIVE_MERGE_SQL = f"""
WITH {WORDS_CTE}
SELECT word, sum(count)::BIGINT AS count
FROM (SELECT word, count FROM stored_words UNION ALL SELECT word, 1 FROM words) GROUP BY word
"""


def word_counts_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the word counts updated by each of three runs sharing a checkpoint.

    The first run processes one delivery and the second the backlog. The third has no new input.
    """
    with Recording(spark, data_dir).replay("text_lines") as replay:
        job = replay.declare(words.log_word_counts)
        runs = [job.run()]
        replay.land_rest()
        runs += [job.run(), job.run()]
        run_by_batch = [
            run for run, batches in enumerate(runs, start=1) for _ in batches
        ]
        return select_with_utc_timestamps(
            label_batches(job.result(), "run", run_by_batch), "run", "value", "count"
        )


WORD_COUNTS_RESTART_SQL = f"""
WITH {WORDS_CTE},
runs AS (
    SELECT word, CASE delivery WHEN (SELECT min(delivery) FROM text_lines) THEN 1 ELSE 2 END AS run
    FROM words)
SELECT run, word AS value, (sum(count(*)) OVER (PARTITION BY word ORDER BY run))::BIGINT AS count
FROM runs GROUP BY run, word
"""


def window_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count occurrences of each word in sliding windows over arrival time."""
    return (
        Recording(spark, data_dir)
        .backlog("text_lines")
        .run(words.count_word_windows)
        .result()
    )


WINDOW_WORD_COUNTS_SQL = f"""
WITH {WORDS_CTE}
SELECT window_start, window_end, word AS value, count(*) AS count
FROM {sliding_windows_sql("words", "received_at")} GROUP BY window_start, window_end, word
"""


def trending_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 words per 10-minute window by count increase over the previous window."""
    backlog = Recording(spark, data_dir).backlog("text_lines")
    tumbling_windows = Windows("10 minutes", "10 minutes")
    backlog.run(
        words.count_word_windows,
        windows=tumbling_windows,
        pattern=ASCII_WORD,
        gaps=False,
    )
    return words.find_trending_words(spark, backlog.output)


TRENDING_WORDS_SQL = f"""
WITH {ASCII_WORDS_CTE},
counts AS (
    SELECT time_bucket(INTERVAL 10 MINUTE, received_at) AS start, word, count(*) AS n
    FROM words GROUP BY ALL),
changes AS (
    SELECT c.start, c.word, c.n, coalesce(p.n, 0) AS before FROM counts c
    LEFT JOIN counts p ON p.word = c.word AND p.start = c.start - INTERVAL 10 MINUTE)
SELECT start AS window_start,
       (row_number() OVER (PARTITION BY start ORDER BY n - before DESC, word))::INT AS rank,
       word AS value, n AS count, before AS previous_count
FROM changes WHERE n > before QUALIFY rank <= 10
"""


def word_graph_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each word's PageRank score in the word adjacency graph."""
    return words.rank_keywords(Recording(spark, data_dir).table("text_lines"))


_PAGE_RANK_ITERATION_CTES = ",".join(
    f"""
scores_{iteration} AS (
    SELECT b AS word, 0.15 / (FROM size) + 0.85 * sum(score * share) AS score
    FROM scores_{iteration - 1} JOIN arcs ON word = a GROUP BY b)"""
    for iteration in range(1, 11)
)

WORD_GRAPH_RANK_SQL = rf"""
WITH texts AS (SELECT regexp_extract_all(value, '\w+') AS w FROM text_lines),
neighbours AS (FROM (SELECT unnest(w) AS a, unnest(w[2:]) AS b FROM texts) WHERE a <> b),
arcs AS MATERIALIZED (
    SELECT a, b, count(*) / sum(count(*)) OVER (PARTITION BY a) AS share
    FROM (FROM neighbours UNION ALL SELECT b, a FROM neighbours) GROUP BY a, b),
size AS MATERIALIZED (SELECT count(DISTINCT a)::DOUBLE FROM arcs),
scores_0 AS (SELECT DISTINCT a AS word, 1 / (FROM size) AS score FROM arcs),{_PAGE_RANK_ITERATION_CTES}
SELECT word AS value, score FROM scores_10
"""
