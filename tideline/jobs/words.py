"""Jobs that tokenize text streams and count or rank their words.

By default, text is split on anything other than ASCII letters, digits and underscores, and case is
preserved. Text that is empty or starts with a delimiter also produces an empty token, which the
rankings exclude.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, desc

from tideline.functions.text import NON_WORD, SPACE
from tideline.functions.windows import Windows
from tideline.jobs.targets import json_and_table_sink, upsert_sink
from tideline.operators.counts import count_by, window_count_by_pane
from tideline.operators.graphs import page_rank
from tideline.operators.ordered import top_rows
from tideline.operators.trends import top_trending_keys
from tideline.operators.views import stream_sql
from tideline.operators.words import (
    explode_ascii_words,
    tokenize,
    word_count,
    build_word_edges,
)
from tideline.sinks.base import BatchSink, PerBatch
from tideline.sinks.batch_log import BatchLog
from tideline.sinks.jdbc import Database
from tideline.sinks.keyed_table import KeyedTable
from tideline.sinks.live_table import LiveTable
from tideline.streaming.runner import TWO_SECOND_TRIGGER, StreamJob

WORD_RANKING_SCHEMA = "rank INT, value STRING, count BIGINT"
WINDOW_WORD_COUNTS_SCHEMA = (
    "window_start TIMESTAMP_NTZ, window_end TIMESTAMP_NTZ, value STRING, count BIGINT"
)


def query_tokens(
    lines: DataFrame,
    output: str,
    checkpoint: str,
    sql: str = "SELECT * FROM w",
    mode: str = "append",
) -> StreamJob:
    """Split text on spaces, expose the tokens as view ``w``, and log the results of ``sql``."""
    tokens = tokenize(lines.select("value"), pattern=SPACE)
    results = stream_sql(lines.sparkSession, sql, w=tokens)
    return StreamJob(
        results, BatchLog.of(results, output), checkpoint, mode, TWO_SECOND_TRIGGER
    )


def count_words(
    lines: DataFrame,
    output: str,
    checkpoint: str,
    pattern: str = NON_WORD,
    gaps: bool = True,
) -> StreamJob:
    """Maintain running word counts in a table, writing only the counts that each batch changes.

    ``pattern`` matches delimiters if ``gaps`` is true, and the tokens themselves otherwise.
    """
    counts = word_count(lines, "value", pattern, gaps)
    return StreamJob(
        counts, KeyedTable.of(counts, output, "value"), checkpoint, "update"
    )


def count_document_words(
    documents: DataFrame, output: str, checkpoint: str
) -> StreamJob:
    """Maintain running word counts over whole documents, treating line breaks as delimiters."""
    return count_words(documents.select(col("text").alias("value")), output, checkpoint)


def log_word_counts(
    lines: DataFrame, output: str, checkpoint: str, mode: str = "update"
) -> StreamJob:
    """Count words and log the updated totals after every batch."""
    counts = word_count(lines)
    return StreamJob(counts, BatchLog.of(counts, output), checkpoint, mode)


def serve_word_counts(
    lines: DataFrame,
    output: str,
    checkpoint: str,
    table: str = "word_count",
    shared: bool = False,
) -> StreamJob:
    """Expose all word counts as a table that can be queried with SQL while the stream runs.

    If ``shared`` is true, the table is registered in the catalog for other applications to query.
    """
    counts = word_count(lines)
    live_table = LiveTable(lines.sparkSession, output, counts.schema, table, shared)
    return StreamJob(counts, live_table, checkpoint, "complete")


def rank_live_words(
    lines: DataFrame,
    output: str,
    checkpoint: str,
    table: str = "ranked_words",
    limit: int = 100,
) -> StreamJob:
    """Expose word counts as a table, and log the most frequent words after every batch."""
    spark = lines.sparkSession
    counts = count_by(explode_ascii_words(lines), "value")
    live_table = LiveTable(spark, f"{output}/counts", counts.schema, table)
    rankings = BatchLog(spark, f"{output}/rankings", WORD_RANKING_SCHEMA)
    return StreamJob(
        counts, _PublishAndRankSink(live_table, rankings, limit), checkpoint, "complete"
    )


def snapshot_word_counts(
    lines: DataFrame,
    output: str,
    checkpoint: str,
    database: Database | None = None,
    table: str = "word_count_snapshot",
) -> StreamJob:
    """Overwrite a JSON directory and then a table with all word counts after every batch."""
    counts = word_count(lines)
    sink = json_and_table_sink(counts, output, database, table)
    return StreamJob(counts, sink, checkpoint, "complete")


def upsert_word_counts(
    lines: DataFrame,
    output: str,
    checkpoint: str,
    stored_words: DataFrame | None = None,
    database: Database | None = None,
    table: str = "word_count",
) -> StreamJob:
    """Upsert changed word counts into a keyed table; the stream's total overwrites the stored one.

    A new table is seeded from ``stored_words``.
    """
    counts = word_count(lines).toDF("word", "count")
    sink = upsert_sink(counts, output, database, table, "word")
    if stored_words is not None:
        sink.load(stored_words)
    return StreamJob(counts, sink, checkpoint, "update")


def add_word_counts(
    lines: DataFrame,
    output: str,
    checkpoint: str,
    stored_words: DataFrame | None = None,
) -> StreamJob:
    """Add each batch's word counts to the totals in a keyed table. Replays are idempotent.

    A new table is seeded from ``stored_words``. The streaming query itself is stateless.
    """

    def aggregate_batch(batch: DataFrame) -> DataFrame:
        return word_count(batch).toDF("word", "count")

    totals = KeyedTable.of(aggregate_batch(lines), output, "word", merge=F.sum)
    if stored_words is not None:
        totals.load(stored_words)
    return StreamJob(
        lines.select("value"), PerBatch(aggregate_batch, totals), checkpoint
    )


def count_word_windows(
    lines: DataFrame,
    output: str,
    checkpoint: str,
    windows: Windows = Windows(),
    pattern: str = NON_WORD,
    gaps: bool = True,
) -> StreamJob:
    """Maintain a table of word counts per arrival-time window.

    Each batch increments the stored counts, so windows never close and the query stays stateless.
    """

    def aggregate_batch(batch: DataFrame) -> DataFrame:
        words = tokenize(batch, "value", pattern, gaps)
        return window_count_by_pane(words, "received_at", "value", windows)

    totals = _window_word_table(lines.sparkSession, output)
    return StreamJob(
        lines.select("received_at", "value"),
        PerBatch(aggregate_batch, totals),
        checkpoint,
    )


def find_trending_words(spark: SparkSession, table: str, limit: int = 10) -> DataFrame:
    """Return each window's words with the largest count increase over the previous window.

    ``table`` is the output of ``count_word_windows`` with non-overlapping windows.
    """
    return top_trending_keys(_window_word_table(spark, table).read(), "value", limit)


def rank_keywords(
    lines: DataFrame, iterations: int = 10, damping: float = 0.85
) -> DataFrame:
    """Score the words in stored text by running PageRank on the word adjacency graph."""
    return page_rank(build_word_edges(lines), iterations, damping).withColumnRenamed(
        "node", "value"
    )


class _PublishAndRankSink(BatchSink):
    def __init__(self, live: LiveTable, rankings: BatchLog, limit: int):
        self.live = live
        self.rankings = rankings
        self.limit = limit

    def write(self, batch: DataFrame, batch_id: int) -> None:
        self.live.write(batch, batch_id)
        ranking = top_rows(self.live.read(), [desc("count"), asc("value")], self.limit)
        self.rankings.write(ranking, batch_id)

    def read(self) -> DataFrame:
        return self.rankings.read()


def _window_word_table(spark: SparkSession, path: str) -> KeyedTable:
    keys = ["window_start", "window_end", "value"]
    return KeyedTable(spark, path, WINDOW_WORD_COUNTS_SCHEMA, keys, merge=F.sum)
