"""Approximate counts for streams where exact counting would need too much state.

Each streaming job writes a bounded-size sketch, and a batch job computes estimates from it alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
)

from tideline.functions.windows import Windows
from tideline.jobs.feeds import parse_person_records, parse_timed_records
from tideline.operators.counts import window_aggregate
from tideline.operators.sketches import CountMin, HeavyHitters, distinct_sketch
from tideline.operators.words import explode_ascii_words
from tideline.sinks.base import BatchSink, PerBatch
from tideline.sinks.batch_log import BatchLog
from tideline.sinks.files import FileSnapshot
from tideline.sinks.keyed_table import KeyedTable
from tideline.streaming.runner import StreamJob

WINDOW_SKETCHES_SCHEMA = "window_start TIMESTAMP_LTZ, records BIGINT, names BINARY"
HEAVY_WORD_SKETCHES_SCHEMA = (
    "shard INT, total BIGINT, frequent ARRAY<STRUCT<item: STRING, count: BIGINT>>"
)
NAME_COUNTERS_SCHEMA = "cell BIGINT, count BIGINT"
VOCABULARY_SKETCHES_SCHEMA = "occurrences BIGINT, words BINARY, words_so_far BINARY"


def sketch_names_per_window(
    lines: DataFrame, output: str, checkpoint: str, windows: Windows = Windows()
) -> StreamJob:
    """Maintain a record count and a HyperLogLog sketch of names for each sliding window."""

    def aggregate_batch(records: DataFrame) -> DataFrame:
        panes = records.groupBy(windows.pane("timestamp")).agg(
            count("*").alias("records"), distinct_sketch("name").alias("names")
        )
        panes = panes.select(col("window.start").alias("time"), "records", "names")
        merge_exprs = F.sum("records").alias("records"), hll_union_agg("names").alias(
            "names"
        )
        return window_aggregate(panes, "time", [], windows, *merge_exprs)

    records = parse_timed_records(lines).select("timestamp", "name")
    sketch_table = _window_sketches(lines.sparkSession, output)
    # Tasks fall back to sort-based aggregation above this many panes (about 16 MB of sketches).
    settings = {"spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "1024"}
    return StreamJob(
        records, PerBatch(aggregate_batch, sketch_table), checkpoint, settings=settings
    )


def estimate_names_per_window(spark: SparkSession, summary: str) -> DataFrame:
    """Estimate distinct names per window from the output of ``sketch_names_per_window``."""
    estimate = hll_sketch_estimate("names").alias("distinct_names")
    return (
        _window_sketches(spark, summary)
        .read()
        .select("window_start", "records", estimate)
    )


def sketch_heavy_words(
    lines: DataFrame,
    output: str,
    checkpoint: str,
    sketch: HeavyHitters = HeavyHitters(),
) -> StreamJob:
    """Track the most frequent words with bounded state, regardless of vocabulary size."""
    summary = sketch.summarise(explode_ascii_words(lines), "value")
    return StreamJob(summary, FileSnapshot.of(summary, output), checkpoint, "complete")


def estimate_heavy_words(
    spark: SparkSession, summary: str, sketch: HeavyHitters = HeavyHitters()
) -> DataFrame:
    """Return words above a relative frequency threshold from ``sketch_heavy_words`` output."""
    shards = FileSnapshot(spark, summary, HEAVY_WORD_SKETCHES_SCHEMA, "parquet").read()
    return sketch.report(shards).drop("total")


def sketch_name_counts(
    lines: DataFrame, output: str, checkpoint: str, sketch: CountMin = CountMin()
) -> StreamJob:
    """Count names in a fixed-size count-min sketch."""
    counters = sketch.summarise(parse_person_records(lines), "name")
    return StreamJob(
        counters, FileSnapshot.of(counters, output), checkpoint, "complete"
    )


def estimate_name_counts(
    people: DataFrame, summary: str, sketch: CountMin = CountMin()
) -> DataFrame:
    """Estimate the count of each name in ``people`` from the output of ``sketch_name_counts``."""
    counters = FileSnapshot(
        people.sparkSession, summary, NAME_COUNTERS_SCHEMA, "parquet"
    ).read()
    return sketch.estimate(counters, people.where(col("name").isNotNull()), "name")


def track_vocabulary(lines: DataFrame, output: str, checkpoint: str) -> StreamJob:
    """Log each batch's word count with per-batch and cumulative distinct word estimates."""
    log = BatchLog(lines.sparkSession, output, VOCABULARY_SKETCHES_SCHEMA)
    return StreamJob(
        explode_ascii_words(lines.select("value")), _VocabularyLog(log), checkpoint
    )


class _VocabularyLog(BatchSink):
    def __init__(self, log: BatchLog):
        self.log = log

    def write(self, batch: DataFrame, batch_id: int) -> None:
        summary = batch.agg(
            count("*").alias("occurrences"), distinct_sketch("value").alias("words")
        )
        cumulative_sketch = col("words")
        if batch_id:
            previous_sketch = (
                self.log.read([batch_id - 1]).select("words_so_far").scalar()
            )
            cumulative_sketch = hll_union(cumulative_sketch, previous_sketch)
        self.log.write(summary.withColumn("words_so_far", cumulative_sketch), batch_id)

    def read(self) -> DataFrame:
        return self.log.read().select(
            "batch_id",
            "occurrences",
            hll_sketch_estimate("words").alias("distinct_words"),
            hll_sketch_estimate("words_so_far").alias("distinct_so_far"),
        )


def _window_sketches(spark: SparkSession, path: str) -> KeyedTable:
    merge_functions = {"records": F.sum, "names": hll_union_agg}
    return KeyedTable(
        spark, path, WINDOW_SKETCHES_SCHEMA, "window_start", merge_functions
    )
