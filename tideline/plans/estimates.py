"""Approximate count queries over the recorded feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tideline.jobs import estimates
from tideline.plans.recording import Recording, select_with_utc_timestamps


def window_distinct_names_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact record count and approximate distinct name count per sliding window."""
    backlog = Recording(spark, data_dir).backlog("timed_lines")
    backlog.run(estimates.sketch_names_per_window)
    return select_with_utc_timestamps(
        estimates.estimate_names_per_window(spark, backlog.output)
    )


def heavy_words_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate counts for heavy hitters: words making up at least 0.1% of the text."""
    backlog = Recording(spark, data_dir).backlog("text_lines")
    backlog.run(estimates.sketch_heavy_words)
    return estimates.estimate_heavy_words(spark, backlog.output)


def name_frequency_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the frequency of each name in the lookup table. Estimates never undercount."""
    recording = Recording(spark, data_dir)
    backlog = recording.backlog("person_lines")
    backlog.run(estimates.sketch_name_counts)
    return estimates.estimate_name_counts(recording.table("people"), backlog.output)


def vocabulary_growth_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return word totals per delivery, with per-delivery and cumulative distinct estimates."""
    with Recording(spark, data_dir).replay("text_lines") as replay:
        output_df = replay.with_delivery(
            replay.run(estimates.track_vocabulary).result()
        )
        return select_with_utc_timestamps(
            output_df, "delivery", "occurrences", "distinct_words", "distinct_so_far"
        )
