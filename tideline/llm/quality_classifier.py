"""Score document quality with a sparse rule ensemble over text statistics."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from tideline.llm.frames import apply_text_udf, unique_column_name
from tideline.llm.labels import deterministic_limit, sample_labelled_texts
from tideline.llm.rule_ensemble import RuleEnsemble, fit_rule_ensemble
from tideline.llm.text_statistics import Lines
from tideline.llm.texts import TextBatch

# Each statistic is a ratio of two per-text counts: (numerator, denominator).
STATISTICS = {
    "words": ("words", "texts"),
    "word_length": ("characters", "words"),
    "words_per_line": ("words", "lines"),
    "symbols_per_word": ("symbols", "words"),
    "stops_per_word": ("stops", "words"),
    "capital_share": ("capitals", "characters"),
    "digit_share": ("digits", "characters"),
    "capitalised_share": ("capitalised", "words"),
    "repeated_share": ("repeated", "words"),
    "duplicate_line_share": ("duplicate", "lines"),
}


def fit_quality_model(
    docs: DataFrame, labels: DataFrame, sample_size: int = 20_000
) -> RuleEnsemble:
    """Fit a model to predict ``labels.quality`` from at most ``sample_size`` documents.

    Only text statistics are collected to the driver, not the texts. Null labels are ignored. With
    no labels, the model scores every document 0.5.
    """
    statistics = _statistics_column(docs.sparkSession, "text").alias("statistics")
    examples = sample_labelled_texts(docs, labels, sample_size).select(
        "quality", statistics
    )
    sample = deterministic_limit(
        examples.select("quality", "statistics.*"), sample_size
    ).toArrow()
    features = {name: sample[name].to_numpy() for name in STATISTICS}
    return fit_rule_ensemble(features, sample["quality"].to_numpy())


def score_quality(
    docs: DataFrame, model: RuleEnsemble, text_col: str = "text"
) -> DataFrame:
    """Add or replace ``score``, the probability that a text is high quality, without a shuffle.

    The score depends only on the text. A null text is scored as empty, with all statistics 0.
    """
    stats_col = unique_column_name(docs, "statistics")
    with_stats = docs.withColumn(
        stats_col, _statistics_column(docs.sparkSession, text_col)
    )
    return with_stats.withColumn("score", model.probability(col(stats_col))).drop(
        stats_col
    )


def _statistics_column(spark: SparkSession, text_col: str) -> Column:
    return apply_text_udf(
        spark,
        _compute_text_stats,
        ", ".join(f"{name} double" for name in STATISTICS),
        text_col,
    )


def _compute_text_stats(texts: TextBatch) -> dict:
    lines = Lines(texts)
    counts = lines.totals() | {"lines": np.diff(lines.bounds), "texts": 1}
    return {
        name: counts[numerator] / np.maximum(counts[denominator], 1)
        for name, (numerator, denominator) in STATISTICS.items()
    }
