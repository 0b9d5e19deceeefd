"""Text tokenization and word-level operators."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    count,
    explode_outer,
    greatest,
    inline,
    least,
    reverse,
    size,
)

from tideline.functions.columns import column
from tideline.functions.text import ASCII_WORD, NON_WORD, extract_matches, split_on


def tokenize(
    df: DataFrame, col: str = "value", pattern: str = NON_WORD, gaps: bool = True
) -> DataFrame:
    """Explode the text in ``col`` into one row per token, replacing ``col``. Nulls yield no rows.

    If ``gaps`` is true, ``pattern`` matches delimiters, so a leading delimiter produces an empty
    token. Otherwise it matches the tokens themselves.
    """
    tokens = split_on(col, pattern) if gaps else extract_matches(col, pattern)
    # With a plain explode, Spark adds a filter on the array, which tokenizes the text twice.
    exploded = df.withColumn(col, tokens).withColumn(col, explode_outer(column(col)))
    return exploded.where(column(col).isNotNull())


def explode_ascii_words(df: DataFrame, col: str = "value") -> DataFrame:
    """Return one row per non-empty sequence of ASCII letters, digits and underscores."""
    return tokenize(df, col, ASCII_WORD, gaps=False)


def word_count(
    df: DataFrame, col: str = "value", pattern: str = NON_WORD, gaps: bool = True
) -> DataFrame:
    """Return ``(value, count)`` for each distinct token. Counting is case-sensitive."""
    texts = df.select(column(col).alias("value"))
    return tokenize(texts, "value", pattern, gaps).groupBy("value").count()


def reverse_words(
    df: DataFrame, col: str = "value", names: tuple[str, str] = ("word", "reversed")
) -> DataFrame:
    """Return each word occurrence and its reversed string, in the columns given by ``names``."""
    words = tokenize(df.select(column(col)), col)
    return words.select(
        column(col).alias(names[0]), reverse(column(col)).alias(names[1])
    )


def build_word_edges(
    df: DataFrame, col: str = "value", pattern: str = ASCII_WORD
) -> DataFrame:
    """Return edges ``(a, b, weight)`` with ``a < b``, weighted by how often the words are adjacent."""
    tokenized = df.select(extract_matches(col, pattern).alias("words"))
    next_words = F.slice("words", 2, size("words")).alias("following")
    bigrams = tokenized.select(inline(arrays_zip("words", next_words)))
    endpoints = least("words", "following").alias("a"), greatest(
        "words", "following"
    ).alias("b")
    edges = bigrams.where(F.col("words") != F.col("following")).groupBy(*endpoints)
    return edges.agg(count("*").alias("weight"))
